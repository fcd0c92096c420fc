"""Language identification by error-correcting output codes.

Each language gets a codeword of bits.  One binary classifier per bit, over
character 3-grams, tells the languages with that bit from the others; the
answer is the codeword nearest to all bits together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM_BINS = 1 << 15
SMOOTHING = 0.5
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"
_KEPT = np.where(np.arange(256) < 128, 32, np.arange(256)).astype(np.uint32)
_KEPT[97:123] = np.arange(97, 123)


def gram_bins(text: str) -> np.ndarray:
    """Bin of every 3-gram over the lower-cased letters; other characters are one blank."""
    codes = _KEPT[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 3:
        return np.empty(0, np.int64)
    grams = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    return ((grams * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """Codewords of +1 and -1, one row per language, far from one another.

    Up to six languages get every way to part them in two; more get the best
    of many random codes.
    """
    if languages <= 6:
        ways = [(1, *rest) for rest in product((1, -1), repeat=max(languages - 1, 0)) if -1 in rest]
        return np.array(ways, np.int8).reshape(len(ways), languages).T
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(languages)))
    best, most = None, -1
    for _ in range(200):
        code = rng.choice(np.array([1, -1], np.int8), (languages, bits))
        code = code[:, np.abs(code.sum(0)) < languages]
        apart = (code[:, None, :] != code[None, :, :]).sum(2) + np.eye(languages, dtype=int) * bits
        if apart.min() > most:
            best, most = code, apart.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Weights (3-gram bins by bits), codewords and the trust in each bit per language."""

    languages: list[str]
    weights: np.ndarray
    code: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether two languages are close."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        bits = np.tanh(4 * self.weights[gram_bins(text)].mean(0))
        loss = (self.trust * np.exp(-self.code * bits)).sum(1)
        share = np.exp(-6 * (loss - loss.min()))
        share /= share.sum()
        best = int(share.argmax())
        return self.languages[best], float(share[best]), bool(share[best] < AMBIGUOUS_BELOW)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in totals:
                totals[lang] = np.zeros(GRAM_BINS, np.int64)
            bins, counts = np.unique(gram_bins(text), return_counts=True)
            totals[lang][bins] += counts
    for lang, counts in totals.items():
        bins = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bin": bins, "n": counts[bins]})


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the classifiers on every row with a text and a language.

    The 3-grams are counted per language in Spark; only the counts (languages
    times 32,768 bins at most) reach the driver.  Every language weighs the
    same, however many documents it has.  Without any labelled text the model
    knows no language.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counted = (rows.mapInPandas(_count, "lang string, bin int, n long")
               .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    shares = np.zeros((len(languages), GRAM_BINS))
    for i, name in enumerate(languages):
        own = counted[counted["lang"] == name]
        shares[i, own["bin"]] = own["n"]
    shares = (shares + SMOOTHING) / (shares + SMOOTHING).sum(1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((GRAM_BINS, code.shape[1]))
    for j in range(code.shape[1]):
        weights[:, j] = np.log(shares[code[:, j] > 0].mean(0)) - np.log(shares[code[:, j] < 0].mean(0))
    # a bit is trusted for a language as far as it answers right on that language's own text
    trust = np.maximum(np.tanh(4 * shares @ weights) * code, 1e-3) if languages else np.zeros((0, 0))
    trust = trust / trust.sum(1, keepdims=True) if trust.size else trust
    return LanguageModel(languages, weights.astype(np.float32), code.astype(np.float32), trust)


def predict_language(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row, from its whole text.

    Texts that are null or have no letter are ``und`` with score 0.  Repeated
    rows get equal answers.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.predict(x) for x in batch["text"]]
            out = pd.DataFrame(found, columns=["lang_pred", "score", "ambiguous"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(predict, f"doc_id {rows.dtypes[0][1]}, lang_pred string, score double, "
                                     "ambiguous boolean")
