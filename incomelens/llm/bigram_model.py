"""Scoring texts with an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs over the training texts and stores them as
sorted arrays of 64-bit keys in the shared folder.  Workers map the files into
memory, so a model may be larger than their memory and tasks on one machine
share its pages.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .hashing import mix, word_hashes

WORDS_PER_SHARD = 1 << 20
PAIRS_PER_SHARD = 1 << 21
FREQUENT = PAIRS_PER_SHARD // 8
END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text, before and after its words
_ROW = "shard long, a binary, b binary, c binary"


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under its final name only when it is complete; a task that runs again replaces it."""
    part = os.path.join(folder, f"{name}.{uuid.uuid4().hex}.part")
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for things seen once, twice and more often, from how many were seen 1 to 4 times."""
    n1, n2, n3, n4 = (float(x) for x in counts)
    if not (n1 and n2):
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([0.0, *(min(max(d, 0.05), i + 0.95) for i, d in enumerate(raw))])


@dataclass
class BigramModel:
    """Where a fitted model's files are, with its totals.  Travels to workers; they open the files."""

    folder: str
    first_word: np.ndarray  # number of the first word in each word shard, and the number of all words
    tokens: int
    pair_shards: int
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    pair_types: int = 0
    spare: float = 1.0  # what the discounts leave for each word and for one unknown word

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_open"}

    def array(self, name: str, shard: int) -> np.ndarray:
        opened = self.__dict__.setdefault("_open", {})
        if (name, shard) not in opened:
            opened[name, shard] = np.load(os.path.join(self.folder, f"{name}-{shard}.npy"), mmap_mode="r")
        return opened[name, shard]

    @property
    def words(self) -> int:
        return int(self.first_word[-1])

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in hash order; the number of all words for unknown ones."""
        distinct, back = np.unique(hashes, return_inverse=True)
        out = np.full(len(distinct), self.words, np.int64)
        shards = len(self.first_word) - 1
        cuts = np.searchsorted(word_shard(distinct, shards), np.arange(shards + 1))
        for shard in range(shards):
            asked = distinct[cuts[shard]:cuts[shard + 1]]
            known = self.array("words", shard) if len(asked) else asked
            if len(asked) and len(known):
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                out[cuts[shard]:cuts[shard + 1]] = np.where(known[at] == asked, at + self.first_word[shard], self.words)
        return out[back]

    def look_up(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """Values of a per-word array; 0 for unknown words."""
        distinct, back = np.unique(numbers, return_inverse=True)
        out = np.zeros((len(distinct), 4) if name == "stats" else len(distinct), np.int64)
        cuts = np.searchsorted(distinct, self.first_word)
        for shard in range(len(self.first_word) - 1):
            asked = distinct[cuts[shard]:cuts[shard + 1]]
            if len(asked):
                out[cuts[shard]:cuts[shard + 1]] = self.array(name, shard)[asked - self.first_word[shard]]
        return out[back]

    def pair_shard(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Shard of each word pair: one for all pairs of a first word, unless that word is frequent."""
        spread = np.where(self.look_up("counts", first) > FREQUENT, pair_key(first, second), first.astype(np.uint64))
        return (mix(spread) % np.uint64(self.pair_shards)).astype(np.int64)

    def pair_counts(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How often each pair stands in the training texts."""
        keys, shards = pair_key(first, second), self.pair_shard(first, second)
        order = np.lexsort((keys, shards))
        keys, counts = keys[order], np.zeros(len(keys), np.int64)
        cuts = np.searchsorted(shards[order], np.arange(self.pair_shards + 1))
        for shard in range(self.pair_shards):
            part = slice(cuts[shard], cuts[shard + 1])
            asked = keys[part]
            if not len(asked):
                continue
            once, often = self.array("once", shard), self.array("often", shard)
            found = np.zeros(len(asked), np.int64)
            if len(once):
                found[once[np.minimum(np.searchsorted(once, asked), len(once) - 1)] == asked] = 1
            if len(often):
                at = np.minimum(np.searchsorted(often, asked), len(often) - 1)
                hit = often[at] == asked
                found[hit] = self.array("times", shard)[at[hit]]
            counts[part] = found
        out = np.empty_like(counts)
        out[order] = counts
        return out


def word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard by hash range, so that the shards in a row are one sorted array."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key for two word numbers."""
    return (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)


def _rows(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack the values of each shard into one row."""
    order = np.argsort(shards, kind="stable")
    found, starts = np.unique(shards[order], return_index=True)
    packed = [pa.array([x.tobytes() for x in np.split(c[order], starts[1:])][:len(found)], pa.binary()) for c in columns]
    packed += [pa.nulls(len(found), pa.binary())] * (3 - len(packed))
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), *packed], names=["shard", "a", "b", "c"])


def _joined(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows[name]])


def _tokens(batches: Iterator[pa.RecordBatch], at_once: int = 400) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Documents with their word hashes, each followed by ``END``, and where each document begins."""
    for batch in batches:
        for at in range(0, len(batch), at_once):
            part = batch.slice(at, at_once)
            lists = [np.append(word_hashes(x), END) for x in part.column("text").to_pylist()]
            yield part, np.concatenate(lists), np.cumsum([0, *map(len, lists)])


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    return found, np.add.reduceat(values[order], starts) if len(found) else values


def _pair_rows(model: BigramModel, values: np.ndarray) -> pa.RecordBatch:
    """The distinct word pairs of some texts with their counts, packed by shard."""
    numbers = model.number(np.append(END, values))
    before, own = numbers[:-1], numbers[1:]
    keys, at, times = np.unique(pair_key(before, own), return_index=True, return_counts=True)
    return _rows(model.pair_shard(before[at], own[at]), keys, times.astype(np.uint32))


def fit_bigram_model(texts: DataFrame, text: str = "text") -> BigramModel:
    """Count the texts' words and word pairs and store the model in the shared folder.

    That folder (``spark.checkpoint.dir``) must be mounted on the workers,
    because they map the files.  Null texts count as empty: one end each.
    """
    spark = texts.sparkSession
    where = urlparse(shared_dir(spark))
    if where.scheme not in ("", "file"):
        raise ValueError("a bigram model needs a shared folder that workers can map, not " + where.scheme)
    folder = os.path.join(where.path, f"bigram-model-{uuid.uuid4().hex}")
    os.makedirs(folder)
    rows = texts.select(F.col(text).alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, size // (16 * WORDS_PER_SHARD))

    def count_words(batches):
        kept, times = [], []
        for _, values, _ in _tokens(batches):
            found, n = np.unique(values, return_counts=True)
            kept.append(found)
            times.append(n)
            if sum(map(len, kept)) > 1 << 21:
                found, n = _sums(np.concatenate(kept), np.concatenate(times))
                if len(found) > 1 << 20:
                    yield _rows(word_shard(found, shards), found, n.astype(np.uint32))
                    found, n = found[:0], n[:0]
                kept, times = [found], [n]
        if kept:
            found, n = _sums(np.concatenate(kept), np.concatenate(times))
            yield _rows(word_shard(found, shards), found, n.astype(np.uint32))

    def store_words(rows):
        shard = rows["shard"][0].as_py()
        words, counts = _sums(_joined(rows, "a", np.uint64), _joined(rows, "b", np.uint32).astype(np.int64))
        _save(folder, f"words-{shard}", words)
        _save(folder, f"counts-{shard}", counts)
        return pa.table({"shard": [shard], "n": [len(words)], "tokens": [int(counts.sum())]})

    found = {r["shard"]: r for r in rows.mapInArrow(count_words, _ROW).groupBy("shard")
             .applyInArrow(store_words, "shard long, n long, tokens long").collect()}
    first = np.cumsum([0, *(found[s]["n"] if s in found else 0 for s in range(shards))])
    tokens = sum(r["tokens"] for r in found.values())
    for shard in set(range(shards)) - set(found):
        _save(folder, f"words-{shard}", np.empty(0, np.uint64))
        _save(folder, f"counts-{shard}", np.empty(0, np.int64))
    model = BigramModel(folder, first, tokens, max(1, -(-tokens // PAIRS_PER_SHARD)))

    def pairs(batches):
        kept, n = [], 0
        for _, values, _ in _tokens(batches):
            kept.append(values)
            n += len(values)
            if n > 1 << 20:
                yield _pair_rows(model, np.concatenate(kept))
                kept, n = [], 0
        if kept:
            yield _pair_rows(model, np.concatenate(kept))

    def store_pairs(rows):
        """Store a shard's pairs; hand on what each word's pairs add to its statistics."""
        shard = rows["shard"][0].as_py()
        keys, times = _sums(_joined(rows, "a", np.uint64), _joined(rows, "b", np.uint32).astype(np.int64))
        _save(folder, f"once-{shard}", keys[times == 1])
        _save(folder, f"often-{shard}", keys[times > 1])
        _save(folder, f"times-{shard}", times[times > 1].astype(np.uint32))
        seen = np.bincount(np.minimum(times, 5), minlength=6)[1:5]
        # class 0: texts before the word; 1 to 3: words after it, met once, twice or more often
        role = np.concatenate([np.zeros(len(keys), np.uint64), np.minimum(times, 3).astype(np.uint64)])
        word = np.concatenate([keys & np.uint64(0xFFFFFFFF), keys >> np.uint64(32)])
        entry, n = np.unique((word << np.uint64(2)) | role, return_counts=True)
        own = np.searchsorted(first, (entry >> np.uint64(2)).astype(np.int64), side="right") - 1
        packed = _rows(own, entry, n.astype(np.uint32))
        totals = pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([seen.astype(np.int64).tobytes()], pa.binary()),
                                             pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary())], names=packed.schema.names)
        return pa.Table.from_batches([packed, totals])

    def store_stats(rows):
        shard = rows["shard"][0].as_py()
        if shard < 0:
            return pa.table({"shard": [shard], "seen": [_joined(rows, "a", np.int64).reshape(-1, 4).sum(0).tolist()]})
        entry, n = _joined(rows, "a", np.uint64), _joined(rows, "b", np.uint32)
        stats = np.zeros((int(first[shard + 1] - first[shard]), 4), np.uint32)
        np.add.at(stats, ((entry >> np.uint64(2)).astype(np.int64) - first[shard], (entry & np.uint64(3)).astype(np.int64)), n)
        _save(folder, f"stats-{shard}", stats)
        seen = np.bincount(np.minimum(stats[:, 0], 5), minlength=6)[1:5]
        return pa.table({"shard": [shard], "seen": [[*seen.tolist(), int(stats[:, 0].sum())]]})

    totals = (rows.mapInArrow(pairs, _ROW).groupBy("shard").applyInArrow(store_pairs, _ROW)
              .groupBy("shard").applyInArrow(store_stats, "shard long, seen array<long>").collect())
    word_seen = np.sum([r["seen"] for r in totals if r["shard"] >= 0] or [[0] * 5], axis=0)
    model.pair_discounts = _discounts(np.sum([r["seen"] for r in totals if r["shard"] < 0] or [[0] * 4], axis=0))
    model.word_discounts, model.pair_types = _discounts(word_seen[:4]), int(word_seen[4])
    met = np.array([word_seen[0], word_seen[1], model.words - word_seen[0] - word_seen[1]])
    model.spare = float(met @ model.word_discounts[1:]) / (model.words + 1) or 1.0
    return model


def token_scores(model: BigramModel, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of every token after the one before it, and its count in the training texts."""
    numbers = model.number(np.append(END, values))
    before, own = numbers[:-1], numbers[1:]
    counts = model.look_up("counts", numbers)
    stats = model.look_up("stats", numbers)
    types, after, context = stats[1:, 0], stats[:-1, 1:], counts[:-1]
    alone = np.maximum(types - model.word_discounts[np.minimum(types, 3)], 0) + model.spare
    alone = alone / max(model.pair_types, 1)
    pairs = np.zeros(len(own), np.int64)
    known = (context > 0) & (types > 0)
    pairs[known] = model.pair_counts(before[known], own[known])
    kept = np.maximum(pairs - model.pair_discounts[np.minimum(pairs, 3)], 0)
    chance = np.where(context > 0, (kept + after @ model.pair_discounts[1:] * alone) / np.maximum(context, 1), alone)
    return np.log10(chance), counts[1:]


def score_texts(docs: DataFrame, model: BigramModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row, from its whole text.

    A text's tokens are its words and one end.  ``score`` is the sum of their
    log10 probabilities; perplexity is ``10 ** (-score / n_tokens)``.
    ``n_known`` counts tokens of the training texts, ``base_score`` is the
    score under single-word counts with one added.  Null texts are empty;
    repeated rows get equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values, starts in _tokens(batches, 2000):
            logs, counts = token_scores(model, values)
            base = np.log10((counts + 1) / (model.tokens + model.words + 1))
            sums = [np.add.reduceat(x, starts[:-1]) for x in ((counts > 0).astype(np.int64), base, logs)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(starts)), *map(pa.array, sums)],
                                             names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.dtypes[0][1]}, n_tokens long, n_known long, base_score double, "
                                  "score double")
