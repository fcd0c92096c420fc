"""Personal data in texts by weak supervision.

Strict patterns give the base spans.  Looser patterns propose further spans.
Several labelers (strict pattern, word lists, number ranges, context) vote on
all of them; expectation-maximisation estimates how reliable each labeler is;
a classifier trained on the resulting probabilities decides on the proposals.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
ACCEPT_FROM = 0.9
CONTEXT_CHARS = 48

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Proposals: numbers with other separators, without a country code or beside other numbers.
#: The first digit stands before the look behind it, which lets the search skip from digit to digit.
_LOOSE = {
    "ip": re.compile(r"[0-9](?<![\w.].)[0-9]{0,2}(?:(?: ?[(\[{] ?(?:\.|dot) ?[)\]}] ?| \. )[0-9]{1,3}){3}(?!\w)"),
    "card": re.compile(r"[0-9](?<![\w.+-].)[0-9]{3}(?:[ ._/-]?[0-9]{4}){2}[ ._/-]?[0-9]{1,7}(?!\w)"),
    "phone": re.compile(r"[0-9(](?<![\w+.,-].)[0-9]{1,6}\)?(?:[ ./-]{1,2}[0-9]{2,8}){1,4}(?![\w-])"),
}
#: Addresses that are spelt out or guarded, such as ``name (at) site dot org``, are read from their ``at`` both ways.
_AT_WORD = re.compile(r"[@aA](?<=[ (\[{].)(?:(?<=@)|[tT]|[rR][rR][oO][bB][aA])(?=[ )\]}])")
_NAME_BEFORE = re.compile(r"(?<![\w.])[\w.+-]{1,64} ?[(\[{]? ?\Z")
_SPELT_DOMAIN = re.compile(r" ?[)\]}]? ?[\w-]{1,63}"
                           r"(?:(?: ?[(\[{] ?(?:dot|punto|point|punkt|\.) ?[)\]}] ?| (?:dot|punto|point|punkt) |\.)"
                           r"[A-Za-z0-9-]{2,63}){1,4}", re.I)
_SPELT = re.compile(r"[@(\[{]| (?:dot|punto|point|punkt) ", re.I)

#: Words near personal data in English, German, French and Spanish, by kind.
CONTEXT = {
    "email": "mail email e-mail contact kontakt courriel correo write schreiben",
    "ip": "ip address adresse host server client login",
    "card": "card karte carte tarjeta credit visa mastercard payment iban",
    "phone": "phone tel telefon téléphone teléfono mobile handy call fax whatsapp",
}
_CONTEXT = {kind: re.compile(rf"\b(?:{'|'.join(map(re.escape, words.split()))})\b", re.I)
            for kind, words in CONTEXT.items()}
#: Endings of mail domains: general ones, then those of countries.
DOMAIN_ENDINGS = frozenset("""app biz cloud com dev edu email gov info int mil name net online org pro shop site xyz
    ae ar at au be bg bo br by ca ch cl cn co cr cy cz de dk do ec ee eg es eu fi fr gr gt hk hn hr hu id ie il in io ir
    is it jp ke kr kz li lt lu lv ma me mt mx my ng ni nl no nz pa pe ph pk pl pt py ro rs ru sa se sg si sk sv th tn tr
    tv tw ua uk us uy ve vn za""".split())
#: Country calling codes.
CALLING_CODES = frozenset("""1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62
    63 64 65 66 81 82 84 86 90 91 92 93 94 95 98 212 213 216 218 220 221 225 233 234 237 254 255 256 351 352 353 354 355
    356 357 358 359 370 371 372 373 374 375 376 377 380 381 382 383 385 386 387 389 420 421 423 501 502 503 504 505 506
    507 509 591 593 595 598 852 853 855 856 880 886 960 961 962 963 964 965 966 967 968 970 971 972 973 974 975 976 977
    992 993 994 995 996 998""".split())


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def _is_address(parts: list[str]) -> bool:
    """Whether all parts are at most 255, however many zeros they begin with."""
    short = [p.lstrip("0") or "0" for p in parts]
    return all(len(p) <= 3 and int(p) <= 255 for p in short)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, place of the kind, end)`` of the strict matches, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if _is_address(m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _listed(kind: str, span: str) -> int:
    """Vote of the word and number lists: 1 typical, -1 unlikely, 0 no opinion."""
    digits = re.sub(r"\D", "", span)
    if kind == "email":
        return 1 if re.findall("[a-z0-9]+", span.lower())[-1] in DOMAIN_ENDINGS else -1
    if kind == "ip":
        return -1 if re.match(r"(?:0|10|127|255)\.|192\.168\.|169\.254\.", span) else 1
    if kind == "card":
        return 1 if re.match(r"4|5[1-5]|2[2-7]|3[47]|6(?:011|5)", digits) else 0
    if re.fullmatch(r"(?:19|20)\d\d[ .-]\d\d[ .-]\d\d(?:[ .-]\d+)*|\d\d[ .-]\d\d[ .-](?:19|20)\d\d", span):
        return -1  # a date
    if span[0] == "+" or digits.startswith("00"):
        number = digits.removeprefix("00")
        return 1 if any(number[:n] in CALLING_CODES for n in (1, 2, 3)) else -1
    return 0


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the looser patterns, by kind and start."""
    for at in _AT_WORD.finditer(text):
        domain = _SPELT_DOMAIN.match(text, at.end())
        name = domain and _NAME_BEFORE.search(text[max(0, at.start() - 70):at.start()])
        if name:
            yield "email", at.start() - len(name[0]), domain.end()
    for kind, pattern in _LOOSE.items():
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _well_formed(kind: str, span: str) -> int:
    """Vote of the rules of form: check digit, number of digits, size of an address's parts, a sign for ``at``."""
    if kind == "email":
        return 1 if _SPELT.search(span) else -1
    digits = re.findall("[0-9]+", span)
    if kind == "ip":
        return 1 if _is_address(digits) else -1
    number = "".join(digits)
    if kind == "card":
        return 1 if 12 <= len(number) <= 19 and luhn(number) else -1
    return 1 if 9 <= len(number) <= 15 else -1


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> tuple[str, str]:
    """The labelers' votes on a span and the features that the classifier sees.

    The votes are ``+``, ``-`` or ``0``, one letter each: strict pattern, lists,
    context words, free-standing, well formed.
    """
    span = text[start:end]
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + 16]
    near = bool(_CONTEXT[kind].search(before))
    glued = before[-1:].isalnum() or after[:1].isalnum()
    listed, right = _listed(kind, span), _well_formed(kind, span)
    cast = "+" if strict else "0", "0+-"[listed], "+" if near else "0", "-" if glued else "+", "0+-"[right]
    length = sum(map(str.isdigit, span)) if kind != "email" else span.count(".")
    parts = len(re.findall(r"[ .()-]+", span))
    features = f"{kind} near{int(near)} glued{int(glued)} {kind}-length{min(length, 20)} " \
               f"{kind}-parts{min(parts, 6)} {kind}-list{listed} {kind}-right{right} plus{int(span[0] == '+')} at{int('@' in span)}"
    return "".join(cast), features


def find_spans(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[str, int, int, bool, str, str]]]:
    """Base spans, and all spans to vote on with their votes and features."""
    base = base_spans(text)
    spans = [(KINDS[k], a, b, True) for a, k, b in base]
    kind, taken, at = "", [], 0
    for proposal in _proposals(text):
        if proposal[0] != kind:  # a kind's proposals keep clear of all spans found before
            kind, taken, at = proposal[0], sorted((a, b) for _, a, b, _ in spans), 0
        _, start, end = proposal
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            spans.append((kind, start, end, False))
    return base, [(*x, *votes(text, *x)) for x in spans]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            base, spans = find_spans(text or "")
            line = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in base)
            out.append((doc, *(sum(k == i for _, k, _ in base) for i in range(len(KINDS))),
                        hashlib.sha256(line.encode()).hexdigest(), spans))
        yield pd.DataFrame(out, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "found"])


def estimate_reliability(patterns: pd.DataFrame, rounds: int = 50) -> pd.Series:
    """Probability that a span is personal data, by ``kind`` and ``votes``.

    ``patterns`` has the number of spans (``n``) of each kind and vote pattern,
    so its size doesn't grow with the texts.  Expectation-maximisation
    alternates between the spans' probabilities and how often each labeler
    casts each vote on personal data and on other text.
    """
    n = patterns["n"].to_numpy(float)
    letters = np.array([[c for c in v] for v in patterns["votes"]]).reshape(len(patterns), -1)
    signs = (letters == "+").sum(1) - 2 * (letters == "-").sum(1)
    p = np.clip(0.5 + 0.25 * (signs - 1), 0.05, 0.95)
    for _ in range(rounds):
        share = (n @ p + 1) / (n.sum() + 2)
        yes, no = np.log(share), np.log(1 - share)
        odds = np.full(len(n), yes - no)
        for j in range(letters.shape[1]):
            for vote in "+-0":
                cast = letters[:, j] == vote
                odds[cast] += np.log((n[cast] @ p[cast] + 1) / (n @ p + 3))
                odds[cast] -= np.log((n[cast] @ (1 - p[cast]) + 1) / (n @ (1 - p) + 3))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return pd.Series(p, index=pd.MultiIndex.from_frame(patterns[["kind", "votes"]]))


def train_classifier(examples: pd.DataFrame, rounds: int = 300, penalty: float = 1e-3) -> dict[str, float]:
    """Logistic regression on span features; ``examples`` has features, n and p."""
    names = sorted({w for x in examples["features"] for w in x.split()})
    place = {w: i for i, w in enumerate(names)}
    x = np.zeros((len(examples), len(names)))
    for i, words in enumerate(examples["features"]):
        x[i, [place[w] for w in words.split()]] = 1
    n, p = examples["n"].to_numpy(float), examples["p"].to_numpy(float)
    weights = np.zeros(len(names))
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (n * (p - guess)) / max(n.sum(), 1) - penalty * weights
        weights += 4 * gradient
    return dict(zip(names, weights.tolist()))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` per row.

    The counts and the digest cover the base spans.  ``spans`` lists base spans
    and accepted proposals as ``kind:start:end`` (code points, end exclusive)
    by start and kind.  Null and empty texts have no spans; repeated rows get
    equal results.  The vote patterns and feature sets are counted over all
    texts in Spark; only those counts reach the driver.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    span = "struct<kind:string,start:int,end:int,strict:boolean,votes:string,features:string>"
    scanned = rows.mapInPandas(_scan, f"doc_id {rows.dtypes[0][1]}, " + "".join(f"n_{k} long, " for k in KINDS)
                               + f"base_sha256 string, found array<{span}>").checkpoint()
    counted = (scanned.select(F.inline("found")).groupBy("kind", "votes", "features")
               .agg(F.count("*").alias("n")).toPandas())
    accepted: list[str] = []
    if len(counted):
        p = estimate_reliability(counted.groupby(["kind", "votes"], as_index=False)["n"].sum())
        counted["p"] = p.loc[list(zip(counted["kind"], counted["votes"]))].to_numpy()
        weights = train_classifier(counted)
        final = {x: 1 / (1 + np.exp(-sum(weights[w] for w in x.split()))) for x in counted["features"]}
        accepted = sorted(x for x, chance in final.items() if chance >= ACCEPT_FROM)
    names = F.array(*map(F.lit, KINDS))
    kept = F.filter("found", lambda s: s["strict"] | F.array_contains(F.lit(accepted).cast("array<string>"), s["features"]))
    ordered = F.array_sort(F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(names, s["kind"]).alias("kind"), s["end"].alias("end"))))
    joined = F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"].cast("int")), s["start"], s["end"])), ",")
    return scanned.select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", joined.alias("spans"))
