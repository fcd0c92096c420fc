"""Main text of web pages by wrappers inferred from the pages of a host.

A wrapper is a union-free regular expression over block elements and text
slots.  Each page's stream of elements is folded (repeats in a row become a
repeated group); the different streams of a host are aligned with one another,
and what only some of them have becomes an optional group.  Every page is then
matched against its host's wrapper.  Slots whose text never changes are
template text; a page's main text comes from the other slots that it fills.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .markup import blocks
from .sizes import broadcast_if_small

WRAPPER_BROADCAST_BYTES = 16 << 20
MAX_REPEAT = 12
MERGED_AT_ONCE = 64
ALIGNED_AT_ONCE = 1024

#: Elements and class, id or role words of page parts outside the main text.
SIDE_TAGS = frozenset("head nav header footer aside form button select dialog menu figcaption".split())
SIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    comentarios consent contentinfo cookie cookies disqus footer form header menu modal nav navbar navigation
    newsletter notice notices popup promo promoted related replies reply respond search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split())
MAIN_TAGS = frozenset(["article", "main"])
MAIN_WORDS = frozenset("""article articlebody content entry main maincontent post postbody story""".split())
#: Endings of words that tell a state of the article, such as comments-open.
STATES = frozenset("open closed enabled disabled free".split())
_WORD = re.compile(r"[a-z0-9]+")
SIDE, OTHER, ENCLOSED, MAIN = range(4)


def _is_side(element: str) -> bool:
    tag, _, names = element.partition(".")
    if SIDE_WORDS.isdisjoint(_WORD.findall(names)):
        return False
    if tag not in MAIN_TAGS:
        return True
    # articles carry their topic and state in such words; a reader's comment or an advert is called one outright
    words = names.split(".")
    parts = [_WORD.findall(x) or [""] for x in words]
    return MAIN_WORDS.isdisjoint(words) and any(x[0] in SIDE_WORDS and x[-1] not in STATES for x in parts)


def _is_main(element: str) -> bool:
    tag, _, names = element.partition(".")
    return tag in MAIN_TAGS or not MAIN_WORDS.isdisjoint(_WORD.findall(names))


@lru_cache(maxsize=1 << 14)
def _slot(path: tuple[str, ...]) -> tuple[str, int]:
    """A block's name in wrappers, where numbers in class and id words are alike, and its kind."""
    name = []
    for element in path:
        tag, dot, names = element.partition(".")
        name.append(tag + dot + re.sub(r"[0-9]+", "0", names).translate({40: "[", 41: "]"}))
    return "/".join(name), _kind(path)


def _kind(path: tuple[str, ...]) -> int:
    """Side part, main text, main text within an element with a side word, or none of these.

    Class words of ``html`` and ``body`` describe the page, not a part of it.
    A word such as ``has-sidebar`` on an element around the main text may do so too.
    Some sites put the whole page into one form, which then counts for nothing.
    """
    parts = [x for x in path if x.partition(".")[0] not in ("html", "body")]
    tags = [x.partition(".")[0] for x in parts]
    main = next((i for i, x in enumerate(parts) if _is_main(x) and not _is_side(x)), None)
    if main is not None and (tags[main] in MAIN_TAGS or tags[0] == "form"):
        around = [i for i in range(main) if tags[i] == "form"]
        parts, tags = ([x for i, x in enumerate(y) if i not in around] for y in (parts, tags))
        main -= len(around)
    if not SIDE_TAGS.isdisjoint(tags):
        return SIDE
    if any(map(_is_side, parts[main or 0:])):
        return SIDE
    if main is None:
        return OTHER
    return ENCLOSED if any(map(_is_side, parts[:main])) else MAIN


def fold(stream: list[str]) -> list[str]:
    """Replace groups that repeat in a row by one group marked ``(...)+``."""
    return _fold(stream)[0]


def _fold(stream: list[str]) -> tuple[list[str], list[int]]:
    """The folded stream, and how many elements of the page each of its groups covers."""
    sizes = [1] * len(stream)
    changed = True
    while changed:
        changed = False
        for width in range(1, MAX_REPEAT + 1):
            out: list[str] = []
            covered: list[int] = []
            at = 0
            while at < len(stream):
                group = stream[at:at + width]
                times = 1
                while len(group) == width and stream[at + times * width:at + (times + 1) * width] == group:
                    times += 1
                plain = group[0].removesuffix(")+").removeprefix("(") if width == 1 else ""
                if times > 1:
                    out.append(group[0] if width == 1 and group[0].endswith(")+") else f"({' '.join(group)})+")
                    covered.append(sum(sizes[at:at + times * width]))
                    at += times * width
                    changed = True
                elif width == 1 and out and out[-1] in (f"({plain})+", plain) and out[-1] != group[0]:
                    out[-1] = f"({plain})+"  # the group itself beside its repeats
                    covered[-1] += sizes[at]
                    at += 1
                    changed = True
                else:
                    out.append(stream[at])
                    covered.append(sizes[at])
                    at += 1
            stream, sizes = out, covered
    return stream, sizes


def _bare(group: str) -> str:
    return group[1:-2] if group.endswith(")?") else group


def _once(group: str) -> str:
    """The group without its marks for repeats and options."""
    group = _bare(group)
    return group[1:-2] if group.endswith(")+") else group


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper that also matches the stream or wrapper: mismatches become optional or repeated groups.

    It holds the groups of both in their order, so ``match`` finds a place for each.
    Long ones are aligned piece by piece, so the time grows with their length only.
    """
    longest = max(len(wrapper), len(stream))
    return [x for at in range(0, longest, ALIGNED_AT_ONCE)
            for x in _align(wrapper[at:at + ALIGNED_AT_ONCE], stream[at:at + ALIGNED_AT_ONCE])]


def _align(wrapper: list[str], stream: list[str]) -> list[str]:
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, [*map(_once, wrapper)], [*map(_once, stream)],
                                            autojunk=False).get_opcodes():
        if kind == "equal":
            for mine, theirs in zip(wrapper[a:b], stream[c:d]):
                merged = _bare(theirs) if _bare(theirs).endswith(")+") else _bare(mine)
                out.append(f"({merged})?" if mine.endswith(")?") or theirs.endswith(")?") else merged)
        else:
            out += [x if x.endswith(")?") else f"({x})?" for x in wrapper[a:b] + stream[c:d]]
    return out


@lru_cache(maxsize=256)
def _groups(wrapper: str) -> list[str]:
    return [*map(_once, wrapper.split("\n"))]


def match(wrapper: str, stream: list[str]) -> list[int]:
    """The wrapper's group that each group of a folded stream fills, the first possible one."""
    groups, found, at = _groups(wrapper), [], -1
    for group in stream:
        at = groups.index(_once(group), at + 1)
        found.append(at)
    return found


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _read(html: str | None) -> tuple[list[str], list[tuple[int, str, int, str]]]:
    """A page's folded stream, and its blocks: ``(group, slot name, kind, text)``."""
    found = [(*_slot(path), text) for path, text in blocks(html)]
    stream, sizes = _fold([name for name, _, _ in found])
    groups = [i for i, n in enumerate(sizes) for _ in range(n)]
    return stream, [(i, *block) for i, block in zip(groups, found)]


def _page_streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each page with text: its folded stream, and hashes of its text and of each slot that may be template."""
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"]):
            stream, found = _read(html)
            if not found:
                continue
            slots: dict[tuple[int, str], list[str]] = {}
            for group, name, kind, text in found:
                if kind == OTHER:
                    slots.setdefault((group, name), []).append(text)
            own = _digest("\n".join(text for _, _, kind, text in found if kind != SIDE))
            rows.append((host, "\n".join(stream), own,
                         [{"at": at, "name": name, "content": _digest("\n".join(x))} for (at, name), x in slots.items()]))
        yield pd.DataFrame(rows, columns=["host", "stream", "page", "slots"])


def _merge(key: tuple, streams: pd.DataFrame) -> pd.DataFrame:
    wrapper: list[str] | None = None
    for stream in sorted(streams["stream"], key=lambda x: (-len(x), x)):
        parts = stream.split("\n")
        wrapper = parts if wrapper is None else align(wrapper, parts)
    return pd.DataFrame({"host": [key[0]], "stream": ["\n".join(wrapper or [])]})


def _merge_all(shapes: DataFrame) -> DataFrame:
    """One wrapper for each host: blocks of its streams are merged first, then the blocks' wrappers."""
    while True:
        counts = shapes.groupBy("host").agg(F.ceil(F.count("*") / MERGED_AT_ONCE).alias("parts")).checkpoint()
        most = counts.agg(F.max("parts")).first()[0] or 1
        part = F.pmod(F.xxhash64("stream"), F.col("parts"))
        shapes = (shapes.join(broadcast_if_small(counts), "host").withColumn("part", part)
                  .groupBy("host", "part").applyInPandas(_merge, "host string, stream string").checkpoint())
        if most == 1:
            return shapes.select("host", F.col("stream").alias("wrapper"))


def _fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Name the slots of pages by their group in the wrapper."""
    for batch in batches:
        rows = []
        for host, stream, wrapper, page, slots in zip(*(batch[c] for c in ("host", "stream", "wrapper", "page", "slots"))):
            places = match(wrapper, stream.split("\n"))
            rows += [(host, page, f"{places[x['at']]} {x['name']}", x["content"]) for x in slots]
        yield pd.DataFrame(rows, columns=["host", "page", "slot", "content"])


def _with_wrapper(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    size = wrappers.agg(F.sum(F.length("wrapper") + F.length("host"))).first()[0] or 0
    return rows.join(F.broadcast(wrappers) if size <= WRAPPER_BROADCAST_BYTES else wrappers, "host", "left")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Wrapper and template slots of every host with text: ``host, wrapper, template``.

    ``pages`` has ``host`` and ``html``.  Equal streams of a host are merged
    once.  A slot is a block's name within a group of the wrapper; it holds
    template text if that is the same on all of three or more pages.  Pages
    with the same text apart from side parts count as one.
    """
    read = pages.select("host", "html").mapInPandas(
        _page_streams, "host string, stream string, page long, "
                       "slots array<struct<at: int, name: string, content: long>>").checkpoint()
    wrappers = _merge_all(read.select("host", "stream").distinct())
    filled = (_with_wrapper(read.where(F.size("slots") > 0), wrappers)
              .mapInPandas(_fill, "host string, page long, slot string, content long"))
    template = (filled.groupBy("host", "slot", "page").agg(F.min("content").alias("low"), F.max("content").alias("high"))
                .groupBy("host", "slot")
                .agg(F.count("*").alias("pages"), (F.min("low") == F.max("high")).alias("same"))
                .where("same and pages >= 3").groupBy("host").agg(F.collect_set("slot").alias("template")))
    return wrappers.join(template, "host", "left")


def main_text(html: str | None, wrapper: str, template: set[str]) -> str:
    """The page's text in main elements; if it has none, all that is neither side part nor template.

    A page that has nothing but template text keeps it.
    """
    stream, found = _read(html)
    main = [text for _, _, kind, text in found if kind == MAIN]
    if not main and found:
        places = match(wrapper, stream)
        main = [text for at, name, kind, text in found
                if kind == ENCLOSED or kind == OTHER and f"{places[at]} {name}" not in template]
    if not main:
        main = [text for _, _, kind, text in found if kind == OTHER]
    return "\n".join(main)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(html, wrapper, set() if template is None else set(template))
                 for html, wrapper, template in zip(batch["html"], batch["wrapper"], batch["template"])]
        out = batch[["page_id", "url"]].copy()
        out["text"] = texts
        out["n_chars"] = [len(x) for x in texts]
        yield out


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                      html: str = "html") -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Blocks are joined in page order by line breaks.  Null, empty and text-free
    pages give an empty text; pages without a URL share the wrapper of the
    empty host; each repeated row gets its own result.
    """
    host = F.coalesce(F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.col(html).alias("html"), host.alias("host"))
    wrappers = infer_wrappers(rows).checkpoint()
    kind = dict(rows.dtypes)["page_id"]
    return (_with_wrapper(rows, wrappers).select("page_id", "url", "html", "wrapper", "template")
            .mapInPandas(_extract, f"page_id {kind}, url string, text string, n_chars long"))
