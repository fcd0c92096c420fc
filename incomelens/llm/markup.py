"""Reading web pages as streams of tags and texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

_PIECE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:"[^"]*"|'[^']*'|[^'">])*+)>
      | <[!?/a-z][^>]*(?:>|\Z)
      | (?P<text>[^<]+|<)""", re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd
    label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OPEN = frozenset("p li dt dd tr td th option thead tbody tfoot colgroup".split())


def pieces(html: str | None) -> Iterator[tuple[str, str, str]]:
    """``(kind, name, value)`` of each part of a page, in page order.

    ``open`` carries the tag and its class, id and role words, ``close`` the
    tag, ``text`` the decoded characters.  Comments, scripts, styles and
    declarations are left out, unclosed ones up to the end of the page.
    """
    for m in _PIECE.finditer(html or ""):
        text = m["text"]
        if text is not None:
            yield "text", "", unescape(text) if "&" in text else text
        elif m["tag"]:
            tag = m["tag"].lower()
            if m["end"]:
                yield "close", tag, ""
            else:
                attrs = m["attrs"]
                names = " ".join("".join(x) for x in _NAMES.findall(attrs)) if "=" in attrs else ""
                yield "open", tag, names.lower()


def blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """``(path, text)`` of every text block of a page, in page order.

    The path lists the open block elements as ``tag`` or ``tag.names``.
    Inline elements don't break a block; white space in it becomes one space.
    Elements whose end tag may be omitted never contain one another.
    """
    path: list[tuple[str, str]] = []
    text: list[str] = []

    def flush():
        joined = " ".join("".join(text).split())
        text.clear()
        return joined

    for kind, tag, value in pieces(html):
        if kind == "text":
            text.append(value)
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if found := flush():
            yield tuple(x[1] for x in path), found
        if kind == "close":
            at = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if at is not None:
                del path[at:]
        elif tag not in VOID:
            if tag in LEFT_OPEN and path and path[-1][0] in LEFT_OPEN:
                path.pop()
            path.append((tag, f"{tag}.{'.'.join(value.split())}" if value else tag))
    if found := flush():
        yield tuple(x[1] for x in path), found


def plain_text(html: str | None) -> str:
    """All visible text of a page, one line per block, without its head."""
    return "\n".join(text for path, text in blocks(html)
                     if not any(x.partition(".")[0] == "head" for x in path))


def title(html: str | None) -> str:
    """The page's title, empty if it has none."""
    return next((text for path, text in blocks(html) if path and path[-1].startswith("title")), "")


def links(html: str | None) -> list[str]:
    """Targets of the page's links, in page order."""
    found = re.findall(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", html or "", re.I)
    return [unescape("".join(x)) for x in found]
