"""Derived web-archive records: metadata and plain text linked to their responses."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .markup import links, plain_text, title

_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
RECORD_SCHEMA = ("warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
                 "content_type string, block_digest string, source_digest string, content_length long, block string")
_HEADERS = [("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
            ("WARC-Target-URI", "target_uri"), ("WARC-Date", "warc_date"), ("Content-Type", "content_type"),
            ("WARC-Block-Digest", "block_digest"), ("X-Source-Payload-Digest", "source_digest"),
            ("Content-Length", "content_length")]


def digest(data: bytes) -> str:
    """The digest form that web archives use: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[list[str], bytes]:
    """Header lines and body of a stored HTTP response; without a blank line, all is body."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return [], block
    return [x.strip() for x in head.decode("latin-1").split("\r\n")], body


def _header(headers: list[str], name: str) -> str:
    """The first value of a header in lower case, empty without one."""
    return next((x.partition(":")[2].strip().lower() for x in headers if x.lower().startswith(f"{name}:")), "")


def _charset(headers: list[str]) -> str:
    name = _header(headers, "content-type").partition("charset=")[2].split(";")[0].strip(' "\'')
    try:
        "".encode(name)
        return name
    except (LookupError, ValueError):
        return "utf-8"


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; a body that isn't in chunks stays as it is."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].partition(b";")[0].strip() if end > 0 else b""
        if not size or size.strip(b"0123456789abcdefABCDEF"):
            return body
        start, length = end + 2, int(size, 16)
        if length == 0:
            return b"".join(out)
        at = start + length + 2
        if body[at - 2:at] != b"\r\n":
            return body
        out.append(body[start:start + length])


def page_bytes(headers: list[str], body: bytes) -> bytes:
    """The page that a response carries: chunks joined and compression undone, as far as the data goes."""
    if "chunked" in _header(headers, "transfer-encoding"):
        body = _joined_chunks(body)
    if _header(headers, "content-encoding") in ("gzip", "x-gzip", "deflate"):
        try:
            return zlib.decompressobj(32 + zlib.MAX_WBITS).decompress(body)  # tells gzip and zlib data apart
        except zlib.error:
            return body
    return body


def _one_line(text: str) -> str:
    return " ".join(text.split())


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        out = []
        for source, uri, date, block, known in batch.itertuples(index=False, name=None):
            block = bytes(block) if block is not None else b""
            headers, body = split_response(block)
            html = page_bytes(headers, body).decode(_charset(headers), "replace")
            seen = known or digest(body)
            if not source:
                source = f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{uri} {date} {digest(block)}')}>"
            fields = [f"source-header: {_one_line(x)}" for x in headers]
            fields += [f"title: {title(html)}", *(f"outlink: {_one_line(x)}" for x in links(html))]
            for kind, form, text in (("metadata", "application/warc-fields", "\r\n".join(fields) + "\r\n"),
                                     ("conversion", "text/plain", plain_text(html))):
                data = text.encode("utf-8", "replace")
                own = f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{kind} {source}')}>"
                out.append((kind, own, source, uri, date, form, digest(data), seen, len(data),
                            data.decode("utf-8")))
        yield pd.DataFrame(out, columns=names)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every archived response: its metadata and its plain text.

    ``responses`` has ``record_id, target_uri, warc_date`` (text) and ``block``
    (binary: the HTTP response with headers), and may have ``payload_digest``.
    Both derived records refer to the response's id and carry its payload
    digest, as archived or else computed; the metadata record lists the HTTP
    headers, title and links.  Chunked and compressed pages are decoded.  Record ids follow from the response's
    id, so a task that runs again writes the same records.  A response without
    an id gets one from its address, date and content; a null block counts as
    empty; repeated responses give repeated records.
    """
    known = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    return responses.select(F.col("record_id").cast("string"), F.col("target_uri").cast("string"),
                            F.col("warc_date").cast("string"), "block", known.cast("string")).mapInPandas(_records, RECORD_SCHEMA)


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as web-archive files, one per partition."""
    lines = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{name}: "), F.translate(F.col(c).cast("string"), "\r\n", "  "),
                                                   F.lit("\r\n")))
             for name, c in _HEADERS]
    text = F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(x, F.lit("")) for x in lines], F.lit("\r\n"),
                    F.coalesce("block", F.lit("")))
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the files that ``write_archive`` wrote, splitting them between records."""
    raw = (spark.read.option("lineSep", "WARC/1.1\r\nWARC-Type: ").text(path)
           .where(F.length("value") > 0))
    value = F.concat(F.lit("WARC-Type: "), "value")
    head = F.substring_index(value, "\r\n\r\n", 1)
    fields = [F.nullif(F.regexp_extract(head, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit("")).alias(c)
              for name, c in _HEADERS]
    body = F.expr("substring(value, length(substring_index(value, '\\r\\n\\r\\n', 1)) + 5)")
    block = body.substr(F.lit(1), F.length(body) - 4).alias("block")
    return raw.select(*fields, block).withColumn("content_length", F.col("content_length").cast("long"))
