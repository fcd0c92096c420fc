"""Neighbour search, language-model scores, personal data, pages and archives on made-up input."""

import gzip
import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from incomelens.llm import neighbours
from incomelens.llm.bigram_model import END, _pair_rows, fit_bigram_model, score_texts, token_scores
from incomelens.llm.hashing import word_hashes
from incomelens.llm.neighbours import nearest_neighbours
from incomelens.llm.markup import plain_text
from incomelens.llm.personal_data import estimate_reliability, find_personal_data
from incomelens.llm.warc import derive_records, digest, page_bytes, read_archive, write_archive
from incomelens.llm.wrappers import align, extract_main_text, fold, match


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 24))
    vectors = centres[rng.integers(0, 30, 6000)] + 0.6 * rng.normal(size=(6000, 24))
    vectors = vectors.astype(np.float32).astype(float)
    vectors[100:400] = vectors[100]  # made-up copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [math.nan] + [1.0] * 23), (9003, [None] + [1.0] * 23),
           (9004, [math.inf] + [1.0] * 23), (9005, []), (9006, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, rank int")
    got = defaultdict(list)
    for r in nearest_neighbours(df, df.where(F.col("vec_id") % 50 == 0), shard_rows=2500).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 6000, 50):
        score = unit @ unit[q]
        score[q] = -9
        best = sorted(range(6000), key=lambda i: (-round(score[i], 12), i))[:5]
        found = sorted(got[q])
        assert [x[0] for x in found] == [1, 2, 3, 4, 5]
        assert all(abs(x[2] - score[x[1]]) < 1e-9 for x in found)
        hits += len({x[1] for x in found} & set(best))
    assert hits >= 0.95 * 600
    assert [x[1] for x in sorted(got[200])] == [100, 101, 102, 103, 104]
    assert set(got) == set(range(0, 6000, 50))
    assert nearest_neighbours(df.limit(0), df.limit(0)).collect() == []


def test_neighbours_do_not_depend_on_how_shards_and_queries_are_grouped(spark, monkeypatch):
    rows = np.random.default_rng(3).normal(size=(900, 8)).tolist()
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    search = lambda: nearest_neighbours(df, df.where("vec_id % 9 = 0"), shard_rows=100).orderBy("query_id", "rank").collect()
    whole = search()
    for name, value in (("QUERY_BLOCK", 30), ("SHARD_GROUPS", 2), ("SHARDS_AT_ONCE", 4)):
        monkeypatch.setattr(neighbours, name, value)
    assert len(whole) == 500 and search() == whole


def test_equally_near_vectors_come_by_their_id(spark):
    # made-up vectors: all but the query have the same cosine with it, some of them in the same direction
    side = lambda i, size: [size] + [size if j == i else 0.0 for j in range(1, 12)]
    rows = [(0, [1.0] + [0.0] * 11)] + [(i, side(1 + i * 7 % 11, 1.0 + i % 3)) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for shard_rows in (4096, 5):
        got = nearest_neighbours(df, df.where("vec_id = 0"), shard_rows=shard_rows).collect()
        assert sorted((r["rank"], r.vec_id) for r in got) == [(i, i) for i in range(1, 6)]


def test_bigram_scores_match_the_formula(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(40)], k=rng.randint(1, 30))) for _ in range(200)]
    train = [*texts[:150], None, "", "A a\tA"]
    model = fit_bigram_model(spark.createDataFrame([(t,) for t in train], "text string").repartition(3))
    tokens = lambda t: [*(t or "").lower().split(), "</s>"]
    pairs = Counter(p for t in train for p in zip(["</s>", *tokens(t)], tokens(t)))
    single = Counter(w for t in train for w in tokens(t))
    before = Counter(w for _, w in pairs)

    def discounts(values):
        n = Counter(values)
        y = n[1] / (n[1] + 2 * n[2])
        return [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3] if n[3] else 1.5]

    d2 = [0, *(min(max(d, .05), i + .95) for i, d in enumerate(discounts(pairs.values())[1:]))]
    d1 = model.word_discounts
    spare = sum(d1[min(n, 3)] for n in before.values()) / (len(single) + 1)

    def chance(v, w):
        alone = (max(before[w] - d1[min(before[w], 3)], 0) + spare) / len(pairs)
        if not single[v]:
            return alone
        left = sum(d2[min(n, 3)] for (a, _), n in pairs.items() if a == v)
        return (max(pairs[v, w] - d2[min(pairs[v, w], 3)], 0) + left * alone) / single[v]

    for v in ("w0", "w7", "</s>", "unseen"):
        assert abs(sum(chance(v, w) for w in [*single, "unknown"]) - 1) < 1e-9
    asked = [*texts[140:], "w0 unseen w1", None]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(
        list(enumerate(asked)), "doc_id long, text string"), model).collect()}
    total = sum(single.values())
    for i, text in enumerate(asked):
        want = sum(math.log10(chance(v, w)) for v, w in zip(["</s>", *tokens(text)], tokens(text)))
        base = sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in tokens(text))
        assert math.isclose(got[i].score, want, rel_tol=1e-9) and math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens(text)), sum(w in single for w in tokens(text)))
    nothing = fit_bigram_model(spark.createDataFrame([], "text string"))
    assert np.isfinite(token_scores(nothing, np.append(word_hashes("a b"), END))[0]).all()


def test_a_frequent_pair_travels_once_with_its_count(spark):
    model = fit_bigram_model(spark.createDataFrame([("a a a",)], "text string"))
    packed = _pair_rows(model, word_hashes("a " * 1000)).to_pydict()
    assert sum(map(len, packed["a"])) == 2 * 8
    assert sorted(n for x in packed["b"] for n in np.frombuffer(x, np.uint32).tolist()) == [1, 999]


def plain_spans(text):
    """The strict patterns by one plain search each."""
    out = []
    for place, (kind, pattern) in enumerate([
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            check = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and not check or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
    return [x[2] for x in sorted(out)]


def test_personal_data_keeps_every_strict_match(spark):
    rng = random.Random(9)
    # made-up addresses and numbers, and noise of the same characters
    texts = ["mail éa.b@c-d.example.org or 10.0.0.1 and 4111 1111 1111 1111, call +1 (555) 010-9999", None, "", "@", "a@b@c.de.f",
             "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "x@-.-@y.z", "9" * 3000, "a" * 50_000 + "@", "write to jo (at) site (dot) org"]
    texts += ["".join(rng.choices("ab@.+-% 0123456789()", k=120)) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("found", F.lit(1))
    for r in find_personal_data(df).collect():
        base = plain_spans(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x.startswith(k) for x in base)
                                                           for k in ("email", "ip", "card", "phone")]
        assert set(base) <= set(r.spans.split(",")) | {""}
    assert find_personal_data(df.limit(0)).collect() == []


def test_proposals_are_accepted_by_how_reliable_their_signs_are(spark):
    # made-up addresses and numbers
    texts = [f"write to a{i}.b@mail.example.com now" for i in range(60)] + [f"server 10.{i}.0.1 is up" for i in range(60)]
    texts += ["pay 4111 1111 1111 1111 today"] * 40 + [f"call +49 170 1234{i:03} please" for i in range(60)]
    texts += [f"on 20{i:02}-10-12 we met" for i in range(20)] + [f"number 12345678901234{i:02} of" for i in range(30)]
    odd = {"write to jo (at) site (dot) org": "email:9:31", "call 0049 170 1234567 please": "phone:5:21",
           "card 4111.1111.1111.1111 x": "card:5:24", "host 10[.]1[.]2[.]3 y": "ip:5:19",
           "on 2024-10-12 we met": "", "look at example.com for it": "", "ip 10[.]1[.]2[.]999 y": "",
           "number 1234567890123499 of": ""}
    df = spark.createDataFrame(list(enumerate([*odd, *texts])), "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(df).collect()}
    assert {text: got[i].spans for i, text in enumerate(odd)} == odd
    assert all(got[i].n_email + got[i].n_ip + got[i].n_card + got[i].n_phone == 0 for i in range(len(odd)))


def test_reliabilities_follow_the_labelers_that_agree():
    # made-up votes: the first two labelers agree, the third one votes at random
    patterns = pd.DataFrame([("card", a + a + c, n) for a, n in (("+", 100), ("-", 300)) for c in "+-"]
                            + [("card", "+-+", 4), ("card", "-+-", 4)], columns=["kind", "votes", "n"])
    p = estimate_reliability(patterns)
    assert min(p["card", "+++"], p["card", "++-"]) > 0.95 and max(p["card", "--+"], p["card", "---"]) < 0.05


PAGE = """<!DOCTYPE html><html><head><title>t{n}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a?x=1&amp;y">menu {n}</a></li></ul></nav><div class="ad">buy {n}</div>{notice}
<article><h1>Head {n}</h1><p><b>First&nbsp;&amp;   one<br><p>Second <i>par</i>t {n}.</p>{more}</article>
<section id="comments"><p>comment {n}</p></section><form><p>form</p></form><footer>foot</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = [(n, f"https://a.example/{n}", PAGE.format(n=n, notice="<div class='cookie-notice'>ok</div>" * (n % 2),
                                                      more="<p>More.</p>" * n)) for n in range(6)]
    plain = "<div><p>Same line</p></div><section><p>Own text {}</p></section>"
    pages += [(10 + n, "http://b.example", plain.format(n)) for n in range(4)]
    pages += [(20, None, None), (21, "nowhere", ""), (22, None, "just text &lt;b&gt;"), (23, "http://c.example", "<p>open <script>x")]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, host int")
    got = {r.page_id: r for r in extract_main_text(df).collect()}
    for n in range(6):
        assert got[n].text == "\n".join([f"Head {n}", "First & one", f"Second part {n}.", *["More."] * n])
    assert [got[10 + n].text for n in range(4)] == [f"Own text {n}" for n in range(4)]
    assert [got[i].text for i in (20, 21, 22, 23)] == ["", "", "just text <b>", "open"]
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert extract_main_text(df.limit(0)).collect() == []


def test_wrappers_get_repeats_and_options():
    assert fold(["h", "p", "p", "p", "f"]) == ["h", "(p)+", "f"]
    assert fold(["a", "b", "a", "b", "c"]) == ["(a b)+", "c"]
    assert align(["h", "p", "f"], ["h", "(p)+", "x", "f"]) == ["h", "(p)+", "(x)?", "f"]
    assert align(["h", "(x)?", "f"], ["h", "f"]) == ["h", "(x)?", "f"]


def test_wrappers_place_every_page_they_were_merged_from():
    rng = random.Random(1)
    pages = [fold(rng.choices("abcde", k=rng.randint(1, 12))) for _ in range(60)]
    halves = []
    for part in (pages[:30], pages[30:]):
        wrapper = part[0]
        for page in part[1:]:
            wrapper = align(wrapper, page)
        halves.append(wrapper)
    wrapper = "\n".join(align(*halves))
    for page in pages:
        places = match(wrapper, page)
        assert len(places) == len(page) and places == sorted(set(places))


def test_template_text_is_told_by_its_place_in_the_wrapper(spark):
    # both paragraphs have the same path; only the wrapper tells the first from the one after the table
    html = "<div><p>All rights reserved</p><table><tr><td>Cell {0}</td></tr></table><p>Own text {0}</p></div>"
    pages = [(n, "http://a.example", html.format(n)) for n in range(4)]
    # more shapes than are merged at once
    pages += [(100 + n, "http://b.example", "<p>Same</p>" + "".join(f"<{t}>x{n}</{t}>" for t in f"{n:b}".replace(
        "0", "u").replace("1", "v").translate({117: "h1 ", 118: "h2 "}).split())) for n in range(1, 150)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert [got[n] for n in range(4)] == [f"Cell {n}\nOwn text {n}" for n in range(4)]
    assert all(set(got[100 + n].split("\n")) == {f"x{n}"} for n in range(1, 150))


def test_no_page_loses_its_text_to_other_pages_or_to_class_words(spark):
    article = "<nav>menu</nav><article><p>Article {}</p></article>"
    side = "<div class='comments'><p>reply</p></div>"
    pages = {
        1: ("http://a.example", article.format(1)), 2: ("http://a.example", "<div><p>No article here</p></div>" + side),
        3: (None, article.format(3)), 4: (None, "<p>No address</p>"),
        **{n: ("http://copies.example", "<h1>Title</h1><p>Copied text</p>") for n in range(10, 14)},
        20: ("http://b.example", "<html class='no-comments'><body class='has-sidebar'><p>Plain</p></body></html>"),
        21: ("http://c.example", "<body class='has-sidebar'>" + article.format(21) + side),
        22: ("http://d.example", "<div class='content has-sidebar'>" + article.format(22) + side + "</div>"),
        23: ("http://e.example", "<div class='layout sidebar'><div class='content'><p>Inner</p></div></div>"),
        24: ("http://f.example", article.format(24).replace("<article>", "<article class='post comments-open'>")),
        25: ("http://g.example", article.format(25).replace("<article>", "<article class='post category-social'>")),
        26: ("http://h.example", "<form id='page'>" + article.format(26) + "</form>"),
        27: ("http://i.example", article.format(27) + "<article class='comment-body'><p>reply</p></article>"
             "<article class='comment'><form><p>send</p></form></article>")}
    df = spark.createDataFrame([(n, *x) for n, x in pages.items()], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert got == {1: "Article 1", 2: "No article here", 3: "Article 3", 4: "No address",
                   **{n: "Title\nCopied text" for n in range(10, 14)},
                   20: "Plain", 21: "Article 21", 22: "Article 22", 23: "Inner",
                   **{n: f"Article {n}" for n in range(24, 28)}}


def test_very_long_pages_are_aligned_in_seconds():
    rng = random.Random(2)
    pages = [fold(rng.choices("abcde", k=20_000)) for _ in range(2)]
    began = time.monotonic()
    wrapper = "\n".join(align(*pages))
    assert all(len(match(wrapper, page)) == len(page) for page in pages)
    assert time.monotonic() - began < 20


def test_plain_text_leaves_out_the_head():
    assert plain_text("<html><head id='top'><title>Title</title></head><body><p>Text</p></body></html>") == "Text"


def test_archive_records_link_to_their_response_and_survive_a_round_trip(spark, tmp_path):
    body = "<title>Tïtle</title><p>One</p><p>two &amp; three</p><a href='/x'>link</a>".encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nServer: s\r\n\r\n" + body
    rows = [("<urn:r:1>", "http://a.example/", "2024-01-01T00:00:00Z", bytearray(block)), ("<urn:r:2>", None, None, None),
            (None, "http://b.example/", "2024-01-01T00:00:00Z", bytearray(b"no header \xff"))]
    made = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary"))
    got = made.collect()
    assert len(got) == 6 and len({r.record_id for r in got}) == 6
    meta, text = (next(r for r in got if r.refers_to == "<urn:r:1>" and r.warc_type == kind) for kind in ("metadata", "conversion"))
    assert text.block == "Tïtle\nOne\ntwo & three\nlink"
    assert "source-header: Server: s" in meta.block and "outlink: /x" in meta.block and "title: Tïtle" in meta.block
    assert meta.source_digest == text.source_digest == digest(body) and text.block_digest == digest(text.block.encode())
    write_archive(made, str(tmp_path / "out"))
    again = read_archive(spark, str(tmp_path / "out"))
    by_id = lambda found: sorted((tuple(r) for r in found), key=lambda r: r[1])
    assert by_id(again.select(made.columns).collect()) == by_id(got)


def test_compressed_and_chunked_responses(spark):
    page = "<head><title>T</title></head><p>Tëxt</p>".encode()
    packed = gzip.compress(page)
    chunks = b"5;x=1\r\n" + packed[:5] + b"\r\n" + f"{len(packed) - 5:x}".encode() + b"\r\n" + packed[5:] + b"\r\n0\r\n\r\n"
    coded, chunked = "Content-Encoding: gzip", "Transfer-Encoding: chunked"
    assert page_bytes([coded, chunked], chunks) == page_bytes([coded], packed) == page
    assert page_bytes([coded, chunked], page) == page_bytes([chunked], b"") + page  # already decoded by the crawler
    head = f"HTTP/1.1 200 OK\r\n{coded}\r\n{chunked}\r\n\r\n".encode()
    rows = [("<urn:r:1>", None, None, bytearray(head + chunks), "sha1:GIVEN", "x")] * 2
    df = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary, "
                                     "payload_digest string, warc_type string")
    got = derive_records(df).collect()
    assert [r.block for r in got if r.warc_type == "conversion"] == ["Tëxt"] * 2
    assert {r.source_digest for r in got} == {"sha1:GIVEN"} and len(got) == 4
    assert derive_records(df.limit(0)).collect() == []
