"""Exact Jaccard self-join of documents on word 5-grams.

The join works on sets of hashed shingles and narrows the candidates in steps
that never lose a link:

1. documents with equal sets are one class;
2. a class goes on only if enough of its shingles occur in other classes;
3. classes that share a minimum hash are compared with the most typical of
   them, which joins most near copies cheaply into components;
4. a class goes on only if 80 % of its shingles occur in other components;
5. the rest meets in a token-group matrix: similar classes form groups, each
   group stores the union of its shingles, the overlap of a query with the
   union bounds every similarity in the group, and only groups whose bound
   qualifies are opened and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .hashing import mix, shingle_set
from .packed import PACKED, bucket_count, pack, shared_key_counts
from .sizes import broadcast_if_small, short_lived_shuffles

GROUP_ROWS = 128
GROUP_BYTES = 1 << 20
MIN_HASHES = 4
SETS = "set_id long, typical double, shingles binary, min_hashes array<long>"


def least_overlap(n: int) -> int:
    """Shingles that a set of ``n`` must share with another to reach similarity 0.8."""
    return -(-4 * n // 5)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two ascending sets reach a Jaccard similarity of 0.8."""
    if 5 * min(len(a), len(b)) < 4 * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 5 * both >= 4 * (len(a) + len(b) - both) > 0


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            yield part, part.column("text").to_pylist()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in _texts(batches):
        sets = [shingle_set(x) for x in texts]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
             pa.array([_set_id(x) if len(x) else None for x in sets], pa.int64())],
            names=["doc_id", "n_shingles", "set_id"])


def _pack_prefixes(buckets: int):
    """Pack the lowest shingles of each set: enough that similar sets share a known number of them."""
    def prefixes(batches):
        met: set[int] = set()  # copies within a task travel once
        for _, texts in _texts(batches):
            for text in texts:
                shingles = shingle_set(text)
                if len(shingles) and (own := _set_id(shingles)) not in met:
                    met.add(own)
                    n = len(shingles)
                    yield shingles[:n - least_overlap(n) + -(-n // 5)], own, own

    return lambda batches: pack(prefixes(batches), buckets)


def _load_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in _texts(batches):
        sets = [shingle_set(x) for x in texts]
        lowest = [[int(mix(x ^ np.uint64(0x9E3779B9 * (i + 1))).min().astype(np.int64)) for i in range(MIN_HASHES)]
                  if len(x) else [] for x in sets]
        loaded = pa.RecordBatch.from_arrays(
            [part.column("set_id"), part.column("typical"), pa.array([x.tobytes() for x in sets], pa.binary()),
             pa.array(lowest, pa.list_(pa.int64()))], names=["set_id", "typical", "shingles", "min_hashes"])
        # another text under a repeated document id is not the set asked for
        yield loaded.filter(pa.array([_set_id(x) == i.as_py() for x, i in zip(sets, part.column("set_id"))], pa.bool_()))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = [similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))
                 for a, b in zip(batch["a_shingles"], batch["b_shingles"])]
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _open_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sets of the smaller group with the other: first the bound, then the members."""
    for batch in batches:
        links: list[tuple[int, int]] = []
        for groups in zip(batch["one"], batch["other"]):
            links += _group_links(*sorted(map(_members, groups), key=lambda x: len(x[0])))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)],
                                         names=["a", "b"])


def _members(group: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    ids, labels, shingles = group.values.flatten()
    return ids.to_numpy(), labels.to_numpy(), [np.frombuffer(x.as_buffer(), np.uint64) for x in shingles]


def _group_links(asking: tuple, asked: tuple) -> Iterator[tuple[int, int]]:
    """One link for each two components that have similar sets in the two groups."""
    ids, labels, sets = asked
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    union, place = np.unique(np.concatenate(sets), return_inverse=True)
    linked = set()
    for own_id, own_label, query in zip(*asking):
        at = np.minimum(np.searchsorted(union, query), len(union) - 1)
        met = np.zeros(len(union), bool)
        met[at[union[at] == query]] = True
        if met.sum() < least_overlap(len(query)):
            continue
        both = np.bincount(owner[met[place]], minlength=len(sets))
        for i in np.flatnonzero((5 * both >= 4 * (len(query) + sizes - both)) & (labels != own_label)):
            pair = frozenset((own_label, labels[i]))
            if pair not in linked:
                linked.add(pair)
                yield int(own_id), int(ids[i])


def _pivot_links(sets: DataFrame) -> DataFrame:
    """Links of each set to the most typical set with the same minimum hash, if similar.

    An unchanged text shares all its shingles with its changed copies, a
    changed copy doesn't, so the larger the shared part, the more typical.
    """
    keyed = sets.select("set_id", "typical", F.posexplode("min_hashes").alias("i", "low"))
    pivots = keyed.groupBy("i", "low").agg(F.max_by("set_id", F.struct("typical", "set_id")).alias("b")).checkpoint()
    pairs = (keyed.join(pivots, ["i", "low"]).where("set_id <> b")
             .select(F.col("set_id").alias("a"), "b").distinct())
    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("a_shingles"))
    other = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("b_shingles"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(_verify, "a long, b long")


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            lists = [np.frombuffer(x.as_buffer(), np.int64) for x in part["shingles"]]
            ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(ends, np.concatenate(lists))
            yield pa.RecordBatch.from_arrays([part["set_id"], part["part"], tokens], names=["set_id", "part", "tokens"])


def _matrix_links(sets: DataFrame) -> DataFrame:
    """Links between sets of different components (``label``) by the token-group matrix.

    Each set joins the most typical set with a minimum hash in common; those
    with the same one form a group, and a large group is parted.  Only groups
    with a rare shingle in common, and groups of several components themselves,
    are opened.
    """
    keyed = sets.select("set_id", F.struct("typical", "set_id").alias("rank"), F.posexplode("min_hashes").alias("i", "low"))
    pivots = keyed.groupBy("i", "low").agg(F.max("rank").alias("pivot"))
    homes = keyed.join(pivots, ["i", "low"]).groupBy("set_id").agg(F.max("pivot")["set_id"].alias("home")).checkpoint()
    housed = sets.join(homes, "set_id")
    sizes = (housed.groupBy("home").agg(F.count("*").alias("rows"), F.sum(F.length("shingles")).alias("bytes"))
             .select("home", F.ceil(F.greatest(F.col("rows") / GROUP_ROWS, F.col("bytes") / GROUP_BYTES)).alias("parts")))
    grouped = (housed.join(sizes, "home")
               .withColumn("part", F.xxhash64("home", F.pmod(F.xxhash64("set_id"), "parts")))
               .select("set_id", "label", "part", "shingles").checkpoint())
    listed = (grouped.select("set_id", "part", "shingles").mapInArrow(_tokens, "set_id long, part long, tokens array<long>")
              .select("set_id", "part", F.size("tokens").alias("n"), F.explode("tokens").alias("token")))
    spread = listed.select("token", "part").distinct().groupBy("token").agg(F.count("*").alias("groups")).checkpoint()
    # two similar sets of n and m shingles share one of their n/5 + 1 and m/5 + 1 rarest, so only these propose groups
    rarest = Window.partitionBy("set_id").orderBy("groups", "token")
    matrix = (listed.join(spread, "token").withColumn("place", F.row_number().over(rarest))
              .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * 4 / 5) + 1).where("groups > 1")
              .groupBy("token", "part").agg(F.min("n").alias("least"), F.max("n").alias("most")).checkpoint())
    one, other = matrix.alias("one"), matrix.alias("other")
    pairs = (one.join(other, F.expr("one.token = other.token and one.part < other.part"
                                    " and one.least * 4 <= other.most * 5 and other.least * 4 <= one.most * 5"))
             .select(F.col("one.part").alias("a"), F.col("other.part").alias("b")).distinct())
    mixed = grouped.groupBy("part").agg(F.min("label").alias("first"), F.max("label").alias("last")).where("first < last")
    pairs = pairs.unionByName(mixed.select(F.col("part").alias("a"), F.col("part").alias("b")))
    members = grouped.groupBy("part").agg(F.collect_list(F.struct("set_id", "label", "shingles")).alias("members"))
    return (pairs.join(members.select(F.col("part").alias("a"), F.col("members").alias("one")), "a")
            .join(members.select(F.col("part").alias("b"), F.col("members").alias("other")), "b")
            .select("one", "other").mapInArrow(_open_groups, "a long, b long"))


def jaccard_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Two documents link when their sets of 5-word shingles have a Jaccard
    similarity of at least 0.8; ``component_id`` is the smallest id that links
    reach.  Texts with fewer than five words are one shingle; null and blank
    texts have none and stay alone.  Repeated rows get equal results.
    """
    with short_lived_shuffles(docs.sparkSession):
        return _components(docs, doc_id, text)


def _components(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.dtypes[0][1]
    described = rows.mapInArrow(_describe, f"doc_id {kind}, n_shingles long, set_id long").checkpoint()
    buckets = bucket_count(0.4 * (described.agg(F.sum("n_shingles")).first()[0] or 0))
    classes = (described.where("set_id is not null").groupBy("set_id")
               .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n")))
    shared = shared_key_counts(rows.select("text").mapInArrow(_pack_prefixes(buckets), PACKED), buckets)
    near = (classes.join(shared.withColumnRenamed("owner", "set_id"), "set_id")
            .where(F.col("shared") >= F.ceil(F.ceil(F.col("n") * 4 / 5) / 5))
            .select("set_id", "doc_id", (F.col("shared") / F.col("n")).alias("typical")).checkpoint())
    sets = (rows.join(broadcast_if_small(near), "doc_id").select("set_id", "typical", "text")
            .mapInArrow(_load_sets, SETS).checkpoint())

    links = _pivot_links(sets).checkpoint()
    labels = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), F.col("component").alias("label"))
    labelled = (sets.join(labels, "set_id", "left")
                .withColumn("label", F.coalesce("label", "set_id")))

    def pack_sets(batches):
        return pack(((np.frombuffer(s.as_buffer(), np.uint64), i.as_py(), c.as_py()) for b in batches
                     for i, s, c in zip(b["set_id"], b["shingles"], b["label"])), buckets)

    across = shared_key_counts(labelled.select("set_id", "shingles", "label").mapInArrow(pack_sets, PACKED), buckets)
    rest = (labelled.join(across.withColumnRenamed("owner", "set_id"), "set_id")
            .where(F.col("shared") >= F.ceil(F.length("shingles") / 8 * 4 / 5)).drop("shared"))
    links = links.unionByName(_matrix_links(rest))
    roots = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), F.col("component").alias("root"))
    placed = (described.join(roots, "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    first = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id")).checkpoint()
    return (placed.join(first, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
