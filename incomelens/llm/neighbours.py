"""Approximate nearest neighbours by robust-pruned directed graphs.

The distinct vectors are dealt to shards.  Each shard gets a graph in which a
greedy walk from one entry point reaches the nearest vectors; every query
walks through every shard's graph.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEGREE = 32
BEAM = 96
RELAXATION = 1.2
SHARD_ROWS = 4096
QUERY_BLOCK = 16_384
SHARD_GROUPS = 64
SHARDS_AT_ONCE = 16
_STEP = 4


def beam_search(graph: np.ndarray, unit: np.ndarray, queries: np.ndarray, entry: int,
                beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk from the entry towards every query at once.

    Returns ids and squared distances of the best ``beam`` vectors met, nearest
    first (id -1 where there are fewer), and the ids that the walk opened.
    """
    rows = np.arange(len(queries))[:, None]
    ids = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, np.float32)
    opened = np.ones((len(queries), beam), bool)
    ids[:, 0], opened[:, 0] = entry, False
    far[:, 0] = 2 - 2 * queries @ unit[entry]
    seen = np.zeros((len(queries), len(unit) + 1), bool)  # the last column stands for "no vector"
    seen[:, [entry, -1]] = True
    walk = []
    while not opened.all():
        at = np.argsort(opened, axis=1, kind="stable")[:, :_STEP]
        nodes = np.where(np.take_along_axis(opened, at, 1), -1, np.take_along_axis(ids, at, 1))
        np.put_along_axis(opened, at, True, 1)
        walk.append(nodes)
        near = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(len(queries), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        away = 2 - 2 * np.einsum("qd,qnd->qn", queries, unit[near])
        away[near < 0] = np.inf
        ids, far = np.hstack([ids, near]), np.hstack([far, away])
        opened = np.hstack([opened, near < 0])
        best = np.argsort(far, axis=1, kind="stable")[:, :beam]
        ids, far, opened = (np.take_along_axis(x, best, 1) for x in (ids, far, opened))
    return ids, far, np.hstack(walk)


def robust_prune(unit: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int,
                 relaxation: float) -> np.ndarray:
    """Choose up to ``degree`` diverse edges per point from its candidates (-1: none).

    The nearest candidate is taken; it removes those that are clearly nearer
    to it than to the point; and so on.
    """
    vectors = unit[candidates]
    away = 2 - 2 * np.einsum("pd,pcd->pc", unit[points], vectors)
    away[(candidates < 0) | (candidates == points[:, None])] = np.inf
    edges = np.full((len(points), degree), -1)
    rows = np.arange(len(points))
    for i in range(degree):
        best = away.argmin(1)
        alive = np.isfinite(away[rows, best])
        if not alive.any():
            break
        edges[alive, i] = candidates[rows, best][alive]
        between = 2 - 2 * np.einsum("pd,pcd->pc", vectors[rows, best], vectors)
        away[relaxation ** 2 * between <= away] = np.inf
        away[rows, best] = np.inf
    return edges


def build_graph(unit: np.ndarray, degree: int = DEGREE, beam: int = BEAM,
                relaxation: float = RELAXATION) -> tuple[np.ndarray, int]:
    """Graph over unit vectors (rows of neighbour ids, -1 for none) and its entry point."""
    n = len(unit)
    graph = np.full((n + 1, degree), -1)
    entry = int((unit @ unit.mean(0)).argmax())
    order = np.random.default_rng(7).permutation(n)
    order = np.concatenate(([entry], order[order != entry]))
    done = 1
    while done < n:
        points = order[done:done + max(1, min(256, done // 4))]
        ids, _, walk = beam_search(graph, unit, unit[points], entry, beam)
        graph[points] = robust_prune(unit, points, np.hstack([ids, walk]), degree, relaxation)
        _link_back(graph, unit, points, degree, relaxation)
        done += len(points)
    return graph, entry


def _link_back(graph: np.ndarray, unit: np.ndarray, points: np.ndarray, degree: int,
               relaxation: float) -> None:
    """Add the edges from the new points' neighbours back to them."""
    target = graph[points].ravel()
    source = np.repeat(points, degree)[target >= 0]
    target = target[target >= 0]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    free = (graph[nodes] < 0).sum(1)
    for node, at, more in zip(nodes[free >= count], first[free >= count], count[free >= count]):
        used = int((graph[node] >= 0).sum())
        graph[node, used:used + more] = source[at:at + more]
    full = free < count
    if full.any():
        new = np.full((int(full.sum()), int(count[full].max())), -1)
        for i, (at, more) in enumerate(zip(first[full], count[full])):
            new[i, :more] = source[at:at + more]
        graph[nodes[full]] = robust_prune(unit, nodes[full], np.hstack([graph[nodes[full]], new]),
                                          degree, relaxation)


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors / np.abs(vectors).max(1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def _index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    graph, entry = build_graph(_unit(vectors))
    members = rows["members"].to_numpy()
    return pd.DataFrame({"dims": [key[0]], "shard": [key[1]], "entry": [entry],
                         "graph": [graph.astype(np.int32).tobytes()], "vectors": [vectors.tobytes()],
                         "sizes": [np.array([len(x) for x in members], np.int32).tobytes()],
                         "members": [np.concatenate(members).astype(np.int64).tobytes()]})


def _search(k: int):
    """The ``k`` nearest vectors of some shards to each of some queries."""
    def search(_: tuple, queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if not len(queries):
            return out
        own, asked = queries["id"].to_numpy(), np.stack(queries["vector"].to_numpy()).astype(np.float64)
        for x in index.itertuples():
            vectors = np.frombuffer(x.vectors).reshape(-1, x.dims)
            graph = np.frombuffer(x.graph, np.int32).reshape(len(vectors) + 1, -1)
            sizes = np.frombuffer(x.sizes, np.int32)
            ends = np.cumsum(sizes)
            members = np.frombuffer(x.members, np.int64)
            first = members[ends - sizes]
            unit, new = _unit(vectors), []
            for at in range(0, len(own), 256):
                ids, _, _ = beam_search(graph, unit, _unit(asked[at:at + 256]), x.entry, BEAM)
                for query, vector, found in zip(own[at:at + 256], asked[at:at + 256], ids):
                    found = found[found >= 0]
                    near = vectors[found]
                    score = near @ vector / (np.linalg.norm(near, axis=1) * np.linalg.norm(vector))
                    for i in np.lexsort((first[found], -score))[:k + 1]:
                        stop = ends[found[i]]
                        new += [(query, m, score[i]) for m in members[stop - sizes[found[i]]:stop] if m != query]
            both = pd.concat([out, pd.DataFrame(new, columns=out.columns).astype(out.dtypes)])
            out = both.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)
        return out
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
                       vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows of largest cosine for each query: ``query_id, rank, vec_id, score``.

    A query never finds its own id; fewer candidates give fewer rows; ties go
    to the smaller id.  Vectors that are null, all zero or hold a null or
    non-finite component take no part, and only vectors of one length are
    compared.  Vectors of equal direction are one node of a graph, which keeps
    their ``k + 1`` smallest ids: no query can return more of them.
    """
    def usable(df: DataFrame) -> DataFrame:
        fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        largest = F.array_max(F.transform("vector", F.abs))
        return (df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
                .where(fine & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
                .withColumn("largest", largest)
                .select("id", F.transform("vector", lambda x: x / F.col("largest")).alias("vector"),
                        F.size("vector").alias("dims")))

    first = Window.partitionBy("vector").orderBy("id")
    nodes = (usable(vectors).dropDuplicates(["id", "vector"]).withColumn("place", F.row_number().over(first))
             .where(F.col("place") <= k + 1).groupBy("vector", "dims")
             .agg(F.array_sort(F.collect_list("id")).alias("members")).checkpoint())
    shards = max(1, -(-nodes.count() // shard_rows))
    index = (nodes.withColumn("shard", F.pmod(F.xxhash64(F.col("members")[0]), F.lit(shards)))
             .groupBy("dims", "shard")
             .applyInPandas(_index, "dims int, shard long, entry int, graph binary, vectors binary, "
                                    "sizes binary, members binary").checkpoint())
    asked = usable(queries).dropDuplicates(["id"])
    # a task takes one block of queries and one group of shards, so its size doesn't grow with the tables
    blocks, groups = max(1, -(-asked.count() // QUERY_BLOCK)), max(min(shards, SHARD_GROUPS), -(-shards // SHARDS_AT_ONCE))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("group", numbers(groups)))
    dealt = index.withColumn("group", F.pmod("shard", F.lit(groups)).cast("int")).withColumn("block", numbers(blocks))
    cell = ["dims", "group", "block"]
    found = asked.groupBy(*cell).cogroup(dealt.groupBy(*cell)).applyInPandas(
        _search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
