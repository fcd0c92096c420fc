"""Compact exchange of keys and their owners between tasks.

A corpus has billions of 64-bit keys (shingles, signature bands).  As single
rows they would cost more to move than the texts, so each task packs the keys
of one bucket into one row; Spark shuffles the rows by bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PAIRS_PER_BUCKET = 1 << 20
PACKED = "bucket long, keys binary, owners binary, labels binary"
_NAMES = ["bucket", "keys", "owners", "labels"]


def bucket_count(pairs: int) -> int:
    """Buckets that hold about a million keys each, whatever the size of the whole."""
    return max(1, -(-int(pairs) // PAIRS_PER_BUCKET))


def _pack(columns: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket that has keys; the first column holds the keys."""
    bucket = (columns[0] % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    packed = [pa.array([x.tobytes() for x in np.split(c[order], starts[1:])][:len(found)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), *packed], names=_NAMES)


def pack(groups: Iterable[tuple[np.ndarray, int, int]], buckets: int,
         at_once: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Pack ``(keys, owner, label)`` groups as they come, about a million keys at a time.

    A key's bucket follows from the key alone.  Owners and labels stay in runs,
    which Spark's shuffle compresses to little.
    """
    def flush():
        sizes = [len(k) for k, _, _ in kept]
        return _pack([np.concatenate([k for k, _, _ in kept]),
                      *(np.repeat(np.array([g[i] for g in kept], np.int64), sizes) for i in (1, 2))], buckets)

    kept: list[tuple[np.ndarray, int, int]] = []
    size = 0
    for group in groups:
        kept.append(group)
        size += len(group[0])
        if size >= at_once:
            yield flush()
            kept, size = [], 0
    if size:
        yield flush()


def shared_keys(packed: DataFrame, judge: Callable[[np.ndarray, np.ndarray], pa.Table],
                schema: str) -> DataFrame:
    """Run ``judge(keys, owners)`` on the keys that occur under two labels or more.

    The keys arrive in ascending order, one bucket at a time.
    """
    def one_bucket(rows: pa.Table) -> pa.Table:
        keys, owners, labels = (
            np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows[name]])
            for name, kind in zip(_NAMES[1:], (np.uint64, np.int64, np.int64)))
        order = np.argsort(keys, kind="stable")
        keys, owners, labels = keys[order], owners[order], labels[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        apart = np.minimum.reduceat(labels, starts) != np.maximum.reduceat(labels, starts)
        shared = np.repeat(apart, np.diff(np.append(starts, len(keys))))
        return judge(keys[shared], owners[shared])

    return packed.groupBy("bucket").applyInArrow(one_bucket, schema)


def shared_key_counts(packed: DataFrame, buckets: int) -> DataFrame:
    """``owner, shared``: how many of an owner's keys occur under two labels or more.

    An owner has keys in many buckets; the partial counts travel packed as well.
    """
    parts = max(1, buckets // 8)

    def count(_: np.ndarray, owners: np.ndarray) -> pa.Table:
        found, counts = np.unique(owners, return_counts=True)
        return pa.Table.from_batches([_pack([found.view(np.uint64), found, counts], parts)])

    def add(rows: pa.Table) -> pa.Table:
        owners, counts = (np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in rows[name]])
                          for name in ("owners", "labels"))
        order = np.argsort(owners, kind="stable")
        found, starts = np.unique(owners[order], return_index=True)
        return pa.table({"owner": found, "shared": np.add.reduceat(counts[order], starts)})

    return shared_keys(packed, count, PACKED).groupBy("bucket").applyInArrow(add, "owner long, shared long")
