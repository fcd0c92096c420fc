"""Projection, renaming and typing by column names.

These decisions are taken on the schema only (no Spark job): which wanted
columns exist, which to drop, what to rename, which columns a suffix, prefix
or pattern selects.  Names compare case-insensitively, as Spark resolves them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import null_of, to_double, to_int


def _lookup(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def select_any(df: DataFrame, wanted: list[str]) -> tuple[DataFrame, list[str]]:
    """Keep the wanted columns that exist, in wanted order; also return the missing ones."""
    have = _lookup(df)
    present = [have[w.lower()] for w in wanted if w.lower() in have]
    missing = [w for w in wanted if w.lower() not in have]
    return df.select(*present), missing


def drop_any(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the listed columns that exist; unknown names are ignored."""
    drop = {n.lower() for n in names}
    return df.select(*[c for c in df.columns if c.lower() not in drop])


def drop_all(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the listed columns, all of which must exist."""
    have = _lookup(df)
    absent = [n for n in names if n.lower() not in have]
    if absent:
        raise ValueError(f"columns to drop are absent: {', '.join(absent)}")
    return drop_any(df, names)


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Give every column a new name by position; the counts must agree."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} columns")
    return df.toDF(*names)


def rename_map(df: DataFrame, mapping: dict[str, str]) -> tuple[DataFrame, list[str]]:
    """Rename by a source -> target dictionary, keeping column order.

    Returns the renamed frame and the dictionary entries whose source column
    is absent (reported, not applied).
    """
    have = _lookup(df)
    absent = [s for s in mapping if s.lower() not in have]
    low_map = {s.lower(): t for s, t in mapping.items()}
    cols = [F.col(c).alias(low_map.get(c.lower(), c)) for c in df.columns]
    return df.select(*cols), absent


def safe_columns(df: DataFrame, requested: list[tuple[str, str]]) -> DataFrame:
    """Select (name, type) pairs: the column when present, else all null of that type."""
    have = _lookup(df)
    cols = []
    for name, dtype in requested:
        if name.lower() in have:
            cols.append(F.col(have[name.lower()]).cast(dtype).alias(name))
        else:
            cols.append(null_of(dtype).alias(name))
    return df.select(*cols)


def _cast_selected(df: DataFrame, selected: set[str], target: str) -> DataFrame:
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        if c in selected:
            conv = to_int if target == "int" else to_double
            out.append(conv(c, fields[c]).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def columns_by_suffix(df: DataFrame, suffixes: tuple[str, ...]) -> list[str]:
    low = tuple(s.lower() for s in suffixes)
    return [c for c in df.columns if c.lower().endswith(low)]


def columns_by_prefix(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.lower().startswith(prefix.lower())]


def columns_by_pattern(df: DataFrame, pattern: str) -> list[str]:
    rx = re.compile(pattern, re.IGNORECASE)
    return [c for c in df.columns if rx.fullmatch(c)]


def cast_by_suffix(df: DataFrame, suffixes: tuple[str, ...] = ("_f", "_i"),
                   target: str = "int") -> DataFrame:
    """Cast flag columns found by name suffix (truncating toward zero for int)."""
    return _cast_selected(df, set(columns_by_suffix(df, suffixes)), target)


def cast_by_prefix(df: DataFrame, prefix: str, target: str = "int",
                   skip_flags: bool = True) -> DataFrame:
    """Cast columns found by name prefix; flag columns are left alone by default."""
    cols = columns_by_prefix(df, prefix)
    if skip_flags:
        cols = [c for c in cols if not c.lower().endswith(("_f", "_i"))]
    return _cast_selected(df, set(cols), target)


def cast_by_pattern(df: DataFrame, pattern: str, target: str = "double") -> DataFrame:
    """Cast columns whose whole name matches a regular expression."""
    return _cast_selected(df, set(columns_by_pattern(df, pattern)), target)


def cast_by_list(df: DataFrame, names: list[str], target: str = "double") -> DataFrame:
    """Cast an explicit list of columns; every listed column must exist."""
    have = _lookup(df)
    absent = [n for n in names if n.lower() not in have]
    if absent:
        raise ValueError(f"columns to cast are absent: {', '.join(absent)}")
    return _cast_selected(df, {have[n.lower()] for n in names}, target)
