"""Codebook labelling: coded answers to labelled, ordered categories.

A codebook is data: rows (codebook, variable, code, ord, label).  The same
code means different things in different codebooks, so every lookup names
its codebook.  Codebooks are small dimension tables; they are read once with
a size check and turned into literal map expressions, so labelling is a
JVM-side map lookup inside the projection, with no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import code_text

# A codebook larger than this is not a dimension table; refuse to inline it.
MAX_CODEBOOK_ENTRIES = 50_000


@dataclass(frozen=True)
class Entry:
    code: str
    ord: int
    label: str


def load_entries(codebooks: DataFrame, codebook: str, variables: list[str] | None = None
                 ) -> dict[str, list[Entry]]:
    """Entries of one codebook per variable, ordered by level; size-checked."""
    df = codebooks.where(F.col("codebook") == codebook)
    if variables is not None:
        df = df.where(F.col("variable").isin(list(variables)))
    rows = df.select("variable", "code", "ord", "label").limit(MAX_CODEBOOK_ENTRIES + 1).collect()
    if len(rows) > MAX_CODEBOOK_ENTRIES:
        raise ValueError(f"codebook {codebook!r} has more than {MAX_CODEBOOK_ENTRIES} entries")
    out: dict[str, list[Entry]] = {}
    for r in rows:
        out.setdefault(r["variable"], []).append(Entry(r["code"], int(r["ord"]), r["label"]))
    for v in out:
        out[v].sort(key=lambda e: (e.ord, e.code))
    return out


def _map(pairs: list[tuple[str, object]]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    args = []
    for k, v in pairs:
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def label_of(key: Column, entries: list[Entry]) -> Column:
    """Label of the entry whose code equals ``key`` (text); unlisted or null -> null."""
    if not entries:
        return F.lit(None).cast("string")
    return _map([(e.code, e.label) for e in entries])[key]


def ord_of(key: Column, entries: list[Entry], merge_labels: bool = False) -> Column:
    """Level of the entry for ``key``; with ``merge_labels`` codes sharing a label share its first level."""
    if not entries:
        return F.lit(None).cast("int")
    if merge_labels:
        first: dict[str, int] = {}
        for e in entries:
            first[e.label] = min(first.get(e.label, e.ord), e.ord)
        pairs = [(e.code, first[e.label]) for e in entries]
    else:
        pairs = [(e.code, e.ord) for e in entries]
    return _map(pairs)[key]


def infer_levels(df: DataFrame, column: str, out: str = "level") -> DataFrame:
    """``column, out``: the distinct non-null values, numbered from 1 in code-point order.

    The values are sorted across tasks; only the number of values in each task
    is summed up in one place, so there may be any number of levels.
    """
    values = (df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
              .select(column, F.monotonically_increasing_id().alias("_at")).checkpoint())
    task, place = F.shiftright("_at", 33), F.col("_at") % (1 << 33)
    sizes = values.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    before = sizes.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_before"))
    return (values.withColumn("_task", task).join(F.broadcast(before), "_task")
            .select(column, (F.col("_before") + place + 1).cast("int").alias(out)))


def label_columns(df: DataFrame, entries: dict[str, list[Entry]], columns: dict[str, str],
                  normalise: bool = False) -> DataFrame:
    """Add labelled columns: ``columns`` maps source column -> output name.

    A missing source column gives an all-null label (the step is skipped, not
    an error).  With ``normalise`` text codes are trimmed and lower-cased.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    new = {}
    for src, out in columns.items():
        if src not in types:
            new[out] = F.lit(None).cast("string")
            continue
        key = code_text(F.col(src), types[src])
        if normalise:
            key = F.lower(F.trim(key))
        new[out] = label_of(key, entries.get(src, []))
    return df.withColumns(new)


def occupation_band(c: str | Column) -> Column:
    """Two-digit occupation code to its one-digit major group.

    0 stays 0; [1, 20) -> 1; [20, 30) -> 2 ... [90, 100) -> 9; negatives,
    values strictly between 0 and 1, 100 and above, and null -> null.
    """
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    return (F.when(x == 0, F.lit(0))
             .when((x >= 1) & (x < 20), F.lit(1))
             .when((x >= 20) & (x < 100), F.floor(x / 10).cast("int")))


def count_answers(df: DataFrame, columns: list[str], groups: list[str], weight: str) -> DataFrame:
    """``groups..., variable, code, persons, weighted``: how often each code of each column occurs.

    All columns are counted in one pass; missing answers are left out.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    answers = df.select(*groups, F.col(weight).alias("_w"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), code_text(F.col(c), types[c]).alias("code")) for c in columns])))
    return answers.where("code is not null").groupBy(*groups, "variable", "code").agg(
        F.count("*").alias("persons"), F.sum("_w").alias("weighted"))


def label_counts(counts: DataFrame, codebooks: DataFrame, codebook: str, groups: list[str]) -> DataFrame:
    """``groups..., variable, label, level, persons, weighted`` of counted codes; unlisted codes are left out.

    Labels are joined to the counts, not to the rows, so a codebook may have
    any number of entries.  Codes of one label are added up under its first level.
    """
    entries = codebooks.where(F.col("codebook") == codebook)
    levels = entries.groupBy("variable", "label").agg(F.min("ord").cast("int").alias("level"))
    named = entries.select("variable", "code", "label").distinct().join(levels, ["variable", "label"])
    return counts.join(named, ["variable", "code"]).groupBy(*groups, "variable", "label", "level").agg(
        F.sum("persons").alias("persons"), F.sum("weighted").alias("weighted"))


def unlisted_codes(df: DataFrame, entries: dict[str, list[Entry]], columns: list[str]) -> DataFrame:
    """(column_name, value, n) for every non-null value no entry of its variable lists.

    One pass: the checked columns are unpivoted with ``stack`` and counted
    with a map-side combine, so a frequent value costs nothing extra.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in types]
    listed = []
    for c in present:
        codes = [e.code for e in entries.get(c, [])]
        key = code_text(F.col(c), types[c])
        listed.append(F.struct(F.lit(c).alias("column_name"), key.alias("value"),
                               (key.isin(codes) if codes else F.lit(False)).alias("listed")))
    long = df.select(F.explode(F.array(*listed)).alias("v")).select("v.*")
    return (long.where(F.col("value").isNotNull() & ~F.col("listed"))
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
