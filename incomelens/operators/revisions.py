"""What later deliveries of a record corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import nan_to_null
from ..layout import SurveyFile


def column_revisions(df: DataFrame, survey: SurveyFile) -> DataFrame:
    """``column_name, comparisons, changed, filled, cleared, mean_change`` of a survey file's columns.

    Every row is compared with the delivery of the same key just before it.
    Rows equal in key and delivery time are copies and count once; NaN counts
    as missing.  ``mean_change`` is null for text.
    """
    keys = [*survey.key, survey.delivered]
    columns = {f.name: f.dataType for f in df.schema.fields if f.name not in keys}
    known = {c: nan_to_null(c) if isinstance(t, (T.DoubleType, T.FloatType)) else F.col(c) for c, t in columns.items()}
    # rows of one key meet once: copies are dropped and deliveries compared where they lie
    rows = (df.repartition(*survey.key)
            .select(*keys, F.struct(*[v.alias(c) for c, v in known.items()]).alias("new")).dropDuplicates(keys))
    pairs = rows.withColumn("old", F.lag("new").over(Window.partitionBy(*survey.key).orderBy(survey.delivered)))

    def measures(c: str) -> F.Column:
        new, old = F.col(f"new.{c}"), F.col(f"old.{c}")
        change = new.cast("double") - old.cast("double") if isinstance(columns[c], T.NumericType) else F.lit(None).cast("double")
        return F.struct(F.lit(c).alias("column_name"), F.count("*").alias("comparisons"),
                        F.count_if(~new.eqNullSafe(old)).alias("changed"),
                        F.count_if(new.isNotNull() & old.isNull()).alias("filled"),
                        F.count_if(new.isNull() & old.isNotNull()).alias("cleared"),
                        F.avg(F.when(new != old, change)).alias("mean_change"))

    return pairs.where("old is not null").agg(F.array(*map(measures, columns)).alias("found")).select(F.inline("found"))
