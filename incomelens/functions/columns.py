"""Column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a bare fraction), optional exponent.  Anything else is junk.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

WHITE_SPACE = " \t\n\r\f\v"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(value: Column) -> Column:
    """The value when it is a finite number, else null (drops NaN and infinities)."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, including infinities, are kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def lenient_double(c: str | Column) -> Column:
    """Text read as a number without failing: trimmed plain decimal, else null.

    Empty text, junk such as ``abc``, ``1.5d`` or ``12,5``, and ``NaN`` or
    ``Inf`` give null, as do numbers too large for a double.
    """
    text = F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))
    return finite(F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double")))


def trunc_int(value: Column) -> Column:
    """A double truncated toward zero to int; null outside the int range or NaN."""
    return F.when((value > F.lit(INT_MIN - 1)) & (value < F.lit(INT_MAX + 1)),
                  value.cast("int"))


def to_int(c: str | Column, dtype: T.DataType) -> Column:
    """Cast any column to int by truncation; text is read leniently first."""
    c = _col(c)
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("int")
    if isinstance(dtype, T.StringType):
        return trunc_int(lenient_double(c))
    return trunc_int(c.cast("double"))


def to_double(c: str | Column, dtype: T.DataType) -> Column:
    """Cast any column to double; text is read leniently, NaN stays NaN for numbers."""
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return lenient_double(c)
    return c.cast("double")


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """Null, or NaN in a floating column.  Empty text is not missing."""
    c = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def code_text(c: str | Column, dtype: T.DataType) -> Column:
    """A code as codebook text: integers without decimals, strings unchanged."""
    c = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == F.floor(c), c.cast("long").cast("string"))
    return c.cast("string")


def thousands_text(c: str | Column) -> Column:
    """Whole number with '.' between groups of three digits (8123456 -> 8.123.456)."""
    return F.translate(F.format_number(F.bround(_col(c), 0), 0), ",", ".")


def first_known(*cols: str | Column) -> Column:
    """First non-null of several columns (NaN counts as unknown)."""
    return F.coalesce(*[nan_to_null(_col(c)) for c in cols])


def null_of(dtype: str) -> Column:
    """An all-null column of the given type."""
    return F.lit(None).cast(dtype)


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    """Data type of a column, found case-insensitively."""
    low = name.lower()
    for f in df.schema.fields:
        if f.name.lower() == low:
            return f.dataType
    raise KeyError(name)
