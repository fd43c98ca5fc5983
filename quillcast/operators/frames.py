"""Steps that many operators share: the series layout, date filters, missing values and unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_series(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """The ``(ticker, ds, y)`` layout that all series operators read."""
    return df.select(F.col(key).alias("ticker"), F.col(time).alias("ds"), F.col(value).alias("y"))


def between_dates(df: DataFrame, col: str = "ds", lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Rows from ``lo`` to ``hi``, both included; either end may be open, and one date is found as both ends."""
    c = F.col(col)
    if lo is not None:
        df = df.filter(c >= F.lit(lo).cast("date"))
    if hi is not None:
        df = df.filter(c <= F.lit(hi).cast("date"))
    return df


def present(field: T.StructField) -> Column:
    """Whether a column holds a value: neither NULL nor NaN."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def rows_with_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with a missing value in any of ``cols`` (all columns if not given)."""
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    return df.filter(~reduce(Column.__and__, map(present, fields)))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """All rows of the frames, matched by column name; columns that one lacks become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
