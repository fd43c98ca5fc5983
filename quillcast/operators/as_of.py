"""Joins that take, for a date, the latest value observed on or before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillcast.functions.columns import nan_to_null


def latest_values(rows: DataFrame, observations: DataFrame, values: list[str], at: str = "ds", observed_at: str = "obs_date",
                  lag_days: int = 0, by: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with each of ``values`` from its latest observation dated ``at - lag_days`` or earlier.

    Every value is looked up on its own: observations in which it is NULL or NaN are
    passed over, however long ago the last one with a value lies. ``by`` names columns
    that must be equal (say, a country). No row is lost or repeated; of several
    observations on one date the largest value counts; NULL where there is none.

    The dates asked for and the observations are put in one order, where the last value
    seen is carried along; the result joins ``rows`` by equal keys. So the ordered part
    holds one row per key and date, not one per row.
    """
    keys = [*by, "_at"]
    present = observations.select(*by, F.col(observed_at).alias("_at"), *[nan_to_null(F.col(v).cast("double")).alias(v) for v in values])
    asked = rows.select(*by, F.date_sub(at, lag_days).alias("_at")).distinct()
    marked = (present.withColumn("_asked", F.lit(False))
              .unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
              .groupBy(*keys).agg(F.max("_asked").alias("_asked"), *[F.max(v).alias(v) for v in values]))
    so_far = Window.partitionBy(*by).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (marked.select(*keys, "_asked", *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values])
             .where("_asked").drop("_asked"))
    return rows.withColumn("_at", F.date_sub(at, lag_days)).join(found, keys, "left").select(*rows.columns, *values)
