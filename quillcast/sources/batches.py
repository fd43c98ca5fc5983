"""A lasting keyed table as plain Parquet, to which each batch adds its partial states.

Nothing is ever rewritten or removed: a batch appends one row per key it touches, marked
with the batch's number, and readers combine the rows of a key. A batch that runs again
after a stop, whole or in part, appends rows equal to those already there, and reading
counts equal rows of one batch once. So writers need no locks, versions or markers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(states: DataFrame, path: str, batch_id: int) -> None:
    """Adds ``states``, which hold one row per key and depend on the batch alone, to the table at ``path``."""
    states.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def read_batches(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The states of all batches, ready to be combined by ``keys``; None before the first batch.

    Rows are dealt out by key once, which serves the removal of repeated rows here and
    the caller's grouping by the same keys.
    """
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return rows.repartition(*keys).dropDuplicates([*keys, "batch"])


def counted_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows with their number ``n_rows``: rows set aside as a state that can be appended again."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n_rows"))
