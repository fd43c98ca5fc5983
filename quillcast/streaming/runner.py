"""Running a file stream to completion (``availableNow``) through a batch function."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema (a folder of files, or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now, checkpointing progress, then stop."""
    q = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
         .outputMode(output_mode).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For running values: per key the row of the latest batch."""
    others = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_row")).select(*keys, "_row.*")


def stream_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stream path of one table of a data folder.

    A folder ``<name>.parquet/`` (or ``<name>/``) is streamed as it is. A single
    ``<name>.parquet`` file is given as the one-item glob ``{<name>.parquet}``:
    the file source needs a folder or a pattern, and this pattern matches that
    file and nothing else.
    """
    base = data_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    files, target = file_system(spark, path)
    if not files.exists(target):
        return f"{base}/{name}"
    return path if files.getFileStatus(target).isDirectory() else f"{base}/{{{name}.parquet}}"
