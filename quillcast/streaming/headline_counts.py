"""Running headline counts per day and site from a stream of clean headlines.

The counts are a streaming aggregation in update mode: Spark's state store keeps
one running total per (day, site), which the calendar and the site list bound,
and every micro-batch emits the totals it changed. Without a watermark, a
headline arriving late still updates its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.operators import news
from quillcast.plans.inputs import headlines
from quillcast.session import work_path
from quillcast.sources.batches import append_batch, read_batches
from quillcast.streaming.runner import file_stream, newest_rows, run_available

CLEAN_SCHEMA = "news_id bigint, txt string, news_date date, url string, site string"
KEYS = ["news_date", "site"]


def counts_batch_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table, batch_id)
    return write


def run_counts_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    from pyspark.sql import types as T
    stream = file_stream(spark, source, T._parse_datatype_string(CLEAN_SCHEMA), max_files_per_trigger)
    counts = stream.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_headlines"),
                                       F.sum(news.mentions("txt")).cast("bigint").alias("n_relevant"))
    run_available(counts, f"{root}/checkpoint", counts_batch_writer(f"{root}/table"), output_mode="update")
    current = read_batches(spark, f"{root}/table", KEYS)
    if current is None:
        return spark.createDataFrame([], "news_date date, site string, n_headlines bigint, n_relevant bigint")
    return newest_rows(current, KEYS).select("news_date", "site", "n_headlines", "n_relevant")


def streaming_daily_headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per headline day and site over the clean headline table read as a stream."""
    root = work_path(spark, "streaming_daily_headline_counts")
    headlines(spark, data_dir).write.mode("errorifexists").parquet(f"{root}/clean_headlines")
    return run_counts_stream(spark, f"{root}/clean_headlines", root)
