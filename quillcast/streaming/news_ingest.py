"""Clean and deduplicate a headline stream across batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quillcast.operators import news
from quillcast.session import work_path
from quillcast.sources.tables import SCHEMAS
from quillcast.sources.batches import append_batch, read_batches
from quillcast.streaming.runner import file_stream, run_available, stream_source


def news_batch_writer(table: str):
    """``foreachBatch`` function: add the batch's dedupe state per (txt, date)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(news.dedupe_state(batch), table, batch_id)
    return write


def run_news_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the stream; return the clean headlines (undated rows written to quarantine)."""
    stream = file_stream(spark, source, SCHEMAS["news_raw"], max_files_per_trigger)
    run_available(stream, f"{root}/checkpoint", news_batch_writer(f"{root}/state"))
    state = read_batches(spark, f"{root}/state", ["txt", "date"])
    if state is None:
        return spark.createDataFrame([], "news_id bigint, txt string, news_date date, url string, site string")
    clean, undated = news.split_dated(news.clean_from_state(news.combine_dedupe_states(state)))
    undated.write.mode("errorifexists").parquet(f"{root}/quarantine_undated-{uuid.uuid4().hex[:8]}")
    return clean


def streaming_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean headlines from the headline stream, deduplicated across all batches."""
    return run_news_stream(spark, stream_source(spark, data_dir, "news_raw"), work_path(spark, "streaming_news_ingest"))
