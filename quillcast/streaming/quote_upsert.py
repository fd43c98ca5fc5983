"""Keep the daily close table current from a stream of quote deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillcast.operators import quotes
from quillcast.plans.quote_jobs import add_deliveries
from quillcast.session import work_path
from quillcast.sources.tables import SCHEMAS
from quillcast.sources.batches import read_batches
from quillcast.streaming.runner import file_stream, run_available, stream_source


def quote_batch_writer(table: str, quarantine: str):
    """``foreachBatch`` function: set weekend rows aside, add the merge state of the rest."""
    def write(batch: DataFrame, batch_id: int) -> None:
        add_deliveries(batch, table, quarantine, batch_id)
    return write


def run_quote_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the stream under ``root`` until the source is drained; return the table."""
    stream = file_stream(spark, source, SCHEMAS["fx_quotes"], max_files_per_trigger)
    run_available(stream, f"{root}/checkpoint", quote_batch_writer(f"{root}/table", f"{root}/quarantine_weekend"))
    current = read_batches(spark, f"{root}/table", quotes.KEY)
    if current is None:
        return spark.createDataFrame([], "ticker string, date date, open double, high double, low double, close double, "
                                         "n_deliveries bigint, last_ingested_at timestamp_ntz")
    return quotes.merged_closes(quotes.combine_states(current))


def streaming_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged daily close table kept current from the quote stream."""
    return run_quote_stream(spark, stream_source(spark, data_dir, "fx_quotes"), work_path(spark, "streaming_quote_upsert"))
