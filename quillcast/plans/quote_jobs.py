"""Jobs over the quote feed: ingestion, quality, alignment, fills, returns and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.operators import profile, quotes, series
from quillcast.plans.inputs import closes, merged_series
from quillcast.session import work_path
from quillcast.sources.batches import append_batch, counted_rows, read_batches
from quillcast.sources.tables import read_table


def add_deliveries(raw: DataFrame, table: str, quarantine: str, batch_id: int) -> None:
    """Adds one batch of raw deliveries to the merged table, its weekend rows to ``quarantine``."""
    state, weekend = quotes.merge_quotes(raw)
    append_batch(counted_rows(weekend), quarantine, batch_id)
    append_batch(state, table, batch_id)


def ingest_quotes(spark: SparkSession, data_dir: str, table: str | None = None, batch_id: int = 0) -> DataFrame:
    """Validate raw deliveries, merge them into the daily close table at ``table`` and return that table.

    Give every delivery its own ``batch_id``. Running one again, also after a stop half
    way, changes nothing; several batches give the table that their union would. Without
    ``table`` a new one is begun.
    """
    root = table or work_path(spark, "ingest_quotes")
    add_deliveries(read_table(spark, data_dir, "fx_quotes"), f"{root}/table", f"{root}/quarantine_weekend", batch_id)
    return quotes.merged_closes(quotes.combine_states(read_batches(spark, f"{root}/table", quotes.KEY)))


def quote_history(spark: SparkSession, data_dir: str, table: str | None = None, batch_id: int = 0) -> DataFrame:
    """Every value each pair's close has had, with the time it was valid, so that a backtest can use prices as known then.

    The deliveries are kept at ``table`` as in ``ingest_quotes``; one that arrives late takes its place by its time.
    """
    root = table or work_path(spark, "quote_history")
    deliveries = quotes.normalize_deliveries(read_table(spark, data_dir, "fx_quotes"))
    append_batch(counted_rows(deliveries.where("is_weekend")), f"{root}/quarantine_weekend", batch_id)
    append_batch(quotes.dated_closes(deliveries.where("NOT is_weekend")), f"{root}/closes", batch_id)
    return quotes.close_versions(read_batches(spark, f"{root}/closes", [*quotes.KEY, "ingested_at"]))


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem counts per raw ticker spelling."""
    return quotes.quote_quality_report(read_table(spark, data_dir, "fx_quotes"))


def close_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close per ticker and day in [2020-01-01, 2024-05-31)."""
    m = merged_series(spark, data_dir).select("ticker", F.col("ds").alias("date"), F.col("y").alias("close"))
    return quotes.close_prices(m)


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.align_series(merged_series(spark, data_dir))


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.missing_rows(align_series(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.forward_fill(align_series(spark, data_dir))


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.interpolate(align_series(spark, data_dir))


def fill_missing_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.fill_missing_strategies(align_series(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_returns(closes(spark, data_dir))


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_series(closes(spark, data_dir))


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.return_volatility(daily_returns(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str, tickers_list: list[str] | None = None) -> DataFrame:
    """Pairwise return correlation; by default over every ticker of the table."""
    r = daily_returns(spark, data_dir)
    return profile.return_correlation(r, tickers_list)


def returns_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.returns_histogram(daily_returns(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_at_risk(daily_returns(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_return_quantiles(daily_returns(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_mean(closes(spark, data_dir))


def future_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.future_direction(closes(spark, data_dir))


def last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.last_rows(closes(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.chronological_split(closes(spark, data_dir))


def date_window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.date_window_split(closes(spark, data_dir))


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.future_frame(closes(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every column of the quote, macro, health and headline tables."""
    names = ["fx_quotes", "macro_indicators", "health_daily", "news_raw"]
    return profile.missing_profile({n: read_table(spark, data_dir, n) for n in names})


def returns_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align, interpolate, take returns on complete dates and report each ticker's volatility.

    The pairwise correlation of the same returns is written beside the profile.
    """
    root = work_path(spark, "returns_profile")
    closes(spark, data_dir).write.mode("errorifexists").parquet(f"{root}/closes")
    c = spark.read.parquet(f"{root}/closes")  # the raw feed is merged once for all that follows
    aligned = series.align_on_all_dates(c)
    filled = series.interpolate(aligned).select("ticker", "ds", F.col("y_interp").alias("y"))
    prev = F.lag("y").over(series.by_ticker())
    rets = filled.withColumn("ret", F.try_divide(F.col("y"), F.when(prev != 0, prev)) - 1)
    n_tickers = c.select("ticker").distinct().count()
    complete = (rets.groupBy("ds").agg(F.count("ret").alias("_k")).filter(F.col("_k") == n_tickers).select("ds"))
    kept = rets.join(complete, "ds", "left_semi")
    stats = kept.groupBy("ticker").agg(F.count("ret").alias("n_returns"), F.avg("ret").alias("mean_return"),
                                       F.bround(F.stddev_samp("ret"), 3).alias("volatility"))
    out = c.select("ticker").distinct().join(stats, "ticker", "left").select(
        "ticker", F.coalesce("n_returns", F.lit(0)).cast("bigint").alias("n_returns"), "mean_return", "volatility")
    out.write.mode("errorifexists").parquet(f"{root}/profile")
    profile.return_correlation(kept).write.mode("errorifexists").parquet(f"{root}/correlation")
    return spark.read.parquet(f"{root}/profile")
