"""Validation and merging of raw quote deliveries into a daily close table.

A vendor feed delivers every (ticker, day) bar one or more times: exact repeats,
later corrections and late arrivals. The merged table keeps one row per
normalised ticker and weekday. The merge is an associative aggregation, so it
runs map-side first (partial aggregation before the shuffle, which also tames a
ticker whose deliveries are heavily repeated) and a later batch can be merged
into an existing table by re-aggregating the two states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillcast.functions.columns import is_weekend, nan_to_null, normalize_ticker, ticker_name
from quillcast.operators.frames import to_series

KEY = ["ticker", "date"]
MERGED_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "n_deliveries", "last_ingested_at"]


def normalize_deliveries(raw: DataFrame) -> DataFrame:
    """Normalise ticker spelling and turn NaN closes into NULL; flag weekend rows."""
    return raw.select(
        normalize_ticker("ticker").alias("ticker"), "date", "open", "high", "low",
        nan_to_null("close").alias("close"), "ingested_at",
        is_weekend("date").alias("is_weekend"))


def delivery_state(deliveries: DataFrame) -> DataFrame:
    """Partial merge state per key: delivery count, latest delivery and the winning bar.

    The winner is the greatest ``(has_close, ingested_at, close, open, high, low)``:
    the latest delivery with a close, ties to the larger close; without any close,
    the latest delivery.
    """
    return deliveries.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max(F.struct(F.col("close").isNotNull().alias("has_close"), "ingested_at", "close",
                       "open", "high", "low")).alias("win"))


def combine_states(states: DataFrame) -> DataFrame:
    """Re-aggregate partial states (e.g. the stored table plus a new batch)."""
    return states.groupBy(*KEY).agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        F.max("win").alias("win"))


def merged_closes(state: DataFrame) -> DataFrame:
    """The published daily close table from a merge state."""
    return state.select("ticker", "date", F.col("win.open").alias("open"), F.col("win.high").alias("high"),
                        F.col("win.low").alias("low"), F.col("win.close").alias("close"),
                        F.col("n_deliveries").cast("bigint").alias("n_deliveries"), "last_ingested_at")


def merge_quotes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw deliveries into (merge state of weekday rows, quarantined weekend rows)."""
    d = normalize_deliveries(raw)
    return delivery_state(d.filter(~F.col("is_weekend"))), d.filter(F.col("is_weekend")).drop("is_weekend")


def dated_closes(deliveries: DataFrame) -> DataFrame:
    """One close per key and delivery time, the largest of several; deliveries without a close are left out."""
    return deliveries.where("close IS NOT NULL").groupBy(*KEY, "ingested_at").agg(F.max("close").alias("close"))


def close_versions(closes: DataFrame) -> DataFrame:
    """The runs of equal closes of each key in order of delivery, numbered from 1.

    ``valid_to`` is when the next version began, NULL for the last. ``closes`` may hold
    the results of ``dated_closes`` for several batches, in any order.
    """
    in_time = Window.partitionBy(*KEY).orderBy("ingested_at")
    before = F.lag("close").over(in_time)
    starts = dated_closes(closes).withColumn("_new", before.isNull() | (before != F.col("close"))).where("_new")
    return starts.select(*KEY, F.row_number().over(in_time).alias("version"), "close", F.col("ingested_at").alias("valid_from"),
                         F.lead("ingested_at").over(in_time).alias("valid_to"))


def merged_close_series(raw: DataFrame) -> DataFrame:
    """``(ticker, ds, y)`` of the merged table (NULL closes kept), reading only the columns a close needs.

    The winning close depends only on ``(has_close, ingested_at, close)``, so the
    bar's open, high and low are never scanned.
    """
    d = raw.select(normalize_ticker("ticker").alias("ticker"), "date", nan_to_null("close").alias("close"), "ingested_at")
    d = d.filter(~is_weekend("date"))
    win = F.max(F.struct(F.col("close").isNotNull().alias("has_close"), "ingested_at", "close")).alias("win")
    return d.groupBy(*KEY).agg(win).select("ticker", F.col("date").alias("ds"), F.col("win.close").alias("y"))


def clean_closes(merged: DataFrame) -> DataFrame:
    """``(ticker, ds, y)`` with NULL closes removed: the series every forecast reads."""
    return to_series(merged.filter(F.col("close").isNotNull()), "ticker", "date", "close")


def close_prices(merged: DataFrame, tickers: list[str] | None = None, start: str = "2020-01-01",
                 end: str = "2024-05-31") -> DataFrame:
    """Close per listed ticker and day in ``[start, end)``; NULL closes are kept."""
    df = merged.filter((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date")))
    if tickers is not None:
        wanted = df.sparkSession.createDataFrame([(t,) for t in tickers], "ticker string") \
            .select(normalize_ticker("ticker").alias("ticker")).distinct()
        df = df.join(F.broadcast(wanted), "ticker", "left_semi")
    return df.select("ticker", ticker_name("ticker").alias("series_name"), "date", "close")


def quote_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw ticker spelling: NULL/NaN closes, exact repeats, conflicting closes, weekend and late rows."""
    close = nan_to_null("close")
    rows = raw.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(close.isNull()).alias("n_null_close"),
        F.count_if(is_weekend("date")).alias("n_weekend"),
        F.count_if(F.col("ingested_at") > F.timestamp_add("DAY", F.lit(2), F.col("date").cast("timestamp_ntz"))).alias("n_late"))
    distinct_rows = raw.distinct().groupBy("ticker").agg(F.count(F.lit(1)).alias("n_distinct"))
    conflicts = (raw.select("ticker", "date", close.alias("close")).filter(F.col("close").isNotNull())
                 .groupBy("ticker", "date").agg(F.count_distinct("close").alias("k"))
                 .groupBy("ticker").agg(F.count_if(F.col("k") >= 2).alias("n_conflicts")))
    return (rows.join(distinct_rows, "ticker", "left").join(conflicts, "ticker", "left")
            .select("ticker", "n_rows", "n_null_close",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_repeats"),
                    F.coalesce("n_conflicts", F.lit(0)).cast("bigint").alias("n_conflicts"),
                    "n_weekend", "n_late"))


# Expected-result SQL (DuckDB, over a view named fx_quotes) for the merged close table.
MERGED_QUOTES_SQL = """
WITH d AS (
  SELECT CASE WHEN upper(trim(ticker)) LIKE '%=X' THEN upper(trim(ticker)) ELSE upper(trim(ticker)) || '=X' END AS ticker,
         date, open, high, low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, ingested_at
  FROM fx_quotes WHERE dayofweek(date) NOT IN (0, 6)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
              ORDER BY (close IS NOT NULL) DESC, ingested_at DESC, close DESC NULLS LAST,
                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY ticker, date) AS n_deliveries,
         max(ingested_at) OVER (PARTITION BY ticker, date) AS last_ingested_at
  FROM d
)
SELECT ticker, date, open, high, low, close, n_deliveries, last_ingested_at FROM ranked WHERE rn = 1
"""

QUOTE_HISTORY_SQL = """
WITH d AS (
  SELECT CASE WHEN upper(trim(ticker)) LIKE '%=X' THEN upper(trim(ticker)) ELSE upper(trim(ticker)) || '=X' END AS ticker,
         date, ingested_at, max(close) AS close
  FROM fx_quotes WHERE dayofweek(date) NOT IN (0, 6) AND NOT isnan(close) GROUP BY ALL
), s AS (SELECT *, lag(close) OVER (PARTITION BY ticker, date ORDER BY ingested_at) AS before FROM d)
SELECT ticker, date, row_number() OVER w AS version, close, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM s WHERE before IS DISTINCT FROM close WINDOW w AS (PARTITION BY ticker, date ORDER BY ingested_at)
"""

CLEAN_CLOSES_CTE = "clean AS (SELECT ticker, date AS ds, close AS y FROM (" + MERGED_QUOTES_SQL + ") m WHERE close IS NOT NULL)"

CLOSE_PRICES_SQL = """
SELECT ticker, lower(split_part(ticker, '=', 1)) || '_close' AS series_name, date, close
FROM (""" + MERGED_QUOTES_SQL + """) m WHERE date >= DATE '2020-01-01' AND date < DATE '2024-05-31'
"""

QUOTE_QUALITY_SQL = """
WITH q AS (SELECT *, CASE WHEN isnan(close) THEN NULL ELSE close END AS c FROM fx_quotes),
r AS (SELECT ticker, count(*) AS n_rows, count(*) FILTER (WHERE c IS NULL) AS n_null_close,
             count(*) FILTER (WHERE dayofweek(date) IN (0, 6)) AS n_weekend,
             count(*) FILTER (WHERE ingested_at > CAST(date AS TIMESTAMP) + INTERVAL 2 DAY) AS n_late
      FROM q GROUP BY ticker),
dd AS (SELECT ticker, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM fx_quotes) GROUP BY ticker),
k AS (SELECT ticker, count(*) FILTER (WHERE k >= 2) AS n_conflicts
      FROM (SELECT ticker, date, count(DISTINCT c) AS k FROM q WHERE c IS NOT NULL GROUP BY 1, 2) GROUP BY ticker)
SELECT r.ticker, n_rows, n_null_close, n_rows - n_distinct AS n_exact_repeats, coalesce(n_conflicts, 0) AS n_conflicts,
       n_weekend, n_late
FROM r LEFT JOIN dd USING (ticker) LEFT JOIN k USING (ticker)
"""
