"""Per-series window operators on the long ``(ticker, ds, y)`` table.

Every window is partitioned by ticker and ordered by date. A ticker's rows are
bounded by the calendar (one row per trading day), so one partition never holds
more than a few thousand rows however many pairs the table grows to; the work
spreads across tickers. Frames are running (``unboundedPreceding .. current``);
a look-ahead is written as a running frame over the reversed order, because
Spark re-evaluates an ``unboundedFollowing`` frame for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillcast.functions.columns import direction
from quillcast.operators.frames import rows_with_missing

SERIES = ["ticker", "ds", "y"]


def by_ticker(order=None) -> Window:
    return Window.partitionBy("ticker").orderBy(order if order is not None else F.col("ds"))


def _running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def union_dates(series: DataFrame) -> DataFrame:
    """Every date on which any ticker has a row (bounded by the calendar)."""
    return series.select("ds").distinct()


def align_series(merged_series: DataFrame) -> DataFrame:
    """Long-form alignment of all tickers on the union of their dates.

    Each ticker gets every union date between its own first and last date; ``y``
    is its value that day or NULL. Built from equi-joins only: each ticker's
    calendar range is exploded and matched to the union dates, which the planner
    may broadcast since there is at most one row per calendar day.
    """
    ranges = merged_series.groupBy("ticker").agg(F.min("ds").alias("lo"), F.max("ds").alias("hi"))
    days = ranges.select("ticker", F.explode(F.sequence("lo", "hi")).alias("ds"))
    grid = days.join(union_dates(merged_series), "ds", "inner")
    return grid.join(merged_series, ["ticker", "ds"], "left").select(*SERIES)


def missing_rows(aligned: DataFrame) -> DataFrame:
    """Dates on which any ticker (within its own range) has no value, with those tickers."""
    return (rows_with_missing(aligned, ["y"]).groupBy("ds")
            .agg(F.count(F.lit(1)).alias("n_missing"), F.sort_array(F.collect_list("ticker")).alias("missing_tickers")))


def forward_fill(aligned: DataFrame, col: str = "y", out: str = "y_filled") -> DataFrame:
    """Carry the last observed value forward; NULL before the first observation."""
    return aligned.withColumn(out, F.last(col, ignorenulls=True).over(_running(by_ticker())))


def backward_fill(df: DataFrame, col: str = "y", out: str = "y_bfill") -> DataFrame:
    """Take the next later observed value; NULL after the last observation."""
    return df.withColumn(out, F.last(col, ignorenulls=True).over(_running(by_ticker(F.col("ds").desc()))))


def interpolate(aligned: DataFrame, col: str = "y", out: str = "y_interp") -> DataFrame:
    """Linear fill by row position (not elapsed days) between observed neighbours.

    Leading gaps stay NULL; trailing gaps take the last observed value.
    """
    pos = F.row_number().over(by_ticker())
    df = aligned.withColumn("_pos", pos).withColumn("_obs_pos", F.when(F.col(col).isNotNull(), F.col("_pos")))
    fwd = _running(by_ticker())
    bwd = _running(by_ticker(F.col("ds").desc()))
    df = (df.withColumn("_a", F.last(col, True).over(fwd)).withColumn("_i", F.last("_obs_pos", True).over(fwd))
            .withColumn("_b", F.last(col, True).over(bwd)).withColumn("_k", F.last("_obs_pos", True).over(bwd)))
    filled = (F.when(F.col(col).isNotNull(), F.col(col))
              .when(F.col("_a").isNull(), F.lit(None))
              .when(F.col("_b").isNull(), F.col("_a"))
              .otherwise(F.col("_a") + (F.col("_b") - F.col("_a")) * (F.col("_pos") - F.col("_i")) / (F.col("_k") - F.col("_i"))))
    return df.withColumn(out, filled.cast("double")).drop("_pos", "_obs_pos", "_a", "_i", "_b", "_k")


def fill_missing_strategies(aligned: DataFrame) -> DataFrame:
    """Mean, exact median and backward fill of each ticker's gaps, side by side."""
    stats = aligned.groupBy("ticker").agg(F.avg("y").alias("_mean"), F.median("y").alias("_median"))
    df = backward_fill(aligned.join(stats, "ticker", "left"))
    return df.select(*SERIES, F.coalesce("y", "_mean").alias("y_mean"), F.coalesce("y", "_median").alias("y_median"), "y_bfill")


def daily_returns(series: DataFrame) -> DataFrame:
    """``y / previous row's y - 1``; the first row of each ticker is dropped; zero previous gives NULL."""
    prev = F.lag("y").over(by_ticker())
    return (series.withColumn("_prev", prev).filter(F.col("_prev").isNotNull())
            .select(*SERIES, (F.try_divide(F.col("y"), F.when(F.col("_prev") != 0, F.col("_prev"))) - 1).alias("ret")))


def rolling_mean(series: DataFrame, n: int = 7, include_current: bool = True, out: str = "y_rm") -> DataFrame:
    """Mean over the current and ``n - 1`` previous rows (or the ``n`` previous rows); NULL unless all exist."""
    hi = 0 if include_current else -1
    w = by_ticker().rowsBetween(hi - n + 1, hi)
    return series.withColumn(out, F.when(F.count("y").over(w) == n, F.avg("y").over(w)))


def future_direction(series: DataFrame, steps: int = 5) -> DataFrame:
    """Value ``steps`` rows ahead, its change and an up flag; rows without a future row are dropped."""
    fut = F.lead("y", steps).over(by_ticker())
    return (series.withColumn("y_future", fut).filter(F.col("y_future").isNotNull())
            .withColumn("y_change", F.col("y_future") - F.col("y"))
            .withColumn("up", direction("y_change")))


def lead_lag_correlation(returns: DataFrame, signal: DataFrame, value: str, max_lag: int = 5) -> DataFrame:
    """Correlation of a daily signal with each ticker's returns up to ``max_lag`` rows earlier and later.

    ``signal`` has one row per ``ds``. A positive ``lag`` pairs a day's signal with the
    return that many of the ticker's rows later. Every ticker has a row for every lag.
    """
    from quillcast.operators.profile import paired_correlations
    lags = range(-max_lag, max_lag + 1)
    moved = returns.select("ticker", "ds", *[F.lead("ret", k).over(by_ticker()).alias(f"ret_{k}") for k in lags])
    both = moved.join(signal.select("ds", value), "ds", "left")
    return paired_correlations(both, ["ticker"], {(k, value): (value, f"ret_{k}") for k in lags}).select(
        "ticker", F.col("pair.a").alias("lag"), "n", "corr")


def last_rows(series: DataFrame, n: int = 20) -> DataFrame:
    """Each ticker's ``n`` latest rows; ``rn`` is 1 for the latest."""
    rn = F.row_number().over(by_ticker(F.col("ds").desc()))
    return series.withColumn("rn", rn).filter(F.col("rn") <= n)


def chronological_split(series: DataFrame, ratio: float = 0.7) -> DataFrame:
    """First ``floor(n * ratio)`` rows of each ticker (double arithmetic) are train, the rest test."""
    w = by_ticker()
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    cut = F.floor(n.cast("double") * F.lit(ratio).cast("double"))
    return series.withColumn("split", F.when(F.row_number().over(w) <= cut, "train").otherwise("test"))


def date_window_split(series: DataFrame, train=("2010-01-01", "2021-12-31"), test=("2022-01-01", "2024-05-31")) -> DataFrame:
    """Label rows by two inclusive date ranges; rows outside both are dropped."""
    ds = F.col("ds")
    lab = (F.when(ds.between(F.lit(train[0]).cast("date"), F.lit(train[1]).cast("date")), "train")
           .when(ds.between(F.lit(test[0]).cast("date"), F.lit(test[1]).cast("date")), "test"))
    return series.withColumn("split", lab).filter(F.col("split").isNotNull())


def future_frame(series: DataFrame, periods: int = 20) -> DataFrame:
    """History dates plus the next ``periods`` weekdays after each ticker's last date.

    ``periods`` weekdays always fit in ``periods * 7 / 5 + 3`` calendar days.
    """
    hist = series.select("ticker", "ds", F.lit(False).alias("is_future"))
    last = series.groupBy("ticker").agg(F.max("ds").alias("last"))
    span = periods * 7 // 5 + 3
    cand = last.select("ticker", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", span))).alias("ds"))
    cand = cand.filter(~F.dayofweek("ds").isin(1, 7))
    cand = cand.withColumn("_k", F.row_number().over(by_ticker())).filter(F.col("_k") <= periods)
    return hist.unionByName(cand.select("ticker", "ds", F.lit(True).alias("is_future")))


# Expected-result SQL (DuckDB). Each builds on the clean close CTE of the quotes module.
def _with_clean(body: str) -> str:
    from quillcast.operators.quotes import CLEAN_CLOSES_CTE
    return "WITH " + CLEAN_CLOSES_CTE + ", " + body


ALIGNED_CTE_BODY = """
merged AS (SELECT ticker, date AS ds, close AS y FROM ({merged}) m0),
rng AS (SELECT ticker, min(ds) lo, max(ds) hi FROM merged GROUP BY ticker),
u AS (SELECT DISTINCT ds FROM merged),
aligned AS (SELECT r.ticker, u.ds, m.y FROM rng r JOIN u ON u.ds BETWEEN r.lo AND r.hi
            LEFT JOIN merged m ON m.ticker = r.ticker AND m.ds = u.ds)
"""


def aligned_sql(select: str) -> str:
    from quillcast.operators.quotes import MERGED_QUOTES_SQL
    return "WITH " + ALIGNED_CTE_BODY.format(merged=MERGED_QUOTES_SQL) + select


ALIGN_SERIES_SQL = aligned_sql("SELECT ticker, ds, y FROM aligned")

MISSING_ROWS_SQL = aligned_sql(
    "SELECT ds, count(*) AS n_missing, list_sort(list(ticker)) AS missing_tickers FROM aligned WHERE y IS NULL GROUP BY ds")

FORWARD_FILL_SQL = aligned_sql(
    "SELECT ticker, ds, y, last_value(y IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y_filled FROM aligned")

INTERPOLATE_SQL = aligned_sql("""
, p AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ds) AS pos FROM aligned),
q AS (SELECT *, CASE WHEN y IS NOT NULL THEN pos END AS op FROM p),
r AS (SELECT *,
  last_value(y IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) a,
  last_value(op IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) i,
  last_value(y IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) b,
  last_value(op IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) k
  FROM q)
SELECT ticker, ds, y, CASE WHEN y IS NOT NULL THEN y WHEN a IS NULL THEN NULL WHEN b IS NULL THEN a
  ELSE a + (b - a) * (pos - i) / (k - i) END AS y_interp FROM r""")

FILL_STRATEGIES_SQL = aligned_sql("""
, st AS (SELECT ticker, avg(y) m, median(y) md FROM aligned GROUP BY ticker)
SELECT a.ticker, ds, y, coalesce(y, m) AS y_mean, coalesce(y, md) AS y_median,
  last_value(y IGNORE NULLS) OVER (PARTITION BY a.ticker ORDER BY ds DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y_bfill
FROM aligned a JOIN st USING (ticker)""")

DAILY_RETURNS_CTE = """returns AS (
  SELECT ticker, ds, y, y / CASE WHEN prev <> 0 THEN prev END - 1 AS ret
  FROM (SELECT *, lag(y) OVER (PARTITION BY ticker ORDER BY ds) AS prev FROM clean) x WHERE prev IS NOT NULL)"""

DAILY_RETURNS_SQL = _with_clean(DAILY_RETURNS_CTE + " SELECT * FROM returns")

ROLLING_MEAN_SQL = _with_clean("""w AS (SELECT *, avg(y) OVER f AS m, count(y) OVER f AS c FROM clean
  WINDOW f AS (PARTITION BY ticker ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT ticker, ds, y, CASE WHEN c = 7 THEN m END AS y_rm FROM w""")

FUTURE_DIRECTION_SQL = _with_clean("""f AS (SELECT *, lead(y, 5) OVER (PARTITION BY ticker ORDER BY ds) AS y_future FROM clean)
SELECT ticker, ds, y, y_future, y_future - y AS y_change, CASE WHEN y_future - y > 0 THEN 1 ELSE 0 END AS up
FROM f WHERE y_future IS NOT NULL""")

LAST_ROWS_SQL = _with_clean("""r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ds DESC) AS rn FROM clean)
SELECT ticker, ds, y, rn FROM r WHERE rn <= 20""")

CHRONO_SPLIT_CTE = """split AS (SELECT ticker, ds, y,
  CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY ds) <= floor(count(*) OVER (PARTITION BY ticker) * 0.7::DOUBLE)
       THEN 'train' ELSE 'test' END AS split FROM clean)"""

CHRONO_SPLIT_SQL = _with_clean(CHRONO_SPLIT_CTE + " SELECT * FROM split")

DATE_WINDOW_SPLIT_SQL = _with_clean("""s AS (SELECT *, CASE WHEN ds BETWEEN DATE '2010-01-01' AND DATE '2021-12-31' THEN 'train'
  WHEN ds BETWEEN DATE '2022-01-01' AND DATE '2024-05-31' THEN 'test' END AS split FROM clean)
SELECT * FROM s WHERE split IS NOT NULL""")

FUTURE_FRAME_SQL = _with_clean("""l AS (SELECT ticker, max(ds) AS last FROM clean GROUP BY ticker),
c AS (SELECT ticker, CAST(unnest(generate_series(last + 1, last + 31, INTERVAL 1 DAY)) AS DATE) AS ds FROM l),
f AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ds) AS k FROM c WHERE dayofweek(ds) NOT IN (0, 6))
SELECT ticker, ds, false AS is_future FROM clean UNION ALL SELECT ticker, ds, true FROM f WHERE k <= 20""")


def align_on_all_dates(series: DataFrame) -> DataFrame:
    """Every ticker on every date any ticker has (the full union, not clipped to its own range).

    The overall first and last dates are two scalars read on the driver; each
    ticker's calendar is exploded between them and matched to the union dates.
    """
    dates = union_dates(series)
    lo, hi = dates.agg(F.min("ds"), F.max("ds")).first()
    tick = series.select("ticker").distinct()
    if lo is None:
        return series.select(*SERIES).limit(0)
    days = tick.select("ticker", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("ds"))
    return days.join(dates, "ds").join(series, ["ticker", "ds"], "left").select(*SERIES)
