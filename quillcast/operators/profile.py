"""Profiles of tables and series: missing values, summaries, volatility,
correlation, histograms and tail risk.

Every profile is a grouped aggregation keyed by ticker (or by column), so it
aggregates partially before its single shuffle. Exact percentiles hold one
ticker's values in memory, which the calendar bounds; the approximate variants
use mergeable sketches and suit very many series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.operators.frames import present, union_all
from quillcast.session import ensure_importable


def missing_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, present values, missing share and an any-missing flag.

    One aggregation per table computes every column's present count in a single
    scan; ``unpivot`` then turns the wide row into one row per column.
    """
    profiles = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(present(f)).alias(f"p{i}") for i, f in enumerate(fields)]
        wide = df.agg(*aggs)
        long = wide.unpivot(["n_rows"], [f"p{i}" for i in range(len(fields))], "slot", "n_present")
        names = F.create_map(*[x for i, f in enumerate(fields) for x in (F.lit(f"p{i}"), F.lit(f.name))])
        profiles.append(long.select(F.lit(name).alias("table_name"), names[F.col("slot")].alias("column_name"),
                                    "n_rows", "n_present"))
    return union_all(profiles).select("table_name", "column_name", "n_rows", "n_present",
                      (1 - F.try_divide(F.col("n_present"), F.col("n_rows"))).alias("missing_share"),
                      (F.col("n_present") < F.col("n_rows")).alias("any_missing"))


def describe_series(series: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum per ticker."""
    q = F.percentile("y", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (series.groupBy("ticker").agg(F.count("y").alias("n"), F.avg("y").alias("mean"),
                                         F.stddev_samp("y").alias("std"), F.min("y").alias("min"),
                                         q.alias("_q"), F.max("y").alias("max"))
            .select("ticker", "n", "mean", "std", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "max"))


def return_volatility(returns: DataFrame, decimals: int = 3) -> DataFrame:
    """Sample deviation of returns per ticker with at least two returns, rounded half-even."""
    return (returns.filter(F.col("ret").isNotNull()).groupBy("ticker")
            .agg(F.count("ret").alias("n_returns"), F.stddev_samp("ret").alias("volatility_raw"))
            .filter(F.col("n_returns") >= 2)
            .select("ticker", "n_returns", F.bround("volatility_raw", decimals).alias("volatility"), "volatility_raw"))


def pearson(a, b):
    """Pearson correlation that is NULL (not an error) on zero variance."""
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def paired_correlations(df: DataFrame, keys: list[str], pairs: dict[tuple, tuple[str, str]]) -> DataFrame:
    """``(keys, pair, n, corr)``: Pearson correlation of several pairs of columns, each over the rows that hold both.

    ``pairs`` maps a two-part name, returned as ``pair.a`` and ``pair.b``, to two columns.
    All pairs come from one aggregation, whose partial sums merge. ``corr`` is NULL for
    fewer than two rows or a column with one value only.
    """
    stats = []
    for i, (first, second) in enumerate(pairs.values()):
        a, b = F.when(F.col(second).isNotNull(), F.col(first)), F.when(F.col(first).isNotNull(), F.col(second))
        varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        corr = F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson(a, b))))
        stats.append(F.struct(F.count(a).alias("n"), corr.alias("corr")).alias(f"s{i}"))
    names = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")).alias("pair") for a, b in pairs]
    rows = F.array(*[F.struct(name, F.col(f"s{i}").alias("s")) for i, name in enumerate(names)])
    return (df.groupBy(*keys).agg(*stats).select(*keys, F.explode(rows).alias("r"))
            .select(*keys, "r.pair", "r.s.n", "r.s.corr"))


def _pairwise(x, y):
    both = x.isNotNull() & y.isNotNull()
    xa, ya = F.when(both, x), F.when(both, y)
    n = F.count_if(both)
    return n, F.when(n >= 2, pearson(xa, ya))


CORRELATION_BLOCK = 128  # tickers; two blocks with their full calendars fit a task many times over
_CORRELATIONS = "ticker_a string, ticker_b string, n_common bigint, corr double"


def correlations(names: np.ndarray, x: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> pd.DataFrame:
    """Pairwise-complete correlations between the ``rows`` and ``columns`` of ``x`` (one row per ticker, NaN where absent).

    With ``m`` the presence mask and ``z`` the centred values with zeros where absent,
    ``m m'`` counts common dates, ``z m'`` sums a ticker over the dates its partner has,
    ``z^2 m'`` its squares and ``z z'`` the cross products.
    """
    m = (~np.isnan(x)).astype(float)
    raw = np.where(m > 0, x, 0.0)
    z = np.where(m > 0, x - (raw.sum(1) / np.maximum(m.sum(1), 1))[:, None], 0.0)
    n = m[rows] @ m[columns].T
    sum_a, sum_b = z[rows] @ m[columns].T, m[rows] @ z[columns].T
    some = np.maximum(n, 1)
    spread_a = (z * z)[rows] @ m[columns].T - sum_a ** 2 / some
    spread_b = m[rows] @ (z * z)[columns].T - sum_b ** 2 / some
    size_a, size_b = (raw * raw)[rows] @ m[columns].T, m[rows] @ (raw * raw)[columns].T
    defined = (n >= 2) & (spread_a > 1e-14 * size_a) & (spread_b > 1e-14 * size_b)
    corr = (z[rows] @ z[columns].T - sum_a * sum_b / some) / np.sqrt(np.where(defined, spread_a * spread_b, 1.0))
    a, b = np.broadcast_arrays(names[rows][:, None], names[columns])
    once = a != b if len(np.intersect1d(rows, columns)) == 0 else a < b
    a, b, n, corr, defined = a[once], b[once], n[once], corr[once], defined[once]
    return pd.DataFrame({"ticker_a": np.where(a < b, a, b), "ticker_b": np.where(a < b, b, a), "n_common": n.astype("int64"),
                         "corr": pd.array(corr, "Float64")}).assign(corr=lambda d: d["corr"].where(defined))


def return_correlation(returns: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlation of returns for every pair ``a < b`` of ``tickers`` (default: all).

    Tickers are dealt into blocks. Each pair of blocks is one task that holds both
    blocks' full calendars and computes all its pairs by matrix products, so a
    correlation is final where it is made. The number of pairs grows with the square of the list.
    """
    ensure_importable(returns.sparkSession)
    if tickers is not None:
        returns = returns.filter(F.col("ticker").isin(tickers))
    n_blocks = -(-returns.select("ticker").distinct().count() // CORRELATION_BLOCK) or 1
    series = returns.groupBy("ticker").agg(F.collect_list(F.when(F.col("ret").isNotNull(), F.struct("ds", "ret"))).alias("points"))
    dealt = (series.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(n_blocks)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
             .select("ticker", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     F.transform("points", lambda p: F.unix_date(p.ds)).alias("days"), F.col("points.ret").alias("rets")))

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        first = min((d.min() for d in group.days if len(d)), default=0)
        last = max((d.max() for d in group.days if len(d)), default=0)
        x = np.full((len(group), last - first + 1), np.nan)
        for i, (days, rets) in enumerate(zip(group.days, group.rets)):
            x[i, days - first] = rets
        block = group.block.to_numpy()
        return correlations(group.ticker.to_numpy(), x, np.flatnonzero(block == key[0]), np.flatnonzero(block == key[1]))

    return dealt.groupBy("low", "high").applyInPandas(run, _CORRELATIONS)


def histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of each ticker's values between its minimum and maximum."""
    r = values.select("ticker", F.col(column).alias("ret")).filter(F.col("ret").isNotNull())
    rng = r.groupBy("ticker").agg(F.min("ret").alias("lo"), F.max("ret").alias("hi"))
    j = r.join(rng, "ticker")
    raw_bin = F.floor(F.lit(float(bins)) * (F.col("ret") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1
    b = F.when(F.col("hi") == F.col("lo"), 1).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    width = (F.col("hi") - F.col("lo")) / bins
    return (j.withColumn("bin", b).groupBy("ticker", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
            .select("ticker", "bin",
                    F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
                    "n"))


def returns_histogram(returns: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of each ticker's returns."""
    return histogram(returns, "ret", bins)


def value_at_risk(returns: DataFrame, level: float = 0.05) -> DataFrame:
    """Historical one-day VaR (negated exact quantile) and expected shortfall per ticker."""
    r = returns.filter(F.col("ret").isNotNull())
    q = r.groupBy("ticker").agg(F.count("ret").alias("n_returns"), F.percentile("ret", level).alias("_q"))
    tail = r.join(q, "ticker").filter(F.col("ret") <= F.col("_q")).groupBy("ticker").agg(F.avg("ret").alias("_es"))
    return q.join(tail, "ticker", "left").select("ticker", "n_returns", (-F.col("_q")).alias("var_95"),
                                                  (-F.col("_es")).alias("es_95"))


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with a mergeable sketch; rank error is about ``n / accuracy``."""
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    r = returns.filter(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", probs, accuracy)
    out = r.groupBy("ticker").agg(F.count("ret").alias("n"), q.alias("_q"))
    return out.select("ticker", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q01", "q25", "q50", "q75", "q99"])])


# Expected-result SQL (DuckDB), built on the clean-close and return CTEs of the series module.
def _returns_sql(body: str) -> str:
    from quillcast.operators.series import DAILY_RETURNS_CTE, _with_clean
    return _with_clean(DAILY_RETURNS_CTE + ", " + body)


DESCRIBE_SERIES_SQL = None  # set below


def _describe_sql() -> str:
    from quillcast.operators.series import _with_clean
    return _with_clean("""d AS (SELECT ticker, count(y) AS n, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
  quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS p50, quantile_cont(y, 0.75) AS p75, max(y) AS max
  FROM clean GROUP BY ticker) SELECT * FROM d""")


DESCRIBE_SERIES_SQL = _describe_sql()

RETURN_VOLATILITY_SQL = _returns_sql("""v AS (SELECT ticker, count(ret) AS n_returns, stddev_samp(ret) AS volatility_raw
  FROM returns WHERE ret IS NOT NULL GROUP BY ticker HAVING count(ret) >= 2)
SELECT ticker, n_returns, round_even(volatility_raw, 3) AS volatility, volatility_raw FROM v""")

RETURN_CORRELATION_SQL = _returns_sql("""p AS (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, a.ret AS x, b.ret AS y
  FROM returns a JOIN returns b ON a.ds = b.ds AND a.ticker < b.ticker WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL),
t AS (SELECT DISTINCT ticker FROM returns),
g AS (SELECT ticker_a, ticker_b, count(*) AS n_common,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS corr
  FROM p GROUP BY 1, 2)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, coalesce(g.n_common, 0) AS n_common, g.corr
FROM t a JOIN t b ON a.ticker < b.ticker LEFT JOIN g ON g.ticker_a = a.ticker AND g.ticker_b = b.ticker""")

RETURNS_HISTOGRAM_SQL = _returns_sql("""r AS (SELECT * FROM returns WHERE ret IS NOT NULL),
m AS (SELECT ticker, min(ret) lo, max(ret) hi FROM r GROUP BY ticker),
b AS (SELECT r.ticker, lo, hi, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor(30.0 * (ret - lo) / (hi - lo)) AS BIGINT) + 1, 30) END AS bin
  FROM r JOIN m USING (ticker))
SELECT ticker, CAST(bin AS INT) AS bin, CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 30) END AS lower,
  CASE WHEN hi = lo THEN hi ELSE lo + bin * ((hi - lo) / 30) END AS upper, count(*) AS n
FROM b GROUP BY ticker, bin, lo, hi""")

VALUE_AT_RISK_SQL = _returns_sql("""r AS (SELECT * FROM returns WHERE ret IS NOT NULL),
q AS (SELECT ticker, count(ret) AS n_returns, quantile_cont(ret, 0.05) AS q FROM r GROUP BY ticker)
SELECT q.ticker, n_returns, -q AS var_95, -(SELECT avg(ret) FROM r WHERE r.ticker = q.ticker AND r.ret <= q.q) AS es_95 FROM q""")


def _returns_profile_sql() -> str:
    from quillcast.operators.series import _with_clean
    return _with_clean("""t AS (SELECT DISTINCT ticker FROM clean), u AS (SELECT DISTINCT ds FROM clean),
g AS (SELECT t.ticker, u.ds, c.y FROM t CROSS JOIN u LEFT JOIN clean c ON c.ticker = t.ticker AND c.ds = u.ds),
p AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ds) AS pos FROM g),
q AS (SELECT *, CASE WHEN y IS NOT NULL THEN pos END AS op FROM p),
w AS (SELECT *,
  last_value(y IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) a,
  last_value(op IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) i,
  last_value(y IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) b,
  last_value(op IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) k
  FROM q),
v AS (SELECT ticker, ds, CASE WHEN y IS NOT NULL THEN y WHEN a IS NULL THEN NULL WHEN b IS NULL THEN a
  ELSE a + (b - a) * (pos - i) / (k - i) END AS v FROM w),
r AS (SELECT ticker, ds, v / CASE WHEN lag(v) OVER (PARTITION BY ticker ORDER BY ds) <> 0
  THEN lag(v) OVER (PARTITION BY ticker ORDER BY ds) END - 1 AS ret FROM v),
ok AS (SELECT ds FROM r GROUP BY ds HAVING count(ret) = (SELECT count(*) FROM t)),
kept AS (SELECT r.* FROM r JOIN ok ON ok.ds = r.ds)
SELECT t.ticker, count(kept.ret) AS n_returns, avg(kept.ret) AS mean_return,
  round_even(stddev_samp(kept.ret), 3) AS volatility
FROM t LEFT JOIN kept ON kept.ticker = t.ticker GROUP BY t.ticker""")


# Expected-result SQL (DuckDB): the aligned, interpolated return profile per ticker.
RETURNS_PROFILE_SQL = _returns_profile_sql()
