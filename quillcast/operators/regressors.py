"""External regressors: case counts, vaccination rates, macro indicators and
their same-day or lagged attachment to the price series.

Regressor tables have at most one row per calendar day (or per continent and
day), so joining them to the series is an equi-join whose small side the planner
broadcasts by its size statistics. Lags are calendar days (``ds - 14``), never
rows, so a value is only used when it was known 14 days earlier.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.functions.columns import direction
from quillcast.operators.as_of import latest_values
from quillcast.operators.news import RELEVANT_NEWS_SQL
from quillcast.operators.profile import paired_correlations, pearson
from quillcast.operators.series import by_ticker

# Continents whose case counts and vaccination rates the forecasts use.
MEMBER_CONTINENTS = ["Europe", "North America"]
# Output names of the macro indicators.
MACRO_NAMES = {"cpi_index": "consumer_price_index", "gdp_level": "gdp_us", "breakeven_rate": "inflation"}
LAGGED_REGRESSORS = ["consumer_price_index", "gdp_us", "inflation", "covid_us", "covid_eu"]


def continent_daily_cases(health: DataFrame) -> DataFrame:
    """New cases per continent and day; aggregate rows (NULL continent) are dropped; all-NULL sums to 0."""
    return (health.filter(F.col("continent").isNotNull())
            .groupBy("continent", F.col("date").alias("ds"))
            .agg(F.coalesce(F.sum("new_cases"), F.lit(0.0)).alias("new_cases"),
                 F.count("new_cases").alias("n_reporting")))


def member_vaccination_mean(health: DataFrame, continents: list[str] | None = MEMBER_CONTINENTS,
                            iso_codes: list[str] | None = None) -> DataFrame:
    """Unweighted daily mean vaccination rate over member rows (by continent or code)."""
    member = F.lit(False)
    if continents:
        member = member | F.col("continent").isin(continents)
    if iso_codes:
        member = member | F.col("iso_code").isin(iso_codes)
    return (health.filter(member).groupBy(F.col("date").alias("ds"))
            .agg(F.avg("total_vaccinations_per_hundred").alias("vaccination_rate"),
                 F.count("total_vaccinations_per_hundred").alias("n_countries")))


def macro_by_day(macro: DataFrame) -> DataFrame:
    return macro.select(F.col("obs_date").alias("ds"), *[F.col(k).alias(v) for k, v in MACRO_NAMES.items()])


def _continent(cases: DataFrame, name: str, out: str) -> DataFrame:
    return cases.filter(F.col("continent") == name).select("ds", F.col("new_cases").alias(out))


def lagged_regressors(series: DataFrame, macro: DataFrame, cases: DataFrame, lag_days: int = 14) -> DataFrame:
    """Attach macro values and Europe / North America cases observed exactly ``lag_days`` earlier.

    Macro values are NULL when absent that day (no carrying forward); case counts
    missing that day are 0.
    """
    s = series.withColumn("_lag", F.date_sub("ds", lag_days))
    m = macro_by_day(macro).withColumnRenamed("ds", "_lag")
    us = _continent(cases, "North America", "covid_us").withColumnRenamed("ds", "_lag")
    eu = _continent(cases, "Europe", "covid_eu").withColumnRenamed("ds", "_lag")
    j = s.join(m, "_lag", "left").join(us, "_lag", "left").join(eu, "_lag", "left")
    return j.select("ticker", "ds", "y", "consumer_price_index", "gdp_us", "inflation",
                    F.coalesce("covid_us", F.lit(0.0)).alias("covid_us"),
                    F.coalesce("covid_eu", F.lit(0.0)).alias("covid_eu"))


def known_regressors(series: DataFrame, macro: DataFrame, cases: DataFrame, lag_days: int = 14) -> DataFrame:
    """Attach what was known ``lag_days`` earlier: each indicator's latest value by then, and that day's case counts.

    Indicators are published monthly or quarterly, so the latest value is the one in
    force; it stays NULL before the first. Case counts missing that day are 0.
    """
    named = macro.select("obs_date", *[F.col(k).alias(v) for k, v in MACRO_NAMES.items()])
    known = latest_values(series, named, list(MACRO_NAMES.values()), lag_days=lag_days)
    counts = cases.groupBy(F.date_add("ds", lag_days).alias("ds")).agg(
        *[F.max(F.when(F.col("continent") == name, F.col("new_cases"))).alias(out)
          for name, out in (("North America", "covid_us"), ("Europe", "covid_eu"))])
    return known.join(counts, "ds", "left").select(
        *known.columns, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("covid_us", "covid_eu")])


def modelling_panel(series: DataFrame, macro: DataFrame, cases: DataFrame, vaccination: DataFrame,
                    relevant: DataFrame) -> DataFrame:
    """Every close with all signals as known on its day, and the pair's later direction.

    ``vaccination`` has one row per day; ``relevant`` one per headline. ``up`` compares
    the close five rows ahead and is NULL on a ticker's last five rows. One row per close.
    """
    future = F.lead("y", 5).over(by_ticker())
    directed = series.withColumn("up", F.when(future.isNotNull(), direction(future - F.col("y"))))
    headlines = relevant.groupBy(F.col("news_date").alias("ds")).agg(F.count(F.lit(1)).alias("n_relevant"))
    return (known_regressors(directed, macro, cases).join(vaccination.select("ds", "vaccination_rate"), "ds", "left")
            .join(headlines, "ds", "left")
            .select("ticker", "ds", "y", *LAGGED_REGRESSORS, "vaccination_rate",
                    F.coalesce("n_relevant", F.lit(0)).alias("n_relevant"), "up"))


def regressor_matrix(lagged: DataFrame, regressors: list[str] = LAGGED_REGRESSORS) -> DataFrame:
    """Pearson correlation of every two regressors per ticker, each over the rows that hold both."""
    pairs = {pair: pair for pair in combinations(sorted(regressors), 2)}
    return paired_correlations(lagged, ["ticker"], pairs).select(
        "ticker", F.col("pair.a").alias("regressor_a"), F.col("pair.b").alias("regressor_b"), "n", "corr")


def complete_regressor_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with every named regressor present, as required before a fit."""
    return df.dropna(subset=cols)


def lead_aligned_panel(series: DataFrame, cases: DataFrame, macro: DataFrame, days: int = 14) -> DataFrame:
    """Closes re-dated ``days`` earlier, inner-joined with same-day cases and macro rows."""
    s = series.select("ticker", F.date_sub("ds", days).alias("ds"), "y")
    eu = _continent(cases, "Europe", "new_cases_europe")
    na = _continent(cases, "North America", "new_cases_america")
    return (s.join(eu, "ds").join(na, "ds").join(macro_by_day(macro), "ds")
            .select("ticker", "ds", "y", "new_cases_europe", "new_cases_america",
                    "consumer_price_index", "gdp_us", "inflation"))


def regressor_correlation(lagged: DataFrame, regressors: list[str] = LAGGED_REGRESSORS) -> DataFrame:
    """Pearson correlation of each ticker's close with each regressor on complete rows; pairs without any have ``n`` 0."""
    long = lagged.unpivot(["ticker", "y"], regressors, "regressor", "x")
    both = F.col("y").isNotNull() & F.col("x").isNotNull()
    return (long.groupBy("ticker", "regressor")
            .agg(F.count_if(both).alias("n"), pearson(F.when(both, F.col("y")), F.when(both, F.col("x"))).alias("_c"))
            .select("ticker", "regressor", "n", F.when(F.col("n") >= 2, F.col("_c")).alias("corr")))


def attach_regressors(series: DataFrame, regressors: DataFrame, how: str = "left") -> DataFrame:
    """Same-day features joined on ``ds`` (inner drops days without them)."""
    return series.join(regressors, "ds", how)


# Expected-result SQL (DuckDB).
CONTINENT_CASES_SQL = """
SELECT continent, date AS ds, coalesce(sum(new_cases), 0.0) AS new_cases, count(new_cases) AS n_reporting
FROM health_daily WHERE continent IS NOT NULL GROUP BY continent, date
"""

MEMBER_VACCINATION_SQL = """
SELECT date AS ds, avg(total_vaccinations_per_hundred) AS vaccination_rate,
       count(total_vaccinations_per_hundred) AS n_countries
FROM health_daily WHERE continent IN ('Europe', 'North America') GROUP BY date
"""


def _lagged_sql(select: str) -> str:
    from quillcast.operators.series import _with_clean
    return _with_clean("cases AS (" + CONTINENT_CASES_SQL + """),
lagged AS (SELECT c.ticker, c.ds, c.y, m.cpi_index AS consumer_price_index, m.gdp_level AS gdp_us,
  m.breakeven_rate AS inflation, coalesce(na.new_cases, 0.0) AS covid_us, coalesce(eu.new_cases, 0.0) AS covid_eu
  FROM clean c
  LEFT JOIN macro_indicators m ON m.obs_date = c.ds - 14
  LEFT JOIN cases na ON na.continent = 'North America' AND na.ds = c.ds - 14
  LEFT JOIN cases eu ON eu.continent = 'Europe' AND eu.ds = c.ds - 14) """ + select)


LAGGED_REGRESSORS_SQL = _lagged_sql("SELECT * FROM lagged")

REGRESSOR_CORRELATION_SQL = _lagged_sql(""", long AS (
  SELECT ticker, y, 'consumer_price_index' AS regressor, consumer_price_index AS x FROM lagged UNION ALL
  SELECT ticker, y, 'gdp_us', gdp_us FROM lagged UNION ALL SELECT ticker, y, 'inflation', inflation FROM lagged UNION ALL
  SELECT ticker, y, 'covid_us', covid_us FROM lagged UNION ALL SELECT ticker, y, 'covid_eu', covid_eu FROM lagged)
, paired AS (SELECT ticker, regressor, CASE WHEN x IS NOT NULL THEN y END AS y, CASE WHEN y IS NOT NULL THEN x END AS x FROM long)
SELECT ticker, regressor, count(x) AS n,
  CASE WHEN count(x) >= 2 AND stddev_samp(y) > 0 AND stddev_samp(x) > 0
       THEN covar_samp(y, x) / (stddev_samp(y) * stddev_samp(x)) END AS corr
FROM paired GROUP BY ticker, regressor""")

LEAD_ALIGNED_SQL = None


def _lead_sql() -> str:
    from quillcast.operators.series import _with_clean
    return _with_clean("cases AS (" + CONTINENT_CASES_SQL + """)
SELECT c.ticker, c.ds - 14 AS ds, c.y, eu.new_cases AS new_cases_europe, na.new_cases AS new_cases_america,
  m.cpi_index AS consumer_price_index, m.gdp_level AS gdp_us, m.breakeven_rate AS inflation
FROM clean c JOIN cases eu ON eu.continent = 'Europe' AND eu.ds = c.ds - 14
JOIN cases na ON na.continent = 'North America' AND na.ds = c.ds - 14
JOIN macro_indicators m ON m.obs_date = c.ds - 14""")


LEAD_ALIGNED_SQL = _lead_sql()

MODELLING_PANEL_SQL = _lagged_sql(""", rel AS (SELECT news_date AS ds, count(*) AS n FROM (""" + RELEVANT_NEWS_SQL + """) r GROUP BY news_date),
vac AS (""" + MEMBER_VACCINATION_SQL + """),
held AS (SELECT obs_date, nullif(cpi_index, 'nan'::DOUBLE) AS cpi, nullif(gdp_level, 'nan'::DOUBLE) AS gdp,
  nullif(breakeven_rate, 'nan'::DOUBLE) AS rate FROM macro_indicators),
days AS (SELECT ds, (SELECT arg_max(cpi, obs_date) FROM held WHERE obs_date <= ds - 14 AND cpi IS NOT NULL) AS cpi,
  (SELECT arg_max(gdp, obs_date) FROM held WHERE obs_date <= ds - 14 AND gdp IS NOT NULL) AS gdp,
  (SELECT arg_max(rate, obs_date) FROM held WHERE obs_date <= ds - 14 AND rate IS NOT NULL) AS rate
  FROM (SELECT DISTINCT ds FROM clean) d),
f AS (SELECT *, lead(y, 5) OVER (PARTITION BY ticker ORDER BY ds) AS later FROM lagged)
SELECT f.ticker, f.ds, f.y, days.cpi AS consumer_price_index, days.gdp AS gdp_us, days.rate AS inflation, covid_us, covid_eu,
  vaccination_rate, coalesce(rel.n, 0) AS n_relevant, CASE WHEN later > f.y THEN 1 WHEN later IS NOT NULL THEN 0 END AS up
FROM f JOIN days USING (ds) LEFT JOIN vac USING (ds) LEFT JOIN rel USING (ds)""")

REGRESSOR_MATRIX_SQL = _lagged_sql(""", long AS (UNPIVOT (SELECT ticker, ds, consumer_price_index, covid_eu, covid_us, gdp_us, inflation FROM lagged)
  ON consumer_price_index, covid_eu, covid_us, gdp_us, inflation INTO NAME regressor VALUE x),
names AS (SELECT unnest(['consumer_price_index', 'covid_eu', 'covid_us', 'gdp_us', 'inflation']) AS name),
grid AS (SELECT ticker, a.name AS a, b.name AS b FROM (SELECT DISTINCT ticker FROM lagged) t, names a, names b WHERE a.name < b.name),
met AS (SELECT l.ticker, l.regressor AS a, r.regressor AS b, l.x, r.x AS z
  FROM long l JOIN long r ON l.ticker = r.ticker AND l.ds = r.ds AND l.regressor < r.regressor)
SELECT g.ticker, g.a AS regressor_a, g.b AS regressor_b, count(x) AS n,
  CASE WHEN count(x) >= 2 AND min(x) < max(x) AND min(z) < max(z)
       THEN covar_samp(x, z) / (stddev_samp(x) * stddev_samp(z)) END AS corr
FROM grid g LEFT JOIN met o ON o.ticker = g.ticker AND o.a = g.a AND o.b = g.b GROUP BY ALL""")
