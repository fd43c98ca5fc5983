"""Forecast jobs: fits, holdout scores, backtests and directional evaluation.

Fits and backtests run one pandas task per ticker (``applyInPandas``); every
join, split, metric and direction score around them is a Spark expression.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcast.operators import evaluation as E
from quillcast.operators import forecast as FC
from quillcast.operators import news as N
from quillcast.operators import regressors as R
from quillcast.operators import series as S
from quillcast.operators.frames import union_all
from quillcast.operators.profile import histogram
from quillcast.plans.inputs import cases, closes, headlines
from quillcast.session import work_path
from quillcast.sources.files import write_metrics
from quillcast.sources.tables import read_table

HORIZON = 14


def _store_params(spark: SparkSession, params: DataFrame, name: str) -> DataFrame:
    path = f"{work_path(spark, name)}/params"
    params.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _store_series(spark: SparkSession, series: DataFrame, name: str) -> DataFrame:
    """A series written once and read back, for jobs that fit, test and compare it: its raw rows are merged only once."""
    path = f"{work_path(spark, name)}/series"
    series.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ fits
def fit_additive(spark: SparkSession, data_dir: str, holdout: bool = False) -> DataFrame:
    """Per-ticker trend and seasonality parameters fitted on all rows; with ``holdout`` on the first 70% only."""
    train = closes(spark, data_dir)
    if holdout:
        train = S.chronological_split(train).filter(F.col("split") == "train")
    return _store_params(spark, FC.fit_additive(train), "fit_additive")


def _known_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes with the five regressors as known 14 days before, complete rows only."""
    known = R.known_regressors(closes(spark, data_dir), read_table(spark, data_dir, "macro_indicators"), cases(spark, data_dir))
    return R.complete_regressor_rows(known, R.LAGGED_REGRESSORS)


def fit_with_regressors(spark: SparkSession, data_dir: str, regressors: list[str] = R.LAGGED_REGRESSORS) -> DataFrame:
    """What each regressor adds to the fitted close, from a fit on all of a pair's complete rows.

    The trend and seasonality parameters of the same fits are stored beside the result.
    """
    known = R.known_regressors(closes(spark, data_dir), read_table(spark, data_dir, "macro_indicators"), cases(spark, data_dir))
    train = R.complete_regressor_rows(known, regressors)
    params = _store_params(spark, FC.fit_additive(train, FC.ModelSpec(regressors=tuple(regressors))), "fit_with_regressors")
    return FC.regressor_weights(params, train, regressors)


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekly and yearly parts of the full-history fit over history plus 20 future weekdays."""
    c = closes(spark, data_dir)
    params = _store_params(spark, FC.fit_additive(c), "forecast_components")
    frame = S.future_frame(c)
    return FC.predict(params, frame, components=True).select(
        "ticker", "ds", "is_future", "trend", "weekly", "yearly", "yhat", "yhat_lower", "yhat_upper")


# ------------------------------------------------------------------ holdout
def _holdout_additive(split: DataFrame, spec: FC.ModelSpec, name: str) -> DataFrame:
    spark = split.sparkSession
    split = _store_series(spark, split, f"{name}_split")
    params = _store_params(spark, FC.fit_additive(split.filter(F.col("split") == "train"), spec), name)
    pred = FC.predict(params, split.filter(F.col("split") == "test"), spec)
    return pred


def _metrics_as(df: DataFrame, model: str) -> DataFrame:
    m = E.forecast_metrics(df, actual="y", predicted="yhat")
    return m.select("ticker", F.lit(model).alias("model"), F.col("n").alias("n_test"), "mae", "pct_mae", "rmse", "bias")


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive model (fit on the first 70%) and the 7-row rolling mean, scored on the last 30%."""
    split = S.chronological_split(closes(spark, data_dir))
    additive = _holdout_additive(split, FC.ModelSpec(), "holdout_forecast")
    rm = S.rolling_mean(split, out="yhat").filter(F.col("split") == "test")
    return _metrics_as(additive, "additive").unionByName(_metrics_as(rm, "rolling_mean"))


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-mean forecast errors on the test rows, with and without the current value."""
    split = S.chronological_split(closes(spark, data_dir))
    variants = []
    for variant, cur in (("with_current", True), ("past_only", False)):
        m = E.forecast_metrics(S.rolling_mean(split, include_current=cur, out="yhat").filter(F.col("split") == "test"))
        variants.append(m.select("ticker", F.lit(variant).alias("variant"), F.col("n").alias("n_test"), "mae", "pct_mae", "rmse", "bias"))
    return union_all(variants)


def _stand_in_test(spark: SparkSession, data_dir: str) -> DataFrame:
    split = S.chronological_split(closes(spark, data_dir))
    return S.rolling_mean(split, out="yhat").filter((F.col("split") == "test") & F.col("yhat").isNotNull())


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.forecast_metrics(_stand_in_test(spark, data_dir))


def error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.error_percentiles(_stand_in_test(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each pair's absolute forecast errors are spread over 30 equal bins."""
    error = F.round(F.abs(F.col("y") - F.col("yhat")), 9)
    return histogram(_stand_in_test(spark, data_dir).withColumn("error", error), "error")


# ------------------------------------------------------------------ backtests
def select_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    c = closes(spark, data_dir)
    return FC.select_cutoffs(c, "range").unionByName(FC.select_cutoffs(c, "last"))


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit at every 2024 cutoff and predict each observed date of the next 14 days."""
    c = closes(spark, data_dir)
    return FC.backtest(c, FC.select_cutoffs(c, "range"), HORIZON)


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and interval coverage of the 2024 backtest per pair and horizon day."""
    return E.backtest_metrics(backtest(spark, data_dir))


def directional_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction outcomes of the 7-close mean held flat from each 2024 cutoff."""
    c = closes(spark, data_dir)
    fc = FC.rolling_mean_forecast(c, FC.select_cutoffs(c, "range"), 7, HORIZON)
    return E.directional_outcomes(fc, c, HORIZON)


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.direction_accuracy(directional_outcomes(spark, data_dir))


def direction_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(directional_outcomes(spark, data_dir))


def _score_backtest(spark: SparkSession, name: str, series: DataFrame, cutoffs: DataFrame,
                    spec: FC.ModelSpec) -> DataFrame:
    """Backtest, keep the outcomes 14 days out, and write accuracy and the confusion matrix."""
    bt = FC.backtest(series, cutoffs, HORIZON, spec)
    root = work_path(spark, name)
    bt.write.mode("errorifexists").parquet(f"{root}/backtest")
    bt = spark.read.parquet(f"{root}/backtest")
    outcomes = E.directional_outcomes(bt, series.select("ticker", "ds", "y"), HORIZON)
    outcomes.write.mode("errorifexists").parquet(f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    write_metrics(E.direction_accuracy(outcomes), f"{root}/accuracy")
    write_metrics(E.confusion_matrix(outcomes), f"{root}/confusion")
    return outcomes


def daily_sentiment(spark: SparkSession, data_dir: str, relevant_only: bool = False) -> DataFrame:
    """Mean predicted sentiment id per headline day (optionally over keyword-relevant headlines)."""
    from quillcast.plans.corpus_jobs import news_sentiment
    s = news_sentiment(spark, data_dir)
    if relevant_only:
        rel = N.relevant_news_dates(headlines(spark, data_dir)).select("news_id")
        s = s.join(rel, "news_id", "left_semi")
    return s.groupBy(F.col("news_date").alias("ds")).agg(F.avg("sentiment_id").alias("sentiment"))


def _sentiment_series(spark: SparkSession, data_dir: str, series: DataFrame | None = None) -> DataFrame:
    """Closes on days with headlines, with the day's mean sentiment (an inner join: days without headlines drop out).

    ``series`` holds the closes if the job has them already. Headlines are scored once per job.
    """
    daily = _store_params(spark, daily_sentiment(spark, data_dir), "daily_sentiment")
    series = closes(spark, data_dir) if series is None else series
    return _store_series(spark, series.join(daily, "ds", "inner"), "sentiment_series")


def _with_vaccination(spark: SparkSession, data_dir: str, sentiment_series: DataFrame) -> DataFrame:
    """The sentiment series with the member countries' mean vaccination rate, complete rows only."""
    vac = R.member_vaccination_mean(read_table(spark, data_dir, "health_daily")).select("ds", "vaccination_rate")
    complete = sentiment_series.join(vac, "ds", "inner").dropna(subset=["sentiment", "vaccination_rate"])
    return _store_series(spark, complete, "vaccination_series")


def sentiment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest with the day's mean headline sentiment as a regressor; direction outcomes 14 days out."""
    s = _sentiment_series(spark, data_dir)
    spec = FC.ModelSpec(regressors=("sentiment",))
    return _score_backtest(spark, "sentiment_forecast", s, FC.select_cutoffs(s, "range"), spec)


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the day's mean headline sentiment goes before a pair's returns or follows them."""
    daily = _store_params(spark, daily_sentiment(spark, data_dir), "daily_sentiment")
    return S.lead_lag_correlation(S.daily_returns(closes(spark, data_dir)), daily, "sentiment")


def sentiment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: directional accuracy with and without the sentiment regressor, same rows and cutoffs."""
    s = _sentiment_series(spark, data_dir)
    cut = FC.select_cutoffs(s, "range")
    out = None
    for name, spec in (("without", FC.ModelSpec()), ("with", FC.ModelSpec(regressors=("sentiment",)))):
        outcomes = E.directional_outcomes(FC.backtest(s, cut, HORIZON, spec), s.select("ticker", "ds", "y"), HORIZON)
        acc = E.direction_accuracy(outcomes).select("ticker", F.col("n").alias(f"n_{name}"),
                                                    F.col("accuracy").alias(f"accuracy_{name}"))
        out = acc if out is None else out.join(acc, "ticker", "full")
    return out.select("ticker", F.coalesce("n_with", "n_without").alias("n"), "accuracy_without", "accuracy_with",
                      (F.col("accuracy_with") - F.col("accuracy_without")).alias("lift"))


def vaccination_sentiment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``sentiment_forecast`` with the member countries' mean vaccination rate as a second regressor."""
    s = _with_vaccination(spark, data_dir, _sentiment_series(spark, data_dir))
    spec = FC.ModelSpec(regressors=("sentiment", "vaccination_rate"))
    return _score_backtest(spark, "vaccination_sentiment_forecast", s, FC.select_cutoffs(s, "range"), spec)


def macro_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest with the five 14-day-lagged regressors over each ticker's last 100 eligible cutoffs.

    Each macro indicator is its latest value known on the lag date.
    """
    s = _known_rows(spark, data_dir)
    spec = FC.ModelSpec(regressors=tuple(R.LAGGED_REGRESSORS))
    return _score_backtest(spark, "macro_forecast", s, FC.select_cutoffs(s, "last"), spec)


def macro_news_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``macro_forecast`` plus same-day sentiment of keyword-relevant headlines; days without any are 2.

    ``sentiment`` in the result is that of ``ds``, the day forecast.
    """
    daily = _store_params(spark, daily_sentiment(spark, data_dir, relevant_only=True), "relevant_sentiment")

    def with_sentiment(df: DataFrame) -> DataFrame:
        return df.join(daily, "ds", "left").withColumn("sentiment", F.coalesce("sentiment", F.lit(2.0)))

    s = with_sentiment(_known_rows(spark, data_dir))
    spec = FC.ModelSpec(regressors=(*R.LAGGED_REGRESSORS, "sentiment"))
    outcomes = _score_backtest(spark, "macro_news_forecast", s, FC.select_cutoffs(s, "last"), spec)
    return with_sentiment(outcomes).select("ticker", "cutoff", "ds", "y_cutoff", "y_ds", "sentiment", "yhat", "actual_up",
                                           "predicted_up")


def regressor_efficacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse ``macro_forecast`` gets without each of its regressors, per pair."""
    s = _known_rows(spark, data_dir)
    spec = FC.ModelSpec(regressors=tuple(R.LAGGED_REGRESSORS))
    forecasts = _store_params(spark, FC.leave_one_out_backtest(s, FC.select_cutoffs(s, "last"), spec, HORIZON), "regressor_efficacy")
    return E.regressor_efficacy(forecasts, s, HORIZON)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors per model and ticker, with backtest direction accuracy where one exists."""
    c = _store_series(spark, closes(spark, data_dir), "closes")
    split = S.chronological_split(c)
    rm = _metrics_as(S.rolling_mean(split, out="yhat").filter(F.col("split") == "test"), "rolling_mean")
    add = _metrics_as(_holdout_additive(split, FC.ModelSpec(), "compare_additive"), "additive")
    sent_series = _sentiment_series(spark, data_dir, c)
    sspec = FC.ModelSpec(regressors=("sentiment",))
    sent = _metrics_as(_holdout_additive(S.chronological_split(sent_series), sspec, "compare_sentiment"), "additive_sentiment")
    acc_add = E.direction_accuracy(_score_backtest(spark, "compare_additive_bt", c, FC.select_cutoffs(c, "range"), FC.ModelSpec()))
    acc_sent = E.direction_accuracy(_score_backtest(spark, "compare_sentiment_bt", sent_series,
                                                    FC.select_cutoffs(sent_series, "range"), sspec))
    vac_series = _with_vaccination(spark, data_dir, sent_series)
    vspec = FC.ModelSpec(regressors=("sentiment", "vaccination_rate"))
    vac = _metrics_as(_holdout_additive(S.chronological_split(vac_series), vspec, "compare_vaccination"),
                      "additive_sentiment_vaccination")
    acc_vac = E.direction_accuracy(_score_backtest(spark, "compare_vaccination_bt", vac_series,
                                                   FC.select_cutoffs(vac_series, "range"), vspec))
    accs = (acc_add.select("ticker", F.lit("additive").alias("model"), "accuracy")
            .unionByName(acc_sent.select("ticker", F.lit("additive_sentiment").alias("model"), "accuracy"))
            .unionByName(acc_vac.select("ticker", F.lit("additive_sentiment_vaccination").alias("model"), "accuracy"))
            .filter(F.col("ticker") != "ALL"))
    return union_all([rm, add, sent, vac]).join(accs, ["ticker", "model"], "left")


def _regular_cutoffs(series: DataFrame, period_days: int, initial_days: int | None = None,
                     lookback_days: int | None = None, horizon: int = HORIZON) -> DataFrame:
    """Regular cutoffs: the last observed date in each ``period_days`` window ending at a target date.

    Targets step back every ``period_days`` from ``last - horizon`` down to
    ``first + initial_days`` (or to ``last - lookback_days``); a series shorter
    than the initial window gets none. Each target's window of days is exploded
    and equi-joined to the series, so the work is bounded by the calendar rather
    than by pairs of rows.
    """
    rng = series.groupBy("ticker").agg(F.min("ds").alias("lo"), F.max("ds").alias("hi"))
    stop = F.date_sub("hi", horizon)
    start = F.date_add("lo", initial_days) if initial_days is not None else F.date_sub("hi", lookback_days)
    targets = rng.filter(start <= stop).select(
        "ticker", F.explode(F.sequence(stop, start, F.expr(f"INTERVAL -{period_days} DAYS"))).alias("target"))
    days = targets.select("ticker", "target", F.explode(F.sequence(F.date_sub("target", period_days - 1), F.col("target"))).alias("ds"))
    hit = days.join(series.select("ticker", "ds"), ["ticker", "ds"])
    return hit.groupBy("ticker", "target").agg(F.max("ds").alias("cutoff")).select("ticker", "cutoff").distinct()


def expanding_backtest(spark: SparkSession, data_dir: str, initial_days: int = 730, period_days: int = 90) -> DataFrame:
    """Backtest after a two-year initial window, refitting every 90 days back from the end, predicting 14 days.

    Pairs with less history than the initial window give no rows.
    """
    c = closes(spark, data_dir)
    bt = FC.backtest(c, _regular_cutoffs(c, period_days, initial_days=initial_days), HORIZON)
    return bt.withColumn("horizon_days", F.datediff("ds", "cutoff"))


TUNING_GRID = [{"changepoint_prior": cp, "seasonality_prior": sp} for cp in (0.01, 0.05, 0.5) for sp in (1.0, 10.0)]


def forecast_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest MAE of each setting per ticker over regular cutoffs in the last year; best setting flagged."""
    c = closes(spark, data_dir)
    cut = _regular_cutoffs(c, 30, lookback_days=365)
    settings = []
    for i, g in enumerate(TUNING_GRID):
        spec = replace(FC.ModelSpec(), changepoint_prior=g["changepoint_prior"], seasonality_prior=g["seasonality_prior"])
        settings.append(E.forecast_metrics(FC.backtest(c, cut, HORIZON, spec)).select(
            "ticker", F.lit(i).alias("setting"), F.lit(g["changepoint_prior"]).alias("changepoint_prior"),
            F.lit(g["seasonality_prior"]).alias("seasonality_prior"), "n", "mae", "rmse"))
    w = Window.partitionBy("ticker").orderBy(F.col("mae").asc_nulls_last(), "setting")
    return union_all(settings).withColumn("best", F.row_number().over(w) == 1)
