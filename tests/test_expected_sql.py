"""Jobs with exactly stated results, compared with their expected-result SQL in DuckDB."""

import pytest

from quillcast.operators import corpus as CO
from quillcast.operators import evaluation as EV
from quillcast.operators import forecast as FO
from quillcast.operators import news as N
from quillcast.operators import profile as P
from quillcast.operators import quotes as Q
from quillcast.operators import regressors as R
from quillcast.operators import series as S
from quillcast.plans import corpus_jobs, forecast_jobs, news_jobs, quote_jobs, regressor_jobs

from .conftest import assert_frames_match, data_root, duck, odd_dir

CASES = {
    "ingest_quotes": (quote_jobs.ingest_quotes, Q.MERGED_QUOTES_SQL),
    "quote_history": (quote_jobs.quote_history, Q.QUOTE_HISTORY_SQL),
    "quote_quality_report": (quote_jobs.quote_quality_report, Q.QUOTE_QUALITY_SQL),
    "close_prices": (quote_jobs.close_prices, Q.CLOSE_PRICES_SQL),
    "ingest_news": (news_jobs.ingest_news, N.CLEAN_HEADLINES_SQL),
    "news_date_audit": (news_jobs.news_date_audit, N.NEWS_DATE_AUDIT_SQL),
    "headline_dedup_report": (news_jobs.headline_dedup_report, N.HEADLINE_DEDUP_SQL),
    "relevant_news_dates": (news_jobs.relevant_news_dates, N.RELEVANT_NEWS_SQL),
    "align_series": (quote_jobs.align_series, S.ALIGN_SERIES_SQL),
    "missing_rows": (quote_jobs.missing_rows, S.MISSING_ROWS_SQL),
    "forward_fill": (quote_jobs.forward_fill, S.FORWARD_FILL_SQL),
    "interpolate_gaps": (quote_jobs.interpolate_gaps, S.INTERPOLATE_SQL),
    "fill_missing_strategies": (quote_jobs.fill_missing_strategies, S.FILL_STRATEGIES_SQL),
    "daily_returns": (quote_jobs.daily_returns, S.DAILY_RETURNS_SQL),
    "rolling_mean": (quote_jobs.rolling_mean, S.ROLLING_MEAN_SQL),
    "future_direction": (quote_jobs.future_direction, S.FUTURE_DIRECTION_SQL),
    "last_rows": (quote_jobs.last_rows, S.LAST_ROWS_SQL),
    "chronological_split": (quote_jobs.chronological_split, S.CHRONO_SPLIT_SQL),
    "date_window_split": (quote_jobs.date_window_split, S.DATE_WINDOW_SPLIT_SQL),
    "future_frame": (quote_jobs.future_frame, S.FUTURE_FRAME_SQL),
    "describe_series": (quote_jobs.describe_series, P.DESCRIBE_SERIES_SQL),
    "return_volatility": (quote_jobs.return_volatility, P.RETURN_VOLATILITY_SQL),
    "return_correlation": (quote_jobs.return_correlation, P.RETURN_CORRELATION_SQL),
    "returns_histogram": (quote_jobs.returns_histogram, P.RETURNS_HISTOGRAM_SQL),
    "value_at_risk": (quote_jobs.value_at_risk, P.VALUE_AT_RISK_SQL),
    "returns_profile": (quote_jobs.returns_profile, P.RETURNS_PROFILE_SQL),
    "continent_daily_cases": (regressor_jobs.continent_daily_cases, R.CONTINENT_CASES_SQL),
    "member_vaccination_mean": (regressor_jobs.member_vaccination_mean, R.MEMBER_VACCINATION_SQL),
    "lagged_regressors": (regressor_jobs.lagged_regressors, R.LAGGED_REGRESSORS_SQL),
    "lead_aligned_panel": (regressor_jobs.lead_aligned_panel, R.LEAD_ALIGNED_SQL),
    "regressor_correlation": (regressor_jobs.regressor_correlation, R.REGRESSOR_CORRELATION_SQL),
    "attach_news": (news_jobs.attach_news, N.ATTACH_NEWS_SQL),
    "label_news_direction": (news_jobs.label_news_direction, N.LABEL_NEWS_DIRECTION_SQL),
    "corpus_split": (news_jobs.corpus_split, N.CORPUS_SPLIT_SQL),
    "forecast_metrics": (forecast_jobs.forecast_metrics, EV.FORECAST_METRICS_SQL),
    "error_percentiles": (forecast_jobs.error_percentiles, EV.ERROR_PERCENTILES_SQL),
    "error_histogram": (forecast_jobs.error_histogram, EV.ERROR_HISTOGRAM_SQL),
    "rolling_baseline": (forecast_jobs.rolling_baseline, EV.ROLLING_BASELINE_SQL),
    "directional_outcomes": (forecast_jobs.directional_outcomes, EV.DIRECTIONAL_OUTCOMES_SQL),
    "direction_accuracy": (forecast_jobs.direction_accuracy, EV.DIRECTION_ACCURACY_SQL),
    "direction_confusion_matrix": (forecast_jobs.direction_confusion_matrix, EV.CONFUSION_MATRIX_SQL),
    "select_cutoffs": (forecast_jobs.select_cutoffs, FO.SELECT_CUTOFFS_SQL),
    "distinct_labels": (corpus_jobs.distinct_labels, CO.DISTINCT_LABELS_SQL),
    "read_categories": (corpus_jobs.read_categories, CO.READ_CATEGORIES_SQL),
    "corpus_label_parse": (corpus_jobs.corpus_label_parse, CO.CORPUS_LABEL_PARSE_SQL),
    "build_sentiment_corpus": (corpus_jobs.build_sentiment_corpus, CO.SENTIMENT_CORPUS_SQL),
    "sentiment_class_counts": (corpus_jobs.sentiment_class_counts, CO.SENTIMENT_CLASS_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}" if folder != "odd" else odd_dir()
    job, sql = CASES[name]
    expected = duck(data_dir).execute(sql).df()
    actual = job(spark, data_dir).toPandas()
    assert_frames_match(actual[list(expected.columns)], expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sentiment_totals_match_expected_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}" if folder != "odd" else odd_dir()
    expected = duck(data_dir).execute(CO.SENTIMENT_TOTALS_SQL).df()
    actual = corpus_jobs.sentiment_class_counts(spark, data_dir).filter("split = 'all'").toPandas()
    assert_frames_match(actual[list(expected.columns)], expected)
