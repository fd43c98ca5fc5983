"""Cases at the edges of what the tables promise: empty, constant and badly spaced input, several blocks, repeated batches."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from quillcast.functions.columns import normalize_ticker
from quillcast.operators import profile
from quillcast.operators.regressors import LAGGED_REGRESSORS, regressor_correlation
from quillcast.plans import corpus_jobs, forecast_jobs
from quillcast.sources.batches import read_batches
from quillcast.sources.tables import SCHEMAS
from quillcast.streaming.quote_upsert import quote_batch_writer


@pytest.mark.parametrize("block", [4, 128])
def test_correlation_over_several_blocks_matches_pandas(spark, monkeypatch, block):
    monkeypatch.setattr(profile, "CORRELATION_BLOCK", block)
    r = np.random.default_rng(2)
    days = pd.date_range("2024-01-01", periods=50)
    wide = pd.DataFrame(r.normal(size=(50, 11)), index=days, columns=[f"T{i:02d}" for i in range(11)])
    wide = wide.mask(r.random(wide.shape) < 0.3)
    wide["T03"] = 0.1  # constant, so without a correlation
    wide["T04"] = np.nan
    rows = [(t, d.date(), None if np.isnan(v) else float(v)) for t in wide for d, v in wide[t].items()]
    got = profile.return_correlation(spark.createDataFrame(rows, "ticker string, ds date, ret double")).collect()
    assert len(got) == 55 and all(x.ticker_a < x.ticker_b for x in got)
    for x in got:
        both = wide[[x.ticker_a, x.ticker_b]].dropna()
        assert x.n_common == len(both)
        if {"T03", "T04"} & {x.ticker_a, x.ticker_b}:
            assert x["corr"] is None
        else:
            assert x["corr"] == pytest.approx(both.corr().iloc[0, 1], abs=1e-12)


def test_tickers_lose_any_white_space(spark):
    df = spark.createDataFrame([("\tabcxyz=x \n",), (" ABCXYZ",)], "t string")
    assert {x.t for x in df.select(normalize_ticker("t").alias("t")).collect()} == {"ABCXYZ=X"}


def test_missing_profile_of_an_empty_table(spark):
    row = profile.missing_profile({"none": spark.createDataFrame([], "a int")}).first()
    assert (row.n_rows, row.n_present, row.missing_share, row.any_missing) == (0, 0, None, False)


def test_regressor_without_complete_rows_keeps_its_pair(spark):
    schema = "ticker string, y double, " + ", ".join(f"{c} double" for c in LAGGED_REGRESSORS)
    df = spark.createDataFrame([("A", 1.0, None, 1.0, 1.0, 1.0, 1.0)], schema)
    rows = {x.regressor: x for x in regressor_correlation(df).collect()}
    assert len(rows) == 5 and rows[LAGGED_REGRESSORS[0]].n == 0 and all(x["corr"] is None for x in rows.values())


def test_auc_counts_every_test_row(spark, sf001):
    corpus = spark.read.parquet(f"{sf001}/emotion_corpus.parquet").where("split = 'test'")
    row = corpus_jobs.roc_auc(spark, sf001).where("label != 'macro'").first()
    assert row.n_pos + row.n_neg == corpus.count()


def test_a_batch_run_again_after_a_stop_keeps_one_quarantine(spark, tmp_run):
    saturday = dt.date(2024, 1, 6)
    batch = spark.createDataFrame([("ABCXYZ=X", saturday, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, 7))], SCHEMAS["fx_quotes"])
    quarantine = f"{tmp_run}/quarantine"
    for attempt in range(2):  # the first one stops after the quarantine, before its table is written
        quote_batch_writer(f"{tmp_run}/table{attempt}", quarantine)(batch.union(batch), 0)
    assert [r.n_rows for r in read_batches(spark, quarantine, ["ticker", "date"]).collect()] == [2]


def test_a_changed_sentence_file_gets_a_new_model_key(spark, tmp_run):
    keys = set()
    for i, line in enumerate(["rates rise@positive", "rates fall@negative"]):
        spark.createDataFrame([(1, line)], SCHEMAS["phrase_lines"]).write.parquet(f"{tmp_run}/{i}/phrase_lines.parquet")
        keys.add(corpus_jobs._sentence_file_key(spark, f"{tmp_run}/{i}", 42))
    assert len(keys) == 2


def test_a_series_with_regressors_is_joined_once(spark, tmp_run):
    day = dt.date(2024, 1, 2)
    spark.createDataFrame([("AAA", "Europe", "Aland", day, 1.0, 20.0)], SCHEMAS["health_daily"]).write.parquet(
        f"{tmp_run}/health_daily.parquet")
    series = spark.createDataFrame([("ABCXYZ=X", day, 1.5, 2.0), ("ABCXYZ=X", day, 1.5, None)],
                                   "ticker string, ds date, y double, sentiment double")
    joined = forecast_jobs._with_vaccination(spark, tmp_run, series)
    assert [tuple(r) for r in joined.select("ticker", "y", "sentiment", "vaccination_rate").collect()] == [("ABCXYZ=X", 1.5, 2.0, 20.0)]
    assert not [f for f in joined.inputFiles() if "health_daily" in f]


def test_all_four_models_are_compared(spark):
    rows = forecast_jobs.compare_models(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    by = {}
    for r in rows:
        by.setdefault(r.model, []).append(r.accuracy)
    assert set(by) == {"rolling_mean", "additive", "additive_sentiment", "additive_sentiment_vaccination"}
    assert all(a is None for a in by["rolling_mean"]) and any(a is not None for a in by["additive_sentiment_vaccination"])
