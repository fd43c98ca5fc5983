"""Signals as known at the time: made-up series with missing days, NaN and late indicators."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quillcast.operators import evaluation as E
from quillcast.operators import forecast as FC
from quillcast.operators import regressors as R
from quillcast.operators.as_of import latest_values
from quillcast.plans import forecast_jobs, regressor_jobs

from .conftest import assert_frames_match, data_root, duck, odd_dir

D = dt.date


def test_latest_value_over_missing_days_and_nan(spark):
    rows = spark.createDataFrame([(1, D(2024, 1, 10)), (2, D(2024, 1, 10)), (3, D(2024, 1, 4)), (4, D(2023, 12, 1)),
                                  (5, None)], "k int, ds date")
    seen = spark.createDataFrame([(D(2024, 1, 1), 1.0, 5.0), (D(2024, 1, 6), float("nan"), None), (D(2024, 1, 2), 2.0, None),
                                  (D(2024, 1, 2), 3.0, None), (D(2024, 1, 9), 9.0, 9.0)], "obs_date date, a double, b double")
    got = {r.k: (r.a, r.b) for r in latest_values(rows, seen, ["a", "b"], lag_days=2).collect()}
    assert got == {1: (3.0, 5.0), 2: (3.0, 5.0), 3: (3.0, 5.0), 4: (None, None), 5: (None, None)}


def test_latest_value_per_key_equals_pandas(spark):
    rng = np.random.default_rng(3)
    days = pd.Timestamp("2024-01-01") + pd.to_timedelta(rng.integers(0, 60, 80), unit="D")
    rows = pd.DataFrame({"c": rng.choice(["x", "y"], 80), "ds": days}).drop_duplicates().sort_values("ds")
    seen = rows.sample(20, random_state=1).assign(v=lambda d: np.arange(len(d), dtype=float)).rename(columns={"ds": "obs_date"})
    expected = pd.merge_asof(rows, seen.sort_values("obs_date"), left_on="ds", right_on="obs_date", by="c")[["c", "ds", "v"]]
    as_dates = [spark.createDataFrame(f).withColumn(c, F.col(c).cast("date")) for f, c in ((rows, "ds"), (seen, "obs_date"))]
    got = latest_values(*as_dates, ["v"], by=("c",)).toPandas()
    expected["ds"] = expected["ds"].dt.date
    assert_frames_match(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(regressor_jobs.modelling_panel, R.MODELLING_PANEL_SQL),
                                      (regressor_jobs.regressor_matrix, R.REGRESSOR_MATRIX_SQL)])
def test_matches_expected_sql(spark, folder, job, sql):
    data_dir = odd_dir() if folder == "odd" else f"{data_root()}/{folder}"
    expected = duck(data_dir).execute(sql).df()
    assert_frames_match(job(spark, data_dir).toPandas()[list(expected.columns)], expected, rtol=1e-6)


def planted(n=500, tickers=("AAA=X", "BBB=X")):
    rng = np.random.default_rng(1)
    days = pd.bdate_range("2022-01-03", periods=n)
    return pd.concat([pd.DataFrame({"ticker": t, "ds": days.date, "y": 10 + rng.normal(0, 0.1, n).cumsum(),
                                    "a": rng.normal(size=n), "b": rng.normal(size=n), "flat": 7.0}) for t in tickers])


def test_leaving_one_out_equals_a_new_fit(spark):
    pdf = planted()
    df = spark.createDataFrame(pdf)
    cutoffs = FC.select_cutoffs(df, "last", last=5)
    spec = FC.ModelSpec(regressors=("a", "b"))
    got = FC.leave_one_out_backtest(df, cutoffs, spec).toPandas().sort_values(["ticker", "cutoff"])
    assert len(got) == 10
    for name, without in (("yhat", None), ("a", ("b",)), ("b", ("a",))):
        full = FC.backtest(df, cutoffs, 14, spec if without is None else FC.ModelSpec(regressors=without)).toPandas()
        full = full[(pd.to_datetime(full.ds) - pd.to_datetime(full.cutoff)).dt.days == 14].sort_values(["ticker", "cutoff"])
        mine = got.yhat if without is None else got.without.map(lambda w: dict(w)[name])
        assert np.allclose(mine.to_numpy(), full.yhat.to_numpy(), rtol=1e-7)
    table = E.regressor_efficacy(spark.createDataFrame(got, "ticker string, cutoff date, ds date, yhat double, without map<string,double>"),
                                 df).toPandas()
    assert sorted(zip(table.ticker, table.regressor, table.n)) == [(t, r, 5) for t in ("AAA=X", "BBB=X") for r in "ab"]


def test_weights_are_in_units_of_the_close(spark):
    pdf = planted(tickers=("AAA=X",))
    pdf["y"] = 50 + 3 * pdf["a"] + 0.5 * pdf["b"]
    df = spark.createDataFrame(pdf)
    names = ["a", "b", "flat"]
    got = {r.regressor: r for r in FC.regressor_weights(FC.fit_additive(df, FC.ModelSpec(regressors=tuple(names))), df, names).collect()}
    assert got["a"].n_train == 500 and np.isclose(got["a"]["std"], pdf["a"].std()) and np.isclose(got["b"]["mean"], pdf["b"].mean())
    assert abs(got["a"].beta - 3 * pdf["a"].std()) < 0.02 and abs(got["b"].beta - 0.5 * pdf["b"].std()) < 0.02
    assert got["flat"].beta == 0.0 and got["flat"]["std"] == 0.0


def test_fit_uses_every_complete_row(spark, sf001):
    out = forecast_jobs.fit_with_regressors(spark, sf001).toPandas()
    known = forecast_jobs._known_rows(spark, sf001).groupBy("ticker").count().where("count > 1").toPandas()
    assert out.columns.tolist() == ["ticker", "regressor", "n_train", "mean", "std", "beta"]
    assert out.groupby("ticker").n_train.first().to_dict() == known.set_index("ticker")["count"].to_dict()
    assert (out.groupby("ticker").size() == 5).all() and np.isfinite(out.beta).all()


def test_efficacy_agrees_with_the_forecast_it_explains(spark, sf001):
    table = forecast_jobs.regressor_efficacy(spark, sf001).toPandas()
    outcomes = forecast_jobs.macro_forecast(spark, sf001).toPandas()
    outcomes["mae"], outcomes["hit"] = (outcomes.yhat - outcomes.y_ds).abs(), outcomes.predicted_up == outcomes.actual_up
    want = outcomes.groupby("ticker").agg(n=("mae", "size"), mae=("mae", "mean"), hit=("hit", "mean"))
    assert len(table) == 5 * len(want)
    both = table.join(want, on="ticker", rsuffix="_want")
    assert (both.n == both.n_want).all()
    assert np.allclose(both.mae_all, both.mae) and np.allclose(both.accuracy_all, both.hit)
