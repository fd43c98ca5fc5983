"""Recovery and invariance tests of the additive model on planted series (made-up data)."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quillcast.operators import forecast as FC


def _planted(n_days=900, seed=0, with_reg=False):
    rng = np.random.default_rng(seed)
    days = pd.bdate_range("2020-01-01", periods=n_days)
    d = ((days - pd.Timestamp("1970-01-01")) / pd.Timedelta(days=1)).to_numpy()
    t = np.arange(n_days) / n_days
    reg = rng.normal(size=n_days)
    y = 10 + 2 * t + 0.3 * np.sin(2 * np.pi * d / 365.25) + (0.8 * reg if with_reg else 0) + rng.normal(0, 0.01, n_days)
    return pd.DataFrame({"ticker": "AAA=X", "ds": days.date, "y": y, "x": reg})


def test_fit_recovers_trend_and_seasonality(spark):
    pdf = _planted()
    df = spark.createDataFrame(pdf)
    train, test = df.filter(F.col("ds") < dt.date(2022, 12, 1)), df.filter(F.col("ds") >= dt.date(2022, 12, 1))
    params = FC.fit_additive(train)
    pred = FC.predict(params, test).toPandas()
    err = np.abs(pred["yhat"] - pred["y"]).mean()
    assert err < 0.1, err


def test_regressor_weight_is_recovered(spark):
    pdf = _planted(with_reg=True)
    df = spark.createDataFrame(pdf)
    spec = FC.ModelSpec(regressors=("x",))
    with_x = FC.predict(FC.fit_additive(df, spec), df, spec).toPandas()
    without = FC.predict(FC.fit_additive(df), df).toPandas()
    assert np.abs(with_x["yhat"] - with_x["y"]).mean() < 0.05
    assert np.abs(without["yhat"] - without["y"]).mean() > 0.3


def test_spark_prediction_equals_numpy_prediction(spark):
    pdf = _planted(300)
    p = FC.fit_series(pdf["ds"], pdf["y"].to_numpy(), FC.ModelSpec())
    local = FC.predict_series(p, pdf["ds"], FC.ModelSpec())
    params = FC.fit_additive(spark.createDataFrame(pdf))
    remote = FC.predict(params, spark.createDataFrame(pdf), components=True).toPandas().sort_values("ds")
    assert np.allclose(remote["yhat"].to_numpy(), local["yhat"].to_numpy(), atol=1e-8)
    parts = remote["trend"] + remote["yearly"] + remote["weekly"] + remote["extra_regressors"]
    assert np.allclose(parts, remote["yhat"])


def test_backtest_ignores_data_after_cutoff(spark):
    pdf = _planted(400)
    cut = pdf["ds"].iloc[300]
    cutoffs = spark.createDataFrame([("AAA=X", cut)], "ticker string, cutoff date")
    a = FC.backtest(spark.createDataFrame(pdf[["ticker", "ds", "y"]]), cutoffs).toPandas()
    changed = pdf.copy()
    changed.loc[changed["ds"] > cut, "y"] += 100.0
    b = FC.backtest(spark.createDataFrame(changed[["ticker", "ds", "y"]]), cutoffs).toPandas()
    assert len(a) == len(b) > 0
    assert np.allclose(a.sort_values("ds")["yhat"].to_numpy(), b.sort_values("ds")["yhat"].to_numpy())
    assert (pd.to_datetime(a["ds"]) <= pd.Timestamp(cut) + pd.Timedelta(days=14)).all()


def test_short_series_are_skipped(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0), ("B", dt.date(2024, 1, 1), 1.0),
                                ("B", dt.date(2024, 1, 2), 2.0)], "ticker string, ds date, y double")
    assert [r.ticker for r in FC.fit_additive(df).collect()] == ["B"]


def test_regular_cutoffs_step_back_from_the_end(spark):
    from quillcast.plans.forecast_jobs import _regular_cutoffs
    pdf = _planted(800)[["ticker", "ds", "y"]]
    df = spark.createDataFrame(pdf)
    cuts = sorted(r.cutoff for r in _regular_cutoffs(df, 90, initial_days=365).collect())
    last, first = pdf["ds"].max(), pdf["ds"].min()
    observed = set(pdf["ds"])
    assert cuts and all(c in observed for c in cuts)
    assert cuts[-1] <= last - dt.timedelta(days=14) and cuts[-1] > last - dt.timedelta(days=14 + 90)
    assert cuts[0] >= first + dt.timedelta(days=365 - 90)
    assert all(88 <= (b - a).days <= 92 for a, b in zip(cuts, cuts[1:]))
    short = spark.createDataFrame(pdf.head(100))
    assert _regular_cutoffs(short, 90, initial_days=365).count() == 0


def test_backtest_metrics_match_pandas(spark):
    from quillcast.operators.evaluation import backtest_metrics
    pdf = _planted(400)
    cut = [pdf["ds"].iloc[k] for k in (250, 300, 350)]
    cutoffs = spark.createDataFrame([("AAA=X", c) for c in cut], "ticker string, cutoff date")
    bt = FC.backtest(spark.createDataFrame(pdf[["ticker", "ds", "y"]]), cutoffs)
    got = backtest_metrics(bt).toPandas().sort_values("horizon_days").reset_index(drop=True)
    b = bt.toPandas()
    b["h"] = (pd.to_datetime(b["ds"]) - pd.to_datetime(b["cutoff"])).dt.days
    b["ae"] = (b["yhat"] - b["y"]).abs()
    b["in"] = ((b["y"] >= b["yhat_lower"]) & (b["y"] <= b["yhat_upper"])).astype(float)
    exp = b.groupby("h").agg(n=("ae", "size"), mae=("ae", "mean"), coverage=("in", "mean")).reset_index()
    assert got["horizon_days"].tolist() == exp["h"].tolist()
    assert got["n"].tolist() == exp["n"].tolist()
    assert np.allclose(got["mae"], exp["mae"]) and np.allclose(got["coverage"], exp["coverage"])


def test_growing_fits_equal_single_fits_and_read_each_row_once(monkeypatch):
    r = np.random.default_rng(5)
    n = 1500
    ds = pd.Series(pd.bdate_range("2018-01-01", periods=n))
    y = 50 + np.cumsum(r.normal(size=n))
    regs = np.column_stack([r.normal(3, 2, n), r.integers(0, 2, n), np.r_[np.full(900, 0.1), r.normal(size=n - 900)]])
    spec = FC.ModelSpec(regressors=("a", "b", "c"))
    ends = np.array([1, 2, 5, 30, 400, 700, 1000, 1499])
    design_rows = []
    fourier = FC._fourier
    monkeypatch.setattr(FC, "_fourier", lambda d, *a: design_rows.append(len(d)) or fourier(d, *a))
    got = list(FC.fit_growing(FC._days(ds), y, ends, spec, regs))
    assert design_rows == [n, n]
    assert got[0] is None
    for end, p in zip(ends[1:], got[1:]):
        one = FC.fit_series(ds[:end], y[:end], spec, regs[:end])
        ahead = slice(end - 1, end)
        a, b = (FC.predict_series(q, ds[ahead], spec, regs[ahead]) for q in (p, one))
        assert np.allclose(a, b, rtol=1e-7), end
        assert np.isclose(p["sigma"], one["sigma"], rtol=1e-6, atol=1e-9)
