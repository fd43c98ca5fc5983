"""Window operators against pandas on random series with gaps (made-up values),
and invariance of the results to how the input is partitioned."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from quillcast.operators import series as S

D0 = dt.date(2023, 1, 2)


def _random_series(seed: int, n_tickers: int = 4, n: int = 60) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(n_tickers):
        days = np.sort(rng.choice(200, size=n, replace=False))
        vals = rng.normal(100, 5, n)
        vals[rng.random(n) < 0.3] = np.nan
        for d, v in zip(days, vals):
            rows.append((f"T{t}", D0 + dt.timedelta(days=int(d)), None if np.isnan(v) else float(v)))
    return pd.DataFrame(rows, columns=["ticker", "ds", "y"])


def _pandas_interpolate(y: pd.Series) -> pd.Series:
    out = y.copy()
    obs = np.where(y.notna())[0]
    if len(obs) == 0:
        return out
    for j in range(len(y)):
        if pd.notna(y.iloc[j]) or j < obs[0]:
            continue
        later = obs[obs > j]
        earlier = obs[obs < j]
        i = earlier[-1]
        if len(later) == 0:
            out.iloc[j] = y.iloc[i]
        else:
            k = later[0]
            out.iloc[j] = y.iloc[i] + (y.iloc[k] - y.iloc[i]) * (j - i) / (k - i)
    return out


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_fills_and_windows_match_pandas(spark, seed):
    pdf = _random_series(seed)
    df = spark.createDataFrame(pdf, "ticker string, ds date, y double").repartition(3)
    got = S.rolling_mean(S.interpolate(S.forward_fill(df))).toPandas().sort_values(["ticker", "ds"]).reset_index(drop=True)
    exp = pdf.sort_values(["ticker", "ds"]).reset_index(drop=True)
    g = exp.groupby("ticker")["y"]
    exp["y_filled"] = g.ffill()
    exp["y_interp"] = g.transform(_pandas_interpolate)
    roll = g.rolling(7, min_periods=7).mean().reset_index(level=0, drop=True)
    exp["y_rm"] = roll
    for c in ["y_filled", "y_interp", "y_rm"]:
        assert np.allclose(got[c].astype(float), exp[c].astype(float), equal_nan=True), c


@pytest.mark.parametrize("seed", [3, 4])
def test_returns_and_future_direction_match_pandas(spark, seed):
    pdf = _random_series(seed).dropna()
    df = spark.createDataFrame(pdf, "ticker string, ds date, y double")
    got = S.daily_returns(df).toPandas().sort_values(["ticker", "ds"]).reset_index(drop=True)
    exp = pdf.sort_values(["ticker", "ds"]).copy()
    exp["ret"] = exp.groupby("ticker")["y"].pct_change()
    exp = exp.dropna(subset=["ret"]).reset_index(drop=True)
    assert np.allclose(got["ret"], exp["ret"])
    fut = S.future_direction(df).toPandas().sort_values(["ticker", "ds"]).reset_index(drop=True)
    e2 = pdf.sort_values(["ticker", "ds"]).copy()
    e2["y_future"] = e2.groupby("ticker")["y"].shift(-5)
    e2 = e2.dropna(subset=["y_future"]).reset_index(drop=True)
    assert np.allclose(fut["y_future"], e2["y_future"])
    assert (fut["up"] == (e2["y_future"] > e2["y"]).astype(int)).all()


def test_results_ignore_partitioning(spark):
    pdf = _random_series(9)
    base = spark.createDataFrame(pdf, "ticker string, ds date, y double")
    outs = []
    for parts in (1, 5, 17):
        df = base.repartition(parts)
        r = S.interpolate(S.align_series(df)).toPandas().sort_values(["ticker", "ds"]).reset_index(drop=True)
        outs.append(r)
    for r in outs[1:]:
        pd.testing.assert_frame_equal(outs[0], r)
