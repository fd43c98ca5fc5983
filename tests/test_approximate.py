"""Profiles and approximate aggregates checked against direct computations on the same tables."""

import numpy as np

from quillcast.plans import news_jobs, quote_jobs

from .conftest import data_root


def test_return_quantiles_within_rank_error(spark):
    d = f"{data_root()}/sf0.01"
    approx = {r.ticker: r for r in quote_jobs.approx_return_quantiles(spark, d).collect()}
    rets = quote_jobs.daily_returns(spark, d).filter("ret IS NOT NULL").toPandas()
    for t, grp in rets.groupby("ticker"):
        v = np.sort(grp["ret"].to_numpy())
        n = len(v)
        row = approx[t]
        assert row.n == n
        for p, name in [(0.01, "q01"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            q = row[name]
            ranks = np.where(v == q)[0]
            assert len(ranks), f"{name} of {t} is not an observed return"
            assert np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_distinct_headlines_within_five_percent(spark):
    d = f"{data_root()}/sf0.01"
    approx = news_jobs.approx_distinct_headlines(spark, d).toPandas()
    h = news_jobs.headlines(spark, d).toPandas()
    h["month"] = h["news_date"].map(lambda x: x.replace(day=1))
    exact = h.groupby(["site", "month"]).agg(n_rows=("txt", "size"), n_distinct=("txt", "nunique")).reset_index()
    j = exact.merge(approx, on=["site", "month"])
    assert len(j) == len(exact) == len(approx)
    assert (j["n_rows_x"] == j["n_rows_y"]).all()
    within = (np.abs(j["n_distinct_approx"] - j["n_distinct"]) <= 0.05 * j["n_distinct"]).mean()
    assert within >= 0.95


def test_missing_profile_matches_pandas(spark):
    import pandas as pd
    import pyarrow.parquet as pq
    from .conftest import odd_dir
    for d in (f"{data_root()}/sf0.01", odd_dir()):
        got = quote_jobs.missing_profile(spark, d).toPandas().set_index(["table_name", "column_name"])
        for t in ["fx_quotes", "macro_indicators", "health_daily", "news_raw"]:
            pdf = pq.read_table(f"{d}/{t}.parquet").to_pandas()
            for c in pdf.columns:
                col = pdf[c]
                present = int(col.notna().sum()) if not pd.api.types.is_float_dtype(col) else int((~col.isna()).sum())
                row = got.loc[(t, c)]
                assert row["n_rows"] == len(pdf) and row["n_present"] == present, (t, c)
                assert bool(row["any_missing"]) == (present < len(pdf))
                assert abs(row["missing_share"] - (1 - present / len(pdf))) < 1e-12
