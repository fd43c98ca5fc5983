"""Hand-built inputs for the operators' edge cases (all rows are made up for the tests)."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from quillcast.functions import columns as C
from quillcast.operators import evaluation as E
from quillcast.operators import news as N
from quillcast.operators import ordering as O
from quillcast.operators import regressors as R
from quillcast.operators import series as S

D0 = dt.date(2024, 1, 1)


def _series(spark, values, ticker="AAA=X", gaps=None):
    days = gaps or list(range(len(values)))
    rows = [(ticker, D0 + dt.timedelta(days=d), v) for d, v in zip(days, values)]
    return spark.createDataFrame(rows, "ticker string, ds date, y double")


def _col(df, name, order="ds"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_interpolate_by_row_position(spark):
    df = _series(spark, [None, 1.0, None, None, 4.0, None], gaps=[0, 1, 5, 6, 20, 21])
    assert _col(S.interpolate(df), "y_interp") == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_forward_and_backward_fill(spark):
    df = _series(spark, [None, 1.0, None, 3.0, None])
    assert _col(S.forward_fill(df), "y_filled") == [None, 1.0, 1.0, 3.0, 3.0]
    assert _col(S.backward_fill(df), "y_bfill") == [1.0, 1.0, 3.0, 3.0, None]


def test_rolling_mean_needs_seven_rows(spark):
    df = _series(spark, [float(i) for i in range(1, 9)])
    assert _col(S.rolling_mean(df), "y_rm") == [None] * 6 + [4.0, 5.0]
    past = _col(S.rolling_mean(df, include_current=False), "y_rm")
    assert past == [None] * 7 + [4.0]


def test_future_direction_flat(spark):
    out = S.future_direction(_series(spark, [2.0] * 7)).collect()
    assert len(out) == 2 and all(r.up == 0 for r in out)


def test_chronological_split_uses_double_arithmetic(spark):
    out = S.chronological_split(_series(spark, [1.0] * 90))
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 62, "test": 28}


def test_split_sizes_of_2264_rows():
    assert O.split_sizes(2264) == (1584, 453, 227)


def test_seeded_split_is_exact_and_reproducible(spark):
    df = spark.range(2264).withColumnRenamed("id", "k")
    a = O.seeded_split(df, ["k"], seed=7)
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"train": 1584, "test": 453, "dev": 227}
    b = O.seeded_split(df, ["k"], seed=7)
    c = O.seeded_split(df, ["k"], seed=8)
    ja = a.join(b.withColumnRenamed("split", "s2"), "k")
    assert ja.filter(F.col("split") != F.col("s2")).count() == 0
    jc = a.join(c.withColumnRenamed("split", "s3"), "k")
    assert jc.filter(F.col("split") != F.col("s3")).count() > 0


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    out = O.global_position(df, [F.col("v")], "pos").collect()
    assert sorted(r.pos for r in out) == list(range(5000))
    assert all(r.pos == r.v for r in out)


def test_daily_sum_all_null_group_and_null_key(spark):
    rows = [("X1", "Europe", "L", D0, None, None), ("X2", "Europe", "L", D0, None, None),
            ("AGG", None, "L", D0, 5.0, None), ("X3", "Asia", "L", D0, 2.0, None), ("X4", "Asia", "L", D0, -1.0, None)]
    df = spark.createDataFrame(rows, "iso_code string, continent string, location string, date date, new_cases double, "
                                     "total_vaccinations_per_hundred double")
    out = {r.continent: (r.new_cases, r.n_reporting) for r in R.continent_daily_cases(df).collect()}
    assert out == {"Europe": (0.0, 0), "Asia": (1.0, 2)}


def test_parse_day_first(spark):
    vals = ["05-03-2021 10:15", "junk", "5-3-2021 1:05 GMT", " \t07-08-2022", "31-02-2021", "2021-03-05 10:00",
            "00-00-0000", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    got = [r.p for r in df.select(C.parse_day_first("d").alias("p")).collect()]
    assert got == [dt.date(2021, 3, 5), None, dt.date(2021, 3, 5), dt.date(2022, 8, 7), None, None, None, None, None]


def test_encode_sentiment_default(spark):
    df = spark.createDataFrame([("negative",), ("neutral",), ("positive",), (None,), ("mixed",)], "l string")
    assert [r.e for r in df.select(C.encode_sentiment("l").alias("e")).collect()] == [0, 1, 2, 2, 2]


def test_parse_labels(spark):
    df = spark.createDataFrame([("7,13",), ("",), ("3,,3,",), ("31,x",)], "l string")
    out = df.select(C.parse_labels("l").alias("p"), C.count_invalid_labels("l", 28).alias("n")).collect()
    assert [r.p for r in out[:3]] == [[7, 13], [], [3, 3]]
    assert [r.n for r in out] == [0, 0, 0, 2]


def test_top_label_tie_goes_to_earlier(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4],), ([0.9, 0.05, 0.05],)], "s array<double>")
    assert [r.t for r in df.select(C.top_label("s").alias("t")).collect()] == [2, 1]


def test_ticker_helpers(spark):
    df = spark.createDataFrame([(" eurusd=x",), ("EURUSD",), ("GBPJPY=X ",)], "t string")
    out = df.select(C.normalize_ticker("t").alias("n")).select("n", C.ticker_name("n").alias("s")).collect()
    assert [(r.n, r.s) for r in out] == [("EURUSD=X", "eurusd_close"), ("EURUSD=X", "eurusd_close"), ("GBPJPY=X", "gbpjpy_close")]


def test_clean_text_deletes_newlines_and_tabs(spark):
    df = spark.createDataFrame([("a\nb\tc  d",)], "t string")
    assert df.select(C.clean_text("t").alias("c")).first().c == "abc  d"


def test_attach_news_daily_grain(spark):
    closes = _series(spark, [1.0, 2.0])
    heads = spark.createDataFrame([(1, "VEXQOR up", D0), (2, "vexqor down", D0), (3, "other", D0), (4, "x", None)],
                                  "news_id bigint, txt string, news_date date")
    out = N.attach_news(closes, heads).collect()
    assert [(r.ds, r.n_headlines, r.n_relevant) for r in out] == [(D0, 3, 1)]


def test_lagged_regressors_exact_calendar_lag(spark):
    closes = _series(spark, [1.0], gaps=[30])
    ds = D0 + dt.timedelta(days=30)
    macro = spark.createDataFrame([(ds - dt.timedelta(days=15), 1.0, 2.0, 3.0)],
                                  "obs_date date, cpi_index double, gdp_level double, breakeven_rate double")
    cases = spark.createDataFrame([("Europe", ds - dt.timedelta(days=14), 9.0, 1)],
                                  "continent string, ds date, new_cases double, n_reporting bigint")
    r = R.lagged_regressors(closes, macro, cases).first()
    assert r.consumer_price_index is None and r.covid_eu == 9.0 and r.covid_us == 0.0


def test_future_frame_friday_to_monday(spark):
    fri = dt.date(2024, 5, 31)
    df = spark.createDataFrame([("AAA=X", fri, 1.0)], "ticker string, ds date, y double")
    fut = [r.ds for r in S.future_frame(df, 20).filter("is_future").orderBy("ds").collect()]
    assert fut[0] == dt.date(2024, 6, 3) and len(fut) == 20 and all(d.weekday() < 5 for d in fut)


def test_forecast_metrics_example(spark):
    df = spark.createDataFrame([("A", 1.0, 2.0), ("A", 3.0, 2.0)], "ticker string, y double, yhat double")
    r = E.forecast_metrics(df).first()
    assert (r.n, r.mae, r.pct_mae, r.rmse, r.bias) == (2, 1.0, 50.0, 1.0, 0.0)


def test_error_percentiles_interpolate(spark):
    df = spark.createDataFrame([("A", 0.0, float(v)) for v in [1, 2, 3, 4, 5]], "ticker string, y double, yhat double")
    r = E.error_percentiles(df).first()
    assert [r.p05, r.p25, r.p50, r.p75, r.p95] == pytest.approx([1.2, 2.0, 3.0, 4.0, 4.8])


def test_confusion_matrix_has_zero_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "actual_up int, predicted_up int")
    cells = {(r.actual, r.predicted): r.n for r in E.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_directional_outcomes_need_exact_day(spark):
    closes = _series(spark, [1.0, 2.0, 0.5], gaps=[0, 14, 15])
    preds = spark.createDataFrame([("AAA=X", D0, D0 + dt.timedelta(days=14), 1.5), ("AAA=X", D0 + dt.timedelta(days=14),
                                   D0 + dt.timedelta(days=28), 0.1)], "ticker string, cutoff date, ds date, yhat double")
    out = E.directional_outcomes(preds, closes).collect()
    assert [(r.cutoff, r.actual_up, r.predicted_up) for r in out] == [(D0, 1, 1)]


def test_histogram_edges(spark):
    df = spark.createDataFrame([("A", float(v)) for v in [0, 1, 2, 3]] + [("B", 5.0), ("B", 5.0)], "ticker string, ret double")
    from quillcast.operators.profile import returns_histogram
    out = {(r.ticker, r.bin): r.n for r in returns_histogram(df, 3).collect()}
    assert out == {("A", 1): 1, ("A", 2): 1, ("A", 3): 2, ("B", 1): 2}


def test_return_correlation_matches_pairwise_pandas(spark):
    import numpy as np
    import pandas as pd
    from quillcast.operators.profile import return_correlation
    rng = np.random.default_rng(5)
    days = [D0 + dt.timedelta(days=i) for i in range(120)]
    rows = []
    for t in ["A", "B", "C", "FLAT"]:
        for d in days:
            if t != "FLAT" and rng.random() < 0.2:
                continue
            rows.append((t, d, 0.01 if t == "FLAT" else float(rng.normal(0, 0.01))))
    df = spark.createDataFrame(rows, "ticker string, ds date, ret double")
    got = {(r.ticker_a, r.ticker_b): (r.n_common, r.corr) for r in return_correlation(df, ["A", "B", "C", "FLAT"]).collect()}
    wide = pd.DataFrame(rows, columns=["ticker", "ds", "ret"]).pivot(index="ds", columns="ticker", values="ret")
    for a, b in [("A", "B"), ("A", "C"), ("B", "C")]:
        both = wide[[a, b]].dropna()
        assert got[(a, b)][0] == len(both)
        assert got[(a, b)][1] == pytest.approx(both[a].corr(both[b]), rel=1e-9)
    assert got[("A", "FLAT")][1] is None and got[("A", "FLAT")][0] == wide["A"].notna().sum()


def test_frame_helpers(spark):
    from quillcast.operators import frames as FR
    df = spark.createDataFrame([("A", D0, 1.0), ("A", D0 + dt.timedelta(days=1), float("nan")),
                                ("B", D0, None)], "ticker string, ds date, y double")
    assert FR.rows_with_missing(df).count() == 2
    assert FR.rows_with_missing(df, ["ticker"]).count() == 0
    assert FR.between_dates(df, lo="2024-01-02").count() == 1
    assert FR.between_dates(df, lo="2024-01-01", hi="2024-01-01").count() == 2
    assert FR.union_all([df, df.drop("y")]).count() == 6
