"""Jobs that set headlines against prices, compared with plain Python over the same tables."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import regex

from quillcast.operators import news
from quillcast.operators.series import lead_lag_correlation
from quillcast.plans import news_jobs, web_jobs

from .conftest import odd_dir


@pytest.mark.parametrize("odd", [False, True])
def test_signal_words_equal_plain_counts(spark, sf001, odd):
    data_dir = odd_dir() if odd else sf001
    labelled = news_jobs.label_news_direction(spark, data_dir).collect()
    held, up = Counter(), Counter()
    for r in labelled:
        words = {w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", r.txt) if regex.search(r"\p{L}", w)}
        held.update(words)
        up.update(words if r.y_difference == 1 else ())
    share = sum(r.y_difference for r in labelled) / len(labelled)
    got = {r.word: r for r in news_jobs.signal_words(spark, data_dir).collect()}
    assert held and set(got) == set(held)
    for w in held:
        assert (got[w].n_headlines, got[w].n_up) == (held[w], up[w])
        assert np.isclose(got[w].lift, up[w] / held[w] / share)


def test_signal_words_without_a_rise_or_any_headline(spark):
    rows = spark.createDataFrame([("Up up 7 !", 0), (None, 0)], "txt string, y_difference int")
    assert [tuple(r) for r in news.signal_words(rows).collect()] == [("up", 1, 0, 0.0, None)]
    assert news.signal_words(rows.limit(0)).count() == 0


def test_swapped_archives_only_swap_the_flags(spark, tmp_run):
    data_dir = odd_dir()
    got = web_jobs.merge_news_archives(spark, data_dir).collect()
    feed, archive = defaultdict(list), defaultdict(list)
    for r in news_jobs.ingest_news(spark, data_dir).collect():
        feed[r.txt, r.news_date].append(r.url)
    for r in news.dated_archive(web_jobs.scrape_news_archive(spark, data_dir))[0].collect():
        archive[r.txt, r.news_date].append(r.url)
    expected = {(*k, min(feed[k] + archive[k]), bool(feed[k]), bool(archive[k])) for k in {*feed, *archive}}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    a, b = (spark.createDataFrame([(*k, u) for k, v in part.items() for u in v], "txt string, news_date date, url string")
            for part in (feed, archive))
    swapped = news.merge_archives(b.union(b), a).collect()
    assert {(r.txt, r.news_date, r.url, r.in_archive, r.in_feed) for r in swapped} == expected


def test_lead_lag_equals_shifted_series(spark):
    rng = np.random.default_rng(5)
    days = pd.bdate_range("2024-01-01", periods=60)
    signal = pd.Series(rng.normal(size=60), days).drop(days[[3, 17, 40]])
    frames = {t: pd.Series(rng.normal(size=n), days[:n]) for t, n in (("AAA=X", 60), ("BBB=X", 9), ("CCC=X", 2))}
    frames["AAA=X"].iloc[5] = np.nan
    rows = [(t, d.date(), None if np.isnan(v) else float(v)) for t, f in frames.items() for d, v in f.items()]
    got = lead_lag_correlation(spark.createDataFrame(rows, "ticker string, ds date, ret double"),
                               spark.createDataFrame([(d.date(), float(v)) for d, v in signal.items()], "ds date, s double"), "s")
    got = {(r.ticker, r.lag): (r.n, r["corr"]) for r in got.collect()}
    assert len(got) == 33
    for t, f in frames.items():
        for lag in range(-5, 6):
            both = pd.DataFrame({"s": signal, "r": f.shift(-lag)}).dropna()
            n, corr = got[t, lag]
            assert n == len(both)
            assert (corr is None) if n < 2 else np.isclose(corr, both.corr().iloc[0, 1])
