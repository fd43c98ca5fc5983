"""Versions of a close must not depend on how its deliveries arrive (all quotes here are made up)."""

import datetime as dt
import random

from quillcast.plans.quote_jobs import ingest_quotes, quote_history
from quillcast.sources.tables import SCHEMAS


def plain_versions(rows):
    """Versions key by key, one delivery after another."""
    keys = {}
    for ticker, day, *_, close, at in rows:
        if close is not None and close == close and day.weekday() < 5:
            times = keys.setdefault((ticker, day), {})
            times[at] = max(close, times.get(at, close))
    out = set()
    for (ticker, day), times in keys.items():
        versions = []
        for at in sorted(times):
            if not versions or versions[-1][0] != times[at]:
                versions.append((times[at], at))
        ends = [at for _, at in versions[1:]] + [None]
        out |= {(ticker, day, i + 1, close, at, end) for i, ((close, at), end) in enumerate(zip(versions, ends))}
    return out


def test_any_order_and_batching_gives_the_same_versions(spark, tmp_run):
    chance = random.Random(8)
    start = dt.datetime(2024, 1, 10)
    rows = [(f"{t}=X", dt.date(2024, 1, 5) + dt.timedelta(days=d), 1.0, 1.0, 1.0, chance.choice([1.0, 2.0, 3.0, None, float("nan")]),
             start + dt.timedelta(hours=chance.randrange(6))) for t in ("AAABBB", "CCCDDD") for d in range(5) for _ in range(9)]
    expected = plain_versions(rows)
    for seed, n_batches in ((1, 1), (2, 3), (3, 4)):
        random.Random(seed).shuffle(rows)
        for i in [*range(n_batches), 0]:  # the first batch arrives twice
            folder = f"{tmp_run}/{seed}/{i}"
            spark.createDataFrame(rows[i::n_batches], SCHEMAS["fx_quotes"]).write.mode("ignore").parquet(f"{folder}/fx_quotes.parquet")
            history = quote_history(spark, folder, f"{tmp_run}/{seed}/history", i)
            merged = ingest_quotes(spark, folder, f"{tmp_run}/{seed}/merged", i)
        got = history.collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)
        last = {(r.ticker, r.date): r.close for r in got if r.valid_to is None}
        assert last == {(r.ticker, r.date): r.close for r in merged.collect() if r.close is not None}
        assert merged.agg({"n_deliveries": "sum"}).first()[0] == sum(r[1].weekday() < 5 for r in rows)
