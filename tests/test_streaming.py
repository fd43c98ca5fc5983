"""Streams must end equal to the batch jobs whatever the arrival order, batching or restarts."""

import os

import numpy as np
import pyarrow.parquet as pq

from quillcast.operators import news, quotes
from quillcast.sources.tables import read_table
from quillcast.sources.batches import append_batch, read_batches
from quillcast.streaming.headline_counts import run_counts_stream
from quillcast.streaming.news_ingest import run_news_stream
from quillcast.streaming.quote_upsert import run_quote_stream

from .conftest import assert_frames_match, odd_dir


def _split_into_files(src: str, folder: str, n_files: int, seed: int):
    """Write the rows of ``src`` as ``n_files`` parquet files in a shuffled order."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, part in enumerate(np.array_split(order, n_files)):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(part), p)
        paths.append(p)
    return paths


def _batch_quotes(spark, data_dir):
    state, _ = quotes.merge_quotes(read_table(spark, data_dir, "fx_quotes"))
    return quotes.merged_closes(state).toPandas()


def test_quote_stream_equals_batch_with_restart(spark, tmp_run):
    data_dir = odd_dir()
    staged = os.path.join(tmp_run, "staged")
    _split_into_files(f"{data_dir}/fx_quotes.parquet", staged, 6, seed=1)
    live = os.path.join(tmp_run, "live")
    os.makedirs(live)
    files = sorted(os.listdir(staged))
    for f in files[:3]:
        os.link(os.path.join(staged, f), os.path.join(live, f))
    root = os.path.join(tmp_run, "out")
    run_quote_stream(spark, live, root, max_files_per_trigger=1)
    for f in files[3:]:
        os.link(os.path.join(staged, f), os.path.join(live, f))
    out = run_quote_stream(spark, live, root, max_files_per_trigger=2).toPandas()
    again = run_quote_stream(spark, live, root, max_files_per_trigger=2).toPandas()
    expected = _batch_quotes(spark, data_dir)
    assert_frames_match(out[list(expected.columns)], expected)
    assert_frames_match(again[list(expected.columns)], expected)


def test_a_repeated_batch_counts_once(spark, tmp_run):
    raw = read_table(spark, odd_dir(), "fx_quotes")
    state, _ = quotes.merge_quotes(raw)
    table = os.path.join(tmp_run, "t")
    assert read_batches(spark, table, quotes.KEY) is None
    append_batch(state.where("hash(ticker, date) % 2 = 0"), table, 0)  # as if stopped half way
    append_batch(state, table, 0)
    append_batch(state, table, 1)
    merged = quotes.merged_closes(quotes.combine_states(read_batches(spark, table, quotes.KEY)))
    assert merged.agg({"n_deliveries": "sum"}).first()[0] == 2 * raw.filter("dayofweek(date) NOT IN (1, 7)").count()


def test_news_stream_keeps_smallest_id(spark, tmp_run):
    data_dir = odd_dir()
    staged = os.path.join(tmp_run, "news")
    _split_into_files(f"{data_dir}/news_raw.parquet", staged, 5, seed=2)
    out = run_news_stream(spark, staged, os.path.join(tmp_run, "n"), max_files_per_trigger=1).toPandas()
    expected, _ = news.clean_headlines(read_table(spark, data_dir, "news_raw"))
    expected = expected.toPandas()
    assert_frames_match(out[list(expected.columns)], expected)


def test_headline_counts_stream(spark, tmp_run):
    data_dir = odd_dir()
    clean, _ = news.clean_headlines(read_table(spark, data_dir, "news_raw"))
    src = os.path.join(tmp_run, "clean")
    clean.repartition(4).write.parquet(src)
    out = run_counts_stream(spark, src, os.path.join(tmp_run, "c"), max_files_per_trigger=1).toPandas()
    exp = clean.groupBy("news_date", "site").agg({"*": "count"}).toPandas()
    assert len(out) == len(exp)
    assert out["n_headlines"].sum() == clean.count()
    assert out["n_relevant"].sum() == clean.filter(clean.txt.contains("VEXQOR")).count()
