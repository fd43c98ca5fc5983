"""Round trips of the file sources and sinks, each in a fresh scratch folder (rows made up for the tests)."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from quillcast.sources import files


def test_splits_round_trip_with_tabs_quotes_and_newlines(spark, tmp_run):
    rows = [("a\tb", 1, "T0", "train"), ('say "hi"', 0, "T1", "dev"), ("line1\nline2", 2, "T2", "test"), ("plain", 1, "T3", "train")]
    df = spark.createDataFrame(rows, "text string, sentiment_id int, text_id string, split string")
    path = os.path.join(tmp_run, "tsv")
    files.write_splits(df, path, ["text", "sentiment_id", "text_id"])
    assert sorted(p for p in os.listdir(path) if p.startswith("split=")) == ["split=dev", "split=test", "split=train"]
    back = files.read_corpus(spark, path, "text string, sentiment_id int, text_id string")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_csv_round_trip(spark, tmp_run):
    import datetime as dt
    df = spark.createDataFrame([(dt.date(2024, 5, 31), 1), (dt.date(2020, 4, 13), 1)], "date date, relevant int")
    path = os.path.join(tmp_run, "csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, "date string, relevant int", {"date": None})
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_categories_file(spark, tmp_run):
    path = os.path.join(tmp_run, "categories.txt")
    with open(path, "w") as f:
        f.write("negative\nneutral\npositive\n")
    out = [(r.label_id, r.label) for r in files.read_categories_file(spark, path).collect()]
    assert out == [(0, "negative"), (1, "neutral"), (2, "positive")]


def test_word_vector_text_file(spark, tmp_run):
    path = os.path.join(tmp_run, "vectors.txt")
    with open(path, "w") as f:
        f.write("Gains 0.5 -1\ngains 1 2\n")
    out = {r.token: r.vector for r in files.read_word_vectors(spark, path).collect()}
    assert out == {"Gains": [0.5, -1.0], "gains": [1.0, 2.0]}


def test_metrics_json_and_corpus_parquet(spark, tmp_run):
    df = spark.createDataFrame([("a", 0.5, "train", "x"), ("b", 1.0, "test", "Up, again")],
                               "label string, f double, split string, text string")
    files.write_metrics(df, os.path.join(tmp_run, "m"))
    assert spark.read.json(os.path.join(tmp_run, "m")).count() == 2
    files.write_corpus(df, os.path.join(tmp_run, "c"))
    back = spark.read.parquet(os.path.join(tmp_run, "c")).filter(F.col("split") == "test")
    assert [(r.label, r.tokens) for r in back.collect()] == [("b", ["Up", ",", "again"])]


@pytest.mark.parametrize("piece", ["7b", "64b", "1g"])
def test_line_numbers_do_not_depend_on_how_a_file_is_cut(spark, tmp_run, piece):
    chance = random.Random(3)
    words = ["rates rise@positive", "a@b.example says no@negative", "", "  \u2003", "no label", "é中@ Neutral ", "@", "same@neutral"]
    ends = ["\n", "\r", "\r\n"]
    whole = ["".join(chance.choice(words) + chance.choice(ends) for _ in range(80)), "last line, no end@mixed"]
    folder = os.path.join(tmp_run, "lines")
    os.makedirs(folder)
    for i, text in enumerate(whole):
        with open(os.path.join(folder, f"part-{i}"), "w", newline="", encoding="utf-8") as f:
            f.write(text)
    # A carriage return followed by a newline is one end, also where an empty line stands between two texts.
    lines = re.split("\r\n|\r|\n", "".join(whole))
    expected = [(i, *(line.rsplit("@", 1) if "@" in line else (line, None))) for i, line in enumerate(lines) if line.strip()]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        got = sorted(tuple(r) for r in files.read_labeled_lines(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert got == expected
