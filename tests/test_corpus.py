"""Corpus builders checked against direct computations on the same tables."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quillcast.operators import corpus as C
from quillcast.operators import ordering as O
from quillcast.operators.classify import BayesGrid, MultiLabelBayes
from quillcast.plans import corpus_jobs, news_jobs
from quillcast.sources.tables import read_table

from .conftest import odd_dir


def test_sentiment_corpus_ids_labels_and_split_sizes(spark):
    lines = read_table(spark, odd_dir(), "phrase_lines").toPandas().sort_values("line_no")
    kept = lines[~lines["value"].str.fullmatch(r"\s*") & lines["value"].str.contains("@", regex=False)]
    text = kept["value"].str.rsplit("@", n=1).str[0].tolist()
    label = kept["value"].str.rsplit("@", n=1).str[1].str.strip().str.lower()
    sid = label.map({"negative": 0, "neutral": 1}).fillna(2).astype(int).tolist()
    out = corpus_jobs.sentiment_corpus(spark, odd_dir()).toPandas()
    out["k"] = out["text_id"].str[1:].astype(int)
    out = out.sort_values("k")
    assert out["k"].tolist() == list(range(len(kept)))
    assert out["text"].tolist() == text and out["sentiment_id"].tolist() == sid
    n = len(kept)
    assert out["split"].value_counts().to_dict() == dict(zip(["train", "test", "dev"], O.split_sizes(n)))
    again = corpus_jobs.sentiment_corpus(spark, odd_dir()).toPandas().sort_values("text_id")
    assert again["split"].tolist() == out.sort_values("text_id")["split"].tolist()


def test_emotion_corpus_targets_and_quarantine(spark):
    cats = corpus_jobs.categories(spark, odd_dir(), "emotion")
    raw = read_table(spark, odd_dir(), "emotion_corpus")
    valid, bad = C.convert_emotion_corpus(raw, cats)
    assert valid.count() + bad.count() == raw.count()
    for r in valid.limit(200).collect():
        assert set(r.targets) == set(cats)
        assert {c for c, v in r.targets.items() if v == 1.0} == {cats[i] for i in r.labels}
    assert all(any(not x.strip().lstrip("+-").isdigit() or not 0 <= int(x) < 28
                   for x in r.labels.split(",") if x != "") for r in bad.collect())


def test_text_ids_dense_in_day_then_id_order(spark):
    ids = news_jobs.assign_text_ids(spark, odd_dir()).toPandas()
    heads = news_jobs.headlines(spark, odd_dir()).select("news_id", "news_date").toPandas()
    j = heads.merge(ids, on="news_id").sort_values(["news_date", "news_id"])
    assert j["text_id"].tolist() == [f"T{i}" for i in range(len(j))]


def test_corpus_split_sizes_on_direction_corpus(spark):
    out = news_jobs.corpus_split(spark, odd_dir())
    n = out.count()
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == dict(zip(["train", "test", "dev"], O.split_sizes(n)))
    assert out.select("news_id").distinct().count() == n


def test_word_vectors_share_one_length(spark):
    out = corpus_jobs.load_word_vectors(spark, odd_dir())
    assert out.select("dim").distinct().count() == 1
    assert out.filter(F.size("vector") != F.col("dim")).count() == 0


def test_limit_length_zero_keeps_all(spark):
    valid, _ = corpus_jobs.emotion_corpus(spark, odd_dir())
    from quillcast.operators.text import limit_length
    assert limit_length(valid, 0).count() == valid.count()
    short = limit_length(valid, 5).toPandas()
    assert (short["n_tokens"] <= 5).all()
    assert isinstance(short, pd.DataFrame)


def test_sentiment_model_beats_majority_class(spark):
    from .conftest import data_root
    m = corpus_jobs.train_sentiment_classifier(spark, f"{data_root()}/sf0.01").filter("split = 'test'").first()
    assert m.n > 0 and m.accuracy > m.majority_share + 0.05
    scored = corpus_jobs.news_sentiment(spark, f"{data_root()}/sf0.01")
    bad = scored.filter((F.col("score_negative") < 0) | (F.col("score_positive") > 1) |
                        ~F.col("sentiment").isin("negative", "neutral", "positive"))
    assert bad.count() == 0


def test_all_settings_at_once_equal_one_model_each(spark, sf001, tmp_run):
    pos, cats = corpus_jobs._emotion_frames(spark, sf001)
    grid = BayesGrid(cats, (0.1, 1.0), ("tokens", "norms")).fit(pos.filter("split = 'train'"), f"{tmp_run}/counts")
    dev = pos.filter("split = 'dev'").cache()
    together = {r.r: np.array(r.scores).reshape(4, -1) for r in grid.transform(dev, "r").collect()}
    for i, (alpha, feature) in enumerate(grid.settings):
        for model in (MultiLabelBayes(cats, alpha, feature).fit(pos.filter("split = 'train'")), grid.model(alpha, feature)):
            alone = {r.r: r.scores for r in model.transform(dev, ["r"]).collect()}
            assert alone.keys() == together.keys()
            assert all(np.allclose(together[r][i], alone[r]) for r in alone)


def test_mixed_score_chooses_the_best_setting(spark, sf001):
    rows = corpus_jobs.select_by_mixed_score(spark, sf001).collect()
    aucs = {f"alpha={r.alpha}, {r.feature}": r.dev_macro_auc for r in corpus_jobs.select_model(spark, sf001).collect()}
    assert len(rows) == 6 and {r.setting: r.macro_auc for r in rows} == aucs
    assert all(r.score == 0.5 * r.macro_auc + 0.5 * r.macro_f and 0 <= r.macro_f <= 1 for r in rows)
    assert [r.setting for r in rows if r.chosen] == [min(rows, key=lambda r: (-r.score, r.setting)).setting]
