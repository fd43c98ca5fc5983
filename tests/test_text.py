"""Tokens, features, multi-label metrics and classifiers (all texts are made up for the tests)."""

import itertools

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quillcast.functions.columns import tokenize
from quillcast.operators import evaluation as E
from quillcast.operators import text as TX
from quillcast.operators.classify import MultiLabelBayes, score_text, train_text_classifier


def test_tokenize_unicode_and_emoji(spark):
    df = spark.createDataFrame([("café Ã© 東京 ПРИВЕТ 😀! EUR/USD 1.05",)], "t string")
    toks = df.select(tokenize("t").alias("k")).first().k
    assert toks == ["café", "Ã", "©", "東京", "ПРИВЕТ", "😀", "!", "EUR", "/", "USD", "1", ".", "05"]


def test_token_attributes_and_context(spark):
    df = spark.createDataFrame([(1, ["Gaaaaains", "x", "EURUSD2024"])], "news_id bigint, tokens array<string>")
    attrs = TX.token_attributes(df).orderBy("pos").collect()
    assert [(a.norm, a.prefix, a.suffix, a.shape) for a in attrs] == [
        ("gaaaaains", "G", "ins", "Xxxxx"), ("x", "x", "x", "x"), ("eurusd2024", "E", "024", "XXXXdddd")]
    ctx = TX.context_features(df).orderBy("pos").collect()
    assert [(c.left, c.right) for c in ctx] == [(None, "x"), ("gaaaaains", "eurusd2024"), ("x", None)]


def test_strided_spans_cover_all_tokens(spark):
    df = spark.createDataFrame([("a", [str(i) for i in range(300)]), ("b", [])], "text_id string, tokens array<string>")
    spans = TX.strided_spans(df, ["text_id"]).orderBy("span_start").collect()
    assert [s.span_start for s in spans] == [0, 96, 192, 288]
    assert [len(s.tokens) for s in spans] == [128, 128, 108, 12]


def test_pooled_vectors_matches_brute_force(spark):
    vecs = spark.createDataFrame([("Gains", [1.0, 0.0]), ("gains", [0.0, 1.0]), ("up", [2.0, 2.0])],
                                 "token string, vector array<float>")
    toks = spark.createDataFrame([(1, ["Gains", "GAINS", "up", "zzz"]), (2, ["nope"])], "news_id bigint, tokens array<string>")
    out = {r.news_id: (r.n_found, r.vector) for r in TX.pooled_vectors(toks, vecs).collect()}
    assert out[1][0] == 3 and np.allclose(out[1][1], [1.0, 1.0])
    assert out[2] == (0, None)


def test_pooled_vectors_move_no_vector_per_token(spark, monkeypatch, capsys):
    monkeypatch.setattr(TX, "POOLED_TOKENS", 12, raising=False)
    vecs = spark.createDataFrame([(f"w{i}", [float(i), 1.0]) for i in range(5)], "token string, vector array<float>")
    toks = spark.createDataFrame([(i, ["w1", f"W{i % 5}", "w1"]) for i in range(40)], "news_id bigint, tokens array<string>")
    out = TX.pooled_vectors(toks, vecs)
    assert {r.news_id: r.vector for r in out.collect()} == {i: [(2 + i % 5) / 3, 1.0] for i in range(40)}
    out.explain()
    assert "posexplode" not in capsys.readouterr().out


def _brute_auc(gold, scores):
    pos = [s for g, s in zip(gold, scores) if g]
    neg = [s for g, s in zip(gold, scores) if not g]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(3)
    rows = [([int(i) for i in np.where(rng.random(3) < 0.4)[0]], [float(round(x, 1)) for x in rng.random(3)]) for _ in range(60)]
    df = spark.createDataFrame(rows, "gold array<int>, scores array<double>")
    got = {r.label: r.auc for r in E.roc_auc(df, ["a", "b", "c"]).collect()}
    for k, name in enumerate("abc"):
        exp = _brute_auc([k in g for g, _ in rows], [s[k] for _, s in rows])
        assert got[name] == pytest.approx(exp)
    assert got["macro"] == pytest.approx(np.mean([got[n] for n in "abc"]))


def test_classification_report_matches_brute_force(spark):
    rows = [([0, 1], [0]), ([1], [1, 2]), ([], [2]), ([2, 2], [])]
    df = spark.createDataFrame(rows, "gold array<int>, pred array<int>")
    rep = {r.label: r for r in E.classification_report(df, ["a", "b", "c"]).collect()}
    assert (rep["a"].tp, rep["a"].fp, rep["a"].fn) == (1, 0, 0)
    assert (rep["b"].tp, rep["b"].fp, rep["b"].fn) == (1, 0, 1)
    assert (rep["c"].tp, rep["c"].fp, rep["c"].fn) == (0, 2, 1)
    assert (rep["micro"].tp, rep["micro"].fp, rep["micro"].fn) == (2, 2, 2)
    assert rep["c"].precision == 0.0 and rep["c"].f == 0.0
    assert rep["macro"].f == pytest.approx(np.mean([rep[n].f for n in "abc"]))


def test_threshold_labels_sorted_and_never_null(spark):
    df = spark.createDataFrame([([0.5, 0.2, 0.9],), ([0.0, 0.0, 0.0],)], "scores array<double>")
    out = [r.predicted for r in E.threshold_labels(df, ["a", "b", "c"]).collect()]
    assert out == [["a", "c"], []]


def test_multilabel_bayes_learns_planted_words(spark):
    rng = np.random.default_rng(0)
    filler = ["market", "desk", "session", "week", "flows"]
    rows = []
    for i in range(400):
        labels = [k for k in range(3) if rng.random() < 0.3]
        words = list(rng.choice(filler, 5)) + [f"cue{k}" for k in labels]
        rows.append((i, " ".join(words), labels))
    df = spark.createDataFrame(rows, "r bigint, text string, labels array<int>")
    model = MultiLabelBayes(["a", "b", "c"], alpha=1.0).fit(df.filter("r < 300"))
    scored = model.transform(df.filter("r >= 300"), ["r"]).join(df.select("r", F.col("labels").alias("gold")), "r")
    aucs = {r.label: r.auc for r in E.roc_auc(scored, ["a", "b", "c"]).collect()}
    assert all(aucs[n] > 0.95 for n in "abc")


def test_text_classifier_beats_majority(spark):
    rng = np.random.default_rng(1)
    cues = {0: "falls", 1: "steadies", 2: "gains"}
    rows = [(int(c), f"pair {cues[c]} on data {rng.integers(100)}") for c in rng.choice(3, 300, p=[0.2, 0.5, 0.3])]
    df = spark.createDataFrame(rows, "gold int, text string")
    model = train_text_classifier(df, "text", "gold")
    scored = score_text(model, df, "text", ["negative", "neutral", "positive"], ["gold"])
    acc = scored.select(F.avg((F.col("gold") == F.col("label_id")).cast("double"))).first()[0]
    assert acc > 0.9


def test_summed_token_weights_are_the_models_scores(spark):
    # Texts made up for the test: tokens of every length up to nine bytes, long runs, other scripts, an empty and a missing text.
    texts = ["a ab abc abcd abcde abcdef", "EURUSD2024 gaaaaains!!!!!! 1.05", "ΟΔΟΣ İstanbul ǅ 東東東東東東 😀 ½ café", "٣٤٥ _x_ a\u0301", "", None]
    df = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts * 3)], "r int, words string, gold int")
    model = train_text_classifier(df, "words", "gold")
    expected = model.transform(df.select("r", F.col("words").alias("text"))).select("r", vector_to_array("probability").alias("p"))
    scored = score_text(model, df, "words", ["a", "b", "c"], ["r"])
    for r in scored.join(expected, "r").collect():
        assert r.scores == pytest.approx(r.p, abs=1e-12)
    assert scored.count() == len(texts) * 3 and "UDF(" not in scored._jdf.queryExecution().toString()


def test_roc_auc_with_many_distinct_scores(spark):
    rng = np.random.default_rng(11)
    rows = []
    for _ in range(3000):
        g = int(rng.random() < 0.3)
        s = float(np.clip(rng.normal(0.6 if g else 0.4, 0.2), 0, 1))
        s = round(s, 3) if rng.random() < 0.5 else s
        rows.append(([0] if g else [], [s]))
    df = spark.createDataFrame(rows, "gold array<int>, scores array<double>")
    got = {r.label: r.auc for r in E.roc_auc(df, ["a"]).collect()}
    gold = np.array([1 if g else 0 for g, _ in rows])
    sc = np.array([s[0] for _, s in rows])
    pos, neg = sc[gold == 1], sc[gold == 0]
    diff = pos[:, None] - neg[None, :]
    exp = ((diff > 0).sum() + 0.5 * (diff == 0).sum()) / (len(pos) * len(neg))
    assert got["a"] == pytest.approx(exp, rel=1e-12)


def test_headline_texts_are_found_without_sorting(spark, capsys):
    from quillcast.operators import news
    # Headlines made up for the test.
    rows = [(3, "a\nb", "u3", "01-02-2021", "s"), (2, "a\nb", "u2", "01-02-2021", "s"), (4, "c", "u4", "soon", "s"),
            (5, "c", "u5", "01-02-2019", "s"), (None, "d", "u6", "02-02-2021", "s"), (7, "d", "u7", "02-02-2021", "s")]
    raw = spark.createDataFrame(rows, "news_id long, txt string, url string, date string, site string")
    texts = news.headline_texts(raw)
    clean = news.clean_headlines(raw)[0].select("news_id", "txt", "news_date")
    assert set(texts.collect()) == set(clean.collect()) and texts.count() == 2
    texts.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_saved_models_take_the_same_token_shapes(spark):
    from quillcast.functions.columns import token_shape, tokenize
    from quillcast.operators import classify
    texts = spark.createDataFrame([("EUR/USD  gaaaaains 123456 !!!!!! Été ǅ \U0001f600x",), ("",), (" \n",), (None,)], "text string")
    tokens = texts.select("text", tokenize("text").alias("_tokens"))
    tokens.createOrReplaceTempView("tokens_of_texts")
    got = spark.sql(classify._ATTRS_SQL.replace("__THIS__", "tokens_of_texts")).select("text", "_shape").collect()
    want = tokens.select("text", F.transform("_tokens", lambda t: token_shape(t))).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
