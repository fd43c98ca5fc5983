"""Jobs over the labelled corpora and the text classifiers trained on them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.functions.columns import SENTIMENT_NAMES, parse_labels, tokenize
from quillcast.operators import corpus as C
from quillcast.operators import evaluation as E
from quillcast.operators import text
from quillcast.operators.classify import BayesGrid, MultiLabelBayes, score_text, train_text_classifier
from quillcast.plans.inputs import categories, headline_texts
from quillcast.session import work_path
from quillcast.sources.files import write_corpus, write_metrics, write_splits
from quillcast.sources.tables import read_table

SEED = 42


# ------------------------------------------------------------------ sentiment corpus
def sentiment_corpus(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return C.build_sentiment_corpus(read_table(spark, data_dir, "phrase_lines"), seed)


def build_sentiment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id-numbered sentiment corpus, written as one headerless TSV folder per split."""
    root = work_path(spark, "build_sentiment_corpus")
    sentiment_corpus(spark, data_dir).write.mode("errorifexists").parquet(f"{root}/corpus")
    out = spark.read.parquet(f"{root}/corpus")
    write_splits(out, f"{root}/tsv", ["text", "sentiment_id", "text_id"])
    return out


def sentiment_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sentiment_class_counts(sentiment_corpus(spark, data_dir))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_labels(read_table(spark, data_dir, "phrase_lines"))


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.read_categories(read_table(spark, data_dir, "label_sets"), "emotion")


def _vector_check(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    wv = read_table(spark, data_dir, "word_vectors").withColumn("dim", F.size("vector").cast("int"))
    mode = wv.groupBy("dim").count().orderBy(F.col("count").desc(), F.col("dim")).first()
    good = F.col("dim") == (mode.dim if mode else -1)
    return wv.filter(good), wv.filter(~good)


def valid_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vector_check(spark, data_dir)[0].select("token", "vector")


def load_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token vectors of the most common length; vectors of another length are quarantined."""
    good, bad = _vector_check(spark, data_dir)
    root = work_path(spark, "load_word_vectors")
    bad.write.mode("errorifexists").parquet(f"{root}/quarantine_length")
    return good


# ------------------------------------------------------------------ emotion corpus
def emotion_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    cats = categories(spark, data_dir, "emotion")
    valid, _ = C.convert_emotion_corpus(read_table(spark, data_dir, "emotion_corpus"), cats)
    return valid, cats


def convert_emotion_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed label ids and a 0/1 target per category, written partitioned by split."""
    cats = categories(spark, data_dir, "emotion")
    valid, bad = C.convert_emotion_corpus(read_table(spark, data_dir, "emotion_corpus"), cats)
    root = work_path(spark, "convert_emotion_corpus")
    bad.write.mode("errorifexists").parquet(f"{root}/quarantine_labels")
    write_corpus(valid, f"{root}/corpus")
    return spark.read.parquet(f"{root}/corpus").select("text_id", "split", "text", "labels", "targets")


def corpus_label_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_corpus_labels(read_table(spark, data_dir, "emotion_corpus"), 28)


def strided_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = C.with_row_position(read_table(spark, data_dir, "emotion_corpus"))
    return text.strided_spans(pos.select("text_id", "r", tokenize("text").alias("tokens")), ["text_id", "r"])


def limit_length(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    valid, _ = emotion_corpus(spark, data_dir)
    return text.limit_length(valid, limit).select("text_id", "split", "n_tokens")


def keyword_scores(cats: list[str], text_col: str = "text", neutral_score: float | None = 0.5):
    """Rule scores: 1.0 when ``feeling <name>`` occurs (case-insensitive), else 0.0;
    with ``neutral_score`` set, the neutral category always gets that score."""
    low = F.lower(F.col(text_col))
    scores = []
    for c in cats:
        if c == "neutral" and neutral_score is not None:
            scores.append(F.lit(neutral_score))
        else:
            scores.append(F.when(low.contains("feeling " + c.lower()), 1.0).otherwise(0.0))
    return F.array(*scores)


def threshold_labels(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    cats = categories(spark, data_dir, "emotion")
    pos = C.with_row_position(read_table(spark, data_dir, "emotion_corpus"))
    scored = pos.select("text_id", "r", keyword_scores(cats).alias("scores"))
    return E.threshold_labels(scored, cats, threshold).select("text_id", "r", "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, cats = emotion_corpus(spark, data_dir)
    test = valid.filter(F.col("split") == "test")
    pred = E.predicted_ids("s", 0.5)
    df = test.select(F.col("labels").alias("gold"), keyword_scores(cats, neutral_score=None).alias("s")).withColumn("pred", pred)
    return E.classification_report(df, cats)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label and macro AUC of the keyword scores over every test row; a row's gold labels are its valid ids."""
    cats = categories(spark, data_dir, "emotion")
    test = read_table(spark, data_dir, "emotion_corpus").filter(F.col("split") == "test")
    gold = F.filter(parse_labels("labels"), lambda x: x.isNotNull() & (x >= 0) & (x < len(cats)))
    return E.roc_auc(test.select(gold.alias("gold"), keyword_scores(cats).alias("scores")), cats)


# ------------------------------------------------------------------ sentiment model
_SAVED_SENTIMENT: dict[tuple, str] = {}


def _sentence_file_key(spark: SparkSession, data_dir: str, seed: int) -> tuple:
    """What a saved model depends on: the session, the seed and the content of the labelled sentence file."""
    lines = read_table(spark, data_dir, "phrase_lines")
    content = F.shiftright(F.xxhash64("line_no", "value"), 20)
    return (spark.sparkContext.applicationId, seed, *lines.agg(F.count("*"), F.sum(content)).first())


def _sentiment_metrics(model: PipelineModel, corpus: DataFrame) -> DataFrame:
    scored = score_text(model, corpus, "text", SENTIMENT_NAMES, ["split", "sentiment_id"])
    by_split = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label_id") == F.col("sentiment_id")).cast("double")).alias("accuracy"))
    majority = corpus.filter(F.col("split") == "train").groupBy("sentiment_id").count() \
        .orderBy(F.col("count").desc(), "sentiment_id").first()
    maj = majority.sentiment_id if majority else 1
    share = corpus.groupBy("split").agg(F.avg((F.col("sentiment_id") == maj).cast("double")).alias("majority_share"))
    return by_split.join(share, "split").withColumn("majority_class", F.lit(maj))


def train_sentiment_model(spark: SparkSession, data_dir: str, seed: int = SEED) -> str:
    """Train on the corpus train split and save the model with its per-split scores; returns the folder."""
    corpus = sentiment_corpus(spark, data_dir, seed).cache()
    model = train_text_classifier(corpus.filter(F.col("split") == "train"), "text", "sentiment_id")
    root = work_path(spark, "sentiment_model")
    model.write().save(f"{root}/model")
    write_metrics(_sentiment_metrics(model, corpus), f"{root}/metrics")
    corpus.unpersist()
    _SAVED_SENTIMENT[_sentence_file_key(spark, data_dir, seed)] = root
    return root


def saved_sentiment_model(spark: SparkSession, data_dir: str, seed: int = SEED) -> str:
    """The folder of this session's saved sentiment model for ``data_dir``, training it on first use."""
    root = _SAVED_SENTIMENT.get(_sentence_file_key(spark, data_dir, seed))
    return root if root is not None else train_sentiment_model(spark, data_dir, seed)


def _metrics_frame(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.json(f"{root}/metrics").select("split", "n", "accuracy", "majority_class", "majority_share")


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three-class model, save it, and return its train, dev and test scores."""
    return _metrics_frame(spark, train_sentiment_model(spark, data_dir))


def news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every clean headline with the saved sentiment model (trained on first use)."""
    root = saved_sentiment_model(spark, data_dir)
    scored = score_text(PipelineModel.load(f"{root}/model"), headline_texts(spark, data_dir), "txt", SENTIMENT_NAMES,
                        ["news_id", "news_date"])
    return scored.select("news_id", "news_date", F.col("label").alias("sentiment"), F.col("label_id").alias("sentiment_id"),
                         *[F.element_at("scores", i + 1).alias(f"score_{n}") for i, n in enumerate(SENTIMENT_NAMES)])


def sentiment_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split accuracy of the saved model next to the majority-class share."""
    return _metrics_frame(spark, saved_sentiment_model(spark, data_dir)).filter(F.col("split") == "test")


def score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-headline category scores from the saved sentiment model."""
    s = news_sentiment(spark, data_dir)
    return s.select("news_id", "score_negative", "score_neutral", "score_positive")


def daily_sentiment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted sentiment id per headline day: the same-day forecast regressor."""
    s = news_sentiment(spark, data_dir)
    return s.groupBy(F.col("news_date").alias("ds")).agg(F.avg("sentiment_id").alias("sentiment"),
                                                         F.count(F.lit(1)).alias("n_headlines"))


# ------------------------------------------------------------------ emotion model
ALPHAS = (0.1, 0.5, 1.0)
FEATURES = ("tokens", "norms")


def _emotion_frames(spark: SparkSession, data_dir: str):
    valid, cats = emotion_corpus(spark, data_dir)
    pos = C.with_row_position(valid)
    return pos, cats


def _try_settings(pos: DataFrame, cats: list[str], root: str) -> tuple[BayesGrid, list[tuple]]:
    """Fits every setting on train and scores it on dev: ``(alpha, feature, macro AUC, macro F)`` each.

    The settings' categories are judged as if they were so many more categories of one model.
    """
    grid = BayesGrid(cats, ALPHAS, FEATURES).fit(pos.filter(F.col("split") == "train"), f"{root}/term_counts")
    dev = pos.filter(F.col("split") == "dev")
    at = F.sequence(F.lit(0), F.lit(len(grid.settings) - 1))
    known = F.filter("labels", lambda i: (i >= 0) & (i < len(cats)))
    gold = F.flatten(F.transform(at, lambda s: F.transform(known, lambda i: i + s * len(cats))))
    grid.transform(dev, "r").join(dev.select("r", gold.alias("gold")), "r").write.parquet(f"{root}/dev_scores")
    scored = pos.sparkSession.read.parquet(f"{root}/dev_scores")
    names = [f"{s} {c}" for s in range(len(grid.settings)) for c in cats]
    labels = E.roc_auc(scored, names).join(E.classification_report(
        scored.withColumn("pred", E.predicted_ids("scores", 0.5)), names).select("label", "f"), "label")
    setting = F.substring_index("label", " ", 1).try_cast("int").alias("s")
    found = {r.s: r for r in labels.groupBy(setting).agg(F.avg("auc").alias("auc"), F.avg("f").alias("f")).collect()}
    return grid, [(*setting, found[s].auc, found[s].f) for s, setting in enumerate(grid.settings)]


def _select(pos: DataFrame, cats: list[str], root: str) -> tuple[BayesGrid, DataFrame]:
    grid, tried = _try_settings(pos, cats, root)
    best = max(tried, key=lambda r: (r[2] if r[2] is not None else -1.0, -r[0]))
    return grid, pos.sparkSession.createDataFrame([(*r[:3], r == best) for r in tried],
                                                  "alpha double, feature string, dev_macro_auc double, chosen boolean")


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro dev AUC of every grid setting, with the chosen one flagged."""
    return _select(*_emotion_frames(spark, data_dir), work_path(spark, "select_model"))[1]


def select_by_mixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every setting of the emotion classifier with its dev scores; the one with the best mean of AUC and F is saved."""
    root = work_path(spark, "select_by_mixed_score")
    grid, tried = _try_settings(*_emotion_frames(spark, data_dir), root)
    rows = sorted((f"alpha={a}, {feature}", auc, f, 0.5 * (auc or 0.0) + 0.5 * f, a, feature) for a, feature, auc, f in tried)
    best = max(rows, key=lambda r: r[3])  # the first of equals, so the smaller setting
    grid.model(*best[4:]).save(f"{root}/model")
    return spark.createDataFrame([(*r[:4], r is best) for r in rows],
                                 "setting string, macro_auc double, macro_f double, score double, chosen boolean")


def _train_emotion(spark: SparkSession, data_dir: str):
    pos, cats = _emotion_frames(spark, data_dir)
    root = work_path(spark, "emotion_model")
    grid, tried = _select(pos, cats, root)
    best = tried.filter("chosen").first()
    grid.model(best.alpha, best.feature).save(f"{root}/model")
    return pos, cats, tried, root


def train_emotion_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose settings on dev, fit on train and save the model; returns the grid with the choice."""
    _, _, grid, root = _train_emotion(spark, data_dir)
    return grid.withColumn("model_path", F.lit(f"{root}/model"))


def evaluate_emotion_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label and macro precision, recall, F (threshold 0.5) and AUC on test, written as JSON."""
    pos, cats, _, root = _train_emotion(spark, data_dir)
    model = MultiLabelBayes.load(spark, f"{root}/model")
    test = pos.filter(F.col("split") == "test")
    scored = model.transform(test, ["r"]).join(test.select("r", F.col("labels").alias("gold")), "r").cache()
    report = E.classification_report(scored.withColumn("pred", E.predicted_ids("scores", 0.5)), cats)
    auc = E.roc_auc(scored, cats).select("label", "auc")
    out = report.join(auc, "label", "left")
    write_metrics(out, f"{root}/test_metrics")
    scored.unpersist()
    return spark.read.schema(out.schema).json(f"{root}/test_metrics")


# ------------------------------------------------------------------ direction model
def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text classifier on the price-labelled headline corpus and report its test metrics."""
    from quillcast.plans.news_jobs import corpus_split
    names = categories(spark, data_dir, "direction")
    corpus = corpus_split(spark, data_dir)
    model = train_text_classifier(corpus.filter(F.col("split") == "train"), "txt", "y_difference")
    test = corpus.filter(F.col("split") == "test")
    scored = score_text(model, test, "txt", names, ["news_id", "y_difference"]).cache()
    df = scored.select(F.array(F.col("y_difference")).alias("gold"), F.array(F.col("label_id")).alias("pred"), "scores")
    report = E.classification_report(df, names)
    auc = E.roc_auc(df, names).select("label", "auc")
    acc = E.accuracy(scored, "y_difference", "label_id").select(
        F.lit("accuracy").alias("label"), *[F.lit(None).cast("bigint").alias(c) for c in ("tp", "fp", "fn")],
        *[F.col("accuracy").alias(c) for c in ("precision", "recall", "f")])
    out = report.unionByName(acc).join(auc, "label", "left")
    root = work_path(spark, "direction_classifier")
    write_metrics(out, f"{root}/test_metrics")
    scored.unpersist()
    return spark.read.schema(out.schema).json(f"{root}/test_metrics")
