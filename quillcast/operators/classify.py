"""Text classifiers.

* ``train_text_classifier`` - an MLlib pipeline (tokens -> four hashed token
  attributes -> logistic regression) for single-label tasks: three-class
  sentiment and the up/down direction corpus. Tokenising and attribute
  extraction live inside the pipeline as SQL stages, so a saved model scores
  raw text. Training is MLlib's distributed optimiser: one aggregation over
  the partitions per iteration.
* ``MultiLabelBayes`` - one independent score per category for multi-label
  corpora (emotions). Training is a single aggregation: for every token, the
  number of documents containing it per category, summed as vectors (partial
  aggregation keeps a very common token from landing whole on one reducer).
  Scoring joins each document's tokens to the per-token weight vectors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillcast.functions.columns import TOKEN_PATTERN, top_label, tokenize
from quillcast.operators.text import feature_positions, hashed_feature_stages
from quillcast.session import ensure_importable, task_partitions

_TOKENS_SQL = ("SELECT *, regexp_extract_all(coalesce(__COL__, ''), r'" + TOKEN_PATTERN + "', 0) AS _tokens FROM __THIS__")
# Shapes are taken of all tokens at once, joined by blanks, which no token holds: one call per text instead of one per token.
_ATTRS_SQL = ("SELECT *, transform(_tokens, x -> lower(x)) AS _norm, transform(_tokens, x -> substring(x, 1, 1)) AS _prefix, "
              "transform(_tokens, x -> CASE WHEN length(x) <= 3 THEN x ELSE substring(x, -3, 3) END) AS _suffix, "
              "CASE WHEN size(_tokens) = 0 THEN _tokens ELSE split(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
              "array_join(_tokens, ' '), r'\\p{Lu}', 'X'), r'\\p{Ll}', 'x'), r'\\p{Nd}', 'd'), r'(.)\\1{4,}', '$1$1$1$1'), ' ') END "
              "AS _shape FROM __THIS__")


def text_pipeline(text_col: str = "text", label_col: str = "label", reg_param: float = 0.01,
                  max_iter: int = 20) -> Pipeline:
    """Tokens, hashed attributes and a (multinomial) logistic regression."""
    _, hash_stages = hashed_feature_stages("_tokens", "features")
    lr = LogisticRegression(featuresCol="features", labelCol=label_col, regParam=reg_param, elasticNetParam=0.0,
                            maxIter=max_iter, tol=1e-4, family="multinomial", probabilityCol="probability")
    return Pipeline(stages=[SQLTransformer(statement=_TOKENS_SQL.replace("__COL__", text_col)),
                            SQLTransformer(statement=_ATTRS_SQL), *hash_stages, lr])


def train_text_classifier(train: DataFrame, text_col: str, label_col: str, reg_param: float = 0.01) -> PipelineModel:
    """Fit the text pipeline on rows spread evenly over the cluster's tasks; each optimiser step is one pass over them."""
    data = train.select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    data = data.repartition(task_partitions(train.sparkSession))
    return text_pipeline("text", "label", reg_param).fit(data)


def score_text(model: PipelineModel, df: DataFrame, text_col: str, categories: list[str], keep: list[str]) -> DataFrame:
    """Per-category probabilities, the top category (earliest id wins ties) and its id.

    The model is linear, so a text's score is the sum of its tokens' weights. These are looked
    up once per distinct token of a batch, and a larger model costs no more than a small one.
    """
    ensure_importable(df.sparkSession)
    weights = model.stages[-1].coefficientMatrix.toArray().T
    intercepts = model.stages[-1].interceptVector.toArray()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = lru_cache(1 << 16)(lambda token: weights[feature_positions(token)].sum(axis=0))
        for batch in batches:
            texts = batch.column(len(keep))
            tokens = texts.flatten().dictionary_encode()
            table = np.array([weigh(t) for t in tokens.dictionary.to_pylist()]).reshape(-1, len(intercepts))
            row, at = np.repeat(np.arange(len(texts)), texts.value_lengths()), tokens.indices.to_numpy()
            margins = intercepts + np.column_stack([np.bincount(row, column[at], len(texts)) for column in table.T])
            odds = np.exp(margins - margins.max(axis=1, keepdims=True))
            probs = pa.array((odds / odds.sum(axis=1, keepdims=True)).ravel())
            ends = np.arange(len(texts) + 1, dtype=np.int32) * np.int32(len(intercepts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, probs)], [*keep, "scores"])

    texts = df.select(*keep, tokenize(text_col).alias("_tokens"))
    out = texts.mapInArrow(score, T.StructType([*texts.schema.fields[:-1], T.StructField("scores", T.ArrayType(T.DoubleType()))]))
    names = F.array(*[F.lit(c) for c in categories])
    best = top_label("scores")
    return out.withColumn("label_id", (best - 1).cast("int")).withColumn("label", F.element_at(names, best))


def log_odds(alpha: float, n: int, pos: list[float]) -> Column:
    """Smoothed log-odds of a token per category, from its document counts ``df`` and ``c`` (per category)."""
    c, a = vector_to_array("c"), alpha
    pos_a = F.array(*[F.lit(p) for p in pos])
    neg_a = F.array(*[F.lit(n - p) for p in pos])
    return F.transform(F.sequence(F.lit(0), F.lit(len(pos) - 1)), lambda i: (
        F.log((F.element_at(c, i + 1) + a) / (F.element_at(pos_a, i + 1) + 2 * a))
        - F.log((F.col("df") - F.element_at(c, i + 1) + a) / (F.element_at(neg_a, i + 1) + 2 * a))))


def prior_log_odds(alpha: float, n: int, pos: list[float]) -> list[float]:
    return [math.log((p + alpha) / (n - p + alpha)) for p in pos]


class MultiLabelBayes:
    """Independent per-category naive Bayes over document token sets."""

    def __init__(self, categories: list[str], alpha: float = 1.0, feature: str = "tokens"):
        self.categories = categories
        self.alpha = alpha
        self.feature = feature
        self.weights: DataFrame | None = None
        self.bias: list[float] | None = None

    def _doc_terms(self, df: DataFrame, text_col: str) -> DataFrame:
        toks = tokenize(text_col)
        if self.feature == "norms":
            toks = F.transform(toks, lambda x: F.lower(x))
        return F.array_distinct(toks)

    def count_terms(self, train: DataFrame, text_col: str = "text", labels_col: str = "labels"):
        """Per-token document counts per category (one aggregation) and the corpus totals."""
        k = len(self.categories)
        onehot = F.array(*[F.when(F.array_contains(labels_col, i), 1.0).otherwise(0.0) for i in range(k)])
        docs = train.select(self._doc_terms(train, text_col).alias("terms"), array_to_vector(onehot).alias("yv"))
        totals = docs.agg(F.count(F.lit(1)).alias("n"), Summarizer.sum(F.col("yv")).alias("pos")).first()
        n = int(totals["n"])
        pos = [float(x) for x in totals["pos"].toArray()] if totals["pos"] is not None else [0.0] * k
        counts = (docs.select(F.explode("terms").alias("token"), "yv")
                  .groupBy("token").agg(F.count(F.lit(1)).alias("df"), Summarizer.sum(F.col("yv")).alias("c")))
        return counts, n, pos

    def fit_counts(self, counts: DataFrame, n: int, pos: list[float]) -> "MultiLabelBayes":
        """Smoothed per-category log-odds weights from precomputed counts."""
        self.weights = counts.select("token", log_odds(self.alpha, n, pos).alias("w"))
        self.bias = prior_log_odds(self.alpha, n, pos)
        return self

    def fit(self, train: DataFrame, text_col: str = "text", labels_col: str = "labels") -> "MultiLabelBayes":
        return self.fit_counts(*self.count_terms(train, text_col, labels_col))

    def transform(self, df: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
        """``scores`` in category order (probabilities from summed log-odds)."""
        terms = df.select(*keep, F.posexplode(self._doc_terms(df, text_col)).alias("_i", "token"))
        hit = terms.join(self.weights, "token", "inner").select(*keep, array_to_vector("w").alias("wv"))
        summed = hit.groupBy(*keep).agg(Summarizer.sum(F.col("wv")).alias("s"))
        k = len(self.categories)
        base = df.select(*keep).join(summed, keep, "left")
        s = F.when(F.col("s").isNotNull(), vector_to_array("s")).otherwise(F.array(*[F.lit(0.0)] * k))
        bias = F.array(*[F.lit(b) for b in self.bias])
        scores = F.zip_with(s, bias, lambda x, b: 1.0 / (1.0 + F.exp(-(x + b))))
        return base.select(*keep, scores.alias("scores"))

    def save(self, path: str) -> None:
        self.weights.write.mode("errorifexists").parquet(f"{path}/weights")
        meta = {"categories": self.categories, "alpha": self.alpha, "feature": self.feature, "bias": self.bias}
        spark = self.weights.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").text(f"{path}/meta")

    @classmethod
    def load(cls, spark, path: str) -> "MultiLabelBayes":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        m = cls(meta["categories"], meta["alpha"], meta["feature"])
        m.bias = meta["bias"]
        m.weights = spark.read.parquet(f"{path}/weights")
        return m


class BayesGrid:
    """``MultiLabelBayes`` under every mix of smoothing and token feature, trained and scored together.

    A row's scores stand in one array, setting after setting, so the number of Spark jobs
    is the same for two settings as for two hundred.
    """

    def __init__(self, categories: list[str], alphas: tuple[float, ...], features: tuple[str, ...]):
        self.categories, self.alphas, self.features = categories, alphas, features
        self.settings = [(alpha, feature) for feature in features for alpha in alphas]

    def _terms(self, df: DataFrame) -> Column:
        """Distinct tokens of a text under each feature."""
        def of(feature: str) -> Column:
            tokens = MultiLabelBayes(self.categories, feature=feature)._doc_terms(df, "text")
            return F.transform(tokens, lambda t: F.struct(F.lit(feature).alias("feature"), t.alias("token")))

        return F.concat(*map(of, self.features))

    def fit(self, train: DataFrame, path: str) -> "BayesGrid":
        """Counts the terms of ``train (text, labels)`` once and keeps the counts at ``path``."""
        k = len(self.categories)
        onehot = F.array(*[F.when(F.array_contains("labels", i), 1.0).otherwise(0.0) for i in range(k)])
        docs = train.select(self._terms(train).alias("terms"), array_to_vector(onehot).alias("yv"))
        (docs.select(F.explode("terms").alias("t"), "yv").groupBy("t.feature", "t.token")
         .agg(F.count(F.lit(1)).alias("df"), Summarizer.sum(F.col("yv")).alias("c")).write.parquet(path))
        self.counts = train.sparkSession.read.parquet(path)
        totals = docs.agg(F.count(F.lit(1)).alias("n"), Summarizer.sum(F.col("yv")).alias("pos")).first()
        self.n, self.pos = int(totals["n"]), [float(x) for x in totals["pos"].toArray()] if totals["n"] else [0.0] * k
        return self

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """``(key, scores)``: the category scores of every setting, one after the other."""
        k, size = len(self.categories), len(self.categories) * len(self.alphas)
        own = F.concat(*[log_odds(a, self.n, self.pos) for a in self.alphas])
        none = F.array_repeat(F.lit(0.0), size)
        placed = F.concat(*[F.when(F.col("feature") == f, own).otherwise(none) for f in self.features])
        weights = self.counts.select("feature", "token", array_to_vector(placed).alias("w"))
        hits = df.select(key, F.explode(self._terms(df)).alias("t")).select(key, "t.*").join(weights, ["feature", "token"])
        summed = df.select(key).join(hits.groupBy(key).agg(Summarizer.sum(F.col("w")).alias("s")), key, "left")
        bias = [b for _ in self.features for a in self.alphas for b in prior_log_odds(a, self.n, self.pos)]
        s = F.when(F.col("s").isNotNull(), vector_to_array("s")).otherwise(F.array_repeat(F.lit(0.0), k * len(self.settings)))
        return summed.select(key, F.zip_with(s, F.lit(bias), lambda x, b: 1.0 / (1.0 + F.exp(-(x + b)))).alias("scores"))

    def model(self, alpha: float, feature: str) -> MultiLabelBayes:
        """The trained model of one setting."""
        counts = self.counts.where(F.col("feature") == feature).drop("feature")
        return MultiLabelBayes(self.categories, alpha, feature).fit_counts(counts, self.n, self.pos)
