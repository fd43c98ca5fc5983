"""Token features of headlines and corpus texts.

Everything is array arithmetic on one row (``transform``, ``slice``,
``posexplode``), so no feature needs a shuffle except the word-vector lookup,
which moves each vector once per block of rows that uses it.
"""

from __future__ import annotations

import re
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.functions.columns import token_shape, token_suffix, tokenize
from quillcast.session import ensure_importable, work_path

# Hash-bucket counts for the four token attributes, as the text models use them.
ATTRIBUTE_BUCKETS = {"norm": 10000, "prefix": 5000, "suffix": 5000, "shape": 5000}
POOLED_TOKENS = 1 << 18  # tokens, about, whose vectors one task adds up at once


def tokenize_text(df: DataFrame, key: str = "news_id", col: str = "txt") -> DataFrame:
    """Tokens and their count per row."""
    return df.select(key, tokenize(col).alias("tokens")).withColumn("n_tokens", F.size("tokens").cast("int"))


def attribute_arrays(tokens: str = "tokens") -> dict[str, F.Column]:
    """Per-token attribute arrays: lower-case form, first character, last three, shape."""
    t = F.col(tokens)
    return {
        "norm": F.transform(t, lambda x: F.lower(x)),
        "prefix": F.transform(t, lambda x: F.substring(x, 1, 1)),
        "suffix": F.transform(t, lambda x: token_suffix(x)),
        "shape": F.transform(t, lambda x: token_shape(x)),
    }


def token_attributes(tokens_df: DataFrame, key: str = "news_id") -> DataFrame:
    """One row per token position with its attributes."""
    exploded = tokens_df.select(key, F.posexplode("tokens").alias("pos", "token"))
    return exploded.select(key, F.col("pos").cast("int").alias("pos"), "token", F.lower("token").alias("norm"),
                           F.substring("token", 1, 1).alias("prefix"), token_suffix("token").alias("suffix"),
                           token_shape("token").alias("shape"))


def context_features(tokens_df: DataFrame, key: str = "news_id") -> DataFrame:
    """Each token's normal form with its left and right neighbours' (window one)."""
    norms = tokens_df.select(key, F.transform("tokens", lambda x: F.lower(x)).alias("norms"))
    ex = norms.select(key, "norms", F.posexplode("norms").alias("pos", "norm"))
    left = F.when(F.col("pos") > 0, F.element_at("norms", F.col("pos")))
    right = F.when(F.col("pos") < F.size("norms") - 1, F.element_at("norms", F.col("pos") + 2))
    return ex.select(key, F.col("pos").cast("int").alias("pos"), "norm", left.alias("left"), right.alias("right"))


def strided_spans(tokens_df: DataFrame, keys: list[str], window: int = 128, stride: int = 96) -> DataFrame:
    """Overlapping spans of ``window`` tokens starting every ``stride`` tokens."""
    n = F.size("tokens")
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(stride))).otherwise(F.array().cast("array<int>"))
    ex = tokens_df.select(*keys, "tokens", F.explode(starts).alias("span_start"))
    return ex.select(*keys, F.col("span_start").cast("int").alias("span_start"),
                     F.slice("tokens", F.col("span_start") + 1, window).alias("tokens"))


def limit_length(df: DataFrame, limit: int = 500, col: str = "text") -> DataFrame:
    """Rows with at most ``limit`` tokens (0 keeps all), with their token count."""
    out = df.withColumn("n_tokens", F.size(tokenize(col)).cast("int"))
    return out if limit == 0 else out.filter(F.col("n_tokens") <= limit)


def pooled_vectors(tokens_df: DataFrame, vectors: DataFrame, key: str = "news_id") -> DataFrame:
    """Element-wise mean of the vectors of each row's tokens (exact, else lower-case lookup).

    Rows are stored and taken in blocks of neighbours. A block gets the vector of each of
    its distinct tokens once, so no vector is moved per token, and no task needs all vectors.
    """
    spark = tokens_df.sparkSession
    ensure_importable(spark)
    path = work_path(spark, "tokens")
    tokens_df.select(F.col(key).alias("key"), "tokens").write.parquet(path)
    rows = spark.read.parquet(path)
    mean_tokens = rows.agg(F.avg(F.size("tokens"))).first()[0] or 1.0
    block = F.floor(F.col("_metadata.row_index") / max(1, int(POOLED_TOKENS / max(mean_tokens, 1.0))))
    rows = rows.select("key", "tokens", F.col("_metadata.file_name").alias("file"), block.alias("block"))

    needed = rows.select(F.col("file").alias("in_file"), F.col("block").alias("in_block"), F.explode("tokens").alias("token")).distinct()
    exact = vectors.select("token", F.col("vector").alias("v1"))
    lower = vectors.select(F.col("token").alias("_lt"), F.col("vector").alias("v2"))
    known = (needed.select("token").distinct().join(exact, "token", "left").withColumn("_lt", F.lower("token"))
             .join(lower, "_lt", "left").select("token", F.coalesce("v1", "v2").alias("vector")).where("vector IS NOT NULL"))

    def pool(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"key": texts["key"], "n_found": 0, "vector": None})
        if not len(texts) or not len(words):
            return out
        at = pd.Index(words["token"]).get_indexer(np.concatenate(texts["tokens"].to_numpy()))
        row = np.repeat(np.arange(len(texts)), texts["tokens"].str.len())[at >= 0]
        table, at = np.stack(words["vector"].to_numpy()).astype(float), at[at >= 0]
        n = np.bincount(row, minlength=len(texts))
        sums = np.column_stack([np.bincount(row, column[at], len(texts)) for column in table.T])
        means = sums / np.maximum(n, 1)[:, None]
        return out.assign(n_found=n, vector=[mean if found else None for mean, found in zip(means, n)])

    kind = tokens_df.schema[key].dataType.simpleString()
    return (rows.groupBy("file", "block").cogroup(needed.join(known, "token").groupBy("in_file", "in_block"))
            .applyInPandas(pool, f"key {kind}, n_found int, vector array<double>").withColumnRenamed("key", key))


def hashed_feature_stages(tokens: str = "tokens", out: str = "features"):
    """Columns to add and the MLlib stages that hash the four attributes into one sparse vector."""
    attrs = attribute_arrays(tokens)
    stages = [HashingTF(inputCol=f"_{a}", outputCol=f"_h_{a}", numFeatures=ATTRIBUTE_BUCKETS[a]) for a in attrs]
    stages.append(VectorAssembler(inputCols=[f"_h_{a}" for a in attrs], outputCol=out))
    return {f"_{a}": c for a, c in attrs.items()}, stages


def murmur3(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 (32 bits, signed), which ``HashingTF`` documents as its hash."""
    mask, h = 0xFFFFFFFF, seed
    for i in range(0, len(data), 4):
        part = data[i:i + 4]
        k = int.from_bytes(part, "little") * 0xCC9E2D51 & mask
        h ^= (k << 15 | k >> 17) * 0x1B873593 & mask
        if len(part) == 4:
            h = ((h << 13 | h >> 19) & mask) * 5 + 0xE6546B64 & mask
    h ^= len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & mask
    h = (h ^ h >> 13) * 0xC2B2AE35 & mask
    h ^= h >> 16
    return h - (h >> 31 << 32)


def feature_positions(token: str) -> list[int]:
    """Where the stages of ``hashed_feature_stages`` count a token: one position per attribute in their joined vector."""
    mapped = "".join({"Lu": "X", "Ll": "x", "Nd": "d"}.get(category(c), c) for c in token)
    attributes = {"norm": token.lower(), "prefix": token[:1], "suffix": token[-3:],
                  "shape": re.sub(r"(.)\1{4,}", r"\1\1\1\1", mapped)}
    positions, start = [], 0
    for name, buckets in ATTRIBUTE_BUCKETS.items():
        positions.append(start + murmur3(attributes[name].encode()) % buckets)
        start += buckets
    return positions


def hashed_features(tokens_df: DataFrame, key: str = "news_id") -> DataFrame:
    """Sparse count vector per row over hashed norm, prefix, suffix and shape buckets."""
    cols, stages = hashed_feature_stages()
    df = tokens_df.withColumns(cols)
    for s in stages:
        df = s.transform(df)
    return df.select(key, "n_tokens", "features")
