"""Reproducible global shuffle into shards by a keyed permutation of row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcast.llm.common import packed, read, unpacked

NUMBER_BUCKETS = 16384  # fixed, so the offset table has the same size for any input
ROUNDS = 6
WALK = 64  # each step leaves the range with a chance below one half


def row_numbers(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``row_number`` (gapless from 0) in the order of a hash of ``keys``.

    The hash spreads rows evenly over fixed buckets; a bucket's first number is the
    count of all rows in earlier buckets, so no task ever sorts more than one bucket.
    Rows that agree in all ``keys`` are interchangeable and get adjacent numbers.
    """
    ordered = [F.col("row").getField(k) for k in keys]
    hashed = packed(rows).withColumn("hash", F.xxhash64(*ordered))
    hashed = hashed.withColumn("bucket", F.pmod("hash", F.lit(NUMBER_BUCKETS)))
    sizes = hashed.groupBy("bucket").agg(F.count("*").alias("n"))
    first = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("first"))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("hash", *ordered)) - 1
    numbered = (hashed.withColumn("within", within).join(F.broadcast(first), "bucket")
                .withColumn("row_number", F.col("first") + F.col("within")))
    return unpacked(numbered, "row_number")


def permuted(number: Column, n_rows: int, seed: int = 0) -> Column:
    """The place of row ``number`` in a keyed permutation of ``0 .. n_rows - 1``.

    An unbalanced Feistel network permutes the smallest power-of-two range that
    holds all rows; a place outside the table is permuted again until it falls
    inside, which keeps the map one-to-one. It needs no table, so anyone can
    compute where a row went.
    """
    bits = max(2, (n_rows - 1).bit_length())
    low_bits = bits // 2
    low, high = (1 << low_bits) - 1, (1 << (bits - low_bits)) - 1

    def feistel(x: Column) -> Column:
        def one(a: Column, i: Column) -> Column:
            upper = F.shiftleft(F.xxhash64(a.bitwiseAND(low), i, F.lit(seed)).bitwiseAND(high), low_bits)
            lower = F.xxhash64(F.shiftright(a, low_bits), i, F.lit(seed)).bitwiseAND(low)
            return a.bitwiseXOR(F.when(i % 2 == 0, upper).otherwise(lower))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), x, one)

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), feistel(number.cast("long")),
                         lambda p, _: F.when(p < n_rows, p).otherwise(feistel(p)))
    return F.when(walked < n_rows, walked).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))


def shard_rows(rows: DataFrame, keys: list[str], n_shards: int = 16, seed: int = 0) -> DataFrame:
    """Adds ``shard`` and ``slot``: shard sizes differ by at most one row, slots are gapless from 0.

    Null keys are values like any other; an empty table gives an empty result.
    """
    numbered = row_numbers(rows, keys)
    placed = (numbered.select(F.struct(*[c for c in numbered.columns if c != "row_number"]).alias("row"),
                              permuted(F.col("row_number"), rows.count(), seed).alias("place"))
              .withColumn("shard", (F.col("place") % n_shards).cast("int"))
              .withColumn("slot", F.expr(f"place div {n_shards}")))
    return unpacked(placed, "shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes plus one; documents without text have size 1."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    return shard_rows(read(spark, data_dir, "documents"), ["doc_id", "text"]).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
