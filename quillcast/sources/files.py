"""Readers and writers for the text file formats the pipelines exchange.

One CSV dialect is used for both directions (double-quote quoting and escaping,
multi-line values allowed), so whatever a writer quotes its reader restores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillcast.functions.columns import iso_date, tokenize

_CSV = {"quote": '"', "escape": '"', "multiLine": "true"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, date_cols: dict[str, str | None] | None = None) -> DataFrame:
    """A headed CSV with a declared schema; ``date_cols`` maps columns to their date pattern, None for ISO dates."""
    df = spark.read.options(header="true", **_CSV).schema(schema).csv(path)
    for c, pattern in (date_cols or {}).items():
        df = df.withColumn(c, F.try_to_date(F.col(c).cast("string"), pattern) if pattern else iso_date(F.col(c).cast("string")))
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """A headed CSV folder."""
    df.write.mode("errorifexists").options(header="true", **_CSV).csv(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_pos, value)``: every line of a text file, or of a folder's files in name order, from 0.

    A line ends at a newline, a carriage return, or both in this order. Spark reads a large
    file in pieces; their line counts, one small row per piece, give each piece the number
    of lines before it. The lines themselves are neither sorted nor moved, and their
    numbers don't depend on how the file was cut.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("id"))
    pieces = lines.groupBy("file", "start").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file", "start")) - F.col("n")
    offsets = pieces.select("file", "start", (before - F.col("first")).alias("offset"))
    return lines.join(offsets, ["file", "start"]).select((F.col("id") + F.col("offset")).alias("line_pos"), "value")


def read_labeled_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_pos, text, label)`` of a ``sentence@label`` file, split at the last ``@``.

    Blank lines are dropped but counted; a line without ``@`` has a NULL label. Case,
    spaces and repeated lines are kept.
    """
    label = F.when(F.contains("value", F.lit("@")), F.substring_index("value", "@", -1))
    text = F.when(label.isNull(), F.col("value")).otherwise(
        F.substring("value", F.lit(1), F.length("value") - F.length(label) - 1))
    return numbered_lines(spark, path).where(F.col("value").rlike(r"(?U)\S")).select(
        "line_pos", text.alias("text"), label.alias("label"))


def write_splits(df: DataFrame, path: str, cols: list[str], split_col: str = "split") -> None:
    """Headerless tab-separated text, one ``split=<name>`` folder per split."""
    df.select(*cols, split_col).write.mode("errorifexists").partitionBy(split_col) \
        .options(sep="\t", header="false", **_CSV).csv(path)


def read_corpus(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read what ``write_splits`` wrote; the split comes back from the folder names."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    full = T.StructType(list(schema.fields) + [T.StructField("split", T.StringType())])
    return spark.read.options(sep="\t", header="false", **_CSV).schema(full).csv(path)


def read_categories_file(spark: SparkSession, path: str) -> DataFrame:
    """One category per line; ids are zero-based line positions."""
    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace(F.col("value"), r"^\s+|\s+$", ""), "\n")
    return whole.select(F.posexplode(lines).alias("label_id", "label")).select(
        F.col("label_id").cast("int"), "label")


def write_corpus(df: DataFrame, path: str, split_col: str = "split", text_col: str = "text") -> None:
    """Texts with their ``tokens`` and targets as Parquet, partitioned by split: what training reads need not be split anew."""
    df.withColumn("tokens", tokenize(text_col)).write.mode("errorifexists").partitionBy(split_col).parquet(path)


def write_metrics(df: DataFrame, path: str) -> None:
    """Evaluation results as one JSON object per line."""
    df.coalesce(1).write.mode("errorifexists").json(path)


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """A text file of ``token v1 v2 ...`` lines as ``(token, vector array<float>)``."""
    parts = F.split(F.col("value"), " ")
    df = spark.read.text(path).filter(F.length("value") > 0)
    return df.select(parts[0].alias("token"),
                     F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda x: x.cast("float")).alias("vector"))
