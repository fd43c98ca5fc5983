"""What each of several text filters removes, in every order of applying them.

Four filters judge a text on its own and the fifth drops copies. For the copies a
counting Bloom filter goes first: every text adds one to a few cells, and Spark sums
the cells of all tasks. A text with a cell that only it has reached can't have a copy.
Only the digests of the others are grouped, to find each text's smallest id. The
documents then count as sets of failed filters, and the whole report is sums over those sets.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType
from pyspark.sql.window import Window

from quillcast.llm.common import all_marked, read, sketch_cells, stored

#: The filters by letter; bit i of a mask of failed filters stands for letter i.
FILTERS = {"A": "fewer than 200 words", "B": "under half of the words distinct", "C": "over 2% capitals A-Z",
           "D": "holds any of # $ % & * |", "E": "same text as a document with a smaller id"}
LETTERS = "".join(FILTERS)
CAPITALS = bytes(range(65, 91))
SIGNS = b"#$%&*|"


@F.pandas_udf(IntegerType())
def failed_filters(texts: pd.Series) -> pd.Series:
    """Bits of the first four filters that each text fails."""
    def failed(text: str) -> int:
        data = text.encode()
        words = data.split()  # at the six ASCII white space characters
        return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
                | (100 * (len(data) - len(data.translate(None, CAPITALS))) > 2 * len(text)) << 2
                | (len(data.translate(None, SIGNS)) < len(data)) << 3)

    return texts.map(failed).astype("int32")


def possible_copy(texts: DataFrame) -> Column:
    """Whether ``digest`` may stand in another row of ``texts`` too: never false for one that does.

    About 3% of the unique texts are true as well. Beyond the largest sketch that share
    grows, so that more digests are grouped later; nothing else changes.
    """
    cells, n_cells = sketch_cells(F.col("digest"), texts.count())
    shared = texts.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell").count().where("count > 1")
    return all_marked(shared, n_cells, cells)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents of a source by their set of failed filters.

    Null texts are empty, a null source is the part ''. A document without an id is no
    copy; documents that share the smallest id of their text aren't either. Of several
    labels of one document the largest count.
    """
    text = F.coalesce("text", F.lit(""))
    texts = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters(text).alias("failed"),
                               F.unhex(F.sha2(text, 256)).alias("digest")), "filtered-texts")
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    kinds = ["digest", "part", "failed", "quality", "toxic"]
    rows = texts.withColumn("digest", F.when(possible_copy(texts), F.col("digest"))).join(marks, "doc_id", "left")
    # Every step adds up what it can before rows move, so thousands of copies of one text arrive as a few rows.
    same_id = rows.groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
    same_text = same_id.groupBy(*kinds).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_without_id"))
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    copies = F.when(F.col("digest").isNull() | F.col("first").isNull(), 0).otherwise(
        F.col("n") - F.col("n_without_id") - F.when(is_first, F.col("n_first")).otherwise(0))
    split = same_text.withColumn("copies", copies).select(*kinds[1:], F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), (F.col("n") - F.col("copies")).alias("n")),
        F.struct(F.lit(1 << 4).alias("copy"), F.col("copies").alias("n")))).alias("r"))
    n = F.col("r.n")
    return (split.where("r.n > 0").groupBy("part", F.col("failed").bitwiseOR(F.col("r.copy")).alias("failed"))
            .agg(F.sum(n).alias("n"), F.sum(F.when(F.col("quality") == 1, n).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic") == 1, n).otherwise(0)).alias("toxic")))


def order_report(counts: DataFrame) -> DataFrame:
    """One row per part, filter order and step, from the result of ``failure_counts``.

    ``shapley`` is what the step's filter removes, summed over all orders.
    """
    orders = ["".join(p) for p in permutations(LETTERS)]
    bits = f"transform(split({{}}, ''), c -> shiftleft(1, instr('{LETTERS}', c) - 1))"
    steps = (counts.select("*", F.explode(F.lit(orders)).alias("filter_order"))
             .select("*", F.posexplode(F.expr(bits.format("filter_order"))).alias("i", "own"))
             .withColumn("earlier", F.expr(f"aggregate(slice({bits.format('filter_order')}, 1, i), 0, (a, b) -> a | b)")))
    fails = F.col("failed").bitwiseAND(F.col("own")) > 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) > 0

    def total(condition: Column, what: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    report = steps.groupBy("part", "filter_order", (F.col("i") + 1).alias("step"), "own").agg(
        total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"), total(gone & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(~gone & fails, "good").alias("good_lost"),
        total(~gone & fails, "toxic").alias("toxic_lost"))
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report on all documents: what every filter removes, alone and after others, by source."""
    return order_report(failure_counts(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")))
