"""Mixing sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm.common import packed, read, stored, unpacked

SHARE_POWER = 0.7  # sources keep their order by size, but large ones lose share to small ones


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, power: float = SHARE_POWER) -> DataFrame:
    """``(source, rate)``: how often a document of each source is repeated on average.

    The mix has as many documents as the input. Target shares are ``weights`` (sources
    not named get 0), or each source's count raised to ``power``. A null source is a
    source of its own, which ``weights`` may name as ``None``.
    """
    counts = docs.groupBy("source").agg(F.count("*").cast("double").alias("n"))
    if weights is None:
        weighted = counts.withColumn("w", F.pow("n", F.lit(float(power))))
    else:
        table = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()],
                                                  "_source string, w double")
        weighted = (counts.join(table, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
                    .fillna(0.0, ["w"]))
    total = weighted.agg(F.sum("w").alias("all_w"), F.sum("n").alias("all_n"))
    row = total.first()
    if not row.all_w:
        return weighted.select("source", F.lit(0.0).alias("rate"))
    return weighted.select("source", (F.col("w") / row.all_w * row.all_n / F.col("n")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson distribution at 0, 1, 2, ... until what is left is below 1e-12."""
    last = F.ceil(rate + 8 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("logp"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        logp = acc.logp + F.log(rate) - F.log(k.cast("double"))
        total = acc.total + F.exp(logp)
        return F.struct(logp.alias("logp"), total.alias("total"), F.array_append(acc.steps, total).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc.steps))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0,
                key: str = "doc_id", number: str | None = "copy") -> DataFrame:
    """Every document repeated a Poisson number of times, in an order that is random over the whole table.

    A document's count is the inverse of its source's Poisson distribution at a
    number in [0, 1) hashed from ``key``, its text and ``seed``, so any rerun repeats the
    same documents. The column ``number`` counts the copies from 1 and replaces an input
    column of that name; without it, the columns stay those of ``docs``. Rows that agree in
    key and text are repeated alike; a document may be left out or appear several times.
    """
    # Written first, so that Spark knows the table's size and only moves documents to it if it is large.
    steps = stored(source_rates(docs, weights).select("source", poisson_steps(F.col("rate")).alias("steps")), "source-steps")
    identity = [F.col("row").getField(c) for c in (key, "text")]
    uniform = F.pmod(F.xxhash64(*identity, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    counted = (packed(docs).withColumn("uniform", uniform)
               .join(steps, F.col("row.source").eqNullSafe(F.col("source")))
               .where("steps IS NOT NULL")
               .withColumn("times", F.size(F.filter("steps", lambda s: s <= F.col("uniform")))).where("times > 0"))
    copies = counted.select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    shuffled = copies.orderBy(F.xxhash64(*identity, "copy", F.lit(seed + 1)))
    return unpacked(shuffled.withColumnRenamed("copy", number), number) if number else unpacked(shuffled)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, mixed to flattened source shares and shuffled; ``copy`` numbers a document's repetitions."""
    return mix_sources(read(spark, data_dir, "documents"))
