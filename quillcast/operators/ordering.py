"""Exact global positions and seeded splits without a single-task window.

An unpartitioned ``row_number()`` window moves every row into one task. Here
rows are range-partitioned by the order (``orderBy``), tagged with
``monotonically_increasing_id`` (partition index in the high bits, position in
the low bits) and checkpointed to the shared folder, so both uses below see the
same partitioning. A per-partition count (one row per partition) gives each
partition its starting offset; that table is bounded by the partition count,
so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillcast.session import shared_root

_LOW_BITS = 33


def global_position(df: DataFrame, order_cols: list, out: str = "pos") -> DataFrame:
    """Add a dense, zero-based position in the given total order."""
    shared_root(df.sparkSession)
    # The seeded random last key splits runs of identical order keys across range partitions.
    tagged = (df.orderBy(*order_cols, F.rand(17)).withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright("_mid", _LOW_BITS)
    counts = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.col("_mid") - F.shiftleft(F.col("_p"), _LOW_BITS)
    return (tagged.withColumn("_p", part).join(F.broadcast(offsets.select("_p", "_off")), "_p")
            .withColumn(out, (F.col("_off") + within).cast("bigint")).drop("_p", "_off", "_mid"))


def bucketed_position(df: DataFrame, order_cols: list, bucket_exprs: list, out: str = "pos") -> DataFrame:
    """Dense position in ``order_cols`` order, using order-preserving buckets.

    ``bucket_exprs`` must sort like a prefix of the order (e.g. a day and an id
    range, or a hash prefix). Rows are counted per bucket; the bucket table
    (sized to about 2^17 rows by the caller's bucket width) is prefix-summed
    and broadcast, and each row adds its rank inside its bucket. Nothing is
    checkpointed and no task sees more than one bucket's rows.
    """
    names = [f"_b{i}" for i in range(len(bucket_exprs))]
    b = df.withColumns({n: e for n, e in zip(names, bucket_exprs)})
    counts = b.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(
        F.sum("_n").over(Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inner = F.row_number().over(Window.partitionBy(*names).orderBy(*order_cols)) - 1
    j = b.join(F.broadcast(offsets.select(*names, "_off")), names, "inner")
    return j.withColumn(out, (F.col("_off") + inner).cast("bigint")).drop(*names, "_off")


def id_bucket_width(lo: int, hi: int, target_buckets: int = 1 << 17) -> int:
    """Width of id-range buckets over ``[lo, hi]`` giving at most ``target_buckets`` buckets."""
    return max(1, -(-(hi - lo + 1) // target_buckets))


def seeded_order_key(key_cols: list[str], seed: int):
    """A reproducible pseudo-random sort key: md5 of the seed and the row key."""
    return F.md5(F.concat_ws("\u0001", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols]))


def split_sizes(n: int, train_ratio: float = 0.7) -> tuple[int, int, int]:
    """Exact split sizes in double arithmetic: ``floor(n * 0.7)`` train, ``floor(rest * 2 / 3)`` test.

    2264 rows give (1584, 453, 227).
    """
    train = int(float(n) * train_ratio)
    test = int(float(n - train) * 2 / 3)
    return train, test, n - train - test


def seeded_split(df: DataFrame, key_cols: list[str], seed: int = 42, out: str = "split", n: int | None = None) -> DataFrame:
    """Shuffle by a seeded hash of the key and cut exactly 70% train, 2/3 of the rest test, the rest dev.

    ``n`` is the row count when the caller already knows it.
    """
    n = df.count() if n is None else n
    train, test, _ = split_sizes(n)
    h = seeded_order_key(key_cols, seed)
    order = [h] + [F.col(c) for c in key_cols]
    k = 1
    while 16 ** k * 65536 < n:
        k += 1
    ranked = bucketed_position(df, order, [F.substring(h, 1, k)], "_rank")
    lab = F.when(F.col("_rank") < train, "train").when(F.col("_rank") < train + test, "test").otherwise("dev")
    return ranked.withColumn(out, lab).drop("_rank")


def assign_text_ids(df: DataFrame, order_cols: list, prefix: str = "T", out: str = "text_id") -> DataFrame:
    """``prefix`` + zero-based position in the stated global order."""
    return global_position(df, order_cols, "_pos").withColumn(out, F.concat(F.lit(prefix), F.col("_pos").cast("string"))).drop("_pos")
