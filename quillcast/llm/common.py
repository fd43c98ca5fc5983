"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from quillcast.session import ensure_importable, work_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ensure_importable(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed(df: DataFrame) -> DataFrame:
    """``df`` with each row in one struct ``row``, so that working columns never meet columns of the same name."""
    return df.select(F.struct("*").alias("row"))


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The rows of ``packed`` again, with the columns ``added``; these replace input columns of the same name."""
    kept = [F.col("row").getField(c).alias(c) for c in df.schema["row"].dataType.names if c not in added]
    return df.select(*kept, *added)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps neither recompute it nor depend on executors."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(labelled: DataFrame, limit: int) -> pd.DataFrame:
    """At most ``limit`` rows of ``labelled (text, label)``, chosen by a hash of the text; rows with a null are left out."""
    known = labelled.where("text IS NOT NULL AND label IS NOT NULL").select("text", F.col("label").cast("int").alias("label"))
    n = labelled.where("label IS NOT NULL").select("label").count()
    share = int(min(1.0, 1.2 * limit / max(n, 1)) * (1 << 30))
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    rows = known.where(order < share).orderBy(order, "label").limit(limit).collect()
    return pd.DataFrame(rows, columns=["text", "label"])


LARGEST_SKETCH = 1 << 30  # cells, 128 MB as bits
CELLS_PER_KEY = 3


def sketch_cells(key: Column, n_keys: int) -> tuple[list[Column], int]:
    """Numbers from 1 of the cells that ``key`` has in a sketch of ``n_keys`` keys, and the number of cells: about 16 a key."""
    n_cells = min(LARGEST_SKETCH, 1 << max(20, (16 * n_keys - 1).bit_length()))
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(n_cells)) + 1 for i in range(CELLS_PER_KEY)], n_cells


def all_marked(marked: DataFrame, n_cells: int, cells: list[Column]) -> Column:
    """Whether all three ``cells`` are among those of ``marked (cell)``, which every task gets as one bit a cell."""
    bits_of = (marked.groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
    sketch = np.zeros(n_cells // 8, np.uint8)
    for bucket, bits in bits_of.collect():
        sketch[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    sent = marked.sparkSession.sparkContext.broadcast(sketch)

    @F.pandas_udf(BooleanType())
    def test(first: pd.Series, second: pd.Series, third: pd.Series) -> pd.Series:
        hit = np.ones(len(first), bool)
        for cell in (first, second, third):
            at = cell.to_numpy() - 1
            hit &= (sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return pd.Series(hit)

    return test(*cells)


def possible_members(ids: DataFrame) -> Callable[[Column], Column]:
    """A test whether a key is in ``ids (id)``: a Bloom filter, true for all members and about 0.5% of other keys.

    Beyond 67 million ids the filter grows no more and lets more others pass.
    """
    n_ids = ids.count()
    cells, n_cells = sketch_cells(F.col("id"), n_ids)
    marked = ids.select(F.explode(F.array(*cells)).alias("cell"))
    return lambda key: all_marked(marked, n_cells, sketch_cells(key, n_ids)[0])


def complete_runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``keys``, cut anew so that rows with equal keys come together."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = np.flatnonzero((batch[keys] != batch[keys].iloc[-1]).any(axis=1))
        cut = last[-1] + 1 if len(last) else 0
        if waiting and (cut or (waiting[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()):
            if cut and (waiting[-1][keys].iloc[-1] == batch[keys].iloc[0]).all():
                waiting.append(batch[:cut])
                batch = batch[cut:]
                cut = 0
            yield pd.concat(waiting, ignore_index=True)
            waiting = []
        if cut:
            yield batch[:cut].reset_index(drop=True)
        waiting.append(batch[cut:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the number of rows."""
    changed = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(keys[0])]])


def are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges (u, v)``, where v < u, either has one smaller neighbour or is one."""
    ends = edges.select("u", F.lit(1).alias("up")).union(edges.select(F.col("v").alias("u"), F.lit(None).cast("int")).distinct())
    return ends.groupBy("u").agg(F.count("up").alias("up"), F.count("*").alias("n")).where("up > 1 OR up = 1 AND n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; ``component`` is the smallest node reachable.

    Alternates two steps until only stars around the smallest nodes are left: every node's larger neighbours are
    hung onto its smallest neighbour, then every node's smaller ones are. Each round
    writes only the remaining links, never more than there were, and the depth of a
    component falls geometrically. Self-links are ignored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "links")
    while not are_stars(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
                                                .alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        edges = stored(small, "links")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
