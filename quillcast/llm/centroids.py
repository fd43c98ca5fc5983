"""Clusters of vectors around centroids, in whole numbers and with looked-up distances.

Vectors become integers and are packed into blocks once. A block keeps, for every
dimension, the values that occur in it, and each vector as places in that list. A round
tabulates the squared difference between every such value and every centroid; a
distance is then a sum of looked-up numbers. Each task sums its vectors per cluster,
Spark adds up the tasks' sums, and only one total per centroid and dimension reaches the
driver. Whole numbers make the result the same however the vectors are divided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm.common import read, stored

BLOCK_VECTORS = 8192
LARGEST_VALUE = 1 << 27  # keeps squared distances of up to 128 dimensions within 64 bits
NO_ID = -1 << 63

BLOCKS = "ids binary, occurring binary, per_dimension binary, places binary"


def whole_vectors(vectors: DataFrame, n_dims: int = 64, scale: int = 1024) -> DataFrame:
    """``(vec_id, v)`` with each component x of ``embedding`` as ``floor(scale * x)``.

    Vectors that are null, have another length, or hold a null, a non-finite number or
    one above ``LARGEST_VALUE / scale`` in size are left out.
    """
    usable = (F.size("embedding") == n_dims) & F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST_VALUE), F.lit(False)))
    return vectors.where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))


def packed_blocks(whole: DataFrame, n_dims: int) -> DataFrame:
    """Blocks of ``whole_vectors``: ids, the values that occur per dimension, and each vector as places among them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                v = part.column("v").flatten().to_numpy().reshape(-1, n_dims)
                found = [np.unique(column, return_inverse=True) for column in v.T]
                sizes = np.array([len(values) for values, _ in found])
                places = np.stack([p for _, p in found], axis=1) + (np.cumsum(sizes) - sizes)
                row = [part.column("vec_id").to_numpy(), np.concatenate([values for values, _ in found]).astype(np.int64),
                       sizes, places.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in row],
                                                 ["ids", "occurring", "per_dimension", "places"])

    return whole.select(F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"), "v").mapInArrow(pack, BLOCKS)


def nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per block: ids, vectors, nearest centroid (the smaller number of equals) and squared distance."""
    for batch in batches:
        for row in batch.to_pylist():
            occurring, sizes = np.frombuffer(row["occurring"], np.int64), np.frombuffer(row["per_dimension"], np.int64)
            places = np.frombuffer(row["places"], np.int32).reshape(-1, len(sizes))
            dimension = np.repeat(np.arange(len(sizes)), sizes)
            distances = np.stack([((occurring - c[dimension]) ** 2)[places].sum(axis=1) for c in centroids])
            cluster = distances.argmin(axis=0)
            yield np.frombuffer(row["ids"], np.int64), occurring[places], cluster, distances.min(axis=0)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, v, cluster, _ in nearest(batches, centroids):
            for c in np.unique(cluster):
                sums[c] += v[cluster == c].sum(axis=0)
            counts += np.bincount(cluster, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids))), pa.array(counts), pa.array(sums.tolist())],
                                         ["cluster", "n", "sums"])

    parts = blocks.mapInArrow(add_up, "cluster long, n long, sums array<long>").where("n > 0")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("dimension", "part")).groupBy("cluster", "dimension")
              .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    out = centroids.copy()
    for cluster, dimension, n, total in totals.collect():
        out[cluster, dimension] = int(total) // n
    return out


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, n_dims: int = 64, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """The cluster of every usable vector, with squared distances and their sums.

    The first centroids are the ``k`` vectors whose ``seed:vec_id`` has the smallest
    SHA-256; with fewer vectors there are fewer centroids, without any no rows. Vectors
    without an id come last in that choice and keep their null. Repeated rows count each.
    """
    whole = whole_vectors(vectors, n_dims, scale)
    blocks = stored(packed_blocks(whole, n_dims), "vector-blocks")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.select("v", key.alias("key")).orderBy(F.col("key").asc_nulls_last(), "v").limit(k).collect()
    centroids = np.array([row.v for row in first], np.int64).reshape(-1, n_dims)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in nearest(batches, centroids):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = blocks.mapInArrow(assign, "vec_id long, cluster int, distance long")
    spread = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{kind}>") if values else F.array().cast(f"array<{kind}>"), F.col("cluster"))

    return assigned.select(
        F.when(F.col("vec_id") != NO_ID, F.col("vec_id")).alias("vec_id"), "cluster", "distance",
        of_cluster([spread.get(c, 0) for c in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all stored embeddings after ten rounds."""
    return cluster_vectors(read(spark, data_dir, "embeddings"))
