"""Near-duplicate vectors by a dual traversal of cover trees, with exact cosines.

The top of the tree is a set of pivots; every vector belongs to the cell of its
nearest one. Cells are cut into blocks that fit a task, and inside a block nets of
halving radii group the vectors into nested nodes. Two nodes whose centres are
further apart than the threshold allows, plus both covering radii, hold no link, so
neither do their children. What is left is compared exactly.

Each block is stored once, as one row, and a task reads the blocks that it compares.
So the disk used grows with the vectors, though the comparisons grow with their square.

Links between many similar vectors are not written out: a task reports how many
links each vector has, and which vectors its links connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm.common import connected_components, read, stored

THRESHOLD = 0.9
BLOCK = 2048  # vectors: a pair of blocks needs about 50 MB
MAX_PIVOTS = 1024
RADII = (0.125, 0.25, 0.5, 1.0)  # from the leaves up; unit vectors are at most 2 apart
PARTS = {"ids": np.int64, "copies": np.int64, "vectors": np.float64, "path": np.int64}  # of a block, each in one binary value


def unit(embeddings: pd.Series) -> np.ndarray:
    x = np.stack(embeddings.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def nets(x: np.ndarray) -> np.ndarray:
    """For each vector its centre in every net, from the leaves up; a net's centres are among those of the net below."""
    path = np.empty((len(x), len(RADII)), np.int64)
    below, centre = np.arange(len(x)), np.arange(len(x))
    for level, radius in enumerate(RADII):
        apart = distances(x[below], x[below])
        parent = np.full(len(below), -1)
        for i in range(len(below)):
            if parent[i] < 0:
                parent[(parent < 0) & (apart[i] <= radius)] = i
                parent[i] = i
        up = np.zeros(len(x), np.int64)
        up[below] = below[parent]
        centre = up[centre]
        path[:, level] = centre
        below = np.unique(below[parent])
    return path


def near_rows(a: np.ndarray, a_path: np.ndarray, b: np.ndarray, b_path: np.ndarray, reach: float):
    """Rows of ``a`` and of ``b`` in a pair of nodes that could hold a link, after going down both trees together."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    for level in reversed(range(len(RADII))):
        nodes_a, in_a = np.unique(a_path[rows, level], return_inverse=True)
        nodes_b, in_b = np.unique(b_path[columns, level], return_inverse=True)
        if len(nodes_a) * len(nodes_b) * 4 > len(rows) * len(columns):
            continue  # nodes that hold hardly more than themselves prune no more than the vectors will
        cover_a, cover_b = np.zeros(len(nodes_a)), np.zeros(len(nodes_b))
        np.maximum.at(cover_a, in_a, np.linalg.norm(a[rows] - a[nodes_a[in_a]], axis=1))
        np.maximum.at(cover_b, in_b, np.linalg.norm(b[columns] - b[nodes_b[in_b]], axis=1))
        near = distances(a[nodes_a], b[nodes_b]) <= reach + cover_a[:, None] + cover_b + 1e-6
        rows, columns = rows[near.any(axis=1)[in_a]], columns[near.any(axis=0)[in_b]]
    return rows, columns


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs have a cosine of at least ``threshold`` in double precision."""
    cosine = a.astype(np.float32) @ b.astype(np.float32).T
    links = cosine >= threshold
    close = np.nonzero(np.abs(cosine - np.float32(threshold)) < 1e-5)
    links[close] = np.einsum("ij,ij->i", a[close[0]], b[close[1]]) >= threshold
    return links


def connected(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each row and of each column that ``links`` joins (every one has a link)."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for start in range(len(rows)):
        new = np.array([start]) if rows[start] < 0 else np.empty(0, int)
        while len(new):
            rows[new] = start
            reached = np.flatnonzero(links[new].any(axis=0) & (columns < 0))
            columns[reached] = start
            new = np.flatnonzero(links[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors (vec_id, embedding)``.

    Vectors that are null, empty, zero or hold a null or non-finite component link with
    nothing, and neither do vectors without an id or of different lengths. Rows with
    equal vectors are linked. An empty table gives an empty result.
    """
    spark, reach = vectors.sparkSession, float(np.sqrt(2 - 2 * threshold))
    rows = vectors.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    distinct = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                      .withColumn("length", F.size("embedding")), "vectors")

    lengths = [(r.length, r.n) for r in distinct.groupBy("length").agg(F.count("*").alias("n")).collect()]
    found = None
    for length, n in lengths:
        part = link_distinct(distinct.where(F.col("length") == length), n, threshold, reach)
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "id long, links long, root long")
    found = stored(found, "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    with_id = F.when(F.col("vec_id").isNotNull(), F.col("embedding"))
    return (rows.withColumn("embedding", with_id).join(groups, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def link_distinct(vectors: DataFrame, n: int, threshold: float, reach: float) -> DataFrame:
    """``(id, links, root)``: partial link counts of distinct vectors of one length, and what they are connected to."""
    n_pivots = int(np.clip(n // BLOCK, 1, MAX_PIVOTS))
    chosen = vectors.orderBy(F.xxhash64("id")).limit(n_pivots).select("embedding").toPandas()
    pivots = unit(chosen.embedding)

    def place(batches):
        for batch in batches:
            apart = distances(unit(batch.embedding), pivots)
            cell = apart.argmin(axis=1)
            yield batch.assign(cell=cell, apart=apart[np.arange(len(batch)), cell])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = stored(vectors.select("id", "copies", "embedding")
                    .mapInPandas(place, f"id long, copies long, embedding {kind}, cell int, apart double"), "cells")
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).toPandas()
    near = (distances(pivots[cells.cell], pivots[cells.cell])
            <= reach + cells.radius.to_numpy()[:, None] + cells.radius.to_numpy() + 1e-6)
    near_cells = {int(cell): cells.cell[others].tolist() for cell, others in zip(cells.cell, near)}
    n_blocks = (-(-cells.n // BLOCK)).to_numpy()
    table = vectors.sparkSession.createDataFrame(
        pd.DataFrame({"cell": cells.cell, "first": np.cumsum(n_blocks) - n_blocks, "blocks": n_blocks}))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        x = unit(group.embedding)
        cell = int(group.cell.iloc[0])
        return pd.DataFrame([(int(group.block.iloc[0]), cell, near_cells[cell], *[part.tobytes() for part in (
            group.id.to_numpy(np.int64), group.copies.to_numpy(np.int64), x, nets(x))])], columns=["block", "cell", "near", *PARTS])

    blocks = stored(placed.join(F.broadcast(table), "cell")
                    .withColumn("block", F.col("first") + F.pmod(F.xxhash64("id"), F.col("blocks")))
                    .select("id", "copies", "embedding", "cell", "block").groupBy("block")
                    .applyInPandas(pack, "block long, cell int, near array<int>, " + ", ".join(f"{p} binary" for p in PARTS)),
                    "blocks")

    def side(name: str) -> DataFrame:
        return blocks.select(*[F.col(c).alias(f"{name}_{c}") for c in blocks.columns])

    # Of the two orders of a pair one counts, each as often as the other, so that tasks get equal shares.
    in_turn = (F.col("a_block") < F.col("b_block")) == ((F.col("a_block") + F.col("b_block")) % 2 == 0)
    pairs = side("a").join(side("b").hint("shuffle_replicate_nl"), F.array_contains("a_near", F.col("b_cell"))
                           & ((F.col("a_block") == F.col("b_block")) | in_turn))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.to_dict("records"):
                same = pair["a_block"] == pair["b_block"]
                yield from compare_blocks(unpack(pair, "a"), unpack(pair, "b"), same, threshold, reach)

    return (pairs.select("a_block", "b_block", *[f"{side}_{p}" for side in "ab" for p in PARTS])
            .mapInPandas(compare, "id long, links long, root long"))


def unpack(pair: dict, side: str) -> tuple[np.ndarray, ...]:
    """Ids, copies, unit vectors and net centres of one block of ``pair``."""
    ids, copies, x, path = (np.frombuffer(pair[f"{side}_{part}"], kind) for part, kind in PARTS.items())
    return ids, copies, x.reshape(len(ids), -1), path.reshape(len(ids), -1)


def compare_blocks(a_side: tuple, b_side: tuple, same: bool, threshold: float, reach: float) -> Iterator[pd.DataFrame]:
    """``(id, links, root)`` of the vectors that have links between two blocks, or within one."""
    (a_id, a_n, a, a_path), (b_id, b_n, b, b_path) = a_side, b_side
    rows, columns = near_rows(a, a_path, b, b_path, reach)
    links = linked(a[rows], b[columns], threshold)
    if same:
        links &= rows[:, None] != columns
    some, any_of = links.any(axis=1), links.any(axis=0)
    rows, columns, links = rows[some], columns[any_of], links[some][:, any_of]
    if not len(rows):
        return
    in_row, in_column = connected(links | (rows[:, None] == columns) if same else links)
    root = a_id[rows]
    yield pd.DataFrame({"id": a_id[rows], "links": links @ b_n[columns], "root": root[in_row]})
    if not same:
        yield pd.DataFrame({"id": b_id[columns], "links": links.T @ a_n[rows], "root": root[in_column]})


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return link_vectors(read(spark, data_dir, "embeddings"))
