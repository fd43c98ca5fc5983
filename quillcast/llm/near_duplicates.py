"""Near-duplicate documents: an exact Jaccard join on word shingles over a count-vector tree.

A document is the set of its five-word shingles. Linked documents must share one of
their rarest shingles, so only documents that meet at such a shingle are compared.
There each one is a point: its shingles, hashed into groups and counted. The points
form a tree of boxes. The overlap of two documents is at most the sum of the smaller
counts, and that of two boxes at most the sum of the smaller upper corners, which rules
out whole branches. Where very many meet, parts of them build trees of their own, and
only the boxes left of each part meet again. What survives forms candidate groups,
whose full sets are compared exactly.

How rare a shingle is comes from all documents, for the part of the shingles whose
hash is below ``COUNTED``; the others rank behind them. Any common order keeps the
join exact, a better one only makes fewer candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm.common import (complete_runs, connected_components, packed, possible_members, read, run_bounds,
                                  stored, unpacked)
from quillcast.llm.hashing import BLANK_SEPARATED, chunks, mixed, words

SHINGLE = 5
PERCENT = 75  # linked: 100 * shared shingles >= PERCENT * all shingles
COUNTED = int(0.4 * 2 ** 63)
GROUPS = 128
BRANCHES = 16  # boxes in a box of the next level
MEETING = 4096  # documents at one shingle that one task looks at together
PARTS = 64  # into which the documents at a more frequent shingle are dealt
COMPARED = 512  # documents of a candidate group that are compared in one task with as many others


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted hashes (63 bits) of each text's distinct shingles; fewer words than a shingle count as one."""
    out = []
    for a, b in chunks(texts):
        w = words(texts[a:b], BLANK_SEPARATED)
        h = w.hashes
        n = max(len(h) - SHINGLE + 1, 0)
        joined = np.zeros(n, np.uint64)
        for i in range(SHINGLE):
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + h[i:n + i]
        joined = (mixed(joined) >> np.uint64(1)).astype(np.int64)
        for first, count in zip(w.first.tolist(), w.count.tolist()):
            if count >= SHINGLE:
                out.append(np.unique(joined[first:first + count - SHINGLE + 1]))
            elif count:
                whole = np.uint64(count)
                with np.errstate(over="ignore"):
                    for x in h[first:first + count]:
                        whole = whole * np.uint64(0x9E3779B97F4A7C15) + x
                out.append((mixed(np.array([whole])) >> np.uint64(1)).astype(np.int64))
            else:
                out.append(np.empty(0, np.int64))
    return out


def missing_allowed(n):
    """How many of ``n`` shingles a linked document may lack."""
    return n - -(-PERCENT * n // 100)


def describe(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_id, n_counted, point, keys)``; a set met before in the same task has no keys."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: set[int] = set()
        for batch in batches:
            texts = [t.encode() for t in batch.text]
            for a in range(0, len(texts), 500):
                rows = []
                for s in shingle_sets(texts[a:a + 500]):
                    n = len(s)
                    with np.errstate(over="ignore"):
                        set_id = int(mixed(np.array([s.astype(np.uint64).sum() + np.uint64(n)]))[0] >> np.uint64(1))
                    counted = int(np.searchsorted(s, COUNTED))
                    new = n > 0 and set_id not in met
                    met.add(set_id)
                    keys = s[:max(counted, missing_allowed(n) + 1)] if new else None
                    point = np.minimum(np.bincount(s % GROUPS, minlength=GROUPS), 255).astype(np.uint8).tobytes() if new else None
                    rows.append((n, set_id, counted, point, keys))
                out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "n_counted", "point", "keys"])
                out.insert(0, "doc_id", batch.doc_id.array[a:a + 500])
                yield out

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, "doc_id long, n_shingles long, set_id long, n_counted long, point binary, keys array<long>")


def shared_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows ``(key, set_id)`` sorted by both: those of keys that several sets hold, with how many (at most ``MEETING``)."""
    held_key, held = None, np.empty(0, np.int64)
    full = False

    def rows(key, sets, n):
        return pd.DataFrame({"key": key, "set_id": sets, "holders": n})

    for batch in batches:
        key, sets = batch.key.to_numpy(), batch.set_id.to_numpy()
        if held_key is not None:
            key, sets = np.concatenate([np.full(len(held), held_key), key]), np.concatenate([held, sets])
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (sets[1:] != sets[:-1])])
        key, sets = key[new], sets[new]
        bounds = run_bounds(key)
        sizes = np.diff(bounds)
        if full and len(sizes) and key[0] == held_key:
            sizes[0] = MEETING
        last = bounds[-2]
        size = np.repeat(sizes, np.diff(bounds))[:last]
        several = size > 1
        if several.any():
            yield rows(key[:last][several], sets[:last][several], np.minimum(size[several], MEETING))
        full = full and len(bounds) == 2
        held_key, held = key[last], sets[last:]
        if len(held) >= MEETING or full:
            full = True
            yield rows(held_key, held[:-1], MEETING)
            held = held[-1:]
    if held_key is not None and (len(held) > 1 or full):
        yield rows(held_key, held, MEETING if full else len(held))


class Boxes:
    """Boxes around count vectors: the id of a member, the smallest and largest set size, and the upper corner."""

    def __init__(self, ids: np.ndarray, least: np.ndarray, most: np.ndarray, upper: np.ndarray):
        self.columns = ids, least, most, upper
        self.ids, self.least, self.most, self.upper = self.columns

    def __len__(self) -> int:
        return len(self.ids)

    def take(self, at) -> Boxes:
        return Boxes(*[c[at] for c in self.columns])

    def around(self, starts: np.ndarray) -> Boxes:
        """One box around each run of neighbours."""
        return Boxes(self.ids[starts], np.minimum.reduceat(self.least, starts), np.maximum.reduceat(self.most, starts),
                     np.maximum.reduceat(self.upper, starts))

    def near(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether each pair of boxes may hold a link, by the sizes and then by the summed smaller corners."""
        near = (100 * self.most[x] >= PERCENT * self.least[y]) & (100 * self.most[y] >= PERCENT * self.least[x])
        at = np.flatnonzero(near)
        for part in np.split(at, range(1 << 15, len(at), 1 << 15)):
            a, b = x[part], y[part]
            shared = np.minimum(self.upper[a], self.upper[b]).sum(axis=1, dtype=np.int64)
            near[part] = shared * (100 + PERCENT) >= PERCENT * (self.least[a] + self.least[b])
        return near

    def groups(self) -> np.ndarray:
        """The first member of each box's group, where boxes that may be linked are in one group.

        A tree of boxes around ``BRANCHES`` neighbours each is walked in pairs from the top. A
        pair that can't hold a link is left out with all below it, and so is one whose
        members are in one group already.
        """
        levels, label = [self], np.arange(len(self))
        while len(levels[-1]) > BRANCHES:
            levels.append(levels[-1].around(np.arange(0, len(levels[-1]), BRANCHES)))
        top, step = np.arange(len(levels[-1])), np.arange(BRANCHES)
        waiting = [(len(levels) - 1, np.repeat(top, len(top)), np.tile(top, len(top)))]
        while waiting:
            level, x, y = waiting.pop()
            starts = np.arange(0, len(self), BRANCHES ** level)
            low, high = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
            wanted = (x <= y) & ((low[x] != low[y]) | (low[x] != high[x]) | (low[y] != high[y]))
            x, y = x[wanted], y[wanted]
            near = levels[level].near(x, y)
            x, y = x[near], y[near]
            if not level:
                label = joined(label, x, y)
                continue
            for a in range(0, len(x), 256):
                below = np.broadcast_arrays(x[a:a + 256, None, None] * BRANCHES + step[:, None], y[a:a + 256, None, None] * BRANCHES + step)
                below = [b.ravel() for b in below]
                inside = np.maximum(*below) < len(levels[level - 1])
                waiting.append((level - 1, below[0][inside], below[1][inside]))
        return label


def joined(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Group labels (the first member) after joining the groups of each ``x`` with those of ``y``."""
    while (label[x] != label[y]).any():
        low, high = np.minimum(label[x], label[y]), np.maximum(label[x], label[y])
        parent = np.arange(len(label))
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]
    return label


def corners(points: pd.Series, kind: type) -> np.ndarray:
    """Count vectors from their bytes; a count that did not fit into a byte could be any."""
    upper = np.frombuffer(b"".join(points), kind).reshape(-1, GROUPS).astype(np.int16)
    return np.where(upper == 255, 16000, upper).astype(np.int16) if kind is np.uint8 else upper


def links_between(ids: np.ndarray, roots: np.ndarray) -> pd.DataFrame:
    apart = ids != roots
    return pd.DataFrame({"a": ids[apart], "b": roots[apart]})


def candidate_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(a, b)`` between sets that meet at a key, fewer than ``MEETING`` of them, and whose counts allow a link."""
    for rows in complete_runs(batches, ["key"]):
        bounds = run_bounds(rows.key.to_numpy())
        n = rows.n_shingles.to_numpy()
        boxes = Boxes(rows.id.to_numpy(), n, n, corners(rows.point, np.uint8))
        root = boxes.ids.copy()
        two = bounds[:-1][np.diff(bounds) == 2]
        near = two[boxes.near(two, two + 1)]
        root[near + 1] = boxes.ids[near]
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 2:
                order = a + np.argsort(n[a:b], kind="stable")
                group = boxes.take(order)
                root[order] = group.ids[group.groups()]
        yield links_between(boxes.ids, root).drop_duplicates()


def meet_in_parts(kind: type):
    """For keys with many sets, dealt out in parts: links as ``(a, b)``, and the boxes left of each part as rows with a ``key``.

    A part is read in pieces, and only boxes around the groups found so far are held. If
    they become more than ``MEETING``, neighbours are put in one group: this may add
    candidates but loses none. So neither a part nor a key is ever held whole.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held = None, None

        def left() -> pd.DataFrame:
            if held is None:
                return pd.DataFrame(columns=MET)
            return pd.DataFrame({"key": current[0], "id": held.ids, "least": held.least, "most": held.most,
                                 "point": [u.tobytes() for u in held.upper]}).reindex(columns=MET)

        for batch in batches:
            if not len(batch):
                continue
            keys, parts = batch.key.to_numpy(), batch.part.to_numpy()
            rows = Boxes(batch.id.to_numpy(), batch.least.to_numpy(), batch.most.to_numpy(), corners(batch.point, kind))
            bounds = run_bounds(keys, parts)
            for a, b in zip(bounds[:-1], bounds[1:]):
                if current != (keys[a], parts[a]):
                    yield left()
                    current, held = (keys[a], parts[a]), None
                for start in range(a, b, MEETING):
                    boxes = rows.take(slice(start, min(start + MEETING, b)))
                    if held is not None:
                        boxes = Boxes(*map(np.concatenate, zip(held.columns, boxes.columns)))
                    boxes = boxes.take(np.argsort(boxes.least, kind="stable"))
                    label = boxes.groups()
                    yield links_between(boxes.ids, boxes.ids[label]).reindex(columns=MET)
                    order = np.argsort(label, kind="stable")
                    held = boxes.take(order).around(run_bounds(label[order])[:-1])
                    if len(held) > MEETING:
                        held = held.take(np.argsort(held.least, kind="stable"))
                        starts = np.arange(0, len(held), -(-2 * len(held) // MEETING))
                        roots = np.repeat(held.ids[starts], np.diff(np.append(starts, len(held))))
                        yield links_between(held.ids, roots).reindex(columns=MET)
                        held = held.around(starts)
        yield left()

    return run


MET = ["a", "b", "key", "id", "least", "most", "point"]
MET_TYPES = "a long, b long, key long, id long, least long, most long, point binary"


def exact_groups(sets: list[np.ndarray]) -> np.ndarray:
    """Index of the first member of each set's group of linked sets."""
    label, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.zeros(2, int) if 100 * shared >= PERCENT * (sizes.sum() - shared) else label
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    held = np.zeros(number.max() + 1, bool)
    for i, (start, size) in enumerate(zip(starts, sizes)):
        if i and (label == label[0]).all():
            break
        own = number[start:start + size]
        held[own] = True
        shared = np.add.reduceat(held[number], starts, dtype=np.int64)
        held[own] = False
        joined = np.unique(label[100 * shared >= PERCENT * (sizes + size - shared)])
        label[np.isin(label, joined)] = joined[0]
    return label


def verified_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(a, b)`` that connect the truly linked documents of each ``(candidate, low, high)``, compared by their whole texts."""
    for rows in complete_runs(batches, ["candidate", "low", "high"]):
        bounds = run_bounds(*[rows[k].to_numpy() for k in ("candidate", "low", "high")])
        ids, sets, root = rows.id.to_numpy(), shingle_sets([t.encode() for t in rows.text]), rows.id.to_numpy().copy()
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 1:
                root[a:b] = ids[a:b][exact_groups(sets[a:b])]
        linked = root != ids
        yield pd.DataFrame({"a": ids[linked], "b": root[linked]})


def exact_links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the truly linked documents of the candidate ``groups (node, component)``.

    A large group is dealt out in blocks. Each is compared by itself first, then one
    document of every group found there with those of the other blocks. Copies of one text are
    connected by then. Only groups that still fall apart are compared block by block.
    """
    maybe = possible_members(groups.select(F.col("node").alias("id")))
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text IS NOT NULL").where(maybe(F.col("id")))

    def dealt(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("candidate").agg(F.ceil(F.count("*") / COMPARED).alias("blocks"))
        return rows.join(sizes, "candidate").withColumn("low", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn("high", F.col("low"))

    def compared(rows: DataFrame) -> DataFrame:
        return stored(texts.join(rows.select("id", "candidate", "low", "high"), "id").repartition("candidate", "low", "high")
                      .sortWithinPartitions("candidate", "low", "high", "id").mapInPandas(verified_links, "a long, b long"), "exact-links")

    # Written tables have a known size: while they are small, Spark sends them to the texts, which then move only once.
    placed = stored(dealt(groups.select(F.col("node").alias("id"), F.col("component").alias("candidate"))), "blocks")
    within = compared(placed)
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return within
    # Every document is in one block, so it has at most one link, which leads to the head of its group there.
    headed = large.join(within, F.col("id") == F.col("a"), "left").withColumn("head", F.coalesce("b", "id")).drop("a", "b")
    heads = stored(dealt(headed.select("candidate", F.col("head").alias("id")).distinct()), "blocks")
    between = compared(heads)
    rest = (headed.join(between, F.col("head") == F.col("a"), "left").withColumn("found", F.coalesce("b", "head"))
            .select("id", "candidate", "blocks", "low", "found"))
    apart = rest.groupBy("candidate").agg(F.min("found").alias("f"), F.max("found").alias("g")).where("f != g").select("candidate")
    open_groups = stored(rest.join(apart, "candidate", "left_semi"), "blocks")
    links = within.union(between)
    if open_groups.isEmpty():
        return links
    pairs = (open_groups.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("other != low").select("id", "candidate", F.least("low", "other").alias("low"), F.greatest("low", "other").alias("high")))
    return links.union(compared(pairs))


def link_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs (doc_id, text)``.

    Documents with equal sets are linked. Those without words are linked with nothing,
    nor are rows without an id, whose component is null. Rows that repeat an id keep it.
    """
    described = stored(docs.transform(describe), "shingles")
    sets = stored(described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("n_counted").alias("n_counted"),
        F.max("point").alias("point")), "sets")

    rare = (described.select(F.explode("keys").alias("key"), "set_id").repartition("key")
            .sortWithinPartitions("key", "set_id").mapInPandas(shared_keys, "key long, set_id long, holders long"))
    ranked = F.struct(F.when(F.col("key") < COUNTED, F.col("holders")).otherwise(MEETING + 1).alias("rank"), "key", "holders")
    lists = rare.groupBy("set_id").agg(F.sort_array(F.collect_list(ranked)).alias("shared"),
                                       F.count_if(F.col("key") < COUNTED).alias("n_shared"))
    # Shingles that no other set holds come first in the order; where they fill the prefix there is no partner.
    prefix = F.expr(f"n_shingles - ceil({PERCENT} * n_shingles / 100) + 1 - (n_counted - n_shared)").cast("int")
    meetings = (lists.join(sets, "set_id").withColumn("prefix", prefix).where("prefix > 0")
                .select(F.explode(F.slice("shared", F.lit(1), F.col("prefix"))).alias("s"), "id", "n_shingles", "point")
                .select("s.key", "s.holders", "id", "n_shingles", "point"))
    few = (meetings.where(F.col("holders") < MEETING).drop("holders").repartition("key").sortWithinPartitions("key")
           .mapInPandas(candidate_links, "a long, b long"))
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part")
    met = (meetings.where(F.col("holders") >= MEETING)
           .select("key", part, "id", F.col("n_shingles").alias("least"), F.col("n_shingles").alias("most"), "point")
           .repartition("key", "part").sortWithinPartitions("key", "part", "least").mapInPandas(meet_in_parts(np.uint8), MET_TYPES))
    across = (met.where("key IS NOT NULL").select("key", F.lit(0).alias("part"), "id", "least", "most", "point")
              .repartition("key").sortWithinPartitions("key", "least").mapInPandas(meet_in_parts(np.int16), MET_TYPES))
    candidates = few.union(met.select("a", "b").where("a IS NOT NULL")).union(across.select("a", "b").where("a IS NOT NULL"))
    links = exact_links(docs, stored(connected_components(candidates), "candidates"))
    components = connected_components(links)
    found = sets.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("set_id").alias("set"), F.coalesce("component", "id").alias("component"))
    return (described.select("doc_id", "n_shingles", "set_id")
            .join(found, (F.col("set_id") == F.col("set")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id; rows without words stay.

    Rows are told apart by a hash of their id and text. So shared and missing ids do no
    harm, and of a row that is repeated one stays.
    """
    rows = packed(docs).withColumn("own", F.xxhash64("row.doc_id", "row.text"))
    linked = stored(link_documents(rows.select(F.col("own").alias("doc_id"), "row.text")).where("n_shingles > 0")
                    .groupBy("component_id", F.col("doc_id").alias("own")).agg(F.count("*").alias("times")), "linked")
    groups = linked.groupBy("component_id").agg(F.sum("times").alias("n")).where("n > 1").select("component_id")
    members = stored(linked.join(groups, "component_id", "left_semi"), "members")
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "own", "times")
    heads = stored(rows.join(members, "own").groupBy("component_id").agg(F.min(order).alias("head")).select("head.own", "head.times"), "heads")
    extra = stored(members.select("own").join(heads, "own", "left_anti"), "extra")
    repeated = heads.where("times > 1").select("own")
    if repeated.isEmpty():
        return unpacked(rows.join(extra, "own", "left_anti"))
    single = rows.join(repeated, "own", "left_semi").dropDuplicates(["own"])
    return unpacked(rows.join(stored(extra.union(repeated), "extra"), "own", "left_anti").union(single))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return link_documents(read(spark, data_dir, "documents"))
