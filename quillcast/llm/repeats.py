"""Removes byte strings that occur more than once in a corpus.

Sorting every position of a large corpus by its text is too much, and only strings of
a fixed length matter here. So positions are first put into buckets by a q-gram that
each such string shares with all its repetitions: the smallest-hashed one inside it.
Buckets with one member are done. The others are refined by the text at later
offsets: first by the whole stretch of positions that the q-gram stands for, and
only where stretches differ, position by position with the identifier of the full
string. Buckets are compared between neighbours of a sorted stream, so none is ever held whole.
What the texts of one batch settle among themselves is dealt out evenly instead, so a
passage that stands almost everywhere sends only a few rows a batch to its bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm.common import read, run_bounds, stored
from quillcast.llm.hashing import Spans, chunks, mixed

LENGTH = 200
GRAM = 100


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:len(x)] = x
    table = padded.reshape(-1, width)
    before = np.minimum.accumulate(table, axis=1).ravel()
    after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def stretches(texts: list[bytes], length: int, gram: int) -> pd.DataFrame:
    """Runs of string starts that have the same smallest q-gram: ``text, first, last``, its ``bucket`` and the ``stretch`` identifier."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    spans = Spans(data)
    grams = spans.all(gram)
    places = np.arange(len(grams), dtype=np.uint64)
    bits = np.uint64(max(28, len(data).bit_length()))  # room for every position, however long a text is
    smallest = sliding_minimum(grams >> bits << bits | places, length - gram + 1)
    chosen = (smallest & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    starts = np.concatenate([np.arange(b, b + n - length + 1) for b, n in zip(begin, sizes) if n >= length]
                            or [np.empty(0, np.int64)])
    text = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    anchor = chosen[starts]
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts[:0]
    anchor, text = anchor[new], text[new]
    stretch = mixed(spans.hash(first, last + length) + (anchor - first).astype(np.uint64))
    return pd.DataFrame({"text": text, "first": first - begin[text], "last": last - begin[text],
                         "bucket": grams[anchor].astype(np.int64), "stretch": stretch.astype(np.int64)})


def settle(found: pd.DataFrame) -> pd.DataFrame:
    """``found`` stretches with the columns ``settled, whole, look``: what is certain from these rows alone.

    Two of each of a bucket's first two stretches stay open. They show all other rows of the
    bucket, wherever these are, that it has several stretches and which ones repeat. The
    rest is settled here and gets buckets of its own, which spread it evenly.
    """
    found = found.sort_values(["bucket", "stretch"], kind="stable", ignore_index=True)
    bucket, stretch = found.bucket.to_numpy(), found.stretch.to_numpy()
    of_bucket, of_stretch = run_bounds(bucket)[:-1], run_bounds(bucket, stretch)
    times = np.repeat(np.diff(of_stretch), np.diff(of_stretch))
    nth = np.arange(len(found)) - np.repeat(of_stretch[:-1], np.diff(of_stretch))
    number = np.cumsum(nth == 0)
    other = number - np.repeat(number[of_bucket], np.diff(np.append(of_bucket, len(found)))) >= 2
    settled = other | (nth >= 2)
    own = mixed(stretch.astype(np.uint64) + found.mark.to_numpy().astype(np.uint64) + found["first"].to_numpy().astype(np.uint64))
    return found.assign(bucket=np.where(settled, own.astype(np.int64), bucket), settled=settled,
                        whole=settled & (times > 1), look=other & (nth == 0))


def refine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From stretches sorted by ``bucket, stretch``: those that repeat as a whole, and those to look at position by position.

    The second kind is one of each different stretch in a bucket that has several. Rows
    that ``settle`` has decided pass unchanged.
    """
    head, open_head = None, False  # first row of the current bucket, while all its stretches are equal
    held, inside, equal = None, False, False  # the last row, undecided; whether it goes on its bucket and its stretch
    for batch in batches:
        if batch.settled.any():
            yield batch[batch.settled][OUTPUT]
            batch = batch[~batch.settled].reset_index(drop=True)
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        bucket, stretch = rows.bucket.to_numpy(), rows.stretch.to_numpy()
        goes_on = np.concatenate([[inside], bucket[1:] == bucket[:-1]])
        same = np.concatenate([[equal], goes_on[1:] & (stretch[1:] == stretch[:-1])])
        number = np.cumsum(~goes_on)
        several = np.isin(number, number[goes_on & ~same])
        if open_head and goes_on[0] and several[0]:
            yield head.assign(whole=False, look=True)[OUTPUT]
            open_head = False
        decided = rows.assign(whole=same | np.append(same[1:], False), look=~same & several)[:-1]
        yield decided[decided.whole | decided["look"]][OUTPUT]
        heads = np.flatnonzero(~goes_on)
        if len(heads):
            head, open_head = rows[heads[-1]:heads[-1] + 1], not several[-1]
        held, inside, equal = rows[-1:], bool(goes_on[-1]), bool(same[-1])
    if held is not None and inside:
        yield held.assign(whole=equal, look=not equal)[OUTPUT]


OUTPUT = ["doc_id", "mark", "first", "last", "whole", "look"]


def repeated_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(doc_id, mark, first)`` of the rows ``(string, doc_id, mark, first)``, sorted by ``string``, whose string occurs again."""
    held, again = None, False
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        string = rows.string.to_numpy()
        same = np.concatenate([[again], string[1:] == string[:-1]])
        found = rows[same | np.append(same[1:], False)]
        held, again = rows[-1:], bool(same[-1])
        yield found[found.index != rows.index[-1]][["doc_id", "mark", "first"]]
    if held is not None and again:
        yield held[["doc_id", "mark", "first"]]


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: texts as UTF-8 without every byte that a repeated string covers.

    A string of ``length`` bytes repeats if it starts at any other place of the corpus,
    the same document included; all of its places go, overlaps count, and matches
    never cross documents. No text counts as an empty one. Rows are told apart by their id
    and a hash of their text, so shared and missing ids do no harm.
    """
    gram = length // 2
    rows = docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("mark", F.xxhash64("text"))
    row = ["doc_id", "mark"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: set[bytes] = set()
        for batch in batches:
            new = []
            for doc_id, mark, text in zip(batch.doc_id, batch.mark, batch.text):
                raw = text.encode()
                digest = hashlib.blake2b(raw, digest_size=12).digest()
                if len(raw) >= length and digest not in met:
                    met.add(digest)
                    new.append((doc_id, mark, raw))
            texts, ids, marks = [t for *_, t in new], np.array([i for i, *_ in new], np.int64), np.array([m for _, m, _ in new], np.int64)
            for a, b in chunks(texts):
                out = stretches(texts[a:b], length, gram)
                if len(out):
                    yield settle(out.assign(doc_id=ids[a:b][out.text], mark=marks[a:b][out.text]))[["bucket", "stretch", "settled", *OUTPUT]]

    places = "doc_id long, mark long, first int, last int"
    refined = stored(rows.mapInPandas(find, f"bucket long, stretch long, settled boolean, {places}, whole boolean, look boolean")
                     .repartition("bucket").sortWithinPartitions("bucket", "stretch")
                     .mapInPandas(refine, f"{places}, whole boolean, look boolean"), "stretches")

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, mark, text, look in zip(batch.doc_id, batch.mark, batch.text, batch["look"]):
                spans = Spans(np.frombuffer(text.encode(), np.uint8))
                first = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in look])
                first = first[first + length < len(spans.sums)]
                yield pd.DataFrame({"string": spans.hash(first, first + length).astype(np.int64), "doc_id": doc_id, "mark": mark,
                                    "first": first})

    looks = refined.where("look").groupBy(*row).agg(F.collect_set(F.struct("first", "last")).alias("look"))
    single = (rows.join(looks, row).select(*row, "text", "look")
              .mapInPandas(strings, "string long, doc_id long, mark long, first int")
              .repartition("string").sortWithinPartitions("string").mapInPandas(repeated_strings, "doc_id long, mark long, first int"))

    size = F.octet_length(F.encode("text", "UTF-8"))
    text_id = ["mark", F.crc32(F.encode("text", "UTF-8")).alias("c"), size.alias("n")]
    copies = rows.select("doc_id", *text_id).where(F.col("n") >= length)
    copied = copies.join(copies.groupBy("mark", "c", "n").agg(F.count("*").alias("times")).where("times > 1"), ["mark", "c", "n"])
    covers = (refined.where("whole").select(*row, "first", "last")
              .union(single.select(*row, "first", F.col("first").alias("last")))
              .union(copied.select(*row, F.lit(0).alias("first"), (F.col("n") - length).alias("last")))
              .groupBy(*row).agg(F.collect_list(F.struct("first", "last")).alias("covers")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, cover in zip(batch.text, batch["covers"]):
                raw = text.encode()
                change = np.zeros(len(raw) + length + 1, np.int64)
                for r in cover if cover is not None else ():
                    if r["last"] + length <= len(raw):
                        change[r["first"]] += 1
                        change[r["last"] + length] -= 1
                gone = np.cumsum(change)[:len(raw)] > 0
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                out.append((len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
            result = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            result.insert(0, "doc_id", batch.doc_id.array)
            yield result

    return (rows.join(covers, row, "left").select("doc_id", "text", "covers")
            .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.when(F.col("doc_id") != -1 << 63, F.col("doc_id"))))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that stand elsewhere too."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
