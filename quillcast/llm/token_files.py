"""Token files with random access: ids split into levels of chunks, with bitmaps and rank directories.

An id is cut into 8-bit chunks from the lowest up. Level 0 holds one chunk of every
token; a bit per token tells whether the id goes on at the next level, which holds
only the tokens that do. Where a token's chunk stands at the next level is the count
of ones before its bit, read from a directory of counts plus one byte-wise popcount.
So any token can be read without decoding those around it, and frequent small ids stay short.

A table of such codes has one row per segment: a run of consecutive documents.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcast.llm.common import read
from quillcast.session import work_path

CHUNK_BITS = 8
RANK_BYTES = 32  # a directory entry per 256 tokens
SEGMENT_TOKENS = 1 << 20
CACHED_WORDS = 800_000  # about 200 MB in a Python worker
END_ID = 0
OTHER_SPACE = re.compile(r"[^\S\n ]")  # white space but for line ends and plain spaces
ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.int64)


def pack_ids(ids: np.ndarray) -> bytes:
    """Codes for ``ids`` (unsigned 32-bit). Layout: level count, then per level its token count, chunks, bitmap, ranks."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        more = rest >> CHUNK_BITS > 0
        bitmap = np.packbits(more, bitorder="little")
        ones = np.concatenate([[0], np.cumsum(ONES[bitmap])])[:-1:RANK_BYTES] if len(bitmap) else np.empty(0)
        levels.append(np.uint32(len(rest)).tobytes() + (rest & (1 << CHUNK_BITS) - 1).astype(np.uint8).tobytes()
                      + bitmap.tobytes() + ones.astype(np.uint32).tobytes())
        if not more.any():
            return bytes([len(levels)]) + b"".join(levels)
        rest = rest[more] >> CHUNK_BITS


class PackedIds:
    """Reads the codes of ``pack_ids``; ``codes[i]`` is one id, ``codes.all()`` all of them."""

    def __init__(self, data: bytes):
        self.levels, at = [], 1
        for _ in range(data[0]):
            n = int(np.frombuffer(data, np.uint32, 1, at)[0])
            n_bytes = -(-n // 8)
            chunks = np.frombuffer(data, np.uint8, n, at + 4)
            bitmap = np.frombuffer(data, np.uint8, n_bytes, at + 4 + n)
            ranks = np.frombuffer(data, np.uint32, -(-n_bytes // RANK_BYTES), at + 4 + n + n_bytes)
            self.levels.append((chunks, bitmap, ranks))
            at += 4 + n + n_bytes + 4 * len(ranks)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << CHUNK_BITS * level
            byte = i >> 3
            if not bitmap[byte] >> (i & 7) & 1:
                break
            entry = byte // RANK_BYTES
            i = int(ranks[entry] + ONES[bitmap[entry * RANK_BYTES:byte]].sum()
                    + ONES[bitmap[byte] & (1 << (i & 7)) - 1])
        return value

    def all(self) -> np.ndarray:
        higher = np.empty(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            ids = chunks.astype(np.uint32)
            ids[np.unpackbits(bitmap, count=len(ids), bitorder="little").astype(bool)] |= higher << CHUNK_BITS
            higher = ids
        return higher


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, keeping the ids of words already met.

    The tokenizer never joins characters across the start of a word, so a text's ids
    are those of its words put together. Texts with unusual white space or with one
    of the tokenizer's added tokens are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unusual = ["  ", " \n", "\n ", "\n\n", *added]
        self.n_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.n_bytes[i] = len(token)  # byte-level: one character stands for one byte
        self.marks = {m: np.array(self.tokenizer.encode(m, add_special_tokens=False).ids, "<u4").tobytes() for m in ".,"}
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def is_unusual(self, text: str) -> bool:
        return (text[:1].isspace() or text[-1:].isspace() or any(u in text for u in self.unusual)
                or OTHER_SPACE.search(text) is not None)

    def encode_new(self, words: list[str]) -> None:
        """Encodes ``words``, each after a space, in one go and cuts the ids where words end."""
        joined = " " + " ".join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1
        data, start = ids.tobytes(), 0
        for word, cut in zip(words, cuts.tolist()):
            self.cache[word] = data[4 * start:4 * cut]
            start = cut

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        whole = [self.is_unusual(t) for t in texts]
        parts = [[] if w else t.split(" ") for t, w in zip(texts, whole)]
        if len(self.cache) > CACHED_WORDS // 2:  # words not met again by the next time are forgotten
            self.older, self.cache = self.cache, {}
        missing = set(itertools.chain.from_iterable(p[1:] for p in parts)).difference(self.cache)
        # The tokenizer parts a letter from a full stop or comma after it, so such words are known with the bare ones.
        closed = [w for w in missing if w[-1:] in self.marks and w[-2:-1].isalpha()]
        missing = missing.difference(closed).union(w[:-1] for w in closed).difference(self.cache)
        self.cache.update((w, self.older[w]) for w in missing if w in self.older)
        new = [w for w in missing if w not in self.older]
        for i in range(0, len(new), 20000):
            self.encode_new(new[i:i + 20000])
        self.cache.update((w, self.cache[w[:-1]] + self.marks[w[-1]]) for w in closed)
        get, out = self.cache.__getitem__, []
        for text, w, part in zip(texts, whole, parts):
            first = text if w else part[0]
            ids = np.array(self.tokenizer.encode(first, add_special_tokens=False).ids, "<u4").tobytes()
            out.append(ids + b"".join(map(get, part[1:])))
        return out


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that words met in one task are known in the next."""
    return WordEncoder(path)


SEGMENTS = "part int, segment int, doc_ids binary, lengths binary, n_tokens long, codes binary"


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Writes the ids of all texts in ascending ``doc_id`` order, each closed by the end id.

    A segment holds whole documents, about a million tokens. Null texts have only the
    end id; null ids come first and are kept as the smallest long; documents that
    share an id stand side by side.
    """
    def segment(part: int, number: int, ids: list[int], codes: list[bytes]) -> pd.DataFrame:
        lengths = np.array([len(c) // 4 for c in codes], np.int64)
        return pd.DataFrame({"part": [part], "segment": [number], "doc_ids": [np.array(ids, np.int64).tobytes()],
                             "lengths": [lengths.tobytes()], "n_tokens": [int(lengths.sum())],
                             "codes": [pack_ids(np.frombuffer(b"".join(codes), "<u4"))]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        part, number, ids, codes, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                new = encoder.encode(batch.text[at:at + 500].tolist())
                for doc_id, code in zip(batch.doc_id[at:at + 500].tolist(), new):
                    ids.append(doc_id)
                    codes.append(code + END_ID.to_bytes(4, "little"))
                    size += len(codes[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield segment(part, number, ids, codes)
                        number, ids, codes, size = number + 1, [], [], 0
        if ids:
            yield segment(part, number, ids, codes)

    ordered = docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    (ordered.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
     .mapInPandas(run, SEGMENTS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from written files: ``ids`` as bytes, ``start`` the ids before the document."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = segments.select("part", "segment", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    starts = sizes.withColumn("inside", inside).join(parts, "part")
    placed = segments.join(starts.select("part", "segment", (F.col("before") + F.col("inside")).alias("start")),
                           ["part", "segment"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                doc_ids, lengths = np.frombuffer(row.doc_ids, np.int64), np.frombuffer(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                ids = PackedIds(row.codes).all()
                yield pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64").copy(), "start": row.start + ends - lengths,
                                    "n_tokens": lengths,
                                    "ids": [ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, lengths)]})

    return (placed.select("doc_ids", "lengths", "codes", "start")
            .mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")
            .withColumn("doc_id", F.when(F.col("doc_id") != -1 << 63, F.col("doc_id"))))


def token_file_index(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Writes the token files of ``docs`` and returns, read back from them, where each document's ids stand."""
    path = work_path(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_path, path)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of all documents, with the byte-level vocabulary in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_file_index(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
