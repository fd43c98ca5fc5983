"""Byte-level byte-pair encoding and decoding with a segment tree over the byte positions of each piece.

A text is split into pieces by the vocabulary's pattern. In a piece every byte
position begins as one part. A leaf of the piece's segment tree holds the rank of the
part at its position joined with the next live part, and the position; a node holds
the smaller of its children, so the root names the leftmost pair of the lowest rank.
A merge changes the leaves of the merged part and its two live neighbours, and the
path above each. Pieces met before keep their ids, and new ones are merged side by
side, one merge of each at a time.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm.common import read

#: The split pattern of the byte-level vocabularies; ``\s`` stands for Unicode white space as listed in SPACE.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(1) << 62  # the leaf of a position that has no pair
PLACE_BITS = 32
LONG_PIECE = 128  # bytes from which a piece is merged alone
KEPT_PIECES = 400_000  # about 80 MB in a Python worker
TEXTS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks:
    """Rank of the token that two adjacent tokens make together, for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[token[:i]] << PLACE_BITS | ranks[token[i:]]): rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.of = pairs
        self.bits = np.uint64(64 - (4 * len(pairs) + 4).bit_length())
        self.keys = np.full(1 << int(64 - self.bits), -1, np.int64)
        self.values = np.full(len(self.keys), NONE >> PLACE_BITS, np.int64)
        for key, rank in pairs.items():
            slot = key * 0x9E3779B97F4A7C15 % (1 << 64) >> int(self.bits)
            while self.keys[slot] != -1:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.values[slot] = key, rank

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << PLACE_BITS | right
        slot = (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.bits).astype(np.int64)
        found = self.keys[slot]
        other = np.flatnonzero((found != key) & (found != -1))
        while len(other):
            slot[other] = (slot[other] + 1) % len(self.keys)
            found = self.keys[slot[other]]
            other = other[(found != key[other]) & (found != -1)]
        return self.values[slot]


def merge_side_by_side(pieces: list[bytes], byte_ids: np.ndarray, pair_rank: PairRanks) -> list[bytes]:
    """Ids of each piece as little-endian unsigned 32-bit integers; every round makes one merge in each piece."""
    n, lengths = len(pieces), np.array([len(p) for p in pieces])
    width = 1 << max(int(lengths.max() - 1).bit_length(), 1)
    place = np.arange(width)
    alive = place < lengths[:, None]
    # Flat arrays: piece i has its parts from i * (width + 1), the last place standing for "no neighbour".
    ids = np.zeros((n, width + 1), np.int64)
    ids[:, :width][alive] = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.minimum(np.tile(np.arange(1, width + 2), (n, 1)), lengths[:, None])
    after[after == lengths[:, None]] = width
    before = np.tile(np.arange(-1, width), (n, 1))
    before[:, 0] = width
    tree = np.full((n, 2 * width), NONE)
    paired = place < lengths[:, None] - 1
    row, at = np.nonzero(paired)
    tree[row, width + at] = pair_rank(ids[row, at], ids[row, at + 1]) << PLACE_BITS | at
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    ids, after, before, tree, live = (a.reshape(-1) for a in (ids, after, before, tree, alive))

    rows = np.arange(n)
    while True:
        root = tree[rows * 2 * width + 1]
        rows, root = rows[root < NONE], root[root < NONE]
        if not len(rows):
            break
        parts, nodes = rows * (width + 1), rows * 2 * width
        at, merged = root & (1 << PLACE_BITS) - 1, root >> PLACE_BITS
        gone = after[parts + at]
        right, left = after[parts + gone], before[parts + at]
        live[rows * width + gone] = False
        ids[parts + at] = merged
        after[parts + at] = right
        before[parts + right] = at
        has_right, has_left = right < width, left < width
        tree[nodes + width + gone] = NONE
        tree[nodes + width + at] = np.where(has_right, pair_rank(merged, ids[parts + right]) << PLACE_BITS | at, NONE)
        behind = np.where(has_left, left, gone)
        tree[nodes + width + behind] = np.where(has_left, pair_rank(ids[parts + left], merged) << PLACE_BITS | left, NONE)
        changed = [width + gone, width + at, width + behind]
        for _ in range(width.bit_length() - 1):
            changed = [c >> 1 for c in changed]
            for c in changed:
                tree[nodes + c] = np.minimum(tree[nodes + 2 * c], tree[nodes + 2 * c + 1])
    live = live.reshape(n, width)
    data = ids.reshape(n, width + 1)[:, :width][live].astype("<u4").tobytes()
    ends = np.cumsum(live.sum(axis=1)) * 4
    return [data[s:e] for s, e in zip([0, *ends[:-1].tolist()], ends.tolist())]


def merge_alone(piece: bytes, byte_ids: np.ndarray, pair_rank: PairRanks) -> bytes:
    """The ids of one long piece, by the same tree as plain numbers."""
    ids, n, rank_of, none = byte_ids[np.frombuffer(piece, np.uint8)].tolist(), len(piece), pair_rank.of, int(NONE)
    after, before = list(range(1, n + 1)), list(range(-1, n))
    width = 1 << max((n - 1).bit_length(), 1)

    def leaf(at: int, next_at: int) -> int:
        rank = rank_of.get(ids[at] << PLACE_BITS | ids[next_at])
        return none if rank is None else rank << PLACE_BITS | at

    tree = [none] * (2 * width)
    tree[width:width + n - 1] = [leaf(i, i + 1) for i in range(n - 1)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(at: int, value: int) -> None:
        node = width + at
        tree[node] = value
        while node > 1:
            value = min(value, tree[node ^ 1])
            node >>= 1
            if tree[node] == value:
                break
            tree[node] = value

    while tree[1] < none:
        at, merged = tree[1] & (1 << PLACE_BITS) - 1, tree[1] >> PLACE_BITS
        gone, left = after[at], before[at]
        right = after[gone]
        ids[at], ids[gone], after[at] = merged, -1, right
        put(gone, none)
        put(at, leaf(at, right) if right < n else none)
        if right < n:
            before[right] = at
        if left >= 0:
            put(left, leaf(left, at))
    return np.array([i for i in ids if i >= 0], "<u4").tobytes()


class BytePairs:
    """Encodes and decodes texts with the ranks in the file ``path``."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.pair_rank = PairRanks(self.ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        """Finds the ids of new pieces; those of similar length go together."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) >= LONG_PIECE:
                self.known[piece] = merge_alone(data, self.byte_ids, self.pair_rank)
            else:
                by_width.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
        for group in by_width.values():
            for i in range(0, len(group), 4096):
                names, data = zip(*group[i:i + 4096])
                self.known.update(zip(names, merge_side_by_side(list(data), self.byte_ids, self.pair_rank)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        if len(self.known) > KEPT_PIECES:
            self.known = {}
        self.learn(set(chain.from_iterable(split)).difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def byte_pairs(path: str) -> BytePairs:
    """One encoder for all tasks of a Python worker, so that pieces met in one task are known in the next."""
    return BytePairs(path)


def encoded(text: Column | str, path: str) -> Column:
    """The token ids of ``text`` as little-endian unsigned 32-bit integers; no bytes for null and empty texts."""
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([ids for at in range(0, len(batch), TEXTS_AT_ONCE)
                             for ids in byte_pairs(path).encode(batch[at:at + TEXTS_AT_ONCE].tolist())], dtype=object)

    encode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(encode, "binary")(F.coalesce(text, F.lit("")))


def decoded(ids: Column | str, path: str) -> Column:
    """The bytes that token ids, given as ``encoded`` returns them, stand for; null for null."""
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if i is None else byte_pairs(path).decode(i) for i in batch], dtype=object)

    decode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(decode, "binary")(ids)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the bytes decoded from them.

    Every row gives one row, repeated rows and missing ids included; only ``doc_id`` and
    ``text`` are read. Both ways run in one function, so that ids need not leave the task.
    """
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(path)
        for batch in batches:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(pairs.decode(ids)).hexdigest())
                    for at in range(0, len(batch), TEXTS_AT_ONCE)
                    for ids in pairs.encode(batch[at:at + TEXTS_AT_ONCE].tolist())]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digests.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    of_text = F.pandas_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", of_text(F.coalesce("text", F.lit(""))).alias("r")).select("doc_id", "r.*")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``round_trip`` of all documents with the byte-level ranks in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
