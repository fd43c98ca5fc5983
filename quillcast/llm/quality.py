"""Text quality by a vote of the most similar labelled texts.

A text becomes counts of terms that show how it is written: triples of character
kinds, and how often words repeat. Latent-semantic vectors of a bounded sample of
labelled texts go to every task; each document is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm.common import labelled_sample, read
from quillcast.llm.hashing import BLANK_SEPARATED, chunks, words

#: Kind of each byte: lower-case letter or other script, capital, digit, space, line end, and punctuation by its own.
KINDS = np.array([1 if 48 <= b <= 57 else 2 if 65 <= b <= 90 else 3 if 97 <= b <= 122 or b >= 128 else 4 if b == 32
                  else 5 if b in (10, 13) else 6 + b % 10 for b in range(256)], np.int64)
N_KINDS = 16
N_TERMS = N_KINDS ** 3 + 3
MAX_LABELLED = 2000  # labelled texts that vote; more would not change the answer much but cost time in every task
DIMENSIONS = 48
NEIGHBOURS = 15


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Shares of the terms in each text: kinds of three bytes in a row, and words equal to the one before or an earlier one."""
    w = words(texts, BLANK_SEPARATED)
    kinds = KINDS[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    out = np.zeros((len(texts), N_TERMS), np.float32)
    at = 0
    for i, text in enumerate(texts):
        k = kinds[at:at + len(text)]
        at += len(text) + 1
        if len(k) > 2:
            out[i, :-3] = np.bincount((k[:-2] * N_KINDS + k[1:-1]) * N_KINDS + k[2:], minlength=N_TERMS - 3)
            out[i] /= len(k)
    hashes = w.hashes
    twice = np.bincount(w.text[1:], (hashes[1:] == hashes[:-1]) & (w.text[1:] == w.text[:-1]), len(texts))
    order = np.lexsort((hashes, w.text))
    h, t = hashes[order], w.text[order]
    again = np.bincount(t[1:], (h[1:] == h[:-1]) & (t[1:] == t[:-1]), len(texts))
    n = np.maximum(w.count, 1)
    out[:, -3], out[:, -2], out[:, -1] = twice / n, again / n, 1.0
    return np.sqrt(out)


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each term over all texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = np.zeros(N_TERMS, np.int64), 0
        for batch in batches:
            texts = [t.encode() for t in batch.text]
            for a, b in chunks(texts):
                held += (term_counts(texts[a:b]) > 0).sum(axis=0)
                n += b - a
        yield pd.DataFrame({"term": np.append(np.flatnonzero(held), -1), "n": np.append(held[held > 0], n)})

    rows = (docs.where("text IS NOT NULL").select("text").mapInPandas(run, "term int, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    found = {r.term: r.n for r in rows}
    held = np.array([found.get(i, 0) for i in range(N_TERMS)])
    return np.log1p((found.get(-1, 0) + 1) / (held + 1)).astype(np.float32)


def score_quality(docs: DataFrame, labelled: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``(doc_id, score)`` for every document: the similarity-weighted share of label 1 among its nearest labelled texts.

    ``labelled (text, label)`` is used up to ``MAX_LABELLED`` rows, picked by a hash of
    the text. Without labelled rows every score is 0.5. No text counts as an empty one.
    """
    weights = term_weights(docs)
    sample = labelled_sample(labelled, MAX_LABELLED)
    if len(sample):
        texts, labels = [t.encode() for t in sample.text], sample.label.to_numpy(float)
        terms = np.concatenate([term_counts(texts[a:b]) for a, b in chunks(texts)])
        terms *= weights
        project = principal_directions(terms, DIMENSIONS)
        vectors = normalised(terms @ project)
        project *= weights[:, None]
    n_near = min(neighbours, len(sample))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode() for t in batch.text]
            for a, b in chunks(texts):
                score = np.full(b - a, 0.5)
                if n_near:
                    cosine = normalised(term_counts(texts[a:b]) @ project) @ vectors.T
                    near = np.argpartition(-cosine, n_near - 1, axis=1)[:, :n_near]
                    votes = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6) ** 8
                    score = np.clip((votes * labels[near]).sum(1) / votes.sum(1), 0, 1)
                yield pd.DataFrame({"doc_id": batch.doc_id.array[a:b], "score": score})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, "doc_id long, score double")


def principal_directions(rows: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` leading right singular vectors, by repeated multiplication of a random start."""
    directions = np.random.default_rng(0).normal(size=(rows.shape[1], n)).astype(np.float32)
    for _ in range(12):
        directions = np.linalg.qr(rows.T @ (rows @ directions))[0]
    return directions


def normalised(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def held_out() -> Column:
    """Documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(text, label)`` of the labelled documents that are not held out."""
    known = labels.where(~held_out()).select("doc_id", F.col(label).alias("label"))
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "label")


def training_rows(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return labelled_texts(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), label)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from a score of 0.7."""
    scored = score_quality(read(spark, data_dir, "documents"), training_rows(spark, data_dir, "quality"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
