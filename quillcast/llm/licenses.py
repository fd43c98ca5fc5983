"""License notices in texts: fixed phrases, and blocks that contain most of a license template.

Whether a block holds enough of a template's words is a set-similarity join. The
words of all templates are ordered by how often they occur in the whole corpus. A
block that meets the threshold must hold one of a template's rarest words, so only
blocks around those words are compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm.common import read
from quillcast.llm.hashing import ALPHANUMERIC, chunks, words

#: Phrases whose words stand side by side, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Labels and wordings of common notices.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is "
               "distributed on an as is basis without warranties or conditions of any kind"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
]
THRESHOLD = 0.8
BLOCK_WORDS = 64  # at least; blocks overlap by half and are twice as long as the longest template, so each notice lies in one


def word_hashes(phrase: str) -> list[int]:
    return words([phrase.encode()], ALPHANUMERIC).hashes.tolist()


def vocabulary_counts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of ``vocabulary`` (sorted hashes) occurs in all texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            texts = [t.encode() for t in batch.text]
            for a, b in chunks(texts):
                total += np.bincount(known(words(texts[a:b], ALPHANUMERIC).hashes, vocabulary) + 1,
                                     minlength=len(vocabulary) + 1)[1:]
        yield pd.DataFrame({"word": np.arange(len(vocabulary)), "n": total})

    counts = docs.select("text").where("text IS NOT NULL").mapInPandas(run, "word int, n long")
    found = {r.word: r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {i: found.get(i, 0) for i in range(len(vocabulary))}


def known(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Index of each hash in ``vocabulary``, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def matching_blocks(ids: np.ndarray, templates: list[list[int]], threshold: float,
                    block_words: int = BLOCK_WORDS) -> list[tuple[int, int, float]]:
    """``(template, first word of the block, containment)`` of each block of one text that meets the threshold.

    ``ids`` are the text's word numbers (-1: in no template). A template lists its
    distinct words from the rarest to the most frequent.
    """
    found, step = [], block_words // 2
    for t, template in enumerate(templates):
        needed = int(np.ceil(threshold * len(template) - 1e-9))
        rare = template[:len(template) - needed + 1]
        near = np.flatnonzero(np.isin(ids, rare)) // step
        for block in sorted({int(b) for b in near} | {int(b) - 1 for b in near if b}):
            held = set(ids[block * step:block * step + block_words].tolist())
            if len(held) - (-1 in held) < needed:
                continue
            first = next((i for i, w in enumerate(rare) if w in held), len(template))
            if len(template) - first < needed:
                continue
            same = sum(w in held for w in template[first:])
            if same >= needed:
                found.append((t, block * step, same / len(template)))
    return found


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str]] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with the notices found in its whole text.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for the
    phrases; ``labels`` adds those of matching templates; ``score`` is 1 with a phrase,
    else the best containment found, else 0. No text counts as an empty one.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    phrase_words = [(word_hashes(p), label) for p, label in phrases.items()]
    vocabulary = np.unique(np.array([h for p in [*phrases, *[t for _, t in templates]] for h in word_hashes(p)], np.uint64))
    counts = vocabulary_counts(docs, vocabulary)
    number = {int(h): i for i, h in enumerate(vocabulary)}
    phrase_ids = [([number[h] for h in p], label) for p, label in phrase_words]
    ordered = [sorted({number[h] for h in word_hashes(t)}, key=lambda i: (counts[i], i)) for _, t in templates]
    block_words = max(BLOCK_WORDS, 2 * max((len(word_hashes(t)) for _, t in templates), default=0))
    rarest = np.unique([w for t in ordered for w in t[:len(t) - int(np.ceil(threshold * len(t) - 1e-9)) + 1]])

    def scan(texts: list[bytes]) -> pd.DataFrame:
        w = words(texts, ALPHANUMERIC)
        ids = known(w.hashes, vocabulary)
        places = np.arange(len(ids)) - np.repeat(w.first, w.count)
        hits = []
        for phrase, label in phrase_ids:
            n = len(phrase)
            if len(ids) >= n:
                ok = np.logical_and.reduce([ids[i:len(ids) - n + 1 + i] == p for i, p in enumerate(phrase)])
                at = np.flatnonzero(ok & (w.text[:len(ok)] == w.text[n - 1:]))
                hits += [(int(w.text[i]), int(places[i]), label) for i in at]
        base: dict[int, list] = {}
        for text, place, label in hits:
            base.setdefault(text, []).append((place, label))
        rows = {k: [None] * len(texts) for k in ("first_word", "last_word")}
        n_base, score = [0] * len(texts), [0.0] * len(texts)
        labels: list[set] = [set() for _ in texts]
        for text, found in base.items():
            n_base[text], score[text] = len(found), 1.0
            rows["first_word"][text], rows["last_word"][text] = min(found)[0], max(found)[0]
            labels[text] = {label for _, label in found}
        base_labels = [",".join(sorted(x)) for x in labels]
        for text in np.unique(w.text[np.isin(ids, rarest)]).tolist():
            own = ids[w.first[text]:w.first[text] + w.count[text]]
            for t, _, share in matching_blocks(own, ordered, threshold, block_words):
                labels[text] = labels[text] | {templates[t][0]}
                score[text] = max(score[text], share)
        return pd.DataFrame({"n_words": w.count, "n_base": n_base,
                             **{k: pd.array(v, "Int64") for k, v in rows.items()}, "base_labels": base_labels,
                             "labels": [",".join(sorted(x)) for x in labels], "score": score})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode() for t in batch.text]
            for a, b in chunks(texts):
                out = scan(texts[a:b])
                out.insert(0, "doc_id", batch.doc_id.array[a:b])
                yield out

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
             "labels string, score double")


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(read(spark, data_dir, "documents"))
