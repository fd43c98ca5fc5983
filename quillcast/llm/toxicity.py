"""Toxicity scores that see through disguised spelling.

Writers hide insults with digits and signs for letters, stretched letters or letters
set apart. A disguised word is treated as the output of a noisy channel: every
character could stand for several letters or for nothing, and the likeliest
letters under a character model of the corpus are found by a Viterbi search. The
restored text is then scored by word beginnings learned from labelled texts.

Doubled letters and separators inside a word also stand in plain text, so nothing is
rewritten for them. Beside the words as they stand, every stretch of letters from the
beginning of a word on, over separators and with repeated letters counted once, is
looked up among the stems of words that mark toxic texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quillcast.llm.common import labelled_sample, read
from quillcast.llm.hashing import ALPHANUMERIC, Spans, Words, chunks, words
from quillcast.llm.quality import held_out, training_rows

#: Letters that a digit or sign is written for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "*": "aeiou", "#": "h"}
SIGNS = re.escape("".join(s for s in STANDS_FOR if not s.isdigit()))
APART = r"[ .,;:/\-_*]"

#: A sign or digit between letters, a letter three times in a row, or at least four single letters set apart alike.
DISGUISED = re.compile(rf"(?<![^\W_])(?:[^\W_]({APART})(?:[\w@$!|+](?:\1)){{2,}}[\w@$!|+](?![^\W_])"
                       rf"|(?=[^\W_]*[^\W\d_]?[\d{SIGNS}]+[^\W\d_])[\w{SIGNS}]*[^\W\d_][\d@$]*"
                       rf"|(?=\w*([^\W\d_])\2\2)\w+)")
PIECE = 40  # characters searched at once
OVERLAP = 8  # characters that two searched pieces share on either side
KEPT_WORDS = 50_000
LETTERS = 27  # a-z and the border of a word

#: Bytes that may be letters, stand for one, or set letters apart.
LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
SIGN = np.array([chr(b) in STANDS_FOR for b in range(128)] + [False] * 128)
GAP = np.array([chr(b) in " .,;:/-_*" for b in range(256)])

PREFIXES = (4, 5, 6, 8)
N_FEATURES = 1 << 20
MAX_LABELLED = 5000  # labelled texts that the weights are learned from
SMOOTHING = 8.0

#: Letters as they are compared in stems: digits as the letters they look like, and l like i.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[list(b"0134578l")] = list(b"oieastbi")
STEM_LENGTHS = (5, 6, 8)
WHOLE_WORDS = range(3, 17)  # letters of a whole word that may be written in pieces
MIN_STEM_WEIGHT = 1.0


def letter_triples(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after two others, from all texts."""
    codes = np.zeros(256, np.int64)
    codes[97:123] = np.arange(1, 27)
    codes[65:91] = np.arange(1, 27)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            texts = [t.encode() for t in batch.text]
            for a, b in chunks(texts):
                c = codes[np.frombuffer(b"  ".join([*texts[a:b], b""]), np.uint8)]
                total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"triple": at, "n": total[at]})

    rows = (docs.where("text IS NOT NULL").select("text").mapInPandas(run, "triple int, n long")
            .groupBy("triple").agg(F.sum("n").alias("n")).collect())
    counts = np.full(LETTERS ** 3, 0.1)
    for r in rows:
        counts[r.triple] += r.n
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Replaces disguised words of a text by the likeliest plain ones."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.known: dict[str, str] = {}

    def word(self, written: str) -> str:
        """The plain spelling of a disguised word, kept for its next use."""
        if written not in self.known:
            if len(self.known) >= KEPT_WORDS:
                self.known.clear()
            self.known[written] = self.likeliest(written)
        return self.known[written]

    def likeliest(self, written: str) -> str:
        if re.fullmatch(rf"\w(?:{APART}[\w@$!|+])+", written):
            return self.spelled_out(written)
        letters = re.sub(r"(.)\1{2,}", r"\1\1", written.lower())
        return self.in_pieces(letters)

    def in_pieces(self, letters: str, drop: bool = True) -> str:
        """``search`` over a run of any length: each piece is found together with a few letters around it."""
        if len(letters) <= PIECE:
            return self.search(letters, drop)
        step = PIECE - 2 * OVERLAP
        return "".join(self.search(letters[max(i - OVERLAP, 0):i + step + OVERLAP], drop, min(i, OVERLAP), step)
                       for i in range(0, len(letters), step))

    def spelled_out(self, written: str) -> str:
        """Letters for the signs of a run of single characters. The separators stay, as words may begin at each."""
        letters = [c.lower()[0] for c in written[::2]]
        if any(map(str.isalpha, letters)) and not all(map(str.isalpha, letters)):
            letters = list(self.in_pieces("".join(letters), drop=False))
        return "".join(c + gap for c, gap in zip(letters, [*written[1::2], ""]))

    def search(self, letters: str, drop: bool = True, start: int = 0, length: int = PIECE) -> str:
        """Viterbi search over the last two letters; with ``drop`` a repeated letter may also be left out.

        Returns what ``length`` characters from ``start`` on stand for.
        """
        best = {(0, 0): (0.0, "")}
        for i, c in enumerate(letters):
            options = STANDS_FOR.get(c, c)
            after: dict = {}
            for (a, b), (score, text) in best.items():
                steps = [(b, text, -1.5, a)] if drop and i and c == letters[i - 1] else []
                for o in options:
                    k = ord(o) - 96 if "a" <= o <= "z" else 0
                    steps.append((k, text + o if start <= i < start + length else text, self.model[a][b][k], b))
                for k, new, gain, previous in steps:
                    if (previous, k) not in after or after[previous, k][0] < score + gain:
                        after[previous, k] = (score + gain, new)
            best = after
        return max((score + self.model[a][b][0], text) for (a, b), (score, text) in best.items())[1]

    def texts(self, texts: list[str]) -> list[bytes]:
        """Restored texts as UTF-8. Only those with a trace of disguise anywhere go through the search."""
        raw = [t.encode() for t in texts]
        for a, b in chunks(raw):
            data = np.frombuffer(b"       ".join([*raw[a:b], b""]), np.uint8)
            letter, sign, gap = LETTER[data], SIGN[data], GAP[data]
            n = len(data) - 6
            trace = np.flatnonzero(letter[2:n + 2] & ((data[:n] == data[1:n + 1]) & (data[:n] == data[2:n + 2]) | sign[1:n + 1]
                                                      | letter[:n] & gap[1:n + 1] & gap[3:n + 3] & letter[4:n + 4]
                                                      & gap[5:n + 5] & letter[6:])) if n > 0 else []
            ends = np.cumsum([len(t) + 7 for t in raw[a:b]])
            for i in np.unique(np.searchsorted(ends, trace, "right")).tolist():
                raw[a + i] = self.text(texts[a + i]).encode()
        return raw

    def text(self, text: str) -> str:
        return DISGUISED.sub(lambda m: self.word(m[0]), text)


def word_features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed numbers of each word and its beginnings (one row per word), and the text of each word."""
    columns = [w.hashes] + [w.spans.hash(w.start, np.minimum(w.start + n, w.end)) for n in PREFIXES]
    return (np.stack(columns, axis=1) & np.uint64(N_FEATURES - 1)).astype(np.int64), w.text


def document_counts(texts: list[bytes], label: np.ndarray) -> np.ndarray:
    """For labels 0 and 1: how many texts hold each feature."""
    counts = np.zeros((2, N_FEATURES), np.float32)
    for a, b in chunks(texts):
        features, text = word_features(words(texts[a:b], ALPHANUMERIC))
        pairs = np.unique(text[:, None] * N_FEATURES + features)
        np.add.at(counts, (label[a:b][pairs // N_FEATURES], pairs % N_FEATURES), 1)
    return counts


def feature_weights(counts: np.ndarray, share: float) -> np.ndarray:
    """Log-odds of label 1 for each feature against its share, drawn to 0 where texts are few."""
    return (np.log((counts[1] + SMOOTHING * share) / (counts[0] + SMOOTHING * (1 - share)))
            - np.log(share / (1 - share))).astype(np.float32)


def stretches(w: Words, joined: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words, and for each the hash of letters from its beginning on, repeated ones counted once.

    The letters are stem lengths or whole words; with ``joined`` they may go on over the words that follow in the text.
    """
    if not len(w.start):
        return
    folded = FOLDED[w.data]
    kept = folded != 32
    letters = folded[kept]
    new = np.append(True, letters[1:] != letters[:-1])
    place = (np.cumsum(new) - 1)[np.maximum(np.cumsum(kept) - 1, 0)]
    start, end = place[w.start], place[w.end - 1] + 1
    spans = Spans(letters[new])
    limit = end[(w.first + w.count - 1)[w.text]] if joined else end
    for n in STEM_LENGTHS:
        at = np.flatnonzero(start + n <= limit)
        yield at, spans.hash(start[at], start[at] + n)
    at = np.arange(len(start))
    for more in range(WHOLE_WORDS.stop if joined else 1):
        at = at[:np.searchsorted(at, len(start) - more)]
        at = at[(w.text[at + more] == w.text[at]) & (end[at + more] - start[at] < WHOLE_WORDS.stop)]
        long = at[end[at + more] - start[at] >= WHOLE_WORDS.start]
        yield long, spans.hash(start[long], end[long + more])


class Stems:
    """Weights of stems, found by their full hash."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        self.hashes, self.weights = hashes, weights  # in ascending order of hashes
        self.marked = np.zeros(N_FEATURES, bool)
        self.marked[hashes & np.uint64(N_FEATURES - 1)] = True

    def find(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Words at which a stem begins, and the number of the stem."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for at, h in stretches(w, joined=True):
            maybe = np.flatnonzero(self.marked[h & np.uint64(N_FEATURES - 1)])
            at, h = at[maybe], h[maybe]
            number = np.searchsorted(self.hashes, h)
            same = self.hashes[np.minimum(number, len(self.hashes) - 1)] == h if len(h) else np.empty(0, bool)
            found.append((at[same], number[same]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def toxic_stems(texts: list[bytes], label: np.ndarray, share: float) -> Stems:
    """Stems of words in at least two texts of label 1 that still mark this label when written in pieces counts too.

    So "he'll" in plain texts keeps "hell" from counting.
    """
    toxic, seen = [texts[i] for i in np.flatnonzero(label == 1)], [np.empty(0, np.uint64)]
    for a, b in chunks(toxic):
        w = words(toxic[a:b], ALPHANUMERIC)
        pairs = [np.stack([w.text[at].astype(np.uint64), h]) for at, h in stretches(w, joined=False)]
        if pairs:
            seen.append(np.unique(np.concatenate(pairs, axis=1), axis=1)[1])
    hashes, n_texts = np.unique(np.concatenate(seen), return_counts=True)
    hashes = hashes[n_texts > 1]
    stems, counts = Stems(hashes, np.zeros(len(hashes))), np.zeros((2, len(hashes)), np.float32)
    for a, b in chunks(texts):
        w = words(texts[a:b], ALPHANUMERIC)
        at, number = stems.find(w)
        pairs = np.unique(w.text[at] * (len(hashes) + 1) + number)
        np.add.at(counts, (label[a:b][pairs // (len(hashes) + 1)], pairs % (len(hashes) + 1)), 1)
    weights = feature_weights(counts, share)
    return Stems(hashes[weights > MIN_STEM_WEIGHT], weights[weights > MIN_STEM_WEIGHT])


def strongest_words(texts: list[bytes], weights: np.ndarray, stems: Stems) -> np.ndarray:
    """The two largest word weights of each text, a word counting with its strongest feature or stem."""
    out = np.zeros((len(texts), 2))
    for a, b in chunks(texts):
        w = words(texts[a:b], ALPHANUMERIC)
        features, text = word_features(w)
        if not len(features):
            continue
        value = weights[features].max(axis=1)
        at, number = stems.find(w)
        np.maximum.at(value, at, stems.weights[number])
        first = np.flatnonzero(np.diff(text, prepend=-1))
        for column in (0, 1):
            top = np.zeros(b - a)
            top[text[first]] = np.maximum(np.maximum.reduceat(value, first), 0)
            out[a:b, column] = top
            value = np.where(value == top[text], 0, value)
    return out


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a ridge logistic regression with an intercept, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def toxicity_of(docs: DataFrame, labelled: DataFrame) -> Column:
    """The toxicity score of ``text`` in a row of ``docs``, higher for texts more likely to have label 1.

    Up to ``MAX_LABELLED`` rows of ``labelled (text, label)``, picked by a hash of the
    text, train the weights; the character model counts all texts. Without both
    labels every score is 0. No text counts as an empty one.
    """
    restorer = Restorer(letter_triples(docs))
    sample = labelled_sample(labelled, MAX_LABELLED)
    label = sample.label.to_numpy(np.int64)
    weights, line, stems = None, None, None
    if len(set(label.tolist())) == 2:
        texts = restorer.texts(sample.text.tolist())
        share, half = label.mean(), np.arange(len(texts)) % 2
        parts = [document_counts([texts[i] for i in np.flatnonzero(half == h)], label[half == h]) for h in (0, 1)]
        strength = np.zeros((len(texts), 2))
        for h in (0, 1):  # each half is judged by what the other half taught
            stems = toxic_stems([texts[i] for i in np.flatnonzero(half != h)], label[half != h], share)
            strength[half == h] = strongest_words([texts[i] for i in np.flatnonzero(half == h)],
                                                  feature_weights(parts[1 - h], share), stems)
        line, weights = logistic(strength, label), feature_weights(parts[0] + parts[1], share)
        stems = toxic_stems(texts, label, share)

    @F.pandas_udf(DoubleType())
    def score(text: pd.Series) -> pd.Series:
        if weights is None:
            return pd.Series(np.zeros(len(text)))
        strength = strongest_words(restorer.texts(text.tolist()), weights, stems)
        return pd.Series(1 / (1 + np.exp(-(line[0] + strength @ line[1:]))))

    return score(F.coalesce("text", F.lit("")))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``."""
    return docs.select("doc_id", toxicity_of(docs, labelled).alias("score"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from a score of 0.3."""
    scored = score_toxicity(read(spark, data_dir, "documents"), training_rows(spark, data_dir, "toxic"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; each row is judged by itself, whatever its id."""
    return docs.where(toxicity_of(docs, labelled) < threshold)
