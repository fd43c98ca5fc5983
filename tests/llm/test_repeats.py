"""Repeated passages against a look at every string. The texts are random made-up letters."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from quillcast.llm.near_duplicates import shared_keys
from quillcast.llm.repeats import refine, remove_repeats, settle, sliding_minimum


def brute(rows, length):
    raw = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[p:p + length] for _, t in raw for p in range(len(t) - length + 1))
    out = {}
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        out[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    return out


def test_removed_bytes_match_every_string(spark):
    r = random.Random(5)
    letters = lambda n: "".join(r.choices("abcdé", k=n))
    shared, other = letters(70), letters(400)
    texts = [None, "", "short", shared, letters(50) + shared, shared + letters(90), letters(30) + shared[5:60] + letters(30),
             letters(20) + shared[10:] + letters(9) + shared[:50], "ab" * 200, "ab" * 25, other, other, other[:300] + "x" + other[300:],
             other[100:139], other[100:140], letters(3000)]
    for _ in range(30):
        cut = r.randrange(300)
        texts.append(letters(r.randrange(60)) + other[cut:cut + r.randrange(20, 120)] + letters(r.randrange(60)))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_bytes int").repartition(4)
    got = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in remove_repeats(docs, 40).collect()}
    assert got == brute(rows, 40)
    assert remove_repeats(docs.limit(0), 40).count() == 0


def test_shared_and_missing_ids_do_no_harm(spark):
    r = random.Random(9)
    texts = ["".join(r.choices("abcde", k=n)) for n in (300, 900, 300, 500)]
    texts += [texts[0][50:200] + texts[3][:30], texts[2], None]
    ids = [1, 1, None, None, 1, 2, None]
    got = remove_repeats(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string"), 40).collect()
    expected = brute(list(enumerate(texts)), 40)
    assert sorted((str(x.doc_id), x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in got) == sorted(
        (str(i), *expected[k]) for k, i in enumerate(ids))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_streams_give_the_same_for_any_batches(size):
    r = np.random.default_rng(6)
    rows = pd.DataFrame({"bucket": np.sort(r.integers(0, 60, 300)), "stretch": r.integers(0, 4, 300)})
    rows = rows.sort_values(["bucket", "stretch"], ignore_index=True).assign(doc_id=range(300), mark=0, first=0, last=0, settled=False)
    got = pd.concat(refine(rows[i:i + size] for i in range(0, 300, size)))
    times = rows.groupby(["bucket", "stretch"]).doc_id.transform("size")
    assert set(got[got.whole].doc_id) == set(rows[times > 1].doc_id)
    first = ~rows.duplicated(["bucket", "stretch"])
    several = rows.groupby("bucket").stretch.transform("nunique") > 1
    assert set(got[got["look"]].doc_id) == set(rows[first & several].doc_id)

    keys = pd.DataFrame({"key": rows.bucket, "set_id": rows.stretch})
    shared = pd.concat(shared_keys(keys[i:i + size] for i in range(0, 300, size)))
    holders = keys.groupby("key").set_id.nunique()
    expected = {(k, s, holders[k]) for k, s in keys.itertuples(index=False) if holders[k] > 1}
    assert set(shared.itertuples(index=False, name=None)) == expected


def test_sliding_minimum():
    x = np.random.default_rng(7).integers(0, 1000, 97).astype(np.uint64)
    for width in (1, 5, 97):
        assert sliding_minimum(x, width).tolist() == [min(x[i:i + width]) for i in range(97 - width + 1)]


def test_a_frequent_bucket_gets_few_rows_of_a_batch_and_loses_none():
    r = np.random.default_rng(8)
    rows = pd.DataFrame({"bucket": r.choice([1, 2, 3], 900, p=[.8, .1, .1]), "stretch": r.integers(0, 200, 900) ** 2 // 300})
    rows["stretch"] += rows.bucket * 1000
    rows = rows.assign(doc_id=range(900), mark=r.integers(0, 1 << 62, 900), first=0, last=0)
    sent = pd.concat(settle(rows[i:i + 300]) for i in range(0, 900, 300))
    assert len(sent) == 900 and (~sent.settled).sum() <= 3 * 3 * 4
    got = pd.concat(refine(iter([sent.sort_values(["bucket", "stretch"], ignore_index=True)])))
    alike = rows.groupby(["bucket", "stretch"]).doc_id.transform("size") > 1
    assert set(got[got.whole].doc_id) | set(got[got["look"]].doc_id) == set(rows.doc_id)
    assert not set(got[got.whole].doc_id) - set(rows[alike].doc_id)
    looked = rows[rows.doc_id.isin(got[got["look"]].doc_id)]
    assert set(looked.stretch) == set(rows.stretch)
