"""Near-duplicate groups against all pairs. The texts are random made-up words."""

import random
import re

import pytest

from quillcast.llm import near_duplicates
from quillcast.llm.near_duplicates import link_documents, without_near_duplicates


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {i: (len(s), component[i]) for i, s in sets.items()}


def texts():
    r = random.Random(3)
    common = " ".join(r.choices("abcdefgh", k=60))
    out = [None, "", " \t\n", "one two", "One two", "two one", "ünder ÄB", "x " * 400, "X " * 300]
    for g in range(12):
        base = [f"w{r.randrange(400)}" for _ in range(r.choice([6, 12, 40, 150, 400]))]
        for _ in range(r.choice([1, 3, 14])):
            copy = [f"n{r.random()}" if r.random() < g / 250 else w for w in base]
            out.append(" ".join(copy) + (" " + common if g % 3 == 0 else ""))
    return out + out[20:24]


@pytest.mark.parametrize("limit", [3, 4096])
def test_groups_match_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(near_duplicates, "MEETING", limit)
    monkeypatch.setattr(near_duplicates, "COMPARED", limit)
    all_texts = texts()
    ids = random.Random(4).sample(range(10_000), len(all_texts))
    rows = list(zip(ids, all_texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows] + [(None, "one two", 0)],
                                 "doc_id long, text string, component_id int").repartition(3)
    got = link_documents(docs).collect()
    assert len(got) == len(rows) + 1
    expected = brute(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == expected
    if limit > 3:
        kept = without_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(
            i for i, (_, c) in expected.items() if i == c)
        assert link_documents(docs.limit(0)).count() == 0


def test_rows_that_share_or_lack_an_id_are_judged_by_themselves(spark):
    text = lambda a, n=40: " ".join(f"{a}{i}" for i in range(n))
    rows = [(1, text("a")), (1, text("b")), (0, text("b") + " end"), (None, text("c")), (None, text("d")), (7, text("d")),
            (8, text("e")), (8, text("e")), (9, None), (9, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, own string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    expected = [rows[k] for k in (0, 2, 3, 5, 6, 8, 9, 10)]
    assert sorted(map(str, [(r.doc_id, r.text) for r in kept.collect()])) == sorted(map(str, expected))
