"""Toxicity, quality and license scans. Insults, notices and junk are made up for the tests."""

import random

import numpy as np
import pytest

from quillcast.llm.licenses import scan_licenses
from quillcast.llm.quality import score_quality
from quillcast.llm.toxicity import Restorer, letter_triples, score_toxicity, without_toxic

WORDS = "the river runs under a stone bridge and people walk slowly home from work in quiet evening light".split()
ODD = [(None, None), (None, "the river"), (9001, None), (9002, ""), (9003, "word " * 30000)]


def sentences(seed, n, insult=None):
    r = random.Random(seed)
    return [" ".join(r.choices(WORDS, k=r.randrange(10, 60)) + ([insult] if insult else []) + r.choices(WORDS, k=8)) for _ in range(n)]


def test_disguised_insults_are_scored_like_plain_ones(spark):
    plain, toxic = sentences(1, 150), sentences(2, 60, "blockhead") + sentences(3, 60, "numbskull")
    labelled = spark.createDataFrame([(t, 0) for t in plain] + [(t, 1) for t in toxic] + [(None, 1), ("x", None)], "text string, label int")
    tests = {1: "you bl0ckh3ad", 2: "you b l o c k h e a d", 3: "you blockheeeead there", 4: "numb$kull", 5: "the bridge in 1999 a b",
             6: sentences(4, 1)[0], 7: "you n.u.m.b.s.k.u.l.l"}
    docs = spark.createDataFrame([*tests.items(), *enumerate(plain + toxic, 100), *ODD], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labelled).collect()}
    assert len(scores) == docs.select("doc_id").distinct().count() and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in (1, 2, 3, 4, 7)) > 0.3 > max(scores[i] for i in (5, 6, 9001, 9002, 9003))
    kept = without_toxic(docs, labelled)
    assert kept.columns == docs.columns and {1, 2, 3} & {r.doc_id for r in kept.collect()} == set()
    same_id = spark.createDataFrame([(None, "you blockhead"), (1, "the river"), (1, "a numbskull")], "doc_id long, text string")
    assert [(r.doc_id, r.text) for r in without_toxic(docs.union(same_id), labelled).where("text IN ('the river', 'a numbskull', 'you blockhead')")
            .where("doc_id = 1 OR text != 'the river'").collect()] == [(1, "the river")]
    assert score_toxicity(docs.limit(3), labelled.limit(0)).where("score = 0").count() == 3


def test_insults_in_pieces_and_with_doubled_letters_are_found(spark):
    plain = sentences(11, 150) + [t + " he'll go" for t in sentences(12, 60)]
    toxic = [t for i, w in enumerate(("idiot", "moron", "stupid", "hell")) for t in sentences(20 + i, 40, w)]
    labelled = spark.createDataFrame([(t, 0) for t in plain] + [(t, 1) for t in toxic], "text string, label int")
    spelled = " ".join("the river runs under a stone bridge".replace(" ", ""))
    written = ["you are a m o r o n", "iidiiot", "sttupid", "id-iot", "you stu pid one", "i d i o t", "i. d. i. o. t", "i,d,i,o,t",
               f"{spelled} i d i o t", f"{spelled} m 0 r 0 n {spelled}", "you are a m o r 0 n", "a st upidity", "idi" + "o" * 60 + "t"]
    fine = ["he'll walk home", spelled, "a stone bridge in the evening", *sentences(30, 20)]
    docs = spark.createDataFrame([*enumerate(written), *enumerate(fine, 100), *enumerate(plain, 1000)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labelled).collect()}
    assert [t for i, t in enumerate(written) if scores[i] < 0.3] == []
    assert [t for i, t in enumerate(fine, 100) if scores[i] >= 0.3] == []


def test_restorer_leaves_plain_text(spark):
    docs = spark.createDataFrame([(t,) for t in sentences(5, 50)], "text string")
    restorer = Restorer(letter_triples(docs))
    text = sentences(6, 1)[0] + " It's 25% of 1,000 -- fine!"
    assert restorer.texts([text, ""]) == [text.encode(), b""]
    assert restorer.text("br1dg3") == "bridge"
    assert restorer.text("_".join(["quiet"] * 20 + ["br1dg3"])).endswith("bridge")  # however long the run is


def test_quality_follows_similar_texts(spark):
    good = sentences(7, 120)
    junk = [" ".join(f"{w.upper()}!!" for w in t.split()) for t in sentences(8, 60)] + [(t.split()[0] + " ") * 40 for t in sentences(9, 60)]
    labelled = spark.createDataFrame([(t, 1) for t in good[:80]] + [(t, 0) for t in junk[::2]] + [(None, 0)], "text string, label int")
    docs = spark.createDataFrame([*enumerate(good[80:] + junk[1::2]), *ODD], "doc_id long, text string")
    rows = score_quality(docs, labelled).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    right = np.mean([(scores[i] >= 0.7) == (i < 40) for i in range(100)])
    assert right > 0.95
    assert score_quality(docs, labelled.limit(0)).where("score = 0.5").count() == docs.count()
    assert score_quality(docs.limit(0), labelled).count() == 0


def test_a_long_template_is_found_at_any_place(spark):
    template = " ".join(f"term{i}" for i in range(100))
    docs = spark.createDataFrame([(i, "x " * i + template + " y" * 90) for i in range(0, 200, 9)] + [(999, None), (999, None)],
                                 "doc_id long, text string")
    rows = scan_licenses(docs, templates=[("own", template)]).collect()
    assert [r.labels for r in rows] == ["own"] * 23 + ["", ""]
    assert scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, n_base, first, last, base, labels", [
    ("All rights reserved. Under CC-BY and cc by!", 3, 0, 7, "cc-by,reserved", "cc-by,reserved"),
    ("GNU General\nPublic License", 1, 1, 1, "gpl", "gpl"),
    ("x " * 90 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this program " + "y " * 70, 0, None, None, "", "mit"),
    ("all rights are reserved", 0, None, None, "", ""), (None, 0, None, None, "", ""), ("rights reserved all", 0, None, None, "", ""),
])
def test_license_notices(spark, text, n_base, first, last, base, labels):
    docs = spark.createDataFrame([(1, text), (2, "all rights"), (3, "reserved")], "doc_id long, text string")
    row = {r.doc_id: r for r in scan_licenses(docs).collect()}
    r = row[1]
    assert (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == (n_base, first, last, base, labels)
    assert (r.score > 0) == bool(labels) and row[2].n_base == row[3].n_base == 0
