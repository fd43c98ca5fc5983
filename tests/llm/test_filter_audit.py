import random
import re
from collections import Counter
from itertools import permutations

from quillcast.llm.filter_audit import failure_counts, order_report


def plain_report(docs, labels):
    """Applies every order of the filters to the documents one at a time."""
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    failed = []
    for i, text, source in docs:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), "D": bool(re.search(r"[#$%&*|]", t)),
                 "E": i is not None and any(j is not None and j < i and (u or "") == t for j, u, _ in docs)}
        failed.append((source or "", {f for f in fails if fails[f]}, i in good, i in toxic))
    out, totals = {}, Counter()
    for part in {f[0] for f in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in failed if f[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[1]]
                redundant = sum(f in d[1] for d in gone)
                left = [d for d in left if f not in d[1]]
                gone += removed
                totals[part, f] += len(removed)
                out[part, order, step] = [len(left), len(removed), redundant,
                                          sum(d[0] == part and d[1] == {f} for d in failed),
                                          sum(d[2] for d in removed), sum(d[3] for d in removed)]
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def check(spark, docs, labels):
    report = order_report(failure_counts(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, source string, digest string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    assert report.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                              "toxic_lost", "shapley"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in report.collect()} == plain_report(docs, labels)


def test_equals_plain_filters(spark):
    chance = random.Random(6)
    words = [f"word{i}" for i in range(300)]
    base = [" ".join(chance.choices(words, k=chance.choice([5, 150, 250, 400]))) for _ in range(25)]
    base += [" ".join(chance.choices(words[:20], k=300)), base[0] + " #", base[1].upper(), "É" * 30 + " A", "A", "", None,
             "\x1cone\x1ctwo three " * 250]
    docs = [(i, chance.choice(base), chance.choice(["a", "b", None, ""])) for i in range(150)]
    docs += [(None, base[0], "a"), (None, base[0], "b"), (0, docs[0][1], "a"), (3, docs[3][1], docs[3][2])]
    labels = [(i, chance.choice([0, 1, None]), chance.choice([0, 1, None])) for i in range(0, 150, 2)] + [(9999, 1, 1)]
    check(spark, docs, labels)


def test_one_text_copied_many_times_and_an_empty_table(spark):
    check(spark, [(i, "same text", "a" if i % 3 else "b") for i in range(60)], [(0, 1, 0), (5, 1, 1)])
    check(spark, [], [])
