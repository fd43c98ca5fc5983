"""Sharding, mixing, decontamination and token files on small tables. All texts are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillcast.llm import decontamination
from quillcast.llm.decontamination import contaminated, without_contaminated
from quillcast.llm.mixing import mix_sources, source_rates
from quillcast.llm.sharding import shard_rows
from quillcast.llm.token_files import PackedIds, WordEncoder, pack_ids, read_token_files, write_token_files

DOCS = "doc_id long, text string, source string, shard string, copy int"


def test_shards_are_even_gapless_and_reproducible(spark):
    docs = spark.createDataFrame([(i, None if i % 7 == 0 else "t", "a", "x", 1) for i in range(1003)]
                                 + [(None, None, None, None, None)] * 2, DOCS)
    rows = shard_rows(docs, ["doc_id", "text"], n_shards=16).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(v) for v in slots.values()]
    assert len(rows) == 1005 and len(slots) == 16 and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    again = shard_rows(docs.repartition(5), ["doc_id", "text"], n_shards=16).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert shard_rows(docs.limit(0), ["doc_id"]).count() == 0
    assert shard_rows(docs.limit(1), ["doc_id"]).count() == 1


def test_mix_repeats_by_target_rate(spark):
    docs = spark.createDataFrame([(i, f"t{i}", "big" if i < 3000 else None, "x", 1) for i in range(4000)], DOCS)
    rates = {r.source: r.rate for r in source_rates(docs, {"big": 1.0, None: 1.0}).collect()}
    assert rates["big"] == pytest.approx(2 / 3) and rates[None] == pytest.approx(2.0)
    rows = mix_sources(docs, {"big": 1.0, None: 1.0}).select("doc_id", "source", "copy").collect()
    by = Counter(r.source for r in rows)
    assert abs(by["big"] - 2000) < 200 and abs(by[None] - 2000) < 250
    times = Counter(r.doc_id for r in rows)
    zero = sum(times[i] == 0 for i in range(3000, 4000)) / 1000
    assert abs(zero - np.exp(-2)) < 0.05
    order = [r.doc_id for r in rows]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.1
    assert mix_sources(docs.limit(0)).count() == 0


def test_contaminated_documents_tolerate_substitutions(spark):
    item = "what is the tallest mountain on the northern coast of the old island and who climbed it first"
    words = item.split()
    changed = " ".join("other" if i in (4, 12) else w for i, w in enumerate(words))
    filler = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(1, f"{filler} {item} {filler}", "a", "x", 1), (2, f"{filler}. {changed}!", "a", "x", 1),
                                  (3, filler, "a", "x", 1), (4, None, "a", "x", 1), (5, "", None, "x", 1),
                                  (6, "what is the tallest mountain " + filler, "a", "x", 1), (None, item, "a", "x", 1),
                                  (None, filler, "a", "x", 1), (None, None, "a", "x", 1)], DOCS)
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_same for r in contaminated(docs, items).collect()}
    assert found[1, 7] == len(words) and found[2, 7] == len(words) - 2 and set(found) == {(1, 7), (2, 7)}
    clean = without_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert Counter(r.doc_id for r in clean.collect()) == {3: 1, 4: 1, 5: 1, 6: 1, None: 2}
    assert item not in {r.text for r in clean.collect()}
    assert contaminated(docs.limit(0), items).count() == 0 and contaminated(docs, items.limit(0)).count() == 0


def test_every_passage_with_half_its_words_in_place_is_found(spark, monkeypatch):
    """At every offset, for exact copies of short items and for every rate of substitutions up to a half."""
    r = random.Random(3)
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in (3, 5, 8, 9, 10, 15, 27, 38, 59)}
    docs, expected = [], {}
    for n, item in items.items():
        for rate in (0, 0.2, 0.35, 0.5) if n >= 15 else (0,):
            for offset in range(8):
                changed = set(r.sample(range(n), int(n * rate)))
                passage = ["other" if k in changed else w for k, w in enumerate(item)]
                expected[len(docs), n] = (offset, n - len(changed))
                docs.append((len(docs), " ".join([f"a{k}" for k in range(offset)] + passage + ["b"] * 9), "a", "x", 1))
    docs = spark.createDataFrame(docs, DOCS)
    items = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")

    def found():
        return {(r.doc_id, r.item_id): (r.doc_place, r.n_same) for r in contaminated(docs, items).collect()}

    assert found() == expected
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", 300)  # the items then come in several parts
    assert found() == expected


def test_short_items_are_found_at_any_place_and_equal_all_alignments(spark):
    r = random.Random(5)
    vocabulary = ["blue", "heron", "a", "of", "river", "stone", "it", "was", "evening"]
    items = [" ".join(r.choices(vocabulary, k=n)) for n in (1, 2, 2, 3, 4, 6, 7, 8, 12, 13, 20)]
    docs = [" ".join(r.choices([*vocabulary, "x", "y", "z"], k=r.randrange(1, 60))) for _ in range(60)] + ["I saw a blue heron there"]
    expected = set()
    for d, text in enumerate(docs):
        words = text.lower().split()
        for i, item in enumerate(x.split() for x in items):
            most = max(sum(0 <= at + k < len(words) and words[at + k] == w for k, w in enumerate(item))
                       for at in range(1 - len(item), len(words)))
            if 2 * most >= len(item):
                expected.add((d, i, most))
    got = contaminated(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_same) for r in got} == expected


@pytest.mark.parametrize("n", [0, 1, 7, 8, 255, 256, 257, 5000])
def test_packed_ids_round_trip_and_random_access(n):
    ids = np.random.default_rng(n).integers(0, 2 ** 32, n, dtype=np.uint64).astype(np.uint32) >> np.arange(n) % 33 % 32
    codes = PackedIds(pack_ids(ids))
    assert len(codes) == n and codes.all().tolist() == ids.tolist()
    assert [codes[i] for i in range(0, n, 13)] == ids[::13].tolist()


TEXTS = ["", None, "One word's here.", "a  b\n\nc \n d", " lead", "trail ", "tab\tand nbsp", "été ça 漢字 emoji 🙂 x",
         "the end <|endoftext|> of it", "x" * 5000, "l1\nl2 l3\nl4", "don't they're 123abc 4.5 a\x1cb", "same", "same"]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_word_cache_gives_the_tokenizers_ids():
    encoder = WordEncoder(tokenizer_path())
    texts = [t or "" for t in TEXTS] * 2
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == expected


def test_token_files_keep_order_and_ids(spark, tmp_run):
    docs = spark.createDataFrame([(100 - i, t, "a", "x", 1) for i, t in enumerate(TEXTS)] + [(None, "n", "a", "x", 1)], DOCS)
    write_token_files(docs.repartition(3), tokenizer_path(), f"{tmp_run}/ids")
    rows = sorted(read_token_files(spark, f"{tmp_run}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None] + sorted(100 - i for i in range(len(TEXTS)))
    encode = WordEncoder(tokenizer_path()).tokenizer.encode
    start = 0
    for r in rows:
        text = "n" if r.doc_id is None else TEXTS[100 - r.doc_id] or ""
        expected = encode(text, add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(expected), expected)
        start += len(expected)
