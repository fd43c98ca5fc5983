import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from quillcast.llm.byte_pairs import SPLIT_PATTERN, BytePairs, decoded, encoded, round_trip

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(RANKS)


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_equals_the_library_on_random_texts(pairs, library):
    chance = random.Random(4)
    for alphabet in ("ab", "a", " \n\t", "é中文字 ab", "abcdefghij 12.,", "!?-= ", "\x1c\x85   x", "🙂👍🏽z"):
        texts = ["".join(chance.choices(alphabet, k=n)) for n in (0, 1, 2, 7, 100, 127, 128, 129, 600) for _ in range(5)]
        got = pairs.encode(texts)
        assert [ids(g) for g in got] == [library.encode_ordinary(t) for t in texts]
        assert [pairs.decode(g) for g in got] == [t.encode() for t in texts]


def test_one_very_long_piece(pairs, library):
    text = "".join(random.Random(5).choices("abcdefgh", k=50_000))
    assert ids(pairs.encode([text])[0]) == library.encode_ordinary(text)


def test_odd_rows(spark, library):
    texts = [None, "", "the end", "the end", "line\n\n  two", "it's <|endoftext|> 12345"]
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(texts)]
    got = round_trip(spark.createDataFrame(rows, "doc_id long, text string, ids string"), RANKS).collect()
    want = []
    for i, text, _ in rows:
        tokens = library.encode_ordinary(text or "")
        want.append((i, len(tokens), hashlib.sha256(np.array(tokens, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert round_trip(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


def test_ids_and_bytes_as_columns(spark, library):
    df = spark.createDataFrame([("two words",), ("",), (None,)], "text string").select("text", encoded("text", RANKS).alias("ids"))
    got = df.select("text", "ids", decoded("ids", RANKS).alias("bytes")).collect()
    assert [(ids(r.ids), bytes(r.bytes)) for r in got] == [
        (library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in got]
