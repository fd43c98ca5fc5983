import numpy as np
import pytest

from quillcast.llm import embeddings
from quillcast.llm.embeddings import link_vectors


def brute(ids, x, threshold):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= threshold
    np.fill_diagonal(links, False)
    component = np.array(ids)
    for _ in ids:
        component = np.minimum(component, np.where(links, component, max(ids)).min(axis=1))
    return {i: (int(n), int(c)) for i, n, c in zip(ids, links.sum(1), component)}


@pytest.mark.parametrize("block", [40, 2048])
def test_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 8))
    x = np.concatenate([r.normal(size=(60, 8)), *[c + r.normal(scale=0.15 * i / 6, size=(14, 8)) for i, c in enumerate(centres)]])
    x = x.astype(np.float32).astype(float)
    ids = r.permutation(len(x)).tolist()
    odd = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [1.0] * 7 + [None]), (1004, [float("nan")] * 8),
           (1005, [float("inf")] * 8), (1006, [1.0, 2.0]), (None, x[0].tolist())]
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in zip(ids, x)] + [(i, v, 1) for i, v in odd],
                                 "vec_id long, embedding array<float>, component_id int")
    got = {r.vec_id: r for r in link_vectors(rows, 0.9).collect()}
    assert len(got) == len(x) + len(odd)
    expected = brute(ids, x, 0.9)
    assert {i: (got[i].n_links, got[i].component_id) for i in ids} == expected
    assert all(got[i].kept == (got[i].component_id == i) for i in ids)
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert link_vectors(rows.limit(0)).count() == 0


def test_comparing_blocks_moves_no_vector(spark, monkeypatch, capsys):
    monkeypatch.setattr(embeddings, "BLOCK", 10)
    x = np.random.default_rng(2).normal(size=(200, 8))
    rows = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(x)], "id long, copies long, embedding array<double>")
    found = embeddings.link_distinct(rows, len(x), 0.9, float(np.sqrt(0.2)))
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
