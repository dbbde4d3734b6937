"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from almanac.llm import small_world, vector_groups


def _rows(n=500, size=16):
    """Random vectors with near copies, a large group, exact and scaled copies, and odd rows."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((n, size))
    for i in range(1, n, 3):
        x[i] = x[rng.integers(i)] + 0.2 * rng.standard_normal(size)
    x[100:200] = x[5] + 0.15 * rng.standard_normal((100, size))
    x[200:220], x[220] = x[7], 3 * x[7]
    rows = [(i, v.tolist(), i % 2 if i % 11 else None) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * size, 1), (902, [float("nan")] * size, 1), (903, [None] * size, 1),
             (904, [float("inf")] * size, 1), (905, [1.0], 1), (906, [], 0)]
    return rows + [rows[3], rows[3]]


def _all_pairs(rows):
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:500] if label is not None}
    links = {i: {j for j in good if j != i and good[i][1] == good[j][1] and good[i][0] @ good[j][0] >= 0.93}
             if i in good else set() for i, *_ in rows}
    root = {}
    for i in sorted(links):
        waiting = [i]
        while waiting:
            j = waiting.pop()
            if j not in root:
                root[j] = i
                waiting += links[j]
    return sorted((i, len(links[i]), root[i], root[i] == i) for i, *_ in rows)


@pytest.mark.parametrize("shard", [4096, 60])
def test_groups_equal_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_groups, "SHARD_VECTORS", shard)
    rows = _rows()
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                  "vec_id long, embedding array<double>, label int, id int, links int")
    assert sorted(map(tuple, vector_groups.near_duplicate_groups(frame).collect())) == _all_pairs(rows)


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in vector_groups.near_duplicate_groups(frame).collect()] == [(1, 0, 1, True)]
    assert vector_groups.near_duplicate_groups(frame.where("false")).count() == 0


def test_audit_widens_beams(monkeypatch):
    """Without the widening, beams of one vector miss most links of a sparse graph."""
    rng = np.random.default_rng(2)
    x = rng.standard_normal((1500, 24))
    x[750:] = x[:750] + 0.25 * rng.standard_normal((750, 24))
    x = rng.permutation(x / np.linalg.norm(x, axis=1, keepdims=True))
    true = x @ x.T >= 0.93
    monkeypatch.setattr(vector_groups, "FIRST_WIDTH", 1)
    monkeypatch.setattr(vector_groups, "AUDITED", 400)
    found = vector_groups._links(x, x, small_world.build_graph(x.astype(np.float32)), 0.93)
    assert not (found & ~true).any()
    assert (found & true).sum() >= 0.95 * true.sum()
