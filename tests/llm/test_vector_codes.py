"""Vector codes against plain Python integers."""

import hashlib
import math

import numpy as np

from almanac.llm import vector_codes


def _plain(rows):
    """The same codes with loops over Python integers."""
    kept = [(i, [math.floor(x * 1024) for x in v], label) for i, v, label in rows
            if v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    parts = {i: [v[k:k + 2] for k in range(0, 8, 2)] for i, v, _ in kept}
    books = [[parts[i][p] for i in sorted(parts)[:256]] for p in range(4)]

    def nearest(part, book):
        far = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return far.index(min(far)), min(far)

    for _ in range(4):
        for p, book in enumerate(books):
            own = {}
            for v in parts.values():
                own.setdefault(nearest(v[p], book)[0], []).append(v[p])
            for k, members in own.items():
                book[k] = [sum(column) // len(members) for column in zip(*members)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = {i: [nearest(v[p], books[p]) for p in range(4)] for i, v in parts.items()}
    errors = {i: sum(e for _, e in f) for i, f in found.items()}
    labels = {i: label for i, _, label in kept}
    return {i: ("".join(f"{k:02x}" for k, _ in found[i]), errors[i],
                sum(e for j, e in errors.items() if labels[j] == labels[i]), digest) for i in found}


def _frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "vec_id long, embedding array<double>, label int, code string, total int")


def test_codes_equal_plain_integers(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.standard_normal(8) * (300 if i % 50 == 0 else 1)).tolist(), i % 3 if i % 7 else None)
            for i in range(400)]
    rows[5] = (5, rows[4][1], 1)
    rows += [(900, None, 1), (901, [0.5] * 7 + [None], 1), (902, [float("nan")] * 8, 1),
             (903, [float("inf")] + [0.0] * 7, 2), (904, [0.0] * 8, 2), (905, [1.0], 2), (906, [], 2)]
    found = vector_codes.compress_vectors(_frame(spark, rows).repartition(7)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == _plain(rows)
    assert len(found) == 401


def test_no_and_few_vectors(spark):
    assert vector_codes.compress_vectors(_frame(spark, [(1, None, 1)])).count() == 0
    assert vector_codes.compress_vectors(_frame(spark, []).where("false")).count() == 0
    few = [(i, [float(i)] * 8, 0) for i in range(3)]
    found = vector_codes.compress_vectors(_frame(spark, few)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == _plain(few)


def test_products_are_exact_for_large_numbers():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2 ** 29, 2 ** 29, (2, 20, 6))
    assert vector_codes.exact_products(a, b).tolist() == [
        [sum(x * y for x, y in zip(u, v)) for v in b.tolist()] for u in a.tolist()]
