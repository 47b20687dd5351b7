"""Vector codes against Lloyd's algorithm with every distance computed."""

import numpy as np
import pytest

from tarmac.llm import vector_codes


def _nearest(points, entries):
    return ((points[:, None] - entries) ** 2).sum(2)


@pytest.mark.parametrize("spread", [1, 40, 100_000, 2**26])
def test_assignment_equals_every_distance(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread + 1, (700, 3))
    entries = np.concatenate([points[:60], points[:5]])  # repeated entries: the first one counts
    nearest, sums, counts, _ = vector_codes.assign(points, entries)
    expected = _nearest(points, entries).argmin(1)
    assert (nearest == expected).all()
    assert (counts == np.bincount(expected, minlength=65)).all()
    assert all((sums[i] == points[expected == i].sum(0)).all() for i in range(65))


def test_nodes_far_from_an_entry_are_not_compared_with_it():
    rng = np.random.default_rng(5)
    centres = rng.integers(-100_000, 100_000, (50, 4))
    points = centres[rng.integers(0, 50, 5000)] + rng.integers(-5, 6, (5000, 4))
    nearest, _, _, compared = vector_codes.assign(points, centres)
    assert (nearest == _nearest(points, centres).argmin(1)).all()
    assert compared < 0.2 * 5000 * 50


def _plain(vectors, parts, entries, rounds):
    books = [part[:entries].copy() for part in np.split(vectors, parts, 1)]
    for part, book in zip(np.split(vectors, parts, 1), books):
        for _ in range(rounds):
            to = _nearest(part, book).argmin(1)
            for e in set(to.tolist()):
                book[e] = part[to == e].sum(0) // (to == e).sum()
    to = [_nearest(part, book).argmin(1) for part, book in zip(np.split(vectors, parts, 1), books)]
    error = sum(((part - book[t]) ** 2).sum(1) for part, book, t in zip(np.split(vectors, parts, 1), books, to))
    return ["".join(f"{t[i]:02x}" for t in to) for i in range(len(vectors))], error, np.array(books)


def test_codes_and_codebooks(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[100:140] = vectors[0]
    labels = [None if i % 7 == 0 else i % 3 for i in range(300)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None] * 4, 1), (903, [float("nan")] * 8, 1), (904, [float("inf")] * 8, None)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame([*reversed(rows), *(r for r in odd if r[0] != 901)], "vec_id long, embedding array<float>, label int").selectExpr("*", "'kept' as error", "'kept too' as place")
    codes, books = vector_codes.encode(table, parts=4, entries=16, rounds=3)
    code, error, expected = _plain(np.floor(vectors.astype(float) * 1024).astype(np.int64), 4, 16, 3)
    assert (books == expected).all()
    by_label = {k: int(sum(e for e, label in zip(error, labels) if label == k)) for k in set(labels)}
    got = sorted((r.vec_id, r.code, r.error, r.label_error, r.place) for r in codes.collect())
    assert got == [(i, code[i], int(error[i]), by_label[labels[i]], "kept too") for i in range(300)]


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    few = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0], None), (2, [1e30, -1e30, 0.0, 0.0], None), (3, None, 1)], schema)
    assert [(r.vec_id, r.code, r.label_error) for r in vector_codes.encode(few)[0].orderBy("vec_id").collect()] == [(1, "00000000", 0), (2, "01010101", 0)]
    codes, books = vector_codes.encode(few.limit(0))
    assert codes.count() == 0 and not books.size
    assert vector_codes.encode(spark.createDataFrame([(1, [], None)], schema))[0].collect()[0].code == "00000000"
