"""Vector codes against plain integer arithmetic. All vectors are made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from riskloom.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int, code string, _label int, slot long"


def test_products_of_wide_integers_are_exact():
    rng = np.random.default_rng(1)
    for top in (3, 1 << 12, 1 << 24, 1 << 29):
        left, right = rng.integers(-top, top, (3, 20, 7)), rng.integers(-top, top, (3, 7, 9))
        want = np.array([(a.astype(object) @ b.astype(object)).tolist() for a, b in zip(left, right)])
        assert np.array_equal(V.exact_products(left, right), want)


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by Python integers, one part and entry at a time."""
    sound = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    kept = sorted((r for r in rows if sound(r[1])), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    kept = [r for r in kept if len(r[1]) == len(kept[0][1])]
    width = -(-len(kept[0][1]) // parts)
    cut = [[[math.floor(float(np.float32(x)) * 256) for x in r[1]] for _ in [0]][0] for r in kept]
    cut = [v + [0] * (parts * width - len(v)) for v in cut]
    part = lambda v, p: v[p * width : (p + 1) * width]
    books = [[part(v, p) for v in cut[:entries]] for p in range(parts)]
    near = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut:
                members.setdefault(near(part(v, p), book)[1], []).append(part(v, p))
            for i, group in members.items():
                book[i] = [sum(c) // len(group) for c in zip(*group)]
    found = [[near(part(v, p), book) for p, book in enumerate(books)] for v in cut]
    out = [(r[0], r[2], "".join(f"{i:02x}" for _, i in f), sum(e for e, _ in f)) for r, f in zip(kept, found)]
    return out, hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()


@pytest.mark.parametrize("length,size", [(8, 1.0), (10, 900.0)])
def test_codes_of_odd_vectors_equal_plain_arithmetic(spark, length, size):
    rng = np.random.default_rng(length)
    vector = lambda: [float(x) for x in np.float32(rng.normal(0, size, length))]
    rows = [(i, vector(), [None, 1, 1, 2][i % 4], "x", 5, 6) for i in range(150)]
    rows += [*rows[3:9], (4, vector(), 2, "x", 5, 6), (None, vector(), None, "x", 5, 6), (0, [0.5] * length, 1, "x", 5, 6)]
    bad = [None, [], [None] * length, [math.nan] * length, [1.0] * (length - 1) + [math.inf], [1.0] * (length + 1)]
    rows += [(200 + i, v, 1, "x", 5, 6) for i, v in enumerate(bad)] + [(-1, None, 1, "x", 5, 6)]
    codes, books = V.compressed_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=16)
    want, digest = plain_codes([r[:3] for r in rows], 4, 16, 2)
    assert sorted(map(tuple, codes.collect()), key=str) == sorted(want, key=str)
    assert V.codebooks_digest(books) == digest


def test_huge_components_and_few_vectors(spark):
    rows = [(1, [3e38, -3e38, 0.0, 1.0], 1), (2, [1.0, 1.0, 1.0, 1.0], 1)]
    codes, _ = V.compressed_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), parts=2)
    assert [(r["vec_id"], r["code"], r["error"]) for r in codes.orderBy("vec_id").collect()] == [(1, "0000", 0), (2, "0101", 0)]


def test_query_sums_errors_of_equal_labels(spark, tmp_path):
    rows = [(i, [i / 7.0] * 16, [None, 1, 2][i % 3]) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r["vec_id"]: r for r in V.vector_codes(spark, str(tmp_path)).collect()}
    for rest in range(3):
        same = [r for i, r in got.items() if i % 3 == rest]
        assert {r["label_error"] for r in same} == {sum(r["error"] for r in same)}
    table.filter("false").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert V.vector_codes(spark, f"{tmp_path}/none").count() == 0
