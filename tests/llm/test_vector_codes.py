"""Vector codes against a direct computation in plain whole numbers. The vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from aislelens.llm import vector_codes

COLUMNS = "vec_id bigint, embedding array<float>, label int, codes int"


def direct(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in np.float32(v).tolist()]) for i, v, *_ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v in kept] for p in range(parts)]
    books = [[list(x) for x in c[:entries]] for c in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for c, book in zip(cut, books):
            groups = {}
            for x in c:
                groups.setdefault(nearest(x, book)[1], []).append(x)
            for i, members in groups.items():
                book[i] = [sum(column) // len(members) for column in zip(*members)]
    found = [[nearest(c[n], book) for c, book in zip(cut, books)] for n in range(len(kept))]
    return {i: ([f[1] for f in fs], sum(f[0] for f in fs)) for (i, _), fs in zip(kept, found)}, books


@pytest.mark.parametrize("spread, scale", [(0.01, 1), (1.0, 1), (1.0, 20000)])
def test_codes_errors_and_codebooks_equal_a_direct_computation(spark, spread, scale):
    draw = random.Random(4)
    rows = [(i, [scale * round(draw.gauss(0, spread), 3) for _ in range(8)], i % 3, 7) for i in range(300)]
    rows += [(400 + i, rows[5][1], None, 7) for i in range(100)]
    rows += [(900, None, 1, 7), (901, [1.0, None] * 4, 1, 7), (902, [math.nan] * 8, 1, 7), (903, [math.inf] * 8, 1, 7)]
    expected, books = direct(rows, 4, 16, 3)
    coded, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows, COLUMNS), 4, 16, 3)
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == expected
    assert [b.tolist() for b in codebooks] == books


def test_odd_vectors_and_empty_tables(spark):
    rows = [(1, [0.5] * 6, None, 7), (1, [0.5] * 6, None, 7), (2, [1e30] * 6, 1, 7), (3, [0.5] * 5, 1, 7), (4, [], 1, 7)]
    table = spark.createDataFrame(rows, COLUMNS)
    got = vector_codes.compress_vectors(table)[0].orderBy("vec_id").collect()
    assert [(r.vec_id, r.error) for r in got] == [(1, 0), (1, 0), (2, 0)]
    assert vector_codes.compress_vectors(table.where("vec_id = 4"))[0].count() == 1
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0


def test_the_query_adds_label_errors_also_for_rows_without_label(spark, tmp_path):
    rows = [(i, [math.sin(i * j) for j in range(8)], [None, 1, 2][i % 3], 7) for i in range(600)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, _ = direct(rows, 4, 256, 4)
    got = vector_codes.compressed_embeddings(spark, str(tmp_path)).collect()
    assert {r.vec_id: r.code for r in got} == {i: "".join(f"{c:02x}" for c in codes) for i, (codes, _) in expected.items()}
    assert {r.label_error for r in got} == {sum(e for i, (_, e) in expected.items() if i % 3 == k) for k in range(3)}
    assert len(got) == 600 and len({r.codebooks_sha256 for r in got}) == 1
