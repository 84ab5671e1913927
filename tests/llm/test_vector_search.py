"""Top-k search against scores of all pairs."""

import math
import random

from pyspark.sql import functions as F

from vigil.llm import vector_search
from vigil.llm.vector_search import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, vector string, rank int"


def vectors():
    """Random vectors with copies, ties, a short one, outliers, and some that take no part."""
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 400)] + [(i, [0.0] * 8) for i in range(400, 420)]
    rows += [(500, [0.5, 0.25]), (510, [900.0] + [0.0] * 7), (520, None), (530, [1.0, None]), (540, [math.nan] * 8), (550, [math.inf] * 8),
             (560, []), rows[3], rows[10]]
    return rows


def plain_top(rows, k):
    from numpy import float32

    whole = {i: tuple(math.floor(1024 * float(float32(x))) for x in e) for i, e in rows
             if e is not None and all(x is not None and math.isfinite(x) for x in e)}
    found = []
    for q in whole:
        if q % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
            found += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(found)


def test_results_are_those_of_all_pairs(spark, monkeypatch):
    rows = vectors()
    table = spark.createDataFrame([(i, e, "x", 0) for i, e in rows], SCHEMA)
    for block_rows in (4096, 50):
        monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
        found = exact_top_k(table, F.col("vec_id") % 10 == 0, k=7)
        assert sorted(map(tuple, found.collect())) == plain_top(rows, 7)


def test_few_or_no_vectors(spark):
    def search(rows):
        table = spark.createDataFrame([(i, e, "x", 0) for i, e in rows], SCHEMA)
        return sorted(map(tuple, exact_top_k(table, F.col("vec_id") % 10 == 0).collect()))

    assert search([]) == []
    assert search([(0, [1.0])]) == []
    assert search([(0, [1.0]), (1, [0.5]), (2, [-1.0])]) == [(0, 1, 1, 1024 * 512), (0, 2, 2, -1024 * 1024)]
