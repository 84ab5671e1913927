"""Hard negatives against scores of all pairs."""

import math
import random

from numpy import float32
from pyspark.sql import functions as F

from vigil.llm import hard_negatives as module
from vigil.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, rank int"


def vectors():
    """Random vectors with a large group of copies, ties, a short one, outliers, and some that take no part."""
    rng = random.Random(4)
    rows = [(i, [abs(rng.gauss(0.3, 0.3)) for _ in range(20)], rng.randrange(4)) for i in range(300)]
    rows += [(i, rows[5][1], i % 2) for i in range(300, 450)] + [(i, [0.0] * 20, 1) for i in range(450, 470)]
    rows += [(500, [0.5, 0.25], 1), (510, [90.0] + [0.0] * 19, 2), (520, None, 1), (530, [1.0, None], 1), (540, [math.nan] * 20, 1),
             (550, [math.inf] * 20, 1), (560, [], 3), (570, [1.0] * 20, None), (580, [-1.0] * 20, 0), (None, [1.0] * 20, 0)]
    return [*rows, rows[3], rows[10], (20, rows[7][1], 3)]


def plain_negatives(rows):
    whole = {(i, label, tuple(math.floor(256 * float(float32(x))) for x in e)) for i, e, label in rows
             if None not in (i, e, label) and all(x is not None and math.isfinite(x) for x in e)}
    found = []
    for anchor, label, query in whole:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, vector)), i, other) for i, other, vector in whole)
        for top, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            inside = [s for s in scored if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top]
            found += [(anchor, positive, rank, negative, -top, -score) for rank, (score, negative, _) in enumerate(inside[:5], 1)]
    return sorted(found)


def mined(spark, rows):
    table = spark.createDataFrame([(i, e, label, "x", 0) for i, e, label in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))


def test_results_are_those_of_all_pairs(spark, monkeypatch):
    expected = plain_negatives(vectors())
    for cells in (1 << 20, 600):  # the second in blocks of 30 rows and anchors
        monkeypatch.setattr(module, "CELLS", cells)
        assert mined(spark, vectors()) == expected


def test_few_or_no_vectors(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 2)]) == []
    assert mined(spark, [(0, [], 1), (1, [], 1), (2, [], 2)]) == []
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2), (3, [0.5], 2), (4, [2.0], 2)]) == [(0, 1, 1, 2, 65536, 58880)]
