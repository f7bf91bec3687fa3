"""Vector operators against brute force, on small made-up vectors with odd rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tillwise.llm import vectors
from tillwise.llm.hard_negatives import hard_negatives
from tillwise.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, block string, score int"


def odd_vectors(seed=1, n=240, dims=11):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(dims)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = centres[rng.randrange(6)]
        rows.append((i, [c + rng.gauss(0, 0.1) for c in centre], rng.randrange(4), "clash", None))
    same = rows[3][1]
    rows += [(n + i, same, i % 4, None, None) for i in range(60)]  # a very common vector
    rows += [(1000, None, 1, None, 1), (1010, [None] * dims, 1, None, 1), (1020, [math.nan] * dims, 2, None, 1),
             (1030, [math.inf] + [0.0] * (dims - 1), 2, None, 1), (1040, [0.5, 0.25], 2, None, 1),
             (1050, [], 3, None, 1), (None, same, 3, None, 1), (1060, same, None, None, 1)]
    return rows + rows[:20]  # repeated rows


def plain(rows, labelled, dims=11):
    kept = {}
    for i, v, label, *_ in rows:
        if i is None or v is None or (labelled and label is None) or not all(
                x is not None and math.isfinite(x) for x in v):
            continue
        import numpy as np
        kept[i] = [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (dims - len(v)), label
    return kept


def ranked(kept, query, others):
    scores = [(sum(a * b for a, b in zip(kept[query][0], kept[i][0])), i) for i in others]
    return sorted(((s, i) for s, i in scores), key=lambda x: (-x[0], x[1]))


@pytest.fixture(params=[vectors.BLOCK_VALUES, 150], ids=["one block a task", "many blocks"])
def block_values(request, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VALUES", request.param)


def test_nearest_vectors_equal_brute_force(spark, block_values):
    rows = odd_vectors()
    kept = plain(rows, labelled=False)
    expected = {(q, r, i, s) for q in kept if q % 10 == 0
                for r, (s, i) in enumerate(ranked(kept, q, kept.keys() - {q})[:5], 1)}
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_hard_negatives_equal_brute_force(spark, block_values):
    rows = odd_vectors(2)
    kept = plain(rows, labelled=True)
    expected = set()
    for a in (i for i in kept if i % 10 == 0):
        label = kept[a][1]
        positives = ranked(kept, a, [i for i in kept if i != a and kept[i][1] == label])[:5]
        others = ranked(kept, a, [i for i in kept if kept[i][1] != label])
        for ps, p in positives:
            inside = [(s, i) for s, i in others if 30 * ps <= 100 * s <= 90 * ps]
            expected |= {(a, p, r, i, ps, s) for r, (s, i) in enumerate(inside[:10], 1)}
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(expected) > 500 and {tuple(r) for r in got} == expected


def test_few_or_no_vectors(spark):
    for n in (0, 1, 3):
        some = spark.createDataFrame(odd_vectors()[:n], SCHEMA)
        assert nearest_vectors(some, F.col("vec_id") % 2 == 0).count() == {0: 0, 1: 0, 3: 4}[n]
        assert hard_negatives(some, F.col("vec_id") % 2 == 0).count() <= 2
