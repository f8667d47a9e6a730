"""Hard negatives against comparing everything with everything."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import hard_negatives, vector_search

SCHEMA = "vec_id long, embedding array<double>, label long, row int, v string"


def plain(rows, low=30, high=90):
    """Anchors are the ids divisible by 10."""
    found = []
    whole = [(i, np.floor(np.array(v) * 256), label) for i, v, label in rows]
    for at, (anchor, vector, label) in enumerate(whole):
        if anchor % 10:
            continue
        scored = sorted((-int(v @ vector), i, other == label) for k, (i, v, other) in enumerate(whole) if k != at)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(s, i) for s, i, same in scored if not same and low * -score <= 100 * -s <= high * -score]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits[:10], 1)]
    return sorted(found)


def mined(spark, rows):
    df = spark.createDataFrame([(i, v, label, 1, "x") for i, v, label in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.mine(df, F.col("vec_id") % 10 == 0).collect()))


def clustered(seed, n, width=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    return [(i, (centres[i % 5] + rng.normal(0, 0.4, width)).tolist(), int(rng.integers(3))) for i in range(n)]


def test_mined_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PIECE_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 12)
    rows = clustered(1, 400)
    assert mined(spark, rows) == plain(rows)


def test_equal_vectors_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PIECE_ROWS", 10)
    same = [(i, [1.0, 0.5], i % 2) for i in range(40)]
    rows = [*same, (10, [0.9, 0.1], 0), (41, [0.5, 0.2], 1), (42, [0.6, 0.2], 1), (43, [-1.0, 0.0], 0)]
    assert mined(spark, rows) == plain(rows)


def test_rows_that_take_no_part(spark):
    good = clustered(2, 40)
    bad = [(50, None, 1), (60, [float("nan")] * 6, 1), (70, [None] + [1.0] * 5, 1), (80, [float("inf")] * 6, 0), (90, [1.0] * 6, None),
           (None, [1.0] * 6, 1), (100, [], 1)]
    assert mined(spark, good + bad) == plain(good)
    assert mined(spark, bad) == mined(spark, []) == []
    with pytest.raises(ValueError, match="components"):
        mined(spark, [*good, (51, [1.0], 1)])


def test_far_subtrees_are_left_out():
    """Two clusters far apart: the ring around a question in one of them doesn't reach the other."""
    rng = np.random.default_rng(3)
    v = np.floor(np.concatenate([rng.normal(0, 3, (400, 4)), rng.normal(0, 3, (400, 4)) + 5000]))
    n = np.arange(800)
    tree = hard_negatives.HyperplaneTree(vector_search.Vectors(n, n, np.zeros(800, dtype=int), v))
    one = np.zeros(1, dtype=int)
    asked = vector_search.Questions(one, one + 790, one, one, np.array([-np.inf]), np.array([np.inf]), v[790:791])
    seen, best = [], vector_search.Best(asked, 3)
    score = best.score
    best.score = lambda which, given, members: (seen.extend(members), score(which, given, members))
    best.low = np.array([v[790] @ v[790] * 0.9])
    tree(best)
    assert 0 < len(seen) <= 400 and min(seen) >= 400
    assert best.found[2].tolist() == sorted(set(range(800)) - {790}, key=lambda i: (-(v[i] @ v[790]), i))[:3]
