"""The pivot index against scores of all pairs."""

import math
import random

import pytest

from heliodesk.llm import pivot_search
from heliodesk.llm.pivot_search import nearest, whole_vectors


@pytest.mark.parametrize("ring, at_once", [(256, 4096), (4, 7)])
def test_best_matches_with_ties_copies_and_unusable_vectors(spark, monkeypatch, ring, at_once):
    monkeypatch.setattr(pivot_search, "RING", ring)
    monkeypatch.setattr(pivot_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(pivot_search, "SAMPLE", 40)
    monkeypatch.setattr(pivot_search, "PIVOTS", 6)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 3, 0.3) for _ in range(5)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(20)] + [(400, None), (401, [1.0, None]), (402, [math.nan] * 5), (403, [math.inf] * 5), (404, [2.0]), (405, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = whole_vectors(table, "vec_id", "embedding").cache()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in nearest(vectors, vectors.where("id % 10 = 0"), 5).collect()} == want


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "id long, vector array<long>")
    assert [tuple(r) for r in nearest(two, two.where("id = 0"), 5).collect()] == [(0, 1, 1, 11)]
    assert nearest(two.where("id < 0"), two, 5).collect() == []
