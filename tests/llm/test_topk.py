import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from showroom.llm.topk import search, top_inner_products


def by_hand(ids, vectors, asked, k=5):
    return {(q, rank, i, s) for q in asked for rank, (s, i) in enumerate(sorted(
        ((-int(vectors[ids.index(q)] @ v), i) for i, v in zip(ids, vectors) if i != q))[:k], 1) for s in [-s]}


def test_search_matches_brute_force():
    random = np.random.default_rng(2)
    centres = random.integers(-200, 200, (12, 8))
    points = centres[random.integers(0, 12, 900)] + random.integers(-9, 10, (900, 8))
    points[100:140] = points[100]  # ties
    ids = np.arange(900)
    query, found, score = search(points[::7], ids[::7], points, ids, 5)
    got = {(q, i, s) for q, i, s in zip(query.tolist(), found.tolist(), score.tolist())}
    assert got == {(q, i, s) for q, _, i, s in by_hand(ids.tolist(), points, ids[::7].tolist())}


def assert_exact(points, ids, asked, k=5):
    """``asked`` are places of the queries among the points."""
    query, found, score = search(points[asked], ids[asked], points, ids, k)
    numbers = np.array([[int(x) for x in row] for row in points], object)
    fit = lambda s: min(max(s, -2**63), 2**63 - 1)
    expected = {(int(ids[q]), i, s) for q in asked for s, i in [(-a, b) for a, b in sorted(
        (-fit(numbers[q] @ v), int(i)) for i, v in zip(ids, numbers) if i != ids[q])[:k]]}
    assert {(int(q), int(i), int(s)) for q, i, s in zip(query, found, score)} == expected and len(query) == len(expected)


@pytest.mark.parametrize("size", [1, 10**4, 2**26, 2**30, 2**40, 2**62])
def test_negative_equal_and_very_large_scores(size):
    random = np.random.default_rng(size % 1000)
    opposite = np.full((210, 1), -size)  # one query against equal points of negative score
    opposite[-1] = size
    assert_exact(opposite, np.arange(210)[::-1].copy(), [209])
    points = random.integers(-3, 4, (260, 4)) * size // 3 + random.integers(-1, 2, (260, 4))
    assert_exact(points, random.permutation(260), list(range(0, 260, 13)))


def test_huge_components_take_part(spark):
    table = spark.createDataFrame([(0, [1e300, 0.0]), (1, [600000.0, 1.0]), (2, [-1e300, 1.0]), (3, [0.0, 2.0])], "vec_id long, embedding array<double>")
    found = [tuple(r) for r in top_inner_products(table, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 2**63 - 1), (0, 2, 3, 0), (0, 3, 2, -2**63)]


def test_odd_vectors(spark):
    random = np.random.default_rng(4)
    rows = [(i, [float(x) for x in random.normal(size=4)]) for i in range(300)]
    bad = [(None, [1.0] * 4), (900, None), (901, [math.nan, 1.0, 1.0, 1.0]), (902, [None, 1.0, 1.0, 1.0]), (903, [math.inf] * 4)]
    table = spark.createDataFrame([(*r, 1) for r in rows + rows[:50] + bad + [(950, [1.0, 2.0])]], "vec_id long, embedding array<float>, score int")
    found = top_inner_products(table, F.col("vec_id") % 50 == 0, candidates=70, queries=3)
    scaled = np.array([[math.floor(256 * float(np.float32(x))) for x in v] for _, v in rows])
    assert {tuple(r) for r in found.collect()} == {
        (q, rank, i, s) for q, rank, i, s in by_hand(list(range(300)), scaled, range(0, 300, 50))}
    assert top_inner_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
