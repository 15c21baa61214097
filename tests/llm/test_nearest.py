import math
import random

from tradelens.llm import nearest


def brute_force(rows, every, k):
    vectors = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            scaled = [math.floor(1024 * x) for x in vector]
            vectors[vec_id] = min(vectors.get(vec_id, scaled), scaled)
    found = set()
    for query in (q for q in vectors if q % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], vector)), vec_id) for vec_id, vector in vectors.items()
                        if vec_id != query and len(vector) == len(vectors[query]))
        found |= {(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)}
    return found


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, [rng.randint(-4, 4) / 256 for _ in range(3)]) for i in range(900)]
    rows += [(1000 + i, [0.5, 0.5, -0.5]) for i in range(300)]  # many equal vectors
    rows += [(5000, None), (5100, [1.0, None, 2.0]), (5200, [math.nan, 1.0, 1.0]), (5250, [math.inf, 1.0, 1.0]), (5300, [1.0, 2.0]),
             (5301, [1.0, -2.0]), (None, [1.0, 1.0, 1.0]), (0, [9.0, 9.0, 9.0]), (5400, [])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id bigint, embedding array<double>, shard int, width int")
    vectors = nearest.scaled_vectors(table)
    found = nearest.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), 10, shard_rows=200, block_rows=4)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 100, 10)


def test_tree_bounds_hold_and_search_is_exact():
    import numpy as np

    rng = np.random.default_rng(1)
    tree = nearest.BoxTree.load(nearest.BoxTree(np.arange(2000), rng.integers(-50, 50, (2000, 8)).astype(np.int64)).save())
    query = rng.integers(-50, 50, 8)
    bounds = tree.bounds(query)
    for (start, end, _, _), bound in zip(tree.nodes, bounds):
        assert (tree.vectors[start:end] @ query).max() <= bound
    expected = sorted(zip((-(tree.vectors @ query)).tolist(), tree.ids.tolist()))[:5]
    assert tree.search(-1, query, 5, None, None) == [(-s, i) for s, i in expected]
    assert tree.search(-1, query, 5, -expected[2][0], expected[2][1]) == [(-s, i) for s, i in expected[:2]]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in nearest.nearest_vectors(table).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert nearest.nearest_vectors(table.where("false")).count() == 0


def test_large_components_take_part_and_rank_exactly(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([1.0, -3.5, 70_000.0, 2.0 ** 40 + rng.randint(0, 9), -(2.0 ** 46)]) for _ in range(3)]) for i in range(600)]
    rows += [(600 + i, [2.0 ** 44, 2.0 ** 44, i / 1024]) for i in range(60)]  # scores beyond 64 bits that differ in their last digits
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    vectors = nearest.scaled_vectors(table)
    found = nearest.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), 10, shard_rows=100).collect()
    expected = {(q, rank, i, max(min(score, 2 ** 63 - 1), 1 - 2 ** 63)) for q, rank, i, score in brute_force(rows, 100, 10)}
    assert {tuple(r) for r in found} == expected
