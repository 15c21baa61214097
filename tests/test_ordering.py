"""Distributed positions, ranks and medians agree with a brute-force computation."""

import random
import statistics

from pyspark.sql import functions as F

from tradelens.operators.ordering import competition_rank, exact_median, positions


def skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds a third of the rows; values repeat so ties occur.
        g = "HOT" if i % 3 == 0 else f"G{rnd.randint(1, 40)}"
        rows.append((g, float(rnd.randint(0, 200)), i))
    rows.append((None, 5.0, n))
    return rows


def test_positions_are_a_permutation_in_order(spark):
    data = skewed_rows()
    df = spark.createDataFrame(data, "g string, v double, id long")
    got = positions(df, ["g"], [F.col("v").asc(), F.col("id").asc()], partitions=7).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["pos"], r["v"], r["id"]))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(len(items)))
        assert [(v, i) for _, v, i in items] == sorted((v, i) for _, v, i in items)


def test_competition_rank_matches_brute_force(spark):
    data = skewed_rows()
    df = spark.createDataFrame(data, "g string, v double, id long")
    got = {r["id"]: r["rank"] for r in competition_rank(df, ["g"], "v").collect()}
    for g, v, i in data:
        better = sum(1 for g2, v2, _ in data if g2 == g and v2 > v)
        assert got[i] == better + 1


def test_exact_median_matches_statistics(spark):
    data = skewed_rows()
    df = spark.createDataFrame(data, "g string, v double, id long")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v, _ in data:
        groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_global_positions_without_groups(spark):
    df = spark.createDataFrame([(x,) for x in [5, 3, 9, 1, 7]], "v int")
    got = sorted((r["pos"], r["v"]) for r in positions(df, [], [F.col("v").desc()]).collect())
    assert got == [(0, 9), (1, 7), (2, 5), (3, 3), (4, 1)]
