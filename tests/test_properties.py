"""Laws that hold for any input: row counts, prefixes, sum decompositions, partition independence."""

import math

from pyspark.sql import functions as F

from tradelens.functions.missing import clean_lines
from tradelens.operators import enrich, metrics, rankings, trends
from tradelens.sources.tables import lines


def test_facts_keep_every_line(spark, odd_dir):
    src = lines(spark, odd_dir)
    assert enrich.fact_table(src).count() == src.count()
    assert enrich.enrich_lines(src).count() == src.count()


def test_top_k_is_a_prefix_of_a_longer_cut(spark, odd_dir):
    src = lines(spark, odd_dir)
    short = [tuple(r) for r in rankings.top_importers(src, 10).orderBy("rank").collect()]
    long = [tuple(r) for r in rankings.top_importers(src, 25).orderBy("rank").collect()]
    assert long[:10] == short


def test_group_sums_plus_missing_keys_equal_the_total(spark, odd_dir):
    src = lines(spark, odd_dir)
    total = metrics.grand_totals(src).first()["total_fob_usd"]
    shares = rankings.value_share_by_dimension(src).where(F.col("dimension") == "origin_country")
    grouped = shares.agg(F.sum("value")).first()[0]
    missing = clean_lines(src).where(F.col("origin_country").isNull()).agg(
        F.coalesce(F.sum("fob_usd"), F.lit(0.0))).first()[0]
    assert math.isclose(grouped + missing, total, rel_tol=1e-9, abs_tol=0.01)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    src = lines(spark, odd_dir)

    def run(parts, shuffle):
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle))
        try:
            data = src.repartition(parts)
            return (sorted(tuple(r) for r in metrics.monthly_trend(data).collect()),
                    sorted(tuple(r) for r in trends.importer_rank_by_year(data).select(
                        "year", "importer", "rank").collect()),
                    [tuple(r) for r in rankings.top_products(data).orderBy("rank").select(
                        "product", "category", "ops", "rank").collect()])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    a, b = run(1, 2), run(7, 16)
    assert a[1] == b[1] and a[2] == b[2]
    assert len(a[0]) == len(b[0])
    for x, y in zip(a[0], b[0]):
        assert x[:3] == y[:3] and x[4] == y[4] and x[6] == y[6]
        assert math.isclose(x[3], y[3], rel_tol=1e-9, abs_tol=1e-6)
