"""Which combinations of dimensions account for a year's change in import value.

There are countless combinations of country, office, category and importer, and
few matter. What a combination can explain is bounded by the value that rises or
falls within it, and no combination inside another one exceeds the other's bound.
The search uses this level by level: single members whose bound is too small are
taken out first, wherever they occur. What is left of the lines adds up to a
table whose size depends on the share asked for, not on the number of lines, and
only there are members combined.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.measures import value_sum, with_year_category
from tradelens.operators.oracle_sql import LINES_CTE
from tradelens.session import stored

#: Dimensions that a combination can fix, and the line columns they come from.
DIMENSIONS = {"country": "origin_country", "office": "customs_office", "category": "category", "importer": "importer"}
#: Bounds are compared with a little room, as sums of doubles depend on their order.
ROOM = 1 - 1e-9


def _movements(lines: DataFrame) -> DataFrame:
    """Every line once as part of its year and once as part of the year before the next, with that comparison's base."""
    rows = with_year_category(lines).where(F.col("year").isNotNull()).select(
        "year", F.coalesce("fob_usd", F.lit(0.0)).alias("v"), *[F.col(c).alias(name) for name, c in DIMENSIONS.items()])
    totals = rows.groupBy("year").agg(value_sum("v").alias("total"))
    # One row per year.
    compared = stored(totals.select("year").join(totals.select((F.col("year") + 1).alias("year"), F.col("total").alias("base")), "year").where(
        "base > 0"), "compared-years")
    sides = F.array(F.struct(F.col("year").alias("at"), F.col("v").alias("value"), F.lit(0.0).alias("prev_value")),
                    F.struct((F.col("year") + 1).alias("at"), F.lit(0.0).alias("value"), F.col("v").alias("prev_value")))
    return rows.select(*DIMENSIONS, F.explode(sides).alias("side")).select(F.col("side.at").alias("year"), *DIMENSIONS, "side.value", "side.prev_value").join(
        compared, "year")


def _promising(moved: DataFrame, least_share: float) -> DataFrame:
    """Members whose rising or falling value could reach the share, one row per year, dimension and member."""
    members = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("member")) for name in DIMENSIONS])
    change = F.col("value") - F.col("prev_value")
    bounds = moved.select("year", "base", change.alias("change"), F.explode(members).alias("m")).where("m.member is not null").groupBy(
        "year", "base", "m.dimension", "m.member").agg(
        F.sum(F.greatest("change", F.lit(0.0))).alias("up"), F.sum(F.greatest(-F.col("change"), F.lit(0.0))).alias("down"))
    return stored(bounds.where(F.greatest("up", "down") * 100 >= F.col("base") * (least_share * ROOM)).select(
        "year", "dimension", "member"), "promising-members")


def change_explanation(lines: DataFrame, least_share: float = 2.0) -> DataFrame:
    """Combinations of one to four dimensions that hold a year's change of ``least_share`` percent or more.

    The share is of the year before's total value. Dimensions that a combination
    leaves open are null, and rows missing a fixed one don't count. Of
    combinations that cover the same rows only the one that fixes most is given.
    """
    moved = _movements(lines)
    promising = _promising(moved, least_share)
    for name in DIMENSIONS:
        keep = promising.where(F.col("dimension") == name).select(F.col("year").alias("of"), F.col("member").alias("kept"))
        moved = moved.join(keep, (F.col("year") == F.col("of")) & (F.col(name) == F.col("kept")), "left").withColumn(name, F.col("kept")).drop("of", "kept")
    left = moved.groupBy("year", "base", *DIMENSIONS).agg(
        F.sum("value").alias("value"), F.sum("prev_value").alias("prev_value"), F.count(F.lit(1)).alias("rows"))

    fixed = [F.struct(*[(F.col(name) if f else F.lit(None).cast("string")).alias(name) for name, f in zip(DIMENSIONS, choice)],
                      F.array(*[F.lit(f) for f in choice]).alias("fixed")) for choice in product((False, True), repeat=len(DIMENSIONS)) if any(choice)]
    complete = F.lit(True)
    for i, name in enumerate(DIMENSIONS):
        complete &= ~F.col("c.fixed")[i] | F.col(name).isNotNull()
    combined = left.withColumn("c", F.explode(F.array(*fixed))).where(complete).groupBy("year", "base", "c").agg(
        F.sum("value").alias("value"), F.sum("prev_value").alias("prev_value"), F.sum("rows").alias("rows"),
        # An open dimension with one member on all rows could be fixed as well.
        *[((F.min(name) == F.max(name)) & (F.sum(F.when(F.col(name).isNotNull(), F.col("rows"))) == F.sum("rows"))).alias(f"one_{name}") for name in DIMENSIONS])
    widest = F.lit(True)
    for i, name in enumerate(DIMENSIONS):
        widest &= F.col("c.fixed")[i] | ~F.coalesce(f"one_{name}", F.lit(False))
    change = F.col("value") - F.col("prev_value")
    return combined.where(widest).select(F.col("year").cast("int").alias("year"), *[F.col(f"c.{name}").alias(name) for name in DIMENSIONS],
                                         "value", "prev_value", change.alias("change"), (change / F.col("base") * 100).alias("share")).where(
        F.abs("share") >= least_share)


CHANGE_EXPLANATION_SQL = f"""WITH {LINES_CTE},
r AS (SELECT year, origin_country AS country, customs_office AS office, category, importer, COALESCE(fob_usd, 0) AS v FROM lines WHERE year IS NOT NULL),
t AS (SELECT year, SUM(v) AS total FROM r GROUP BY year),
m AS (SELECT r.year, country, office, category, importer, v AS value, 0 AS prev_value FROM r
      UNION ALL SELECT r.year + 1, country, office, category, importer, 0, v FROM r),
c AS (SELECT m.*, b.total AS base FROM m JOIN t b ON b.year = m.year - 1 JOIN t ON t.year = m.year WHERE b.total > 0),
g AS (SELECT year, MIN(base) AS base, country, office, category, importer, SUM(value) AS value, SUM(prev_value) AS prev_value, COUNT(*) AS n,
             GROUPING(country) AS gc, GROUPING(office) AS go, GROUPING(category) AS gt, GROUPING(importer) AS gi
      FROM c GROUP BY year, CUBE (country, office, category, importer)),
k AS (SELECT * FROM g WHERE gc + go + gt + gi < 4 AND (gc = 1 OR country IS NOT NULL) AND (go = 1 OR office IS NOT NULL)
      AND (gt = 1 OR category IS NOT NULL) AND (gi = 1 OR importer IS NOT NULL) AND abs(value - prev_value) / base * 100 >= 2)
SELECT CAST(year AS INTEGER) AS year, country, office, category, importer, CAST(value AS DOUBLE) AS value, CAST(prev_value AS DOUBLE) AS prev_value,
       CAST(value - prev_value AS DOUBLE) AS change, CAST((value - prev_value) / base * 100 AS DOUBLE) AS share
FROM k WHERE NOT EXISTS (
  SELECT 1 FROM k w WHERE w.year = k.year AND w.n = k.n AND w.gc + w.go + w.gt + w.gi < k.gc + k.go + k.gt + k.gi
    AND (k.gc = 1 OR w.country = k.country) AND (k.go = 1 OR w.office = k.office)
    AND (k.gt = 1 OR w.category = k.category) AND (k.gi = 1 OR w.importer = k.importer))"""
