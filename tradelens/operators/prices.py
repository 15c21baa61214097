"""Price levels: a monthly price index per category, and dollar values recovered from pesos."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import full_year, month_index, period_key
from tradelens.functions.missing import clean_lines
from tradelens.operators.measures import prepared
from tradelens.operators.oracle_sql import LINES_CTE
from tradelens.operators.ordering import exact_median
from tradelens.session import stored


def import_price_index(lines: DataFrame) -> DataFrame:
    """Price index of every category and month, 100 in the category's first month.

    Prices per litre are compared with the category's previous month, only for
    products found in both, so that a changing mix doesn't move the index. Each
    step is a Fisher index: the geometric mean of the price change at the old
    and at the new quantities. ``matched`` is the percentage of the month's
    value that the compared products hold.
    """
    usable = prepared(lines).where("year is not null and month between 1 and 12 and fob_usd > 0 and quantity > 0")
    sums = stored(usable.groupBy("category", month_index("year", "month").alias("m"), "product").agg(
        F.sum("fob_usd").alias("v1"), F.sum("quantity").alias("q1")), "product-months")
    in_order = Window.partitionBy("category").orderBy("m")  # one row per month
    months = sums.groupBy("category", "m").agg(F.sum("v1").alias("total")).withColumn("before", F.lag("m").over(in_order))
    old = sums.select("category", F.col("m").alias("before"), "product", F.col("v1").alias("v0"), F.col("q1").alias("q0"))
    steps = sums.join(months.select("category", "m", "before"), ["category", "m"]).join(old, ["category", "before", "product"]).groupBy(
        "category", "m").agg(
        (F.sum(F.expr("v1 / q1 * q0")) / F.sum("v0")).alias("at_old"),
        (F.sum("v1") / F.sum(F.expr("v0 / q0 * q1"))).alias("at_new"), F.sum("v1").alias("common"))
    step = F.coalesce(F.sqrt(F.col("at_old") * F.col("at_new")), F.lit(1.0))
    return months.join(steps, ["category", "m"], "left").select(
        "category", F.floor((F.col("m") - 1) / 12).cast("int").alias("year"), ((F.col("m") - 1) % 12 + 1).cast("int").alias("month"),
        (F.product(step).over(in_order) * 100).alias("price_index"),
        F.when(F.col("before").isNotNull(), F.coalesce("common", F.lit(0.0)) / F.col("total") * 100).alias("matched"))


def recovered_values(lines: DataFrame) -> DataFrame:
    """Dollar values of the sheet rows that lack one, from their pesos and an exchange rate.

    The rate is the row's own, or else the median of its month, or else that of
    the latest earlier month with rates; ``rate_period`` names the month taken.
    Rows without pesos or without any rate stay, with a null value.
    """
    rate = F.when(F.col("fx_rate") > 0, F.col("fx_rate"))
    month = F.when(F.col("month").between(1, 12), month_index(full_year("year_raw"), "month"))
    rows = clean_lines(lines).select("export_id", "row_no", "fob_usd", "fob_mxn", rate.alias("own"), month.alias("m"))
    lacking = stored(rows.where("fob_usd is null").drop("fob_usd").dropDuplicates(["export_id", "row_no"]), "rows-without-value")
    medians = exact_median(rows.where("m is not null"), ["m"], "own", "usual").select("m", "usual", F.col("m").alias("taken"))
    # Months without rates take the last known one. There is one row per month, not per line.
    until = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = lacking.select("m").where("m is not null").distinct().join(medians, "m", "full")
    known = stored(months.select(F.col("m").alias("of"), *[F.last(c, ignorenulls=True).over(until).alias(c) for c in ("usual", "taken")]), "monthly-rates")
    used = F.coalesce("own", "usual")
    before = F.col("taken") - 1
    return lacking.join(known, F.col("m") == F.col("of"), "left").select(
        "export_id", "row_no", (F.col("fob_mxn") / used).alias("value"), used.alias("rate"),
        F.when(F.col("own").isNull(), period_key(F.floor(before / 12).cast("int"), (before % 12 + 1).cast("int"))).alias("rate_period"))


IMPORT_PRICE_INDEX_SQL = f"""WITH {LINES_CTE},
s AS (SELECT category, year * 12 + month - 1 AS m, product, SUM(fob_usd) AS v, SUM(quantity) AS q FROM lines
      WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND fob_usd > 0 AND quantity > 0 GROUP BY ALL),
t AS (SELECT category, m, SUM(v) AS total, LAG(m) OVER (PARTITION BY category ORDER BY m) AS before FROM s GROUP BY category, m),
f AS (SELECT t.category, t.m, SUM(a.v) AS common,
             sqrt(SUM(a.v / a.q * b.q) / SUM(b.v / b.q * b.q) * SUM(a.v) / SUM(b.v / b.q * a.q)) AS step
      FROM t JOIN s a ON a.category = t.category AND a.m = t.m
             JOIN s b ON b.category = t.category AND b.m = t.before AND b.product = a.product GROUP BY t.category, t.m)
SELECT t.category, CAST(t.m // 12 AS INTEGER) AS year, CAST(t.m % 12 + 1 AS INTEGER) AS month,
       100 * exp(SUM(ln(COALESCE(step, 1))) OVER (PARTITION BY t.category ORDER BY t.m)) AS price_index,
       CASE WHEN before IS NOT NULL THEN COALESCE(common, 0) / total * 100 END AS matched
FROM t LEFT JOIN f ON f.category = t.category AND f.m = t.m"""

RECOVERED_VALUES_SQL = f"""WITH {LINES_CTE},
d AS (SELECT *, CASE WHEN month BETWEEN 1 AND 12 THEN year * 12 + month - 1 END AS m FROM lines),
rates AS (SELECT m, median(fx_rate) AS usual FROM d WHERE m IS NOT NULL AND fx_rate > 0 GROUP BY m),
r AS (SELECT DISTINCT ON (export_id, row_no) export_id, row_no, fob_mxn, CASE WHEN fx_rate > 0 THEN fx_rate END AS own, m
      FROM d WHERE fob_usd IS NULL)
SELECT export_id, row_no, fob_mxn / COALESCE(own, usual) AS value, COALESCE(own, usual) AS rate,
       CASE WHEN own IS NULL AND usual IS NOT NULL THEN printf('%d-%02d', rates.m // 12, rates.m % 12 + 1) END AS rate_period
FROM r ASOF LEFT JOIN rates ON r.m >= rates.m"""
