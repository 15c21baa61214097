"""Time series and year-over-year views of import value.

Every job first aggregates lines to one row per (key, period) with a
partial + final hash aggregate. Calendar logic (previous month, previous
year, gap filling) then runs on those aggregates, whose size is bounded by
keys × periods rather than by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import full_year, month_index, period_key
from tradelens.functions.missing import clean_lines
from tradelens.functions.rounding import growth_percent, percent, round_half_even
from tradelens.functions.tariff import CATEGORIES, DISTILLED, FERMENTED, OTHER
from tradelens.operators.measures import compared, ops_count, prepared, value_sum, with_year_category
from tradelens.operators.ordering import competition_rank
from tradelens.operators.oracle_sql import LINES_CTE


def _valid_months(lines: DataFrame) -> DataFrame:
    return with_year_category(lines).where(
        F.col("year").isNotNull() & F.col("month").between(1, 12))


def monthly_trend_filled(lines: DataFrame) -> DataFrame:
    """Value and operations per category on every calendar month from first to last.

    The calendar comes from the data's first and last month, expanded with
    ``sequence``; it holds months × 3 rows, independent of the line count.
    """
    c = _valid_months(lines).withColumn("m_idx", month_index("year", "month") - 1)
    agg = c.groupBy("m_idx", "category").agg(value_sum("fob_usd").alias("value"), ops_count("doc_no").alias("ops"))
    bounds = agg.agg(F.min("m_idx").alias("lo"), F.max("m_idx").alias("hi"))
    cats = F.array(*[F.lit(x) for x in CATEGORIES])
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("m_idx")).select("m_idx", F.explode(cats).alias("category"))
    filled = calendar.join(agg, ["m_idx", "category"], "left")
    return filled.select(
        F.floor(F.col("m_idx") / 12).cast("int").alias("year"),
        (F.col("m_idx") % 12 + 1).cast("int").alias("month"),
        "category",
        F.coalesce("value", F.lit(0.0)).alias("value"),
        F.coalesce("ops", F.lit(0)).cast("long").alias("ops"),
    )


def annual_category_share(lines: DataFrame) -> DataFrame:
    """Each category's share of its year's value (window over at most 3 rows per year)."""
    c = with_year_category(lines).where(F.col("year").isNotNull())
    agg = c.groupBy("year", "category").agg(value_sum("fob_usd").alias("value"))
    year_total = F.sum("value").over(Window.partitionBy("year"))
    return agg.withColumn("share", percent(F.col("value"), year_total, 1))


def ytd_value(lines: DataFrame) -> DataFrame:
    """Monthly value with the running total since the start of its year."""
    c = clean_lines(lines).withColumn("year", full_year("year_raw")).where(
        F.col("year").isNotNull() & F.col("month").isNotNull())
    agg = c.groupBy("year", "month").agg(value_sum("fob_usd").alias("value"))
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return agg.withColumn("ytd", F.sum("value").over(w))


def monthly_change(lines: DataFrame) -> DataFrame:
    """Month-over-month change per category against the calendar month before.

    The previous month is found by an equi-join on month index − 1, so a gap
    month gives no previous value instead of reaching further back.
    """
    c = _valid_months(lines).withColumn("m_idx", month_index("year", "month"))
    agg = c.groupBy("category", "year", "month", "m_idx").agg(value_sum("fob_usd").alias("value"))
    prev = agg.select("category", (F.col("m_idx") + 1).alias("m_idx"), F.col("value").alias("prev_value"))
    joined = agg.join(prev, ["category", "m_idx"], "left")
    return joined.select(
        "category", F.col("year").cast("int"), F.col("month").cast("int"), "value", "prev_value",
        growth_percent("value", "prev_value", 2).alias("change"),
    )


def monthly_timeline(lines: DataFrame) -> DataFrame:
    """One row per month with total value and operations and one value column per category."""
    c = with_year_category(lines).where(F.col("year").isNotNull() & F.col("month").isNotNull())

    def cat_value(label):
        return F.coalesce(F.sum(F.when(F.col("category") == label, F.col("fob_usd"))), F.lit(0.0))

    agg = c.groupBy("year", "month").agg(
        value_sum("fob_usd").alias("value"),
        ops_count("doc_no").alias("ops"),
        cat_value(FERMENTED).alias("fermented"),
        cat_value(DISTILLED).alias("distilled"),
        cat_value(OTHER).alias("other"),
    )
    return agg.select(
        F.col("year").cast("int"), F.col("month").cast("int"), period_key("year", "month").alias("period"),
        "value", "ops", "fermented", "distilled", "other",
    )


def _yearly_by(lines: DataFrame, source: str, name: str) -> DataFrame:
    c = clean_lines(lines).withColumn("year", full_year("year_raw")).where(
        F.col("year").isNotNull() & F.col(source).isNotNull())
    return c.groupBy(F.col(source).alias(name), "year").agg(value_sum("fob_usd").alias("value"))


def yoy_by(lines: DataFrame, source: str, name: str) -> DataFrame:
    """Growth of each member's value against the same member in the calendar year before."""
    agg = _yearly_by(lines, source, name)
    prev = agg.select(name, (F.col("year") + 1).alias("year"), F.col("value").alias("prev_value"))
    joined = agg.join(prev, [name, "year"], "left")
    return joined.select(
        name, F.col("year").cast("int"), "value", "prev_value",
        growth_percent("value", "prev_value", 2).alias("growth"),
    )


def importer_yoy_growth(lines: DataFrame) -> DataFrame:
    return yoy_by(lines, "importer", "importer")


def country_yoy_growth(lines: DataFrame) -> DataFrame:
    return yoy_by(lines, "origin_country", "country")


def importer_rank_by_year(lines: DataFrame) -> DataFrame:
    """Competition rank of every importer within its year, and its share of the year.

    Ranks come from distributed positions, so a year with very many importers
    is still split over many tasks.
    """
    agg = _yearly_by(lines, "importer", "importer")
    ranked = competition_rank(agg.withColumn("compared", compared()), ["year"], "compared", descending=True)
    # From the ranks, which are checkpointed on the way: the lines are read once.
    totals = ranked.groupBy("year").agg(F.sum("value").alias("year_total"))
    return ranked.join(totals, "year").select(
        F.col("year").cast("int"), "importer", "value", "rank",
        F.when(F.col("year_total") != 0, round_half_even(F.col("value") / F.col("year_total") * 100.0, 2))
        .otherwise(F.lit(0.0)).alias("share"),
    )


def _active(lines: DataFrame) -> DataFrame:
    c = clean_lines(lines).withColumn("year", full_year("year_raw"))
    return c.where(F.col("year").isNotNull() & F.col("importer").isNotNull())


def new_importers_by_year(lines: DataFrame) -> DataFrame:
    """Importers per year and those appearing for the first time, with the value they brought."""
    per = _active(lines).groupBy("importer", "year").agg(value_sum("fob_usd").alias("value"))
    first = per.groupBy("importer").agg(F.min("year").alias("first_year"))
    tagged = per.join(first, "importer").withColumn("is_new", F.col("year") == F.col("first_year"))
    return tagged.groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("importers"),
        F.count(F.when(F.col("is_new"), 1)).cast("long").alias("new_importers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("value"))), F.lit(0.0)).alias("new_value"),
    ).select(F.col("year").cast("int"), "importers", "new_importers", "new_value")


def importer_retention(lines: DataFrame) -> DataFrame:
    """Share of a year's importers active again in the next calendar year (last year omitted)."""
    active = _active(lines).select("importer", "year").distinct()
    nxt = active.select("importer", (F.col("year") - 1).alias("year")).withColumn("again", F.lit(True))
    tagged = active.join(nxt, ["importer", "year"], "left")
    last = active.agg(F.max("year")).scalar()
    out = tagged.where(F.col("year") < last).groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("active"),
        F.count("again").cast("long").alias("retained"),
    )
    return out.select(
        F.col("year").cast("int"), "active", "retained",
        round_half_even(F.col("retained") / F.col("active") * 100.0, 1).alias("rate"),
    )


def importer_hhi_by_year(lines: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of importer value shares per year, and the top-three share.

    Shares are squared per importer and summed per year; the top three per year
    come from a rank filter that Spark limits per task before the shuffle.
    """
    per = _active(lines).groupBy("year", "importer").agg(value_sum("fob_usd").alias("value"))
    totals = per.groupBy("year").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("importers"))
    shares = per.join(totals, "year").withColumn(
        "share", F.when(F.col("total") != 0, F.col("value") / F.col("total") * 100.0))
    w = Window.partitionBy("year").orderBy(compared().desc(), F.col("importer").asc())
    top = shares.withColumn("r", F.row_number().over(w)).where(F.col("r") <= 3).groupBy("year").agg(
        F.sum("share").alias("top_three_share"))
    hhi = shares.groupBy("year").agg(
        F.sum(F.col("share") * F.col("share")).alias("hhi"), F.first("importers").cast("long").alias("importers"),
        F.first("total").alias("total"))
    return hhi.join(top, "year", "left").select(
        F.col("year").cast("int"),
        F.when(F.col("total") != 0, F.col("hhi")).alias("hhi"),
        "importers",
        F.when(F.col("total") != 0, F.col("top_three_share")).alias("top_three_share"),
    )


def declaration_weight_trend(lines: DataFrame) -> DataFrame:
    """Declarations and their weight per month, each declaration counted once.

    Every line repeats its declaration's weight, so the greatest one stands for
    it. A declaration belongs to the earliest valid month among its lines.
    """
    at = F.when(F.col("month").between(1, 12), full_year("year_raw") * 12 + F.col("month") - 1)
    declarations = clean_lines(lines).where(F.col("doc_no").isNotNull()).groupBy("doc_no").agg(
        F.min(at).alias("at"), F.max("weight_kg").alias("weight")).where(F.col("at").isNotNull())
    year, month = F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int")
    return declarations.groupBy(year.alias("year"), month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("declarations"), value_sum("weight").alias("weight")).select(
        "year", "month", period_key("year", "month").alias("period"), "declarations", "weight")


def growth_drivers(lines: DataFrame) -> DataFrame:
    """Each year's change in value by product, as price, volume and range effects that add up to it.

    A product sold in both years changes by price (at this year's litres) and
    by volume (at last year's price); one found in a single year is new or gone.
    """
    sold = prepared(lines).where(F.col("year").isNotNull() & F.col("fob_usd").isNotNull() & (F.col("quantity") > 0)).groupBy(
        "year", "product").agg(F.sum("fob_usd").alias("v"), F.sum("quantity").alias("q"))
    years = sold.select("year").distinct()
    compared = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    sides = sold.select("year", "product", F.col("v").alias("v1"), F.col("q").alias("q1")).join(
        sold.select((F.col("year") + 1).alias("year"), "product", F.col("v").alias("v0"), F.col("q").alias("q0")), ["year", "product"], "full")
    both = F.col("v1").isNotNull() & F.col("v0").isNotNull()
    price_before = F.col("v0") / F.col("q0")
    value, before = F.coalesce("v1", F.lit(0.0)), F.coalesce("v0", F.lit(0.0))
    return sides.join(compared, "year", "left_semi").select(
        F.col("year").cast("int").alias("year"), "product", value.alias("value"), before.alias("prev_value"),
        F.when(both, (F.col("v1") / F.col("q1") - price_before) * F.col("q1")).otherwise(0.0).alias("price_effect"),
        F.when(both, (F.col("q1") - F.col("q0")) * price_before).otherwise(0.0).alias("volume_effect"),
        F.when(both, 0.0).otherwise(value - before).alias("range_effect"))


MONTHLY_TREND_FILLED_SQL = f"""WITH {LINES_CTE},
v AS (SELECT year * 12 + month - 1 AS m, category, fob_usd, doc_no FROM lines
      WHERE year IS NOT NULL AND month BETWEEN 1 AND 12),
b AS (SELECT MIN(m) AS lo, MAX(m) AS hi FROM v),
cal AS (SELECT m FROM b, range(b.lo, b.hi + 1) t(m)),
cats AS (SELECT * FROM (VALUES ('Fermentadas (22.06)'), ('Destilados (22.08)'), ('Otros')) c(category)),
g AS (SELECT m, category, SUM(fob_usd) AS value, COUNT(doc_no) AS ops FROM v GROUP BY m, category)
SELECT CAST(floor(cal.m / 12) AS INTEGER) AS year, CAST(cal.m % 12 + 1 AS INTEGER) AS month, cats.category,
       CAST(COALESCE(g.value, 0) AS DOUBLE) AS value, CAST(COALESCE(g.ops, 0) AS BIGINT) AS ops
FROM cal CROSS JOIN cats LEFT JOIN g ON g.m = cal.m AND g.category = cats.category"""

ANNUAL_CATEGORY_SHARE_SQL = f"""WITH {LINES_CTE},
g AS (SELECT year, category, COALESCE(SUM(fob_usd), 0) AS value FROM lines WHERE year IS NOT NULL GROUP BY year, category)
SELECT year, category, CAST(value AS DOUBLE) AS value,
       CAST(CASE WHEN SUM(value) OVER (PARTITION BY year) = 0 THEN 0
            ELSE round_even(value / SUM(value) OVER (PARTITION BY year) * 100 * 10, 0) / 10 END AS DOUBLE) AS share
FROM g"""

YTD_VALUE_SQL = f"""WITH {LINES_CTE},
g AS (SELECT year, month, COALESCE(SUM(fob_usd), 0) AS value FROM lines
      WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month)
SELECT year, month, CAST(value AS DOUBLE) AS value,
       CAST(SUM(value) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS ytd
FROM g"""

MONTHLY_CHANGE_SQL = f"""WITH {LINES_CTE},
g AS (SELECT category, year, month, year * 12 + month AS m, COALESCE(SUM(fob_usd), 0) AS value FROM lines
      WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY category, year, month)
SELECT a.category, a.year, a.month, CAST(a.value AS DOUBLE) AS value, CAST(b.value AS DOUBLE) AS prev_value,
       CAST(CASE WHEN b.value IS NULL OR b.value = 0 THEN NULL
            ELSE round_even((a.value / b.value - 1) * 100 * 100, 0) / 100 END AS DOUBLE) AS change
FROM g a LEFT JOIN g b ON a.category = b.category AND b.m = a.m - 1"""

MONTHLY_TIMELINE_SQL = f"""WITH {LINES_CTE}
SELECT year, month, MIN(period) AS period, CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value,
       CAST(COUNT(doc_no) AS BIGINT) AS ops,
       CAST(COALESCE(SUM(fob_usd) FILTER (WHERE category = 'Fermentadas (22.06)'), 0) AS DOUBLE) AS fermented,
       CAST(COALESCE(SUM(fob_usd) FILTER (WHERE category = 'Destilados (22.08)'), 0) AS DOUBLE) AS distilled,
       CAST(COALESCE(SUM(fob_usd) FILTER (WHERE category = 'Otros'), 0) AS DOUBLE) AS other
FROM dated WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month"""


def _yoy_sql(source: str, name: str) -> str:
    return f"""WITH {LINES_CTE},
g AS (SELECT {source} AS {name}, year, COALESCE(SUM(fob_usd), 0) AS value FROM lines
      WHERE {source} IS NOT NULL AND year IS NOT NULL GROUP BY {source}, year)
SELECT a.{name}, a.year, CAST(a.value AS DOUBLE) AS value, CAST(b.value AS DOUBLE) AS prev_value,
       CAST(CASE WHEN b.value IS NULL OR b.value = 0 THEN NULL
            ELSE round_even((a.value / b.value - 1) * 100 * 100, 0) / 100 END AS DOUBLE) AS growth
FROM g a LEFT JOIN g b ON a.{name} = b.{name} AND b.year = a.year - 1"""


IMPORTER_YOY_GROWTH_SQL = _yoy_sql("importer", "importer")
COUNTRY_YOY_GROWTH_SQL = _yoy_sql("origin_country", "country")

IMPORTER_RANK_BY_YEAR_SQL = f"""WITH {LINES_CTE},
g AS (SELECT year, importer, COALESCE(SUM(fob_usd), 0) AS value FROM lines
      WHERE importer IS NOT NULL AND year IS NOT NULL GROUP BY year, importer)
SELECT year, importer, CAST(value AS DOUBLE) AS value,
       CAST(RANK() OVER (PARTITION BY year ORDER BY value DESC) AS INTEGER) AS rank,
       CAST(CASE WHEN SUM(value) OVER (PARTITION BY year) = 0 THEN 0
            ELSE round_even(value / SUM(value) OVER (PARTITION BY year) * 100 * 100, 0) / 100 END AS DOUBLE) AS share
FROM g"""

NEW_IMPORTERS_BY_YEAR_SQL = f"""WITH {LINES_CTE},
a AS (SELECT importer, year, fob_usd FROM lines WHERE importer IS NOT NULL AND year IS NOT NULL),
f AS (SELECT importer, MIN(year) AS fy FROM a GROUP BY importer)
SELECT a.year, CAST(COUNT(DISTINCT a.importer) AS BIGINT) AS importers,
       CAST(COUNT(DISTINCT a.importer) FILTER (WHERE a.year = f.fy) AS BIGINT) AS new_importers,
       CAST(COALESCE(SUM(a.fob_usd) FILTER (WHERE a.year = f.fy), 0) AS DOUBLE) AS new_value
FROM a JOIN f USING (importer) GROUP BY a.year"""

IMPORTER_RETENTION_SQL = f"""WITH {LINES_CTE},
a AS (SELECT DISTINCT importer, year FROM lines WHERE importer IS NOT NULL AND year IS NOT NULL)
SELECT x.year, CAST(COUNT(*) AS BIGINT) AS active, CAST(COUNT(y.importer) AS BIGINT) AS retained,
       CAST(round_even(COUNT(y.importer) * 100.0 / COUNT(*) * 10, 0) / 10 AS DOUBLE) AS rate
FROM a x LEFT JOIN a y ON y.importer = x.importer AND y.year = x.year + 1
WHERE x.year < (SELECT MAX(year) FROM a)
GROUP BY x.year"""

IMPORTER_HHI_BY_YEAR_SQL = f"""WITH {LINES_CTE},
g AS (SELECT year, importer, COALESCE(SUM(fob_usd), 0) AS value FROM lines
      WHERE importer IS NOT NULL AND year IS NOT NULL GROUP BY year, importer),
t AS (SELECT year, SUM(value) AS total, COUNT(*) AS n FROM g GROUP BY year),
s AS (SELECT g.year, g.value / t.total * 100 AS share, t.total, t.n,
             ROW_NUMBER() OVER (PARTITION BY g.year ORDER BY g.value DESC, g.importer) AS r
      FROM g JOIN t USING (year))
SELECT year, CAST(CASE WHEN MAX(total) = 0 THEN NULL ELSE SUM(share * share) END AS DOUBLE) AS hhi,
       CAST(MAX(n) AS BIGINT) AS importers,
       CAST(CASE WHEN MAX(total) = 0 THEN NULL ELSE SUM(share) FILTER (WHERE r <= 3) END AS DOUBLE) AS top_three_share
FROM s GROUP BY year"""
