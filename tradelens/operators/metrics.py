"""Headline figures and time-series summaries of import value.

All are hash aggregations, run as a map-side partial aggregate followed by a
final aggregate after the shuffle, so a key holding a third of all rows costs
one partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import full_year, period_key
from tradelens.functions.missing import clean_lines
from tradelens.functions.rounding import growth_percent, percent, round_half_even
from tradelens.functions.tariff import DISTILLED, FERMENTED, tariff_category
from tradelens.operators.measures import distinct_count, ops_count, value_sum, with_year_category
from tradelens.operators.oracle_sql import LINES_CTE


def _kpi_parts(lines: DataFrame) -> DataFrame:
    """One row holding every headline figure, unrounded.

    Lines are first reduced to one row per (origin country, importer) pair
    with their sums and period bounds; the two exact distinct counts then run
    over those pairs. Each line passes through one partial aggregate instead
    of being expanded once per distinct column.
    """
    c = clean_lines(lines).withColumns(
        {
            "category": tariff_category("tariff_code"),
            "period": period_key(full_year("year_raw"), F.col("month")),
        }
    )
    pairs = c.groupBy("origin_country", "importer").agg(
        F.sum("fob_usd").alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("category") == FERMENTED, F.col("fob_usd"))).alias("fermented"),
        F.sum(F.when(F.col("category") == DISTILLED, F.col("fob_usd"))).alias("distilled"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    return _kpi_from_pairs(pairs)


def _kpi_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.agg(
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_ops"),
        distinct_count("origin_country").alias("n_paises"),
        distinct_count("importer").alias("n_importadores"),
        F.min("first_period").alias("first_period"),
        F.max("last_period").alias("last_period"),
        F.coalesce(F.sum("fermented"), F.lit(0.0)).alias("fermented"),
        F.coalesce(F.sum("distilled"), F.lit(0.0)).alias("distilled"),
    )


def kpi_from_parts(parts: DataFrame, *by: str) -> DataFrame:
    """The nine-field record from the unrounded aggregate, one for each row and its columns ``by``."""
    r = parts.select(
        *by,
        round_half_even("total", 2).alias("total_fob_usd"),
        F.col("total_ops").cast("long").alias("total_ops"),
        F.col("n_paises").cast("long").alias("n_paises"),
        F.col("n_importadores").cast("long").alias("n_importadores"),
        F.concat(F.col("first_period"), F.lit(" / "), F.col("last_period")).alias("periodo"),
        round_half_even("fermented", 2).alias("fob_fermentadas"),
        round_half_even("distilled", 2).alias("fob_destilados"),
    )
    return r.withColumns(
        {
            "pct_fermentadas": percent("fob_fermentadas", "total_fob_usd", 1),
            "pct_destilados": percent("fob_destilados", "total_fob_usd", 1),
        }
    )


def grand_totals(lines: DataFrame) -> DataFrame:
    """Total value (rounded to cents) and the count of every row."""
    return clean_lines(lines).agg(
        round_half_even(value_sum("fob_usd"), 2).alias("total_fob_usd"),
        F.count(F.lit(1)).cast("long").alias("total_ops"),
    )


def category_totals(lines: DataFrame) -> DataFrame:
    """Value of fermented (22.06) and distilled (22.08) goods; other codes count in neither."""
    c = clean_lines(lines).withColumn("category", tariff_category("tariff_code"))
    return c.agg(
        round_half_even(F.coalesce(F.sum(F.when(F.col("category") == FERMENTED, F.col("fob_usd"))), F.lit(0.0)), 2)
        .alias("fob_fermentadas"),
        round_half_even(F.coalesce(F.sum(F.when(F.col("category") == DISTILLED, F.col("fob_usd"))), F.lit(0.0)), 2)
        .alias("fob_destilados"),
    )


def distinct_parties(lines: DataFrame) -> DataFrame:
    """Exact distinct origin countries and importers (texts compared as stored)."""
    return clean_lines(lines).agg(
        distinct_count("origin_country").alias("n_paises"),
        distinct_count("importer").alias("n_importadores"),
    )


def kpi_summary(lines: DataFrame) -> DataFrame:
    """Nine-field headline record; the period label is computed from the data."""
    return kpi_from_parts(_kpi_parts(lines))


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Value, operations and weight per (year, month, category) present.

    Weight is summed per line, as delivered, so a declaration of n lines
    contributes its weight n times; ``declaration_rollup`` counts it once.
    """
    c = with_year_category(lines).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    agg = c.groupBy("year", "month", "category").agg(
        value_sum("fob_usd").alias("value"),
        ops_count("doc_no").alias("ops"),
        value_sum("weight_kg").alias("weight"),
    )
    return agg.withColumn("period", period_key("year", "month")).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "category", "value", "ops", "weight", "period"
    )


def annual_summary(lines: DataFrame) -> DataFrame:
    """Value, operations and exact distinct countries and importers per (year, category)."""
    c = with_year_category(lines).where(F.col("year").isNotNull())
    # One row per (year, category, country, importer) first, so the two exact
    # distinct counts run over party combinations rather than over lines.
    parties = c.groupBy("year", "category", "origin_country", "importer").agg(
        F.sum("fob_usd").alias("v"), F.count("doc_no").alias("n"))
    return _annual_from_parties(parties)


def _annual_from_parties(parties: DataFrame) -> DataFrame:
    return parties.groupBy("year", "category").agg(
        value_sum("v").alias("value"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("ops"),
        distinct_count("origin_country").alias("countries"),
        distinct_count("importer").alias("importers"),
    )


def annual_totals(lines: DataFrame) -> DataFrame:
    """Unrounded value per year over all categories."""
    c = clean_lines(lines).withColumn("year", full_year("year_raw")).where(F.col("year").isNotNull())
    return c.groupBy("year").agg(value_sum("fob_usd").alias("value"))


def yoy_growth(lines: DataFrame) -> DataFrame:
    """Growth against the previous year present, from unrounded sums.

    The window runs over one row per year, so its single partition is bounded
    by the calendar, not by the data.
    """
    return growth(annual_totals(lines))


def growth(totals: DataFrame, *by: str) -> DataFrame:
    """Each year's total with its growth against the previous year present among those with equal columns ``by``."""
    prev = F.lag("value").over(Window.partitionBy(*by).orderBy("year"))
    return totals.select(
        *by,
        "year",
        round_half_even("value", 2).alias("value"),
        growth_percent(F.col("value"), prev, 2).alias("growth"),
    )


GRAND_TOTALS_SQL = f"""WITH {LINES_CTE}
SELECT CAST(round_even(COALESCE(SUM(fob_usd), 0) * 100, 0) / 100 AS DOUBLE) AS total_fob_usd,
       CAST(COUNT(*) AS BIGINT) AS total_ops
FROM lines"""

CATEGORY_TOTALS_SQL = f"""WITH {LINES_CTE}
SELECT CAST(round_even(COALESCE(SUM(fob_usd) FILTER (WHERE category = 'Fermentadas (22.06)'), 0) * 100, 0) / 100 AS DOUBLE) AS fob_fermentadas,
       CAST(round_even(COALESCE(SUM(fob_usd) FILTER (WHERE category = 'Destilados (22.08)'), 0) * 100, 0) / 100 AS DOUBLE) AS fob_destilados
FROM lines"""

DISTINCT_PARTIES_SQL = f"""WITH {LINES_CTE}
SELECT CAST(COUNT(DISTINCT origin_country) AS BIGINT) AS n_paises,
       CAST(COUNT(DISTINCT importer) AS BIGINT) AS n_importadores
FROM lines"""

KPI_SUMMARY_SQL = f"""WITH {LINES_CTE},
k AS (
  SELECT round_even(COALESCE(SUM(fob_usd), 0) * 100, 0) / 100 AS total_fob_usd,
         COUNT(*) AS total_ops,
         COUNT(DISTINCT origin_country) AS n_paises,
         COUNT(DISTINCT importer) AS n_importadores,
         MIN(period) || ' / ' || MAX(period) AS periodo,
         round_even(COALESCE(SUM(fob_usd) FILTER (WHERE category = 'Fermentadas (22.06)'), 0) * 100, 0) / 100 AS f,
         round_even(COALESCE(SUM(fob_usd) FILTER (WHERE category = 'Destilados (22.08)'), 0) * 100, 0) / 100 AS d
  FROM dated
)
SELECT CAST(total_fob_usd AS DOUBLE) AS total_fob_usd, CAST(total_ops AS BIGINT) AS total_ops,
       CAST(n_paises AS BIGINT) AS n_paises, CAST(n_importadores AS BIGINT) AS n_importadores, periodo,
       CAST(f AS DOUBLE) AS fob_fermentadas, CAST(d AS DOUBLE) AS fob_destilados,
       CAST(CASE WHEN total_fob_usd = 0 THEN 0 ELSE round_even(f / total_fob_usd * 100 * 10, 0) / 10 END AS DOUBLE) AS pct_fermentadas,
       CAST(CASE WHEN total_fob_usd = 0 THEN 0 ELSE round_even(d / total_fob_usd * 100 * 10, 0) / 10 END AS DOUBLE) AS pct_destilados
FROM k"""

MONTHLY_TREND_SQL = f"""WITH {LINES_CTE}
SELECT year, month, category, CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value,
       CAST(COUNT(doc_no) AS BIGINT) AS ops, CAST(COALESCE(SUM(weight_kg), 0) AS DOUBLE) AS weight,
       MIN(period) AS period
FROM dated WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY year, month, category"""

ANNUAL_SUMMARY_SQL = f"""WITH {LINES_CTE}
SELECT year, category, CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value,
       CAST(COUNT(doc_no) AS BIGINT) AS ops,
       CAST(COUNT(DISTINCT origin_country) AS BIGINT) AS countries,
       CAST(COUNT(DISTINCT importer) AS BIGINT) AS importers
FROM lines WHERE year IS NOT NULL
GROUP BY year, category"""

ANNUAL_TOTALS_SQL = f"""WITH {LINES_CTE}
SELECT year, CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value
FROM lines WHERE year IS NOT NULL GROUP BY year"""

YOY_GROWTH_SQL = f"""WITH {LINES_CTE},
t AS (SELECT year, COALESCE(SUM(fob_usd), 0) AS v FROM lines WHERE year IS NOT NULL GROUP BY year),
p AS (SELECT year, v, LAG(v) OVER (ORDER BY year) AS pv FROM t)
SELECT year, CAST(round_even(v * 100, 0) / 100 AS DOUBLE) AS value,
       CAST(CASE WHEN pv IS NULL OR pv = 0 THEN NULL ELSE round_even((v / pv - 1) * 100 * 100, 0) / 100 END AS DOUBLE) AS growth
FROM p"""


def value_cube(lines: DataFrame) -> DataFrame:
    """Value and operations for every subset of (year, category, country), with subtotals.

    ``cube`` expands each line into the 8 grouping sets before the partial
    aggregate, so one scan and one shuffle produce every subtotal. Lines with a
    missing year or country are left out, so a null key always means "all".
    """
    c = with_year_category(lines).where(F.col("year").isNotNull() & F.col("origin_country").isNotNull())
    return c.cube("year", "category", F.col("origin_country").alias("country")).agg(
        value_sum("fob_usd").alias("value"), ops_count("doc_no").alias("ops"))


VALUE_CUBE_SQL = f"""WITH {LINES_CTE}
SELECT year, category, origin_country AS country, CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value,
       CAST(COUNT(doc_no) AS BIGINT) AS ops
FROM lines WHERE year IS NOT NULL AND origin_country IS NOT NULL
GROUP BY CUBE (year, category, origin_country)"""
