"""Top-k rankings and value shares.

A ranking groups lines, ranks groups by value descending with ties broken by
the keys ascending (code-point order), and keeps the first n. The cut compiles
to ``TakeOrderedAndProject``: every task keeps its own best n and only those
reach the final merge, so nothing but n rows per task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.rounding import percent
from tradelens.operators.measures import compared, distinct_count, ops_count, prepared, value_sum, with_year_category
from tradelens.functions.missing import clean_lines
from tradelens.operators.oracle_sql import LINES_CTE


def top_groups(frame: DataFrame, keys: dict[str, Column | str], n: int,
               extra: dict[str, Column] | None = None, never_missing: tuple[str, ...] = ()) -> DataFrame:
    """Keep the n groups of greatest value; rows with any missing key join no group.

    ``frame`` holds cleaned lines. Output: the keys, value, ops, any extra aggregates, and rank 1..n. Keys listed in ``never_missing`` are derived
    columns that are never null and need no filter.
    """
    cols = {name: (F.col(c) if isinstance(c, str) else c) for name, c in keys.items()}
    names = list(cols)
    nullable = [k for k in names if k not in never_missing]
    grouped = frame.withColumns(cols)
    if nullable:
        grouped = grouped.dropna(subset=nullable)
    aggs = [value_sum("fob_usd").alias("value"), ops_count("doc_no").alias("ops")]
    aggs += [agg.alias(name) for name, agg in (extra or {}).items()]
    agg = grouped.groupBy(*names).agg(*aggs)
    order = [compared().desc()] + [F.col(k).asc_nulls_last() for k in names]
    best = agg.orderBy(*order).limit(n)
    # The window sees at most n rows, so its single partition is bounded by n.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def country_ranking(frame: DataFrame, n: int = 20) -> DataFrame:
    return top_groups(frame, {"country": "origin_country"}, n).select("country", "value", "ops", "rank")


def country_category_ranking(frame: DataFrame, n: int = 30) -> DataFrame:
    return top_groups(frame, {"country": "origin_country", "category": "category"}, n).select(
        "country", "category", "value", "ops", "rank")


def importer_ranking(frame: DataFrame, n: int = 20) -> DataFrame:
    """One importer at two addresses forms two groups; a missing city drops the row."""
    keys = {"importer": "importer", "state": "importer_state", "city": "importer_city"}
    return top_groups(frame, keys, n, {"countries": distinct_count("origin_country")}).select(
        "importer", "state", "city", "value", "ops", "countries", "rank")


def product_ranking(frame: DataFrame, n: int = 20) -> DataFrame:
    return top_groups(frame, {"product": "product", "category": "category"}, n, never_missing=("product", "category")).select(
        "product", "category", "value", "ops", "rank")


def office_ranking(frame: DataFrame, n: int = 10) -> DataFrame:
    return top_groups(frame, {"office": "customs_office"}, n).select("office", "value", "ops", "rank")


def state_ranking(frame: DataFrame, n: int = 10) -> DataFrame:
    return top_groups(frame, {"state": "importer_state"}, n).select("state", "value", "ops", "rank")


def top_countries(lines: DataFrame, n: int = 20) -> DataFrame:
    return country_ranking(clean_lines(lines), n)


def top_country_categories(lines: DataFrame, n: int = 30) -> DataFrame:
    return country_category_ranking(with_year_category(lines), n)


def top_importers(lines: DataFrame, n: int = 20) -> DataFrame:
    return importer_ranking(clean_lines(lines), n)


def top_products(lines: DataFrame, n: int = 20) -> DataFrame:
    return product_ranking(prepared(lines), n)


def top_customs_offices(lines: DataFrame, n: int = 10) -> DataFrame:
    return office_ranking(clean_lines(lines), n)


def top_states(lines: DataFrame, n: int = 10) -> DataFrame:
    return state_ranking(clean_lines(lines), n)


def top_suppliers(lines: DataFrame, n: int = 20) -> DataFrame:
    """Top suppliers with importers served and origin countries (exact distinct counts).

    Lines are reduced to one row per (supplier, importer, country) before the
    distinct counts, so each line passes through a single partial aggregate.
    """
    c = clean_lines(lines).where(F.col("supplier_name").isNotNull())
    parties = c.groupBy(F.col("supplier_name").alias("supplier"), "importer", "origin_country").agg(
        F.sum("fob_usd").alias("v"), F.count("doc_no").alias("n"))
    agg = parties.groupBy("supplier").agg(
        value_sum("v").alias("value"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("ops"),
        distinct_count("importer").alias("importers"), distinct_count("origin_country").alias("countries"))
    order = [compared().desc(), F.col("supplier").asc()]
    best = agg.orderBy(*order).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "supplier", "value", "ops", "importers", "countries", "rank")


def top_products_per_category(lines: DataFrame, n: int = 5) -> DataFrame:
    """The n best products within each category.

    The rank filter over a window becomes a ``WindowGroupLimit`` that keeps n
    rows per category in every task before the shuffle.
    """
    agg = prepared(lines).groupBy("category", "product").agg(
        value_sum("fob_usd").alias("value"), ops_count("doc_no").alias("ops"))
    w = Window.partitionBy("category").orderBy(compared().desc(), F.col("product").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("category", "rank", "product", "value", "ops")


def market_concentration(lines: DataFrame, n: int = 3) -> DataFrame:
    """Cumulative share of total value held by the top n importers (by name alone).

    The denominator counts every row, also those without an importer; it is a
    scalar subquery, so no join is needed to attach it.
    """
    c = clean_lines(lines).select("importer", "fob_usd")
    by_name = c.groupBy("importer").agg(value_sum("fob_usd").alias("value"))
    total = by_name.agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total")).scalar()
    order = [compared().desc(), F.col("importer").asc()]
    best = by_name.where(F.col("importer").isNotNull()).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    running = F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "importer",
        "value",
        percent(running, total, 1).alias("cum_share"),
    )


SHARE_DIMENSIONS = ("origin_country", "customs_office", "importer_state")


def value_share_by_dimension(lines: DataFrame, dimensions=SHARE_DIMENSIONS) -> DataFrame:
    """Each member's share of the grand total, for several dimensions in one pass.

    Each line expands to one row per dimension before a partial aggregation, so
    the scan happens once and the shuffle carries one row per member per task.
    """
    c = clean_lines(lines).select(*dimensions, "fob_usd")
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in dimensions])
    exploded = c.select(F.explode(pairs).alias("p"), "fob_usd").select("p.dimension", "p.member", "fob_usd")
    total = c.agg(F.coalesce(F.sum("fob_usd"), F.lit(0.0))).scalar()
    agg = exploded.where(F.col("member").isNotNull()).groupBy("dimension", "member").agg(
        value_sum("fob_usd").alias("value"))
    return agg.withColumn("share", percent(F.col("value"), total, 1))


def _top_sql(key_exprs: str, key_names: list[str], n: int, extra: str = "", source: str = "lines") -> str:
    order = ", ".join(f"{k} ASC" for k in key_names)
    keys = ", ".join(key_names)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in key_names)
    return f"""WITH {LINES_CTE},
g AS (
  SELECT {key_exprs}, CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value,
         CAST(COUNT(doc_no) AS BIGINT) AS ops{extra}
  FROM (SELECT * FROM {source}) s
  GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY value DESC, {order}) AS INTEGER) AS rank
  FROM g WHERE {not_null}
) WHERE rank <= {n}"""


TOP_COUNTRIES_SQL = _top_sql("origin_country AS country", ["country"], 20)
TOP_COUNTRY_CATEGORIES_SQL = _top_sql("origin_country AS country, category", ["country", "category"], 30)
TOP_IMPORTERS_SQL = _top_sql(
    "importer, importer_state AS state, importer_city AS city", ["importer", "state", "city"], 20,
    ",\n         CAST(COUNT(DISTINCT origin_country) AS BIGINT) AS countries")
TOP_PRODUCTS_SQL = _top_sql("product, category", ["product", "category"], 20)
TOP_CUSTOMS_OFFICES_SQL = _top_sql("customs_office AS office", ["office"], 10)
TOP_STATES_SQL = _top_sql("importer_state AS state", ["state"], 10)
TOP_SUPPLIERS_SQL = _top_sql(
    "supplier_name AS supplier", ["supplier"], 20,
    ",\n         CAST(COUNT(DISTINCT importer) AS BIGINT) AS importers,"
    "\n         CAST(COUNT(DISTINCT origin_country) AS BIGINT) AS countries")

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {LINES_CTE},
g AS (SELECT category, product, CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value,
             CAST(COUNT(doc_no) AS BIGINT) AS ops FROM lines GROUP BY category, product),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY value DESC, product ASC) AS INTEGER) AS rank FROM g)
SELECT category, rank, product, value, ops FROM r WHERE rank <= 5"""

MARKET_CONCENTRATION_SQL = f"""WITH {LINES_CTE},
tot AS (SELECT COALESCE(SUM(fob_usd), 0) AS total FROM lines),
g AS (SELECT importer, CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value FROM lines
      WHERE importer IS NOT NULL GROUP BY importer),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY value DESC, importer ASC) AS rank,
             SUM(value) OVER (ORDER BY value DESC, importer ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM g)
SELECT CAST(rank AS INTEGER) AS rank, importer, value,
       CAST(CASE WHEN total = 0 THEN 0 ELSE round_even(cum / total * 100 * 10, 0) / 10 END AS DOUBLE) AS cum_share
FROM r, tot WHERE rank <= 3"""

VALUE_SHARE_BY_DIMENSION_SQL = f"""WITH {LINES_CTE},
tot AS (SELECT COALESCE(SUM(fob_usd), 0) AS total FROM lines),
u AS (
  SELECT 'origin_country' AS dimension, origin_country AS member, fob_usd FROM lines
  UNION ALL SELECT 'customs_office', customs_office, fob_usd FROM lines
  UNION ALL SELECT 'importer_state', importer_state, fob_usd FROM lines
),
g AS (SELECT dimension, member, COALESCE(SUM(fob_usd), 0) AS value FROM u
      WHERE member IS NOT NULL GROUP BY dimension, member)
SELECT dimension, member, CAST(value AS DOUBLE) AS value,
       CAST(CASE WHEN total = 0 THEN 0 ELSE round_even(value / total * 100 * 10, 0) / 10 END AS DOUBLE) AS share
FROM g, tot"""
