"""Importer, supplier, declaration and customs-office views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import full_year
from tradelens.functions.missing import clean_lines, present_text
from tradelens.functions.rounding import percent
from tradelens.functions.text import collapse_spaces, strip_edges
from tradelens.operators.measures import distinct_count, ops_count, value_sum
from tradelens.operators.oracle_sql import LINES_CTE, WS_SQL
from tradelens.session import checkpointed


def importer_directory(lines: DataFrame, search: str = "mar") -> DataFrame:
    """Importer addresses whose name contains ``search`` (literal, case-insensitive), no cut."""
    c = clean_lines(lines).where(F.upper(F.col("importer")).contains(F.upper(F.lit(search))))
    c = c.dropna(subset=["importer", "importer_state", "importer_city"])
    return c.groupBy("importer", F.col("importer_state").alias("state"), F.col("importer_city").alias("city")).agg(
        value_sum("fob_usd").alias("value"), ops_count("doc_no").alias("ops"),
        distinct_count("origin_country").alias("countries"))


def importer_supplier_pairs(lines: DataFrame) -> DataFrame:
    """Value, operations and first and last year of every importer-supplier pair."""
    c = clean_lines(lines).withColumn("year", full_year("year_raw")).dropna(subset=["importer", "supplier_name"])
    return c.groupBy("importer", F.col("supplier_name").alias("supplier")).agg(
        value_sum("fob_usd").alias("value"), ops_count("doc_no").alias("ops"),
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"))


def importer_multi_address(lines: DataFrame) -> DataFrame:
    """Importers seen at two or more (state, city) addresses, with their main address.

    Lines are first reduced to one row per (importer, address); the per-importer
    window then sees one row per address, not one per line.
    """
    c = clean_lines(lines).dropna(subset=["importer", "importer_state", "importer_city"])
    per = c.groupBy("importer", "importer_state", "importer_city").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("importer").orderBy(F.col("n").desc(), "importer_state", "importer_city")
    ranked = per.withColumn("r", F.row_number().over(w))
    totals = per.groupBy("importer").agg(
        F.count(F.lit(1)).cast("long").alias("addresses"), F.sum("n").cast("long").alias("rows"))
    main = ranked.where(F.col("r") == 1).select(
        "importer", F.col("importer_state").alias("main_state"), F.col("importer_city").alias("main_city"),
        F.col("n").cast("long").alias("main_rows"))
    return totals.where(F.col("addresses") >= 2).join(main, "importer").select(
        "importer", "addresses", "main_state", "main_city", "main_rows", "rows")


def name_key(c) -> F.Column:
    """Upper-cased name without '.' and ',', whitespace runs collapsed, edges trimmed."""
    return collapse_spaces(F.translate(F.upper(c), ".,", ""))


def importer_name_clusters(lines: DataFrame) -> DataFrame:
    """Spelling variants of importer names grouped under one normalized key."""
    c = clean_lines(lines).where(F.col("importer").isNotNull())
    per = c.groupBy("importer").agg(F.count(F.lit(1)).alias("n"), value_sum("fob_usd").alias("v"))
    per = per.withColumn("name_key", name_key(F.col("importer")))
    w = Window.partitionBy("name_key").orderBy(F.col("n").desc(), F.col("importer").asc())
    main = per.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1).select(
        "name_key", F.col("importer").alias("main_variant"))
    agg = per.groupBy("name_key").agg(
        F.count(F.lit(1)).cast("long").alias("variants"), F.sum("n").cast("long").alias("rows"),
        F.sum("v").alias("value"))
    return agg.join(main, "name_key").select("name_key", "variants", "rows", "value", "main_variant")


def office_origin_flows(lines: DataFrame) -> DataFrame:
    """Value by (customs office, origin country) and the country's share of the office."""
    c = clean_lines(lines).dropna(subset=["customs_office", "origin_country"])
    agg = c.groupBy(F.col("customs_office").alias("office"), F.col("origin_country").alias("country")).agg(
        value_sum("fob_usd").alias("value"), ops_count("doc_no").alias("ops"))
    office_total = F.sum("value").over(Window.partitionBy("office"))
    return agg.withColumn("office_share", percent(F.col("value"), office_total, 1))


def declaration_rollup(lines: DataFrame) -> DataFrame:
    """One record per declaration, with its weight counted once (the greatest line weight)."""
    c = clean_lines(lines).withColumn("year", full_year("year_raw")).where(F.col("doc_no").isNotNull())
    return c.groupBy("doc_no").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        value_sum("fob_usd").alias("value"),
        F.max("weight_kg").alias("weight"),
        value_sum("weight_kg").alias("line_weight"),
        distinct_count("importer").alias("importers"),
        F.min("year").cast("int").alias("year"),
    )


def importer_share_by_state(lines: DataFrame) -> DataFrame:
    """Rank, share and running share of every importer within its state.

    Totals are exact decimal sums, so equal ones tie. A state's total includes
    lines without an importer. The ranked rows are one per importer and state.
    """
    amounts = clean_lines(lines).where(F.col("importer_state").isNotNull()).groupBy(F.col("importer_state").alias("state"), "importer").agg(
        F.coalesce(F.sum(F.col("fob_usd").try_cast("decimal(28,8)")), F.lit(0)).alias("exact"))
    totals = amounts.withColumn("total", F.sum("exact").over(Window.partitionBy("state")).cast("double")).where(F.col("importer").isNotNull())
    ranked = Window.partitionBy("state").orderBy(F.desc("exact"), "importer")
    running = F.sum("exact").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("double")
    value = F.col("exact").cast("double")

    def share(part):
        return F.when(F.col("total") != 0, part / F.col("total") * 100).otherwise(0.0)

    return totals.select("state", "importer", value.alias("value"), F.row_number().over(ranked).alias("rank"),
                         share(value).alias("share"), share(running).alias("cum_share"))


def country_key(country: str) -> F.Column:
    """A country's name without case, accents and edge spaces; null for a missing one."""
    return F.translate(F.upper(strip_edges(present_text(country))), "ÁÉÍÓÚÜÑ", "AEIOUUN")


def supplier_country_mismatch(lines: DataFrame) -> DataFrame:
    """Lines whose origin country is not the one that their supplier usually ships from.

    Countries compare without case, accents and edge spaces. A supplier whose
    leading countries tie has no usual one.
    """
    rows = clean_lines(lines).where(F.col("supplier_name").isNotNull() & F.col("origin_country").isNotNull()).select(
        "export_id", "row_no", F.col("supplier_name").alias("supplier"), "origin_country", country_key("origin_country").alias("country"))
    counts = rows.groupBy("supplier", "country").agg(F.count(F.lit(1)).alias("n"))
    leading = F.sort_array(F.collect_list(F.struct("n", "country")), False)  # at most one entry per country
    usual = counts.groupBy(F.col("supplier").alias("of")).agg(leading.alias("c"), F.sum("n").alias("all")).where(
        F.coalesce(F.col("c")[0].n > F.get("c", F.lit(1)).n, F.lit(True))).select(
        "of", F.col("c")[0].country.alias("usual_country"), (F.col("c")[0].n / F.col("all") * 100).alias("usual_share"))
    # Checkpointed, so that the join can split a supplier that many lines share.
    return rows.join(checkpointed(usual), F.col("supplier") == F.col("of")).where(F.col("country") != F.col("usual_country")).select(
        "export_id", "row_no", "supplier", "origin_country", "usual_country", "usual_share")


IMPORTER_DIRECTORY_SQL = f"""WITH {LINES_CTE}
SELECT importer, importer_state AS state, importer_city AS city,
       CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value, CAST(COUNT(doc_no) AS BIGINT) AS ops,
       CAST(COUNT(DISTINCT origin_country) AS BIGINT) AS countries
FROM lines
WHERE contains(upper(importer), 'MAR') AND importer IS NOT NULL AND importer_state IS NOT NULL AND importer_city IS NOT NULL
GROUP BY importer, importer_state, importer_city"""

IMPORTER_SUPPLIER_PAIRS_SQL = f"""WITH {LINES_CTE}
SELECT importer, supplier_name AS supplier, CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value,
       CAST(COUNT(doc_no) AS BIGINT) AS ops, MIN(year) AS first_year, MAX(year) AS last_year
FROM lines WHERE importer IS NOT NULL AND supplier_name IS NOT NULL
GROUP BY importer, supplier_name"""

IMPORTER_MULTI_ADDRESS_SQL = f"""WITH {LINES_CTE},
a AS (SELECT importer, importer_state AS s, importer_city AS c, COUNT(*) AS n FROM lines
      WHERE importer IS NOT NULL AND importer_state IS NOT NULL AND importer_city IS NOT NULL
      GROUP BY importer, importer_state, importer_city),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY importer ORDER BY n DESC, s, c) AS rk,
             COUNT(*) OVER (PARTITION BY importer) AS addresses, SUM(n) OVER (PARTITION BY importer) AS total
      FROM a)
SELECT importer, CAST(addresses AS BIGINT) AS addresses, s AS main_state, c AS main_city,
       CAST(n AS BIGINT) AS main_rows, CAST(total AS BIGINT) AS rows
FROM r WHERE rk = 1 AND addresses >= 2"""

IMPORTER_NAME_CLUSTERS_SQL = f"""WITH {LINES_CTE},
v AS (SELECT importer, COUNT(*) AS n, COALESCE(SUM(fob_usd), 0) AS value,
             regexp_replace(regexp_replace(regexp_replace(replace(replace(upper(importer), '.', ''), ',', ''),
               '{WS_SQL}+', ' ', 'g'), '^ ', ''), ' $', '') AS name_key
      FROM lines WHERE importer IS NOT NULL GROUP BY importer),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY name_key ORDER BY n DESC, importer) AS rk FROM v)
SELECT name_key, CAST(COUNT(*) AS BIGINT) AS variants, CAST(SUM(n) AS BIGINT) AS rows,
       CAST(SUM(value) AS DOUBLE) AS value, MIN(importer) FILTER (WHERE rk = 1) AS main_variant
FROM r GROUP BY name_key"""

OFFICE_ORIGIN_FLOWS_SQL = f"""WITH {LINES_CTE},
g AS (SELECT customs_office AS office, origin_country AS country, COALESCE(SUM(fob_usd), 0) AS value,
             COUNT(doc_no) AS ops FROM lines
      WHERE customs_office IS NOT NULL AND origin_country IS NOT NULL GROUP BY 1, 2)
SELECT office, country, CAST(value AS DOUBLE) AS value, CAST(ops AS BIGINT) AS ops,
       CAST(CASE WHEN SUM(value) OVER (PARTITION BY office) = 0 THEN 0
            ELSE round_even(value / SUM(value) OVER (PARTITION BY office) * 100 * 10, 0) / 10 END AS DOUBLE) AS office_share
FROM g"""

DECLARATION_ROLLUP_SQL = f"""WITH {LINES_CTE}
SELECT doc_no, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value,
       CAST(MAX(weight_kg) AS DOUBLE) AS weight, CAST(COALESCE(SUM(weight_kg), 0) AS DOUBLE) AS line_weight,
       CAST(COUNT(DISTINCT importer) AS BIGINT) AS importers, MIN(year) AS year
FROM lines WHERE doc_no IS NOT NULL GROUP BY doc_no"""
