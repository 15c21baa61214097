"""Line-level jobs: typed conforming, enrichment, the published fact table and drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.missing import (
    AMOUNT_COLUMNS, LINE_COLUMNS, MISSING_TOKENS, TEXT_COLUMNS, present_amount, present_text,
)
from tradelens.functions.tariff import CATEGORY_PREFIXES, tariff_category
from tradelens.operators.measures import derive, prepared
from tradelens.session import new_version_path

DECIMAL_TYPE = "decimal(18,4)"

# Published fact-table column names and the line column each one holds.
FACT_COLUMNS = (
    ("anio", "year"), ("mes", "month"), ("fecha", "period"), ("categoria", "category"),
    ("tipo_producto", "product_type"), ("producto", "product"), ("importador", "importer"),
    ("estado", "importer_state"), ("aduana", "customs_office"), ("pais_origen", "origin_country"),
    ("proveedor", "supplier_name"), ("fob_usd", "fob_usd"), ("fob_mxn", "fob_mxn"),
    ("tasa_cambio", "fx_rate"), ("cantidad_litros", "quantity"), ("nro_doc", "doc_no"),
)
FACT_SOURCE = dict(FACT_COLUMNS)


def conform_lines(lines: DataFrame) -> DataFrame:
    """Typed lines: tokens become null text, NaN becomes null, amounts become DECIMAL(18,4).

    Amounts are rounded half up to four places; a value too large for the
    decimal type becomes null rather than failing the job.
    """
    cols = []
    for name in LINE_COLUMNS:
        if name in TEXT_COLUMNS:
            cols.append(present_text(name).alias(name))
        elif name in AMOUNT_COLUMNS:
            cols.append(present_amount(name).try_cast(DECIMAL_TYPE).alias(name))
        else:
            cols.append(F.col(name))
    return lines.select(*cols)


def enrich_lines(lines: DataFrame) -> DataFrame:
    """All 18 columns as delivered plus year, period, category, product_type and product."""
    return derive(lines.select(*LINE_COLUMNS))


def category_filter(lines: DataFrame, category: str) -> DataFrame:
    """Lines of one tariff category, by equality on the derived category.

    For the two heading categories the equivalent prefix test on the stored
    code is added too, so the scan can skip row groups of other headings.
    """
    prefixes = [p for p, label in CATEGORY_PREFIXES if label == category]
    narrowed = lines.where(F.col("tariff_code").startswith(prefixes[0])) if prefixes else lines
    return narrowed.where(tariff_category("tariff_code") == category)


def fact_table(lines: DataFrame) -> DataFrame:
    """Every line under the sixteen published names, tokens and NaN as null."""
    facts = prepared(lines)
    return facts.select(
        F.col("year").cast("int").alias("anio"),
        F.col("month").cast("int").alias("mes"),
        *[F.col(src).alias(name) for name, src in FACT_COLUMNS[2:]],
    )


def write_fact_table(facts: DataFrame, path: str) -> str:
    """Write facts as Parquet split by year into a new version of ``path``; return its folder.

    Readers take the newest version, so the table is replaced whole without
    deleting the previous one.
    """
    version = new_version_path(path)
    facts.write.partitionBy("anio").parquet(version)
    return version


DEFAULT_EXPLORER_FILTERS = {
    "anio": 2022,
    "categoria": "Fermentadas (22.06)",
    "pais_origen": "ITALIA",
    "estado": "NUEVO LEON",
}


def _scan_filters(filters: dict) -> list:
    """Predicates on stored columns implied by the fact filters.

    They are necessary conditions only (the exact filters still apply after
    derivation) but they reach the Parquet scan, so row groups that cannot
    match are skipped.
    """
    out = []
    for name, value in filters.items():
        src = FACT_SOURCE.get(name)
        if value is None:
            continue
        if name == "anio":
            years = [value] + ([value - 2000] if value < 2100 else [])
            out.append(F.col("year_raw").isin(*years))
        elif name == "mes":
            out.append(F.col("month") == value)
        elif name == "categoria":
            prefixes = [p for p, label in CATEGORY_PREFIXES if label == value]
            if prefixes:
                out.append(F.col("tariff_code").startswith(prefixes[0]))
        elif src in TEXT_COLUMNS and value not in MISSING_TOKENS:
            out.append(F.col(src) == value)
    return out


def fact_explorer(lines: DataFrame, filters: dict | None = None) -> DataFrame:
    """Fact rows matching every equality filter; a null never matches. No limit, no order."""
    filters = DEFAULT_EXPLORER_FILTERS if filters is None else filters
    unknown = set(filters) - set(FACT_SOURCE)
    if unknown:
        raise ValueError(f"not fact columns: {sorted(unknown)}")
    narrowed = lines
    for pred in _scan_filters(filters):
        narrowed = narrowed.where(pred)
    facts = fact_table(narrowed)
    for name, value in filters.items():
        facts = facts.where(F.col(name) == F.lit(value)) if value is not None else facts.where(F.lit(False))
    return facts


def _conform_sql() -> str:
    from tradelens.operators.oracle_sql import TOKENS_SQL

    def text(c):
        return f"CASE WHEN {c} IN ({TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"

    def amount(c):
        return f"CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS DECIMAL(18,4)) AS {c}"

    cols = []
    for name in LINE_COLUMNS:
        cols.append(text(name) if name in TEXT_COLUMNS else amount(name) if name in AMOUNT_COLUMNS else name)
    return "SELECT " + ",\n  ".join(cols) + "\nFROM customs_lines"


CONFORM_LINES_SQL = _conform_sql()


def _enrich_sql() -> str:
    from tradelens.operators.oracle_sql import CATEGORY_SQL, PRODUCT_TYPE_SQL, RAW_NORMALIZED_SQL, RULE_SQL
    return f"""WITH n AS (
  SELECT *, {RAW_NORMALIZED_SQL} AS norm,
         CAST(CASE WHEN year_raw < 100 THEN year_raw + 2000 ELSE year_raw END AS INTEGER) AS year
  FROM customs_lines),
r AS (SELECT *, {RULE_SQL} AS rule FROM n)
SELECT {", ".join("r." + c for c in LINE_COLUMNS)}, r.year,
  CASE WHEN r.year IS NOT NULL AND r.month IS NOT NULL THEN printf('%d-%02d', r.year, r.month) END AS period,
  {CATEGORY_SQL} AS category, {PRODUCT_TYPE_SQL} AS product_type,
  COALESCE(l.label, substring(r.norm, 1, 50)) AS product
FROM r LEFT JOIN (VALUES (1, 'APERITIVO APEROL'), (2, 'SANGRIA KIRKLAND'), (3, 'MIMOSA KIRKLAND'),
  (4, 'BEBIDA JINRO (SOJU)'), (5, 'FERMENTADA DE MANZANA'), (6, 'BEBIDA BASE MALTA'), (7, 'SANGRIA'),
  (8, 'TEQUILA'), (9, 'SAKE / VINO ARROZ'), (10, 'SIDRA'), (11, 'WHISKY CHIVAS REGAL'),
  (12, 'BEBIDA STELLA ROSA'), (13, 'FERMENTADA ESPUMOSA VERDI'), (14, 'MOSCATO'),
  (15, 'APERITIVO (OTROS)'), (16, 'ALCOHOL ETILICO'), (17, 'AGUARDIENTE')) AS l(rule, label) ON l.rule = r.rule"""


ENRICH_LINES_SQL = _enrich_sql()


def _fact_sql(where: str = "") -> str:
    from tradelens.operators.oracle_sql import LINES_CTE
    return f"""WITH {LINES_CTE}
SELECT year AS anio, month AS mes, period AS fecha, category AS categoria, product_type AS tipo_producto,
       product AS producto, importer AS importador, importer_state AS estado, customs_office AS aduana,
       origin_country AS pais_origen, supplier_name AS proveedor, fob_usd, fob_mxn, fx_rate AS tasa_cambio,
       quantity AS cantidad_litros, doc_no AS nro_doc
FROM dated{where}"""


FACT_TABLE_SQL = _fact_sql()
FACT_EXPLORER_SQL = _fact_sql(
    "\nWHERE year = 2022 AND category = 'Fermentadas (22.06)' AND origin_country = 'ITALIA'"
    " AND importer_state = 'NUEVO LEON'")
