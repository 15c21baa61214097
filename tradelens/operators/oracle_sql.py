"""Shared fragments of the DuckDB reference SQL used to test the jobs.

Each job module keeps its own reference query as a top-level constant built
from these fragments. The SQL is written directly from the definitions of the
measures, not generated from the Spark expressions, so the two check each other.
"""

from tradelens.functions.missing import MISSING_TOKENS

TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)

# RE2 class of the whitespace removed at the edges of a description.
WS_SQL = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def _text(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"


def _num(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


CLEAN_SELECT = ",\n  ".join(
    ["export_id", "row_no", "year_raw", "month"]
    + [_text(c) for c in ("tariff_code", "product_raw")]
    + [_num(c) for c in ("fob_usd", "fob_mxn", "fx_rate", "quantity", "weight_kg")]
    + [_text(c) for c in ("doc_no", "origin_country", "importer", "importer_state",
                          "importer_city", "customs_office", "supplier_name")]
)

def strip_upper_sql(c: str) -> str:
    """Upper-cased text with edge whitespace removed."""
    return f"regexp_replace(regexp_replace(upper({c}), '^{WS_SQL}+', ''), '{WS_SQL}+$', '')"


# Normalized description of an already cleaned product_raw (tokens are null).
NORMALIZED_SQL = f"CASE WHEN product_raw IS NULL THEN 'NAN' ELSE {strip_upper_sql('product_raw')} END"

# Normalized description of a stored product_raw (tokens still present).
RAW_NORMALIZED_SQL = (
    f"CASE WHEN product_raw IS NULL OR product_raw IN ({TOKENS_SQL}) THEN 'NAN' "
    f"ELSE {strip_upper_sql('product_raw')} END"
)

RULE_SQL = """CASE
    WHEN contains(norm, 'APEROL') THEN 1
    WHEN contains(norm, 'SANGRIA KIRKLAND') THEN 2
    WHEN contains(norm, 'MIMOSA KIRKLAND') THEN 3
    WHEN contains(norm, 'JINRO') THEN 4
    WHEN contains(norm, 'PREPARACION FERMENTADA') AND contains(norm, 'MANZANA') THEN 5
    WHEN contains(norm, 'BEBIDA ALCOHOLICA NATURAL A BASE DE MALTA') THEN 6
    WHEN contains(norm, 'SANGRIA') THEN 7
    WHEN contains(norm, 'TEQUILA') THEN 8
    WHEN contains(norm, 'SAKE') OR contains(norm, 'VINO DE ARROZ') THEN 9
    WHEN contains(norm, 'SIDRA') THEN 10
    WHEN contains(norm, 'CHIVAS') THEN 11
    WHEN contains(norm, 'STELLA ROSA') THEN 12
    WHEN contains(norm, 'VERDI') THEN 13
    WHEN contains(norm, 'MOSCATO') THEN 14
    WHEN contains(norm, 'APERITIVO') THEN 15
    WHEN contains(norm, 'ALCOHOL ETILICO') THEN 16
    WHEN contains(norm, 'AGUARDIENTE') THEN 17
  END"""

RULE_LABELS_SQL = """(VALUES (0, 'SIN REGLA'), (1, 'APERITIVO APEROL'), (2, 'SANGRIA KIRKLAND'),
  (3, 'MIMOSA KIRKLAND'), (4, 'BEBIDA JINRO (SOJU)'), (5, 'FERMENTADA DE MANZANA'),
  (6, 'BEBIDA BASE MALTA'), (7, 'SANGRIA'), (8, 'TEQUILA'), (9, 'SAKE / VINO ARROZ'),
  (10, 'SIDRA'), (11, 'WHISKY CHIVAS REGAL'), (12, 'BEBIDA STELLA ROSA'),
  (13, 'FERMENTADA ESPUMOSA VERDI'), (14, 'MOSCATO'), (15, 'APERITIVO (OTROS)'),
  (16, 'ALCOHOL ETILICO'), (17, 'AGUARDIENTE')) AS labels(rule, label)"""

CATEGORY_SQL = """CASE WHEN tariff_code LIKE '2206%' THEN 'Fermentadas (22.06)'
       WHEN tariff_code LIKE '2208%' THEN 'Destilados (22.08)' ELSE 'Otros' END"""

PRODUCT_TYPE_SQL = """CASE tariff_code
    WHEN '22060091' THEN 'Bebidas Fermentadas - Otras'
    WHEN '22060002' THEN 'Bebidas Fermentadas - Mezclas'
    WHEN '22060001' THEN 'Bebidas Refrescantes Base Limón'
    WHEN '22089003' THEN 'Tequila'
    WHEN '22089001' THEN 'Alcohol Etílico'
    WHEN '22089005' THEN 'Mezcal'
    WHEN '22089007' THEN 'Raicilla'
    WHEN '22089099' THEN 'Destilados - Los Demás'
    ELSE 'Otros' END"""

# Cleaned lines plus year, period, category, product type and product label.
LINES_CTE = f"""clean AS (
  SELECT
  {CLEAN_SELECT}
  FROM customs_lines
),
normed AS (
  SELECT *, {NORMALIZED_SQL} AS norm FROM clean
),
ruled AS (
  SELECT *, {RULE_SQL} AS rule FROM normed
),
lines AS (
  SELECT *,
    CAST(CASE WHEN year_raw < 100 THEN year_raw + 2000 ELSE year_raw END AS INTEGER) AS year,
    {CATEGORY_SQL} AS category,
    {PRODUCT_TYPE_SQL} AS product_type,
    CASE rule
      WHEN 1 THEN 'APERITIVO APEROL' WHEN 2 THEN 'SANGRIA KIRKLAND' WHEN 3 THEN 'MIMOSA KIRKLAND'
      WHEN 4 THEN 'BEBIDA JINRO (SOJU)' WHEN 5 THEN 'FERMENTADA DE MANZANA'
      WHEN 6 THEN 'BEBIDA BASE MALTA' WHEN 7 THEN 'SANGRIA' WHEN 8 THEN 'TEQUILA'
      WHEN 9 THEN 'SAKE / VINO ARROZ' WHEN 10 THEN 'SIDRA' WHEN 11 THEN 'WHISKY CHIVAS REGAL'
      WHEN 12 THEN 'BEBIDA STELLA ROSA' WHEN 13 THEN 'FERMENTADA ESPUMOSA VERDI'
      WHEN 14 THEN 'MOSCATO' WHEN 15 THEN 'APERITIVO (OTROS)' WHEN 16 THEN 'ALCOHOL ETILICO'
      WHEN 17 THEN 'AGUARDIENTE'
      ELSE substring(norm, 1, 50) END AS product
  FROM ruled
),
dated AS (
  SELECT *, CASE WHEN year IS NOT NULL AND month IS NOT NULL
    THEN CAST(year AS VARCHAR) || '-' || CASE WHEN month >= 0 AND month < 10 THEN '0' || CAST(month AS VARCHAR)
                                             WHEN month < 0 AND month > -10 THEN '-' || CAST(-month AS VARCHAR)
                                             ELSE CAST(month AS VARCHAR) END
    END AS period
  FROM lines
)"""
