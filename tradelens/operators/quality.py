"""Data-quality and coverage reports on delivered exports.

Per-export reports are single hash aggregations keyed by export_id; joins
with the exports and tariff tables run after lines are pre-aggregated, or
against tables of fixed size, so no line-sized shuffle is added for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.calendar import full_year, month_index, period_key
from tradelens.functions.missing import DATA_COLUMNS, clean_lines, present_amount, present_text
from tradelens.functions.rounding import percent
from tradelens.functions.tariff import product_type, tariff_category
from tradelens.functions.text import strip_edges
from tradelens.operators.measures import value_sum
from tradelens.operators.oracle_sql import CATEGORY_SQL, LINES_CTE, PRODUCT_TYPE_SQL
from tradelens.operators.ordering import positions


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """Sheet rows loaded more than once, with the number of copies.

    Rows sharing (export_id, row_no) are copies of one sheet row, so grouping
    on those two columns finds the same groups as comparing all columns while
    shuffling two columns instead of eighteen.
    """
    return lines.groupBy("export_id", "row_no").agg(F.count(F.lit(1)).cast("long").alias("copies")) \
        .where(F.col("copies") >= 2)


def period_from_index(exports: DataFrame) -> DataFrame:
    return exports.select(
        "export_id", "period_from",
        (F.year("period_from") * 12 + F.month("period_from")).alias("from_idx"))


def late_lines_report(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Lines declared for a month before their file's claimed first month, once per sheet row."""
    c = lines.select("export_id", "row_no", full_year("year_raw").alias("year"), "month") \
        .where(F.col("year").isNotNull() & F.col("month").isNotNull())
    c = c.withColumn("m_idx", month_index("year", "month"))
    joined = c.join(period_from_index(exports), "export_id")
    late = joined.where(F.col("m_idx") < F.col("from_idx")).dropDuplicates(["export_id", "row_no"])
    return late.select(
        "export_id", "row_no", period_key("year", "month").alias("period"), "period_from",
        (F.col("from_idx") - F.col("m_idx")).cast("int").alias("months_late"))


def line_quality_report(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Defect counts per export: missing fields, bad months and codes, repeats, late rows."""
    c = clean_lines(lines)
    per = c.groupBy("export_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(F.col("year_raw").isNull(), 1)).cast("long").alias("missing_year"),
        F.count(F.when(F.col("month").isNull(), 1)).cast("long").alias("missing_month"),
        F.count(F.when(~F.col("month").between(1, 12), 1)).cast("long").alias("bad_month"),
        F.count(F.when(~F.col("tariff_code").rlike(r"\A[0-9]{8}\z"), 1)).cast("long").alias("bad_code"),
        F.count(F.when(F.col("fob_usd").isNull(), 1)).cast("long").alias("missing_value"),
        F.count(F.when(F.col("doc_no").isNull(), 1)).cast("long").alias("missing_doc"),
        F.count(F.when(F.col("product_raw").isNull() | (strip_edges(F.col("product_raw")) == ""), 1))
        .cast("long").alias("missing_description"),
        (F.count(F.lit(1)) - F.countDistinct("row_no")).cast("long").alias("repeated_rows"),
    )
    # Late rows: pre-aggregate lines per (export, month) before meeting the exports table.
    months = c.select("export_id", month_index(full_year("year_raw"), F.col("month")).alias("m_idx")) \
        .where(F.col("m_idx").isNotNull()).groupBy("export_id", "m_idx").agg(F.count(F.lit(1)).alias("n"))
    late = months.join(period_from_index(exports), "export_id").groupBy("export_id").agg(
        F.coalesce(F.sum(F.when(F.col("m_idx") < F.col("from_idx"), F.col("n"))), F.lit(0)).cast("long")
        .alias("late_rows"))
    known = exports.select("export_id", F.lit(True).alias("_known"))
    out = per.join(late, "export_id", "left").join(known, "export_id", "left")
    return out.select(
        "export_id", "rows", "missing_year", "missing_month", "bad_month", "bad_code", "missing_value",
        "missing_doc", "missing_description", "repeated_rows",
        F.when(F.col("_known"), F.coalesce("late_rows", F.lit(0))).cast("long").alias("late_rows"))


def load_profile(lines: DataFrame) -> DataFrame:
    """Rows, distinct tariff codes and first and last declared month per export."""
    c = clean_lines(lines).withColumn("period", period_key(full_year("year_raw"), F.col("month")))
    return c.groupBy("export_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("tariff_code").cast("long").alias("codes"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def fx_consistency_report(lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per export: lines whose peso value disagrees with dollars × rate by more than 1%."""
    c = clean_lines(lines).withColumn("_expected", F.col("fob_usd") * F.col("fx_rate"))
    checked = F.col("fob_mxn").isNotNull() & F.col("_expected").isNotNull() & (F.col("_expected") > 0)
    gap = F.abs(F.col("fob_mxn") - F.col("_expected"))
    return c.groupBy("export_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(checked, 1)).cast("long").alias("checked"),
        F.count(F.when(checked & (gap > tolerance * F.col("_expected")), 1)).cast("long").alias("inconsistent"),
        F.max(F.when(checked, F.abs(F.col("fob_mxn") / F.col("_expected") - 1.0))).alias("max_gap"),
    )


def unknown_tariff_codes(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Codes missing from the tariff schedule, or used in a month outside their validity.

    Codes compare as stored, so a missing-value token in their column is an
    unlisted code. Lines are added up by code and month before they meet the schedule.
    """
    sched = schedule.select(
        F.col("tariff_code").alias("_code"),
        (F.year("valid_from") * 12 + F.month("valid_from")).alias("vf_idx"),
        F.dayofmonth("valid_from").alias("vf_day"),
        (F.year("valid_to") * 12 + F.month("valid_to")).alias("vt_idx"))
    months = lines.where(F.col("tariff_code").isNotNull()).select(
        "tariff_code", present_amount("fob_usd").alias("fob_usd"),
        F.when(F.col("month").between(1, 12), month_index(full_year("year_raw"), F.col("month"))).alias("m_idx")).groupBy(
        "tariff_code", "m_idx").agg(F.count(F.lit(1)).alias("n"), F.sum("fob_usd").alias("v"))
    j = months.join(sched, months["tariff_code"] == sched["_code"], "left")
    before = (F.col("m_idx") < F.col("vf_idx")) | ((F.col("m_idx") == F.col("vf_idx")) & (F.col("vf_day") > 1))
    after = F.col("vt_idx").isNotNull() & (F.col("m_idx") > F.col("vt_idx"))
    reason = (F.when(F.col("_code").isNull(), F.lit("unlisted"))
              .when(F.col("m_idx").isNotNull() & (before | after), F.lit("out_of_validity")))
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).groupBy("tariff_code", "reason").agg(
        F.sum("n").cast("long").alias("rows"), value_sum("v").alias("value"))


def tariff_code_repair(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Malformed tariff codes that stand for a scheduled one, with what they are now and would be repaired.

    Repairing removes edge whitespace, a final ``.0`` and dots.
    """
    repaired = F.replace(F.regexp_replace(strip_edges(F.col("tariff_code")), r"\.0\z", ""), F.lit("."), F.lit(""))
    codes = lines.select(present_text("tariff_code").alias("tariff_code"), present_amount("fob_usd").alias("fob_usd")).where(
        F.col("tariff_code").isNotNull()).groupBy("tariff_code").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), value_sum("fob_usd").alias("value")).withColumn("repaired", repaired)
    listed = schedule.select(F.col("tariff_code").alias("listed")).distinct()
    return codes.join(listed, F.col("tariff_code") == F.col("listed"), "left_anti").join(
        listed, F.col("repaired") == F.col("listed"), "left_semi").select(
        "tariff_code", "repaired", tariff_category("tariff_code").alias("category"), tariff_category("repaired").alias("repaired_category"),
        product_type("tariff_code").alias("product_type"), product_type("repaired").alias("repaired_type"), "rows", "value")


def tariff_coverage(lines: DataFrame) -> DataFrame:
    """Rows and value per stored tariff code text (null included), largest first."""
    c = lines.select("tariff_code", present_amount("fob_usd").alias("fob_usd"))
    agg = c.groupBy("tariff_code").agg(F.count(F.lit(1)).cast("long").alias("rows"), value_sum("fob_usd").alias("value"))
    total = c.agg(F.count(F.lit(1))).scalar()
    ranked = positions(agg, [], [F.col("rows").desc(), F.col("tariff_code").asc_nulls_last()], "pos")
    return ranked.select(
        "tariff_code", tariff_category("tariff_code").alias("category"),
        product_type("tariff_code").alias("product_type"), "rows", "value",
        percent(F.col("rows"), total, 1).alias("share"), (F.col("pos") + 1).cast("int").alias("rank"))


def export_overlap_report(secondary: DataFrame, primary: DataFrame) -> DataFrame:
    """Secondary-export rows not accounted for by an equal primary row (multiset difference).

    Only primary rows with the hash of some secondary row can account for one, so
    the others go first. Most rows occur once: adding them up before they are
    shuffled would only fill the tasks' memory, so those left are brought together
    by hash and then counted on the 16 data columns. Null equals null and NaN equals
    NaN in Spark's grouping and hashes.
    """
    s, p = (t.select(*DATA_COLUMNS, F.xxhash64(*DATA_COLUMNS).alias("_h"), F.lit(n).alias("_s"), F.lit(1 - n).alias("_p")) for t, n in ((secondary, 1), (primary, 0)))
    both = s.unionByName(p.join(s.select("_h").distinct(), "_h", "left_semi")).repartition("_h")
    agg = both.groupBy("_h", *DATA_COLUMNS).agg(F.sum("_s").alias("_sn"), F.sum("_p").alias("_pn"))
    return agg.where(F.col("_sn") > F.col("_pn")).select(
        *DATA_COLUMNS, (F.col("_sn") - F.col("_pn")).cast("long").alias("extra_rows"))


DUPLICATE_LINES_REPORT_SQL = """SELECT export_id, row_no, CAST(COUNT(*) AS BIGINT) AS copies
FROM customs_lines GROUP BY ALL HAVING COUNT(*) >= 2"""

LATE_LINES_REPORT_SQL = """WITH l AS (
  SELECT DISTINCT c.export_id, c.row_no,
         CASE WHEN c.year_raw < 100 THEN c.year_raw + 2000 ELSE c.year_raw END AS y, c.month AS m, e.period_from
  FROM customs_lines c JOIN exports e ON c.export_id = e.export_id
  WHERE c.year_raw IS NOT NULL AND c.month IS NOT NULL)
SELECT export_id, row_no, CAST(y AS VARCHAR) || '-' || lpad(CAST(m AS VARCHAR), 2, '0') AS period, period_from,
       CAST((year(period_from) * 12 + month(period_from)) - (y * 12 + m) AS INTEGER) AS months_late
FROM l WHERE y * 12 + m < year(period_from) * 12 + month(period_from)"""

LINE_QUALITY_REPORT_SQL = f"""WITH {LINES_CTE}
SELECT l.export_id, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE year_raw IS NULL) AS BIGINT) AS missing_year,
  CAST(COUNT(*) FILTER (WHERE month IS NULL) AS BIGINT) AS missing_month,
  CAST(COUNT(*) FILTER (WHERE month IS NOT NULL AND (month < 1 OR month > 12)) AS BIGINT) AS bad_month,
  CAST(COUNT(*) FILTER (WHERE tariff_code IS NOT NULL AND NOT regexp_full_match(tariff_code, '[0-9]{{8}}')) AS BIGINT) AS bad_code,
  CAST(COUNT(*) FILTER (WHERE fob_usd IS NULL) AS BIGINT) AS missing_value,
  CAST(COUNT(*) FILTER (WHERE doc_no IS NULL) AS BIGINT) AS missing_doc,
  CAST(COUNT(*) FILTER (WHERE product_raw IS NULL OR norm = '') AS BIGINT) AS missing_description,
  CAST(COUNT(*) - COUNT(DISTINCT row_no) AS BIGINT) AS repeated_rows,
  CAST(CASE WHEN MAX(e.export_id) IS NULL THEN NULL ELSE COUNT(*) FILTER (
     WHERE year IS NOT NULL AND month IS NOT NULL
       AND year * 12 + month < year(e.period_from) * 12 + month(e.period_from)) END AS BIGINT) AS late_rows
FROM lines l LEFT JOIN exports e ON l.export_id = e.export_id
GROUP BY l.export_id"""

LOAD_PROFILE_SQL = f"""WITH {LINES_CTE}
SELECT export_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT tariff_code) AS BIGINT) AS codes,
       MIN(period) AS first_period, MAX(period) AS last_period
FROM dated GROUP BY export_id"""

FX_CONSISTENCY_REPORT_SQL = f"""WITH {LINES_CTE},
x AS (SELECT export_id, fob_mxn, fob_usd * fx_rate AS e,
             (fob_mxn IS NOT NULL AND fob_usd IS NOT NULL AND fx_rate IS NOT NULL AND fob_usd * fx_rate > 0) AS ok
      FROM lines)
SELECT export_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE ok) AS BIGINT) AS checked,
       CAST(COUNT(*) FILTER (WHERE ok AND abs(fob_mxn - e) > 0.01 * e) AS BIGINT) AS inconsistent,
       CAST(MAX(abs(fob_mxn / e - 1)) FILTER (WHERE ok) AS DOUBLE) AS max_gap
FROM x GROUP BY export_id"""

UNKNOWN_TARIFF_CODES_SQL = """WITH l AS (
  SELECT tariff_code, CASE WHEN isnan(fob_usd) THEN NULL ELSE fob_usd END AS fob_usd,
         CASE WHEN year_raw < 100 THEN year_raw + 2000 ELSE year_raw END AS year, month
  FROM customs_lines WHERE tariff_code IS NOT NULL),
x AS (
  SELECT l.tariff_code, l.fob_usd,
    CASE WHEN s.tariff_code IS NULL THEN 'unlisted'
         WHEN l.year IS NOT NULL AND l.month BETWEEN 1 AND 12
              AND (make_date(l.year, l.month, 1) < s.valid_from
                   OR (s.valid_to IS NOT NULL AND make_date(l.year, l.month, 1) > s.valid_to))
         THEN 'out_of_validity' END AS reason
  FROM l LEFT JOIN tariff_schedule s ON l.tariff_code = s.tariff_code)
SELECT tariff_code, reason, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value
FROM x WHERE reason IS NOT NULL GROUP BY tariff_code, reason"""

TARIFF_COVERAGE_SQL = f"""WITH g AS (
  SELECT tariff_code, COUNT(*) AS rows,
         COALESCE(SUM(CASE WHEN isnan(fob_usd) THEN NULL ELSE fob_usd END), 0) AS value
  FROM customs_lines GROUP BY tariff_code)
SELECT tariff_code, {CATEGORY_SQL} AS category, {PRODUCT_TYPE_SQL} AS product_type,
       CAST(rows AS BIGINT) AS rows, CAST(value AS DOUBLE) AS value,
       CAST(round_even(rows * 100.0 / SUM(rows) OVER () * 10, 0) / 10 AS DOUBLE) AS share,
       CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, tariff_code ASC NULLS LAST) AS INTEGER) AS rank
FROM g"""

_DATA_COLS_SQL = ", ".join(DATA_COLUMNS)

EXPORT_OVERLAP_REPORT_SQL = f"""WITH s AS (SELECT {_DATA_COLS_SQL}, COUNT(*) AS n FROM secondary_lines GROUP BY ALL),
p AS (SELECT {_DATA_COLS_SQL}, COUNT(*) AS n FROM customs_lines GROUP BY ALL)
SELECT s.year_raw, s.month, s.tariff_code, s.product_raw, s.fob_usd, s.fob_mxn, s.fx_rate, s.quantity,
       s.weight_kg, s.doc_no, s.origin_country, s.importer, s.importer_state, s.importer_city,
       s.customs_office, s.supplier_name, CAST(s.n - COALESCE(p.n, 0) AS BIGINT) AS extra_rows
FROM s LEFT JOIN p ON {" AND ".join(f"s.{c} IS NOT DISTINCT FROM p.{c}" for c in DATA_COLUMNS)}
WHERE s.n > COALESCE(p.n, 0)"""
