"""Goods-description jobs: normalization, rule labelling, rule review, unit values.

Description-level jobs first reduce lines to one row per distinct raw
description (a partial + final hash aggregate), then normalize and classify
each distinct text once instead of once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.rules import DEFAULT_RULES, LABEL_LENGTH, NO_RULE_LABEL, classify, first_rule
from tradelens.functions.missing import present_amount, present_text
from tradelens.functions.text import normalize_text
from tradelens.operators.measures import prepared, value_sum
from tradelens.operators.oracle_sql import LINES_CTE, NORMALIZED_SQL, RAW_NORMALIZED_SQL, RULE_LABELS_SQL, RULE_SQL
from tradelens.operators.ordering import exact_median
from tradelens.operators.overlap import similar_pairs
from tradelens.operators.rule_index import first_rules
from tradelens.session import checkpointed, stored


def _distinct_descriptions(lines: DataFrame) -> DataFrame:
    """One row per distinct raw description (null included) with its row count."""
    return lines.groupBy("product_raw").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def normalize_product_text(lines: DataFrame) -> DataFrame:
    d = _distinct_descriptions(lines)
    return d.select("product_raw", normalize_text("product_raw").alias("normalized"), "rows")


def classify_product(lines: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Rule number and product label of every distinct description."""
    d = _distinct_descriptions(lines).withColumn("_n", normalize_text("product_raw"))
    return d.select(
        "product_raw",
        first_rule("_n", rules).cast("int").alias("rule"),
        classify("_n", rules).alias("product"),
        "rows",
    )


def _rules_of(rule_table: DataFrame, rule_set: str) -> DataFrame:
    return rule_table.where(F.col("rule_set") == rule_set).select("rule_no", "label", "all_of", "any_of")


def classify_with_rule_table(lines: DataFrame, rule_table: DataFrame, rule_set: str = "bebidas_v2") -> DataFrame:
    """Label distinct descriptions with a rule set read from a rule table, which may hold any number of rules."""
    d = stored(_distinct_descriptions(lines).withColumn("normalized", normalize_text("product_raw")), "descriptions")
    ruled = first_rules(d.select(F.col("normalized").alias("text")).distinct(), _rules_of(rule_table, rule_set))
    return d.join(ruled, F.col("normalized") == F.col("text")).select("product_raw", "rule_no", "label", "rows")


def rule_set_impact(lines: DataFrame, rule_table: DataFrame, old_set: str = "bebidas_v2", new_set: str = "revision_2025") -> DataFrame:
    """Lines, descriptions and value by their label under an old and a new rule set; null where no rule fires.

    A set without rules labels nothing, so all lines move from or to null.
    """
    raw = lines.groupBy("product_raw").agg(F.count(F.lit(1)).alias("rows"), value_sum(present_amount("fob_usd")).alias("value"))
    texts = stored(raw.groupBy(normalize_text("product_raw").alias("text")).agg(
        F.sum("rows").alias("rows"), F.sum("value").alias("value")), "normalized-descriptions")
    for side, rule_set in (("old", old_set), ("new", new_set)):
        labels = first_rules(texts.select("text"), _rules_of(rule_table, rule_set)).select(F.col("text").alias(side), F.col("label").alias(f"{side}_label"))
        texts = texts.join(labels, F.col("text") == F.col(side)).drop(side)
    return texts.groupBy("old_label", "new_label").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("descriptions"), F.sum("value").alias("value"))


def _classified_descriptions(lines: DataFrame, rules) -> DataFrame:
    """Distinct stored descriptions with rows, value and the rule that fires (null if none)."""
    d = lines.groupBy("product_raw").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        value_sum(F.when(~F.isnan("fob_usd"), F.col("fob_usd"))).alias("value"),
    )
    d = d.withColumn("_n", normalize_text("product_raw"))
    return d.withColumn("rule", first_rule("_n", rules))


def product_rule_hits(lines: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Rows and value caught by each rule (0 = no rule), every rule listed even when idle."""
    spark = lines.sparkSession
    d = _classified_descriptions(lines, rules)
    hits = d.groupBy(F.coalesce("rule", F.lit(0)).alias("rule")).agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("value").alias("value"))
    labels = spark.createDataFrame(
        [(0, NO_RULE_LABEL)] + [(r.number, r.label) for r in rules], "rule int, label string")
    return labels.join(hits, "rule", "left").select(
        F.col("rule").cast("int"), "label",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("value", F.lit(0.0)).alias("value"),
    )


def unclassified_descriptions(lines: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Descriptions no rule catches, by their 50-character label, with raw variants.

    Variants count distinct stored texts, so tokens and null count as variants
    of the 'NAN' label.
    """
    d = _classified_descriptions(lines, rules).where(F.col("rule").isNull())
    return d.groupBy(F.substring("_n", 1, LABEL_LENGTH).alias("label")).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("value").alias("value"),
        F.count(F.lit(1)).cast("long").alias("variants"),
    )


def similar_descriptions(lines: DataFrame, rules=DEFAULT_RULES, least: str = "0.8") -> DataFrame:
    """Pairs of descriptions that no rule catches and that share most of their words, with their numbers of lines.

    Of descriptions ``a`` and ``b`` a share of ``least`` or more of all their
    words is in both. Order and repetition of words don't matter.
    """
    # Stored first, so that the rules are tried once for each description instead of once for each line.
    described = stored(_distinct_descriptions(lines.where(present_text("product_raw").isNotNull())), "descriptions").select(
        normalize_text("product_raw").alias("text"), "rows")
    texts = stored(described.where(first_rule("text", rules).isNull()).groupBy("text").agg(F.sum("rows").alias("rows")), "unruled-texts")
    pairs = similar_pairs(texts.select("text"), least)
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("text").alias(f"text_{side}"), F.col("rows").alias(f"rows_{side}")), f"text_{side}")
    return pairs.select("text_a", "text_b", "similarity", "rows_a", "rows_b")


def _unit_values(lines: DataFrame) -> DataFrame:
    c = prepared(lines)
    return c.where(F.col("fob_usd").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") > 0)) \
        .withColumn("unit_value", F.col("fob_usd") / F.col("quantity"))


def unit_value_by_product(lines: DataFrame) -> DataFrame:
    """Average price per litre (total value / total litres) per product and year."""
    u = _unit_values(lines).where(F.col("year").isNotNull())
    agg = u.groupBy("product", "year").agg(
        F.sum("fob_usd").alias("value"), F.sum("quantity").alias("litres"),
        F.count(F.lit(1)).cast("long").alias("rows"))
    return agg.select("product", F.col("year").cast("int"), "value", "litres",
                      (F.col("value") / F.col("litres")).alias("unit_value"), "rows")


def unit_value_outliers(lines: DataFrame, min_rows: int = 20, threshold: float = 5.0) -> DataFrame:
    """Lines whose price per litre is more than ``threshold`` MADs from their product's median.

    Median and MAD are exact. They are small tables, one row per product, and
    checkpointed, so that joins to them can split a product holding many lines.
    The unit values are read five times, so they are stored once.
    """
    u = stored(_unit_values(lines).select("export_id", "row_no", "product", "unit_value"), "unit-values")
    medians = checkpointed(exact_median(u, ["product"], "unit_value"))
    deviation = F.abs(F.col("unit_value") - F.col("median"))
    deviations = u.join(medians, "product").select("product", deviation.alias("deviation"))
    mads = exact_median(deviations, ["product"], "deviation", "mad").drop("size")
    usual = checkpointed(medians.join(mads, "product").where((F.col("size") >= min_rows) & (F.col("mad") > 0)))
    return u.join(usual, "product").withColumn("score", deviation / F.col("mad")).where(F.col("score") > threshold).select(
        "export_id", "row_no", "product", "unit_value", "median", "mad", "score")


# The label of every normalized text under each rule set.
_RULED_TEXTS_SQL = f"""t AS (SELECT {RAW_NORMALIZED_SQL} AS norm, COUNT(*) AS rows, COALESCE(SUM(CASE WHEN NOT isnan(fob_usd) THEN fob_usd END), 0) AS value
      FROM customs_lines GROUP BY 1),
m AS (SELECT t.norm, r.rule_set, arg_min(r.label, r.rule_no) AS label FROM t JOIN product_rules r
      ON len(list_filter(r.all_of, lambda w: NOT contains(t.norm, w))) = 0
     AND (len(r.any_of) = 0 OR len(list_filter(r.any_of, lambda w: contains(t.norm, w))) > 0)
      GROUP BY t.norm, r.rule_set)"""

RULE_SET_IMPACT_SQL = f"""WITH {_RULED_TEXTS_SQL}
SELECT o.label AS old_label, n.label AS new_label, CAST(SUM(t.rows) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS descriptions, CAST(SUM(t.value) AS DOUBLE) AS value
FROM t LEFT JOIN m o ON o.norm = t.norm AND o.rule_set = 'bebidas_v2' LEFT JOIN m n ON n.norm = t.norm AND n.rule_set = 'revision_2025'
GROUP BY o.label, n.label"""

_WORDS_SQL = r"list_distinct(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))"

SIMILAR_DESCRIPTIONS_SQL = f"""WITH {LINES_CTE},
n AS (SELECT norm AS text, {RULE_SQL} AS rule FROM (
  SELECT {NORMALIZED_SQL} AS norm FROM lines WHERE product_raw IS NOT NULL) q),
t AS (SELECT text, {_WORDS_SQL} AS w, COUNT(*) AS rows FROM n WHERE rule IS NULL GROUP BY text),
p AS (SELECT a.text AS text_a, b.text AS text_b, len(list_intersect(a.w, b.w)) AS shared, len(a.w) + len(b.w) AS n, a.rows AS rows_a, b.rows AS rows_b
      FROM t a JOIN t b ON a.text < b.text)
SELECT text_a, text_b, CAST(shared / (n - shared) AS DOUBLE) AS similarity, CAST(rows_a AS BIGINT) AS rows_a, CAST(rows_b AS BIGINT) AS rows_b
FROM p WHERE n > 0 AND 9 * shared >= 4 * n"""

NORMALIZE_PRODUCT_TEXT_SQL = f"""SELECT product_raw, {RAW_NORMALIZED_SQL} AS normalized,
  CAST(COUNT(*) AS BIGINT) AS rows
FROM customs_lines GROUP BY product_raw"""

_RAW_RULED = f"""raw AS (
  SELECT product_raw, CASE WHEN isnan(fob_usd) THEN NULL ELSE fob_usd END AS fob_usd,
         {RAW_NORMALIZED_SQL} AS norm
  FROM customs_lines
),
ruled AS (SELECT *, {RULE_SQL} AS rule FROM raw)"""

CLASSIFY_PRODUCT_SQL = f"""WITH {_RAW_RULED}
SELECT r.product_raw, CAST(r.rule AS INTEGER) AS rule,
       COALESCE(MIN(labels.label), substring(r.norm, 1, 50)) AS product, CAST(COUNT(*) AS BIGINT) AS rows
FROM ruled r LEFT JOIN {RULE_LABELS_SQL} ON labels.rule = r.rule
GROUP BY r.product_raw, r.rule, r.norm"""

PRODUCT_RULE_HITS_SQL = f"""WITH {_RAW_RULED},
h AS (SELECT COALESCE(rule, 0) AS rule, COUNT(*) AS rows, COALESCE(SUM(fob_usd), 0) AS value FROM ruled GROUP BY 1)
SELECT CAST(labels.rule AS INTEGER) AS rule, labels.label, CAST(COALESCE(h.rows, 0) AS BIGINT) AS rows,
       CAST(COALESCE(h.value, 0) AS DOUBLE) AS value
FROM {RULE_LABELS_SQL} LEFT JOIN h ON h.rule = labels.rule"""

UNCLASSIFIED_DESCRIPTIONS_SQL = f"""WITH {_RAW_RULED}
SELECT substring(norm, 1, 50) AS label, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(fob_usd), 0) AS DOUBLE) AS value,
       CAST(COUNT(DISTINCT product_raw) + MAX(CASE WHEN product_raw IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS variants
FROM ruled WHERE rule IS NULL GROUP BY 1"""

UNIT_VALUE_BY_PRODUCT_SQL = f"""WITH {LINES_CTE}
SELECT product, year, CAST(SUM(fob_usd) AS DOUBLE) AS value, CAST(SUM(quantity) AS DOUBLE) AS litres,
       CAST(SUM(fob_usd) / SUM(quantity) AS DOUBLE) AS unit_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM lines WHERE fob_usd IS NOT NULL AND quantity IS NOT NULL AND quantity > 0 AND year IS NOT NULL
GROUP BY product, year"""

UNIT_VALUE_OUTLIERS_SQL = f"""WITH {LINES_CTE},
u AS (SELECT export_id, row_no, product, fob_usd / quantity AS uv FROM lines
      WHERE fob_usd IS NOT NULL AND quantity IS NOT NULL AND quantity > 0),
m AS (SELECT product, median(uv) AS med, COUNT(*) AS n FROM u GROUP BY product),
d AS (SELECT u.product, median(abs(u.uv - m.med)) AS mad FROM u JOIN m USING (product) GROUP BY u.product)
SELECT u.export_id, u.row_no, u.product, CAST(u.uv AS DOUBLE) AS unit_value, CAST(m.med AS DOUBLE) AS median,
       CAST(d.mad AS DOUBLE) AS mad, CAST(abs(u.uv - m.med) / d.mad AS DOUBLE) AS score
FROM u JOIN m USING (product) JOIN d USING (product)
WHERE m.n >= 20 AND d.mad > 0 AND abs(u.uv - m.med) / d.mad > 5"""
