"""Measures and derived columns shared by the summary jobs.

Every job applies the same conventions: missing values are nulls after
``clean_lines``; the value measure is the sum of present FOB USD amounts, 0 when
there is none; operations count lines with a document number, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.calendar import full_year, period_key
from tradelens.functions.missing import clean_lines
from tradelens.functions.rules import DEFAULT_RULES, classify
from tradelens.functions.tariff import product_type, tariff_category
from tradelens.functions.text import normalize_text


def value_sum(col: str = "fob_usd") -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0)).cast("double")


def compared(value: str = "value") -> Column:
    """The total that rankings compare: to a hundredth of a cent.

    Sums of doubles differ in their last digits with the order of addition;
    0.1 + 0.2 and 0.3 are equal totals and have to tie.
    """
    return F.round(value, 4)


def ops_count(col: str = "doc_no") -> Column:
    return F.count(col).cast("long")


def distinct_count(col: str) -> Column:
    return F.countDistinct(col).cast("long")


def derive(lines: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Append year, period, category, product_type and product; drops no row.

    The derived columns are pure expressions of one row, so they stay in the
    same whole-stage-generated code as the scan and need no shuffle.
    """
    # Normalize once in its own projection; the rule CASE then tests the stored
    # text instead of re-evaluating the normalization in every branch.
    normed = lines.withColumn("_normalized", normalize_text("product_raw"))
    return normed.withColumns(
        {
            "year": full_year("year_raw"),
            "period": period_key(full_year("year_raw"), F.col("month")),
            "category": tariff_category("tariff_code"),
            "product_type": product_type("tariff_code"),
            "product": classify("_normalized", rules),
        }
    ).drop("_normalized")


def prepared(lines: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Cleaned lines with the derived columns, the input of every summary job."""
    return derive(clean_lines(lines), rules)


def with_year_category(lines: DataFrame) -> DataFrame:
    """Cleaned lines with only year and category added (cheaper than ``prepared``)."""
    return clean_lines(lines).withColumns(
        {"year": full_year("year_raw"), "category": tariff_category("tariff_code")}
    )
