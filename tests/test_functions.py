"""Column functions on small hand-built rows, including odd values."""

import pytest
from pyspark.sql import functions as F

from tradelens.functions.calendar import full_year, period_key
from tradelens.functions.missing import present_amount, present_text
from tradelens.functions.rounding import growth_percent, round_half_even
from tradelens.functions.rules import DEFAULT_RULES, classify, first_rule
from tradelens.functions.tariff import product_type, tariff_category
from tradelens.functions.text import normalize_text


def col_values(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {schema}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_full_year(spark):
    assert col_values(spark, [0, 22, 99, 100, 2024, None], "int", full_year) == [2000, 2022, 2099, 100, 2024, None]


def test_period_key_pads_but_does_not_check_month(spark):
    df = spark.createDataFrame([(2024, 7), (2024, 13), (2024, None), (2024, 0)], "y int, m int")
    got = [r[0] for r in df.select(period_key("y", "m")).collect()]
    assert got == ["2024-07", "2024-13", None, "2024-00"]


def test_tariff_category_and_type(spark):
    codes = ["22069999", "22089003", None, " 22060091", "2206.00.91", "22060091.0", "22030001"]
    cats = col_values(spark, codes, "string", tariff_category)
    assert cats == ["Fermentadas (22.06)", "Destilados (22.08)", "Otros", "Otros",
                    "Fermentadas (22.06)", "Fermentadas (22.06)", "Otros"]
    types = col_values(spark, codes, "string", product_type)
    assert types == ["Otros", "Tequila", "Otros", "Otros", "Otros", "Otros", "Otros"]


def test_missing_tokens_and_nan(spark):
    assert col_values(spark, ["N/A", "", "nan", "NAN", " NA", None, "x"], "string", present_text) == \
        [None, None, None, "NAN", " NA", None, "x"]
    got = col_values(spark, [float("nan"), 1.5, None], "double", present_amount)
    assert got == [None, 1.5, None]


def test_normalize_strips_unicode_whitespace_only_at_edges(spark):
    raw = ["\tron ", "   ", "  licor  de cafe ", None, "N/A", "sangría", "straße"]
    got = col_values(spark, raw, "string", normalize_text)
    assert got == ["RON", "", "LICOR  DE CAFE", "NAN", "NAN", "SANGRÍA", "STRASSE"]


@pytest.mark.parametrize("text,label", [
    ("tequila con sangria", "SANGRIA"),
    ("kirkland sangria", "SANGRIA"),
    ("sangria kirkland 1.5l", "SANGRIA KIRKLAND"),
    ("aperitivo aperol", "APERITIVO APEROL"),
    ("aperitivo amargo", "APERITIVO (OTROS)"),
    ("keepsake", "SAKE / VINO ARROZ"),
    ("vino de arroz", "SAKE / VINO ARROZ"),
    ("verdicchio", "FERMENTADA ESPUMOSA VERDI"),
    ("manzana, preparacion fermentada", "FERMENTADA DE MANZANA"),
    ("preparacion fermentada de pera", "PREPARACION FERMENTADA DE PERA"),
    ("sangría roja", "SANGRÍA ROJA"),
    ("   ", ""),
])
def test_rule_order_and_fallback(spark, text, label):
    got = col_values(spark, [text], "string", lambda c: classify(normalize_text(c)))
    assert got == [label]


def test_fallback_label_is_fifty_characters_not_retrimmed(spark):
    text = "x" * 49 + " " + "y" * 10
    got = col_values(spark, [text], "string", lambda c: classify(normalize_text(c)))
    assert got == ["X" * 49 + " "]


def test_first_rule_numbers(spark):
    texts = [" ".join(r.all_of + r.any_of[:1]).lower() for r in DEFAULT_RULES]
    got = col_values(spark, texts, "string", lambda c: first_rule(normalize_text(c)))
    # A text made of a rule's own words fires that rule or an earlier one that shadows it.
    assert all(g is not None and g <= r.number for g, r in zip(got, DEFAULT_RULES))
    assert got[6] == 7 and got[0] == 1 and got[14] == 15
    assert col_values(spark, ["licor de cafe"], "string", lambda c: first_rule(normalize_text(c))) == [None]


def test_round_half_even_on_doubles(spark):
    got = col_values(spark, [0.125, 1.015, 2.665, 8.345, 31.25], "double", lambda c: round_half_even(c, 2))
    assert got == [0.12, 1.01, 2.66, 8.35, 31.25]
    assert col_values(spark, [31.25], "double", lambda c: round_half_even(c, 1)) == [31.2]


def test_growth_is_null_without_a_usable_previous_value(spark):
    df = spark.createDataFrame([(10.0, None), (10.0, 0.0), (0.0, 10.0), (15.0, 10.0)], "v double, p double")
    got = [r[0] for r in df.select(growth_percent("v", "p")).collect()]
    assert got == [None, None, -100.0, 50.0]


def test_category_filter(spark):
    from tests.lines import make_lines
    from tradelens.operators.enrich import category_filter
    lines = make_lines(spark, [{"tariff_code": c} for c in ["22060091", "22089003", None, "2206.00.91", " 2206"]])
    got = sorted(r["tariff_code"] for r in category_filter(lines, "Fermentadas (22.06)").collect())
    assert got == ["2206.00.91", "22060091"]
    assert category_filter(lines, "Otros").count() == 2
