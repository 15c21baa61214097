"""Seven hand-made lines with every layer computed by hand."""

import pytest

from tests.lines import make_lines
from tradelens.operators import metrics, rankings

F_, D_, O_ = "Fermentadas (22.06)", "Destilados (22.08)", "Otros"

COLS = ("year_raw", "month", "tariff_code", "product_raw", "fob_usd", "weight_kg", "doc_no",
        "origin_country", "importer", "importer_state", "importer_city", "customs_office")
GOLDEN = [
    (22, 1, "22060091", "sangria kirkland 1.5l", 100.0, 10.0, "D1", "ES", "ACME", "JAL", "GDL", "VER"),
    (2022, 1, "22060091", "Sangria roja", 50.0, 10.0, "D1", "ES", "ACME", "JAL", "GDL", "VER"),
    (22, 12, "22089099", "aperitivo aperol", 50.0, 5.0, "D2", "IT", "BETA", "NL", "MTY", "MZO"),
    (23, 3, "22089003", "tequila blanco", 300.0, 30.0, None, "US", "BETA", "NL", None, "MZO"),
    (23, 3, "22060002", "sangría", 100.0, None, "D3", None, "ACME", "JAL", "GDL", "VER"),
    (25, 7, "22030001", None, 200.0, 20.0, "D4", "IT", "GAMMA", None, None, "LAR"),
    (25, 7, "22060001", "sidra", None, 1.0, "D5", "JP", "GAMMA", None, None, "LAR"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return make_lines(spark, [dict(zip(COLS, r)) for r in GOLDEN])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_kpi(golden):
    assert rows(metrics.kpi_summary(golden)) == [
        (800.0, 7, 4, 3, "2022-01 / 2025-07", 250.0, 350.0, 31.2, 43.8)]


def test_monthly(golden):
    got = sorted(rows(metrics.monthly_trend(golden).drop("period")))
    assert got == [(2022, 1, F_, 150.0, 2, 20.0), (2022, 12, D_, 50.0, 1, 5.0), (2023, 3, D_, 300.0, 0, 30.0),
                   (2023, 3, F_, 100.0, 1, 0.0), (2025, 7, F_, 0.0, 1, 1.0), (2025, 7, O_, 200.0, 1, 20.0)]


def test_annual(golden):
    got = sorted(rows(metrics.annual_summary(golden)))
    assert got == [(2022, D_, 50.0, 1, 1, 1), (2022, F_, 150.0, 2, 1, 1), (2023, D_, 300.0, 0, 1, 1),
                   (2023, F_, 100.0, 1, 0, 1), (2025, F_, 0.0, 1, 1, 1), (2025, O_, 200.0, 1, 1, 1)]


def test_yoy_skips_missing_year(golden):
    assert sorted(rows(metrics.yoy_growth(golden))) == [(2022, 200.0, None), (2023, 400.0, 100.0), (2025, 200.0, -50.0)]


def test_rankings(golden):
    assert rows(rankings.top_countries(golden).orderBy("rank").drop("rank")) == [
        ("US", 300.0, 0), ("IT", 250.0, 2), ("ES", 150.0, 2), ("JP", 0.0, 1)]
    assert rows(rankings.top_country_categories(golden).orderBy("rank").drop("rank")) == [
        ("US", D_, 300.0, 0), ("IT", O_, 200.0, 1), ("ES", F_, 150.0, 2), ("IT", D_, 50.0, 1), ("JP", F_, 0.0, 1)]
    assert rows(rankings.top_importers(golden).orderBy("rank").drop("rank")) == [
        ("ACME", "JAL", "GDL", 250.0, 3, 1), ("BETA", "NL", "MTY", 50.0, 1, 1)]
    assert rows(rankings.top_products(golden).orderBy("rank").drop("rank")) == [
        ("TEQUILA", D_, 300.0, 0), ("NAN", O_, 200.0, 1), ("SANGRIA KIRKLAND", F_, 100.0, 1),
        ("SANGRÍA", F_, 100.0, 1), ("APERITIVO APEROL", D_, 50.0, 1), ("SANGRIA", F_, 50.0, 1), ("SIDRA", F_, 0.0, 1)]
    assert rows(rankings.top_customs_offices(golden).orderBy("rank").drop("rank")) == [
        ("MZO", 350.0, 1), ("VER", 250.0, 3), ("LAR", 200.0, 2)]
    assert rows(rankings.top_states(golden).orderBy("rank").drop("rank")) == [("NL", 350.0, 1), ("JAL", 250.0, 3)]


def test_empty_input_gives_zero_kpis(spark, golden):
    empty = golden.limit(0)
    assert rows(metrics.kpi_summary(empty)) == [(0.0, 0, 0, 0, None, 0.0, 0.0, 0.0, 0.0)]


def test_ties_are_broken_by_key(spark):
    lines = make_lines(spark, [{"customs_office": f"OFFICE {c}", "fob_usd": 5.0} for c in "KJIHGFEDCBA"])
    got = [r["office"] for r in rankings.top_customs_offices(lines).orderBy("rank").collect()]
    assert got == [f"OFFICE {c}" for c in "ABCDEFGHIJ"]
