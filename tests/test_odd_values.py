"""Hand-computed results for unusual stored values."""

from tests.lines import make_lines
from tradelens.operators import enrich, quality, rankings, trends


def test_code_with_line_break_is_bad(spark):
    src = make_lines(spark, [{"tariff_code": "22060091\n"}, {"tariff_code": "22060091"}, {"tariff_code": "2206"}])
    exports = spark.createDataFrame([], "export_id bigint, period_from date")
    assert quality.line_quality_report(src, exports).first()["bad_code"] == 2


def test_codes_compare_with_the_schedule_as_stored(spark):
    src = make_lines(spark, [
        {"tariff_code": "N/A", "fob_usd": 2.0}, {"tariff_code": "22060091", "year_raw": 19, "month": 12, "fob_usd": 4.0},
        {"tariff_code": "22060091", "year_raw": 2020, "month": 1, "fob_usd": 8.0}, {"tariff_code": "22060091", "month": 1},
        {"tariff_code": None}, {"tariff_code": "", "fob_usd": float("nan")}])
    schedule = spark.sql("select '22060091' tariff_code, date'2020-01-01' valid_from, cast(null as date) valid_to")
    got = sorted(tuple(r) for r in quality.unknown_tariff_codes(src, schedule).collect())
    assert got == [("", "unlisted", 1, 0.0), ("22060091", "out_of_validity", 1, 4.0), ("N/A", "unlisted", 1, 2.0)]


def test_explorer_finds_every_short_year(spark):
    src = make_lines(spark, [{"year_raw": -5}, {"year_raw": 1995}, {"year_raw": 95}])
    assert enrich.fact_explorer(src, {"anio": 1995}).count() == 2
    assert enrich.fact_explorer(src, {"anio": 2095}).count() == 1


def test_equal_totals_tie(spark):
    rows = [("B", 0.1), ("B", 0.2), ("A", 0.3), ("C", 0.2)]
    src = make_lines(spark, [{"importer": name, "importer_state": name, "year_raw": 24, "fob_usd": value} for name, value in rows])
    assert {r["importer"]: r["rank"] for r in trends.importer_rank_by_year(src).collect()} == {"A": 1, "B": 1, "C": 3}
    assert [r["state"] for r in rankings.top_states(src).orderBy("rank").collect()] == ["A", "B", "C"]
