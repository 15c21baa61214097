"""Price index and recovered values: their laws and missing values."""

import pytest
from pyspark.sql import functions as F

from tests.lines import make_lines
from tradelens.operators.prices import import_price_index, recovered_values
from tradelens.sources.tables import lines


def test_mix_does_not_move_the_index(spark):
    def sale(month, product, price, litres):
        return {"year_raw": 24, "month": month, "tariff_code": "22060091", "product_raw": product, "fob_usd": price * litres, "quantity": litres}

    rows = [sale(1, "UNO", 2.0, 10.0), sale(1, "DOS", 8.0, 10.0), sale(2, "UNO", 2.0, 90.0), sale(2, "DOS", 8.0, 5.0), sale(2, "TRES", 50.0, 1.0),
            sale(4, "UNO", 3.0, 10.0), sale(5, "CUATRO", 1.0, 1.0)]
    got = [(r.month, round(r.price_index, 9), r.matched) for r in import_price_index(make_lines(spark, rows)).orderBy("month").collect()]
    assert got == [(1, 100.0, None), (2, 100.0, 220 / 270 * 100), (4, 150.0, 100.0), (5, 150.0, 0.0)]


def test_doubled_prices_double_the_index(spark, small_dir):
    sold = lines(spark, small_dir)
    last = sold.where("month between 1 and 12").agg(F.max(F.expr("year_raw % 100 * 12 + month"))).first()[0]
    raised = sold.withColumn("fob_usd", F.when(F.expr(f"year_raw % 100 * 12 + month = {last}"), F.col("fob_usd") * 2).otherwise(F.col("fob_usd")))
    before, after = ({(r.category, r.year, r.month): r for r in import_price_index(t).collect()} for t in (sold, raised))
    assert before.keys() == after.keys()
    for key, row in before.items():
        changed = key[1] % 100 * 12 + key[2] == last and row.matched
        assert after[key].price_index == pytest.approx(row.price_index * (2 if changed else 1))


def test_rates_known_at_the_time(spark):
    rows = [{"year_raw": 2024, "month": 2, "fob_usd": 1.0, "fx_rate": 10.0}, {"year_raw": 24, "month": 2, "fob_usd": 1.0, "fx_rate": 20.0},
            {"year_raw": 24, "month": 2, "fob_usd": 1.0, "fx_rate": float("nan")}, {"year_raw": 24, "month": 2, "fob_usd": 1.0, "fx_rate": -1.0},
            {"year_raw": 24, "month": 2, "fob_mxn": 30.0}, {"year_raw": 24, "month": 5, "fob_mxn": 30.0, "fob_usd": float("nan"), "fx_rate": 0.0},
            {"year_raw": 24, "month": 1, "fob_mxn": 30.0}, {"year_raw": 24, "month": 13, "fob_mxn": 30.0}, {"fob_mxn": 30.0, "fx_rate": 5.0},
            {"year_raw": 24, "month": 3}, {"year_raw": 24, "month": 3, "row_no": 11}]
    got = {r.row_no: (r.value, r.rate, r.rate_period) for r in recovered_values(make_lines(spark, rows)).collect()}
    assert got == {6: (2.0, 15.0, "2024-02"), 7: (2.0, 15.0, "2024-02"), 8: (None, None, None), 9: (None, None, None), 10: (6.0, 5.0, None),
                   11: (None, 15.0, "2024-02")}
