"""Schedule entries in force; the entries with several versions are made up for the tests."""

import random
from datetime import date

from tests.lines import make_lines
from tradelens.operators.schedule import tariff_in_force
from tradelens.sources.tables import SCHEMAS, TARIFF_SCHEDULE


def test_lines_get_the_version_of_their_month_as_a_search_over_all_versions_does(spark):
    rng = random.Random(11)
    versions = [(rng.choice("ABC"), "22", f"text {i}", "l", date(2020 + rng.randrange(4), rng.randint(1, 12), rng.choice([1, 1, 15])),
                 rng.choice([None, date(2020 + rng.randrange(5), rng.randint(1, 12), 28)])) for i in range(25)]
    versions = list({(v[0], v[4]): v for v in versions}.values())  # one version a day and code
    rows = [{"tariff_code": rng.choice(["A", "A", "A", "B", "C", "D", None]), "year_raw": rng.choice([20, 2021, 2022, 23, 2024, None]),
             "month": rng.choice([*range(14), None])} for _ in range(300)]
    found = {r.row_no: r.description for r in tariff_in_force(make_lines(spark, rows), spark.createDataFrame(versions, SCHEMAS[TARIFF_SCHEDULE])).collect()}
    assert len(found) == len(rows)
    for i, row in enumerate(rows):
        expected = None
        if row["year_raw"] and row["month"] and row["month"] < 13:
            day = date(row["year_raw"] % 2000 + 2000, row["month"], 1)
            begun = [v for v in versions if v[0] == row["tariff_code"] and v[4] <= day]
            last = max(begun, key=lambda v: v[4], default=None)
            expected = last[2] if last and (last[5] is None or last[5] >= day) else None
        assert found[i + 2] == expected


def test_repeated_rows_stay_and_an_empty_schedule_gives_no_entry(spark):
    lines = make_lines(spark, [{"row_no": 2, "tariff_code": "A", "year_raw": 2024, "month": 1}] * 2)
    result = tariff_in_force(lines, spark.createDataFrame([], SCHEMAS[TARIFF_SCHEDULE]))
    assert [(r.row_no, r.description, r.valid_from) for r in result.collect()] == [(2, None, None)] * 2
