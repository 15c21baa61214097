"""The folder of export workbooks as a data source; all workbooks here are made up for the tests."""

import pytest
from tradelens.sources import export_files


def products(df):
    return sorted((r.export_id, r.product_raw) for r in df.collect())


def test_ranges_hold_exactly_their_ids():
    ids = [5, 1, 2, 3, 9, 5, -4]
    ranges = export_files.id_ranges(ids)
    assert ranges == [[-4, -4], [1, 3], [5, 5], [9, 9]]
    assert [n for n in range(-6, 12) if export_files.in_ranges(n, ranges)] == sorted(set(ids))
    assert not export_files.in_ranges(1, [])
