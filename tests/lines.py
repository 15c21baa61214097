"""Helpers that build small customs-line tables for tests."""

from tradelens.sources.tables import LINE_SCHEMA


def make_lines(spark, rows):
    """rows: dicts with any customs-line fields; the rest are null, keys numbered from 1."""
    names = [f.split()[0] for f in LINE_SCHEMA.split(", ")]
    out = []
    for i, r in enumerate(rows, start=1):
        rec = {n: None for n in names}
        rec.update({"export_id": 1, "row_no": i + 1})
        rec.update(r)
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, LINE_SCHEMA)
