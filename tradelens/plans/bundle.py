"""The report as one named document, in record-stream form.

A dashboard document holds the KPI record, nine summary layers and the facts.
Instead of one giant row (which would pass all facts through one task), the
bundle is a distributed DataFrame of (layer, position, record): the record is
a JSON object with the dashboard's field names and explicit nulls, and position orders records within a
layer (rank for rankings, key order for series; facts have no order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.plans.publish import FACTS, FIELDS, json_safe, layer_frames

# Keys that order each series layer.
SERIES_ORDER = {
    "meta": [],
    "monthly": ["year", "month", "category"],
    "annual": ["year", "category"],
    "annual_pivot": ["year"],
}


def _records(name: str, frame: DataFrame) -> DataFrame:
    safe = json_safe(frame)
    names = FIELDS.get(name) or {c: c for c in safe.columns}
    record = F.to_json(F.struct(*[F.col(c).alias(shown) for c, shown in names.items()]), {"ignoreNullFields": "false"})
    if name == FACTS:
        position = F.lit(None).cast("bigint")
    elif "rank" in safe.columns:
        position = F.col("rank").cast("bigint")
    else:
        keys = SERIES_ORDER.get(name) or [F.lit(1)]
        # Series layers are bounded by the calendar, so one ordered window is small.
        position = F.row_number().over(Window.orderBy(*keys)).cast("bigint")
    return safe.select(F.lit(name).alias("layer"), position.alias("position"), record.alias("record"))


def report_bundle(lines: DataFrame) -> DataFrame:
    """All eleven layers as (layer, position, record) rows."""
    parts = [_records(name, frame) for name, frame in layer_frames(lines)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
