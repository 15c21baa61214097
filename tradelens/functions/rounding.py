"""Rounding and ratios as published figures use them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale, round half to even, unscale: 2.665 gives 2.66 and 8.345 gives 8.35 on doubles."""
    x = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.rint(x.cast("double") * scale) / scale


def percent(part: Column | str, total: Column | str, digits: int) -> Column:
    """part / total × 100, rounded half to even; 0 when the total is 0 or missing."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    ratio = F.try_divide(p.cast("double"), t.cast("double")) * 100.0
    return F.when(t.isNotNull() & (t != 0), round_half_even(ratio, digits)).otherwise(F.lit(0.0))


def growth_percent(value: Column | str, previous: Column | str, digits: int = 2) -> Column:
    """(value / previous − 1) × 100, rounded; null when previous is missing or 0."""
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(previous) if isinstance(previous, str) else previous
    ratio = F.try_divide(v.cast("double"), p.cast("double"))
    return F.when(p.isNotNull() & (p != 0), round_half_even((ratio - 1.0) * 100.0, digits))
