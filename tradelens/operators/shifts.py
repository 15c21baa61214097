"""Lasting changes in the level of monthly import value."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.calendar import month_index
from tradelens.operators.measures import value_sum, with_year_category
from tradelens.operators.parties import country_key
from tradelens.session import stored

EQUAL = 1 + 1e-9  # sums closer than this, relatively, count as equal


def _deviations(values: np.ndarray) -> np.ndarray:
    """Squared deviations from the mean of ``values[i:j]`` at [i, j], by running means, so that constant parts give exactly 0."""
    n = len(values)
    result = np.full((n + 1, n + 1), np.inf)
    mean, total = np.zeros(n), np.zeros(n)
    for j, value in enumerate(values):
        off = value - mean[:j + 1]
        mean[:j + 1] += off / np.arange(j + 1, 0, -1)
        total[:j + 1] += off * (value - mean[:j + 1])
        result[:j + 1, j + 1] = total[:j + 1]
    return result


def level_cuts(values: np.ndarray, shortest: int = 6) -> list[int]:
    """Where the best segmentation of a series cuts it, its start and end included.

    Segments have ``shortest`` values or more. The best one has the least sum of
    squared deviations from the segment means plus a penalty per segment, which
    follows the usual change between neighbours. Of equal ones the one with
    fewer segments wins, then the one with the earlier first differing cut.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0, n]
    penalty = 1.5 * np.log(n) * np.mean(np.diff(values) ** 2)
    cost = _deviations(values)
    cost[np.subtract.outer(np.arange(n + 1), np.arange(n + 1)) > -shortest] = np.inf
    rest = [np.append(np.full(n, np.inf), 0.0)]  # rest[k][i]: least deviations of values[i:] in k segments
    sums = [np.inf]
    # Another segment costs at least its penalty, so the search ends where penalties alone reach the best sum.
    while len(rest) <= n // shortest and penalty * len(rest) < min(sums):
        rest.append((cost + rest[-1]).min(axis=1))
        sums.append(rest[-1][0] + penalty * (len(rest) - 1))
    limit = min(sums) * EQUAL
    segments = next(k for k, total in enumerate(sums) if total <= limit)
    cuts, spent = [0], penalty * segments
    for left in range(segments - 1, 0, -1):
        cut = int(np.argmax(spent + cost[cuts[-1]] + rest[left] <= limit))
        spent += cost[cuts[-1], cut]
        cuts.append(cut)
    return cuts + [n]


def monthly_level_shifts(lines: DataFrame, shortest: int = 6) -> DataFrame:
    """Segments of steady monthly value for every country and category, each with its level and the one before.

    All series span the calendar from the first to the last month of all lines;
    months without lines have the value 0. Countries compare without case, accents
    and edge spaces. A task handles whole series, each as long as the calendar.
    """
    dated = with_year_category(lines).where("year is not null and month between 1 and 12")
    monthly = stored(dated.groupBy(country_key("origin_country").alias("country"), "category", (month_index("year", "month") - 1).alias("m")).agg(
        value_sum().alias("value")), "monthly-values")
    first, last = (monthly.agg(bound("m").alias("m")).scalar() for bound in (F.min, F.max))
    series = monthly.where("country is not null").groupBy("country", "category").agg(
        F.collect_list("m").alias("months"), F.collect_list("value").alias("amounts")).select("*", first.alias("first"), last.alias("last"))

    def segments(batches):
        for batch in batches:
            found = []
            for s in batch.itertuples(index=False):
                values = np.zeros(s.last - s.first + 1)
                values[np.asarray(s.months) - s.first] = s.amounts
                cuts, before = level_cuts(values, shortest), None
                for start, end in zip(cuts, cuts[1:]):
                    periods = [f"{m // 12}-{m % 12 + 1:02d}" for m in (s.first + start, s.first + end - 1)]
                    level = float(values[start:end].mean())
                    found.append((s.country, s.category, *periods, level, before))
                    before = level
            yield pd.DataFrame(found, columns=["country", "category", "from_period", "to_period", "level", "prev_level"])

    return series.mapInPandas(segments, "country string, category string, from_period string, to_period string, level double, prev_level double")
