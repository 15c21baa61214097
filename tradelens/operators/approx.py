"""Approximate aggregates with stated error bounds.

Sketches keep a fixed-size state per group (HyperLogLog++ registers, a
Greenwald-Khanna summary), so memory per group does not grow with the number
of lines and partial sketches merge after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.calendar import full_year
from tradelens.functions.missing import clean_lines
from tradelens.operators.measures import prepared, value_sum

# Relative standard deviation of the distinct-count sketch; 0.01 keeps the
# error well inside 5% with very high probability.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_parties(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct origin countries and importers per year."""
    c = clean_lines(lines).withColumn("year", full_year("year_raw")).where(F.col("year").isNotNull())
    return c.groupBy("year").agg(
        F.approx_count_distinct("origin_country", rsd).cast("double").alias("countries_est"),
        F.approx_count_distinct("importer", rsd).cast("double").alias("importers_est"),
    )


def approx_unit_value_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of price per litre for each product."""
    c = prepared(lines).where(
        F.col("fob_usd").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") > 0))
    uv = F.col("fob_usd") / F.col("quantity")
    agg = c.groupBy("product").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.percentile_approx(uv, [0.5, 0.9], accuracy).alias("q"))
    return agg.select("product", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_importers(lines: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Importers holding at least ``min_share`` percent of total value.

    One aggregate pass: a partial sum per importer in every task, merged after
    the shuffle. The reported values are exact, which meets the error bound;
    the grand total (rows without importer included) is a scalar subquery.
    """
    c = clean_lines(lines).select("importer", "fob_usd")
    by_name = c.groupBy("importer").agg(value_sum("fob_usd").alias("value"))
    total = by_name.agg(F.sum("value")).scalar()
    return by_name.where(F.col("importer").isNotNull() & (F.col("value") * 100.0 >= total * min_share)) \
        .select("importer", F.col("value").alias("value_est"))
