"""Exact positions and medians within groups, without sending a group to one task.

Ranks need each row's position in its group's sort order. A
window partitioned by the group would place the whole group in one task, and
one importer or product may hold a third of all rows. Instead rows are
range-partitioned on (group, order), so a large group is split over many
tasks. Each task numbers its rows within its part of the group, a small table
of per-part counts gives each part its starting offset, and the position is
offset plus local number. Every task's work is bounded by its range
partition; the offset table has at most one row per (partition, group).

The range-partitioned rows are checkpointed to the shared folder before use.
Both the local numbering and the per-part counts read that one copy; range
bounds come from sampling, so recomputing the partitioning for each consumer
could place a row in different parts and lose it in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import checkpointed


def positions(df: DataFrame, group_cols: list[str], order_cols: list[Column],
              pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``: 0-based position of each row in its group under ``order_cols``.

    Tied rows get distinct consecutive positions in an unspecified order; use
    ``min(pos)`` over the tie for rank semantics. Group keys may be null
    (null forms its own group).
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    sort_keys = [F.col(c).asc_nulls_last() for c in group_cols] + list(order_cols)
    ranged = checkpointed(df.repartitionByRange(n, *sort_keys).withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(local_w) - 1)
    counts = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = offsets.select(F.col("_pid").alias("_opid"), *[F.col(c).alias(f"_o_{c}") for c in group_cols], "_offset")
    cond = F.col("_pid") == F.col("_opid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = local.join(offsets, cond, "inner")
    return joined.withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_offset", "_opid", *[f"_o_{c}" for c in group_cols])


def competition_rank(df: DataFrame, group_cols: list[str], value_col: str, descending: bool = True,
                     rank_col: str = "rank") -> DataFrame:
    """Rank = 1 + number of rows in the group with a strictly better value; ties share a rank."""
    order = [F.col(value_col).desc() if descending else F.col(value_col).asc()]
    pos = positions(df, group_cols, order, "_pos")
    first = pos.groupBy(*group_cols, value_col).agg(F.min("_pos").alias("_first"))
    first = first.select(*[F.col(c).alias(f"_f_{c}") for c in group_cols + [value_col]], "_first")
    cond = F.lit(True)
    for c in group_cols + [value_col]:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_f_{c}"))
    out = pos.join(first, cond, "inner").withColumn(rank_col, (F.col("_first") + 1).cast("int"))
    return out.drop("_pos", "_first", *[f"_f_{c}" for c in group_cols + [value_col]])


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median and ``size`` per group, one row per group; the mean of the middle two for even sizes.

    A quantile sketch brackets each group's middle within a thousandth of its
    rows. A second aggregate counts the rows below the bracket and those at
    each value inside it, where the middle is then found by adding up. Nothing
    is sorted but those few values, and no group has to fit in a task.
    """
    keys = [f"_g{i}" for i in range(len(group_cols))]
    same = F.lit(True)
    for c, key in zip(group_cols, keys):
        same = same & F.col(c).eqNullSafe(F.col(key))
    bracket = df.where(F.col(value_col).isNotNull()).groupBy(*[F.col(c).alias(k) for c, k in zip(group_cols, keys)]).agg(
        F.count(F.lit(1)).alias("size"),
        F.percentile_approx(value_col, F.array(F.lit(0.4995), F.lit(0.5005)), F.lit(10_000)).alias("_b"))
    # Checkpointed, so that the join can split a group that holds many of the rows.
    placed = df.where(F.col(value_col).isNotNull()).join(checkpointed(bracket), same).where(F.col(value_col) <= F.col("_b")[1])
    inside = F.when(F.col(value_col) >= F.col("_b")[0], F.col(value_col))
    steps = placed.groupBy(*keys, "size", inside.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    until = F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()))
    taken = sum((((F.col("_until") - F.col("_n") <= at) & (at < F.col("_until"))).cast("int")
                 for at in (F.floor((F.col("size") - 1) / 2), F.ceil((F.col("size") - 1) / 2))), F.lit(0))
    middle = steps.withColumn("_until", until).withColumn("_taken", taken).where("_taken > 0")
    return middle.groupBy(*[F.col(k).alias(c) for c, k in zip(group_cols, keys)]).agg(
        (F.sum(F.col("_v") * F.col("_taken")) / 2).alias(out_col), F.first("size").alias("size"))
