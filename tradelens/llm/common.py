"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.session import scratch_path
from tradelens.sources.tables import table_path

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACE = r"\x20\x09-\x0D"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    What follows reads the stored rows: nothing upstream runs twice, lost
    executors cost no recomputation, and a join after it can split hot keys,
    which Spark does not do next to an aggregate on the join key.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
