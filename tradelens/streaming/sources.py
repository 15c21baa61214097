"""Streaming sources over stored tables and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   schema: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or one file) as they appear.

    The schema is given, or taken from the stored files once, so the stream
    never infers it per batch. A single-file table is read through a glob of its own name.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        glob = f"{parent}/{name[:-1]}[{name[-1]}]"
        return reader.option("basePath", parent).parquet(glob)
    return reader.parquet(path)
