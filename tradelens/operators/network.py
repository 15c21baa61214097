"""Connected groups of companies in the importer-supplier trade network.

Nodes are importers and suppliers (kept apart even with equal names); each
line with both links them. Node order puts importers before suppliers, so a
component's centre is its least importer name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.missing import clean_lines
from tradelens.operators.components import component_labels, undirected
from tradelens.session import checkpointed

IMPORTER, SUPPLIER = 0, 1


def _node(kind: int, name_col: str):
    return F.struct(F.lit(kind).alias("kind"), F.col(name_col).alias("name"))


def trade_network_components(lines: DataFrame) -> DataFrame:
    c = clean_lines(lines).select("importer", "supplier_name")
    importers = c.where(F.col("importer").isNotNull()).select(_node(IMPORTER, "importer").alias("node")).distinct()
    suppliers = c.where(F.col("supplier_name").isNotNull()).select(_node(SUPPLIER, "supplier_name").alias("node")).distinct()
    pairs = c.dropna().select(_node(IMPORTER, "importer").alias("u"), _node(SUPPLIER, "supplier_name").alias("v"))
    linked = component_labels(undirected(pairs))
    # Companies without any link form their own component.
    labels = importers.unionByName(suppliers).join(linked, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))
    labels = checkpointed(labels)
    # Sizes are checkpointed too, so that the join below can split a component that holds most companies.
    sizes = labels.groupBy("label").agg(
        F.count(F.when(F.col("node.kind") == IMPORTER, 1)).cast("long").alias("importers"),
        F.count(F.when(F.col("node.kind") == SUPPLIER, 1)).cast("long").alias("suppliers"))
    sizes = checkpointed(sizes)
    return labels.where(F.col("node.kind") == IMPORTER).join(sizes, "label").select(
        F.col("node.name").alias("importer"), F.col("label.name").alias("component"), "importers", "suppliers")
