"""Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows are the leaves of a binary hash tree per language; the languages' roots are
the leaves of a last one. A tree has about as many inner nodes as leaves, so
storing all of them doubles the manifest. Here only every few levels are stored
(checkpoint and recompute): a stored node covers an aligned subtree of
``2 ** STEP`` nodes of the stored level below it. To extract proofs, the missing
nodes of each subtree are computed again from its stored ones, the siblings of
every path through it are read off, and the nodes are dropped.

Everything runs in Spark's own expressions. No group holds more than the nodes
of one subtree, and positions come from range-partitioned rows, so one language
may hold all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import read, staged
from tradelens.operators.ordering import positions

#: Levels from one stored level to the next.
STEP = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ABOVE = "struct<path:array<struct<before:string,after:string>>,subroot:string,root:string>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts' text, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each with its length in bytes; a missing one is ``-``."""
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _parents(level: Column) -> Column:
    """The digests of each two neighbours; a last one without a neighbour is digested alone."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int")), lambda i: digest(
        F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))))


def _subtrees(nodes: DataFrame, base: int) -> DataFrame:
    """Stored nodes by subtree, with its levels ``l0``, ``l1``, ... computed from them.

    ``used`` is how many of them the tree has above ``base``; the levels beyond repeat its root.
    """
    grouped = nodes.groupBy("tree", "height", F.shiftright("at", STEP).alias("top")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", "item"))).alias("nodes"))
    grouped = grouped.withColumn("used", F.greatest(F.least(F.col("height") - base, F.lit(STEP)), F.lit(0))).withColumn(
        "l0", F.transform("nodes", lambda node: node.digest))
    return reduce(lambda g, k: g.withColumn(f"l{k + 1}", F.when(F.col("used") > k, _parents(F.col(f"l{k}"))).otherwise(F.col(f"l{k}"))),
                  range(STEP), grouped)


def stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """Every ``STEP``-th level of the trees over ``nodes``, leaves first, roots last.

    ``nodes`` has ``tree``, ``at`` (positions from 0 without gaps), ``digest``
    and an ``item`` of any type that sorts, which travels with the leaf.
    """
    heights = staged(nodes.groupBy(F.col("tree").alias("of")).agg(
        F.ceil(F.log2(F.count(F.lit(1)).cast("double"))).cast("int").alias("height")), "tree-heights")
    levels = [staged(nodes.join(heights, F.col("tree") == F.col("of")).select("tree", "height", "at", "digest", "item"), "tree-leaves")]
    highest = heights.agg(F.max("height")).first()[0] or 0
    for base in range(0, highest, STEP):
        levels.append(staged(_subtrees(levels[-1], base).select(
            "tree", "height", F.col("top").alias("at"), F.col(f"l{STEP}")[0].alias("digest"), F.lit(None).cast("string").alias("item")), "tree-level"))
    return levels


def _path(node: Column) -> Column:
    """What stands before and after the node's ancestors in their pairs, from the subtree's lowest level up."""
    steps = []
    for k in range(STEP):
        level, place = F.col(f"l{k}"), F.shiftright(node.at.bitwiseAND(F.lit((1 << STEP) - 1)), k).cast("int")
        steps.append(F.struct(F.when(place % 2 == 1, F.get(level, place - 1)).otherwise("").alias("before"),
                              F.when(place % 2 == 0, F.coalesce(F.get(level, place + 1), F.lit(""))).otherwise("").alias("after")))
    return F.slice(F.array(*steps), F.lit(1), F.col("used"))


def proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``at``, ``digest``, ``item`` and ``above`` of every leaf.

    The argument ``above`` (``of``, ``above``) says for every tree what lies over its
    root: a ``path`` and anything else that its leaves should know. The result's
    ``above`` has the whole path from the leaf.
    """
    known = levels[-1].join(above, F.col("tree") == F.col("of")).select("tree", "at", "above")
    for base in reversed(range(len(levels) - 1)):
        over = known.select(F.col("tree").alias("of"), F.col("at").alias("under"), "above")
        found = _subtrees(levels[base], base * STEP).join(over, (F.col("tree") == F.col("of")) & (F.col("top") == F.col("under")))
        each = F.transform("nodes", lambda node: F.struct(node.alias("node"), _path(node).alias("path")))
        known = found.select("tree", "above", F.explode(each).alias("n")).select(
            "tree", "n.node.*", F.col("above").withField("path", F.concat("n.path", "above.path")).alias("above"))
        if base:
            known = staged(known.select("tree", "at", "above"), "tree-paths")
    return known if len(levels) > 1 else levels[0].join(known.select(F.col("tree").alias("of"), "above"), F.col("tree") == F.col("of")).drop("of")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda below, step: digest(step.before, below, step.after))


def manifest(documents: DataFrame, tampered: dict[str, Column] | None = None) -> DataFrame:
    """Leaf, proof and roots of every row of ``documents``.

    Leaves stand in the order of ``doc_id`` per language, null ids first and rows
    of one id by their digest. Returns ``doc_id``, ``leaf``, the language's
    ``subroot``, ``root``, ``path`` (for each level what stands before and after
    the ancestor in its pair) and ``folded_root``, which follows from the path and the row.
    ``tampered`` replaces fields of the rows from which the roots are folded, to
    show that a proof exposes the change. Null languages form a tree of their own;
    nulls in other fields have a digest like any value; repeated rows are leaves
    of their own. An empty table gives an empty result; other columns are ignored.
    """
    shown = row_digest(**tampered) if tampered else F.lit(None).cast("string")
    leaves = documents.select(*FIELDS).select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        row_digest().alias("digest"), shown.alias("shown"))
    placed = positions(leaves, ["tree"], [F.col("doc_id").asc_nulls_first(), F.col("digest")], "at")
    levels = stored_levels(placed.select("tree", "at", "digest", F.struct(
        "doc_id", F.when(F.col("shown") != F.col("digest"), F.col("shown")).alias("shown")).alias("item")))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")
    tops = stored_levels(positions(subroots, ["tree"], [F.col("item")], "at"))
    root = tops[-1].select(F.lit("").alias("of"), F.struct(
        F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root")).alias("above"))
    above = staged(proofs(tops, root).select(F.col("item").alias("of"), F.col("above").withField("subroot", F.col("digest")).alias("above")), "subroots")
    leaf = F.coalesce("item.shown", "digest")
    return proofs(levels, above).select(
        "item.doc_id", F.col("digest").alias("leaf"), "above.subroot", "above.root", "above.path", folded(leaf, F.col("above.path")).alias("folded_root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against rows of which about a seventh claim another length.

    The changed rows show that verification fails exactly where the data differ from the manifest.
    """
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step.before, step.after)), "")
    return manifest(read(spark, data_dir, "documents"), {"n_chars": changed}).select(
        "doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
