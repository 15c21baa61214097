"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are dealt to shards of bounded size. Each shard becomes a KD-tree:
splits at the median of the widest dimension, with the tight box of its vectors
at every node. The largest inner product that a query can have with any vector
in a box follows from the box's corners; the search visits nodes with the
largest bound first and ends when no box can beat the k-th result so far.

All queries search one shard first. The k-th score found there travels with
each query to the other shards, whose searches start with it and return only
what beats it.
"""

from __future__ import annotations

import heapq
from decimal import Decimal
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.common import read, staged

SCALE = 1024
LARGEST = 2 ** 57  # of a scaled component, so that sums of products over 1024 dimensions fit in 38 digits
LONG = 2 ** 63 - 1
LEAF = 256
NO_ID = np.iinfo(np.int64).max
RESULT = "query_id bigint, vec_id bigint, score decimal(38,0)"


class BoxTree:
    """KD-tree over integer vectors; ``nodes`` has rows of (first vector, end, left child, right child)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes=None, low=None, high=None, least_id=None):
        self.ids, self.vectors = ids, vectors
        self.nodes, self.low, self.high, self.least_id = nodes, low, high, least_id
        if nodes is None:
            self._build()

    def _build(self) -> None:
        order = np.argsort(self.ids, kind="stable")
        nodes, low, high, least = [], [], [], []
        waiting = [(0, len(order), -1, 0)]
        while waiting:
            start, end, parent, side = waiting.pop()
            part = self.vectors[order[start:end]]
            if parent >= 0:
                nodes[parent][side] = len(nodes)
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            least.append(self.ids[order[start:end]].min())
            nodes.append([start, end, -1, -1])
            if end - start > LEAF:
                middle, widest = (end - start) // 2, int((high[-1].astype(np.int64) - low[-1]).argmax())
                # Stable, so equal vectors are split by id.
                order[start:end] = order[start:end][np.argsort(part[:, widest], kind="stable")]
                waiting += [(start, start + middle, len(nodes) - 1, 2), (start + middle, end, len(nodes) - 1, 3)]
        self.ids, self.vectors = self.ids[order], self.vectors[order]
        self.nodes, self.low, self.high, self.least_id = np.array(nodes), np.array(low), np.array(high), np.array(least)

    def save(self) -> bytes:
        buffer = BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def load(cls, content: bytes) -> BoxTree:
        return cls(**np.load(BytesIO(content)))

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """The largest inner product with ``query`` that each node's box allows."""
        return self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)

    def search(self, query_id: int, query: np.ndarray, k: int, score: int | None, vec_id: int | None) -> list[tuple[int, int]]:
        """Up to ``k`` (score, id) pairs, best first, that beat the given one; ties go to the smaller id."""
        bounds = self.bounds(query)
        best: list[tuple[int, int]] = []
        limit = None if score is None else (-score, vec_id)
        heap = [(-int(bounds[0]), int(self.least_id[0]), 0)]
        while heap:
            bound, least, node = heapq.heappop(heap)
            if limit and (bound, least) >= limit:
                if bound > limit[0]:
                    break
                continue
            start, end, left, right = self.nodes[node]
            if left >= 0:
                for child in (left, right):
                    heapq.heappush(heap, (-int(bounds[child]), int(self.least_id[child]), int(child)))
                continue
            scores, ids = -(self.vectors[start:end] @ query), self.ids[start:end]
            near = ids != query_id
            if limit:
                near &= (scores < limit[0]) | ((scores == limit[0]) & (ids < limit[1]))
            scores, ids = scores[near], ids[near]
            first = np.lexsort((ids, scores))[:k] if scores.dtype != object else sorted(range(len(ids)), key=lambda i: (scores[i], ids[i]))[:k]
            best = sorted(best + list(zip(scores[first].tolist(), ids[first].tolist())))[:k]
            if len(best) == k:
                limit = min(limit, best[-1]) if limit else best[-1]
        return [(-s, i) for s, i in best]


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) with integer components floor(1024 * x), without the vectors that take no part."""
    usable = F.expr(f"""vec_id is not null and size(embedding) > 0 and forall(embedding, x -> coalesce(
        not isnan(x) and abs(double(x)) * {SCALE} <= {LARGEST}, false))""")
    return embeddings.select(F.col("vec_id").cast("long"), "embedding").where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector")).groupBy(
        "vec_id").agg(F.min("vector").alias("vector"))


def _build(frame: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(frame["vector"].to_numpy())
    tree = BoxTree(frame["vec_id"].to_numpy(), vectors.astype(np.int32) if np.abs(vectors).max() < 2 ** 31 else vectors)
    return pd.DataFrame({"width": frame["width"].iloc[:1], "shard": frame["shard"].iloc[:1], "tree": [tree.save()]})


def _search(trees: DataFrame, queries: DataFrame, k: int, blocks: int) -> DataFrame:
    """Every query against every tree of its width, in blocks of queries."""
    def visit(built: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for content in built["tree"]:
            saved, trees = BoxTree.load(content), {}
            reach = int(np.abs(saved.vectors, dtype=np.float64).max()) * saved.vectors.shape[1]
            for query_id, vector, score, vec_id in zip(asked["vec_id"], asked["vector"], asked["kth_score"], asked["kth_id"]):
                # Doubles are exact as far as they hold every whole number; beyond 64 bits Python's integers are.
                most = reach * int(np.abs(vector).max())
                kind = np.float64 if most < 2 ** 53 else np.int64 if most < 2 ** 63 else object
                if kind not in trees:
                    trees[kind] = BoxTree(saved.ids, saved.vectors.astype(kind), saved.nodes, saved.low.astype(kind), saved.high.astype(kind), saved.least_id)
                known = None if vec_id == NO_ID else int(score)
                found += [(query_id, i, Decimal(int(s))) for s, i in trees[kind].search(query_id, vector.astype(kind), k, known, vec_id)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64"})

    # Each tree meets each block of queries once; a task holds one tree and one block.
    copies = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = queries.join(trees.select(F.col("width").alias("of_width"), F.col("shard").alias("to")), F.col("width") == F.col("of_width"))
    return copies.groupBy("width", "shard", "block").cogroup(sent.groupBy("of_width", "to", "block")).applyInPandas(visit, RESULT)


def top_inner_products(embeddings: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 8192,
                       block_rows: int = 2048) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each of ``queries`` (both vec_id, vector).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id. A query never finds its own id, finds only vectors of its
    own width, and finds all of them if there are fewer than ``k``. A score beyond
    64 bits is ranked exactly and given as the nearest number that fits.
    """
    shards = max(1, -(-embeddings.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    trees = staged(embeddings.withColumns({"width": F.size("vector"), "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")}).groupBy(
        "width", "shard").applyInPandas(_build, "width int, shard int, tree binary"), "vector-trees")
    asked = queries.withColumns({"width": F.size("vector"), "block": F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"),
                                 "kth_score": F.lit(0).cast("decimal(38,0)"), "kth_id": F.lit(NO_ID)})
    first = staged(_search(trees.where("shard = 0"), asked, k, blocks), "first-neighbours")
    kth = first.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct(-F.col("score"), "vec_id"))).alias("found")).where(
        F.size("found") == k).select("query_id", F.element_at("found", k).alias("kth"))
    bounded = asked.join(kth, asked.vec_id == kth.query_id, "left").withColumns({
        "kth_score": F.coalesce(-F.col("kth.col1"), F.lit(0)).cast("decimal(38,0)"), "kth_id": F.coalesce("kth.vec_id", F.lit(NO_ID))}).drop("query_id", "kth")
    found = first.unionByName(_search(trees.where("shard > 0"), bounded, k, blocks))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.greatest(F.least("score", F.lit(LONG)), F.lit(-LONG)).cast("long").alias("score"))


def nearest_vectors(embeddings: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """Top-k search for the rows of ``embeddings`` whose ``vec_id`` is divisible by ``every``.

    Vectors that are null or empty, hold a null or non-finite component or one
    of 2 ** 47 or more, and rows without id take no part. Of rows that share an
    id the least vector counts. Other columns are ignored.
    """
    vectors = staged(scaled_vectors(embeddings), "scaled-vectors")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored embeddings with the largest inner product for every hundredth one."""
    return nearest_vectors(read(spark, data_dir, "embeddings"))
