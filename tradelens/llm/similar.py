"""Near-duplicate embeddings by navigable small-world graphs, one per shard.

Vectors are dealt to shards of bounded size. In each shard, vectors within a
quarter of the linking angle of another one join its cell; the cells' centres form
a hierarchical navigable small-world graph (Malkov and Yashunin, "Efficient and
Robust Approximate Nearest Neighbor Search Using Hierarchical Navigable Small World
Graphs", 2016). A shard is small, so each layer links a centre to diverse ones
among its true nearest, which are computed in blocks instead of being searched for.

How wide a beam a graph needs is measured, not guessed: the audit searches for
vectors made to lie exactly at the linking angle from known ones and compares what
is found with a full scan. The beam is doubled until the recall is reached. In a
search, a beam that is full of links is widened as well, so no partner is cut off.

Every vector's cell then searches every shard; of two shards, one searches the
other. Each pair of cells found is decided by the exact cosine. Where the angle between the centres and
the cells' radii show that all members link, they are counted without being
compared, so a group of copies that holds a third of all rows costs a few pairs of
cells per pair of shards. Linked cells are joined to components.
"""

from __future__ import annotations

from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import read, staged
from tradelens.operators.components import component_labels

LINKS = 24        # outgoing links of a centre in each layer, and as many incoming ones made two-way
CANDIDATES = 60   # nearest centres from which diverse links are chosen
BLOCK = 1024      # queries that are searched together
MARGIN = 1e-6     # of an angle: pairs this close to a decision are compared exactly
FOUND = "vec_id bigint, links bigint, a bigint, b bigint, links_a bigint, links_b bigint"


def unit_vectors(vectors) -> np.ndarray:
    values = np.stack(vectors).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def cells(unit: np.ndarray, least: float) -> np.ndarray:
    """For each vector the earliest centre of a cell that it fits in (cosine ``least`` or more), itself if there is none."""
    near, owner, centres = unit.astype(np.float32), np.full(len(unit), -1), np.empty(0, np.int64)
    for start in range(0, len(unit), BLOCK):
        part = np.arange(start, min(start + BLOCK, len(unit)))
        if len(centres):
            fits = near[part] @ near[centres].T >= least
            owner[part] = np.where(fits.any(axis=1), centres[fits.argmax(axis=1)], -1)
        part = part[owner[part] < 0]
        close = near[part] @ near[part].T >= least
        for i, row in zip(part, close):
            if owner[i] < 0:
                owner[part[row & (owner[part] < 0)]] = i
                owner[i] = i
        centres = np.append(centres, part[owner[part] == part])
    return owner


def _nearest(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest other points of each point, best first, and their cosines."""
    count = min(CANDIDATES, len(points) - 1)
    ids, scores = np.empty((len(points), count), np.int32), np.empty((len(points), count), np.float32)
    for start in range(0, len(points), BLOCK):
        found = points[start:start + BLOCK] @ points.T
        rows = np.arange(len(found))
        found[rows, start + rows] = -2
        best = np.argpartition(-found, count - 1, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(found, best, 1), axis=1)
        ids[start:start + BLOCK] = best = np.take_along_axis(best, order, 1)
        scores[start:start + BLOCK] = np.take_along_axis(found, best, 1)
    return ids, scores


def link_layer(points: np.ndarray) -> np.ndarray:
    """Links between the points of a layer, -1 where there are fewer.

    A candidate is linked if it is nearer to the point than to those linked
    before it, so that links lead in all directions; free places go to the nearest others.
    """
    if len(points) == 1:
        return np.full((1, 1), -1, np.int32)
    ids, scores = _nearest(points)
    chosen = np.zeros(ids.shape, bool)
    for start in range(0, len(points), BLOCK):
        group = points[ids[start:start + BLOCK]]
        between, kept = group @ group.transpose(0, 2, 1), chosen[start:start + BLOCK]
        for j in range(ids.shape[1]):
            kept[:, j] = (np.where(kept[:, :j], between[:, j, :j], -2).max(axis=1, initial=-2) < scores[start:start + BLOCK, j]) & (
                kept[:, :j].sum(axis=1) < LINKS)
    first = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
    out, weight = np.take_along_axis(ids, first, 1), np.take_along_axis(scores, first, 1)
    # The way back: of the points that link to one, its best.
    source, target, weight = np.repeat(np.arange(len(points), dtype=np.int32), out.shape[1]), out.ravel(), weight.ravel()
    order = np.lexsort((-weight, target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((len(points), LINKS), -1, np.int32)
    back[target[rank < LINKS], rank[rank < LINKS]] = source[rank < LINKS]
    return np.hstack((out, back))


class Graph:
    """Layers of linked points; ``layers`` holds (points of the layer, links between them), the densest first."""

    def __init__(self, points: np.ndarray, layers=None):
        self.points = points
        self.layers = layers or []
        if not layers:
            members = np.arange(len(points))
            chance = np.random.default_rng(len(points))  # a repeated task builds the same graph
            while len(members):
                self.layers.append((members, link_layer(points[members])))
                members = members[chance.random(len(members)) < 1 / LINKS] if len(members) > 2 * LINKS else members[:0]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam`` near points of each query and their cosines, in no order; -1 where there are fewer.

        A beam of a quarter of the graph or more reads all of it.
        """
        if 4 * beam >= len(self.points):
            return np.broadcast_to(np.arange(len(self.points)), (len(queries), len(self.points))), queries @ self.points.T
        top = self.layers[-1][0]
        found = top[np.argsort(-(queries @ self.points[top].T), axis=1)[:, :8]]
        for number in reversed(range(len(self.layers))):
            found, scores = self._walk(number, queries, found, beam if number == 0 else 8)
        return found, scores

    def _walk(self, number: int, queries: np.ndarray, seeds: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search in one layer from ``seeds``, for all queries at once."""
        members, links = self.layers[number]
        points = self.points[members] if number else self.points
        count = len(queries)
        seen = np.zeros((count, len(members)), bool)
        ids, scores, waiting = np.full((count, beam), -1), np.full((count, beam), -2, np.float32), np.zeros((count, beam), bool)
        active, new = np.arange(count), np.where(seeds < 0, -1, np.searchsorted(members, np.maximum(seeds, 0)))
        while len(active):
            # Each point once per query, and only those not seen before.
            new = np.sort(new, axis=1)
            fresh = new >= 0
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            fresh &= ~seen[active[:, None], new]
            row, column = np.nonzero(fresh)
            at = new[row, column]
            seen[active[row], at] = True
            score = np.full(new.shape, -2, np.float32)
            score[row, column] = np.einsum("ij,ij->i", points[at], queries[active[row]])
            all_ids, all_scores = np.hstack((ids[active], new)), np.hstack((scores[active], score))
            best = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            ids[active], scores[active] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_scores, best, 1)
            opened = np.take_along_axis(np.hstack((waiting[active], fresh)), best, 1)
            step = min(4, beam)
            following = np.argpartition(np.where(opened, -scores[active], 3), step - 1, axis=1)[:, :step]
            going = np.take_along_axis(opened, following, 1)
            nodes = np.where(going, np.take_along_axis(ids[active], following, 1), -1)
            np.put_along_axis(opened, following, False, 1)
            waiting[active] = opened
            left = going.any(axis=1)
            active, nodes = active[left], nodes[left]
            new = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(nodes), step * links.shape[1])
        return np.where(scores > -2, members[ids], -1), scores

    def within(self, queries: np.ndarray, least: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, point) of the points found with a cosine of ``least`` (one per query) or more."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        waiting = [(np.arange(start, min(start + BLOCK, len(queries))), beam) for start in range(0, len(queries), BLOCK)]
        while waiting:
            part, width = waiting.pop()
            ids, scores = self.search(queries[part], width)
            near = scores >= least[part, None]
            full = near.all(axis=1) & (ids.shape[1] < len(self.points))
            if full.any():  # there may be more: look again with a wider beam
                waiting.append((part[full], 2 * width))
            row, column = np.nonzero(near & ~full[:, None])
            found.append((part[row], ids[row, column]))
        return tuple(np.concatenate(x) for x in zip(*found))


def audited_beam(graph: Graph, cosine: float, recall: float, beam: int = 16, probes: int = 256) -> int:
    """The beam with which the graph finds the share ``recall`` of all points within ``cosine`` of the audit's probes."""
    chance = np.random.default_rng(1)
    known = graph.points[np.linspace(0, len(graph.points) - 1, min(probes, len(graph.points))).astype(int)]
    aside = chance.normal(size=known.shape)
    aside -= (aside * known).sum(axis=1, keepdims=True) * known
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    asked = (cosine * known + np.sqrt(1 - cosine ** 2) * aside).astype(np.float32)
    least = np.full(len(asked), cosine - 1e-5, np.float32)
    wanted = int((asked @ graph.points.T >= least[:, None]).sum())
    while 4 * beam < len(graph.points) and len(graph.within(asked, least, beam)[0]) < recall * wanted:
        beam *= 2
    return beam


class Shard:
    """Vectors by cell and id, the cells' bounds and radii, and the graph over their centres, which come first in their cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, starts: np.ndarray, radius: np.ndarray, beam: int, **layers):
        self.ids, self.starts, self.radius, self.beam = ids, starts, radius, int(beam)
        self.unit, self.sizes, self.centres = unit_vectors(vectors), np.diff(starts), starts[:-1]
        self.graph = Graph(self.unit[self.centres].astype(np.float32), [
            (layers[f"members{i}"], layers[f"links{i}"]) for i in range(len(layers) // 2)])

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray, cosine: float, recall: float) -> tuple[bytes, np.ndarray, np.ndarray]:
        """A saved shard, and for each of its vectors (in order of their ids, as given) the least id of its cell and the cell's size."""
        unit = unit_vectors(vectors)
        owner = cells(unit, np.cos(np.arccos(cosine) / 4))
        centres, cell = np.unique(owner, return_inverse=True)
        radius = np.zeros(len(centres))
        np.maximum.at(radius, cell, np.where(owner == np.arange(len(owner)), 0, np.arccos(np.clip((unit * unit[owner]).sum(axis=1), -1, 1))))
        graph, order, content = Graph(unit[centres].astype(np.float32)), np.argsort(cell, kind="stable"), BytesIO()
        layers = {f"{name}{i}": part for i, layer in enumerate(graph.layers) for name, part in zip(("members", "links"), layer)}
        np.savez(content, ids=ids[order], vectors=vectors[order], starts=np.searchsorted(cell[order], np.arange(len(centres) + 1)),
                 radius=radius, beam=audited_beam(graph, cosine, recall), **layers)
        return content.getvalue(), ids[owner], np.bincount(cell)[cell]

    def members(self, cell: int) -> slice:
        return slice(self.starts[cell], self.starts[cell + 1])


def _cell_pairs(a: Shard, b: Shard, angle: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of cells of two shards (or of one) that may hold vectors within ``angle``: the first's centres search the second."""
    least = np.cos(np.minimum(angle + a.radius + b.radius.max() + MARGIN, np.pi)) - MARGIN
    left, right = b.graph.within(a.graph.points, least.astype(np.float32), b.beam)
    if a is b:
        left, right = np.minimum(left, right), np.maximum(left, right)
        left, right = left[left != right], right[left != right]
    pairs = np.unique(left * len(b.sizes) + right)
    return pairs // len(b.sizes), pairs % len(b.sizes)


def linked(a: Shard, b: Shard, cosine: float) -> pd.DataFrame:
    """Links between the vectors of two shards, or within one.

    Rows with ``a`` and ``b`` join two cells, named by their least ids; all
    vectors of the first gain ``links_a`` links, those of the second ``links_b``.
    Rows with ``vec_id`` add ``links`` to single vectors.
    """
    angle = np.arccos(cosine)
    left, right = _cell_pairs(a, b, angle)
    product = np.einsum("ij,ij->i", a.unit[a.centres[left]], b.unit[b.centres[right]])
    apart, reach = np.arccos(np.clip(product, -1, 1)), a.radius[left] + b.radius[right]
    single = (a.sizes[left] == 1) & (b.sizes[right] == 1)
    whole = np.where(single, product >= cosine, apart + reach <= angle - MARGIN)
    partly = np.zeros(len(left), bool)
    counts = {id(shard): np.zeros(len(shard.ids), np.int64) for shard in (a, b)}
    for i in np.flatnonzero(~single & ~whole & (apart - reach <= angle + MARGIN)):
        one, other = a.members(left[i]), b.members(right[i])
        for start in range(one.start, one.stop, BLOCK):
            rows = slice(start, min(start + BLOCK, one.stop))
            near = a.unit[rows] @ b.unit[other].T >= cosine
            counts[id(a)][rows] += near.sum(axis=1)
            counts[id(b)][other] += near.sum(axis=0)
            partly[i] |= near.any()
    joined = whole | partly
    edges = pd.DataFrame({"a": a.ids[a.centres[left]], "b": b.ids[b.centres[right]], "links_a": np.where(whole, b.sizes[right], 0),
                          "links_b": np.where(whole, a.sizes[left], 0)})[joined]
    more = [pd.DataFrame({"vec_id": shard.ids, "links": counts[id(shard)]})[counts[id(shard)] > 0] for shard in ((a,) if a is b else (a, b))]
    return pd.concat([edges, *more]).reindex(columns=["vec_id", "links", "a", "b", "links_a", "links_b"]).astype("Int64")


def _usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) with one vector per id; null where it takes no part."""
    usable = F.expr("""size(embedding) > 0 and forall(embedding, x -> coalesce(not isnan(x) and abs(x) < double('infinity'), false))
        and exists(embedding, x -> x != 0)""")
    return embeddings.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.when(usable, F.col("embedding"))).alias("embedding"))


def near_duplicates(embeddings: DataFrame, cosine: float = 0.9, shard_rows: int = 16_384, recall: float = 0.99) -> DataFrame:
    """Links and component of every vector of ``embeddings``.

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of ``cosine`` or
    more), ``component_id`` (the least id reachable over links, itself included)
    and ``kept``, true for one vector of each component. Vectors that are null,
    empty or zero or hold null or non-finite components link with nothing, and
    neither do vectors of different widths. Rows that share an id are one vector,
    the least; rows without id are left out; other columns are ignored. An empty
    table gives an empty result. ``recall`` is what each graph's audit asks for.
    """
    if not 0 < cosine < 1:
        raise ValueError("cosine must lie between 0 and 1")
    vectors = staged(_usable(embeddings), "usable-vectors")
    shards = max(1, -(-vectors.where("embedding is not null").count() // shard_rows))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id", ignore_index=True)
        content, cell, size = Shard.build(frame["vec_id"].to_numpy(), np.stack(frame["embedding"]), cosine, recall)
        return pd.DataFrame({"width": frame["width"].iloc[:1], "shard": frame["shard"].iloc[:1], "content": [content],
                             "ids": [frame["vec_id"].to_numpy()], "cells": [cell], "sizes": [size]})

    def visit(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        found = [Shard(**np.load(BytesIO(content))) for content in frame["content"]]
        if low == high:
            return linked(found[0], found[0], cosine)
        return linked(*found, cosine) if len(found) == 2 else pd.DataFrame(columns=["vec_id", "links", "a", "b", "links_a", "links_b"], dtype="Int64")

    dealt = vectors.where("embedding is not null").withColumns({
        "width": F.size("embedding"), "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")})
    built = staged(dealt.repartition(shards, "width", "shard").groupBy("width", "shard").applyInPandas(
        build, "width int, shard int, content binary, ids array<bigint>, cells array<bigint>, sizes array<bigint>"), "vector-graphs")
    # Each shard goes once to a meeting with every other one, and to one with itself.
    sent = built.select("width", "shard", "content", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("other")).select(
        "width", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "content")
    found = staged(sent.repartition(shards * (shards + 1) // 2, "width", "low", "high").groupBy("width", "low", "high").applyInPandas(
        visit, FOUND), "vector-links")

    edges = found.where("a is not null")
    labels = component_labels(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    gained = edges.select(F.explode(F.array(F.struct(F.col("a").alias("cell"), F.col("links_a").alias("more")),
                                            F.struct(F.col("b").alias("cell"), F.col("links_b").alias("more")))).alias("g")).groupBy("g.cell").agg(
        F.sum("g.more").alias("more"))
    groups = staged(labels.join(gained, F.col("node") == F.col("cell")).select("node", "label", "more"), "linked-cells")
    members = built.select(F.explode(F.arrays_zip("ids", "cells", "sizes")).alias("m")).select(
        F.col("m.ids").alias("member"), F.col("m.cells").alias("cell"), F.col("m.sizes").alias("size"))
    single = found.where("vec_id is not null").groupBy(F.col("vec_id").alias("one")).agg(F.sum("links").alias("links"))
    known = members.join(groups, F.col("cell") == F.col("node"), "left").join(single, F.col("member") == F.col("one"), "left")
    component = F.coalesce("label", "cell", "vec_id")
    return vectors.select("vec_id").join(known, F.col("vec_id") == F.col("member"), "left").select(
        "vec_id", (F.coalesce(F.col("size") - 1, F.lit(0)) + F.coalesce("more", F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links of all stored embeddings at a cosine of 0.9."""
    return near_duplicates(read(spark, data_dir, "embeddings"))
