import math

import numpy as np
import pytest

from tradelens.llm import similar


def brute_force(rows, cosine):
    """{vec_id: (links, least reachable id)} by comparing all pairs."""
    vectors = {}
    for vec_id, v in rows:
        if vec_id is not None:
            usable = bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
            vectors[vec_id] = min((x for x in (vectors.get(vec_id), v if usable else None) if x is not None), default=None)
    links = {i: set() for i in vectors}
    for width in {len(v) for v in vectors.values() if v is not None}:
        ids = [i for i, v in vectors.items() if v is not None and len(v) == width]
        unit = similar.unit_vectors([vectors[i] for i in ids])
        for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= cosine, 1))):
            links[ids[a]].add(ids[b])
            links[ids[b]].add(ids[a])
    least = {}
    for start in sorted(links):
        waiting = [start] if start not in least else []
        while waiting:
            if (node := waiting.pop()) not in least:
                least[node] = start
                waiting += links[node]
    return {i: (len(links[i]), least[i]) for i in links}


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", 5) for i, v in rows], "vec_id bigint, embedding array<double>, shard int, cell string, links int")


def result(frame):
    rows = frame.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    assert len({r.vec_id for r in rows}) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


def test_links_equal_brute_force_over_several_shards(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    # Loose groups around the linking angle, a tight one with a third of all rows, chains, lone vectors.
    loose = [c + rng.normal(size=16) * rng.uniform(0.05, 0.5) for c in centres for _ in range(15)]
    tight = [centres[0] * 3 + rng.normal(size=16) * 0.02 for _ in range(700)]
    turn = [np.concatenate(([math.cos(a), math.sin(a)], np.zeros(14))) for a in np.arange(0, 3, 0.4)]
    alone = list(rng.normal(size=(400, 16)))
    vectors = [v.tolist() for v in (*loose, *tight, *turn, *alone)]
    ids = rng.permutation(10_000)[:len(vectors)].tolist()
    rows = list(zip(ids, vectors))
    found = result(similar.near_duplicates(table(spark, rows), shard_rows=500, recall=1.0))
    assert found == brute_force(rows, 0.9)


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]), (7, [1.0, 1.0]), (8, [2e200, 2e200]),
            (9, [1.0, 1.0, 0.0]), (10, [-1.0, -1.0]), (7, [1.0, 1.0]), (None, [1.0, 1.0]), (11, [1e-300, 1e-300]), (12, [5.0, 1.0]), (12, [1.0, 5.0])]
    found = result(similar.near_duplicates(table(spark, rows)))
    assert found == brute_force(rows, 0.9) and found[8] == (2, 7) and found[9] == (0, 9)
    assert similar.near_duplicates(table(spark, rows).where("false")).count() == 0
    with pytest.raises(ValueError):
        similar.near_duplicates(table(spark, rows), cosine=1.5)


def test_audited_graph_finds_what_a_scan_finds():
    rng = np.random.default_rng(7)
    points = similar.unit_vectors(rng.normal(size=(4000, 24)) + np.repeat(rng.normal(size=(40, 24)), 100, axis=0)).astype(np.float32)
    graph = similar.Graph(points)
    beam = similar.audited_beam(graph, 0.8, 0.99)
    assert 4 * beam < len(points)  # the graph is searched, not read whole
    wanted = {(i, j) for i, j in zip(*np.nonzero(points[::7] @ points.T >= 0.8))}
    query, point = graph.within(points[::7], np.full(len(points[::7]), 0.8, np.float32), beam)
    found = set(zip(query.tolist(), point.tolist()))
    assert len(found) == len(query) and found <= wanted and len(found) >= 0.98 * len(wanted)


def test_cells_hold_only_vectors_near_their_centre():
    rng = np.random.default_rng(3)
    unit = similar.unit_vectors(np.repeat(rng.normal(size=(300, 8)), 10, axis=0) + 0.1 * rng.normal(size=(3000, 8)))
    owner = similar.cells(unit, 0.99)
    assert ((unit * unit[owner]).sum(axis=1) >= 0.99 - 1e-6).all()
    assert (owner[owner] == owner).all() and (owner <= np.arange(len(owner))).all() and len(set(owner.tolist())) < 3000
