import math
from fractions import Fraction

import numpy as np
import pytest

from tradelens.llm import whitening


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1.0, 2) for i, v in rows], "vec_id bigint, embedding array<double>, n double, component int")


def fit_list(rows):
    usable = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    whole = [(i, tuple(math.floor(64 * c) + 1_000_000 for c in v)) for i, v in usable]
    return whole, sorted({x for _, x in whole})


def exact_covariance(distinct):
    n, size = len(distinct), len(distinct[0])
    mean = [Fraction(sum(x[i] for x in distinct), n) for i in range(size)]
    return np.array([[float(sum((x[i] - mean[i]) * (x[j] - mean[j]) for x in distinct) / n) for j in range(size)] for i in range(size)])


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_components_equal_an_exact_covariance(spark, scale):
    rng = np.random.default_rng(4)
    mix = rng.normal(size=(5, 5)) * scale
    rows = [(i, (rng.normal(size=5) @ mix).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # copies carry no weight
    rows += [(2000, None), (2001, []), (2002, [1.0, None, 1.0, 1.0, 1.0]), (2003, [math.nan] * 5), (2004, [math.inf] * 5), (None, rows[1][1])]
    whole, distinct = fit_list(rows)
    result = whitening.whitened(table(spark, rows), 3).collect()
    assert len(result) == 3 * len(whole)
    covariance = exact_covariance(distinct)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    n, sums = len(distinct), [sum(x[i] for x in distinct) for i in range(5)]
    by_id = {i: x for i, x in whole}
    for row in result:
        x = by_id[row.vec_id]
        assert row.n == n and int(row.deviation) == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9) and row.identity_error < 1e-9
    white = {row.vec_id: {} for row in result}
    for row in result:
        white[row.vec_id][row.component] = row.whitened
    # Over the distinct vectors the components have unit variance and don't correlate.
    first = {x: i for i, x in whole}
    values = np.array([[white[first[x]][k] for k in (1, 2, 3)] for x in distinct])
    assert np.allclose(np.cov(values.T, bias=True), np.eye(3), atol=1e-9) and np.allclose(values.mean(axis=0), 0, atol=1e-9)


def test_covariance_is_exact_in_any_partitioning(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(500)]
    _, distinct = fit_list(rows)
    vectors = whitening.whole_vectors(table(spark, rows)).select("x").distinct()
    sums = [sum(x[i] for x in distinct) for i in range(4)]
    found = [whitening.covariance(vectors.repartition(n), len(distinct), sums) for n in (1, 7)]
    assert (found[0] == found[1]).all() and (found[0] == exact_covariance(distinct)).all()


def test_flat_directions_give_no_component(spark):
    line = [(i, [float(i), 2.0 * i, 5.0]) for i in range(10)]
    assert {r.component for r in whitening.whitened(table(spark, line)).collect()} == {1}
    assert whitening.whitened(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whitened(table(spark, [(1, None)])).count() == 0
    other_width = [*line, (99, [1.0])]
    assert 99 not in {r.vec_id for r in whitening.whitened(table(spark, other_width)).collect()}
