"""Hard negatives and whitening against plain computations on small rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrimonia.llm import hard_negatives, whitening
from patrimonia.llm.hard_negatives import mine_hard_negatives
from patrimonia.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, score int"
NAN, INF = float("nan"), float("inf")


def vectors(seed, n, dims):
    """Made-up vectors on a coarse grid, so that many scores are equal."""
    draw = np.random.default_rng(seed)
    rows = [(i, [float(v) for v in draw.integers(-3, 7, dims) / 8], int(draw.integers(3)), "x", i) for i in range(n)]
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0], 1), (902, [NAN] + [1.0] * (dims - 1), 1), (903, [1.0], 1)]
    odd += [(904, [-INF] + [0.0] * (dims - 1), 0)]
    return rows, [(*r, None, None) for r in odd]


def brute_force(rows, step, positives, negatives, low, high):
    x = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v, *_ in rows}
    label = {r[0]: r[2] for r in rows}
    out = []
    for anchor in [i for i in x if i % step == 0]:
        score = {i: int(x[i] @ x[anchor]) for i in x if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[anchor]][:positives]:
            inside = [i for i in order if label[i] != label[anchor] and low * score[p] <= 100 * score[i] <= high * score[p]]
            out += [(anchor, p, r, i, score[p], score[i]) for r, i in enumerate(inside[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("cell", [4096, 40])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "ROWS_IN_CELL", cell)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_CELL", cell // 4)
    rows, odd = vectors(1, 200, 5)
    no_label = [(905, [1.0] * 5, None, None, None), (None, [1.0] * 5, 1, None, None)]
    table = spark.createDataFrame(rows + odd + no_label + rows[:50], SCHEMA).repartition(5)
    got = mine_hard_negatives(table, F.col("vec_id") % 4 == 0, 3, 4, 30, 90)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 4, 3, 4, 30, 90)


def test_hard_negatives_of_one_label_or_no_rows(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0], 1, "", 0) for i in range(9)], SCHEMA)
    assert mine_hard_negatives(table, F.lit(True)).collect() == []
    assert mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_whitening_equals_plain_eigenvectors(spark):
    rows, odd = vectors(2, 300, 6)
    table = spark.createDataFrame(rows + odd + rows[:40], SCHEMA)
    got = whiten(table).toPandas()
    assert len(got) == 4 * 340
    x = np.floor(np.array([r[1] for r in rows]) * 256)
    fit = np.unique(x, axis=0)
    own, sides = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(got.n) == {len(fit)} and got.identity_error.max() < 1e-9
    for k in range(1, 5):
        part = got[got.component == k].drop_duplicates("vec_id").set_index("vec_id").loc[range(300)]
        want = (x - fit.mean(axis=0)) @ sides[:, -k] / np.sqrt(own[-k])
        assert min(np.abs(part.whitened - want).max(), np.abs(part.whitened + want).max()) < 1e-9
        assert np.allclose(part.explained, own[-k] / own.sum())
        assert (part.deviation == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)).all()


def test_whitening_of_dependent_columns(spark):
    draw = np.random.default_rng(3).integers(-50, 50, (80, 2))
    # Two free columns, one that adds them up, and one that never changes.
    rows = [(i, [float(a), float(b), float(a + b), 7.0], 0, "", 0) for i, (a, b) in enumerate(draw)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(got.component) == {1, 2} and got.identity_error.max() < 1e-9
    assert np.isclose(got.drop_duplicates("component").explained.sum(), 1)


def test_whitening_without_two_vectors(spark):
    table = spark.createDataFrame([(i, [0.5, 1.0], 0, "", 0) for i in range(3)], SCHEMA)
    assert whiten(table).collect() == whiten(table.limit(0)).collect() == []


def test_deviations_too_large_for_a_long_are_null():
    x = np.array([[1, -2], [1 << 40, 0]])
    assert whitening.deviations(x, 2, [5, 1 << 10]).to_pylist() == [9 + (4 + 1024) ** 2, None]
