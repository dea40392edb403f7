import math

import numpy as np
import pytest

from rillet.llm.whitening import leading_eigenvectors, polar_factor, whiten

TYPES = "vec_id long, embedding array<float>, component string, n string, x int"


@pytest.mark.parametrize("values", [
    [5.0, 4.0, 3.0, 2.0, 1.0], [3.0, 3.0, 3.0, 1.0, 1.0], [2.0] * 4, [1e6, 1.0, 1e-3, 0.0, 0.0], [7.0],
    [1.0 + i * 1e-6 for i in range(12)], list(range(40)), [-2.0, 2.0, 0.0]])
def test_eigenvectors_match_numpy(values):
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((len(values),) * 2))[0]
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = leading_eigenvectors(a, len(a))
    scale = np.abs(values).max()
    assert np.allclose(found, np.linalg.eigvalsh(a)[::-1], atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-11 * scale)
    top, _ = leading_eigenvectors(a, 2)
    assert np.allclose(top, found[:2], atol=1e-12 * scale)


def test_polar_factor_is_the_sign():
    a = np.diag([3.0, 1e-9, -2.0, -1e-12])
    assert np.allclose(polar_factor(a), np.diag([1, 1, -1, -1]), atol=1e-10)


def expected(rows, components=16):
    """Brute force with exact whole numbers for sums."""
    usable = [(i, [math.floor(64 * c) + 1_000_000 for c in v]) for i, v, *_ in rows
              if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({tuple(x) for _, x in usable})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[(n * c - s) / n for c, s in zip(x, sums)] for x in fit])
    spread = centred.T @ centred / n
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1], vectors[:, ::-1]
    out = {}
    for i, x in usable:
        own = [n * c - s for c, s in zip(x, sums)]
        for k in range(min(components, len(sums))):
            if values[k] > 1e-12 * np.trace(spread):
                out[i, k + 1] = (n, sum(d * d for d in own), np.dot(own, vectors[:, k]) / n / math.sqrt(values[k]),
                                 values[k] / np.trace(spread))
    return out


def test_whitened_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(2, 0.3, 20)).astype(np.float32).tolist()
    rows = [(i, v, "x", None, 4) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], "x", None, 4) for i in range(150)]            # copies count once
    rows += [(2000, None, "", "", 0), (2001, [None] + vectors[0][1:], "", "", 0), (2002, [], "", "", 0),
             (2003, [float("nan")] + vectors[1][1:], "", "", 0), (2004, vectors[1][:-1] + [float("-inf")], "", "", 0)]
    found = whiten(spark.createDataFrame(rows, TYPES).repartition(4)).collect()
    want = expected(rows)
    assert len(found) == len(want) == 450 * 16
    sign = {}
    for r in found:
        n, deviation, value, explained = want[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9
        if abs(value) > 1e-3:
            assert sign.setdefault(r.component, np.sign(r.whitened * value)) == np.sign(r.whitened * value)
        assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-8)


def test_odd_tables(spark):
    flat = [(i, [0.5, 0.25], None, None, i) for i in range(3)]
    assert whiten(spark.createDataFrame([], TYPES)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, None, None, 1)], TYPES)).count() == 0
    assert whiten(spark.createDataFrame(flat, TYPES)).count() == 0                # no variance
    line = flat + [(None, [1.5, 0.25], None, None, 0), (None, [1.5, 0.25], None, None, 0), (9, [1.0], None, None, 0)]
    rows = whiten(spark.createDataFrame(line, TYPES)).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 5
    assert {round(abs(r.whitened), 9) for r in rows} == {1.0} and {r.explained for r in rows} == {1.0}


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(i, [float(2 ** 38 * (i % 2)), 1.0], None, None, 0) for i in range(4)]
    assert {r.deviation for r in whiten(spark.createDataFrame(rows, TYPES)).collect()} == {None}
