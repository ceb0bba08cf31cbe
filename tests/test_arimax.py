"""ARIMAX forecasts of different orders, on series made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from plenum.operators import arimax
from plenum.session import ship_package


def simulate(order, n, seed, ar=(), ma=()):
    """A series with such errors around 2 x + 1, or whose steps are so around those of 2 x."""
    rng = np.random.default_rng(seed)
    a, e, x = rng.normal(size=n), np.zeros(n), rng.normal(size=n).cumsum() * 0.1
    for t in range(n):
        e[t] = a[t] + sum(c * e[t - i] for i, c in enumerate(ar, 1) if t >= i) + sum(c * a[t - i] for i, c in enumerate(ma, 1) if t >= i)
    return x, 2 * x + (np.cumsum(e) if order[1] else 1 + e)


@pytest.mark.parametrize("d", [0, 1])
def test_error_forecasts_equal_the_recursion(d):
    ar, ma, errors, shocks = [0.5, 0.3], [0.4, 0.2], [1.0, -2.0], [0.5, 3.0]
    e, a, want, total = errors[::-1], shocks[::-1], [], 0.0
    for _ in range(40):
        e.append(ar[0] * e[-1] + ar[1] * e[-2] + ma[0] * a[-1] + ma[1] * a[-2])
        a.append(0.0)
        total += e[-1]
        want.append(total if d else e[-1])
    got = arimax.error_forecasts(ar, ma, errors, shocks, np.arange(1, 41), d)
    assert np.allclose(got, want)
    assert np.isfinite(arimax.error_forecasts([1.5, 0.2], [], errors, [], np.array([10**9]), 0)).all()


@pytest.mark.parametrize("order,ar,ma", [((2, 0, 0), (0.5, 0.3), ()), ((1, 1, 1), (0.6,), (0.5,)), ((1, 0, 1), (0.7,), (0.4,))])
def test_fit_finds_planted_coefficients(spark, order, ar, ma):
    ship_package(spark)
    x, y = simulate(order, 6000, 1, ar, ma)
    rows = spark.createDataFrame([(1, i, float(u), float(v)) for i, (u, v) in enumerate(zip(x, y))], "k int, position long, x double, y double")
    coefs, last = arimax.fit(rows, ["k"], ["x"], "y", order=order)
    found = {r.term: r.coefficient for r in coefs.collect()}
    want = {"x": 2.0} | {f"ar_{i}": c for i, c in enumerate(ar, 1)} | {f"ma_{i}": c for i, c in enumerate(ma, 1)}
    assert set(found) == set(want) | (set() if order[1] else {"const"})
    assert all(abs(found[t] - c) < 0.15 for t, c in want.items()), found
    ahead = spark.createDataFrame([(1, 6000, float(x[-1]), None), (2, 6000, 0.0, None)], "k int, position long, x double, y double")
    near = {r.k: r.predicted for r in arimax.forecast(ahead, coefs, last, ["k"], ["x"], order=order).collect()}
    assert abs(near[1] - y[-1]) < 4 and near[2] is None


def test_folds_share_one_reading_of_the_rows(spark):
    ship_package(spark)
    x, y = simulate((1, 0, 1), 900, 4, (0.7,), (0.4,))
    table = [(1, i, i // 300, float(u), float(v)) for i, (u, v) in enumerate(zip(x, y))]
    rows = spark.createDataFrame(table, "k int, position long, part int, x double, y double")
    shared, _ = arimax.fit(rows.where("part < 2"), ["k"], ["x"], "y", part="part", block_rows=256)
    found = {(r.fold, r.term): r.coefficient for r in shared.collect()}
    for fold in (1, 2):
        alone, _ = arimax.fit(rows.where(F.col("part") < fold), ["k"], ["x"], "y")
        want = {r.term: pytest.approx(r.coefficient, rel=1e-6) for r in alone.collect()}
        assert {t: c for (f, t), c in found.items() if f == fold} == want
