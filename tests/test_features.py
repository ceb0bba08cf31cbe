"""Fitted features against NumPy and by hand, on made-up readings."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from plenum.operators import features, stats

COLUMNS = ["a", "b", "c", "d"]


def test_indicators_cover_what_the_unit_has_seen(spark):
    times = [(1, dt.datetime(2024, 12, 31, 23)), (1, dt.datetime(2025, 1, 1, 0, 5)), (2, dt.datetime(2025, 7, 4, 9))]
    rows = spark.createDataFrame(times, "unit_id long, ts timestamp_ntz")
    found = {(r.unit_id, r.ts.replace(tzinfo=None)): r.indicators for r in features.one_hot_calendar(rows, ["unit_id"]).collect()}
    late, early = {"year_2024", "month_12", "day_31", "hour_23"}, {"year_2025", "month_1", "day_1", "hour_0"}
    assert found[times[0]] == {n: float(n in late) for n in late | early}
    assert found[times[1]] == {n: float(n in early) for n in late | early}
    assert found[times[2]] == dict.fromkeys(["year_2025", "month_7", "day_4", "hour_9"], 1.0)


def test_ratio_search_keeps_ratios_that_follow_the_target(spark):
    draw = np.random.default_rng(2)
    a, b = draw.uniform(1, 2, (2, 400))
    rows = [(1, float(x), float(y), float(x / y + 5), float(x / y)) for x, y in zip(a, b)]
    table = spark.createDataFrame(rows, "unit_id long, a double, b double, strong double, truth double")
    found = {(r.x, r.y): r for r in features.ratio_search(table, ["unit_id"], ["a", "b", "strong"], "truth", test_number=40, limit=0.8).collect()}
    # A column over itself never varies, and a column that follows the target by itself isn't drawn.
    assert set(found) == {("a", "b"), ("b", "a")}
    assert found["a", "b"].r == pytest.approx(1) and found["a", "b"].column_name == "a_per_b"
    assert found["b", "a"].r == pytest.approx(np.corrcoef(b / a, a / b)[0, 1])


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_medians_are_exact_and_leave_the_rows_in_place(spark):
    rng = np.random.default_rng(3)
    values = {1: rng.normal(size=5000), 2: np.repeat([0.0, 1.0], [2500, 2500]), 3: np.array([4.0]), 4: rng.integers(0, 9, 801).astype(float)}
    rows = [(g, float(v), None) for g, vs in values.items() for v in vs] + [(g, None, None) for g in values]
    table = spark.createDataFrame(rows, "g long, a double, b double")
    found = {r.g: r.value for r in stats.column_medians(table, ["g"], ["a", "b"], accuracy=100).collect()}
    assert found == {g: float(np.median(vs)) for g, vs in values.items()}
    filled = features.impute(table, ["g"], ["a", "b"], "median")
    assert filled.where("a IS NULL").isEmpty() and filled.where("b IS NOT NULL").isEmpty()
    # The rows meet the few fills without a shuffle.
    assert "BroadcastHashJoin" in _plan(filled) and "SortMergeJoin" not in _plan(filled)
