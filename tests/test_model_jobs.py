"""Saved fault models: their trees, the search for their parameters, and live scoring."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from plenum.plans import streams
from plenum.schema import LANDED_SCHEMA

START = dt.datetime(2025, 3, 1)


def reading(i: int, hours: int, warm: float | None, truth: float | None = 0.0, late: int = 0):
    """A made-up reading of unit 1; `warm` is its supply air temperature."""
    temps = [50.0, warm, *[55.0] * 8]
    at = START + dt.timedelta(hours=hours)
    return (i, 1, at, at + dt.timedelta(days=late), *temps, "1.0", truth, "normal", None, "made-up.csv", None)


def land(spark, root, rows):
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/ahu_readings.parquet")


def test_live_scores_follow_corrections_and_survive_restarts(spark, tmp_path):
    root, split = str(tmp_path / "data"), START + dt.timedelta(hours=200)
    train = [reading(i, i, 90.0 if i % 3 == 0 else 60.0, float(i % 3 == 0)) for i in range(200)]
    land(spark, root, train)
    land(spark, root, [reading(300, 201, 90.0), reading(301, 202, 60.0), reading(302, 203, None, None)])
    run = lambda target: {r.ts.replace(tzinfo=None): r for r in streams.live_fault_scoring(spark, root, str(target), split, max_files=1).collect()}
    first = run(tmp_path / "one")
    hour = lambda h: START + dt.timedelta(hours=h)
    assert {h: first[hour(h)].predicted for h in (201, 202, 203)} == {201: 1, 202: 0, 203: 0} and len(first) == 3

    # A copy, a correction that lands before an older version, and a late row.
    land(spark, root, [reading(300, 201, 90.0), reading(401, 202, 90.0, late=2), reading(500, 200, 90.0, late=9)])
    land(spark, root, [reading(400, 202, 60.0, late=1)])
    second = run(tmp_path / "one")
    assert {h: (second[hour(h)].reading_id, second[hour(h)].predicted) for h in (200, 201, 202, 203)} == {
        200: (500, 1), 201: (300, 1), 202: (401, 1), 203: (302, 0)
    }
    assert run(tmp_path / "one") == second == run(tmp_path / "two")
    assert os.path.exists(tmp_path / "one" / "model" / "medians")
