"""Readings that land as text files, which grow and change between runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from plenum.plans.readings import landed_text_ingest
from plenum.sources.text import files_read

FORMAT = "M/d/yyyy H:mm[:ss]"


def land(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as file:
        file.write("\n".join(["reading_id,unit_id,ts,ingested_at,supply_air_temp", *lines, ""]))


def test_only_new_and_changed_files_are_read(spark, tmp_path):
    folder, target = str(tmp_path / "landed"), str(tmp_path / "table")
    run = lambda: {(r.unit_id, r.ts): r.supply_air_temp for r in landed_text_ingest(spark, folder, target, FORMAT).collect()}
    one, two = dt.datetime(2007, 8, 28, 0, 1), dt.datetime(2007, 8, 28, 13, 2, 5)
    land(folder, "a b.csv", "1,7,8/28/2007 0:01,2007-08-29T00:00:00Z,55.5")
    land(folder, "empty.csv")
    assert run() == {(7, one): 55.5}
    land(folder, "a b.csv", "1,7,8/28/2007 0:01,2007-08-29T00:00:00Z,55.5", "2,7,8/28/2007 13:02:05,2007-08-29T00:00:00Z,60")
    land(folder, "c.csv", "3,7,8/28/2007 0:01,2007-08-30T00:00:00Z,57")
    want = {(7, one): 57.0, (7, two): 60.0}
    assert run() == want and run() == want
    read = sorted((r.run, os.path.basename(r.path).replace("%20", " "), r.rows, r.changed) for r in files_read(spark, target).collect())
    assert read == [(1, "a b.csv", 1, False), (1, "empty.csv", 0, False), (2, "a b.csv", 2, True), (2, "c.csv", 1, False)]


def test_a_time_in_another_form_stops_the_run_before_it_writes(spark, tmp_path):
    folder, target = str(tmp_path / "landed"), str(tmp_path / "table")
    land(folder, "good.csv", "1,7,2007-08-28T00:01:00,2007-08-29T00:00:00Z,55.5")
    land(folder, "odd.csv", "2,7,8/28/2007 0:01,2007-08-29T00:00:00Z,60")
    with pytest.raises(ValueError, match="odd.csv"):
        landed_text_ingest(spark, folder, target)
    assert not os.path.exists(target)
    land(folder, "odd.csv", "2,7,2007-08-28T00:02:00,2007-08-29T00:00:00Z,60")
    assert landed_text_ingest(spark, folder, target).count() == 2
