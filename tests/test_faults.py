"""Fault reports, logging gaps and landed text files against reference statements and rows made up here."""

from __future__ import annotations

import pytest
from conftest import data_dir
from oracle import assert_same

from plenum.plans import faults, readings
from plenum.plans.sql import CURRENT_READINGS_SQL
from plenum.sources.text import OPTIONS, read_landed_text

CASES = [
    (faults.detection_delay, faults.DETECTION_DELAY_SQL, ["episode_id", "detector"]),
    (faults.unit_fault_summary, faults.UNIT_FAULT_SUMMARY_SQL, ["unit_id", "fault_type"]),
    (readings.reading_gaps, readings.READING_GAPS_SQL, ["unit_id", "gap_start"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, keys, scale):
    assert_same(job(spark, data_dir(scale)), sql, data_dir(scale), keys)


def test_landed_text_gives_the_current_readings(spark, tmp_path):
    root = data_dir("odd")
    rows = spark.read.parquet(f"{root}/ahu_readings.parquet")
    rows.where("reading_id % 2 = 0").write.options(**OPTIONS).csv(f"{tmp_path}/in/a b")
    rows.where("reading_id % 2 != 0").select(*reversed(rows.columns)).write.options(**OPTIONS).csv(f"{tmp_path}/in/c/d")
    text = ", ".join(f"nullif({c}, '') AS {c}" for c in ("source_file", "comment"))
    made = readings.landed_text_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same(made, f"SELECT * REPLACE ({text}) FROM ({CURRENT_READINGS_SQL})", root, ["unit_id", "ts"])


def test_landed_text_reads_by_header_and_exact_ending(spark, tmp_path):
    # Rows made up for this test.
    (tmp_path / "one.csv").write_text('comment,ts,other,unit_id,supply_air_temp\n" a ""b"",\\\nc ",2025-01-01 00:00:00.000001,x,7,#VALUE!\n')
    (tmp_path / "two.CSV").write_text("ts,unit_id\n2025-01-01 00:00:00,8\n")
    (tmp_path / "three.csv.bak").write_text("ts,unit_id\n2025-01-01 00:00:00,9\n")
    row, = read_landed_text(spark, str(tmp_path)).collect()
    assert (row.unit_id, row.comment, row.supply_air_temp, row.ts.microsecond) == (7, ' a "b",\\\nc ', None, 1)
    (tmp_path / "four.csv").write_text("unit_id\n1\n")
    with pytest.raises(ValueError, match="ts"):
        read_landed_text(spark, str(tmp_path))
