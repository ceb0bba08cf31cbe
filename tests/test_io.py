"""Writes and reads: upserts in any batch order, stream restarts, the text
export round trip, fold export completeness and the missing-ts check."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import data_dir
from plenum.schema import CLEAN_SCHEMA, LANDED_SCHEMA, READING_COLUMNS
from plenum.sources import readings as src
from plenum.sources import text
from plenum.streaming import upserts


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="plenum-io-"), name)


def same(a, b) -> bool:
    """Equal as multisets of whole rows: same length and, sorted by the row
    keys, the same values in every column."""
    cols = a.columns
    pa, pb = a.toPandas(), b.select(*cols).toPandas()
    if len(pa) != len(pb) or list(pb.columns) != cols:
        return False
    keys = [c for c in ("unit_id", "ts", "reading_id") if c in cols] or cols
    pa = pa.sort_values(keys).reset_index(drop=True)
    pb = pb.sort_values(keys).reset_index(drop=True)
    return pa.equals(pb)


def landed(spark):
    return src.read_landed(spark, os.path.join(data_dir("sf0.01"), "ahu_readings.parquet"))


def test_upsert_is_order_free_and_idempotent(spark):
    raw = src.distinct_deliveries(src.clean_readings(landed(spark)))
    expected = src.latest_per_key(raw, READING_COLUMNS)
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=11)
    a, b = fresh("a"), fresh("b")
    for p in parts:
        src.upsert_into(spark, p, a)
    for p in [parts[2], parts[0], parts[1], parts[0]]:
        src.upsert_into(spark, p, b)
    assert same(src.read_current(spark, a), expected)
    assert same(src.read_current(spark, b), expected)


def test_stream_restart_gives_the_batch_result(spark):
    raw = landed(spark)
    folder = fresh("landing")
    pieces = raw.randomSplit([0.4, 0.3, 0.3], seed=4)
    target, checkpoint = fresh("current"), fresh("checkpoint")
    for i, p in enumerate(pieces[:2]):
        p.write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    upserts.run_readings_upsert(spark, folder, target, checkpoint, pattern="*.parquet")
    # A third file lands after the stop; the restart picks up only that one.
    pieces[2].write.mode("overwrite").parquet(os.path.join(folder, "part2"))
    upserts.run_readings_upsert(spark, folder, target, checkpoint, pattern="*.parquet")
    want = src.latest_per_key(src.clean_readings(raw), READING_COLUMNS)
    assert same(src.read_current(spark, target), want)


def test_text_export_round_trip_with_odd_text(spark):
    base = dt.datetime(2025, 2, 1, 13, 59, 59, 900001)
    # The comments are made up for the test: separators, quotes, line breaks and non-Latin text.
    comments = ['valve, "stuck" again', "line one\nline two", "Δp высокий 圧力", "", None, "back\\slash"]
    rows = []
    for i, c in enumerate(comments):
        vals = [float(i) + 0.1234567890123, None] * 5
        rows.append((i, 1 + i % 2, base + dt.timedelta(minutes=i), dt.datetime(2025, 2, 2, tzinfo=dt.timezone.utc),
                     *vals, None if i % 2 else 0.001, 1.0, "normal" if i else None, None, "f.csv", c))
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    target = fresh("units")
    text.write_units(df, target)
    text.write_units(df, target)
    back = text.read_units(spark, target)
    assert same(back, df.select(*READING_COLUMNS))
    # Hidden checksum files of the local file system are not part of the layout.
    listing = sorted(n for n in os.listdir(target) if not n.startswith("."))
    assert listing == ["_SUCCESS", "unit_id=1", "unit_id=2"]


def test_missing_ts_fails_before_anything_is_written(spark):
    path = fresh("no-ts")
    spark.createDataFrame([(1, 2)], "reading_id long, unit_id long").write.parquet(path)
    with pytest.raises(ValueError, match="ts"):
        src.read_landed(spark, path)


def test_landed_schema_covers_every_column():
    assert [f.name for f in LANDED_SCHEMA.fields] == READING_COLUMNS
    assert [f.name for f in CLEAN_SCHEMA.fields] == READING_COLUMNS
    assert CLEAN_SCHEMA["duct_static_pressure"].dataType.simpleString() == "double"
