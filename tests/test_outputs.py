"""Jobs leave their files, streams read tables of any layout, and models stand odd input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plenum.operators import arimax
from plenum.plans import streams
from plenum.session import ship_package


@pytest.fixture(scope="module")
def parted(spark, sf0001, tmp_path_factory):
    """The landed tables, each a folder of several part files."""
    root = str(tmp_path_factory.mktemp("parted"))
    for name in ("ahu_readings", "detector_scores"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_streams_read_single_files_and_folders(spark, sf0001, parted):
    for job in (streams.readings_stream_upsert, streams.detector_stream_evaluation):
        one, many = job(spark, sf0001), job(spark, parted)
        assert one.count() == many.count() > 0


def test_regression_survives_an_empty_sensor_and_finds_planted_weights(spark):
    ship_package(spark)
    rows = [(1, i, float(i % 7), None, 2.0 + 3.0 * (i % 7)) for i in range(80)]
    train = spark.createDataFrame(rows, "unit_id int, position long, a double, dead double, y double")
    coefs, last = arimax.fit(train.where("position < 60"), ["unit_id"], ["a", "dead"], "y")
    found = {r.term: r.coefficient for r in coefs.collect()}
    assert found["const"] == pytest.approx(2) and found["a"] == pytest.approx(3) and found["dead"] is None
    test = arimax.forecast(train.where("position >= 60"), coefs, last, ["unit_id"], ["a", "dead"])
    assert all(r.predicted == pytest.approx(r.y) for r in test.collect())
