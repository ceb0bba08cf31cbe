"""Statistics of folds against a plain calculation on each fold's rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plenum.operators import stats


def test_fills_and_scales_come_from_training_rows(spark):
    values = {1: [None, 4.0], 2: [1.0, 2.0], 3: [3.0, None], 4: [], 5: []}
    rows = spark.createDataFrame([(7, b, v, None) for b, own in values.items() for v in own], "unit_id long, block int, x double, dead double")
    found = {r.fold: r for r in stats.fold_fits(rows, ["unit_id"], ["x", "dead"]).collect()}
    assert set(found) == {1, 2, 3, 4, 5} and {r.column_name for r in found.values()} == {"x"}
    one = found[1]
    assert (one.median, one.mean) == (2.0, 2.0) and (4 - one.mean) / one.deviation == pytest.approx(2.8284, abs=1e-4)
    changed = stats.fold_fits(rows.withColumn("x", F.when(F.col("block") == 1, 99.0).otherwise(F.col("x"))), ["unit_id"], ["x"])
    assert changed.where("fold = 1").select(*one.asDict()).first() == one
