"""Small hand-built cases for the operators, including odd rows, and
properties that must hold whatever the block size or batch order."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plenum.functions.clean import clean_label, parse_number_text
from plenum.operators.components import linked_groups
from plenum.operators import evaluation, features, series, splits, stats
from plenum.operators.sequence import time_position

T0 = dt.datetime(2025, 1, 6)


def series_df(spark, values, unit=1, step_minutes=5):
    rows = [(unit, T0 + dt.timedelta(minutes=step_minutes * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "unit_id long, ts timestamp_ntz, v double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("unit_id", "ts").collect()]


def test_pressure_text_parsing(spark):
    texts = ["1.5", "#VALUE!", "inf", "72F", " 1.2 inWC", "1,234", "−0.5", "", None, "+1e3", " -0.012 ", "NaN", ".5", "7."]
    want = [1.5, None, None, None, None, None, None, None, None, 1000.0, -0.012, None, 0.5, 7.0]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_number_text("s")).collect()]
    assert got == want


def test_label_cleaning(spark):
    df = spark.createDataFrame([(" NORMAL ",), ("Heating Valve Stuck",), ("",), (None,), ("a\tb  c",)], "s string")
    got = [r[0] for r in df.select(clean_label("s")).collect()]
    assert got == ["normal", "heating_valve_stuck", None, None, "a_b_c"]


def test_binarize_treats_missing_as_negative(spark):
    df = spark.createDataFrame([(0.49,), (0.5,), (None,), (float("nan"),), (1.0000001,)], "s double")
    assert [r[0] for r in df.select(evaluation.binarize("s")).collect()] == [0, 1, 0, 0, 1]


def test_metrics_and_losses(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 0.9), (1, 1.0, 0.4), (1, 0.0, 0.5), (1, 0.0, 0.1), (2, 0.0, 0.1), (2, 0.0, 0.2), (2, None, 0.9), (2, 3.0, 0.9)],
        "g int, actual double, score double",
    ).withColumn("predicted", evaluation.binarize("score"))
    m = {r["g"]: r for r in evaluation.metrics(df, ["g"], probability="score").collect()}
    one = m[1]
    assert (one.tp, one.fp, one.tn, one.fn) == (1, 1, 1, 1)
    for c in evaluation.RATE_COLUMNS:
        assert one[c] == pytest.approx(0.5)
    assert one.cross_entropy == pytest.approx(17.2696, abs=1e-4)
    assert one.log_loss == pytest.approx(0.4550, abs=1e-4)
    two = m[2]
    assert (two.tp, two.fp, two.tn, two.fn) == (0, 0, 2, 0)
    assert two.accuracy == 1.0 and two.precision == 0.0 and two.recall == 0.0 and two.f1 == 0.0


def test_exact_median_small_and_bracketed(spark):
    small = spark.createDataFrame([(1, v) for v in [1.0, 2.0, 3.0, 10.0]], "g int, value double")
    assert stats.exact_median(small, ["g"]).first().value == 2.5
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 500))) for g in range(3) for _ in range(rng.randint(200, 400))]
    rows += [(3, 7.0)] * 300 + [(3, 8.0)] * 301  # a group of two heavily repeated values
    df = spark.createDataFrame(rows, "g int, value double")
    got = {r.g: r.value for r in stats.exact_median(df, ["g"], max_distinct=20, grid=8).collect()}
    for g in range(4):
        assert got[g] == float(np.median([v for gg, v in rows if gg == g]))


def test_most_frequent_breaks_ties_low(spark):
    df = spark.createDataFrame([(1, v) for v in [3.0, 1.0, 2.0, 10.0]], "g int, value double")
    assert stats.most_frequent(df, ["g"]).first().value == 1.0


def test_imputation_strategies(spark):
    df = series_df(spark, [1.0, 2.0, 3.0, 10.0, None])
    for strategy, want in [("median", 2.5), ("mean", 4.0), ("most_frequent", 1.0), ("constant", 0.0)]:
        out = features.impute(df, ["unit_id"], ["v"], strategy)
        assert ordered(out, "v")[-1] == want


def test_standard_scale_population_and_constant(spark):
    df = series_df(spark, [11.0, 12.0, 13.0]).withColumn("c", F.lit(5.0)).withColumn("t", F.lit(1.0))
    out = features.standard_scale(df, ["unit_id"], ["v", "c"], "t")
    assert out.columns[-1] == "t"
    assert ordered(out, "v") == pytest.approx([-1.2247449, 0.0, 1.2247449])
    assert ordered(out, "c") == [0.0, 0.0, 0.0]


def test_stratum_bins_example(spark):
    df = series_df(spark, [1.0, 2.0, 3.0, 4.0, 5.0, None])
    assert ordered(features.stratum_bins(df, ["unit_id"], "v"), "bin") == [1, 2, 2, 3, 3, 4]


@pytest.mark.parametrize("block_rows", [2, 3, 1 << 17])
def test_windows_do_not_depend_on_block_size(spark, block_rows):
    df = series_df(spark, [1.0, None, 3.0, 4.0, 5.0])
    lagged = series.lags(df, "v", [1, 2, -1], block_rows=block_rows)
    assert ordered(lagged, "lag_1") == [None, 1.0, None, 3.0, 4.0]
    assert ordered(lagged, "lag_minus_1") == [None, 3.0, 4.0, 5.0, None]
    rolled = series.rolling_mean(df, "v", 2, block_rows=block_rows)
    assert ordered(rolled, "rolling_mean") == [None, None, None, 3.5, 4.5]
    filled = series.backward_fill(series_df(spark, [None, 2.0, None, None, 5.0, None]), ["v"], block_rows=block_rows)
    assert ordered(filled, "v") == [2.0, 2.0, 5.0, 5.0, 5.0, None]


def test_backward_fill_never_crosses_units(spark):
    a = series_df(spark, [None, None], unit=1)
    b = series_df(spark, [7.0, 8.0], unit=2)
    out = series.backward_fill(a.unionByName(b), ["v"], block_rows=2)
    assert ordered(out, "v") == [None, None, 7.0, 8.0]


def test_time_position_with_sub_second_and_busy_minutes(spark):
    rows = [(1, T0 + dt.timedelta(seconds=s / 10)) for s in range(0, 2000, 7)] + [(2, T0)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "unit_id long, ts timestamp_ntz")
    got = time_position(df).orderBy("unit_id", "ts").collect()
    assert [r.position for r in got if r.unit_id == 1] == list(range(sum(1 for r in rows if r[0] == 1)))
    assert [r.position for r in got if r.unit_id == 2] == [0]


def test_sequence_windows_example(spark):
    df = series_df(spark, [float(i) for i in range(26)]).withColumn("t", F.col("v") * 10)
    out = series.sequence_windows(df, ["v"], "t", 24, block_rows=25).orderBy("ts").collect()
    assert [r.target for r in out] == [240.0, 250.0]
    assert [w[0] for w in out[0].window] == [float(i) for i in range(24)]
    assert [w[0] for w in out[1].window] == [float(i) for i in range(1, 25)]


def test_blocked_and_expanding_fold_sizes(spark):
    df = series_df(spark, [float(i) for i in range(13)])
    blocked = splits.blocked_kfold(df).where("role = 'test'").groupBy("fold").count().orderBy("fold")
    assert [r["count"] for r in blocked.collect()] == [2, 2, 2, 2, 5]
    exp = splits.expanding_split(df).groupBy("fold", "role").count().collect()
    train = {r.fold: r["count"] for r in exp if r.role == "train"}
    test = {r.fold: r["count"] for r in exp if r.role == "test"}
    assert [train[f] for f in range(1, 6)] == [3, 5, 7, 9, 11]
    assert set(test.values()) == {2}


def test_stratified_folds_are_balanced_within_strata(spark):
    rng = random.Random(5)
    rows = [(u, T0 + dt.timedelta(minutes=i), rng.choice([None, rng.gauss(100, 30)])) for u in range(3) for i in range(400)]
    df = spark.createDataFrame(rows, "unit_id long, ts timestamp_ntz, v double")
    folds = splits.stratified_kfold(df, "v")
    assert folds.count() == len(rows)
    bins = features.stratum_bins(df, [], "v").join(folds, ["unit_id", "ts"])
    sizes = bins.groupBy("bin", "fold").count().groupBy("bin").agg(F.max("count") - F.min("count"), F.count("*"))
    for r in sizes.collect():
        if r[2] == 5:
            assert r[1] <= 1
    again = splits.stratified_kfold(df.repartition(7), "v")
    assert again.exceptAll(folds).count() == 0


def knee_by_walk(values):
    """The knee procedure written as a plain loop, for comparison."""
    n = len(values)
    lo, hi = min(values), max(values)
    y = [(v - lo) / (hi - lo) if hi > lo else 0.0 for v in values]
    d = [(1 - y[n - 1 - j]) - j / (n - 1) for j in range(n)]
    is_max = [0 < j < n - 1 and d[j] > d[j - 1] and d[j] > d[j + 1] for j in range(n)]
    is_min = [0 < j < n - 1 and d[j] < d[j - 1] and d[j] < d[j + 1] for j in range(n)]
    if not any(is_max):
        return hi, False
    t, rem = None, None
    for j in range(is_max.index(True), n - 1):
        if is_max[j]:
            t, rem = d[j] - 1 / (n - 1), j
        elif is_min[j]:
            t = 0.0
        if d[j + 1] < t:
            return values[n - 1 - rem], True
    return hi, False


def test_connected_components_long_chain_and_pairs(spark):
    chain = [(1, i, i + 1) for i in range(40)] + [(1, 50, 55), (1, 55, 59)]
    edges = spark.createDataFrame(chain, "g long, src long, dst long")
    comp = {r.id: r.component for r in linked_groups(edges, ["g"]).collect()}
    assert all(comp[i] == 0 for i in range(41))
    assert comp[55] == comp[59] == 50
    assert 45 not in comp


def test_text_schema_is_fixed():
    from plenum.schema import LANDED_SCHEMA

    assert isinstance(LANDED_SCHEMA["ts"].dataType, T.TimestampNTZType)
