"""Feature-engineering jobs per unit: correlations with the fault target,
imputation, scaling, strata, calendar indicators, ratio search and series
windows over the current readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.operators import features as feat
from plenum.operators import series, splits, stats
from plenum.plans.sql import with_current
from plenum.schema import FILL_COLUMNS, SENSOR_COLUMNS, TARGET
from plenum.session import scratch_path, stored
from plenum.sources.readings import current_readings

UNIT = ["unit_id"]


def _cur(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return current_readings(spark, root, ["unit_id", "ts", *columns])


def _corr(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlations(_cur(spark, root, FILL_COLUMNS), UNIT, SENSOR_COLUMNS, TARGET)


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, Pearson r of every sensor column with the fault ground truth."""
    return _corr(spark, root).select("unit_id", "column_name", "n", "r")


def _corr_sql() -> str:
    parts = []
    for i, c in enumerate(SENSOR_COLUMNS):
        both = f"{c} IS NOT NULL AND {TARGET} IS NOT NULL"
        parts.append(
            f"SELECT unit_id, '{c}' AS column_name, {i + 1} AS ordinal, "
            f"count(CASE WHEN {both} THEN 1 END) AS n, "
            f"CASE WHEN count(CASE WHEN {both} THEN 1 END) >= 2 "
            f"AND min(CASE WHEN {both} THEN {c} END) < max(CASE WHEN {both} THEN {c} END) "
            f"AND min(CASE WHEN {both} THEN {TARGET} END) < max(CASE WHEN {both} THEN {TARGET} END) "
            f"THEN corr({TARGET}, {c}) END AS r FROM cur GROUP BY unit_id"
        )
    return "corr_long AS (" + "\nUNION ALL\n".join(parts) + ")"


_CORR_CTE = _corr_sql()

TARGET_CORRELATION_SQL = with_current("") + f", {_CORR_CTE}\nSELECT unit_id, column_name, n, r FROM corr_long"


def weak_features(spark: SparkSession, root: str, limit: float = 0.15) -> DataFrame:
    """Per unit, sensor columns with -limit < r < limit, with their table position."""
    return stats.weak(_corr(spark, root), limit).select(
        "unit_id", "column_name", F.col("ordinal").cast("int").alias("ordinal"), "r"
    )


WEAK_FEATURES_SQL = with_current("") + f", {_CORR_CTE}\nSELECT unit_id, column_name, CAST(ordinal AS INTEGER) AS ordinal, r FROM corr_long WHERE r > -0.15 AND r < 0.15"


def top_feature(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, the sensor column with the largest signed r (ties to the earlier)."""
    return stats.strongest(_corr(spark, root), UNIT)


TOP_FEATURE_SQL = with_current("") + (
    f", {_CORR_CTE}\nSELECT unit_id, arg_max(column_name, (r, -ordinal)) AS column_name, max(r) AS r "
    "FROM corr_long WHERE r IS NOT NULL GROUP BY unit_id"
)


def _impute(spark: SparkSession, root: str, strategy: str) -> DataFrame:
    cur = _cur(spark, root, FILL_COLUMNS)
    if strategy != "constant":
        cur = stored(cur, "current")  # read for the fills and for the rows
    return feat.impute(cur, UNIT, FILL_COLUMNS, strategy).select("unit_id", "ts", *FILL_COLUMNS)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, fill gaps of the sensor columns and target with the exact median."""
    return _impute(spark, root, "median")


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, fill gaps of the sensor columns and target with the mean."""
    return _impute(spark, root, "mean")


def impute_most_frequent(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, fill gaps with the most frequent value (smallest on a tie)."""
    return _impute(spark, root, "most_frequent")


def impute_constant(spark: SparkSession, root: str) -> DataFrame:
    """Fill gaps of the sensor columns and target with 0."""
    return _impute(spark, root, "constant")


def _fill_sql(agg: str) -> str:
    stats_cols = ", ".join(f"{agg.format(c=c)} AS f_{c}" for c in FILL_COLUMNS)
    filled = ", ".join(f"coalesce(cur.{c}, s.f_{c}) AS {c}" for c in FILL_COLUMNS)
    return with_current(
        f"SELECT cur.unit_id, cur.ts, {filled} FROM cur JOIN "
        f"(SELECT unit_id, {stats_cols} FROM cur GROUP BY unit_id) s USING (unit_id)"
    )


IMPUTE_MEDIAN_SQL = _fill_sql("median({c})")
IMPUTE_MEAN_SQL = _fill_sql("avg({c})")
IMPUTE_MOST_FREQUENT_SQL = with_current(
    "SELECT cur.unit_id, cur.ts, "
    + ", ".join(f"coalesce(cur.{c}, m_{c}.v) AS {c}" for c in FILL_COLUMNS)
    + " FROM cur "
    + " ".join(
        f"LEFT JOIN (SELECT unit_id, arg_min({c}, (-n, {c})) AS v FROM "
        f"(SELECT unit_id, {c}, count(*) AS n FROM cur WHERE {c} IS NOT NULL GROUP BY ALL) GROUP BY unit_id) m_{c} "
        f"ON m_{c}.unit_id = cur.unit_id"
        for c in FILL_COLUMNS
    )
)
IMPUTE_CONSTANT_SQL = with_current(
    "SELECT unit_id, ts, " + ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in FILL_COLUMNS) + " FROM cur"
)


def impute_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per unit and sensor column, an approximate median fill value (rank error 1e-4)."""
    cur = _cur(spark, root, SENSOR_COLUMNS)
    long = stats.to_long(cur.select("unit_id", *SENSOR_COLUMNS), UNIT, SENSOR_COLUMNS)
    return stats.approx_median(long, UNIT + ["column_name"]).select(
        "unit_id", "column_name", "n", F.col("value").alias("fill")
    )


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, sensor columns to zero mean and unit population deviation; target last."""
    cur = _cur(spark, root, FILL_COLUMNS)
    return feat.standard_scale(cur, UNIT, SENSOR_COLUMNS, TARGET).select("unit_id", "ts", *SENSOR_COLUMNS, TARGET)


STANDARD_SCALE_SQL = with_current(
    "SELECT cur.unit_id, cur.ts, "
    + ", ".join(
        f"CASE WHEN cur.{c} IS NULL THEN NULL WHEN s.mn_{c} = s.mx_{c} THEN 0.0 "
        f"ELSE (cur.{c} - s.m_{c}) / s.sd_{c} END AS {c}"
        for c in SENSOR_COLUMNS
    )
    + f", cur.{TARGET} FROM cur JOIN (SELECT unit_id, "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS sd_{c}, min({c}) AS mn_{c}, max({c}) AS mx_{c}" for c in SENSOR_COLUMNS)
    + " FROM cur GROUP BY unit_id) s USING (unit_id)"
)


def stratum_bins(spark: SparkSession, root: str, feature: str = "supply_air_flow") -> DataFrame:
    """Per unit, strata of a feature for fold balancing."""
    cur = _cur(spark, root, [feature])
    return feat.stratum_bins(cur, UNIT, feature).select("unit_id", "ts", "bin")


def _bins_sql(feature: str, by_unit: bool) -> str:
    grp = "GROUP BY unit_id" if by_unit else ""
    key = "unit_id, " if by_unit else ""
    join = "JOIN s USING (unit_id)" if by_unit else ", s"
    return (
        f"s AS (SELECT {key}avg({feature}) AS m, stddev_samp({feature}) AS sd, min({feature}) AS lo_v, "
        f"max({feature}) AS hi_v FROM cur {grp}), "
        f"b AS (SELECT cur.*, CASE WHEN sd IS NULL OR sd = 0 OR m = 0 OR lo_v = hi_v THEN 1 ELSE "
        f"greatest(least(CAST(ceil({feature} / (m / sd)) AS BIGINT), CAST(trunc(m + sd) AS BIGINT)), "
        f"CAST(trunc(m - sd) AS BIGINT)) END AS bin FROM cur {join})"
    )


STRATUM_BINS_SQL = with_current("") + ", " + _bins_sql("supply_air_flow", True) + "\nSELECT unit_id, ts, CAST(bin AS BIGINT) AS bin FROM b"


def one_hot_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, 0/1 indicators of every observed year, month, day and hour."""
    return feat.one_hot_calendar(_cur(spark, root, []), UNIT)


def ratio_search(spark: SparkSession, root: str, test_number: int = 3, limit: float = 0.15, seed: int = 7) -> DataFrame:
    """Per unit, random ratios of weak sensor columns that correlate with faults."""
    cur = _cur(spark, root, FILL_COLUMNS)
    return feat.ratio_search(cur, UNIT, SENSOR_COLUMNS, TARGET, test_number, limit, seed)


def _with_top(spark: SparkSession, root: str) -> DataFrame:
    """Current readings with each unit's top feature name and its value."""
    cur = _cur(spark, root, FILL_COLUMNS)
    top = stats.strongest(stats.correlations(cur, UNIT, SENSOR_COLUMNS, TARGET), UNIT)
    # One row per unit.
    withf = cur.join(F.broadcast(top.select("unit_id", F.col("column_name").alias("feature"))), "unit_id")
    return withf.select("unit_id", "ts", "feature", feat.pick_column(SENSOR_COLUMNS, "feature").alias("_v"))


def lag_features(spark: SparkSession, root: str, lags_size: list[int] = [1, 2, -1]) -> DataFrame:
    """Per unit, lagged and leading copies of its top feature along its series."""
    out = series.lags(_with_top(spark, root), "_v", lags_size)
    return out.select("unit_id", "ts", "feature", *[series.lag_name(n) for n in lags_size])


def rolling_mean(spark: SparkSession, root: str, window_size: int = 12) -> DataFrame:
    """Per unit, trailing mean of its top feature over complete windows."""
    out = series.rolling_mean(_with_top(spark, root), "_v", window_size)
    return out.select("unit_id", "ts", "feature", "rolling_mean")


def backward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, fill each sensor gap with the next present value in time."""
    cur = _cur(spark, root, SENSOR_COLUMNS)
    return series.backward_fill(cur, SENSOR_COLUMNS).select("unit_id", "ts", *SENSOR_COLUMNS)


def sequence_windows(spark: SparkSession, root: str, timesteps: int = 24) -> DataFrame:
    """Per unit, each reading's fault truth with the 24 readings before it."""
    cur = _cur(spark, root, FILL_COLUMNS)
    return series.sequence_windows(cur, SENSOR_COLUMNS, TARGET, timesteps)


_TOP_CTE = (
    "top AS (SELECT unit_id, arg_max(column_name, (r, -ordinal)) AS feature FROM corr_long "
    "WHERE r IS NOT NULL GROUP BY unit_id), "
    "tv AS (SELECT cur.unit_id, cur.ts, feature, CASE feature "
    + " ".join(f"WHEN '{c}' THEN {c}" for c in SENSOR_COLUMNS)
    + " END AS v FROM cur JOIN top USING (unit_id))"
)

LAG_FEATURES_SQL = with_current("") + (
    f", {_CORR_CTE}, {_TOP_CTE}\nSELECT unit_id, ts, feature, "
    "lag(v, 1) OVER w AS lag_1, lag(v, 2) OVER w AS lag_2, lead(v, 1) OVER w AS lag_minus_1 "
    "FROM tv WINDOW w AS (PARTITION BY unit_id ORDER BY ts)"
)

ROLLING_MEAN_SQL = with_current("") + (
    f", {_CORR_CTE}, {_TOP_CTE}\nSELECT unit_id, ts, feature, CASE WHEN count(v) OVER w = 12 THEN avg(v) OVER w END "
    "AS rolling_mean FROM tv WINDOW w AS (PARTITION BY unit_id ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"
)

BACKWARD_FILL_SQL = with_current(
    "SELECT unit_id, ts, "
    + ", ".join(
        f"coalesce({c}, first({c} IGNORE NULLS) OVER (PARTITION BY unit_id ORDER BY ts "
        f"ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS {c}"
        for c in SENSOR_COLUMNS
    )
    + " FROM cur"
)

SEQUENCE_WINDOWS_SQL = with_current(
    "SELECT unit_id, ts, target, \"window\" FROM (SELECT unit_id, ts, "
    f"{TARGET} AS target, row_number() OVER w - 1 AS pos, "
    "list([" + ", ".join(SENSOR_COLUMNS) + "]) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS \"window\" "
    "FROM cur WINDOW w AS (PARTITION BY unit_id ORDER BY ts)) WHERE pos >= 24"
)


def _pca(spark: SparkSession, root: str, keep_inputs: bool) -> DataFrame:
    from plenum.operators import pca

    cur = _cur(spark, root, FILL_COLUMNS)
    names = pca.positional_names(SENSOR_COLUMNS, 3)
    scored = pca.scores(cur, UNIT, SENSOR_COLUMNS, 3, names)
    if keep_inputs:
        return scored.select("unit_id", "ts", *SENSOR_COLUMNS, TARGET, *names)
    return scored.select("unit_id", "ts", *names, TARGET)


def pca_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, the sensor columns replaced by three centred component scores."""
    return _pca(spark, root, keep_inputs=False)


def pca_append(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, three centred component scores appended to the sensor columns."""
    return _pca(spark, root, keep_inputs=True)


def preprocessing_job(
    spark: SparkSession, root: str, target: str | None = None, test_number: int = 3, seed: int = 7
) -> DataFrame:
    """Per unit: clean readings, add the ratio features that survive the random
    search, fill every gap with the unit's exact median, add one-hot calendar
    indicators, and write the result partitioned by unit.

    Ratio columns differ between units, so they travel as a map of name to
    value next to the fixed columns, like the calendar indicators.
    """

    target = target or scratch_path(spark, "preprocessed")
    cur = stored(_cur(spark, root, FILL_COLUMNS), "current")  # each step below reads it
    kept = feat.ratio_search(cur, UNIT, SENSOR_COLUMNS, TARGET, test_number, 0.15, seed).select("unit_id", "x", "y", "column_name")
    # At most test_number ratios per unit.
    pairs = kept.groupBy("unit_id").agg(F.collect_list(F.struct("x", "y", "column_name")).alias("_pairs"))
    withp = cur.join(F.broadcast(pairs), UNIT, "left")

    def ratio_value(p):
        x, y = feat.pick_column(SENSOR_COLUMNS, p["x"]), feat.pick_column(SENSOR_COLUMNS, p["y"])
        return F.try_divide(x, F.when(y != 0, y))

    withr = withp.select(
        *cur.columns,
        F.explode_outer(F.coalesce("_pairs", F.array().cast("array<struct<x:string,y:string,column_name:string>>"))).alias("_p"),
    )
    long_r = withr.select("unit_id", "ts", F.col("_p.column_name").alias("column_name"), ratio_value(F.col("_p")).alias("value"))
    ratio_fill = stats.exact_median(long_r.where(F.col("value").isNotNull()), UNIT + ["column_name"])
    ratios = (
        long_r.where(F.col("column_name").isNotNull())
        .join(ratio_fill.withColumnRenamed("value", "_fill"), UNIT + ["column_name"], "left")
        .groupBy("unit_id", "ts")
        .agg(F.map_from_entries(F.collect_list(F.struct("column_name", F.coalesce("value", "_fill")))).alias("ratios"))
    )
    filled = feat.impute(cur, UNIT, FILL_COLUMNS, "median")
    onehot = feat.one_hot_calendar(cur.select("unit_id", "ts"), UNIT)
    out = filled.join(ratios, ["unit_id", "ts"], "left").join(onehot, ["unit_id", "ts"]).select(
        "unit_id", "ts", *FILL_COLUMNS, "ratios", "indicators"
    )
    out.write.mode("overwrite").partitionBy("unit_id").parquet(target)
    return spark.read.parquet(target).select("unit_id", "ts", *FILL_COLUMNS, "ratios", "indicators")


def expanding_fold_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, forward-chaining fold and pair of columns: the sums from which any correlation or linear
    regression over the training rows follows.

    Each part of a series is added up once; a fold's sums are those of all parts before it.
    """
    rows = splits.expanding_parts(current_readings(spark, root, ["unit_id", "ts", *FILL_COLUMNS]))
    parts = stats.pair_sums(rows.where("part < 5"), ["unit_id", "part"], FILL_COLUMNS)
    later = parts.withColumn("fold", F.explode(F.sequence(F.col("part") + 1, F.lit(5))))
    sums = [F.sum(c).alias(c) for c in ("pair_rows", "sum_a", "sum_b", "sum_ab")]
    return later.groupBy("unit_id", "fold", "column_a", "column_b").agg(*sums)


def fold_fitted_preprocessing(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Readings of each fold with gaps filled and sensors scaled by what its training rows alone show.

    The medians, means and deviations are written under `fits`.
    """
    target = target or scratch_path(spark, "fold-fits")
    path = scratch_path(spark, "blocks")
    folds = splits.blocked_kfold(current_readings(spark, root, ["unit_id", "ts", *FILL_COLUMNS]))
    # In the fold that tests it, a row's fold is its block.
    folds.where("role = 'test'").withColumnRenamed("fold", "block").drop("role").write.parquet(path)
    rows = spark.read.parquet(path)
    stats.fold_fits(rows, ["unit_id"], SENSOR_COLUMNS).write.mode("overwrite").parquet(f"{target}/fits")
    fits = spark.read.parquet(f"{target}/fits").groupBy("unit_id", "fold").pivot("column_name", SENSOR_COLUMNS).agg(F.first(F.struct("median", "mean", "deviation")))
    fits = fits.select("unit_id", "fold", *(F.col(c).alias(f"_{c}") for c in SENSOR_COLUMNS))
    each = splits.expand_folds(rows, "block").join(fits, ["unit_id", "fold"], "left")

    def prepared(c: str) -> Column:
        fit = F.col(f"_{c}")
        return (F.coalesce(F.col(c), fit["median"]) - fit["mean"]) / F.when(fit["deviation"] > 0, fit["deviation"]).otherwise(1.0)

    # Without a fit there is no mean, so the whole column is null in that fold.
    return each.select("unit_id", "ts", "fold", "role", *(prepared(c).alias(c) for c in SENSOR_COLUMNS), TARGET)
