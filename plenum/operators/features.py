"""Fitted per-group feature transforms: imputation, scaling, strata, one-hot
calendar indicators and the random ratio search.

Each transform first computes a small statistics table per group (one row per
unit, or per unit and column) with map-side-combined aggregates, then applies
it to the rows in a single projection after a join on the group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenum.functions.calendar import calendar_columns
from plenum.operators import stats


def impute(df: DataFrame, keys: list[str], columns: list[str], strategy: str = "median", fill_value: float = 0.0) -> DataFrame:
    """Fill NULLs of `columns` per group by `strategy`: median (exact), mean,
    most_frequent (smallest value on a tie) or constant. A column with no
    value in a group stays NULL there."""
    if strategy == "constant":
        return df.fillna(float(fill_value), subset=columns)
    long = stats.to_long(df.select(*keys, *columns), keys, columns)
    group = keys + ["column_name"]
    if strategy == "median":
        fills = stats.column_medians(df, keys, columns)
    elif strategy == "mean":
        fills = long.groupBy(*group).agg(F.avg("value").alias("value"))
    elif strategy == "most_frequent":
        fills = stats.most_frequent(long, group)
    elif strategy == "median_approx":
        fills = stats.approx_median(long, group).drop("n")
    else:
        raise ValueError(f"unknown imputation strategy {strategy!r}")
    return stats.fill_from(df, fills, keys, columns)


def standard_scale(df: DataFrame, keys: list[str], columns: list[str], target: str | None = None) -> DataFrame:
    """(x - mean) / population deviation per group; a constant column becomes 0,
    NULLs stay NULL, and the target (if any) is moved last unscaled."""
    if not keys:
        out = standard_scale(df.withColumn("_all", F.lit(0)), ["_all"], columns, target)
        return out.drop("_all")
    m = stats.moments(df, keys, columns)
    joined = df.join(m, keys, "left")
    scaled = []
    for c in columns:
        x, mean, sd = F.col(c), F.col(f"{c}__mean"), F.col(f"{c}__sd")
        const = F.col(f"{c}__min") == F.col(f"{c}__max")
        scaled.append(F.when(x.isNull(), None).when(const, 0.0).otherwise(F.try_divide(x - mean, sd)).alias(c))
    rest = [c for c in df.columns if c not in columns and c != target]
    tail = [F.col(target)] if target else []
    return joined.select(*[F.col(c) for c in rest], *scaled, *tail)


def stratum_bins(df: DataFrame, keys: list[str], feature: str, out: str = "bin") -> DataFrame:
    """Bin `feature` with width mean/sample-deviation, clamped to
    [trunc(m - s), trunc(m + s)]; a NULL value takes the upper bound. One bin
    (1) for the group when the deviation is NULL or 0 or the mean is 0."""
    if keys:
        m = df.groupBy(*keys).agg(
            F.avg(feature).alias("_m"), F.stddev_samp(feature).alias("_s"),
            F.min(feature).alias("_lo_v"), F.max(feature).alias("_hi_v"),
        )
        joined = df.join(m, keys, "left")
    else:
        m = df.agg(
            F.avg(feature).alias("_m"), F.stddev_samp(feature).alias("_s"),
            F.min(feature).alias("_lo_v"), F.max(feature).alias("_hi_v"),
        ).withColumn("_all", F.lit(0))
        # A one-row statistics table is joined on a constant key.
        joined = df.withColumn("_all", F.lit(0)).join(F.broadcast(m), "_all").drop("_all")
    mm, s = F.col("_m"), F.col("_s")
    hi = (mm + s).cast("bigint")
    lo = (mm - s).cast("bigint")
    raw = F.ceil(F.try_divide(F.col(feature), F.try_divide(mm, s))).cast("bigint")
    degenerate = s.isNull() | (s == 0) | (mm == 0) | (F.col("_lo_v") == F.col("_hi_v"))
    b = F.when(degenerate, F.lit(1).cast("bigint")).otherwise(F.greatest(F.least(raw, hi), lo))
    return joined.withColumn(out, b).drop("_m", "_s", "_lo_v", "_hi_v")


def one_hot_calendar(df: DataFrame, keys: list[str], ts: str = "ts", out: str = "indicators") -> DataFrame:
    """A map of 0/1 indicators `{part}_{value}` for every calendar value seen in
    the group; each row has exactly four entries equal to 1.0."""
    parts = df.select(*keys, ts, *calendar_columns(ts))
    names = {p: F.concat(F.lit(f"{p}_"), F.col(p).cast("string")) for p in ["year", "month", "day", "hour"]}
    seen = parts.groupBy(*keys).agg(
        *[F.array_sort(F.collect_set(names[p])).alias(f"_{p}s") for p in names]
    )
    # At most a few years, 12 months, 31 days and 24 hours per group.
    seen = seen.select(*keys, F.concat(*[F.col(f"_{p}s") for p in names]).alias("_names"))
    row = parts.select(*keys, ts, F.array(*[names[p] for p in names]).alias("_mine"))
    joined = row.join(seen, keys)
    return joined.select(
        *keys,
        ts,
        F.map_from_arrays(
            F.col("_names"),
            F.transform("_names", lambda k: F.when(F.array_contains(F.col("_mine"), k), 1.0).otherwise(0.0)),
        ).alias(out),
    )


def pick_column(columns: list[str], name: str | F.Column) -> F.Column:
    """The value of the column whose name is held in `name`, chosen per row."""
    n = F.col(name) if isinstance(name, str) else name
    expr = None
    for c in columns:
        expr = (F.when(n == c, F.col(c)) if expr is None else expr.when(n == c, F.col(c)))
    return expr


def ratio_search(
    df: DataFrame,
    keys: list[str],
    columns: list[str],
    target: str,
    test_number: int = 3,
    limit: float = 0.15,
    seed: int = 0,
) -> DataFrame:
    """Per group, draw `test_number` ordered pairs from the weakly correlated
    columns (with replacement, by a hash of seed, group and trial) and keep each
    ratio whose |r| with the target exceeds `limit`."""
    corr = stats.correlations(df, keys, columns, target)
    weak = stats.weak(corr, limit)
    pool = weak.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name"))).alias("_w"))
    pool = pool.select(*keys, F.transform("_w", lambda s: s["column_name"]).alias("_w"))
    trials = F.explode(F.sequence(F.lit(0), F.lit(test_number - 1)))
    draws = pool.select(*keys, "_w", trials.alias("_trial"))

    def pick(side: int) -> F.Column:
        h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("_trial"), F.lit(side))
        return F.element_at("_w", (F.pmod(h, F.size("_w")) + 1).cast("int"))

    pairs = draws.select(*keys, pick(0).alias("x"), pick(1).alias("y")).distinct()
    # At most test_number pairs per group.
    rows = df.select(*keys, target, *columns).join(F.broadcast(pairs), keys)
    xv, yv = pick_column(columns, "x"), pick_column(columns, "y")
    rows = rows.select(*keys, "x", "y", F.try_divide(xv, F.when(yv != 0, yv)).alias("_ratio"), target)
    r = stats.correlations(rows, keys + ["x", "y"], ["_ratio"], target)
    return r.where(F.abs(F.col("r")) > limit).select(
        *keys, "x", "y", F.concat_ws("_per_", "x", "y").alias("column_name"), "r"
    )
