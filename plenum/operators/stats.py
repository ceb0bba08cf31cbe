"""Per-group statistics over many columns: correlations, medians, modes, moments.

All of them are aggregates that Spark combines map-side, so a group holding a
large share of the rows never gathers its raw values in one task. The exact
median narrows a value bracket with approximate quantiles until the few
distinct values left fit a task comfortably, then ranks those exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenum.session import scratch_path, stored, work_dir


def to_long(df: DataFrame, keys: list[str], columns: list[str], name="column_name", value="value") -> DataFrame:
    """Unpivot `columns` into (keys..., column_name, value), dropping NULL values."""
    return (
        df.unpivot(keys, columns, name, value)
        .where(F.col(value).isNotNull())
    )


def _long_stats(agg_row: DataFrame, keys: list[str], columns: list[str], fields: list[str]) -> DataFrame:
    """Turn one wide row per group (columns `{c}__{field}`) into long rows."""
    arr = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                *[F.col(f"{c}__{f}").alias(f) for f in fields],
            )
            for i, c in enumerate(columns)
        ]
    )
    return agg_row.select(*keys, F.inline(arr))


def correlations(df: DataFrame, keys: list[str], columns: list[str], target: str) -> DataFrame:
    """Pearson r of each column with `target` per group, over pairwise-complete rows.

    Returns (keys..., column_name, ordinal, n, r); r is NULL when n < 2 or when
    either side is constant over the complete pairs (minimum equals maximum),
    so a constant column never yields noise from a tiny rounding deviation.
    """
    t = F.col(target)
    aggs = []
    for c in columns:
        x = F.col(c)
        both = x.isNotNull() & t.isNotNull()
        aggs += [
            F.count(F.when(both, 1)).alias(f"{c}__n"),
            F.regr_sxy(t, x).alias(f"{c}__sxy"),
            F.regr_sxx(t, x).alias(f"{c}__sxx"),
            F.regr_syy(t, x).alias(f"{c}__syy"),
            F.min(F.when(both, x)).alias(f"{c}__xmin"),
            F.max(F.when(both, x)).alias(f"{c}__xmax"),
            F.min(F.when(both, t)).alias(f"{c}__tmin"),
            F.max(F.when(both, t)).alias(f"{c}__tmax"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    long = _long_stats(wide, keys, columns, ["n", "sxy", "sxx", "syy", "xmin", "xmax", "tmin", "tmax"])
    defined = (
        (F.col("n") >= 2)
        & (F.col("xmin") < F.col("xmax"))
        & (F.col("tmin") < F.col("tmax"))
    )
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    # Clamp rounding drift so |r| never exceeds 1.
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return long.select(
        *keys,
        "column_name",
        "ordinal",
        F.col("n").cast("bigint").alias("n"),
        F.when(defined, r).alias("r"),
    )


def weak(corr: DataFrame, limit: float = 0.15) -> DataFrame:
    """Rows of `correlations` with -limit < r < limit (NULL r excluded)."""
    return corr.where((F.col("r") > -limit) & (F.col("r") < limit))


def strongest(corr: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the column with the largest signed r; ties to the earlier column."""
    best = (
        corr.where(F.col("r").isNotNull())
        .groupBy(*keys)
        .agg(F.max(F.struct(F.col("r"), (-F.col("ordinal")).alias("neg"), F.col("column_name"))).alias("b"))
    )
    return best.select(*keys, F.col("b.column_name").alias("column_name"), F.col("b.r").alias("r"))


def moments(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One wide row per group: mean, population and sample deviation, min, max, count."""
    aggs = []
    for c in columns:
        aggs += [
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_pop(c).alias(f"{c}__sd"),
            F.stddev_samp(c).alias(f"{c}__ssd"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.count(c).alias(f"{c}__n"),
        ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def most_frequent(long: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Per group the value in the most rows; a tie goes to the smallest value."""
    counts = long.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_c")).alias("nc"), F.col(value).alias("v"))).alias("_b"))
    return best.select(*keys, F.col("_b.v").alias(value))


def approx_median(long: DataFrame, keys: list[str], value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Per group a stored value whose rank is within n/accuracy of the middle.

    The quantile sketch has a fixed size per group, so any group size works.
    """
    return long.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, 0.5, accuracy).alias(value),
    )


def exact_median(
    long: DataFrame,
    keys: list[str],
    value: str = "value",
    max_distinct: int = 200_000,
    grid: int = 256,
    weight: str | None = None,
) -> DataFrame:
    """Per group the exact median: the mean of the two middle values. A row counts `weight` times, if given.

    Values are first counted per distinct value. Groups with few distinct
    values are ranked directly; for larger ones, each round splits the current
    bracket at approximate quantiles of its distinct values, counts the exact
    weight of every piece, and keeps only the piece(s) holding the two middle
    ranks. The driver only sees how many groups still need another round.
    """
    if not keys:
        whole = exact_median(long.withColumn("_all", F.lit(0)), ["_all"], value, max_distinct, grid, weight)
        return whole.drop("_all")
    v = F.col(value)
    weighted = long.groupBy(*keys, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_w"))
    state = weighted.groupBy(*keys).agg(
        F.sum("_w").alias("_n"),
        F.count(F.lit(1)).alias("_m"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    ).withColumn("_below", F.lit(0).cast("bigint"))
    state = state.withColumn("_k1", F.floor((F.col("_n") - 1) / 2)).withColumn(
        "_k2", F.floor(F.col("_n") / 2)
    )
    points = [i / grid for i in range(1, grid)]
    while True:
        big = state.where(F.col("_m") > max_distinct)
        if big.limit(1).count() == 0:
            break
        work_dir(long.sparkSession)
        inside = weighted.join(big.select(*keys, "_lo", "_hi", "_below", "_k1", "_k2"), keys).where(
            (v >= F.col("_lo")) & (v <= F.col("_hi"))
        )
        cuts = inside.groupBy(*keys).agg(
            F.percentile_approx(value, points, grid * 8).alias("_cuts")
        )
        pieces = (
            inside.join(cuts, keys)
            .withColumn("_p", F.size(F.filter("_cuts", lambda c: c < v)))
            .groupBy(*keys, "_p", "_below", "_k1", "_k2")
            .agg(
                F.sum("_w").alias("_pw"),
                F.count(F.lit(1)).alias("_pm"),
                F.min(value).alias("_plo"),
                F.max(value).alias("_phi"),
            )
        )
        w = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
        pieces = pieces.withColumn(
            "_start", F.col("_below") + F.coalesce(F.sum("_pw").over(w), F.lit(0))
        )

        def holds(k):
            return (F.col("_start") <= F.col(k)) & (F.col(k) < F.col("_start") + F.col("_pw"))

        whole = Window.partitionBy(*keys)
        narrowed = (
            pieces.withColumn("_a", F.min(F.when(holds("_k1"), F.col("_p"))).over(whole))
            .withColumn("_b", F.max(F.when(holds("_k2"), F.col("_p"))).over(whole))
            .where((F.col("_p") >= F.col("_a")) & (F.col("_p") <= F.col("_b")))
            .groupBy(*keys)
            .agg(
                F.min("_plo").alias("_lo"),
                F.max("_phi").alias("_hi"),
                F.min("_start").alias("_below"),
                F.sum("_pm").alias("_m"),
            )
        )
        state = (
            state.join(narrowed.select(*keys, F.col("_lo").alias("_nlo"), F.col("_hi").alias("_nhi"),
                                       F.col("_below").alias("_nbelow"), F.col("_m").alias("_nm")), keys, "left")
            .select(
                *keys, "_n", "_k1", "_k2",
                F.coalesce("_nlo", "_lo").alias("_lo"),
                F.coalesce("_nhi", "_hi").alias("_hi"),
                F.coalesce("_nbelow", "_below").alias("_below"),
                # A bracket that cannot shrink further is ranked directly.
                F.when(F.col("_nm") == F.col("_m"), F.lit(0)).otherwise(F.coalesce("_nm", "_m")).alias("_m"),
            )
            .checkpoint(eager=True)
        )
    final = weighted.join(state.select(*keys, "_lo", "_hi", "_below", "_k1", "_k2"), keys).where(
        (v >= F.col("_lo")) & (v <= F.col("_hi"))
    )
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = final.withColumn("_end", F.col("_below") + F.sum("_w").over(w))
    ranked = ranked.withColumn("_first", F.col("_end") - F.col("_w"))

    def at(k):
        return (F.col("_first") <= F.col(k)) & (F.col(k) < F.col("_end"))

    return ranked.groupBy(*keys).agg(
        ((F.max(F.when(at("_k1"), v)) + F.max(F.when(at("_k2"), v))) / 2).alias(value)
    )


def column_medians(df: DataFrame, keys: list[str], columns: list[str], accuracy: int = 2000) -> DataFrame:
    """(keys..., column_name, value): the exact median of each column with values, as `exact_median` gives it.

    A quantile sketch of each column gives two stored values with the middle
    between them. The values below are only counted, those above are left out,
    and the few between are ranked. So hardly any value is shuffled. Should a
    sketch miss the middle, `exact_median` ranks that column.
    """
    if not keys:
        return column_medians(df.withColumn("_all", F.lit(0)), ["_all"], columns, accuracy).drop("_all")
    group, below, at = [*keys, "column_name"], F.lit(float("-inf")), [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
    sketches = df.groupBy(*keys).agg(
        *(F.percentile_approx(F.col(c).cast("double"), at, accuracy).alias(f"_b{i}") for i, c in enumerate(columns)),
        *(F.count(c).alias(f"_n{i}") for i, c in enumerate(columns)),
    )
    sketches = stored(sketches, "middles")
    bounded = df.join(sketches, keys).select(
        *keys, *(F.when(F.col(c) < F.col(f"_b{i}")[0], below).when(F.col(c) <= F.col(f"_b{i}")[1], F.col(c).cast("double")).alias(c) for i, c in enumerate(columns))
    )
    counts = to_long(bounded, keys, columns).groupBy(*group, "value").agg(F.count("*").alias("_w"))
    each = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"_b{i}")[0].alias("_low"), F.col(f"_n{i}").alias("_n")) for i, c in enumerate(columns))))
    ranks = Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_end", F.sum("_w").over(ranks)).join(sketches.select(*keys, each), group)

    def value_at(place):
        holds = (F.col("_end") - F.col("_w") <= place) & (place < F.col("_end")) & (F.col("value") >= F.col("_low"))
        return F.max(F.when(holds, F.col("value")))

    middle = (value_at(F.floor((F.col("_n") - 1) / 2)) + value_at(F.floor(F.col("_n") / 2))) / 2
    found = stored(ranked.groupBy(*group).agg(middle.alias("value")), "medians")
    missed = found.where("value IS NULL").select(*group)
    if missed.isEmpty():
        return found
    return found.where("value IS NOT NULL").unionByName(exact_median(to_long(df, keys, columns).join(missed, group, "left_semi"), group))


def fill_from(df: DataFrame, fills: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Replace NULLs of `columns` with the per-group values in the long table
    `fills` (keys..., column_name, value); other values are unchanged."""
    if not keys:
        df, fills, keys = df.withColumn("_all", F.lit(0)), fills.withColumn("_all", F.lit(0)), ["_all"]
    wide = fills.groupBy(*keys).pivot("column_name", columns).agg(F.first("value"))
    # Once stored, the small table's size is known, and the rows needn't be shuffled to meet it.
    wide = stored(wide.select(*keys, *[F.col(c).alias(f"_fill_{c}") for c in columns]), "fills")
    joined = df.join(wide, keys, "left")
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in columns else F.col(c)
            for c in df.columns
            if c != "_all"
        ]
    )


def pair_sums(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per group and pair of columns, each with itself too: in how many rows
    neither is null, and over these the sums of both and of their products.

    Returns (keys..., column_a, column_b, pair_rows, sum_a, sum_b, sum_ab).
    Correlations and linear regressions follow from these sums, and the sums of
    two parts of a table add up to those of the whole.
    """
    sums = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            total = lambda value: F.coalesce(F.sum(F.when(both, value)), F.lit(0.0))
            sums.append(
                F.struct(
                    F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.count(F.when(both, 1)).alias("pair_rows"),
                    total(F.col(a)).alias("sum_a"), total(F.col(b)).alias("sum_b"), total(F.col(a) * F.col(b)).alias("sum_ab"),
                )
            )
    return df.groupBy(*keys).agg(F.array(*sums).alias("_sums")).select(*keys, F.inline("_sums"))


def fold_fits(rows: DataFrame, keys: list[str], columns: list[str], block: str = "block", folds: int = 5) -> DataFrame:
    """What fills and scales each fold, from the rows outside its test block alone.

    Returns (keys..., fold, column_name, median, mean, deviation): the median
    fills gaps; mean and population deviation are those of the filled values.
    Values are counted once by block. What a fold trains on is the count of all
    blocks less its own, so no row is copied for each fold. A column without a
    training value has no row.
    """
    group = [*keys, "column_name"]
    long = to_long(rows, [*keys, block], columns)
    counts = long.groupBy(*group, "value").agg(*(F.count(F.when(F.col(block) == f, 1)).alias(f"_n{f}") for f in range(1, folds + 1)), F.count("*").alias("_n"))
    each = F.inline(F.array(*(F.struct(F.lit(f).alias("fold"), (F.col("_n") - F.col(f"_n{f}")).alias("weight")) for f in range(1, folds + 1))))
    path = scratch_path(rows.sparkSession, "value-counts")
    counts.select(*group, "value", each).where("weight > 0").write.parquet(path)
    counts = rows.sparkSession.read.parquet(path)
    medians = exact_median(counts, [*group, "fold"], weight="weight").withColumnRenamed("value", "median")
    sizes = rows.groupBy(*keys, block).agg(F.count("*").alias("_own"))
    whole = sizes.groupBy(*keys).agg(F.sum("_own").alias("_all"))
    sizes = whole.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds)))).join(sizes.withColumnRenamed(block, "fold"), [*keys, "fold"], "left")
    sizes = sizes.select(*keys, "fold", (F.col("_all") - F.coalesce("_own", F.lit(0))).alias("_rows"))
    # Distances from the median, which filled gaps don't have.
    off = F.col("value") - F.col("median")
    sums = counts.join(medians, [*group, "fold"]).groupBy(*group, "fold", "median").agg(
        F.sum(off * F.col("weight")).alias("_s"), F.sum(off * off * F.col("weight")).alias("_q"), (F.min("value") == F.max("value")).alias("_same")
    )
    shift = F.col("_s") / F.col("_rows")
    spread = F.sqrt(F.greatest(F.col("_q") / F.col("_rows") - shift * shift, F.lit(0.0)))
    return sums.join(sizes, [*keys, "fold"]).select(
        *keys, "fold", "column_name", "median", (F.col("median") + shift).alias("mean"), F.when(F.col("_same"), 0.0).otherwise(spread).alias("deviation")
    )
