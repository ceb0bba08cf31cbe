"""Cross-validation splits as columns: a test-fold id per row, or one row per
(row, fold) with its role. Nothing is copied into per-fold files unless a
caller writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenum.operators.features import stratum_bins
from plenum.operators.sequence import dense_positions, time_position


def _with_counts(pos: DataFrame, by: list[str], out: str = "_n") -> DataFrame:
    counts = pos.groupBy(*by).agg(F.count(F.lit(1)).alias(out))
    return pos.join(counts, by)


def blocked_kfold(df: DataFrame, n_splits: int = 5, by: list[str] = ["unit_id"], ts: str = "ts") -> DataFrame:
    """Per series, n_splits consecutive blocks of n div n_splits rows, the
    remainder in the last; one row per (row, fold) with role test or train."""
    pos = _with_counts(time_position(df, by, ts, "_pos"), by).where(F.col("_n") >= n_splits)
    size = F.floor(F.col("_n") / n_splits)
    block = F.least(F.floor(F.col("_pos") / size), F.lit(n_splits - 1)) + 1
    out = pos.withColumn("_block", block.cast("int")).withColumn(
        "fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits)))
    )
    return out.withColumn(
        "role", F.when(F.col("fold") == F.col("_block"), "test").otherwise("train")
    ).drop("_pos", "_n", "_block")


def expanding_parts(
    df: DataFrame, n_splits: int = 5, by: list[str] = ["unit_id"], ts: str = "ts", position: str | None = None
) -> DataFrame:
    """`df` with `part`, from 0: fold f of `expanding_split` trains on the parts before f and tests part f.

    `position`, if given, names a column for the row's number in its series, from 0.
    """
    k = n_splits + 1
    pos = _with_counts(time_position(df, by, ts, "_pos"), by).where(F.col("_n") >= k)
    t = F.floor(F.col("_n") / k)
    part = F.greatest(F.floor((F.col("_pos") - (F.col("_n") - n_splits * t)) / t) + 1, F.lit(0))
    numbered = pos.withColumn(position, F.col("_pos")) if position else pos
    return numbered.withColumn("part", part.cast("int")).drop("_pos", "_n")


def expanding_split(df: DataFrame, n_splits: int = 5, by: list[str] = ["unit_id"], ts: str = "ts") -> DataFrame:
    """Forward-chaining splits: with t = n div (n_splits + 1), fold f tests the
    t rows from n - (n_splits + 1 - f) t and trains on every earlier row."""
    k = n_splits + 1
    pos = _with_counts(time_position(df, by, ts, "_pos"), by).where(F.col("_n") >= k)
    t = F.floor(F.col("_n") / k)
    f = F.col("fold")
    start = F.col("_n") - (k - f) * t
    end = F.col("_n") - (k - 1 - f) * t
    p = F.col("_pos")
    out = pos.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    role = F.when((p >= start) & (p < end), "test").when(p < start, "train")
    return out.withColumn("role", role).where(F.col("role").isNotNull()).drop("_pos", "_n")


def expand_folds(df: DataFrame, fold_id: str = "fold_id", n_splits: int = 5) -> DataFrame:
    """From one test-fold id per row, one row per (row, fold): test where the
    id matches, train otherwise."""
    out = df.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    return out.withColumn("role", F.when(F.col("fold") == F.col(fold_id), "test").otherwise("train"))


def stratified_kfold(
    df: DataFrame,
    feature: str,
    key: list[str] = ["unit_id", "ts"],
    n_splits: int = 5,
    seed: int = 42,
    out: str = "fold",
) -> DataFrame:
    """Shuffled test folds 1..n_splits balanced within the strata of `feature`.

    Rows of a stratum are ordered by a seeded hash of their key and dealt out
    round-robin, so fold sizes within a stratum differ by at most one and the
    result does not depend on partitioning. The hash's top bits spread a large
    stratum over many tasks.
    """
    binned = stratum_bins(df, [], feature, "_bin")
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    keyed = binned.withColumn("_h", h)
    bucket = F.shiftright(F.col("_h"), 52)
    pos = dense_positions(keyed, ["_bin"], [bucket, F.col("_h"), *[F.col(k) for k in key]], bucket, "_p")
    # Each stratum continues the round-robin where the previous one stopped, so
    # the folds are balanced overall as well as within every stratum. The
    # strata table has one row per bin.
    sizes = binned.groupBy("_bin").agg(F.count(F.lit(1)).alias("_size"))
    start = sizes.select(
        "_bin", F.coalesce(F.sum("_size").over(Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start")
    )
    pos = pos.join(F.broadcast(start), "_bin")
    fold = F.pmod(F.col("_p") + F.col("_start"), F.lit(n_splits)) + 1
    return pos.withColumn(out, fold.cast("int")).drop("_bin", "_h", "_p", "_start")
