"""Row-count windows along each unit's time-ordered series: lags and leads,
complete-window rolling means, backward fill and sequence-model samples.

All of them number the series first (`time_position`) and then window over
fixed-size blocks of positions with the overlap rows each frame needs, so a
unit with many readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenum.operators.sequence import DEFAULT_BLOCK_ROWS, fill_along, framed, time_position


def lag_name(n: int) -> str:
    return f"lag_{n}" if n >= 0 else f"lag_minus_{-n}"


def lags(
    df: DataFrame,
    value: str,
    lags_size: list[int],
    by: list[str] = ["unit_id"],
    ts: str = "ts",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add `lag_{n}` (n rows earlier) or `lag_minus_{n}` (n rows later) of `value`."""
    pos = time_position(df, by, ts, "_pos")
    before = max([n for n in lags_size if n > 0], default=0)
    after = max([-n for n in lags_size if n < 0], default=0)

    def compute(d, w):
        return d.select(
            "*", *[(F.lag(value, n).over(w) if n >= 0 else F.lead(value, -n).over(w)).alias(lag_name(n)) for n in lags_size]
        )

    return framed(pos, by, "_pos", before, after, compute, block_rows).drop("_pos")


def rolling_mean(
    df: DataFrame,
    value: str,
    window_size: int,
    by: list[str] = ["unit_id"],
    ts: str = "ts",
    out: str = "rolling_mean",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Trailing mean over `window_size` rows, NULL unless all of them exist and are present."""
    pos = time_position(df, by, ts, "_pos")

    def compute(d, w):
        frame = w.rowsBetween(1 - window_size, 0)
        full = F.count(value).over(frame) == window_size
        return d.withColumn(out, F.when(full, F.avg(value).over(frame)))

    return framed(pos, by, "_pos", window_size - 1, 0, compute, block_rows).drop("_pos")


def backward_fill(
    df: DataFrame,
    columns: list[str],
    by: list[str] = ["unit_id"],
    ts: str = "ts",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Fill each NULL with the next present value later in the same series."""
    pos = time_position(df, by, ts, "_pos")
    return fill_along(pos, by, "_pos", columns, backward=True, block_rows=block_rows).drop("_pos")


def sequence_windows(
    df: DataFrame,
    columns: list[str],
    target: str,
    timesteps: int = 24,
    by: list[str] = ["unit_id"],
    ts: str = "ts",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Pair each row's target with the `timesteps` rows before it (oldest
    first, each an array of `columns`); rows with fewer earlier rows yield nothing."""
    pos = time_position(df.withColumn("_vec", F.array(*[F.col(c).cast("double") for c in columns])), by, ts, "_pos")

    def compute(d, w):
        frame = w.rowsBetween(-timesteps, -1)
        return d.withColumn("window", F.collect_list("_vec").over(frame))

    out = framed(pos, by, "_pos", timesteps, 0, compute, block_rows)
    return out.where(F.col("_pos") >= timesteps).select(*by, ts, F.col(target).alias("target"), "window")
