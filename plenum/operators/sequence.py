"""Order-dependent operators on long series without one-task windows.

A unit's series can hold a large share of all rows, so a window partitioned by
the unit alone would run in a single task. Instead:

* positions come from counting rows per (unit, coarse bucket of the order key),
  turning the small count table into running offsets, and numbering rows
  within each bucket;
* bounded frames (lags, leads, rolling means, sequence windows) cut positions
  into fixed-size blocks, copy the few overlap rows a frame needs into the
  neighbouring block, window per (unit, block) and drop the copies;
* running fills carry the last present value of each block through a small
  table of block edges.

Every block holds exactly `block_rows` rows, so the work is evenly spread
whatever the skew between units.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 17

_EPOCH = _dt.datetime(1970, 1, 1)


def minute_bucket(ts: str | Column) -> Column:
    """Whole minutes since 1970 of a zone-less timestamp; monotonic in `ts`."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MINUTE", F.lit(_EPOCH).cast("timestamp_ntz"), c)


def day_bucket(ts: str | Column) -> Column:
    """Whole days since 1970 of a zone-less timestamp; non-decreasing in `ts`."""
    return F.timestamp_diff("DAY", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts) if isinstance(ts, str) else ts)


def dense_positions(
    df: DataFrame,
    by: list[str],
    order: list[str | Column],
    bucket: Column,
    out: str = "position",
) -> DataFrame:
    """Number rows 0..n-1 within each `by` group in `order`.

    `bucket` must be a non-decreasing function of the order; it only decides
    how the work is spread. Rows equal in the whole order get distinct
    consecutive positions.
    """
    keyed = df.withColumn("_bkt", bucket)
    counts = keyed.groupBy(*by, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *by, "_bkt", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off")
    )
    within = Window.partitionBy(*by, "_bkt").orderBy(*order)
    return (
        keyed.join(offsets, [*by, "_bkt"])
        .withColumn(out, F.col("_off") + F.row_number().over(within) - 1)
        .drop("_bkt", "_off")
    )


def time_position(
    df: DataFrame, by: list[str] | str = "unit_id", ts: str = "ts", out: str = "position"
) -> DataFrame:
    """Number each series' rows from 0 in time order (ties broken by the other columns)."""
    by = [by] if isinstance(by, str) else list(by)
    return dense_positions(df, by, [ts], day_bucket(ts), out)


def with_overlap_blocks(
    df: DataFrame,
    pos: str,
    before: int,
    after: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add `_blk` and `_copy`: each row in its own block, plus copies of the
    last `before` rows of a block in the next block and the first `after` rows
    in the previous one. One pass, no union."""
    if before > block_rows or after > block_rows:
        raise ValueError("a frame may not reach further than one block")
    p = F.col(pos)
    blk = F.floor(p / block_rows)
    off = p - blk * block_rows
    targets = [F.struct(blk.alias("b"), F.lit(False).alias("c"))]
    if before > 0:
        targets.append(
            F.when(off >= block_rows - before, F.struct((blk + 1).alias("b"), F.lit(True).alias("c")))
        )
    if after > 0:
        targets.append(
            F.when((off < after) & (blk > 0), F.struct((blk - 1).alias("b"), F.lit(True).alias("c")))
        )
    arr = F.filter(F.array(*targets), lambda x: x.isNotNull())
    return (
        df.withColumn("_t", F.explode(arr))
        .withColumn("_blk", F.col("_t.b"))
        .withColumn("_copy", F.col("_t.c"))
        .drop("_t")
    )


def block_window(by: list[str], pos: str) -> Window:
    return Window.partitionBy(*by, "_blk").orderBy(pos)


def framed(
    df: DataFrame,
    by: list[str],
    pos: str,
    before: int,
    after: int,
    compute,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Apply `compute(df, window)` with a frame reaching `before` rows back and
    `after` rows ahead, exactly as a window over the whole series would."""
    blocked = with_overlap_blocks(df, pos, before, after, block_rows)
    done = compute(blocked, block_window(by, pos))
    return done.where(~F.col("_copy")).drop("_blk", "_copy")


def fill_along(
    df: DataFrame,
    by: list[str],
    pos: str,
    columns: list[str],
    backward: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Fill each NULL with the next (backward) or previous (forward) present
    value of its column within the series; values never cross `by` groups."""
    p = F.col(pos)
    blocked = df.withColumn("_blk", F.floor(p / block_rows))
    order = p.desc() if backward else p.asc()
    w = Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    inner = blocked.select(
        *[F.col(c) for c in blocked.columns if c not in columns],
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in columns],
    )
    # The block's edge row (first row for a backward fill, last for forward)
    # now holds the block's first (last) present value.
    edge_rows = inner.groupBy(*by, "_blk").agg(
        *[
            (F.min_by(c, p) if backward else F.max_by(c, p)).alias(f"_e_{c}")
            for c in columns
        ]
    )
    corder = F.col("_blk").desc() if backward else F.col("_blk").asc()
    cw = Window.partitionBy(*by).orderBy(corder).rowsBetween(Window.unboundedPreceding, -1)
    carry = edge_rows.select(
        *by, "_blk", *[F.last(f"_e_{c}", ignorenulls=True).over(cw).alias(f"_k_{c}") for c in columns]
    )
    out = inner.join(carry, [*by, "_blk"], "left")
    return out.select(
        *[F.col(c) for c in df.columns if c not in columns],
        *[F.coalesce(F.col(c), F.col(f"_k_{c}")).alias(c) for c in columns],
    ).select(*df.columns)
