"""Landed AHU readings: reading with a fixed schema, cleaning, de-duplication and upserts.

The *current readings* are one row per (unit_id, ts): among all deliveries of a
pair, the row with the latest `ingested_at` wins and ties go to the larger
`reading_id`. The winner is picked with one `max(struct(...))` aggregate, which
Spark combines map-side, so neither repeated copies nor a unit holding a large
share of the rows lands in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.functions.clean import clean_label, null_invalid, parse_number_text
from plenum.schema import DOUBLE_READINGS, LANDED_SCHEMA, READING_COLUMNS, TARGET


def require_columns(columns: list[str], required: list[str], what: str = "readings") -> None:
    missing = [c for c in required if c not in columns]
    if missing:
        raise ValueError(f"{what} table has no column {', '.join(missing)}")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed readings with the fixed schema, never an inferred one.

    The stored footer is consulted first so that a table without `ts` fails
    before anything else happens.
    """
    require_columns(spark.read.parquet(path).columns, ["ts"])
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def clean_readings(df: DataFrame) -> DataFrame:
    """Null out NaN and infinities, parse the pressure text, normalise labels."""
    require_columns(df.columns, ["ts"])
    exprs = []
    for c in READING_COLUMNS:
        if c not in df.columns:
            continue
        if c in DOUBLE_READINGS or c == TARGET:
            exprs.append(null_invalid(c).alias(c))
        elif c == "duct_static_pressure":
            exprs.append(parse_number_text(c).alias(c))
        elif c in ("label", "sublabel"):
            exprs.append(clean_label(c).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per reading_id; rows sharing a reading_id are identical copies."""
    return df.dropDuplicates(["reading_id"])


def ingest(spark: SparkSession, path: str) -> DataFrame:
    """Landed readings cleaned, each delivered row kept once."""
    return distinct_deliveries(clean_readings(read_landed(spark, path)))


def write_ingested(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Ingest landed readings and write the cleaned table to `target`.

    The whole folder is replaced, so a rerun on the same input leaves it
    unchanged. Returns the written table as read back.
    """
    cleaned = ingest(spark, path)
    cleaned.write.mode("overwrite").parquet(target)
    return spark.read.schema(cleaned.schema).parquet(target)


def latest_per_key(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (unit_id, ts): latest ingested_at, then largest reading_id.

    `columns` limits what is carried through the shuffle; by default every
    column of `df` is kept, in its original order.
    """
    keep = [c for c in (columns or df.columns) if c not in ("unit_id", "ts")]
    rank = ["ingested_at", "reading_id"]
    payload = rank + [c for c in keep if c not in rank]
    best = (
        df.groupBy("unit_id", "ts")
        .agg(F.max(F.struct(*payload)).alias("_w"))
    )
    out = ["unit_id", "ts"] + keep
    order = [c for c in (columns or df.columns) if c in out]
    for c in out:
        if c not in order:
            order.append(c)
    return best.select(
        *[F.col(c) if c in ("unit_id", "ts") else F.col(f"_w.{c}").alias(c) for c in order]
    )


def current_readings(
    spark: SparkSession, root: str, columns: list[str] | None = None
) -> DataFrame:
    """The current readings of the landed table `ahu_readings` under `root`."""
    raw = clean_readings(read_landed(spark, os.path.join(root, "ahu_readings.parquet")))
    if columns is not None:
        need = ["unit_id", "ts", "ingested_at", "reading_id"] + [
            c for c in columns if c not in ("unit_id", "ts", "ingested_at", "reading_id")
        ]
        raw = raw.select(*need)
    return latest_per_key(raw, columns or READING_COLUMNS)


def upsert_into(spark: SparkSession, batch: DataFrame, target: str, columns: list[str] = READING_COLUMNS) -> None:
    """Merge `batch` into the table of `columns` at `target`, keyed by (unit_id, ts).

    The table is partitioned by the day of `ts`. Only the days the batch
    touches are read, merged and replaced (dynamic partition overwrite); the
    merged rows are checkpointed to the shared work folder first, so the write
    no longer depends on the files it replaces. A rerun of the same batch
    leaves the table unchanged.
    """
    from plenum.session import work_dir

    work_dir(spark)
    batch = batch.select(*columns).withColumn("day", F.to_date("ts"))
    days = [r.day for r in batch.select("day").distinct().collect()]
    if not days:
        return
    merged_input = batch
    if table_exists(spark, target):
        old = (
            spark.read.parquet(target)
            .where(F.col("day").isin(days))
            .select(*columns, "day")
        )
        merged_input = old.unionByName(batch)
    merged = latest_per_key(merged_input.drop("day"), columns)
    merged = merged.withColumn("day", F.to_date("ts")).checkpoint(eager=True)
    (
        merged.sortWithinPartitions("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(target)
    )


def table_exists(spark: SparkSession, target: str) -> bool:
    """True once the table holds at least one committed day partition.

    A dynamic partition overwrite leaves no `_SUCCESS` marker at the table
    root, so the committed `day=` folders are what shows the table exists.
    """
    hpath = spark._jvm.org.apache.hadoop.fs.Path
    root = hpath(target)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return False
    found = fs.globStatus(hpath(target, "day=*"))
    return found is not None and len(found) > 0


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current-readings table written by `upsert_into`."""
    return spark.read.parquet(target).select(*READING_COLUMNS)
