"""Structured Streaming jobs: keep the current-readings table and the detector
metrics up to date as landed files arrive.

Both jobs are exactly-once in effect. The stream's checkpoint records which
files each micro-batch read; the per-batch write is idempotent (an upsert by
maximum for readings, a per-batch partial table overwritten by batch id for
metrics), so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.operators import evaluation as ev
from plenum.schema import DETECTOR_SCHEMA, LANDED_SCHEMA
from plenum.sources import readings as src


def readings_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Landed readings files anywhere under `folder` as a stream, with the fixed schema."""
    reader = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_readings_upsert(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
) -> None:
    """Process every landed file not yet seen, upserting each micro-batch into
    `target`, and stop; rerunning resumes from `checkpoint`."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        src.upsert_into(batch.sparkSession, src.distinct_deliveries(src.clean_readings(batch)), target)

    query = (
        readings_stream(spark, folder, pattern, max_files)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_partials(scores: DataFrame, truth: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Additive per-detector sums of one batch of scores: confusion counts and
    loss sums with their counts."""
    pairs = scores.withColumn("predicted", ev.binarize("score", threshold)).join(truth, ["unit_id", "ts"])
    y, p, s = F.col("actual"), F.col("predicted"), F.col("score")
    counted = pairs.where(y.isin(0, 1))
    present = s.isNotNull() & ~F.isnan(s)

    def loss(q):
        q = F.least(F.greatest(q, F.lit(ev.EPS)), F.lit(1 - ev.EPS))
        return -(y * F.log(q) + (1 - y) * F.log(1 - q))

    return counted.groupBy("detector").agg(
        F.count(F.when((p == 1) & (y == 1), 1)).alias("tp"),
        F.count(F.when((p == 1) & (y == 0), 1)).alias("fp"),
        F.count(F.when((p == 0) & (y == 0), 1)).alias("tn"),
        F.count(F.when((p == 0) & (y == 1), 1)).alias("fn"),
        F.sum(loss(p.cast("double"))).alias("ce_sum"),
        F.sum(F.when(present, loss(s))).alias("ll_sum"),
        F.count(F.when(present, 1)).alias("ll_n"),
    )


def metrics_from_partials(partials: DataFrame) -> DataFrame:
    """The detector metrics from summed per-batch partials."""
    tot = partials.groupBy("detector").agg(*[F.sum(c).alias(c) for c in ["tp", "fp", "tn", "fn", "ce_sum", "ll_sum", "ll_n"]])
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    tot = tot.withColumn("cross_entropy", F.col("ce_sum") / n).withColumn(
        "log_loss", F.when(F.col("ll_n") > 0, F.col("ll_sum") / F.col("ll_n"))
    )
    out = ev.rates(tot.select("detector", *[F.col(c).cast("bigint") for c in ["tp", "fp", "tn", "fn"]], "cross_entropy", "log_loss"))
    return out.select("detector", "tp", "fp", "tn", "fn", *ev.RATE_COLUMNS, "cross_entropy", "log_loss")


def run_detector_metrics(
    spark: SparkSession,
    folder: str,
    truth: DataFrame,
    target: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
) -> None:
    """Stream detector score files; after each micro-batch, store its partial
    sums under its batch id and rewrite the metrics table from all partials."""
    reader = (
        spark.readStream.schema(DETECTOR_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(folder)
    partial_dir = os.path.join(target, "partials")
    metrics_dir = os.path.join(target, "metrics")

    def step(batch: DataFrame, batch_id: int) -> None:
        part = batch_partials(batch, truth).withColumn("batch_id", F.lit(batch_id))
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(partial_dir)
        partials = batch.sparkSession.read.schema(part.schema).parquet(partial_dir)
        metrics_from_partials(partials).write.mode("overwrite").parquet(metrics_dir)

    query = (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
