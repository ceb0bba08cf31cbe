"""Streaming jobs over the landed tables: the current-readings upsert and the
running detector metrics, each run until every file present has been read."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.schema import SENSOR_COLUMNS, TARGET
from plenum.session import is_complete, scratch_path, table_path, work_dir
from plenum.sources.readings import current_readings, read_current, table_exists
from plenum.streaming import scoring, upserts


def readings_stream_upsert(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Keep a current-readings table up to date from the landed readings files
    read as a stream; returns the table once all files are processed."""
    target = target or scratch_path(spark, "current-readings-stream")
    checkpoint = checkpoint or scratch_path(spark, "current-readings-checkpoint")
    upserts.run_readings_upsert(spark, table_path(root, "ahu_readings"), target, checkpoint)
    return read_current(spark, target)


def detector_stream_evaluation(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Per-detector metrics kept current while score files stream in; returns
    the metrics table once all files are processed."""
    work_dir(spark)
    target = target or scratch_path(spark, "detector-metrics")
    checkpoint = checkpoint or scratch_path(spark, "detector-metrics-checkpoint")
    truth = current_readings(spark, root, ["unit_id", "ts", TARGET]).select(
        "unit_id", "ts", F.col(TARGET).alias("actual")
    ).checkpoint(eager=True)
    upserts.run_detector_metrics(spark, table_path(root, "detector_scores"), truth, target, checkpoint)
    return spark.read.parquet(os.path.join(target, "metrics"))


def live_fault_scoring(
    spark: SparkSession, root: str, target: str | None = None, split_ts: dt.datetime = dt.datetime(2025, 3, 8), max_files: int | None = None
) -> DataFrame:
    """Fault probabilities of all current readings from `split_ts` on, by a forest that learned from those before it.

    `target` holds the saved model, the scores and the stream's progress. A
    second run scores what has landed since, with the same model.
    """
    target = target or scratch_path(spark, "live-scores")
    if not is_complete(spark, f"{target}/model/forest/metadata"):
        past = current_readings(spark, root, ["unit_id", "ts", *SENSOR_COLUMNS, TARGET]).where(F.col("ts") < F.lit(split_ts.isoformat()).cast("timestamp_ntz"))
        path = f"{target}/training-rows"
        past.where(F.col(TARGET).isin(0, 1)).write.mode("overwrite").parquet(path)
        scoring.train_fault_model(spark.read.parquet(path), f"{target}/model")
    scoring.score_stream(spark, table_path(root, "ahu_readings"), f"{target}/model", f"{target}/scores", f"{target}/progress", split_ts, max_files=max_files)
    if not table_exists(spark, f"{target}/scores"):
        return spark.createDataFrame([], "unit_id long, ts timestamp_ntz, reading_id long, probability double, predicted int")
    scores = spark.read.parquet(f"{target}/scores")
    return scores.select("unit_id", "ts", "reading_id", "probability", (F.col("probability") >= 0.5).cast("int").alias("predicted"))
