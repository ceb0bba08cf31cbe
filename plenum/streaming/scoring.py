"""Score readings for faults as they arrive, with a model trained once.

The model and the medians that fill its gaps are saved together. A score hangs on
one reading alone, so the table of scores is kept like that of the readings: the
latest version of each reading wins, and a batch that runs again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.operators import stats
from plenum.operators.models import as_vectors, fault_probability, fit_forest
from plenum.schema import SENSOR_COLUMNS, TARGET
from plenum.sources import readings as src
from plenum.streaming.upserts import readings_stream

SCORE_COLUMNS = ["reading_id", "unit_id", "ts", "ingested_at", "probability"]


def train_fault_model(rows: DataFrame, folder: str, **params) -> None:
    """Fits a forest on `rows` and saves it in `folder`, with the medians that replace missing sensor values."""
    medians = stats.exact_median(stats.to_long(rows, [], SENSOR_COLUMNS), ["column_name"])
    medians.write.mode("overwrite").parquet(f"{folder}/medians")
    fit_forest(as_vectors(fill_gaps(rows, folder), SENSOR_COLUMNS, TARGET), f"{folder}/forest", **params)


def fill_gaps(rows: DataFrame, folder: str) -> DataFrame:
    """`rows` with the saved medians for missing sensor values; 0 for a column that had none in training."""
    medians = {r["column_name"]: r["value"] for r in rows.sparkSession.read.parquet(f"{folder}/medians").collect()}  # a row for each sensor
    return rows.fillna({c: medians.get(c, 0.0) for c in SENSOR_COLUMNS})


def score_stream(
    spark: SparkSession, landed: str, model: str, target: str, checkpoint: str, since: dt.datetime, pattern: str = "*.parquet", max_files: int | None = None
) -> None:
    """Scores every landed reading from `since` on that wasn't read yet, merges the scores into `target`, and stops.

    Running it again goes on from `checkpoint`.
    """
    forest = RandomForestClassificationModel.load(f"{model}/forest")

    def score(batch: DataFrame, batch_id: int) -> None:
        wanted = ["reading_id", "unit_id", "ts", "ingested_at", *SENSOR_COLUMNS]
        latest = src.latest_per_key(src.clean_readings(batch).where(F.col("ts") >= F.lit(since.isoformat()).cast("timestamp_ntz")).select(*wanted))
        scored = forest.transform(as_vectors(fill_gaps(latest, model).withColumn(TARGET, F.lit(None)), SENSOR_COLUMNS, TARGET))
        src.upsert_into(batch.sparkSession, scored.withColumn("probability", fault_probability()), target, SCORE_COLUMNS)

    stream = readings_stream(spark, landed, pattern, max_files).writeStream.foreachBatch(score)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
