"""Evaluation of fault detectors against the readings' ground truth: external
detector scores and the single best sensor over time blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.operators import evaluation as ev
from plenum.operators import features as feat
from plenum.operators import stats
from plenum.operators.sequence import dense_positions, minute_bucket
from plenum.plans.sql import with_current
from plenum.schema import SENSOR_COLUMNS, TARGET
from plenum.session import scratch_path, table_path, work_dir
from plenum.sources.readings import current_readings


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "detector_scores")).select(
        "score_id", "unit_id", "ts", "detector", "model_version", "score"
    )


def _truth(spark: SparkSession, root: str) -> DataFrame:
    return current_readings(spark, root, ["unit_id", "ts", TARGET]).withColumnRenamed(TARGET, "actual")


def scored_pairs(spark: SparkSession, root: str, threshold: float = 0.5, how: str = "left") -> DataFrame:
    """Each detector score with its 0/1 prediction and the truth of its reading.

    Scores and current readings are joined on (unit_id, ts); both sides are
    spread by the full key, so a busy unit does not concentrate in one task.
    """
    s = _scores(spark, root).withColumn("predicted", ev.binarize("score", threshold))
    return ev.align(s, _truth(spark, root), ["unit_id", "ts"], how)


def detector_binarize(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Each external detector score as a 0/1 fault prediction."""
    return _scores(spark, root).select(
        "score_id", "unit_id", "ts", "detector", ev.binarize("score", threshold).alias("predicted")
    )


DETECTOR_BINARIZE_SQL = (
    "SELECT score_id, unit_id, ts, detector, CASE WHEN score >= 0.5 AND NOT isnan(score) THEN 1 ELSE 0 END "
    "AS predicted FROM detector_scores"
)

_PAIRS_SQL = (
    "pairs AS (SELECT s.*, CASE WHEN s.score >= 0.5 AND NOT isnan(s.score) THEN 1 ELSE 0 END AS predicted, "
    "c.fault_ground_truth AS actual FROM detector_scores s LEFT JOIN cur c ON c.unit_id = s.unit_id AND c.ts = s.ts)"
)


def prediction_alignment(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each score with its probability, prediction and the truth of its reading.

    Predictions and truth are also written per detector as two outputs
    (`predicted/` and `expected/`, one folder per detector), by default in the
    work folder.
    """
    pairs = scored_pairs(spark, root)
    out = pairs.select(
        "score_id", "detector", "unit_id", "ts",
        ev.nan_to_null("score").alias("probability"), "predicted", "actual",
    )
    target = target or scratch_path(spark, "alignment")
    work_dir(spark)
    out = out.checkpoint()
    for name, values in (("predicted", ["probability", "predicted"]), ("expected", ["actual"])):
        part = out.select("detector", "score_id", "unit_id", "ts", *values)
        part.write.mode("overwrite").partitionBy("detector").parquet(f"{target}/{name}")
    return out


PREDICTION_ALIGNMENT_SQL = with_current(
    "SELECT score_id, detector, unit_id, ts, CASE WHEN isnan(score) THEN NULL ELSE score END AS probability, "
    "CASE WHEN score >= 0.5 AND NOT isnan(score) THEN 1 ELSE 0 END AS predicted, c.fault_ground_truth AS actual "
    "FROM detector_scores s LEFT JOIN cur c USING (unit_id, ts)"
)


def confusion_counts(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Per detector and version, confusion counts of thresholded scores."""
    pairs = scored_pairs(spark, root, threshold, "inner")
    return ev.confusion(pairs, ["detector", "model_version"])


_COUNTS = (
    "count(CASE WHEN predicted = 1 AND actual = 1 THEN 1 END) AS tp, "
    "count(CASE WHEN predicted = 1 AND actual = 0 THEN 1 END) AS fp, "
    "count(CASE WHEN predicted = 0 AND actual = 0 THEN 1 END) AS tn, "
    "count(CASE WHEN predicted = 0 AND actual = 1 THEN 1 END) AS fn"
)

CONFUSION_COUNTS_SQL = with_current("") + (
    f", {_PAIRS_SQL}\nSELECT detector, model_version, {_COUNTS} FROM pairs WHERE actual IN (0, 1) GROUP BY ALL"
)

_RATES = (
    "CASE WHEN tp + fp + tn + fn = 0 THEN NULL ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy, "
    "coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall, "
    "coalesce(2 * coalesce(tp / nullif(tp + fp, 0), 0) * coalesce(tp / nullif(tp + fn, 0), 0) / "
    "nullif(coalesce(tp / nullif(tp + fp, 0), 0) + coalesce(tp / nullif(tp + fn, 0), 0), 0), 0) AS f1, "
    "coalesce(tn / nullif(tn + fp, 0), 0) AS specificity, coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate, "
    "coalesce(fn / nullif(fn + tp, 0), 0) AS false_negative_rate"
)

_LOSS = (
    "avg(-(actual * ln(greatest(least(predicted, 1 - 1e-15), 1e-15)) + (1 - actual) * "
    "ln(1 - greatest(least(predicted, 1 - 1e-15), 1e-15)))) AS cross_entropy, "
    "avg(CASE WHEN score IS NOT NULL AND NOT isnan(score) THEN -(actual * ln(greatest(least(score, 1 - 1e-15), 1e-15)) "
    "+ (1 - actual) * ln(1 - greatest(least(score, 1 - 1e-15), 1e-15))) END) AS log_loss"
)


def binary_metrics(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Per detector and version, counts and rates with the zero-denominator rules."""
    pairs = scored_pairs(spark, root, threshold, "inner")
    return ev.metrics(pairs, ["detector", "model_version"], losses=False)


BINARY_METRICS_SQL = with_current("") + (
    f", {_PAIRS_SQL}, cnt AS (SELECT detector, model_version, {_COUNTS} FROM pairs WHERE actual IN (0, 1) GROUP BY ALL)\n"
    f"SELECT detector, model_version, tp, fp, tn, fn, {_RATES} FROM cnt"
)


def cross_entropy(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Per detector and version, the loss of thresholded predictions and the log loss of scores."""
    pairs = scored_pairs(spark, root, threshold, "inner")
    c = ev.confusion(pairs, ["detector", "model_version"], probability="score", losses=True)
    return c.select("detector", "model_version", "cross_entropy", "log_loss")


CROSS_ENTROPY_SQL = with_current("") + (
    f", {_PAIRS_SQL}\nSELECT detector, model_version, {_LOSS} FROM pairs WHERE actual IN (0, 1) GROUP BY ALL"
)


def detector_evaluation(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Per detector: confusion counts, rates and both losses at the threshold."""
    pairs = scored_pairs(spark, root, threshold, "inner")
    return ev.metrics(pairs, ["detector"], probability="score", losses=True)


DETECTOR_EVALUATION_SQL = with_current("") + (
    f", {_PAIRS_SQL}, cnt AS (SELECT detector, {_COUNTS}, {_LOSS} FROM pairs WHERE actual IN (0, 1) GROUP BY ALL)\n"
    f"SELECT detector, tp, fp, tn, fn, {_RATES}, cross_entropy, log_loss FROM cnt"
)


def best_sensor_fold_detection(spark: SparkSession, root: str, n_splits: int = 5, threshold: float = 0.5) -> DataFrame:
    """How well the sensor most correlated with faults detects them in each
    fifth of the time span, after median filling and scaling.

    The readings of all units form one series ordered by (ts, unit_id).
    """
    cur = current_readings(spark, root, ["unit_id", "ts", *SENSOR_COLUMNS, TARGET])
    filled = feat.impute(cur, [], SENSOR_COLUMNS, "median")
    scaled = feat.standard_scale(filled, [], SENSOR_COLUMNS)
    top = stats.strongest(
        stats.correlations(scaled.withColumn("_all", F.lit(0)), ["_all"], SENSOR_COLUMNS, TARGET), ["_all"]
    ).first()
    if top is None:
        raise ValueError("no sensor column has a defined correlation with the target")
    feature = top["column_name"]
    rows = scaled.select("unit_id", "ts", F.col(feature).alias("_x"), F.col(TARGET).alias("actual"))
    pos = dense_positions(rows.withColumn("_all", F.lit(0)), ["_all"], ["ts", "unit_id"], minute_bucket("ts"), "_pos")
    n = pos.groupBy("_all").agg(F.count(F.lit(1)).alias("_n"))
    pos = pos.join(n, "_all")
    size = F.floor(F.col("_n") / n_splits)
    fold = (F.least(F.floor(F.col("_pos") / size), F.lit(n_splits - 1)) + 1).cast("int")
    scored = pos.select(fold.alias("fold"), ev.binarize("_x", threshold).alias("predicted"), "actual")
    c = ev.confusion(scored, ["fold"])
    return c.select("fold", F.lit(feature).alias("feature"), "tp", "fp", "tn", "fn")


def _best_sensor_sql() -> str:
    med = ", ".join(f"median({c}) AS md_{c}" for c in SENSOR_COLUMNS)
    filled = ", ".join(f"coalesce({c}, md_{c}) AS {c}" for c in SENSOR_COLUMNS)
    mom = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SENSOR_COLUMNS)
    scaled = ", ".join(f"CASE WHEN lo_{c} = hi_{c} THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in SENSOR_COLUMNS)
    corr_parts = []
    for i, c in enumerate(SENSOR_COLUMNS):
        both = f"{c} IS NOT NULL AND {TARGET} IS NOT NULL"
        corr_parts.append(
            f"SELECT '{c}' AS name, {i} AS ord, CASE WHEN min(CASE WHEN {both} THEN {c} END) < max(CASE WHEN {both} THEN {c} END) "
            f"AND min(CASE WHEN {both} THEN {TARGET} END) < max(CASE WHEN {both} THEN {TARGET} END) THEN corr({TARGET}, {c}) END AS r FROM sc"
        )
    pick = " ".join(f"WHEN '{c}' THEN {c}" for c in SENSOR_COLUMNS)
    return with_current("") + (
        f", md AS (SELECT {med} FROM cur), fl AS (SELECT unit_id, ts, {filled}, {TARGET} FROM cur, md), "
        f"mo AS (SELECT {mom} FROM fl), sc AS (SELECT unit_id, ts, {scaled}, {TARGET} FROM fl, mo), "
        f"co AS ({' UNION ALL '.join(corr_parts)}), top AS (SELECT arg_max(name, (r, -ord)) AS feature FROM co WHERE r IS NOT NULL), "
        f"rows AS (SELECT feature, CASE feature {pick} END AS x, {TARGET} AS actual, "
        f"row_number() OVER (ORDER BY ts, unit_id) - 1 AS pos, count(*) OVER () AS n FROM sc, top), "
        f"f AS (SELECT feature, CAST(least(floor(pos / floor(n / 5)), 4) + 1 AS INTEGER) AS fold, "
        f"CASE WHEN x >= 0.5 THEN 1 ELSE 0 END AS predicted, actual FROM rows)\n"
        f"SELECT fold, feature, {_COUNTS} FROM f WHERE actual IN (0, 1) GROUP BY fold, feature"
    )


BEST_SENSOR_FOLD_DETECTION_SQL = _best_sensor_sql()
