"""Reports on fault episodes: how soon detectors notice them, and what each unit's faults look like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenum.operators.evaluation import binarize
from plenum.plans.readings import EPISODE_TARGET_ATTACH_SQL, covering, episode_target_attach
from plenum.plans.sql import with_current
from plenum.schema import SENSOR_COLUMNS
from plenum.session import table_path, work_dir
from plenum.sources.readings import current_readings

# Correlations closer than this count as equal.
TIE = 1e-9


def detection_delay(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Per fault episode and detector with scores in it: its hits, the first of them and the seconds until then."""
    scores = spark.read.parquet(table_path(root, "detector_scores")).select("unit_id", "ts", "detector", "score")
    episodes = spark.read.parquet(table_path(root, "fault_episodes")).select(
        "episode_id", "unit_id", "fault_type", "started_at", "ended_at"
    )
    s, days, inside = covering(scores, episodes)
    hit = binarize("score", threshold) == 1
    found = s.join(days, inside).groupBy(days.episode_id, s.detector, days.unit_id, days.fault_type, days.started_at).agg(
        F.count("*").alias("scores"), F.count_if(hit).alias("hits"), F.min(F.when(hit, s.ts)).alias("first_hit_ts")
    )
    delay = F.timestamp_diff("MICROSECOND", "started_at", "first_hit_ts") / 1e6
    return found.select("episode_id", "detector", "unit_id", "fault_type", "scores", "hits", "first_hit_ts", delay.alias("delay_s"))


DETECTION_DELAY_SQL = """
SELECT episode_id, detector, unit_id, fault_type, count(*) AS scores, count(hit) AS hits, min(hit) AS first_hit_ts,
       (epoch_us(min(hit)) - epoch_us(any_value(started_at))) / 1e6 AS delay_s
FROM (
  SELECT e.*, s.detector, CASE WHEN s.score >= 0.5 AND NOT isnan(s.score) THEN s.ts END AS hit
  FROM fault_episodes e JOIN detector_scores s
    ON s.unit_id = e.unit_id AND e.started_at <= s.ts AND (e.ended_at IS NULL OR s.ts < e.ended_at)
) GROUP BY episode_id, detector, unit_id, fault_type
"""


def best_sensors(typed: DataFrame) -> DataFrame:
    """Per unit and fault type, the sensor whose values correlate most with the type's readings.

    `typed` holds readings with their `fault_type`, null outside of faults. The
    correlation with a 0/1 flag follows from counts, means and deviations of
    each type, so the readings are aggregated once for all types.
    """
    moments = [
        F.struct(
            F.lit(place).alias("place"), F.lit(c).alias("sensor"), F.count(c).alias("n"), F.avg(c).alias("mean"),
            (F.var_pop(c) * F.count(c)).alias("squares"), F.min(c).alias("low"), F.max(c).alias("high"),
        )
        for place, c in enumerate(SENSOR_COLUMNS)
    ]
    by_type = typed.groupBy("unit_id", "fault_type").agg(F.array(*moments).alias("_m")).select("unit_id", "fault_type", F.inline("_m"))
    unit, fault = Window.partitionBy("unit_id", "place"), Window.partitionBy("unit_id", "fault_type")
    whole = by_type.withColumns({"all": F.sum("n").over(unit), "centre": F.try_divide(F.sum(F.col("n") * F.col("mean")).over(unit), F.sum("n").over(unit))})
    off = F.col("mean") - F.col("centre")
    total = F.sum(F.col("squares") + F.col("n") * off * off).over(unit)
    varied = (F.min("low").over(unit) < F.max("high").over(unit)) & (F.col("n") > 0) & (F.col("n") < F.col("all"))
    r = F.when(varied, off * F.sqrt(F.try_divide(F.col("n") * F.col("all"), (F.col("all") - F.col("n")) * total)))
    rated = whole.withColumn("r", r).where("r IS NOT NULL AND fault_type IS NOT NULL")
    near_best = rated.withColumn("top", F.max("r").over(fault)).where(F.col("r") >= F.col("top") - TIE)
    best = near_best.groupBy("unit_id", "fault_type").agg(F.min(F.struct("place", "sensor", "r")).alias("_b"))
    return best.select("unit_id", "fault_type", F.col("_b.sensor").alias("best_sensor"), F.col("_b.r").alias("best_r"))


def unit_fault_summary(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Per unit and fault type: the unit's tag and building, its episodes and readings of
    that type, detector scores and hits on these, and the sensor that shows the fault best."""
    work_dir(spark)
    kind = episode_target_attach(spark, root).select("unit_id", "ts", "fault_type")
    typed = current_readings(spark, root, ["unit_id", "ts", *SENSOR_COLUMNS]).join(kind, ["unit_id", "ts"]).checkpoint()
    key = ["unit_id", "fault_type"]
    episodes = spark.read.parquet(table_path(root, "fault_episodes")).groupBy(*key).agg(F.count("*").alias("episodes"))
    faulty = typed.where("fault_type IS NOT NULL").select(*key, "ts")
    scores = spark.read.parquet(table_path(root, "detector_scores")).select("unit_id", "ts", "score")
    scored = faulty.join(scores, ["unit_id", "ts"]).groupBy(*key).agg(
        F.count("*").alias("scores"), F.count_if(binarize("score", threshold) == 1).alias("hits")
    )
    units = spark.read.parquet(table_path(root, "ahu_units")).select("unit_id", "unit_tag", "building")
    joined = episodes.join(units, "unit_id", "left")
    for part in (faulty.groupBy(*key).agg(F.count("*").alias("readings")), scored, best_sensors(typed)):
        joined = joined.join(part, key, "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("episodes", "readings", "scores", "hits")]
    return joined.select(*key, "unit_tag", "building", *counts, "best_sensor", "best_r")


def _sensor_rows(c: str, place: int) -> str:
    return (
        f"SELECT k.unit_id, k.fault_type, {place} AS place, '{c}' AS sensor, "
        f"CASE WHEN min({c}) < max({c}) AND bool_or(t.fault_type IS NOT DISTINCT FROM k.fault_type) "
        "AND NOT bool_and(t.fault_type IS NOT DISTINCT FROM k.fault_type) "
        f"THEN corr(CASE WHEN t.fault_type IS NOT DISTINCT FROM k.fault_type THEN 1.0 ELSE 0.0 END, {c}) END AS r "
        f"FROM kinds k JOIN typed t ON t.unit_id = k.unit_id WHERE {c} IS NOT NULL GROUP BY ALL"
    )


UNIT_FAULT_SUMMARY_SQL = with_current("") + f""", kinds AS (
  SELECT unit_id, fault_type, count(*) AS episodes FROM fault_episodes GROUP BY ALL
), typed AS (SELECT cur.*, a.fault_type FROM cur JOIN ({EPISODE_TARGET_ATTACH_SQL}) a USING (unit_id, ts)),
rated AS ({' UNION ALL '.join(_sensor_rows(c, i) for i, c in enumerate(SENSOR_COLUMNS))}),
near AS (SELECT *, max(r) OVER (PARTITION BY unit_id, fault_type) AS top FROM rated WHERE r IS NOT NULL),
best AS (SELECT unit_id, fault_type, arg_min(sensor, place) AS best_sensor, arg_min(r, place) AS best_r
         FROM near WHERE r >= top - 1e-9 GROUP BY ALL),
seen AS (SELECT unit_id, fault_type, count(*) AS readings FROM typed GROUP BY ALL),
scored AS (SELECT t.unit_id, t.fault_type, count(*) AS scores, count(CASE WHEN score >= 0.5 AND NOT isnan(score) THEN 1 END) AS hits
           FROM typed t JOIN detector_scores s ON s.unit_id = t.unit_id AND s.ts = t.ts GROUP BY ALL)
SELECT k.unit_id, k.fault_type, u.unit_tag, u.building, k.episodes, coalesce(readings, 0) AS readings,
       coalesce(scores, 0) AS scores, coalesce(hits, 0) AS hits, best_sensor, best_r
FROM kinds k LEFT JOIN ahu_units u USING (unit_id) LEFT JOIN seen USING (unit_id, fault_type)
LEFT JOIN scored USING (unit_id, fault_type) LEFT JOIN best USING (unit_id, fault_type)
"""
