"""Jobs over the landed readings: ingest, upsert, validation, profiles and
per-reading calendar, ratio and mode features.

Every job takes the folder holding the landed tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenum.functions.calendar import (
    calendar_columns,
    hour_cos,
    hour_of_day as hour_expr,
    hour_sin,
    minute_of,
    ratio,
    ratio_name,
)
from plenum.functions.clean import clean_label
from plenum.operators import modes
from plenum.operators.sequence import time_position as positions
from plenum.plans.sql import CLEANED_READINGS_SQL, with_current
from plenum.schema import READING_COLUMNS
from plenum.session import scratch_path, table_path
from plenum.sources import readings as src


def _landed(root: str) -> str:
    return table_path(root, "ahu_readings")


def readings_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean the landed readings, keep each delivered row once, write and read back."""
    return src.write_ingested(spark, _landed(root), scratch_path(spark, "readings-ingest"))


READINGS_INGEST_SQL = f"SELECT DISTINCT * FROM ({CLEANED_READINGS_SQL})"


def readings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the landed readings into an empty current-readings table and read it.

    The same `upsert_into` call serves any later batch: the landed data is
    simply the first batch here.
    """
    target = scratch_path(spark, "current-readings")
    src.upsert_into(spark, src.ingest(spark, _landed(root)), target)
    return src.read_current(spark, target)


CURRENT_READINGS_SQL = with_current("SELECT * FROM cur")


def current(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The current readings computed straight from the landed table."""
    return src.current_readings(spark, root, columns)


def readings_check(spark: SparkSession, root: str) -> DataFrame:
    """Per unit and column of the current readings: type, rows and present values."""
    cur = current(spark, root)
    cols = [c for c in READING_COLUMNS if c != "unit_id"]
    types = {f.name: f.dataType.simpleString() for f in cur.schema.fields}
    wide = cur.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn_{c}") for c in cols]
    )
    arr = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"_nn_{c}").alias("non_null"),
            )
            for c in cols
        ]
    )
    return wide.select("unit_id", F.inline(arr), "_rows").select(
        "unit_id", "column_name", "data_type", F.col("_rows").alias("row_count"), "non_null"
    )


def _check_sql() -> str:
    types = {
        "reading_id": "bigint", "ts": "timestamp_ntz", "ingested_at": "timestamp",
        "label": "string", "sublabel": "string", "source_file": "string", "comment": "string",
    }
    parts = []
    for c in [c for c in READING_COLUMNS if c != "unit_id"]:
        parts.append(
            f"SELECT unit_id, '{c}' AS column_name, '{types.get(c, 'double')}' AS data_type, "
            f"count(*) AS row_count, count({c}) AS non_null FROM cur GROUP BY unit_id"
        )
    return with_current("\nUNION ALL\n".join(parts))


READINGS_CHECK_SQL = _check_sql()


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile the raw landed table: per column its type and present values."""
    raw = spark.read.parquet(_landed(root))
    fields = raw.schema.fields
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(f.name).alias(f"_nn_{i}") for i, f in enumerate(fields)])
    arr = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn_{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(arr), "_rows").select(
        "column_name", "position", "data_type", F.col("_rows").alias("row_count"), "non_null"
    )


def _profile_sql() -> str:
    types = {
        "reading_id": "bigint", "unit_id": "bigint", "ts": "timestamp_ntz",
        "ingested_at": "timestamp", "duct_static_pressure": "string", "label": "string",
        "sublabel": "string", "source_file": "string", "comment": "string",
    }
    parts = [
        f"SELECT '{c}' AS column_name, {i + 1} AS position, '{types.get(c, 'double')}' AS data_type, "
        f"count(*) AS row_count, count({c}) AS non_null FROM ahu_readings"
        for i, c in enumerate(READING_COLUMNS)
    ]
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def source_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with row counts, time range and whether the `.csv` filter picks them."""
    raw = spark.read.parquet(_landed(root)).select("source_file", "reading_id", "unit_id", "ts")
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("reading_id").alias("distinct_readings"),
        F.count_distinct("unit_id").alias("units"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).withColumn("selected", F.col("source_file").endswith(".csv"))


SOURCE_FILE_INVENTORY_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT reading_id) AS distinct_readings,
       count(DISTINCT unit_id) AS units, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(suffix(source_file, '.csv'), false) AS selected
FROM ahu_readings GROUP BY source_file
"""


def readings_minute_period(spark: SparkSession, root: str) -> DataFrame:
    """Each current reading with the minute its logger time falls in."""
    return current(spark, root, ["unit_id", "ts"]).select("unit_id", "ts", minute_of("ts").alias("minute"))


READINGS_MINUTE_PERIOD_SQL = with_current(
    "SELECT unit_id, ts, date_trunc('minute', ts) AS minute FROM cur"
)


def hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Each current reading with the hour of its logger time."""
    return current(spark, root, ["unit_id", "ts"]).select("unit_id", "ts", hour_expr("ts").alias("hour"))


HOUR_OF_DAY_SQL = with_current("SELECT unit_id, ts, CAST(hour(ts) AS INTEGER) AS hour FROM cur")


def cyclic_hour_features(spark: SparkSession, root: str) -> DataFrame:
    """The hour of day with its sine and cosine on the 24-hour circle."""
    h = hour_expr("ts")
    return current(spark, root, ["unit_id", "ts"]).select(
        "unit_id", "ts", h.alias("hour"), hour_sin(h).alias("hour_sin"), hour_cos(h).alias("hour_cos")
    )


CYCLIC_HOUR_FEATURES_SQL = with_current(
    "SELECT unit_id, ts, CAST(hour(ts) AS INTEGER) AS hour, sin(2 * pi() * hour(ts) / 24) AS hour_sin, "
    "cos(2 * pi() * hour(ts) / 24) AS hour_cos FROM cur"
)


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, day of month and hour of each current reading."""
    return current(spark, root, ["unit_id", "ts"]).select("unit_id", "ts", *calendar_columns("ts"))


CALENDAR_PARTS_SQL = with_current(
    "SELECT unit_id, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, "
    "CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour FROM cur"
)


def ratio_feature(
    spark: SparkSession, root: str, x: str = "supply_air_flow", y: str = "supply_fan_speed"
) -> DataFrame:
    """Supply air flow per fan speed as a named feature column."""
    return current(spark, root, ["unit_id", "ts", x, y]).select(
        "unit_id", "ts", ratio(x, y).alias(ratio_name(x, y))
    )


RATIO_FEATURE_SQL = with_current(
    "SELECT unit_id, ts, CASE WHEN supply_fan_speed <> 0 THEN supply_air_flow / supply_fan_speed END "
    "AS supply_air_flow_per_supply_fan_speed FROM cur"
)


def written_modes(spark: SparkSession, rows: DataFrame, target: str | None) -> DataFrame:
    """The rows as read back from their two outputs, one for each mode."""
    target = target or scratch_path(spark, "modes")
    modes.write_modes(rows, target)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def split_modes_setpoint(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Heating or cooling against both supply air and set point; writes each mode apart."""
    cur = current(spark, root, ["unit_id", "ts", "outdoor_air_temp", "supply_air_temp", "supply_air_temp_sp"])
    out = modes.split_modes_setpoint(cur).select("unit_id", "ts", "mode")
    return written_modes(spark, out, target)


SPLIT_MODES_SETPOINT_SQL = with_current(
    "SELECT unit_id, ts, CASE WHEN outdoor_air_temp > supply_air_temp AND outdoor_air_temp > supply_air_temp_sp "
    "THEN 'cooling' ELSE 'heating' END AS mode FROM cur "
    "WHERE (outdoor_air_temp > supply_air_temp AND outdoor_air_temp > supply_air_temp_sp) "
    "OR (outdoor_air_temp < supply_air_temp AND outdoor_air_temp < supply_air_temp_sp)"
)


def split_modes_simple(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Heating or cooling against supply air only, equality cooling; writes each mode apart."""
    cur = current(spark, root, ["unit_id", "ts", "outdoor_air_temp", "supply_air_temp"])
    out = modes.split_modes_simple(cur).select("unit_id", "ts", "mode")
    return written_modes(spark, out, target)


SPLIT_MODES_SIMPLE_SQL = with_current(
    "SELECT unit_id, ts, CASE WHEN outdoor_air_temp >= supply_air_temp THEN 'cooling' ELSE 'heating' END AS mode "
    "FROM cur WHERE outdoor_air_temp IS NOT NULL AND supply_air_temp IS NOT NULL"
)


def time_position(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's current readings numbered from 0 in time order."""
    return positions(current(spark, root, ["unit_id", "ts"]))


TIME_POSITION_SQL = with_current(
    "SELECT unit_id, ts, row_number() OVER (PARTITION BY unit_id ORDER BY ts) - 1 AS position FROM cur"
)


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned labels in order of first appearance, by (ts, unit_id)."""
    cur = current(spark, root, ["unit_id", "ts", "label"]).where(F.col("label").isNotNull())
    first = cur.groupBy("label").agg(F.min(F.struct("ts", "unit_id")).alias("_f"))
    # One row per distinct label: a small table, ordered in one window.
    w = Window.orderBy(F.col("_f"))
    return first.select(
        "label", F.col("_f.ts").alias("first_ts"), F.row_number().over(w).cast("int").alias("label_order")
    )


DISTINCT_LABELS_SQL = with_current(
    "SELECT label, first_ts, CAST(row_number() OVER (ORDER BY first_ts, first_unit) AS INTEGER) AS label_order "
    "FROM (SELECT label, min(ts) AS first_ts, arg_min(unit_id, (ts, unit_id)) AS first_unit FROM cur "
    "WHERE label IS NOT NULL GROUP BY label)"
)


def _episode_days(episodes: DataFrame, last_day: dt.date) -> DataFrame:
    """Each episode once per calendar day it covers; open episodes run to `last_day`."""
    end = F.coalesce(F.to_date("ended_at"), F.lit(last_day))
    return episodes.withColumn("day", F.explode(F.sequence(F.to_date("started_at"), F.greatest(end, F.to_date("started_at")))))


def covering(readings: DataFrame, episodes: DataFrame) -> DataFrame:
    """Pairs of reading and covering episode of the same unit.

    A range join on (unit, day): episodes are copied once per day they span,
    so a unit with many readings is spread over as many tasks as it has days.
    """
    last = readings.agg(F.max(F.to_date("ts"))).first()[0] or dt.date(1970, 1, 1)
    days = _episode_days(episodes, last)
    r = readings.withColumn("day", F.to_date("ts"))
    cond = (
        (r.unit_id == days.unit_id)
        & (r.day == days.day)
        & (days.started_at <= r.ts)
        & (days.ended_at.isNull() | (r.ts < days.ended_at))
    )
    return r, days, cond


def episode_target_attach(spark: SparkSession, root: str) -> DataFrame:
    """Each current reading with the fault episode covering it as its target."""
    cur = current(spark, root, ["unit_id", "ts"])
    eps = spark.read.parquet(table_path(root, "fault_episodes")).select(
        "episode_id", "unit_id", "fault_type", "started_at", "ended_at"
    )
    r, days, cond = covering(cur, eps)
    joined = r.join(days, cond, "left").select(
        r.unit_id, r.ts, r.day, days.started_at, days.episode_id, days.fault_type
    )
    best = joined.groupBy("unit_id", "day", "ts").agg(
        F.max(F.struct("started_at", "episode_id", "fault_type")).alias("_e")
    )
    return best.select(
        "unit_id",
        "ts",
        F.col("_e.episode_id").alias("episode_id"),
        F.col("_e.fault_type").alias("fault_type"),
        F.when(F.col("_e.episode_id").isNotNull(), 1.0).otherwise(0.0).alias("in_episode"),
    )


EPISODE_TARGET_ATTACH_SQL = with_current(
    """
SELECT unit_id, ts, e.episode_id, e.fault_type,
       CASE WHEN e.episode_id IS NULL THEN 0.0 ELSE 1.0 END AS in_episode
FROM (
  SELECT c.unit_id, c.ts,
         arg_max(struct_pack(episode_id := f.episode_id, fault_type := f.fault_type),
                 (f.started_at, f.episode_id)) AS e
  FROM cur c LEFT JOIN fault_episodes f
    ON f.unit_id = c.unit_id AND f.started_at <= c.ts AND (f.ended_at IS NULL OR c.ts < f.ended_at)
  GROUP BY c.unit_id, c.ts
)
"""
)


def fault_episode_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per fault episode: readings inside, and how many carry its label and truth."""
    cur = current(spark, root, ["unit_id", "ts", "fault_ground_truth", "label", "sublabel"])
    eps = spark.read.parquet(table_path(root, "fault_episodes")).select(
        "episode_id", "unit_id", "fault_type", "fault_subtype", "started_at", "ended_at"
    )
    r, days, cond = covering(cur, eps)
    joined = days.join(r, cond, "left")
    inside = r.ts.isNotNull()
    counts = joined.groupBy(days.episode_id, days.unit_id).agg(
        F.count(F.when(inside, 1)).alias("readings"),
        F.count(F.when(inside & (r.fault_ground_truth == 1), 1)).alias("truth_ones"),
        F.count(F.when(inside & (r.label == clean_label(days.fault_type)), 1)).alias("label_match"),
        F.count(F.when(inside & (r.sublabel == clean_label(days.fault_subtype)), 1)).alias("sublabel_match"),
    )
    return counts.select(
        "episode_id",
        "unit_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["readings", "truth_ones", "label_match", "sublabel_match"]],
    )


FAULT_EPISODE_COVERAGE_SQL = with_current(
    """
SELECT f.episode_id, f.unit_id, count(c.ts) AS readings,
       count(CASE WHEN c.fault_ground_truth = 1 THEN 1 END) AS truth_ones,
       count(CASE WHEN c.label = nullif(regexp_replace(lower(trim(f.fault_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \\t\\n\\r\\f\\x0B]+', '_', 'g'), '') THEN 1 END) AS label_match,
       count(CASE WHEN c.sublabel = nullif(regexp_replace(lower(trim(f.fault_subtype, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[ \\t\\n\\r\\f\\x0B]+', '_', 'g'), '') THEN 1 END) AS sublabel_match
FROM fault_episodes f LEFT JOIN cur c
  ON c.unit_id = f.unit_id AND f.started_at <= c.ts AND (f.ended_at IS NULL OR c.ts < f.ended_at)
GROUP BY f.episode_id, f.unit_id
"""
)


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which a unit logged less often than its configured interval, and how many readings are missing.

    Readings are put in order within each day, and a small table of the days'
    first readings links each day to the next, so a long series is spread out.
    """
    settings = spark.read.parquet(table_path(root, "logger_settings")).where("logging_interval_s > 0")
    times = spark.read.parquet(table_path(root, "ahu_readings")).select("unit_id", "ts").distinct()
    times = times.withColumn("day", F.to_date("ts"))
    next_day = F.lead("first").over(Window.partitionBy("unit_id").orderBy("day")).alias("next_day")
    days = times.groupBy("unit_id", "day").agg(F.min("ts").alias("first")).select("unit_id", "day", next_day)
    same_day = F.lead("ts").over(Window.partitionBy("unit_id", "day").orderBy("ts"))
    steps = times.withColumn("next", same_day).join(days, ["unit_id", "day"]).join(settings, "unit_id")
    ends = steps.select("unit_id", F.col("ts").alias("gap_start"), F.coalesce("next", "next_day").alias("gap_end"), "logging_interval_s")
    missing = F.expr("(timestampdiff(MICROSECOND, gap_start, gap_end) - 1) div (logging_interval_s * 1000000)")
    return ends.select("unit_id", "gap_start", "gap_end", missing.alias("missing")).where("missing > 0")


READING_GAPS_SQL = with_current("""
SELECT unit_id, ts AS gap_start, next AS gap_end,
       (epoch_us(next) - epoch_us(ts) - 1) // (logging_interval_s * 1000000) AS missing
FROM (SELECT unit_id, ts, lead(ts) OVER (PARTITION BY unit_id ORDER BY ts) AS next FROM cur)
JOIN logger_settings USING (unit_id)
WHERE logging_interval_s > 0 AND epoch_us(next) - epoch_us(ts) > logging_interval_s * 1000000
""")


def unit_series_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the current readings as headed text, one folder per unit, and read
    them back; the result equals the current readings."""
    from plenum.sources import text

    target = target or scratch_path(spark, "unit-series")
    text.write_units(current(spark, root), target)
    return text.read_units(spark, target)


def landed_text_ingest(spark: SparkSession, folder: str, target: str | None = None, ts_format: str | None = None) -> DataFrame:
    """Merge readings that landed as headed .csv files in `folder` into the current readings at `target`, and
    return these. A later run reads new and changed files only; `ts_format` says how times are written."""
    from plenum.sources.text import ingest_new_files

    return ingest_new_files(spark, folder, target or scratch_path(spark, "current-readings"), ts_format)
