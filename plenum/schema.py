"""Column names and the fixed schema of landed AHU readings."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten double sensor readings, in table order.
DOUBLE_READINGS = [
    "outdoor_air_temp",
    "supply_air_temp",
    "supply_air_temp_sp",
    "return_air_temp",
    "mixed_air_temp",
    "outdoor_damper_pos",
    "cooling_valve_pos",
    "heating_valve_pos",
    "supply_fan_speed",
    "supply_air_flow",
]

# All eleven sensor columns in table order; the pressure arrives as text.
SENSOR_COLUMNS = DOUBLE_READINGS + ["duct_static_pressure"]

TARGET = "fault_ground_truth"

# Sensor columns plus the target: the columns that imputation fills.
FILL_COLUMNS = SENSOR_COLUMNS + [TARGET]

KEY = ["unit_id", "ts"]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in DOUBLE_READINGS]
    + [
        T.StructField("duct_static_pressure", T.StringType()),
        T.StructField("fault_ground_truth", T.DoubleType()),
        T.StructField("label", T.StringType()),
        T.StructField("sublabel", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

READING_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]

# After cleaning, the pressure is a double like the other readings.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DoubleType()) if f.name == "duct_static_pressure" else f
        for f in LANDED_SCHEMA.fields
    ]
)

DETECTOR_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("detector", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)
