"""Reference SQL shared by the tests of several jobs.

Each statement reads the landed tables as views named after them
(`ahu_readings`, `ahu_units`, `fault_episodes`, `detector_scores`) and states
independently of the Spark code what a job returns.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUMBER = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _clean_double(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}"


def _clean_label(c: str) -> str:
    t = f"regexp_replace(lower(trim({c}, {_WS})), '[ \\t\\n\\r\\f\\x0B]+', '_', 'g')"
    return f"nullif({t}, '') AS {c}"


_DOUBLES = [
    "outdoor_air_temp", "supply_air_temp", "supply_air_temp_sp", "return_air_temp",
    "mixed_air_temp", "outdoor_damper_pos", "cooling_valve_pos", "heating_valve_pos",
    "supply_fan_speed", "supply_air_flow",
]

# Landed readings with NaN and infinities nulled, the pressure text parsed and
# labels normalised.
CLEANED_READINGS_SQL = (
    "SELECT reading_id, unit_id, ts, ingested_at, "
    + ", ".join(_clean_double(c) for c in _DOUBLES)
    + f", CASE WHEN regexp_matches(trim(duct_static_pressure, {_WS}), {_NUMBER}) "
    f"THEN CAST(trim(duct_static_pressure, {_WS}) AS DOUBLE) END AS duct_static_pressure, "
    + _clean_double("fault_ground_truth")
    + ", "
    + _clean_label("label")
    + ", "
    + _clean_label("sublabel")
    + ", source_file, comment FROM ahu_readings"
)

# One row per (unit_id, ts): the latest delivery, ties to the larger reading_id.
CURRENT_READINGS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id, ts
                               ORDER BY ingested_at DESC, reading_id DESC) AS _rn
  FROM ({CLEANED_READINGS_SQL})
) WHERE _rn = 1
"""


def with_current(select: str) -> str:
    """A statement over `cur`, the current readings."""
    return f"WITH cur AS ({CURRENT_READINGS_SQL})\n{select}"
