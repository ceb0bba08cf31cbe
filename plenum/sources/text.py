"""Headed delimited text output for current readings, one folder per unit.

Missing values are written as empty fields and read back as NULL; empty
text is written quoted so it stays empty text. Quotes inside text are
doubled, records may span lines, and timestamps keep their microseconds
(the UTC clock with its offset), so reading the files back with the same
schema restores the table exactly.
"""

from __future__ import annotations

import csv
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from plenum.functions.clean import parse_number_text
from plenum.schema import CLEAN_SCHEMA, DOUBLE_READINGS, LANDED_SCHEMA, READING_COLUMNS, TARGET
from plenum.session import is_complete, scratch_path
from plenum.sources.readings import clean_readings, read_current, require_columns, table_exists, upsert_into

OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_units(df: DataFrame, target: str) -> None:
    """Write the table as headed text under `target/unit_id=<id>/`, replacing
    the whole target folder."""
    df.select(*READING_COLUMNS).write.mode("overwrite").options(**OPTIONS).partitionBy("unit_id").csv(target)


def read_units(spark: SparkSession, target: str) -> DataFrame:
    """Read a folder written by `write_units` back with the fixed schema."""
    data_schema = CLEAN_SCHEMA.__class__([f for f in CLEAN_SCHEMA.fields if f.name != "unit_id"])
    # On read, an unquoted empty field yields the null token and a quoted one
    # (`""`) the empty value. A NUL character as the null token keeps the two
    # apart: unquoted empty fields become NULL, quoted ones empty text.
    read_options = {**OPTIONS, "nullValue": "\u0000", "emptyValue": ""}
    df = spark.read.options(**read_options).schema(data_schema).option("basePath", target).csv(target)
    # The folder name carries unit_id; partition inference would make it an int.
    return df.withColumn("unit_id", df["unit_id"].cast("bigint")).select(*READING_COLUMNS)


def files_by_header(spark: SparkSession, paths: str | list[str]) -> dict[str, list[str]]:
    """The .csv files at `paths`, and in the folders below them, by their first line."""
    found = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv").text(paths)
    lines = found.select(
        "value", F.monotonically_increasing_id().alias("place"),
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
    )
    firsts = lines.where("start = 0").groupBy("path").agg(F.min_by("value", "place").alias("header"))
    grouped = firsts.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    return {r.header.lstrip("\ufeff"): [unquote(p) for p in r.paths] for r in grouped.collect()}


def read_landed_text(spark: SparkSession, source: str | list[str], ts_format: str | None = None) -> DataFrame:
    """Landed readings from headed .csv files, with the schema of the landed table and the path of their `file`.

    Columns are found by their names in each file's header; those that a file
    lacks are null, others are left out. A file without `ts` is an error.
    Empty text is null, as is text that is no number in a numeric column, and a
    time that doesn't have the form `ts_format` (ISO 8601 by default). Records
    may span lines, so one file is read by one task.
    """
    options = {k: v for k, v in OPTIONS.items() if not k.startswith("timestamp")} | {"emptyValue": ""}
    if ts_format:
        options["timestampNTZFormat"] = ts_format
    headers = {h: (next(csv.reader([h]), []), paths) for h, paths in files_by_header(spark, source).items()}
    for names, paths in headers.values():
        require_columns(names, ["ts"], paths[0])
    landed = spark.createDataFrame([], LANDED_SCHEMA).withColumn("file", F.lit(""))
    for names, paths in headers.values():
        kinds = {"ts": TimestampNTZType()} if ts_format else {}
        texts = spark.read.options(**options).schema(StructType([StructField(n, kinds.get(n, StringType())) for n in names])).csv(paths)
        columns = [F.col("_metadata.file_path").alias("file")]
        for field in LANDED_SCHEMA:
            if field.name in kinds:
                columns.append(F.col(field.name))
                continue
            text = F.nullif(F.col(field.name), F.lit("")) if field.name in names else F.lit(None).cast("string")
            number = field.name in DOUBLE_READINGS or field.name == TARGET
            columns.append((parse_number_text(text) if number else text.try_cast(field.dataType)).alias(field.name))
        landed = landed.unionByName(texts.select(*columns))
    return landed


LEDGER = "run int, path string, size long, modified timestamp, rows long, changed boolean"


def files_read(spark: SparkSession, target: str) -> DataFrame:
    """The files that `ingest_new_files` has merged into `target`, a row for each time it read one."""
    path = f"{target}/files-read"
    return spark.read.schema(LEDGER).parquet(path) if is_complete(spark, path) else spark.createDataFrame([], LEDGER)


def ingest_new_files(spark: SparkSession, folder: str, target: str, ts_format: str | None = None, at_once: int = 1000) -> DataFrame:
    """Merges readings from .csv files in `folder` into the current readings at `target`, and returns these.

    Only files are read that no earlier run has read with their present size
    and time. All rows are read and checked before any is merged: a time that
    can't be read is an error. Files count as read once their rows are merged,
    so a run that failed is made good by the next; merging twice changes nothing.
    """
    known, table = files_read(spark, target), f"{target}/readings"
    found = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.csv").load(folder)
    found = found.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
    seen = known.select("path").distinct().withColumn("changed", F.lit(True))
    path = scratch_path(spark, "new-files")
    found.join(known, ["path", "size", "modified"], "left_anti").join(seen, "path", "left").fillna(False, ["changed"]).write.parquet(path)
    new, staged = spark.read.parquet(path), scratch_path(spark, "staged")
    paths = (row["path"] for row in new.select("path").toLocalIterator())
    while batch := list(islice(paths, at_once)):
        read_landed_text(spark, [unquote(p) for p in batch], ts_format).write.mode("append").parquet(staged)
    if not new.isEmpty():
        rows = spark.read.parquet(staged)
        if wrong := rows.where("ts is null").select("file").first():
            raise ValueError(f"{wrong['file']} has a time that is missing or isn't written as {ts_format or 'ISO 8601'}")
        upsert_into(spark, clean_readings(rows.drop("file")), table)
        run = (known.agg(F.max("run")).first()[0] or 0) + 1
        counts = rows.groupBy(file_name("file").alias("name")).agg(F.count("*").alias("rows"))
        entries = new.withColumn("name", file_name("path")).join(counts, "name", "left").fillna(0, ["rows"]).withColumn("run", F.lit(run))
        entries.select("run", "path", "size", "modified", "rows", "changed").coalesce(1).write.mode("append").parquet(f"{target}/files-read")
    return read_current(spark, table) if table_exists(spark, table) else spark.createDataFrame([], CLEAN_SCHEMA)


def file_name(path: str) -> Column:
    """A path without its scheme and escapes, as sources write these in different ways."""
    return F.regexp_replace(F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B"))), "^[a-z0-9]+:/*", "/")
