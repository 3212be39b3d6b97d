"""Backfill: newly landed files into a table of distinct readings by day.

Files bring lines of many days: late ones, and lines that were sent before.  A run
rewrites only the days that its files have lines for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorloom.functions import parse_day_first, wall_clock
from sensorloom.operators.day_table import commit_days, folder_of_day, next_version, read_days, write_days
from sensorloom.operators.loading import committed, stage, unique_run_folder
from sensorloom.plans.calendar import INCREMENTAL_LOADED_BEFORE
from sensorloom.plans.readings import TYPED_READINGS_SQL
from sensorloom.session import scratch_path
from sensorloom.sources.tables import read_table

#: The values that make a reading; two lines that agree in all of them are one reading.
READING_VALUES = ["id", "room_id", "noted_date", "temp", "out_in"]
DISTINCT_READINGS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in READING_VALUES]
    + [T.StructField("first_landed_at", T.TimestampNTZType()), T.StructField("first_file", T.StringType()),
       T.StructField("added_by", T.StringType()), T.StructField("noted_day", T.DateType())])


def distinct_readings(spark: SparkSession, table: str) -> DataFrame:
    """The table's readings, each once, with the file that first brought it and the version that added it."""
    return read_days(spark, table, DISTINCT_READINGS_SCHEMA, "noted_day")


def run_backfill(raw: DataFrame, table: str) -> DataFrame:
    """Bring the lines of all files that no earlier run has taken into the table.

    Returns, per day with new lines, ``noted_day``, ``new_lines``, ``added_readings`` (new to the table) and
    ``readings_after``; lines without a readable time share a null day.  The files taken are recorded with
    the version that took them, so a run that stops at any write is as if it had not begun, and a repeated
    run finds no new files and changes nothing.
    """
    spark, table = raw.sparkSession, table.rstrip("/")
    run, version = unique_run_folder(table, "backfill"), next_version(spark, table)
    taken = [f"{table}/files/{name}" for name in committed(spark, f"{table}/commits")]
    if taken:
        raw = raw.join(spark.read.parquet(*taken), "source_file", "left_anti")
    lines = stage(raw.select(*READING_VALUES, F.col("landed_at").alias("first_landed_at"), F.col("source_file").alias("first_file"),
                             F.to_date(parse_day_first("noted_date")).alias("noted_day")), f"{run}/lines")
    new_lines = lines.groupBy("noted_day").agg(F.count(F.lit(1)).alias("new_lines"))
    days = {row.day for row in new_lines.select(folder_of_day(F.col("noted_day")).alias("day")).collect()}  # one per calendar day
    if days:
        held = read_days(spark, table, DISTINCT_READINGS_SCHEMA, "noted_day", days)
        # Versions sort by age, so the least one of a reading is the one that brought it.
        merged = (held.unionByName(lines.withColumn("added_by", F.lit(version))).groupBy(*READING_VALUES, "noted_day")
                  .agg(F.min(F.struct("first_landed_at", "first_file")).alias("first"), F.min("added_by").alias("added_by"))
                  .select(*READING_VALUES, "first.*", "added_by", "noted_day"))
        write_days(merged, table, "noted_day", version)
        lines.select(F.col("first_file").alias("source_file")).distinct().write.parquet(f"{table}/files/{version}")
        commit_days(spark, table, version, days)
    after = (read_days(spark, table, DISTINCT_READINGS_SCHEMA, "noted_day", days).groupBy("noted_day")
             .agg(F.count_if(F.col("added_by") == version).alias("added_readings"), F.count(F.lit(1)).alias("readings_after")))
    return (new_lines.join(after.withColumnRenamed("noted_day", "day"), F.col("noted_day").eqNullSafe(F.col("day")))
            .select("noted_day", "new_lines", "added_readings", "readings_after"))


def backfill_late_files(spark: SparkSession, base_dir: str, landed_from: dt.datetime = INCREMENTAL_LOADED_BEFORE) -> DataFrame:
    """Take the files that landed from a time on into a table that holds all earlier ones."""
    readings, table = read_table(spark, base_dir, "readings"), scratch_path(spark, "distinct-readings")
    run_backfill(readings.where(F.col("landed_at") < wall_clock(landed_from)), table)
    return run_backfill(readings, table)


BACKFILL_LATE_FILES_SQL = f"""
WITH lines AS (
  SELECT r.*, t.noted_day, r.landed_at >= TIMESTAMP '2026-09-01 00:00:00' AS is_new
  FROM (SELECT *, row_number() OVER () AS n FROM readings) r
  JOIN (SELECT noted_day, row_number() OVER () AS n FROM ({TYPED_READINGS_SQL})) t USING (n)),
distinct_lines AS (
  SELECT noted_day, bool_and(is_new) AS added FROM lines GROUP BY id, room_id, noted_date, temp, out_in, noted_day),
per_day AS (SELECT noted_day, count(*) FILTER (added) AS added_readings, count(*) AS readings_after FROM distinct_lines GROUP BY noted_day)
SELECT l.noted_day, l.new_lines, d.added_readings, d.readings_after
FROM (SELECT noted_day, count(*) AS new_lines FROM lines WHERE is_new GROUP BY noted_day) l
JOIN per_day d ON l.noted_day IS NOT DISTINCT FROM d.noted_day
"""
