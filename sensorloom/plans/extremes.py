"""The cleaned, hottest and coldest tables, kept up to date from new files only.

The temperature band moves with every batch of files, so readings of earlier batches
enter and leave the cleaned table.  To follow it without reading old files again, each run
stores its batch's indoor readings, sorted by temperature, and adds them to a small table of
counts per day and temperature.  From the counts follow the exact band, the daily means and how
many readings enter or leave.  The cleaned table is all stored readings inside the current
band: no run rewrites it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorloom.functions import is_indoor
from sensorloom.operators.loading import full_refresh, length_violation, read_appended, read_refreshed, stage, unique_run_folder
from sensorloom.operators.quantiles import quantiles_from_counts
from sensorloom.plans.readings import CLEAN_LENGTH_LIMITS, TRIM_HIGH, TRIM_LOW, TYPED_READINGS_SQL, coldest, hottest
from sensorloom.session import scratch_path
from sensorloom.sources.readings import typed_readings
from sensorloom.sources.tables import read_table

INDOOR_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("temp", T.DoubleType()), T.StructField("noted_date", T.DateType()),
    T.StructField("location", T.StringType()), T.StructField("out_in", T.StringType()), T.StructField("fits", T.BooleanType())])
COUNTS_SCHEMA = T.StructType([
    T.StructField("noted_date", T.DateType()), T.StructField("temp", T.DoubleType()), T.StructField("fits", T.BooleanType()),
    T.StructField("readings", T.LongType())])
BAND_SCHEMA = T.StructType([T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])
FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("lines", T.LongType())])
REPORT_SCHEMA = T.StructType([
    T.StructField("batch", T.DateType()), T.StructField("new_lines", T.LongType()), *BAND_SCHEMA.fields,
    *(T.StructField(name, T.LongType()) for name in ("from_new", "entered", "dropped", "rows_after"))])


def _group(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/extremes"


def _band(spark: SparkSession, warehouse: str) -> tuple[float | None, float | None]:
    row = read_refreshed(spark, _group(warehouse), "band", BAND_SCHEMA).first()
    return tuple(row) if row else (None, None)


def _inside(band: tuple[float | None, float | None]) -> F.Column:
    return F.lit(False) if band[0] is None else F.col("temp").between(*band)


def cleaned_readings(spark: SparkSession, warehouse: str, rejected: bool = False) -> DataFrame:
    """The cleaned table as of the last run, or the rows left out of it because a value is too long."""
    rows = read_appended(spark, _group(warehouse), "readings", INDOOR_SCHEMA).where(_inside(_band(spark, warehouse)))
    return rows.where(F.col("fits") != F.lit(rejected)).drop("fits")


def ranked_days(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """``hottest_days`` or ``coldest_days`` as of the last run."""
    return read_refreshed(spark, _group(warehouse), table)


def run_extremes_refresh(raw: DataFrame, warehouse: str) -> dict | None:
    """Take a batch of newly landed lines into the tables; files taken before are passed over.

    Everything a run writes is committed by one marker, so the three tables change together and a
    stopped run leaves no trace.  Returns ``new_lines``, the band (``lo``, ``hi``) and the cleaned rows that
    are ``from_new`` lines, ``entered`` or were ``dropped`` as the band moved, and ``rows_after``; or None
    when no file was new.
    """
    spark, group = raw.sparkSession, _group(warehouse)
    run, before = unique_run_folder(warehouse, "extremes"), _band(spark, warehouse)
    new = raw.join(read_appended(spark, group, "files", FILES_SCHEMA).select("source_file"), "source_file", "left_anti")
    lines = stage(typed_readings(new), f"{run}/lines")
    new_lines = lines.count()
    if not new_lines:
        return None
    indoor = (lines.where(is_indoor("out_in") & F.col("temp").isNotNull())
              .select("device_id", "temp", F.col("noted_day").alias("noted_date"), "location", "out_in", (~length_violation(CLEAN_LENGTH_LIMITS)).alias("fits")))
    key = ["noted_date", "temp", "fits"]
    own = indoor.groupBy(*key).agg(F.count(F.lit(1)).alias("readings")).withColumn("own", F.col("readings"))
    held = read_refreshed(spark, group, "counts", COUNTS_SCHEMA).withColumn("own", F.lit(0).cast("long"))
    counts = stage(held.unionByName(own).groupBy(*key).agg(F.sum("readings").alias("readings"), F.sum("own").alias("own")), f"{run}/counts")

    by_value = counts.groupBy(F.col("temp").alias("_v")).agg(F.sum("readings").alias("_c"))
    found = quantiles_from_counts(by_value, [TRIM_LOW, TRIM_HIGH], names=["lo", "hi"], count_col=None).first()
    band = tuple(found) if found else (None, None)
    now, earlier, old = _inside(band), _inside(before), F.col("readings") - F.col("own")
    total = lambda rows, condition: F.coalesce(F.sum(F.when(condition, rows)), F.lit(0))
    moved = counts.where("fits").agg(
        total(F.col("own"), now).alias("from_new"), total(old, now & ~earlier).alias("entered"),
        total(old, earlier & ~now).alias("dropped"), total(F.col("readings"), now).alias("rows_after")).first()
    days = (counts.where(now & F.col("noted_date").isNotNull()).groupBy("noted_date")
            .agg((F.sum(F.col("temp") * F.col("readings")) / F.sum("readings")).alias("avg_temp")))
    full_refresh(spark, group, {
        "readings": indoor.sortWithinPartitions("temp"), "counts": counts.drop("own"), "band": spark.createDataFrame([band], BAND_SCHEMA),
        "hottest_days": hottest(days), "coldest_days": coldest(days), "files": lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))})
    return {"new_lines": new_lines, "lo": band[0], "hi": band[1], **moved.asDict()}


def extremes_refresh_from_new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the tables once for the files of each calendar month, in order, and report each run."""
    readings, warehouse = read_table(spark, base_dir, "readings"), scratch_path(spark, "warehouse")
    month = F.trunc("landed_at", "month")
    runs = []
    for batch in sorted(row[0] for row in readings.select(month).distinct().collect()):
        in_month = (F.col("landed_at") >= F.lit(batch)) & (F.col("landed_at") < F.add_months(F.lit(batch), 1))
        runs.append({"batch": batch, **run_extremes_refresh(readings.where(in_month), warehouse)})
    return spark.createDataFrame(runs, REPORT_SCHEMA)


_FITS = " AND ".join(f"coalesce(length(rtrim({name}, ' ')) <= {n}, true)" for name, n in CLEAN_LENGTH_LIMITS.items())
EXTREMES_REFRESH_FROM_NEW_FILES_SQL = f"""
WITH lines AS (SELECT *, CAST(date_trunc('month', landed_at) AS DATE) AS month FROM ({TYPED_READINGS_SQL}) t),
batches AS (SELECT month AS batch, count(*) AS new_lines FROM lines GROUP BY month),
indoor AS (SELECT * FROM lines WHERE lower(out_in) = 'in' AND temp IS NOT NULL),
bands AS (
  SELECT batch, new_lines, quantile_cont(temp, 0.05) AS lo, quantile_cont(temp, 0.95) AS hi
  FROM batches LEFT JOIN indoor ON month <= batch GROUP BY batch, new_lines),
moves AS (SELECT *, lag(lo) OVER (ORDER BY batch) AS old_lo, lag(hi) OVER (ORDER BY batch) AS old_hi FROM bands),
held AS (
  SELECT m.*, month = batch AS own, coalesce(temp BETWEEN lo AND hi, false) AS is_in,
         coalesce(temp BETWEEN old_lo AND old_hi, false) AS was_in
  FROM moves m LEFT JOIN (SELECT * FROM indoor WHERE {_FITS}) i ON month <= batch)
SELECT batch, new_lines, lo, hi, count(*) FILTER (own AND is_in) AS from_new, count(*) FILTER (NOT own AND is_in AND NOT was_in) AS entered,
       count(*) FILTER (NOT own AND was_in AND NOT is_in) AS dropped, count(*) FILTER (is_in) AS rows_after
FROM held GROUP BY batch, new_lines, lo, hi
"""
