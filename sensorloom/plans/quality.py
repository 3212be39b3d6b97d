"""Data-quality audits of the landed readings.

Each audit is a filter and an aggregate over landed or typed lines.  Counts
per file that need "distinct rows within the file" are computed in two
levels: first per distinct line (collapsing copies map-side), then per file,
so no file's lines are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions import (is_bad_number, is_indoor, is_missing_token, normalise_name,
                                  parse_day_first, parse_decimal, stored_length)
from sensorloom.operators.quantiles import null_safe_join, quantiles_from_counts, value_counts
from sensorloom.plans.readings import TYPED_READINGS_SQL, read_typed_readings
from sensorloom.sources.tables import read_table

LATE_AFTER_HOURS = 48
RAW_COLUMNS = ["id", "room_id", "noted_date", "temp", "out_in"]


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def _micros_between(later, earlier):
    """Microseconds from ``earlier`` to ``later`` (wall-clock times, no zone)."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


# --------------------------------------------------------------------------
# quarantine

def quarantine_flags(raw: DataFrame) -> DataFrame:
    """Every landed line with one boolean per problem."""
    noted_at = parse_day_first("noted_date")
    low = F.lower(F.col("out_in"))
    too_long = ((F.coalesce(stored_length("id") > 100, F.lit(False)))
                | (F.coalesce(stored_length("room_id") > 255, F.lit(False)))
                | (F.coalesce(stored_length("out_in") > 10, F.lit(False))))
    return raw.select(
        "source_file", "landed_at",
        F.col("id").alias("raw_id"), F.col("room_id").alias("raw_room"),
        F.col("noted_date").alias("raw_noted_date"), F.col("temp").alias("raw_temp"),
        F.col("out_in").alias("raw_out_in"),
        (F.col("noted_date").isNotNull() & noted_at.isNull()).alias("bad_date"),
        F.col("noted_date").isNull().alias("missing_date"),
        F.coalesce(is_missing_token("temp"), F.lit(True)).alias("missing_temp"),
        F.coalesce(is_bad_number("temp"), F.lit(False)).alias("bad_temp"),
        F.col("id").isNull().alias("missing_device"),
        F.coalesce(~low.isin("in", "out"), F.lit(True)).alias("bad_out_in"),
        too_long.alias("too_long"),
    )


FLAG_COLUMNS = ["bad_date", "missing_date", "missing_temp", "bad_temp", "missing_device",
                "bad_out_in", "too_long"]


def quarantine(raw: DataFrame) -> DataFrame:
    """Lines with at least one problem, as often as they occur."""
    flagged = quarantine_flags(raw)
    any_flag = F.lit(False)
    for f in FLAG_COLUMNS:
        any_flag = any_flag | F.col(f)
    return flagged.where(any_flag)


def readings_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines that fail validation, with a flag per problem."""
    return quarantine(_raw(spark, base_dir))


def write_quarantine(raw: DataFrame, path: str) -> None:
    """Write the quarantined lines to their own Parquet folder."""
    quarantine(raw).write.mode("append").parquet(path)


_MISSING_TOKENS_SQL = ("('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
                       "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
                       "'nan', 'null')")
_NUMBER_SQL = "regexp_full_match(temp, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
_DATE_OK_SQL = ("(regexp_full_match(noted_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')"
                " AND try_strptime(noted_date, '%d-%m-%Y %H:%M') IS NOT NULL)")

READINGS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT source_file, landed_at, id AS raw_id, room_id AS raw_room, noted_date AS raw_noted_date,
         temp AS raw_temp, out_in AS raw_out_in,
         (noted_date IS NOT NULL AND NOT coalesce({_DATE_OK_SQL}, false)) AS bad_date,
         noted_date IS NULL AS missing_date,
         (temp IS NULL OR temp IN {_MISSING_TOKENS_SQL}) AS missing_temp,
         (temp IS NOT NULL AND temp NOT IN {_MISSING_TOKENS_SQL} AND NOT {_NUMBER_SQL}) AS bad_temp,
         id IS NULL AS missing_device,
         coalesce(lower(out_in) NOT IN ('in', 'out'), true) AS bad_out_in,
         (coalesce(length(rtrim(id, ' ')) > 100, false) OR coalesce(length(rtrim(room_id, ' ')) > 255, false)
          OR coalesce(length(rtrim(out_in, ' ')) > 10, false)) AS too_long
  FROM readings) q
WHERE bad_date OR missing_date OR missing_temp OR bad_temp OR missing_device OR bad_out_in OR too_long
"""


# --------------------------------------------------------------------------
# per-file audit

def file_quality(raw: DataFrame) -> DataFrame:
    """One row per landed file: lines, unreadable dates, missing dates and
    temperatures, non-indoor lines, lines repeated within the file, late lines."""
    late = F.col("landed_at") > F.col("_noted_at") + F.make_dt_interval(F.lit(0), F.lit(LATE_AFTER_HOURS))
    # a column of its own, so that each time text is parsed once for both counts
    per_line = (raw.groupBy(*RAW_COLUMNS, "source_file", "landed_at")
                .agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_noted_at", parse_day_first("noted_date")))
    c = F.col("_copies")

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(0)).cast("long")

    return (per_line.groupBy("source_file")
            .agg(F.min("landed_at").alias("landed_at"),
                 F.sum(c).cast("long").alias("lines"),
                 weighted(F.col("noted_date").isNotNull() & F.col("_noted_at").isNull()).alias("bad_dates"),
                 weighted(F.col("noted_date").isNull()).alias("missing_dates"),
                 weighted(parse_decimal("temp").isNull()).alias("missing_temps"),
                 weighted(~is_indoor("out_in")).alias("not_indoor"),
                 (F.sum(c) - F.count(F.lit(1))).cast("long").alias("repeated"),
                 weighted(late).alias("late")))


def file_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality audit of every landed CSV file."""
    return file_quality(_raw(spark, base_dir))


FILE_QUALITY_SUMMARY_SQL = f"""
WITH t AS (
  SELECT r.*, CASE WHEN regexp_full_match(noted_date, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}')
                   THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS noted_at,
         CASE WHEN {_NUMBER_SQL} THEN CAST(temp AS DOUBLE) END AS tval
  FROM readings r),
d AS (SELECT source_file, count(*) AS distinct_rows FROM
        (SELECT DISTINCT id, room_id, noted_date, temp, out_in, source_file, landed_at FROM readings) x
      GROUP BY source_file)
SELECT t.source_file, min(landed_at) AS landed_at, count(*) AS lines,
       count(CASE WHEN noted_date IS NOT NULL AND noted_at IS NULL THEN 1 END) AS bad_dates,
       count(CASE WHEN noted_date IS NULL THEN 1 END) AS missing_dates,
       count(CASE WHEN tval IS NULL THEN 1 END) AS missing_temps,
       count(CASE WHEN lower(out_in) = 'in' THEN NULL ELSE 1 END) AS not_indoor,
       count(*) - max(d.distinct_rows) AS repeated,
       count(CASE WHEN noted_at IS NOT NULL AND epoch_us(landed_at) - epoch_us(noted_at) > 172800000000
                  THEN 1 END) AS late
FROM t JOIN d ON t.source_file = d.source_file
GROUP BY t.source_file
"""


# --------------------------------------------------------------------------
# late lines and landing delay

def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings that landed more than 48 hours after they were noted."""
    t = read_typed_readings(spark, base_dir).where(F.col("noted_at").isNotNull())
    delay = _micros_between(F.col("landed_at"), F.col("noted_at"))
    return (t.where(delay > LATE_AFTER_HOURS * 3_600_000_000)
            .select("device_id", "location", "noted_at", "landed_at", "source_file",
                    (delay / 3.6e9).alias("delay_hours")))


LATE_READINGS_SQL = f"""
SELECT device_id, location, noted_at, landed_at, source_file,
       (epoch_us(landed_at) - epoch_us(noted_at)) / 3600000000.0 AS delay_hours
FROM ({TYPED_READINGS_SQL}) t
WHERE noted_at IS NOT NULL AND epoch_us(landed_at) - epoch_us(noted_at) > 172800000000
"""


def landing_delay_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median, 95th percentile and maximum of landing delay per noted day.

    Delays are nearly all distinct, so the exact quantiles use the bucketed
    operator rather than ``percentile`` (which would hold a whole day's
    delays in one task)."""
    t = read_typed_readings(spark, base_dir).where(F.col("noted_at").isNotNull())
    delays = t.select("noted_day",
                      (_micros_between(F.col("landed_at"), F.col("noted_at")) / 6e7).alias("delay"))
    pairs = value_counts(delays, "delay", ["noted_day"])
    quant = quantiles_from_counts(pairs, [0.5, 0.95], ["noted_day"], names=["p50", "p95"],
                                  count_col=None)
    c = F.col("_c")
    stats = pairs.groupBy("noted_day").agg(
        F.sum(c).alias("lines"), F.max("_v").alias("max_delay"),
        (F.sum(F.when(F.col("_v") > LATE_AFTER_HOURS * 60, c).otherwise(0)) / F.sum(c))
        .alias("late_share"))
    return null_safe_join(stats, quant, ["noted_day"]).select(
        "noted_day", F.col("lines").cast("long").alias("lines"), "p50", "p95", "max_delay",
        "late_share")


LANDING_DELAY_BY_DAY_SQL = f"""
WITH d AS (SELECT noted_day, (epoch_us(landed_at) - epoch_us(noted_at)) / 60000000.0 AS delay
           FROM ({TYPED_READINGS_SQL}) t WHERE noted_at IS NOT NULL)
SELECT noted_day, count(*) AS lines, quantile_cont(delay, 0.5) AS p50,
       quantile_cont(delay, 0.95) AS p95, max(delay) AS max_delay,
       count(CASE WHEN delay > 2880 THEN 1 END) / count(*) AS late_share
FROM d GROUP BY noted_day
"""


# --------------------------------------------------------------------------
# conflicts and unreadable values

def conflicting_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor minutes reported more than once with different temperatures.

    The few different values of a minute are kept as sets, so every line is shuffled once;
    several distinct counts would shuffle it once for each."""
    t = read_typed_readings(spark, base_dir).where(
        F.col("device_id").isNotNull() & F.col("noted_at").isNotNull() & F.col("temp").isNotNull())
    value = F.when(F.col("temp") == 0, 0.0).otherwise(F.col("temp"))  # a set would tell -0.0 from 0.0
    different = lambda values: F.size(F.collect_set(values)).cast("long")
    return (t.groupBy("device_id", "noted_at")
            .agg(different(value).alias("values"), F.count(F.lit(1)).alias("lines"),
                 F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
                 different(F.col("source_file")).alias("files"))
            .where(F.col("values") >= 2))


CONFLICTING_READINGS_SQL = f"""
SELECT device_id, noted_at, count(DISTINCT temp) AS "values", count(*) AS lines,
       min(temp) AS min_temp, max(temp) AS max_temp, count(DISTINCT source_file) AS files
FROM ({TYPED_READINGS_SQL}) t
WHERE device_id IS NOT NULL AND noted_at IS NOT NULL AND temp IS NOT NULL
GROUP BY device_id, noted_at HAVING count(DISTINCT temp) >= 2
"""


def bad_date_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct unreadable timestamp texts with their line, file and sensor counts."""
    raw = _raw(spark, base_dir)
    bad = raw.where(F.col("noted_date").isNotNull() & parse_day_first("noted_date").isNull())
    return bad.groupBy("noted_date").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("source_file").alias("files"),
        F.countDistinct("id").alias("devices"))


BAD_DATE_TEXTS_SQL = f"""
SELECT noted_date, count(*) AS lines, count(DISTINCT source_file) AS files,
       count(DISTINCT id) AS devices
FROM readings WHERE noted_date IS NOT NULL AND NOT coalesce({_DATE_OK_SQL}, false)
GROUP BY noted_date
"""


def location_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room names written in several ways (case or surrounding spaces).

    Lines are first counted per raw spelling, so the final grouping only sees
    one row per spelling."""
    raw = _raw(spark, base_dir).where(F.col("room_id").isNotNull())
    spellings = raw.groupBy("room_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (spellings.groupBy(normalise_name("room_id").alias("room"))
            .agg(F.array_sort(F.collect_list("room_id")).alias("variants"),
                 F.sum("_lines").cast("long").alias("lines"))
            .where(F.size("variants") >= 2))


LOCATION_VARIANTS_SQL = r"""
SELECT room, list_sort(list(room_id)) AS variants, sum(n)::BIGINT AS lines FROM (
  SELECT lower(regexp_replace(room_id, '^\s+|\s+$', '', 'g')) AS room, room_id, count(*) AS n
  FROM readings WHERE room_id IS NOT NULL GROUP BY room_id) s
GROUP BY room HAVING count(*) >= 2
"""


def temp_token_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature texts that carry no value, with line and file counts."""
    raw = _raw(spark, base_dir)
    return (raw.where(parse_decimal("temp").isNull())
            .groupBy(F.col("temp").alias("raw_temp"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("source_file").alias("files")))


TEMP_TOKEN_SUMMARY_SQL = f"""
SELECT temp AS raw_temp, count(*) AS lines, count(DISTINCT source_file) AS files
FROM readings WHERE NOT coalesce({_NUMBER_SQL}, false) GROUP BY temp
"""


def late_indoor_lines_by_day(spark: SparkSession, base_dir: str,
                             lateness_days: int = 8) -> DataFrame:
    """Indoor lines with a temperature that landed too late to count in their
    day's mean (on or after the day plus ``lateness_days`` at midnight), per
    noted day: the lines, the sensors that sent them and the latest landing.
    The streaming daily means drop exactly these lines."""
    t = read_typed_readings(spark, base_dir).where(
        is_indoor("out_in") & F.col("temp").isNotNull() & F.col("noted_day").isNotNull())
    limit = F.date_add("noted_day", lateness_days).cast("timestamp_ntz")
    return (t.where(F.col("landed_at") >= limit).groupBy("noted_day")
            .agg(F.count(F.lit(1)).alias("late_lines"), F.countDistinct("device_id").alias("devices"),
                 F.max("landed_at").alias("last_landed_at")))


LATE_INDOOR_LINES_BY_DAY_SQL = f"""
SELECT noted_day, count(*) AS late_lines, count(DISTINCT device_id) AS devices,
       max(landed_at) AS last_landed_at
FROM ({TYPED_READINGS_SQL}) t
WHERE lower(out_in) = 'in' AND temp IS NOT NULL AND noted_day IS NOT NULL
  AND landed_at >= CAST(noted_day + INTERVAL 8 DAY AS TIMESTAMP)
GROUP BY noted_day
"""
