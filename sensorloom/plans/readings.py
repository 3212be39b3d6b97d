"""Sensor readings: typing, cleaning, trimming, daily means and ranked days.

The cleaning rule: keep indoor lines (``out_in`` lower-cased is exactly
'in'), compute one exact 5th/95th percentile band over their temperatures
(lines with an unreadable time still count), keep the lines inside the band,
then average per calendar day.  Days are ranked by mean, the earlier date
winning ties.

Each job has a DataFrame-to-DataFrame core and a ``(spark, base_dir)`` entry
that reads the ``readings`` table under ``base_dir``.  The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions import is_indoor
from sensorloom.operators.quantiles import (exact_quantiles, null_safe_join,
                                            quantiles_from_counts, value_counts)
from sensorloom.operators.ranking import top_k, top_k_per_group
from sensorloom.operators.trimming import percentile_trim
from sensorloom.sources.readings import typed_readings
from sensorloom.sources.tables import read_table

TRIM_LOW, TRIM_HIGH = 0.05, 0.95
TOP_DAYS = 5

# Column limits of the cleaned-readings table (VARCHAR lengths).
CLEAN_LENGTH_LIMITS = {"device_id": 100, "location": 255, "out_in": 10}


def read_typed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of the ``readings`` table under ``base_dir``."""
    return typed_readings(read_table(spark, base_dir, "readings"))


# --------------------------------------------------------------------------
# typing

def load_readings_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings: one row per landed line, values parsed, nothing dropped."""
    return read_typed_readings(spark, base_dir)


TYPED_READINGS_SQL = """
SELECT id AS device_id, room_id AS location, noted_at, CAST(noted_at AS DATE) AS noted_day,
       temp, out_in, source_file, landed_at
FROM (
  SELECT id, room_id, out_in, source_file, landed_at,
         CASE WHEN regexp_full_match(noted_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS noted_at,
         CASE WHEN regexp_full_match(temp, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(temp AS DOUBLE) END AS temp
  FROM readings
) r
"""

LOAD_READINGS_CSV_SQL = TYPED_READINGS_SQL

_INDOOR_SQL = f"SELECT * FROM ({TYPED_READINGS_SQL}) t WHERE lower(out_in) = 'in'"


# --------------------------------------------------------------------------
# cleaning

def clean_indoor(typed: DataFrame, low: float = TRIM_LOW, high: float = TRIM_HIGH,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Indoor typed readings inside the exact ``[low, high]`` percentile band
    of all indoor temperatures; bounds inclusive and unrounded.  ``carry``
    names extra typed columns to keep."""
    kept = percentile_trim(typed.where(is_indoor("out_in")), "temp", low, high)
    return kept.select("device_id", "temp", F.col("noted_day").alias("noted_date"),
                       "location", "out_in", *carry)


def clean_indoor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows a refresh loads as cleaned readings."""
    return clean_indoor(read_typed_readings(spark, base_dir))


CLEAN_INDOOR_READINGS_SQL = f"""
WITH indoor AS ({_INDOOR_SQL}),
band AS (SELECT quantile_cont(temp, 0.05) AS lo, quantile_cont(temp, 0.95) AS hi FROM indoor)
SELECT device_id, temp, noted_day AS noted_date, location, out_in
FROM indoor, band WHERE temp BETWEEN lo AND hi
"""


# --------------------------------------------------------------------------
# daily means and ranked days

def daily_mean(df: DataFrame, date_col: str, value_col: str, out_col: str = "avg_temp") -> DataFrame:
    """Mean of ``value_col`` per non-null ``date_col``; rows with a NULL day
    form no group."""
    return (df.where(F.col(date_col).isNotNull())
            .groupBy(date_col).agg(F.avg(value_col).alias(out_col)))


def daily_means(clean: DataFrame) -> DataFrame:
    """Mean temperature per non-null calendar day."""
    return daily_mean(clean, "noted_date", "temp")


def hottest(days: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    return top_k(days, [F.col("avg_temp").desc_nulls_last(), F.col("noted_date").asc()], k) \
        .select("rank", "noted_date", "avg_temp")


def coldest(days: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    return top_k(days, [F.col("avg_temp").asc_nulls_last(), F.col("noted_date").asc()], k) \
        .select("rank", "noted_date", "avg_temp")


def hottest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five days with the highest mean cleaned indoor temperature."""
    return hottest(daily_means(clean_indoor_readings(spark, base_dir)))


def coldest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five days with the lowest mean cleaned indoor temperature."""
    return coldest(daily_means(clean_indoor_readings(spark, base_dir)))


_DAILY_SQL = f"""
WITH clean AS ({CLEAN_INDOOR_READINGS_SQL}),
days AS (SELECT noted_date, avg(temp) AS avg_temp FROM clean
         WHERE noted_date IS NOT NULL GROUP BY noted_date)
"""

HOTTEST_DAYS_SQL = _DAILY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_temp DESC, noted_date) AS INTEGER) AS rank,
       noted_date, avg_temp
FROM days ORDER BY avg_temp DESC, noted_date LIMIT 5
"""

COLDEST_DAYS_SQL = _DAILY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_temp, noted_date) AS INTEGER) AS rank,
       noted_date, avg_temp
FROM days ORDER BY avg_temp, noted_date LIMIT 5
"""


# --------------------------------------------------------------------------
# per room

def daily_means_by_location(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("noted_date").isNotNull())
            .groupBy("location", "noted_date")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"),
                 F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp")))


def daily_mean_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, count and range of cleaned indoor temperature per room and day."""
    return daily_means_by_location(clean_indoor_readings(spark, base_dir))


DAILY_MEAN_BY_LOCATION_SQL = f"""
WITH clean AS ({CLEAN_INDOOR_READINGS_SQL})
SELECT location, noted_date, count(*) AS readings, avg(temp) AS avg_temp,
       min(temp) AS min_temp, max(temp) AS max_temp
FROM clean WHERE noted_date IS NOT NULL GROUP BY location, noted_date
"""


def hottest_days_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five hottest days of every room (per-room daily table, bounded by days)."""
    days = daily_mean_by_location(spark, base_dir)
    return top_k_per_group(days, ["location"], [F.col("avg_temp").desc(), F.col("noted_date")],
                           TOP_DAYS).select("location", "rank", "noted_date", "avg_temp")


def coldest_days_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five coldest days of every room."""
    days = daily_mean_by_location(spark, base_dir)
    return top_k_per_group(days, ["location"], [F.col("avg_temp").asc(), F.col("noted_date")],
                           TOP_DAYS).select("location", "rank", "noted_date", "avg_temp")


_RANKED_BY_LOCATION_SQL = """
WITH days AS ({daily})
SELECT location, rank, noted_date, avg_temp FROM (
  SELECT location, noted_date, avg_temp,
         CAST(row_number() OVER (PARTITION BY location ORDER BY avg_temp {direction}, noted_date)
              AS INTEGER) AS rank
  FROM days) r
WHERE rank <= 5
"""

HOTTEST_DAYS_BY_LOCATION_SQL = _RANKED_BY_LOCATION_SQL.format(
    daily=DAILY_MEAN_BY_LOCATION_SQL, direction="DESC")
COLDEST_DAYS_BY_LOCATION_SQL = _RANKED_BY_LOCATION_SQL.format(
    daily=DAILY_MEAN_BY_LOCATION_SQL, direction="ASC")


# --------------------------------------------------------------------------
# quantiles per room

QUANTILE_PROBS = (0.05, 0.25, 0.5, 0.75, 0.95)


def exact_quantiles_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated temperature quantiles per room over typed readings."""
    typed = read_typed_readings(spark, base_dir)
    return exact_quantiles(typed, "temp", QUANTILE_PROBS, ["location"],
                           names=["q05", "q25", "q50", "q75", "q95"])


EXACT_QUANTILES_BY_LOCATION_SQL = f"""
SELECT location, count(temp) AS n_values,
       quantile_cont(temp, 0.05) AS q05, quantile_cont(temp, 0.25) AS q25,
       quantile_cont(temp, 0.5) AS q50, quantile_cont(temp, 0.75) AS q75,
       quantile_cont(temp, 0.95) AS q95
FROM ({TYPED_READINGS_SQL}) t WHERE temp IS NOT NULL GROUP BY location
"""


def approx_quantiles_by_location(spark: SparkSession, base_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per room.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error
    is at most ``1/accuracy`` (0.01% by default), well inside one percent; the
    count is exact.  Memory per group is bounded whatever the group's size.
    """
    typed = read_typed_readings(spark, base_dir).where(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.05, 0.5, 0.95], accuracy)
    return (typed.groupBy("location")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("location", "n_values", F.col("_q")[0].alias("q05"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q95")))


def percentile_trim_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each room's own 5th-95th percentile band and how many indoor rows it keeps.

    Kept rows are counted from the per-(room, temperature) counts the band is
    computed from, so the band never joins back to the raw rows: the join is
    one row per distinct temperature of a room, however hot the room."""
    indoor = read_typed_readings(spark, base_dir).where(is_indoor("out_in")) \
        .select("location", "temp")
    pairs = value_counts(indoor, "temp", ["location"])
    band = quantiles_from_counts(pairs, [TRIM_LOW, TRIM_HIGH], ["location"],
                                 names=["lo", "hi"], count_col=None)
    kept = (null_safe_join(pairs, band, ["location"])
            .where(F.col("_v").between(F.col("lo"), F.col("hi")))
            .groupBy("location").agg(F.sum("_c").alias("kept_rows")))
    rows = indoor.groupBy("location").agg(F.count(F.lit(1)).alias("indoor_rows"))
    out = null_safe_join(null_safe_join(band, rows, ["location"]), kept, ["location"], "left")
    return out.select("location", "lo", "hi", "indoor_rows",
                      F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"))


PERCENTILE_TRIM_BY_LOCATION_SQL = f"""
WITH indoor AS ({_INDOOR_SQL}),
band AS (SELECT location, quantile_cont(temp, 0.05) AS lo, quantile_cont(temp, 0.95) AS hi
         FROM indoor WHERE temp IS NOT NULL GROUP BY location)
SELECT b.location, b.lo, b.hi, count(*) AS indoor_rows,
       count(CASE WHEN i.temp BETWEEN b.lo AND b.hi THEN 1 END) AS kept_rows
FROM band b JOIN indoor i ON i.location IS NOT DISTINCT FROM b.location
GROUP BY b.location, b.lo, b.hi
"""


# --------------------------------------------------------------------------
# repeated lines

def dedupe(raw: DataFrame) -> DataFrame:
    """One row per distinct raw line (five values, NULL equal to NULL), with
    its number of copies and the earliest landing (smallest file on ties).

    One hash aggregate: partial aggregation collapses copies on the map side,
    and ``min(struct(landed_at, source_file))`` picks the first landing.
    """
    first = F.min(F.struct("landed_at", "source_file"))
    return (raw.groupBy("id", "room_id", "noted_date", "temp", "out_in")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
            .select(F.col("id").alias("raw_id"), F.col("room_id").alias("raw_room"),
                    F.col("noted_date").alias("raw_noted_date"), F.col("temp").alias("raw_temp"),
                    F.col("out_in").alias("raw_out_in"), "copies",
                    F.col("_first.landed_at").alias("first_landed_at"),
                    F.col("_first.source_file").alias("first_file")))


def dedupe_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct landed line, removing re-sent and doubled lines."""
    return dedupe(read_table(spark, base_dir, "readings"))


DEDUPE_READINGS_SQL = """
SELECT id AS raw_id, room_id AS raw_room, noted_date AS raw_noted_date, temp AS raw_temp,
       out_in AS raw_out_in, count(*) AS copies, min(landed_at) AS first_landed_at,
       min({'l': landed_at, 'f': source_file}).f AS first_file
FROM readings GROUP BY id, room_id, noted_date, temp, out_in
"""
