"""Time-series and sensor-activity analytics over typed readings.

Windows here always run over pre-aggregated tables (one row per room and
day, or per sensor and day), whose partitions are bounded by the number of
calendar days, never over a sensor's raw lines: one hot sensor sends a tenth
of all lines, and a window over its raw rows would put them in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions import normalise_name, side_of
from sensorloom.plans.calendar import PERIOD_END, PERIOD_START, RECENT_DAYS, RUN_DATE
from sensorloom.plans.readings import (CLEAN_INDOOR_READINGS_SQL, DAILY_MEAN_BY_LOCATION_SQL,
                                       TYPED_READINGS_SQL, clean_indoor_readings,
                                       daily_mean_by_location, read_typed_readings)

ANOMALY_SIGMAS = 3.0


def _side_sql() -> str:
    return "CASE WHEN lower(out_in) = 'in' THEN 'in' WHEN lower(out_in) = 'out' THEN 'out' ELSE 'other' END"


# --------------------------------------------------------------------------
# summaries

def monthly_summary_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly temperature summary per room and indoor/outdoor side."""
    t = read_typed_readings(spark, base_dir).where(
        F.col("noted_day").isNotNull() & F.col("temp").isNotNull())
    return (t.groupBy("location", F.trunc("noted_day", "month").alias("month"),
                      side_of("out_in").alias("side"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("mean_temp"),
                 F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
                 F.countDistinct("device_id").alias("devices"),
                 F.countDistinct("noted_day").alias("days")))


MONTHLY_SUMMARY_BY_LOCATION_SQL = f"""
SELECT location, CAST(date_trunc('month', noted_day) AS DATE) AS month, {_side_sql()} AS side,
       count(*) AS readings, avg(temp) AS mean_temp, min(temp) AS min_temp, max(temp) AS max_temp,
       count(DISTINCT device_id) AS devices, count(DISTINCT noted_day) AS days
FROM ({TYPED_READINGS_SQL}) t WHERE noted_day IS NOT NULL AND temp IS NOT NULL
GROUP BY location, CAST(date_trunc('month', noted_day) AS DATE), {_side_sql()}
"""


def indoor_outdoor_daily_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily indoor-minus-outdoor mean temperature per room."""
    t = read_typed_readings(spark, base_dir).where(
        F.col("noted_day").isNotNull() & F.col("temp").isNotNull())
    side = side_of("out_in")
    daily = (t.groupBy("location", "noted_day")
             .agg(F.avg(F.when(side == "in", F.col("temp"))).alias("in_mean"),
                  F.avg(F.when(side == "out", F.col("temp"))).alias("out_mean"),
                  F.count(F.when(side == "in", 1)).alias("in_readings"),
                  F.count(F.when(side == "out", 1)).alias("out_readings")))
    return (daily.where((F.col("in_readings") > 0) & (F.col("out_readings") > 0))
            .select("location", "noted_day", "in_mean", "out_mean",
                    (F.col("in_mean") - F.col("out_mean")).alias("gap"),
                    "in_readings", "out_readings"))


INDOOR_OUTDOOR_DAILY_GAP_SQL = f"""
SELECT location, noted_day, in_mean, out_mean, in_mean - out_mean AS gap, in_readings, out_readings
FROM (SELECT location, noted_day,
             avg(CASE WHEN lower(out_in) = 'in' THEN temp END) AS in_mean,
             avg(CASE WHEN lower(out_in) = 'out' THEN temp END) AS out_mean,
             count(CASE WHEN lower(out_in) = 'in' THEN 1 END) AS in_readings,
             count(CASE WHEN lower(out_in) = 'out' THEN 1 END) AS out_readings
      FROM ({TYPED_READINGS_SQL}) t WHERE noted_day IS NOT NULL AND temp IS NOT NULL
      GROUP BY location, noted_day) d
WHERE in_readings > 0 AND out_readings > 0
"""


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature by hour of day per room and side."""
    t = read_typed_readings(spark, base_dir).where(
        F.col("noted_at").isNotNull() & F.col("temp").isNotNull())
    return (t.groupBy("location", side_of("out_in").alias("side"),
                      F.hour("noted_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("mean_temp")))


HOURLY_PROFILE_SQL = f"""
SELECT location, {_side_sql()} AS side, CAST(hour(noted_at) AS INTEGER) AS hour,
       count(*) AS readings, avg(temp) AS mean_temp
FROM ({TYPED_READINGS_SQL}) t WHERE noted_at IS NOT NULL AND temp IS NOT NULL
GROUP BY location, {_side_sql()}, CAST(hour(noted_at) AS INTEGER)
"""


# --------------------------------------------------------------------------
# sensors

def device_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, valid readings, first and last reading, active days, rooms and
    files of every sensor."""
    t = read_typed_readings(spark, base_dir).where(F.col("device_id").isNotNull())
    return t.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("noted_at").isNotNull() & F.col("temp").isNotNull(), 1)).alias("valid"),
        F.min("noted_at").alias("first_noted_at"), F.max("noted_at").alias("last_noted_at"),
        F.countDistinct("noted_day").alias("days"), F.countDistinct("location").alias("locations"),
        F.countDistinct("source_file").alias("files"))


DEVICE_ACTIVITY_SQL = f"""
SELECT device_id, count(*) AS lines,
       count(CASE WHEN noted_at IS NOT NULL AND temp IS NOT NULL THEN 1 END) AS valid,
       min(noted_at) AS first_noted_at, max(noted_at) AS last_noted_at,
       count(DISTINCT noted_day) AS days, count(DISTINCT location) AS locations,
       count(DISTINCT source_file) AS files
FROM ({TYPED_READINGS_SQL}) t WHERE device_id IS NOT NULL GROUP BY device_id
"""


def room_moves(typed: DataFrame) -> DataFrame:
    """Moves of sensors between rooms, in time order (ties by room).

    Each sensor's timeline is cut into clock hours.  One window per
    sensor-hour finds the moves inside it and marks its first and last rows;
    a second window runs only over those marked rows (a few per sensor-hour)
    and compares each hour's first room with the previous active hour's last
    room.  No task ever holds more than one sensor-hour of lines, and the
    full rows are shuffled and sorted once.  Repeated lines follow each other
    in this order and never differ in room, so they need no de-duplication.
    """
    rows = (typed.where(F.col("device_id").isNotNull() & F.col("noted_at").isNotNull()
                        & F.col("location").isNotNull())
            .select("device_id", "noted_at", F.date_trunc("hour", "noted_at").alias("_hour"),
                    normalise_name("location").alias("room")))
    in_hour = Window.partitionBy("device_id", "_hour").orderBy("noted_at", "room")
    prev = F.lag("room").over(in_hour)
    marked = rows.select(
        "device_id", "noted_at", "_hour", "room", prev.alias("_prev"),
        F.lag("room").over(in_hour).isNull().alias("_first"),
        F.lead("room").over(in_hour).isNull().alias("_last"))
    kept = marked.where(F.col("_first") | F.col("_last")
                        | (F.col("_prev").isNotNull() & (F.col("_prev") != F.col("room"))))
    by_sensor = (Window.partitionBy("device_id").orderBy("_hour", "noted_at", "room", "_last")
                 .rowsBetween(Window.unboundedPreceding, -1))
    before = F.last(F.when(F.col("_last"), F.col("room")), ignorenulls=True).over(by_sensor)
    from_room = F.when(F.col("_first"), before).otherwise(F.col("_prev"))
    moves = kept.select("device_id", F.col("noted_at").alias("moved_at"),
                        from_room.alias("from_room"), F.col("room").alias("to_room"))
    return moves.where(F.col("from_room").isNotNull() & (F.col("from_room") != F.col("to_room")))


def device_room_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detect when sensors move to another room."""
    return room_moves(read_typed_readings(spark, base_dir))


DEVICE_ROOM_MOVES_SQL = rf"""
WITH r AS (SELECT DISTINCT device_id, noted_at,
                  lower(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS room
           FROM ({TYPED_READINGS_SQL}) t
           WHERE device_id IS NOT NULL AND noted_at IS NOT NULL AND location IS NOT NULL),
o AS (SELECT device_id, noted_at, room,
             lag(room) OVER (PARTITION BY device_id ORDER BY noted_at, room) AS prev
      FROM r)
SELECT device_id, noted_at AS moved_at, prev AS from_room, room AS to_room
FROM o WHERE prev IS NOT NULL AND prev <> room
"""


def stale_devices(spark: SparkSession, base_dir: str, as_of: dt.date = RUN_DATE,
                  days: int = RECENT_DAYS) -> DataFrame:
    """Sensors with no reading in the ``days`` days before ``as_of``."""
    t = read_typed_readings(spark, base_dir).where(F.col("device_id").isNotNull())
    run = F.lit(as_of).cast("date")
    per = t.groupBy("device_id").agg(
        F.max(F.when(F.col("noted_day") <= run, F.col("noted_day"))).alias("last_day"),
        F.count(F.lit(1)).alias("lines"))
    return (per.where(F.col("last_day").isNull() | (F.col("last_day") < F.date_sub(run, days)))
            .select("device_id", "last_day",
                    F.datediff(run, F.col("last_day")).cast("int").alias("days_silent"), "lines"))


STALE_DEVICES_SQL = f"""
SELECT device_id, last_day, CAST(DATE '2026-11-30' - last_day AS INTEGER) AS days_silent, lines
FROM (SELECT device_id, max(CASE WHEN noted_day <= DATE '2026-11-30' THEN noted_day END) AS last_day,
             count(*) AS lines
      FROM ({TYPED_READINGS_SQL}) t WHERE device_id IS NOT NULL GROUP BY device_id) d
WHERE last_day IS NULL OR last_day < DATE '2026-11-23'
"""


def temperature_anomalies(spark: SparkSession, base_dir: str,
                          sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from
    their sensor's mean.

    Only sensors whose lowest or highest reading is that far off are joined back,
    one row each and broadcast, so the readings of a busy sensor are neither
    shuffled nor sorted in one task."""
    t = read_typed_readings(spark, base_dir).where(
        F.col("device_id").isNotNull() & F.col("temp").isNotNull())
    stats = t.groupBy("device_id").agg(F.avg("temp").alias("mu"),
                                       F.stddev_pop("temp").alias("sigma"),
                                       F.min("temp").alias("_lowest"), F.max("temp").alias("_highest"))
    far_off = lambda temp: F.abs(F.col(temp) - F.col("mu")) > sigmas * F.col("sigma")
    stats = stats.where((F.col("sigma") > 0) & (far_off("_lowest") | far_off("_highest")))
    return (t.join(F.broadcast(stats), "device_id").where(far_off("temp"))
            .select("device_id", "noted_at", "temp", "mu", "sigma",
                    ((F.col("temp") - F.col("mu")) / F.col("sigma")).alias("z"), "source_file"))


TEMPERATURE_ANOMALIES_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_READINGS_SQL}) x WHERE device_id IS NOT NULL AND temp IS NOT NULL),
s AS (SELECT device_id, avg(temp) AS mu, stddev_pop(temp) AS sigma FROM t GROUP BY device_id)
SELECT t.device_id, t.noted_at, t.temp, s.mu, s.sigma, (t.temp - s.mu) / s.sigma AS z, t.source_file
FROM t JOIN s ON t.device_id = s.device_id
WHERE s.sigma > 0 AND abs(t.temp - s.mu) > 3 * s.sigma
"""


# --------------------------------------------------------------------------
# calendars and rolling windows

def daily_counts_with_gaps(spark: SparkSession, base_dir: str,
                           start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Readings per room for every day of the period, zero where none.

    Each room's calendar is generated with ``explode(sequence(start, end))``
    (no cross join), then the day counts join on (room, day)."""
    t = read_typed_readings(spark, base_dir).where(F.col("location").isNotNull())
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    counts = (t.where(F.col("noted_day").between(lo, hi))
              .groupBy("location", F.col("noted_day").alias("day"))
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.count(F.when(F.col("temp").isNotNull(), 1)).alias("valid")))
    rooms = t.select("location").distinct()
    calendar = rooms.select("location", F.explode(F.sequence(lo, hi)).alias("day"))
    return (calendar.join(counts, ["location", "day"], "left")
            .select("location", "day", F.coalesce("readings", F.lit(0)).alias("readings"),
                    F.coalesce("valid", F.lit(0)).alias("valid")))


DAILY_COUNTS_WITH_GAPS_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_READINGS_SQL}) x WHERE location IS NOT NULL),
rooms AS (SELECT DISTINCT location FROM t),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-06-01', DATE '2026-12-01', INTERVAL 1 DAY) r(d)),
c AS (SELECT location, noted_day AS day, count(*) AS readings, count(temp) AS valid FROM t
      WHERE noted_day BETWEEN DATE '2026-06-01' AND DATE '2026-11-30' GROUP BY location, noted_day)
SELECT rooms.location, cal.day, coalesce(c.readings, 0) AS readings, coalesce(c.valid, 0) AS valid
FROM rooms CROSS JOIN cal LEFT JOIN c ON c.location = rooms.location AND c.day = cal.day
"""


def rolling_7day_mean_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing seven-day mean of cleaned indoor temperature per room.

    Daily sums and counts first (one row per room and day), then a range
    window of six days back over that table."""
    clean = clean_indoor_readings(spark, base_dir).where(F.col("noted_date").isNotNull())
    daily = clean.groupBy("location", "noted_date").agg(
        F.sum("temp").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy("location").orderBy(F.unix_date("noted_date")).rangeBetween(-6, 0))
    return daily.select(
        "location", "noted_date",
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).alias("mean7"),
        F.sum("_n").over(w).cast("long").alias("rows7"),
        F.count(F.lit(1)).over(w).cast("int").alias("days7"))


ROLLING_7DAY_MEAN_BY_LOCATION_SQL = f"""
WITH clean AS ({CLEAN_INDOOR_READINGS_SQL}),
d AS (SELECT location, noted_date, sum(temp) AS s, count(*) AS n FROM clean
      WHERE noted_date IS NOT NULL GROUP BY location, noted_date)
SELECT location, noted_date,
       sum(s) OVER w / sum(n) OVER w AS mean7,
       CAST(sum(n) OVER w AS BIGINT) AS rows7,
       CAST(count(*) OVER w AS INTEGER) AS days7
FROM d
WINDOW w AS (PARTITION BY location ORDER BY noted_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def day_over_day_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean cleaned temperature against the previous calendar day."""
    daily = daily_mean_by_location(spark, base_dir).select("location", "noted_date", "avg_temp")
    w = Window.partitionBy("location").orderBy("noted_date")
    prev_date = F.lag("noted_date").over(w)
    prev = F.when(prev_date == F.date_sub("noted_date", 1), F.lag("avg_temp").over(w))
    out = daily.select("location", "noted_date", "avg_temp", prev.alias("prev_avg"))
    return out.withColumn("change", F.col("avg_temp") - F.col("prev_avg"))


DAY_OVER_DAY_CHANGE_SQL = f"""
WITH d AS ({DAILY_MEAN_BY_LOCATION_SQL})
SELECT a.location, a.noted_date, a.avg_temp, b.avg_temp AS prev_avg, a.avg_temp - b.avg_temp AS change
FROM d a LEFT JOIN d b ON a.location IS NOT DISTINCT FROM b.location
                      AND b.noted_date = a.noted_date - INTERVAL 1 DAY
"""


# --------------------------------------------------------------------------
# approximate answers

def approx_distinct_devices_by_day(spark: SparkSession, base_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors per day (HyperLogLog++, ``rsd`` relative
    standard deviation); fixed-size sketches merge map-side."""
    t = read_typed_readings(spark, base_dir).where(
        F.col("device_id").isNotNull() & F.col("noted_day").isNotNull())
    return t.groupBy("noted_day").agg(F.approx_count_distinct("device_id", rsd).alias("devices"))


def approx_top_rooms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest rooms by lines.

    Counting per room is a partial/final aggregate whose shuffle is one row
    per room and map task, so the counts are exact (zero estimation error)
    at the cost of an approximate sketch; the top ``k`` is a bounded
    ``TakeOrderedAndProject``."""
    raw = read_typed_readings(spark, base_dir).where(F.col("location").isNotNull())
    counts = raw.groupBy(F.col("location").alias("room")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.col("lines").desc(), F.col("room")).limit(k)


def device_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and noted day: lines, valid readings (time and temperature
    present), minimum, mean and maximum temperature, and rooms reported
    from; the daily health view of each sensor."""
    t = read_typed_readings(spark, base_dir).where(
        F.col("device_id").isNotNull() & F.col("noted_day").isNotNull())
    return t.groupBy("device_id", "noted_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("temp").isNotNull(), 1)).alias("valid"),
        F.min("temp").alias("min_temp"), F.avg("temp").alias("mean_temp"),
        F.max("temp").alias("max_temp"), F.countDistinct("location").alias("locations"))


DEVICE_DAILY_SUMMARY_SQL = f"""
SELECT device_id, noted_day, count(*) AS lines, count(temp) AS valid, min(temp) AS min_temp,
       avg(temp) AS mean_temp, max(temp) AS max_temp, count(DISTINCT location) AS locations
FROM ({TYPED_READINGS_SQL}) t WHERE device_id IS NOT NULL AND noted_day IS NOT NULL
GROUP BY device_id, noted_day
"""


APPROX_TOP_ROOMS_SQL = """
SELECT room_id AS room, count(*) AS lines FROM readings WHERE room_id IS NOT NULL
GROUP BY room_id ORDER BY lines DESC, room LIMIT 10
"""
