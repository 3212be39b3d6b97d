"""Checks of sensors and of the loaded readings: outages, bias against other sensors in the
room, reconciliation with the raw files, and the ranked days of missed runs.

All of them reduce the raw lines to counts first, so what is joined or windowed is bounded by
sensors, rooms, days and distinct temperatures, not by lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions import is_indoor, normalise_name
from sensorloom.operators.loading import length_violation
from sensorloom.operators.quantiles import quantiles_from_counts
from sensorloom.operators.ranking import top_k_per_group
from sensorloom.plans.readings import (CLEAN_INDOOR_READINGS_SQL, CLEAN_LENGTH_LIMITS, TOP_DAYS, TRIM_HIGH,
                                       TRIM_LOW, TYPED_READINGS_SQL, clean_indoor_readings,
                                       read_typed_readings)
from sensorloom.sources.tables import read_table


def outages(typed: DataFrame) -> DataFrame:
    """Unbroken runs of calendar days on which a sensor sent nothing, between days with readings.

    Lines are reduced to one row per sensor and day before the days are put in order."""
    days = typed.where("device_id is not null and noted_day is not null").select("device_id", "noted_day").distinct()
    previous = F.lag("noted_day").over(Window.partitionBy("device_id").orderBy("noted_day"))
    return (days.withColumn("_previous", previous)
            .where(F.datediff("noted_day", "_previous") > 1)
            .select("device_id", F.date_add("_previous", 1).alias("first_silent_day"),
                    F.date_sub("noted_day", 1).alias("last_silent_day"),
                    (F.datediff("noted_day", "_previous") - 1).cast("int").alias("days")))


def sensor_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every outage of every sensor, in whole calendar days."""
    return outages(read_typed_readings(spark, base_dir))


SENSOR_OUTAGES_SQL = f"""
SELECT device_id, CAST(previous + 1 AS DATE) AS first_silent_day, CAST(noted_day - 1 AS DATE) AS last_silent_day,
       CAST(noted_day - previous - 1 AS INTEGER) AS days
FROM (SELECT device_id, noted_day, lag(noted_day) OVER (PARTITION BY device_id ORDER BY noted_day) AS previous
      FROM (SELECT DISTINCT device_id, noted_day FROM ({TYPED_READINGS_SQL}) t
            WHERE device_id IS NOT NULL AND noted_day IS NOT NULL) d) p
WHERE noted_day - previous > 1
"""


def room_bias(typed: DataFrame) -> DataFrame:
    """Each indoor sensor's mean temperature next to that of the other sensors in its room and hour.

    Hours in which no other sensor reported from the room are left out; every other hour
    weighs the same, however many readings it has."""
    hour = [F.col("noted_day"), F.hour("noted_at").alias("hour")]
    own = (typed.where(is_indoor("out_in")).dropna(subset=["device_id", "location", "noted_at", "temp"])
           .groupBy("device_id", normalise_name("location").alias("room"), *hour)
           .agg(F.sum("temp").alias("total"), F.count(F.lit(1)).alias("n")))
    room = own.groupBy("room", "noted_day", "hour").agg(
        F.sum("total").alias("room_total"), F.sum("n").alias("room_n"), F.count(F.lit(1)).alias("sensors"))
    others = (F.col("room_total") - F.col("total")) / (F.col("room_n") - F.col("n"))
    return (own.join(room.where("sensors > 1"), ["room", "noted_day", "hour"])
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("hours"), F.avg(F.col("total") / F.col("n")).alias("own_mean"),
                 F.avg(others).alias("others_mean")))


def sensor_room_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Miscalibrated sensors: own mean temperature against the others in the same room and hour."""
    return room_bias(read_typed_readings(spark, base_dir))


SENSOR_ROOM_BIAS_SQL = rf"""
WITH r AS (SELECT device_id, lower(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS room,
                  date_trunc('hour', noted_at) AS h, temp
           FROM ({TYPED_READINGS_SQL}) t
           WHERE lower(out_in) = 'in' AND device_id IS NOT NULL AND location IS NOT NULL
             AND noted_at IS NOT NULL AND temp IS NOT NULL),
own AS (SELECT device_id, room, h, avg(temp) AS own_value FROM r GROUP BY device_id, room, h),
pairs AS (SELECT own.device_id, own.room, own.h, own.own_value, avg(r.temp) AS others_value
          FROM own JOIN r ON r.room = own.room AND r.h = own.h AND r.device_id <> own.device_id
          GROUP BY own.device_id, own.room, own.h, own.own_value)
SELECT device_id, count(*) AS hours, avg(own_value) AS own_mean, avg(others_value) AS others_mean
FROM pairs GROUP BY device_id
"""


def reconcile(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows per day that two sets of cleaned readings have in common, and those that only one has.

    Equal rows are counted on both sides, and the smaller count matches; null equals null."""
    row = ["device_id", "temp", "noted_date", "location", "out_in"]
    both = (expected.select(*row, F.lit(1).alias("expected"), F.lit(0).alias("loaded"))
            .unionByName(loaded.select(*row, F.lit(0).alias("expected"), F.lit(1).alias("loaded"))))
    counts = both.groupBy(*row).agg(F.sum("expected").alias("expected"), F.sum("loaded").alias("loaded"))
    per_day = counts.groupBy("noted_date").agg(
        F.sum("expected").alias("expected_rows"), F.sum("loaded").alias("loaded_rows"),
        F.sum(F.least("expected", "loaded")).alias("matched_rows"))
    return per_day.select("*", (F.col("expected_rows") - F.col("matched_rows")).alias("missing_rows"),
                          (F.col("loaded_rows") - F.col("matched_rows")).alias("extra_rows"))


def cleaned_readings_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded cleaned readings against what a refresh would load from the raw files."""
    expected = clean_indoor_readings(spark, base_dir).where(~length_violation(CLEAN_LENGTH_LIMITS))
    return reconcile(expected, read_table(spark, base_dir, "temperature_filtered"))


CLEANED_READINGS_RECONCILIATION_SQL = f"""
WITH e AS (SELECT device_id, temp, noted_date, location, out_in, count(*) AS n FROM ({CLEAN_INDOOR_READINGS_SQL}) c
           WHERE coalesce(length(rtrim(device_id, ' ')) <= 100, true)
             AND coalesce(length(rtrim(location, ' ')) <= 255, true)
             AND coalesce(length(rtrim(out_in, ' ')) <= 10, true)
           GROUP BY ALL),
l AS (SELECT device_id, temp, noted_date, location, out_in, count(*) AS n FROM temperature_filtered GROUP BY ALL),
b AS (SELECT coalesce(e.noted_date, l.noted_date) AS noted_date, coalesce(e.n, 0) AS e, coalesce(l.n, 0) AS l
      FROM e FULL JOIN l ON e.device_id IS NOT DISTINCT FROM l.device_id AND e.temp IS NOT DISTINCT FROM l.temp
        AND e.noted_date IS NOT DISTINCT FROM l.noted_date AND e.location IS NOT DISTINCT FROM l.location
        AND e.out_in IS NOT DISTINCT FROM l.out_in)
SELECT noted_date, CAST(sum(e) AS BIGINT) AS expected_rows, CAST(sum(l) AS BIGINT) AS loaded_rows,
       CAST(sum(least(e, l)) AS BIGINT) AS matched_rows, CAST(sum(e - least(e, l)) AS BIGINT) AS missing_rows,
       CAST(sum(l - least(e, l)) AS BIGINT) AS extra_rows
FROM b GROUP BY noted_date
"""


def ranked_days_of_runs(typed: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """The ``k`` hottest and coldest days as the run of every landing date would have found them.

    Each run knows the lines that landed by the end of its date and has a percentile band of
    its own.  Lines are counted once per landing date, noted day and temperature; the runs
    are worked out from these counts.  Runs with the same band share its sums.
    """
    landed = F.to_date("landed_at").alias("landed")
    # One row; it holds at most one entry for each calendar date.
    runs = F.broadcast(typed.select(landed).distinct().agg(F.collect_list("landed").alias("runs")))
    later_runs = F.explode(F.filter("runs", lambda run: run >= F.col("landed"))).alias("run_date")

    counts = (typed.where(is_indoor("out_in") & F.col("temp").isNotNull())
              .groupBy(landed, "noted_day", "temp").agg(F.count(F.lit(1)).alias("n")))
    known = (counts.groupBy("landed", "temp").agg(F.sum("n").alias("n")).crossJoin(runs)
             .select(later_runs, F.col("temp").alias("_v"), "n")
             .groupBy("run_date", "_v").agg(F.sum("n").alias("_c")))
    bands = (quantiles_from_counts(known, [TRIM_LOW, TRIM_HIGH], ["run_date"], names=["lo", "hi"], count_col=None)
             .groupBy("lo", "hi").agg(F.collect_list("run_date").alias("runs")))
    # At most one band for each calendar date.
    in_band = (counts.where("noted_day is not null").join(F.broadcast(bands), F.col("temp").between(F.col("lo"), F.col("hi")))
               .groupBy("runs", "landed", "noted_day")
               .agg(F.sum(F.col("temp") * F.col("n")).alias("total"), F.sum("n").alias("n")))
    days = (in_band.select(later_runs, F.col("noted_day").alias("noted_date"), "total", "n")
            .groupBy("run_date", "noted_date").agg((F.sum("total") / F.sum("n")).alias("avg_temp")))
    sides = [top_k_per_group(days, ["run_date"], [order, F.col("noted_date")], k)
             .select("run_date", F.lit(side).alias("side"), "rank", "noted_date", "avg_temp")
             for side, order in (("hottest", F.desc("avg_temp")), ("coldest", F.asc("avg_temp")))]
    return sides[0].unionByName(sides[1])


def extreme_days_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hottest and coldest days of every missed daily run, from the files landed by then."""
    return ranked_days_of_runs(read_typed_readings(spark, base_dir))


EXTREME_DAYS_BACKFILL_SQL = f"""
WITH t AS (SELECT CAST(landed_at AS DATE) AS landed, noted_day, temp FROM ({TYPED_READINGS_SQL}) x
           WHERE lower(out_in) = 'in' AND temp IS NOT NULL),
runs AS (SELECT DISTINCT CAST(landed_at AS DATE) AS run_date FROM readings),
bands AS (SELECT run_date, quantile_cont(temp, 0.05) AS lo, quantile_cont(temp, 0.95) AS hi
          FROM runs JOIN t ON landed <= run_date GROUP BY run_date),
days AS (SELECT run_date, noted_day AS noted_date, avg(temp) AS avg_temp
         FROM bands JOIN t ON landed <= run_date AND temp BETWEEN lo AND hi
         WHERE noted_day IS NOT NULL GROUP BY run_date, noted_day),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY avg_temp DESC, noted_date) AS hot,
                  row_number() OVER (PARTITION BY run_date ORDER BY avg_temp, noted_date) AS cold FROM days)
SELECT run_date, 'hottest' AS side, CAST(hot AS INTEGER) AS rank, noted_date, avg_temp FROM ranked WHERE hot <= 5
UNION ALL
SELECT run_date, 'coldest', CAST(cold AS INTEGER), noted_date, avg_temp FROM ranked WHERE cold <= 5
"""
