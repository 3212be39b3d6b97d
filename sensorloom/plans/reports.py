"""Reports over the cleaned-readings table ``temperature_filtered``.

A report is one global aggregate (count, mean, minimum, maximum, distinct
days) plus a five-row preview of the newest rows.  Both are single-pass
plans: the aggregate is a partial/final ``HashAggregate`` and the preview a
``TakeOrderedAndProject``; nothing sorts the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions import format_2dp, format_date
from sensorloom.operators.loading import full_refresh, read_refreshed
from sensorloom.operators.ranking import top_k, with_consecutive_ids
from sensorloom.operators.trimming import filter_recent
from sensorloom.plans.calendar import RECENT_DAYS, RUN_DATE
from sensorloom.session import scratch_path
from sensorloom.sources.tables import read_table

PREVIEW_ROWS = 5
CLEANED_COLUMNS = ["id", "device_id", "temp", "noted_date", "location", "out_in", "loaded_at"]


def _cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "temperature_filtered")


def _summary_aggs(value_col: str = "temp", date_col: str = "noted_date"):
    return [F.count(F.lit(1)).alias("row_count"), F.avg(value_col).alias("mean_temp"),
            F.min(value_col).alias("min_temp"), F.max(value_col).alias("max_temp"),
            F.countDistinct(date_col).alias("distinct_days")]


def summary(df: DataFrame, value_col: str = "temp", date_col: str = "noted_date") -> DataFrame:
    """Row count (NULLs and repeats included), mean, minimum and maximum of
    ``value_col`` and distinct non-null ``date_col`` values: exactly one row;
    an empty input gives zero counts and NULL statistics."""
    return df.agg(*_summary_aggs(value_col, date_col))


def newest_first(df: DataFrame) -> list:
    return [F.col("noted_date").desc_nulls_first(), F.col("id").asc()]


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` newest rows, NULL dates first, ties by id; ranked 1..n."""
    return top_k(df, newest_first(df), n).select("rank", *CLEANED_COLUMNS)


def recent(df: DataFrame, as_of: dt.date | str = RUN_DATE, days: int = RECENT_DAYS) -> DataFrame:
    """Rows dated on or after ``as_of - days``; no upper bound, NULL dates drop.

    The bound folds to a date literal, so the Parquet scan can skip row groups
    (and date partitions, for a table partitioned by ``noted_date``)."""
    return filter_recent(df, "noted_date", days, as_of)


def deliver_report(df: DataFrame, folder: str) -> DataFrame:
    """Publish the summary of cleaned readings and their five newest rows, and return the summary.

    ``summary`` and ``preview`` are replaced together; ``read_refreshed`` reads them from the folder."""
    spark = df.sparkSession
    full_refresh(spark, folder, {"summary": summary(df), "preview": preview(df)})
    return read_refreshed(spark, folder, "summary")


def full_history_report(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Count, mean, minimum, maximum and distinct days over the whole table, published with
    a preview in ``folder`` (a scratch folder by default)."""
    return deliver_report(_cleaned(spark, base_dir), folder or scratch_path(spark, "full-history-report"))


def recent_report(spark: SparkSession, base_dir: str, as_of: dt.date | str = RUN_DATE, folder: str | None = None) -> DataFrame:
    """The same report over rows dated in the seven days before ``as_of``."""
    return deliver_report(recent(_cleaned(spark, base_dir), as_of), folder or scratch_path(spark, "recent-report"))


FULL_HISTORY_REPORT_SQL = """
SELECT count(*) AS row_count, avg(temp) AS mean_temp, min(temp) AS min_temp,
       max(temp) AS max_temp, count(DISTINCT noted_date) AS distinct_days
FROM temperature_filtered
"""

RECENT_REPORT_SQL = """
SELECT count(*) AS row_count, avg(temp) AS mean_temp, min(temp) AS min_temp,
       max(temp) AS max_temp, count(DISTINCT noted_date) AS distinct_days
FROM temperature_filtered WHERE noted_date >= DATE '2026-11-23'
"""


def preview_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five newest cleaned readings, NULL dates first."""
    return preview(_cleaned(spark, base_dir))


PREVIEW_LATEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY noted_date DESC NULLS FIRST, id) AS INTEGER) AS rank,
       id, device_id, temp, noted_date, location, out_in, loaded_at
FROM temperature_filtered ORDER BY noted_date DESC NULLS FIRST, id LIMIT 5
"""


def sort_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row's 1-based position in newest-first order, without a
    single-task sort (range partitions plus partition offsets)."""
    df = _cleaned(spark, base_dir).select("id", "noted_date")
    return (with_consecutive_ids(df, newest_first(df), "position", start=1)
            .select("id", "position"))


SORT_NEWEST_FIRST_SQL = """
SELECT id, row_number() OVER (ORDER BY noted_date DESC NULLS FIRST, id) AS position
FROM temperature_filtered
"""


def report_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full-history report with statistics as two-decimal text."""
    r = summary(_cleaned(spark, base_dir))
    return r.select("row_count", format_2dp("mean_temp").alias("mean_temp"),
                    format_2dp("min_temp").alias("min_temp"),
                    format_2dp("max_temp").alias("max_temp"), "distinct_days")


def summary_stats_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full-history report split by room."""
    return _cleaned(spark, base_dir).groupBy("location").agg(*_summary_aggs())


SUMMARY_STATS_BY_LOCATION_SQL = """
SELECT location, count(*) AS row_count, avg(temp) AS mean_temp, min(temp) AS min_temp,
       max(temp) AS max_temp, count(DISTINCT noted_date) AS distinct_days
FROM temperature_filtered GROUP BY location
"""


def recent_report_by_location(spark: SparkSession, base_dir: str,
                              as_of: dt.date | str = RUN_DATE) -> DataFrame:
    """The seven-day report split by room."""
    return recent(_cleaned(spark, base_dir), as_of).groupBy("location").agg(*_summary_aggs())


RECENT_REPORT_BY_LOCATION_SQL = """
SELECT location, count(*) AS row_count, avg(temp) AS mean_temp, min(temp) AS min_temp,
       max(temp) AS max_temp, count(DISTINCT noted_date) AS distinct_days
FROM temperature_filtered WHERE noted_date >= DATE '2026-11-23' GROUP BY location
"""


# --------------------------------------------------------------------------
# ids, exports and duplicates

def renumber(df: DataFrame, start: int) -> DataFrame:
    """``new_id`` = ``start`` + position by (date, device, old id), NULLs last."""
    order = [F.col("noted_date").asc_nulls_last(), F.col("device_id").asc_nulls_last(),
             F.col("id").asc()]
    slim = df.select("id", "noted_date", "device_id")
    return (with_consecutive_ids(slim, order, "new_id", start=start)
            .select(F.col("id").alias("old_id"), "new_id"))


def renumber_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive ids for the cleaned rows, continuing after the largest id."""
    df = _cleaned(spark, base_dir)
    largest = df.agg(F.max("id")).first()[0]
    return renumber(df, (largest or 0) + 1)


RENUMBER_IDS_SQL = """
SELECT id AS old_id,
       (SELECT max(id) FROM temperature_filtered)
         + row_number() OVER (ORDER BY noted_date ASC NULLS LAST, device_id ASC NULLS LAST, id)
         AS new_id
FROM temperature_filtered
"""


def json_records(df: DataFrame, key: str = "id") -> DataFrame:
    """Each row as one JSON object with every column present (NULL as JSON
    null), dates as ``yyyy-MM-dd`` and timestamps as ISO-8601 text."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if t == "date":
            cols.append(format_date(f.name).alias(f.name))
        elif t.startswith("timestamp"):
            text = F.col(f.name).cast("string")  # as on the clock, whatever the session time zone
            cols.append(F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."),
                                 F.rpad(F.substring(text, 21, 6), 6, "0")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    record = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(F.col(key), record.alias("record"))


def cleaned_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned readings as JSON objects for hand-off to other systems."""
    return json_records(_cleaned(spark, base_dir).select(*CLEANED_COLUMNS))


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write the ``record`` column as JSON-lines text files, one object per line."""
    records.select("record").write.mode("errorifexists").text(path)


def filtered_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows loaded more than once: equal in all columns but the id."""
    keys = ["device_id", "temp", "noted_date", "location", "out_in", "loaded_at"]
    return (_cleaned(spark, base_dir).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"),
                 F.max("id").alias("max_id"))
            .where(F.col("copies") >= 2))


FILTERED_DUPLICATE_ROWS_SQL = """
SELECT device_id, temp, noted_date, location, out_in, loaded_at, count(*) AS copies,
       min(id) AS min_id, max(id) AS max_id
FROM temperature_filtered GROUP BY device_id, temp, noted_date, location, out_in, loaded_at
HAVING count(*) >= 2
"""


REPORT_DISPLAY_SQL = """
WITH r AS (SELECT count(*) AS row_count, avg(temp) AS mean_temp, min(temp) AS min_temp,
                  max(temp) AS max_temp, count(DISTINCT noted_date) AS distinct_days
           FROM temperature_filtered)
SELECT row_count,
       CAST(CAST(round(CAST(CAST(mean_temp AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DECIMAL(38, 2)) AS VARCHAR) AS mean_temp,
       CAST(CAST(round(CAST(CAST(min_temp AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DECIMAL(38, 2)) AS VARCHAR) AS min_temp,
       CAST(CAST(round(CAST(CAST(max_temp AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DECIMAL(38, 2)) AS VARCHAR) AS max_temp,
       distinct_days
FROM r
"""
