"""Tables kept by calendar day, whose days are replaced one by one.

Every run writes the days it touches under a version of its own, then a manifest that
names for each day the version that holds it, then one commit marker:

    <table>/days/version=<version>/<day column>=<day>/...
    <table>/manifest/<version>      one row per day
    <table>/commits/<version>       empty

Readers follow the newest committed manifest.  So days that a run doesn't touch keep their
files, all touched days change together, and what a stopped run wrote is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorloom.operators.loading import commit_marker, committed, new_version

#: How Spark names the folder of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def manifest(spark: SparkSession, table: str) -> dict[str, str]:
    """The version that holds each day, by folder name; it has one entry per calendar day."""
    commits = committed(spark, f"{table}/commits")
    if not commits:
        return {}
    return {row.day: row.version for row in spark.read.parquet(f"{table}/manifest/{commits[-1]}").collect()}


def read_days(spark: SparkSession, table: str, schema: T.StructType, day_col: str, days: set[str] | None = None) -> DataFrame:
    """The rows of the table, or only those of some days (by folder name)."""
    held = {day: version for day, version in manifest(spark, table).items() if days is None or day in days}
    if not held:
        return spark.createDataFrame([], schema)
    paths = [f"{table}/days/version={version}/{day_col}={day}" for day, version in sorted(held.items())]
    return (spark.read.schema(schema).option("basePath", f"{table}/days").parquet(*paths)
            .select(*schema.fieldNames()))


def folder_of_day(day: F.Column) -> F.Column:
    """The folder name of a date."""
    return F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit(NO_DAY))


def write_days(rows: DataFrame, table: str, day_col: str, version: str) -> None:
    """Write whole days as files of a version; it isn't read before ``commit_days``.

    Rows are dealt out by day, and large days are split over several tasks."""
    rows.hint("rebalance", day_col).write.mode("errorifexists").partitionBy(day_col).parquet(f"{table}/days/version={version}")


def next_version(spark: SparkSession, table: str) -> str:
    return new_version(next(reversed(committed(spark, f"{table}/commits")), None))


def commit_days(spark: SparkSession, table: str, version: str, days: set[str]) -> None:
    """Make a version's days current, beside the untouched days of earlier versions."""
    held = manifest(spark, table) | dict.fromkeys(days, version)
    spark.createDataFrame(sorted(held.items()), "day string, version string").coalesce(1).write.parquet(f"{table}/manifest/{version}")
    commit_marker(spark, f"{table}/commits", version)
