"""Readings jobs shuffle no line more often than they need to, and still give whole results."""

import contextlib
import datetime as dt
import io

import pytest

from sensorloom.plans import activity, quality
from sensorloom.sources.readings import RAW_READINGS_SCHEMA


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def _readings(spark, folder, lines) -> str:
    landed = dt.datetime(2026, 7, 2)
    spark.createDataFrame([(*line, landed) for line in lines], RAW_READINGS_SCHEMA).write.parquet(f"{folder}/readings.parquet")
    return str(folder)


@pytest.fixture
def no_automatic_broadcast(spark):
    """Tables as large as they get: Spark broadcasts none by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_conflicts_count_different_values_in_one_shuffle(spark, tmp_path):
    at = "01-07-2026 10:00"
    base = _readings(spark, tmp_path, [
        ("S1", "R", at, "20", "In", "a"), ("S1", "R", at, "20.0", "In", "b"), ("S1", "R", at, "21", "In", "b"),
        ("S2", "R", at, "0", "In", "a"), ("S2", "R", at, "-0", "In", "b"), ("S3", "R", at, "5", "In", "a")])
    found = quality.conflicting_readings(spark, base)
    assert "Expand" not in _plan(found) and _plan(found).count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in found.collect()] == [("S1", dt.datetime(2026, 7, 1, 10), 2, 3, 20.0, 21.0, 2)]


def test_anomalies_do_not_sort_the_readings_of_a_sensor(spark, tmp_path, no_automatic_broadcast):
    lines = [("S1", "R", f"01-07-2026 10:{i:02}", "20", "In", "a") for i in range(30)]
    base = _readings(spark, tmp_path, lines + [("S1", "R", "bad", "90", "In", "a"), ("S2", "R", "bad", "90", "In", "a")])
    found = activity.temperature_anomalies(spark, base)
    assert [(r.device_id, r.temp) for r in found.collect()] == [("S1", 90.0)]
    assert "SortMergeJoin" not in _plan(found)
