"""The tables kept from new files equal those of a run over all files."""

import datetime as dt
from collections import Counter

import pytest
from sensorloom.plans import extremes


def kept_tables(spark, warehouse):
    return (Counter(map(tuple, extremes.cleaned_readings(spark, warehouse).collect())),
            [[tuple(r) for r in extremes.ranked_days(spark, warehouse, name).orderBy("rank").collect()] for name in ("hottest_days", "coldest_days")])


def test_batch_without_indoor_temperatures(spark, tmp_path):
    line = spark.createDataFrame([("s", "r", "1-8-2026 3:00", "NA", "In", "f", dt.datetime(2026, 8, 1))],
                                 "id string, room_id string, noted_date string, temp string, out_in string, source_file string, landed_at timestamp_ntz")
    assert extremes.run_extremes_refresh(line, str(tmp_path)) == {"new_lines": 1, "lo": None, "hi": None, "from_new": 0, "entered": 0, "dropped": 0, "rows_after": 0}
    assert extremes.cleaned_readings(spark, str(tmp_path)).count() == 0
