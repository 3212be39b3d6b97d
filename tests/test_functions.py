"""Column functions on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from sensorloom.functions import (format_2dp, is_bad_number, normalise_name, parse_day_first,
                                  parse_decimal, stored_length)


def test_day_first_times(spark):
    cases = [
        ("7-6-2026 2:15", dt.datetime(2026, 6, 7, 2, 15)),
        ("07-06-2026 02:15", dt.datetime(2026, 6, 7, 2, 15)),
        ("31-02-2026 08:00", None),
        ("12-07-2026 24:00", None),
        ("00-07-2026 10:00", None),
        ("05-09-2026 10:15:00", None),
        (" 14-07-2026 10:00", None),
        ("2026-07-08 09:30", None),
        ("15/08/2026 11:20", None),
        ("bad-date", None),
        ("07-06-2026 02:15\n", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [e for _, e in cases]


def test_decimal_and_missing_tokens(spark):
    cases = [("25", 25.0, False), ("19.5", 19.5, False), ("-40", -40.0, False), ("NA", None, False),
             ("nan", None, False), ("-nan", None, False), ("", None, False), ("#N/A", None, False),
             ("None", None, False), ("abc", None, True), ("1e5", None, True), (None, None, False)]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    rows = df.select(parse_decimal("t"), F.coalesce(is_bad_number("t"), F.lit(False))).collect()
    assert [r[0] for r in rows] == [c[1] for c in cases]
    assert [r[1] for r in rows] == [c[2] for c in cases]


def test_two_decimals_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (-0.5,), (None,), (30.0,)], "v double")
    assert [r[0] for r in df.select(format_2dp("v")).collect()] == ["0.13", "2.68", "-0.50", None, "30.00"]


def test_names_and_lengths(spark):
    df = spark.createDataFrame([("  Atrium Main ",), ("ATRIUM MAIN",), ("Café",), (None,)], "t string")
    assert [r[0] for r in df.select(normalise_name("t")).collect()] == [
        "atrium main", "atrium main", "café", None]
    # trailing spaces are not counted; code points, not bytes
    df2 = spark.createDataFrame([("ab  ",), ("é😀",)], "t string")
    assert [r[0] for r in df2.select(stored_length("t")).collect()] == [2, 2]
