"""Backfills of late files: only touched days are rewritten, and stops leave no trace."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sensorloom.operators import day_table
from sensorloom.plans import backfill
from sensorloom.plans.backfill import READING_VALUES, distinct_readings, run_backfill

SCHEMA = "id string, room_id string, noted_date string, temp string, out_in string, source_file string, landed_at timestamp_ntz"


def lines(files: range, seed: int = 2) -> list[tuple]:
    """Made-up lines of one file per day; some come late, some again, some have no readable time."""
    found = []
    for file in files:
        rng = random.Random(seed * 1000 + file)
        for _ in range(30):
            day = max(1, file - rng.choice([0, 0, 0, 1, 5]))
            noted = rng.choice([f"{day}-3-2026 {rng.randint(0, 3)}:00"] * 9 + [None, "soon"])
            found.append((rng.choice(["a", "b", None]), "r", noted, str(rng.randint(1, 2)), "In", f"f{file:02d}", dt.datetime(2026, 3, file)))
    return found


def contents(spark, table):
    rows = distinct_readings(spark, table).collect()
    values = [tuple(r[:5]) for r in rows]
    assert len(values) == len(set(values))
    return {tuple(r[:5]): (r.first_file, r.noted_day) for r in rows}


def first_files(rows: list[tuple]) -> dict:
    found: dict = {}
    for row in sorted(rows, key=lambda r: r[5]):
        found.setdefault(row[:5], row[5])
    return found


def test_only_touched_days_are_rewritten(spark, tmp_path):
    table = str(tmp_path / "table")
    run_backfill(spark.createDataFrame(lines(range(1, 11)), SCHEMA), table)
    before, held = day_table.manifest(spark, table), contents(spark, table)
    everything = lines(range(1, 13))
    report = {r.noted_day: r for r in run_backfill(spark.createDataFrame(everything, SCHEMA), table).collect()}
    after, now = day_table.manifest(spark, table), contents(spark, table)
    assert {values: file for values, (file, _) in now.items()} == first_files(everything)
    touched = {str(day) if day else day_table.NO_DAY for day in report}
    assert {day for day in after if before.get(day) != after[day]} == touched and 0 < len(touched) < len(after)
    for day, row in report.items():
        own = [v for v, (_, noted) in now.items() if noted == day]
        assert row.readings_after == len(own) and row.added_readings == sum(v not in held for v in own)
    assert sum(r.new_lines for r in report.values()) == 60
    assert run_backfill(spark.createDataFrame(everything, SCHEMA), table).collect() == []
    assert day_table.manifest(spark, table) == after


@pytest.mark.parametrize("step", ["write_days", "commit_days", "commit_marker"])
def test_a_stopped_run_changes_nothing(spark, tmp_path, monkeypatch, step):
    table = str(tmp_path / "table")
    run_backfill(spark.createDataFrame(lines(range(1, 4)), SCHEMA), table)
    held, files = contents(spark, table), spark.createDataFrame(lines(range(1, 6)), SCHEMA)
    module = day_table if step == "commit_marker" else backfill
    kept = getattr(module, step)

    def stop(*args):
        if step == "write_days":
            kept(*args)  # stops after the days are written
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(module, step, stop)
        with pytest.raises(RuntimeError):
            run_backfill(files, table)
    assert contents(spark, table) == held
    run_backfill(files, table)
    assert {values: file for values, (file, _) in contents(spark, table).items()} == first_files(lines(range(1, 6)))


def test_without_lines(spark, tmp_path):
    table = str(tmp_path / "table")
    assert run_backfill(spark.createDataFrame([], SCHEMA), table).collect() == []
    assert distinct_readings(spark, table).select(F.count(F.lit(1))).first()[0] == 0
    assert distinct_readings(spark, table).columns[:5] == READING_VALUES
