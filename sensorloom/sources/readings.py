"""Landed sensor CSV lines: scanning and typing.

A landed line keeps every value as text.  Typing happens in one projection:
the day-first time is parsed, missing-value tokens become NULL and the
temperature becomes a double.  Nothing is dropped here; validation is a
separate side output (see ``plans.quality.readings_quarantine``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorloom.functions import is_missing_token, parse_day_first, parse_decimal

# The columns of a landing file by header name, and the names the landed table uses.
CSV_COLUMNS = {"id": "id", "room_id/id": "room_id", "noted_date": "noted_date", "temp": "temp", "out/in": "out_in"}

# The most columns that a CSV file may have; those without a known name are ignored.
MAX_CSV_COLUMNS = 40

RAW_READINGS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in CSV_COLUMNS.values()]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("landed_at", T.TimestampNTZType())]
)

TYPED_READINGS_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("noted_at", T.TimestampNTZType()),
    T.StructField("noted_day", T.DateType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("out_in", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def _columns_by_header(names: Mapping[str, str], carried: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns the places of values into columns, by the header that opens each file.

    A file that may have line breaks in values is read whole and in order by one task, so
    its header comes before its lines, and a new path marks the next header."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places = None, {}
        for batch in batches:
            paths = batch["source_file"].to_pylist()
            starts = [i for i, path in enumerate(paths) if i == 0 or path != paths[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(paths)]):
                if paths[start] != file:
                    file = paths[start]
                    header = [batch[f"_{i}"][start].as_py() for i in range(MAX_CSV_COLUMNS + 1)]
                    places = {(name or "").removeprefix("\ufeff"): i for i, name in enumerate(header)}
                    if header[-1] is not None or (missing := [name for name in names if name not in places]):
                        raise ValueError(f"{file}: " + (f"more than {MAX_CSV_COLUMNS} columns" if header[-1] is not None else f"no column {missing}"))
                    start += 1
                if start < end:
                    lines = batch.slice(start, end - start)
                    yield pa.RecordBatch.from_arrays([lines[f"_{places[name]}"] for name in names] + [lines[name] for name in carried],
                                                     [*names.values(), *carried])
    return placed


def csv_scan(spark: SparkSession, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Read landing CSV files as all-text lines, their columns found by header name.

    Each file may have its columns in an order of its own, and others besides; a file without one
    of ``CSV_COLUMNS`` is an error.  Quoted values may hold commas, doubled quotes and line breaks.
    Each line carries the file it came from and that file's modification time as ``source_file``
    and ``landed_at``, and the values of ``folders``, the names of ``name=value`` folders on its path.
    """
    places = [f"_{i}" for i in range(MAX_CSV_COLUMNS + 1)]
    carried = ["source_file", "landed_at", *folders]
    lines = (spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in [*places, *folders]]))
             .option("header", False).option("multiLine", True).option("escape", '"').option("mode", "PERMISSIVE").csv(path)
             .select(*places, F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"), *folders))
    schema = T.StructType(RAW_READINGS_SCHEMA.fields + [T.StructField(name, T.StringType()) for name in folders])
    return lines.mapInArrow(_columns_by_header(CSV_COLUMNS, carried), schema)


def without_missing_texts(raw: DataFrame) -> DataFrame:
    """Landed lines whose sensor, room and side are NULL where the file has no text or a missing-value token."""
    return raw.withColumns({name: F.when(~is_missing_token(name), F.col(name)) for name in ("id", "room_id", "out_in")})


def typed_readings(raw: DataFrame) -> DataFrame:
    """Landed lines to typed readings, one row per line.

    ``device_id``, ``location``, ``out_in``, ``source_file`` and ``landed_at``
    are copied unchanged; ``noted_at`` is the parsed day-first time and
    ``noted_day`` its date; ``temp`` is the decimal value or NULL.
    """
    parsed = raw.select(
        F.col("id").alias("device_id"),
        F.col("room_id").alias("location"),
        parse_day_first("noted_date").alias("noted_at"),
        parse_decimal("temp").alias("temp"),
        F.col("out_in"),
        F.col("source_file"),
        F.col("landed_at"),
    )
    # a separate projection, so the day reuses the parsed time instead of parsing again
    return parsed.select("device_id", "location", "noted_at",
                         F.to_date("noted_at").alias("noted_day"),
                         "temp", "out_in", "source_file", "landed_at")
