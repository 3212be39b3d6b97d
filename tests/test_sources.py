"""Sources: landing CSV files and fetching documents by address."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from sensorloom.sources.fetch import fetch_documents
from sensorloom.sources.readings import csv_scan, typed_readings

# made-up landing file, with a quoted room name holding a comma and a quote
CSV = '''id,room_id/id,noted_date,temp,out/in
r01,A,01-12-2018 09:30,10,In
r02,"O'Hara, ""West""",2-12-2018 0:05,NA,in
r03,A,31-02-2018 08:00,,IN
r04,,08-12-2018 08:00,28, In
'''


def test_csv_scan_keeps_every_line_as_text(spark):
    folder = Path(tempfile.mkdtemp(prefix="sensorloom-landing-"))
    (folder / "gw01.csv").write_text(CSV)
    raw = csv_scan(spark, str(folder))
    rows = raw.orderBy("id").collect()
    assert [r.id for r in rows] == ["r01", "r02", "r03", "r04"]
    assert rows[1].room_id == 'O\'Hara, "West"' and rows[1].temp == "NA"
    assert rows[3].room_id is None and rows[3].out_in == " In"
    assert all(r.source_file.endswith("gw01.csv") for r in rows)
    assert all(isinstance(r.landed_at, dt.datetime) for r in rows)
    typed = {r.device_id: r for r in typed_readings(raw).collect()}
    assert typed["r01"].noted_at == dt.datetime(2018, 12, 1, 9, 30) and typed["r01"].temp == 10.0
    assert typed["r02"].noted_at == dt.datetime(2018, 12, 2, 0, 5) and typed["r02"].temp is None
    assert typed["r03"].noted_at is None and typed["r03"].noted_day is None


def test_csv_columns_are_found_by_name(spark, tmp_path):
    # made-up files: other orders, further columns, values over several lines
    (tmp_path / "a.csv").write_text('temp,note,id,out/in,noted_date,room_id/id\n21,"two\nlines, ""quoted""",r1,In,1-2-2026 3:04,"Room\n1"\n22,,r2,Out,,B\n')
    (tmp_path / "b.csv").write_text("\ufeffroom_id/id,noted_date,id,out/in,temp\nC,1-2-2026 3:05,r3,In,23\n")
    (tmp_path / "c.csv").write_text("id,room_id/id,noted_date,temp,out/in\n")
    (tmp_path / "d.csv").write_text("")
    rows = csv_scan(spark, str(tmp_path)).orderBy("id").collect()
    assert [tuple(r)[:5] for r in rows] == [("r1", "Room\n1", "1-2-2026 3:04", "21", "In"), ("r2", "B", None, "22", "Out"), ("r3", "C", "1-2-2026 3:05", "23", "In")]
    assert [r.source_file[-5:] for r in rows] == ["a.csv", "a.csv", "b.csv"]
    (tmp_path / "e.csv").write_text("id,temp\nr4,1\n")
    with pytest.raises(Exception, match="e.csv: no column"):
        csv_scan(spark, str(tmp_path)).collect()


def test_fetch_documents_from_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="sensorloom-fetch-"))
    (folder / "a.json").write_text('{"pets": []}')
    urls = [f"file://{folder}/a.json", f"file://{folder}/missing.json", "ftp://example.test/x", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r for r in fetch_documents(df, timeout=2.0, allow_files=True).collect()}
    assert got[urls[0]].body == '{"pets": []}' and got[urls[0]].error is None
    assert got[urls[1]].body is None and got[urls[1]].error
    assert got[urls[2]].error == "unsupported address" and got[None].error == "unsupported address"
    assert {r.error for r in fetch_documents(df, timeout=2.0).collect()} == {"unsupported address"}


def test_table_scan_by_path_and_catalog_name(spark, sf_small):
    from sensorloom.sources.tables import table_path, table_scan
    path = table_path(sf_small, "temperature_filtered")
    by_path = table_scan(spark, path, ["id", "noted_date"])
    assert by_path.columns == ["id", "noted_date"]
    by_path.createOrReplaceTempView("cleaned_readings_view")
    by_name = table_scan(spark, "cleaned_readings_view", ["id"])
    assert by_name.count() == by_path.count() > 0


def test_fetches_share_one_opener(tmp_path, monkeypatch):
    """Making an opener takes far longer than most fetches."""
    import urllib.request

    from sensorloom.sources.fetch import fetch_one

    (tmp_path / "page").write_text("found")
    made, build = [], urllib.request.build_opener
    monkeypatch.setattr(urllib.request, "build_opener", lambda *handlers: made.append(handlers) or build(*handlers))
    assert [fetch_one((tmp_path / "page").as_uri(), 5.0, allow_files=True) for _ in range(3)] == [(200, "found", None)] * 3
    assert len(made) <= 1
