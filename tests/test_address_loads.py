"""The job from addresses to tables, with landed files in place of a web server."""

import datetime as dt

import pytest
from sensorloom.plans.address_loads import read_loaded, run_fetch_and_load

# made-up documents
BODIES = {
    ("pets", 1): '{"pets": [{"name": "Rex", "birthYear": "2008"}, {"name": "Ada"}]}',
    ("pets", 2): '{"pets": [{"name": "Bo", "birthYear": "unknown"}]}',
    ("pets", 3): '{"pets": []}',
    ("pets", 4): "",
    ("pets", 6): '{"pets": [{"name": "Rex", "birthYear": "2008"}, {"name": "Ada"}]}',
    ("foods", 1): "<menu><food><name>Rye</name><sodium>7</sodium></food></menu>",
    ("foods", 2): "<menu><food>",
}
EXPECTED = {("pets", 1, "loaded", 2), ("pets", 2, "rejected", 0), ("pets", 3, "loaded", 0), ("pets", 4, "rejected", 0), ("pets", 5, "failed", 0),
            ("pets", 6, "loaded", 2), ("foods", 1, "loaded", 1), ("foods", 2, "rejected", 0), ("foods", 3, "failed", 0)}


@pytest.fixture
def addresses(spark, tmp_path):
    for (feed, doc), body in BODIES.items():
        (tmp_path / f"{feed}-{doc}").write_text(body)
    rows = [(feed, doc, (tmp_path / f"{feed}-{doc}").as_uri()) for feed, doc in [*BODIES, ("pets", 5)]] + [("foods", 3, None)]
    return spark.createDataFrame(rows, "feed string, doc_id long, url string")


def test_every_address_is_reported_and_reruns_append(spark, addresses, tmp_path):
    warehouse, at = str(tmp_path / "warehouse"), dt.datetime(2026, 5, 1, 6)
    assert read_loaded(spark, warehouse, "pets").count() == 0
    for run in (1, 2):
        report = run_fetch_and_load(addresses, warehouse, timeout=2.0, loaded_at=at, allow_files=True)
        assert {tuple(r) for r in report.collect()} == EXPECTED
        pets = read_loaded(spark, warehouse, "pets").collect()
        assert sorted(r.name for r in pets) == sorted(["Ada", "Rex"] * 2 * run)
        assert {r.birthyear for r in pets} == {2008, None} and {r.loaded_at for r in pets} == {at}
        assert [r.sodium for r in read_loaded(spark, warehouse, "foods").collect()] == [7] * run
        reasons = {(r.feed, r.doc_id): r.reason for r in read_loaded(spark, warehouse, "rejects").collect()}
        assert "URLError" in reasons.pop(("pets", 5))
        assert reasons == {("pets", 2): "bad_birthyear", ("pets", 4): "malformed_json", ("foods", 2): "malformed_xml", ("foods", 3): "unsupported address"}
