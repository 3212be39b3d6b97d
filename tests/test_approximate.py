"""Approximate answers stay inside their stated error bounds (checked
against exact DuckDB answers)."""

from conftest import duck
from sensorloom.plans import activity, readings
from sensorloom.plans.readings import TYPED_READINGS_SQL


def test_approx_quantiles_rank_error(spark, sf_odd):
    got = {r.location: r for r in readings.approx_quantiles_by_location(spark, sf_odd).collect()}
    con = duck(sf_odd)
    values = {}
    for loc, t in con.execute(f"SELECT location, temp FROM ({TYPED_READINGS_SQL}) x "
                              "WHERE temp IS NOT NULL").fetchall():
        values.setdefault(loc, []).append(t)
    assert set(got) == set(values)
    for loc, vals in values.items():
        n = len(vals)
        assert got[loc].n_values == n
        for p, q in ((0.05, got[loc].q05), (0.5, got[loc].q50), (0.95, got[loc].q95)):
            below = sum(v < q for v in vals) / n
            at_or_below = sum(v <= q for v in vals) / n
            assert q in vals and below <= p + 0.01 and at_or_below >= p - 0.01


def test_approx_distinct_devices(spark, sf_odd):
    got = {r.noted_day: r.devices for r in activity.approx_distinct_devices_by_day(spark, sf_odd).collect()}
    exact = dict(duck(sf_odd).execute(
        f"SELECT noted_day, count(DISTINCT device_id) FROM ({TYPED_READINGS_SQL}) x "
        "WHERE device_id IS NOT NULL AND noted_day IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    within5 = sum(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[d] - exact[d]) <= 0.15 * exact[d] for d in exact)


def test_approx_top_rooms(spark, sf_odd):
    got = {r.room: r.lines for r in activity.approx_top_rooms(spark, sf_odd).collect()}
    con = duck(sf_odd)
    counts = dict(con.execute("SELECT room_id, count(*) FROM readings WHERE room_id IS NOT NULL "
                              "GROUP BY 1").fetchall())
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    assert len(got) == min(10, len(counts))
    for room, est in got.items():
        assert counts[room] >= tenth - 0.001 * n and abs(est - counts[room]) <= 0.001 * n
    for room, c in counts.items():
        if c > tenth + 0.002 * n:
            assert room in got
