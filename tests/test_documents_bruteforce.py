"""Document jobs against a plain-Python version of the same rules, over
every fetched document of the small and the odd tables."""

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

INT_TEXT = re.compile(r"[+-]?[0-9]+")
FLOAT_TEXT = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")


def _int32(v):
    return v if -2**31 <= v < 2**31 else None


def _no_constants(name):
    raise ValueError(name)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _jsonish(text):
    return None if text is None else json.loads(text)


def expected_pets(docs: pd.DataFrame):
    outcomes, rows = {}, set()
    for doc_id, status, body in zip(docs.doc_id, docs.http_status, docs.body):
        if status != 200:
            outcomes[doc_id] = ("skipped", None, 0)
            continue
        try:
            tree = json.loads(body, parse_constant=_no_constants)
        except (ValueError, TypeError):
            outcomes[doc_id] = ("rejected", "malformed_json", 0)
            continue
        items = tree.get("pets") if isinstance(tree, dict) else None
        if items is not None and not isinstance(items, list):
            outcomes[doc_id] = ("rejected", "pets_not_array", 0)
            continue
        items = items or []
        typed, reasons = [], set()
        for p in items:
            p = p if isinstance(p, dict) else {}
            b = p.get("birthYear")
            if b is None:
                year = None
            elif isinstance(b, int) and not isinstance(b, bool):
                year = _int32(b)
            elif isinstance(b, str) and INT_TEXT.fullmatch(b):
                year = _int32(int(b))
            else:
                year = None
            if b is not None and year is None:
                reasons.add("bad_birthyear")
            name, species = _text(p.get("name")), _text(p.get("species"))
            if name is not None and len(name) > 255:
                reasons.add("name_too_long")
            if species is not None and len(species) > 100:
                reasons.add("species_too_long")
            fav = json.dumps(p["favFoods"]) if "favFoods" in p else None
            typed.append((name, species, fav, year, _text(p.get("photo"))))
        for r in ("bad_birthyear", "name_too_long", "species_too_long"):
            if r in reasons:
                outcomes[doc_id] = ("rejected", r, 0)
                break
        else:
            outcomes[doc_id] = ("accepted" if typed else "empty", None, len(typed))
            for pos, t in enumerate(typed):
                rows.add((doc_id, pos, t[0], t[1], json.dumps(_jsonish(t[2])), t[3], t[4]))
    return outcomes, rows


def _docs(base, table):
    return pd.read_parquet(Path(base) / f"{table}.parquet")


def _norm_food(r):
    out = list(r)
    for i in (2, 3, 4, 6, 11, 12):    # text-or-JSON columns compare as JSON values when they parse
        if isinstance(out[i], str) and out[i][:1] in "{[\"":
            try:
                out[i] = json.dumps(json.loads(out[i]), sort_keys=True)
            except ValueError:
                pass
    return tuple(out)


def test_cleaned_json_export_round_trip(spark, sf_odd):
    from sensorloom.plans import reports
    table = _docs(sf_odd, "temperature_filtered")
    got = {r.id: json.loads(r.record) for r in reports.cleaned_json_export(spark, sf_odd).collect()}
    assert len(got) == len(table)
    for row in table.itertuples(index=False):
        rec = got[row.id]
        assert set(rec) == {"id", "device_id", "temp", "noted_date", "location", "out_in", "loaded_at"}
        assert rec["id"] == row.id and rec["device_id"] == (None if pd.isna(row.device_id) else row.device_id)
        assert (rec["temp"] is None) == pd.isna(row.temp)
        if rec["temp"] is not None:
            assert rec["temp"] == row.temp
        assert rec["noted_date"] == (None if pd.isna(row.noted_date) else str(row.noted_date))
        assert pd.Timestamp(rec["loaded_at"]) == pd.Timestamp(row.loaded_at)
