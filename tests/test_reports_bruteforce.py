"""Reports whose text or precision is left open, checked against brute-force Python."""

from __future__ import annotations

import json
import math
import os
import unicodedata

import pandas as pd
import pytest

from hazeflow.plans import jobs

from .conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _raw(folder):
    return pd.read_parquet(os.path.join(folder, "data_source.parquet"))


def _load(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _results(raw, name="openaq"):
    """(id, pos, pull_date, reading) for every air reading, read in Python."""
    out = []
    for r in raw[raw["name"] == name].itertuples():
        v = _load(r.raw_data)
        res = v.get("results") if isinstance(v, dict) else None
        if isinstance(res, list):
            for i, e in enumerate(res):
                out.append((int(r.id), i, r.pull_date, e))
    return out


def _summary_map(e):
    s = e.get("summary") if isinstance(e, dict) else None
    if not isinstance(s, dict):
        return None
    return {k: (None if v is None else float(v)) for k, v in s.items()}


@pytest.mark.parametrize("scale", FOLDERS)
def test_flatten_results(spark, scale):
    folder = data_dir(scale)
    exp = {}
    for rid, pos, _, e in _results(_raw(folder)):
        val = e.get("value") if isinstance(e, dict) else None
        param = (e.get("parameter") or {}).get("name") if isinstance(e, dict) else None
        exp[(rid, pos)] = (None if val is None else float(val), _summary_map(e), param)
    got = {}
    for r in jobs.flatten_results(spark, folder).collect():
        s = None if r["summary_json"] is None else json.loads(r["summary_json"])
        got[(r["id"], r["pos"])] = (r["value"], s, r["parameter"])
    assert got == exp


@pytest.mark.parametrize("scale", FOLDERS)
def test_collapse_daily_readings(spark, scale):
    folder = data_dir(scale)
    groups = {}
    for _, _, day, e in _results(_raw(folder)):
        m = _summary_map(e)
        if not m:
            continue
        key = (day, tuple(sorted(m.items())))
        n, low = groups.get(key, (0, None))
        val = e.get("value")
        val = None if val is None else float(val)
        low = val if low is None else (low if val is None else min(low, val))
        groups[key] = (n + 1, low)
    got = {}
    for r in jobs.collapse_daily_readings(spark, folder).collect():
        m = json.loads(r["summary_json"])
        key = (r["pull_date"], tuple(sorted((k, None if v is None else float(v)) for k, v in m.items())))
        got[key] = (r["n_readings"], r["air_value"])
    assert got == groups


@pytest.mark.parametrize("scale", FOLDERS)
def test_flatten_observations(spark, scale):
    folder = data_dir(scale)
    raw = _raw(folder)
    exp = {}
    for r in raw[raw["name"] == "world bank"].itertuples():
        v = _load(r.raw_data)
        if isinstance(v, list) and len(v) > 1 and isinstance(v[1], list):
            for i, o in enumerate(v[1]):
                o = o if isinstance(o, dict) else {}
                d = o.get("date")
                exp[(int(r.id), i)] = (None if d is None else str(d), o.get("value"), o.get("countryiso3code"))
    got = {}
    for r in jobs.flatten_observations(spark, folder).collect():
        val = None if r["value_text"] is None else json.loads(r["value_text"])
        got[(r["id"], r["pos"])] = (r["year_text"], val, r["iso3"])
    assert got.keys() == exp.keys()
    for k, (y, v, iso) in exp.items():
        gy, gv, giso = got[k]
        assert (gy, giso) == (y, iso)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            assert math.isclose(float(gv), float(v), rel_tol=1e-12)
        else:
            assert gv == v


@pytest.mark.parametrize("scale", FOLDERS)
def test_json_serialize_round_trip(spark, scale):
    folder = data_dir(scale)
    raw = _raw(folder).set_index("id")
    for r in jobs.json_serialize(spark, folder).collect():
        assert json.loads(r["json_text"]) == json.loads(raw.loc[r["id"], "raw_data"])


def test_unit_variant_audit(spark):
    folder = data_dir("sf0.01")
    sensors = pd.read_parquet(os.path.join(folder, "sensors.parquet"))
    exp = {}
    for (p, u), g in sensors.groupby(["parameter", "units"], dropna=False):
        exp[(p, u)] = (len(g), unicodedata.normalize("NFKC", u).strip())
    got = {(r["parameter"], r["units"]): (r["n_sensors"], r["normalized_units"])
           for r in jobs.unit_variant_audit(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quantiles_within_rank_tolerance(spark, scale):
    folder = data_dir(scale)
    daily = jobs.sensor_daily_series(spark, folder).toPandas()
    sensors = pd.read_parquet(os.path.join(folder, "sensors.parquet"))
    pm = daily.merge(sensors[sensors["parameter"] == "pm25"][["sensor_id", "country_id"]], on="sensor_id")
    pm = pm[pm["daily_value"].notna()]
    pm["month"] = pd.to_datetime(pm["pull_date"]).dt.to_period("M").dt.to_timestamp().dt.date
    got = {(r["country_id"], r["month"]): r for r in jobs.approx_air_value_quantiles(spark, folder).collect()}
    assert len(got) == pm.groupby(["country_id", "month"]).ngroups
    for (c, m), g in pm.groupby(["country_id", "month"]):
        vals = sorted(g["daily_value"])
        n = len(vals)
        r = got[(c, m)]
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.98, "p98")]:
            exact = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(abs(k - exact) <= tol for k in ranks), (c, m, col)


def test_approx_distinct_endpoints_large_counts(spark):
    from pyspark.sql import functions as F

    from hazeflow.plans import reports as RP

    # made-up endpoints: 30,000 distinct ones on one day, 50 on another, each pulled twice
    ids = spark.range(0, 60100)
    raw = ids.select(
        F.col("id"), F.lit("openaq").alias("name"), F.lit("API").alias("type"), F.lit("air").alias("context"),
        F.lit("{}").alias("raw_data"),
        F.when(F.col("id") < 60000, F.lit("2025-01-01")).otherwise(F.lit("2025-01-02")).cast("date").alias("pull_date"),
        F.lit(None).cast("timestamp_ntz").alias("pull_timestamp"), F.col("id").alias("request_seq"),
        F.concat(F.lit("https://air.invalid/s/"), (F.col("id") % F.when(F.col("id") < 60000, 30000).otherwise(50))
                 .cast("string")).alias("endpoint"))
    got = {r["pull_date"].isoformat(): r["approx_endpoints"] for r in RP.approx_distinct_endpoints_by_day(raw).collect()}
    assert abs(got["2025-01-01"] - 30000) <= 0.05 * 30000
    assert got["2025-01-02"] == 50
