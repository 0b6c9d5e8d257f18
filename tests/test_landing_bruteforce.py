"""Landing jobs against a brute-force Python reading of the same responses.

Python's ``json`` module, told to reject NaN and repeated keys, decides which
bodies are strict JSON; the selection rules are then applied row by row.
"""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from hazeflow.plans import jobs

from .conftest import data_dir


def _reject_constant(name):
    raise ValueError(name)


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def strict_kind(body):
    if body is None:
        return None
    try:
        v = json.loads(body, parse_constant=_reject_constant, object_pairs_hook=_no_repeats)
    except (ValueError, RecursionError):
        return None
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def _responses(folder):
    df = pd.read_parquet(os.path.join(folder, "http_responses.parquet"))
    df = df.drop_duplicates("response_id").copy()
    df["kind"] = df["body"].map(strict_kind)
    df["is_json"] = df["kind"].notna()
    df["usable"] = (df["status_code"] == 200) & df["is_json"]
    return df


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", FOLDERS)
def test_json_parse(spark, scale):
    folder = data_dir(scale)
    exp = {int(r.response_id): (bool(r.is_json), r.kind) for r in _responses(folder).itertuples()}
    got = {r["response_id"]: (r["is_json"], r["kind"]) for r in jobs.json_parse(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", FOLDERS)
def test_quarantine(spark, scale):
    folder = data_dir(scale)
    df = _responses(folder)
    bad = df[~df["usable"]]
    exp = {int(r.response_id): ("status" if r.status_code != 200 else "not_json") for r in bad.itertuples()}
    got = {r["response_id"]: r["reason"] for r in jobs.quarantine_responses(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", FOLDERS)
def test_chosen_response_and_envelope(spark, scale):
    folder = data_dir(scale)
    df = _responses(folder)
    use = df[df["usable"]].sort_values(["request_seq", "attempt", "response_id"])
    chosen = use.groupby("request_seq").tail(1)
    req = pd.read_parquet(os.path.join(folder, "fetch_requests.parquet")).set_index("request_seq")
    exp = {}
    for r in chosen.itertuples():
        if r.request_seq in req.index:
            q = req.loc[r.request_seq]
            exp[int(r.request_seq)] = (int(r.response_id), q["source"], q["type"], q["context"], r.body)
    got = {r["request_seq"]: (r["response_id"], r["name"], r["type"], r["context"], r["raw_data"])
           for r in jobs.raw_envelope(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", FOLDERS)
def test_response_fetch_summary(spark, scale):
    folder = data_dir(scale)
    raw = pd.read_parquet(os.path.join(folder, "http_responses.parquet"))
    df = _responses(folder)
    exp = {}
    for seq, g in df.groupby("request_seq"):
        last = g.sort_values(["attempt", "response_id"]).iloc[-1]
        exp[int(seq)] = (int((raw["request_seq"] == seq).sum()), len(g), int(last.status_code), bool(g["usable"].any()))
    got = {r["request_seq"]: (r["n_deliveries"], r["n_attempts"], r["final_status"], r["usable"])
           for r in jobs.response_fetch_summary(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", FOLDERS)
def test_request_coverage(spark, scale):
    folder = data_dir(scale)
    df = _responses(folder)
    req = pd.read_parquet(os.path.join(folder, "fetch_requests.parquet"))
    stored = set(pd.read_parquet(os.path.join(folder, "data_source.parquet"))["request_seq"].dropna().astype(int))
    usable = set(df[df["usable"]]["request_seq"].astype(int))
    last = {int(s): int(g.sort_values(["attempt", "response_id"]).iloc[-1].status_code)
            for s, g in df.groupby("request_seq")}
    exp = {int(r.request_seq): last.get(int(r.request_seq)) for r in req.itertuples()
           if int(r.request_seq) not in stored and int(r.request_seq) not in usable}
    got = {r["request_seq"]: r["last_status"] for r in jobs.request_coverage(spark, folder).collect()}
    assert got == exp
