"""Ingestion and the landing stream on the sample tables, against a Python reading."""

from __future__ import annotations

import os

import pandas as pd

from hazeflow.plans import jobs
from hazeflow.sources import raw as R

from .conftest import data_dir
from .test_landing_bruteforce import _responses


def _expected(folder):
    df = _responses(folder)
    use = df[df["usable"]].sort_values(["request_seq", "attempt", "response_id"]).groupby("request_seq").tail(1)
    req = pd.read_parquet(os.path.join(folder, "fetch_requests.parquet")).set_index("request_seq")
    out = {}
    for r in use.itertuples():
        if r.request_seq in req.index:
            q = req.loc[r.request_seq]
            out[int(r.request_seq)] = (q["source"], q["type"], q["context"], r.body, q["run_date"],
                                       pd.Timestamp(r.received_at).to_pydatetime(), q["endpoint"])
    return out


def _rows(df):
    return {r["request_seq"]: (r["name"], r["type"], r["context"], r["raw_data"], r["pull_date"],
                               r["pull_timestamp"], r["endpoint"]) for r in df.collect()}


def test_ingest_and_stream_store_each_usable_request_once(spark, tmp):
    folder = data_dir("sf0.01")
    stored_ids = pd.read_parquet(os.path.join(folder, "data_source.parquet"))["id"]
    expected = _expected(folder)
    # unstored requests only: a request already in the raw table is not stored again
    stored = set(pd.read_parquet(os.path.join(folder, "data_source.parquet"))["request_seq"].dropna().astype(int))
    expected = {k: v for k, v in expected.items() if k not in stored}

    wh = os.path.join(tmp, "wh")
    jobs.partition_raw_table(spark, folder, os.path.join(wh, "data_source"))
    added = jobs.ingest_landed_responses(spark, folder, wh)
    got = _rows(added)
    assert got == expected
    ids = [r["id"] for r in added.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > stored_ids.max()
    assert jobs.ingest_landed_responses(spark, folder, wh).count() == 0

    wh2 = os.path.join(tmp, "wh2")
    jobs.partition_raw_table(spark, folder, os.path.join(wh2, "data_source"))
    landing = os.path.join(tmp, "landing")
    spark.read.parquet(os.path.join(folder, "http_responses.parquet")).repartition(5, "request_seq") \
        .write.parquet(landing)
    streamed = jobs.stream_landed_responses(spark, folder, landing, wh2, os.path.join(tmp, "ck"))
    assert _rows(streamed) == expected
    assert R.raw_scan(spark, os.path.join(wh2, "data_source")).count() == len(stored_ids) + len(expected)
