"""Silence alerts and the index of stored requests stay right with late rows, replays and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from hazeflow.operators import sinks as S
from hazeflow.operators import spans as SP
from hazeflow.sources import raw as R
from hazeflow.sources.tables import RAW_SCHEMA, REQUESTS_SCHEMA, SENSORS_SCHEMA
from hazeflow.streaming import watch

DAY = dt.datetime(2025, 3, 1)
READING = '{"results":[{"value":1}]}'


def rows(spark, reports):
    """Raw rows (id, request number, hours after 1 March, payload), made up for the test."""
    return spark.createDataFrame([
        (i, "openaq", "API", "air pollution measurement", body, (DAY + dt.timedelta(hours=h)).date(), DAY + dt.timedelta(hours=h), seq, "x")
        for i, seq, h, body in reports], RAW_SCHEMA)


def test_late_rows_correct_alerts_and_restarts_keep_them(spark, tmp):
    requests = spark.createDataFrame([(k, "openaq", "API", "c", "x", None, k // 10, None, "key", DAY.date(), DAY) for k in range(10, 40)], REQUESTS_SCHEMA)
    sensors = spark.createDataFrame([(k, 1, "c", "pm25", "u", None, None, DAY, DAY if k == 3 else None) for k in (1, 2, 3)], SENSORS_SCHEMA)
    raw_path = os.path.join(tmp, "data_source")
    S.write_raw_layout(rows(spark, [(1, 10, 0, READING), (2, 11, 200, READING), (3, 20, 0, READING), (4, 21, 72, READING), (5, 30, 0, READING),
                                    (6, 22, 150, '{"results":[]}')]), raw_path)

    def alerts():
        found = watch.sensor_silence_alerts(spark, raw_path, requests, sensors, tmp, os.path.join(tmp, "_s"), 1)
        hours = [tuple(None if t is None else (t - DAY).total_seconds() / 3600 for t in r[1:]) for r in found.collect()]
        return sorted(zip((r["sensor_id"] for r in found.collect()), hours), key=str)

    assert alerts() == [(1, (0, 72, 200)), (2, (72, 144, None))]
    S.append_raw(rows(spark, [(7, 12, 90, READING), (8, 23, 130, READING)]), raw_path)  # both late
    assert alerts() == [(1, (0, 72, 90)), (1, (90, 162, 200))]
    S.append_raw(rows(spark, [(9, 13, 20, READING), (10, 14, 150, READING), (11, 15, 250, "null")]), raw_path)
    assert alerts() == [(2, (130, 202, None))]


@pytest.mark.parametrize("bits", [2, 20])
def test_index_joins_runs_and_counts_every_row_once(spark, tmp, monkeypatch, bits):
    monkeypatch.setattr(SP, "BUCKET_BITS", bits)
    raw_path = os.path.join(tmp, "data_source")
    numbers = [3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 5, 20, 22, None, 0]
    S.write_raw_layout(rows(spark, [(i, n, 0, None) for i, n in enumerate(numbers)]), raw_path)

    def runs():
        index = watch.update_request_index(spark, raw_path, tmp, os.path.join(tmp, "_i"), 1)
        return index, sorted(map(tuple, watch.stored_request_runs(index).collect()))

    assert runs()[1] == [(0, 0, 1), (3, 13, 12), (20, 20, 1), (22, 22, 1)]
    S.append_raw(rows(spark, [(50, 21, 1, None), (51, 8, 1, None), (52, 14, 1, None)]), raw_path)
    index, found = runs()
    assert found == runs()[1] == [(0, 0, 1), (3, 14, 14), (20, 22, 3)]
    asked = spark.range(25).withColumnRenamed("id", "request_seq")
    left = {r[0] for r in SP.outside_runs(asked, "request_seq", index).collect()}
    assert left == set(range(25)) - {r["request_seq"] for r in R.raw_scan(spark, raw_path).collect()}
