"""Sensor-level air marts on hand-built rows with known answers; all readings are made up."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from hazeflow.plans import marts as M

from .fixtures import AQ, raw_frame

CONTEXT = "air pollution measurement"


def payload(value, summary='{"min":1,"max":9}'):
    return f'{{"results":[{{"value":{value},"summary":{summary}}}]}}'


ROWS = [
    (1, AQ, CONTEXT, "2025-02-21", payload(4)), (2, AQ, CONTEXT, "2025-02-21", payload(3, '{"min":2}')),
    (3, AQ, CONTEXT, "2025-02-22", payload(8)), (4, AQ, CONTEXT, "2025-03-01", payload(5)),
    (5, AQ, CONTEXT, "2025-02-21", payload(10)), (6, AQ, CONTEXT, "2025-02-21", payload("null")),
    (7, AQ, CONTEXT, "2025-02-21", payload(100)), (8, AQ, CONTEXT, "2025-02-21", payload(1, "{}")),
    (9, "OpenAQ", CONTEXT, "2025-02-21", payload(0)), (10, AQ, CONTEXT, "2025-02-21", payload(6)),
]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark):
    # request 7 names an unlisted sensor, request 10 none at all
    sensors_of = {1: 11, 2: 11, 3: 11, 4: 11, 5: 12, 6: 13, 7: 99, 8: 12, 9: 11, 10: None}
    requests = spark.createDataFrame(list(sensors_of.items()), "request_seq bigint, sensor_id bigint")
    sensors = spark.createDataFrame(
        [(11, 1, "pm25", "ug/m3 "), (12, 1, "pm25", "\u03bcg/m\u00b3"), (12, 1, "pm25", "\u03bcg/m\u00b3"), (13, 2, "o3", None)],
        "sensor_id bigint, country_id bigint, parameter string, units string")
    countries = spark.createDataFrame([(1, "norland", "Nor")], "country_id bigint, country string, capital_city string")
    return requests, sensors, countries


def test_country_months_join_spellings_of_a_unit(spark, tables):
    rows = M.air_quality_by_country_month(raw_frame(spark, ROWS), *tables).collect()
    keys = (md5("norland-Nor"), md5("pm25-\u00b5g/m\u00b3"))
    assert sorted(map(tuple, rows)) == [
        (1, dt.date(2025, 2, 1), "pm25", "\u00b5g/m\u00b3", *keys, 2, 3, 7.0),
        (1, dt.date(2025, 3, 1), "pm25", "\u00b5g/m\u00b3", *keys, 1, 1, 5.0)]


def test_fact_by_sensor(spark, tables):
    requests, sensors, countries = tables
    day = dt.date(2025, 2, 21)
    pulls = raw_frame(spark, ROWS).where((F.col("name") == AQ) & (F.col("pull_date") == day))
    fact = M.fact_air_quality_by_sensor(pulls, requests, sensors.distinct(), countries, day)
    rows = {(r["sensor_id"], r["agg_type_key"], r["agg_value"]): r for r in fact.collect()}
    low, high = md5("min"), md5("max")
    assert {k: r["air_value"] for k, r in rows.items()} == {
        (11, low, 1.0): 4.0, (11, high, 9.0): 4.0, (11, low, 2.0): 3.0, (12, low, 1.0): 10.0, (12, high, 9.0): 10.0,
        (13, low, 1.0): None, (13, high, 9.0): None, (99, low, 1.0): 100.0, (99, high, 9.0): 100.0,
        (None, low, 1.0): 6.0, (None, high, 9.0): 6.0}
    known, unknown = rows[11, high, 9.0], rows[99, high, 9.0]
    assert known["air_key"] == md5("2025-02-21-max-openaq-11") and known["location_key"] == md5("norland-Nor")
    assert unknown["location_key"] is None and unknown["parameter_key"] is None
