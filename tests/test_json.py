"""Strict JSON detection, kinds, flattening and serialization."""

from __future__ import annotations

from pyspark.sql import functions as F

from hazeflow.functions import json as J
from hazeflow.plans import reports as RP

from .fixtures import raw_frame

# Bodies made up for the test: valid values and the kinds of damage landed responses show.
BODIES = [
    ('{"a":1}', True, "object"),
    ('  [1, 2] ', True, "array"),
    ('"text"', True, "string"),
    ("12.5", True, "number"),
    ("true", True, "boolean"),
    ("null", True, "null"),
    ('{"u":"\\u00b5g"}', True, "object"),
    ('{"a":NaN}', False, None),
    ('{"a":1,"a":2}', False, None),
    ('{"results":[{"val', False, None),
    ("<!DOCTYPE html><html></html>", False, None),
    ('{"a":1} trailing', False, None),
    ("1, 2", False, None),
    ('{"a":1}]', False, None),
    ('[1]]x', False, None),
    ('{"a":1}][', False, None),
    ('{"a":1}]{', False, None),
    ("1] [2", False, None),
    ('1,"w":2', False, None),
    ('{"a":"]}[{"}', True, "object"),
    ('{"a":"\\"]"}', True, "object"),
    ("", False, None),
    (None, False, None),
]


def test_strict_json_and_kind(spark):
    df = spark.createDataFrame([(b,) for b, _, _ in BODIES], "body string")
    ok = J.is_strict_json(F.col("body"))
    got = df.select(ok.alias("ok"), F.when(ok, J.json_kind(F.col("body"))).alias("kind")).collect()
    assert [(r["ok"], r["kind"]) for r in got] == [(o, k) for _, o, k in BODIES]


def test_serialize_keeps_text_and_replaces_on_request(spark):
    # made-up payload with an apostrophe, a non-ASCII name and the word Nonetheless
    rows = [(1, "world bank", "API", "c", '{"n":"Côte d\'Ivoire","m":"Nonetheless"}', None, None, 1, "e")]
    raw = spark.createDataFrame(rows, raw_frame(spark).schema)
    plain = RP.json_serialize(raw).first()["json_text"]
    assert "Côte d'Ivoire" in plain and "Nonetheless" in plain
    replaced = RP.json_serialize(raw, replace_none=True).first()["json_text"]
    assert "NULLtheless" in replaced


def test_path_extract_and_error_report(spark):
    raw = raw_frame(spark)
    sizes = {r["id"]: (r["n_observations"], r["n_results"]) for r in RP.json_path_extract(raw).collect()}
    assert sizes[1] == (2, None) and sizes[12] == (None, None) and sizes[15] == (None, 0)
    reasons = {r["id"]: r["reason"] for r in RP.payload_error_report(raw).collect()}
    assert reasons == {12: "error_body", 15: "empty"}


def test_round_and_cast(spark):
    raw = raw_frame(spark).where(F.col("name") == "world bank")
    longs = {(r["id"], r["pos"]): r["value_long"] for r in RP.round_to_integer(raw).collect()}
    assert longs[(4, 0)] == 61 and longs[(1, 1)] == 1005
    dbl = {(r["id"], r["pos"]): r["value_double"] for r in RP.cast_measure_float(raw).collect()}
    assert dbl[(8, 0)] is None and dbl[(8, 1)] == 18.5 and dbl[(7, 0)] == 10.25
