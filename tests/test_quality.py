"""Checks pass on clean input and report dirty input."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from hazeflow.operators import quality as Q


def test_unique_and_primary_key(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [(r["k"], r["occurrences"]) for r in Q.check_unique(df, "k").collect()] == [("a", 2)]
    pk = Q.check_primary_key(df, "k").first()
    assert (pk["n_rows"], pk["n_non_null"], pk["n_distinct"], pk["passed"]) == (5, 3, 2, False)
    with pytest.raises(Q.CheckFailed):
        Q.require(Q.check_unique(df, "k"), "unique")


def test_null_checks(spark):
    # one SQL null payload and one JSON null payload: only the first is a violation
    df = spark.createDataFrame([(1, None), (2, "null"), (None, "{}")], "id bigint, raw_data string")
    r = Q.check_null_count(df, "raw_data").first()
    assert r["null_count"] == 1 and not r["passed"]
    got = sorted((r["id"] or 0, r["column_name"]) for r in Q.check_not_null(df, "id", ["id", "raw_data"]).collect())
    assert got == [(0, "id"), (1, "raw_data")]


def test_contract_problems(spark):
    declared = [
        {"column_name": "agg_type_key", "data_type": "varchar", "max_length": 33},
        {"column_name": "name", "data_type": "varchar", "max_length": 50},
        {"column_name": "n", "data_type": "integer", "max_length": None},
        {"column_name": "gone", "data_type": "float", "max_length": None},
    ]
    df = spark.createDataFrame([("k", "x" * 51, 1.5, "e")], "agg_type_key string, name string, n double, extra string")
    got = sorted((r["column_name"], r["problem"], r["n_rows"]) for r in Q.check_contract(spark, df, "m", declared).collect())
    assert got == [("extra", "extra", None), ("gone", "missing", None), ("n", "type", None), ("name", "too_long", 1)]
    ok = spark.createDataFrame([("k", "é" * 50, 1, 2.0)], "agg_type_key string, name string, n int, gone double")
    assert Q.check_contract(spark, ok, "m", declared).count() == 0


def test_schema_change(spark):
    stored = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    incoming = T.StructType([T.StructField("k", T.StringType(), False), T.StructField("v", T.StringType()),
                             T.StructField("w", T.IntegerType())])
    got = sorted(tuple(r) for r in Q.check_schema_change(spark, stored, incoming).collect())
    assert got == [("v", "retyped"), ("w", "added")]


def test_foreign_key_orphans(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("z",), (None,)], "k string")
    dim = spark.createDataFrame([("a",), ("b",)], "k string")
    got = [(r["orphan_key"], r["n_rows"]) for r in Q.check_foreign_key(fact, "k", dim, "k").collect()]
    assert got == [("z", 1)]
