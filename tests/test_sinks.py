"""Versioned replace, keyed upsert and partition rewrites."""

from __future__ import annotations

import os

import pytest

from hazeflow.operators import quality as Q
from hazeflow.operators import sinks as S


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k string, v bigint")


def test_upsert_semantics(spark, tmp):
    t = os.path.join(tmp, "dim")
    S.upsert(_kv(spark, [("a", 1), ("b", 2)]), t, "k")
    out = S.upsert(_kv(spark, [("b", 3), ("c", 4)]), t, "k")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 3), ("c", 4)]
    again = S.upsert(_kv(spark, [("b", 3), ("c", 4)]), t, "k")
    assert sorted(tuple(r) for r in again.collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_upsert_computes_the_batch_once(spark, tmp):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    t = os.path.join(tmp, "dim")
    for rows in ([("a", 1), ("b", 2)], [("b", 3), ("c", None), ("", 4)]):
        before = computed.value
        out = S.upsert(_kv(spark, rows).mapInArrow(counted, "k string, v bigint"), t, "k")
        assert computed.value - before == len(rows)
    assert {tuple(r) for r in out.collect()} == {("a", 1), ("b", 3), ("c", None), ("", 4)}


def test_upsert_leaves_a_callers_cache_alone(spark, tmp):
    batch = _kv(spark, [("a", 1)]).persist()
    S.upsert(batch, os.path.join(tmp, "dim"), "k")
    assert batch.storageLevel.useMemory
    batch.unpersist()


def test_upsert_refuses_bad_keys_and_schema(spark, tmp):
    t = os.path.join(tmp, "dim")
    S.upsert(_kv(spark, [("a", 1)]), t, "k")
    before = S.current_version(spark, t)
    with pytest.raises(Q.CheckFailed):
        S.upsert(_kv(spark, [("b", 1), ("b", 2)]), t, "k")
    with pytest.raises(Q.CheckFailed):
        S.upsert(_kv(spark, [(None, 1)]), t, "k")
    with pytest.raises(Q.CheckFailed):
        S.upsert(spark.createDataFrame([("a", "x")], "k string, v string"), t, "k")
    assert S.current_version(spark, t) == before
    assert [tuple(r) for r in S.read_table(spark, t).collect()] == [("a", 1)]


def test_replace_survives_failed_write(spark, tmp):
    t = os.path.join(tmp, "fact")
    S.replace_table(_kv(spark, [("a", 1)]), t)
    bad = spark.createDataFrame([("x", "not a number")], "k string, v string").selectExpr("k", "CAST(v AS BIGINT) AS v")
    with pytest.raises(Exception):
        S.replace_table(bad, t)
    assert [tuple(r) for r in S.read_table(spark, t).collect()] == [("a", 1)]
    S.replace_table(_kv(spark, [("b", 2)]), t)
    assert [tuple(r) for r in S.read_table(spark, t).collect()] == [("b", 2)]


def test_replace_partitions_keeps_other_dates(spark, tmp):
    t = os.path.join(tmp, "hist")
    S.replace_partitions(spark.createDataFrame([("d1", 1), ("d2", 2)], "d string, v int"), t, "d")
    S.replace_partitions(spark.createDataFrame([("d2", 5)], "d string, v int"), t, "d")
    assert sorted((r["d"], r["v"]) for r in spark.read.parquet(t).collect()) == [("d1", 1), ("d2", 5)]


def test_staging_view_sees_later_appends(spark, tmp):
    import datetime as dt

    from hazeflow.plans import jobs
    from hazeflow.operators.sinks import append_raw

    from .fixtures import raw_frame, write_raw

    write_raw(spark, os.path.join(tmp, "data_source"))
    day = dt.date(2025, 2, 21)
    view = jobs.publish_staging_view(spark, tmp, day, view="stg_test_air")
    before = spark.table("stg_test_air").count()
    assert before == view.count() == 3
    extra = [(99, "openaq", "air pollution measurement", "2025-02-21", '{"results":[]}')]
    append_raw(raw_frame(spark, extra), os.path.join(tmp, "data_source"))
    assert spark.table("stg_test_air").count() == before + 1


def test_failed_append_shows_readers_nothing(spark, tmp):
    from pyspark.sql import functions as F

    from hazeflow.sources.raw import raw_scan

    from .fixtures import GOLDEN, raw_frame, write_raw

    path = write_raw(spark, os.path.join(tmp, "data_source"))
    late = raw_frame(spark).withColumn("context", F.when(F.col("id") == 18, F.raise_error(F.lit("lost"))).otherwise(F.col("context")))
    with pytest.raises(Exception, match="lost"):
        S.append_raw(late, path)
    assert raw_scan(spark, path).count() == len(GOLDEN)
    S.append_raw(raw_frame(spark), path)
    assert raw_scan(spark, path).count() == 2 * len(GOLDEN)
