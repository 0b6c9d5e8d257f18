"""Landing, daily loads and streams on hand-built landed responses."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hazeflow.operators import sinks as S
from hazeflow.plans import loads as LD
from hazeflow.plans import marts as M
from hazeflow.sources import raw as R
from hazeflow.sources.tables import REQUESTS_SCHEMA, RESPONSES_SCHEMA
from hazeflow.streaming import incremental as INC

from .fixtures import GOLDEN, raw_frame, write_raw

RUN = dt.date(2025, 2, 23)
T0 = dt.datetime(2025, 2, 23, 8, 0)
AIR_BODY = '{"results":[{"value":12.5,"summary":{"min":3,"max":20,"avg":12.5}}]}'


def _requests(spark):
    rows = [
        (101, "openaq", "API", "air pollution measurement", "https://air.invalid/s/1", None, 1, None, "key", RUN, T0),
        (102, "openaq", "API", "air pollution measurement", "https://air.invalid/s/2", None, 2, None, "key", RUN, T0),
        (103, "openaq", "API", "air pollution measurement", "https://air.invalid/s/3", None, 3, None, "key", RUN, T0),
        (104, "world bank", "API", "total population", "https://wb.invalid/x", 1, None, None, None, RUN, T0),
    ]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def _responses(spark):
    # landed responses made up for the test: a retry after a 429, a duplicate
    # delivery, an HTML page with status 200, JSON with NaN, and a late attempt
    t = T0 + dt.timedelta(minutes=5)
    rows = [
        (1, 101, 1, 429, "application/json", '{"detail":"slow down"}', t),
        (2, 101, 2, 200, "application/json", AIR_BODY, t),
        (2, 101, 2, 200, "application/json", AIR_BODY, t),
        (3, 102, 1, 200, "text/html", "<html>busy</html>", t),
        (4, 102, 2, 200, "application/json", '{"results":[{"value":NaN}]}', t),
        (5, 103, 1, 200, "application/json", '{"results":[{"value":1.0,"summary":{"min":1}}]}', t),
        (6, 103, 2, 200, "application/json", '{"results":[{"value":2.0,"summary":{"min":2}}]}', t),
        (7, 104, 1, 200, "application/json", '[{"page":1},[{"date":"2023","value":2000}]]', t),
    ]
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def test_ingest_appends_once(spark, tmp):
    raw_path = write_raw(spark, os.path.join(tmp, "data_source"))
    req, resp = _requests(spark), _responses(spark)
    added = LD.ingest_landed_responses(spark, raw_path, req, resp, os.path.join(tmp, "quarantine"),
                                       os.path.join(tmp, "unanswered"))
    unanswered = S.read_table(spark, os.path.join(tmp, "unanswered")).collect()
    assert [(r["request_seq"], r["last_status"]) for r in unanswered] == [(102, 200)]
    quarantined = sorted(r["response_id"] for r in S.read_table(spark, os.path.join(tmp, "quarantine")).collect())
    assert quarantined == [1, 3, 4]
    rows = {r["request_seq"]: r for r in added.collect()}
    assert set(rows) == {101, 103, 104}
    assert min(r["id"] for r in rows.values()) > 18
    assert len({r["id"] for r in rows.values()}) == 3
    assert rows[101]["raw_data"] == AIR_BODY and rows[101]["pull_date"] == RUN
    again = LD.ingest_landed_responses(spark, raw_path, req, resp)
    assert again.count() == 0
    assert R.raw_scan(spark, raw_path).count() == len(GOLDEN) + 3


def test_load_air_quality_twice(spark, tmp):
    wh = tmp
    write_raw(spark, os.path.join(wh, "data_source"))
    req, resp = _requests(spark), _responses(spark)
    first = sorted(tuple(r) for r in LD.load_air_quality(spark, wh, req, resp, RUN).collect())
    second = sorted(tuple(r) for r in LD.load_air_quality(spark, wh, req, resp, RUN).collect())
    assert first == second
    stats = sorted((r[-2], r[-1]) for r in first)
    # two summaries (sensor 1 and sensor 3) and their statistics
    assert stats == sorted([(3.0, 12.5), (20.0, 12.5), (12.5, 12.5), (2.0, 2.0)])
    dims = {n: S.read_table(spark, os.path.join(wh, n)).count()
            for n in ["dim_location", "dim_air_parameter", "dim_agg_type", "dim_source"]}
    # the air load lands only air requests, so only the air source is staged that day
    assert dims == {"dim_location": 1, "dim_air_parameter": 1, "dim_agg_type": 3, "dim_source": 1}
    dim_date = S.read_table(spark, os.path.join(wh, "dim_date"))
    assert dim_date.where(F.col("date_key") == M.K.surrogate_key(F.lit(2025), F.lit(2), F.lit(23))).count() == 1


def test_load_indicators(spark, tmp):
    write_raw(spark, os.path.join(tmp, "data_source"))
    out = LD.load_indicators(spark, tmp, _requests(spark), _responses(spark), RUN)
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["total_population"] == 2000
    assert S.read_table(spark, os.path.join(tmp, "checks/indicator_orphan_keys")).count() == 0
    dim_date = S.read_table(spark, os.path.join(tmp, "dim_date"))
    assert dim_date.where(F.col("date_key") == rows[0]["date_key"]).count() == 1


def test_incremental_air_load_matches_history_and_restarts(spark, tmp):
    raw_path = os.path.join(tmp, "data_source")
    first, rest = GOLDEN[:14], GOLDEN[14:]
    write_raw(spark, raw_path, first)
    ck = os.path.join(tmp, "ck")
    INC.incremental_air_load(spark, raw_path, tmp, ck, max_files_per_batch=1)
    from .fixtures import raw_frame
    S.append_raw(raw_frame(spark, rest), raw_path)
    out = INC.incremental_air_load(spark, raw_path, tmp, ck, max_files_per_batch=2)
    expected = M.air_quality_history(R.raw_scan(spark, raw_path)).drop("pull_date")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in expected.collect())
    # a restart with nothing new changes nothing
    again = INC.incremental_air_load(spark, raw_path, tmp, ck)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in expected.collect())


def test_incremental_indicator_load(spark, tmp):
    raw_path = write_raw(spark, os.path.join(tmp, "data_source"))
    out = INC.incremental_indicator_load(spark, raw_path, tmp, os.path.join(tmp, "ck"), max_files_per_batch=1)
    got = {(r["pull_date"], r["total_population"]) for r in out.collect()}
    assert (dt.date(2025, 2, 21), 900) in got and (dt.date(2025, 2, 20), 1) in got


def test_stream_landed_responses(spark, tmp):
    raw_path = write_raw(spark, os.path.join(tmp, "data_source"))
    landing = os.path.join(tmp, "landing")
    _responses(spark).repartition(3, "response_id").write.parquet(landing)
    req = _requests(spark)
    out = INC.stream_landed_responses(spark, landing, req, raw_path, tmp, os.path.join(tmp, "ck"), 1)
    rows = out.collect()
    assert sorted(r["request_seq"] for r in rows) == [101, 103, 104]
    assert len({r["id"] for r in rows}) == 3
    # landing the same responses again stores nothing new
    _responses(spark).write.mode("append").parquet(landing)
    INC.stream_landed_responses(spark, landing, req, raw_path, tmp, os.path.join(tmp, "ck"))
    assert R.raw_scan(spark, raw_path).count() == len(GOLDEN) + 3


def test_contract_failure_leaves_fact_untouched(spark, tmp):
    import pytest

    from hazeflow.operators import quality as Q

    write_raw(spark, os.path.join(tmp, "data_source"))
    req, resp = _requests(spark), _responses(spark)
    LD.load_air_quality(spark, tmp, req, resp, RUN)
    before = S.current_version(spark, os.path.join(tmp, "fact_air_quality"))
    assert S.read_table(spark, os.path.join(tmp, "checks/orphan_keys")).count() == 0
    # a declaration that the computed fact cannot meet: agg_value declared as an integer
    wrong = {"fact_air_quality": [
        {"column_name": c, "data_type": "integer" if c == "agg_value" else ("float" if c == "air_value" else "varchar"),
         "max_length": None} for c in M.AIR_FACT_COLUMNS]}
    with pytest.raises(Q.CheckFailed):
        LD.load_air_quality(spark, tmp, req, resp, RUN, contracts=wrong)
    assert S.current_version(spark, os.path.join(tmp, "fact_air_quality")) == before


def test_daily_air_loads_in_sequence(spark, tmp):
    """Runs for successive days on the hand-built raw rows, with nothing landed."""
    write_raw(spark, os.path.join(tmp, "data_source"))
    req = spark.createDataFrame([], REQUESTS_SCHEMA)
    resp = spark.createDataFrame([], RESPONSES_SCHEMA)

    def run(day):
        return LD.load_air_quality(spark, tmp, req, resp, dt.date.fromisoformat(day))

    def size(name):
        return S.read_table(spark, os.path.join(tmp, name)).count()

    assert run("2025-02-20").count() == 1
    assert run("2025-02-21").count() == 4  # the fact holds only the run date
    assert (size("dim_agg_type"), size("dim_source"), size("dim_location"), size("dim_air_parameter")) == (5, 2, 1, 1)
    assert M.air_quality_history(R.raw_scan(spark, os.path.join(tmp, "data_source"))) \
        .where("pull_date <= DATE '2025-02-21'").count() == 5
    assert run("2025-02-22").count() == 2
    assert size("checks/duplicate_air_keys") == 1
    assert run("2025-02-23").count() == 0


def test_raw_append_keeps_wall_clock_time_in_any_session_zone(spark, tmp):
    from hazeflow.plans import jobs

    from .conftest import data_dir

    folder = data_dir("sf0.001")
    jobs.partition_raw_table(spark, folder, os.path.join(tmp, "data_source"))
    top = R.raw_scan(spark, os.path.join(tmp, "data_source")).agg({"id": "max"}).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = jobs.raw_append(spark, folder, tmp, pulled_at=dt.datetime(2026, 4, 1, 0, 30))
        added = out.where(F.col("id") > top).select("pull_timestamp", "pull_date").distinct().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r["pull_timestamp"], r["pull_date"]) for r in added] == [(dt.datetime(2026, 4, 1, 0, 30), dt.date(2026, 4, 1))]


def test_stream_returns_rows_of_earlier_runs(spark, tmp):
    """Stopped between two landings, the stream still returns all that it stored."""
    raw_path, landing, ck = os.path.join(tmp, "data_source"), os.path.join(tmp, "landing"), os.path.join(tmp, "ck")
    S.write_raw_layout(raw_frame(spark), raw_path)
    req, resp = _requests(spark), _responses(spark)
    resp.where("request_seq = 101").write.mode("append").parquet(landing)
    first = INC.stream_landed_responses(spark, landing, req, raw_path, tmp, ck)
    assert [r["request_seq"] for r in first.collect()] == [101]
    resp.where("request_seq > 101").write.mode("append").parquet(landing)
    second = INC.stream_landed_responses(spark, landing, req, raw_path, tmp, ck)
    assert sorted(r["request_seq"] for r in second.collect()) == [101, 103, 104]


def test_incremental_loads_without_readings_are_empty(spark, tmp):
    raw = raw_frame(spark).withColumn("raw_data", F.when(F.col("name") == "openaq", '{"results":[]}').otherwise("[{},[]]"))
    raw_path = os.path.join(tmp, "data_source")
    S.write_raw_layout(raw, raw_path)
    assert INC.incremental_air_load(spark, raw_path, tmp, os.path.join(tmp, "a")).count() == 0
    assert INC.incremental_indicator_load(spark, raw_path, tmp, os.path.join(tmp, "b")).count() == 0


def test_each_load_keeps_the_others_quarantine(spark, tmp):
    raw_path, bad = os.path.join(tmp, "data_source"), os.path.join(tmp, "quarantine")
    S.write_raw_layout(raw_frame(spark), raw_path)
    req = _requests(spark)
    resp = _responses(spark).unionByName(_responses(spark).where("response_id = 3").withColumns(
        {"response_id": F.lit(9).cast("bigint"), "request_seq": F.lit(104).cast("bigint")}))
    for source in ("openaq", "world bank", "openaq"):
        LD.ingest_landed_responses(spark, raw_path, req.where(F.col("source") == source), resp, bad)
    assert sorted(r["response_id"] for r in S.read_table(spark, bad).collect()) == [1, 3, 4, 9]
