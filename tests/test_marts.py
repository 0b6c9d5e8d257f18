"""The marts on hand-built raw rows with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hazeflow.functions import keys as K
from hazeflow.plans import marts as M
from hazeflow.sources import raw as R

from .fixtures import raw_frame

D = dt.date(2025, 2, 21)


def test_fact_urban_expansion_golden(spark):
    fact = M.fact_urban_expansion(R.stage_indicators(raw_frame(spark), D), with_year=True)
    rows = {r["year_text"]: r for r in fact.collect()}
    assert set(rows) == {"2021", "2022", "2023"}
    measures = M.MEASURE_COLUMNS
    assert all(rows["2021"][m] is None for m in measures)
    assert [rows["2022"][m] for m in measures] == [900, 522, 378, 58, 58.0, 42.0, None, 18.5]
    # the smallest number wins as a number (900 < 1005), and 60.5 rounds to 61
    assert [rows["2023"][m] for m in measures] == [1000, 600, 400, 61, 60.0, 40.0, 10.25, None]
    r = rows["2023"]
    assert r["urban_key"] == "edf1e38111b627ea2f60c00fdf923e00"
    assert r["source_key"] == "7d0b46bbd4a77de9eaafd3f89b820fa0"
    assert r["location_key"] == "237b90f7fdfa2e0e7a47aa544d6390aa"
    assert r["date_key"] == "06c0525a9afa7a9785fe4b919125c611"
    assert dict(fact.dtypes)["total_population"] == "bigint"


def _air(spark, day):
    stats = M.air_statistics(R.stage_air(raw_frame(spark), day), day)
    return sorted((r["key"], r["value"], r["air_value"]) for r in stats.collect())


def test_air_statistics_golden(spark):
    # equal summaries spelled differently collapse; the null statistic keeps its row
    assert _air(spark, D) == sorted([("avg", 30.5, 30.0), ("max", 50.0, 30.0), ("min", 10.0, 30.0), ("sd", None, 30.0)])
    assert _air(spark, dt.date(2025, 2, 20)) == [("median", 4.0, 5.0)]
    assert _air(spark, dt.date(2025, 2, 22)) == [("min", 1.0, 7.0), ("min", 2.0, 8.0)]
    assert _air(spark, dt.date(2025, 2, 23)) == []


def test_fact_air_quality_keys(spark):
    stats = M.air_statistics(R.stage_air(raw_frame(spark), D), D)
    fact = M.fact_air_quality(stats)
    avg = fact.where(F.col("agg_type_key") == "e322d423f075b0ab2daad27011d24909").collect()
    assert len(avg) == 1
    assert avg[0]["air_key"] == "d55f5e06fb198dd8b51cf3378284a955"
    assert avg[0]["date_key"] == "d11e06910363af0c880f52e0dca92c98"
    assert avg[0]["source_key"] == "5e2bd8adecc6f822aeb8f8d3c927f22b"
    assert avg[0]["parameter_key"] == "f31d8af0ecb53b2e715b7c8dde39df71"
    assert fact.columns == M.AIR_FACT_COLUMNS
    # two summaries on one day give a duplicate air key, and both rows stay
    f22 = M.fact_air_quality(M.air_statistics(R.stage_air(raw_frame(spark), dt.date(2025, 2, 22))))
    assert f22.count() == 2 and f22.select("air_key").distinct().count() == 1


def test_dimensions(spark):
    raw = raw_frame(spark)
    stats = M.air_statistics(R.stage_air(raw, D), D)
    assert sorted(r["name"] for r in M.dim_agg_type(stats).collect()) == ["avg", "max", "min", "sd"]
    src = M.dim_source(R.stage_indicators(raw, D), R.stage_air(raw, D)).collect()
    assert sorted(r["name"] for r in src) == ["openaq", "world bank"]
    assert M.dim_location(spark).first()["location_key"] == "237b90f7fdfa2e0e7a47aa544d6390aa"
    assert M.dim_air_parameter(spark).first()["parameter_key"] == "f31d8af0ecb53b2e715b7c8dde39df71"


def test_surrogate_key_nulls_and_separator(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), (None, "x"), ("", "x")], "p string, q string")
    keys = [r[0] for r in df.select(K.surrogate_key("p", "q")).collect()]
    assert keys[0] == keys[1]  # the separator is not escaped
    assert keys[2] != keys[3]  # null and empty differ
    assert keys[2] == spark.sql("SELECT md5('_dbt_utils_surrogate_key_null_-x')").first()[0]


def test_history_equals_daily_runs(spark):
    raw = raw_frame(spark)
    hist = sorted(tuple(r) for r in M.air_quality_history(raw).drop("pull_date").collect())
    daily = []
    for d in ["2025-02-20", "2025-02-21", "2025-02-22"]:
        day = dt.date.fromisoformat(d)
        daily += [tuple(r) for r in M.fact_air_quality(M.air_statistics(R.stage_air(raw, day), day)).collect()]
    assert hist == sorted(daily)


def test_fact_has_one_shuffle(spark):
    fact = M.fact_urban_expansion(R.stage_indicators(raw_frame(spark), D))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
