"""Calls stop at the first usable answer, and a day's load goes from calls to facts once."""

from __future__ import annotations

import datetime as dt
import os

from hazeflow.operators import sinks as S
from hazeflow.plans import loads as LD
from hazeflow.sources import fetch, raw
from hazeflow.sources.tables import REQUESTS_SCHEMA, RESPONSES_SCHEMA

from .fixtures import GOLDEN, write_raw

RUN = dt.date(2025, 2, 23)
T0 = dt.datetime(2025, 2, 23, 8, 0)
FIRST = '{"results":[{"value":12.5,"summary":{"min":3,"max":20}}]}'


def _requests(spark, run=RUN):
    air = [(k, "openaq", "API", "air pollution measurement", f"https://air.invalid/s/{k}", None, k, None, "key", run, T0)
           for k in (101, 102, 103)]
    return spark.createDataFrame(
        [*air, (104, "world bank", "API", "total population", "https://wb.invalid/x", 1, None, None, None, run, T0)], REQUESTS_SCHEMA)


def _responses(spark):
    # made up for the test: repeated deliveries, a repeated key, NaN, cut-off JSON, two usable answers
    rows = [
        (1, 101, 1, 429, '{"detail":"slow down"}'), (2, 101, 2, 200, FIRST), (2, 101, 2, 200, FIRST),
        (3, 101, 3, 200, '{"results":[{"value":99,"summary":{"min":99}}]}'),
        (4, 102, 1, 200, '{"a":1,"a":2}'), (5, 102, 2, 200, '{"results":[{"value":NaN}]}'), (6, 102, 3, 200, '{"results":['),
        (7, 104, 1, 200, '[{"page":1},[{"date":"2023","value":2000}]]'),
    ]
    return spark.createDataFrame([(i, q, n, s, "application/json", b, T0) for i, q, n, s, b in rows], RESPONSES_SCHEMA)


def test_calls_stop_at_the_first_usable_answer(spark):
    requests = fetch.with_recorded(_requests(spark), _responses(spark))
    made = fetch.call_until_usable(requests, fetch.recorded_calls, pause_seconds=0).collect()
    assert sorted((r["request_seq"], r["attempt"], r["status_code"]) for r in made) == [
        (101, 1, 429), (101, 2, 200), (102, 1, 200), (102, 2, 200), (102, 3, 200), (104, 1, 200)]


class Flaky:
    """Fails once per address, then answers with what it was asked."""

    def __init__(self):
        self.seen = set()

    def __call__(self, url, params, secret):
        if url not in self.seen:
            self.seen.add(url)
            raise ConnectionError("down")
        return 200, "application/json", f'["{params.get("datetime_from")}", "{secret}"]'


def test_http_calls_repeat_after_errors_and_pause(spark, tmp):
    pauses = os.path.join(tmp, "pauses")

    def pause(seconds):
        with open(pauses, "a") as file:
            file.write(f"{seconds}\n")

    made = fetch.call_until_usable(_requests(spark).coalesce(1), fetch.HttpCalls(Flaky()), sleep=pause).collect()
    assert [(r["attempt"], r["status_code"]) for r in sorted(made)] == [(1, None), (2, 200)] * 4
    assert open(pauses).read().split() == ["1.0"]  # before the fifth of eight calls


def test_a_day_from_calls_to_facts_and_again(spark, tmp):
    write_raw(spark, os.path.join(tmp, "data_source"))
    day = fetch.with_recorded(_requests(spark), _responses(spark))
    rows = [sorted(map(tuple, LD.fetch_and_load_day(spark, tmp, day, RUN, fetch.recorded_calls, pause_seconds=0).collect()),
                   key=str) for _ in range(2)]
    assert rows[0] == rows[1]
    found = {(m, c): [] for m, _, c, _ in rows[0]}
    for model, _, column, value in rows[0]:
        found[model, column].append(value)
    assert sorted(found["fact_air_quality", "agg_value"]) == [3.0, 20.0]
    assert found["fact_air_quality", "air_value"] == [12.5, 12.5]
    assert found["fact_urban_expansion", "total_population"] == [2000.0]
    assert found["fact_urban_expansion", "air_pollution_pm25"] == [None]
    assert len(found) == 10

    stored = raw.raw_scan(spark, os.path.join(tmp, "data_source"))
    assert stored.count() == stored.select("id").distinct().count() == len(GOLDEN) + 2
    # the second run called only the two requests without an answer, and lists them
    called = S.read_table(spark, os.path.join(tmp, "called_requests")).collect()
    assert sorted((r["request_seq"], r["params"]) for r in called) == [(102, None), (103, None)]
    missing = S.read_table(spark, os.path.join(tmp, "checks/unanswered_requests")).collect()
    assert {r["request_seq"] for r in missing} == {102, 103}
    assert {r["request_seq"] for r in S.read_table(spark, os.path.join(tmp, "quarantine")).collect()} == {102}
