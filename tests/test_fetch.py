"""The fetch job with an injected transport: pacing, errors and secrets."""

from __future__ import annotations

import json

from hazeflow.sources import fetch


class FakeTransport:
    """Answers made up for the test: 500 for one URL, HTML for another, JSON otherwise."""

    def __call__(self, url, params, secret_name):
        if url.endswith("/7"):
            return 500, "text/html", "<html>oops</html>"
        if url.endswith("/8"):
            return 200, "text/html", "<html>not json</html>"
        return 200, "application/json", '{"url": "%s", "key": "%s"}' % (url, secret_name)


class CountingSleep:
    def __init__(self):
        self.calls = 0

    def __call__(self, seconds):
        self.calls += 1


def test_fetch_pauses_and_reports_errors(spark):
    req = spark.createDataFrame([(i, f"https://x.invalid/{i}", "k") for i in range(1, 9)],
                                "request_seq bigint, endpoint string, api_key_ref string").coalesce(1)
    sleep = CountingSleep()
    # a local session runs the Python worker in a separate process, so count pauses per row instead
    rows = {r["request_seq"]: r for r in fetch.fetch_json(req, FakeTransport(), 5, 0.0, None, sleep).collect()}
    assert len(rows) == 8
    assert rows[1]["error"] is None and rows[1]["status_code"] == 200
    assert rows[7]["error"] == "http status 500"
    assert rows[8]["error"].startswith("not json")
    assert "k" in rows[1]["body"]


def test_pause_before_every_fifth_call():
    import pandas as pd
    sleep = CountingSleep()
    run = fetch._fetch_partition(FakeTransport(), 5, 1.0, sleep)
    pdf = pd.DataFrame({"request_seq": range(1, 9), "endpoint": [f"https://x.invalid/{i}" for i in range(1, 9)],
                        "params_json": [None] * 8, "api_key_ref": [None] * 8})
    out = pd.concat(list(run(iter([pdf]))))
    assert len(out) == 8 and sleep.calls == 1
    pdf10 = pd.concat([pdf, pdf.assign(request_seq=pdf.request_seq + 8)]).iloc[:10]
    sleep2 = CountingSleep()
    list(fetch._fetch_partition(FakeTransport(), 5, 1.0, sleep2)(iter([pdf10])))
    assert sleep2.calls == 2


def test_land_responses_once(spark, tmp):
    import os
    req = spark.createDataFrame([(i, f"https://x.invalid/{i}", None) for i in range(1, 6)],
                                "request_seq bigint, endpoint string, api_key_ref string")
    landing = os.path.join(tmp, "landing")
    first = fetch.land_responses(fetch.fetch_json(req, FakeTransport(), 5, 0.0), landing, attempt=1)
    second = fetch.land_responses(fetch.fetch_json(req, FakeTransport(), 5, 0.0), landing, attempt=2)
    ids1 = {r["response_id"] for r in first.collect()}
    ids2 = {r["response_id"] for r in second.collect()}
    assert len(ids1) == 5 and len(ids2) == 5 and not ids1 & ids2
    assert spark.read.parquet(landing).count() == 10


def test_read_response_files(spark, tmp):
    import os
    os.makedirs(os.path.join(tmp, "bodies"))
    # bodies made up for the test, one response per file named by request number
    for seq, body in [(11, '{"results": []}'), (12, '[{"page": 1}, []]')]:
        with open(os.path.join(tmp, "bodies", f"{seq}.json"), "w", encoding="utf-8") as f:
            f.write(body)
    got = {r["request_seq"]: r["body"] for r in fetch.read_response_files(spark, os.path.join(tmp, "bodies")).collect()}
    assert got == {11: '{"results": []}', 12: '[{"page": 1}, []]'}


def test_fetch_sends_the_run_dates_window(spark):
    import datetime as dt
    from hazeflow.sources import manifest
    from hazeflow.sources.tables import REQUESTS_SCHEMA

    class Echo:
        def __call__(self, url, params, secret_name):
            return 200, "application/json", json.dumps(params)

    rows = [(1, "openaq", "API", "air", "https://air.invalid/1", None, 7,
             ("json", None, "2020-01-01", "2020-01-02", 100), "key", dt.date(2025, 3, 2), None),
            (2, "world bank", "API", "x", "https://wb.invalid/2", 1, None,
             ("json", "1999:2023", None, None, None), None, dt.date(2025, 3, 2), None)]
    req = manifest.with_window(spark.createDataFrame(rows, REQUESTS_SCHEMA), dt.date(2025, 3, 2))
    got = {r["request_seq"]: json.loads(r["body"]) for r in fetch.fetch_json(req, Echo()).collect()}
    assert got[1]["datetime_from"] == "2025-03-01" and got[1]["datetime_to"] == "2025-03-02"
    assert got[1]["per_page"] == 100
    assert got[2] == {"format": "json", "date": "1999:2023"}
