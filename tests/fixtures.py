"""Small hand-built raw rows shared by the tests.

All payloads below are made up for the tests; they imitate the shapes of the
indicator and air-quality APIs, with the dirt the jobs must handle.
"""

from __future__ import annotations

import datetime as dt
import json

from hazeflow.operators.sinks import write_raw_layout
from hazeflow.sources.tables import RAW_SCHEMA

WB = "world bank"
AQ = "openaq"

GOLDEN = [
    (1, WB, "total population", "2025-02-21", [{"page": 1}, [{"date": "2023", "value": 1000}, {"date": "2022", "value": 1005}]]),
    (2, WB, "total urban population", "2025-02-21", [{"page": 1}, [{"date": "2023", "value": 600}, {"date": "2022", "value": 522}]]),
    (3, WB, "total rural population", "2025-02-21", [{"page": 1}, [{"date": "2023", "value": 400}, {"date": "2022", "value": 378}]]),
    (4, WB, "largest city population", "2025-02-21", '[{"page":1},[{"date":"2023","value":60.5},{"date":"2022","value":58}]]'),
    (5, WB, "urban population percentage", "2025-02-21", [{"page": 1}, [{"date": "2023", "value": 60.0}, {"date": "2022", "value": 58}]]),
    (6, WB, "rural population percentage", "2025-02-21", [{"page": 1}, [{"date": "2023", "value": 40.0}, {"date": "2022", "value": 42}]]),
    (7, WB, "largest city population percentage", "2025-02-21", [{"page": 1}, [{"date": "2023", "value": 10.25}]]),
    (8, WB, "air pollution mean annual exposure", "2025-02-21", [{"page": 1}, [{"date": "2023", "value": None}, {"date": "2022", "value": 18.5}]]),
    (9, WB, "total population", "2025-02-21", [{"page": 1}, [{"date": "2023", "value": 1010}, {"date": "2022", "value": 900}]]),
    (10, WB, "total population", "2025-02-20", [{"page": 1}, [{"date": "2023", "value": 1}]]),
    (11, WB, "unlisted series", "2025-02-21", [{"page": 1}, [{"date": "2021", "value": "n/a"}]]),
    (12, WB, "total population", "2025-02-21", [{"message": "invalid request"}]),
    (13, AQ, "air pollution measurement", "2025-02-21", '{"results":[{"value":30.5,"summary":{"min":10,"max":50,"avg":30.5,"sd":null}}]}'),
    (14, AQ, "air pollution measurement", "2025-02-21", '{"results":[{"value":30.0,"summary":{"sd":null,"avg":30.50,"max":5e1,"min":10.0}}]}'),
    (15, AQ, "air pollution measurement", "2025-02-21", '{"results":[]}'),
    (16, AQ, "air pollution measurement", "2025-02-20", '{"results":[{"value":5,"summary":{"median":4}},{"value":6}]}'),
    (17, "OpenAQ", "air pollution measurement", "2025-02-21", '{"results":[{"value":1,"summary":{"min":1}}]}'),
    (18, AQ, "air pollution measurement", "2025-02-22", '{"results":[{"value":7,"summary":{"min":1}},{"value":8,"summary":{"min":2}}]}'),
]


def raw_rows(rows=GOLDEN):
    out = []
    for rid, name, ctx, day, payload in rows:
        text = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
        d = dt.date.fromisoformat(day)
        out.append((rid, name, "API", ctx, text, d, dt.datetime.combine(d, dt.time()), rid, f"https://x.invalid/{ctx}"))
    return out


def raw_frame(spark, rows=GOLDEN):
    return spark.createDataFrame(raw_rows(rows), RAW_SCHEMA)


def write_raw(spark, path, rows=GOLDEN):
    write_raw_layout(raw_frame(spark, rows), path)
    return path
