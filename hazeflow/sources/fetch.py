"""Fetching JSON over HTTP as a distributed job over the request manifest.

Each partition of the manifest is fetched by one Python worker, which pauses
before every ``pause_every``-th call it makes; the number of partitions bounds
the total request rate.  The transport is injectable so the job can be run
against any HTTP client, a replay of landed responses, or a test double.
Secrets are looked up inside the transport by name, so a key never appears in
a column or a query plan.  Responses should be written once and read back:
every action on a lazy fetch would repeat the calls.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.operators.sinks import path_exists, replace_table
from hazeflow.sources.tables import RESPONSES_SCHEMA

FETCH_SCHEMA = (
    "request_seq BIGINT, endpoint STRING, status_code INT, content_type STRING, "
    "body STRING, error STRING, fetched_at TIMESTAMP_NTZ"
)

HELD = 20  # responses that a worker holds before it passes them on

# A transport takes (url, params, secret_name) and returns (status, content_type, body).
Transport = Callable[[str, dict, "str | None"], tuple]


class UrllibTransport:
    """HTTP GET with a timeout; the API key is read from ``secrets`` by name."""

    def __init__(self, secrets: dict | None = None, timeout: float = 30.0, header: str = "X-API-Key"):
        self.secrets = secrets or {}
        self.timeout = timeout
        self.header = header

    def __call__(self, url: str, params: dict, secret_name):
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        req = urllib.request.Request(f"{url}?{query}" if query else url)
        if secret_name and secret_name not in self.secrets:
            raise LookupError(f"no secret named {secret_name}")
        if secret_name:
            req.add_header(self.header, self.secrets[secret_name])
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.headers.get("Content-Type") if e.headers else None, e.read().decode("utf-8", "replace")


def _fetch_partition(transport: Transport, pause_every: int, pause_seconds: float,
                     sleep: Callable[[float], None]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        calls = 0
        for pdf in (b[i:i + HELD] for b in batches for i in range(0, len(b), HELD)):
            out = []
            for row in pdf.itertuples(index=False):
                if pause_every and calls and calls % pause_every == pause_every - 1:
                    sleep(pause_seconds)
                calls += 1
                params = json.loads(row.params_json) if row.params_json else {}
                status = ctype = body = error = None
                try:
                    status, ctype, body = transport(row.endpoint, params, row.api_key_ref)
                    if status != 200:
                        error = f"http status {status}"
                    else:
                        try:
                            json.loads(body)
                        except (TypeError, ValueError) as e:
                            error = f"not json: {e}"
                except Exception as e:
                    error = f"request failed: {type(e).__name__}: {e}"
                out.append((row.request_seq, row.endpoint, status, ctype, body, error,
                            pd.Timestamp.now(tz="UTC").tz_localize(None)))
            yield pd.DataFrame(out, columns=["request_seq", "endpoint", "status_code", "content_type",
                                             "body", "error", "fetched_at"])
    return run


def fetch_json(requests: DataFrame, transport: Transport | None = None, pause_every: int = 5,
               pause_seconds: float = 1.0, partitions: int | None = None,
               sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Call each request's endpoint with its parameters and secret.

    One output row per request: status, content type, body, and ``error``
    (null on success; the HTTP status or the parse or transport error
    otherwise, so that distinct failures stay distinct).  With the default
    ``pause_every=5`` a worker pauses before its 5th, 10th, ... call.
    """
    transport = transport or UrllibTransport()
    df = requests.select(
        "request_seq", "endpoint",
        F.to_json(F.col("params")).alias("params_json") if "params" in requests.columns
        else F.lit(None).cast("string").alias("params_json"),
        F.col("api_key_ref") if "api_key_ref" in requests.columns else F.lit(None).cast("string").alias("api_key_ref"),
    )
    if partitions:
        df = df.repartition(partitions, "request_seq")
    return df.mapInPandas(_fetch_partition(transport, pause_every, pause_seconds, sleep), FETCH_SCHEMA)


# Answers a request's calls: takes the request's row and yields (status, content_type, body) once per call.
Calls = Callable[[object], Iterator[tuple]]


@dataclass(frozen=True)
class HttpCalls:
    """Calls each request's endpoint, up to ``attempts`` times; an error counts as an answer without status."""

    transport: Transport = field(default_factory=UrllibTransport)
    attempts: int = 3

    def __call__(self, request) -> Iterator[tuple]:
        for _ in range(self.attempts):
            try:
                yield self.transport(request.endpoint, json.loads(request.params_json or "{}"), request.api_key_ref)
            except Exception as e:
                yield None, None, f"request failed: {type(e).__name__}: {e}"


def recorded_calls(request) -> Iterator[tuple]:
    """Answers from responses that travel with the request; see ``with_recorded``."""
    return ((r["status_code"], r["content_type"], r["body"]) for r in (request.recorded if request.recorded is not None else ()))


def with_recorded(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests with their distinct landed responses, in the order of attempts, in ``recorded``."""
    own = responses.join(requests.select("request_seq"), "request_seq", "left_semi").dropDuplicates(["response_id"])
    answers = own.groupBy("request_seq").agg(F.sort_array(F.collect_list(
        F.struct("attempt", "response_id", "status_code", "content_type", "body"))).alias("recorded"))
    return requests.join(answers, "request_seq", "left")


def is_usable(status, body) -> bool:
    """Status 200 and a body that is one JSON value, without NaN or repeated keys."""
    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def refuse(constant):
        raise ValueError(constant)

    try:
        json.loads(body, object_pairs_hook=unique, parse_constant=refuse)
        return status == 200
    except (TypeError, ValueError, RecursionError):
        return False


def call_until_usable(requests: DataFrame, calls: Calls | None = None, pause_every: int = 5, pause_seconds: float = 1.0,
                      partitions: int | None = None, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Call every request until its first usable answer, or until ``calls`` has no more.

    Returns one row per call, in the landed-response layout without ``response_id``.  A request
    that fails doesn't stop the others.  Each worker pauses before every fifth call that it makes.
    """
    calls = calls or HttpCalls()
    kept = [c for c in ("request_seq", "endpoint", "api_key_ref", "recorded") if c in requests.columns]
    rows = requests.select(*kept, F.to_json("params").alias("params_json"))
    if partitions:
        rows = rows.repartition(partitions, "request_seq")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = paused = 0
        for request in (r for b in batches for r in b.itertuples(index=False)):
            out, answers, attempt = [], calls(request), 0
            while not (out and is_usable(out[-1][2], out[-1][4])):
                if pause_every and made % pause_every == pause_every - 1 and made != paused:
                    sleep(pause_seconds)
                    paused = made
                answer = next(answers, None)
                if answer is None:
                    break
                made, attempt = made + 1, attempt + 1
                out.append((request.request_seq, attempt, *answer, pd.Timestamp.now(tz="UTC").tz_localize(None)))
            if out:
                yield pd.DataFrame(out, columns=["request_seq", "attempt", "status_code", "content_type", "body", "received_at"]) \
                    .astype({"status_code": "Int32"})

    return rows.mapInPandas(run, "request_seq bigint, attempt int, status_code int, content_type string, body string, "
                                 "received_at timestamp_ntz")


def land_responses(fetched: DataFrame, landing_path: str, attempt: int = 1) -> DataFrame:
    """Write fetched responses once into a landing folder, in the landed-response layout.

    Each call is one attempt; response ids continue above the largest id
    already landed (``request_seq`` keeps them unique within the attempt).
    The write happens once, so later reads never repeat the HTTP calls, and
    the landing folder is what the ingestion and landing stream read.
    """
    spark = fetched.sparkSession
    top = 0
    if path_exists(spark, landing_path):
        top = spark.read.schema(RESPONSES_SCHEMA).parquet(landing_path).agg(
            F.max("response_id").alias("m")).first()["m"] or 0
    # stored first: a lost executor or a second action must not repeat calls that were answered
    rows = replace_table(fetched, f"{landing_path.rstrip('/')}_fetched")
    low = rows.agg(F.min("request_seq").alias("m")).first()["m"] or 0
    out = rows.select(
        (F.lit(top) + F.col("request_seq") - F.lit(low) + 1).alias("response_id"),
        "request_seq", F.lit(attempt).alias("attempt"), "status_code", "content_type", "body",
        F.col("fetched_at").alias("received_at"))
    out.write.mode("append").parquet(landing_path)
    return spark.read.schema(RESPONSES_SCHEMA).parquet(landing_path).where(F.col("attempt") == attempt)


def read_response_files(spark, path: str, request_seq_pattern: str = r"(\d+)\.json$") -> DataFrame:
    """Responses saved one per file by another client, as (request_seq, body, path).

    Each file is read whole; the request number is taken from the file name.
    """
    df = spark.read.text(path, wholetext=True).withColumn("path", F.input_file_name())
    return df.select(F.regexp_extract("path", request_seq_pattern, 1).cast("long").alias("request_seq"),
                     F.col("value").alias("body"), "path")
