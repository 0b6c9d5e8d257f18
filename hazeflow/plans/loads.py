"""End-to-end daily loads over a warehouse folder.

A warehouse is a folder holding the raw table (``data_source``, Parquet laid
out by ``name`` and ``pull_date``) and one managed table per mart (see
``hazeflow.operators.sinks``).  A load for run date ``D``:

1. chooses the usable landed response of each of D's requests, quarantines the
   rest with a reason, and appends the chosen ones to the raw table with new
   ids, skipping requests already stored (so a rerun appends nothing);
2. gates on null payloads in the appended batch;
3. upserts the dimensions and replaces the fact, checking keys and contracts
   before each write so that a failed check leaves every table untouched.

All steps are Spark jobs; the driver only sees scalars (the largest raw id)
and check results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeflow.operators import calendar as CAL
from hazeflow.operators import quality as Q
from hazeflow.operators import sinks as S
from hazeflow.operators import spans as SP
from hazeflow.plans import marts as M
from hazeflow.sources import fetch
from hazeflow.sources import landed as L
from hazeflow.sources import manifest
from hazeflow.sources import raw as R

RAW_TABLE = "data_source"


def table(warehouse: str, name: str) -> str:
    return os.path.join(warehouse, name)


def next_ids(batch: DataFrame, raw: DataFrame, seq_col: str = "request_seq") -> tuple[DataFrame, int]:
    """Give each batch row an id above every stored id; also return that stored maximum.

    ``id = max(stored id) + request_seq - min(batch request_seq) + 1``: unique
    because request numbers are unique within a batch, deterministic on
    recomputation, and computed without a global sort.  Gaps are allowed.
    """
    top = raw.agg(F.max("id").alias("m")).first()["m"] or 0
    low = batch.agg(F.min(seq_col).alias("m")).first()["m"] or 0
    return batch.withColumn("id", F.lit(top) + F.col(seq_col) - F.lit(low) + 1), top


def not_stored(requests: DataFrame, raw: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Requests without a raw row; an up-to-date ``index`` of stored requests saves reading the raw table."""
    if index is not None:
        return SP.outside_runs(requests, "request_seq", index)
    # distinct first: copies of one request collapse on the map side, so no hot key meets the join
    stored = raw.where(F.col("request_seq").isNotNull()).select("request_seq").distinct()
    return requests.join(stored, "request_seq", "left_anti")


def landed_batch(requests: DataFrame, responses: DataFrame, raw: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Raw rows for every request with a usable response that is not stored yet.

    ``pull_date`` is the request's run date, ``pull_timestamp`` the chosen
    response's arrival.  Requests already in the raw table are skipped, which
    makes reruns append nothing.
    """
    env = L.raw_envelope(L.chosen_responses(responses), requests)
    rows = not_stored(env, raw, index).select(
        "name", "type", "context", "raw_data",
        F.col("run_date").alias("pull_date"), F.col("received_at").alias("pull_timestamp"),
        "request_seq", "endpoint")
    return rows


def ingest_landed_responses(spark: SparkSession, raw_path: str, requests: DataFrame,
                            responses: DataFrame, quarantine_path: str | None = None,
                            unanswered_path: str | None = None) -> DataFrame:
    """Append every not-yet-stored usable response to the raw table.

    Returns the appended rows (empty on a rerun).  Unusable responses are
    written to ``quarantine_path`` with their reason, and requests without any
    usable response to ``unanswered_path``, when those are given.
    """
    raw_after, top = _ingest(spark, raw_path, requests, responses, quarantine_path, unanswered_path)
    # appended rows are exactly those above the previous largest id
    return raw_after.where(F.col("id") > F.lit(top))


def _ingest(spark: SparkSession, raw_path: str, requests: DataFrame, responses: DataFrame,
            quarantine_path: str | None, unanswered_path: str | None = None,
            index: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Append the batch; return the raw table as read after the append, and the
    largest id stored before it."""
    raw = R.raw_scan(spark, raw_path)
    responses = L.responses_to(requests, responses).persist()
    # cache before the id range is computed, so the batch is joined once
    fresh = landed_batch(requests, responses, raw, index).persist()
    batch, top = next_ids(fresh, raw)
    batch = batch.select(
        "id", "name", "type", "context", "raw_data", "pull_date", "pull_timestamp", "request_seq", "endpoint")
    try:
        Q.require(Q.check_null_count(batch, "raw_data"), "null payloads in batch")
        if quarantine_path:
            q = L.quarantine_responses(responses).join(requests.select("request_seq", "source", "run_date"), "request_seq")
            S.replace_days(q, quarantine_path, requests)
        if unanswered_path:
            usable = responses.where("usable").select("request_seq").distinct()
            last = responses.groupBy("request_seq").agg(
                F.max_by("status_code", F.struct("attempt", "response_id")).alias("last_status"))
            missing = (requests.select("request_seq", "source", "endpoint", "run_date")
                       .join(usable, "request_seq", "left_anti").join(last, "request_seq", "left"))
            S.replace_days(missing, unanswered_path, requests)
        S.append_raw(batch, raw_path)
    finally:
        fresh.unpersist()
        responses.unpersist()
    return R.raw_scan(spark, raw_path), top


def _run_requests(requests: DataFrame, source: str, run_date) -> DataFrame:
    return requests.where((F.col("source") == source) & (F.col("run_date") == F.lit(R.as_date(run_date))))


def declared_by_model(contracts: DataFrame | None) -> dict[str, list[dict]] | None:
    """Every model's declared columns, read once (the contracts are a few dozen rows)."""
    if contracts is None or isinstance(contracts, dict):
        return contracts
    out: dict[str, list[dict]] = {}
    for r in contracts.orderBy("model", "ordinal").collect():
        out.setdefault(r["model"], []).append(r.asDict())
    return out


def checked_replace(spark, df: DataFrame, path: str, model: str, key: str | None,
                   contracts, unique_required: bool = True) -> DataFrame:
    contracts = declared_by_model(contracts)
    if contracts is not None:
        Q.require(Q.check_contract(spark, df, model, contracts.get(model, [])), f"contract {model}")
    if key and unique_required:
        Q.require(Q.check_not_null(df, key, [key]).limit(1), f"not null {model}.{key}")
        Q.require(Q.check_unique(df, key), f"unique {model}.{key}")
    return S.replace_table(df, path)


def checked_upsert(spark, df: DataFrame, path: str, model: str, key: str, contracts) -> DataFrame:
    contracts = declared_by_model(contracts)
    if contracts is not None:
        Q.require(Q.check_contract(spark, df, model, contracts.get(model, [])), f"contract {model}")
    return S.upsert(df, path, key)


def load_indicators(spark: SparkSession, warehouse: str, requests: DataFrame, responses: DataFrame,
                    run_date, contracts: DataFrame | None = None, index: DataFrame | None = None) -> DataFrame:
    """Daily indicator load; returns the stored ``fact_urban_expansion`` for ``run_date``.

    The day dimension is built or widened to cover 1 January of every
    observation year, and orphan foreign keys go to ``checks/indicator_orphan_keys``.
    """
    contracts = declared_by_model(contracts)
    raw_path = table(warehouse, RAW_TABLE)
    raw, _ = _ingest(spark, raw_path, _run_requests(requests, M.K.INDICATOR_SOURCE, run_date),
                     responses, table(warehouse, "quarantine"), table(warehouse, "checks/unanswered_requests"), index)
    staged_ind = R.stage_indicators(raw, run_date)
    staged_air = R.stage_air(raw, run_date)
    checked_upsert(spark, M.dim_location(spark), table(warehouse, "dim_location"), "dim_location",
                    "location_key", contracts)
    checked_upsert(spark, M.dim_source(staged_ind, staged_air), table(warehouse, "dim_source"),
                    "dim_source", "source_key", contracts)
    fact = M.fact_urban_expansion(staged_ind, with_year=True).persist()
    try:
        # the fact is keyed to 1 January of each observation year; the calendar must cover them
        years = fact.where(F.col("year_text").rlike(r"^[0-9]{4}$")).select(
            F.make_date(F.col("year_text").cast("int"), F.lit(1), F.lit(1)).alias("d"))
        dim_date = build_dim_date(spark, warehouse, None, cover=years, date_col="d", contracts=contracts)
        out = checked_replace(spark, fact.drop("year_text"), table(warehouse, "fact_urban_expansion"),
                              "fact_urban_expansion", "urban_key", contracts)
    finally:
        fact.unpersist()
    stored = {"date_key": dim_date, "source_key": S.read_table(spark, table(warehouse, "dim_source")),
              "location_key": S.read_table(spark, table(warehouse, "dim_location"))}
    orphans = None
    for col, dim in stored.items():
        o = Q.check_foreign_key(out, col, dim, col)
        orphans = o if orphans is None else orphans.unionByName(o)
    S.write_version(orphans, table(warehouse, "checks/indicator_orphan_keys"))
    return out


def gated_upsert(spark: SparkSession, df: DataFrame, path: str, model: str, key: str,
                 gate: DataFrame | None, contracts: DataFrame | None = None,
                 on_gate_failure: str = "skip") -> DataFrame:
    """Upsert ``df`` only when ``gate`` (a frame holding ``raw_data``) has no null payload.

    When the gate fails the stored table is left as it is; with
    ``on_gate_failure="raise"`` the job fails instead.  Either way the
    returned rows are the dimension as the upsert defines it: the stored rows
    not replaced by ``df``, plus ``df``.
    """
    passed = True
    if gate is not None:
        passed = bool(Q.check_null_count(gate, "raw_data").first()["passed"])
    if passed:
        return checked_upsert(spark, df, path, model, key, contracts)
    if on_gate_failure == "raise":
        raise Q.CheckFailed(f"null payloads: {model} not written")
    return S.merge_by_key(S.read_table(spark, path), df, key)


def build_dim_date(spark: SparkSession, warehouse: str, gate: DataFrame | None, start=CAL.DEFAULT_START,
                   end=CAL.DEFAULT_END, cover: DataFrame | None = None, date_col: str = "date_day",
                   contracts: DataFrame | None = None, on_gate_failure: str = "skip") -> DataFrame:
    """Build the day dimension and merge it into the stored one by ``date_key``.

    Written only when ``gate`` has no null payload.  ``cover`` widens the
    default range to every date in its ``date_col``.
    """
    days = CAL.date_spine(spark, start, end, cover=cover, date_col=date_col)
    dim = M.dim_date(days)
    Q.require(Q.check_unique(dim, "date_key"), "unique dim_date.date_key")
    return gated_upsert(spark, dim, table(warehouse, "dim_date"), "dim_date", "date_key", gate,
                        contracts, on_gate_failure)


def load_air_quality(spark: SparkSession, warehouse: str, requests: DataFrame, responses: DataFrame,
                     run_date, contracts: DataFrame | None = None, index: DataFrame | None = None) -> DataFrame:
    """Daily air load; returns the stored ``fact_air_quality`` for ``run_date``.

    Duplicate ``air_key`` values (two summaries on one day) are kept in the
    fact and written to ``checks/duplicate_air_keys``; orphan foreign keys go
    to ``checks/orphan_keys``.
    """
    contracts = declared_by_model(contracts)
    raw_path = table(warehouse, RAW_TABLE)
    raw, _ = _ingest(spark, raw_path, _run_requests(requests, M.K.AIR_SOURCE, run_date),
                     responses, table(warehouse, "quarantine"), table(warehouse, "checks/unanswered_requests"), index)
    staged_ind = R.stage_indicators(raw, run_date)
    staged_air = R.stage_air(raw, run_date)
    stats = M.air_statistics(staged_air).persist()
    try:
        dims = {
            "dim_location": (M.dim_location(spark), "location_key"),
            "dim_source": (M.dim_source(staged_ind, staged_air), "source_key"),
            "dim_air_parameter": (M.dim_air_parameter(spark), "parameter_key"),
            "dim_agg_type": (M.dim_agg_type(stats), "agg_type_key"),
        }
        stored = {name: checked_upsert(spark, df, table(warehouse, name), name, key, contracts)
                  for name, (df, key) in dims.items()}
        fact = M.fact_air_quality(stats)
        cover = stats.select("pull_date")
        stored["dim_date"] = build_dim_date(spark, warehouse, None, cover=cover, date_col="pull_date",
                                            contracts=contracts)
        out = checked_replace(spark, fact, table(warehouse, "fact_air_quality"), "fact_air_quality",
                             "air_key", contracts, unique_required=False)
    finally:
        stats.unpersist()
    S.write_version(Q.check_unique(out, "air_key"), table(warehouse, "checks/duplicate_air_keys"))
    fks = [("date_key", "dim_date"), ("source_key", "dim_source"), ("location_key", "dim_location"),
           ("parameter_key", "dim_air_parameter"), ("agg_type_key", "dim_agg_type")]
    orphans = None
    for col, dim in fks:
        o = Q.check_foreign_key(out, col, stored[dim], col)
        orphans = o if orphans is None else orphans.unionByName(o)
    S.write_version(orphans, table(warehouse, "checks/orphan_keys"))
    return out


def fact_measures(fact: DataFrame, model: str, key: str) -> DataFrame:
    """One row per row and measure of a fact: ``model``, ``row_key``, ``column_name``, ``value``."""
    measures = [c for c in fact.columns if not c.endswith("_key")]
    return fact.select(F.lit(model).alias("model"), F.col(key).alias("row_key"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in measures])).alias("m")) \
        .select("model", "row_key", "m.*")


def fetch_and_load_day(spark: SparkSession, warehouse: str, requests: DataFrame, run_date,
                       calls: fetch.Calls | None = None, contracts: DataFrame | None = None,
                       index: DataFrame | None = None, **pace) -> DataFrame:
    """From API calls to facts: call the run date's requests, store the answers, rebuild both facts.

    Requests with a stored answer aren't called, so a rerun only repeats those that failed.  The
    answers are written to ``landed_responses`` before anything reads them, so no call is repeated.
    With an up-to-date ``index`` of stored requests no step searches the whole raw table for them.
    Returns the measures of both facts; see ``fact_measures``.
    """
    day = requests.where(F.col("run_date") == F.lit(R.as_date(run_date)))
    due = not_stored(day, R.raw_scan(spark, table(warehouse, RAW_TABLE)), index)
    # written first: which requests are due changes as soon as their answers are stored
    due = S.replace_table(manifest.with_window(due, run_date), table(warehouse, "called_requests"))
    made = fetch.call_until_usable(due, calls, **pace).select(F.monotonically_increasing_id().alias("response_id"), "*")
    landed = S.replace_table(made, table(warehouse, "landed_responses"))
    due = due.drop("recorded")
    air = load_air_quality(spark, warehouse, due, landed, run_date, contracts, index)
    urban = load_indicators(spark, warehouse, due, landed, run_date, contracts, index)
    return fact_measures(air, "fact_air_quality", "air_key").unionAll(fact_measures(urban, "fact_urban_expansion", "urban_key"))
