"""Runnable jobs, one per published result, over a folder of input tables.

Each job takes the session and the folder that holds the input tables
(``data_source``, ``fetch_requests``, ``http_responses``, ``sensors``,
``countries``, ``indicator_series``, ``mart_contracts``) and returns a
DataFrame.  A run date left as ``None`` means the newest day found in the
data for that source, which is what a daily scheduler would pass for the
latest landed day.  Jobs that store results take a ``warehouse`` folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import Window

from hazeflow.functions import keys as K
from hazeflow.operators import calendar as CAL
from hazeflow.operators import flatten as FL
from hazeflow.operators import quality as Q
from hazeflow.operators import sinks as S
from hazeflow.plans import history
from hazeflow.plans import loads as LD
from hazeflow.plans import marts as M
from hazeflow.plans import reports
from hazeflow.sources import fetch
from hazeflow.sources import landed as L
from hazeflow.sources import manifest
from hazeflow.sources import raw as R
from hazeflow.sources.tables import read_table, table_path
from hazeflow.streaming import incremental as INC
from hazeflow.streaming import watch


def raw_of(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table of ``folder`` with its declared schema."""
    return R.raw_scan(spark, table_path(spark, folder, "data_source"))


def latest_pull_date(raw: DataFrame, source: str) -> dt.date | None:
    """Newest pull date of a source (one scalar from a pruned aggregate)."""
    return raw.where(F.col("name") == source).agg(F.max("pull_date").alias("d")).first()["d"]


def latest_run_date(requests: DataFrame, source: str) -> dt.date | None:
    """Newest run date among a source's requests."""
    return requests.where(F.col("source") == source).agg(F.max("run_date").alias("d")).first()["d"]


def _day(raw: DataFrame, source: str, run_date) -> dt.date:
    d = run_date if run_date is not None else latest_pull_date(raw, source)
    return R.as_date(d) if d is not None else dt.date(1970, 1, 1)


# ------------------------------------------------------------------ staging

def stage_indicators(spark, folder, run_date=None) -> DataFrame:
    """The day's indicator pulls with renamed envelope columns."""
    raw = raw_of(spark, folder)
    return R.stage_indicators(raw, _day(raw, K.INDICATOR_SOURCE, run_date))


def stage_air(spark, folder, run_date=None) -> DataFrame:
    """The day's air pulls with renamed envelope columns."""
    raw = raw_of(spark, folder)
    return R.stage_air(raw, _day(raw, K.AIR_SOURCE, run_date))


def distinct_source_names(spark, folder, source: str = K.AIR_SOURCE, run_date=None) -> DataFrame:
    """The distinct staged name of one source on a day: one row or none."""
    raw = raw_of(spark, folder)
    return R.distinct_source_names(R.stage(raw, source, _day(raw, source, run_date)))


def union_sources(spark, folder, run_date=None) -> DataFrame:
    """The staged source names of both sources on a day, duplicates removed."""
    raw = raw_of(spark, folder)
    d = _day(raw, K.AIR_SOURCE, run_date)
    return R.union_sources(R.distinct_source_names(R.stage_indicators(raw, d)),
                           R.distinct_source_names(R.stage_air(raw, d)))


def publish_staging_view(spark, folder, run_date=None, view: str = "stg_raw__openaqs") -> DataFrame:
    """Register the day's air staging as a SQL view over the raw files.

    The view is defined by SQL text over the raw table's location, so each
    query of it lists the files again and sees rows appended later.
    """
    raw = raw_of(spark, folder)
    d = _day(raw, K.AIR_SOURCE, run_date)
    path = table_path(spark, folder, "data_source").replace("`", "``")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {view} AS
        SELECT id AS raw_id, name AS raw_source_name, type AS raw_type, context, raw_data,
               pull_date, pull_timestamp
        FROM parquet.`{path}`
        WHERE name = '{K.AIR_SOURCE}' AND pull_date = DATE '{d.isoformat()}'""")
    return spark.table(view)


# ------------------------------------------------------------------ flatten

def flatten_observations(spark, folder) -> DataFrame:
    """One row per indicator observation, with its year, raw value text and country code."""
    raw = raw_of(spark, folder).where(F.col("name") == K.INDICATOR_SOURCE)
    obs = FL.observations(raw, ["id"])
    return obs.select("id", F.col("pos").cast("int").alias("pos"), "year_text",
                      F.when(~F.is_variant_null("value"), F.to_json("value")).alias("value_text"), "iso3")


def flatten_results(spark, folder) -> DataFrame:
    """One row per air reading, with its value, summary as JSON text and pollutant."""
    raw = raw_of(spark, folder).where(F.col("name") == K.AIR_SOURCE)
    rs = FL.readings(raw, ["id"])
    return rs.select("id", F.col("pos").cast("int").alias("pos"), "value",
                     F.to_json("summary", {"ignoreNullFields": "false"}).alias("summary_json"), "parameter")


def flatten_summary(spark, folder) -> DataFrame:
    """One row per statistic of every air reading's summary."""
    raw = raw_of(spark, folder).where(F.col("name") == K.AIR_SOURCE)
    rs = FL.readings(raw, ["id"]).select("id", F.col("pos").cast("int").alias("pos"), "summary")
    return FL.summary_members(rs, ["id", "pos"])


def pivot_indicators(spark, folder) -> DataFrame:
    """Numeric minimum per pull date and year of each listed indicator, as doubles."""
    return M.pivot_indicators(raw_of(spark, folder).where(F.col("name") == K.INDICATOR_SOURCE))


def collapse_daily_readings(spark, folder) -> DataFrame:
    """Repeated air pulls collapsed: one row per pull date and distinct summary."""
    return M.collapse_daily_readings(raw_of(spark, folder).where(F.col("name") == K.AIR_SOURCE))


# -------------------------------------------------------------------- marts

def fact_urban_expansion(spark, folder, run_date=None, warehouse: str | None = None) -> DataFrame:
    """The indicator fact for a day; with ``warehouse``, checked and stored."""
    raw = raw_of(spark, folder)
    fact = M.fact_urban_expansion(R.stage_indicators(raw, _day(raw, K.INDICATOR_SOURCE, run_date)))
    if warehouse is None:
        return fact
    return LD.checked_replace(spark, fact, LD.table(warehouse, "fact_urban_expansion"),
                             "fact_urban_expansion", "urban_key", None)


def order_by_period(spark, folder, run_date=None) -> DataFrame:
    """The indicator fact ranked by observation year text, nulls first.

    The ranking window has no partition key, but its input is the day's
    aggregated fact: one row per observation year, a few dozen rows.
    """
    raw = raw_of(spark, folder)
    fact = M.fact_urban_expansion(R.stage_indicators(raw, _day(raw, K.INDICATOR_SOURCE, run_date)),
                                  with_year=True)
    w = Window.orderBy(F.col("year_text").asc_nulls_first())
    return fact.select(F.row_number().over(w).cast("int").alias("rank"), "year_text", "urban_key",
                       "total_population", "urban_population_percent").orderBy("rank")


def air_statistics(spark, folder, run_date=None) -> DataFrame:
    """The day's air statistics: one row per distinct summary and statistic."""
    raw = raw_of(spark, folder)
    d = _day(raw, K.AIR_SOURCE, run_date)
    return M.air_statistics(R.stage_air(raw, d), d)


def fact_air_quality(spark, folder, run_date=None, warehouse: str | None = None) -> DataFrame:
    """The air fact for a day; with ``warehouse``, stored and its duplicate keys reported."""
    raw = raw_of(spark, folder)
    d = _day(raw, K.AIR_SOURCE, run_date)
    fact = M.fact_air_quality(M.air_statistics(R.stage_air(raw, d), d))
    if warehouse is None:
        return fact
    out = S.replace_table(fact, LD.table(warehouse, "fact_air_quality"))
    S.write_version(Q.check_unique(out, "air_key"), LD.table(warehouse, "checks/duplicate_air_keys"))
    return out


def replace_table(spark, folder, warehouse: str, run_date=None) -> DataFrame:
    """Store the day's air fact as the whole table and return the stored rows."""
    out = fact_air_quality(spark, folder, run_date, warehouse)
    return out.select("air_key", "date_key", "agg_type_key", "agg_value", "air_value")


def dim_agg_type(spark, folder, run_date=None, warehouse: str | None = None) -> DataFrame:
    """Statistic names of the day; with ``warehouse``, upserted into the stored dimension."""
    raw = raw_of(spark, folder)
    d = _day(raw, K.AIR_SOURCE, run_date)
    dim = M.dim_agg_type(M.air_statistics(R.stage_air(raw, d), d))
    if warehouse is None:
        return dim
    Q.require(Q.check_contract(spark, dim, "dim_agg_type", _agg_type_declared()), "contract dim_agg_type")
    return S.upsert(dim, LD.table(warehouse, "dim_agg_type"), "agg_type_key")


def _agg_type_declared() -> list[dict]:
    return [{"column_name": "agg_type_key", "data_type": "varchar", "max_length": 33},
            {"column_name": "name", "data_type": "varchar", "max_length": 50}]


def dim_source(spark, folder, run_date=None, warehouse: str | None = None) -> DataFrame:
    """Source names staged on the day; with ``warehouse``, upserted into the stored dimension."""
    raw = raw_of(spark, folder)
    d = _day(raw, K.AIR_SOURCE, run_date)
    dim = M.dim_source(R.stage_indicators(raw, d), R.stage_air(raw, d))
    return dim if warehouse is None else S.upsert(dim, LD.table(warehouse, "dim_source"), "source_key")


def dim_location(spark, folder, warehouse: str | None = None) -> DataFrame:
    """The literal location; with ``warehouse``, upserted when no raw payload is null."""
    dim = M.dim_location(spark)
    if warehouse is None:
        return dim
    return LD.gated_upsert(spark, dim, LD.table(warehouse, "dim_location"), "dim_location",
                           "location_key", raw_of(spark, folder))


def dim_air_parameter(spark, folder, warehouse: str | None = None) -> DataFrame:
    """The literal pollutant; with ``warehouse``, upserted when no raw payload is null."""
    dim = M.dim_air_parameter(spark)
    if warehouse is None:
        return dim
    return LD.gated_upsert(spark, dim, LD.table(warehouse, "dim_air_parameter"), "dim_air_parameter",
                           "parameter_key", raw_of(spark, folder))


def dim_location_all_countries(spark, folder) -> DataFrame:
    """A location row per country and aggregate, keyed by name and capital."""
    return M.dim_location_all_countries(read_table(spark, folder, "countries"))


def build_dim_date(spark, folder, warehouse: str | None = None) -> DataFrame:
    """The default day dimension; with ``warehouse``, merged into the stored one
    when the raw table has no null payload."""
    dim = M.dim_date(CAL.date_spine(spark))
    if warehouse is None:
        return dim
    return LD.build_dim_date(spark, warehouse, raw_of(spark, folder))


def widen_dim_date(spark, folder) -> DataFrame:
    """Day dimension covering every air pull date and every indicator year."""
    raw = raw_of(spark, folder)
    air = raw.where(F.col("name") == K.AIR_SOURCE).select(F.col("pull_date").alias("d"))
    obs = FL.observations(raw.where(F.col("name") == K.INDICATOR_SOURCE), [])
    years = obs.where(F.col("year_text").rlike(r"^[0-9]{4}$")).select(
        F.make_date(F.col("year_text").cast("int"), F.lit(1), F.lit(1)).alias("d"))
    needed = air.unionByName(years)
    days = CAL.date_spine(spark, CAL.DEFAULT_START, CAL.DEFAULT_END, cover=needed, date_col="d")
    return M.dim_date(days)


def fact_urban_expansion_by_country(spark, folder, run_date=None) -> DataFrame:
    """The day's indicator fact with the country in the grain."""
    raw = raw_of(spark, folder)
    staged = R.stage_indicators(raw, _day(raw, K.INDICATOR_SOURCE, run_date))
    return M.fact_urban_expansion_by_country(staged, read_table(spark, folder, "countries"))


def fact_air_quality_by_sensor(spark, folder, run_date=None) -> DataFrame:
    """The day's air fact with the sensor in the grain."""
    raw = raw_of(spark, folder)
    d = _day(raw, K.AIR_SOURCE, run_date)
    staged = raw.where((F.col("name") == K.AIR_SOURCE) & (F.col("pull_date") == F.lit(d)))
    return M.fact_air_quality_by_sensor(staged, read_table(spark, folder, "fetch_requests"),
                                        read_table(spark, folder, "sensors"),
                                        read_table(spark, folder, "countries"), d)


def air_fact_by_sensor_history(spark, folder) -> DataFrame:
    """The per-sensor air fact of every pull date."""
    return M.air_fact_by_sensor_history(raw_of(spark, folder), read_table(spark, folder, "fetch_requests"),
                                        read_table(spark, folder, "sensors"), read_table(spark, folder, "countries"))


def air_quality_by_country_month(spark, folder) -> DataFrame:
    """Monthly air mart per country and pollutant, with one spelling per unit."""
    return M.air_quality_by_country_month(raw_of(spark, folder), read_table(spark, folder, "fetch_requests"),
                                          read_table(spark, folder, "sensors"), read_table(spark, folder, "countries"))


def urban_share_by_year(spark, folder, run_date=None) -> DataFrame:
    """How the urban share changed by year: the indicator fact joined to the calendar.

    The calendar side is bounded by its date range (1960 to 2025, about 24,000
    days), so the join never grows with the raw table.
    """
    raw = raw_of(spark, folder)
    fact = M.fact_urban_expansion(R.stage_indicators(raw, _day(raw, K.INDICATOR_SOURCE, run_date)))
    cal = M.dim_date(CAL.date_spine(spark, dt.date(1960, 1, 1), CAL.DEFAULT_END))
    j = fact.join(cal.select("date_key", "year"), "date_key")
    return j.select("year", "total_population", "urban_population", "urban_population_percent")


def air_quality_history(spark, folder, warehouse: str | None = None) -> DataFrame:
    """The air fact for every pull date; with ``warehouse``, each date's
    partition is rewritten and all other dates are kept."""
    hist = M.air_quality_history(raw_of(spark, folder))
    if warehouse is None:
        return hist.drop("pull_date")
    path = LD.table(warehouse, "air_quality_history")
    S.replace_partitions(hist, path, "pull_date")
    return S.read_partitions(spark, path, hist.schema).drop("pull_date")


# ---------------------------------------------------------------- row-level

def surrogate_key(spark, folder) -> DataFrame:
    """A deterministic key of every raw row from its name, context and pull date."""
    return reports.surrogate_keys(raw_of(spark, folder))


def json_serialize(spark, folder, replace_none: bool = False) -> DataFrame:
    """Every non-null payload written back as JSON text."""
    return reports.json_serialize(raw_of(spark, folder), replace_none)


def json_path_extract(spark, folder) -> DataFrame:
    """Sizes of the observation and results arrays of every payload."""
    return reports.json_path_extract(raw_of(spark, folder))


def round_to_integer(spark, folder) -> DataFrame:
    """Population observations as whole numbers, rounded half away from zero."""
    return reports.round_to_integer(raw_of(spark, folder).where(F.col("name") == K.INDICATOR_SOURCE))


def cast_measure_float(spark, folder) -> DataFrame:
    """Percentage and exposure observations as doubles."""
    return reports.cast_measure_float(raw_of(spark, folder).where(F.col("name") == K.INDICATOR_SOURCE))


def date_parts(spark, folder) -> DataFrame:
    """Calendar parts and day key of every distinct pull date."""
    return reports.date_parts(raw_of(spark, folder))


def raw_scan(spark, folder) -> DataFrame:
    """The raw table, every row and value unchanged."""
    return raw_of(spark, folder)


# ---------------------------------------------------------------- calendars

def date_spine(spark, folder, start=CAL.DEFAULT_START, end=CAL.DEFAULT_END) -> DataFrame:
    """Days between the default bounds, widened to cover every pull date."""
    return CAL.date_spine(spark, start, end, cover=raw_of(spark, folder))


def date_attributes(spark, folder) -> DataFrame:
    """Calendar attributes of every day of the widened spine."""
    return CAL.date_attributes(date_spine(spark, folder))


def fiscal_periods(spark, folder) -> DataFrame:
    """The 4-5-4 fiscal calendar of every day of the widened spine."""
    return CAL.fiscal_periods(date_spine(spark, folder))


def calendar_fiscal_join(spark, folder) -> DataFrame:
    """Calendar days with their fiscal year, period and week."""
    days = date_spine(spark, folder)
    return CAL.calendar_fiscal_join(CAL.date_attributes(days), CAL.fiscal_periods(days))


# -------------------------------------------------------------------- audits

def repeated_pull_summary(spark, folder) -> DataFrame:
    """Pulls per endpoint and day, with distinct payloads and time span."""
    return reports.repeated_pull_summary(raw_of(spark, folder))


def raw_duplicate_payloads(spark, folder) -> DataFrame:
    """Groups of rows repeating one payload for one endpoint and day."""
    return reports.raw_duplicate_payloads(raw_of(spark, folder))


def min_vs_latest_conflicts(spark, folder) -> DataFrame:
    """Air endpoint-days where the smallest value differs from the latest pull's."""
    return reports.min_vs_latest_conflicts(raw_of(spark, folder))


def payload_error_report(spark, folder) -> DataFrame:
    """Rows whose payload can never yield fact rows, with the reason."""
    return reports.payload_error_report(raw_of(spark, folder))


def raw_volume_by_source_day(spark, folder) -> DataFrame:
    """Rows, null payloads and payload bytes per source spelling and day."""
    return reports.raw_volume_by_source_day(raw_of(spark, folder))


def hot_endpoint_share(spark, folder, k: int = 10) -> DataFrame:
    """The ``k`` busiest endpoints and their share of all raw rows."""
    return reports.hot_endpoint_share(raw_of(spark, folder), k)


def late_row_report(spark, folder) -> DataFrame:
    """Rows stored after a row with a smaller id pulled over an hour later."""
    return reports.late_row_report(raw_of(spark, folder))


def run_date_mismatch(spark, folder) -> DataFrame:
    """Stored rows dated differently from their request's run date."""
    return reports.run_date_mismatch(raw_of(spark, folder), read_table(spark, folder, "fetch_requests"))


def approx_distinct_endpoints_by_day(spark, folder) -> DataFrame:
    """Approximate distinct air endpoints per pull date."""
    return reports.approx_distinct_endpoints_by_day(raw_of(spark, folder))


# ------------------------------------------------------------------- sensors

def _sensor_inputs(spark, folder):
    return (raw_of(spark, folder), read_table(spark, folder, "fetch_requests"),
            read_table(spark, folder, "sensors"))


def sensor_daily_series(spark, folder) -> DataFrame:
    """Each sensor's smallest reading per pull date."""
    raw, req, _ = _sensor_inputs(spark, folder)
    return reports.sensor_daily_series(raw, req)


def monthly_air_by_country(spark, folder) -> DataFrame:
    """Monthly mean of daily pm25 values per country."""
    return reports.monthly_air_by_country(*_sensor_inputs(spark, folder))


def approx_air_value_quantiles(spark, folder) -> DataFrame:
    """Approximate median, 90th and 98th percentile of daily pm25 per country and month."""
    return reports.approx_air_value_quantiles(*_sensor_inputs(spark, folder))


def air_value_forecast(spark, folder) -> DataFrame:
    """Next-day pm25 forecast per sensor."""
    return reports.air_value_forecast(*_sensor_inputs(spark, folder))


def missed_sensor_days(spark, folder) -> DataFrame:
    """Days inside each sensor's stored span with no stored pull."""
    raw, req, _ = _sensor_inputs(spark, folder)
    return reports.missed_sensor_days(raw, req)


def sensor_staleness_report(spark, folder, max_gap_days: int = 3) -> DataFrame:
    """Active sensors whose newest stored pull lags the newest air day."""
    return reports.sensor_staleness_report(*_sensor_inputs(spark, folder), max_gap_days)


def statistic_name_catalog(spark, folder) -> DataFrame:
    """Every statistic name of the air summaries, with counts and dates."""
    return reports.statistic_name_catalog(raw_of(spark, folder))


def unit_variant_audit(spark, folder) -> DataFrame:
    """Pollutant and unit spellings of the sensors and their keys."""
    return reports.unit_variant_audit(read_table(spark, folder, "sensors"))


def dimension_state_by_day(spark, folder) -> DataFrame:
    """The statistic-name dimension after each air day's upsert."""
    return reports.dimension_state_by_day(raw_of(spark, folder))


# ---------------------------------------------------------------- indicators

def latest_indicator_values(spark, folder) -> DataFrame:
    """Current value of every country, listed indicator and year."""
    return reports.latest_indicator_values(raw_of(spark, folder))


def indicator_revision_history(spark, folder) -> DataFrame:
    """Every value of each country, listed indicator and year, and when it was current."""
    return history.indicator_revision_history(raw_of(spark, folder))


def air_value_by_measured_day(spark, folder) -> DataFrame:
    """Daily air values by the day measured, each from the newest pull that reports it."""
    return history.air_value_by_measured_day(raw_of(spark, folder), read_table(spark, folder, "fetch_requests"))


def country_urban_air_profile(spark, folder) -> DataFrame:
    """Each country's urban expansion beside its modelled and measured pm25."""
    return history.country_urban_air_profile(*_sensor_inputs(spark, folder), read_table(spark, folder, "countries"))


def backfill_requests(spark, folder) -> DataFrame:
    """One request per unbroken run of days on which a sensor has no readings."""
    return manifest.backfill_requests(history.uncovered_runs(*_sensor_inputs(spark, folder)))


def urbanization_change_by_year(spark, folder) -> DataFrame:
    """Year-over-year change of each country's urban population share."""
    r = reports
    return r.urbanization_change_by_year(r.latest_indicator_values(raw_of(spark, folder)))


def indicator_coverage(spark, folder) -> DataFrame:
    """Country, indicator and year cells without a current value."""
    r = reports
    return r.indicator_coverage(r.latest_indicator_values(raw_of(spark, folder)),
                                read_table(spark, folder, "countries"),
                                read_table(spark, folder, "indicator_series"))


def urbanization_pm25_regression(spark, folder) -> DataFrame:
    """Least-squares fit of pm25 exposure on urban population share."""
    r = reports
    return r.urbanization_pm25_regression(r.latest_indicator_values(raw_of(spark, folder)))


# ------------------------------------------------------------------- landing

def json_parse(spark, folder) -> DataFrame:
    """Per landed response: whether its body is strict JSON, and its kind."""
    return L.json_parse(read_table(spark, folder, "http_responses"))


def quarantine_responses(spark, folder) -> DataFrame:
    """Landed responses that cannot be stored, with the reason."""
    return L.quarantine_responses(read_table(spark, folder, "http_responses"))


def response_fetch_summary(spark, folder) -> DataFrame:
    """Per landed request: deliveries, attempts, final status, usability."""
    return L.response_fetch_summary(read_table(spark, folder, "http_responses"))


def request_coverage(spark, folder) -> DataFrame:
    """Requests with neither a stored row nor a usable landed response."""
    return L.request_coverage(read_table(spark, folder, "fetch_requests"), raw_of(spark, folder),
                              read_table(spark, folder, "http_responses"))


def raw_envelope(spark, folder) -> DataFrame:
    """Each request's chosen usable response tagged with its source, type and context."""
    env = L.raw_envelope(L.chosen_responses(read_table(spark, folder, "http_responses")),
                         read_table(spark, folder, "fetch_requests"))
    return env.select("request_seq", "response_id", "name", "type", "context", "raw_data")


def request_manifest(spark, folder) -> DataFrame:
    """One request per country and listed series, plus one per active sensor."""
    return manifest.request_manifest(read_table(spark, folder, "countries"),
                                     read_table(spark, folder, "indicator_series"),
                                     read_table(spark, folder, "sensors"))


def request_window(spark, folder, run_date=None) -> DataFrame:
    """Each air request's one-day window for the run date."""
    req = read_table(spark, folder, "fetch_requests")
    d = run_date if run_date is not None else latest_run_date(req, K.AIR_SOURCE)
    return manifest.request_window(req, d or dt.date(1970, 1, 1))


# -------------------------------------------------------------------- checks

def check_null_payloads(spark, folder, run_date=None) -> DataFrame:
    """The null gate: SQL-null payloads of the raw table (or one day), expected zero."""
    raw = raw_of(spark, folder)
    if run_date is not None:
        raw = raw.where(F.col("pull_date") == F.lit(R.as_date(run_date)))
    return Q.check_null_count(raw, "raw_data")


def check_not_null(spark, folder) -> DataFrame:
    """Raw rows with a null id or payload."""
    return Q.check_not_null(raw_of(spark, folder), "id", ["id", "raw_data"])


def check_unique_keys(spark, folder, run_date=None) -> DataFrame:
    """Air keys of the day's air fact that occur more than once."""
    return Q.check_unique(fact_air_quality(spark, folder, run_date), "air_key")


def check_primary_key(spark, folder, run_date=None) -> DataFrame:
    """Row, non-null and distinct key counts of the day's air fact."""
    return Q.check_primary_key(fact_air_quality(spark, folder, run_date), "air_key")


def mart_frames(spark, folder, run_date=None) -> dict[str, DataFrame]:
    """Every mart as computed for one day, by model name."""
    raw = raw_of(spark, folder)
    d_air = _day(raw, K.AIR_SOURCE, run_date)
    d_ind = _day(raw, K.INDICATOR_SOURCE, run_date)
    stats = M.air_statistics(R.stage_air(raw, d_air), d_air)
    return {
        "dim_date": M.dim_date(CAL.date_spine(spark)),
        "dim_source": M.dim_source(R.stage_indicators(raw, d_air), R.stage_air(raw, d_air)),
        "dim_location": M.dim_location(spark),
        "dim_agg_type": M.dim_agg_type(stats),
        "dim_air_parameter": M.dim_air_parameter(spark),
        "fact_air_quality": M.fact_air_quality(stats),
        "fact_urban_expansion": M.fact_urban_expansion(R.stage_indicators(raw, d_ind)),
    }


def check_contract(spark, folder, run_date=None) -> DataFrame:
    """Every mart against its declared contract in ``mart_contracts``."""
    declared_all = LD.declared_by_model(read_table(spark, folder, "mart_contracts"))
    frames = mart_frames(spark, folder, run_date)
    out = None
    for model in sorted(declared_all):
        declared = declared_all[model]
        if model in frames:
            res = Q.check_contract(spark, frames[model], model, declared)
        else:
            res = spark.createDataFrame([(model, d["column_name"], "missing", None) for d in declared],
                                        "model string, column_name string, problem string, n_rows bigint")
        out = res if out is None else out.unionByName(res)
    return out


def check_schema_change(spark, folder, run_date=None) -> DataFrame:
    """Column differences between the declared and computed statistic-name dimension."""
    contracts = read_table(spark, folder, "mart_contracts")
    declared = Q.declared_columns(contracts, "dim_agg_type")
    return Q.check_schema_change(spark, declared, dim_agg_type(spark, folder, run_date).schema)


def check_foreign_keys(spark, folder) -> DataFrame:
    """Orphan keys of the air fact with history against the dimensions built
    over all pull dates and the default calendar."""
    raw = raw_of(spark, folder)
    air = raw.where(F.col("name") == K.AIR_SOURCE)
    ind = raw.where(F.col("name") == K.INDICATOR_SOURCE)
    # the fact and the name dimension share one statistics plan, so its shuffle is reused
    stats = M.air_statistics(air)
    fact = stats.select(*M.air_fact_columns(stats, F.col("pull_date")))
    names = air.select(F.col("name").alias("raw_source_name")).unionByName(
        ind.select(F.col("name").alias("raw_source_name")))
    dims = {
        "date_key": M.dim_date(CAL.date_spine(spark)),
        "source_key": M.dim_source(names),
        "location_key": M.dim_location(spark),
        "parameter_key": M.dim_air_parameter(spark),
        "agg_type_key": M.dim_agg_type(stats),
    }
    out = None
    for col, dim in dims.items():
        o = Q.check_foreign_key(fact, col, dim, col)
        out = o if out is None else out.unionByName(o)
    return out


def upsert_dimension(spark, folder, run_date=None, warehouse: str | None = None) -> DataFrame:
    """Merge the day's statistic names into the names of all earlier days.

    With ``warehouse`` the earlier names are stored first and the day's are
    then upserted into them (written to a new version, then switched).
    """
    raw = raw_of(spark, folder)
    d = _day(raw, K.AIR_SOURCE, run_date)
    air = raw.where(F.col("name") == K.AIR_SOURCE)
    existing = M.dim_agg_type(M.air_statistics(air.where(F.col("pull_date") < F.lit(d))))
    incoming = M.dim_agg_type(M.air_statistics(R.stage_air(raw, d), d))
    if warehouse is None:
        S.refuse_bad_keys(incoming, "agg_type_key")
        return S.merge_by_key(existing, incoming, "agg_type_key")
    path = LD.table(warehouse, "dim_agg_type")
    S.upsert(existing, path, "agg_type_key")
    return S.upsert(incoming, path, "agg_type_key")


# ------------------------------------------------------------ stored tables

RAW_COLUMNS = ["id", "name", "type", "context", "raw_data", "pull_date", "pull_timestamp",
               "request_seq", "endpoint"]


def partition_raw_table(spark, folder, target: str) -> DataFrame:
    """Rewrite the raw table under ``target`` laid out by source name and pull date.

    Staging for one day then reads only that day's files: both staging
    predicates become partition filters.  Rows and values are unchanged.
    """
    S.write_raw_layout(raw_of(spark, folder), target)
    out = R.raw_scan(spark, target)
    return out.select("id", "name", "context", "raw_data", "pull_date", "pull_timestamp", "request_seq", "endpoint")


def ingest_landed_responses(spark, folder, warehouse: str) -> DataFrame:
    """Store every request's usable landed response in the warehouse raw table.

    Returns the rows appended by this run; a rerun appends none.
    """
    return LD.ingest_landed_responses(
        spark, LD.table(warehouse, LD.RAW_TABLE), read_table(spark, folder, "fetch_requests"),
        read_table(spark, folder, "http_responses"), LD.table(warehouse, "quarantine"),
        LD.table(warehouse, "checks/unanswered_requests"))


def raw_append(spark, folder, warehouse: str, pulled_at=None) -> DataFrame:
    """Append the tagged usable responses to the warehouse raw table as pulled at
    ``pulled_at`` (default: the latest landed response), without deduplication.

    Returns the whole raw table after the append.
    """
    responses = read_table(spark, folder, "http_responses")
    requests = read_table(spark, folder, "fetch_requests")
    if pulled_at is None:
        pulled_at = responses.agg(F.max("received_at").alias("t")).first()["t"]
    raw_path = LD.table(warehouse, LD.RAW_TABLE)
    raw = R.raw_scan(spark, raw_path)
    env = L.raw_envelope(L.chosen_responses(responses), requests)
    # from text, so the wall-clock time is kept whatever the session's time zone
    ts = F.lit(str(pulled_at)).cast("timestamp_ntz")
    batch = env.select("name", "type", "context", "raw_data", ts.cast("date").alias("pull_date"),
                       ts.alias("pull_timestamp"), "request_seq", "endpoint")
    batch, _ = LD.next_ids(batch, raw)
    S.append_raw(batch.select(*RAW_COLUMNS), raw_path)
    return R.raw_scan(spark, raw_path)


def load_indicators(spark, folder, warehouse: str, run_date=None) -> DataFrame:
    """Daily indicator load of the day's landed responses into the warehouse."""
    req = read_table(spark, folder, "fetch_requests")
    d = run_date if run_date is not None else latest_run_date(req, K.INDICATOR_SOURCE)
    return LD.load_indicators(spark, warehouse, req, read_table(spark, folder, "http_responses"),
                              d, read_table(spark, folder, "mart_contracts"))


def load_air_quality(spark, folder, warehouse: str, run_date=None) -> DataFrame:
    """Daily air load of the day's landed responses into the warehouse."""
    req = read_table(spark, folder, "fetch_requests")
    d = run_date if run_date is not None else latest_run_date(req, K.AIR_SOURCE)
    return LD.load_air_quality(spark, warehouse, req, read_table(spark, folder, "http_responses"),
                               d, read_table(spark, folder, "mart_contracts"))


def fetch_and_load_day(spark, folder, warehouse: str, run_date=None, **pace) -> DataFrame:
    """Call one day's requests and rebuild both facts; the landed responses answer the calls."""
    req = read_table(spark, folder, "fetch_requests")
    d = run_date if run_date is not None else req.agg(F.max("run_date")).first()[0]
    day = fetch.with_recorded(req.where(F.col("run_date") == F.lit(R.as_date(d))), read_table(spark, folder, "http_responses"))
    index = watch.update_request_index(spark, _raw_table_of(spark, folder, warehouse), warehouse, LD.table(warehouse, "_stream_requests"))
    return LD.fetch_and_load_day(spark, warehouse, day, d, fetch.recorded_calls, read_table(spark, folder, "mart_contracts"), index, **pace)


def incremental_air_load(spark, warehouse: str, checkpoint: str, raw_path: str | None = None) -> DataFrame:
    """Stream the raw table (the warehouse's own by default) into the air fact with history."""
    raw_path = raw_path or LD.table(warehouse, LD.RAW_TABLE)
    return INC.incremental_air_load(spark, raw_path, warehouse, checkpoint)


def incremental_indicator_load(spark, warehouse: str, checkpoint: str, raw_path: str | None = None) -> DataFrame:
    """Stream the raw table (the warehouse's own by default) into the per-pull-date indicator fact."""
    raw_path = raw_path or LD.table(warehouse, LD.RAW_TABLE)
    return INC.incremental_indicator_load(spark, raw_path, warehouse, checkpoint)


def _raw_table_of(spark, folder, warehouse: str) -> str:
    """The warehouse's raw table; a new warehouse first gets that of ``folder``."""
    path = LD.table(warehouse, LD.RAW_TABLE)
    if not S.path_exists(spark, path):
        S.write_raw_layout(raw_of(spark, folder), path)
    return path


def sensor_silence_alerts(spark, folder, warehouse: str) -> DataFrame:
    """Sensors without a reading for three days, kept current as raw rows land."""
    return watch.sensor_silence_alerts(
        spark, _raw_table_of(spark, folder, warehouse), read_table(spark, folder, "fetch_requests"),
        read_table(spark, folder, "sensors"), warehouse, LD.table(warehouse, "_stream_silence"))


def stored_request_index(spark, folder, warehouse: str) -> DataFrame:
    """Unbroken runs of stored request numbers, kept current as raw rows land."""
    return watch.stored_request_runs(watch.update_request_index(
        spark, _raw_table_of(spark, folder, warehouse), warehouse, LD.table(warehouse, "_stream_requests")))


def stream_landed_responses(spark, folder, landing: str, warehouse: str, checkpoint: str) -> DataFrame:
    """Stream landed responses from ``landing`` into the warehouse raw table."""
    return INC.stream_landed_responses(spark, landing, read_table(spark, folder, "fetch_requests"),
                                       LD.table(warehouse, LD.RAW_TABLE), warehouse, checkpoint)


def fetch_json(spark, folder, transport=None, pause_every: int = 5, pause_seconds: float = 1.0,
               partitions: int | None = None, run_date=None) -> DataFrame:
    """Fetch the responses of every request, or of one run date's requests."""
    req = read_table(spark, folder, "fetch_requests")
    if run_date is not None:
        day = R.as_date(run_date)
        req = manifest.with_window(req.where(F.col("run_date") == F.lit(day)), day)
    return fetch.fetch_json(req, transport, pause_every, pause_seconds, partitions)


def fact_urban_expansion_by_day(spark, folder) -> DataFrame:
    """The indicator fact of every pull date at once, with ``pull_date`` in the grain;
    the result the incremental indicator load converges to."""
    raw = raw_of(spark, folder).where(F.col("name") == K.INDICATOR_SOURCE)
    return M.fact_urban_expansion_by_day(raw)
