"""Audits and analyses of the raw table, the landing zone and the indicators.

These answer operational questions (what was pulled, what failed, what is
late or repeated) and analytical ones (latest indicator values, trends,
quantiles, a regression and a forecast).  All are aggregates, equi-joins or
windows over bounded partitions; payload texts are never shuffled as keys,
only their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from hazeflow.functions import casts as C
from hazeflow.functions import json as J
from hazeflow.functions import keys as K
from hazeflow.operators import flatten as FL
from hazeflow.plans import marts as M

# ---------------------------------------------------------------- row-level


def surrogate_keys(raw: DataFrame) -> DataFrame:
    """A deterministic key of every raw row from its name, context and pull date."""
    return raw.select("id", K.surrogate_key(
        F.col("name"), F.col("context"), F.date_format("pull_date", "yyyy-MM-dd")).alias("row_key"))


def json_serialize(raw: DataFrame, replace_none: bool = False) -> DataFrame:
    """Every non-null payload written back as JSON text."""
    rows = raw.where(F.col("raw_data").isNotNull())
    return rows.select("id", J.serialize(J.parse(F.col("raw_data")), replace_none).alias("json_text"))


def json_path_extract(raw: DataFrame) -> DataFrame:
    """Sizes of the two payload arrays the marts read; null where a path is absent."""
    v = J.parse(F.col("raw_data"))
    return raw.select(
        "id",
        F.array_size(J.array_at(v, FL.OBSERVATIONS_PATH)).cast("int").alias("n_observations"),
        F.array_size(J.array_at(v, FL.RESULTS_PATH)).cast("int").alias("n_results"))


POPULATION_CONTEXTS = [c for c, _, kind in M.INDICATOR_MEASURES if kind == "long"]
FRACTION_CONTEXTS = [c for c, _, kind in M.INDICATOR_MEASURES if kind == "double"]


def round_to_integer(raw_indicators: DataFrame) -> DataFrame:
    """Population observations as whole numbers, rounded half away from zero."""
    rows = raw_indicators.where(F.col("context").isin(POPULATION_CONTEXTS))
    obs = FL.observations(rows, ["id"]).where(J.is_json_number(F.col("value")))
    return obs.select("id", F.col("pos").cast("int").alias("pos"),
                      C.round_half_away(C.exact_number(F.col("value"))).alias("value_long"))


def cast_measure_float(raw_indicators: DataFrame) -> DataFrame:
    """Percentage and exposure observations as doubles; JSON null becomes null."""
    rows = raw_indicators.where(F.col("context").isin(FRACTION_CONTEXTS))
    obs = FL.observations(rows, ["id"])
    return obs.select("id", F.col("pos").cast("int").alias("pos"),
                      C.as_double(F.col("value")).alias("value_double"))


def date_parts(raw: DataFrame) -> DataFrame:
    """Calendar parts and the unpadded day key of every distinct pull date."""
    days = raw.select("pull_date").distinct()
    d = F.col("pull_date")
    return days.select("pull_date", F.year(d).alias("year"), F.month(d).alias("month"),
                       F.dayofmonth(d).alias("day"), K.date_key(d).alias("date_key"))


def payload_digest(col: str = "raw_data") -> Column:
    """A 128-bit digest standing in for a payload text in grouping keys.

    Grouping by the digest shuffles 32 characters per row instead of the
    whole payload; two different payloads share a digest with probability
    about 2^-128.
    """
    return F.md5(F.col(col))


# ------------------------------------------------------------------- audits

def repeated_pull_summary(raw: DataFrame) -> DataFrame:
    """Pulls per endpoint and day, distinct payload texts among them, and time span."""
    rows = raw.where(F.col("endpoint").isNotNull())
    return rows.groupBy("endpoint", "pull_date").agg(
        F.count("*").alias("n_pulls"),
        (F.count_distinct(payload_digest()) + F.max(F.col("raw_data").isNull().cast("int"))).alias("n_distinct_payloads"),
        F.min("pull_timestamp").alias("first_pull"), F.max("pull_timestamp").alias("last_pull"))


def raw_duplicate_payloads(raw: DataFrame) -> DataFrame:
    """Groups of rows repeating one payload for one endpoint and day."""
    g = raw.groupBy("name", "context", "endpoint", "pull_date", payload_digest().alias("digest")).agg(
        F.min("id").alias("first_id"), F.count("*").alias("n_rows"))
    return g.where(F.col("n_rows") >= 2).select("first_id", "n_rows")


def last_reading_value(payload_col: str = "raw_data") -> Column:
    """Value of the last element of the payload's ``results`` array."""
    arr = J.array_at(J.parse(F.col(payload_col)), FL.RESULTS_PATH)
    return F.try_variant_get(F.element_at(arr, -1), "$.value", "double")


def min_vs_latest_conflicts(raw: DataFrame) -> DataFrame:
    """Endpoint-days where the smallest pulled value differs from the latest one."""
    rows = raw.where((F.col("name") == K.AIR_SOURCE) & F.col("endpoint").isNotNull())
    parsed = rows.select("endpoint", "pull_date", "id", "pull_timestamp",
                         J.array_at(J.parse(F.col("raw_data")), FL.RESULTS_PATH).alias("arr"))
    last = F.when(F.array_size("arr") > 0,
                  F.try_variant_get(F.element_at("arr", -1), "$.value", "double"))
    # rows without a value are dropped by a generator, so no filter re-parses the payload
    vals = parsed.select("endpoint", "pull_date", "id", "pull_timestamp",
                         F.explode(F.array_compact(F.array(last))).alias("v"))
    g = vals.groupBy("endpoint", "pull_date").agg(
        F.count("*").alias("n_pulls"), F.min("v").alias("min_value"),
        F.max_by("v", F.struct("pull_timestamp", "id")).alias("latest_value"))
    return g.where((F.col("n_pulls") >= 2) & ~F.col("min_value").eqNullSafe(F.col("latest_value")))


def payload_error_report(raw: DataFrame) -> DataFrame:
    """Rows whose payload can never yield fact rows, with the first matching reason.

    The payload is parsed once into a column; the reason is then read from it.
    """
    norm = F.lower(F.trim(F.col("name")))
    is_ind, is_air = norm == K.INDICATOR_SOURCE, norm == K.AIR_SOURCE
    checked = raw.where(is_ind | is_air).select(
        "id", "name", "raw_data", is_ind.alias("is_ind"), J.parse(F.col("raw_data")).alias("v"))
    arr = F.when(F.col("is_ind"), J.array_at(F.col("v"), FL.OBSERVATIONS_PATH)).otherwise(
        J.array_at(F.col("v"), FL.RESULTS_PATH))
    reason = (F.when(F.col("raw_data").isNull(), "sql_null")
              .when(J.is_json_null(F.col("v")), "json_null")
              .when(F.col("arr").isNull(), "error_body")
              .when(F.array_size("arr") == 0, "empty"))
    # the reason is emitted by a generator so that no filter re-parses the payload
    return (checked.select("id", "name", "raw_data", "v", arr.alias("arr"))
            .select("id", "name", F.explode(F.array_compact(F.array(reason))).alias("reason")))


def raw_volume_by_source_day(raw: DataFrame) -> DataFrame:
    """Rows, null payloads and payload bytes per source spelling and pull date."""
    return raw.groupBy("name", "pull_date").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("raw_data").isNull()).alias("n_null"),
        F.coalesce(F.sum(F.octet_length("raw_data")), F.lit(0)).cast("long").alias("payload_bytes"))


def hot_endpoint_share(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest endpoints with their share of all raw rows (a top-k report).

    The total is one scalar count; the ranking keeps only ``k`` rows per task
    before the final merge.
    """
    total = raw.count()
    counts = raw.where(F.col("endpoint").isNotNull()).groupBy("endpoint").agg(F.count("*").alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("endpoint").asc()).limit(k)
    w = Window.orderBy(F.col("n_rows").desc(), F.col("endpoint").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "endpoint", "n_rows",
                      (F.col("n_rows") / F.lit(float(total) if total else None)).alias("share"))


def late_row_report(raw: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Rows stored after a row with a smaller id pulled more than an hour later.

    The running maximum of ``pull_timestamp`` in id order is computed without
    a global sort: ids are cut into fixed blocks; each block's maximum is
    aggregated (one row per block), a prefix maximum over the block maxima
    gives what precedes each block, and a window within each block adds the
    running maximum of the block's own earlier rows.
    """
    r = raw.select("id", "pull_timestamp", F.floor(F.col("id") / block_size).alias("blk"))
    blocks = r.groupBy("blk").agg(F.max("pull_timestamp").alias("bmax"))
    before = blocks.select("blk", F.max("bmax").over(
        Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)).alias("prev_blocks"))
    inner = r.withColumn("prev_rows", F.max("pull_timestamp").over(
        Window.partitionBy("blk").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)))
    j = inner.join(before, "blk")
    prior = F.greatest(F.col("prev_rows"), F.col("prev_blocks"))
    late = j.where(prior > F.col("pull_timestamp") + F.expr("INTERVAL 1 HOUR"))
    return late.select("id", "pull_timestamp",
                       F.expr("timestampdiff(SECOND, pull_timestamp, greatest(prev_rows, prev_blocks))")
                       .cast("long").alias("lag_seconds"))


def run_date_mismatch(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored rows dated differently from their request's run date."""
    j = raw.select("id", "request_seq", "pull_date", "pull_timestamp").join(
        requests.select("request_seq", "run_date"), "request_seq")
    return j.where(F.col("run_date") != F.col("pull_date")).select(
        "id", "request_seq", "run_date", "pull_date", "pull_timestamp")


# ------------------------------------------------------------------ sensors

def with_sensor(raw_air: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw rows tagged with the sensor of their request; rows without one dropped."""
    req = requests.where(F.col("sensor_id").isNotNull()).select("request_seq", "sensor_id")
    return raw_air.join(req, "request_seq")


def sensor_daily_series(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Each sensor's smallest reading per pull date, and how many rows were pulled.

    Each row's own minimum is taken inside its payload before the join to the
    requests, so the join and the aggregate move one small row per raw row,
    never a payload, and the hot sensor only adds partial aggregates.
    """
    air = raw.where(F.col("name") == K.AIR_SOURCE)
    arr = J.array_at(J.parse(F.col("raw_data")), FL.RESULTS_PATH)
    per_row = air.select(
        "request_seq", "pull_date",
        F.coalesce(F.array_size(arr), F.lit(0)).alias("n_readings"),
        F.array_min(F.transform(arr, lambda e: F.try_variant_get(e, "$.value", "double"))).alias("row_min"))
    tagged = with_sensor(per_row, requests)
    g = tagged.groupBy("sensor_id", "pull_date").agg(
        F.min("row_min").alias("daily_value"), F.count("*").alias("n_pulls"),
        F.sum("n_readings").alias("n_readings"))
    return g.where(F.col("n_readings") > 0).select("sensor_id", "pull_date", "daily_value", "n_pulls")


def pm25_daily_by_country(raw: DataFrame, requests: DataFrame, sensors: DataFrame) -> DataFrame:
    """Daily values of pm25 sensors with their country and month."""
    daily = sensor_daily_series(raw, requests)
    pm = sensors.where(F.col("parameter") == "pm25").select("sensor_id", "country_id")
    return daily.join(pm, "sensor_id").select(
        "country_id", F.trunc("pull_date", "month").alias("month"), "daily_value")


def monthly_air_by_country(raw: DataFrame, requests: DataFrame, sensors: DataFrame) -> DataFrame:
    """Monthly mean of daily pm25 values per country."""
    d = pm25_daily_by_country(raw, requests, sensors)
    return d.groupBy("country_id", "month").agg(
        F.count("daily_value").alias("n_sensor_days"), F.avg("daily_value").alias("mean_value"))


def approx_air_value_quantiles(raw: DataFrame, requests: DataFrame, sensors: DataFrame,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 98th percentile of daily pm25 values per country and month.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    tasks; with the default accuracy the rank error is at most n/10000.
    """
    d = pm25_daily_by_country(raw, requests, sensors).where(F.col("daily_value").isNotNull())
    q = F.percentile_approx("daily_value", [0.5, 0.9, 0.98], accuracy)
    g = d.groupBy("country_id", "month").agg(F.count("*").alias("n"), q.alias("q"))
    return g.select("country_id", "month", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p98"))


def missed_sensor_days(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Days inside each sensor's stored span on which it has no stored pull."""
    tagged = with_sensor(raw, requests).select("sensor_id", "pull_date")
    seen = tagged.groupBy("sensor_id", "pull_date").agg(F.count("*").alias("n"))
    spans = seen.groupBy("sensor_id").agg(F.min("pull_date").alias("lo"), F.max("pull_date").alias("hi"))
    days = spans.select("sensor_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(seen.select("sensor_id", F.col("pull_date").alias("day")), ["sensor_id", "day"], "left_anti")


def sensor_staleness_report(raw: DataFrame, requests: DataFrame, sensors: DataFrame,
                            max_gap_days: int = 3) -> DataFrame:
    """Active sensors whose newest stored pull is more than ``max_gap_days`` days
    older than the newest air pull date, or that were never stored.

    The daily air load never backfills, so a sensor that silently stops
    answering only shows up as a growing gap here.
    """
    air = raw.where(F.col("name") == K.AIR_SOURCE).select("request_seq", "pull_date")
    newest = air.agg(F.max("pull_date").alias("d")).first()["d"]
    last = with_sensor(air, requests).groupBy("sensor_id").agg(F.max("pull_date").alias("last_pull_date"))
    active = sensors.where(F.col("last_seen").isNull()).select("sensor_id", "country_id", "parameter")
    j = active.join(last, "sensor_id", "left")
    gap = F.datediff(F.lit(newest), F.col("last_pull_date"))
    return j.select("sensor_id", "country_id", "parameter", "last_pull_date",
                    gap.alias("days_since_pull")).where(
        F.col("last_pull_date").isNull() | (F.col("days_since_pull") > max_gap_days))


def statistic_name_catalog(raw: DataFrame) -> DataFrame:
    """Every statistic name in air summaries, how often, how often null, and when."""
    air = raw.where(F.col("name") == K.AIR_SOURCE)
    members = FL.summary_members(FL.readings(air, ["pull_date"]), ["pull_date"])
    return members.groupBy(F.col("stat").alias("name")).agg(
        F.count("*").alias("n_readings"), F.count_if(F.col("stat_value").isNull()).alias("n_null"),
        F.min("pull_date").alias("first_pull_date"), F.max("pull_date").alias("last_pull_date"))


@pandas_udf(T.StringType())
def nfkc_trim(s):
    """Unicode NFKC normalisation with surrounding white space removed."""
    import unicodedata
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFKC", x).strip())


def unit_variant_audit(sensors: DataFrame) -> DataFrame:
    """Pollutant and unit spellings of the sensors and the key each would get.

    The normalisation runs on the distinct spellings only, after the
    aggregate, so the Python step sees a handful of rows.
    """
    g = sensors.groupBy("parameter", "units").agg(F.count("*").alias("n_sensors"))
    return g.select("parameter", "units", "n_sensors",
                    K.parameter_key(F.col("parameter"), F.col("units")).alias("parameter_key"),
                    nfkc_trim(F.col("units")).alias("normalized_units"))


def approx_distinct_endpoints_by_day(raw: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct air endpoints per day from mergeable HLL sketches.

    The sketch keeps an exact list of hashed items while the count is small,
    so small counts come out exact; large counts have about 1.6% error at the
    default size.
    """
    air = raw.where((F.col("name") == K.AIR_SOURCE) & F.col("endpoint").isNotNull())
    g = air.groupBy("pull_date").agg(F.hll_sketch_agg("endpoint", lg_config_k).alias("s"))
    all_days = raw.where(F.col("name") == K.AIR_SOURCE).select("pull_date").distinct()
    j = all_days.join(g, "pull_date", "left")
    return j.select("pull_date", F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("long").alias("approx_endpoints"))


# --------------------------------------------------------------- indicators

def latest_indicator_values(raw: DataFrame) -> DataFrame:
    """Current value per (country, listed indicator, year): the smallest value of
    the latest pull date that reported a number.

    One aggregate: ``max_by`` ordered by (pull date, negated value) picks the
    latest date and, within it, the smallest value.
    """
    rows = raw.where((F.col("name") == K.INDICATOR_SOURCE) & F.col("context").isin(M.LISTED_CONTEXTS))
    obs = FL.observations(rows, ["context", "pull_date"]).where(J.is_json_number(F.col("value")))
    obs = obs.select("iso3", "context", "year_text", "pull_date", C.as_double(F.col("value")).alias("v"))
    g = obs.groupBy("iso3", "context", "year_text").agg(
        F.max_by(F.struct("pull_date", "v"), F.struct("pull_date", (-F.col("v")).alias("nv"))).alias("b"))
    return g.select("iso3", "context", "year_text", F.col("b.pull_date").alias("pull_date"),
                    F.col("b.v").alias("value"))


def urbanization_change_by_year(latest: DataFrame) -> DataFrame:
    """Year-over-year change of each country's urban population percentage."""
    u = latest.where((F.col("context") == "urban population percentage")
                     & F.col("year_text").rlike(r"^[0-9]{4}$"))
    u = u.select("iso3", F.col("year_text").cast("int").alias("year"), "value")
    w = Window.partitionBy("iso3").orderBy("year").rangeBetween(-1, -1)
    return u.select("iso3", "year", "value", (F.col("value") - F.first("value").over(w)).alias("change"))


def indicator_coverage(latest: DataFrame, countries: DataFrame, series: DataFrame,
                       first_year: int = 1999, last_year: int = 2023) -> DataFrame:
    """Country, listed indicator and year combinations that have no current value.

    The grid is countries x listed series x years: each country row is
    expanded over the list of series and over the year
    range, so it has a known bound (about 14,000 cells here) and needs no join.
    """
    contexts = series.where(F.col("measure_column").isNotNull()).agg(F.collect_list("context")).scalar()
    grid = countries.select("iso3", F.explode(contexts).alias("context")).select(
        "iso3", "context", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    have = latest.select("iso3", "context", F.col("year_text").alias("y"))
    return grid.join(have, (grid.iso3 == have.iso3) & (grid.context == have.context)
                     & (grid.year.cast("string") == have.y), "left_anti")


def urbanization_pm25_regression(latest: DataFrame) -> DataFrame:
    """Least-squares fit of pm25 exposure on urban population share.

    Pairs are (country, year) cells with both values; the fit is a single
    global aggregate of running sums, merged across tasks.
    """
    x = latest.where(F.col("context") == "urban population percentage").select(
        "iso3", "year_text", F.col("value").alias("x"))
    y = latest.where(F.col("context") == "air pollution mean annual exposure").select(
        "iso3", "year_text", F.col("value").alias("y"))
    p = x.join(y, ["iso3", "year_text"])
    g = p.agg(F.count("*").alias("n_pairs"), F.count_distinct("x").alias("nx"),
              F.regr_intercept("y", "x").alias("intercept"), F.regr_slope("y", "x").alias("slope"),
              F.regr_r2("y", "x").alias("r2"))
    ok = F.col("nx") >= 2
    return g.select("n_pairs", F.when(ok, F.col("intercept")).alias("intercept"),
                    F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("r2")).alias("r2"))


def air_value_forecast(raw: DataFrame, requests: DataFrame, sensors: DataFrame,
                       window_days: int = 90) -> DataFrame:
    """Next-day pm25 forecast per sensor: the mean of its daily values over the
    last ``window_days`` days up to its latest day.

    Daily pm25 series fluctuate around a slowly moving level, so a trailing
    mean beats both the last value and a fitted linear trend on held-out days
    (see the tests).  It is one per-sensor aggregate over at most
    ``window_days`` daily rows, after the daily series has been reduced.
    """
    daily = sensor_daily_series(raw, requests).where(F.col("daily_value").isNotNull())
    pm = sensors.where(F.col("parameter") == "pm25").select("sensor_id")
    daily = daily.join(pm, "sensor_id")
    last = daily.groupBy("sensor_id").agg(F.max("pull_date").alias("last_date"))
    recent = daily.join(last, "sensor_id").where(
        F.col("pull_date") > F.date_sub(F.col("last_date"), window_days))
    g = recent.groupBy("sensor_id", "last_date").agg(
        F.count("*").alias("n_days"), F.avg("daily_value").alias("forecast_value"))
    return g.select("sensor_id", "last_date", F.date_add("last_date", 1).alias("forecast_date"),
                    "forecast_value", "n_days", F.lit(f"trailing_mean_{window_days}d").alias("method"))


# -------------------------------------------------------------- dimensions

def dimension_state_by_day(raw: DataFrame) -> DataFrame:
    """The statistic-name dimension after each daily upsert, replayed in date order.

    A name is in the dimension after day P when it was first seen on or before
    P.  Each name's first day is aggregated once; the (day, name) pairs are
    generated per name from its first day to the last air day and matched to
    the actual air days by an equi-join, so no range join is needed.
    """
    air = raw.where(F.col("name") == K.AIR_SOURCE)
    members = FL.summary_members(
        FL.readings(air, ["pull_date"]).where(F.size("summary") > 0), ["pull_date"])
    first = members.groupBy(F.col("stat").alias("name")).agg(F.min("pull_date").alias("first_day"))
    days = air.select("pull_date").distinct()
    last_day = days.agg(F.max("pull_date").alias("d")).first()["d"]
    pairs = first.select("name", F.explode(F.sequence("first_day", F.lit(last_day))).alias("pull_date"))
    kept = pairs.join(days, "pull_date")
    return kept.select("pull_date", K.surrogate_key(F.col("name")).alias("agg_type_key"), "name")
