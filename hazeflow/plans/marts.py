"""The star schema: five dimensions and two facts.

Facts are computed from one day's staged pulls.  Keys are hashed from text on
each side independently (see ``hazeflow.functions.keys``), so facts never join
their dimensions.  Each fact needs exactly one shuffle, at its aggregation,
and Spark pre-aggregates on the map side, so a hot sensor or a heavily
repeated pull only adds partial-aggregate rows, never a giant group.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hazeflow.functions import casts as C
from hazeflow.functions import keys as K
from hazeflow.operators import flatten as FL
from hazeflow.sources.raw import as_date

# The eight listed indicator contexts, in fact column order, with the fact
# column each fills and whether it is a whole-number population count.
INDICATOR_MEASURES = [
    ("total population", "total_population", "long"),
    ("total urban population", "urban_population", "long"),
    ("total rural population", "rural_population", "long"),
    ("largest city population", "largest_city_population", "long"),
    ("urban population percentage", "urban_population_percent", "double"),
    ("rural population percentage", "rural_population_percent", "double"),
    ("largest city population percentage", "largest_city_population_percent", "double"),
    ("air pollution mean annual exposure", "air_pollution_pm25", "double"),
]
LISTED_CONTEXTS = [c for c, _, _ in INDICATOR_MEASURES]
MEASURE_COLUMNS = [m for _, m, _ in INDICATOR_MEASURES]

AIR_FACT_COLUMNS = [
    "air_key", "date_key", "source_key", "location_key", "parameter_key", "agg_type_key",
    "agg_value", "air_value",
]
INDICATOR_FACT_COLUMNS = ["urban_key", "date_key", "source_key", "location_key"] + MEASURE_COLUMNS


# ---------------------------------------------------------------- indicators

def _measure(context: str, kind: str) -> Column:
    """Conditional minimum of one context's values.

    The cast sits inside the ``when`` so text under other contexts is never
    converted.  Population counts are compared as exact decimals and rounded
    half away from zero after the minimum.
    """
    hit = F.col("context") == F.lit(context)
    if kind == "long":
        return C.round_half_away(F.min(F.when(hit, C.exact_number(F.col("value")))))
    return F.min(F.when(hit, C.as_double(F.col("value"))))


def indicator_measures(obs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Long to wide: one row per group, one typed minimum per listed context.

    A single hash aggregate with partial aggregation; rows of unlisted contexts
    still form their group and leave every measure null.
    """
    aggs = [_measure(c, kind).alias(m) for c, m, kind in INDICATOR_MEASURES]
    return obs.groupBy(*group_cols).agg(*aggs)


def pivot_indicators(raw_indicators: DataFrame) -> DataFrame:
    """Numeric minimum per (pull_date, year_text) of each listed context, as doubles."""
    obs = FL.observations(raw_indicators, ["pull_date", "context"])
    aggs = [
        F.min(F.when(F.col("context") == F.lit(c), C.as_double(F.col("value")))).alias(f"m{i + 1}")
        for i, c in enumerate(LISTED_CONTEXTS)
    ]
    return obs.groupBy("pull_date", "year_text").agg(*aggs)


def fact_urban_expansion(staged_indicators: DataFrame, with_year: bool = False) -> DataFrame:
    """Indicator fact: one row per observation year of the staged pulls.

    ``with_year`` keeps the grouping ``year_text`` as an extra first column.
    """
    obs = FL.observations(staged_indicators, ["context"])
    wide = indicator_measures(obs, ["year_text"])
    cols = [
        K.surrogate_key(F.col("year_text"), F.lit(K.INDICATOR_SOURCE)).alias("urban_key"),
        K.year_date_key(F.col("year_text")).alias("date_key"),
        K.source_key(K.INDICATOR_SOURCE).alias("source_key"),
        K.location_key().alias("location_key"),
        *MEASURE_COLUMNS,
    ]
    if with_year:
        cols = ["year_text"] + cols
    return wide.select(*cols)


def fact_urban_expansion_by_day(raw_indicators: DataFrame) -> DataFrame:
    """The indicator fact for every pull date at once, with ``pull_date`` in the grain.

    Each date's rows depend only on pulls of that date, exactly as if the
    daily fact had been built for each date separately.
    """
    obs = FL.observations(raw_indicators, ["pull_date", "context"])
    wide = indicator_measures(obs, ["pull_date", "year_text"])
    return wide.select(
        "pull_date",
        K.surrogate_key(F.col("year_text"), F.lit(K.INDICATOR_SOURCE)).alias("urban_key"),
        K.year_date_key(F.col("year_text")).alias("date_key"),
        K.source_key(K.INDICATOR_SOURCE).alias("source_key"),
        K.location_key().alias("location_key"),
        *MEASURE_COLUMNS,
    )


def fact_urban_expansion_by_country(staged_indicators: DataFrame, countries: DataFrame) -> DataFrame:
    """Indicator fact with the country in the grain: one row per (iso3, year).

    Countries join the aggregated fact, which is small next to the payloads.
    """
    obs = FL.observations(staged_indicators, ["context"])
    wide = indicator_measures(obs, ["iso3", "year_text"])
    places = countries.select(
        "iso3", K.location_key(F.col("country"), F.col("capital_city")).alias("location_key"))
    joined = wide.join(places, on="iso3", how="left")
    return joined.select(
        "iso3",
        K.surrogate_key(F.col("year_text"), F.lit(K.INDICATOR_SOURCE), F.col("iso3")).alias("urban_key"),
        K.year_date_key(F.col("year_text")).alias("date_key"),
        K.source_key(K.INDICATOR_SOURCE).alias("source_key"),
        "location_key",
        *MEASURE_COLUMNS,
    )


# ----------------------------------------------------------------------- air

def _summarised_readings(staged_air: DataFrame, keep: list[str]) -> DataFrame:
    """Readings with a non-empty summary, with ``value`` and the summary's canonical form.

    Readings are emitted by a generator over a zero- or one-element array, so
    no separate filter re-reads each reading's summary.
    """
    rs = FL.readings(staged_air, keep)
    one = F.when(F.size("summary") > 0, F.struct("value", FL.canonical_summary().alias("canon")))
    return rs.select(*keep, F.inline(F.array_compact(F.array(one))))


def collapse_daily_readings(raw_air: DataFrame) -> DataFrame:
    """One row per pull date and distinct summary, with the smallest reading value."""
    rs = _summarised_readings(raw_air, ["pull_date"])
    g = rs.groupBy("pull_date", "canon").agg(
        F.count("*").alias("n_readings"), F.min("value").alias("air_value"))
    return g.select(
        "pull_date",
        F.to_json(F.map_from_entries("canon"), {"ignoreNullFields": "false"}).alias("summary_json"),
        "n_readings", "air_value",
    )


def _statistics(rs: DataFrame, group_cols: list[str]) -> DataFrame:
    g = rs.groupBy(*group_cols, "canon").agg(F.min("value").alias("air_value"))
    return g.select(*group_cols, "air_value", F.inline("canon").alias("key", "value"))


def air_statistics(staged_air: DataFrame, run_date=None) -> DataFrame:
    """Long daily statistics: one row per distinct summary and statistic.

    Readings are grouped by the content of their summary (key order and number
    spelling ignored); ``air_value`` is the smallest reading of the group.
    Readings without a summary, or with an empty one, give no row.
    """
    rs = _summarised_readings(staged_air, ["pull_date"])
    out = _statistics(rs, ["pull_date"])
    if run_date is not None:
        out = out.withColumn("pull_date", F.lit(as_date(run_date)))
    return out.select("pull_date", "air_value", "key", "value")


def air_fact_columns(stats: DataFrame, date_col: Column) -> list[Column]:
    return [
        K.surrogate_key(F.date_format(date_col, "yyyy-MM-dd"), F.col("key"), F.lit(K.AIR_SOURCE)).alias("air_key"),
        K.date_key(date_col).alias("date_key"),
        K.source_key(K.AIR_SOURCE).alias("source_key"),
        K.location_key().alias("location_key"),
        K.parameter_key().alias("parameter_key"),
        K.surrogate_key(F.col("key")).alias("agg_type_key"),
        F.col("value").cast("double").alias("agg_value"),
        F.col("air_value").cast("double").alias("air_value"),
    ]


def fact_air_quality(statistics: DataFrame) -> DataFrame:
    """Air fact from ``air_statistics``: six keys, the statistic and the reading value.

    Two different summaries on one day give duplicate ``air_key`` values; both
    rows stay and the uniqueness check reports them.
    """
    return statistics.select(*air_fact_columns(statistics, F.col("pull_date")))


def air_quality_history(raw: DataFrame) -> DataFrame:
    """The air fact for every pull date, each computed as its own daily run.

    Grouping by pull date as well as summary keeps every date's rows dependent
    on that date's pulls only.  ``pull_date`` is kept for partitioned writes.
    """
    air = raw.where(F.col("name") == K.AIR_SOURCE)
    stats = _statistics(_summarised_readings(air, ["pull_date"]), ["pull_date"])
    return stats.select("pull_date", *air_fact_columns(stats, F.col("pull_date")))


def _sensor_lookup(sensors: DataFrame, countries: DataFrame) -> DataFrame:
    """Each known sensor's location and pollutant keys."""
    places = countries.select("country_id", "country", "capital_city", F.lit(True).alias("_place"))
    return sensors.join(places, "country_id", "left").select(
        "sensor_id", F.lit(True).alias("_known"),
        F.when(F.col("_place"), K.location_key(F.col("country"), F.col("capital_city"))).alias("location_key"),
        K.parameter_key(F.col("parameter"), F.col("units")).alias("parameter_key"))


def _sensor_statistics(raw_air: DataFrame, requests: DataFrame) -> DataFrame:
    """(pull_date, sensor_id, key, value, air_value) per distinct summary of each sensor and day.

    Readings are reduced to (day, request, summary) minima before they meet
    the request table, so only small rows are joined; a row without a
    request, or a request without a sensor, keeps a null sensor.
    """
    rs = _summarised_readings(raw_air, ["pull_date", "request_seq"])
    per_request = rs.groupBy("pull_date", "request_seq", "canon").agg(F.min("value").alias("value"))
    tagged = per_request.join(requests.select("request_seq", "sensor_id"), "request_seq", "left")
    return (tagged.groupBy("pull_date", "sensor_id", "canon").agg(F.min("value").alias("air_value"))
            .select("pull_date", "sensor_id", "air_value", F.inline("canon").alias("key", "value")))


def _sensor_fact(stats: DataFrame, sensors: DataFrame, countries: DataFrame) -> DataFrame:
    # rows without a sensor match none; keys of their own keep them out of one task
    own = F.coalesce(F.col("sensor_id"), -1 - F.monotonically_increasing_id())
    lookup = _sensor_lookup(sensors, countries).where("sensor_id >= 0").withColumnRenamed("sensor_id", "_sensor")
    j = stats.withColumn("_own", own).join(lookup, F.col("_own") == F.col("_sensor"), "left")
    return j.select(
        "pull_date", "sensor_id",
        K.surrogate_key(F.date_format("pull_date", "yyyy-MM-dd"), F.col("key"), F.lit(K.AIR_SOURCE),
                        F.col("sensor_id")).alias("air_key"),
        "location_key", F.when(F.col("_known"), F.col("parameter_key")).alias("parameter_key"),
        K.surrogate_key(F.col("key")).alias("agg_type_key"),
        F.col("value").alias("agg_value"), "air_value",
    )


def fact_air_quality_by_sensor(staged_air: DataFrame, requests: DataFrame, sensors: DataFrame,
                               countries: DataFrame, run_date) -> DataFrame:
    """Air fact for one day with the sensor in the grain, keyed to its country and pollutant."""
    d = as_date(run_date)
    stats = _sensor_statistics(staged_air.withColumn("pull_date", F.lit(d)), requests)
    return _sensor_fact(stats, sensors, countries).drop("pull_date")


def air_fact_by_sensor_history(raw: DataFrame, requests: DataFrame, sensors: DataFrame,
                               countries: DataFrame) -> DataFrame:
    """The per-sensor air fact of every pull date, each date from its own pulls."""
    air = raw.where(F.col("name") == K.AIR_SOURCE)
    return _sensor_fact(_sensor_statistics(air, requests), sensors, countries)


@F.pandas_udf(StringType())
def plain_units(units: pd.Series) -> pd.Series:
    """One spelling per unit: Unicode compatibility forms, no outer white space, and a single micro sign."""
    def plain(text):
        text = unicodedata.normalize("NFKC", text).strip()
        return K.DEFAULT_UNITS if text in ("ug/m3", "\u03bcg/m3") else text

    return units.map({u: plain(u) for u in units.dropna().unique()}).astype(object)


def air_quality_by_country_month(raw: DataFrame, requests: DataFrame, sensors: DataFrame,
                                 countries: DataFrame) -> DataFrame:
    """Mean daily air value per country, month and pollutant, whatever the spelling of its units.

    A sensor's daily value is its smallest summarised reading of that pull date.  Readings shrink
    to one row per day and request before any join; rows without a known sensor do not count.
    """
    readings = _summarised_readings(raw.where(F.col("name") == K.AIR_SOURCE), ["pull_date", "request_seq"])
    smallest = F.min("value").alias("value")
    per_request = readings.where(F.size("canon") > 0).groupBy("pull_date", "request_seq").agg(smallest)
    daily = (per_request.join(requests.select("request_seq", "sensor_id"), "request_seq")
             .groupBy("sensor_id", "pull_date").agg(smallest).where(F.col("value").isNotNull()))
    monthly = daily.groupBy("sensor_id", F.trunc("pull_date", "month").alias("month")).agg(
        F.count("*").alias("days"), F.sum("value").alias("total"))
    known = sensors.select("sensor_id", "country_id", "parameter", plain_units("units").alias("units")).distinct()
    places = countries.groupBy("country_id").agg(
        F.min(K.location_key(F.col("country"), F.col("capital_city"))).alias("location_key"))
    groups = monthly.join(known, "sensor_id").groupBy("country_id", "month", "parameter", "units").agg(
        F.count("*").alias("n_sensors"), F.sum("days").alias("n_sensor_days"),
        (F.sum("total") / F.sum("days")).alias("mean_value"))
    return groups.join(places, "country_id", "left").select(
        "country_id", "month", "parameter", "units", "location_key",
        K.parameter_key(F.col("parameter"), F.col("units")).alias("parameter_key"),
        "n_sensors", "n_sensor_days", "mean_value")


# ---------------------------------------------------------------- dimensions

def dim_agg_type(statistics: DataFrame) -> DataFrame:
    """Statistic names of the day's summaries, one row per distinct name."""
    names = statistics.select(F.col("key").alias("name")).distinct()
    return names.select(K.surrogate_key(F.col("name")).alias("agg_type_key"), "name")


def dim_source(*staged: DataFrame) -> DataFrame:
    """Source names pulled on the run date, across the staged sources."""
    names = None
    for s in staged:
        n = s.select(F.col("raw_source_name").alias("name"))
        names = n if names is None else names.unionByName(n)
    names = names.distinct()
    return names.select(K.surrogate_key(F.col("name")).alias("source_key"), "name")


def literal_dimension(spark: SparkSession, rows: list[tuple], columns: list[str], key: str) -> DataFrame:
    """A dimension of constant rows keyed by all its columns."""
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return df.select(K.surrogate_key(*[F.col(c) for c in columns]).alias(key), *columns)


def dim_location(spark: SparkSession) -> DataFrame:
    """The single literal location the facts are keyed to."""
    return literal_dimension(spark, [(K.DEFAULT_COUNTRY, K.DEFAULT_CAPITAL)],
                             ["country", "capital_city"], "location_key")


def dim_air_parameter(spark: SparkSession) -> DataFrame:
    """The single literal pollutant the air fact is keyed to."""
    return literal_dimension(spark, [(K.DEFAULT_PARAMETER, K.DEFAULT_UNITS)],
                             ["name", "units"], "parameter_key")


def dim_location_all_countries(countries: DataFrame) -> DataFrame:
    """A location row per country and aggregate, keyed by name and capital as stored."""
    return countries.select(
        K.location_key(F.col("country"), F.col("capital_city")).alias("location_key"),
        "country", "capital_city")


def dim_date(calendar_days: DataFrame, date_col: str = "date_day") -> DataFrame:
    """Keyed day rows with integer year, month and day."""
    d = F.col(date_col)
    return calendar_days.select(
        K.date_key(d).alias("date_key"),
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"))
