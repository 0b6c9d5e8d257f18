"""The request manifest: one HTTP request per country and series, and per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.sources.raw import as_date

# Endpoint templates of the two APIs and the default observation years.
INDICATOR_ENDPOINT = "https://indicators.example.invalid/v2/country/{iso3}/indicator/{series_code}"
SENSOR_ENDPOINT = "https://air.example.invalid/v3/sensors/{sensor_id}/measurements/daily"
DEFAULT_YEARS = "1999:2023"


def _fill(template: str, **cols) -> F.Column:
    """Format an endpoint template with column values."""
    pattern = template
    args = []
    for name, col in cols.items():
        pattern = pattern.replace("{" + name + "}", "%s")
        args.append(col)
    return F.format_string(pattern, *args)


def request_manifest(countries: DataFrame, series: DataFrame, sensors: DataFrame,
                     max_country_id: int = 64, years: str = DEFAULT_YEARS) -> DataFrame:
    """Indicator requests for every listed series of every country, plus one
    request per active sensor.

    Countries with ids above ``max_country_id`` are regional aggregates and are
    not requested.  Each country row is expanded over the listed series with
    ``explode``: no join.
    """
    listed = series.where(F.col("measure_column").isNotNull()).agg(F.collect_list(F.struct("series_code", "context")))
    places = countries.where(F.col("country_id").between(1, max_country_id)).select(
        "iso3", F.explode(listed.scalar()).alias("series")).select("iso3", "series.*")
    indicators = places.select(
        F.lit("world bank").alias("source"), F.lit("API").alias("type"), "context",
        _fill(INDICATOR_ENDPOINT, iso3=F.col("iso3"), series_code=F.col("series_code")).alias("endpoint"),
        F.lit("json").alias("format"), F.lit(years).alias("date"))
    air = sensors.where(F.col("last_seen").isNull()).select(
        F.lit("openaq").alias("source"), F.lit("API").alias("type"),
        F.lit("air pollution measurement").alias("context"),
        _fill(SENSOR_ENDPOINT, sensor_id=F.col("sensor_id")).alias("endpoint"),
        F.lit(None).cast("string").alias("format"), F.lit(None).cast("string").alias("date"))
    return indicators.unionByName(air)


def request_window(requests: DataFrame, run_date, days: int = 1) -> DataFrame:
    """Set each air request's window to ``[run_date - days, run_date]`` as YYYY-MM-DD.

    The stored window fields are replaced, the other parameters are kept, so
    no parameter appears twice.
    """
    d = as_date(run_date)
    air = requests.where(F.col("source") == "openaq")
    return air.select(
        "request_seq",
        F.date_format(F.date_sub(F.lit(d), days), "yyyy-MM-dd").alias("datetime_from"),
        F.date_format(F.lit(d), "yyyy-MM-dd").alias("datetime_to"),
        F.col("params.format").alias("format"), F.col("params.date").alias("date"),
        F.col("params.per_page").alias("per_page"))


def with_window(requests: DataFrame, run_date, days: int = 1) -> DataFrame:
    """The requests with each air request's ``params`` window set for ``run_date``.

    Same columns as the input; only ``params.datetime_from`` and
    ``params.datetime_to`` of air requests change.
    """
    d = as_date(run_date)
    air = F.col("source") == "openaq"
    frm = F.date_format(F.date_sub(F.lit(d), days), "yyyy-MM-dd")
    to = F.date_format(F.lit(d), "yyyy-MM-dd")
    params = (F.col("params")
              .withField("datetime_from", F.when(air, frm).otherwise(F.col("params.datetime_from")))
              .withField("datetime_to", F.when(air, to).otherwise(F.col("params.datetime_to"))))
    return requests.withColumn("params", params)


def backfill_requests(runs: DataFrame) -> DataFrame:
    """One air request per unbroken run of days without readings (``sensor_id``, ``first_day``, ``last_day``).

    A request asks for the day before its first day up to its last, as the daily ones do.
    """
    return runs.select(
        "sensor_id", F.lit("openaq").alias("source"), F.lit("API").alias("type"),
        F.lit("air pollution measurement").alias("context"),
        _fill(SENSOR_ENDPOINT, sensor_id=F.col("sensor_id")).alias("endpoint"),
        F.date_format(F.date_sub("first_day", 1), "yyyy-MM-dd").alias("datetime_from"),
        F.date_format("last_day", "yyyy-MM-dd").alias("datetime_to"),
        (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("n_days"))
