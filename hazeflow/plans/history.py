"""What the stored pulls say over time: revised values, days measured, and days without readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeflow.functions import casts as C
from hazeflow.functions import json as J
from hazeflow.functions import keys as K
from hazeflow.operators import flatten as FL
from hazeflow.plans import marts as M
from hazeflow.plans.reports import latest_indicator_values, pm25_daily_by_country, with_sensor


def indicator_revision_history(raw: DataFrame) -> DataFrame:
    """Every value of each country, listed indicator and year, with the dates between which it was current.

    A pull date's value is the smallest number reported on it.  Neighbouring dates with equal
    values form one version, which ends where the next one begins; the newest has no end.
    """
    rows = raw.where((F.col("name") == K.INDICATOR_SOURCE) & F.col("context").isin(M.LISTED_CONTEXTS))
    obs = FL.observations(rows, ["context", "pull_date"]).where(J.is_json_number(F.col("value")))
    point = ["iso3", "context", "year_text"]
    days = obs.groupBy(*point, "pull_date").agg(F.min(C.as_double(F.col("value"))).alias("value"))
    order = Window.partitionBy(*point).orderBy("pull_date")
    before = F.lag("value").over(order)
    days = days.withColumn("starts", (before.isNull() | (before != F.col("value"))).cast("int"))
    versions = days.withColumn("version", F.sum("starts").over(order)).groupBy(*point, "version").agg(
        F.min("pull_date").alias("valid_from"), F.min("value").alias("value"), F.count("*").alias("n_pull_dates"))
    order = Window.partitionBy(*point).orderBy("valid_from")
    return versions.select(*point, "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "value",
                           "n_pull_dates", (F.col("value") - F.lag("value").over(order)).alias("change"))


def air_value_by_measured_day(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Each sensor's value for every day that it measured, from the newest pull that reports the day.

    The day is the one that the reading's period begins on, by the sensor's own clock.  A pull
    that reports a day twice counts with its last reading.  Only readings are shuffled, never
    payloads.
    """
    air = raw.where(F.col("name") == K.AIR_SOURCE)
    found = FL.flatten_array(air, "raw_data", FL.RESULTS_PATH, ["request_seq", "id", "pull_date", "pull_timestamp"])
    value = J.get("elem", "$.value")
    day = F.regexp_extract(J.get("elem", "$.period.datetimeFrom.local", "string"), r"^\d{4}-\d{2}-\d{2}", 0)
    found = found.where(J.is_json_number(value)).select(
        "request_seq", F.try_to_date(day, "yyyy-MM-dd").alias("day"),
        F.struct("pull_timestamp", "id", "pos", C.as_double(value).alias("value"),
                 J.get("elem", "$.coverage.observedCount", "int").alias("observed_hours"), "pull_date").alias("reading"))
    newest = with_sensor(found.where("day is not null"), requests).groupBy("sensor_id", "day").agg(F.max("reading").alias("r"))
    return newest.select("sensor_id", "day", "r.value", "r.observed_hours", "r.pull_date")


def covered_days(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """The pull dates on which each sensor had a reading: ``sensor_id``, ``pull_date``."""
    readings = F.array_size(J.array_at(J.parse(F.col("raw_data")), FL.RESULTS_PATH))
    air = raw.where(F.col("name") == K.AIR_SOURCE).select("request_seq", "pull_date", readings.alias("n")).where("n > 0")
    return with_sensor(air, requests).select("sensor_id", "pull_date").distinct()


def uncovered_runs(raw: DataFrame, requests: DataFrame, sensors: DataFrame) -> DataFrame:
    """Unbroken runs of days without readings: ``sensor_id``, ``first_day``, ``last_day``.

    They lie between a sensor's first covered day and the newest air pull, or the day that the
    sensor was last seen if that is earlier.  Each run is found between two neighbouring covered
    days, so no row per day is made.
    """
    newest = raw.where(F.col("name") == K.AIR_SOURCE).agg(F.max("pull_date")).scalar()
    seen = sensors.groupBy("sensor_id").agg(F.max(F.to_date("last_seen")).alias("seen"), F.bool_or(F.col("last_seen").isNull()).alias("active"))
    order = Window.partitionBy("sensor_id").orderBy("pull_date")
    days = covered_days(raw, requests).withColumn("next", F.lead("pull_date").over(order)).join(seen, "sensor_id", "left")
    end = F.least(newest, F.when(~F.col("active"), F.col("seen")))
    return days.select("sensor_id", F.date_add("pull_date", 1).alias("first_day"),
                       F.least(F.date_sub("next", 1), end).alias("last_day")).where("first_day <= last_day")


def country_urban_air_profile(raw: DataFrame, requests: DataFrame, sensors: DataFrame, countries: DataFrame) -> DataFrame:
    """Each country's newest urban share and pm25 exposure, its urban growth, and its measured pm25.

    Growth is the compound yearly growth of the urban population, in percent, between the first
    and the last year known.  A country without values keeps its row.
    """
    latest = latest_indicator_values(raw).where(F.col("year_text").rlike("^[0-9]{4}$"))
    point = F.struct(F.col("year_text").cast("int").alias("year"), "value")

    def of(context: str):
        return F.when(F.col("context") == context, point)

    known = latest.groupBy("iso3").agg(
        F.max(of("urban population percentage")).alias("urban"), F.max(of("air pollution mean annual exposure")).alias("exposure"),
        F.min(of("total urban population")).alias("a"), F.max(of("total urban population")).alias("b"))
    grown = F.when((F.col("b.year") > F.col("a.year")) & (F.col("a.value") > 0) & (F.col("b.value") > 0),
                   100 * (F.pow(F.col("b.value") / F.col("a.value"), 1 / (F.col("b.year") - F.col("a.year"))) - 1))
    measured = pm25_daily_by_country(raw, requests, sensors).groupBy("country_id").agg(
        F.avg("daily_value").alias("measured_pm25"), F.count("daily_value").alias("n_sensor_days"))
    return countries.join(known, "iso3", "left").join(measured, "country_id", "left").select(
        "country_id", "country", F.col("urban.year").alias("urban_year"), F.col("urban.value").alias("urban_percent"),
        grown.alias("urban_growth_percent"), F.col("exposure.year").alias("exposure_year"),
        F.col("exposure.value").alias("exposure_pm25"), "measured_pm25", F.coalesce("n_sensor_days", F.lit(0)).alias("n_sensor_days"))
