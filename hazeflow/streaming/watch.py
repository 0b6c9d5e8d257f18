"""Small tables kept beside the raw table as its files arrive: silent sensors and stored requests.

Each job reads only the new files of the raw table and merges them into a compact table of spans.
A batch that is replayed after a crash changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeflow.functions import json as J
from hazeflow.functions import keys as K
from hazeflow.operators import flatten as FL
from hazeflow.operators import sinks as S
from hazeflow.operators import spans as SP
from hazeflow.streaming.incremental import _raw_stream, _run

SILENCE = "INTERVAL 72 HOURS"
ALERTS_SCHEMA = "sensor_id bigint, silent_since timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz"
INDEX_SCHEMA = "bucket bigint, first bigint, last bigint, n_rows bigint, epoch bigint"


def reporting_spans(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Spans in which each sensor sent readings, one a day: ``sensor_id``, ``first``, ``last``.

    Rows without a sensor tell when the feed itself sent anything.
    """
    air = raw.where(F.col("name") == K.AIR_SOURCE).select(
        "request_seq", "pull_timestamp", F.coalesce(F.array_size(J.array_at(J.parse(F.col("raw_data")), FL.RESULTS_PATH)), F.lit(0)).alias("n"))
    sensors = requests.where(F.col("sensor_id").isNotNull()).select("request_seq", "sensor_id")
    reports = air.where("n > 0").join(sensors, "request_seq").select("sensor_id", "pull_timestamp")
    feed = air.select(F.lit(None).cast("bigint").alias("sensor_id"), "pull_timestamp")
    return reports.unionAll(feed).groupBy("sensor_id", F.to_date("pull_timestamp").alias("day")).agg(
        F.min("pull_timestamp").alias("first"), F.max("pull_timestamp").alias("last")).drop("day")


def silences(spans: DataFrame, sensors: DataFrame) -> DataFrame:
    """Alerts between the merged spans of each sensor, and after its last one unless it is retired."""
    clock = spans.where("sensor_id is null").agg(F.max("last")).scalar()
    retired = sensors.where(F.col("last_seen").isNotNull()).select("sensor_id", F.lit(True).alias("retired")).distinct()
    resumed = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("first"))
    alert = F.col("last") + F.expr(SILENCE)
    ended = spans.where("sensor_id is not null").withColumn("resumed_at", resumed).join(retired, "sensor_id", "left")
    return ended.where(F.col("resumed_at").isNotNull() | ((alert < clock) & F.col("retired").isNull())).select(
        "sensor_id", F.col("last").alias("silent_since"), alert.alias("alert_at"), "resumed_at")


def sensor_silence_alerts(spark: SparkSession, raw_path: str, requests: DataFrame, sensors: DataFrame, warehouse: str,
                          checkpoint: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Bring the alerts of sensors without readings for three days up to date with the raw table.

    After every batch the stored alerts are right for all rows so far: late rows shorten, split
    or remove silences, since the spans that they fill are merged.
    """
    reported, alerts = os.path.join(warehouse, "sensor_reporting_spans"), os.path.join(warehouse, "sensor_silence_alerts")

    def handle(batch: DataFrame, epoch: int) -> None:
        new, stored = reporting_spans(batch, requests), S.read_table(spark, reported)
        merged = SP.merge_spans(new if stored is None else stored.unionByName(new), ["sensor_id"], lambda last: last + F.expr(SILENCE))
        S.replace_table(silences(S.replace_table(merged, reported), sensors), alerts)

    _run(_raw_stream(spark, raw_path, max_files_per_batch), handle, checkpoint)
    found = S.read_table(spark, alerts)
    return found if found is not None else spark.createDataFrame([], ALERTS_SCHEMA)


def update_request_index(spark: SparkSession, raw_path: str, warehouse: str, checkpoint: str,
                         max_files_per_batch: int | None = None) -> DataFrame:
    """Bring the index of stored requests up to date: runs of request numbers, merged in buckets.

    Only the request numbers of new files are read.  The index is stored together with its last
    batch, so that a batch replayed after a crash isn't counted twice.
    """
    path = os.path.join(warehouse, "stored_request_index")

    def handle(batch: DataFrame, epoch: int) -> None:
        stored = S.read_table(spark, path)
        if stored is not None and stored.where(F.col("epoch") >= epoch).limit(1).count():
            return
        number = F.col("request_seq")
        new = batch.where(number.isNotNull()).groupBy(SP.bucket_of(number).alias("bucket"), number.alias("first")).agg(
            number.alias("last"), F.count("*").alias("n_rows"))
        runs = new if stored is None else stored.drop("epoch").unionByName(new)
        S.replace_table(SP.merge_in_buckets(runs, ("n_rows",)).withColumn("epoch", F.lit(epoch).cast("bigint")), path)

    _run(_raw_stream(spark, raw_path, max_files_per_batch), handle, checkpoint)
    found = S.read_table(spark, path)
    return found if found is not None else spark.createDataFrame([], INDEX_SCHEMA)


def stored_request_runs(index: DataFrame) -> DataFrame:
    """The index as unbroken runs: ``first_seq``, ``last_seq``, ``n_rows``."""
    return SP.join_buckets(index, ("n_rows",)).select(
        F.col("first").alias("first_seq"), F.col("last").alias("last_seq"), "n_rows")
