"""Keeping marts current as raw rows and landed responses arrive.

Each job reads its input folder as a file stream and processes new files in
micro-batches with ``foreachBatch``.  The stream checkpoint is the only state:
it records which files were processed, so a restart neither skips nor repeats
a batch, and no watermark is needed.  Every batch is idempotent, so a batch
replayed after a crash between writing and committing changes nothing:

* the fact jobs take the distinct pull dates of the batch and recompute those
  dates in full from the whole raw table, then rewrite exactly those date
  partitions (so the smallest value still wins across batches);
* the landing job skips requests already stored in the raw table.

The dates of a batch are a short list of calendar days; they are fetched to
the driver so that the recomputation reads only those raw partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeflow.functions import keys as K
from hazeflow.operators import quality as Q
from hazeflow.operators import sinks as S
from hazeflow.plans import loads as LD
from hazeflow.plans import marts as M
from hazeflow.sources import landed as L
from hazeflow.sources import raw as R
from hazeflow.sources.tables import RAW_SCHEMA, RESPONSES_SCHEMA


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()


def _raw_stream(spark: SparkSession, raw_path: str, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(f"{RAW_SCHEMA}, batch string")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(raw_path)


def _batch_dates(batch: DataFrame, source: str) -> list:
    rows = batch.where(F.col("name") == source).select("pull_date").distinct().collect()
    return [r["pull_date"] for r in rows if r["pull_date"] is not None]


def incremental_air_load(spark: SparkSession, raw_path: str, warehouse: str, checkpoint: str,
                         max_files_per_batch: int | None = None) -> DataFrame:
    """Bring the air fact with history up to date with every raw file landed so far.

    Returns the stored fact (all dates).  Statistic names seen in each batch
    are upserted into ``dim_agg_type``.
    """
    fact_path = os.path.join(warehouse, "air_quality_history")
    dim_path = os.path.join(warehouse, "dim_agg_type")

    def handle(batch: DataFrame, epoch: int) -> None:
        dates = _batch_dates(batch, K.AIR_SOURCE)
        if not dates:
            return
        raw = R.raw_scan(spark, raw_path)
        affected = raw.where((F.col("name") == K.AIR_SOURCE) & F.col("pull_date").isin(dates))
        # one parse of the affected days feeds both the fact and the name dimension
        stats = M.air_statistics(affected).persist()
        try:
            hist = stats.select("pull_date", *M.air_fact_columns(stats, F.col("pull_date")))
            S.replace_partitions(hist, fact_path, "pull_date")
            S.upsert(M.dim_agg_type(stats), dim_path, "agg_type_key")
        finally:
            stats.unpersist()

    _run(_raw_stream(spark, raw_path, max_files_per_batch), handle, checkpoint)
    schema = M.air_quality_history(spark.createDataFrame([], RAW_SCHEMA)).schema
    return S.read_partitions(spark, fact_path, schema).select(*M.AIR_FACT_COLUMNS)


def incremental_indicator_load(spark: SparkSession, raw_path: str, warehouse: str, checkpoint: str,
                               max_files_per_batch: int | None = None) -> DataFrame:
    """Keep a per-pull-date indicator fact current; returns it with ``pull_date``."""
    fact_path = os.path.join(warehouse, "urban_expansion_by_day")

    def handle(batch: DataFrame, epoch: int) -> None:
        dates = _batch_dates(batch, K.INDICATOR_SOURCE)
        if not dates:
            return
        raw = R.raw_scan(spark, raw_path)
        affected = raw.where((F.col("name") == K.INDICATOR_SOURCE) & F.col("pull_date").isin(dates))
        S.replace_partitions(M.fact_urban_expansion_by_day(affected), fact_path, "pull_date")

    _run(_raw_stream(spark, raw_path, max_files_per_batch), handle, checkpoint)
    cols = ["pull_date"] + M.INDICATOR_FACT_COLUMNS
    schema = M.fact_urban_expansion_by_day(spark.createDataFrame([], RAW_SCHEMA)).schema
    return S.read_partitions(spark, fact_path, schema).select(*cols)


def stream_landed_responses(spark: SparkSession, landing_path: str, requests: DataFrame, raw_path: str,
                            warehouse: str, checkpoint: str,
                            max_files_per_batch: int | None = None) -> DataFrame:
    """Append landed responses to the raw table continuously, each request once.

    Per batch: the highest usable attempt of each request is chosen, requests
    already in the raw table are skipped (so the first usable attempt
    processed wins and a replayed batch adds nothing), new ids are assigned
    above the stored maximum, and unusable responses are quarantined under the
    batch's number.  Returns every row that the stream has stored for the landed
    requests, also in runs before a restart.
    """
    quarantine = os.path.join(warehouse, "quarantine_stream")
    first_run = LD.table(warehouse, "landing_stream_start")  # the largest id before the stream's first run
    if S.read_table(spark, first_run) is None:
        S.write_version(R.raw_scan(spark, raw_path).agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")), first_run)
    start = S.read_table(spark, first_run).first()["id"]

    def handle(batch: DataFrame, epoch: int) -> None:
        raw = R.raw_scan(spark, raw_path)
        fresh = LD.landed_batch(requests, batch, raw).persist()
        rows, _ = LD.next_ids(fresh, raw)
        rows = rows.select("id", "name", "type", "context", "raw_data", "pull_date", "pull_timestamp",
                           "request_seq", "endpoint")
        try:
            Q.require(Q.check_null_count(rows, "raw_data"), "null payloads in batch")
            S.append_raw(rows, raw_path)
        finally:
            fresh.unpersist()
        q = L.quarantine_responses(batch).withColumn("batch", F.lit(epoch))
        S.replace_partitions(q, quarantine, "batch")

    r = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_batch:
        r = r.option("maxFilesPerTrigger", max_files_per_batch)
    _run(r.parquet(landing_path), handle, checkpoint)
    landed = spark.read.schema(RESPONSES_SCHEMA).parquet(landing_path).select("request_seq").distinct()
    return R.raw_scan(spark, raw_path).where(F.col("id") > F.lit(start)).join(landed, "request_seq", "left_semi").select(
        *R.raw_scan(spark, raw_path).columns)
