"""The append-only raw table and its daily staging views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeflow.sources.tables import RAW_SCHEMA

AIR_SOURCE = "openaq"
INDICATOR_SOURCE = "world bank"

RAW_COLUMNS = [c.split(" ")[0] for c in RAW_SCHEMA.split(", ")]

STAGED_COLUMNS = [
    "raw_id", "raw_source_name", "raw_type", "context", "raw_data", "pull_date", "pull_timestamp",
]


def as_date(run_date) -> dt.date:
    if isinstance(run_date, dt.datetime):
        return run_date.date()
    if isinstance(run_date, dt.date):
        return run_date
    return dt.date.fromisoformat(str(run_date))


def raw_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw table with its declared schema; every row and value unchanged.

    Works for a single Parquet file or a directory partitioned by batch,
    ``name`` and ``pull_date``; partition values are read back as typed columns.
    """
    reader = spark.read.schema(RAW_SCHEMA)
    if not path.endswith(".parquet"):
        # a laid-out table: partition folders sit directly under the path
        reader = reader.option("basePath", path)
    return reader.parquet(path).select(*RAW_COLUMNS)


def stage(raw: DataFrame, source_name: str, run_date) -> DataFrame:
    """Rows of one source pulled on ``run_date``, with the envelope columns renamed.

    The match on the name is exact: other spellings are not staged.  Both
    predicates are partition filters when the raw table is laid out by
    ``name`` and ``pull_date``, so only that day's files are read.
    """
    d = as_date(run_date)
    return (
        raw.where((F.col("name") == source_name) & (F.col("pull_date") == F.lit(d)))
        .select(
            F.col("id").alias("raw_id"),
            F.col("name").alias("raw_source_name"),
            F.col("type").alias("raw_type"),
            "context", "raw_data", "pull_date", "pull_timestamp",
        )
    )


def stage_indicators(raw: DataFrame, run_date) -> DataFrame:
    """Indicator rows pulled on ``run_date``."""
    return stage(raw, INDICATOR_SOURCE, run_date)


def stage_air(raw: DataFrame, run_date) -> DataFrame:
    """Air-quality rows pulled on ``run_date``."""
    return stage(raw, AIR_SOURCE, run_date)


def distinct_source_names(staged: DataFrame) -> DataFrame:
    """The distinct source names of a staged relation: zero or one row per source."""
    return staged.select("raw_source_name").distinct()


def union_sources(*staged_names: DataFrame) -> DataFrame:
    """Union of source-name relations with duplicates removed."""
    out = staged_names[0]
    for other in staged_names[1:]:
        out = out.unionByName(other)
    return out.distinct()
