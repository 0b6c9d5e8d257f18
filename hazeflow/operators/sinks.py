"""Writing tables: versioned replace, keyed upsert, and raw append.

A managed table is a directory of immutable versions, ``<table>/v00000001``
and so on.  A write goes to a fresh version directory; Spark's committer
writes ``_SUCCESS`` only once every file is in place, and readers take the
newest version that has it.  So a failed write leaves the previous version
readable, a table is never overwritten while it is being read, and a rerun
simply adds an identical version.  Nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazeflow.operators import quality as Q

_VERSION = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and st.isDirectory():
            done = fs.exists(st.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), bool(done)))
    return sorted(out)


def current_version(spark: SparkSession, table: str) -> str | None:
    """Directory of the newest complete version, or None for a new table."""
    done = [v for v, ok in _versions(spark, table) if ok]
    return f"{table.rstrip('/')}/v{done[-1]:08d}" if done else None


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of a managed table, or None when it has none yet."""
    cur = current_version(spark, table)
    return spark.read.parquet(cur) if cur else None


def _next_version(spark: SparkSession, table: str) -> str:
    vs = _versions(spark, table)
    n = (vs[-1][0] + 1) if vs else 1
    return f"{table.rstrip('/')}/v{n:08d}"


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of ``table`` and return its directory."""
    spark = df.sparkSession
    out = _next_version(spark, table)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(out)
    return out


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Replace the whole table with ``df``; returns the stored rows."""
    spark = df.sparkSession
    out = write_version(df, table)
    return spark.read.parquet(out)


def refuse_bad_keys(incoming: DataFrame, key: str) -> None:
    """Refuse an incoming batch with a null or repeated key."""
    Q.require(Q.check_not_null(incoming, key, [key]).limit(1), f"null {key}")
    Q.require(Q.check_unique(incoming, key), f"unique {key}")


def merge_by_key(existing: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Existing rows whose key is not incoming, plus every incoming row."""
    if existing is None:
        return incoming
    kept = existing.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming)


def upsert(incoming: DataFrame, table: str, key: str) -> DataFrame:
    """Create the table on the first run; later update matching keys, insert new
    ones and delete nothing.

    The incoming batch is refused before any write when it has a null or
    repeated key, or when its schema differs from the stored one.  The batch is
    computed once; the checks and the merge read it from the executors' disks.
    """
    spark = incoming.sparkSession
    cached = incoming.storageLevel != StorageLevel.NONE  # by the caller, who also releases it
    if not cached:
        incoming.persist(StorageLevel.DISK_ONLY)
    try:
        refuse_bad_keys(incoming, key)
        existing = read_table(spark, table)
        if existing is not None:
            Q.require(Q.check_schema_change(spark, existing.schema, incoming.schema), f"schema of {table}")
        merged = merge_by_key(existing, incoming, key)
        out = write_version(merged, table)
    finally:
        if not cached:
            incoming.unpersist()
    return spark.read.parquet(out)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Rewrite only the partitions of ``partition_col`` present in ``df``.

    Dynamic partition overwrite leaves every other partition untouched, so a
    recomputed day replaces exactly that day.  See ``clustered`` for how rows
    are grouped into files.
    """
    (clustered(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a table written with ``replace_partitions``; none before it has any."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_days(df: DataFrame, table: str, days: DataFrame) -> None:
    """New version of a table in which ``df`` replaces the rows of the listed sources and run dates."""
    stored = read_table(df.sparkSession, table)
    if stored is not None:
        df = stored.join(days.select("source", "run_date").distinct(), ["source", "run_date"], "left_anti").unionByName(df)
    write_version(df, table)


def clustered(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    The rebalance hint clusters rows by ``cols`` so a partition folder gets
    few files, while adaptive execution splits any cluster that is too large
    (a day holding a third of all rows is written by many tasks, not one)
    and merges small ones.
    """
    return df.hint("rebalance", *cols)


def write_raw_layout(raw: DataFrame, target: str) -> None:
    """Write raw rows as a new raw table: one batch, laid out by source name and pull date."""
    if path_exists(raw.sparkSession, target):
        raise FileExistsError(target)
    append_raw(raw, target)


def append_raw(batch: DataFrame, raw_path: str) -> None:
    """Append rows to the raw table as one batch, which readers see whole or not at all.

    The files are written to a folder that Spark's readers skip; one rename publishes them.  The
    store must rename folders in one step, as HDFS and local disks do; plain object stores do not.
    """
    name = uuid.uuid4().hex
    staged, published = f"{raw_path}/_staged-{name}", f"{raw_path}/batch={name}"
    clustered(batch, "name", "pull_date").write.mode("errorifexists").partitionBy("name", "pull_date").parquet(staged)
    fs, source = _fs(batch.sparkSession, staged)
    if not fs.rename(source, _fs(batch.sparkSession, published)[1]):
        raise OSError(f"could not publish {staged} as {published}")
