"""Spark session settings suited to these jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that keep plans adaptive and timestamps unambiguous.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "hazeflow", conf: dict | None = None) -> SparkSession:
    """A session with the settings above; ``conf`` overrides them."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session that has none gets a fresh local folder; on a cluster
    the executors would not share it, so there it is an error.
    """
    d = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
         or spark.conf.get("spark.checkpoint.dir", None)
         or spark.sparkContext.getCheckpointDir())
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    d = tempfile.mkdtemp(prefix="hazeflow-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return os.path.abspath(d)
