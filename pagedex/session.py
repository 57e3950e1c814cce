"""Spark session settings suited to the index, search and refresh jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and splits
# skewed partitions at run time, and per-task top-n limits are allowed up to
# the 10,000-id serving cap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Text work is bound by processors: small shuffles stay spread over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "pagedex", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build or reuse a session with :data:`DEFAULT_CONF` plus ``conf``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for intermediate and streaming data.

    ``spark.checkpoint.dir`` where it is set, else a folder in the warehouse.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate").rstrip("/")


def store(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared folder.

    Later steps then neither repeat its work nor depend on the executors that
    did it. The files are left to the rules by which the cluster cleans that
    folder.
    """
    path = f"{shared_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
