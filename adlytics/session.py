"""Session helpers: settings the warehouse relies on and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  Times are UTC wall-clock values, adaptive execution
# re-plans joins and coalesces partitions at run time, and skewed join partitions
# are split.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings for sessions whose launcher has chosen none.  The rows that a task reads from a shuffle
# grow about tenfold in memory, more where lists are unnested, and are then sorted.  With Spark's
# own 64 MB a task would write part of them to disk.  Keys of facts are hexadecimal digests, which
# Parquet's usual snappy leaves at full length and zstd halves.
DEFAULT_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, as event times are UTC wall-clock values; set defaults."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "adlytics", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session configured for the warehouse jobs.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` when the launcher has not.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in {**REQUIRED_CONF, **RECOMMENDED_CONF}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one in the warehouse.

    Intermediate tables, merge staging areas and stream checkpoints live there so
    that every executor can reach them and lost executors can be replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse is shared by the cluster as well, and always set.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
