"""Session helpers: a tuned local session and a shared scratch root for stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and partition counts from
# runtime sizes, splits skewed shuffle partitions and coalesces small ones.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app: str = "loomstat",
    driver_memory: str = "8g",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs rely on (UTC timestamps, adaptive execution).

    ``shuffle_partitions`` and ``checkpoint_dir`` leave Spark's own settings alone when unset.
    """
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, named by ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared root, for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
