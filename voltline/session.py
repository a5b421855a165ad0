"""Session settings the jobs rely on.

The jobs compute in UTC and use the lenient ``try_*`` functions where a value
may be unreadable, so they run with ANSI mode on. Adaptive execution is what
turns a small join side into a broadcast at run time (after measuring it) and
splits skewed shuffle partitions, so it must stay enabled.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job in this package assumes."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    app_name: str = "voltline",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    ``checkpoint_dir`` is used only when the cluster does not already name one
    in ``spark.checkpoint.dir``; on a cluster it must be a shared file system.
    ``shuffle_partitions`` defaults to 8 for a local master and to the cluster's own setting elsewhere.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder.

    This is ``spark.checkpoint.dir`` when the cluster names one, else a
    ``voltline-scratch`` folder below ``spark.sql.warehouse.dir`` (where the
    cluster keeps managed tables). Jobs that must cut lineage or stage a table
    write below it, never into a machine-local temporary directory.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "voltline-scratch")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for an intermediate that many later steps read.

    The rows are written as a Parquet table below :func:`shared_dir` and read
    back, so the later steps neither recompute the inputs nor depend on any
    executor's memory. (A reliable ``checkpoint()`` of an uncached frame would
    compute it twice.)
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
