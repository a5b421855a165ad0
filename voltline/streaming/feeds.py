"""Structured Streaming readers for the market feeds, and the idempotent write step they share.

A feed is a folder (or a single Parquet file) that new files land in; it is
read with the table's declared schema, so a new file of another shape fails
instead of changing the stream.

Sinks written from ``foreachBatch`` use :func:`write_epoch`: each micro-batch
writes its own folder named after its epoch id, with overwrite. A micro-batch
that is run again after a failure therefore replaces its own output instead of
adding to it, which, with the query checkpoint, gives exactly-once output.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline import schemas


def read_feed(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` stored under ``base`` (a folder of files, or one ``<name>.parquet`` file)."""
    path = os.path.join(base, f"{name}.parquet")
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isdir(path) or "://" in base:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def epoch_path(root: str, epoch_id: int) -> str:
    return os.path.join(root, f"epoch={epoch_id:012d}")


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> str:
    """Write one micro-batch's rows to their own epoch folder, replacing an earlier partial attempt."""
    path = epoch_path(root, epoch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """True when a committed Parquet table is readable at ``path`` (works on any Hadoop file system)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` has finished, which its success marker shows; part files alone do not."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def read_epochs(spark: SparkSession, root: str, schema, before_epoch: int | None = None) -> DataFrame:
    """All epoch folders of a sink as one table, or only those before ``before_epoch``.

    Empty (with ``schema``) before the first epoch.
    """
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])).parquet(root)
    if before_epoch is not None:
        df = df.where(F.col("epoch") < F.lit(before_epoch))
    return df.select(*schema.fieldNames())
