"""Signal batches loaded from a feed through the change-only append, exactly once.

Each micro-batch (which holds whole batches, in ascending ``batch_id``) is
compared with the fact table as it stands, batch by batch, and its new rows
are first staged under ``staging_root/epoch=N`` and then written as the
folder ``target/stream-epoch=N``. A micro-batch that runs again after a
failure finds its complete staging and rewrites the same target folder, so a
restart never appends twice; while staging is incomplete, nothing has been
written to the target yet and the comparison is simply redone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltline import schemas
from voltline.plans import warehouse
from voltline.streaming.feeds import committed, epoch_path, read_epochs

STAGED = T.StructType(schemas.RESOLVED_SIGNAL_ROWS.fields + [T.StructField("row_insert_datetime", T.TimestampType())])


def load_epoch(
    spark: SparkSession,
    batch: DataFrame,
    members: DataFrame,
    target_path: str,
    staging_root: str,
    epoch_id: int,
    fact: warehouse.FactTable = warehouse.SIGNAL_FACTS,
) -> None:
    staged_path = epoch_path(staging_root, epoch_id)
    if not committed(spark, staged_path):
        changes = warehouse.changed_rows(spark, batch, members, target_path, fact)
        changes.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    warehouse.append_staged(staged, os.path.join(target_path, f"stream-epoch={epoch_id:012d}"), fact)


def start_fact_loader(
    spark: SparkSession,
    batches: DataFrame,
    members: DataFrame,
    target_path: str,
    staging_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start loading arriving signal batches into the fact table at ``target_path``."""

    def load(batch: DataFrame, epoch_id: int) -> None:
        load_epoch(spark, batch, members, target_path, staging_root, epoch_id)

    writer = batches.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def loaded_rows(spark: SparkSession, staging_root: str) -> DataFrame:
    """Every row the loader appended, with its ``batch_id``, in the fact table's types."""
    return read_epochs(spark, staging_root, STAGED).select(*schemas.RESOLVED_SIGNAL_ROWS.fieldNames())
