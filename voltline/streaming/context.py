"""Signal context kept current as prices and load data arrive.

Every micro-batch stores its arrived rows (one epoch folder per source) and
then rebuilds the hourly context (spot price, filled load error, projected
delta) from all arrived rows, as one snapshot per epoch. A late revision
therefore updates every hour it affects, later fills included, and an hour
never has two rows. The context tables grow with calendar days only, so the
rebuild stays small next to the trade feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltline import schemas
from voltline.plans import market
from voltline.plans.signals import SignalParams
from voltline.streaming.feeds import epoch_path, exists, read_epochs, write_epoch

CONTEXT = T.StructType(
    [
        T.StructField("datetime_begin", T.TimestampType()),
        T.StructField("spot", T.DoubleType()),
        T.StructField("pct_delta_filled", T.DoubleType()),
        T.StructField("forecasted_delta", T.DoubleType()),
    ]
)

CONTEXT_SOURCES = ("day_ahead", "load_forecast", "load_actual")


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of several feeds: each row tagged with its feed, columns merged by name."""
    out = None
    for name, df in streams.items():
        tagged = df.withColumn("_source", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def store_arrivals(batch: DataFrame, arrived_root: str, epoch_id: int, sources) -> None:
    for name in sources:
        cols = schemas.TABLES[name].fieldNames()
        write_epoch(batch.where(F.col("_source") == name).select(*cols), os.path.join(arrived_root, name), epoch_id)


def arrived(spark: SparkSession, arrived_root: str, name: str) -> DataFrame:
    return read_epochs(spark, os.path.join(arrived_root, name), schemas.TABLES[name])


def build_context(day_ahead: DataFrame, load_forecast: DataFrame, load_actual: DataFrame, p: SignalParams) -> DataFrame:
    spot = market.hourly_spot(day_ahead, p.as_of, p.total_hours, p.zone)
    delta = market.load_forecast_delta(load_forecast, load_actual, p.as_of, p.total_hours, p.zone)
    return spot.join(delta.select("datetime_begin", "pct_delta_filled", "forecasted_delta"), "datetime_begin", "full_outer")


def start_context_stream(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    out_root: str,
    arrived_root: str,
    checkpoint: str,
    params: SignalParams = SignalParams(),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start keeping the context table current; each epoch writes a full snapshot under ``out_root``."""

    def update(batch: DataFrame, epoch_id: int) -> None:
        store_arrivals(batch, arrived_root, epoch_id, CONTEXT_SOURCES)
        ctx = build_context(*(arrived(spark, arrived_root, n) for n in CONTEXT_SOURCES), params)
        write_epoch(ctx.select(*CONTEXT.fieldNames()), out_root, epoch_id)

    stream = tagged_union(feeds)
    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_context(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest context snapshot."""
    if not exists(spark, out_root):
        return spark.createDataFrame([], CONTEXT)
    epochs = spark.read.parquet(out_root).select(F.max("epoch")).first()[0]
    return spark.read.schema(CONTEXT).parquet(epoch_path(out_root, int(epochs)))
