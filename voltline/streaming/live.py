"""The live signal service as Structured Streaming jobs with keyed state.

Two queries run side by side. The first follows the price and load feeds and writes what changes for the
deliveries whose lead window is open: the context steps. The second joins arriving trades to their delivery and keeps one
:class:`~voltline.plans.watch.DeliveryWatch` per delivery as state. A micro-batch reads its own rows and the
state of the deliveries that they belong to, nothing else.

The clock of the service is the arrival time of trades, as a watermark: an instant is judged once
all trades up to it are in. When the clock passes a delivery's deadline, a timer drops its
state and reports the delivery as expired if it never signalled. Because every instant is judged by the rows that arrived up to it,
the decisions don't depend on how the feeds are cut into micro-batches, and equal the batch replay.

The context query should be ahead of the trades; a trade judged before an earlier context row arrives is not judged again.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from voltline.functions import time as tfn
from voltline.plans import replay, signals, watch
from voltline.plans.delivery_context import DEADLINE_HOURS, delivery_context
from voltline.plans.signals import SignalParams
from voltline.streaming.context import CONTEXT_SOURCES, arrived, store_arrivals, tagged_union
from voltline.streaming.feeds import epoch_path, read_epochs, write_epoch
from voltline.streaming.loader import load_epoch

LIVE_SOURCES = ("trades", *CONTEXT_SOURCES)
CONTEXT_STEP = T.StructType(
    [T.StructField("datetime_begin", T.TimestampType()), T.StructField("at", T.TimestampType())]
    + [T.StructField(name, T.DoubleType()) for name in watch.CONTEXT_FIELDS]
)
DECISION = T.StructType([*replay.LIVE_SIGNAL.fields, T.StructField("trades_seen", T.LongType())])
_DEADLINE = DEADLINE_HOURS * 3_600_000_000


def start_context_steps(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    work_root: str,
    checkpoint: str,
    params: SignalParams = SignalParams(),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Follow the three context feeds; new context steps go to ``work_root/steps``, one folder per micro-batch."""
    arrived_root = os.path.join(work_root, "arrived")

    def step(batch: DataFrame, epoch_id: int) -> None:
        store_arrivals(batch, arrived_root, epoch_id, CONTEXT_SOURCES)
        known = [arrived(spark, arrived_root, name) for name in CONTEXT_SOURCES]
        clock = lambda frame: frame.select(F.max("row_insert_datetime").alias("at"))
        before = [clock(read_epochs(spark, os.path.join(arrived_root, name), frame.schema, before_epoch=epoch_id)) for name, frame in zip(CONTEXT_SOURCES, known)]
        told, now = (
            tagged_union(dict(zip(CONTEXT_SOURCES, clocks))).select(F.unix_micros(F.max("at"))).first()[0] for clocks in (before, map(clock, known))
        )
        steps = delivery_context(replay.spot_steps(known[0], params), replay.load_steps(known[1], known[2], params))
        fresh = steps.where(F.unix_micros("at").between((told or -1) + 1, now or 0))
        write_epoch(fresh.select(*CONTEXT_STEP.fieldNames()), os.path.join(work_root, "steps"), epoch_id)

    writer = tagged_union(feeds).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _pack(kept: tuple) -> bytes:
    """Pickle with each array compressed by itself, so that no second whole copy is made."""
    arrays: list[pickle.PickleBuffer] = []
    frame = pickle.dumps(kept, protocol=5, buffer_callback=arrays.append)
    return pickle.dumps((frame, [(array.raw().nbytes, pa.compress(array.raw(), codec="zstd", asbytes=True)) for array in arrays]))


def _unpack(state: bytes) -> tuple:
    frame, arrays = pickle.loads(state)
    return pickle.loads(frame, buffers=[pa.decompress(data, decompressed_size=size, codec="zstd") for size, data in arrays])


def watch_delivery(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, params: SignalParams) -> Iterator[pd.DataFrame]:
    """One delivery's share of a micro-batch, or its timer: judge what the clock has passed, keep the rest.

    One delivery can get a large share of all trades. Each batch is therefore reduced to plain arrays of the trade
    fields at once, and the state is compressed.
    """
    watched, trades, context, seen = watch.DeliveryWatch(params), [np.empty(0, kind) for kind in "qqqdd"], [], 0
    if state.exists:
        saved, trades, context, seen = _unpack(state.get[0])
        watched.__dict__.update(saved)
    clock = state.getCurrentWatermarkMs() * 1000
    deadline = pd.Timestamp(key[0]).value // 1000 - _DEADLINE
    if not state.exists and clock >= deadline:
        return
    if not state.hasTimedOut:
        columns = [[column] for column in trades]
        for batch in batches:
            fresh, news = replay.split_rows(batch)
            seen += len(fresh[0])
            if not watched.done:
                context += news
                for column, part in zip(columns, fresh):
                    column.append(part)
        # Column by column, so that the parts of one are freed before the next is joined.
        trades = [np.concatenate(columns.pop(0)) for _ in trades]
    due = trades[0] <= clock
    known = sorted((news for news in context if news[0] <= clock), key=lambda news: news[0])
    if due.any() or known:
        judged = [column[due] for column in trades]
        trades, context = [column[~due] for column in trades], [news for news in context if news[0] > clock]
        order = np.lexsort(judged[::-1])
        for n, column in enumerate(judged):
            judged[n] = column[order]
        if signal := watched.advance(judged, known):
            yield pd.DataFrame([(*replay.signal_row(key[0], signal), None)], columns=DECISION.fieldNames())
        del judged, order, column
    if watched.done:
        trades, context = [column[:0].copy() for column in trades], []
    if clock >= deadline:
        state.remove()
        if seen and not watched.done:
            yield pd.DataFrame([{"datetime_begin": key[0], "trades_seen": seen}], columns=DECISION.fieldNames())
        return
    kept = {name: value for name, value in vars(watched).items() if name != "params"}
    state.update((_pack((kept, trades, context, seen)),))
    wake = min([deadline, *(news[0] for news in context), *([int(trades[0].min())] if len(trades[0]) else [])])
    state.setTimeoutTimestamp(max(wake // 1000, clock // 1000 + 1))


def decide(trades: DataFrame, steps: DataFrame, contracts: DataFrame, params: SignalParams, hold: str) -> DataFrame:
    """The stream of decisions: a signal, or with ``trades_seen`` set, a delivery that expired without one."""
    tape = replay.arrived_tape(trades.withWatermark("received_at", hold), contracts, params)
    tape = tape.where(F.col("received_at") < F.col("datetime_begin") - tfn.duration_hours(DEADLINE_HOURS))
    return (
        replay.live_rows(steps, tape)
        .groupBy("datetime_begin")
        .applyInPandasWithState(
            lambda key, batches, state: watch_delivery(key, batches, state, params), DECISION, "watch binary", "append", GroupStateTimeout.EventTimeTimeout
        )
    )


def start_live_service(
    spark: SparkSession,
    trades: DataFrame,
    contracts: DataFrame,
    members: DataFrame,
    fact_target: str,
    work_root: str,
    checkpoint: str,
    params: SignalParams = SignalParams(),
    provider_label: str = signals.DEFAULT_PROVIDER_LABEL,
    strategy_label: str = signals.DEFAULT_STRATEGY_LABEL,
    hold: str = "1 second",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Watch the trade feed and publish signals; needs the context steps under the same ``work_root``.

    Decisions accumulate under ``work_root/decisions``: :func:`emitted_signals` and :func:`expired_deliveries` read
    them. Signals are also loaded into the fact table, as limit-price and direction facts, through the
    change-only load. ``hold`` is how far trades may arrive out of order.
    """
    decisions, staging = os.path.join(work_root, "decisions"), os.path.join(work_root, "publish-staging")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, decisions, epoch_id)
        fresh = spark.read.schema(DECISION).parquet(epoch_path(decisions, epoch_id)).where("trades_seen is null")
        facts = signals.shape_signal_facts(fresh, provider_label, strategy_label).withColumn("batch_id", F.lit(epoch_id).cast("long"))
        load_epoch(spark, facts, members, fact_target, staging, epoch_id)

    steps = spark.readStream.schema(CONTEXT_STEP).parquet(os.path.join(work_root, "steps"))
    stream = decide(trades, steps, contracts, params, hold)
    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def emitted_signals(spark: SparkSession, work_root: str) -> DataFrame:
    decisions = read_epochs(spark, os.path.join(work_root, "decisions"), DECISION)
    return decisions.where("trades_seen is null").select(*replay.LIVE_COLUMNS)


def expired_deliveries(spark: SparkSession, work_root: str) -> DataFrame:
    """Deliveries that reached their deadline without a signal, with the trades seen until then."""
    decisions = read_epochs(spark, os.path.join(work_root, "decisions"), DECISION)
    deadline = F.col("datetime_begin") - tfn.duration_hours(DEADLINE_HOURS)
    return decisions.where("trades_seen is not null").select("datetime_begin", deadline.alias("deadline"), "trades_seen")
