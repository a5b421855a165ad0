"""Streams against their batch counterparts, restarts, and the live-service replay."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from voltline import jobs
from voltline.sources.tables import Tables
from voltline.streaming import loader
from voltline.streaming.feeds import read_feed


def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stream_tape_equals_batch_tape(spark, data_dir, scratch_dir):
    streamed = jobs.stream_trade_tape(spark, sf(data_dir), scratch_dir).drop("received_at")
    batch = jobs.trade_tape(spark, sf(data_dir))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    again = jobs.stream_trade_tape(spark, sf(data_dir), scratch_dir)
    assert again.count() == batch.count()


def test_fact_loader_is_exactly_once(spark, data_dir, scratch_dir):
    t = Tables(spark, sf(data_dir))
    target = os.path.join(scratch_dir, "fact")
    t.fact_signal.write.parquet(target)
    staging, ck = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "ck")
    for _ in range(2):
        loader.start_fact_loader(spark, read_feed(spark, sf(data_dir), "signal_batch"), t.dimension_members, target, staging, ck).awaitTermination()
    loaded = loader.loaded_rows(spark, staging)
    assert loaded.count() > 0
    total = spark.read.option("recursiveFileLookup", "true").parquet(target).count()
    assert total == t.fact_signal.count() + loaded.count()


def test_replay_emits_before_deadline(spark, data_dir):
    out = jobs.replay_live_signals(spark, sf(data_dir)).collect()
    for r in out:
        assert r["emitted_at"] < r["datetime_begin"] - dt.timedelta(hours=2)
        assert r["signal"] is True and r["forecasted_delta"] < -300


def test_context_stream_equals_batch_context(spark, data_dir, scratch_dir):
    ctx = jobs.stream_signal_context(spark, sf(data_dir), scratch_dir)
    spot = jobs.hourly_spot(spark, sf(data_dir))
    assert ctx.where("spot IS NOT NULL").count() == spot.count()


def test_live_service_in_slices_equals_the_replay(spark, data_dir, scratch_dir):
    """Feeds arrive in three slices, and both queries stop and restart after each; a last restart finds nothing new."""
    from voltline import schemas
    from voltline.streaming import context, live

    t = Tables(spark, sf(data_dir))
    target, feeds_dir, root = (os.path.join(scratch_dir, name) for name in ("fact", "feeds", "live"))
    t.fact_signal.write.parquet(target)
    borders = [dt.datetime(1900, 1, 1), dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 1, 1, 14, 20), dt.datetime(2100, 1, 1)]
    feeds = {"trades": "received_at"} | {name: "row_insert_datetime" for name in context.CONTEXT_SOURCES}
    sizes = []
    for begin, end in [*zip(borders, borders[1:]), (borders[-1], borders[-1])]:
        for name, arrival in feeds.items():
            arrived = F.coalesce(arrival, F.lit(borders[0]))
            rows = getattr(t, name).where((arrived >= F.lit(begin)) & (arrived < F.lit(end))).collect()
            if rows or begin == borders[0]:
                _append_feed(spark, feeds_dir, name, rows, schemas.TABLES[name])
        following = {name: read_feed(spark, feeds_dir, name) for name in context.CONTEXT_SOURCES}
        live.start_context_steps(spark, following, root, os.path.join(root, "context-checkpoint")).awaitTermination()
        live.start_live_service(
            spark, read_feed(spark, feeds_dir, "trades"), t.contracts, t.dimension_members, target, root, os.path.join(root, "checkpoint")
        ).awaitTermination()
        sizes.append((live.emitted_signals(spark, root).count(), live.expired_deliveries(spark, root).count(), spark.read.option("recursiveFileLookup", "true").parquet(target).count()))
    assert sizes[0][1] < sizes[1][1] < sizes[2][1] and sizes[2] == sizes[3]
    emitted, expired = live.emitted_signals(spark, root), live.expired_deliveries(spark, root)
    assert sorted(map(tuple, emitted.collect())) == sorted(map(tuple, jobs.replay_live_signals(spark, sf(data_dir)).collect()))
    assert sorted(map(tuple, expired.collect())) == sorted(map(tuple, jobs.expired_deliveries(spark, sf(data_dir)).collect()))


def _append_feed(spark, folder, name, rows, schema):
    """Drop one more made-up file into a feed folder, as an upstream writer would."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_context_stream_applies_late_revisions(spark, scratch_dir):
    from voltline import schemas
    from voltline.streaming import context

    feeds_dir = os.path.join(scratch_dir, "feeds")
    D = dt.datetime
    attrs = ("DA", "15_MIN", "HU", "EPEX", "EUR/MWh", "price", "ENTSOE", False)
    load = ("MAVIR", "MAVIR", "LOAD_NET")
    _append_feed(spark, feeds_dir, "day_ahead", [(D(2025, 1, 2, 10), 90.0, D(2025, 1, 1, 12), *attrs)], schemas.DAY_AHEAD)
    _append_feed(spark, feeds_dir, "load_forecast", [(D(2025, 1, 2, h), 4500.0, D(2025, 1, 1, 9), *load) for h in (9, 10)], schemas.LOAD)
    _append_feed(spark, feeds_dir, "load_actual", [(D(2025, 1, 2, 9), 5000.0, D(2025, 1, 2, 9, 30), *load)], schemas.LOAD)
    root = os.path.join(scratch_dir, "ctx")
    args = (os.path.join(root, "context"), os.path.join(root, "arrived"), os.path.join(root, "ck"))

    def run():
        feeds = {n: read_feed(spark, feeds_dir, n) for n in context.CONTEXT_SOURCES}
        context.start_context_stream(spark, feeds, *args).awaitTermination()
        return {r["datetime_begin"].hour: r for r in context.current_context(spark, args[0]).collect()}

    first = run()
    assert first[10]["pct_delta_filled"] == pytest.approx(-10.0) and first[10]["spot"] == pytest.approx(90.0)
    # a corrected actual for 09:00 and a spot revision arrive later
    _append_feed(spark, feeds_dir, "load_actual", [(D(2025, 1, 2, 9), 4000.0, D(2025, 1, 2, 11), *load)], schemas.LOAD)
    _append_feed(spark, feeds_dir, "day_ahead", [(D(2025, 1, 2, 10), 100.0, D(2025, 1, 2, 8), *attrs)], schemas.DAY_AHEAD)
    second = run()
    assert sorted(second) == [9, 10]
    assert second[9]["pct_delta_filled"] == pytest.approx(12.5) and second[10]["pct_delta_filled"] == pytest.approx(12.5)
    assert second[10]["spot"] == pytest.approx(100.0)


def test_tape_stream_adds_only_new_rows_after_restart(spark, data_dir, scratch_dir):
    from voltline import schemas

    feeds_dir = os.path.join(scratch_dir, "feeds")
    t = Tables(spark, sf(data_dir))
    trades = t.trades.orderBy("trade_id").collect()
    half = len(trades) // 2
    _append_feed(spark, feeds_dir, "trades", trades[:half], schemas.TRADES)
    t.contracts.write.parquet(os.path.join(feeds_dir, "contracts.parquet"))
    root = os.path.join(scratch_dir, "tape")
    first = jobs.stream_trade_tape(spark, feeds_dir, root).count()
    _append_feed(spark, feeds_dir, "trades", trades[half:], schemas.TRADES)
    both = jobs.stream_trade_tape(spark, feeds_dir, root)
    assert first <= both.count() == jobs.trade_tape(spark, sf(data_dir)).count()


def test_loader_restarts_after_partly_committed_staging(spark, data_dir, scratch_dir):
    """A crash between two committed part files leaves rows without a success marker."""
    import os

    from voltline import schemas
    from voltline.plans import warehouse
    from voltline.sources.tables import Tables, read_parquet
    from voltline.streaming import loader
    from voltline.streaming.feeds import epoch_path

    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    target, staging = os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "staging")
    t.fact_signal.write.parquet(target)
    whole = warehouse.changed_rows(spark, t.signal_batch, t.dimension_members, target, warehouse.SIGNAL_FACTS)
    wanted = whole.count()
    assert wanted > 1
    part = epoch_path(staging, 0)
    whole.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(part)
    loader.load_epoch(spark, t.signal_batch, t.dimension_members, target, staging, 0)
    loader.load_epoch(spark, t.signal_batch, t.dimension_members, target, staging, 0)
    assert loader.loaded_rows(spark, staging).count() == wanted
    stored = read_parquet(spark, target, schemas.FACT_SIGNAL, "fact_signal")
    assert stored.count() == t.fact_signal.count() + wanted
