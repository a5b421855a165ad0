"""Job entry points: read the tables stored under one folder and run a query with default parameters.

Every function takes ``(spark, base)``, where ``base`` holds the tables as
``<base>/<name>.parquet``, and returns a lazy DataFrame. Jobs that write
(loads into a fact table, exports) take their target paths explicitly and live
in :mod:`voltline.plans.warehouse`; the read-only jobs are here.
"""

from __future__ import annotations

import os
import uuid

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from voltline.plans import backtest, market, replay, signals, warehouse
from voltline.session import materialize, shared_dir
from voltline.sources.sql import TAPE_COUNT_SQL, register_market_views, run_sql
from voltline.sources.tables import Tables
from voltline.sources.text import import_trade_text as run_import
from voltline.streaming import context
from voltline.streaming.feeds import read_feed
from voltline.streaming.trade_tape import start_tape_stream


def trade_tape(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return market.trade_tape(t.trades, t.contracts)


def trade_tape_all_products(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return market.trade_tape(t.trades, t.contracts, products=None)


def weighted_average_price(spark: SparkSession, base: str) -> DataFrame:
    return market.weighted_average_price(trade_tape(spark, base))


def hourly_spot(spark: SparkSession, base: str) -> DataFrame:
    return market.hourly_spot(Tables(spark, base).day_ahead)


def hourly_spot_by_area(spark: SparkSession, base: str) -> DataFrame:
    return market.hourly_spot_by_area(Tables(spark, base).day_ahead)


def latest_day_ahead(spark: SparkSession, base: str) -> DataFrame:
    return market.latest_day_ahead(Tables(spark, base).day_ahead)


def load_forecast_delta(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return market.load_forecast_delta(t.load_forecast, t.load_actual)


def load_delta_by_grid(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return market.load_delta_by_grid(t.load_forecast, t.load_actual)


def quarter_hour_load_pairs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return market.quarter_hour_load_pairs(t.load_forecast, t.load_actual)


def latest_load_revisions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return market.latest_load_revisions(t.load_forecast, t.load_actual)


def point_in_time_load_delta(spark: SparkSession, base: str, knowledge_time="2025-01-02 00:00:00") -> DataFrame:
    t = Tables(spark, base)
    return market.point_in_time_load_delta(t.load_forecast, t.load_actual, knowledge_time)


def tracking_horizon(spark: SparkSession, base: str) -> DataFrame:
    return market.tracking_horizon(Tables(spark, base).trades)


def volume_window_vwap(spark: SparkSession, base: str, window: float = 5) -> DataFrame:
    tape = trade_tape(spark, base)
    out = signals.add_indicators(tape, {"ivwap": window}, {})
    return out.select("trade_id", "datetime_begin", "trade_exec_time", "price", "qt", "ivwap")


def grouped_ema(spark: SparkSession, base: str, span: float = 5) -> DataFrame:
    tape = trade_tape(spark, base)
    out = signals.add_indicators(tape, {}, {"ema": span})
    return out.select("trade_id", "datetime_begin", "trade_exec_time", "price", "ema")


def signal_flags(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return signals.signal_flags(t.trades, t.contracts, t.day_ahead)


def first_flagged_trades(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return signals.first_flagged_trades(t.trades, t.contracts, t.day_ahead)


def momentum_signals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return signals.momentum_signals(t.trades, t.contracts, t.day_ahead, t.load_forecast, t.load_actual)


def delivery_signal(spark: SparkSession, base: str, target_delivery: str | dt.datetime) -> DataFrame:
    """The gated signal of one delivery hour, as a live run computes it."""
    t = Tables(spark, base)
    return signals.momentum_signals(
        t.trades, t.contracts, t.day_ahead, t.load_forecast, t.load_actual, target_delivery=target_delivery
    )


def signal_parameter_sweep(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return signals.signal_parameter_sweep(t.trades, t.contracts, t.day_ahead, t.load_forecast, t.load_actual)


def shape_signal_facts(spark: SparkSession, base: str) -> DataFrame:
    return signals.shape_signal_facts(momentum_signals(spark, base))


def resolve_dimension_keys(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return warehouse.resolve_dimension_keys(t.signal_batch, t.dimension_members)


def resolve_flow_keys(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return warehouse.resolve_flow_keys(t.flow_forecast_batch, t.dimension_members)


def changed_fact_rows(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return warehouse.changed_fact_rows(t.signal_batch, t.dimension_members, t.fact_signal)


def latest_stored_facts(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.latest_stored_facts(Tables(spark, base).fact_signal)


def latest_stored_flows(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.latest_stored_flows(Tables(spark, base).fact_power_flow_forecast)


def batch_time_bounds(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return warehouse.batch_time_bounds(t.signal_batch, t.flow_forecast_batch)


def distinct_labels(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.distinct_labels(Tables(spark, base).flow_forecast_batch)


def conform_fact_types(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.conform_fact_types(Tables(spark, base).flow_forecast_batch)


def import_trade_text(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Typed tape parsed from the exported text lines, written below the shared scratch folder by default."""
    out = out_path or os.path.join(shared_dir(spark), f"typed-tape-{uuid.uuid4().hex}")
    return run_import(Tables(spark, base).tape_text, out)


def parameterized_sql(spark: SparkSession, base: str, lookback_hours: int = 24) -> DataFrame:
    """Trades and volume per hourly delivery, from caller SQL with a bound lookback parameter."""
    register_market_views(spark, base)
    return run_sql(spark, TAPE_COUNT_SQL, lookback_hours)


def replay_live_signals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return replay.replay_live_signals(t.trades, t.contracts, t.day_ahead, t.load_forecast, t.load_actual)


def signal_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    """Why each delivery hour signals or does not."""
    t = Tables(spark, base)
    return signals.signal_diagnosis(t.trades, t.contracts, t.day_ahead, t.load_forecast, t.load_actual)


def current_orders(spark: SparkSession, base: str) -> DataFrame:
    """The stored signal facts as the desk reads them."""
    t = Tables(spark, base)
    return warehouse.current_orders(t.fact_signal, t.dimension_members)


def signal_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per signal of the live service, the average price of the delivery's trades after it."""
    t = Tables(spark, base)
    return backtest.signal_outcomes(materialize(replay_live_signals(spark, base), "live-signals"), t.trades, t.contracts)


def limit_order_fills(spark: SparkSession, base: str) -> DataFrame:
    """How a 5 MW order at the limit price of each live signal would have filled."""
    t = Tables(spark, base)
    return backtest.limit_order_fills(materialize(replay_live_signals(spark, base), "live-signals"), t.trades, t.contracts)


def parameter_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Signals and later price moves for each combination of indicator parameters."""
    t = Tables(spark, base)
    return backtest.parameter_scorecard(t.trades, t.contracts, t.day_ahead, t.load_forecast, t.load_actual)


def load_gate_backtest(spark: SparkSession, base: str) -> DataFrame:
    """For every delivery hour, the load error projected at the live deadline beside the real one."""
    t = Tables(spark, base)
    return backtest.load_gate_backtest(t.load_forecast, t.load_actual)


def expired_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries tracked but abandoned at their deadline, from the replay of the live service."""
    t = Tables(spark, base)
    emitted = replay.replay_live_signals(t.trades, t.contracts, t.day_ahead, t.load_forecast, t.load_actual)
    return replay.deadline_expiry(t.trades, t.contracts, emitted)


def _scratch(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stream_trade_tape(spark: SparkSession, base: str, work_root: str | None = None) -> DataFrame:
    """Run the tape stream over everything available in the trade feed and return the sink's rows."""
    root = work_root or _scratch(spark, "tape-stream")
    out = os.path.join(root, "tape")
    query = start_tape_stream(read_feed(spark, base, "trades"), Tables(spark, base).contracts, out, os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_signal_context(spark: SparkSession, base: str, work_root: str | None = None) -> DataFrame:
    """Run the context stream over everything available in the three context feeds; return the newest snapshot."""
    root = work_root or _scratch(spark, "context-stream")
    feeds = {n: read_feed(spark, base, n) for n in context.CONTEXT_SOURCES}
    query = context.start_context_stream(
        spark, feeds, os.path.join(root, "context"), os.path.join(root, "arrived"), os.path.join(root, "checkpoint")
    )
    query.awaitTermination()
    return context.current_context(spark, os.path.join(root, "context"))


def tape_bars(spark: SparkSession, base: str) -> DataFrame:
    """Fifteen-minute bars of the lead-window tape of every hourly delivery."""
    return market.tape_bars(trade_tape(spark, base))
