"""Backtests: what happened after a signal, how an order at its limit price would have filled, and whether the load gate was right.

Trades after an instant are never collected per delivery. They are summed between the instants asked
for, in the map tasks first, and running totals over those few sums answer every instant of a delivery. Prices and quantities stay
integers (cents and thousandths of a MW) until the end, so comparisons do not round.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.operators.vwap import window_units
from voltline.plans import market, replay
from voltline.plans.delivery_context import DEADLINE_HOURS, delivery_context
from voltline.plans.signals import LIMIT_PRICE_MARKUP, SignalParams, signal_parameter_sweep
from voltline.session import materialize

EXACT = "decimal(38,0)"


def hourly_trades(trades: DataFrame, contracts: DataFrame) -> DataFrame:
    """All trades of hourly contracts with their delivery, inside and outside the lead window."""
    hourly = contracts.where(F.col("prod") == market.HOURLY_PRODUCT).select("contract_id", F.col("dlvrystart").alias("datetime_begin"))
    return trades.select("contract_id", "trade_id", "trade_exec_time", "px", "qty").join(hourly, "contract_id").drop("contract_id")


def _average_price(value: Column, quantity: Column) -> Column:
    """EUR/MWh from summed cents times quantity, and quantity; no priced trade gives 0, no quantity NULL."""
    return F.try_divide(F.coalesce(value, F.lit(0)).cast("double"), quantity.cast("double")) / 100


def trades_after(instants: DataFrame, trades: DataFrame, contracts: DataFrame) -> DataFrame:
    """Sums over a delivery's trades executed strictly after each instant.

    ``instants`` has ``datetime_begin`` and ``after``, not many per delivery. Adds ``later_trades``, ``later_units`` (quantity)
    and ``later_value`` (price times quantity); instants without later trades have 0 and NULLs.
    """
    instants = instants.select("datetime_begin", "after").distinct()
    asked = instants.groupBy("datetime_begin").agg(F.collect_set("after").alias("asked"))
    # A trade counts for the instants before it, so for the latest of those and all earlier ones.
    latest = F.array_max(F.filter("asked", lambda instant: instant < F.col("trade_exec_time")))
    parts = (
        hourly_trades(trades, contracts).join(asked, "datetime_begin").withColumn("after", latest).where("after is not null")
        .groupBy("datetime_begin", "after")
        .agg(F.count("*").alias("n"), F.sum(F.col("qty").cast(EXACT)).alias("units"), F.sum((F.col("px") * F.col("qty")).cast(EXACT)).alias("value"))
    )
    onwards = Window.partitionBy("datetime_begin").orderBy(F.desc("after"))
    return instants.join(parts, ["datetime_begin", "after"], "left").select(
        "datetime_begin", "after", F.coalesce(F.sum("n").over(onwards), F.lit(0)).alias("later_trades"),
        F.sum("units").over(onwards).alias("later_units"), F.sum("value").over(onwards).alias("later_value"),
    )


def signal_outcomes(emitted: DataFrame, trades: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per emitted live signal, its limit price and what the delivery's later trades cost on average."""
    orders = emitted.select("datetime_begin", "emitted_at", (F.col("ivwap_5mw") + LIMIT_PRICE_MARKUP).alias("limit_price"))
    later = trades_after(orders.withColumnRenamed("emitted_at", "after"), trades, contracts).withColumnRenamed("after", "emitted_at")
    return orders.join(later, ["datetime_begin", "emitted_at"]).select(
        "datetime_begin", "emitted_at", "limit_price", "later_trades", (F.col("later_units").cast("double") / 1000).alias("later_qt"),
        _average_price(F.col("later_value"), F.col("later_units")).alias("later_wap"),
    )


def limit_order_fills(
    emitted: DataFrame, trades: DataFrame, contracts: DataFrame, order_qt: float = 5, params: SignalParams = SignalParams()
) -> DataFrame:
    """Place every live signal as a buy order of ``order_qt`` MW and report how much later trades would have filled.

    An order takes from each later trade at or below its limit price, in execution order, until it is full.
    Volumes are summed per second first. Only the second in which an order completes is looked at trade by trade.
    """
    wanted = round(order_qt * 1000)
    if wanted <= 0:
        raise ValueError("order_qt must be positive")
    units = window_units(params.short_window)
    # The limit in cents, times the window's size, is a whole number.
    limit = F.round((F.col("ivwap_5mw") + LIMIT_PRICE_MARKUP) * 100 * units).cast("bigint")
    orders = emitted.select("datetime_begin", "emitted_at", (F.col("ivwap_5mw") + LIMIT_PRICE_MARKUP).alias("limit_price"), limit.alias("limit"))
    second = F.date_trunc("second", "trade_exec_time")
    offers = (
        hourly_trades(trades, contracts).where("px is not null and qty > 0").join(orders, "datetime_begin")
        .where((F.col("trade_exec_time") > F.col("emitted_at")) & (F.col("px") * units <= F.col("limit")))
        .select("datetime_begin", second.alias("second"), "trade_exec_time", "trade_id", "px", "qty")
    )
    earlier = lambda *order: Window.partitionBy("datetime_begin").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("px") * F.col("qty")
    per_second = offers.groupBy("datetime_begin", "second").agg(F.sum(F.col("qty").cast(EXACT)).alias("q"), F.sum(value.cast(EXACT)).alias("v"))
    running = per_second.withColumns({name: F.coalesce(F.sum(column).over(earlier("second")), F.lit(0)) for name, column in (("q_before", "q"), ("v_before", "v"))})
    reached = materialize(running.where(F.col("q_before") < wanted), "order-seconds")
    completing = reached.where(F.col("q_before") + F.col("q") >= wanted).select("datetime_begin", "second", "q_before", "v_before")
    trade_order = earlier("trade_exec_time", "trade_id", "px", "qty")
    taken = (
        offers.join(completing, ["datetime_begin", "second"])
        .withColumn("open", wanted - F.col("q_before") - F.coalesce(F.sum("qty").over(trade_order), F.lit(0)))
        .where("open > 0")
        .withColumn("take", F.least("open", "qty"))
        .groupBy("datetime_begin")
        .agg(F.lit(wanted).alias("filled"), (F.first("v_before") + F.sum(F.col("px") * F.col("take"))).alias("value"), F.max("trade_exec_time").alias("filled_at"))
    )
    unfilled = reached.groupBy("datetime_begin").agg(F.sum("q").alias("filled"), F.sum("v").alias("value"), F.lit(None).cast("timestamp").alias("filled_at"))
    fills = taken.unionByName(unfilled.where(F.col("filled") < wanted))
    return orders.join(fills, "datetime_begin", "left").select(
        "datetime_begin", "emitted_at", "limit_price", (F.coalesce("filled", F.lit(0)).cast("double") / 1000).alias("filled_qt"),
        (F.col("value").cast("double") / F.col("filled").cast("double") / 100).alias("fill_price"), "filled_at",
    )


def parameter_scorecard(
    trades: DataFrame,
    contracts: DataFrame,
    day_ahead: DataFrame,
    load_forecast: DataFrame,
    load_actual: DataFrame,
    short_windows: Sequence[float] = (2, 5, 10),
    long_windows: Sequence[float] = (10, 20, 40),
    short_spans: Sequence[int] = (5,),
    long_spans: Sequence[int] = (20,),
    thresholds: Sequence[float] = (0, 5, 10),
    params: SignalParams = SignalParams(),
) -> DataFrame:
    """For each combination of indicator parameters: its signals, and how prices moved after them.

    ``priced`` signals have later trades with a volume; ``rises`` are those whose later average price is above the short VWAP.
    """
    grid = [short_windows, long_windows, short_spans, long_spans, thresholds]
    keys = ["short_window", "long_window", "ema_short_span", "ema_long_span", "threshold"]
    found = materialize(signal_parameter_sweep(trades, contracts, day_ahead, load_forecast, load_actual, *grid, params=params), "sweep")
    later = trades_after(found.select("datetime_begin", F.col("trade_exec_time").alias("after")), trades, contracts)
    move = _average_price(F.col("later_value"), F.col("later_units")) - F.col("ivwap_short")
    # Both averages as fractions of whole numbers, compared crosswise.
    units = F.round(F.col("short_window") * 1000).cast("decimal(10,0)")
    short_value = F.round(F.col("ivwap_short") * 100 * units.cast("double")).cast("decimal(18,0)")
    quantity = F.col("later_units").cast("decimal(19,0)")
    excess = F.coalesce("later_value", F.lit(0)).cast("decimal(27,0)") * units - short_value * quantity
    rises = F.when(quantity > 0, excess > 0).when(quantity < 0, excess < 0)
    judged = found.join(later.withColumnRenamed("after", "trade_exec_time"), ["datetime_begin", "trade_exec_time"])
    scores = judged.groupBy(*keys).agg(F.count("*").alias("signals"), F.count(move).alias("priced"), F.count_if(rises).alias("rises"), F.avg(move).alias("mean_move"))
    combinations = sorted({(float(a), float(b), int(c), int(d), float(e)) for a, b, c, d, e in itertools.product(*grid)})
    every = trades.sparkSession.createDataFrame(combinations, "short_window double, long_window double, ema_short_span int, ema_long_span int, threshold double")
    return every.join(scores, keys, "left").fillna(0, ["signals", "priced", "rises"])


def load_gate_backtest(
    load_forecast: DataFrame, load_actual: DataFrame, lead_hours: float = DEADLINE_HOURS, gate: float = -300, params: SignalParams = SignalParams()
) -> DataFrame:
    """For every delivery hour, the load error projected ``lead_hours`` before it, beside the error that really occurred.

    Each hour is projected from the rows published by its own deadline, all in one scan over the publications.
    """
    no_prices = load_forecast.sparkSession.createDataFrame([], "hour timestamp, at timestamp, spot double")
    at_deadline = delivery_context(no_prices, replay.load_steps(load_forecast, load_actual, params), lead_hours, lead_hours)
    known = at_deadline.select("datetime_begin", "forecast", "pct_delta_filled", "forecasted_delta")
    actual = market.load_forecast_delta(load_forecast, load_actual, params.as_of, params.total_hours, params.zone).select("datetime_begin", "actual")
    realised = F.col("forecast") - F.col("actual")
    is_open = F.coalesce(F.col("forecasted_delta") < gate, F.lit(False))
    return actual.join(known, "datetime_begin", "left").select(
        "datetime_begin", "forecast", "pct_delta_filled", "forecasted_delta", "actual", realised.alias("realised_delta"),
        is_open.alias("gate_open"), (is_open == (realised < gate)).alias("gate_right"),
    )
