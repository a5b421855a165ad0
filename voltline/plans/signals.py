"""The momentum buy signal: indicators per trade, the first flagged trade, the load gate.

A trade is flagged when the short volume-window VWAP beats the long one by
more than ``threshold``, beats the delivery's spot price, and the short EMA is
above the long EMA. Per delivery the earliest flagged trade is the candidate;
it becomes a signal when load looks under-forecast (``forecasted_delta`` below
``gate``).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline import schemas
from voltline.functions import time as tfn
from voltline.operators.checks import require_columns
from voltline.operators.ema import add_grouped_emas
from voltline.operators.ordered import CHUNK, DEFAULT_TARGET_ROWS, N_CHUNKS, assign_chunks
from voltline.operators.vwap import add_volume_window_vwaps
from voltline.plans import market
from voltline.session import materialize

SIGNAL_COLUMNS = [f.name for f in schemas.SIGNALS.fields]
FLAG_COLUMNS = [f.name for f in schemas.SIGNAL_FLAGS.fields]


@dataclass(frozen=True)
class SignalParams:
    """Parameters of the signal; the defaults are the desk's."""

    as_of: object = tfn.DEFAULT_AS_OF
    total_hours: float = tfn.DEFAULT_TOTAL_HOURS
    zone: str = tfn.DEFAULT_ZONE
    short_window: float = 5
    long_window: float = 20
    ema_short_span: float = 5
    ema_long_span: float = 20
    threshold: float = 5
    gate: float = -300
    chunk_rows: int = field(default=DEFAULT_TARGET_ROWS)


def add_indicators(
    tape: DataFrame,
    windows: dict[str, float],
    spans: dict[str, float],
    chunk_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add volume-window VWAPs and EMAs per delivery, in execution order then trade id.

    Deliveries are cut into chunks of about ``chunk_rows`` rows once, and both
    indicators reuse that cut.
    """
    # One small aggregate: does any delivery need splitting? If none does, every delivery is one
    # chunk and the tape feeds a single chain of steps. Otherwise the chunked tape is read by many
    # steps, so it is computed once and its lineage cut.
    largest = tape.groupBy("datetime_begin").count().agg(F.max("count")).first()[0]
    any_split = largest is not None and largest > chunk_rows
    if any_split:
        chunked = materialize(assign_chunks(tape, "datetime_begin", "trade_exec_time", chunk_rows), "chunked-tape")
        any_split = chunked.where(F.col(N_CHUNKS) > 1).limit(1).count() > 0
    else:
        chunked = tape.withColumns({CHUNK: F.lit(0), N_CHUNKS: F.lit(1)})
    with_vwap = add_volume_window_vwaps(chunked, windows, any_split=any_split) if windows else chunked
    with_ema = add_grouped_emas(with_vwap, spans, state_source=chunked, any_split=any_split) if spans else with_vwap
    return with_ema.select(*tape.columns, *windows, *spans)


#: Two VWAPs are either equal or at least this far apart, whatever their windows; sums of prices round by less.
PRICE_STEP = 1e-8


def exceeds(short, long, threshold: float):
    """Whether ``short`` is above ``long`` by more than ``threshold``, free of rounding error (columns or arrays)."""
    return short - long > float(threshold) + PRICE_STEP


def momentum_flag(v_short: Column, v_long: Column, e_short: Column, e_long: Column, spot: Column, threshold: float) -> Column:
    """Strict momentum test; any NULL operand makes it false."""
    cond = exceeds(v_short, v_long, threshold) & (v_short > spot) & (e_short > e_long)
    return F.coalesce(cond, F.lit(False))


def _inputs_tape(trades: DataFrame, contracts: DataFrame, p: SignalParams, target_delivery=None) -> DataFrame:
    if target_delivery is not None:
        # The delivery's lead window as literal bounds, which the scan can prune by.
        trades = trades.where(tfn.in_lead_window(F.col("trade_exec_time"), tfn.instant(target_delivery)))
    tape = market.trade_tape(trades, contracts, p.as_of, p.total_hours)
    if target_delivery is not None:
        # Narrow before the indicators so other deliveries are never read or computed.
        tape = tape.where(F.col("datetime_begin") == tfn.instant(target_delivery))
    return tape


def signal_flags(
    trades: DataFrame,
    contracts: DataFrame,
    day_ahead: DataFrame,
    params: SignalParams = SignalParams(),
    target_delivery=None,
) -> DataFrame:
    """Every lead-window trade with its two VWAPs, two EMAs, spot and momentum flag."""
    p = params
    tape = _inputs_tape(trades, contracts, p, target_delivery)
    ind = add_indicators(
        tape,
        {"ivwap_5mw": p.short_window, "ivwap_20mw": p.long_window},
        {"ema_short": p.ema_short_span, "ema_long": p.ema_long_span},
        p.chunk_rows,
    )
    spot = market.hourly_spot(day_ahead, p.as_of, p.total_hours, p.zone)
    flagged = ind.join(spot, "datetime_begin", "left").withColumn(
        "signal",
        momentum_flag(F.col("ivwap_5mw"), F.col("ivwap_20mw"), F.col("ema_short"), F.col("ema_long"), F.col("spot"), p.threshold),
    )
    return flagged.select(*FLAG_COLUMNS)


def first_per_delivery(flags: DataFrame, flag: Column, payload: Sequence[str]) -> DataFrame:
    """The earliest row per delivery (execution time, then trade id) where ``flag`` holds.

    A ``min`` over a struct led by the order columns: a partial aggregate, so a
    busy delivery contributes one candidate per map task to the shuffle.
    """
    rest = [c for c in payload if c != "datetime_begin"]
    key = F.struct(
        "trade_exec_time",
        "trade_id",
        *(F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in ("price", "qt")),
    )
    best = F.min_by(F.struct(*rest), F.when(flag, key)).alias("_first")
    return (
        flags.groupBy("datetime_begin")
        .agg(best)
        .where(F.col("_first").isNotNull())
        .select("datetime_begin", "_first.*")
    )


def first_flagged_trades(
    trades: DataFrame,
    contracts: DataFrame,
    day_ahead: DataFrame,
    params: SignalParams = SignalParams(),
    target_delivery=None,
) -> DataFrame:
    """The earliest flagged trade of every delivery, before the load gate."""
    flags = signal_flags(trades, contracts, day_ahead, params, target_delivery)
    return first_per_delivery(flags, F.col("signal"), FLAG_COLUMNS).select(*FLAG_COLUMNS)


def _require_inputs(trades, contracts, day_ahead, load_forecast, load_actual) -> None:
    require_columns(trades, ["trade_id", "contract_id", "trade_exec_time", "px", "qty"], "momentum_signals trades")
    require_columns(contracts, ["contract_id", "dlvrystart", "prod"], "momentum_signals contracts")
    require_columns(day_ahead, ["datetime_begin", "fact_value", "row_insert_datetime", *market.SPOT_SERIES], "momentum_signals day_ahead")
    for name, df in (("load_forecast", load_forecast), ("load_actual", load_actual)):
        require_columns(df, ["datetime_begin", "fact_value", "row_insert_datetime", *market.LOAD_SERIES], f"momentum_signals {name}")


def momentum_signals(
    trades: DataFrame,
    contracts: DataFrame,
    day_ahead: DataFrame,
    load_forecast: DataFrame,
    load_actual: DataFrame,
    params: SignalParams = SignalParams(),
    target_delivery=None,
) -> DataFrame:
    """At most one gated momentum signal per delivery hour.

    With ``target_delivery`` only that delivery's trades are evaluated, while
    spot and load measures still come from the whole input (the error fill may
    come from earlier hours). No signal gives an empty frame with the full schema.
    """
    _require_inputs(trades, contracts, day_ahead, load_forecast, load_actual)
    p = params
    first = first_flagged_trades(trades, contracts, day_ahead, p, target_delivery)
    delta = market.load_forecast_delta(load_forecast, load_actual, p.as_of, p.total_hours, p.zone)
    if target_delivery is not None:
        delta = delta.where(F.col("datetime_begin") == tfn.instant(target_delivery))
    gated = first.join(delta, "datetime_begin", "inner").where(F.col("forecasted_delta") < F.lit(float(p.gate)))
    return gated.select(*SIGNAL_COLUMNS)


def signal_diagnosis(
    trades: DataFrame,
    contracts: DataFrame,
    day_ahead: DataFrame,
    load_forecast: DataFrame,
    load_actual: DataFrame,
    params: SignalParams = SignalParams(),
) -> DataFrame:
    """Every listed delivery hour with its ``outcome``: ``signal``, or the first condition that stopped it.

    In this order: ``no_trades`` in the lead window, ``no_spot`` price, ``not_flagged`` (no trade showed momentum),
    ``no_load`` delta, and ``gate_shut``.
    """
    _require_inputs(trades, contracts, day_ahead, load_forecast, load_actual)
    p = params
    hourly = contracts.where((F.col("prod") == market.HOURLY_PRODUCT) & (F.col("dlvrystart") >= tfn.lookback_cutoff(p.as_of, p.total_hours)))
    per_delivery = signal_flags(trades, contracts, day_ahead, p).groupBy("datetime_begin").agg(
        F.count("*").alias("trades"), F.max("signal").alias("flagged")
    )
    delta = market.load_forecast_delta(load_forecast, load_actual, p.as_of, p.total_hours, p.zone).select("datetime_begin", "forecasted_delta")
    spot = market.hourly_spot(day_ahead, p.as_of, p.total_hours, p.zone).select("datetime_begin", "spot")
    every = hourly.select(F.col("dlvrystart").alias("datetime_begin")).distinct()
    for part in (per_delivery, spot, delta):
        every = every.join(part, "datetime_begin", "left")
    outcome = (
        F.when(F.col("trades").isNull(), "no_trades").when(F.col("spot").isNull(), "no_spot").when(~F.col("flagged"), "not_flagged")
        .when(F.col("forecasted_delta").isNull(), "no_load").when(F.col("forecasted_delta") >= p.gate, "gate_shut").otherwise("signal")
    )
    return every.select("datetime_begin", F.coalesce("trades", F.lit(0)).alias("trades"), "spot", "forecasted_delta", outcome.alias("outcome"))


def signal_parameter_sweep(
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
    """Gated signals of every delivery for each combination of indicator parameters.

    Every distinct window and span is computed once, in one indicator pass;
    each combination is then a flag expression, and one grouping by delivery
    finds the first flagged trade of all combinations together.
    """
    _require_inputs(trades, contracts, day_ahead, load_forecast, load_actual)
    p = params
    combos = list(itertools.product(short_windows, long_windows, short_spans, long_spans, thresholds))
    windows = {f"_v{i}": float(w) for i, w in enumerate(sorted({*short_windows, *long_windows}))}
    spans = {f"_e{i}": float(s) for i, s in enumerate(sorted({*short_spans, *long_spans}))}
    wname = {v: k for k, v in windows.items()}
    sname = {v: k for k, v in spans.items()}

    tape = market.trade_tape(trades, contracts, p.as_of, p.total_hours)
    ind = add_indicators(tape, windows, spans, p.chunk_rows)
    spot = market.hourly_spot(day_ahead, p.as_of, p.total_hours, p.zone)
    ind = ind.join(spot, "datetime_begin", "left")

    firsts = []
    for i, (sw, lw, ss, ls, th) in enumerate(combos):
        vs, vl = F.col(wname[float(sw)]), F.col(wname[float(lw)])
        es, el = F.col(sname[float(ss)]), F.col(sname[float(ls)])
        flag = momentum_flag(vs, vl, es, el, F.col("spot"), th)
        firsts.append(
            F.min(
                F.when(
                    flag,
                    F.struct(
                        F.col("trade_exec_time"),
                        F.col("trade_id"),
                        F.col("price"),
                        vs.alias("ivwap_short"),
                        vl.alias("ivwap_long"),
                        es.alias("ema_short"),
                        el.alias("ema_long"),
                        F.col("spot"),
                    ),
                )
            ).alias(f"_c{i}")
        )
    per_delivery = ind.groupBy("datetime_begin").agg(*firsts)
    tagged = [
        F.struct(
            F.lit(float(sw)).alias("short_window"),
            F.lit(float(lw)).alias("long_window"),
            F.lit(int(ss)).alias("ema_short_span"),
            F.lit(int(ls)).alias("ema_long_span"),
            F.lit(float(th)).alias("threshold"),
            F.col(f"_c{i}").alias("hit"),
        )
        for i, (sw, lw, ss, ls, th) in enumerate(combos)
    ]
    hits = (
        per_delivery.select("datetime_begin", F.explode(F.array(*tagged)).alias("_h"))
        .where(F.col("_h.hit").isNotNull())
        .select("datetime_begin", "_h.*")
    )
    delta = market.load_forecast_delta(load_forecast, load_actual, p.as_of, p.total_hours, p.zone).select(
        "datetime_begin", "forecasted_delta"
    )
    gated = hits.join(delta, "datetime_begin", "inner").where(F.col("forecasted_delta") < F.lit(float(p.gate)))
    return gated.select(
        "short_window",
        "long_window",
        "ema_short_span",
        "ema_long_span",
        "threshold",
        "datetime_begin",
        "hit.trade_id",
        "hit.trade_exec_time",
        "hit.price",
        "hit.ivwap_short",
        "hit.ivwap_long",
        "hit.ema_short",
        "hit.ema_long",
        "hit.spot",
        "forecasted_delta",
    )


DEFAULT_PROVIDER_LABEL = "SIGNAL_DESK"
DEFAULT_STRATEGY_LABEL = "MOMENTUM_XBID"
LIMIT_PRICE_MARKUP = 20.0


def shape_signal_facts(
    signals: DataFrame,
    provider_label: str = DEFAULT_PROVIDER_LABEL,
    strategy_label: str = DEFAULT_STRATEGY_LABEL,
) -> DataFrame:
    """Two long-format fact rows per signal: a limit price and a buy direction, with warehouse labels.

    The limit price is the short VWAP plus a fixed markup; the direction row
    holds the regulation state 1.
    """
    require_columns(signals, ["datetime_begin", "ivwap_5mw"], "shape_signal_facts")
    measures = F.array(
        F.struct(
            F.lit("price").alias("value_type"),
            (F.col("ivwap_5mw") + F.lit(LIMIT_PRICE_MARKUP)).alias("fact_value"),
            F.lit("LIMIT_PRICE").alias("dim_signal_type_sk"),
        ),
        F.struct(
            F.lit("REGULATION_STATE").alias("value_type"),
            F.lit(1.0).alias("fact_value"),
            F.lit("DIRECTION").alias("dim_signal_type_sk"),
        ),
    )
    rows = signals.select("datetime_begin", F.explode(measures).alias("_m"))
    return rows.select(
        "datetime_begin",
        "_m.value_type",
        "_m.fact_value",
        F.lit(provider_label).alias("dim_data_provider_sk"),
        F.lit("MAVIR").alias("dim_power_price_area_sk"),
        F.lit("60_MIN").alias("dim_granularity_sk"),
        F.lit(strategy_label).alias("dim_strategy_sk"),
        F.lit("XBID").alias("dim_product_type_sk"),
        "_m.dim_signal_type_sk",
        F.lit("BUY").alias("dim_direction_sk"),
    )
