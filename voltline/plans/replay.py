"""Replay of the live service's decisions over stored history, arrival times and deadlines respected.

The live service tracks delivery hour ``D`` until its deadline ``E = D - 2 h``.
At an instant ``t`` it sees the trades that arrived by then (``received_at``)
and the context rows published by then (``row_insert_datetime``; a missing
time counts as published before everything). ``S(t)`` is the gated momentum
signal of ``D`` computed from those rows only; the service emits ``S(t)`` for
the earliest ``t < E`` that gives a row, once.

How it is computed:

* Context as step functions, per hour and in Spark: for each hour, the spot
  price and the hourly load measures (forecast, actual, error) change only when
  a row of that hour is published, so one small Python group per hour lists
  the values from each publication instant on.
  :mod:`voltline.plans.delivery_context` turns them into the context of each delivery.
* Trades and context of a delivery pass :class:`voltline.plans.watch.DeliveryWatch` in the order
  they arrived, until a trade signals. The live stream feeds the same class.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline import schemas
from voltline.functions import time as tfn
from voltline.operators.grouped import apply_sorted_groups
from voltline.operators.series import filter_series
from voltline.plans import market, watch
from voltline.plans.delivery_context import delivery_context
from voltline.plans.signals import SignalParams

LIVE_SIGNAL = T.StructType(schemas.SIGNALS.fields + [T.StructField("emitted_at", T.TimestampType())])
LIVE_COLUMNS = [f.name for f in LIVE_SIGNAL.fields]
LIVE_ROW = ["datetime_begin", "received_at", "at", "kind", *watch.TRADE_FIELDS, *watch.CONTEXT_FIELDS]

# --- Context step functions ------------------------------------------------------------------

_LOAD_STEP = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("actual", T.DoubleType()),
    ]
)
_SPOT_STEP = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("spot", T.DoubleType()),
    ]
)


def _ns(v) -> int:
    return np.iinfo(np.int64).min if pd.isna(v) else pd.Timestamp(v).value


def _load_steps_of_hour(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk the hour's rows in publication order, keeping each slot's single newest value per side."""
    hour = pdf["hour"].iloc[0]
    rows = pdf.assign(_t=[_ns(v) for v in pdf["ins"]]).sort_values("_t", kind="mergesort")
    best: dict[tuple, tuple] = {}
    out = []

    def mean(side):
        vals = [v for (sd, _), (_, v) in best.items() if sd == side and v is not None and not np.isnan(v)]
        return float(np.mean(vals)) if vals else None

    recs = rows[["side", "slot", "_t", "fact_value", "ins"]].to_dict("records")
    for i, r in enumerate(recs):
        key = (r["side"], r["slot"])
        v = r["fact_value"]
        v = None if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)
        rank = (r["_t"] == np.iinfo(np.int64).min, r["_t"], -np.inf if v is None else v)
        cur = best.get(key)
        if cur is None or rank > cur[0]:
            best[key] = (rank, v)
        last_of_instant = i + 1 == len(recs) or recs[i + 1]["_t"] != r["_t"]
        if last_of_instant:
            out.append({"hour": hour, "at": r["ins"], "forecast": mean("forecast"), "actual": mean("actual")})
    return pd.DataFrame(out, columns=[f.name for f in _LOAD_STEP.fields])


def load_steps(load_forecast: DataFrame, load_actual: DataFrame, params: SignalParams) -> DataFrame:
    """Per load hour, the hourly forecast and actual from each publication instant on (``at`` NULL: from the start)."""
    cutoff = tfn.local_lookback_cutoff(params.as_of, params.total_hours, params.zone)
    sides = []
    for side, df in (("forecast", load_forecast), ("actual", load_actual)):
        rows = filter_series(df, market.LOAD_SERIES).where(F.col("datetime_begin") >= cutoff)
        sides.append(
            rows.select(
                F.date_trunc("hour", "datetime_begin").alias("hour"),
                F.col("datetime_begin").alias("slot"),
                F.col("row_insert_datetime").alias("ins"),
                "fact_value",
                F.lit(side).alias("side"),
            )
        )
    return apply_sorted_groups(sides[0].unionByName(sides[1]), ["hour"], _load_steps_of_hour, _LOAD_STEP)


def _spot_steps_of_hour(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk the hour's rows in publication order, keeping every value at each slot's newest time."""
    hour = pdf["hour"].iloc[0]
    rows = pdf.assign(_t=[_ns(v) for v in pdf["ins"]]).sort_values("_t", kind="mergesort")
    newest: dict[object, tuple[int, list]] = {}
    out = []
    recs = rows[["slot", "_t", "fact_value", "ins"]].to_dict("records")
    never = np.iinfo(np.int64).min
    for i, r in enumerate(recs):
        cur = newest.get(r["slot"])
        v = r["fact_value"]
        if cur is not None and cur[0] == never:
            if r["_t"] == never:
                cur[1].append(v)
        elif cur is None or r["_t"] == never or r["_t"] > cur[0]:
            newest[r["slot"]] = (r["_t"], [v])
        elif r["_t"] == cur[0]:
            cur[1].append(v)
        if i + 1 == len(recs) or recs[i + 1]["_t"] != r["_t"]:
            vals = [x for _, xs in newest.values() for x in xs if x is not None and not np.isnan(x)]
            out.append({"hour": hour, "at": r["ins"], "spot": float(np.mean(vals)) if vals else None})
    return pd.DataFrame(out, columns=[f.name for f in _SPOT_STEP.fields])


def spot_steps(day_ahead: DataFrame, params: SignalParams) -> DataFrame:
    """Per hour, the spot price from each publication instant on; every tie at the newest time counts."""
    cutoff = tfn.local_lookback_cutoff(params.as_of, params.total_hours, params.zone)
    rows = filter_series(day_ahead, market.SPOT_SERIES).where(F.col("datetime_begin") >= cutoff)
    rows = rows.select(
        F.date_trunc("hour", "datetime_begin").alias("hour"),
        F.col("datetime_begin").alias("slot"),
        F.col("row_insert_datetime").alias("ins"),
        "fact_value",
    )
    return apply_sorted_groups(rows, ["hour"], _spot_steps_of_hour, _SPOT_STEP)


def arrived_tape(trades: DataFrame, contracts: DataFrame, params: SignalParams) -> DataFrame:
    """The lead-window tape of hourly contracts with each trade's arrival time (``received_at``)."""
    require = ["trade_id", "contract_id", "trade_exec_time", "px", "qty", "received_at"]
    missing = [c for c in require if c not in trades.columns]
    if missing:
        raise KeyError(f"replay_live_signals: missing columns {missing}")
    listed = (
        contracts.where(F.col("prod") == market.HOURLY_PRODUCT)
        .where(F.col("dlvrystart") >= tfn.lookback_cutoff(params.as_of, params.total_hours))
        .select("contract_id", F.col("dlvrystart").alias("datetime_begin"), "prod")
    )
    return (
        market.executed_since(trades, params.as_of, params.total_hours)
        .select(*require)
        .join(listed, "contract_id", "inner")
        .where(tfn.in_lead_window(F.col("trade_exec_time"), F.col("datetime_begin")))
        .select(
            "trade_id",
            "datetime_begin",
            "trade_exec_time",
            "prod",
            (F.col("px") / F.lit(100.0)).alias("price"),
            (F.col("qty") / F.lit(1000.0)).alias("qt"),
            "received_at",
        )
    )


def live_rows(context: DataFrame, tape: DataFrame) -> DataFrame:
    """Context and trades of all deliveries as one table by arrival: ``at``, times in microseconds, ``kind`` 0 for context and 1 for trades.

    Trades keep ``received_at`` itself, which a stream has its watermark on.
    """
    fields = [F.unix_micros("trade_exec_time").alias("trade_exec_time"), "trade_id", "price", "qt"]
    news = context.select("datetime_begin", F.unix_micros("at").alias("at"), F.lit(0).alias("kind"), *watch.CONTEXT_FIELDS)
    trades = tape.select("datetime_begin", F.unix_micros("received_at").alias("at"), F.lit(1).alias("kind"), *fields, "received_at")
    return trades.unionByName(news, allowMissingColumns=True).select(*LIVE_ROW)


def split_rows(rows: pd.DataFrame) -> tuple[list[np.ndarray], list[tuple]]:
    """Rows of one delivery, ordered by arrival, as a watch takes them."""
    trades = rows[rows["kind"] == 1].sort_values(["at", *watch.TRADE_FIELDS], kind="mergesort")
    arrays = [trades[name].to_numpy(np.int64) for name in ("at", "trade_exec_time", "trade_id")]
    arrays += [trades[name].to_numpy(np.float64, na_value=np.nan) for name in ("price", "qt")]
    news = rows.loc[rows["kind"] == 0, ["at", *watch.CONTEXT_FIELDS]].astype(float)
    return arrays, [(int(at), *values) for at, *values in news.itertuples(index=False)]


def signal_row(delivery, found: watch.Signal) -> tuple:
    """A signal as a row of :data:`LIVE_SIGNAL`."""
    present = lambda values: [None if v != v else v for v in values]
    executed, trade_id, price, qt = found.trade
    spot, *measures = present(found.context)
    instant = lambda micros: pd.Timestamp(micros, unit="us")
    return (trade_id, delivery, instant(executed), market.HOURLY_PRODUCT, *present((price, qt)), *present(found.indicators), spot, True, *measures, instant(found.at))


def replay_live_signals(
    trades: DataFrame,
    contracts: DataFrame,
    day_ahead: DataFrame,
    load_forecast: DataFrame,
    load_actual: DataFrame,
    params: SignalParams = SignalParams(),
) -> DataFrame:
    """One row per delivery the live service would emit, with the instant it would emit it.

    The rows of a delivery stream through one task in the order they arrived, a batch at a time, until it signals.
    """
    context = delivery_context(spot_steps(day_ahead, params), load_steps(load_forecast, load_actual, params))
    tape = arrived_tape(trades, contracts, params).where(F.col("received_at") < F.col("datetime_begin") - tfn.duration_hours(2))
    ordered = live_rows(context, tape).repartition("datetime_begin").sortWithinPartitions("datetime_begin", "at")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        delivery, watched, held = None, None, []
        # An empty batch at the end releases the rows held back.
        for batch in itertools.chain(batches, [None]):
            found = []
            rows = pd.concat(held + [batch]) if batch is not None and held else batch if batch is not None else pd.concat(held) if held else None
            if rows is None or rows.empty:
                continue
            groups = list(rows.groupby("datetime_begin", sort=False))
            held = []
            for n, (begin, group) in enumerate(groups):
                if begin != delivery:
                    delivery, watched = begin, watch.DeliveryWatch(params)
                if batch is not None and n == len(groups) - 1:
                    # The next batch may hold more rows of the last instant.
                    last = group["at"] == group["at"].iloc[-1]
                    held, group = [group[last]], group[~last]
                if not watched.done and (signal := watched.advance(*split_rows(group))):
                    found.append(signal_row(begin, signal))
            if found:
                yield pd.DataFrame(found, columns=LIVE_COLUMNS)

    return ordered.mapInPandas(scan, LIVE_SIGNAL)


def deadline_expiry(
    trades: DataFrame,
    contracts: DataFrame,
    emitted: DataFrame,
    params: SignalParams = SignalParams(),
) -> DataFrame:
    """Deliveries tracked (a tape trade arrived before the deadline) that never emitted, with trades seen."""
    tape = arrived_tape(trades, contracts, params)
    deadline = F.col("datetime_begin") - tfn.duration_hours(2)
    seen = (
        tape.where(F.col("received_at") < deadline)
        .groupBy("datetime_begin")
        .agg(F.count(F.lit(1)).alias("trades_seen"))
        .withColumn("deadline", F.col("datetime_begin") - tfn.duration_hours(2))
    )
    return seen.join(emitted.select("datetime_begin"), "datetime_begin", "left_anti").select(
        "datetime_begin", "deadline", "trades_seen"
    )

