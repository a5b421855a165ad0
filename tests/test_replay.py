"""The live-service replay against a brute force: the signal recomputed from the rows arrived by each instant."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltline import jobs, schemas
from voltline.plans import replay, signals
from voltline.plans.delivery_context import delivery_context

D = dt.datetime
DELIVERY = D(2025, 1, 15, 12)
SPOT_ATTRS = ("DA", "15_MIN", "HU", "EPEX", "EUR/MWh", "price", "ENTSOE", False)
PARAMS = signals.SignalParams(as_of="2025-01-15 08:00:00")
EXEC = {1: D(2025, 1, 15, 8, 0), 2: D(2025, 1, 15, 8, 30), 3: D(2025, 1, 15, 9, 0), 4: D(2025, 1, 15, 10, 0)}
PX = {1: (10000, 20000), 2: (10400, 5000), 3: (12000, 5000), 4: (14000, 5000)}


def market(spark, arrivals, forecasts, known_error_at=D(2025, 1, 15, 9)):
    """Made-up market: trade arrival times by trade id, and (published, value) load forecasts for hour 12."""
    contracts = spark.createDataFrame([(1, DELIVERY, DELIVERY + dt.timedelta(hours=1), "XBID_Hour_Power")], schemas.CONTRACTS)
    trades = spark.createDataFrame(
        [(i, 1, EXEC[i], PX[i][0], PX[i][1], arrivals[i]) for i in arrivals], schemas.TRADES
    )
    day_ahead = spark.createDataFrame(
        [(DELIVERY + dt.timedelta(minutes=15 * k), 110.0, D(2025, 1, 14, 12), *SPOT_ATTRS) for k in range(4)]
        + [(DELIVERY, 150.0, D(2025, 1, 15, 9, 50), *SPOT_ATTRS)],
        schemas.DAY_AHEAD,
    )

    def load(rows):
        return spark.createDataFrame([(t, v, ins, "MAVIR", "MAVIR", "LOAD_NET") for t, v, ins in rows], schemas.LOAD)

    fc = load([(known_error_at, 4500.0, D(2025, 1, 15, 1))] + [(DELIVERY, v, ins) for ins, v in forecasts])
    ac = load([(known_error_at, 5000.0, D(2025, 1, 15, 1))])
    return trades, contracts, day_ahead, fc, ac


def brute_force(trades, contracts, day_ahead, fc, ac):
    deadline = DELIVERY - dt.timedelta(hours=2)
    instants = sorted(
        {r[0] for r in trades.select("received_at").collect()}
        | {r[0] for df in (day_ahead, fc, ac) for r in df.select("row_insert_datetime").collect() if r[0] is not None}
    )
    for t in instants:
        if t >= deadline:
            break
        seen = F.col("row_insert_datetime").isNull() | (F.col("row_insert_datetime") <= F.lit(t))
        got = signals.momentum_signals(
            trades.where(F.col("received_at") <= F.lit(t)), contracts, day_ahead.where(seen), fc.where(seen), ac.where(seen),
            PARAMS, target_delivery=DELIVERY,
        ).collect()
        if got:
            return t, got[0]
    return None, None


ON_TIME = {i: EXEC[i] + dt.timedelta(seconds=1) for i in EXEC}


@pytest.mark.parametrize(
    "arrivals,forecasts,expect",
    [
        # context first, trades in order: the 09:00 trade on its arrival
        (ON_TIME, [(D(2025, 1, 15, 1), 5400.0)], (3, D(2025, 1, 15, 9, 0, 1))),
        # gate opens late (delta -200, then -600 at 09:30): the 09:00 trade, on the update
        (ON_TIME, [(D(2025, 1, 15, 1), 1800.0), (D(2025, 1, 15, 9, 30), 5400.0)], (3, D(2025, 1, 15, 9, 30))),
        # the 08:30 trade arrives late, the gate opens at 09:30: its volume counts
        ({**ON_TIME, 2: D(2025, 1, 15, 9, 20)}, [(D(2025, 1, 15, 1), 1800.0), (D(2025, 1, 15, 9, 30), 5400.0)], (3, D(2025, 1, 15, 9, 30))),
        # the gate opens only after the deadline: nothing
        (ON_TIME, [(D(2025, 1, 15, 1), 1800.0), (D(2025, 1, 15, 10, 30), 5400.0)], None),
    ],
)
def test_replay_matches_brute_force(spark, arrivals, forecasts, expect):
    inputs = market(spark, arrivals, forecasts)
    got = replay.replay_live_signals(*inputs, params=PARAMS).collect()
    t, row = brute_force(*inputs)
    if expect is None:
        assert got == [] and t is None
        return
    assert len(got) == 1 and (got[0]["trade_id"], got[0]["emitted_at"]) == expect
    assert t == got[0]["emitted_at"]
    for name in ("trade_id", "ivwap_5mw", "ivwap_20mw", "ema_short", "ema_long", "spot", "forecasted_delta", "pct_delta_filled"):
        assert got[0][name] == pytest.approx(row[name]), name
    if arrivals[2] != ON_TIME[2]:
        assert got[0]["ivwap_20mw"] == pytest.approx(106.0)


def test_last_known_error_may_be_weeks_old(spark):
    params = signals.SignalParams(as_of="2025-01-01 00:00:00")
    inputs = market(spark, ON_TIME, [(D(2025, 1, 15, 1), 5400.0)], known_error_at=D(2025, 1, 2, 9))
    (got,) = replay.replay_live_signals(*inputs, params=params).collect()
    assert (got["trade_id"], got["emitted_at"]) == (3, D(2025, 1, 15, 9, 0, 1))
    assert got["pct_delta_filled"] == pytest.approx(-10)


def test_context_follows_the_newest_known_error(spark):
    """Hour 5 loses its actual at 09:00, so the error of hour 3 holds again; the price changes at 09:30."""
    at = lambda h, m=0: D(2025, 1, 15, h, m)
    loads = [(at(3), None, 110.0, 100.0), (at(5), at(6), 120.0, 100.0), (at(5), at(9), 120.0, 0.0), (at(12), at(1), 500.0, None), (at(13), at(10, 30), 7.0, None)]
    prices = [(at(12), at(2), 80.0), (at(12), at(9, 30), 81.0), (at(12), at(10), 82.0)]
    found = delivery_context(
        spark.createDataFrame(prices, "hour timestamp, at timestamp, spot double"),
        spark.createDataFrame(loads, "hour timestamp, at timestamp, forecast double, actual double"),
    )
    rows = found.where(F.hour("datetime_begin") >= 12).orderBy("datetime_begin", "at").collect()
    assert [(r["datetime_begin"].hour, r["at"], r["spot"], r["forecast"], r["pct_delta_filled"] and round(r["pct_delta_filled"], 6)) for r in rows] == [
        (12, at(8), 80.0, 500.0, 20.0), (12, at(9), 80.0, 500.0, 10.0), (12, at(9, 30), 81.0, 500.0, 10.0), (13, at(9), None, None, None), (13, at(10, 30), None, 7.0, 10.0),
    ]
    assert rows[1]["forecasted_delta"] == pytest.approx(500 - 500 / 1.1)


def test_replay_does_not_depend_on_arrow_batches(spark, data_dir):
    """With three rows per batch, every delivery spans many batches, and instants are cut apart."""
    folder = f"{data_dir}/sf0.001"
    whole = jobs.replay_live_signals(spark, folder).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert whole and jobs.replay_live_signals(spark, folder).collect() == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
