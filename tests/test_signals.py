"""The gated momentum signal on a worked example, and its parameter sweep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltline import schemas
from voltline.operators.checks import MissingColumnsError
from voltline.plans import signals

D = dt.datetime
DELIVERY = D(2025, 1, 15, 12)
SPOT_ATTRS = ("DA", "15_MIN", "HU", "EPEX", "EUR/MWh", "price", "ENTSOE", False)
PARAMS = signals.SignalParams(as_of="2025-01-15 08:00:00")


def inputs(spark, spot=110.0, delta_forecast=5400.0, extra_trades=()):
    """Made-up market: one hourly contract, four lead-window trades and two outside it."""
    contracts = spark.createDataFrame([(1, DELIVERY, DELIVERY + dt.timedelta(hours=1), "XBID_Hour_Power")], schemas.CONTRACTS)
    trades = [
        (1, D(2025, 1, 15, 8, 0), 10000, 20000),
        (2, D(2025, 1, 15, 8, 30), 10400, 5000),
        (3, D(2025, 1, 15, 9, 0), 12000, 5000),
        (4, D(2025, 1, 15, 10, 0), 14000, 5000),
        (5, D(2025, 1, 15, 7, 59, 59), 50000, 5000),
        (6, D(2025, 1, 15, 10, 0, 1), 50000, 5000),
        *extra_trades,
    ]
    trades = spark.createDataFrame(
        [(i, 1, t, px, q, t + dt.timedelta(seconds=1)) for i, t, px, q in trades], schemas.TRADES
    )
    day_ahead = spark.createDataFrame(
        [(DELIVERY + dt.timedelta(minutes=15 * k), spot, D(2025, 1, 14, 12), *SPOT_ATTRS) for k in range(4)],
        schemas.DAY_AHEAD,
    )

    def load(vals):
        return spark.createDataFrame(
            [(t, v, D(2025, 1, 15, 1), "MAVIR", "MAVIR", "LOAD_NET") for t, v in vals], schemas.LOAD
        )

    fc = load([(D(2025, 1, 15, 9), 4500.0), (DELIVERY, delta_forecast)])
    ac = load([(D(2025, 1, 15, 9), 5000.0)])
    return trades, contracts, day_ahead, fc, ac


def test_flags_follow_worked_example(spark):
    t, c, da, fc, ac = inputs(spark)
    rows = signals.signal_flags(t, c, da, PARAMS).orderBy("trade_exec_time").collect()
    assert [r["trade_id"] for r in rows] == [1, 2, 3, 4]
    assert [r["ivwap_20mw"] for r in rows] == pytest.approx([100, 101, 106, 116])
    assert [r["ema_short"] for r in rows] == pytest.approx([100, 101.333333, 107.555556, 118.370370])
    assert [r["ema_long"] for r in rows] == pytest.approx([100, 100.380952, 102.249433, 105.844725])
    assert [r["signal"] for r in rows] == [False, False, True, True]


def test_signal_picks_first_flagged_trade(spark):
    out = signals.momentum_signals(*inputs(spark), PARAMS).collect()
    assert len(out) == 1 and out[0]["trade_id"] == 3 and out[0]["forecasted_delta"] == pytest.approx(-600)
    facts = signals.shape_signal_facts(signals.momentum_signals(*inputs(spark), PARAMS)).collect()
    assert sorted((r["value_type"], r["fact_value"], r["dim_signal_type_sk"]) for r in facts) == [
        ("REGULATION_STATE", 1.0, "DIRECTION"),
        ("price", 140.0, "LIMIT_PRICE"),
    ]


def test_spot_at_120_moves_signal_to_later_trade(spark):
    out = signals.momentum_signals(*inputs(spark, spot=120.0), PARAMS).collect()
    assert [r["trade_id"] for r in out] == [4]


def test_gate_exactly_at_threshold_gives_nothing(spark):
    # forecast 2700 with a -10 % error gives an estimated 3000 and a delta of exactly -300
    out = signals.momentum_signals(*inputs(spark, delta_forecast=2700.0), PARAMS)
    assert out.count() == 0
    assert out.columns == signals.SIGNAL_COLUMNS


def test_delivery_signal_ignores_other_deliveries(spark):
    out = signals.momentum_signals(*inputs(spark), PARAMS, target_delivery=DELIVERY).collect()
    assert [r["trade_id"] for r in out] == [3]
    assert signals.momentum_signals(*inputs(spark), PARAMS, target_delivery=D(2025, 1, 15, 13)).count() == 0


def test_missing_input_column_is_named(spark):
    t, c, da, fc, ac = inputs(spark)
    with pytest.raises(MissingColumnsError, match="qty"):
        signals.momentum_signals(t.drop("qty"), c, da, fc, ac, PARAMS)


def test_sweep_contains_default_combination(spark):
    sweep = signals.signal_parameter_sweep(*inputs(spark), params=PARAMS).collect()
    default = [r for r in sweep if (r["short_window"], r["long_window"], r["threshold"]) == (5.0, 20.0, 5.0)]
    assert [r["trade_id"] for r in default] == [3]
    assert len({(r["short_window"], r["long_window"], r["threshold"]) for r in sweep}) == len(sweep)


@pytest.mark.parametrize("combo", [(2, 10, 0), (5, 20, 5), (10, 40, 10), (10, 10, 5)])
def test_sweep_equals_signal_with_same_parameters(spark, data_dir, combo):
    import os

    from voltline.sources.tables import Tables

    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    args = (t.trades, t.contracts, t.day_ahead, t.load_forecast, t.load_actual)
    sweep = signals.signal_parameter_sweep(*args).where(
        (F.col("short_window") == combo[0]) & (F.col("long_window") == combo[1]) & (F.col("threshold") == combo[2])
    )
    params = signals.SignalParams(short_window=combo[0], long_window=combo[1], threshold=combo[2])
    direct = signals.momentum_signals(*args, params)
    got = sorted((r["datetime_begin"], r["trade_id"], round(r["ivwap_short"], 9)) for r in sweep.collect())
    want = sorted((r["datetime_begin"], r["trade_id"], round(r["ivwap_5mw"], 9)) for r in direct.collect())
    assert got == want
