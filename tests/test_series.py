"""Hourly spot, load forecast delta and the two-level forward fill."""

from __future__ import annotations

import datetime as dt

import pytest

from voltline import schemas
from voltline.operators.series import forward_fill
from voltline.plans import market

D = dt.datetime
SPOT_ATTRS = ("DA", "15_MIN", "HU", "EPEX", "EUR/MWh", "price", "ENTSOE", False)


def test_hourly_spot_keeps_ties_and_newest(spark):
    # made-up revisions: 12:00 90 then 100; 12:15 two values at one instant; 12:30 100
    rows = [
        (D(2025, 1, 15, 12, 0), 90.0, D(2025, 1, 14, 10)),
        (D(2025, 1, 15, 12, 0), 100.0, D(2025, 1, 14, 11)),
        (D(2025, 1, 15, 12, 15), 105.0, D(2025, 1, 14, 10)),
        (D(2025, 1, 15, 12, 15), 135.0, D(2025, 1, 14, 10)),
        (D(2025, 1, 15, 12, 30), 100.0, D(2025, 1, 14, 10)),
    ]
    df = spark.createDataFrame([(*r, *SPOT_ATTRS) for r in rows], schemas.DAY_AHEAD)
    out = market.hourly_spot(df, as_of="2025-01-15 00:00:00").collect()
    assert len(out) == 1 and out[0]["spot"] == pytest.approx(110.0)


def test_hourly_spot_null_insert_time_is_newest(spark):
    rows = [(D(2025, 1, 15, 12, 0), 90.0, D(2025, 1, 14, 10)), (D(2025, 1, 15, 12, 0), 70.0, None)]
    df = spark.createDataFrame([(*r, *SPOT_ATTRS) for r in rows], schemas.DAY_AHEAD)
    assert market.hourly_spot(df, as_of="2025-01-15 00:00:00").first()["spot"] == pytest.approx(70.0)


def load_rows(spark, values):
    return spark.createDataFrame(
        [(t, v, D(2025, 1, 1), "MAVIR", "MAVIR", "LOAD_NET") for t, v in values], schemas.LOAD
    )


def test_load_forecast_delta_worked_example(spark):
    # made-up hourly forecasts and actuals (one quarter hour each)
    fc = load_rows(spark, [(D(2025, 1, 15, h), v) for h, v in [(8, 4000.0), (9, 4500.0), (10, 1800.0), (12, 5400.0), (13, 0.0), (14, 5000.0)]])
    ac = load_rows(spark, [(D(2025, 1, 15, h), v) for h, v in [(9, 5000.0), (10, 0.0), (13, 5000.0)]])
    got = {r["datetime_begin"].hour: r for r in market.load_forecast_delta(fc, ac, as_of="2025-01-15 00:00:00").collect()}
    assert sorted(got) == [8, 9, 10, 12, 13, 14]
    expect = {
        8: (None, None, None, None),
        9: (-10, -10, 5000, -500),
        10: (None, -10, 2000, -200),
        12: (None, -10, 6000, -600),
        13: (-100, -100, None, None),
        14: (None, -100, None, None),
    }
    for h, (pct, filled, est, delta) in expect.items():
        r = got[h]
        for name, want in zip(("pct_delta", "pct_delta_filled", "estimated_actual", "forecasted_delta"), (pct, filled, est, delta)):
            assert r[name] == (None if want is None else pytest.approx(want)), (h, name)


def test_forward_fill_crosses_day_blocks(spark):
    rows = [(D(2025, 1, 1, 23), 1.0), (D(2025, 1, 2, 5), None), (D(2025, 1, 4, 1), None), (D(2025, 1, 4, 2), 3.0), (D(2024, 12, 31, 1), None)]
    df = spark.createDataFrame(rows, "t timestamp, v double")
    got = {r["t"]: r["f"] for r in forward_fill(df, [], "t", "v", "f").collect()}
    assert got[D(2024, 12, 31, 1)] is None
    assert got[D(2025, 1, 2, 5)] == 1.0 and got[D(2025, 1, 4, 1)] == 1.0 and got[D(2025, 1, 4, 2)] == 3.0


def test_quantities_that_cancel_out_give_no_average_price(spark):
    from voltline.plans import market

    tape = spark.createDataFrame([(1, 10.0, q) for q in (0.1, 0.2, -0.3)], "datetime_begin int, price double, qt double")
    assert market.weighted_average_price(tape).collect()[0]["wap"] is None


def test_lookback_reaches_the_trades_scan(spark, data_dir):
    from voltline.plans import market
    from voltline.sources.tables import Tables

    t = Tables(spark, data_dir + "/sf0.001")
    plan = market.trade_tape(t.trades, t.contracts)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(trade_exec_time" in plan
