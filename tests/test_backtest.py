"""Backtests against plain Python over all later trades. All trades and signals are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from voltline import jobs, schemas
from voltline.plans import backtest, market
from voltline.sources.tables import Tables

D = dt.datetime
DAY = D(2025, 1, 15)


def made_up_market(spark, seed=5):
    """Contracts of six deliveries and one half-hour product, trades with ties, repeats and missing fields, and a signal per delivery."""
    rng = random.Random(seed)
    contracts = [(n, DAY + dt.timedelta(hours=12 + n), DAY + dt.timedelta(hours=13 + n), "XBID_Hour_Power") for n in range(6)]
    contracts.append((9, contracts[0][1], contracts[0][2], "XBID_Half_Hour_Power"))
    trades = []
    for n in range(600):
        at = DAY + dt.timedelta(hours=8, milliseconds=250 * rng.randrange(80))
        trades.append((n, rng.choice([0, 0, 0, 1, 2, 3, 4, 9]), at, rng.choice([9000, 10_000, 12_001, 12_000, -500, None]), rng.choice([100, 700, 1500, 0, -100, None]), at))
    trades += trades[:20]
    emitted = [(contracts[n][1], DAY + dt.timedelta(hours=8, seconds=n), 100.0 if n else 80.0) for n in range(6)]
    return (
        spark.createDataFrame(emitted, "datetime_begin timestamp, emitted_at timestamp, ivwap_5mw double"),
        spark.createDataFrame(trades, schemas.TRADES).repartition(3),
        spark.createDataFrame(contracts, schemas.CONTRACTS),
        emitted, trades, {n: begin for n, begin, _, prod in contracts if prod == "XBID_Hour_Power"},
    )


def later_trades(trades, deliveries, begin, after):
    return sorted(((t[2], t[0], t[3], t[4]) for t in trades if deliveries.get(t[1]) == begin and t[2] > after), key=lambda t: t[:2])


def test_outcomes_average_all_later_trades(spark):
    *frames, emitted, trades, deliveries = made_up_market(spark)
    found = {r["datetime_begin"]: tuple(r)[1:] for r in backtest.signal_outcomes(*frames).collect()}
    assert len(found) == 6 and any(row[2] == 0 for row in found.values())
    for begin, at, vwap in emitted:
        later = later_trades(trades, deliveries, begin, at)
        volumes = [q for *_, q in later if q is not None]
        value = sum(p * q for *_, p, q in later if p is not None and q is not None)
        expected = (vwap + 20, len(later), sum(volumes) / 1000 if volumes else None, value / sum(volumes) / 100 if sum(volumes) else None)
        assert found[begin][0] == at and found[begin][1:] == pytest.approx(expected)


@pytest.mark.parametrize("order_qt", [0.05, 5, 40, 10_000])
def test_orders_fill_trade_by_trade(spark, order_qt):
    *frames, emitted, trades, deliveries = made_up_market(spark)
    found = {r["datetime_begin"]: tuple(r)[1:] for r in backtest.limit_order_fills(*frames, order_qt=order_qt).collect()}
    for begin, at, vwap in emitted:
        left, value, filled_at = round(order_qt * 1000), Fraction(0), None
        for executed, _, price, quantity in later_trades(trades, deliveries, begin, at):
            if left and price is not None and (quantity or 0) > 0 and price <= (vwap + 20) * 100:
                take = min(left, quantity)
                left, value = left - take, value + take * price
                filled_at = executed if not left else None
        filled = round(order_qt * 1000) - left
        assert found[begin] == (at, vwap + 20, filled / 1000, pytest.approx(float(value / filled / 100)) if filled else None, filled_at)


def test_sums_after_several_instants(spark):
    _, trades, contracts, _, rows, deliveries = made_up_market(spark)
    asked = [(begin, DAY + dt.timedelta(hours=8, seconds=s)) for begin in deliveries.values() for s in (0, 3, 3, 9, 60)]
    found = backtest.trades_after(spark.createDataFrame(asked, "datetime_begin timestamp, after timestamp"), trades, contracts).collect()
    assert {(r["datetime_begin"], r["after"]): r["later_trades"] for r in found} == {key: len(later_trades(rows, deliveries, *key)) for key in asked}
    assert len(found) == len(set(asked))


def test_each_hour_is_projected_at_its_own_deadline(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    found = {r["datetime_begin"]: r for r in jobs.load_gate_backtest(spark, f"{data_dir}/sf0.001").collect()}
    assert len(found) == market.load_forecast_delta(t.load_forecast, t.load_actual).count()
    for begin in sorted(found)[3::7]:
        known = market.point_in_time_load_delta(t.load_forecast, t.load_actual, begin - dt.timedelta(hours=2)).where(F.col("datetime_begin") == F.lit(begin)).first()
        for name in ("forecast", "pct_delta_filled", "forecasted_delta"):
            assert found[begin][name] == (pytest.approx(known[name]) if known and known[name] is not None else None)


def test_scorecard_counts_the_sweep(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    scores = jobs.parameter_scorecard(spark, folder).collect()
    assert len(scores) == 27 and all(r["rises"] <= r["priced"] <= r["signals"] for r in scores)
    assert sum(r["signals"] for r in scores) == jobs.signal_parameter_sweep(spark, folder).count() > 0


def test_diagnosis_agrees_with_the_signals(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    outcomes = jobs.signal_diagnosis(spark, folder).collect()
    signals = {r["datetime_begin"] for r in jobs.momentum_signals(spark, folder).collect()}
    assert {r["datetime_begin"] for r in outcomes if r["outcome"] == "signal"} == signals
    assert {"gate_shut", "not_flagged"} <= {r["outcome"] for r in outcomes} and len({r["datetime_begin"] for r in outcomes}) == len(outcomes)


def test_orders_show_the_newest_value_of_each_kind(spark):
    from voltline.plans.warehouse import current_orders

    at = lambda day: D(2025, 1, day)
    fact = lambda kind, value, inserted, signal_type, provider=1: (DAY, kind, value, provider, None, None, None, None, signal_type, 7, inserted, None)
    rows = [fact("price", 10, at(1), 5), fact("price", 12, at(2), 6), fact("price", 11, at(2), 5), fact("REGULATION_STATE", 1, at(3), 5), fact("REGULATION_STATE", None, at(4), 5),
            fact("price", 3, at(1), 5, provider=2), fact("other", 9, at(9), 5, provider=3)]
    columns = ", ".join(f"{f.name} {'int' if f.name == 'fact_value' else f.dataType.simpleString()}" for f in schemas.FACT_SIGNAL)
    facts = spark.createDataFrame(rows, columns)
    members = spark.createDataFrame([(1, "data_provider", "DESK", None), (7, "direction", "BUY ", None)], schemas.DIMENSION_MEMBERS)
    found = sorted(current_orders(facts, members).select("data_provider", "strategy", "direction", "limit_price", "regulation_state").collect(), key=str)
    assert list(map(tuple, found)) == [("DESK", None, "BUY ", 12, None), (None, None, "BUY ", 3, None)]
