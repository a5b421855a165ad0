"""The watch over one delivery against recomputing everything at each instant. All trades are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from voltline.operators.ema import ewm_from_state
from voltline.plans.signals import SignalParams, exceeds
from voltline.plans import watch
from voltline.plans.replay import LIVE_ROW
from voltline.plans.watch import CONTEXT_FIELDS, DeliveryWatch, vwap_array
from voltline.streaming.live import watch_delivery

PARAMS = SignalParams(short_window=1, long_window=3, ema_short_span=2, ema_long_span=5, threshold=0.5, gate=-300)
NAN = float("nan")


def made_up_delivery(rng):
    """Trades as ``(arrived, executed, id, price, qt)`` with late, tied, repeated and incomplete rows, and context changes."""
    trades = []
    for n in range(rng.randint(1, 40)):
        executed = rng.choice([n, n, n // 3])
        arrived = executed + rng.choice([0, 0, 0, 1, 2, 15])
        price = rng.choice([100.0, 100.5, 101.0, 102.0, 99.5, 103.0, NAN])
        trades.append((arrived, executed, rng.choice([n, 7]), price, rng.choice([0.5, 1.0, 0.25, 2.0, 0.0, NAN])))
    trades += trades[:2]
    context = []
    for at in sorted(rng.sample(range(45), rng.randint(0, 5))):
        context.append((at, rng.choice([99.0, 101.5, NAN]), 1.0, 2.0, 3.0, 4.0, 5.0, rng.choice([-301.0, -400.0, -300.0, NAN])))
    return trades, context


def by_recomputing(trades, context):
    """The first instant at which the rows arrived so far signal, with the trade and its indicators."""
    for now in sorted({t[0] for t in trades} | {c[0] for c in context}):
        holds = [c for c in context if c[0] <= now]
        if not holds or not holds[-1][-1] < PARAMS.gate or holds[-1][1] != holds[-1][1]:
            continue
        seen = sorted((t[1:] for t in trades if t[0] <= now), key=lambda t: (t[0], t[1], t[2] != t[2], t[2], t[3] != t[3], t[3]))
        if not seen:
            continue
        price, qt = np.array([t[2] for t in seen]), np.array([t[3] for t in seen])
        short, long = (vwap_array(price, qt, w) for w in (PARAMS.short_window, PARAMS.long_window))
        fast, slow = (ewm_from_state(price, s, None, 0) for s in (PARAMS.ema_short_span, PARAMS.ema_long_span))
        hits = np.flatnonzero(exceeds(short, long, PARAMS.threshold) & (short > holds[-1][1]) & (fast > slow))
        if len(hits):
            return now, seen[hits[0]][:2], tuple(column[hits[0]] for column in (short, long, fast, slow))
    return None


@pytest.mark.parametrize("step", [1, 7, 100])
def test_a_watch_finds_the_first_signal(step):
    """However the rows are cut into calls."""
    found = 0
    for seed in range(400):
        trades, context = made_up_delivery(random.Random(seed))
        watched, signal = DeliveryWatch(PARAMS), None
        for begin in range(0, 60, step):
            part = sorted((t for t in trades if begin <= t[0] < begin + step), key=lambda t: (t[0], t[1], t[2], t[3] != t[3], t[3], t[4] != t[4], t[4]))
            columns = [np.array([t[n] for t in part], np.int64 if n < 3 else np.float64) for n in range(5)]
            signal = signal or watched.advance(columns, [c for c in context if begin <= c[0] < begin + step])
            if signal:
                break
        expected = by_recomputing(trades, context)
        assert (signal is None) == (expected is None), seed
        if signal:
            found += 1
            assert (signal.at, signal.trade[:2]) == expected[:2], seed
            assert signal.indicators == pytest.approx(expected[2])
            assert watched.done and len(signal.context) == len(CONTEXT_FIELDS)
    assert found > 50


def test_equal_averages_never_exceed():
    """Cent prices a threshold apart are not more than the threshold apart."""
    cents = np.arange(500, 60_000)
    assert not exceeds(cents / 100, (cents - 500) / 100, 5).any()
    assert exceeds(cents / 100 + 1e-6, (cents - 500) / 100, 5).all()


class HeldState:
    """The state of one delivery as the stream hands it over, kept in the test."""

    def __init__(self):
        self.value, self.clock, self.hasTimedOut, self.wake = None, 0, False, None

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def getCurrentWatermarkMs(self):
        return self.clock

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutTimestamp(self, at):
        self.wake = at


def busy_delivery(delivery, count):
    """Trades in batches, the latest arrivals first."""
    opens = pd.Timestamp(delivery).value // 1000 - 4 * 3_600_000_000
    for begin in range(count - 10_000, -1, -10_000):
        n = np.arange(begin, begin + 10_000)
        at = opens + n * 10_000
        rows = pd.DataFrame({"at": at, "kind": 1, "trade_exec_time": at - 50_000, "trade_id": n, "price": 100 + n % 700 / 100, "qt": n % 90 / 10}, columns=LIVE_ROW)
        yield rows.assign(datetime_begin=delivery, received_at=pd.to_datetime(at, unit="us")).astype(dict.fromkeys(CONTEXT_FIELDS, float))


def test_a_busy_delivery_waits_in_little_memory():
    delivery, count, state = dt.datetime(2025, 1, 2, 18), 400_000, HeldState()
    tracemalloc.start()
    assert not list(watch_delivery((delivery,), busy_delivery(delivery, count), state, PARAMS))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(state.value[0]) < 40 * count and peak < 250 * count
    state.hasTimedOut, state.clock = True, state.wake + 1_000_000_000
    expired = pd.concat(watch_delivery((delivery,), iter(()), state, PARAMS))
    assert expired["trades_seen"].tolist() == [count] and not state.exists


def test_indicators_of_a_busy_delivery_need_little_memory():
    count = 2_000_000
    n = np.arange(count)
    watched = DeliveryWatch(PARAMS)
    tracemalloc.start()
    context = (count, 1e6, 1.0, 2.0, 3.0, 4.0, 5.0, -400.0)
    assert watched.advance([n, n, n, 100 + n % 700 / 100, n % 90 / 10], [context]) is None
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert watched.computed == count and peak < 150 * count


def test_indicators_do_not_depend_on_the_pieces(monkeypatch):
    for seed in range(100):
        trades, _ = made_up_delivery(random.Random(seed))
        columns = [np.array([t[n] for t in sorted(trades)], np.int64 if n < 3 else np.float64) for n in range(5)]
        found = []
        for size in (watch.PIECE_TRADES, 3):
            monkeypatch.setattr(watch, "PIECE_TRADES", size)
            watched = DeliveryWatch(PARAMS)
            watched.advance([column.copy() for column in columns], [(99, 1e6, 1.0, 2.0, 3.0, 4.0, 5.0, -400.0)])
            found.append(watched.indicators)
            monkeypatch.undo()
        for whole, pieces in zip(*found):
            assert pieces == pytest.approx(whole, nan_ok=True), seed
