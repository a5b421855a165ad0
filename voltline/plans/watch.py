"""The live service's watch over one delivery: which trade signals first, and when.

A watch takes trades and context in the order they arrive and keeps plain arrays of the trades in
execution order with their indicators. Trades that also come last in execution order, which most do, are appended and checked in one step. A trade
that arrives late is put in its place, and the indicators behind it are computed again. Nothing
is computed while the load gate is shut. Once a trade has signalled, the watch is over and holds no trades.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from voltline.operators.ema import ewm_extend
from voltline.operators.vwap import PRICE_UNITS, window_units
from voltline.plans.signals import SignalParams, exceeds

CONTEXT_FIELDS = ("spot", "actual", "forecast", "pct_delta", "pct_delta_filled", "estimated_actual", "forecasted_delta")
TRADE_FIELDS = ("trade_exec_time", "trade_id", "price", "qt")
#: Trades whose indicators are computed at a time, which bounds the memory for intermediate results.
PIECE_TRADES = 500_000


def vwap_array(price: np.ndarray, qt: np.ndarray, window_mw: float, start: int = 0) -> np.ndarray:
    """Volume-window VWAP at every row of one ordered delivery tape (NaN where undefined).

    With ``start`` only rows from ``start`` on are computed (the result holds those rows).
    """
    w = window_units(window_mw)
    n = len(price)
    out = np.full(n - start, np.nan)
    if n == start:
        return out
    bar = np.isnan(qt) | (qt < 0)
    q = np.where(~bar & (qt > 0), np.round(np.nan_to_num(qt) * 1000.0), 0.0).astype(np.int64)
    c = np.cumsum(q)
    c_bar = np.maximum.accumulate(np.where(bar, c, 0))
    pos = np.flatnonzero(q > 0)
    if len(pos) == 0:
        return out
    cp = c[pos]
    unpriced = np.isnan(price[pos])
    pp = np.round(np.nan_to_num(price[pos]) * PRICE_UNITS).astype(np.int64)
    qp = q[pos]
    pq = np.concatenate([[0], np.cumsum(pp * qp)])
    nulls = np.concatenate([[0], np.cumsum(unpriced)])
    c, c_bar = c[start:], c_bar[start:]
    k1 = np.searchsorted(cp, c, "right") - 1
    k0 = np.searchsorted(cp, c - w + 1, "left")
    ok = (c - c_bar >= w) & (k1 >= 0) & (k0 <= k1)
    k0c, k1c = np.clip(k0, 0, len(cp) - 1), np.clip(k1, 0, len(cp) - 1)
    ok &= (nulls[k1c + 1] - nulls[k0c]) == 0
    s_q = cp[k1c] - (cp[k0c] - qp[k0c])
    val = (pq[k1c + 1] - pq[k0c] - (s_q - w) * pp[k0c]) / float(w * PRICE_UNITS)
    out[ok] = val[ok]
    return out


def _tail_start(qt: np.ndarray, first: int, reach: int) -> int:
    """Start of a short tail before ``first`` whose quantities make at least ``reach`` units (or 0)."""
    k = 64
    while True:
        lo = max(0, first - k)
        tail = qt[lo:first]
        if lo == 0 or int(np.round(tail[tail > 0] * 1000.0).astype(np.int64).sum()) >= reach:
            return lo
        k *= 4


def _trailing_unpriced(prices: np.ndarray, first: int) -> int:
    """How many rows right before ``first`` have no price."""
    k = 64
    while True:
        lo = max(0, first - k)
        priced = np.flatnonzero(~np.isnan(prices[lo:first]))
        if len(priced):
            return first - lo - int(priced[-1]) - 1
        if lo == 0:
            return first
        k *= 4


class Signal(NamedTuple):
    """The signalling trade, its indicators, the context it was judged in, and the instant in microseconds."""

    trade: tuple
    indicators: tuple
    context: tuple
    at: int


def _order(trade: tuple) -> tuple:
    """Sort key of a trade, missing price and quantity last."""
    executed, trade_id, price, qt = trade
    return executed, trade_id, price != price, price, qt != qt, qt


class DeliveryWatch:
    """State of one delivery. Times are microseconds, missing numbers are NaN."""

    def __init__(self, params: SignalParams) -> None:
        self.params = params
        self.context: tuple | None = None
        self.trades = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0)]
        self.indicators = [np.empty(0)] * 4
        #: Rows before these have current indicators, and were found not to signal in this context.
        self.computed = self.checked = 0
        self.done = False

    def advance(self, trades: list[np.ndarray], context: list[tuple]) -> Signal | None:
        """Take what arrived next, and return the first signal, if there is one.

        ``trades`` are arrays of arrival time and the four trade fields, ordered by arrival and then as trades;
        ``context`` has an instant and the context from then on. All rows of one instant must come in one call.
        """
        begin = 0
        for at, *values in context:
            end = int(np.searchsorted(trades[0], at, "left"))
            if signal := self._take([column[begin:end] for column in trades]):
                return signal
            begin, end = end, int(np.searchsorted(trades[0], at, "right"))
            self._insert([column[begin:end] for column in trades[1:]])
            begin = end
            self.context, self.checked = tuple(values), 0
            if signal := self._check(at):
                return signal
        return self._take([column[begin:] for column in trades])

    def _open(self) -> bool:
        return self.context is not None and self.context[0] == self.context[0] and self.context[-1] < self.params.gate

    def _take(self, trades: list[np.ndarray]) -> Signal | None:
        """Trades that arrive in one unchanged context."""
        arrived, *fields = trades
        if not self._open():
            self._insert(fields)
            return None
        last = [column[-1:] for column in self.trades]
        keys = [np.concatenate(pair) for pair in zip(last, fields)]
        rank = np.empty(len(keys[0]), np.int64)
        rank[np.lexsort(keys[::-1])] = np.arange(len(rank))
        highest = np.maximum.accumulate(rank)
        in_order = np.ones(len(arrived), bool)
        in_order[len(arrived) - len(rank) + 1 :] = rank[1:] > highest[:-1]
        del keys, rank, highest
        begin = 0
        while begin < len(arrived):
            if in_order[begin]:
                late = np.flatnonzero(~in_order[begin:])
                end = begin + int(late[0]) if len(late) else len(arrived)
                known = len(self.trades[0])
                self.trades = [np.concatenate([old, new[begin:end]]) for old, new in zip(self.trades, fields)]
                if signal := self._check(arrived[begin:end], known):
                    return signal
            else:
                # Late trades of one instant count together.
                end = begin + 1
                while end < len(arrived) and arrived[end] == arrived[begin] and not in_order[end]:
                    end += 1
                self._insert([column[begin:end] for column in fields])
                if signal := self._check(int(arrived[begin])):
                    return signal
            begin = end
        return None

    def _insert(self, fields: list[np.ndarray]) -> None:
        """Put trades in their place in execution order."""
        if not len(fields[0]):
            return
        known = len(self.trades[0])
        merged = [np.concatenate(pair) for pair in zip(self.trades, fields)]
        if known and _order(tuple(c[known - 1] for c in merged)) > min(map(_order, zip(*fields))):
            # Only rows executed since the earliest new one move.
            first = int(np.searchsorted(self.trades[0], fields[0].min(), "left"))
        else:
            first = known
        order = np.lexsort([column[first:] for column in merged[::-1]]) + first
        self.trades = [np.concatenate([column[:first], column[order]]) for column in merged]
        self.computed, self.checked = min(self.computed, first), min(self.checked, first)

    def _compute(self) -> None:
        p = self.params
        _, _, price, qt = self.trades
        windows = (p.short_window, p.long_window)
        parts = [[old[: self.computed]] for old in self.indicators]
        for first in range(self.computed, len(price), PIECE_TRADES):
            end = first + PIECE_TRADES
            low = _tail_start(qt, first, max(map(window_units, windows)))
            for part, window in zip(parts, windows):
                part.append(vwap_array(price[low:end], qt[low:end], window, first - low))
            gap = _trailing_unpriced(price, first)
            for part, span in zip(parts[2:], (p.ema_short_span, p.ema_long_span)):
                previous = part[-1][-1] if first else np.nan
                part.append(ewm_extend(price[first:end], span, None if np.isnan(previous) else float(previous), gap))
        self.indicators = [np.concatenate(part) for part in parts]
        self.computed = len(price)

    def _check(self, at: int | np.ndarray, known: int = 0) -> Signal | None:
        """The first signalling trade. ``at`` is the instant, or the arrival of each row from ``known`` on."""
        if not self._open() or not len(self.trades[0]):
            return None
        self._compute()
        v_short, v_long, e_short, e_long = (column[self.checked :] for column in self.indicators)
        with np.errstate(invalid="ignore"):
            flagged = exceeds(v_short, v_long, self.params.threshold) & (v_short > self.context[0]) & (e_short > e_long)
        hits = np.flatnonzero(flagged)
        if not len(hits):
            self.checked = len(self.trades[0])
            return None
        row = self.checked + int(hits[0])
        instant = at if isinstance(at, int) else int(at[row - known])
        signal = Signal(tuple(c[row].item() for c in self.trades), tuple(c[row].item() for c in self.indicators), self.context, instant)
        self.__init__(self.params)
        self.done = True
        return signal
