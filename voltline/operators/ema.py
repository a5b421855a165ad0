"""Exponential moving average of trade prices within a delivery, stepped by trade.

With ``a = 2 / (span + 1)`` the first priced trade gives its price, and each
later priced trade ``x`` gives ``y = (d*y + a*x) / (d + a)`` with
``d = (1 - a)^(g + 1)`` after ``g`` unpriced trades (``d = 1 - a`` when there
is no gap). Unpriced trades repeat the previous value; rows before the first
price are NULL. A run of equal prices keeps exactly that value. This is the
recursive (non-adjusted) EMA of pandas, which is what the desk's indicator
has always been computed with, so each chunk runs it through pandas.

The recurrence is sequential, so it runs in Python on Arrow batches, in three
passes that keep every Python group small (see :mod:`ordered`):

1. per chunk of a multi-chunk delivery, a summary: row count, leading and
   trailing unpriced rows, first price, and per span the value ``L`` the chunk ends with
   when it starts afresh, and the weight ``A`` its first value keeps: entered otherwise, it ends
   with ``L + A * (y_first - first price)``, which is exact for equal prices and long chunks;
2. per delivery, over its chunk summaries only (one row per chunk), the state
   entering each chunk: the EMA value and the current run of unpriced rows;
3. per chunk, the row values, starting from that state.

Deliveries that fit in one chunk (nearly all of them) skip all this: one
grouped pass computes the sequential pandas value directly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.operators.checks import require_columns
from voltline.operators.ordered import CHUNK, N_CHUNKS, TAPE_ORDER


def alpha(span: float) -> float:
    if span is None or not span >= 1:
        raise ValueError(f"span must be at least 1, got {span}")
    return 2.0 / (span + 1.0)


def _gap_cap(a: float) -> int:
    """Unpriced rows after which ``(1 - a)^g`` is 0.0 in double precision; longer gaps act the same."""
    if a >= 1.0:
        return 1
    return int(1100 / -math.log2(1.0 - a)) + 2


def ewm_recursive(prices: np.ndarray, span: float) -> np.ndarray:
    """The non-adjusted EMA of one ordered price array (NaN = unpriced)."""
    return pd.Series(prices, dtype="float64").ewm(span=span, adjust=False).mean().to_numpy()


def ewm_from_state(prices: np.ndarray, span: float, y_in: float | None, gap_in: int) -> np.ndarray:
    """Continue the EMA over ``prices`` from value ``y_in`` after ``gap_in`` unpriced rows."""
    if y_in is None or (isinstance(y_in, float) and math.isnan(y_in)):
        return ewm_recursive(prices, span)
    gap = min(int(gap_in), _gap_cap(alpha(span)))
    prefix = np.concatenate([[y_in], np.full(gap, np.nan)])
    full = ewm_recursive(np.concatenate([prefix, prices]), span)
    return full[len(prefix):]


def ewm_extend(prices: np.ndarray, span: float, y_in: float | None, gap_in: int) -> np.ndarray:
    """:func:`ewm_from_state` for a few rows, stepping pandas' own recurrence in scalars.

    Same arithmetic, operation by operation, as the non-adjusted EMA of pandas,
    so the values are identical; long segments go through pandas itself.
    """
    if y_in is None or len(prices) > 32:
        return ewm_from_state(prices, span, y_in, gap_in)
    alpha_ = 1.0 / (1.0 + (span - 1) / 2.0)
    factor = 1.0 - alpha_
    weighted, old_wt = float(y_in), 1.0
    for _ in range(min(int(gap_in), _gap_cap(alpha_))):
        old_wt *= factor
    out = np.empty(len(prices))
    for i, cur in enumerate(prices.tolist()):
        old_wt *= factor
        if cur == cur:
            if weighted != cur:
                weighted = old_wt * weighted + alpha_ * cur
                weighted /= old_wt + alpha_
            old_wt = 1.0
        out[i] = weighted
    return out


def _chunk_summary(prices: np.ndarray, spans: Mapping[str, float]) -> dict:
    n = len(prices)
    priced = np.flatnonzero(~np.isnan(prices))
    out: dict = {"n": n}
    if len(priced) == 0:
        out.update(lead=n, trail=n, has_price=False, x_first=None)
        for name in spans:
            out[f"A_{name}"] = None
            out[f"L_{name}"] = None
        return out
    first, last = int(priced[0]), int(priced[-1])
    out.update(lead=first, trail=n - 1 - last, has_price=True, x_first=float(prices[first]))
    rest_idx = priced[1:] - (first + 1)
    for name, span in spans.items():
        a = alpha(span)
        if len(rest_idx):
            gaps = np.diff(np.concatenate([[-1], rest_idx])) - 1
            d = np.power(1.0 - a, gaps + 1.0)
            kept = float(np.prod(d / (d + a)))
        else:
            kept = 1.0
        out[f"A_{name}"] = kept
        out[f"L_{name}"] = float(ewm_recursive(prices[first:], span)[-1])
    return out


def _step(y: float, gap: int, x: float, a: float) -> float:
    """One recursive update after ``gap`` unpriced rows, in the same arithmetic as pandas."""
    old_wt = 1.0
    for _ in range(min(gap, _gap_cap(a)) + 1):
        old_wt *= 1.0 - a
    if y == x:
        return y
    return (old_wt * y + a * x) / (old_wt + a)


def add_grouped_emas(
    df: DataFrame,
    spans: Mapping[str, float],
    group_col: str = "datetime_begin",
    order_cols: Sequence[str] = TAPE_ORDER,
    price_col: str = "price",
    state_source: DataFrame | None = None,
    any_split: bool = True,
) -> DataFrame:
    """Add one EMA column per ``{output column: span}`` to chunked rows (``_chunk``, ``_n_chunks``).

    ``state_source`` (default ``df``) holds the same trades; the chunk states
    are summarized from it, so ``df`` itself is read only once. With
    ``any_split=False`` (no delivery has several chunks) no states are needed.
    """
    require_columns(df, [group_col, *order_cols, price_col, CHUNK, N_CHUNKS], "grouped_ema")
    for span in spans.values():
        alpha(span)
    names = list(spans)
    order = list(order_cols)

    out_schema = T.StructType(df.schema.fields + [T.StructField(n, T.DoubleType()) for n in names])
    out_cols = [f.name for f in out_schema.fields]

    # Pass 1: summaries of the chunks of multi-chunk deliveries.
    summary_fields = [
        T.StructField(group_col, df.schema[group_col].dataType),
        T.StructField(CHUNK, T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("lead", T.LongType()),
        T.StructField("trail", T.LongType()),
        T.StructField("has_price", T.BooleanType()),
        T.StructField("x_first", T.DoubleType()),
    ] + [T.StructField(f"{p}_{n}", T.DoubleType()) for n in names for p in ("A", "L")]
    summary_schema = T.StructType(summary_fields)

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort", na_position="last")
        prices = pdf[price_col].to_numpy(dtype="float64", na_value=np.nan)
        row = _chunk_summary(prices, spans)
        row[group_col] = pdf[group_col].iloc[0]
        row[CHUNK] = int(pdf[CHUNK].iloc[0])
        return pd.DataFrame([row])[[f.name for f in summary_fields]]

    source = df if state_source is None else state_source
    multi = source.where(F.col(N_CHUNKS) > 1).select(*dict.fromkeys([group_col, CHUNK, *order, price_col]))
    summaries = multi.groupBy(group_col, CHUNK).applyInPandas(summarize, summary_schema)

    # Pass 2: the state entering each chunk, one small group per delivery.
    state_fields = [
        T.StructField(group_col, df.schema[group_col].dataType),
        T.StructField(CHUNK, T.IntegerType()),
        T.StructField("_gap_in", T.LongType()),
    ] + [T.StructField(f"_y_in_{n}", T.DoubleType()) for n in names]
    state_schema = T.StructType(state_fields)

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK)
        ys: dict[str, float | None] = {n: None for n in names}
        gap = 0
        out = []
        for r in pdf.to_dict("records"):
            out.append({group_col: r[group_col], CHUNK: int(r[CHUNK]), "_gap_in": gap, **{f"_y_in_{n}": ys[n] for n in names}})
            if not r["has_price"]:
                gap += int(r["n"])
                continue
            g = gap + int(r["lead"])
            for n in names:
                a = alpha(spans[n])
                y1 = r["x_first"] if ys[n] is None else _step(ys[n], g, r["x_first"], a)
                ys[n] = r[f"L_{n}"] + r[f"A_{n}"] * (y1 - r["x_first"])
            gap = int(r["trail"])
        return pd.DataFrame(out, columns=[f.name for f in state_fields])

    states = summaries.groupBy(group_col).applyInPandas(carry, state_schema)
    if not any_split:
        states = df.sparkSession.createDataFrame([], state_schema)

    # Pass 3: row values, one ordered scan over rows clustered by (delivery, chunk). Deliveries
    # that fit in one chunk enter with no state; the others join the state entering each chunk.
    state_cols = ["_gap_in", *(f"_y_in_{n}" for n in names)]
    if any_split:
        rows = df.join(states, [group_col, CHUNK], "left").select(*df.columns, *state_cols)
    else:
        rows = df.withColumns(
            {"_gap_in": F.lit(None).cast("long"), **{f"_y_in_{n}": F.lit(None).cast("double") for n in names}}
        )
    clustered = rows.repartition(group_col, CHUNK).sortWithinPartitions(
        group_col, CHUNK, *(F.col(c).asc_nulls_last() for c in order)
    )
    key_cols = [group_col, CHUNK]

    def scan(batches):
        carry_key, carry = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key_cols]
            starts = np.flatnonzero(
                np.concatenate([[True], (keys.iloc[1:].to_numpy() != keys.iloc[:-1].to_numpy()).any(axis=1)])
            )
            ends = np.append(starts[1:], len(pdf))
            prices = pdf[price_col].to_numpy(dtype="float64", na_value=np.nan)
            results = {n: np.empty(len(pdf)) for n in names}
            for lo, hi in zip(starts, ends):
                key = tuple(keys.iloc[lo])
                seg = prices[lo:hi]
                for n in names:
                    if lo == 0 and key == carry_key:
                        y_in, gap_in = carry[n]
                    else:
                        y = pdf[f"_y_in_{n}"].iloc[lo]
                        g = pdf["_gap_in"].iloc[lo]
                        y_in = None if pd.isna(y) else float(y)
                        gap_in = 0 if pd.isna(g) else int(g)
                    results[n][lo:hi] = ewm_from_state(seg, spans[n], y_in, gap_in)
            last_key = tuple(keys.iloc[-1])
            lo = starts[-1]
            tail = prices[lo:]
            carry_state = {}
            for n in names:
                vals = results[n][lo:]
                valid = np.flatnonzero(~np.isnan(tail))
                if len(valid):
                    carry_state[n] = (float(vals[-1]), len(tail) - 1 - int(valid[-1]))
                elif last_key == carry_key:
                    y_prev, g_prev = carry[n]
                    carry_state[n] = (y_prev, g_prev + len(tail))
                else:
                    y = pdf[f"_y_in_{n}"].iloc[lo]
                    g = pdf["_gap_in"].iloc[lo]
                    carry_state[n] = (None if pd.isna(y) else float(y), (0 if pd.isna(g) else int(g)) + len(tail))
            carry_key, carry = last_key, carry_state
            out = pdf.drop(columns=state_cols)
            for n in names:
                out[n] = results[n]
            yield out[out_cols]

    return clustered.mapInPandas(scan, out_schema)
