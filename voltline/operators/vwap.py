"""Volume-window VWAP: the price of the last ``W`` MW traded in a delivery, at every trade.

Within a delivery, in execution order, walk back from the current trade taking
``min(quantity, remaining)`` of each trade until ``W`` MW are taken. The result
is NULL until ``W`` MW exist, NULL when a trade that gives volume has no price,
and NULL until ``W`` MW lie after a trade with a NULL or negative quantity
(such a trade cannot be passed). Zero-quantity trades give nothing.

Spark formulation, no Python: quantities become integers in thousandths of a
MW, ``c`` is the running volume (two-level, see :mod:`ordered`), and the trades
that overlap the last ``W`` units are exactly the rows with ``c`` in
``[c_i - W + 1, c_i]``, a ``rangeBetween`` frame on ``c``. Only the oldest
trade of the frame is partly taken, so::

    vwap = (sum(p*q) - (sum(q) - W) * p_oldest) / W

Prices become integers too, in hundredths of a EUR/MWh, and the only division comes
last. Equal averages of two windows are therefore equal numbers, however the trades are cut.

Frames are evaluated per chunk; the few trades of earlier chunks that a chunk's
frames can reach (the last ``W`` MW before it) are copied into it first, so no
frame ever needs a whole delivery in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.operators.checks import require_columns
from voltline.operators.ordered import CHUNK, N_CHUNKS, TAPE_ORDER, ascending, chunk_running_totals

UNITS_PER_MW = 1000
PRICE_UNITS = 100


def window_units(window_mw: float) -> int:
    """The window in thousandths of a MW; rejects non-positive or finer-than-resolution windows."""
    if window_mw is None or not window_mw > 0:
        raise ValueError(f"window must be positive, got {window_mw}")
    units = round(window_mw * UNITS_PER_MW)
    if abs(units - window_mw * UNITS_PER_MW) > 1e-6 or units < 1:
        raise ValueError(f"window {window_mw} MW is finer than the 0.001 MW quantity resolution")
    return int(units)


def _frame_columns(units: Mapping[str, int], group_cols: Sequence[str], price_col: str) -> dict:
    positive = F.col("_q") > 0
    price = F.round(F.col(price_col) * PRICE_UNITS).cast("long")
    out = {}
    for name, w in units.items():
        frame = Window.partitionBy(*group_cols).orderBy("_c").rangeBetween(-(w - 1), 0)
        s_pq = F.sum(F.when(positive, price * F.col("_q"))).over(frame)
        s_q = F.sum("_q").over(frame)
        n_null = F.sum(F.when(positive & F.col(price_col).isNull(), 1).otherwise(0)).over(frame)
        oldest = F.min(
            F.when(positive, F.struct((F.col("_c") - F.col("_q")).alias("s"), price.alias("p")))
        ).over(frame)
        out[name] = F.when(
            (F.col("_c") - F.col("_c_bar") >= w) & (n_null == 0),
            (s_pq - (s_q - F.lit(w)) * oldest["p"]) / F.lit(float(w * PRICE_UNITS)),
        )
    return out


def _quantities(df: DataFrame, qty_col: str) -> DataFrame:
    qt = F.col(qty_col)
    return df.withColumns(
        {
            "_q": F.when(qt > 0, F.round(qt * UNITS_PER_MW).cast("long")).otherwise(F.lit(0)),
            "_bar": qt.isNull() | (qt < 0),
        }
    )


def _single_chunk(df, units, group_col, order_cols, price_col, qty_col) -> DataFrame:
    """Deliveries that are one chunk: one shuffle by delivery, running volume, then range frames."""
    running = (
        Window.partitionBy(group_col)
        .orderBy(*ascending(order_cols))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = _quantities(df, qty_col).withColumn("_c", F.sum("_q").over(running))
    rows = rows.withColumn("_c_bar", F.coalesce(F.max(F.when(F.col("_bar"), F.col("_c"))).over(running), F.lit(0)))
    return rows.withColumns(_frame_columns(units, [group_col], price_col)).select(*df.columns, *units.keys())


def add_volume_window_vwaps(
    df: DataFrame,
    windows: Mapping[str, float],
    group_col: str = "datetime_begin",
    order_cols: Sequence[str] = TAPE_ORDER,
    price_col: str = "price",
    qty_col: str = "qt",
    any_split: bool = True,
) -> DataFrame:
    """Add one VWAP column per ``{output column: window in MW}`` to chunked rows.

    ``df`` must carry ``_chunk`` and ``_n_chunks`` from :func:`ordered.assign_chunks`.
    Deliveries that fit in one chunk take a single shuffle; split deliveries
    take the two-level path below; ``any_split=False`` states that there are
    none, which leaves that path out of the plan.
    """
    require_columns(df, [group_col, *order_cols, price_col, qty_col, CHUNK, N_CHUNKS], "volume_window_vwap")
    units = {name: window_units(w) for name, w in windows.items()}
    one = _single_chunk(df.where(F.col(N_CHUNKS) == 1), units, group_col, order_cols, price_col, qty_col)
    if not any_split:
        return one
    many = _split_chunks(df.where(F.col(N_CHUNKS) > 1), windows, group_col, order_cols, price_col, qty_col)
    return one.unionByName(many)


def _split_chunks(
    df: DataFrame,
    windows: Mapping[str, float],
    group_col: str = "datetime_begin",
    order_cols: Sequence[str] = TAPE_ORDER,
    price_col: str = "price",
    qty_col: str = "qt",
) -> DataFrame:
    """Two-level VWAP for deliveries split into several chunks (see the module notes)."""
    units = {name: window_units(w) for name, w in windows.items()}
    reach = max(units.values())
    cols = df.columns

    qt = F.col(qty_col)
    rows = df.withColumns(
        {
            "_q": F.when(qt > 0, F.round(qt * UNITS_PER_MW).cast("long")).otherwise(F.lit(0)),
            "_bar": qt.isNull() | (qt < 0),
        }
    )
    # Running volume c; the volume at the last barrier at or before the row (0 if none).
    rows, chunks = chunk_running_totals(
        rows,
        group_col,
        order_cols,
        {"_c": F.col("_q")},
    )
    in_chunk = (
        Window.partitionBy(group_col, CHUNK)
        .orderBy(*ascending(order_cols))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.withColumn("_bar_local", F.max(F.when(F.col("_bar"), F.col("_c"))).over(in_chunk))
    bar_chunks = rows.groupBy(group_col, CHUNK).agg(F.max(F.when(F.col("_bar"), F.col("_c"))).alias("_bar_max"))
    earlier = Window.partitionBy(group_col).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    bar_chunks = bar_chunks.select(group_col, CHUNK, F.max("_bar_max").over(earlier).alias("_bar_prior"))
    rows = rows.join(bar_chunks, [group_col, CHUNK], "inner").withColumn(
        "_c_bar", F.greatest(F.coalesce("_bar_local", F.lit(0)), F.coalesce("_bar_prior", F.lit(0)))
    )

    # Which later chunks can reach back into each chunk: those starting within `reach` units after its end.
    chunk_tbl = chunks.select(
        group_col,
        CHUNK,
        F.col("_c_offset").alias("_start"),
        (F.col("_c_offset") + F.col("_c_total")).alias("_end"),
    )
    by_start = Window.partitionBy(group_col).orderBy("_start").rangeBetween(0, reach - 1)
    by_chunk = Window.partitionBy(group_col).orderBy(CHUNK)
    chunk_tbl = chunk_tbl.withColumn("_reach_to", F.max(CHUNK).over(by_start))
    chunk_tbl = chunk_tbl.withColumn("_last_target", F.lead("_reach_to", 1).over(by_chunk))
    pairs = chunk_tbl.where(F.col("_last_target").isNotNull()).select(
        group_col,
        F.col(CHUNK).alias("_src"),
        F.explode(F.sequence(F.col(CHUNK) + 1, F.col("_last_target"))).alias("_dst"),
    )
    starts = chunk_tbl.select(group_col, F.col(CHUNK).alias("_dst"), F.col("_start").alias("_dst_start"))
    pairs = pairs.join(starts, [group_col, "_dst"], "inner")
    tails = (
        rows.where(F.col("_q") > 0)
        .select(group_col, F.col(CHUNK).alias("_src"), "_c", "_q", F.col(price_col))
        .join(pairs, [group_col, "_src"], "inner")
        .where(F.col("_c") >= F.col("_dst_start") - F.lit(reach) + 1)
        .select(group_col, F.col("_dst").alias(CHUNK), "_c", "_q", price_col, F.lit(False).alias("_own"))
    )
    framed = rows.withColumn("_own", F.lit(True)).unionByName(tails, allowMissingColumns=True)

    out_cols = _frame_columns(units, [group_col, CHUNK], price_col)
    return framed.withColumns(out_cols).where(F.col("_own")).select(*cols, *units.keys())
