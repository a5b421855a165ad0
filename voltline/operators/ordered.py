"""Ordered scans within a group that stay balanced when one group is huge.

A delivery hour is the unit of every indicator, and one delivery can hold a
large share of all trades. A plain ``Window.partitionBy(delivery)`` would sort
that whole delivery in one task. Instead each group is cut into *chunks*:
contiguous runs of its order, sized from exact per-second row counts, so a
chunk holds roughly ``target_rows`` rows and a quiet delivery is one chunk.
Running totals are then computed in two levels: a running window inside each
chunk, plus the total of the earlier chunks, taken from a small table with one
row per chunk.

The chunk assignment is derived from counts, not from sampling, so every
branch of a plan that recomputes it gets the same chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
N_CHUNKS = "_n_chunks"
DEFAULT_TARGET_ROWS = 1_000_000

TAPE_ORDER = ("trade_exec_time", "trade_id", "price", "qt")
"""Trade order within a delivery: execution time, then trade id; price and quantity only
break ties between otherwise interchangeable copies, so every run picks the same order."""


def ascending(cols: Sequence[str]) -> list[Column]:
    """Ascending sort keys with NULLs last, the order used for scans and their checks alike."""
    return [F.col(c).asc_nulls_last() for c in cols]


def assign_chunks(
    df: DataFrame,
    group_col: str,
    time_col: str,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add ``_chunk`` (0, 1, ... in order within the group) and ``_n_chunks`` to every row.

    Chunk borders fall on whole seconds of ``time_col``; a group whose rows fit
    in ``target_rows`` is a single chunk 0. ``group_col`` must not be NULL.
    """
    if target_rows < 1:
        raise ValueError("target_rows must be positive")
    sec = F.date_trunc("second", F.col(time_col))
    counts = df.groupBy(group_col, sec.alias("_sec")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group_col).orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_k0", F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / F.lit(target_rows)))
    dense = Window.partitionBy(group_col).orderBy("_k0")
    whole = Window.partitionBy(group_col)
    chunk_map = counts.select(
        group_col,
        "_sec",
        (F.dense_rank().over(dense) - 1).cast("int").alias(CHUNK),
    ).withColumn(N_CHUNKS, F.max(CHUNK).over(whole) + 1)
    joined = df.withColumn("_sec", sec).join(chunk_map, [group_col, "_sec"], "inner")
    return joined.select(*df.columns, CHUNK, N_CHUNKS)


def chunk_running_totals(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    sums: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Inclusive running sums of ``sums`` within each group, in ``order_cols`` order.

    Returns the rows with one column per sum plus ``<name>_local`` (the
    in-chunk part), and the chunk table: per group and chunk, ``<name>_offset``
    (total of the earlier chunks) and ``<name>_total`` (this chunk's total).
    """
    in_chunk = (
        Window.partitionBy(group_col, CHUNK)
        .orderBy(*ascending(order_cols))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.withColumns({f"{n}_local": F.sum(e).over(in_chunk) for n, e in sums.items()})
    totals = df.groupBy(group_col, CHUNK).agg(*(F.sum(e).alias(f"{n}_total") for n, e in sums.items()))
    earlier = Window.partitionBy(group_col).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = totals.withColumns(
        {f"{n}_offset": F.coalesce(F.sum(f"{n}_total").over(earlier), F.lit(0)) for n in sums}
    )
    out = local.join(chunks, [group_col, CHUNK], "inner").withColumns(
        {n: F.col(f"{n}_local") + F.col(f"{n}_offset") for n in sums}
    )
    return out, chunks
