"""Operators on quarter-hour and hourly series: selection, roll-ups and gap filling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.operators.checks import require_columns


def filter_series(df: DataFrame, equalities: Mapping[str, object]) -> DataFrame:
    """Keep rows whose columns equal the given values, all ANDed and compared exactly."""
    require_columns(df, equalities.keys(), "filter_series")
    cond = F.lit(True)
    for name, value in equalities.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def hourly_average(
    df: DataFrame,
    time_col: str,
    values: Mapping[str, Column],
    keys: Sequence[str] = (),
    out_time: str = "datetime_begin",
) -> DataFrame:
    """Unweighted mean per UTC hour (and ``keys``); each mean skips its own NULLs.

    Hours without rows give no output row. Partial aggregation runs before the
    shuffle, so a busy hour costs one partial row per map task.
    """
    require_columns(df, [time_col, *keys], "hourly_average")
    return df.groupBy(*keys, F.date_trunc("hour", F.col(time_col)).alias(out_time)).agg(
        *(F.avg(expr).alias(name) for name, expr in values.items())
    )


def tagged_union(frames: Mapping[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Stack frames by column name, tagging each row with its frame's name; duplicates stay."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def forward_fill(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block_unit: str = "day",
) -> DataFrame:
    """Carry the last non-NULL ``value_col`` forward in ``order_col`` order, with no age limit.

    Leading NULLs stay NULL. ``partition_cols`` must not hold NULLs. The fill
    runs in two levels so that no single task holds a whole series: a running
    ``last`` inside each ``block_unit`` block of the timestamp ``order_col``,
    plus the last value of earlier blocks, found by a running window over the
    much smaller table with one row per block.
    """
    require_columns(df, [*partition_cols, order_col, value_col], "forward_fill")
    framed = df.withColumn("_block", F.date_trunc(block_unit, F.col(order_col)))
    in_block = (
        Window.partitionBy(*partition_cols, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    framed = framed.withColumn("_local", F.last(value_col, ignorenulls=True).over(in_block))

    blocks = framed.groupBy(*partition_cols, "_block").agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col(order_col))).alias("_block_last")
    )
    earlier = Window.partitionBy(*partition_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(
        *partition_cols, "_block", F.last("_block_last", ignorenulls=True).over(earlier).alias("_carry")
    )
    return framed.join(carry, [*partition_cols, "_block"], "inner").select(
        *df.columns, F.coalesce(F.col("_local"), F.col("_carry")).alias(out_col)
    )
