"""Newest-revision selection over append-only, revisioned tables.

Both operators are a ranking window filtered to the first rank. Spark plans
this as a partial ``WindowGroupLimit`` before the shuffle, so each map task
forwards only its own newest rows per key; a key with millions of revisions
does not land whole in one task.

A missing insert time counts as newer than any time (``desc_nulls_first``),
the order the stored history has always been read in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.operators.checks import require_columns

INSERT_TIME = "row_insert_datetime"


def latest_with_ties(df: DataFrame, keys: Sequence[str], order_col: str = INSERT_TIME) -> DataFrame:
    """Every row at the newest ``order_col`` of its key; ties and exact duplicates all stay.

    NULL key parts group together (window partitioning is null-safe).
    """
    require_columns(df, [*keys, order_col], "latest_with_ties")
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_first())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_single(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = INSERT_TIME,
    tie_breakers: Sequence[Column] | None = None,
) -> DataFrame:
    """Exactly one newest row per key; ties on ``order_col`` go to the larger value (NULL last)."""
    require_columns(df, [*keys, order_col], "latest_single")
    if tie_breakers is None:
        tie_breakers = (F.col("fact_value").desc_nulls_last(),)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_first(), *tie_breakers)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
