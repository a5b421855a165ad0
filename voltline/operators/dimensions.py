"""Dimension lookups: swap warehouse labels (or EIC codes) for surrogate keys.

The members of all dimensions live in one small table (``member_sk``,
``dimension``, ``label``, ``eic_code``). Matching is exact. A label without a
member, or NULL, gives a NULL key and the row stays; a label held by ``k``
members gives ``k`` rows (plain left joins, no member is ever created).

The member table is broadcast only after its row count is checked against
``max_broadcast_rows``; a larger table falls back to shuffled joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline import schemas
from voltline.operators.checks import require_columns

MAX_BROADCAST_MEMBERS = 1_000_000

SIGNAL_DIMENSIONS: dict[str, tuple[str, str]] = {
    f"dim_{d}_sk": (d, "label") for d in schemas.DIMENSIONS
}
"""Label columns of a signal fact and the (dimension, member column) each matches."""

FLOW_DIMENSIONS: dict[str, tuple[str, str]] = {
    "dim_power_price_area_sk_from": ("power_price_area", "eic_code"),
    "dim_power_price_area_sk_to": ("power_price_area", "eic_code"),
    "dim_data_provider_sk": ("data_provider", "label"),
    "dim_granularity_sk": ("granularity", "label"),
}
"""Flow forecasts match areas by EIC code (origin and destination roles) and the rest by label."""


def _maybe_broadcast(members: DataFrame, max_rows: int) -> DataFrame:
    # One count of a small table; beyond the bound the joins shuffle instead.
    return F.broadcast(members) if members.count() <= max_rows else members


def resolve_keys(
    df: DataFrame,
    members: DataFrame,
    columns: Mapping[str, tuple[str, str]] = SIGNAL_DIMENSIONS,
    max_broadcast_rows: int = MAX_BROADCAST_MEMBERS,
) -> DataFrame:
    """Replace each text column of ``columns`` by the ``member_sk`` of its matching members."""
    require_columns(df, columns.keys(), "resolve_keys")
    require_columns(members, ["member_sk", "dimension", "label", "eic_code"], "resolve_keys members")
    members = _maybe_broadcast(members.select("member_sk", "dimension", "label", "eic_code"), max_broadcast_rows)
    out = df
    for i, (col, (dimension, match_col)) in enumerate(columns.items()):
        lookup = members.where(F.col("dimension") == F.lit(dimension)).select(
            F.col(match_col).alias(f"_m{i}"), F.col("member_sk").alias(f"_sk{i}")
        )
        out = out.join(lookup, out[col] == lookup[f"_m{i}"], "left")
    return out.select(
        *(
            F.col(f"_sk{list(columns).index(c)}").alias(c) if c in columns else F.col(c)
            for c in df.columns
        )
    )
