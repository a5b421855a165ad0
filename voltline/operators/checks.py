"""Early column checks, so that a missing input column fails with its name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(KeyError):
    """Raised when an operator's input lacks columns it needs."""


def require_columns(df: DataFrame, columns: Iterable[str], where: str) -> None:
    """Raise :class:`MissingColumnsError` listing every column of ``columns`` absent from ``df``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{where}: missing columns {missing}")
