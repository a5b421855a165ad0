"""Caller-supplied SQL over the market tables, with the lookback bound as a parameter.

The tables are registered as temporary views under their own names, and the
lookback is passed as a named parameter (``:lookback_hours``), never pasted
into the text, so a caller's value cannot change the statement.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from voltline.sources.tables import Tables

MARKET_TABLES = ("trades", "contracts", "day_ahead", "load_forecast", "load_actual")

TAPE_COUNT_SQL = """
SELECT c.dlvrystart AS datetime_begin, count(*) AS trades, CAST(sum(t.qty) AS DOUBLE) / 1000 AS volume_mw
FROM trades t JOIN contracts c ON t.contract_id = c.contract_id
WHERE c.prod = 'XBID_Hour_Power'
  AND c.dlvrystart >= TIMESTAMP '2025-01-01 00:00:00' - make_dt_interval(0, :lookback_hours, 0, 0)
GROUP BY c.dlvrystart
"""
"""Example: trades and volume per hourly delivery within the lookback."""


def register_market_views(spark: SparkSession, base: str, names=MARKET_TABLES) -> None:
    t = Tables(spark, base)
    for name in names:
        getattr(t, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, lookback_hours: int, extra_args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``sql`` with ``:lookback_hours`` (and any ``extra_args``) bound as parameters."""
    if not isinstance(lookback_hours, int) or lookback_hours < 0:
        raise ValueError("lookback_hours must be a non-negative integer")
    return spark.sql(sql, args={"lookback_hours": lookback_hours, **(extra_args or {})})
