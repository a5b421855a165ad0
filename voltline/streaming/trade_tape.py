"""Continuous lead-window tape: the arriving trade feed joined to the fixed contract catalogue.

A stream-static join followed by filters, written to a Parquet file sink. The
sink's own commit log and the query checkpoint make the output exactly-once:
a restart neither loses nor repeats rows, and no row is dropped for lateness
(there is no watermark, because nothing is aggregated).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltline.functions import time as tfn
from voltline.plans import market


def tape_stream(trades: DataFrame, contracts: DataFrame, as_of=tfn.DEFAULT_AS_OF, total_hours: float = tfn.DEFAULT_TOTAL_HOURS) -> DataFrame:
    """The streaming tape, with ``received_at`` kept; ``contracts`` is a static DataFrame."""
    listed = (
        contracts.where(F.col("prod") == market.HOURLY_PRODUCT)
        .where(F.col("dlvrystart") >= tfn.lookback_cutoff(as_of, total_hours))
        .select("contract_id", F.col("dlvrystart").alias("datetime_begin"), "prod")
    )
    return (
        trades.join(listed, "contract_id", "inner")
        .where(tfn.in_lead_window(F.col("trade_exec_time"), F.col("datetime_begin")))
        .select(
            "trade_id",
            "datetime_begin",
            "trade_exec_time",
            "prod",
            (F.col("px") / F.lit(100.0)).alias("price"),
            (F.col("qty") / F.lit(1000.0)).alias("qt"),
            "received_at",
        )
    )


def start_tape_stream(
    trades: DataFrame,
    contracts: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending the tape to Parquet at ``out_path``; ``trigger`` defaults to ``availableNow``."""
    writer = (
        tape_stream(trades, contracts)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
