"""Market inputs of the signal: the trade tape, hourly spot prices and the load forecast delta.

Each function maps typed input DataFrames to a DataFrame; nothing runs until
the caller acts. Filters are written on the input columns so that they reach
the Parquet scans, and every aggregation is partial before its shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline import schemas
from voltline.functions import load as load_fn
from voltline.functions import time as tfn
from voltline.operators.checks import require_columns
from voltline.operators.revisions import latest_single, latest_with_ties
from voltline.operators.series import filter_series, forward_fill, hourly_average, tagged_union

HOURLY_PRODUCT = "XBID_Hour_Power"

SPOT_SERIES: Mapping[str, object] = {
    "auction": "DA",
    "granularity": "15_MIN",
    "power_price_area": "HU",
    "trading_venue": "EPEX",
    "value_unit": "EUR/MWh",
    "value_type": "price",
    "data_provider": "ENTSOE",
    "own_trade": False,
}
"""The day-ahead series the signal compares against: HU quarter-hour DA auction prices."""

LOAD_SERIES: Mapping[str, object] = {
    "power_grid": "MAVIR",
    "data_provider": "MAVIR",
    "value_type": "LOAD_NET",
}
"""The grid load series the signal's gate reads: MAVIR net load."""


def executed_since(trades: DataFrame, as_of, total_hours: float) -> DataFrame:
    """Trades that can lie in the lead window of a delivery within the lookback.

    The lead window opens 4 h before delivery, so this drops no tape row; as a bound with a literal
    it reaches the scan, which the join's own condition cannot.
    """
    return trades.where(F.col("trade_exec_time") >= tfn.lookback_cutoff(as_of, total_hours) - tfn.duration_hours(4))


def trade_tape(
    trades: DataFrame,
    contracts: DataFrame,
    as_of=tfn.DEFAULT_AS_OF,
    total_hours: float = tfn.DEFAULT_TOTAL_HOURS,
    products: Sequence[str] | None = (HOURLY_PRODUCT,),
) -> DataFrame:
    """Trades executed 4 h to 2 h before their contract's delivery, in EUR/MWh and MW.

    Trades of unlisted contracts are dropped; ``products=None`` keeps every
    product. Deliveries start no earlier than ``as_of - total_hours``. Repeated
    rows stay rows.
    """
    require_columns(trades, ["trade_id", "contract_id", "trade_exec_time", "px", "qty"], "trade_tape")
    require_columns(contracts, ["contract_id", "dlvrystart", "prod"], "trade_tape")
    listed = contracts.where(F.col("dlvrystart") >= tfn.lookback_cutoff(as_of, total_hours))
    if products is not None:
        listed = listed.where(F.col("prod").isin(list(products)))
    listed = listed.select("contract_id", F.col("dlvrystart").alias("datetime_begin"), "prod")
    joined = executed_since(trades, as_of, total_hours).select("trade_id", "contract_id", "trade_exec_time", "px", "qty").join(
        listed, "contract_id", "inner"
    )
    return joined.where(tfn.in_lead_window(F.col("trade_exec_time"), F.col("datetime_begin"))).select(
        "trade_id",
        "datetime_begin",
        "trade_exec_time",
        "prod",
        (F.col("px") / F.lit(100.0)).alias("price"),
        (F.col("qty") / F.lit(1000.0)).alias("qt"),
    )


def exact_quantity(column: str) -> Column:
    """MW as a decimal, so that quantities which cancel out sum to exactly 0."""
    return F.col(column).cast("decimal(28,6)")


def weighted_average_price(tape: DataFrame) -> DataFrame:
    """One quantity-weighted price per delivery.

    ``sum(price * qt) / sum(qt)``, each sum skipping its own NULLs, so a trade
    with a quantity but no price weighs in the denominator only; no priced
    volume gives 0 and zero total quantity gives NULL.
    """
    require_columns(tape, ["datetime_begin", "price", "qt"], "weighted_average_price")
    return (
        tape.where(F.col("datetime_begin").isNotNull())
        .groupBy("datetime_begin")
        .agg(
            F.coalesce(F.sum(F.col("price") * F.col("qt")), F.lit(0.0)).alias("_s"),
            F.sum(exact_quantity("qt")).cast("double").alias("_q"),
        )
        .select("datetime_begin", F.try_divide(F.col("_s"), F.col("_q")).alias("wap"))
    )


def _since(df: DataFrame, as_of, total_hours: float, zone: str) -> DataFrame:
    return df.where(F.col("datetime_begin") >= tfn.local_lookback_cutoff(as_of, total_hours, zone))


def hourly_spot(
    day_ahead: DataFrame,
    as_of=tfn.DEFAULT_AS_OF,
    total_hours: float = tfn.DEFAULT_TOTAL_HOURS,
    zone: str = tfn.DEFAULT_ZONE,
    series: Mapping[str, object] = SPOT_SERIES,
) -> DataFrame:
    """Hourly mean of the newest quarter-hour prices of one day-ahead series.

    Every row at a slot's newest publication counts (ties and duplicates
    included); a missing publication time counts as newest.
    """
    require_columns(day_ahead, ["datetime_begin", "fact_value", "row_insert_datetime"], "hourly_spot")
    rows = _since(filter_series(day_ahead, series), as_of, total_hours, zone)
    newest = latest_with_ties(rows.select("datetime_begin", "fact_value", "row_insert_datetime"), ["datetime_begin"])
    return hourly_average(newest, "datetime_begin", {"spot": F.col("fact_value")})


def hourly_spot_by_area(
    day_ahead: DataFrame,
    as_of=tfn.DEFAULT_AS_OF,
    total_hours: float = tfn.DEFAULT_TOTAL_HOURS,
    zone: str = tfn.DEFAULT_ZONE,
) -> DataFrame:
    """:func:`hourly_spot` for every published day-ahead series at once."""
    keys = list(schemas.DAY_AHEAD_SERIES)
    rows = _since(day_ahead, as_of, total_hours, zone)
    newest = latest_with_ties(rows, [*keys, "datetime_begin"])
    return hourly_average(newest, "datetime_begin", {"avg_value": F.col("fact_value")}, keys=keys).select(
        *keys, "datetime_begin", "avg_value"
    )


def latest_day_ahead(day_ahead: DataFrame) -> DataFrame:
    """The current publication: every newest row per series and slot, ties and duplicates kept."""
    return latest_with_ties(day_ahead, [*schemas.DAY_AHEAD_SERIES, "datetime_begin"])


def newest_load_rows(load: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exactly one newest row per series and quarter hour; ties go to the larger value."""
    return latest_single(load, [*keys, "datetime_begin"])


def latest_load_revisions(load_forecast: DataFrame, load_actual: DataFrame) -> DataFrame:
    """One newest revision per source (forecast or actual), series and quarter hour."""
    both = tagged_union({"forecast": load_forecast, "actual": load_actual})
    keys = ["source", *schemas.LOAD_SERIES]
    return newest_load_rows(both, keys).select(*keys, "datetime_begin", "fact_value", "row_insert_datetime")


def load_delta_from_newest(forecast: DataFrame, actual: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Hourly forecast error and its projection, from newest quarter-hour rows of both sides.

    Per hour with a row on either side: the mean forecast and mean actual,
    ``pct_delta`` between them, ``pct_delta_filled`` (the latest known
    ``pct_delta`` at or before the hour, per series), and the forecast
    corrected by it. An hour that has its own error reduces to
    ``forecast - actual``: a backtest over history sees actuals a live run at
    that hour would not have had (use :func:`point_in_time_load_delta` to avoid that).
    """
    keys = list(keys)
    both = tagged_union(
        {
            "forecast": forecast.select(*keys, "datetime_begin", "fact_value"),
            "actual": actual.select(*keys, "datetime_begin", "fact_value"),
        }
    )
    hourly = hourly_average(
        both,
        "datetime_begin",
        {
            "actual": F.when(F.col("source") == "actual", F.col("fact_value")),
            "forecast": F.when(F.col("source") == "forecast", F.col("fact_value")),
        },
        keys=keys,
    ).withColumn("pct_delta", load_fn.percent_error(F.col("forecast"), F.col("actual")))
    filled = forward_fill(hourly, keys, "datetime_begin", "pct_delta", "pct_delta_filled")
    est = load_fn.estimated_actual(F.col("forecast"), F.col("pct_delta_filled"))
    return filled.select(
        *keys,
        "datetime_begin",
        "actual",
        "forecast",
        "pct_delta",
        "pct_delta_filled",
        est.alias("estimated_actual"),
        load_fn.forecasted_delta(F.col("forecast"), est).alias("forecasted_delta"),
    )


def load_forecast_delta(
    load_forecast: DataFrame,
    load_actual: DataFrame,
    as_of=tfn.DEFAULT_AS_OF,
    total_hours: float = tfn.DEFAULT_TOTAL_HOURS,
    zone: str = tfn.DEFAULT_ZONE,
    series: Mapping[str, object] = LOAD_SERIES,
) -> DataFrame:
    """Hourly load forecast, actual and the last known error projected onto hours without an actual."""
    for df in (load_forecast, load_actual):
        require_columns(df, ["datetime_begin", "fact_value", "row_insert_datetime", *series], "load_forecast_delta")
    sides = [newest_load_rows(_since(filter_series(df, series), as_of, total_hours, zone)) for df in (load_forecast, load_actual)]
    return load_delta_from_newest(*sides)


def load_delta_by_grid(
    load_forecast: DataFrame,
    load_actual: DataFrame,
    as_of=tfn.DEFAULT_AS_OF,
    total_hours: float = tfn.DEFAULT_TOTAL_HOURS,
    zone: str = tfn.DEFAULT_ZONE,
) -> DataFrame:
    """:func:`load_forecast_delta` for every (grid, provider, load type) series, each on its own."""
    keys = list(schemas.LOAD_SERIES)
    sides = [newest_load_rows(_since(df, as_of, total_hours, zone), keys) for df in (load_forecast, load_actual)]
    return load_delta_from_newest(*sides, keys=keys)


def point_in_time_load_delta(
    load_forecast: DataFrame,
    load_actual: DataFrame,
    knowledge_time,
    as_of=tfn.DEFAULT_AS_OF,
    total_hours: float = tfn.DEFAULT_TOTAL_HOURS,
    zone: str = tfn.DEFAULT_ZONE,
) -> DataFrame:
    """:func:`load_forecast_delta` from only the rows published at or before ``knowledge_time``.

    Rows without a publication time always count as known.
    """
    known = F.col("row_insert_datetime").isNull() | (F.col("row_insert_datetime") <= tfn.instant(knowledge_time))
    return load_forecast_delta(load_forecast.where(known), load_actual.where(known), as_of, total_hours, zone)


def quarter_hour_load_pairs(
    load_forecast: DataFrame,
    load_actual: DataFrame,
    as_of=tfn.DEFAULT_AS_OF,
    total_hours: float = tfn.DEFAULT_TOTAL_HOURS,
    zone: str = tfn.DEFAULT_ZONE,
    series: Mapping[str, object] = LOAD_SERIES,
) -> DataFrame:
    """Newest forecast and newest actual side by side for each quarter hour; nothing averaged."""
    sides = {
        name: newest_load_rows(_since(filter_series(df, series), as_of, total_hours, zone)).select(
            "datetime_begin", "fact_value"
        )
        for name, df in (("forecast", load_forecast), ("actual", load_actual))
    }
    both = tagged_union(sides)
    return both.groupBy("datetime_begin").agg(
        F.max(F.when(F.col("source") == "actual", F.col("fact_value"))).alias("actual"),
        F.max(F.when(F.col("source") == "forecast", F.col("fact_value"))).alias("forecast"),
    )


def tracking_horizon(trades: DataFrame) -> DataFrame:
    """For each arriving trade, the delivery a live run started then would track and its deadline."""
    require_columns(trades, ["trade_id", "received_at"], "tracking_horizon")
    now = F.col("received_at")
    return trades.select(
        "trade_id",
        "received_at",
        tfn.tracking_target(now).alias("target_delivery"),
        tfn.tracking_deadline(now).alias("deadline"),
    )


def tape_bars(tape: DataFrame, bucket: str = "15 minutes") -> DataFrame:
    """Per delivery and execution-time bucket: trades, volume, VWAP and first, last, low and high price.

    The VWAP uses rows with both a price and a quantity; first and last follow
    execution order (then trade id, then price) among priced trades. Every
    measure is a partial aggregate, so a busy delivery costs one partial row
    per map task and bucket.
    """
    require_columns(tape, ["datetime_begin", "trade_exec_time", "trade_id", "price", "qt"], "tape_bars")
    priced = F.col("price").isNotNull()
    order = F.when(priced, F.struct("trade_exec_time", "trade_id", "price"))
    both = priced & F.col("qt").isNotNull()
    return (
        tape.groupBy("datetime_begin", F.window("trade_exec_time", bucket).start.alias("bucket_start"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("qt").alias("volume_mw"),
            F.try_divide(F.sum(F.when(both, F.col("price") * F.col("qt"))), F.sum(F.when(both, exact_quantity("qt"))).cast("double")).alias("vwap"),
            F.min_by("price", order).alias("first_price"),
            F.max_by("price", order).alias("last_price"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
