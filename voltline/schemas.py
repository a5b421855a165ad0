"""Declared schemas of the market and warehouse tables.

Every reader applies one of these instead of trusting whatever a file or a
database reports, so that a renamed or retyped column fails early and loudly.
All timestamps are UTC instants (``TimestampType`` with the session zone pinned
to UTC).
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DIMENSIONS = (
    "data_provider",
    "power_price_area",
    "granularity",
    "strategy",
    "product_type",
    "signal_type",
    "direction",
)
"""The seven dimensions of a signal fact, in their column order."""

SIGNAL_KEY_COLUMNS = tuple(f"dim_{d}_sk" for d in DIMENSIONS)

FLOW_KEY_COLUMNS = (
    "dim_power_price_area_sk_from",
    "dim_power_price_area_sk_to",
    "dim_data_provider_sk",
    "dim_granularity_sk",
)

DECIMAL_FACT = T.DecimalType(38, 10)

TRADES = _struct(
    ("trade_id", _L),
    ("contract_id", _L),
    ("trade_exec_time", _TS),
    ("px", _L),
    ("qty", _L),
    ("received_at", _TS),
)

CONTRACTS = _struct(
    ("contract_id", _L),
    ("dlvrystart", _TS),
    ("dlvryend", _TS),
    ("prod", _S),
)

TAPE_TEXT = _struct(
    ("line_id", _L),
    ("file_name", _S),
    ("datetime_begin", _S),
    ("trade_exec_time", _S),
    ("prod", _S),
    ("price", _S),
    ("qt", _S),
)

DAY_AHEAD = _struct(
    ("datetime_begin", _TS),
    ("fact_value", _D),
    ("row_insert_datetime", _TS),
    ("auction", _S),
    ("granularity", _S),
    ("power_price_area", _S),
    ("trading_venue", _S),
    ("value_unit", _S),
    ("value_type", _S),
    ("data_provider", _S),
    ("own_trade", T.BooleanType()),
)

DAY_AHEAD_SERIES = (
    "auction",
    "granularity",
    "power_price_area",
    "trading_venue",
    "value_unit",
    "value_type",
    "data_provider",
    "own_trade",
)

LOAD = _struct(
    ("datetime_begin", _TS),
    ("fact_value", _D),
    ("row_insert_datetime", _TS),
    ("power_grid", _S),
    ("data_provider", _S),
    ("value_type", _S),
)

LOAD_SERIES = ("power_grid", "data_provider", "value_type")

DIMENSION_MEMBERS = _struct(
    ("member_sk", _L),
    ("dimension", _S),
    ("label", _S),
    ("eic_code", _S),
)

FACT_SIGNAL = _struct(
    ("datetime_begin", _TS),
    ("value_type", _S),
    ("fact_value", DECIMAL_FACT),
    *((c, _L) for c in SIGNAL_KEY_COLUMNS),
    ("row_insert_datetime", _TS),
    ("row_update_datetime", _TS),
)

SIGNAL_BATCH = _struct(
    ("batch_id", _L),
    ("datetime_begin", _TS),
    ("value_type", _S),
    ("fact_value", _D),
    *((c, _S) for c in SIGNAL_KEY_COLUMNS),
)

FACT_POWER_FLOW_FORECAST = _struct(
    ("datetime_begin", _TS),
    ("datetime_forecast", _TS),
    ("fact_value", T.FloatType()),
    *((c, _L) for c in FLOW_KEY_COLUMNS),
    ("row_insert_datetime", _TS),
    ("row_update_datetime", _TS),
)

FLOW_FORECAST_BATCH = _struct(
    ("batch_id", _L),
    ("datetime_begin", _TS),
    ("datetime_forecast", _TS),
    ("fact_value", _D),
    *((c, _S) for c in FLOW_KEY_COLUMNS),
)

TABLES: dict[str, T.StructType] = {
    "trades": TRADES,
    "contracts": CONTRACTS,
    "tape_text": TAPE_TEXT,
    "day_ahead": DAY_AHEAD,
    "load_forecast": LOAD,
    "load_actual": LOAD,
    "dimension_members": DIMENSION_MEMBERS,
    "fact_signal": FACT_SIGNAL,
    "signal_batch": SIGNAL_BATCH,
    "fact_power_flow_forecast": FACT_POWER_FLOW_FORECAST,
    "flow_forecast_batch": FLOW_FORECAST_BATCH,
}

# Output schemas shared by several jobs.

TAPE = _struct(
    ("trade_id", _L),
    ("datetime_begin", _TS),
    ("trade_exec_time", _TS),
    ("prod", _S),
    ("price", _D),
    ("qt", _D),
)

SIGNAL_FLAGS = T.StructType(
    TAPE.fields
    + _struct(
        ("ivwap_5mw", _D),
        ("ivwap_20mw", _D),
        ("ema_short", _D),
        ("ema_long", _D),
        ("spot", _D),
        ("signal", T.BooleanType()),
    ).fields
)

LOAD_DELTA = _struct(
    ("datetime_begin", _TS),
    ("actual", _D),
    ("forecast", _D),
    ("pct_delta", _D),
    ("pct_delta_filled", _D),
    ("estimated_actual", _D),
    ("forecasted_delta", _D),
)

SIGNALS = T.StructType(SIGNAL_FLAGS.fields + LOAD_DELTA.fields[1:])

SIGNAL_FACTS = _struct(
    ("datetime_begin", _TS),
    ("value_type", _S),
    ("fact_value", _D),
    *((c, _S) for c in SIGNAL_KEY_COLUMNS),
)

RESOLVED_SIGNAL_ROWS = _struct(
    ("batch_id", _L),
    ("datetime_begin", _TS),
    ("value_type", _S),
    ("fact_value", DECIMAL_FACT),
    *((c, _L) for c in SIGNAL_KEY_COLUMNS),
)
