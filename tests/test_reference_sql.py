"""Each read-only job against its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from voltline import jobs, schemas
from voltline.plans import market_sql, signals_sql, warehouse_sql
from voltline.sources import text_sql

CASES = {
    "trade_tape": market_sql.TRADE_TAPE_SQL,
    "trade_tape_all_products": market_sql.TAPE_ALL_PRODUCTS_SQL,
    "weighted_average_price": market_sql.WEIGHTED_AVERAGE_PRICE_SQL,
    "hourly_spot": market_sql.HOURLY_SPOT_SQL,
    "hourly_spot_by_area": market_sql.HOURLY_SPOT_BY_AREA_SQL,
    "latest_day_ahead": market_sql.LATEST_DAY_AHEAD_SQL,
    "load_forecast_delta": market_sql.LOAD_FORECAST_DELTA_SQL,
    "load_delta_by_grid": market_sql.LOAD_DELTA_BY_GRID_SQL,
    "quarter_hour_load_pairs": market_sql.QUARTER_HOUR_LOAD_PAIRS_SQL,
    "latest_load_revisions": market_sql.LATEST_LOAD_REVISIONS_SQL,
    "tracking_horizon": market_sql.TRACKING_HORIZON_SQL,
    "volume_window_vwap": signals_sql.VOLUME_WINDOW_VWAP_SQL,
    "grouped_ema": signals_sql.GROUPED_EMA_SQL,
    "signal_flags": signals_sql.SIGNAL_FLAGS_SQL,
    "momentum_signals": signals_sql.MOMENTUM_SIGNALS_SQL,
    "resolve_dimension_keys": warehouse_sql.RESOLVE_DIMENSION_KEYS_SQL,
    "resolve_flow_keys": warehouse_sql.RESOLVE_FLOW_KEYS_SQL,
    "changed_fact_rows": warehouse_sql.CHANGED_FACT_ROWS_SQL,
    "latest_stored_facts": warehouse_sql.LATEST_STORED_FACTS_SQL,
    "latest_stored_flows": warehouse_sql.LATEST_STORED_FLOWS_SQL,
    "batch_time_bounds": warehouse_sql.BATCH_TIME_BOUNDS_SQL,
    "distinct_labels": warehouse_sql.DISTINCT_LABELS_SQL,
    "conform_fact_types": warehouse_sql.CONFORM_FACT_TYPES_SQL,
    "tape_bars": market_sql.TAPE_BARS_SQL,
    "point_in_time_load_delta": market_sql.POINT_IN_TIME_LOAD_DELTA_SQL,
    "parameterized_sql": market_sql.PARAMETERIZED_SQL_SQL,
    "delivery_signal": signals_sql.DELIVERY_SIGNAL_SQL,
    "import_trade_text": text_sql.IMPORT_TRADE_TEXT_SQL,
    "signal_parameter_sweep": signals_sql.SIGNAL_PARAMETER_SWEEP_SQL,
}


def cell(v) -> str:
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and v != v):
        return "NULL"
    if isinstance(v, pd.Timestamp):
        return str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
    if isinstance(v, bool):
        return str(v)
    try:
        return repr(round(float(v), 6) + 0.0)
    except (TypeError, ValueError):
        return str(v)


def canon(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(cell(v) for v in row) for row in df.astype(object).itertuples(index=False))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    arguments = {"target_delivery": "2025-01-01 09:00:00"} if name == "delivery_signal" else {}
    got = getattr(jobs, name)(spark, base, **arguments).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in schemas.TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{base}/{table}.parquet'")
    want = con.execute(CASES[name]).df()[list(got.columns)]
    assert canon(got) == canon(want)
