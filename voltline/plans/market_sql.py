"""Reference SQL (DuckDB dialect) for the market queries, at their default parameters.

Each constant states in plain SQL what the matching function of
:mod:`voltline.plans.market` returns, over tables registered as views under
their own names, with the session time zone set to UTC. The tests run both and
compare. Defaults: ``as_of`` 2025-01-01 00:00 UTC, a 24 h lookback, local time
in Europe/Copenhagen.
"""

AS_OF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
TRADE_CUTOFF = f"({AS_OF} - INTERVAL 24 HOUR)"
LOCAL_CUTOFF = f"(timezone('Europe/Copenhagen', {AS_OF})::TIMESTAMPTZ - INTERVAL 24 HOUR)"

TAPE_ALL_PRODUCTS_SQL = f"""
SELECT t.trade_id, c.dlvrystart AS datetime_begin, t.trade_exec_time, c.prod,
       CAST(t.px AS DOUBLE) / 100 AS price, CAST(t.qty AS DOUBLE) / 1000 AS qt
FROM trades t JOIN contracts c ON t.contract_id = c.contract_id
WHERE c.dlvrystart >= {TRADE_CUTOFF}
  AND t.trade_exec_time BETWEEN c.dlvrystart - INTERVAL 4 HOUR AND c.dlvrystart - INTERVAL 2 HOUR
"""

TRADE_TAPE_SQL = f"SELECT * FROM ({TAPE_ALL_PRODUCTS_SQL}) WHERE prod = 'XBID_Hour_Power'"

WEIGHTED_AVERAGE_PRICE_SQL = f"""
SELECT datetime_begin,
       coalesce(sum(price * qt), 0) / nullif(CAST(sum(CAST(qt AS DECIMAL(28,6))) AS DOUBLE), 0) AS wap
FROM ({TRADE_TAPE_SQL})
GROUP BY datetime_begin
"""

SPOT_FILTER = """
auction = 'DA' AND granularity = '15_MIN' AND power_price_area = 'HU' AND trading_venue = 'EPEX'
AND value_unit = 'EUR/MWh' AND value_type = 'price' AND data_provider = 'ENTSOE' AND own_trade = false
"""

HOURLY_SPOT_SQL = f"""
WITH ranked AS (
  SELECT datetime_begin, fact_value,
         rank() OVER (PARTITION BY datetime_begin ORDER BY row_insert_datetime DESC NULLS FIRST) AS rk
  FROM day_ahead
  WHERE {SPOT_FILTER} AND datetime_begin >= {LOCAL_CUTOFF}
)
SELECT date_trunc('hour', datetime_begin) AS datetime_begin, avg(fact_value) AS spot
FROM ranked WHERE rk = 1 GROUP BY 1
"""

DA_SERIES = "auction, granularity, power_price_area, trading_venue, value_unit, value_type, data_provider, own_trade"

HOURLY_SPOT_BY_AREA_SQL = f"""
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY {DA_SERIES}, datetime_begin
                         ORDER BY row_insert_datetime DESC NULLS FIRST) AS rk
  FROM day_ahead WHERE datetime_begin >= {LOCAL_CUTOFF}
)
SELECT {DA_SERIES}, date_trunc('hour', datetime_begin) AS datetime_begin, avg(fact_value) AS avg_value
FROM ranked WHERE rk = 1
GROUP BY {DA_SERIES}, date_trunc('hour', datetime_begin)
"""

LATEST_DAY_AHEAD_SQL = f"""
SELECT datetime_begin, fact_value, row_insert_datetime, {DA_SERIES}
FROM (SELECT *, rank() OVER (PARTITION BY {DA_SERIES}, datetime_begin
                             ORDER BY row_insert_datetime DESC NULLS FIRST) AS rk FROM day_ahead)
WHERE rk = 1
"""

LOAD_FILTER = "power_grid = 'MAVIR' AND data_provider = 'MAVIR' AND value_type = 'LOAD_NET'"


def _newest_load(table: str, keys: str = "", where: str = "true") -> str:
    part = f"{keys}, datetime_begin" if keys else "datetime_begin"
    return f"""
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY {part}
                                   ORDER BY row_insert_datetime DESC NULLS FIRST, fact_value DESC NULLS LAST) AS rn
      FROM {table} WHERE {where})
    WHERE rn = 1"""


LATEST_LOAD_REVISIONS_SQL = f"""
SELECT 'forecast' AS source, power_grid, data_provider, value_type, datetime_begin, fact_value, row_insert_datetime
FROM ({_newest_load('load_forecast', 'power_grid, data_provider, value_type')})
UNION ALL
SELECT 'actual', power_grid, data_provider, value_type, datetime_begin, fact_value, row_insert_datetime
FROM ({_newest_load('load_actual', 'power_grid, data_provider, value_type')})
"""


def _load_delta(keys: str, where: str) -> str:
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    return f"""
WITH f AS ({_newest_load('load_forecast', keys, where)}),
     a AS ({_newest_load('load_actual', keys, where)}),
     hf AS (SELECT {k}date_trunc('hour', datetime_begin) AS h, avg(fact_value) AS forecast FROM f GROUP BY ALL),
     ha AS (SELECT {k}date_trunc('hour', datetime_begin) AS h, avg(fact_value) AS actual FROM a GROUP BY ALL),
     hours AS (SELECT {k}h FROM hf UNION SELECT {k}h FROM ha),
     j AS (
       SELECT {''.join(f'hours.{c.strip()}, ' for c in keys.split(',') if c.strip())}hours.h AS datetime_begin,
              ha.actual, hf.forecast,
              CASE WHEN ha.actual = 0 THEN NULL ELSE (hf.forecast - ha.actual) / ha.actual * 100 END AS pct_delta
       FROM hours
       LEFT JOIN hf ON hours.h = hf.h {''.join(f'AND hours.{c.strip()} = hf.{c.strip()} ' for c in keys.split(',') if c.strip())}
       LEFT JOIN ha ON hours.h = ha.h {''.join(f'AND hours.{c.strip()} = ha.{c.strip()} ' for c in keys.split(',') if c.strip())}
     ),
     filled AS (
       SELECT *, last_value(pct_delta IGNORE NULLS) OVER ({part} ORDER BY datetime_begin
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pct_delta_filled
       FROM j
     )
SELECT {k}datetime_begin, actual, forecast, pct_delta, pct_delta_filled,
       CASE WHEN pct_delta_filled = -100 THEN NULL ELSE forecast / (1 + pct_delta_filled / 100) END AS estimated_actual,
       forecast - CASE WHEN pct_delta_filled = -100 THEN NULL ELSE forecast / (1 + pct_delta_filled / 100) END
         AS forecasted_delta
FROM filled
"""


LOAD_FORECAST_DELTA_SQL = _load_delta("", f"{LOAD_FILTER} AND datetime_begin >= {LOCAL_CUTOFF}")

LOAD_DELTA_BY_GRID_SQL = _load_delta("power_grid, data_provider, value_type", f"datetime_begin >= {LOCAL_CUTOFF}")

QUARTER_HOUR_LOAD_PAIRS_SQL = f"""
WITH f AS ({_newest_load('load_forecast', '', f'{LOAD_FILTER} AND datetime_begin >= {LOCAL_CUTOFF}')}),
     a AS ({_newest_load('load_actual', '', f'{LOAD_FILTER} AND datetime_begin >= {LOCAL_CUTOFF}')})
SELECT coalesce(a.datetime_begin, f.datetime_begin) AS datetime_begin, a.fact_value AS actual, f.fact_value AS forecast
FROM a FULL OUTER JOIN f ON a.datetime_begin = f.datetime_begin
"""

TRACKING_HORIZON_SQL = """
SELECT trade_id, received_at,
       date_trunc('hour', received_at + INTERVAL 4 HOUR) AS target_delivery,
       date_trunc('hour', received_at + INTERVAL 2 HOUR) AS deadline
FROM trades
"""

STREAM_TRADE_TAPE_SQL = f"""
SELECT t.trade_id, c.dlvrystart AS datetime_begin, t.trade_exec_time, c.prod,
       CAST(t.px AS DOUBLE) / 100 AS price, CAST(t.qty AS DOUBLE) / 1000 AS qt, t.received_at
FROM trades t JOIN contracts c ON t.contract_id = c.contract_id
WHERE c.prod = 'XBID_Hour_Power' AND c.dlvrystart >= {TRADE_CUTOFF}
  AND t.trade_exec_time BETWEEN c.dlvrystart - INTERVAL 4 HOUR AND c.dlvrystart - INTERVAL 2 HOUR
"""

STREAM_SIGNAL_CONTEXT_SQL = f"""
SELECT coalesce(s.datetime_begin, l.datetime_begin) AS datetime_begin, s.spot, l.pct_delta_filled, l.forecasted_delta
FROM ({HOURLY_SPOT_SQL}) s FULL OUTER JOIN ({LOAD_FORECAST_DELTA_SQL}) l ON s.datetime_begin = l.datetime_begin
"""

TAPE_BARS_SQL = f"""
SELECT datetime_begin, time_bucket(INTERVAL 15 MINUTE, trade_exec_time) AS bucket_start,
       count(*) AS trades, sum(qt) AS volume_mw,
       CASE WHEN sum(qt) FILTER (WHERE price IS NOT NULL AND qt IS NOT NULL) = 0 THEN NULL
            ELSE sum(price * qt) / sum(qt) FILTER (WHERE price IS NOT NULL AND qt IS NOT NULL) END AS vwap,
       arg_min(price, struct_pack(e := trade_exec_time, i := trade_id, p := price)) FILTER (WHERE price IS NOT NULL) AS first_price,
       arg_max(price, struct_pack(e := trade_exec_time, i := trade_id, p := price)) FILTER (WHERE price IS NOT NULL) AS last_price,
       min(price) AS low, max(price) AS high
FROM ({TRADE_TAPE_SQL})
GROUP BY ALL
"""

KNOWN_BY = "(row_insert_datetime IS NULL OR row_insert_datetime <= TIMESTAMPTZ '2025-01-02 00:00:00+00')"

POINT_IN_TIME_LOAD_DELTA_SQL = _load_delta("", f"{LOAD_FILTER} AND datetime_begin >= {LOCAL_CUTOFF} AND {KNOWN_BY}")
"""The load delta as known at 2025-01-02 00:00 UTC, the job's default knowledge time."""

PARAMETERIZED_SQL_SQL = f"""
SELECT c.dlvrystart AS datetime_begin, count(*) AS trades, CAST(sum(t.qty) AS DOUBLE) / 1000 AS volume_mw
FROM trades t JOIN contracts c ON t.contract_id = c.contract_id
WHERE c.prod = 'XBID_Hour_Power' AND c.dlvrystart >= {TRADE_CUTOFF}
GROUP BY c.dlvrystart
"""
