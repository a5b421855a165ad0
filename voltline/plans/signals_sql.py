"""Reference SQL (DuckDB dialect) for the signal queries, at their default parameters.

These are written differently from the Spark jobs on purpose: the volume
window is an overlap self-join (each earlier trade contributes the part of its
volume that falls inside the last ``W`` MW) and the EMA is a recursive CTE
stepping row by row. Tables are views under their own names; session zone UTC.
"""

from voltline.plans.market_sql import HOURLY_SPOT_SQL, LOAD_FORECAST_DELTA_SQL, TRADE_TAPE_SQL


def _indicator_ctes(windows: dict[str, float], spans: dict[str, float], tape_sql: str = TRADE_TAPE_SQL) -> str:
    vw_cols = []
    vw_joins = []
    for name, w in windows.items():
        u = int(round(w * 1000))
        vw_cols.append(
            f"CASE WHEN b.cum - b.cbar >= {u} AND coalesce({name}.nnull, 0) = 0 THEN CAST({name}.s AS DOUBLE) / {u * 100} END AS {name}"
        )
        vw_joins.append(
            f"""LEFT JOIN (
              SELECT i.datetime_begin, i.rn,
                     sum(CAST(round(j.price * 100) AS BIGINT) * (j.cum - greatest(j.cum - j.q, i.cum - {u}))) AS s,
                     count(*) FILTER (WHERE j.price IS NULL) AS nnull
              FROM b i JOIN b j ON j.datetime_begin = i.datetime_begin AND j.rn <= i.rn
                               AND j.q > 0 AND j.cum > i.cum - {u}
              GROUP BY i.datetime_begin, i.rn
            ) {name} ON {name}.datetime_begin = b.datetime_begin AND {name}.rn = b.rn"""
        )
    names = list(spans)
    seed = ", ".join(f"price AS {n}" for n in names)
    cols = ", ".join(names)
    steps = ",\n".join(
        f"""CASE WHEN o.price IS NULL THEN r.{n}
                 WHEN r.{n} IS NULL THEN o.price
                 WHEN r.{n} = o.price THEN r.{n}
                 ELSE (pow(1 - {2 / (s + 1)!r}, r.gap + 1) * r.{n} + {2 / (s + 1)!r} * o.price)
                      / (pow(1 - {2 / (s + 1)!r}, r.gap + 1) + {2 / (s + 1)!r}) END"""
        for n, s in spans.items()
    )
    return f"""
o AS (
  SELECT *, row_number() OVER (PARTITION BY datetime_begin ORDER BY trade_exec_time, trade_id, price NULLS LAST, qt NULLS LAST) AS rn,
         CASE WHEN qt > 0 THEN CAST(round(qt * 1000) AS BIGINT) ELSE 0 END AS q,
         (qt IS NULL OR qt < 0) AS bar
  FROM ({tape_sql})
),
c AS (SELECT *, sum(q) OVER (PARTITION BY datetime_begin ORDER BY rn ROWS UNBOUNDED PRECEDING) AS cum FROM o),
b AS (
  SELECT *, coalesce(max(CASE WHEN bar THEN cum END)
                     OVER (PARTITION BY datetime_begin ORDER BY rn ROWS UNBOUNDED PRECEDING), 0) AS cbar
  FROM c
),
vw AS (
  SELECT b.trade_id, b.datetime_begin, b.trade_exec_time, b.prod, b.price, b.qt, b.rn, {', '.join(vw_cols)}
  FROM b {' '.join(vw_joins)}
),
r({'datetime_begin, rn, gap, ' + cols}) AS (
  SELECT datetime_begin, rn, CASE WHEN price IS NULL THEN 1 ELSE 0 END, {seed} FROM o WHERE rn = 1
  UNION ALL
  SELECT o.datetime_begin, o.rn, CASE WHEN o.price IS NULL THEN r.gap + 1 ELSE 0 END,
         {steps}
  FROM r JOIN o ON o.datetime_begin = r.datetime_begin AND o.rn = r.rn + 1
),
ind AS (SELECT vw.*, {', '.join('r.' + n for n in names)} FROM vw JOIN r USING (datetime_begin, rn))
"""


def signal_flags_sql(short_window=5, long_window=20, short_span=5, long_span=20, threshold=5) -> str:
    ctes = _indicator_ctes(
        {"ivwap_5mw": short_window, "ivwap_20mw": long_window}, {"ema_short": short_span, "ema_long": long_span}
    )
    return f"""
WITH RECURSIVE {ctes},
spot AS ({HOURLY_SPOT_SQL})
SELECT ind.trade_id, ind.datetime_begin, ind.trade_exec_time, ind.prod, ind.price, ind.qt,
       ivwap_5mw, ivwap_20mw, ema_short, ema_long, spot.spot,
       coalesce(ivwap_5mw > ivwap_20mw + {threshold} AND ivwap_5mw > spot.spot AND ema_short > ema_long, false)
         AS signal,
       ind.rn
FROM ind LEFT JOIN spot ON spot.datetime_begin = ind.datetime_begin
"""


FLAG_COLUMNS = (
    "trade_id, datetime_begin, trade_exec_time, prod, price, qt, "
    "ivwap_5mw, ivwap_20mw, ema_short, ema_long, spot, signal"
)

SIGNAL_FLAGS_SQL = f"SELECT {FLAG_COLUMNS} FROM ({signal_flags_sql()})"

FIRST_FLAGGED_TRADES_SQL = f"""
SELECT {FLAG_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY datetime_begin ORDER BY trade_exec_time, trade_id, rn) AS pick
  FROM ({signal_flags_sql()}) WHERE signal
) WHERE pick = 1
"""

MOMENTUM_SIGNALS_SQL = f"""
SELECT f.*, l.actual, l.forecast, l.pct_delta, l.pct_delta_filled, l.estimated_actual, l.forecasted_delta
FROM ({FIRST_FLAGGED_TRADES_SQL}) f JOIN ({LOAD_FORECAST_DELTA_SQL}) l USING (datetime_begin)
WHERE l.forecasted_delta < -300
"""

VOLUME_WINDOW_VWAP_SQL = f"""
WITH RECURSIVE {_indicator_ctes({"ivwap": 5}, {"ema": 5})}
SELECT trade_id, datetime_begin, trade_exec_time, price, qt, ivwap FROM ind
"""

GROUPED_EMA_SQL = f"""
WITH RECURSIVE {_indicator_ctes({"ivwap": 5}, {"ema": 5})}
SELECT trade_id, datetime_begin, trade_exec_time, price, ema FROM ind
"""

SHAPE_SIGNAL_FACTS_SQL = f"""
SELECT datetime_begin, 'price' AS value_type, ivwap_5mw + 20 AS fact_value,
       'SIGNAL_DESK' AS dim_data_provider_sk, 'MAVIR' AS dim_power_price_area_sk, '60_MIN' AS dim_granularity_sk,
       'MOMENTUM_XBID' AS dim_strategy_sk, 'XBID' AS dim_product_type_sk, 'LIMIT_PRICE' AS dim_signal_type_sk,
       'BUY' AS dim_direction_sk
FROM ({MOMENTUM_SIGNALS_SQL})
UNION ALL
SELECT datetime_begin, 'REGULATION_STATE', 1.0, 'SIGNAL_DESK', 'MAVIR', '60_MIN', 'MOMENTUM_XBID', 'XBID',
       'DIRECTION', 'BUY'
FROM ({MOMENTUM_SIGNALS_SQL})
"""

DELIVERY_SIGNAL_SQL = f"""
SELECT * FROM ({MOMENTUM_SIGNALS_SQL}) WHERE datetime_begin = TIMESTAMP '2025-01-01 09:00:00'
"""
"""The signal of one delivery hour that has one in a span of several days."""


def momentum_sql(short_window, long_window, short_span, long_span, threshold, gate=-300) -> str:
    flags = signal_flags_sql(short_window, long_window, short_span, long_span, threshold)
    return f"""
SELECT f.*, l.forecasted_delta FROM (
  SELECT {FLAG_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY datetime_begin ORDER BY trade_exec_time, trade_id, rn) AS pick
    FROM ({flags}) WHERE signal
  ) WHERE pick = 1
) f JOIN ({LOAD_FORECAST_DELTA_SQL}) l USING (datetime_begin)
WHERE l.forecasted_delta < {gate}
"""


def _sweep_sql(short_windows=(2, 5, 10), long_windows=(10, 20, 40), short_spans=(5,), long_spans=(20,), thresholds=(0, 5, 10)) -> str:
    parts = []
    for sw in short_windows:
        for lw in long_windows:
            for ss in short_spans:
                for ls in long_spans:
                    for th in thresholds:
                        parts.append(
                            f"SELECT {float(sw)} AS short_window, {float(lw)} AS long_window, {int(ss)} AS ema_short_span, "
                            f"{int(ls)} AS ema_long_span, {float(th)} AS threshold, datetime_begin, trade_id, trade_exec_time, "
                            f"price, ivwap_5mw AS ivwap_short, ivwap_20mw AS ivwap_long, ema_short, ema_long, spot, forecasted_delta "
                            f"FROM ({momentum_sql(sw, lw, ss, ls, th)})"
                        )
    return "\nUNION ALL\n".join(parts)


SIGNAL_PARAMETER_SWEEP_SQL = _sweep_sql()
"""Every combination of the sweep's default parameter lists, each the signal query with those parameters."""
