"""Reference SQL (DuckDB dialect) for the warehouse queries that read without replaying loads.

Tables are views under their own names (``dimension_members``, ``fact_signal``,
``signal_batch``, ``fact_power_flow_forecast``, ``flow_forecast_batch``);
session zone UTC. A double becomes ``DECIMAL(38,10)`` through its shortest
text form, which is what "rounded half up from the shortest decimal form" means.
"""

from voltline.plans.signals_sql import SHAPE_SIGNAL_FACTS_SQL

DIMS = ["data_provider", "power_price_area", "granularity", "strategy", "product_type", "signal_type", "direction"]
KEYS = [f"dim_{d}_sk" for d in DIMS]


def _resolve(source: str, matches: dict[str, tuple[str, str]], passthrough: list[str]) -> str:
    joins = "\n".join(
        f"LEFT JOIN (SELECT member_sk, {col} AS m FROM dimension_members WHERE dimension = '{dim}') j{i} "
        f"ON s.{name} = j{i}.m"
        for i, (name, (dim, col)) in enumerate(matches.items())
    )
    picks = ", ".join(f"j{i}.member_sk AS {name}" for i, name in enumerate(matches))
    return f"SELECT {', '.join('s.' + c for c in passthrough)}, {picks} FROM {source} s {joins}"


RESOLVE_DIMENSION_KEYS_SQL = _resolve(
    "signal_batch", {k: (d, "label") for k, d in zip(KEYS, DIMS)}, ["batch_id", "datetime_begin", "value_type", "fact_value"]
)

RESOLVE_FLOW_KEYS_SQL = _resolve(
    "flow_forecast_batch",
    {
        "dim_power_price_area_sk_from": ("power_price_area", "eic_code"),
        "dim_power_price_area_sk_to": ("power_price_area", "eic_code"),
        "dim_data_provider_sk": ("data_provider", "label"),
        "dim_granularity_sk": ("granularity", "label"),
    },
    ["batch_id", "datetime_begin", "datetime_forecast", "fact_value"],
)

RESOLVED_DECIMAL_SQL = f"""
SELECT batch_id, datetime_begin, value_type,
       CAST(CAST(fact_value AS VARCHAR) AS DECIMAL(38,10)) AS fact_value, {', '.join(KEYS)}
FROM ({RESOLVE_DIMENSION_KEYS_SQL})
"""

SIGNAL_KEY = ["datetime_begin", "value_type", *KEYS]
FLOW_KEY = ["datetime_begin", "dim_power_price_area_sk_from", "dim_power_price_area_sk_to",
            "dim_data_provider_sk", "dim_granularity_sk"]


def _latest(table: str, keys: list[str]) -> str:
    return f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY row_insert_datetime DESC NULLS FIRST) AS rk
  FROM {table})
WHERE rk = 1
"""


LATEST_STORED_FACTS_SQL = _latest("fact_signal", SIGNAL_KEY)
LATEST_STORED_FLOWS_SQL = _latest("fact_power_flow_forecast", FLOW_KEY)


def _changed(rows_sql: str) -> str:
    cond = " AND ".join(f"r.{k} = n.{k}" for k in SIGNAL_KEY)
    return f"""
SELECT r.* FROM ({rows_sql}) r
WHERE NOT EXISTS (SELECT 1 FROM ({LATEST_STORED_FACTS_SQL}) n WHERE {cond} AND r.fact_value = n.fact_value)
"""


CHANGED_FACT_ROWS_SQL = _changed(RESOLVED_DECIMAL_SQL)

PUBLISH_SIGNAL_FACTS_SQL = _changed(
    RESOLVED_DECIMAL_SQL.replace("signal_batch", f"(SELECT 0 AS batch_id, * FROM ({SHAPE_SIGNAL_FACTS_SQL}))")
).replace("SELECT r.* FROM", "SELECT r.* EXCLUDE (batch_id) FROM")

INSERT_IGNORE_CONFLICTS_SQL = f"""
WITH r AS ({RESOLVED_DECIMAL_SQL}),
open_keys AS (SELECT * FROM r WHERE {' OR '.join(f'{k} IS NULL' for k in SIGNAL_KEY)}),
keyed AS (
  SELECT * FROM r WHERE {' AND '.join(f'{k} IS NOT NULL' for k in SIGNAL_KEY)}
    AND NOT EXISTS (SELECT 1 FROM fact_signal f WHERE {' AND '.join(f'f.{k} = r.{k}' for k in SIGNAL_KEY)})
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(SIGNAL_KEY)} ORDER BY batch_id, fact_value NULLS LAST) AS rn
    FROM keyed) WHERE rn = 1
)
SELECT * FROM open_keys UNION ALL SELECT * FROM winners
"""

BATCH_TIME_BOUNDS_SQL = """
SELECT 'signal_batch' AS source, batch_id, min(datetime_begin) AS batch_start, max(datetime_begin) AS batch_end,
       count(*) AS row_count
FROM signal_batch GROUP BY batch_id
UNION ALL
SELECT 'flow_forecast_batch', batch_id, min(datetime_begin), max(datetime_begin), count(*)
FROM flow_forecast_batch GROUP BY batch_id
"""

DISTINCT_LABELS_SQL = """
SELECT DISTINCT batch_id, 'from' AS role, dim_power_price_area_sk_from AS label FROM flow_forecast_batch
UNION
SELECT DISTINCT batch_id, 'to', dim_power_price_area_sk_to FROM flow_forecast_batch
"""

CONFORM_FACT_TYPES_SQL = """
SELECT batch_id, datetime_begin, datetime_forecast, CAST(fact_value AS FLOAT) AS fact_value,
       dim_power_price_area_sk_from, dim_power_price_area_sk_to, dim_data_provider_sk, dim_granularity_sk
FROM flow_forecast_batch
"""


def _ts(col: str) -> str:
    return (
        f"coalesce(strftime({col}, '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN microsecond({col}) % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(microsecond({col}) % 1000000 AS VARCHAR), 6, '0') END"
        f" || '+00:00', '')"
    )


EXPORT_FACTS_CSV_SQL = f"""
SELECT concat_ws(',', {_ts('datetime_begin')}, coalesce(value_type, ''), coalesce(CAST(fact_value AS VARCHAR), ''),
       {', '.join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in KEYS)},
       {_ts('row_insert_datetime')}, {_ts('row_update_datetime')}) AS line
FROM fact_signal
"""
