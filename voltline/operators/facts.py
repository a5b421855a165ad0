"""Fact-table operators: type conforming, newest revisions, and change-only comparison.

A fact table is append-only. Its *newest revisions* of a key are the rows at
the key's greatest ``row_insert_datetime`` (NULL counts as greatest; ties are
all newest). An incoming row is *unchanged* when a newest revision of its key
has an equal value under plain SQL equality, so a NULL key part or a NULL
value never matches and such rows are always written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline import schemas
from voltline.operators.checks import require_columns
from voltline.operators.revisions import latest_with_ties

FLOAT_FACT_TABLES = (
    "fact_power_flow_forecast",
    "fact_power_flow",
    "fact_day_ahead",
    "fact_production_forecast",
    "fact_production_actual",
    "fact_consumption_actual",
)
"""Fact tables whose ``fact_value`` is stored in single precision."""


def conformed_type(name: str, current: T.DataType, target: str, overrides: Mapping[str, str]) -> T.DataType | str:
    """The column type a fact table uses for ``name``: the first matching naming rule wins.

    An override is a type in SQL syntax, such as ``"int"`` or ``"decimal(20,4)"``.
    """
    if name in overrides:
        return overrides[name]
    if "datetime" in name:
        return T.TimestampType()
    if name.startswith("dim_") and "_sk" in name:
        return T.StringType()
    if "block_id" in name:
        return schemas.DECIMAL_FACT
    if name == "fact_value":
        return T.FloatType() if target in FLOAT_FACT_TABLES else schemas.DECIMAL_FACT
    return current


def conform_fact_types(df: DataFrame, target: str, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Cast every column of ``df`` to the type chosen by :func:`conformed_type`; rows and order unchanged."""
    overrides = dict(overrides or {})
    return df.select(
        *(
            F.col(f.name).try_cast(conformed_type(f.name, f.dataType, target, overrides)).alias(f.name)
            for f in df.schema.fields
        )
    )


def newest_revisions(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every stored row at its key's newest insert time; NULL key parts group together."""
    return latest_with_ties(facts, keys, "row_insert_datetime")


def time_bounds(df: DataFrame, time_col: str = "datetime_begin"):
    """The smallest and largest ``time_col`` in microseconds since 1970 UTC, or ``(None, None)``."""
    row = df.agg(F.unix_micros(F.min(time_col)).alias("lo"), F.unix_micros(F.max(time_col)).alias("hi")).first()
    return row["lo"], row["hi"]


def within_bounds(df: DataFrame, lo, hi, time_col: str = "datetime_begin") -> DataFrame:
    """Stored history restricted to a batch's span, as literals that reach the Parquet scan."""
    if lo is None:
        return df.limit(0)
    return df.where(F.col(time_col).between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))))


def drop_unchanged(
    incoming: DataFrame,
    newest: DataFrame,
    keys: Sequence[str],
    value_col: str = "fact_value",
) -> DataFrame:
    """Incoming rows unless a newest stored revision has an equal key and value (plain equality)."""
    require_columns(incoming, [*keys, value_col], "drop_unchanged")
    stored = newest.select(*(F.col(k).alias(f"_s_{k}") for k in keys), F.col(value_col).alias("_s_value"))
    cond = F.col(value_col) == F.col("_s_value")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_s_{k}"))
    return incoming.join(stored, cond, "left_anti")


def any_null(cols: Sequence[str]) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def changed_in_batch_order(
    incoming: DataFrame,
    newest: DataFrame,
    keys: Sequence[str],
    value_col: str = "fact_value",
    batch_col: str = "batch_id",
) -> DataFrame:
    """Rows a replay of ``incoming`` batch by batch, in ``batch_col`` order, would append.

    Each batch is compared with the target as it stands after the earlier
    batches: once a batch appends rows for a key, those rows (all with that
    load's time) become the key's newest revisions. Rows of one batch are not
    compared with each other.

    The replay folds over each key's batches, which hold only the distinct values
    of a key, collected before the shuffle. So a key that fills a large part of a batch costs
    one entry per value, and the rows themselves only pass a semi-join.
    """
    require_columns(incoming, [batch_col, *keys, value_col], "changed_in_batch_order")
    value = F.when(F.col(value_col) == 0, F.lit(0).cast(incoming.schema[value_col].dataType)).otherwise(F.col(value_col))
    keyed = incoming.where(~any_null(keys))
    batches = keyed.groupBy(*keys, batch_col).agg(F.collect_set(value).alias("values"), F.max(value.isNull()).alias("open"))
    histories = batches.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(batch_col, "values", "open"))).alias("batches"))
    stored = newest.where(~any_null(keys)).groupBy(*keys).agg(F.collect_set(value).alias("stored"))
    taken_type = f"array<struct<{batch_col}:{incoming.schema[batch_col].dataType.simpleString()},value:{incoming.schema[value_col].dataType.simpleString()}>>"

    def load(state: F.Column, batch: F.Column) -> F.Column:
        fresh = F.array_except(batch["values"], state["newest"])
        taken = F.transform(fresh, lambda v: F.struct(batch[batch_col].alias(batch_col), v.alias("value")))
        # A row without a value is always appended and, as the newest revision, hides the older ones.
        replaced = F.when((F.size(fresh) > 0) | batch["open"], fresh).otherwise(state["newest"])
        return F.struct(replaced.alias("newest"), F.concat(state["taken"], taken).alias("taken"))

    nothing = F.array().cast(f"array<{incoming.schema[value_col].dataType.simpleString()}>")
    start = F.struct(F.coalesce("stored", nothing).alias("newest"), F.array().cast(taken_type).alias("taken"))
    decided = histories.join(stored, list(keys), "left").select(*keys, F.inline(F.aggregate("batches", start, load)["taken"]))
    chosen = decided.select(*(F.col(k).alias(f"_d_{k}") for k in (*keys, batch_col)), F.col("value").alias("_d_value"))
    same = value == F.col("_d_value")
    for k in (*keys, batch_col):
        same = same & (F.col(k) == F.col(f"_d_{k}"))
    return incoming.where(any_null([*keys, value_col])).unionByName(keyed.join(chosen, same, "left_semi"))
