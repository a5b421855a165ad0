"""Warehouse loads: resolve labels to keys, compare with the newest stored revisions, append.

Fact tables are Parquet folders that only ever grow: nothing is updated or
deleted. Every load first materializes the rows it will append into a staging
folder below the cluster's shared ``spark.checkpoint.dir`` and only then
appends them, because the target is also an input of the comparison. The
history it compares against is cut to the incoming deliveries' time span with
literal bounds, which reach the Parquet scan.

One writer per target is assumed; concurrent loads into one table are not
coordinated.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline import schemas
from voltline.functions.time import instant
from voltline.operators import facts
from voltline.operators.dimensions import FLOW_DIMENSIONS, SIGNAL_DIMENSIONS, resolve_keys
from voltline.session import materialize, shared_dir
from voltline.sources.tables import read_parquet

SIGNAL_KEY = ["datetime_begin", "value_type", *schemas.SIGNAL_KEY_COLUMNS]
FLOW_KEY = ["datetime_begin", *schemas.FLOW_KEY_COLUMNS]
SIGNAL_ROW_COLUMNS = [f.name for f in schemas.RESOLVED_SIGNAL_ROWS.fields]
FACT_SIGNAL_COLUMNS = [f.name for f in schemas.FACT_SIGNAL.fields]


@dataclass(frozen=True)
class FactTable:
    """What a load needs to know about a fact table.

    ``keys`` identify a fact, whatever its revision. ``lookups`` names the dimension and the member
    column (``label`` or ``eic_code``) that each incoming text column matches. Incoming values take the stored type.
    """

    name: str
    schema: T.StructType
    keys: Sequence[str]
    lookups: Mapping[str, tuple[str, str]]


SIGNAL_FACTS = FactTable("fact_signal", schemas.FACT_SIGNAL, SIGNAL_KEY, SIGNAL_DIMENSIONS)
FLOW_FACTS = FactTable("fact_power_flow_forecast", schemas.FACT_POWER_FLOW_FORECAST, FLOW_KEY, FLOW_DIMENSIONS)
AUDIT_COLUMNS = ("row_insert_datetime", "row_update_datetime")


class BatchLoad(NamedTuple):
    """``rows`` are those appended, with their ``batch_id``. ``report`` has ``target``, ``batch_id``, ``data_len`` and ``inserted``."""

    rows: DataFrame
    report: DataFrame


# --- Lookups and diagnostics -------------------------------------------------------------


def resolve_dimension_keys(batch: DataFrame, members: DataFrame) -> DataFrame:
    """Incoming signal rows with the seven labels replaced by surrogate keys (``k`` members give ``k`` rows)."""
    return resolve_keys(batch, members, SIGNAL_DIMENSIONS)


def resolve_flow_keys(batch: DataFrame, members: DataFrame) -> DataFrame:
    """Incoming flow rows with areas resolved by EIC code and provider and granularity by label."""
    return resolve_keys(batch, members, FLOW_DIMENSIONS)


def resolved_rows(batch: DataFrame, members: DataFrame, fact: FactTable) -> DataFrame:
    """Incoming rows in the columns of ``fact`` and ``batch_id``, with keys for labels and values as they are stored."""
    stored_type = fact.schema["fact_value"].dataType
    resolved = resolve_keys(batch, members, fact.lookups).withColumn("fact_value", F.col("fact_value").try_cast(stored_type))
    return resolved.select("batch_id", *(f.name for f in fact.schema if f.name not in AUDIT_COLUMNS))


def resolved_signal_rows(batch: DataFrame, members: DataFrame) -> DataFrame:
    """Resolved signal rows with ``fact_value`` as the stored ``DECIMAL(38,10)``."""
    return resolved_rows(batch, members, SIGNAL_FACTS)


def latest_stored_facts(fact_signal: DataFrame) -> DataFrame:
    """The current state of the signal fact table: every newest revision of each key."""
    return facts.newest_revisions(fact_signal, SIGNAL_KEY)


def latest_stored_flows(flows: DataFrame) -> DataFrame:
    """The current state of the flow fact table; the forecast issue time is not part of the key."""
    return facts.newest_revisions(flows, FLOW_KEY)


def current_orders(fact_signal: DataFrame, members: DataFrame) -> DataFrame:
    """The newest stored signal facts as orders: limit price and regulation state side by side, with plain labels.

    The two values are chosen on their own, each the newest of its kind (ties: the larger one). A newest value that is
    NULL stays NULL. Facts whose keys are all equal, NULL included, are one order.
    """
    names = [d for d in schemas.DIMENSIONS if d != "signal_type"]
    keys = ["datetime_begin", *(f"dim_{name}_sk" for name in names)]
    # NULL counts as the newest insert time and as the smallest value.
    age = F.struct(F.col("row_insert_datetime").isNull(), "row_insert_datetime", F.col("fact_value").isNotNull(), "fact_value")
    newest = lambda kind: F.max_by("fact_value", F.when(F.col("value_type") == kind, age))
    orders = (
        fact_signal.where(F.col("value_type").isin("price", "REGULATION_STATE"))
        .groupBy(*keys)
        .agg(newest("price").alias("limit_price"), newest("REGULATION_STATE").alias("regulation_state"))
    )
    for name in names:
        labels = members.where(F.col("dimension") == name).select(F.col("member_sk").alias(f"dim_{name}_sk"), F.col("label").alias(name))
        orders = orders.join(labels, f"dim_{name}_sk", "left")
    return orders.select("datetime_begin", *names, "limit_price", "regulation_state")


def batch_time_bounds(signal_batch: DataFrame, flow_batch: DataFrame) -> DataFrame:
    """First and last delivery and row count of every incoming batch of either feed."""
    both = signal_batch.select(F.lit("signal_batch").alias("source"), "batch_id", "datetime_begin").unionByName(
        flow_batch.select(F.lit("flow_forecast_batch").alias("source"), "batch_id", "datetime_begin")
    )
    return both.groupBy("source", "batch_id").agg(
        F.min("datetime_begin").alias("batch_start"),
        F.max("datetime_begin").alias("batch_end"),
        F.count(F.lit(1)).alias("row_count"),
    )


def distinct_labels(flow_batch: DataFrame) -> DataFrame:
    """The distinct raw origin and destination area codes of each flow batch (NULL is a value)."""
    roles = F.array(
        F.struct(F.lit("from").alias("role"), F.col("dim_power_price_area_sk_from").alias("label")),
        F.struct(F.lit("to").alias("role"), F.col("dim_power_price_area_sk_to").alias("label")),
    )
    return flow_batch.select("batch_id", F.explode(roles).alias("_r")).select("batch_id", "_r.role", "_r.label").distinct()


def changed_fact_rows(batch: DataFrame, members: DataFrame, fact_signal: DataFrame) -> DataFrame:
    """Per batch, the resolved rows that differ from the newest stored revision; nothing is written.

    Every batch is compared with the table as stored, not with other batches.
    """
    rows = resolved_signal_rows(batch, members)
    newest = latest_stored_facts(fact_signal)
    return facts.drop_unchanged(rows, newest, SIGNAL_KEY)


# --- Loads ---------------------------------------------------------------------------------


def _staging(spark: SparkSession, staging_dir: str | None, name: str) -> str:
    base = staging_dir or os.path.join(shared_dir(spark), "voltline-staging")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def _load_base(target: DataFrame) -> dt.datetime:
    """A load instant later than every stored insert time (and not before the wall clock)."""
    latest = target.agg(F.unix_seconds(F.max("row_insert_datetime"))).first()[0]
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if latest is None:
        return now
    return max(now, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=latest + 1))


def changed_rows(spark: SparkSession, batch: DataFrame, members: DataFrame, target_path: str, fact: FactTable) -> DataFrame:
    """The rows a load of waiting batches would append, each stamped later than the batch before it."""
    target = read_parquet(spark, target_path, fact.schema, fact.name)
    rows = resolved_rows(batch, members, fact)
    newest = facts.newest_revisions(facts.within_bounds(target, *facts.time_bounds(rows)), fact.keys)
    # One row per batch, numbered in load order.
    order = batch.select("batch_id").distinct().withColumn("_load", F.row_number().over(Window.orderBy("batch_id")) - 1)
    stamp = instant(_load_base(target)) + F.make_dt_interval(secs=F.col("_load"))
    return facts.changed_in_batch_order(rows, newest, fact.keys).join(order, "batch_id").withColumn("row_insert_datetime", stamp).drop("_load")


def load_batches(
    spark: SparkSession, batch: DataFrame, members: DataFrame, target_path: str, fact: FactTable, staging_dir: str | None = None
) -> BatchLoad:
    """Load waiting batches in ``batch_id`` order into any fact table, appending only changes.

    A row is skipped when a newest revision of its key (stored, or appended by
    an earlier batch of this load) has an equal value. The rows to append are staged first and then
    written by one job, so the table ends as if each batch had been loaded on its own.
    """
    staged_path = _staging(spark, staging_dir, fact.name)
    changed_rows(spark, batch, members, target_path, fact).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    append_staged(staged, os.path.join(target_path, f"load-{uuid.uuid4().hex}"), fact)
    inserted = staged.groupBy("batch_id").agg(F.count("*").alias("inserted"))
    received = batch.groupBy("batch_id").agg(F.count("*").alias("data_len"))
    report = received.join(inserted, "batch_id", "left").select(
        F.lit(fact.name).alias("target"), "batch_id", "data_len", F.coalesce("inserted", F.lit(0)).alias("inserted")
    )
    return BatchLoad(staged.drop("row_insert_datetime"), report)


def append_staged(staged: DataFrame, folder: str, fact: FactTable) -> None:
    """Write staged rows in the table's own columns as one folder, replacing an earlier attempt at it."""
    updated = F.lit(None).cast(T.TimestampType())
    staged.withColumn("row_update_datetime", updated).select(*fact.schema.fieldNames()).write.mode("overwrite").parquet(folder)


def load_all_batches(
    spark: SparkSession, loads: Sequence[tuple[FactTable, DataFrame, str]], members: DataFrame, staging_dir: str | None = None
) -> DataFrame:
    """Load the waiting batches of several fact tables, given as ``(table, batches, target path)``; returns the joint report."""
    return reduce(DataFrame.unionAll, [load_batches(spark, batch, members, path, fact, staging_dir).report for fact, batch, path in loads])


def load_signal_batches(
    spark: SparkSession, batch: DataFrame, members: DataFrame, target_path: str, staging_dir: str | None = None
) -> DataFrame:
    """Load waiting signal batches (:func:`load_batches`) and return the appended rows."""
    return load_batches(spark, batch, members, target_path, SIGNAL_FACTS, staging_dir).rows


def publish_signal_facts(
    spark: SparkSession,
    shaped: DataFrame,
    members: DataFrame,
    target_path: str,
    staging_dir: str | None = None,
) -> DataFrame:
    """Load shaped signal facts as one batch: append rows whose key's newest stored value differs.

    The few shaped rows are written first, since the load reads them several times.
    """
    batch = materialize(shaped.withColumn("batch_id", F.lit(0).cast("long")), "shaped-signals")
    appended = load_signal_batches(spark, batch, members, target_path, staging_dir)
    return appended.drop("batch_id")


def insert_ignore_conflicts(
    spark: SparkSession,
    batch: DataFrame,
    members: DataFrame,
    target_path: str,
    staging_dir: str | None = None,
) -> DataFrame:
    """Insert rows whose key is not stored in any revision; the first incoming row per key wins.

    Earlier means smaller ``batch_id``, then smaller value (NULL last). A key
    with a NULL part never conflicts, so all such rows are inserted.
    """
    target = read_parquet(spark, target_path, schemas.FACT_SIGNAL, "fact_signal")
    rows = resolved_signal_rows(batch, members)
    open_keys = rows.where(facts.any_null(SIGNAL_KEY))
    keyed = rows.where(~facts.any_null(SIGNAL_KEY))
    lo, hi = facts.time_bounds(rows)
    stored_keys = facts.within_bounds(target, lo, hi).select(*SIGNAL_KEY).where(~facts.any_null(SIGNAL_KEY)).distinct()
    fresh = keyed.join(stored_keys, SIGNAL_KEY, "left_anti")
    first = Window.partitionBy(*SIGNAL_KEY).orderBy(F.col("batch_id").asc(), F.col("fact_value").asc_nulls_last())
    winners = fresh.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")
    inserted = open_keys.unionByName(winners).select(*SIGNAL_ROW_COLUMNS)
    staged_path = _staging(spark, staging_dir, "insert-ignore")
    inserted.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    append_staged(staged.withColumn("row_insert_datetime", instant(_load_base(target))), os.path.join(target_path, f"load-{uuid.uuid4().hex}"), SIGNAL_FACTS)
    return staged


def append_with_audit(
    spark: SparkSession,
    batch: DataFrame,
    members: DataFrame,
    target_path: str,
    staging_dir: str | None = None,
) -> DataFrame:
    """Append every resolved row in the target's schema, both audit times set to one load instant."""
    target = read_parquet(spark, target_path, schemas.FACT_SIGNAL, "fact_signal")
    stamp = _load_base(
        target.select(F.greatest("row_insert_datetime", "row_update_datetime").alias("row_insert_datetime"))
    )
    rows = (
        resolved_signal_rows(batch, members)
        .drop("batch_id")
        .withColumn("row_insert_datetime", instant(stamp))
        .withColumn("row_update_datetime", instant(stamp))
        .select(*FACT_SIGNAL_COLUMNS)
    )
    staged_path = _staging(spark, staging_dir, "append-audit")
    rows.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    staged.write.mode("append").parquet(target_path)
    return staged


def load_flow_forecasts(
    spark: SparkSession, batch: DataFrame, members: DataFrame, target_path: str, staging_dir: str | None = None
) -> DataFrame:
    """Load waiting flow-forecast batches and return the appended rows.

    Values compare in single precision, as stored. The forecast issue time is kept on appended rows but neither keyed nor compared.
    """
    return load_batches(spark, batch, members, target_path, FLOW_FACTS, staging_dir).rows.select(
        "batch_id", "datetime_begin", "datetime_forecast", "fact_value", *schemas.FLOW_KEY_COLUMNS
    )


# --- Export --------------------------------------------------------------------------------


def _csv_field(col: str, dtype: T.DataType) -> F.Column:
    c = F.col(col)
    if isinstance(dtype, T.TimestampType):
        micros = F.unix_micros(c) % 1_000_000
        text = F.concat(
            F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
            F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit("")),
            F.lit("+00:00"),
        )
    elif isinstance(dtype, T.DecimalType):
        text = F.format_number(c, dtype.scale)
        text = F.regexp_replace(text, ",", "")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def export_csv_lines(df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as header-less, unquoted CSV text files and return the written lines read back.

    Timestamps are written in UTC as ``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00``,
    decimals in plain notation at their scale, NULL as an empty field.
    """
    line = F.concat_ws(",", *(_csv_field(f.name, f.dataType) for f in df.schema.fields)).alias("value")
    df.select(line).write.text(out_dir)
    return df.sparkSession.read.text(out_dir).withColumnRenamed("value", "line")


def export_facts_csv(fact_signal: DataFrame, out_dir: str) -> DataFrame:
    """Bulk export of the stored signal facts, one CSV line per stored row."""
    return export_csv_lines(fact_signal.select(*FACT_SIGNAL_COLUMNS), out_dir)


def conform_fact_types(
    batch: DataFrame, target: str = "fact_power_flow_forecast", overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast an incoming batch to the column types of fact table ``target`` by name rules."""
    return facts.conform_fact_types(batch, target, overrides)
