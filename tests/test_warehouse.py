"""Change-only loads, conflict-ignoring inserts, key resolution and type conforming."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from voltline import schemas
from voltline.operators import facts
from voltline.plans import warehouse
from voltline.sources.tables import read_parquet

D = dt.datetime
LABELS = ("SIGNAL_DESK", "MAVIR", "60_MIN", "MOMENTUM_XBID", "XBID", "LIMIT_PRICE", "BUY")
KEYS = (1003, 2001, 4003, 5001, 6001, 7001, 8001)
H1, H2, H3 = D(2025, 1, 15, 12), D(2025, 1, 15, 13), D(2025, 1, 15, 14)


def members(spark):
    """Made-up dimension members, with one label held by two members."""
    rows = [(k, d, l, None) for k, d, l in zip(KEYS, schemas.DIMENSIONS, LABELS)] + [(6004, "product_type", "XBID", None)]
    rows[-1] = (6004, "product_type", "IDA", None)
    rows.append((6005, "product_type", "IDA", None))
    return spark.createDataFrame(rows, schemas.DIMENSION_MEMBERS)


def stored(spark, path):
    """Made-up history: K1 has 10 then 20; K2 has 5 and 6 at one instant."""
    rows = [
        (H1, "price", Decimal("10"), *KEYS, D(2025, 1, 14, 1), None),
        (H1, "price", Decimal("20"), *KEYS, D(2025, 1, 14, 2), None),
        (H2, "price", Decimal("5"), *KEYS, D(2025, 1, 14, 1), None),
        (H2, "price", Decimal("6"), *KEYS, D(2025, 1, 14, 1), None),
    ]
    spark.createDataFrame(rows, schemas.FACT_SIGNAL).write.parquet(path)
    return path


def batch(spark, rows):
    return spark.createDataFrame(
        [(b, t, "price", v, *(labels or LABELS)) for b, t, v, labels in rows], schemas.SIGNAL_BATCH
    )


@pytest.mark.parametrize(
    "incoming,added",
    [
        ([(1, H1, 20.0, None)], 0),
        ([(1, H1, 10.0, None)], 1),
        ([(1, H2, 5.0, None)], 0),
        ([(1, H3, 1.0, None), (1, H3, 1.0, None)], 2),
        ([(1, H1, 20.0, ("SIGNAL_DESK", "MAVIR", "60_MIN", "NO_SUCH", "XBID", "LIMIT_PRICE", "BUY"))], 1),
    ],
)
def test_change_only_append(spark, scratch_dir, incoming, added):
    target = stored(spark, os.path.join(scratch_dir, "fact"))
    out = warehouse.load_signal_batches(spark, batch(spark, incoming), members(spark), target, os.path.join(scratch_dir, "st"))
    assert out.count() == added
    assert read_parquet(spark, target, schemas.FACT_SIGNAL, "t").count() == 4 + added


def test_batches_compare_with_earlier_batches(spark, scratch_dir):
    target = stored(spark, os.path.join(scratch_dir, "fact"))
    # 20 -> 30 appends, then 20 again appends (it differs from the newest 30), then 20 is unchanged
    rows = [(1, H1, 30.0, None), (2, H1, 20.0, None), (3, H1, 20.0, None)]
    out = warehouse.load_signal_batches(spark, batch(spark, rows), members(spark), target, os.path.join(scratch_dir, "st"))
    assert sorted((r["batch_id"], float(r["fact_value"])) for r in out.collect()) == [(1, 30.0), (2, 20.0)]
    again = warehouse.load_signal_batches(spark, batch(spark, rows[2:]), members(spark), target, os.path.join(scratch_dir, "st2"))
    assert again.count() == 0


def test_the_report_counts_every_batch(spark, scratch_dir):
    target = stored(spark, os.path.join(scratch_dir, "fact"))
    incoming = batch(spark, [(1, H1, 30.0, None), (2, H1, 30.0, None), (3, H3, 1.0, None), (3, H3, 2.0, None)])
    report = warehouse.load_all_batches(spark, [(warehouse.SIGNAL_FACTS, incoming, target)], members(spark))
    assert sorted(map(tuple, report.collect())) == [("fact_signal", 1, 1, 1), ("fact_signal", 2, 1, 0), ("fact_signal", 3, 2, 2)]


@pytest.mark.parametrize("type_name", ["decimal(38,10)", "float"])
def test_batch_order_matches_a_row_by_row_replay(spark, type_name):
    """Random made-up batches with repeated, missing and returning values against loading one batch after another."""
    rng = random.Random(3)
    keys = ["hour", "area"]
    value = lambda: rng.choice([None, 0.0, -0.0, 1.5, 2.5, 3.5])
    key = lambda: (rng.choice([1, 2, 3, None]), rng.choice(["a", "b"]))
    newest = [(*key(), value()) for _ in range(8)]
    incoming = [(n, rng.randrange(12), *key(), value()) for n in range(200)]
    state: dict[tuple, set] = {}
    for *k, v in newest:
        state.setdefault(tuple(k), set()).add(v)
    expected = []
    for number in range(12):
        fresh: dict[tuple, set] = {}
        for row, b, *k, v in incoming:
            if b == number and (None in k or v is None or v not in state.get(tuple(k), set())):
                expected.append(row)
                fresh.setdefault(tuple(k), set()).add(v)
        state.update(fresh)
    cast = lambda frame: frame.withColumn("fact_value", F.col("fact_value").cast(type_name))
    found = facts.changed_in_batch_order(
        cast(spark.createDataFrame(incoming, "row int, batch_id bigint, hour int, area string, fact_value double")),
        cast(spark.createDataFrame(newest, "hour int, area string, fact_value double")),
        keys,
    )
    assert sorted(r["row"] for r in found.collect()) == sorted(expected)


@pytest.fixture
def budapest(monkeypatch):
    """The local time zone of the Python process set to one that is not UTC."""
    monkeypatch.setenv("TZ", "Europe/Budapest")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_publish_twice_appends_once_with_utc_stamps(spark, scratch_dir, budapest):
    target = stored(spark, os.path.join(scratch_dir, "fact"))
    shaped = batch(spark, [(1, H1, 25.0, None), (1, H3, 7.5, None)]).drop("batch_id")
    began = int(time.time())
    first = warehouse.publish_signal_facts(spark, shaped, members(spark), target, os.path.join(scratch_dir, "st"))
    assert sorted(float(r["fact_value"]) for r in first.collect()) == [7.5, 25.0]
    table = read_parquet(spark, target, schemas.FACT_SIGNAL, "t")
    newest = table.agg(F.unix_seconds(F.max("row_insert_datetime"))).first()[0]
    assert began <= newest <= time.time() + 1
    assert warehouse.publish_signal_facts(spark, shaped, members(spark), target, os.path.join(scratch_dir, "st")).count() == 0


def test_append_with_audit_adds_every_row_at_one_instant(spark, scratch_dir, budapest):
    target = stored(spark, os.path.join(scratch_dir, "fact"))
    incoming = batch(spark, [(1, H1, 20.0, None), (1, H1, 20.0, None), (2, H3, None, None)])
    began = int(time.time())
    out = warehouse.append_with_audit(spark, incoming, members(spark), target, os.path.join(scratch_dir, "st"))
    rows = out.select("fact_value", *(F.unix_seconds(c).alias(c[:10]) for c in ("row_insert_datetime", "row_update_datetime"))).collect()
    assert [r[0] for r in rows].count(Decimal("20")) == 2 and [r[0] for r in rows].count(None) == 1
    assert len({r[1] for r in rows} | {r[2] for r in rows}) == 1 and rows[0][1] >= began
    assert read_parquet(spark, target, schemas.FACT_SIGNAL, "t").count() == 7


def test_insert_ignore_conflicts_keeps_first_incoming(spark, scratch_dir):
    target = stored(spark, os.path.join(scratch_dir, "fact"))
    rows = [(2, H3, 7.0, None), (1, H3, 9.0, None), (1, H3, 8.0, None), (1, H1, 1.0, None)]
    out = warehouse.insert_ignore_conflicts(spark, batch(spark, rows), members(spark), target, os.path.join(scratch_dir, "st"))
    assert [(r["batch_id"], float(r["fact_value"])) for r in out.collect()] == [(1, 8.0)]


def test_duplicate_member_label_doubles_rows(spark):
    labels = ("SIGNAL_DESK", "MAVIR", "60_MIN", "MOMENTUM_XBID", "IDA", "LIMIT_PRICE", "BUY ")
    out = warehouse.resolve_dimension_keys(batch(spark, [(1, H1, 1.0, labels)]), members(spark)).collect()
    assert sorted(r["dim_product_type_sk"] for r in out) == [6004, 6005]
    assert all(r["dim_direction_sk"] is None for r in out)


def test_conform_types_by_name(spark):
    df = spark.createDataFrame([(1, "2025-01-01 00:00:00", 0.1, 7)], "batch_id long, datetime_x string, fact_value double, dim_a_sk long")
    out = warehouse.conform_fact_types(df, "fact_signal", {"batch_id": "int"})
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "timestamp", "decimal(38,10)", "string"]
    assert warehouse.conform_fact_types(df).schema["fact_value"].dataType.simpleString() == "float"


def test_export_lines(spark, scratch_dir):
    target = stored(spark, os.path.join(scratch_dir, "fact"))
    lines = sorted(r["line"] for r in warehouse.export_facts_csv(read_parquet(spark, target, schemas.FACT_SIGNAL, "t"), os.path.join(scratch_dir, "csv")).collect())
    assert lines[0] == "2025-01-15 12:00:00+00:00,price,10.0000000000,1003,2001,4003,5001,6001,7001,8001,2025-01-14 01:00:00+00:00,"


FLOW_MEMBERS = [
    (2001, "power_price_area", "HU", "10YHU-TEST-----1"),
    (2002, "power_price_area", "RO", "10YRO-TEST-----2"),
    (1001, "data_provider", "ENTSOE", None),
    (4003, "granularity", "60_MIN", None),
]


def test_flow_loads_compare_in_single_precision(spark, scratch_dir):
    # made-up flow forecasts: stored 244.2 in single precision; reissues differ only beyond it
    target = os.path.join(scratch_dir, "flows")
    spark.createDataFrame(
        [(H1, D(2025, 1, 14, 10), 244.2, 2001, 2002, 1001, 4003, D(2025, 1, 14, 10, 1), None)],
        schemas.FACT_POWER_FLOW_FORECAST,
    ).write.parquet(target)
    members = spark.createDataFrame(FLOW_MEMBERS, schemas.DIMENSION_MEMBERS)
    incoming = spark.createDataFrame(
        [
            (1, H1, D(2025, 1, 15, 9), 244.2000000001, "10YHU-TEST-----1", "10YRO-TEST-----2", "ENTSOE", "60_MIN"),
            (1, H2, D(2025, 1, 15, 9), 10.0, "10yhu-test-----1", "10YRO-TEST-----2", "ENTSOE", "60_MIN"),
            (2, H1, D(2025, 1, 15, 10), 250.0, "10YHU-TEST-----1", "10YRO-TEST-----2", "ENTSOE", "60_MIN"),
            (3, H1, D(2025, 1, 15, 11), 244.2, "10YHU-TEST-----1", "10YRO-TEST-----2", "ENTSOE", "60_MIN"),
        ],
        schemas.FLOW_FORECAST_BATCH,
    )
    out = warehouse.load_flow_forecasts(spark, incoming, members, target, os.path.join(scratch_dir, "st")).collect()
    got = sorted((r["batch_id"], r["dim_power_price_area_sk_from"], round(r["fact_value"], 3)) for r in out)
    assert got == [(1, None, 10.0), (2, 2001, 250.0), (3, 2001, 244.2)]
