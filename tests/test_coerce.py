"""Lenient parsing of exported tape text."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from voltline.functions.coerce import parse_instant, parse_number

D = dt.datetime


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-01-04 15:00:00+00", D(2025, 1, 4, 15)),
        ("2025-01-04T15:00:00Z", D(2025, 1, 4, 15)),
        ("2025-01-04 15:00+01", D(2025, 1, 4, 14)),
        ("2025-01-04T15:00:00.5+0100", D(2025, 1, 4, 14, 0, 0, 500000)),
        ("  2025-01-04T15:00:00.123456+01:00\t", D(2025, 1, 4, 14, 0, 0, 123456)),
        ("2025-01-04 15:00:00", D(2025, 1, 4, 15)),
        ("2025-01-04", D(2025, 1, 4)),
        ("2025-02-30 10:00:00+00", None),
        ("31/01/2025 14:00", None),
        ("24:00", None),
        ("NaT", None),
        ("NA", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_instant(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_instant(F.col("s")).alias("t")).first()["t"]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("103.39", 103.39),
        (" 12.5 ", 12.5),
        ("-4", -4.0),
        ("1.5e+02", 150.0),
        ("inf", math.inf),
        ("-Infinity", -math.inf),
        ("NaN", None),
        ("1,234.50", None),
        ("€101.5", None),
        ("12.3.4", None),
        ("n/a", None),
        ("-", None),
        ("", None),
    ],
)
def test_parse_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_number(F.col("s")).alias("x")).first()["x"]
    assert got == expected


def test_csv_export_round_trip(spark, scratch_dir):
    import os

    from voltline.sources.text import parse_trade_text, read_tape_csv

    # made-up export: a header, a repeated header line, junk and unreadable fields
    path = os.path.join(scratch_dir, "tape_20250104_00.csv")
    with open(path, "w") as fh:
        fh.write("datetime_begin,trade_exec_time,prod,price,qt\n")
        fh.write("2025-01-04 15:00:00+00,2025-01-04T12:37:32.961+00:00,XBID_Hour_Power,103.39,1.200\n")
        fh.write("datetime_begin,trade_exec_time,prod,price,qt\n")
        fh.write("NA,31/01/2025 14:00, XBID_Hour_Power,\"1,234.50\",n/a\n")
    raw = read_tape_csv(spark, scratch_dir).withColumn("line_id", F.monotonically_increasing_id())
    rows = parse_trade_text(raw).orderBy("line_id").collect()
    assert len(rows) == 3 and {r["file_name"] for r in rows} == {"tape_20250104_00.csv"}
    assert rows[0]["datetime_begin"] == D(2025, 1, 4, 15) and rows[0]["trade_exec_time"] == D(2025, 1, 4, 12, 37, 32, 961000)
    assert rows[0]["price"] == 103.39 and rows[0]["qt"] == 1.2
    assert all(r["datetime_begin"] is None and r["price"] is None for r in rows[1:])
    assert rows[2]["prod"] == " XBID_Hour_Power"
