"""Volume-window VWAP, EMA and weighted average price against worked examples and brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from voltline import schemas
from voltline.operators.ema import ewm_recursive
from voltline.plans import market, signals
from voltline.plans.watch import vwap_array

T0 = dt.datetime(2025, 1, 15, 8, 0)
DELIVERY = dt.datetime(2025, 1, 15, 12, 0)


def tape(spark, rows, delivery=DELIVERY):
    """Made-up tape rows (price, MW), one per second, for the test."""
    data = [
        (i + 1, delivery, T0 + dt.timedelta(seconds=i), "XBID_Hour_Power", p, q)
        for i, (p, q) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.TAPE)


def run(spark, rows, chunk_rows=1_000_000, windows=None, spans=None):
    df = signals.add_indicators(tape(spark, rows), windows or {"v": 5}, spans or {"e": 5}, chunk_rows)
    return df.orderBy("trade_id").toPandas()


VWAP_EXAMPLE = [(100.0, 2.0), (110.0, 2.0), (120.0, 3.0), (999.0, 0.0), (130.0, 10.0),
                (None, 1.0), (90.0, 4.0), (80.0, 1.0), (70.0, 4.0)]
VWAP_EXPECTED = [None, None, 116.0, 116.0, 130.0, None, None, 88.0, 72.0]


@pytest.mark.parametrize("chunk_rows", [1_000_000, 2, 1])
def test_vwap_worked_example(spark, chunk_rows):
    got = run(spark, VWAP_EXAMPLE, chunk_rows)["v"].tolist()
    for g, e in zip(got, VWAP_EXPECTED):
        assert (e is None and (g is None or math.isnan(g))) or g == pytest.approx(e)


def test_vwap_rejects_non_positive_window(spark):
    with pytest.raises(ValueError):
        run(spark, VWAP_EXAMPLE, windows={"v": 0})


def test_vwap_negative_quantity_blocks_until_window_passes(spark):
    # made up: a negative quantity cannot be passed
    got = run(spark, [(100.0, 6.0), (50.0, -1.0), (60.0, 3.0), (70.0, 3.0)])["v"].tolist()
    assert got[0] == pytest.approx(100.0)
    assert math.isnan(got[1]) and math.isnan(got[2])
    assert got[3] == pytest.approx((60 * 2 + 70 * 3) / 5)


@pytest.mark.parametrize(
    "prices,span,expected",
    [
        ([90.0, 120.0, 150.0, 60.0], 5, [90, 100, 116.666667, 97.777778]),
        ([None, 90.0, None, 120.0], 5, [None, 90, 90, 102.857143]),
        ([0.1, 0.1, 0.1, 0.1], 20, [0.1, 0.1, 0.1, 0.1]),
    ],
)
@pytest.mark.parametrize("chunk_rows", [1_000_000, 1])
def test_ema_worked_examples(spark, prices, span, expected, chunk_rows):
    got = run(spark, [(p, 1.0) for p in prices], chunk_rows, spans={"e": span})["e"].tolist()
    for g, e in zip(got, expected):
        if e is None:
            assert g is None or math.isnan(g)
        else:
            assert g == pytest.approx(e, abs=1e-6)
    if span == 20:
        assert all(g == 0.1 for g in got)


@pytest.mark.parametrize("chunk_rows", [2, 5, 7])
def test_equal_prices_stay_exact_in_chunks(spark, chunk_rows):
    got = run(spark, [(77.13, 0.7)] * 40, chunk_rows, {"v": 2, "w": 5}, {"s": 5, "l": 20})
    assert set(got["s"]) == set(got["l"]) == {77.13}
    assert set(got["v"].dropna()) == set(got["w"].dropna()) == {77.13}


@pytest.mark.parametrize("chunk_rows", [1_000_000, 6])
def test_vwap_comparison_agrees_with_integers(spark, chunk_rows):
    rng = np.random.default_rng(3)
    cents = np.where(rng.random(120) < 0.8, 1003, 1007)
    thousandths = rng.integers(1, 12, 120) * 100
    got = run(spark, list(zip((cents / 100).tolist(), (thousandths / 1000).tolist())), chunk_rows, {"a": 1, "b": 2}, {"e": 5})
    units = np.repeat(cents, thousandths)
    ends = np.cumsum(thousandths)
    want = [e >= 2000 and 2 * int(units[e - 1000 : e].sum()) > int(units[e - 2000 : e].sum()) for e in ends]
    assert (got["a"] > got["b"]).tolist() == want
    whole = vwap_array(cents / 100, thousandths / 1000, 1) > vwap_array(cents / 100, thousandths / 1000, 2)
    assert whole.tolist() == want


def brute_vwap(prices, qts, w):
    out = []
    for i in range(len(prices)):
        remaining, total, ok = w, 0.0, True
        j = i
        while j >= 0 and remaining > 1e-12:
            q = qts[j]
            if q is None or q < 0:
                ok = False
                break
            take = min(q, remaining)
            if take > 0:
                if prices[j] is None:
                    ok = False
                    break
                total += prices[j] * take
            remaining -= take
            j -= 1
        out.append(total / w if ok and remaining <= 1e-12 else None)
    return out


rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-50, 300).map(float)),
        st.one_of(st.none(), st.integers(-2, 8).map(lambda x: x / 2)),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=25, deadline=None)
@given(rows=rows_strategy)
def test_vwap_array_matches_walk_back(rows):
    prices = np.array([np.nan if p is None else p for p, _ in rows])
    qts = np.array([np.nan if q is None else q for _, q in rows])
    got = vwap_array(prices, qts, 3)
    want = brute_vwap([p for p, _ in rows], [q for _, q in rows], 3)
    for g, w in zip(got, want):
        assert (w is None and np.isnan(g)) or g == pytest.approx(w)


def test_chunked_scan_equals_single_pass_on_random_tape(spark):
    rng = np.random.default_rng(7)
    rows = [
        (None if rng.random() < 0.05 else float(rng.integers(50, 150)),
         None if rng.random() < 0.03 else float(rng.integers(-1, 12)) / 2)
        for _ in range(80)
    ]
    whole = run(spark, rows, 1_000_000, {"a": 5, "b": 20}, {"s": 5, "l": 20})
    split = run(spark, rows, 3, {"a": 5, "b": 20}, {"s": 5, "l": 20})
    pd.testing.assert_frame_equal(whole, split, check_exact=False, rtol=1e-9)
    prices = np.array([np.nan if p is None else p for p, _ in rows])
    qts = np.array([np.nan if q is None else q for _, q in rows])
    np.testing.assert_allclose(whole["a"].to_numpy(dtype=float), vwap_array(prices, qts, 5), rtol=1e-9)
    np.testing.assert_allclose(whole["s"].to_numpy(dtype=float), ewm_recursive(prices, 5), rtol=1e-12)


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([(100.0, 1.0), (200.0, 3.0)], 175.0),
        ([(100.0, 1.0), (None, 3.0)], 25.0),
        ([(100.0, 1.0), (200.0, None)], 100.0),
        ([(None, 2.0)], 0.0),
        ([(100.0, 0.0)], None),
    ],
)
def test_weighted_average_price(spark, rows, expected):
    got = market.weighted_average_price(tape(spark, rows)).first()["wap"]
    assert got == (None if expected is None else pytest.approx(expected))


def test_results_ignore_partition_count_and_input_order(spark, data_dir):
    import os

    from voltline import jobs

    base = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = jobs.signal_flags(spark, base).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = jobs.signal_flags(spark, base).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    key = ["datetime_begin", "trade_exec_time", "trade_id", "price", "qt"]
    a = one.sort_values(key, na_position="last").reset_index(drop=True)
    b = seven.sort_values(key, na_position="last").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-12)
    shuffled = tape(spark, VWAP_EXAMPLE).orderBy(F.col("trade_id").desc()).repartition(3)
    got = signals.add_indicators(shuffled, {"v": 5}, {}).orderBy("trade_id").toPandas()["v"].tolist()
    for g, e in zip(got, VWAP_EXPECTED):
        assert (e is None and math.isnan(g)) or g == pytest.approx(e)
