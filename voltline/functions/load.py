"""Scalar formulas of the load forecast correction.

Division uses ``try_divide`` so that a zero or missing divisor gives NULL in
ANSI mode instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_error(forecast: Column, actual: Column) -> Column:
    """``(forecast - actual) / actual * 100``; NULL if either is NULL or ``actual`` is 0."""
    return F.try_divide(forecast - actual, actual) * F.lit(100.0)


def estimated_actual(forecast: Column, pct_filled: Column) -> Column:
    """Forecast corrected by the last known error: ``forecast / (1 + pct / 100)``.

    NULL when ``pct`` is NULL or exactly -100, or when ``forecast`` is NULL.
    """
    return F.try_divide(forecast, F.lit(1.0) + pct_filled / F.lit(100.0))


def forecasted_delta(forecast: Column, estimated: Column) -> Column:
    """How far the forecast overshoots the corrected estimate (negative: under-forecast)."""
    return forecast - estimated
