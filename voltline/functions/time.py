"""Time arithmetic on columns: lookback cutoffs, the trading lead window, horizons.

All instants are UTC. ``as_of`` replaces the wall clock of a live run, so a
backtest and a live run share one definition.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-01-01 00:00:00"
DEFAULT_TOTAL_HOURS = 24
DEFAULT_ZONE = "Europe/Copenhagen"


def instant(value: str | dt.datetime | Column) -> Column:
    """A UTC timestamp literal from ISO text, a datetime (naive means UTC) or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(value)))


def duration_hours(hours: float) -> Column:
    """A day-time interval of ``hours`` hours (fractions allowed, microsecond precision)."""
    seconds = Decimal(str(hours)) * 3600
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds.quantize(Decimal("0.000001"))))


def lookback_cutoff(as_of, total_hours: float) -> Column:
    """``as_of - total_hours``: the earliest delivery a trade query keeps."""
    return instant(as_of) - duration_hours(total_hours)


def local_lookback_cutoff(as_of, total_hours: float, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time of ``as_of`` in ``zone`` read as a UTC instant, minus ``total_hours``.

    The price and load queries of the signal measure their lookback from local
    wall time; with ``zone="UTC"`` this equals :func:`lookback_cutoff`.
    """
    return F.from_utc_timestamp(instant(as_of), zone) - duration_hours(total_hours)


def in_lead_window(exec_time: Column, delivery_start: Column, earliest_h: float = 4, latest_h: float = 2) -> Column:
    """True if a trade executed between ``earliest_h`` and ``latest_h`` hours before delivery, ends included."""
    return exec_time.between(delivery_start - duration_hours(earliest_h), delivery_start - duration_hours(latest_h))


def hour_floor(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def tracking_target(now: Column, lead_h: float = 4) -> Column:
    """Delivery a live run started at ``now`` tracks: the hour start of ``now + lead_h``."""
    return hour_floor(now + duration_hours(lead_h))


def tracking_deadline(now: Column, stop_h: float = 2) -> Column:
    """When that run gives up: the hour start of ``now + stop_h``."""
    return hour_floor(now + duration_hours(stop_h))
