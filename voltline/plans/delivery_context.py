"""What a live run knows about a delivery besides its trades, at every instant of the delivery's lead window.

Spot prices and load data are published and revised over time. For each delivery hour,
:func:`delivery_context` lists the spot price, the load forecast and the last known forecast error from each instant
on at which one of them changes, between the opening of the lead window and its close. The error can come from any
earlier hour, so all load hours pass one scan in publication order. That scan sees a few rows per hour of the
calendar, however many trades there are, and touches only the deliveries whose window is open.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.functions import load as load_fn
from voltline.functions import time as tfn

LEAD_HOURS = 4
DEADLINE_HOURS = 2
_HOUR = 3_600_000_000
_SCANNED = "delivery bigint, at bigint, spot double, forecast double, actual double, filled double"


class _Known:
    """Newest values per hour, and the hours whose forecast error is known."""

    def __init__(self, lead: int, deadline: int) -> None:
        self.lead, self.deadline = lead, deadline
        self.values: dict[int, dict] = {}
        self.errors: dict[int, float] = {}
        self.hours: list[int] = []
        self.told: dict[int, tuple] = {}

    def take(self, kind: str, hour: int, spot: float | None, forecast: float | None, actual: float | None, error: float | None) -> None:
        mine = self.values.setdefault(hour, {"spot": None, "forecast": None, "actual": None, "load": False})
        if kind == "spot":
            mine["spot"] = spot
        elif kind == "load":
            mine.update(forecast=forecast, actual=actual, load=True)
            if error is None and hour in self.errors:
                del self.errors[hour]
                self.hours.remove(hour)
            elif error is not None:
                if hour not in self.errors:
                    insort(self.hours, hour)
                self.errors[hour] = error

    def changes(self, at: int) -> Iterator[tuple]:
        """The context of each delivery that is open at ``at``, unless it is as it was."""
        delivery = -(-(at + self.deadline + 1) // _HOUR) * _HOUR
        while delivery <= at + self.lead:
            mine = self.values.get(delivery)
            if mine:
                before = bisect_right(self.hours, delivery)
                filled = self.errors[self.hours[before - 1]] if before and mine["load"] else None
                now = mine["spot"], mine["forecast"], mine["actual"], filled
                if self.told.get(delivery) != now:
                    self.told[delivery] = now
                    yield delivery, at, *now
            delivery += _HOUR


def delivery_context(spot_steps: DataFrame, load_steps: DataFrame, lead_hours: float = LEAD_HOURS, deadline_hours: float = DEADLINE_HOURS) -> DataFrame:
    """Per delivery hour and instant ``at``: spot price and load measures that hold from then on.

    ``spot_steps`` has ``hour``, ``at`` and ``spot``; ``load_steps`` has ``hour``, ``at``, ``forecast`` and ``actual``, each
    row the newest values of its hour from ``at`` on (NULL: from the start). The first row of a delivery is at
    ``lead_hours`` before it, the last before ``deadline_hours`` before it; if both are equal, only the first is given. A delivery without a
    load row of its own has no error, and hours without any row are left out.
    """
    lead = round(lead_hours * _HOUR)
    deadline = min(round(deadline_hours * _HOUR), lead - 1)
    error = load_fn.percent_error(F.col("forecast"), F.col("actual"))
    load = load_steps.select(F.lit("load").alias("kind"), "hour", "at", "forecast", "actual", error.alias("error"))
    spot = spot_steps.select(F.lit("spot").alias("kind"), "hour", "at", "spot")
    hours = load.select("hour").unionAll(spot.select("hour")).distinct()
    opens = hours.select(F.lit("open").alias("kind"), "hour", (F.col("hour") - tfn.duration_hours(lead_hours)).alias("at"))
    events = load.unionByName(spot, allowMissingColumns=True).unionByName(opens, allowMissingColumns=True)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, now, out = _Known(lead, deadline), None, []
        for batch in batches:
            for at, *event in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                # Publication times may be NULL, which turns the column into floats.
                at = None if at is None else int(at)
                if at != now and now is not None:
                    out += known.changes(now)
                now = at
                known.take(*event)
            yield pd.DataFrame(out, columns=["delivery", "at", "spot", "forecast", "actual", "filled"])
            out = []
        if now is not None:
            yield pd.DataFrame(known.changes(now), columns=["delivery", "at", "spot", "forecast", "actual", "filled"])

    ordered = (
        events.select(F.unix_micros("at").alias("at"), "kind", F.unix_micros("hour").alias("hour"), "spot", "forecast", "actual", "error")
        .repartition(1)
        .sortWithinPartitions(F.asc_nulls_first("at"))
    )
    estimate = load_fn.estimated_actual(F.col("forecast"), F.col("filled"))
    return ordered.mapInPandas(scan, _SCANNED).select(
        F.timestamp_micros("delivery").alias("datetime_begin"),
        F.timestamp_micros("at").alias("at"),
        "spot",
        "actual",
        "forecast",
        load_fn.percent_error(F.col("forecast"), F.col("actual")).alias("pct_delta"),
        F.col("filled").alias("pct_delta_filled"),
        estimate.alias("estimated_actual"),
        load_fn.forecasted_delta(F.col("forecast"), estimate).alias("forecasted_delta"),
    )
