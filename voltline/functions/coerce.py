"""Lenient parsing of exported text into typed values, all JVM-side.

Text that cannot be read becomes NULL instead of failing the job: the patterns
below accept only the documented layouts, and the final conversion uses the
``try_*`` functions so that impossible dates (a 30th of February, hour 25)
also turn into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_ASCII_TRIM = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"

# Accepted instant layout: date, optional time (HH:MM, optional :SS and 1-6 fraction digits),
# optional zone Z, +HH, +HHMM or +HH:MM.
_INSTANT = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)

# Accepted number layout: optional sign, digits with optional point and fraction, optional exponent.
_NUMBER = r"^[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?$"
_INFINITY = r"^([+-]?)(?i:inf|infinity)$"


def ascii_trim(text: Column) -> Column:
    return F.regexp_replace(text, _ASCII_TRIM, "")


def parse_instant(text: Column) -> Column:
    """ISO-like text to a UTC timestamp; no zone means UTC, bad text gives NULL."""
    s = ascii_trim(text)
    ok = s.rlike(_INSTANT)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _INSTANT, i)

    hh = F.when(part(2) == "", F.lit("00")).otherwise(part(2))
    mi = F.when(part(3) == "", F.lit("00")).otherwise(part(3))
    ss = F.when(part(4) == "", F.lit("00")).otherwise(part(4))
    frac = F.rpad(part(5), 6, "0")
    zone = part(6)
    offset = (
        F.when(zone.isin("", "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    canonical = F.concat(part(1), F.lit(" "), hh, F.lit(":"), mi, F.lit(":"), ss, F.lit("."), frac, offset)
    return F.when(ok, F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))


def parse_number(text: Column) -> Column:
    """Plain decimal or scientific text to a double; ``inf``/``infinity`` give infinities, the rest NULL."""
    s = ascii_trim(text)
    inf_sign = F.regexp_extract(s, _INFINITY, 1)
    return (
        F.when(s.rlike(_NUMBER), s.try_cast("double"))
        .when(s.rlike(_INFINITY), F.when(inf_sign == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def nan_to_null(x: Column) -> Column:
    """NaN compares as the largest double in Spark; turn it into NULL at the boundary."""
    return F.when(~F.isnan(x), x)
