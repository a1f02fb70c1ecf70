"""Time arithmetic on TIMESTAMP_NTZ columns that does not depend on the session time zone.

All event times are wall-clock timestamps without a zone. ``date_trunc`` and the casts to
``long`` would go through the session zone, so these helpers work on the field values or on
microsecond differences from a zone-free epoch literal instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000



def epoch() -> Column:
    """The zone-free epoch; differences against it give microseconds since 1970-01-01 00:00."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ value."""
    return F.timestamp_diff("MICROSECOND", epoch(), _col(ts))


def from_epoch_micros(us) -> Column:
    """TIMESTAMP_NTZ from microseconds since the epoch."""
    return F.timestamp_add("MICROSECOND", _col(us), epoch())


def floor_hour(ts) -> Column:
    """Start of the clock hour holding ``ts``, still TIMESTAMP_NTZ."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def shift_hours(ts, hours: int) -> Column:
    """``ts`` moved by a whole number of hours (negative moves back)."""
    return F.timestamp_add("HOUR", F.lit(hours), _col(ts))


def seconds_between(start, end) -> Column:
    """Elapsed seconds from ``start`` to ``end``, with the fraction."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1e6)


def minutes_between(start, end) -> Column:
    """Elapsed minutes from ``start`` to ``end``, with the fraction."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(6e7)
