"""Intervals to clock hours without expanding them to minutes.

An interval of n whole minutes has ticks at start + i minutes, i = 0 .. n - 1 (a final
part-minute is lost). Rather than one row per tick, each interval becomes one row per clock
hour it touches, with the number of its ticks in that hour computed in closed form. After
clipping to the observation window an interval touches at most the window's span in hours,
so the fan-out per row is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.functions.time import HOUR_US, MINUTE_US, epoch_micros, from_epoch_micros


def _floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def _ceil_div(a: Column, b: int) -> Column:
    return -_floor_div(-a, b)


def tick_hours(df: DataFrame, start: str = "starttime", end: str = "endtime",
               hour_col: str = "hour", ticks_col: str = "ticks") -> DataFrame:
    """One row per input interval and clock hour holding at least one of its minute ticks.

    Adds ``hour`` (the hour's start) and ``ticks`` (its ticks in that hour). Intervals with
    no whole minute, including reversed ones, give no rows.
    """
    s = epoch_micros(start)
    span = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    n = F.when(span > 0, (span / F.lit(MINUTE_US)).cast("long")).otherwise(F.lit(0))
    staged = df.withColumns({"_s": s, "_n": n}).where(F.col("_n") > 0)
    h0 = _floor_div(F.col("_s"), HOUR_US)
    h1 = _floor_div(F.col("_s") + (F.col("_n") - 1) * F.lit(MINUTE_US), HOUR_US)
    exploded = staged.withColumn("_h", F.explode(F.sequence(h0, h1)))
    hour_start = F.col("_h") * F.lit(HOUR_US)
    i_lo = F.greatest(F.lit(0), _ceil_div(hour_start - F.col("_s"), MINUTE_US))
    i_hi = F.least(F.col("_n") - 1,
                   _floor_div(hour_start + F.lit(HOUR_US - 1) - F.col("_s"), MINUTE_US))
    return (exploded
            .withColumns({ticks_col: (i_hi - i_lo + 1).cast("long"),
                          hour_col: from_epoch_micros(hour_start)})
            .drop("_s", "_n", "_h"))


def overlap_hours(df: DataFrame, start: str = "starttime", end: str = "endtime",
                  hour_col: str = "hour", seconds_col: str = "overlap_seconds") -> DataFrame:
    """One row per interval [start, end) and clock hour it overlaps for a positive time.

    Adds ``hour`` and ``overlap_seconds`` (with the fraction) and ``length_seconds`` of the
    whole interval. Empty and reversed intervals give no rows.
    """
    s, e = epoch_micros(start), epoch_micros(end)
    staged = df.withColumns({"_s": s, "_e": e}).where(F.col("_e") > F.col("_s"))
    h0 = _floor_div(F.col("_s"), HOUR_US)
    h1 = _floor_div(F.col("_e") - 1, HOUR_US)
    exploded = staged.withColumn("_h", F.explode(F.sequence(h0, h1)))
    hs = F.col("_h") * F.lit(HOUR_US)
    overlap = F.least(F.col("_e"), hs + F.lit(HOUR_US)) - F.greatest(F.col("_s"), hs)
    return (exploded
            .withColumns({hour_col: from_epoch_micros(hs),
                          seconds_col: overlap / F.lit(1e6),
                          "length_seconds": (F.col("_e") - F.col("_s")) / F.lit(1e6)})
            .drop("_s", "_e", "_h"))


def hour_grid(spans: DataFrame, first_col: str = "first_hour", last_col: str = "last_hour",
              hour_col: str = "hour") -> DataFrame:
    """Every clock hour from ``first_col`` to ``last_col`` of each row (both included)."""
    return spans.withColumn(
        hour_col, F.explode(F.sequence(F.col(first_col), F.col(last_col),
                                       F.expr("INTERVAL 1 HOUR"))))
