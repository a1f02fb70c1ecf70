"""Anchor windows and the extracts that cut events and intervals to them.

One window per onset row: [onset - before, onset + after], both ends included. Windows are
unique per stay, so the joins below never multiply event rows. The window side is left to
adaptive execution: it is broadcast when its runtime size is under the broadcast threshold
and sort-merge joined (with skew splitting) beyond it, since the number of onsets grows
with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepanel.config import Preset, SEPSIS_PRESET
from carepanel.functions.time import seconds_between, shift_hours


def anchor_windows(onsets: DataFrame, preset: Preset = SEPSIS_PRESET,
                   onset_col: str = "suspected_infection_time") -> DataFrame:
    """stay_id, subject_id, onset, lo, hi for every onset row."""
    onset = F.col(onset_col)
    return onsets.select(
        "stay_id", "subject_id", onset.alias("onset"),
        shift_hours(onset, -preset.hours_before).alias("lo"),
        shift_hours(onset, preset.hours_after).alias("hi"),
    )


def events_in_window(events: DataFrame, windows: DataFrame, time_col: str,
                     key: str = "stay_id") -> DataFrame:
    """Events whose time lies in their stay's window (lo <= t <= hi); adds lo and hi."""
    w = windows.select(key, "lo", "hi")
    t = F.col(time_col)
    return events.join(w, key, "inner").where((t >= F.col("lo")) & (t <= F.col("hi")))


def intervals_in_window(intervals: DataFrame, windows: DataFrame, start: str = "starttime",
                        end: str = "endtime", key: str = "stay_id") -> DataFrame:
    """Intervals overlapping their stay's window (start <= hi and end >= lo; touching counts).

    Adds ``orig_start`` and ``orig_end`` and clips ``start`` and ``end`` to the window.
    """
    w = windows.select(key, "lo", "hi")
    s, e = F.col(start), F.col(end)
    return (intervals.join(w, key, "inner")
            .where((s <= F.col("hi")) & (e >= F.col("lo")))
            .withColumns({
                "orig_start": s, "orig_end": e,
                start: F.greatest(s, F.col("lo")), end: F.least(e, F.col("hi")),
            }))


def prorate(amount: str = "amount", start: str = "starttime", end: str = "endtime",
            orig_start: str = "orig_start", orig_end: str = "orig_end"):
    """amount x clipped seconds / original seconds; NULL for a NULL amount or zero length."""
    orig = seconds_between(orig_start, orig_end)
    return F.when(orig != 0, F.col(amount) * seconds_between(start, end) / orig)


def window_chart_readings(readings: DataFrame, windows: DataFrame,
                          item_ids: Sequence[int]) -> DataFrame:
    """In-window readings of the given items: stay_id, charttime, itemid, valuenum.

    The item filter is a literal IN list, so it reaches the Parquet scan.
    """
    r = readings.where(F.col("itemid").isin(list(item_ids))).select(
        "stay_id", "charttime", "itemid", "valuenum")
    return events_in_window(r, windows, "charttime").select(
        "stay_id", "charttime", "itemid", "valuenum")


def window_infusions(infusions: DataFrame, windows: DataFrame,
                     item_ids: Sequence[int]) -> DataFrame:
    """Infusions of the given items overlapping the window, clipped, amounts prorated."""
    i = infusions.where(F.col("itemid").isin(list(item_ids))).select(
        "stay_id", "itemid", "starttime", "endtime", "amount")
    return intervals_in_window(i, windows).select(
        "stay_id", "itemid", "starttime", "endtime", prorate().alias("amount"))


def window_pressor_doses(doses: DataFrame, windows: DataFrame,
                         dose: str = "norepinephrine_equivalent_dose") -> DataFrame:
    """Rate intervals overlapping the window, clipped; the rate is copied unchanged."""
    d = doses.select("stay_id", "starttime", "endtime", dose)
    return intervals_in_window(d, windows).select(
        "stay_id", "starttime", "endtime", F.col(dose).cast("double").alias(dose))
