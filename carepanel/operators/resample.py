"""Irregular readings to regular hourly series, and the wide hourly state panel.

A series is one stay and one item. Its grid is every clock hour from the hour of its first
reading to the hour of its last, so a series clipped to the observation window has at most
the window's span in hours. Readings are first reduced to one row per (series, time) and
then per (series, hour), both aggregations that combine partially before the shuffle; the
per-series windows below (interpolation, filling) then see at most one row per grid hour,
however many readings a series holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepanel.config import Preset, SEPSIS_PRESET
from carepanel.functions.time import HOUR_US, epoch_micros, floor_hour

SERIES = ("stay_id", "itemid")


def _per_time(readings: DataFrame) -> DataFrame:
    """One row per series and exact time: copies, and sum and count of known values."""
    return (readings.groupBy("stay_id", "itemid", "abbr", "charttime")
            .agg(F.count(F.lit(1)).alias("copies"), F.sum("value").alias("vsum"),
                 F.count("value").alias("vcount"))
            .withColumn("offset_us", F.pmod(epoch_micros("charttime"), F.lit(HOUR_US))))


def _per_hour(readings: DataFrame) -> DataFrame:
    """One row per series and clock hour holding readings, with everything the hourly
    samplers need; then clustered by series, at most one row per grid hour."""
    t = _per_time(readings).withColumn("hour", floor_hour("charttime"))
    on = F.col("offset_us") == 0
    known = F.col("vcount") > 0
    return (t.groupBy("stay_id", "itemid", "abbr", "hour").agg(
        F.sum("copies").alias("n"), F.max("copies").alias("max_copies"),
        F.min("charttime").alias("t0"), F.max("charttime").alias("t1"),
        F.min("offset_us").alias("off_lo"), F.max("offset_us").alias("off_hi"),
        F.sum(F.when(on, F.col("vsum"))).alias("on_sum"),
        F.sum(F.when(on, F.col("vcount"))).alias("on_count"),
        F.sum("vsum").alias("all_sum"), F.sum("vcount").alias("all_count"),
        F.max(F.when(known, F.struct(F.col("charttime").alias("t"),
                                     (F.col("vsum") / F.col("vcount")).alias("v"))))
        .alias("latest"))
        .repartition(*SERIES))


def hourly_series(readings: DataFrame) -> DataFrame:
    """Every grid hour of every series with its exact, mean and as-of samples.

    Input columns: stay_id, itemid, abbr, charttime, value. A series' grid runs from the
    hour of its first reading to the hour of its last (readings without a value count for
    the span). Output: stay_id, itemid, abbr, hour, exact, mean, as_of.

    * ``exact``: mean of known values stamped exactly on the hour, other readings
      discarded; in a series of at least three readings spaced exactly one hour apart,
      every reading moves to the hour holding it.
    * ``mean``: mean of all known values within [hour, hour + 1 h).
    * ``as_of``: the latest known reading at or before the hour (the mean of values that
      share that time).

    Readings are reduced per (series, time) and per (series, hour) by aggregations that
    combine partially before each shuffle, then clustered by series once; the grid is made
    by filling each gap from the row before it, and all later windows reuse the clustering.
    """
    ph = _per_hour(readings)
    series = Window.partitionBy(*SERIES)
    span_us = F.timestamp_diff("MICROSECOND", F.min("t0").over(series),
                               F.max("t1").over(series))
    n = F.sum("n").over(series)
    hourly = ((n >= 3) & (F.max("max_copies").over(series) == 1)
              & (F.min("off_lo").over(series) == F.max("off_hi").over(series))
              & (span_us == (n - 1) * F.lit(HOUR_US)))
    nxt = F.lead("hour").over(series.orderBy("hour"))
    last_hour = F.coalesce(F.timestamp_add("HOUR", F.lit(-1), nxt), F.col("hour"))
    present = ph.withColumns({"_hourly": hourly, "_last": last_hour})
    exact = F.when(F.col("_hourly"), F.when(F.col("all_count") > 0,
                                            F.col("all_sum") / F.col("all_count"))) \
        .otherwise(F.when(F.col("on_count") > 0, F.col("on_sum") / F.col("on_count")))
    grid = present.select(
        "stay_id", "itemid", "abbr", F.col("hour").alias("_present"),
        F.explode(F.sequence(F.col("hour"), F.col("_last"), F.expr("INTERVAL 1 HOUR")))
        .alias("hour"),
        exact.alias("_exact"),
        F.when(F.col("all_count") > 0, F.col("all_sum") / F.col("all_count")).alias("_mean"),
        F.when(F.col("on_count") > 0, F.col("on_sum") / F.col("on_count")).alias("_on"),
        F.col("latest.v").alias("_latest"))
    here = F.col("hour") == F.col("_present")
    before = series.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    latest_before = F.last(F.when(here, F.col("_latest")), ignorenulls=True).over(before)
    return grid.select(
        "stay_id", "itemid", "abbr", "hour",
        F.when(here, F.col("_exact")).alias("exact"),
        F.when(here, F.col("_mean")).alias("mean"),
        F.coalesce(F.when(here, F.col("_on")), latest_before).alias("as_of"))


def series_grid(readings: DataFrame) -> DataFrame:
    """Grid hours of every series: stay_id, itemid, abbr, hour."""
    return hourly_series(readings).select("stay_id", "itemid", "abbr", "hour")


def on_hour_samples(readings: DataFrame) -> DataFrame:
    """Exact hourly sampling (see :func:`hourly_series`): stay_id, itemid, abbr, hour, value."""
    return hourly_series(readings).select("stay_id", "itemid", "abbr", "hour",
                                          F.col("exact").alias("value"))


def hourly_mean_samples(readings: DataFrame) -> DataFrame:
    """Hourly sampling by the mean of all known values within [hour, hour + 1 h)."""
    return hourly_series(readings).select("stay_id", "itemid", "abbr", "hour",
                                          F.col("mean").alias("value"))


def hourly_as_of(readings: DataFrame) -> DataFrame:
    """Hourly sampling by the latest known reading at or before each grid hour."""
    return hourly_series(readings).select("stay_id", "itemid", "abbr", "hour",
                                          F.col("as_of").alias("value"))


def forward_fill(samples: DataFrame) -> DataFrame:
    """Each NULL takes the latest earlier known value of its series; leading NULLs stay."""
    w = (Window.partitionBy(*SERIES).orderBy("hour")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return samples.withColumn("value", F.last("value", ignorenulls=True).over(w))


def interpolate(samples: DataFrame) -> DataFrame:
    """Linear interpolation in whole hours between known values; the last known value is
    carried to the end of the series; leading NULLs stay NULL.

    The previous and next known points come from two running windows, one in each
    direction, so no frame reaches to the end of the series.
    """
    idx = (F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("hour"))
           .cast("double"))
    pt = F.when(F.col("value").isNotNull(), F.struct(idx.alias("h"), F.col("value").alias("v")))
    fwd = (Window.partitionBy(*SERIES).orderBy("hour")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bwd = (Window.partitionBy(*SERIES).orderBy(F.col("hour").desc())
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = (samples.withColumn("_h", idx)
         .withColumn("_prev", F.last(pt, ignorenulls=True).over(fwd))
         .withColumn("_next", F.last(pt, ignorenulls=True).over(bwd)))
    lin = (F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v"))
           * (F.col("_h") - F.col("_prev.h")) / (F.col("_next.h") - F.col("_prev.h")))
    value = (F.when(F.col("value").isNotNull(), F.col("value"))
             .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), lin)
             .when(F.col("_prev").isNotNull(), F.col("_prev.v")))
    return s.withColumn("value", value).drop("_h", "_prev", "_next")


def panel_row_hours(samples: DataFrame, items: DataFrame) -> DataFrame:
    """Hours in the union of a stay's series spans, with the first dictionary ordinal that
    covers each and the number of series covering it."""
    return (samples.join(F.broadcast(items.select("itemid", "ordinal")), "itemid")
            .groupBy("stay_id", "hour")
            .agg(F.min("ordinal").cast("int").alias("first_ordinal"),
                 F.count(F.lit(1)).cast("int").alias("features")))


def dense_panel(interpolated: DataFrame, items: Sequence[tuple[int, str, int]],
                ordered: bool = True) -> DataFrame:
    """One row per panel hour with the values of all given items as one array.

    ``items`` are (itemid, abbr, ordinal) of every item in ``interpolated``. Panel hours are
    those in the span of any of a stay's series. Gaps are filled with the stay's own mean of the
    feature. With ``ordered`` an hour is filled only when the first feature covering it comes no later
    in the dictionary than the item, which is what merging features one by one and imputing after each
    merge produces.

    A series becomes one array where it already lies, and a stay's arrays meet in the only shuffle: at
    most one value for each hour of the observation window and item. Output: stay_id, hour, values
    (array<double> in dictionary order).
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    points = F.sort_array(F.collect_list(F.struct("hour", "value")))
    series = interpolated.groupBy("stay_id", "itemid").agg(points.alias("points"),
                                                           F.avg("value").alias("mean"))
    series = series.select("stay_id", "itemid", F.struct(
        F.timestamp_diff("HOUR", epoch, F.col("points")[0]["hour"]).alias("first"),
        F.col("points.value").alias("values"), "mean").alias("series"))
    stays = series.groupBy("stay_id").agg(
        F.map_from_entries(F.collect_list(F.struct("itemid", "series"))).alias("of"))

    items = sorted(items, key=lambda t: t[2])
    known = F.array(*[F.struct(F.lit(o).alias("ordinal"), F.try_element_at(
        "of", F.lit(i).cast("long")).alias("s")) for i, _, o in items])
    end = lambda x: x["s"]["first"] + F.size(x["s"]["values"])
    covers = lambda x, h: x["s"].isNotNull() & (h >= x["s"]["first"]) & (h < end(x))
    hours = F.sequence(F.array_min(F.transform("known", lambda x: x["s"]["first"])),
                       F.array_max(F.transform("known", end)) - 1)
    opened = F.transform(hours, lambda h: F.struct(h.alias("h"), F.get(
        F.filter("known", lambda x: covers(x, h)), F.lit(0))["ordinal"].alias("first_ordinal")))

    def value(x, hour):
        mean = x["s"]["mean"]
        if ordered:
            mean = F.when(hour["first_ordinal"] <= x["ordinal"], mean)
        at = (hour["h"] - x["s"]["first"]).cast("int")
        return F.coalesce(F.when(covers(x, hour["h"]), F.get(x["s"]["values"], at)), mean)

    filled = F.transform(F.filter(opened, lambda h: h["first_ordinal"].isNotNull()),
                         lambda h: F.struct(h["h"].alias("h"), F.transform(
                             "known", lambda x: value(x, h)).alias("values")))
    return (stays.select("stay_id", known.alias("known"))
            .select("stay_id", F.inline(filled))
            .select("stay_id", F.timestamp_add("HOUR", F.col("h"), epoch).alias("hour"), "values"))


def imputed_values(panel: DataFrame, items: Sequence[tuple[int, str, int]]) -> DataFrame:
    """The values of :func:`dense_panel` as one row per panel hour and item.

    Output: stay_id, hour, itemid, abbr, ordinal, value.
    """
    names = F.array(*[F.struct(F.lit(i).cast("long").alias("itemid"), F.lit(a).alias("abbr"),
                               F.lit(o).cast("int").alias("ordinal"))
                      for i, a, o in sorted(items, key=lambda t: t[2])])
    return (panel.select("stay_id", "hour", F.inline(F.arrays_zip(
        names.alias("item"), F.col("values").alias("value"))))
        .select("stay_id", "hour", "item.*", "value"))


def temperature_merge(interpolated: DataFrame, preset: Preset = SEPSIS_PRESET) -> DataFrame:
    """Fahrenheit completed from Celsius x 9/5 + 32 per stay and hour with either series."""
    t = (interpolated.where(F.col("abbr").isin(preset.fahrenheit, preset.celsius))
         .groupBy("stay_id", "hour")
         .agg(F.max(F.when(F.col("abbr") == preset.fahrenheit, F.col("value"))).alias("f"),
              F.max(F.when(F.col("abbr") == preset.celsius, F.col("value"))).alias("c")))
    return t.select("stay_id", "hour",
                    F.coalesce(F.col("f"), F.col("c") * 9.0 / 5.0 + 32.0).alias(preset.fahrenheit),
                    (F.col("f").isNull() & F.col("c").isNotNull()).alias("from_celsius"))


def panel_columns(items: Sequence[tuple[int, str, int]], preset: Preset) -> dict[str, Column]:
    """The value of each feature in a row of :func:`dense_panel`, in dictionary order.

    When the unit-merge trigger item is among the features, missing Fahrenheit is completed from
    Celsius and Celsius is left out.
    """
    value = {a: F.col("values")[k] for k, (_, a, _) in enumerate(sorted(items, key=lambda t: t[2]))}
    f, c = preset.fahrenheit, preset.celsius
    if preset.unit_merge_trigger in value and c in value:
        converted = value.pop(c) * 9.0 / 5.0 + 32.0
        if f in value:
            value[f] = F.coalesce(value[f], converted)
        else:
            value = {f: converted} | value
    return value


def wide_panel(panel: DataFrame, items: Sequence[tuple[int, str, int]],
               preset: Preset = SEPSIS_PRESET) -> DataFrame:
    """The wide hourly state panel: chartdatetime, one column per feature, and stay_id."""
    return panel.select(F.col("hour").alias("chartdatetime"),
                        *[v.alias(a) for a, v in panel_columns(items, preset).items()], "stay_id")


def hourly_sums(readings: DataFrame, items: DataFrame) -> DataFrame:
    """Sum and number of the readings with a value per stay, item and clock hour, unscaled."""
    sums = (readings.where(F.col("valuenum").isNotNull())
            .groupBy("stay_id", "itemid", floor_hour("charttime").alias("hour"))
            .agg(F.sum("valuenum").alias("total"), F.count(F.lit(1)).alias("readings")))
    return (sums.join(items.select("itemid", "abbr"), "itemid")
            .select("stay_id", "itemid", "abbr", "hour", "total", "readings"))
