"""Hourly action tables: fluid volumes and vasopressor peaks, with discrete dose levels.

All hourly results come from :func:`tick_hours` rows aggregated by (stay, [fluid,] hour):
aggregations that combine partially before the shuffle. Spans and zero-filled grids are
per stay (and fluid), at most the window's span in hours long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepanel.config import Preset, SEPSIS_PRESET
from carepanel.functions.time import minutes_between
from carepanel.functions.values import discretize
from carepanel.operators.intervals import overlap_hours, tick_hours

DOSE = "norepinephrine_equivalent_dose"
# Volumes are sums of per-minute shares; rounding before binning keeps 12.5 at level 2.
LEVEL_DIGITS = 9


def interval_rates(window_infusions: DataFrame, items: DataFrame) -> DataFrame:
    """Clipped infusions of the given items with duration (minutes) and value per minute.

    ``items`` holds itemid and abbr of the wanted action items (a small dictionary frame).
    """
    d = minutes_between("starttime", "endtime")
    return (window_infusions.join(F.broadcast(items.select("itemid", "abbr")), "itemid")
            .select("stay_id", "abbr", "starttime", "endtime", "amount",
                    d.alias("duration"))
            .withColumn("value_per_minute",
                        F.when(F.col("duration") != 0, F.col("amount") / F.col("duration"))))


def interval_durations(window_doses: DataFrame) -> DataFrame:
    """Clipped rate intervals with their duration in minutes."""
    return window_doses.select(
        "stay_id", "starttime", "endtime", F.col(DOSE).cast("double").alias(DOSE),
        minutes_between("starttime", "endtime").alias("duration"))


def hourly_volumes(rates: DataFrame) -> DataFrame:
    """Volume per stay, fluid and clock hour from whole-minute ticks (overlaps add).

    Only hours with at least one tick of a known value per minute appear.
    """
    t = tick_hours(rates.where(F.col("value_per_minute").isNotNull()))
    return (t.groupBy("stay_id", "abbr", "hour")
            .agg(F.sum(F.col("ticks") * F.col("value_per_minute")).alias("volume")))


def hourly_volumes_exact(rates: DataFrame) -> DataFrame:
    """Volume per stay, fluid and clock hour, prorated by exact overlap of [start, end)."""
    src = rates.where(F.col("amount").isNotNull() & (F.col("duration") > 0))
    o = overlap_hours(src)
    share = F.col("amount") * F.col("overlap_seconds") / F.col("length_seconds")
    return (o.withColumn("share", share).where(F.col("share") > 0)
            .groupBy("stay_id", "abbr", "hour").agg(F.sum("share").alias("volume")))


def hourly_peaks(window_doses: DataFrame) -> DataFrame:
    """Peak known rate per stay and clock hour with dosing, and the number of its ticks."""
    t = tick_hours(window_doses.where(F.col(DOSE).isNotNull()))
    return (t.groupBy("stay_id", "hour")
            .agg(F.max(DOSE).alias("peak_dose"), F.sum("ticks").cast("long").alias("ticks")))


def _fill_hours(per_hour: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Every hour from the first to the last hour of each key group, keeping ``columns``
    on hours that had rows and NULL in between.

    ``per_hour`` must be clustered by the first key; each row expands to the hours up to
    the next row of its group, so no grid is built and no join is needed.
    """
    group = Window.partitionBy(*keys).orderBy("hour")
    until = F.coalesce(F.timestamp_add("HOUR", F.lit(-1), F.lead("hour").over(group)),
                       F.col("hour"))
    expanded = per_hour.withColumn("_until", until).select(
        *keys, F.col("hour").alias("_present"), *columns,
        F.explode(F.sequence(F.col("hour"), F.col("_until"), F.expr("INTERVAL 1 HOUR")))
        .alias("hour"))
    here = F.col("hour") == F.col("_present")
    return expanded.select(*keys, "hour", *[F.when(here, F.col(c)).alias(c) for c in columns])


def hourly_pressor_actions(window_doses: DataFrame, preset: Preset = SEPSIS_PRESET) -> DataFrame:
    """Every hour from a stay's first to its last tick: peak rate (0 if none) and its level.

    Ticks with an unknown rate still extend the span. The per-hour peaks (at most one row
    per hour of the window) are clustered by stay once and the hours between them filled.
    Columns: stay_id, starttime, norepinephrine_equivalent_dose, Discretized_vasopressors.
    """
    per_hour = (tick_hours(window_doses)
                .groupBy("stay_id", "hour").agg(F.max(DOSE).alias("peak"))
                .repartition("stay_id"))
    filled = _fill_hours(per_hour, ["stay_id"], ["peak"])
    dose = F.coalesce(F.col("peak"), F.lit(0.0))
    return filled.select("stay_id", F.col("hour").alias("starttime"), dose.alias(DOSE),
                         discretize(dose, preset.pressor_edges).alias("Discretized_vasopressors"))


def hourly_fluid_actions(rates: DataFrame, preset: Preset = SEPSIS_PRESET,
                         how: str = "inner") -> DataFrame:
    """Hourly volume of each fluid, zero-filled inside each fluid's own span, their total
    and its level.

    With ``how='inner'`` only hours inside the span of every fluid are kept (a stay that
    lacks a fluid has no rows); ``how='outer'`` keeps the union, missing fluids as 0.
    Per-hour volumes are clustered by stay once; filling each fluid's span and pivoting
    the fluids into columns then need no further shuffle. Columns: starttime, one
    ``<fluid>_per_hour`` per fluid (sorted by name), IV_fluid_bolus_per_hour,
    Discretized_IV_fluid_bolus, stay_id.
    """
    if how not in ("inner", "outer"):
        raise ValueError("how must be 'inner' or 'outer'")
    fluids = sorted(preset.fluids)
    vpm = F.col("value_per_minute")
    per_hour = (tick_hours(rates.where(F.col("abbr").isin(fluids)))
                .groupBy("stay_id", "abbr", "hour")
                .agg(F.sum(F.when(vpm.isNotNull(), F.col("ticks") * vpm)).alias("volume"))
                .repartition("stay_id"))
    filled = (_fill_hours(per_hour, ["stay_id", "abbr"], ["volume"])
              .withColumn("volume", F.coalesce("volume", F.lit(0.0))))
    wide = (filled.groupBy("stay_id", "hour").pivot("abbr", fluids)
            .agg(F.first("volume")))
    cols = {f: F.col(f"`{f}`") for f in fluids}
    if how == "inner":
        present = None
        for c in cols.values():
            present = c.isNotNull() if present is None else present & c.isNotNull()
        wide = wide.where(present)
    total = None
    for c in cols.values():
        v = F.coalesce(c, F.lit(0.0))
        total = v if total is None else total + v
    return wide.select(
        F.col("hour").alias("starttime"),
        *[F.coalesce(c, F.lit(0.0)).alias(f"{f}_per_hour") for f, c in cols.items()],
        total.alias("IV_fluid_bolus_per_hour"),
        discretize(F.round(total, LEVEL_DIGITS), preset.fluid_edges)
        .alias("Discretized_IV_fluid_bolus"),
        "stay_id")


def dose_level_counts(fluid_actions: DataFrame, pressor_actions: DataFrame,
                      levels: int = 5) -> DataFrame:
    """Stay-hours and distinct stays at each fluid and vasopressor level; empty levels as 0."""
    f = fluid_actions.select(F.lit("fluid").alias("action"),
                             F.col("Discretized_IV_fluid_bolus").alias("level"), "stay_id")
    p = pressor_actions.select(F.lit("vasopressor").alias("action"),
                               F.col("Discretized_vasopressors").alias("level"), "stay_id")
    counts = (f.unionByName(p).groupBy("action", "level")
              .agg(F.count(F.lit(1)).alias("hours"), F.count_distinct("stay_id").alias("stays")))
    spark = fluid_actions.sparkSession
    frame = spark.createDataFrame(
        [(a, lv) for a in ("fluid", "vasopressor") for lv in range(1, levels + 1)],
        "action string, level int")
    return (frame.join(counts, ["action", "level"], "left")
            .select("action", "level",
                    F.coalesce("hours", F.lit(0)).cast("long").alias("hours"),
                    F.coalesce("stays", F.lit(0)).cast("long").alias("stays")))


def action_series_coverage(cohort: DataFrame, fluid_actions: DataFrame,
                           pressor_actions: DataFrame) -> DataFrame:
    """Cohort stays with and without an hourly fluid and vasopressor series, in one row."""
    fl = fluid_actions.select("stay_id").distinct().withColumn("f", F.lit(1))
    pr = pressor_actions.select("stay_id").distinct().withColumn("p", F.lit(1))
    joined = (cohort.select("stay_id").join(fl, "stay_id", "left")
              .join(pr, "stay_id", "left"))
    one = joined.agg(F.count(F.lit(1)).alias("n"), F.count("f").alias("wf"),
                     F.count("p").alias("wp"))
    return one.select(
        F.col("n").cast("long").alias("cohort_stays"),
        F.col("wf").cast("long").alias("with_fluid_series"),
        (F.col("n") - F.col("wf")).cast("long").alias("without_fluid_series"),
        F.col("wp").cast("long").alias("with_pressor_series"),
        (F.col("n") - F.col("wp")).cast("long").alias("without_pressor_series"))


def stay_action_summary(cohort: DataFrame, window_fluids: DataFrame, fluid_actions: DataFrame,
                        pressor_actions: DataFrame) -> DataFrame:
    """Per cohort stay: clipped fluid volume, hours with vasopressor, peak rate, top fluid level.

    ``window_fluids`` holds the in-window infusion rows of the fluids only.
    """
    ml = window_fluids.groupBy("stay_id").agg(F.sum("amount").alias("fluid_ml"))
    pr = pressor_actions.groupBy("stay_id").agg(
        F.count_if(F.col(DOSE) > 0).alias("pressor_hours"), F.max(DOSE).alias("peak_dose"))
    fl = fluid_actions.groupBy("stay_id").agg(
        F.max("Discretized_IV_fluid_bolus").alias("max_fluid_level"))
    return (cohort.select("stay_id").join(ml, "stay_id", "left").join(pr, "stay_id", "left")
            .join(fl, "stay_id", "left")
            .select("stay_id",
                    F.coalesce("fluid_ml", F.lit(0.0)).alias("fluid_ml"),
                    F.coalesce("pressor_hours", F.lit(0)).cast("long").alias("pressor_hours"),
                    "peak_dose",
                    F.col("max_fluid_level").cast("int").alias("max_fluid_level")))
