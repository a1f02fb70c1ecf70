"""Cohort selection: six inclusion and exclusion rules over onset rows.

Every rule is evaluated against the unfiltered input tables and turned into a boolean flag
per onset row; the cohort keeps rows with no flag set. Each lookup is reduced to distinct
keys before it is joined back, so no join multiplies onset rows, and all per-patient and
per-stay summaries are plain aggregations that combine partially before the shuffle, so a
patient or stay holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepanel.config import Preset, SEPSIS_PRESET
from carepanel.functions.time import epoch_micros, floor_hour, shift_hours
from carepanel.operators.windows import events_in_window

FLAGS = ("short_stay", "gapped", "no_adult_admission", "no_target_unit",
         "not_first_episode", "death_after_window")


def short_stays(stay_hours: DataFrame, preset: Preset = SEPSIS_PRESET) -> DataFrame:
    """Stays whose hourly records span less than the minimum: stay_id, span_hours, first_hr, last_hr."""
    return (stay_hours.groupBy("stay_id")
            .agg(F.min("hr").alias("first_hr"), F.max("hr").alias("last_hr"))
            .withColumn("span_hours", (F.col("last_hr") - F.col("first_hr")).cast("int"))
            .where(F.col("span_hours") < preset.min_stay_span_hours)
            .select("stay_id", "span_hours", "first_hr", "last_hr"))


def reading_gaps(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Longest silence between consecutive in-window readings of each onset's stay.

    Returns stay_id, readings, max_gap_seconds (NULL for a single reading).

    Repeated timestamps are first collapsed with a count (a gap of 0 between copies), then the
    distinct times are split by clock hour: gaps inside an hour come from a window over that
    hour only, and gaps across hours from the first and last time of consecutive non-empty
    hours, of which a window holds at most its span in hours. A stay with a very large
    share of the readings is thus spread over many tasks.
    """
    inw = events_in_window(readings.select("stay_id", "charttime"), windows, "charttime")
    times = (inw.groupBy("stay_id", "charttime").agg(F.count(F.lit(1)).alias("copies"))
             .withColumn("us", epoch_micros("charttime"))
             .withColumn("bucket", floor_hour("charttime")))
    in_bucket = Window.partitionBy("stay_id", "bucket").orderBy("us")
    buckets = (times.withColumn("gap", F.col("us") - F.lag("us").over(in_bucket))
               .groupBy("stay_id", "bucket")
               .agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"),
                    F.max("gap").alias("inner_gap"), F.sum("copies").alias("rows"),
                    F.max("copies").alias("max_copies")))
    across = Window.partitionBy("stay_id").orderBy("bucket")
    per_bucket = buckets.withColumn(
        "cross_gap", F.col("first_us") - F.lag("last_us").over(across))
    return (per_bucket.groupBy("stay_id")
            .agg(F.sum("rows").alias("readings"),
                 F.max(F.greatest("inner_gap", "cross_gap")).alias("gap_us"),
                 F.max("max_copies").alias("max_copies"))
            .select("stay_id", F.col("readings").cast("long").alias("readings"),
                    F.when(F.col("readings") > 1,
                           F.coalesce(F.col("gap_us"), F.lit(0)) / F.lit(1e6))
                    .alias("max_gap_seconds")))


def window_reading_gaps(readings: DataFrame, windows: DataFrame,
                        preset: Preset = SEPSIS_PRESET) -> DataFrame:
    """reading_gaps plus ``gapped``: the longest gap exceeds the allowed silence."""
    limit = preset.max_gap_hours * 3600.0
    return reading_gaps(readings, windows).withColumn(
        "gapped", F.coalesce(F.col("max_gap_seconds") > F.lit(limit), F.lit(False)))


def first_and_latest(onsets: DataFrame, onset_col: str = "suspected_infection_time") -> DataFrame:
    """Per patient: episode count, earliest and latest onset rows (ties to the smaller stay)."""
    o = F.col(onset_col)
    agg = onsets.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.min(F.struct(o.alias("t"), F.col("stay_id").alias("s"))).alias("first"),
        F.max(F.struct(o.alias("t"), (-F.col("stay_id")).alias("s"))).alias("latest"),
    )
    return agg.select(
        "subject_id", F.col("episodes").cast("long").alias("episodes"),
        F.col("first.s").alias("first_stay_id"), F.col("first.t").alias("first_onset"),
        (-F.col("latest.s")).alias("latest_stay_id"), F.col("latest.t").alias("latest_onset"))


def multi_episode_patients(onsets: DataFrame) -> DataFrame:
    """Patients with two or more onset rows: subject_id, episodes."""
    return (onsets.groupBy("subject_id").agg(F.count(F.lit(1)).cast("long").alias("episodes"))
            .where(F.col("episodes") >= 2))


def rule_flags(onsets: DataFrame, windows: DataFrame, stay_hours: DataFrame,
               readings: DataFrame, ages: DataFrame, stays: DataFrame, patients: DataFrame,
               preset: Preset = SEPSIS_PRESET, onset_col: str = "suspected_infection_time",
               ) -> DataFrame:
    """One row per onset row: stay_id, subject_id and the six rule flags (never NULL).

    Every lookup has one row per key before it is joined to the onset rows: short and
    gapped stays, patients with an adult admission or a stay in the target unit, each
    patient's first and latest episode, and each patient's date of death (the patient table
    has one row per patient). The death rule
    then compares the date with the row's own window.
    """
    short = short_stays(stay_hours, preset).select("stay_id", F.lit(True).alias("short_stay"))
    gapped = (window_reading_gaps(readings, windows, preset)
              .where("gapped").select("stay_id", F.lit(True).alias("gapped")))
    adults = (ages.where(F.col("age") >= F.lit(preset.min_age)).select("subject_id").distinct()
              .withColumn("adult", F.lit(True)))
    in_unit = (stays.where(F.col("first_careunit") == F.lit(preset.target_unit))
               .select("subject_id").distinct().withColumn("in_unit", F.lit(True)))
    episodes = first_and_latest(onsets, onset_col).select(
        "subject_id", "first_stay_id", "latest_stay_id")
    # One row per patient, so joining the dates of death cannot multiply onset rows.
    deaths = patients.where(F.col("dod").isNotNull()).select("subject_id", "dod")
    base = onsets.select("stay_id", "subject_id",
                         shift_hours(onset_col, preset.hours_after).alias("hi"))
    flagged = (base
               .join(short, "stay_id", "left")
               .join(gapped, "stay_id", "left")
               .join(adults, "subject_id", "left")
               .join(in_unit, "subject_id", "left")
               .join(episodes, "subject_id", "left")
               .join(deaths, "subject_id", "left"))
    dod = F.col("dod").cast("timestamp_ntz")
    died = ((F.col("stay_id") == F.col("latest_stay_id")) & (dod >= F.col("hi"))
            & (dod <= shift_hours("hi", preset.death_horizon_hours)))
    return flagged.select(
        "stay_id", "subject_id",
        F.coalesce("short_stay", F.lit(False)).alias("short_stay"),
        F.coalesce("gapped", F.lit(False)).alias("gapped"),
        F.col("adult").isNull().alias("no_adult_admission"),
        F.col("in_unit").isNull().alias("no_target_unit"),
        (F.col("first_stay_id") != F.col("stay_id")).alias("not_first_episode"),
        F.coalesce(died, F.lit(False)).alias("death_after_window"),
    )


def rule_audit(flags: DataFrame) -> DataFrame:
    """Flags plus ``kept``: true exactly when no rule fails."""
    failed = None
    for f in FLAGS:
        failed = F.col(f) if failed is None else failed | F.col(f)
    return flags.withColumn("kept", ~failed)


def select_cohort(onsets: DataFrame, audit: DataFrame) -> DataFrame:
    """Onset rows that pass every rule, with the onset table's own columns."""
    kept = audit.where("kept").select("stay_id")
    return onsets.join(kept, "stay_id", "left_semi")


def funnel_counts(audit: DataFrame) -> DataFrame:
    """rule, episodes: total onset rows, rows failing each rule, and the cohort size."""
    sums = [F.count(F.lit(1)).alias("episodes")]
    sums += [F.count_if(F.col(f)).alias(f) for f in FLAGS]
    sums += [F.count_if(F.col("kept")).alias("cohort")]
    one = audit.agg(*sums)
    names = ["episodes", *FLAGS, "cohort"]
    stack = "stack({n}, {pairs}) as (rule, episodes)".format(
        n=len(names), pairs=", ".join(f"'{n}', `{n}`" for n in names))
    return one.selectExpr(stack).select("rule", F.col("episodes").cast("long"))


def cohort_size_counts(cohort: DataFrame) -> DataFrame:
    """Distinct stays and distinct patients of the cohort, in one row."""
    return cohort.agg(F.count_distinct("stay_id").cast("long").alias("stays"),
                      F.count_distinct("subject_id").cast("long").alias("patients"))


def sample_stays(cohort: DataFrame, n: int, seed: int) -> DataFrame:
    """A repeatable sample of ``n`` distinct stays without replacement.

    Stays are ordered by a seeded hash of their id; the first ``n`` form the sample, which
    does not depend on partitioning. The limit is the sampling itself: each task keeps its
    own first ``n`` before they are merged.
    """
    stays = cohort.select("stay_id").distinct()
    key = F.xxhash64(F.lit(seed), F.col("stay_id"))
    return stays.orderBy(key, "stay_id").limit(n)
