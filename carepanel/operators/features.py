"""Feature selection and scaling: item coverage, value statistics, log and min-max scaling,
and the encoded patient attributes.

Per-item statistics are grouped aggregations (combined partially before the shuffle, so an
item holding a large share of the readings costs no single task more than its share). The
fitted per-item constants are at most one row per dictionary item; they are broadcast back,
a size bounded by the validated dictionary. Whole-table statistics (cohort size, age
range, mean and deviation) are scalar subqueries of the same plan, so no cross join and
no separate job is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepanel.config import Preset, SEPSIS_PRESET
from carepanel.functions.time import HOUR_US, epoch_micros
from carepanel.functions.values import equals_flag, log_offset, min_max, present_flag


def item_coverage(window_readings: DataFrame, items: DataFrame, cohort: DataFrame,
                  approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per dictionary item: distinct cohort stays with an in-window reading and their share.

    ``items`` has itemid, abbr, ordinal; items without readings appear with 0. The share
    divides by the number of ``cohort`` rows, a scalar subquery of the same plan. With
    ``approximate`` a HyperLogLog sketch (relative deviation ``rsd``) replaces the exact
    distinct count, which otherwise deduplicates (item, stay) pairs first.
    """
    if approximate:
        per_item = window_readings.groupBy("itemid").agg(
            F.approx_count_distinct("stay_id", rsd).alias("stays"))
    else:
        per_item = (window_readings.select("itemid", "stay_id").distinct()
                    .groupBy("itemid").agg(F.count(F.lit(1)).alias("stays")))
    stays = F.coalesce(F.col("stays"), F.lit(0)).cast("long")
    size = cohort.select(F.count(F.lit(1)).cast("double")).scalar()
    share = F.when(size > 0, stays / size)
    return (F.broadcast(items.select("itemid", "abbr", "ordinal"))
            .join(per_item, "itemid", "left")
            .select("itemid", "abbr", F.col("ordinal").cast("int"), stays.alias("stays"),
                    share.cast("double").alias("share")))


def covered_items(coverage: DataFrame, preset: Preset = SEPSIS_PRESET) -> DataFrame:
    """Items whose share reaches the threshold (equality passes), plus the exempt items."""
    keep = (F.col("share") >= F.lit(preset.coverage_share)) | F.col("abbr").isin(
        list(preset.coverage_exempt))
    return coverage.where(F.coalesce(keep, F.lit(False)))


def item_value_stats(window_readings: DataFrame, items: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of raw values per item with rows."""
    v = F.col("valuenum")
    stats = window_readings.groupBy("itemid").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    return (stats.join(F.broadcast(items.select("itemid", "abbr")), "itemid")
            .select("itemid", "abbr", F.col("n").cast("long"), "mean",
                    F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min", "max"))


def transformed_value(preset: Preset = SEPSIS_PRESET, abbr: str = "abbr",
                      value: str = "valuenum"):
    """ln(v + offset) for the log-scaled items, else v; NULL where the log is undefined."""
    return F.when(F.col(abbr).isin(list(preset.log_scaled)),
                  log_offset(F.col(value), preset.log_offset)).otherwise(F.col(value))


def log_scaled_readings(window_readings: DataFrame, items: DataFrame,
                        preset: Preset = SEPSIS_PRESET) -> DataFrame:
    """In-window readings with abbr; value log-transformed for the skewed items."""
    return (window_readings.join(F.broadcast(items.select("itemid", "abbr")), "itemid")
            .select("stay_id", "charttime", "itemid", "abbr",
                    transformed_value(preset).alias("value")))


def item_scales(window_readings: DataFrame, covered: DataFrame,
                preset: Preset = SEPSIS_PRESET) -> DataFrame:
    """Fitted scaling constants per covered item: itemid, abbr, ordinal, log_scaled, x_min, x_max."""
    x = (window_readings.join(F.broadcast(covered.select("itemid", "abbr")), "itemid")
         .select("itemid", transformed_value(preset).alias("x")))
    mm = x.groupBy("itemid").agg(F.min("x").alias("x_min"), F.max("x").alias("x_max"))
    return (F.broadcast(covered.select("itemid", "abbr", "ordinal"))
            .join(mm, "itemid", "left")
            .select("itemid", "abbr", F.col("ordinal").cast("int"),
                    F.col("abbr").isin(list(preset.log_scaled)).alias("log_scaled"),
                    "x_min", "x_max"))


def apply_scales(window_readings: DataFrame, scales: DataFrame,
                 preset: Preset = SEPSIS_PRESET) -> DataFrame:
    """Scale readings of the fitted items to [0, 1]: stay_id, charttime, itemid, abbr, value.

    Reusable on new data with stored ``scales``; items absent from ``scales`` are dropped.
    """
    j = window_readings.join(F.broadcast(scales), "itemid")
    x = transformed_value(preset)
    return j.select("stay_id", "charttime", "itemid", "abbr",
                    min_max(x, F.col("x_min"), F.col("x_max")).alias("value"))


def standardized_readings(window_readings: DataFrame, covered: DataFrame,
                          preset: Preset = SEPSIS_PRESET) -> DataFrame:
    """Readings of covered items with zero mean and unit sample deviation per item.

    Skewed items are log-transformed first. NULL where an item has no spread. The moments of
    each item come from partial sums, so frequent items are no single task's work.
    """
    x = log_scaled_readings(window_readings, covered, preset)
    moments = x.groupBy("itemid").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        (F.min("value") < F.max("value")).alias("varies"))
    return (x.join(F.broadcast(moments), "itemid")
            .select("stay_id", "charttime", "itemid", "abbr",
                    F.when(F.col("varies"), (F.col("value") - F.col("mean")) / F.col("sd"))
                    .alias("value")))


def on_hour_reading_share(window_readings: DataFrame, items: DataFrame) -> DataFrame:
    """Per item with rows: readings, those exactly on the hour, and their share."""
    on = F.pmod(epoch_micros("charttime"), F.lit(HOUR_US)) == 0
    agg = window_readings.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(on).alias("on_hour"))
    return (agg.join(F.broadcast(items.select("itemid", "abbr")), "itemid")
            .select("itemid", "abbr", F.col("readings").cast("long"),
                    F.col("on_hour").cast("long"),
                    (F.col("on_hour") / F.col("readings")).alias("share")))


def readings_per_stay(cohort: DataFrame, window_readings: DataFrame) -> DataFrame:
    """Per cohort stay: readings, distinct items, first and last time, numeric readings."""
    agg = window_readings.groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("itemid").alias("items"),
        F.min("charttime").alias("first_time"), F.max("charttime").alias("last_time"),
        F.count("valuenum").alias("numeric_readings"))
    return (cohort.select("stay_id").join(agg, "stay_id", "left")
            .select("stay_id",
                    F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                    F.coalesce("items", F.lit(0)).cast("long").alias("items"),
                    "first_time", "last_time",
                    F.coalesce("numeric_readings", F.lit(0)).cast("long")
                    .alias("numeric_readings")))


def patient_attributes(ages: DataFrame, patients: DataFrame, stays: DataFrame,
                       cohort: DataFrame) -> DataFrame:
    """Age, gender and death per cohort stay, raw and encoded.

    Inner joins: admission ages to patients on subject, to ICU stays on subject and
    admission, and to the cohort on stay. dod_b flags any recorded death, gender_n a gender
    of exactly 'M', and age_n is age scaled to [0, 1] over the output rows.
    """
    joined = (ages.select("subject_id", "hadm_id", "age")
              .join(patients.select("subject_id", "gender", "dod"), "subject_id")
              .join(stays.select("subject_id", "hadm_id", "stay_id"), ["subject_id", "hadm_id"])
              .join(cohort.select("stay_id"), "stay_id", "left_semi")
              .select("stay_id", F.col("age").cast("double").alias("age"), "gender", "dod"))
    return joined


def encode_attributes(attrs: DataFrame) -> DataFrame:
    """Add dod_b, gender_n and age_n (min-max over the given rows) to stay attributes.

    The minimum and maximum are scalar subqueries of the same plan.
    """
    lo = attrs.select(F.min("age")).scalar()
    hi = attrs.select(F.max("age")).scalar()
    return attrs.select("stay_id", "age", "gender", "dod",
                        present_flag("dod").alias("dod_b"),
                        equals_flag("gender", "M").alias("gender_n"),
                        min_max("age", lo, hi).alias("age_n"))


def standardize(df: DataFrame, col: str, out: str) -> DataFrame:
    """(x - mean) / sample deviation over all rows; NULL when the deviation is 0 or undefined."""
    mean = df.select(F.avg(col)).scalar()
    sd = df.select(F.stddev_samp(col)).scalar()
    return df.withColumn(out, F.when(sd > 0, (F.col(col) - mean) / sd))


def attribute_summary(attrs: DataFrame) -> DataFrame:
    """One row: stays, age mean, sample deviation, minimum, maximum, men and recorded deaths."""
    return attrs.agg(
        F.count(F.lit(1)).cast("long").alias("stays"),
        F.avg("age").alias("age_mean"),
        F.when(F.count("age") >= 2, F.stddev_samp("age")).alias("age_sd"),
        F.min("age").alias("age_min"), F.max("age").alias("age_max"),
        F.count_if(F.col("gender_n") == 1).cast("long").alias("men"),
        F.count_if(F.col("dod_b") == 1).cast("long").alias("deaths"))
