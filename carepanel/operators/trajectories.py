"""Patient states joined with the treatment of the same hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepanel.config import Preset
from carepanel.functions.values import discretize

FLUID, FLUID_LEVEL = "IV_fluid_bolus_per_hour", "Discretized_IV_fluid_bolus"
PRESSOR, PRESSOR_LEVEL = "norepinephrine_equivalent_dose", "Discretized_vasopressors"


def hourly_doses(hours: DataFrame, volumes: DataFrame, pressors: DataFrame,
                 preset: Preset) -> DataFrame:
    """Every row of ``hours`` (stay_id, hour) with its doses and their levels.

    ``volumes`` holds the volume per stay, fluid and hour, ``pressors`` the hourly vasopressor
    actions. Hours without a dose have 0 and level 1. Volumes are rounded to 9 decimals before
    they are put into levels, so that the order of summation doesn't matter.
    """
    fluid = volumes.groupBy("stay_id", "hour").agg(F.sum("volume").alias(FLUID))
    dosed = pressors.select("stay_id", F.col("starttime").alias("hour"), PRESSOR, PRESSOR_LEVEL)
    total = F.coalesce(FLUID, F.lit(0.0))
    return (hours.select("stay_id", "hour").join(fluid, ["stay_id", "hour"], "left")
            .join(dosed, ["stay_id", "hour"], "left")
            .select("stay_id", "hour", total.alias(FLUID),
                    discretize(F.round(total, 9), preset.fluid_edges).alias(FLUID_LEVEL),
                    F.coalesce(PRESSOR, F.lit(0.0)).alias(PRESSOR),
                    F.coalesce(PRESSOR_LEVEL, F.lit(1)).alias(PRESSOR_LEVEL)))


def state_action_trajectories(states: DataFrame, doses: DataFrame,
                              attributes: DataFrame) -> DataFrame:
    """The transition table: state, doses, mortality and the stay's next hour and state."""
    following = Window.partitionBy("stay_id").orderBy("hour")
    return (doses.join(states, ["stay_id", "hour"])
            .join(attributes.select("stay_id", F.col("dod_b").cast("int").alias("mortality")),
                  "stay_id", "left")
            .select("stay_id", "hour", "state", FLUID, FLUID_LEVEL, PRESSOR, PRESSOR_LEVEL,
                    "mortality", F.lead("hour").over(following).alias("next_hour"),
                    F.lead("state").over(following).alias("next_state")))


def clinician_policy(trajectories: DataFrame) -> DataFrame:
    """Hours and share of every pair of dose levels given in each state."""
    pairs = trajectories.groupBy(
        "state", F.col(FLUID_LEVEL).alias("fluid_level"),
        F.col(PRESSOR_LEVEL).alias("pressor_level")).agg(F.count(F.lit(1)).alias("hours"))
    return pairs.withColumn(
        "share", F.col("hours") / F.sum("hours").over(Window.partitionBy("state")))


def joint_action_outcomes(doses: DataFrame, attributes: DataFrame) -> DataFrame:
    """Hours, stays and deaths for each of the 25 pairs of dose levels."""
    per_stay = doses.groupBy("stay_id", FLUID_LEVEL, PRESSOR_LEVEL).agg(
        F.count(F.lit(1)).alias("hours"))
    died = attributes.where("dod_b = 1").select("stay_id", F.lit(1).alias("died"))
    seen = per_stay.join(died, "stay_id", "left").groupBy(
        F.col(FLUID_LEVEL).alias("fluid_level"), F.col(PRESSOR_LEVEL).alias("pressor_level")).agg(
        F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("stays"),
        F.count("died").alias("deaths"))
    levels = [(f, p) for f in range(1, 6) for p in range(1, 6)]
    pairs = doses.sparkSession.createDataFrame(levels, "fluid_level int, pressor_level int")
    return (pairs.join(seen, ["fluid_level", "pressor_level"], "left")
            .fillna(0, ["hours", "stays", "deaths"])
            .withColumn("death_share", F.when(F.col("stays") > 0,
                                              F.col("deaths") / F.col("stays"))))


def dose_level_medians(fluids: DataFrame, pressors: DataFrame, preset: Preset) -> DataFrame:
    """Exact median dose of each fluid and vasopressor level beside the published one."""
    spark = fluids.sparkSession
    published = spark.createDataFrame(
        [(a, i, float(d)) for a, doses in (("fluid", preset.fluid_medians),
                                           ("vasopressor", preset.pressor_medians))
         for i, d in enumerate(doses, 1)], "action string, level int, published_dose double")
    given = fluids.select(F.lit("fluid").alias("action"), F.col(FLUID_LEVEL).alias("level"),
                          F.col(FLUID).alias("dose")).union(
        pressors.select(F.lit("vasopressor"), PRESSOR_LEVEL, PRESSOR))
    medians = given.groupBy("action", "level").agg(F.median("dose").alias("median_dose"))
    return published.join(medians, ["action", "level"], "left").select(
        "action", "level", "median_dose", "published_dose")
