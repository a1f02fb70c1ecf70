"""The named jobs, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs that store
outputs write them under the session's shared checkpoint folder (see
:mod:`carepanel.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.config import SEPSIS_PRESET
from carepanel.operators import (
    actions, cohort as cohort_ops, features, reports, resample, trajectories)
from carepanel.operators.windows import anchor_windows as _anchor_windows
from carepanel.plans.pipeline import Pipeline
from carepanel.sources.dictionary import read_dictionary_files, write_dictionary_files
from carepanel.sources.exports import (
    read_item_exports, read_result_csv, stage_in_batches, write_result_csv)
from carepanel.sources.sinks import read_marker, write_marker
from carepanel.sources.tables import Inputs


# -- cohort -------------------------------------------------------------------------

def sepsis_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onset rows passing the six cohort rules; stored as the cohort table."""
    return Pipeline(spark, data_dir, write="sepsis_cohort").cohort


def anchor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation window [onset - 24 h, onset + 48 h] of every onset row."""
    return _anchor_windows(Inputs(spark, data_dir).infection_onsets, SEPSIS_PRESET)


def cohort_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every onset row with the rules it fails and whether it is kept."""
    return Pipeline(spark, data_dir).audit


def cohort_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onset rows failing each rule, the episode total and the cohort size."""
    return cohort_ops.funnel_counts(Pipeline(spark, data_dir).audit)


def short_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose hourly records span under twelve hours."""
    return cohort_ops.short_stays(Inputs(spark, data_dir).stay_hours, SEPSIS_PRESET)


def window_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest silence between chart readings inside each onset window."""
    p = Pipeline(spark, data_dir)
    return cohort_ops.window_reading_gaps(p.inputs.chart_readings, p.windows, p.preset)


def patient_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: episode count, first and latest episodes."""
    return cohort_ops.first_and_latest(Inputs(spark, data_dir).infection_onsets)


def multi_episode_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with more than one suspected-infection episode."""
    return cohort_ops.multi_episode_patients(Inputs(spark, data_dir).infection_onsets)


def cohort_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stays and patients of the cohort."""
    return cohort_ops.cohort_size_counts(Pipeline(spark, data_dir).cohort)


def cohort_stay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of 100 cohort stays for trial runs."""
    p = Pipeline(spark, data_dir)
    return cohort_ops.sample_stays(p.cohort, p.preset.sample_stays, p.preset.seed)


# -- extracts -----------------------------------------------------------------------

def window_chart_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-item readings of cohort stays inside their onset window."""
    return Pipeline(spark, data_dir, write="window_chart_readings").window_chart_readings


def window_infusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action-item infusions overlapping the window, clipped, amounts prorated."""
    return Pipeline(spark, data_dir, write="window_infusions").window_infusions


def window_pressor_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vasopressor rate intervals overlapping the window, clipped."""
    return Pipeline(spark, data_dir, write="window_pressor_doses").window_pressor_doses


def window_readings_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-window charting profile per cohort stay."""
    p = Pipeline(spark, data_dir)
    return features.readings_per_stay(p.cohort, p.window_chart_readings)


# -- attributes ---------------------------------------------------------------------

def patient_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, gender and death per cohort stay, raw and encoded; stored."""
    return Pipeline(spark, data_dir, write="patient_attributes").patient_attributes


def age_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort ages standardised to zero mean and unit sample deviation."""
    attrs = Pipeline(spark, data_dir).patient_attributes.select("stay_id", "age")
    return features.standardize(attrs, "age", "age_z")


def cohort_attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row description of the cohort's attributes."""
    return features.attribute_summary(Pipeline(spark, data_dir).patient_attributes)


def attribute_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient attributes stored as text with a header line and read back."""
    p = Pipeline(spark, data_dir)
    attributes, folder = p.patient_attributes, p.new_folder("attribute_file")
    write_result_csv(attributes, folder)
    p.publish("attribute_file", folder)
    return read_result_csv(spark, folder, attributes.schema)


# -- state features -----------------------------------------------------------------

def item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cohort stays with an in-window reading, per state item."""
    return Pipeline(spark, data_dir).coverage


def approx_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched coverage per state item, for very large tables."""
    p = Pipeline(spark, data_dir)
    cov = features.item_coverage(p.window_chart_readings, p.state_items, p.cohort,
                                 approximate=True, rsd=p.preset.approx_rsd / 2)
    return cov.select("itemid", "abbr", "ordinal", F.col("stays").alias("stays_estimate"),
                      F.col("share").alias("share_estimate"))


def covered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """State items covered well enough to become features."""
    return Pipeline(spark, data_dir).covered


def item_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of in-window values per state item."""
    p = Pipeline(spark, data_dir)
    return features.item_value_stats(p.window_chart_readings, p.state_items)


def log_scaled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-window readings with the skewed laboratory items log-transformed."""
    p = Pipeline(spark, data_dir)
    return features.log_scaled_readings(p.window_chart_readings, p.state_items, p.preset)


def state_item_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted feature list with per-item scaling constants; stored for reuse."""
    return Pipeline(spark, data_dir, write="state_item_scales").scales


def scaled_state_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-window readings of covered items scaled to [0, 1]; stored by item."""
    return Pipeline(spark, data_dir, write="scaled_state_readings").scaled_state_readings.select(
        "stay_id", "charttime", "itemid", "abbr", "value")


def on_hour_reading_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state item, the in-window readings taken exactly on the hour."""
    p = Pipeline(spark, data_dir)
    return features.on_hour_reading_share(p.window_chart_readings, p.state_items)


def standardized_state_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of covered items with zero mean and unit sample deviation per item."""
    p = Pipeline(spark, data_dir)
    return features.standardized_readings(p.window_chart_readings, p.covered, p.preset)


def hourly_reading_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and number of each state item's raw readings per cohort stay and clock hour."""
    p = Pipeline(spark, data_dir)
    return resample.hourly_sums(p.window_chart_readings, p.state_items)


# -- hourly states ------------------------------------------------------------------

def on_hour_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled series on an hourly grid, keeping readings exactly on the hour."""
    return Pipeline(spark, data_dir).on_hour_samples


def hourly_mean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled series on an hourly grid, by the mean of each hour's readings."""
    return resample.hourly_mean_samples(Pipeline(spark, data_dir).scaled_state_readings)


def hourly_as_of_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled series sampled on the hour by the latest reading at or before it."""
    return resample.hourly_as_of(Pipeline(spark, data_dir).scaled_state_readings)


def hourly_forward_filled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hourly samples with gaps filled by the last known value."""
    return resample.forward_fill(Pipeline(spark, data_dir).on_hour_samples)


def interpolated_hourly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hourly samples with gaps filled by linear interpolation."""
    return Pipeline(spark, data_dir).interpolated


def panel_row_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel hours per stay with the first dictionary feature covering each."""
    return Pipeline(spark, data_dir).panel_row_hours


def stay_mean_imputed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel hour and covered feature, gaps filled with the stay's mean."""
    return Pipeline(spark, data_dir).imputed(False).drop("ordinal")


def ordered_imputed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay-mean imputation limited to hours open when each feature is merged."""
    return Pipeline(spark, data_dir).imputed(True).drop("ordinal")


def temperature_unit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly Fahrenheit completed from Celsius where missing."""
    p = Pipeline(spark, data_dir)
    return resample.temperature_merge(p.interpolated, p.preset)


def hourly_state_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide hourly state panel: one row per stay and hour, one column per feature."""
    return Pipeline(spark, data_dir).hourly_state_panel


def panel_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide panel row with the stay's age, gender and death attributes."""
    p = Pipeline(spark, data_dir)
    return p.hourly_state_panel.join(p.patient_attributes, "stay_id", "left")


# -- discrete states ----------------------------------------------------------------

def panel_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric vector per panel row: covered features without Celsius, then gender and
    scaled age, missing as zero."""
    return Pipeline(spark, data_dir, write="panel_feature_vectors").feature_vectors


def kmeans_state_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows clustered into discrete states by k-means, with their centroids."""
    return Pipeline(spark, data_dir, write="kmeans_state_clusters").state_clusters


def nmf_state_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative row factors of the panel's feature matrix (item factors stored)."""
    return Pipeline(spark, data_dir, write="nmf_state_factors").state_factors


def low_rank_state_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row as a mix of a few patterns, and how much of it they miss; stored."""
    return Pipeline(spark, data_dir, write="low_rank_state_factors").low_rank_factors


def discrete_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with its discrete state and the patient's mortality flag."""
    p = Pipeline(spark, data_dir)
    return (p.state_labels.join(p.patient_attributes.select("stay_id", "dod_b"), "stay_id",
                                  "left")
            .select("stay_id", F.col("hour").alias("chartdatetime"),
                    F.col("cluster").alias("state"), F.col("dod_b").alias("mortality")))


def state_action_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel hour with its state, doses and the state that follows; stored."""
    return Pipeline(spark, data_dir, write="state_action_trajectories").trajectories


def clinician_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hours that clinicians gave each pair of dose levels, per patient state."""
    return trajectories.clinician_policy(Pipeline(spark, data_dir).trajectories)


def joint_action_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of dose levels was given, and how many of those patients died.

    Also registers the tables it is made from as temporary views for SQL.
    """
    p = Pipeline(spark, data_dir)
    p.register_views(("cohort_windows", "sepsis_cohort", "patient_attributes",
                      "hourly_fluid_actions", "hourly_pressor_actions"))
    return trajectories.joint_action_outcomes(p.hourly_doses, p.patient_attributes)


def dose_level_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median dose of each fluid and vasopressor level, to map a level back to a dose."""
    p = Pipeline(spark, data_dir)
    return trajectories.dose_level_medians(p.hourly_fluid_actions, p.hourly_pressor_actions,
                                           p.preset)


# -- actions ------------------------------------------------------------------------

def fluid_interval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped fluid infusions with duration and volume per minute; stored per fluid."""
    return Pipeline(spark, data_dir, write="fluid_interval_rates").fluid_interval_rates


def pressor_interval_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped vasopressor rate intervals with their duration."""
    return Pipeline(spark, data_dir, write="pressor_interval_durations").pressor_interval_durations


def hourly_fluid_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per cohort stay, fluid and clock hour from whole-minute ticks."""
    return actions.hourly_volumes(Pipeline(spark, data_dir).fluid_interval_rates)


def hourly_fluid_volumes_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per cohort stay, fluid and clock hour by exact time overlap."""
    return actions.hourly_volumes_exact(Pipeline(spark, data_dir).fluid_interval_rates)


def hourly_peak_pressor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak vasopressor rate per cohort stay and dosed clock hour."""
    return actions.hourly_peaks(Pipeline(spark, data_dir).window_pressor_doses)


def hourly_pressor_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak vasopressor rate and dose level in every hour of each stay's dosing span; stored."""
    return Pipeline(spark, data_dir, write="hourly_pressor_actions").hourly_pressor_actions


def hourly_fluid_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly fluid volumes, their total and its dose level; stored."""
    return Pipeline(spark, data_dir, write="hourly_fluid_actions").hourly_fluid_actions


def action_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stays with and without hourly fluid and vasopressor series."""
    p = Pipeline(spark, data_dir)
    return actions.action_series_coverage(p.cohort, p.hourly_fluid_actions,
                                          p.hourly_pressor_actions)


def dose_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay-hours at each fluid and vasopressor level."""
    p = Pipeline(spark, data_dir)
    return actions.dose_level_counts(p.hourly_fluid_actions, p.hourly_pressor_actions)


def stay_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort stay totals of fluid volume and vasopressor exposure."""
    p = Pipeline(spark, data_dir)
    return actions.stay_action_summary(p.cohort, p.window_fluids, p.hourly_fluid_actions,
                                       p.hourly_pressor_actions)


# -- reports ------------------------------------------------------------------------

def drug_usage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vasoactive drugs ranked by in-window infusion rows."""
    p = Pipeline(spark, data_dir)
    return reports.usage_ranking(p.window_infusions,
                                 p.items_frame(p.dictionary.drugs(p.preset)))


def top_vasoactive_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most used vasoactive drugs."""
    ranked = drug_usage_ranking(spark, data_dir)
    return (ranked.where(F.col("rank").isNotNull() & (F.col("rank") <= SEPSIS_PRESET.top_drugs))
            .select("rank", "abbr", "rows", "running_percentage"))


def item_catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog items matching the fluid search patterns."""
    return reports.catalog_search(Inputs(spark, data_dir).item_catalog,
                                  SEPSIS_PRESET.search_patterns)


def item_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infusion rows per catalog item matching each search pattern."""
    i = Inputs(spark, data_dir)
    return reports.pattern_counts(
        reports.catalog_search(i.item_catalog, SEPSIS_PRESET.search_patterns), i.infusions)


def item_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per item in readings and infusions, labelled from the catalog."""
    i = Inputs(spark, data_dir)
    return reports.item_row_counts(i.chart_readings, i.infusions, i.item_catalog)


def approx_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sketched distinct stays and patients per charted item."""
    i = Inputs(spark, data_dir)
    return reports.item_profile(i.chart_readings, i.item_catalog, SEPSIS_PRESET.approx_rsd / 2)


def item_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated item dictionaries; fails on an invalid dictionary."""
    p = Pipeline(spark, data_dir)
    p.dictionary
    return p.inputs.item_labels.select("list_name", "ordinal", "itemid", "abbr")


def dictionary_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item dictionaries written as two-column text files, one per list, and read back."""
    p = Pipeline(spark, data_dir)
    folder = p.new_folder("dictionary_files")
    write_dictionary_files(p.inputs.item_labels, folder)
    return read_dictionary_files(spark, folder)


# -- stored outputs and exports -----------------------------------------------------

def reading_batches_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-item readings staged in four batches by dictionary ordinal; a run that was stopped
    goes on with the batches it lacks."""
    p = Pipeline(spark, data_dir)
    batches = [[i.itemid for i in p.dictionary.state if lo <= i.ordinal <= hi]
               for lo, hi in p.preset.reading_batches]
    unfinished = f"{p.store}/reading_batches/unfinished-{p.fingerprint('reading_batches')}"
    folder = read_marker(spark, unfinished) or p.new_folder("reading_batches")
    write_marker(spark, unfinished, folder)
    rows = stage_in_batches(p.inputs.chart_readings, batches, folder)
    write_marker(spark, unfinished, "")
    return rows


def scaled_readings_item_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled readings exported as one time-ordered folder per kept item."""
    p = Pipeline(spark, data_dir, write="item_exports")
    p.export_items()
    return p.scaled_state_readings.select("abbr", "stay_id", "charttime", "value")


def item_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item exports read back with the label taken from each folder name."""
    return read_item_exports(spark, Pipeline(spark, data_dir).export_items())


def trajectory_build_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every stored output from the raw tables and report each one's row count."""
    return Pipeline(spark, data_dir, write="*").build_all()
