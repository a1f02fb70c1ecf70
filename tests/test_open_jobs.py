"""Jobs whose output is not fixed exactly: checked against exact versions of themselves."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepanel.operators import cohort as cohort_ops
from carepanel.plans import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _within(estimate, exact):
    if exact == 0:
        return estimate == 0
    if exact < 100:
        return abs(estimate - exact) <= 5
    return abs(estimate - exact) <= 0.05 * exact


def test_sketched_coverage_is_close_to_exact(spark, folder):
    exact = {r.itemid: r.stays for r in queries.item_coverage(spark, folder).collect()}
    approx = queries.approx_item_coverage(spark, folder).collect()
    assert {r.itemid for r in approx} == set(exact)
    for r in approx:
        assert _within(r.stays_estimate, exact[r.itemid])


def test_sketched_profile_is_close_to_exact(spark, folder):
    readings = spark.read.parquet(f"{folder}/chart_readings.parquet")
    exact = {r.itemid: r for r in readings.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("stay_id").alias("stays"),
        F.count_distinct("subject_id").alias("patients")).collect()}
    got = queries.approx_item_profile(spark, folder).collect()
    assert {r.itemid for r in got} == set(exact)
    for r in got:
        e = exact[r.itemid]
        assert r.rows == e.rows
        assert _within(r.stays_estimate, e.stays) and _within(r.patients_estimate, e.patients)


def test_stay_sample_is_repeatable_and_independent_of_partitioning(spark, folder):
    cohort = queries.sepsis_cohort(spark, folder)
    a = {r.stay_id for r in cohort_ops.sample_stays(cohort.repartition(1), 10, 7).collect()}
    b = {r.stay_id for r in cohort_ops.sample_stays(cohort.repartition(5), 10, 7).collect()}
    c = {r.stay_id for r in cohort_ops.sample_stays(cohort, 10, 8).collect()}
    stays = {r.stay_id for r in cohort.collect()}
    assert a == b and len(a) == min(10, len(stays)) and a <= stays
    assert c <= stays
    full = queries.cohort_stay_sample(spark, folder).collect()
    assert len(full) == min(100, len(stays)) == len({r.stay_id for r in full})


def test_wide_panel_matches_long_imputed_values(spark, folder):
    panel = queries.hourly_state_panel(spark, folder)
    long = queries.ordered_imputed_values(spark, folder)
    hours = queries.panel_row_hours(spark, folder)
    assert panel.count() == hours.count()
    assert "TemperatureC" not in panel.columns
    heart = {(r.stay_id, r.hour): r.value for r in long.where("abbr = 'Heartrate'").collect()}
    for r in panel.select("stay_id", "chartdatetime", "Heartrate").collect():
        assert heart[(r.stay_id, r.chartdatetime)] == r.Heartrate


def test_panel_with_attributes_keeps_every_row(spark, folder):
    panel = queries.hourly_state_panel(spark, folder)
    joined = queries.panel_with_attributes(spark, folder)
    assert joined.count() == panel.count()
    assert {"age", "gender", "dod", "dod_b", "gender_n", "age_n"} <= set(joined.columns)


def test_few_patterns_come_close_to_the_panel(spark, folder):
    rows = queries.low_rank_state_factors(spark, folder).collect()
    vectors = {(r.stay_id, r.hour): r.features
               for r in queries.panel_feature_vectors(spark, folder).collect()}
    assert {(r.stay_id, r.hour) for r in rows} == set(vectors) and len(rows) == len(vectors)
    x = np.array([vectors[r.stay_id, r.hour] for r in rows])
    near = np.array([r.approximation for r in rows])
    rank = len(rows[0].factors)
    assert rank == min(10, x.shape[1])
    assert near.min() >= 0 and min(min(r.factors) for r in rows) >= 0
    assert np.allclose([r.error for r in rows], np.linalg.norm(x - near, axis=1))
    least = np.sqrt((np.linalg.svd(x, compute_uv=False)[rank:] ** 2).sum())
    assert np.linalg.norm(x - near) <= 1.5 * least + 0.02 * np.linalg.norm(x)
