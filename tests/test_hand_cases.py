"""Small hand-worked cases for the boundaries of each operator.

All rows are invented for these tests.
"""

from datetime import date, datetime

import pytest

from carepanel.config import SEPSIS_PRESET
from carepanel.functions.values import discretize
from carepanel.operators import actions, cohort, features, reports, resample, windows


def ts(h, m=0, s=0, day=1):
    return datetime(2150, 1, day, h, m, s)


def window_frame(spark, lo, hi, stay=1):
    return spark.createDataFrame([(stay, lo, hi)], "stay_id long, lo timestamp_ntz, hi timestamp_ntz")


def test_clipping_and_prorating(spark):
    w = window_frame(spark, ts(10), ts(12))
    rows = [(1, 5, ts(9), ts(11), 100.0), (1, 5, ts(9), ts(13), 100.0),
            (1, 5, ts(8), ts(10), 100.0), (1, 5, ts(7), ts(9), 100.0),
            (1, 5, ts(11), ts(11), 100.0), (1, 6, ts(9), ts(11), 100.0)]
    inf = spark.createDataFrame(rows, "stay_id long, itemid long, starttime timestamp_ntz, "
                                      "endtime timestamp_ntz, amount double")
    got = sorted(tuple(r) for r in windows.window_infusions(inf, w, [5]).select(
        "starttime", "endtime", "amount").collect())
    assert got == sorted([(ts(10), ts(11), 50.0), (ts(10), ts(12), 50.0), (ts(10), ts(10), 0.0),
                          (ts(11), ts(11), None)])


def _fluid_rates(spark, rows):
    inf = spark.createDataFrame(rows, "stay_id long, itemid long, starttime timestamp_ntz, "
                                      "endtime timestamp_ntz, amount double")
    items = spark.createDataFrame([(1, "NaCl_0_9%", 1), (2, "Dextrose_5%", 2)],
                                  "itemid long, abbr string, ordinal int")
    return actions.interval_rates(inf, items)


def test_hourly_fluids_inner_and_outer(spark):
    rates = _fluid_rates(spark, [
        (1, 1, ts(10, 30), ts(12, 15), 210.0),
        (1, 2, ts(11), ts(11, 30), 15.0), (1, 2, ts(13), ts(13, 20), 10.0),
        (2, 1, ts(10), ts(11), 60.0)])
    inner = {(r.stay_id, r.starttime): r for r in
             actions.hourly_fluid_actions(rates, SEPSIS_PRESET, "inner").collect()}
    assert set(inner) == {(1, ts(11)), (1, ts(12))}
    assert inner[(1, ts(11))]["NaCl_0_9%_per_hour"] == pytest.approx(120)
    assert inner[(1, ts(11))]["Dextrose_5%_per_hour"] == pytest.approx(15)
    assert inner[(1, ts(11))].Discretized_IV_fluid_bolus == 5
    assert inner[(1, ts(12))].IV_fluid_bolus_per_hour == pytest.approx(30)
    assert inner[(1, ts(12))].Discretized_IV_fluid_bolus == 3
    outer = {(r.stay_id, r.starttime): r for r in
             actions.hourly_fluid_actions(rates, SEPSIS_PRESET, "outer").collect()}
    assert outer[(1, ts(10))].IV_fluid_bolus_per_hour == pytest.approx(60)
    assert outer[(1, ts(10))].Discretized_IV_fluid_bolus == 4
    assert outer[(1, ts(13))].IV_fluid_bolus_per_hour == pytest.approx(10)
    assert outer[(1, ts(13))].Discretized_IV_fluid_bolus == 2
    assert (2, ts(10)) in outer


def test_part_minutes_are_lost(spark):
    rates = _fluid_rates(spark, [(1, 1, ts(10), ts(10, 1, 30), 9.0),
                                 (1, 1, ts(11), ts(11, 0, 40), 5.0)])
    got = [(r.hour, r.volume) for r in actions.hourly_volumes(rates).collect()]
    assert got == [(ts(10), pytest.approx(6.0))]


def test_exact_overlap_conserves_volume(spark):
    rates = _fluid_rates(spark, [(1, 1, ts(10, 30), ts(12, 15), 210.0),
                                 (1, 1, ts(11), ts(11, 0, 40), 5.0)])
    got = {r.hour: r.volume for r in actions.hourly_volumes_exact(rates).collect()}
    assert got[ts(10)] == pytest.approx(60.0)
    assert got[ts(11)] == pytest.approx(125.0)
    assert sum(got.values()) == pytest.approx(215.0)


def test_level_edges_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 12.5, 45.0, 132.5, 132.6, -1.0)], "v double")
    got = [r[0] for r in df.select(discretize("v", SEPSIS_PRESET.fluid_edges)).collect()]
    assert got == [1, 2, 3, 4, 5, 1]


def test_hourly_vasopressors(spark):
    doses = spark.createDataFrame(
        [(1, ts(10, 15), ts(11), 0.08), (1, ts(10, 45), ts(11, 30), 0.22),
         (1, ts(13), ts(14), 0.5)],
        "stay_id long, starttime timestamp_ntz, endtime timestamp_ntz, "
        "norepinephrine_equivalent_dose double")
    got = [(r.starttime, r.norepinephrine_equivalent_dose, r.Discretized_vasopressors)
           for r in actions.hourly_pressor_actions(doses).orderBy("starttime").collect()]
    assert got == [(ts(10), 0.22, 3), (ts(11), 0.22, 3), (ts(12), 0.0, 1), (ts(13), 0.5, 5)]


def _readings(spark, rows):
    return spark.createDataFrame(
        rows, "stay_id long, itemid long, abbr string, charttime timestamp_ntz, value double")


STATE_ITEMS = [(1, "A", 1), (2, "B", 2)]


def test_hourly_states_interpolation_and_ordered_imputation(spark):
    r = _readings(spark, [(1, 1, "A", ts(10), 0.2), (1, 1, "A", ts(10, 30), 0.9),
                          (1, 1, "A", ts(12), 0.6), (1, 1, "A", ts(13, 20), 1.0),
                          (1, 2, "B", ts(12), 0.1), (1, 2, "B", ts(14), 0.5)])
    samples = resample.on_hour_samples(r)
    a = {x.hour: x.value for x in samples.where("itemid = 1").collect()}
    assert a == {ts(10): 0.2, ts(11): None, ts(12): 0.6, ts(13): None}
    interp = resample.interpolate(samples)
    a = {x.hour: x.value for x in interp.where("itemid = 1").collect()}
    assert a == {ts(10): 0.2, ts(11): pytest.approx(0.4), ts(12): 0.6, ts(13): 0.6}
    items = spark.createDataFrame(STATE_ITEMS, "itemid long, abbr string, ordinal int")
    hours = resample.panel_row_hours(samples, items)
    first = {x.hour: x.first_ordinal for x in hours.collect()}
    assert first == {ts(10): 1, ts(11): 1, ts(12): 1, ts(13): 1, ts(14): 2}
    ordered = {(x.itemid, x.hour): x.value for x in
               resample.imputed_values(resample.dense_panel(
                   interp, STATE_ITEMS, True), STATE_ITEMS).collect()}
    full = {(x.itemid, x.hour): x.value for x in
            resample.imputed_values(resample.dense_panel(
                   interp, STATE_ITEMS, False), STATE_ITEMS).collect()}
    assert ordered[(1, ts(14))] is None
    assert full[(1, ts(14))] == pytest.approx(0.45)
    for h, v in {10: 0.3, 11: 0.3, 12: 0.1, 13: 0.3, 14: 0.5}.items():
        assert ordered[(2, ts(h))] == pytest.approx(v)
        assert full[(2, ts(h))] == pytest.approx(v)


def test_the_panel_shuffles_once_after_sampling(spark):
    interp = resample.interpolate(resample.on_hour_samples(
        _readings(spark, [(1, 1, "A", ts(10), 0.2)])))
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
    panel = resample.dense_panel(interp, STATE_ITEMS)
    assert shuffles(panel) == shuffles(interp) + 1
    assert shuffles(resample.wide_panel(panel, STATE_ITEMS)) == shuffles(panel)


def test_hourly_spaced_series_moves_to_the_hour(spark):
    three = _readings(spark, [(1, 1, "A", ts(10, 20), 0.1), (1, 1, "A", ts(11, 20), 0.2),
                              (1, 1, "A", ts(12, 20), 0.3)])
    got = {x.hour: x.value for x in resample.on_hour_samples(three).collect()}
    assert got == {ts(10): 0.1, ts(11): 0.2, ts(12): 0.3}
    two = _readings(spark, [(1, 1, "A", ts(10, 20), 0.1), (1, 1, "A", ts(11, 20), 0.2)])
    got = {x.hour: x.value for x in resample.on_hour_samples(two).collect()}
    assert got == {ts(10): None, ts(11): None}


def test_as_of_and_forward_fill(spark):
    r = _readings(spark, [(1, 1, "A", ts(10, 30), 0.5), (1, 1, "A", ts(11), 0.7),
                          (1, 1, "A", ts(11), 0.9), (1, 1, "A", ts(13, 10), None)])
    asof = {x.hour: x.value for x in resample.hourly_as_of(r).collect()}
    assert asof == {ts(10): None, ts(11): pytest.approx(0.8), ts(12): pytest.approx(0.8),
                    ts(13): pytest.approx(0.8)}
    ff = {x.hour: x.value for x in resample.forward_fill(resample.on_hour_samples(r)).collect()}
    assert ff == {ts(10): None, ts(11): pytest.approx(0.8), ts(12): pytest.approx(0.8),
                  ts(13): pytest.approx(0.8)}


def test_celsius_completes_fahrenheit(spark):
    interp = spark.createDataFrame(
        [(1, 10, "TemperatureC", ts(10), 0.5)],
        "stay_id long, itemid long, abbr string, hour timestamp_ntz, value double")
    got = resample.temperature_merge(interp).collect()
    assert got[0].TemperatureF == pytest.approx(32.9) and got[0].from_celsius


def test_min_max_and_log_scaling(spark):
    rows = [(1, ts(10), 1, 60.0), (1, ts(11), 1, 80.0), (1, ts(12), 1, 120.0),
            (1, ts(10), 2, 5.0), (1, ts(11), 2, 5.0),
            (1, ts(10), 3, 0.9), (1, ts(11), 3, 9.9), (1, ts(12), 3, 99.9)]
    wcr = spark.createDataFrame(rows, "stay_id long, charttime timestamp_ntz, itemid long, "
                                      "valuenum double")
    covered = spark.createDataFrame([(1, "Heartrate", 1), (2, "ABE", 2), (3, "SpO2", 3)],
                                    "itemid long, abbr string, ordinal int")
    scales = features.item_scales(wcr, covered)
    got = {(x.itemid, x.charttime): x.value for x in features.apply_scales(wcr, scales).collect()}
    assert got[(1, ts(10))] == 0.0 and got[(1, ts(12))] == 1.0
    assert got[(1, ts(11))] == pytest.approx(1 / 3)
    assert got[(2, ts(10))] is None
    assert [got[(3, ts(h))] for h in (10, 11, 12)] == [0.0, pytest.approx(0.5), 1.0]


def test_coverage_threshold_and_exemption(spark):
    cov = spark.createDataFrame(
        [(1, "A", 1, 2, 0.2), (2, "B", 2, 1, 0.1), (3, "TemperatureC", 3, 1, 0.1)],
        "itemid long, abbr string, ordinal int, stays long, share double")
    assert sorted(r.abbr for r in features.covered_items(cov).collect()) == ["A", "TemperatureC"]


def test_usage_ranking_shares(spark):
    drugs = spark.createDataFrame([(1, "X"), (2, "Y"), (3, "Z"), (4, "W")],
                                  "itemid long, abbr string")
    rows = [(1,)] * 6 + [(2,)] * 3 + [(3,)]
    inf = spark.createDataFrame(rows, "itemid long")
    got = [tuple(r) for r in reports.usage_ranking(inf, drugs).collect()]
    assert got == [(1, "X", 6, 60.0, 60.0), (2, "Y", 3, 30.0, 90.0), (3, "Z", 1, 10.0, 100.0),
                   (4, "W", 0, 0.0, 100.0), (None, "Total", 10, 100.0, 100.0)]


def test_cohort_rules(spark):
    onset = ts(12, day=2)
    # One qualifying patient per case; each case changes one thing.
    cases = {
        1: {},                                   # qualifies
        2: {"hours": range(0, 12)},              # short stay
        3: {"gap": 6 * 3600 + 1},                # silence over six hours
        4: {"gap": 6 * 3600},                    # exactly six hours passes
        5: {"ages": [17.0]},                     # no adult admission
        6: {"ages": [17.0, 18.0]},               # adult on a later admission
        7: {"unit": "Surgical Intensive Care Unit (SICU)"},
        8: {"dod": date(2150, 1, 5)},            # death within a day after the window
        9: {"dod": date(2150, 1, 6)},
        10: {"dod": date(2150, 1, 4)},
    }
    onsets, hours, reads, ages, stays, pats = [], [], [], [], [], []
    for p, case in cases.items():
        stay = p * 10
        onsets.append((stay, p, onset))
        hours += [(stay, h) for h in case.get("hours", range(0, 13))]
        gap = case.get("gap", 3600)
        t0 = datetime(2150, 1, 2, 0, 0)
        reads += [(stay, t0), (stay, datetime.fromtimestamp(t0.timestamp() + gap))]
        for i, age in enumerate(case.get("ages", [40.0])):
            ages.append((p * 100 + i, p, age))
        stays.append((stay, p, p * 100, case.get("unit", SEPSIS_PRESET.target_unit)))
        pats.append((p, case.get("dod")))
    # A second, later episode of patient 1 is not its first.
    onsets.append((11, 1, ts(12, day=3)))
    hours += [(11, h) for h in range(0, 13)]
    o = spark.createDataFrame(onsets, "stay_id long, subject_id long, "
                                      "suspected_infection_time timestamp_ntz")
    flags = cohort.rule_flags(
        o, windows.anchor_windows(o),
        spark.createDataFrame(hours, "stay_id long, hr int"),
        spark.createDataFrame(reads, "stay_id long, charttime timestamp_ntz"),
        spark.createDataFrame(ages, "hadm_id long, subject_id long, age double"),
        spark.createDataFrame(stays, "stay_id long, subject_id long, hadm_id long, "
                                     "first_careunit string"),
        spark.createDataFrame(pats, "subject_id long, dod date"))
    kept = {r.stay_id for r in cohort.rule_audit(flags).where("kept").collect()}
    assert kept == {10, 40, 60, 90, 100}
    audit = {r.stay_id: r for r in cohort.rule_audit(flags).collect()}
    assert audit[11].not_first_episode and audit[20].short_stay and audit[30].gapped
    assert audit[50].no_adult_admission and audit[70].no_target_unit
    assert audit[80].death_after_window
    # The death rule looks only at the latest episode of a patient.
    assert not audit[10].death_after_window
