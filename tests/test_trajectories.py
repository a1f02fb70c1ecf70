"""Hand-worked cases for states joined with treatment. All rows are invented."""

from datetime import datetime

from carepanel.config import SEPSIS_PRESET
from carepanel.operators import trajectories

T8, T9, T11 = (datetime(2150, 1, 1, h) for h in (8, 9, 11))


def _doses(spark):
    hours = spark.createDataFrame([(1, T8), (1, T9), (1, T11), (2, T8)],
                                  "stay_id long, hour timestamp_ntz")
    volumes = spark.createDataFrame([(1, "a", T8, 10.0), (1, "b", T8, 2.5), (2, "a", T9, 9.0)],
                                    "stay_id long, abbr string, hour timestamp_ntz, volume double")
    pressors = spark.createDataFrame(
        [(1, T9, 0.3, 4)], "stay_id long, starttime timestamp_ntz, "
        "norepinephrine_equivalent_dose double, Discretized_vasopressors int")
    return trajectories.hourly_doses(hours, volumes, pressors, SEPSIS_PRESET)


def _attributes(spark):
    return spark.createDataFrame([(1, 1)], "stay_id long, dod_b int")


def test_hours_without_action_and_next_state_after_a_gap(spark):
    states = spark.createDataFrame([(1, T8, 7), (1, T9, 3), (1, T11, 7), (2, T8, 0)],
                                   "stay_id long, hour timestamp_ntz, state int")
    table = trajectories.state_action_trajectories(states, _doses(spark), _attributes(spark))
    assert sorted(map(tuple, table.collect())) == [
        (1, T8, 7, 12.5, 2, 0.0, 1, 1, T9, 3), (1, T9, 3, 0.0, 1, 0.3, 4, 1, T11, 7),
        (1, T11, 7, 0.0, 1, 0.0, 1, 1, None, None), (2, T8, 0, 0.0, 1, 0.0, 1, None, None, None)]
    policy = {tuple(r) for r in trajectories.clinician_policy(table).collect()}
    assert policy == {(7, 2, 1, 1, 0.5), (7, 1, 1, 1, 0.5), (3, 1, 4, 1, 1.0), (0, 1, 1, 1, 1.0)}


def test_outcomes_count_a_stay_in_every_pair(spark):
    rows = {(r.fluid_level, r.pressor_level): tuple(r)[2:] for r in
            trajectories.joint_action_outcomes(_doses(spark), _attributes(spark)).collect()}
    assert len(rows) == 25 and rows[(1, 1)] == (2, 2, 1, 0.5) and rows[(2, 1)] == (1, 1, 1, 1.0)
    assert rows[(5, 5)] == (0, 0, 0, None)


def test_median_of_an_even_number_of_doses(spark):
    fluids = spark.createDataFrame([(2, 4.0), (2, 8.0), (3, 20.0)],
                                   "Discretized_IV_fluid_bolus int, IV_fluid_bolus_per_hour double")
    pressors = spark.createDataFrame([], "Discretized_vasopressors int, "
                                         "norepinephrine_equivalent_dose double")
    got = {(r.action, r.level): (r.median_dose, r.published_dose) for r in
           trajectories.dose_level_medians(fluids, pressors, SEPSIS_PRESET).collect()}
    assert len(got) == 10 and got[("fluid", 2)] == (6.0, 7.5) and got[("fluid", 3)][0] == 20.0
    assert got[("vasopressor", 5)] == (None, 0.68)
