"""Streaming jobs restart from their checkpoints and end equal to the batch results.

All rows are invented for these tests.
"""

import uuid
from datetime import datetime, timedelta

from carepanel.operators import actions
from carepanel.session import checkpoint_dir
from carepanel.sources.tables import SCHEMAS
from carepanel.streaming import jobs
from carepanel.streaming.upsert import read_upserted, upsert


def _root(spark):
    return f"{checkpoint_dir(spark)}/carepanel-test-{uuid.uuid4().hex}"


def _windows(spark):
    return spark.createDataFrame(
        [(1, datetime(2150, 1, 1, 8), datetime(2150, 1, 4, 8)),
         (2, datetime(2150, 1, 1, 0), datetime(2150, 1, 2, 0))],
        "stay_id long, lo timestamp_ntz, hi timestamp_ntz")


def _doses(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pressor_doses"])


def test_pressor_peaks_restart_and_late_rows(spark):
    root = _root(spark)
    t = datetime(2150, 1, 1, 10)
    first = [(1, t, t + timedelta(minutes=90), 0.1), (2, t, t + timedelta(minutes=30), None)]
    late = [(1, t - timedelta(minutes=30), t + timedelta(minutes=20), 0.3),
            (1, t, t + timedelta(minutes=90), 0.1)]
    _doses(spark, first).write.mode("append").parquet(f"{root}/src")
    stream = jobs.arriving(spark, f"{root}/src", "pressor_doses", 1)
    jobs.hourly_pressor_peak_stream(stream, _windows(spark), f"{root}/table", f"{root}/ckpt")
    # More files arrive, some for hours already written; the job resumes from its checkpoint.
    _doses(spark, late).write.mode("append").parquet(f"{root}/src")
    stream = jobs.arriving(spark, f"{root}/src", "pressor_doses", 1)
    jobs.hourly_pressor_peak_stream(stream, _windows(spark), f"{root}/table", f"{root}/ckpt")
    got = sorted(tuple(r) for r in read_upserted(spark, f"{root}/table", ["stay_id", "hour"])
                 .select("stay_id", "hour", "peak_dose", "ticks").collect())
    batch = actions.hourly_peaks(
        _doses(spark, first + late).join(_windows(spark), "stay_id").select(
            "stay_id", "starttime", "endtime", "norepinephrine_equivalent_dose"))
    want = sorted(tuple(r) for r in batch.select("stay_id", "hour", "peak_dose", "ticks").collect())
    assert got == want
    assert dict(((r[0], r[1]), r[2]) for r in got)[(1, datetime(2150, 1, 1, 9))] == 0.3


def test_replayed_batch_keeps_other_rows(spark):
    table = f"{_root(spark)}/table"
    schema = "k long, v long"
    upsert(spark.createDataFrame([(1, 1), (2, 1)], schema), table, 0)
    upsert(spark.createDataFrame([(2, 5)], schema), table, 1)
    # The second batch was stopped while it was written, and comes again.
    upsert(spark.createDataFrame([(2, 5), (3, 5)], schema), table, 1)
    got = sorted(map(tuple, read_upserted(spark, table, ["k"]).collect()))
    assert got == [(1, 1), (2, 5), (3, 5)]


def test_window_readings_append_exactly_once(spark):
    root = _root(spark)
    t = datetime(2150, 1, 1, 9)
    rows = [(1, 1, 1, None, t, t, 7, "1", 1.0, None, None),
            (1, 1, 1, None, t, t, 7, "1", 1.0, None, None),
            (1, 1, 1, None, t - timedelta(days=1), t, 7, "2", 2.0, None, None),
            (2, 2, 2, None, t, t, 8, "x", float("nan"), None, None)]
    schema = SCHEMAS["chart_readings"]
    for part in (rows[:2], rows[2:]):
        # Each part arrives as a new file; the job then resumes from its checkpoint.
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{root}/src")
        stream = jobs.arriving(spark, f"{root}/src", "chart_readings", 1)
        jobs.window_readings_stream(stream, _windows(spark), [7, 8], f"{root}/out",
                                    f"{root}/ckpt")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [(1, t, 7, 1.0), (1, t, 7, 1.0), (2, t, 8, None)]


def test_item_coverage_counts_each_stay_once(spark):
    root = _root(spark)
    t = datetime(2150, 1, 1, 9)
    schema = SCHEMAS["chart_readings"]
    first = [(1, 1, 1, None, t, t, 7, "1", 1.0, None, None)]
    # Repeats, a late reading of a covered pair, and a reading outside the window.
    later = [(1, 1, 1, None, t, t, 7, "1", 1.0, None, None),
             (1, 1, 1, None, t + timedelta(hours=5), t, 7, "1", 2.0, None, None),
             (2, 2, 2, None, t, t, 7, "1", 3.0, None, None),
             (2, 2, 2, None, t + timedelta(days=3), t, 8, "1", 3.0, None, None)]
    for part in (first, later):
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{root}/src")
        stream = jobs.arriving(spark, f"{root}/src", "chart_readings", 1)
        jobs.item_coverage_stream(stream, _windows(spark), [7, 8], f"{root}/table",
                                  f"{root}/ckpt")
    counts = spark.read.parquet(f"{root}/table")
    items = spark.createDataFrame([(7, "A", 1), (8, "B", 2)], "itemid long, abbr string, ordinal int")
    cohort = spark.createDataFrame([(1,), (2,)], "stay_id long")
    got = {r.itemid: (r.stays, r.share) for r in jobs.coverage_result(counts, items, cohort).collect()}
    assert got == {7: (2, 1.0), 8: (0, 0.0)}
