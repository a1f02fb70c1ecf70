"""Exports, reloads and the restartable staged extract. All rows are invented."""

import os
import uuid
from datetime import datetime

from pyspark.sql import functions as F

from carepanel.session import checkpoint_dir
from carepanel.sources import exports
from carepanel.sources.exports import export_by_item, read_item_exports, stage_in_batches


def _scratch(spark):
    return f"{checkpoint_dir(spark)}/carepanel-test-{uuid.uuid4().hex}"


def test_export_round_trip_keeps_labels_and_order(spark):
    rows = [("NaCl_0_9%", 1, datetime(2150, 1, 1, 12, 0, 0, 123456), 0.5),
            ("NaCl_0_9%", 2, datetime(2150, 1, 1, 10), None),
            ("Heart rate+x", 3, datetime(2150, 1, 1, 11), 1.0)]
    df = spark.createDataFrame(rows, "abbr string, stay_id long, charttime timestamp_ntz, "
                                     "value double")
    root = _scratch(spark)
    export_by_item(df, root, ["NaCl_0_9%", "Heart rate+x"])
    assert sorted(n for n in os.listdir(root.replace("file:", "")) if not n.startswith((".", "_", "part"))) == \
        ["Heart rate+x", "NaCl_0_9%"]
    back = read_item_exports(spark, root)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    times = [r._c1 for r in spark.read.csv(f"{root}/NaCl_0_9%").collect()]
    assert times == sorted(times)


def test_export_keeps_hours_that_a_zone_skips(spark):
    rows = [("A", 1, datetime(2030, 3, 10, 2, 30), 0.5)]
    df = spark.createDataFrame(rows, "abbr string, stay_id long, charttime timestamp_ntz, "
                                     "value double")
    root, zone = _scratch(spark), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        export_by_item(df, root, ["A"])
        assert list(map(tuple, read_item_exports(spark, root).collect())) == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_reload_tolerates_bad_keys(spark):
    root = _scratch(spark)
    folder = f"{root}/SpO2".replace("file:", "")
    os.makedirs(folder)
    # Deliberately corrupted lines, made up for this test.
    with open(f"{folder}/part-0.csv", "w") as f:
        f.write("12,2150-01-01 10:00:00.000000,0.25\nx1,2150-01-01 11:00:00.000000,abc\n")
    with open(f"{folder}/notes.txt", "w") as f:
        f.write("not data\n")
    got = sorted((tuple(r) for r in read_item_exports(spark, root).collect()), key=str)
    assert got == sorted([("SpO2", 12, datetime(2150, 1, 1, 10), 0.25),
                          ("SpO2", None, datetime(2150, 1, 1, 11), None)], key=str)


def test_staged_batches_resume_without_duplicates(spark):
    rows = [(1, datetime(2150, 1, 1, h), item, float(h)) for h in range(3) for item in (1, 2, 3, 4)]
    readings = spark.createDataFrame(rows, "stay_id long, charttime timestamp_ntz, itemid long, "
                                           "valuenum double")
    staging = _scratch(spark)
    batches = [[1], [2], [3], [4]]
    # A first run that stops after two batches.
    stage_in_batches(readings, batches[:2], staging)
    # The resumed run finishes the rest and repeats nothing.
    staged = stage_in_batches(readings, batches, staging)
    assert sorted(map(tuple, staged.collect())) == sorted(rows)
    again = stage_in_batches(readings, batches, staging)
    assert again.count() == len(rows)
    fresh = stage_in_batches(readings.where(F.col("itemid") == 1), [[1]], staging, resume=False)
    assert fresh.count() == 3


def test_result_csv_round_trip(spark):
    rows = [(1, datetime(2150, 1, 1, 10, 0, 0, 5), 0.1, "M"), (2, None, None, None),
            (3, None, 1e-300, 'a "b", \n c '), (4, None, None, "")]
    schema = "stay_id long, hour timestamp_ntz, value double, gender string"
    path = _scratch(spark)
    from carepanel.sources.exports import read_result_csv, write_result_csv
    write_result_csv(spark.createDataFrame(rows, schema), path)
    back = sorted(map(tuple, read_result_csv(spark, path, schema).collect()), key=str)
    assert back == sorted(rows, key=str)


def test_result_columns_are_found_by_name(spark, tmp_path):
    rows = [(1, "a, b", None), (2, "", 0.5)]
    df = spark.createDataFrame(rows, "id long, note string, share double")
    exports.write_result_csv(df.select("share", "note", F.lit("x").alias("more"), "id"),
                             str(tmp_path / "t"))
    back = exports.read_result_csv(spark, str(tmp_path / "t"), df.schema)
    assert back.columns == df.columns and sorted(map(tuple, back.collect())) == rows
