"""Stored steps are reused only when current, complete and undamaged. Row values are invented."""

import os
import uuid

from pyspark.sql import functions as F

from carepanel.config import Preset
from carepanel.plans.pipeline import STEP_TABLES, Pipeline
from carepanel.session import checkpoint_dir
from carepanel.sources.sinks import write_marker


def _store(spark):
    return f"{checkpoint_dir(spark)}/carepanel-test-{uuid.uuid4().hex}"


def test_reuse_own_write_and_damage(spark, data_root):
    folder, store = os.path.join(data_root, "sf0.001"), _store(spark)
    name = "sepsis_cohort"
    first = Pipeline(spark, folder, store=store)
    held = first.cohort
    rows = sorted(map(tuple, held.collect()))
    place = first.stored(name)
    assert place and Pipeline(spark, folder, store=store).reusable(name) == place

    # The job that owns the table writes it again; earlier results stay readable.
    Pipeline(spark, folder, store=store, write=name).cohort.count()
    newer = first.stored(name)
    assert newer != place and sorted(map(tuple, held.collect())) == rows

    # A file that lost its rows is noticed.
    local = newer.removeprefix("file:")
    part = next(f for f in sorted(os.listdir(local)) if f.startswith("part-"))
    with open(f"{local}/{part}", "wb"):
        pass
    again = Pipeline(spark, folder, store=store)
    assert again.stored(name) is None and sorted(map(tuple, again.cohort.collect())) == rows

    # A stop before the pointer was written leaves nothing to reuse.
    write_marker(spark, first.pointer(name), "")
    assert first.stored(name) is None


def test_two_presets_keep_their_own_tables(spark, data_root):
    folder, store = os.path.join(data_root, "sf0.001"), _store(spark)
    one = Pipeline(spark, folder, store=store)
    rows = one.cohort.count()
    Pipeline(spark, folder, Preset(min_age=200.0), store=store).cohort.count()
    assert Pipeline(spark, folder, store=store).cohort.count() == rows == one.cohort.count()


def test_only_needed_tables_and_changed_inputs(spark, data_root):
    source, folder = os.path.join(data_root, "sf0.001"), _store(spark)
    for t in STEP_TABLES["sepsis_cohort"]:
        spark.read.parquet(f"{source}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    store = _store(spark)
    n = Pipeline(spark, folder, store=store).cohort.count()
    assert n > 0
    onsets = spark.read.parquet(f"{source}/infection_onsets.parquet").where(F.lit(False))
    onsets.write.mode("overwrite").parquet(f"{folder}/infection_onsets.parquet")
    assert Pipeline(spark, folder, store=store).cohort.count() == 0


def test_stored_outputs_as_views(spark, data_root):
    p = Pipeline(spark, os.path.join(data_root, "sf0.001"), store=_store(spark))
    p.register_views(["sepsis_cohort", "window_pressor_doses"])
    n = spark.sql("SELECT count(*) FROM window_pressor_doses w "
                  "JOIN sepsis_cohort c USING (stay_id)").first()[0]
    assert n == p.window_pressor_doses.count()
