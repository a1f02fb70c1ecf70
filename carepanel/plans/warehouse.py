"""The study's tables in the session's catalog, for users who share a warehouse.

Inputs are found by name in a schema, and the cohort and its extracts are stored in another. Tables
with a ``stay_id`` are bucketed by it, so extracts and later joins by stay read each bucket where it
lies and never shuffle the readings again. All rows of a stay lie in one bucket.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.config import Preset, SEPSIS_PRESET
from carepanel.operators import windows
from carepanel.plans.pipeline import Pipeline
from carepanel.session import store_dir
from carepanel.sources.tables import Inputs, cleaned

INPUTS = ("infection_onsets", "stay_hours", "chart_readings", "admission_ages", "icu_stays",
          "patient_info", "item_labels", "infusions", "pressor_doses")
EVENTS = ("chart_readings", "infusions", "pressor_doses", "stay_hours")
OUTPUTS = ("sepsis_cohort", "window_chart_readings", "window_infusions", "window_pressor_doses")


class CatalogInputs(Inputs):
    """The input tables of a schema in the session's catalog."""

    def table(self, name: str) -> DataFrame:
        return cleaned(self.spark.table(f"{self.data_dir}.{name}"), name)


def store_by_stay(df: DataFrame, name: str, folder: str) -> None:
    """Create or replace the catalog table ``name``, bucketed by ``stay_id``, in a new folder.

    There are as many buckets as shuffle partitions, so that joins deal the other side to match.
    Results that still read an earlier version keep its files.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, "stay_id").write.mode("overwrite").bucketBy(buckets, "stay_id")
     .sortBy("stay_id").option("path", f"{folder}/{uuid.uuid4().hex}").saveAsTable(name))


def import_tables(inputs: Inputs, schema: str, folder: str) -> None:
    """Register copies of the input tables in ``schema``; event tables are bucketed by stay."""
    spark = inputs.spark
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{folder}/{schema}'")
    for name in INPUTS:
        if name in EVENTS:
            store_by_stay(inputs.table(name), f"{schema}.{name}", folder)
        else:
            (inputs.table(name).write.mode("overwrite")
             .option("path", f"{folder}/{uuid.uuid4().hex}").saveAsTable(f"{schema}.{name}"))


class WarehousePipeline(Pipeline):
    """A run from the tables of schema ``source`` that stores its steps in schema ``target``."""

    def __init__(self, spark: SparkSession, source: str, target: str, folder: str,
                 preset: Preset = SEPSIS_PRESET):
        super().__init__(spark, source, preset, store=folder)
        self.inputs, self.target = CatalogInputs(spark, source), target
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {target} LOCATION '{folder}/{target}'")

    def save(self, df: DataFrame, name: str, partition_by=None, sort_within=None,
             model: DataFrame | None = None) -> DataFrame:
        store_by_stay(df, f"{self.target}.{name}", self.store)
        return self.spark.table(f"{self.target}.{name}")

    @cached_property
    def cohort_windows(self) -> DataFrame:
        return windows.anchor_windows(self.cohort, self.preset)


def study_tables(run: WarehousePipeline) -> DataFrame:
    """Store the cohort and its extracts, and count each stay's rows in them.

    Output: stay_id, onset, readings, infusions, pressor_intervals, with 0 where there are none.
    """
    found = run.cohort.select("stay_id", F.col("suspected_infection_time").alias("onset"))
    for table, count in zip(OUTPUTS[1:], ("readings", "infusions", "pressor_intervals")):
        rows = getattr(run, table).groupBy("stay_id").agg(F.count("*").alias(count))
        found = found.join(rows, "stay_id", "left").fillna(0, [count])
    return found


def warehouse_study_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables of a folder imported into the catalog, and the study stored beside them."""
    folder = store_dir(spark, data_dir)
    name = "".join(c if c.isalnum() else "_" for c in folder.rsplit("/", 1)[-1])
    import_tables(Inputs(spark, data_dir), f"icu_{name}", f"{folder}/warehouse")
    return study_tables(WarehousePipeline(spark, f"icu_{name}", f"study_{name}",
                                          f"{folder}/warehouse"))
