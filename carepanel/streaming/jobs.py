"""Streaming jobs over arriving event files; each ends equal to its batch counterpart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.functions.values import clean_double
from carepanel.operators.actions import DOSE
from carepanel.operators.intervals import tick_hours
from carepanel.operators.windows import events_in_window, intervals_in_window, prorate
from carepanel.functions.time import minutes_between
from carepanel.sources.tables import SCHEMAS
from carepanel.streaming.upsert import read_upserted, upsert



def arriving(spark: SparkSession, source_dir: str, table: str,
             files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``source_dir`` (oldest first), declared schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(source_dir)


def _run(writer, checkpoint: str, available_now: bool = True):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def window_readings_stream(readings: DataFrame, windows: DataFrame, item_ids: Sequence[int],
                           output: str, checkpoint: str, available_now: bool = True):
    """Append in-window readings of the given items to ``output`` as they arrive.

    Stream-static join with the fixed windows; the file sink's commit log makes every row
    land exactly once across restarts. Returns the streaming query.
    """
    r = (readings.where(F.col("itemid").isin(list(item_ids)))
         .select("stay_id", "charttime", "itemid", clean_double("valuenum").alias("valuenum")))
    rows = events_in_window(r, windows, "charttime").select(
        "stay_id", "charttime", "itemid", "valuenum")
    return _run(rows.writeStream.outputMode("append").format("parquet")
                .option("path", output), checkpoint, available_now)


def _hourly_upsert_stream(agg: DataFrame, table: str, checkpoint: str, available_now: bool):
    def each(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table, batch_id)

    return _run(agg.writeStream.outputMode("update").foreachBatch(each), checkpoint,
                available_now)


def hourly_pressor_peak_stream(doses: DataFrame, windows: DataFrame, table: str,
                               checkpoint: str, available_now: bool = True):
    """Keep (stay_id, hour, peak_dose, ticks) up to date as rate intervals arrive."""
    d = doses.select("stay_id", "starttime", "endtime", clean_double(DOSE).alias(DOSE))
    clipped = intervals_in_window(d, windows).where(F.col(DOSE).isNotNull())
    ticks = tick_hours(clipped.select("stay_id", "starttime", "endtime", DOSE))
    agg = ticks.groupBy("stay_id", "hour").agg(
        F.max(DOSE).alias("peak_dose"), F.sum("ticks").cast("long").alias("ticks"))
    return _hourly_upsert_stream(agg, table, checkpoint, available_now)


def hourly_fluid_volume_stream(infusions: DataFrame, windows: DataFrame, fluids: DataFrame,
                               table: str, checkpoint: str, available_now: bool = True):
    """Keep (stay_id, abbr, hour, volume) up to date as infusion rows arrive.

    ``fluids`` holds itemid and abbr of the fluid items (a small fixed table).
    """
    i = (infusions.select("stay_id", "itemid", "starttime", "endtime",
                          clean_double("amount").alias("amount"))
         .join(F.broadcast(fluids.select("itemid", "abbr")), "itemid"))
    clipped = intervals_in_window(i, windows)
    duration = minutes_between("starttime", "endtime")
    rates = clipped.select(
        "stay_id", "abbr", "starttime", "endtime",
        F.when(duration != 0, prorate() / duration).alias("value_per_minute"))
    t = tick_hours(rates.where(F.col("value_per_minute").isNotNull()))
    agg = t.groupBy("stay_id", "abbr", "hour").agg(
        F.sum(F.col("ticks") * F.col("value_per_minute")).alias("volume"))
    return _hourly_upsert_stream(agg, table, checkpoint, available_now)


def item_coverage_stream(readings: DataFrame, windows: DataFrame, item_ids: Sequence[int],
                         table: str, checkpoint: str, available_now: bool = True):
    """Keep (itemid, stays) up to date in complete mode: distinct in-window cohort stays
    per item, each (item, stay) pair counted once however often or late it arrives."""
    r = readings.where(F.col("itemid").isin(list(item_ids))).select(
        "stay_id", "charttime", "itemid")
    pairs = events_in_window(r, windows, "charttime").select("itemid", "stay_id")
    agg = (pairs.dropDuplicates(["itemid", "stay_id"]).groupBy("itemid")
           .agg(F.count(F.lit(1)).cast("long").alias("stays")))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return _run(agg.writeStream.outputMode("complete").foreachBatch(each), checkpoint,
                available_now)


def read_result(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of a result table kept by the upserting jobs."""
    return read_upserted(spark, table, keys)


def coverage_result(counts: DataFrame, items: DataFrame, cohort: DataFrame) -> DataFrame:
    """Coverage rows for every dictionary item from the streamed (itemid, stays) table."""
    stays = F.coalesce(F.col("stays"), F.lit(0)).cast("long")
    size = cohort.select(F.count(F.lit(1)).cast("double")).scalar()
    share = F.when(size > 0, stays / size)
    return (F.broadcast(items.select("itemid", "abbr", "ordinal")).join(counts, "itemid", "left")
            .select("itemid", "abbr", F.col("ordinal").cast("int"), stays.alias("stays"),
                    share.cast("double").alias("share")))
