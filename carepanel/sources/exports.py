"""Per-item exports, their reload, and the restartable staged reading extract.

Per-item export: one folder per item, named by its label verbatim (percent signs and
underscores included), holding headerless CSV rows (stay_id, charttime, value) in time
order. Each item is written by its own distributed job; the jobs run concurrently.

Staged extract: items are appended to a staging table in batches. Each batch lands in its
own partition, written with dynamic partition overwrite, so a batch retried after a stop
replaces its partial files instead of adding to them; a ledger of finished batches lets a
resumed run skip them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zone-free timestamps keep their microseconds through the text files.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# A missing value is written as \\N, so that it stays apart from empty text.
RESULT_FILE = {"header": True, "multiLine": True, "timestampNTZFormat": TIMESTAMP_FORMAT,
               "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "emptyValue": '""', "nullValue": r"\N"}
EXPORT_TEXT_SCHEMA = T.StructType([
    T.StructField("stay_id", T.StringType()), T.StructField("charttime", T.StringType()),
    T.StructField("value", T.StringType())])


def export_by_item(df: DataFrame, root: str, labels: Sequence[str], label_col: str = "abbr",
                   time_col: str = "charttime", columns: Sequence[str] = ("stay_id", "charttime",
                                                                          "value"),
                   parallel: int = 8) -> list[str]:
    """Write each label's rows, ordered by time, to ``{root}/{label}`` as headerless CSV.

    The export location is overwritten first, so labels absent from ``labels`` have no
    folder afterwards. Returns the written folders.
    """
    spark = df.sparkSession
    empty = spark.createDataFrame([], df.select(*columns).schema)
    empty.write.mode("overwrite").option("header", False).csv(root)

    def one(label: str) -> str:
        path = f"{root}/{label}"
        (df.where(F.col(label_col) == F.lit(label)).select(*columns).orderBy(time_col)
         .write.mode("overwrite").option("header", False)
         .option("timestampNTZFormat", TIMESTAMP_FORMAT).csv(path))
        return path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(one, labels))


def read_item_exports(spark: SparkSession, root: str, label_col: str = "abbr") -> DataFrame:
    """Read every ``{root}/<label>/*.csv`` back: label from the folder name, then
    stay_id, charttime, value. Keys and values that do not parse become NULL; rows stay."""
    raw = (spark.read.schema(EXPORT_TEXT_SCHEMA).option("header", False)
           .option("pathGlobFilter", "*.csv").csv(f"{root}/*/")
           .withColumn("_path", F.col("_metadata.file_path")))
    folder = F.regexp_extract(F.col("_path"), r"/([^/]+)/[^/]+$", 1)
    label = F.reflect(F.lit("java.net.URLDecoder"), F.lit("decode"),
                      F.regexp_replace(folder, r"\+", "%2B"), F.lit("UTF-8"))
    return raw.select(
        label.alias(label_col),
        F.col("stay_id").try_cast("long").alias("stay_id"),
        F.col("charttime").try_cast("timestamp_ntz").alias("charttime"),
        F.col("value").try_cast("double").alias("value"))


STAGING_SCHEMA = T.StructType([
    T.StructField("stay_id", T.LongType()), T.StructField("charttime", T.TimestampNTZType()),
    T.StructField("itemid", T.LongType()), T.StructField("valuenum", T.DoubleType()),
    T.StructField("batch", T.IntegerType())])
LEDGER_SCHEMA = T.StructType([T.StructField("batch", T.IntegerType())])


def _done_batches(spark: SparkSession, ledger: str) -> set[int]:
    try:
        return {int(r.batch) for r in spark.read.schema(LEDGER_SCHEMA).parquet(ledger).collect()}
    except AnalysisException:
        return set()


def stage_in_batches(readings: DataFrame, batches: Sequence[Sequence[int]], staging: str,
                     resume: bool = True) -> DataFrame:
    """Append readings of each batch of item ids to the staging table, once per batch.

    ``batches`` lists the item ids of each batch. Without ``resume`` (or when no staging
    table exists yet) the staging table is first created empty. Returns the staged rows.
    """
    spark = readings.sparkSession
    ledger = f"{staging}/_ledger"
    table = f"{staging}/rows"
    done = _done_batches(spark, ledger) if resume else set()
    if not done:
        empty = spark.createDataFrame([], STAGING_SCHEMA)
        empty.write.mode("overwrite").partitionBy("batch").parquet(table)
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("overwrite").parquet(ledger)
    for k, ids in enumerate(batches, start=1):
        if k in done:
            continue
        rows = (readings.where(F.col("itemid").isin(list(ids)))
                .select("stay_id", "charttime", "itemid", "valuenum",
                        F.lit(k).cast("int").alias("batch")))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(table))
        spark.createDataFrame([(k,)], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    return spark.read.schema(STAGING_SCHEMA).parquet(table).drop("batch")


def write_result_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header row (for sharing result tables)."""
    df.write.mode("overwrite").options(**RESULT_FILE).csv(path)


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV result table whose header names its columns, in any order.

    Returns the columns of ``schema``; others in the file are left out.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    declared = {f.name: f for f in schema}
    in_file = T.StructType([declared.get(c, T.StructField(c, T.StringType()))
                            for c in spark.read.options(**RESULT_FILE).csv(path).columns])
    return (spark.read.schema(in_file).options(**RESULT_FILE).option("emptyValue", "")
            .option("enforceSchema", False).csv(path).select(schema.names))
