"""Stored tables: whole-table overwrite and read-back.

Every stored output is written with Spark's overwrite mode, so a rerun after a stop replaces
any partial output, and is read back from storage, which cuts the lineage of later steps.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> None:
    """Overwrite the Parquet table at ``path`` with ``df``."""
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_stored(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a stored table; with ``like``, columns come back in its order and types.

    Its schema is then known, so no file needs to be opened before the rows are read.
    """
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(like.columns)


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths``: names, sizes and modification times.

    Files are listed by Spark's binary-file source without reading their contents, and the
    digest is one aggregated row (file count, bytes, newest time and an order-independent
    XOR of per-file hashes), so the listing itself never reaches the driver.
    """
    r = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
         .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
              F.max("modificationTime").alias("newest"),
              F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mix"))
         .first())
    text = f"{r['files']}|{r['bytes']}|{r['newest']}|{r['mix']}"
    return hashlib.sha1(text.encode()).hexdigest()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker written by :func:`write_marker`, or None when there is none."""
    try:
        row = spark.read.text(path).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite the one-line marker at ``path``."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
