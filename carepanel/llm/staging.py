"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.session import checkpoint_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage and keeps costly columns from being computed again by each reader. Every
    call takes a new folder, so a rerun never meets an older run's files; the folders stay
    until the cluster's owner clears the shared folder, as results may still read them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(df: DataFrame) -> Column:
    """The ``text`` column as a string, with null read as empty."""
    return F.coalesce(df["text"].cast("string"), F.lit(""))
