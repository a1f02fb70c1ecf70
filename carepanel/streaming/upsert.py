"""Keyed upserts of micro-batch results into a Parquet table.

Every micro-batch writes its rows to a partition of its own, and readers take each key's row from
the newest batch. A batch that is replayed after a stop overwrites its own partition only, so no
other batch's rows are ever rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def upsert(batch: DataFrame, table: str, batch_id: int) -> None:
    """Store the rows of ``batch``, which replace earlier rows with the same keys."""
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{table}/{BATCH}={batch_id}"))


def read_upserted(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The current row of every key of an upserted table."""
    rows = spark.read.parquet(table)
    columns = [c for c in rows.columns if c != BATCH]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), BATCH).alias("row"))
    return newest.select("row.*")
