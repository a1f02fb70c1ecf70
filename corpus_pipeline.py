"""From raw documents to packed training sequences, one stored stage after another.

Each stage reads all that the one before it kept. All but the last return the columns of
``documents``. Documents without an id pass through every stage like the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm import decontaminate, line_dedup, near_dup, packing, quality
from carepanel.llm.queries import TOKENIZER, table
from carepanel.llm.staging import staged


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``: the document's id, or without one a number above 2^62 drawn from its
    values, so that equal rows share it."""
    drawn = F.shiftrightunsigned(F.xxhash64("source", "lang", "text"), 1).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("_row", F.coalesce(F.col("doc_id").cast("long"), drawn))


def _by_row(docs: DataFrame) -> DataFrame:
    """The numbered documents with their number as id."""
    return docs.withColumn("doc_id", F.col("_row"))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject.

    Rows are matched by all that the rules read, as texts that share an id may differ in quality.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "source", "lang", "text"))
    kept = quality.quality_verdicts(_by_row(rows)).where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def line_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop repeated lines, and documents of which no word is left."""
    lines = line_dedup.without_repeated_lines(docs)
    left = (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    size = F.when(F.col("n_lines_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return lines.where(left).withColumn("n_chars", size.cast("long")).select(docs.columns)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and repeated rows once."""
    rows = _numbered(docs)
    kept = staged(near_dup.near_duplicates(_by_row(rows)).where("kept")
                  .groupBy(F.col("doc_id").alias("_row"))
                  .agg((F.count(F.lit(1)) > 1).alias("_repeated")), "kept-documents")
    found = rows.join(kept, "_row")
    # Only texts whose id occurs again are compared.
    again = found.where("_repeated").dropDuplicates(["_row", "text"])
    return found.where("NOT _repeated").unionByName(again).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    rows = _numbered(docs)
    found = decontaminate.benchmark_matches(_by_row(rows), table(spark, data_dir, "benchmark"))
    found = found.select(F.col("doc_id").alias("_row"))
    return rows.join(found, "_row", "left_anti").select(docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document and their places in the training sequences."""
    return packing.packed_pieces(docs, TOKENIZER)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup_stage),
    ("near-duplicates", near_dedup_stage),
    ("decontamination", decontamination),
    ("packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
