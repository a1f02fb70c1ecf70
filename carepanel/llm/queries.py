"""The text operators applied to the tables of a folder with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm import (
    alignment, credentials, decontaminate, line_dedup, near_dup, packing, pii, quality, tokens,
    url_filter)

# Rules on whole sites and sections: host, path, verdict.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

# Read by each Python worker, which has its own copy of the tokenizer files.
TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"
PIECE_TOKENIZER = "$TOKENIZER_DIR/piece_bpe_32k.model"
TOKEN_LIMIT = 1024

# Anyone with this key can tell whether a guessed value became a given surrogate.
SURROGATE_KEY_SETTING = "carepanel.surrogate.key"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the site rules and the URLs seen to carry junk."""
    pages = table(spark, data_dir, "pages")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), rules,
                                   url_filter.junk_urls(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict", "listed")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return quality.quality_verdicts(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and how many of its characters fit the token limit."""
    counts = tokens.prefix_counts(table(spark, data_dir, "documents"), TOKENIZER)
    return counts.select("doc_id", "n_bytes", "n_tokens",
                         (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                         tokens.chars_within(TOKEN_LIMIT).alias("chars_within_limit"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by shingles of four words."""
    return near_dup.near_duplicates(table(spark, data_dir, "documents"), size=4)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a check sum."""
    pieces = packing.packed_pieces(table(spark, data_dir, "documents"), TOKENIZER)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data and secrets.

    The key is read from the session setting ``carepanel.surrogate.key``; without one, anybody
    who knows this library can repeat the replacements.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "carepanel")
    return pii.replace_personal_data(table(spark, data_dir, "documents"), key).select(
        "doc_id", "text", "n_replaced")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in documents, also reworded."""
    return decontaminate.benchmark_matches(table(spark, data_dir, "documents"),
                                           table(spark, data_dir, "benchmark"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    return alignment.aligned_tokens(table(spark, data_dir, "documents"), TOKENIZER,
                                    PIECE_TOKENIZER)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document, by rules and by formats learnt from all documents."""
    return credentials.find_secrets(table(spark, data_dir, "documents"))
