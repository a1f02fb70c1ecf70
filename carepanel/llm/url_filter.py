"""Block and allow URLs by a listing of any size.

The keys of the listing fill a blocked Bloom filter: a table of at most ``blocks`` rows of 512
bits, so its size is known before it is broadcast. Keys of the checked URLs that miss the filter
are surely unlisted and go no further; possible hits are settled by an exact hash join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 8          # 64-bit words per filter block; each key sets one bit in every word
BLOCKS = 1 << 16   # 4 MB of bits: under 0.1 % false hits up to about 2 million listed keys
SALTS = 64         # parts into which the URLs under one rule are dealt


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (ASCII letters lower-cased) and ``path`` (without query and fragment).

    A null URL and one without ``://`` have an empty host and path.
    """
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return df.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def _key_bits(key: str) -> tuple[Column, list[Column]]:
    """The filter block of a key and its bit in each word of the block."""
    place, bits = F.xxhash64(F.col(key), F.lit(1)), F.xxhash64(F.col(key), F.lit(2))
    lanes = [F.call_function("shiftleft", F.lit(1).cast("long"),
                             F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
             for i in range(LANES)]
    return place, lanes


def bloom_table(keys: DataFrame, key: str = "key", blocks: int = BLOCKS) -> DataFrame:
    """The blocked Bloom filter of a key column: rows of ``block`` and words ``w0`` to ``w7``."""
    place, lanes = _key_bits(key)
    return (keys.select(F.pmod(place, F.lit(blocks)).alias("block"),
                        *[b.alias(f"w{i}") for i, b in enumerate(lanes)])
            .groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(LANES)]))


def possible_hits(rows: DataFrame, bloom: DataFrame, key: str = "key", blocks: int = BLOCKS,
                  missed: bool = False) -> DataFrame:
    """Rows whose key may be in the filter; a key that was put in always passes.

    With ``missed``, the other rows: those whose key is surely not in the filter.
    """
    place, lanes = _key_bits(key)
    words = bloom.select(*[F.col(c).alias(f"_bloom_{c}") for c in bloom.columns])
    found = rows.withColumn("_bloom_block", F.pmod(place, F.lit(blocks))).join(
        F.broadcast(words), "_bloom_block", "left")
    hit = F.coalesce(reduce(Column.__and__, [
        F.col(f"_bloom_w{i}").bitwiseAND(bit) != 0 for i, bit in enumerate(lanes)]), F.lit(False))
    return found.where(~hit if missed else hit).select(rows.columns)


def judge_urls(pages: DataFrame, rules: DataFrame, listed_urls: DataFrame, url: str = "url",
               blocks: int = BLOCKS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to every row of ``pages``.

    ``rules`` (host, path, verdict) hold for their host and its subdomains where the URL's path
    starts with the rule's path, which begins and ends with ``/``; the longest rule decides.
    Without a rule, a URL is blocked if its host and path are among ``listed_urls`` (host,
    path), else allowed. Repeated rows are each judged; repeated rules count once, and of two
    verdicts for the same rule ``block`` holds. Columns of ``pages`` with the names of added
    ones are replaced.
    """
    added = ["host", "path", "rule", "listed", "verdict"]
    pages = with_host_and_path(pages.drop(*[c for c in added if c != url]), url)
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
    # One row: how many host labels and path levels any rule has, which bounds the keys per URL.
    bound = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("path", "/"))), F.lit(2)).alias("levels"),
        F.coalesce(F.bool_and(F.col("path").rlike("^/(.*/)?$")), F.lit(True)).alias("ok")).first()
    if not bound["ok"]:
        raise ValueError("the path of a rule must begin and end with /")

    # No host or path holds a question mark, so a rule's key never equals that of a URL.
    listing = (rules.select(F.concat("host", "path", F.lit("?")).alias("key"), "verdict",
                            F.concat("host", "path").alias("rule"))
               .unionByName(listed_urls.select(F.concat("host", "path").alias("key"),
                                               F.lit("block").alias("verdict"),
                                               F.lit(None).cast("string").alias("rule"))
                            .where(~F.col("key").contains("?")))
               .where("key IS NOT NULL")
               .groupBy("key").agg(F.max("verdict").alias("verdict"), F.max("rule").alias("rule")))

    labels, levels = F.split("host", r"\."), F.split("path", "/")
    rule_keys = [
        F.when((F.size(labels) >= n) & (F.size(levels) > depth), F.concat(
            F.array_join(F.slice(labels, -n, n), "."),
            F.array_join(F.slice(levels, 1, depth), "/"), F.lit("/?")))
        for n in range(1, bound["labels"] + 1) for depth in range(1, bound["levels"])]
    keys = (pages.select("host", "path").distinct()
            .withColumn("key", F.explode(F.array_compact(
                F.array(F.concat("host", "path"), *rule_keys)))))
    # A rule may hold for a large part of all URLs, so its key is spread over SALTS values. The
    # key of a whole URL occurs once here.
    is_rule = F.col("key").endswith("?")
    hits = possible_hits(keys, bloom_table(listing, blocks=blocks), blocks=blocks).withColumn(
        "salt", F.when(is_rule, F.pmod(F.xxhash64("host", "path"), F.lit(SALTS))).otherwise(0))
    listing = listing.withColumn("salt", F.explode(F.when(
        is_rule, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))))
    best = F.max(F.struct(F.coalesce(F.length("rule"), F.lit(-1)).alias("size"), "rule",
                          "verdict"))
    judged = (hits.join(listing.hint("shuffle_hash"), ["key", "salt"])
              .groupBy("host", "path").agg(best.alias("best"),
                                           F.bool_or(F.col("rule").isNull()).alias("listed")))
    return (pages.join(judged, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"),
                          "listed": F.coalesce("listed", F.lit(False)),
                          "verdict": F.coalesce("best.verdict", F.lit("allow"))})
            .drop("best"))


def junk_urls(pages: DataFrame, symbol_share: float = 0.1) -> DataFrame:
    """Host and path of pages whose markup is littered with symbols, for use as a listing."""
    html = F.coalesce("html", F.lit(""))
    symbols = F.length(html) - F.length(F.translate(html, "#*$%&|", ""))
    return (with_host_and_path(pages.where(symbols > symbol_share * F.length(html)))
            .select("host", "path").where("host != ''"))
