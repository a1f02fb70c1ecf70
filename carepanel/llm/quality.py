"""Quality rules whose thresholds follow each language and source.

Fixed rules reject texts that are too short or repeat themselves. For the rest, every signal is
compared with what is usual in its own language and source: KLL sketches, which merge across
tasks and groups, give the quartiles, and a text fails where a signal lies far outside them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.llm.staging import staged, text_or_empty
from carepanel.llm.words import SPACE, count_of, words, written_lines

WINDOW = 5            # words in a window that counts as repeated
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
FENCE = 3.0           # interquartile ranges beyond the quartiles
MIN_GROUP = 200       # rows a language and source need for thresholds of their own
SKETCH_K = 400        # KLL size: ranks are within about 0.7 %

# Signal: the least spread its quartiles are taken to have, so that constant signals do not
# reject the first text that differs slightly.
SIGNALS = {"symbols_per_word": 0.1, "capital_share": 0.1, "chars_per_word": 1.4}


def repeated_window_words(hashes: Column, n: Column) -> Column:
    """Words inside a window of five whose words occur again in the text, from word hashes.

    Equal windows are found by sorting their hashes with their places. Every place then covers
    five words, or as many as lie before the next covered place.
    """
    windows = F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(
        *[F.get(hashes, i + k) for k in range(WINDOW)]))
    holder = F.transform(F.array(windows), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered(w)))
    return F.when(n > WINDOW, F.get(holder, F.lit(0))).otherwise(0)


def _covered(windows: Column) -> Column:
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.transform(F.array(placed), lambda p: F.sort_array(F.transform(
        F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"])
                 | (F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False)))),
        lambda x: x["i"])))
    gaps = F.transform(twice, lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(
            F.get(p, k + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))
    return F.get(gaps, F.lit(0))


def text_signals(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts that the rules use, for every row."""
    text = text_or_empty(docs)
    w = docs.select("doc_id", "lang", "source", text.alias("text"),
                    F.transform(words(text), lambda x: F.xxhash64(x)).alias("hashes"))
    lines = written_lines(F.col("text"))
    w = w.withColumns({"n_words": F.size("hashes"), "lines": lines,
                       "squeezed": F.translate("text", SPACE, "")})
    letters = F.length(F.regexp_replace("squeezed", r"\p{Lu}+", ""))
    return w.select(
        "doc_id", "lang", "source", F.col("n_words").cast("long"),
        F.length("squeezed").cast("long").alias("word_chars"),
        count_of(F.col("squeezed"), "#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("hashes"), F.col("n_words")).cast("long")
        .alias("n_repeat_words"),
        (F.length("squeezed") - letters).cast("long").alias("n_capitals"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    A null or empty text has no words and fails. Null languages and sources form groups of
    their own. A group of fewer than ``MIN_GROUP`` rows takes the thresholds of its language,
    and those of all rows if that is small as well. Repeated rows are each judged.
    """
    n = F.col("n_words")
    signals = staged(text_signals(docs), "signals").withColumns({
        "base_failed": (n < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n),
        "symbols_per_word": F.col("n_symbols") / F.greatest(n, F.lit(1)),
        "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "chars_per_word": F.col("word_chars") / F.greatest(n, F.lit(1))})

    by_source = signals.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.kll_sketch_agg_double(s, F.lit(SKETCH_K)).alias(s) for s in SIGNALS])
    by_source = staged(by_source, "sketches")

    def merged(*keys: str) -> DataFrame:
        return by_source.groupBy(*keys).agg(
            F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(s).alias(s) for s in SIGNALS])

    def fences(sketches: DataFrame, name: str, *keys: str) -> DataFrame:
        bounds = []
        for s, least in SIGNALS.items():
            low, high = (F.kll_sketch_get_quantile_double(s, F.lit(q)) for q in (0.25, 0.75))
            reach = FENCE * F.greatest(high - low, F.lit(least))
            bounds += [(low - reach).alias(f"{s}_low"), (high + reach).alias(f"{s}_high")]
        return sketches.select(*[F.col(k).alias(f"{name}_{k}") for k in keys],
                               F.when(F.col("rows") >= MIN_GROUP, F.struct(*bounds)).alias(name))

    own = fences(by_source, "own", "lang", "source")
    language = fences(merged("lang"), "language", "lang")
    overall = fences(merged().withColumn("rows", F.lit(MIN_GROUP)), "overall")
    limits = (own.join(language, F.col("own_lang").eqNullSafe(F.col("language_lang")))
              .join(F.broadcast(overall.withColumn("one", F.lit(1))), F.lit(1) == F.col("one"))
              .select("own_lang", "own_source",
                      F.coalesce("own", "language", "overall").alias("limits")))
    judged = signals.join(limits, F.col("lang").eqNullSafe(F.col("own_lang"))
                          & F.col("source").eqNullSafe(F.col("own_source")), "left")
    usual = reduce(Column.__and__, [F.coalesce(
        F.col(s).between(F.col(f"limits.{s}_low"), F.col(f"limits.{s}_high")), F.lit(True))
        for s in SIGNALS])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & usual).alias("kept"), *SIGNALS)
