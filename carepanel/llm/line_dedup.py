"""Remove lines that repeat elsewhere in the corpus, also where a few words differ.

Lines are normalised, and equal ones count once. The words of a line are dealt into shares by their
hashes, and the SimHash of each share is a block of the line's sketch. By the pigeonhole principle a
few edits leave some block as it was, so lines that have a block in common are compared, first by
the SimHash of the whole line and then by edit similarity. Of every connected group of similar lines
the first occurrence stays.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.llm.components import connected_components, partial_components
from carepanel.llm.staging import staged, text_or_empty
from carepanel.llm.url_filter import bloom_table, possible_hits

LEAST_WORDS = 5       # shorter lines, such as headings, may repeat
LEAST_LETTERS = 10    # the same for scripts in which each letter counts as a word
PERCENT = 90          # edit similarity of linked lines, by words
FAR = 20              # SimHash bits of 64 that differ in fewer than 1 of 1,000 similar pairs
SHARE = 3             # words that a block stands for at least; fewer are shared by unlike lines
INTACT = 2.2          # blocks left intact on average by the most edits: some is in over 90 %
WORDS_AT_ONCE = 200_000

UNSPACED = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR", "TIBETAN")


class _Letters(dict):
    """Translation of characters: digits become 0, and all but letters and line ends blanks.

    Letters of scripts that put no blanks between words become words of their own.
    """

    def __missing__(self, code: int) -> str:
        c = chr(code)
        kind = unicodedata.category(c)[0]
        if kind in "LM":
            new = f" {c} " if unicodedata.name(c, "").startswith(UNSPACED) else c
        else:
            new = "0" if kind == "N" else "\n" if c == "\n" else " "
        self[code] = new
        return new


LETTERS = _Letters()


def _levels() -> tuple[np.ndarray, np.ndarray]:
    """Least words of each level of line lengths, and the shares of its lines.

    Level 0 allows one edit; its lines have a block for each word left out instead of shares.
    """
    starts, shares = [100 // (100 - PERCENT)], [0]
    while starts[-1] < 1 << 40:
        starts.append(max(2 * starts[0], starts[-1] * 8 // 5 // 10 * 10))
        if len(starts) > 2:
            edits = (starts[-1] - 1) * (100 - PERCENT) // 100
            n = shares[-1] + 1 if len(shares) > 1 else 2
            while n * (1 - 1 / n) ** (2 * edits) < INTACT:
                n = n + 1 if n < 1000 else n * 21 // 20
            shares.append(n)
    return np.array(starts[:-1]), np.array(shares)


STARTS, SHARES = _levels()


def simhashes(hashes: np.ndarray, starts: np.ndarray,
              each_left_out: bool = False) -> np.ndarray:
    """SimHash of 64 bits of each run of word hashes, or of each run without each of its words."""
    sizes = np.diff(np.append(starts, len(hashes)))
    out = np.zeros(len(hashes) if each_left_out else len(starts), np.uint64)
    half = (np.repeat(sizes - 1, sizes) if each_left_out else sizes)[:, None]
    for i in range(32):      # two counts of 32 bits are summed at once
        bits = (hashes >> np.uint64(i)) & np.uint64(0x0000000100000001)
        sums = np.add.reduceat(bits, starts)
        if each_left_out:
            sums = np.repeat(sums, sizes) - bits
        ones = 2 * sums.view(np.uint32).reshape(-1, 2).astype(np.int64) > half
        out |= (ones[:, 0].astype(np.uint64) << np.uint64(i)
                | ones[:, 1].astype(np.uint64) << np.uint64(i + 32))
    return out


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    values = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def numbered(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Word hashes in which the second and later occurrences of a word in its line differ from the
    first, so that rows of a table, say, are more than one word for their blocks."""
    lines = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    of_line = hashes ^ _mixed(lines, 1)
    order = np.argsort(of_line, kind="stable")
    starts = np.flatnonzero(np.diff(of_line[order], prepend=~of_line[order][:1]))
    sizes = np.diff(np.append(starts, len(order)))
    nth = np.empty(len(order), np.uint64)
    nth[order] = np.arange(len(order)) - np.repeat(starts, sizes)
    return np.where(nth == 0, hashes, _mixed(hashes + nth, 2))


def blocks_of(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines and their blocks, for lines of ``counts`` words with the given hashes, one after
    another. A line also has the blocks of the next level if longer lines there may be similar."""
    lines, blocks = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    own = np.searchsorted(STARTS, counts, "right") - 1
    longest = np.searchsorted(STARTS, counts * 100 // PERCENT, "right") - 1
    line_of = np.repeat(np.arange(len(counts)), counts)
    for level in (own, np.where(longest > own, longest, -1)):
        short = level[line_of] == 0
        if short.any():
            at, words = line_of[short], hashes[short]
            starts = np.flatnonzero(np.diff(at, prepend=-1))
            lines += [at, at[starts]]       # the whole line meets one with a word more
            blocks += [simhashes(words, starts, each_left_out=True), simhashes(words, starts)]
        shared = level[line_of] > 0
        if not shared.any():
            continue
        at, words = line_of[shared], hashes[shared]
        n = SHARES[level[at]].astype(np.uint64)
        share = at * int(n.max()) + (_mixed(words, 3) % n).astype(np.int64)
        order = np.argsort(share, kind="stable")
        starts = np.flatnonzero(np.diff(share[order], prepend=-1))
        good = np.diff(np.append(starts, len(order))) >= SHARE
        lines.append(at[order][starts][good])
        blocks.append(simhashes(words[order], starts)[good])
    return np.concatenate(lines), np.concatenate(blocks)


def _sketched(ids: list, places: list, keys: list, words: list, counts: list) -> pa.RecordBatch:
    from xxhash import xxh64_intdigest

    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    counts = np.array(counts)
    ends = np.cumsum(counts)
    distinct = numbered(hashes, counts)
    lines, blocks = blocks_of(distinct, counts)
    order = np.argsort(lines, kind="stable")
    offsets = np.append(0, np.cumsum(np.bincount(lines, minlength=len(counts))))
    # One of 20,000 letters for each word, each of three bytes in UTF-8, so edits count by words.
    code = 0x4E00 + (hashes % np.uint64(20_000)).astype(np.int64)
    letters = np.stack([0xE0 | code >> 12, 0x80 | code >> 6 & 63, 0x80 | code & 63],
                       axis=1).astype(np.uint8)
    spelled = pa.StringArray.from_buffers(
        len(counts), pa.py_buffer(np.append(0, 3 * ends).astype(np.int32)),
        pa.py_buffer(letters.tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(places, pa.int32()),
         pa.array(np.array(keys, np.uint64).view(np.int64)), spelled,
         pa.array(simhashes(distinct, ends - counts).view(np.int64)),
         pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                  pa.array(blocks[order].view(np.int64)))],
        ["doc_id", "place", "key", "line", "sketch", "blocks"])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of texts that are long enough, with their blocks."""
    from xxhash import xxh64_intdigest

    ids, places, keys, words, counts = rows = [], [], [], [], []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for place, line in enumerate(text.as_py().lower().translate(LETTERS).split("\n")):
                found = line.split()
                if len(found) < LEAST_WORDS:
                    continue
                line = " ".join(found)
                if len(line) - len(found) + 1 < LEAST_LETTERS:
                    continue
                ids.append(doc_id)
                places.append(place)
                keys.append(xxh64_intdigest(line))
                words += found
                counts.append(len(found))
                if len(words) >= WORDS_AT_ONCE:
                    yield _sketched(*rows)
                    for values in rows:
                        values.clear()
    if ids:
        yield _sketched(*rows)


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= FAR


def _linked(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs of keys (a, b) whose lines are similar enough."""
    pairs = staged(pairs.distinct(), "line-pairs")
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    texts = staged(possible_hits(lines.select("key", "line", "sketch"), bloom_table(keys))
                   .join(keys, "key", "left_semi").dropDuplicates(["key"]), "line-texts")
    both = (pairs.join(texts.toDF("a", "la", "sa"), "a").join(texts.toDF("b", "lb", "sb"), "b")
            .where(_near("sa", "sb")))
    most = F.floor(F.greatest(F.length("la"), F.length("lb")) * (100 - PERCENT) / 100).cast("int")
    near = F.call_function("levenshtein", "la", "lb", most) >= 0
    return both.where((F.abs(F.length("la") - F.length("lb")) <= most) & near).select("a", "b")


def similar_lines(lines: DataFrame) -> DataFrame:
    """Links (a, b) between the keys of lines that share a block, enough to connect every group.

    All lines with a block are first compared with one of them. Then those outside the largest
    connected part are compared with all lines of other parts.
    """
    pair = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    rows = lines.select("key", "sketch", F.explode("blocks").alias("block"))
    mixed = F.col("key").bitwiseXOR(F.col("block"))     # another leader for every block
    blocks = staged(rows.groupBy("block").agg(F.min(mixed).alias("least"), F.max(mixed).alias("most"))
                    .where("least <> most")
                    .select("block", F.col("least").bitwiseXOR(F.col("block")).alias("leader")),
                    "line-blocks")
    shared = staged(possible_hits(rows, bloom_table(blocks, "block"), "block").distinct()
                    .join(blocks, "block"), "line-members")
    led = shared.where("key <> leader").select(*pair("key", "leader"))
    links = staged(_linked(led, lines), "line-links")

    parts = partial_components(links)
    members = shared.join(parts, shared["key"] == parts["node"], "left").select(
        "block", "key", "sketch", F.coalesce("component", "key").alias("component"))
    main = (members.groupBy("block", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("block").agg(F.max(F.struct("n", "component")).alias("main"),
                                  F.sum("n").alias("size")).where("size > main.n"))
    members = staged(members.join(main, "block"), "line-parts")
    rest = members.where(F.col("component") != F.col("main.component")).select(
        "block", F.col("key").alias("x"), F.col("sketch").alias("sx"),
        F.col("component").alias("cx"))
    across = members.join(rest, "block").where(
        (F.col("component") != F.col("cx")) & _near("sketch", "sx"))
    return links.union(_linked(across.select(*pair("key", "x")), lines))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat an earlier one, and ``n_lines_removed``.

    The first occurrence, by document id and place, stays as it is. Lines of fewer than
    ``LEAST_WORDS`` words or ``LEAST_LETTERS`` letters always stay. All rows and other columns
    stay; ``n_lines_removed`` is overwritten if it exists. A null text stays null. Rows that share
    an id are one document. Rows without an id stay as they are and keep no others from staying.
    """
    docs = docs.drop("n_lines_removed")
    lines = staged(docs.where("doc_id IS NOT NULL")
                   .select(F.col("doc_id").cast("long"), text_or_empty(docs)).mapInArrow(
                       _lines, "doc_id long, place int, key long, line string, sketch long, "
                               "blocks array<long>"), "lines")
    parts = connected_components(similar_lines(lines))
    firsts = lines.groupBy("key").agg(F.min(F.struct("doc_id", "place")).alias("first"),
                                      F.count(F.lit(1)).alias("n"))
    firsts = firsts.join(parts, F.col("key") == F.col("node"), "left")
    groups = firsts.where("component IS NOT NULL").groupBy("component").agg(
        F.min("first").alias("group_first"))
    # Only lines that occur again or are like others can go.
    firsts = staged(firsts.where("n > 1 OR component IS NOT NULL").join(groups, "component", "left")
                    .select("key", F.coalesce("group_first", "first").alias("first")), "line-firsts")
    removed = staged(
        possible_hits(lines.select("doc_id", "place", "key"), bloom_table(firsts))
        .join(firsts, "key").where(F.struct("doc_id", "place") != F.col("first"))
        .groupBy("doc_id").agg(F.collect_set("place").alias("_removed")), "removed-lines")

    # Only documents that lose lines are shuffled.
    bloom = bloom_table(removed, "doc_id")
    changed = possible_hits(docs, bloom, "doc_id").join(removed, "doc_id", "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains(
        "_removed", i)), "\n")
    changed = changed.withColumns({
        "n_lines_removed": F.coalesce(F.size("_removed"), F.lit(0)),
        "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)})
    return changed.drop("_removed").unionByName(
        possible_hits(docs, bloom, "doc_id", missed=True).withColumn("n_lines_removed", F.lit(0)))
