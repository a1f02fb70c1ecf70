"""Align the tokens of two tokenizers, and count in how many documents each pair is linked.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a group ends; all
tokens of one tokenizer in a group are linked with all of the other. Tasks first count the linked pairs of
their documents. A minimal perfect hash of the distinct pairs then gives each a place in a dense
vector, so that counts are summed up a tree as plain vectors. A second pass aligns the documents again
and looks the counts up; the stored key at a place tells whether it is the pair's own.

Neither tokenizer joins text across a single blank between two other characters, so texts are cut
there, and distinct pieces are aligned once by each worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepanel.llm.staging import staged, text_or_empty
from carepanel.llm.tokens import _SETTLED, PieceIds

PAIRS = 2_000_000       # looked up in one pass, about 60 MB that every task is sent
PIECES = 160_000        # aligned pieces that a worker remembers
COUNTED = 2_000_000     # pairs that a task counts before it writes them

# White space by any library's definition.
_BLANK = r"\s\x85\u180e\u200b\ufeff"
_CUT = re.compile(rf"(?<=[^{_BLANK}]) (?=[^{_BLANK}])")
_UNEVEN = re.compile(rf"^ | $| [{_BLANK}]|[{_BLANK}] ")


class PerfectHash:
    """Gives n distinct keys the places 0 to n - 1.

    A key that is alone at its slot of a level's table has its place there; the others go on
    to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left, n = [], keys, 0
        while len(left):
            size = len(left) + len(left) // 2 + 1
            slots = self._slots(left, len(self.levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            self.levels.append(np.where(alone, n + np.cumsum(alone) - 1, -1).astype(np.int32))
            n += int(alone.sum())
            left = left[~alone[slots]]
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self._places(keys)] = keys

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        places, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, table in enumerate(self.levels):
            places[open_] = table[self._slots(keys[open_], level, len(table))]
            open_ = open_[places[open_] < 0]
        return places

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of keys, and whether each is one of the hashed keys."""
        places = self._places(keys)
        return places, (places >= 0) & (self.keys[places] == keys)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class _Aligner:
    """Aligned pieces of texts, by number.

    ``about`` has the tokens, groups and links of each. Its pairs lie between its ``ends`` and those of the
    piece before it: ``pairs`` as first token * ``width`` + second, with their links in ``times``.
    """

    def __init__(self, first: str, second: str, spell: bool = True):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(os.path.expandvars(first))
        self.first.encode_special_tokens = True
        self.first_size = self.first.get_vocab_size()
        # Byte-level tokens are written with one character for each byte.
        self.first_bytes = np.array([len(self.first.id_to_token(i) or "")
                                     for i in range(self.first_size)])
        self.second = SentencePieceProcessor(model_file=os.path.expandvars(second))
        self.width = self.second.get_piece_size()
        pieces = [self.second.id_to_piece(i) for i in range(self.width)]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i)
                      else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.second_bytes = np.array([len(x) for x in self.bytes])
        of_first = PieceIds(first)
        self.in_pieces = of_first.in_pieces and not any("▁" in p.lstrip("▁") for p in pieces)
        self.quick = of_first.quick     # the same ids faster, for common characters
        self.spell = spell              # whether groups are written
        # Tokens as they are written in groups: within one, and at its end.
        self.written = np.array([f"{i}{mark}" for size, marks in (
            (self.first_size, ",|"), (self.width, ",;")) for mark in marks for i in range(size)],
            object)
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []     # as written, by piece
        self.about = np.zeros((0, 4), np.int64)
        self.pairs = self.times = np.zeros(0, np.int64)
        self.ends = np.zeros(1, np.int64)

    def _align(self, new: list[str]) -> None:
        """Append the alignment of new pieces. One whose bytes a tokenizer changes has no tokens."""
        texts = [" " + p for p in new]
        # One by one: a batch would start threads, each of which keeps memory.
        firsts = [self.quick.encode_ordinary(t) if self.quick and _SETTLED.fullmatch(t, 1)
                  else self.first.encode(t, add_special_tokens=False).ids for t in texts]
        seconds = self.second.encode(new, num_threads=1)
        for k, (text, ids) in enumerate(zip(texts, seconds)):
            if b"".join([self.bytes[i] for i in ids]) != text.encode():
                firsts[k], seconds[k] = [], []
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(new)) for x in (firsts, seconds))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum())
                for x, n in ((firsts, n_a), (seconds, n_b)))

        # As if all pieces were one text: each ends with a token of both.
        a_ends, b_ends = np.cumsum(self.first_bytes[a]), np.cumsum(self.second_bytes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        piece = np.repeat(np.arange(len(new)), n_a)[np.searchsorted(a_ends, ends)]  # of groups

        # By distinct tokens, as a group may hold the same ones many times.
        size = max(self.first_size, self.width)
        a_keys, a_times = np.unique(a_group * size + a, return_counts=True)
        b_keys, b_times = np.unique(b_group * size + b, return_counts=True)
        of_group = np.bincount(b_keys // size, minlength=len(ends))
        group = a_keys // size
        i = np.repeat(np.arange(len(a_keys)), of_group[group])
        j = _ranges((np.cumsum(of_group) - of_group)[group], of_group[group])
        times, of_piece = a_times[i] * b_times[j], piece[group[i]]
        links = np.zeros(len(new), np.int64)
        np.add.at(links, of_piece, times)
        self.about = np.concatenate([self.about, np.stack(
            [n_a, n_b, np.bincount(piece, minlength=len(new)), links], axis=1)])
        self.pairs = np.concatenate([self.pairs, a_keys[i] % size * self.width + b_keys[j] % size])
        self.times = np.concatenate([self.times, times])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(
            np.bincount(of_piece, minlength=len(new)))])

        if not self.spell:
            return
        last = lambda of: np.append(of[1:] != of[:-1], True)[:len(of)]
        marked = np.concatenate([a + self.first_size * last(a_group),
                                 b + self.width * last(b_group) + 2 * self.first_size])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        written, start = self.written[marked[order]].tolist(), 0
        for end in np.cumsum(n_a + n_b).tolist():
            self.groups.append("".join(written[start:end]))
            start = end

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the pieces of all texts, in order, and how many each text has.

        A text with a piece that has no tokens has none. Numbers hold until the next call.
        """
        if len(self.about) > PIECES:
            self.clear()
        cut = [[] if not t else [t] if not self.in_pieces else
               _CUT.split(t) if _UNEVEN.search(t) else t.split(" ") for t in texts]
        new = [p for p in dict.fromkeys(chain.from_iterable(cut)) if p not in self.numbers]
        if new:
            self.numbers.update(zip(new, range(len(self.about), len(self.about) + len(new))))
            self._align(new)
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64,
                              sizes.sum())
        text = np.repeat(np.arange(len(cut)), sizes)
        changed = np.zeros(len(cut), bool)
        changed[text[self.about[numbers, 0] == 0]] = True
        return numbers[~changed[text]], np.where(changed, 0, sizes)


@lru_cache(maxsize=1)
def _aligner(first: str, second: str, spell: bool) -> _Aligner:
    """The worker's aligner, which later tasks use again."""
    return _Aligner(first, second, spell)


def _some(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Batches of few texts, to bound memory."""
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return keys, total


def _count_pairs(first: str, second: str):
    """The task's distinct pairs, with the number of its documents that link each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first, second, spell=False)
        top = aligner.first_size * aligner.width
        pairs, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for batch in _some(batches):
            pieces, sizes = aligner.pieces(batch.column("text").to_pylist())
            text = np.repeat(np.arange(len(sizes)), sizes)
            once = np.unique(text * len(aligner.about) + pieces)
            text, pieces = np.divmod(once, len(aligner.about) or 1)
            n = np.diff(aligner.ends)[pieces]
            linked = aligner.pairs[_ranges(aligner.ends[pieces], n)]
            found, times = np.unique(np.unique(np.repeat(text, n) * top + linked) % top,
                                     return_counts=True)
            pairs.append(found)
            counts.append(times)
            if sum(map(len, pairs)) > COUNTED:
                keys, total = _summed(pairs, counts)
                pairs, counts = [keys], [total]
                if len(keys) > COUNTED // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(total)], ["pair", "n"])
                    pairs, counts = [keys[:0]], [total[:0]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, _summed(pairs, counts))], ["pair", "n"])
    return run


def _vector(places: PerfectHash):
    """The task's counts as one dense vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(places.keys), np.int64)
        for batch in batches:
            at, known = places.find(batch.column("pair").to_numpy())
            np.add.at(total, at[known], batch.column("n").to_numpy()[known])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["vector"])
    return run


_OUT = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
        "count_sum long, groups_sha256 string")


def _look_up(first: str, second: str, sent):
    """The columns of every document, with the counts of those pairs that were sent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first, second, spell=True)
        places, counts, best = sent.value
        groups, sums = None, None
        for batch in _some(batches):
            pieces, sizes = aligner.pieces(batch.column("text").to_pylist())
            if groups is not aligner.groups:        # at first, and when all pieces are forgotten
                groups, sums = aligner.groups, np.zeros((0, 2), np.int64)
            if len(sums) < len(groups):             # best links and counts of new pieces
                ends = aligner.ends[len(sums):]
                pairs, times = aligner.pairs[ends[0]:], aligner.times[ends[0]:]
                n, known = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
                if len(counts):
                    at, known = places.find(pairs)
                    n = np.where(known, counts[at], 0)
                highest = known & (n == best[pairs // aligner.width])
                until = lambda x: np.append(0, np.cumsum(x))[ends - ends[0]]
                sums = np.concatenate([sums, np.stack(
                    [np.diff(until(times * highest)), np.diff(until(times * n))], axis=1)])
            ends = np.append(0, np.cumsum(sizes))
            about = np.hstack([aligner.about[pieces], sums[pieces]])
            total = np.diff(np.vstack([np.zeros((1, 6), np.int64), np.cumsum(about, axis=0)])[ends],
                            axis=0)
            written = list(map(groups.__getitem__, pieces.tolist()))
            digests = [sha256("".join(written[a:b])[:-1].encode()).hexdigest() if a < b else ""
                       for a, b in pairwise(ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *map(pa.array, total.T.copy()),
                 pa.array(digests, pa.string())], [c.split()[0] for c in _OUT.split(", ")])
    return run


def aligned_tokens(docs: DataFrame, first: str, second: str, at_once: int = PAIRS) -> DataFrame:
    """How the tokens of every text by two tokenizers fit together.

    ``first`` is a byte-level file of the ``tokenizers`` library, ``second`` a ``sentencepiece`` model,
    both without special tokens. Returns ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is in at least as many documents as any other pair of its
    first token), ``count_sum`` (documents with each link's pair, summed) and ``groups_sha256``, the
    digest of all groups. A null or empty text and one that a tokenizer does not give back byte
    by byte have no tokens and an empty digest. Repeated rows count as documents of their own.

    Of very many distinct pairs, ``at_once`` are looked up in one pass over the documents; the sums
    of further passes are added.
    """
    spark = docs.sparkSession
    texts = docs.select(F.monotonically_increasing_id().alias("row"),
                        docs["doc_id"].cast("long"), text_or_empty(docs).alias("text"))
    counted = staged(texts.select("text").mapInArrow(_count_pairs(first, second),
                                                     "pair long, n long"), "token-pairs")
    distinct = counted.select("pair").distinct()
    passes = -(-distinct.count() // at_once) or 1
    if passes > 1:
        texts = staged(texts, "aligned-texts")      # so that rows keep their numbers
    aligner = _Aligner(first, second)
    # All pairs of one first token share a pass, which so finds the most frequent of them.
    of_pass = F.pmod(F.xxhash64(F.floor(F.col("pair") / aligner.width)), F.lit(passes))
    found = []
    for k in range(passes):
        keys = distinct.where(of_pass == k).toArrow().column("pair").to_numpy()
        places = PerfectHash(keys)
        counts = (counted.where(of_pass == k).mapInArrow(_vector(places), "vector binary").rdd
                  .map(lambda r: np.frombuffer(r["vector"], np.int64))
                  .treeAggregate(np.zeros(len(keys), np.int64), np.add, np.add))
        best = np.zeros(aligner.first_size, np.int64)       # of each first token
        np.maximum.at(best, places.keys // aligner.width, counts)
        sent = spark.sparkContext.broadcast((places, counts, best))
        found.append(texts.mapInArrow(_look_up(first, second, sent), _OUT))
    if passes == 1:
        return found[0].drop("row")
    same = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return reduce(DataFrame.union, found).groupBy("row").agg(
        *[F.first(c).alias(c) for c in same], F.sum("n_best").alias("n_best"),
        F.sum("count_sum").alias("count_sum"), F.first("groups_sha256").alias("groups_sha256")
    ).drop("row")
