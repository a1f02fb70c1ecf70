"""Find documents that contain benchmark items, also reworded ones.

Benchmark items and passages of documents are compared in a latent space. It holds the TF-IDF vectors
of the items, so that each keeps its direction however much text there is, and beside them the main
directions of all passages, by a randomised singular value decomposition of their TF-IDF matrix. The
matrix is never built; every task multiplies its own passages with a few random vectors, as many for any
number of items, and the products are summed. Passages close
to an item are then compared with it word by word: their longest common subsequence must cover
most of the item, and its last sentence, which holds the answer, must be there as well.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepanel.llm.staging import text_or_empty

ITEMS = 256           # items searched for in one pass, which bounds what tasks are sent
SPARE = 64            # dimensions of the latent space besides those that the items span
EXTRA = 8             # more random vectors than such dimensions
STRIDE = 8            # words between the starts of passages
OUTSIDE = 0.03        # weight in a passage's length of words that no item has
COSINE = 0.65         # of passages that are compared word by word
COVERED = 0.7         # share of an item's words found in order
ANSWER_COVERED = 0.5  # the same for its last sentence

# ASCII letters in lower case, and other ASCII but digits as blanks; further bytes as they are.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57
               else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    at: dict = {}
    for i, x in enumerate(a):
        at[x] = at.get(x, 0) | 1 << i
    row, full = (1 << len(a)) - 1, (1 << len(a)) - 1
    for x in b:
        match = row & at.get(x, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _last_sentence(text: bytes) -> list[bytes]:
    parts = [w for p in text.replace(b"?", b".").replace(b"!", b".").replace(b"\n", b".")
             .split(b".") if (w := plain_words(p))]
    return parts[-1] if parts else []


class _Items:
    """A block of benchmark items with the vocabulary they span."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = [i for i, _ in items]
        self.words = [plain_words(t) for _, t in items]
        self.answers = [_last_sentence(t) for _, t in items]
        self.index = {w: k for k, w in enumerate(sorted({w for x in self.words for w in x}))}
        self.unknown = len(self.index)

    def places(self, words: list[bytes]) -> np.ndarray:
        """Vocabulary places of words; words that no item has share the last place."""
        return np.fromiter(map(self.index.get, words, itertools.repeat(self.unknown)),
                           np.int64, len(words))


def _frequencies(items: _Items):
    """Documents with each word of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(items.unknown + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts[np.unique(items.places(plain_words(text.as_py())))] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(counts))), pa.array(counts)], ["place", "n"])
    return run


def _strides(places: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sums of word vectors over each ``STRIDE`` words. The last vector is 0 and fills the last stride."""
    filled = np.full(-(-len(places) // STRIDE) * STRIDE, len(vectors) - 1)
    filled[:len(places)] = places
    first, *others = filled.reshape(-1, STRIDE).T
    sums = vectors.take(first, axis=0)
    for nth in others:
        sums += vectors.take(nth, axis=0)
    return sums


def _passages(doubled: list[np.ndarray], size: int) -> np.ndarray:
    """Sums of every ``size`` strides in a row, or of all if there are fewer.

    ``doubled`` begins with the strides and is continued by the sums of 2, 4, 8, ... in a row.
    """
    size = min(size, len(doubled[0]))
    while len(doubled) < size.bit_length():
        half = 1 << len(doubled) - 1
        doubled.append(doubled[-1][:-half] + doubled[-1][half:])
    starts, total, at = len(doubled[0]) - size + 1, None, 0
    for i in range(size.bit_length()):
        if size >> i & 1:
            part = doubled[i][at:at + starts]
            total = part if total is None else total + part
            at += 1 << i
    return total


def _item_space(items: _Items, weights: np.ndarray) -> np.ndarray:
    """Orthonormal vectors that span the weighted word counts of the items."""
    rows = np.zeros((len(items.words), len(weights)))
    for row, words in zip(rows, items.words):
        np.add.at(row, items.places(words), 1)
    rows *= weights
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    basis, sizes, _ = np.linalg.svd(rows.T, full_matrices=False)
    return basis[:, sizes > 1e-6]


def _products(items: _Items, weights: np.ndarray, random: np.ndarray):
    """The task's part of (A'A) R for its passages A and random vectors R, by vocabulary row."""
    vectors = np.zeros((len(weights) + 1, random.shape[1]), np.float32)     # row by row, as it is read
    vectors[:-1] = random * weights[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights), vectors.shape[1]), np.float32)

        def add(places: np.ndarray) -> None:
            parts = _strides(places, vectors)
            # Passages of four strides; each word belongs to the one that starts with it.
            passages = parts.copy()
            for k in range(1, min(4, len(parts))):
                passages[:-k] += parts[k:]
            known = np.flatnonzero(places < items.unknown)
            if len(known):
                known = known[np.argsort(places[known], kind="stable")]
                words, first = np.unique(places[known], return_index=True)
                total[words] += np.add.reduceat(passages.take(known // STRIDE, axis=0), first, axis=0)

        for batch in batches:
            for text in batch.column("text"):
                places = items.places(plain_words(text.as_py()))
                for k in range(0, len(places), 16_384):
                    add(places[k:k + 16_384])
        total *= weights[:, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())],
            ["place", *(f"c{i}" for i in range(total.shape[1]))])
    return run


def latent_space(docs: DataFrame, items: _Items) -> tuple[np.ndarray, np.ndarray]:
    """Word weights (inverse document frequency) and word vectors for a block of items."""
    counted = (docs.mapInArrow(_frequencies(items), "place long, n long")
               .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    n = np.ones(items.unknown + 1)
    n[counted["place"]] += counted["n"]
    total = docs.count() + 1
    weights = np.log1p(total / n)
    weights[-1] = np.log1p(total / 2)       # a word that no item has counts as rare
    hidden = np.where(np.arange(len(n)) < items.unknown, weights, 0).astype(np.float32)
    own = _item_space(items, hidden)
    random = np.random.default_rng(0).standard_normal((len(n), SPARE + EXTRA))
    random -= own @ (own.T @ random)
    columns = [f"c{i}" for i in range(SPARE + EXTRA)]
    summed = (docs.mapInArrow(_products(items, hidden, random), "place long, " + ", ".join(
        f"{c} float" for c in columns))
        .groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    product = np.zeros(random.shape)
    product[summed["place"]] = summed[columns]
    least = 1e-6 * np.linalg.norm(product)      # what is smaller is left by rounding
    product -= own @ (own.T @ product)
    others, sizes, _ = np.linalg.svd(product, full_matrices=False)
    basis = np.hstack([own, others[:, :SPARE][:, sizes[:SPARE] > least]])
    return weights, (basis * hidden[:, None]).astype(np.float32)


def _found(items: _Items, weights: np.ndarray, vectors: np.ndarray):
    # The last column sums the squared weights of words outside the latent space.
    outside = np.zeros((len(vectors), 1), np.float32)
    outside[-1] = OUTSIDE * weights[-1] ** 2
    wide = np.zeros((len(vectors) + 1, vectors.shape[1] + 1), np.float32)   # row by row, as it is read
    wide[:-1] = np.hstack([vectors, outside])
    by_size: dict[int, list[int]] = {}
    for k, words in enumerate(items.words):
        if words:
            by_size.setdefault(max(1, round(len(words) / STRIDE)), []).append(k)

    def unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    targets = {size: (ks, unit(np.stack([vectors[items.places(items.words[k])].sum(axis=0)
                                         for k in ks])).T) for size, ks in by_size.items()}

    def search(words: list[bytes]) -> Iterator[tuple[int, float, float, int]]:
        doubled = [_strides(items.places(words), wide)]
        best: dict[int, tuple] = {}
        for size, (ks, target) in targets.items():
            passage = _passages(doubled, size)
            known = passage[:, :-1]
            length = np.sqrt(np.einsum("ij,ij->i", known, known) + passage[:, -1])
            close = known @ target / np.maximum(length, 1e-9)[:, None]
            if close.max() < COSINE:
                continue
            # Of passages that overlap, the closest one is enough.
            edge = np.full((1, close.shape[1]), -1, close.dtype)
            peak = (close >= np.vstack([edge, close[:-1]])) & (close > np.vstack([close[1:], edge]))
            for start, j in zip(*np.nonzero(peak & (close >= COSINE))):
                k, n = ks[j], len(items.words[ks[j]])
                first = max(0, int(start) * STRIDE - n // 2 - STRIDE)
                near = words[first:(int(start) + size) * STRIDE + n // 2 + STRIDE]
                there = set(near)       # words in order are at most the words that are there
                if sum(w in there for w in items.words[k]) < COVERED * n:
                    continue
                share = common_subsequence(items.words[k], near) / n
                answer = items.answers[k]
                if share >= COVERED and common_subsequence(
                        answer, near) >= ANSWER_COVERED * len(answer):
                    best[k] = max(best.get(k, (0,)), (share, float(close[start, j]), first))
        for k, found in best.items():
            yield items.ids[k], *found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(
                batch.column("doc_id").to_pylist(), batch.column("text"))
                if (words := plain_words(text.as_py())) for found in search(words)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))],
                    ["doc_id", "item_id", "covered", "cosine", "near_word"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items found in them.

    Returns ``doc_id``, ``item_id``, ``covered`` (share of the item's words found in order),
    ``cosine`` and ``near_word``, the word of the document where the search for it began. Items
    are searched for in blocks of about ``ITEMS``, each in whole documents. Null and empty texts
    match nothing, on either side. Repeated documents and items are each matched.
    """
    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty(docs).cast("binary")
                        .alias("text")).where(F.octet_length("text") > 0)
    items = benchmark.select(benchmark["item_id"].cast("long"), text_or_empty(benchmark)
                             .cast("binary").alias("text")).where(F.octet_length("text") > 0)
    blocks = -(-items.count() // ITEMS)
    found = docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, covered double, cosine double, near_word long")
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        block = _Items([(r["item_id"], bytes(r["text"])) for r in rows.collect()])
        if block.index:
            weights, vectors = latent_space(texts, block)
            found = found.union(texts.mapInArrow(_found(block, weights, vectors), found.schema))
    return found
