"""Pack tokenised documents into sequences of a fixed length.

Bounded-space online best-fit: each task keeps a fixed number of open sequences, known only by
their free space. A bitset has a bit for every free space that occurs, so the fullest sequence
with room for a piece is its lowest set bit from the piece's length on. When too many are open,
the fullest closes. Each task looks a few thousand pieces ahead and places the longest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from carepanel.llm.staging import text_or_empty
from carepanel.llm.tokens import piece_ids

LENGTH = 2048
OPEN = 1024               # open sequences of a task
AHEAD = 2500              # pieces looked ahead
AHEAD_BYTES = 32 << 20    # their ids at most, besides those of one document
END_OF_DOCUMENT = (0).to_bytes(4, "little")

_FIELDS = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
           "ids": pa.binary(), "sequence_id": pa.int64(), "offset": pa.int64()}


class OpenSequences:
    """Places pieces into sequences of ``length``; at most ``most`` sequences are open."""

    def __init__(self, length: int = LENGTH, most: int = OPEN, first_id: int = 0):
        self.length, self.most, self.next_id = length, most, first_id
        self.free = 0                                   # bit f: a sequence has f tokens free
        self.by_free: dict[int, list[int]] = {}
        self.open = 0

    def _take(self, free: int) -> int:
        ids = self.by_free[free]
        taken = ids.pop()
        if not ids:
            self.free &= ~(1 << free)
        self.open -= 1
        return taken

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``size`` tokens."""
        fits = self.free >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.next_id
            self.next_id += 1
        left = free - size
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.length - free


def cut(ids: bytes, length: int = LENGTH) -> list[tuple[int, bytes]]:
    """Pieces of a document as (start, ids): one, or full ones after a first that may be short."""
    n = len(ids) // 4
    first = n if n <= length else n % length or length
    starts = [0, *range(first, n, length)]
    return [(s, ids[4 * s:4 * e]) for s, e in zip(starts, [*starts[1:], n])]


def packed_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Every document as pieces with their token ids and their place in a sequence.

    Returns ``doc_id``, ``piece``, ``start`` (the document's ids before it), ``length``, ``ids``
    (unsigned 32-bit, little-endian), ``sequence_id`` and ``offset``. A document is its ids and
    the end mark 0; only one longer than ``length`` is cut. A null or empty text is the end mark
    alone. Repeated rows are packed as often as they occur; other columns are ignored.
    Sequences never span tasks, so no row is shuffled and a lost task is redone by itself.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_ids(tokenizer)
        context = TaskContext.get()
        sequences = OpenSequences(length, first_id=context.partitionId() << 32)
        waiting: list[tuple] = []
        held = 0

        def placed() -> pa.RecordBatch:
            waiting.sort(key=lambda p: -len(p[3]))
            rows = [(d, k, s, len(ids) // 4, ids, *sequences.place(len(ids) // 4))
                    for d, k, s, ids in waiting]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _FIELDS.values())], list(_FIELDS))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = b"".join([*encoder.pieces(text.as_py())[1], END_OF_DOCUMENT])
                waiting += [(doc_id, k, *p) for k, p in enumerate(cut(ids, length))]
                held += len(ids)
                if len(waiting) >= AHEAD or held >= AHEAD_BYTES:
                    yield placed()
                    waiting, held = [], 0
        if waiting:
            yield placed()

    text = text_or_empty(docs)
    return docs.select(docs["doc_id"].cast("long"), text.alias("text")).mapInArrow(
        pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, "
              "offset long")
