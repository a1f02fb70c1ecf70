"""Token ids of whole texts, and exact token counts at their prefixes.

The ids are those of the ``tokenizers`` library without added special tokens. A text is cut at
single blanks between two other characters. A byte-level tokenizer never joins across such a
blank, so the ids of the pieces, one after another, are the ids of the text. Pieces repeat a lot
and are encoded once per Python worker. Other kinds of tokenizers get each text in one piece.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.llm.staging import text_or_empty

CACHED_PIECES = 700_000     # about 200 MB per Python worker
LONGEST_CACHED = 64         # characters
SHORT = 32                  # characters of pieces whose prefixes are encoded together
LEARNT_AT_ONCE = 2_000      # such pieces, to bound memory

# White space in any reading: Python's, and characters that other libraries count as such.
_BLANKS = r"\s\u0085᠎​﻿"
_RISKY = re.compile(rf"[{_BLANKS}] (?![^{_BLANKS}])")
_SAFE_CUT = re.compile(rf"(?<=[^{_BLANKS}]) (?=[^{_BLANKS}])")
# Characters whose class is the same in every version of Unicode in use.
_SETTLED = re.compile(r"[\x21-\x7e\xc0-ɏ\n]+")
_MARKS = ".,;:!?#$%&*"
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write bytes that are not printable as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceIds(dict):
    """Ids of a piece with a blank before it, as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        path = os.path.expandvars(path)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pre, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
        self.in_pieces = (
            pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
            and pre.get("use_regex", True) and not spec.get("normalizer")
            and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"]
                        or t["single_word"] for t in added))
        self.special = [t["content"] for t in added]
        self.quick = self._same_merges(spec["model"]) if self.in_pieces else None
        model = spec["model"]
        # Whether counts follow from those of shorter prefixes; else each prefix is encoded.
        self.stepwise = (
            self.in_pieces and model.get("type") == "BPE" and not model.get("ignore_merges")
            and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix",
                                               "end_of_word_suffix"))
            and not any(a != b and a in b for a in self.special for b in self.special))
        self.any_special = re.compile("|".join(map(re.escape, self.special)))
        self.vocabulary = model["vocab"] if self.stepwise else {}
        self.longest = max(map(len, self.vocabulary), default=0)

    def _same_merges(self, model: dict):
        """A faster encoder of the same vocabulary, where ids follow the order of merges."""
        vocab, merges = model["vocab"], model["merges"]
        joined = [vocab.get("".join(m if isinstance(m, list) else m.split(" "))) for m in merges]
        if None in joined or joined != sorted(set(joined)) or model.get("ignore_merges"):
            return None
        import tiktoken

        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items()
                 if token not in self.special}
        if len(joined) + 256 != len(ranks):
            return None
        return tiktoken.Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=ranks,
                                 special_tokens={})

    def encode(self, text: str) -> bytes:
        if self.quick and _SETTLED.fullmatch(text, 1 if text[:1] == " " else 0) and not any(
                s in text for s in self.special):
            return np.array(self.quick.encode_ordinary(text), "<u4").tobytes()
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(_MARKS)
        if len(word) < len(piece) < LONGEST_CACHED and word.isalpha():
            ids = self[word] + self.marks(piece[len(word):])
        else:
            ids = self.encode(" " + piece)
        if len(piece) < LONGEST_CACHED and "\n" not in piece:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    @lru_cache(maxsize=10_000)
    def marks(self, marks: str) -> bytes:
        return self.encode(marks)

    __hash__ = object.__hash__

    def _plain_counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2... characters of a text in which added tokens don't count.

        Words of the pre-tokenizer before the one that a prefix ends in are the same in the prefix
        and in the text, but for white space right before the end, which may join.
        """
        counts, total, before = np.zeros(len(text) + 1, np.int32), 0, (0, 0)
        for word, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            part = text[start:end]
            if part[0] == "'" and len(part) < 4:    # parts of 're are words of their own
                n = [len(self.tokenizer.encode(part[:i + 1], add_special_tokens=False).ids)
                     for i in range(len(part))]
            else:
                ends = np.cumsum([len(c.encode()) for c in part])
                n = self._word_counts(word)[ends]
            counts[start + 1:end + 1] = np.add(n, total)
            if start and text[start - 1:start + 1].isspace():
                joined = self.tokenizer.encode(text[before[0]:start + 1], add_special_tokens=False)
                counts[start + 1] = before[1] + len(joined.ids)
            before, total = (start, total), total + int(n[-1])
        return counts

    def _word_counts(self, word: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2... bytes of a word, written as byte-level characters.

        A row of tokens is what merging gives if each two neighbours are. So the tokens of a
        prefix are one last token, and those of the prefix before it.
        """
        counts, last = np.zeros(len(word) + 1, np.int32), [""]
        for i in range(1, len(word) + 1):
            for k in range(min(i, self.longest), 0, -1):
                token = word[i - k:i]
                if token in self.vocabulary and self._neighbours(last[i - k], token):
                    counts[i] = counts[i - k] + 1
                    last.append(token)
                    break
            else:
                raise ValueError("the tokenizer's vocabulary lacks some bytes")
        return counts

    @lru_cache(maxsize=500_000)
    def _neighbours(self, a: str, b: str) -> bool:
        return [t.value for t in self.tokenizer.model.tokenize(a + b)] == ([a, b] if a else [b])

    def counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2... characters of a text."""
        if not self.stepwise:
            return np.array([len(self.tokenizer.encode(text[:i], add_special_tokens=False).ids)
                             for i in range(len(text) + 1)], np.int32)
        found = self.any_special.finditer(text) if self.special else ()
        counts, start, total = np.zeros(len(text) + 1, np.int32), 0, 0
        for special in found:
            # Until its last character is there, an added token is text like any other.
            n = self._plain_counts(text[start:special.end() - 1])
            counts[start:special.end()] = n + total
            total += int(n[0] if special.start() == start else self._plain_counts(
                text[start:special.start()])[-1]) + 1
            start = special.end()
        counts[start:] = self._plain_counts(text[start:]) + total
        return counts

    def pieces(self, text: str) -> tuple[list[str], list[bytes]]:
        """The pieces of a text, without the blank between them, and the ids of each."""
        if not self.in_pieces:
            return [text], [self.encode(text)]
        parts = _SAFE_CUT.split(text) if _RISKY.search(text) else text.split(" ")
        return parts, [self.encode(parts[0]), *map(self.__getitem__, parts[1:])]


class PieceCounts(dict):
    """Token counts at the prefixes of a piece with a blank before it, from the blank on, as
    little-endian 32-bit numbers."""

    def __init__(self, encoder: PieceIds):
        super().__init__()
        self.encoder = encoder
        self.blank_first = None     # by id, whether a token begins with a blank
        if encoder.quick and encoder.stepwise:
            self.blank_first = np.zeros(max(encoder.vocabulary.values()) + 1, bool)
            self.blank_first[[i for t, i in encoder.vocabulary.items() if t[0] == "Ġ"]] = True

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(_MARKS)
        above, _, last = piece.rpartition("\n")
        if len(word) < len(piece) < LONGEST_CACHED and word.isalpha():
            n = np.frombuffer(self[word], "<i4")
            counts = self[word] + (n[-1] + self.bare(piece[len(word):])).astype("<i4").tobytes()
        elif (above and last and above[-1] != "\n" and len(piece) < LONGEST_CACHED
              and _SETTLED.fullmatch(piece)):
            # A line end between other characters is a token of its own.
            n = np.frombuffer(self[above], "<i4")[-1] + 1
            counts = self[above] + np.append(n, n + self.bare(last)).astype("<i4").tobytes()
        else:
            counts = self.encoder.counts(" " + piece)[1:].astype("<i4").tobytes()
        if len(piece) < LONGEST_CACHED:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = counts
        return counts

    @lru_cache(maxsize=50_000)
    def bare(self, text: str) -> np.ndarray:
        """Tokens of the first 1, 2... characters of a text with no blank before it."""
        return self.encoder.counts(text)[1:]

    __hash__ = object.__hash__

    def learn(self, words: Iterable[str]) -> None:
        """Count short words that are not known yet, many at a time.

        All their prefixes are encoded as one text, each with a blank before it. Tokens never
        join across these blanks, so each prefix begins with a token that begins with one.
        """
        if self.blank_first is None:
            return
        special = self.encoder.special
        new = [w for w in set(words) if w not in self and len(w) <= SHORT
               and _SETTLED.fullmatch(w) and not any(s in w for s in special)]
        for k in range(0, len(new), LEARNT_AT_ONCE):
            part = new[k:k + LEARNT_AT_ONCE]
            if len(self) + len(part) > CACHED_PIECES:
                self.clear()
            ids = np.array(self.encoder.quick.encode_ordinary("".join(
                [f" {w[:i]}" for w in part for i in range(1, len(w) + 1)])))
            starts = np.flatnonzero(self.blank_first[ids])
            sizes = np.fromiter(map(len, part), np.int64, len(part))
            # Before the first character there is the blank, a token as well.
            counts = np.insert(np.diff(starts, append=len(ids)), np.cumsum(sizes) - sizes, 1)
            found, at = counts.astype("<i4").tobytes(), 0
            for word in part:
                self[word] = found[at:(at := at + 4 * len(word) + 4)]

    def of_text(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2... characters of a text."""
        if not self.encoder.in_pieces:
            return self.encoder.counts(text)
        parts = _SAFE_CUT.split(text) if _RISKY.search(text) else text.split(" ")
        self.learn(text.split())
        first = self.encoder.counts(parts[0]).astype("<i4").tobytes()
        counts = np.frombuffer(b"".join([first, *map(self.__getitem__, parts[1:])]), "<i4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        whole = counts[np.cumsum(sizes) - 1]
        return counts + np.repeat(np.cumsum(whole, dtype=np.int32) - whole, sizes)


@lru_cache(maxsize=2)
def piece_counts(path: str) -> PieceCounts:
    """The worker's token counts for a tokenizer file."""
    return PieceCounts(piece_ids(path))


@lru_cache(maxsize=2)
def piece_ids(path: str) -> PieceIds:
    """The worker's encoder for a tokenizer file; environment variables in ``path`` are read
    on the worker."""
    return PieceIds(path)


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and exact token counts at all prefixes of each text.

    Element i of ``prefix_tokens`` is the number of tokens of the first i characters, which
    ``prefix_chars`` repeats. A null text is empty and has one prefix of no characters. Repeated
    rows are each counted; other columns are ignored. Byte-level tokenizers that merge pairs count
    in one pass; others encode every prefix, which takes long for long texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(tokenizer)
        for whole in batches:
            for k in range(0, whole.num_rows, 500):     # to bound memory
                batch = whole.slice(k, 500)
                tokens = [counts.of_text(t.as_py()) for t in batch.column("text")]
                at = pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("n_bytes"),
                     pa.array([int(t[-1]) for t in tokens], pa.int64()),
                     pa.ListArray.from_arrays(at, pa.array(np.concatenate(tokens)))],
                    ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"])

    text = text_or_empty(docs)
    return (docs.select(docs["doc_id"].cast("long"), text.alias("text"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, "
                               "prefix_tokens array<int>")
            .select("doc_id", "n_bytes", "n_tokens",
                    F.sequence(F.lit(0), F.size("prefix_tokens") - 1).alias("prefix_chars"),
                    "prefix_tokens"))


def tokens_before(chars: Column | int) -> Column:
    """Tokens of the first ``chars`` characters, or of the whole text if it is shorter, from the
    columns of :func:`prefix_counts`."""
    limit = F.lit(chars) if isinstance(chars, int) else chars
    return F.get("prefix_tokens", F.greatest(F.lit(0), F.least(
        limit, F.size("prefix_tokens") - 1)))


def chars_within(tokens: Column | int) -> Column:
    """Characters of the longest prefix that fits a budget of ``tokens``."""
    limit = F.lit(tokens) if isinstance(tokens, int) else tokens
    size = F.size("prefix_tokens")
    # One more character can take a token away, so the last prefix that fits is looked for.
    last = F.array_position(F.transform(F.reverse("prefix_tokens"), lambda t: t <= limit), True)
    return F.when(F.col("n_tokens") <= limit, size - 1).when(
        last == 0, 0).otherwise(size - last).cast("int")
