"""Token counts and packing against the tokenizers library, on texts made up for these tests."""

import os
import random

import numpy as np
import pytest

from carepanel.llm import packing, tokens

PATH = "$TOKENIZER_DIR/byte_bpe_50k.json"
PARTS = ["a", "word", " ", "  ", "\n", " \n", "\t", "end.", ",", "'s", "<|endoftext|>", "é", "日本",
         " ", "12", "!?", "|", "\x1c", "😀", "\r\n", "ß", "²"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [None, "", " ", "x" * 5000, "word " * 4000] + [
        "".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(400)]


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.expandvars(PATH))
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_counts_at_prefixes(spark, texts, encode):
    rows = tokens.prefix_counts(_docs(spark, texts), PATH).withColumn(
        "fit", tokens.chars_within(9)).withColumn("before", tokens.tokens_before(12)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.n_tokens == len(encode(text)) and r.n_bytes == len(text.encode())
        for chars, n in list(zip(r.prefix_chars, r.prefix_tokens))[:20]:
            assert len(encode(text[:chars])) == n
        assert len(encode(text[:r.fit])) <= 9 and r.before <= max(1, len(encode(text[:12])))


def test_packed_ids_are_whole_and_gapless(spark, texts, encode):
    rows = packing.packed_pieces(_docs(spark, texts), PATH).toPandas()
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == [*encode(texts[doc_id]), 0]
        assert pieces.length.iloc[1:].eq(2048).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence.offset + sequence.length
        assert list(sequence.offset) == [0, *ends[:-1]] and ends.max() <= 2048


def test_fullest_sequence_closes_first():
    open_ = packing.OpenSequences(length=10, most=2)
    assert [open_.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert open_.place(2) == (1, 7)     # the sequence with 2 free has closed
    assert open_.place(4) == (0, 6)


def test_every_prefix_and_budget_has_its_true_count(spark, encode):
    rng = random.Random(3)
    long = ["日本語の文" * 60, "aGVsbG8gd29ybGQ" * 20, "unbelievably  'really' we'll <|endoftext|> so",
            "x" * 300, "".join(rng.choices(PARTS, k=80))]
    rows = tokens.prefix_counts(_docs(spark, long), PATH).withColumns(
        {f"fit{n}": tokens.chars_within(n) for n in (0, 7, 40)} | {
            f"before{n}": tokens.tokens_before(n) for n in (0, 5, 33, 9999)}).collect()
    for r in rows:
        text = long[r.doc_id]
        true = [len(encode(text[:i])) for i in range(len(text) + 1)]
        assert r.prefix_tokens == true and r.prefix_chars == list(range(len(text) + 1))
        for n in (0, 7, 40):
            assert r[f"fit{n}"] == max(i for i, t in enumerate(true) if t <= n)
        for n in (0, 5, 33, 9999):
            assert r[f"before{n}"] == true[min(n, len(text))]


def test_prefixes_of_new_words_are_counted_together(encode):
    counts = tokens.PieceCounts(tokens.piece_ids(PATH))
    single = []
    counts.encoder, whole = tokens.PieceIds(PATH), counts.encoder.counts
    counts.encoder.counts = lambda text: single.append(text) or whole(text)
    # Made-up words, also with marks, digits and line ends.
    text = "Ouelle mentrevi don'thes queja, reinor$$$ x12y3 éeuxelleen.\nQuelo Denschkeittzö a'"
    assert counts.of_text(text).tolist() == [len(encode(text[:i])) for i in range(len(text) + 1)]
    assert set(single) <= {"Ouelle", "Quelo"}
    many = tokens.PieceCounts(whole.__self__).of_text("so " + "x\n" * 3000 + "x")
    assert len(many) == 6005 and many[-1] == 6002
