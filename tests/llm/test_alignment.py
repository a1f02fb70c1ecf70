"""Token alignment against whole texts encoded by the libraries, on texts made up for these tests."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepanel.llm import alignment

FIRST, SECOND = "$TOKENIZER_DIR/byte_bpe_50k.json", "$TOKENIZER_DIR/piece_bpe_32k.model"
PARTS = ["a", "word", " ", " ", "  ", "\n", "\t", "end.", "'s", "<|endoftext|>", "</s>", "é", "日本",
         "12", "​", "\xa0", "😀", "\r\n", "ß", "unbelievably", "\x00", "<0x0A>"]


def _tokens(text):
    """Ids and sizes in bytes by both libraries, or None."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders
    global _libraries
    if "_libraries" not in globals():
        first = Tokenizer.from_file(os.path.expandvars(FIRST))
        first.encode_special_tokens = True
        _libraries = first, SentencePieceProcessor(model_file=os.path.expandvars(SECOND))
    first, second = _libraries
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    piece = lambda i: (bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                       else second.id_to_piece(i).replace("▁", " ").encode())
    if not text or b"".join(map(piece, b)) != (" " + text).encode():
        return None
    return a, [len(first.id_to_token(i)) for i in a], b, [len(piece(i)) for i in b]


def _expected(texts):
    links, shapes = [], []
    for text in texts:
        groups, found = [], _tokens(text or "")
        if found:
            a, a_sizes, b, b_sizes = found
            a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
            start = 0
            for end in sorted(set(a_ends) & set(b_ends)):
                inside = lambda ids, ends: [i for i, e in zip(ids, ends) if start < e <= end]
                groups.append((inside(a, a_ends), inside(b, b_ends)))
                start = end
        shapes.append((len(found[0]) if found else 0, len(found[2]) if found else 0, groups))
        links.append([(x, y) for p, q in groups for x in p for y in q])
    counts = Counter(pair for of in links for pair in set(of))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    for (n_a, n_b, groups), of in zip(shapes, links):
        written = ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in groups)
        yield (n_a, n_b, len(groups), len(of), sum(counts[x] == best[x[0]] for x in of),
               sum(counts[x] for x in of), sha256(written.encode()).hexdigest() if of else "")


@pytest.mark.parametrize("at_once", [10 ** 6, 40])
def test_equals_whole_texts(spark, at_once):
    rng = random.Random(1)
    texts = [None, "", " ", "▁x", "x" * 5000, "日本語の文" * 300, "word " * 3000, "word"] + [
        "".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(300)]
    texts += texts[-20:]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {"row": F.lit("x"), "pair": F.lit(1)})
    got = {r.doc_id: tuple(r)[1:] for r in
           alignment.aligned_tokens(df.repartition(5), FIRST, SECOND, at_once).collect()}
    assert [got[i] for i in range(len(texts))] == list(_expected(texts))


def test_an_empty_table_has_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned_tokens(df, FIRST, SECOND).count() == 0


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 40, 50_000))
    table = alignment.PerfectHash(keys[::2])
    places, known = table.find(keys)
    assert known[::2].all() and not known[1::2].any()
    assert sorted(places[::2]) == list(range(len(keys[::2])))
