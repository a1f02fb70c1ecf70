"""Secrets found by rules and by learnt formats. All credentials here are made up for the tests."""

import random
import string
from hashlib import sha256

import pytest

from carepanel.llm import credentials

LETTERS = string.ascii_letters + string.digits


def _key(rng):
    return "xkey-" + "".join(rng.choices(LETTERS, k=32))


def _ordinary(rng):
    word = lambda: "".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(3, 6)))
    return rng.choice([lambda: word() + word() + word(), lambda: f"{word()}-{word()}_{word()}",
                       lambda: "".join(rng.choices(string.digits, k=16)),
                       lambda: f"/{word()}/{word()}/{word()}"])()


@pytest.fixture(scope="module")
def formats(spark):
    rng = random.Random(1)
    texts = [f"Set token = '{_key(rng)}' here. {_ordinary(rng)} {_ordinary(rng)}" for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return credentials.learn_formats(df)


def test_held_out_secrets_are_told_from_ordinary_runs(formats):
    rng = random.Random(2)
    assert sum(formats.is_secret(_key(rng)) for _ in range(1000)) >= 980
    assert sum(formats.is_secret(_ordinary(rng)) for _ in range(1000)) <= 5
    assert len(formats.secrets[0].steps[0]) == 1        # every key begins alike


def test_spans(spark, formats):
    rng = random.Random(3)
    key, hexa = _key(rng), "0123456789abcdef" * 2
    access = "AKIA" + "A1" * 10
    texts = {
        0: (None, [], []), 1: ("", [], []), 2: ("token=short token: ſecret=abcdefgh", [], []),
        3: (f"é {key} end", [], [("format", 2, 2 + len(key))]),
        4: (f'"API_KEY": "{hexa}"', [("assign", 1, 44), ("hex", 12, 44)], []),
        5: (f"{access}\nhex {hexa}f AKIA12", [("access", 0, 24), ("hex", 29, 62)], []),
        6: ("word " * 200_000 + f"password:hunter2x {key}",
            [("assign", 1_000_000, 1_000_017)], [("format", 1_000_018, 1_000_018 + len(key))]),
        7: (f"secret={'aB3.' * 500}", [("assign", 0, 2007)], [])}
    df = spark.createDataFrame([(i, t, "x") for i, (t, _, _) in texts.items()] * 2,
                               "doc_id long, text string, kind string")
    write = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    rows = credentials.find_secrets(df, formats).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        _, base, more = texts[r.doc_id]
        assert r.spans == write(base + more), r.doc_id
        assert r.base_sha256 == sha256(write(base).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [
            sum(s[0] == k for s in base) for k in ("assign", "access", "hex")]


def test_without_labels_only_rules_find_secrets(spark):
    df = spark.createDataFrame([(1, "nothing but " + "x1" * 20)], "doc_id long, text string")
    assert credentials.find_secrets(df).first().spans == ""
    assert credentials.find_secrets(df.limit(0)).count() == 0
