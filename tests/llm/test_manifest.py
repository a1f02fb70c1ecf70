"""The manifest against a plain in-memory Merkle tree, on rows made up for these tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from carepanel.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(nodes):
    """The root of a list of digests, and the left and right siblings on each one's way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = nodes[i // 8 * 8:i // 8 * 8 + 8]
            way.append((run[:i % 8], run[i % 8 + 1:]))
        at = [i // 8 for i in at]
        nodes = [_digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], ways


def _expected(rows):
    by_lang = {}
    for r in rows:
        by_lang.setdefault(r[2], []).append(r)
    trees = []
    for lang in sorted(by_lang, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[:5])))
        trees.append((own, *_climb([_leaf(r[:5]) for r in own])))
    root, tops = _climb([subroot for _, subroot, _ in trees])
    found = []
    for (own, subroot, ways), top in zip(trees, tops):
        for r, way in zip(own, ways):
            folded = _leaf((*r[:4], r[5]))
            for left, right in way + top:
                folded = _digest(*left, folded, *right)
            proof = _digest(*(d for left, right in way + top for d in left + right))
            found.append((r[0], _leaf(r[:5]), subroot, root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("n, langs, sent", [
    (700, [None, "en", "de", "é", ""], 2), (700, [None, "en", "de", "é", ""], 1000),
    (60, [f"l{i}" for i in range(30)], 1000), (9, ["en"], 1000), (1, ["en"], 1000)])
def test_equals_a_plain_tree(spark, n, langs, sent):
    rng = random.Random(n)
    rows = []
    for i in range(n):
        text = rng.choice([None, "", "Text É", "long " * 5000])
        rows.append((i if i % 40 else None, rng.choice([None, "", "web"]),
                     langs[0] if i % 3 == 0 else rng.choice(langs), i, text,
                     rng.choice([text, text, "changed", None])))
    rows += [r[:5] + (r[4],) for r in rows[:n // 9]]      # repeated rows
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"row": F.lit(1), "size": F.lit("x"), "leaf": F.lit(None).cast("int")})
    got = [tuple(r) for r in manifest.inclusion_proofs(df, "received", sent).collect()]
    # Rows that differ only in the received text may stand in either place of the tree.
    untouched = lambda found: sorted((r[:4] for r in found), key=str)
    assert untouched(got) == untouched(_expected(rows))
    once = {r[1] for r in got if sum(_leaf(x[:5]) == r[1] for x in rows) == 1}
    pick = lambda found: sorted((r for r in found if r[1] in once), key=str)
    assert pick(got) == pick(_expected(rows))


def test_an_empty_table_has_no_rows(spark):
    assert manifest.inclusion_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
