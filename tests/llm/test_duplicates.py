"""Near-duplicates, repeated lines and benchmark leaks, on texts made up for these tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from carepanel.llm import decontaminate, line_dedup, near_dup
from carepanel.llm.components import connected_components


def _text(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("size", [4])
def test_groups_equal_brute_force(spark, size):
    rng = random.Random(2)
    texts = [None, "", "  ", "one", "one", "One two", "one  two", "é"]
    for _ in range(12):
        base = _text(rng, 120)
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(120)] = "changed"
            texts.append(" ".join(copy))

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in near_dup.near_duplicates(df, size).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
        assert r.kept == (r.component_id == r.doc_id)
    assert near_dup.near_duplicates(df.limit(0), size).count() == 0


def test_repeated_lines_go_and_first_ones_stay(spark):
    rng = random.Random(3)
    line = " ".join(_text(rng, 60))
    near = line.replace(line.split()[30], "w1x", 1)
    texts = [None, "", f"{line}\nHeading\nnothing else is on this line", f"Heading\n{near}",
             f"{line.upper()}!\nonly here do these words stand", "Heading"]
    df = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)],
                               "doc_id long, text string, key int")
    got = {r.doc_id: (r.text, r.n_lines_removed, r.key)
           for r in line_dedup.without_repeated_lines(df).collect()}
    assert got == {0: (None, 0, 9), 1: ("", 0, 9), 2: (texts[2], 0, 9), 3: ("Heading", 1, 9),
                   4: ("only here do these words stand", 1, 9), 5: ("Heading", 0, 9)}


def test_common_subsequence_equals_table():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *row[1:]]
            old = list(row)
            for j, y in enumerate(b, 1):
                row[j] = old[j - 1] + 1 if x == y else max(old[j], row[j - 1])
        assert decontaminate.common_subsequence(a, b) == row[-1]


def test_leaks_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(5)
    items = [_text(rng, rng.randrange(15, 60)) for _ in range(20)]
    texts = [_text(rng, 200) for _ in range(60)]
    leaks = set()
    for i in range(0, 20, 2):
        item = list(items[i])
        item[3] = "reworded"
        texts[i][90:90] = item
        leaks.add((i, i))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(99, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(50, "")],
                                      "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == leaks
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def _letters(rng, n):
    """Words without digits, which count as equal in lines."""
    return [w.translate(str.maketrans("0123456789", "abcdefghij")) for w in _text(rng, n)]


def test_similar_lines_are_found_in_a_crowd(spark):
    rng = random.Random(6)
    start = _letters(rng, 5)
    texts, first = [], []
    for i in range(400):        # many lines begin alike, and half of them are repeated with a change
        line = start + _letters(rng, 5 + i % 20)
        texts.append(" ".join(line))
        first.append(True)
        if i % 2:
            line[rng.randrange(len(line))] = "changed"
            texts.append(" ".join(line))
            first.append(False)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_lines_removed == 0 for r in
           line_dedup.without_repeated_lines(df).collect()}
    assert [got[i] for i in range(len(texts))] == first


def test_lines_that_drift_step_by_step_are_one_group(spark):
    rng = random.Random(7)
    start, end = _letters(rng, 5), _letters(rng, 5)
    texts = [" ".join(start + ["new"] * i + end[i:]) for i in range(6)]
    texts += [" ".join(start + _letters(rng, 5)) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r.doc_id for r in line_dedup.without_repeated_lines(df).collect()
               if r.n_lines_removed}
    assert removed == {1, 2, 3, 4, 5}


def test_leaks_are_found_whatever_the_amount_of_clean_text(spark):
    rng = random.Random(8)
    items = [_text(rng, 20) for _ in range(250)]
    leaks = [_text(rng, 40) + item + _text(rng, 40) for item in items]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                      "item_id long, text string")
    clean = [[f"w{int(3000 * rng.random() ** 3)}" for _ in range(300)] for _ in range(4000)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(leaks + clean)],
                                 "doc_id long, text string")
    found = decontaminate.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(250)}


def test_most_lines_with_the_most_edits_share_a_block():
    rng = random.Random(9)
    for n in (10, 19, 20, 29, 59, 100, 300):
        found = 0
        for _ in range(200):
            line = [rng.getrandbits(64) for _ in range(n)]
            other = list(line)
            for i in rng.sample(range(n), n // 10):
                other[i] = rng.getrandbits(64)
            lines, blocks = line_dedup.blocks_of(np.array(line + other, np.uint64),
                                                 np.array([n, n]))
            found += bool(set(blocks[lines == 0]) & set(blocks[lines == 1]))
        assert found >= 180, n


def test_lines_equal_a_brute_force_comparison(spark):
    rng = random.Random(10)
    lines = []
    for _ in range(60):
        line = _letters(rng, rng.randrange(5, 70))
        for _ in range(rng.randrange(1, 5)):
            lines.append(list(line))
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line))
                line[at:at + rng.randrange(2)] = _letters(rng, 1)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            old, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if distance(a, b) <= max(len(a), len(b)) // 10:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    repeated = {i for i, g in enumerate(group) if g != i}
    df = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)],
                               "doc_id long, text string")
    removed = {r.doc_id for r in line_dedup.without_repeated_lines(df).collect()
               if r.n_lines_removed}
    assert removed <= repeated and len(removed) >= 0.9 * len(repeated)


def test_odd_lines(spark):
    chinese = "这是一行在两个文件中重复出现的文字"
    rows = [(1, chinese, "a"), (2, f"{chinese}。", "b"), (3, "目录", "c"), (4, "目录", None),
            (None, chinese, "d"), (5, "1 2 3 4 5", "e"), (6, "1 2 3 4 5", "f"),
            (7, "a line that this row repeats", "g"), (7, "a line that this row repeats", "g")]
    df = spark.createDataFrame(rows, "doc_id long, text string, block string")
    got = sorted(map(tuple, line_dedup.without_repeated_lines(df).select(
        "doc_id", "text", "block", "n_lines_removed").collect()), key=str)
    want = [(*r, 0) for r in rows]
    want[1] = (2, "", "b", 1)
    assert got == sorted(want, key=str)
    assert line_dedup.without_repeated_lines(df.limit(0)).count() == 0


def test_pairs_are_found_in_a_large_group_of_texts_just_below_the_threshold(spark):
    rng = random.Random(9)
    base = _text(rng, 300)

    def changed(words, n):
        out = list(words)
        for at in rng.sample(range(5, 295), n):
            out[at] = f"new{rng.randrange(10**9)}"
        return out

    texts = [changed(base, 6) for _ in range(900)]            # about 0.67 similar to each other
    texts += [changed(t, 5) for t in texts[:200]]             # at least 0.84 similar to one of them
    sets = [{tuple(t[i:i + 5]) for i in range(296)} for t in texts]
    linked = {(a, b) for b in range(len(sets)) for a in range(b)
              if 100 * (n := len(sets[a] & sets[b])) >= 80 * (len(sets[a]) + len(sets[b]) - n)}
    assert {(i, 900 + i) for i in range(200)} <= linked
    group = list(range(len(texts)))
    for a, b in sorted(linked):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]

    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)],
                               "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dup.near_duplicates(df).collect()}
    wrong = [i for i in got if got[i] != group[i]]
    assert all(got[i] == i for i in wrong) and len(wrong) <= 2      # chance leaves few apart


def test_passages_are_multiplied_with_as_many_vectors_for_any_number_of_items():
    rng = random.Random(11)
    text = pa.RecordBatch.from_pydict({"text": [" ".join(_text(rng, 100)).encode()]})
    for n in (3, 150):
        items = decontaminate._Items([(i, " ".join(_text(rng, 20)).encode()) for i in range(n)])
        weights = np.ones(items.unknown + 1, np.float32)
        own = decontaminate._item_space(items, weights)
        assert own.shape == (len(weights), n) and np.allclose(own.T @ own, np.eye(n))
        vectors = np.ones((len(weights), decontaminate.SPARE + decontaminate.EXTRA))
        products, = decontaminate._products(items, weights, vectors)(iter([text]))
        assert products.num_columns == 1 + decontaminate.SPARE + decontaminate.EXTRA


def test_passages_are_sums_of_strides_in_a_row():
    rng = np.random.default_rng(12)
    vectors = np.vstack([rng.random((50, 3)), np.zeros(3)])
    places = rng.integers(0, 50, 8 * 12 + 5)
    strides = [vectors[places[i:i + 8]].sum(axis=0) for i in range(0, len(places), 8)]
    doubled = [decontaminate._strides(places, vectors)]
    assert np.allclose(doubled[0], strides)
    for size in (3, 1, 7, 13, 20):
        want = [np.sum(strides[i:i + size], axis=0) for i in range(max(1, 13 - size + 1))]
        assert np.allclose(decontaminate._passages(doubled, size), want)
