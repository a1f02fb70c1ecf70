"""Groups of near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles, and equal sets are joined first. Each set gets a signature
of minwise values. In every tree, a node picks one or two places of the signature, and sends a set
to a child for its value there, so that two sets of the wanted similarity stay together in one
child on average, and less similar ones part. In every node the sets are first compared with one leader,
so that a group of many near-copies is connected by a few comparisons each. Small nodes are then
compared exhaustively, but for sets known to be connected. So are large ones in which few sets are
left outside the largest component; others branch again. Independent trees repeat this. Pairs
count only if their full sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepanel.llm.components import connected_components, partial_components
from carepanel.llm.staging import staged, text_or_empty
from carepanel.llm.url_filter import bloom_table, possible_hits

PLACES = 64       # minwise values per signature
TREES = 16        # more trees miss fewer pairs at the threshold
STEPS = (3, 6)    # levels branched at first, and at a time in nodes that are still large
AGAIN = (0.25, 0.385)    # chance of a second child there; more than 0.25 loses fewer pairs
                         # at the threshold as nodes get deeper
SMALL = 96        # sets outside the largest component up to which a node is compared exhaustively
DEEPEST = 60      # levels after which a node is compared exhaustively whatever its size
FAR = 17          # sketch bits that differ in no more than 1 of 10,000 pairs at the threshold

_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_FACTORS = (_mixed(np.arange(1, PLACES + 1, dtype=_U)) >> _U(32)).astype(np.uint32) | np.uint32(1)
_MASKS = (_mixed(np.arange(1001, PLACES + 1001, dtype=_U)) >> _U(32)).astype(np.uint32)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of ``size`` words of a UTF-8 text.

    ASCII letters are lower-cased and words end at ASCII white space, as ``bytes`` does it. A
    text with fewer words is one shingle; one without words has none.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return np.zeros(0, _U)
    size = min(size, len(words))
    hashes = np.fromiter(map(xxh64_intdigest, words), _U, len(words))
    n = len(words) - size + 1
    rolled = np.full(n, size, _U)
    for i in range(size):
        rolled = _mixed(rolled * _U(0x9E3779B97F4A7C15) + hashes[i:i + n])
    return np.unique(rolled)


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = shingles.astype(np.uint32)
    least = np.full(PLACES, np.uint32(0xFFFFFFFF))
    for i in range(0, len(low), 4096):      # long texts in parts, to bound memory
        part = (low[None, i:i + 4096] ^ _MASKS[:, None]) * _FACTORS[:, None]
        np.minimum(least, (part ^ (part >> np.uint32(15))).min(axis=1), out=least)
    return least


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                s = shingle_hashes(text.as_py(), size)
                if not len(s):
                    rows.append((0, 0, 0, b""))
                    continue
                rows.append((len(s), int(s.sum().view(np.int64)),
                             int(np.bitwise_xor.reduce(_mixed(s)).view(np.int64)),
                             _signature(s).tobytes()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "n_shingles", "set_sum", "set_mix", "signature"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                sets = [shingle_hashes(t.as_py(), size).view(np.int64) for t in part["text"]]
                at = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(sets)))],
                    ["doc_id", "shingles"])
    return run


def _branch(nodes: np.ndarray, owner: np.ndarray, signatures: np.ndarray, levels: int,
            again: float):
    """Children after some levels, as (node, index of the set)."""
    for _ in range(levels):
        choice = _mixed(nodes)
        first = (choice % _U(PLACES)).astype(np.int64)
        second = (first + 1 + ((choice >> _U(8)) % _U(PLACES - 1)).astype(np.int64)) % PLACES
        two = (choice >> _U(40)) % _U(1000) < _U(round(1000 * again))
        nodes, owner, place = (np.concatenate([nodes, nodes[two]]),
                               np.concatenate([owner, owner[two]]),
                               np.concatenate([first, second[two]]))
        nodes = _mixed(_mixed(nodes + _U(7)) ^ (place.astype(_U) << _U(32))
                       ^ signatures[owner, place].astype(_U))
    return nodes, owner


def _branched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of node, doc, component and signature, branched; a null node stands for all roots."""
    roots = _mixed(np.arange(1, TREES + 1, dtype=_U) << _U(20))
    for whole in batches:
        for k in range(0, whole.num_rows, 20_000):
            batch = whole.slice(k, 20_000)
            n = batch.num_rows
            signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()),
                                       np.uint32).reshape(n, PLACES)
            first = batch.column("node").null_count == n
            if first:
                nodes, owner = np.tile(roots, n), np.repeat(np.arange(n), TREES)
            else:
                nodes, owner = batch.column("node").to_numpy().view(_U), np.arange(n)
            deep = 0 if first else 1
            nodes, owner = _branch(nodes, owner, signatures, STEPS[deep], AGAIN[deep])
            bits = np.packbits(signatures & np.uint32(1), axis=1).astype(np.uint8)
            sketch = np.ascontiguousarray(bits).view(np.int64).ravel()
            docs, component = (batch.column(c).to_numpy()[owner] for c in ("doc", "component"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes.view(np.int64)), pa.array(docs), pa.array(component),
                 pa.array(sketch[owner])], ["node", "doc", "component", "sketch"])


def _branch_rows(rows: DataFrame) -> DataFrame:
    return (rows.select("node", "doc", "component", "signature")
            .mapInArrow(_branched, "node long, doc long, component long, sketch long"))


def _near(a: str, b: str):
    """Whether two sketches leave the wanted similarity possible."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= FAR


def similar_pairs(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share ``percent`` of their union."""
    wanted = staged(pairs.distinct(), "candidates")
    keys = wanted.select(F.col("a").alias("doc_id")).union(wanted.select("b")).distinct()
    # Texts without a candidate are passed over where they are read, not after a shuffle.
    sets = (possible_hits(docs, bloom_table(keys, "doc_id"), "doc_id")
            .mapInArrow(_sets(size), "doc_id long, shingles array<long>"))
    sets = staged(sets, "sets")
    common = F.size(F.array_intersect("sa", "sb"))
    return (wanted.join(sets.toDF("b", "sb"), "b").join(sets.toDF("a", "sa"), "a")
            .select("a", "b", common.alias("common"),
                    (F.size("sa") + F.size("sb") - common).alias("all"))
            .where(F.lit(100) * F.col("common") >= F.lit(percent) * F.col("all"))
            .select("a", "b"))


def _links(classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents with different sets, enough to connect every group."""
    rows = _branch_rows(classes.select(F.lit(None).cast("long").alias("node"), "doc",
                                       F.col("doc").alias("component"), "signature"))
    links, across, depth = None, None, STEPS[0]
    order = F.xxhash64("node", "doc")       # a leader of its own for each node
    while True:
        rows = staged(rows, "nodes")
        nodes = rows.groupBy("node").agg(
            F.count(F.lit(1)).alias("size"),
            F.min("component").alias("least"), F.max("component").alias("most"),
            F.min(F.struct(order.alias("order"), "doc", "component", "sketch")).alias("leader"))
        # Sets that earlier links connect need no comparison, nor do nodes that hold only such.
        nodes = nodes.where("least <> most").drop("least", "most")
        shared = staged(rows.join(nodes, "node"), "shared-nodes")
        pairs = (shared.where("component <> leader.component")
                 .where(_near("sketch", "leader.sketch"))
                 .select(F.least("doc", "leader.doc").alias("a"),
                         F.greatest("doc", "leader.doc").alias("b")))
        pairs = pairs if across is None else pairs.union(across)
        found = staged(similar_pairs(pairs, docs, size, percent), "links")
        links = found if links is None else links.union(found)

        parts = partial_components(links)
        members = shared.join(parts, shared["doc"] == parts["node"], "left").select(
            shared["node"], "doc", "sketch", "size",
            F.coalesce(parts["component"], "doc").alias("component"))
        main = (members.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("node").agg(F.max(F.struct("n", "component")).alias("main")))
        members = staged(members.join(main, "node").withColumn(
            "others", F.col("size") - F.col("main.n")).where("others > 0"), "members")
        done = (F.col("others") < SMALL) | F.lit(depth >= DEEPEST)
        rest = members.where(done & (F.col("component") != F.col("main.component"))).select(
            "node", F.col("doc").alias("x"), F.col("sketch").alias("sx"),
            F.col("component").alias("cx"))
        across = (members.where(done).join(rest, "node")
                  .where((F.col("component") != F.col("cx")) & _near("sketch", "sx"))
                  .select(F.least("doc", "x").alias("a"), F.greatest("doc", "x").alias("b")))
        onward = members.where(~done)
        if onward.isEmpty():
            return links.union(similar_pairs(across, docs, size, percent))
        rows = _branch_rows(onward.select("node", "doc", "component").join(classes, "doc"))
        depth += STEPS[1]


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles of ``size`` words), ``component_id``
    (the smallest id reachable over pairs whose sets share ``percent`` of their union) and
    ``kept`` (whether that is the row's own id). Null and empty texts have no shingles and stay
    alone. Rows that share an id are one document, linked by either text. Other columns are
    ignored.
    """
    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty(docs).cast("binary")
                        .alias("text"))
    sets = staged(texts.mapInArrow(
        _signatures(size), "doc_id long, n_shingles long, set_sum long, set_mix long, "
                           "signature binary"), "signatures")
    same = ["n_shingles", "set_sum", "set_mix"]
    classes = staged(sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(same).agg(
        F.min("doc_id").alias("doc"), F.min("signature").alias("signature")), "classes")
    parts = connected_components(_links(classes.select("doc", "signature"), texts, size, percent))
    groups = classes.join(parts, classes["doc"] == parts["node"], "left").select(
        *same, F.coalesce("component", "doc").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sets.join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
