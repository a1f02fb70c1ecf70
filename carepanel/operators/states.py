"""Discrete states: feature vectors, non-negative factorisation and k-means clustering.

Both models are fitted as Spark jobs over the distributed rows. Only model-sized data
reaches the driver: k centres of d values, or the rank x (rank + d) sums from which the
item factors are updated. Row-level arithmetic runs in Arrow batches with NumPy inside
``mapInPandas`` tasks; the sums are combined by Spark aggregations.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepanel.config import Preset
from carepanel.operators.resample import panel_columns

# The task functions below are shipped to Python workers by value, so executors need not
# have this package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# -- feature vectors --------------------------------------------------------------------

def feature_vectors(panel: DataFrame, attributes: DataFrame,
                    items: Sequence[tuple[int, str, int]], preset: Preset,
                    extra: Sequence[str] = ("gender_n", "age_n")) -> DataFrame:
    """One vector per row of :func:`~carepanel.operators.resample.dense_panel`: the features in
    dictionary order without Celsius, then ``extra`` attribute columns; missing values as 0.

    Output: stay_id, hour, features (array<double>).
    """
    values = panel_columns(items, preset)
    names = [a for _, a, _ in sorted(items, key=lambda t: t[2]) if a != preset.celsius]
    parts = [*[values[a] for a in names], *[F.col(c).cast("double") for c in extra]]
    return panel.join(attributes.select("stay_id", *extra), "stay_id", "left").select(
        "stay_id", "hour", F.array(*[F.coalesce(p, F.lit(0.0)) for p in parts]).alias("features"))


def _added(shares: DataFrame) -> np.ndarray:
    """Sum of the arrays in column ``share``, one per task, added pairwise in a tree on the executors."""
    def add(a: bytes, b: bytes) -> bytes:
        return (np.frombuffer(a) + np.frombuffer(b)).tobytes()

    return np.frombuffer(shares.select("share").rdd.map(lambda r: bytes(r[0])).treeReduce(add, depth=2))


# -- k-means ----------------------------------------------------------------------------

_NEAR = 16          # centres remembered for each row; as many that moved most are looked at apart
_CALM = 0.01        # fall of the total distance in a pass below which near centres are worth finding
_CHUNK = 512        # rows whose distances from all centres are held at a time


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row of x from every centre."""
    return (x * x).sum(1)[:, None] - 2.0 * (x @ centres.T) + (centres * centres).sum(1)[None, :]


def _assign(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre (first on ties) and squared distance for each row of x."""
    lab, dist = np.empty(len(x), dtype=np.int64), (x * x).sum(1)
    twice, norms = -2.0 * centres.T, (centres * centres).sum(1)
    for i in range(0, len(x), _CHUNK):
        d = x[i:i + _CHUNK] @ twice
        d += norms
        lab[i:i + _CHUNK] = nearest = d.argmin(1)
        dist[i:i + _CHUNK] += d[np.arange(len(d)), nearest]
    return lab, np.maximum(dist, 0.0)


def _add_rows(total: np.ndarray, lab: np.ndarray, x: np.ndarray, last: np.ndarray, sign: int = 1) -> None:
    """Add the rows of x, their number and the numbers ``last`` to the clusters ``lab`` of total."""
    if len(x):
        order = np.argsort(lab, kind="stable")
        found, first = np.unique(lab[order], return_index=True)
        rows = np.column_stack([x, np.ones(len(x)), last])[order]
        total[found, :rows.shape[1]] += sign * np.add.reduceat(rows, first, axis=0)


def _compare_all(total: np.ndarray, pdf: pd.DataFrame, x: np.ndarray, centres: np.ndarray) -> None:
    """Add a batch to the sums of the nearest clusters: vectors, rows, squared distances from the
    centres, and how many distances were calculated."""
    lab, dist = _assign(x, centres)
    _add_rows(total, lab, x, dist)
    total[0, -1] += len(x) * len(centres)


# What is remembered of a row: the centres nearest to it (the nearest first), their distances, and
# that of the nearest one that is not remembered.
_PLACE = np.dtype([("near", "i4", (_NEAR,)), ("far", "f4", (_NEAR,)), ("rest", "f4")])
_ROUNDING = 1e-6    # relative; more than what is lost by keeping distances in 32 bits


def _compare_near(start: np.ndarray, fit: int = 0):
    """As :func:`_compare_all`, for :func:`_located` rows whose centres number ``fit`` were ``start``.

    No centre is nearer to a row than it was, less the way it went since. For most rows this alone
    shows that they stay in their cluster, whose sums are known. The others are compared with the
    centres remembered for them and those that moved most, and with all only if a doubt is left.
    """
    def compare(total: np.ndarray, pdf: pd.DataFrame, x: np.ndarray, centres: np.ndarray) -> None:
        for base in pdf["base"].dropna():
            total += np.frombuffer(base).reshape(-1, *total.shape)[fit]
        rows = np.frombuffer(b"".join(pdf[f"place{fit}"].dropna()), _PLACE)
        moved = np.sqrt(((centres - start) ** 2).sum(1))
        order = np.argsort(-moved, kind="stable")
        way = moved[order[_NEAR]]
        fast = order[:_NEAR][moved[order[:_NEAR]] > 2.0 * way]
        way = max(moved[order[len(fast)]], way)
        apart = np.sqrt(np.maximum(_distances(start, centres[fast]), 0.0))
        apart[fast, np.arange(len(fast))] = np.inf
        apart = apart.min(1, initial=np.inf)
        slack = _ROUNDING * (1.0 + np.sqrt((centres * centres).sum(1).max()))
        doubt = []
        for i in range(0, len(rows), 16 * _CHUNK):
            part = rows[i:i + 16 * _CHUNK]
            near, far = part["near"], part["far"]
            own = far[:, 0] + slack
            others = np.minimum((far[:, 1:] - moved[near[:, 1:]]).min(1), part["rest"] - way)
            others = np.minimum(others, np.maximum(apart[near[:, 0]] - own, part["rest"] - moved.max()))
            doubt.append(i + np.nonzero(own + moved[near[:, 0]] >= others - slack)[0])
        doubt = np.concatenate(doubt) if doubt else np.zeros(0, dtype=np.int64)
        before = rows["near"][doubt, 0].astype(np.int64)
        lab, dist = before.copy(), np.empty(len(doubt))
        for i in range(0, len(doubt), _CHUNK):
            part = doubt[i:i + _CHUNK]
            ids = np.hstack([rows["near"][part], np.tile(fast, (len(part), 1))])
            d = ((x[part, None] - centres[ids]) ** 2).sum(2)
            best = d.argmin(1)
            lab[i:i + _CHUNK], dist[i:i + _CHUNK] = (v[np.arange(len(part)), best] for v in (ids, d))
        left = np.nonzero(np.sqrt(dist) >= rows["rest"][doubt] - way - slack)[0]
        lab[left] = _assign(x[doubt[left]], centres)[0]
        gone = lab != before
        changed = x[doubt[gone]]
        _add_rows(total, lab[gone], changed, (changed * changed).sum(1))
        _add_rows(total, before[gone], changed, (changed * changed).sum(1), -1)
        total[0, -1] += (_NEAR + len(fast)) * len(doubt) + len(left) * len(centres)

    compare.from_squares = True     # the sums hold squared lengths in place of squared distances
    return compare


def _places(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """A :data:`_PLACE` for each row of x."""
    rows = np.empty(len(x), _PLACE)
    for i in range(0, len(x), _CHUNK):
        d = _distances(x[i:i + _CHUNK], centres)
        near = np.argpartition(d, _NEAR, axis=1)[:, :_NEAR + 1]
        far = np.sqrt(np.maximum(np.take_along_axis(d, near, 1), 0.0))
        order = np.argsort(far[:, :_NEAR], axis=1)
        rows["near"][i:i + _CHUNK] = np.take_along_axis(near, order, 1)
        rows["far"][i:i + _CHUNK] = np.take_along_axis(far, order, 1)
        rows["rest"][i:i + _CHUNK] = far[:, _NEAR]
    return rows


def _vectors_of(pdf: pd.DataFrame, d: int) -> np.ndarray:
    return (np.frombuffer(b"".join(pdf["x"].dropna())).reshape(-1, d) if "x" in pdf
            else np.stack(pdf["features"].to_numpy()))


def _located(vectors: DataFrame, *fits: np.ndarray) -> DataFrame:
    """The vectors of each batch as bytes (``x``), with their places among the centres of every fit
    (``place0``, ...). A last row of each task has the sums of all clusters (``base``)."""
    bc = vectors.sparkSession.sparkContext.broadcast(fits)
    k, d = fits[0].shape

    def run(batches):
        sums = np.zeros((len(bc.value), k, d + 3))
        for pdf in batches:
            if len(pdf):
                x = _vectors_of(pdf, d)
                places = [_places(x, c) for c in bc.value]
                for total, rows in zip(sums, places):
                    _add_rows(total, rows["near"][:, 0], x, (x * x).sum(1))
                yield pd.DataFrame({"x": [x.tobytes()], "base": [None]} | {
                    f"place{i}": [rows.tobytes()] for i, rows in enumerate(places)})
        yield pd.DataFrame({"x": [None], "base": [sums.tobytes()]} | {
            f"place{i}": [None] for i in range(len(sums))})

    return vectors.mapInPandas(run, ", ".join(
        ["x binary", "base binary", *[f"place{i} binary" for i in range(len(fits))]]))


def _packed(vectors: DataFrame) -> DataFrame:
    """The vectors of each batch as bytes (``x``), which tasks read much faster than arrays, spread
    evenly over the cores."""
    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"x": [np.stack(pdf["features"].to_numpy()).tobytes()]})

    return vectors.select("features").mapInPandas(run, "x binary").repartition(
        vectors.sparkSession.sparkContext.defaultParallelism)


def _lloyd_passes(vectors: DataFrame, fits: Sequence[np.ndarray], compares: Sequence) -> list[tuple]:
    """One assignment pass for the centres of several fits. For each: members and summed vectors per
    cluster; the total squared distance; and how many distances were calculated."""
    bc = vectors.sparkSession.sparkContext.broadcast(fits)
    k, d = fits[0].shape

    def run(batches):
        # Per fit and cluster: summed vectors, members, squared distance, compared centres.
        sums = np.zeros((len(compares), k, d + 3))
        for pdf in batches:
            if len(pdf):
                x = _vectors_of(pdf, d)
                for total, centres, compare in zip(sums, bc.value, compares):
                    compare(total, pdf, x, centres)
        yield pd.DataFrame({"share": [sums.tobytes()]})

    sums = _added(vectors.mapInPandas(run, "share binary")).reshape(len(fits), k, d + 3).copy()
    bc.unpersist()
    for t, centres, compare in zip(sums, fits, compares):
        if getattr(compare, "from_squares", False):
            t[:, d + 1] += t[:, d] * (centres * centres).sum(1) - 2.0 * (t[:, :d] * centres).sum(1)
    return [(np.rint(t[:, d]).astype(np.int64), t[:, :d], float(t[:, d + 1].sum()), int(t[:, d + 2].sum()))
            for t in sums]


def _lloyd_pass(vectors: DataFrame, centres: np.ndarray, compare=_compare_all) -> tuple:
    """:func:`_lloyd_passes` for one fit."""
    return _lloyd_passes(vectors, [centres], [compare])[0]


def _farthest(vectors: DataFrame, centres: np.ndarray, m: int) -> np.ndarray:
    """The ``m`` distinct vectors farthest from their nearest centre (a distributed top-m)."""
    spark = vectors.sparkSession
    bc = spark.sparkContext.broadcast(centres)

    def run(batches):
        c = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.unique(np.stack(pdf["features"].to_numpy()), axis=0)
            _, dist = _assign(x, c)
            keep = np.argsort(-dist, kind="stable")[:m]
            yield pd.DataFrame({"dist": dist[keep], "features": list(x[keep])})

    top = (vectors.select("features").mapInPandas(run, "dist double, features array<double>")
           .groupBy("features").agg(F.max("dist").alias("dist"))
           .orderBy(F.col("dist").desc()).limit(m).collect())
    bc.unpersist()
    return np.array([r["features"] for r in top], dtype=float)


def _means(vectors: DataFrame, centres: np.ndarray, n: np.ndarray, s: np.ndarray) -> np.ndarray:
    """The mean of each cluster; empty ones are reseeded with the rows farthest from their centres."""
    full = n > 0
    new = centres.copy()
    new[full] = s[full] / n[full][:, None]
    if not full.all():
        empty = np.nonzero(~full)[0]
        seeds = _farthest(vectors, new, len(empty))
        new[empty[:len(seeds)]] = seeds
    return new


def _settled(new: np.ndarray, old: np.ndarray, n: np.ndarray) -> bool:
    return bool((n > 0).all()) and np.allclose(new, old, rtol=1e-9, atol=1e-12)


def _approach(vectors: DataFrame, packed: DataFrame, fits: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Lloyd passes for all fits until no total distance falls any more. Once they fall slowly, most
    rows are compared with few centres."""
    fits, k = list(fits), len(fits[0])
    before, going = [np.inf] * len(fits), list(range(len(fits)))
    rows, known, calm, spent = None, {}, False, 0
    while going:
        if calm and rows is None:
            known, spent = {f: _compare_near(fits[f], i) for i, f in enumerate(going)}, 0
            rows = _located(packed, *[fits[f] for f in going]).persist(StorageLevel.MEMORY_AND_DISK)
        found = _lloyd_passes(packed if rows is None else rows,
                              [fits[f] for f in going], [known.get(f, _compare_all) for f in going])
        calm = calm or all(before[f] - r[2] < _CALM * r[2] for f, r in zip(going, found))
        # Places are renewed once their age has cost as many distances as finding them.
        spent += sum(r[3] for r in found)
        stale = spent > k * sum(r[0].sum() for r in found)
        for f, (n, s, sse, _) in zip(list(going), found):
            new = _means(vectors, fits[f], n, s)
            if sse >= before[f] or _settled(new, fits[f], n):
                going.remove(f)
            else:
                fits[f], before[f] = new, sse
        if rows is not None and (stale or not going):
            rows.unpersist()
            rows, known = None, {}
    return fits


def refine_all(vectors: DataFrame, fits: Sequence[np.ndarray]) -> list[tuple[np.ndarray, float]]:
    """Lloyd passes until every centre of every fit is the mean of the rows nearest to it.

    There is no limit on passes: each one lowers the total squared distance, so they end. With many
    centres, most passes compare a row with few of them; the last ones always with all, so that
    ties fall as in :func:`label_rows`. All fits share each pass over the rows. Returns (centres,
    total squared distance) of each.
    """
    packed = _packed(vectors).persist(StorageLevel.MEMORY_AND_DISK)
    fits = _approach(vectors, packed, fits) if len(fits[0]) > 4 * _NEAR else list(fits)
    done: dict[int, tuple[np.ndarray, float]] = {}
    while going := [f for f in range(len(fits)) if f not in done]:
        found = _lloyd_passes(packed, [fits[f] for f in going],
                              [_compare_all] * len(going))
        for f, (n, s, sse, _) in zip(going, found):
            new = _means(vectors, fits[f], n, s)
            if _settled(new, fits[f], n):
                done[f] = fits[f], sse
            fits[f] = new
    packed.unpersist()
    return [done[f] for f in range(len(fits))]


def refine(vectors: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """:func:`refine_all` for one fit."""
    return refine_all(vectors, [centres])[0]


_START_ROUNDS = 2   # rounds in which k-means|| draws candidates, 2k in each


def _draw(packed: DataFrame, candidates: Sequence[np.ndarray], k: int, seeds: Sequence[int],
          costs: np.ndarray) -> list[np.ndarray]:
    """For each start, about 2k rows, drawn in proportion to the squared distance from its candidates."""
    bc = packed.sparkSession.sparkContext.broadcast(candidates)
    d = candidates[0].shape[1]

    def run(batches):
        rngs = [np.random.default_rng([s, len(c), TaskContext.get().partitionId()])
                for s, c in zip(seeds, bc.value)]
        for pdf in batches:
            x = _vectors_of(pdf, d)
            for f, (c, rng) in enumerate(zip(bc.value, rngs)):
                dist = _assign(x.astype("f4"), c.astype("f4"))[1]
                chosen = x[rng.random(len(x)) * costs[f] < 2.0 * k * dist]
                yield pd.DataFrame({"fit": f, "x": [row.tobytes() for row in chosen]})

    found = [[c] for c in candidates]
    for r in packed.mapInPandas(run, "fit int, x binary").collect():
        found[r.fit].append(np.frombuffer(r.x)[None])
    bc.unpersist()
    return [np.unique(np.vstack(rows), axis=0) for rows in found]


def _weigh(packed: DataFrame, candidates: Sequence[np.ndarray]) -> list[tuple[np.ndarray, float]]:
    """For each start, how many rows are nearest to each candidate, and their total squared distance."""
    bc = packed.sparkSession.sparkContext.broadcast(candidates)
    d, ends = candidates[0].shape[1], np.cumsum([len(c) + 1 for c in candidates])

    def run(batches):
        sums = [np.zeros(len(c) + 1) for c in bc.value]
        for pdf in batches:
            x = _vectors_of(pdf, d).astype("f4")
            for total, c in zip(sums, bc.value):
                lab, dist = _assign(x, c.astype("f4"))
                total[:-1] += np.bincount(lab, minlength=len(c))
                total[-1] += dist.sum(dtype=float)
        yield pd.DataFrame({"share": [np.concatenate(sums).tobytes()]})

    parts = np.split(_added(packed.mapInPandas(run, "share binary")), ends[:-1])
    bc.unpersist()
    return [(part[:-1], float(part[-1])) for part in parts]


def _spread(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """At most k of the candidates, drawn by k-means++ with the given weights."""
    rng, chosen = np.random.default_rng(seed), []
    dist = np.ones(len(candidates))
    while len(chosen) < k and (share := np.cumsum(weights * dist))[-1] > 0:
        chosen.append(min(int(np.searchsorted(share, rng.random() * share[-1], "right")), len(share) - 1))
        new = ((candidates - candidates[chosen[-1]]) ** 2).sum(1)
        dist = np.minimum(dist, new) if len(chosen) > 1 else new
    return candidates[chosen]


def _starts(vectors: DataFrame, packed: DataFrame, k: int, seeds: Sequence[int]) -> list[np.ndarray]:
    """k centres for each seed by k-means||. All starts share their passes over the rows."""
    first = np.array(vectors.select("features").first()[0], dtype=float)[None]
    candidates = [first] * len(seeds)
    for _ in range(_START_ROUNDS):
        costs = np.array([cost for _, cost in _weigh(packed, candidates)])
        candidates = _draw(packed, candidates, k, seeds, costs)
    starts = [_spread(c, n, k, s) for c, (n, _), s in zip(candidates, _weigh(packed, candidates), seeds)]
    return [c if len(c) == k else np.vstack([c, _farthest(vectors, c, k - len(c))]) for c in starts]


def kmeans_fit(vectors: DataFrame, k: int, seed: int, restarts: int):
    """Best of ``restarts`` k-means fits, each started by k-means|| and refined until it settles.
    Returns (centres, total squared distance)."""
    data = vectors.select("features").persist()
    packed = _packed(data).persist(StorageLevel.MEMORY_AND_DISK)
    starts = _starts(data, packed, k, range(seed, seed + restarts))
    packed.unpersist()
    best = min(refine_all(data, starts), key=lambda fit: fit[1])
    data.unpersist()
    return best


def cluster_factors(factors: DataFrame, preset: Preset) -> np.ndarray:
    """Centres of the row factors (column ``factors``), one row per cluster.

    Components that no row uses add nothing to any distance and are left out of the fit.
    """
    width = factors.agg(F.max(F.aggregate(
        F.transform("factors", lambda x, i: F.when(x != 0, i + 1).otherwise(0)), F.lit(0),
        lambda a, b: F.greatest(a, b)))).first()[0]
    if width is None:
        return np.zeros((0, preset.nmf_rank))
    used = factors.select(F.slice("factors", 1, max(width, 1)).alias("features"))
    k = min(preset.clusters, distinct_vectors(used))
    centres, _ = kmeans_fit(used, k, preset.seed, preset.kmeans_restarts)
    return np.pad(centres, ((0, 0), (0, preset.nmf_rank - centres.shape[1])))


def distinct_vectors(vectors: DataFrame) -> int:
    return vectors.select("features").distinct().count()


def nearest_clusters(factors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Rows (stay_id, hour, factors) with the number of their nearest centre (``cluster``).

    Components that are 0 in every centre don't change which is nearest and are not compared.
    """
    spark = factors.sparkSession
    width = int(np.flatnonzero(np.append(True, centres.any(axis=0)))[-1]) or 1
    bc = spark.sparkContext.broadcast(centres[:, :width])

    @F.pandas_udf("int")
    def nearest(x: pd.Series) -> pd.Series:
        return pd.Series(_assign(np.stack(x.to_numpy()), bc.value)[0] if len(x) else [], dtype="int32")

    return factors.select("stay_id", "hour", "factors",
                          nearest(F.slice("factors", 1, width)).alias("cluster"))


def with_centroids(labelled: DataFrame, centres: DataFrame) -> DataFrame:
    """Labelled rows with the centre of their cluster, from the table of :func:`centres_frame`."""
    return (labelled.join(F.broadcast(centres), "cluster", "left")
            .select("stay_id", "hour", "factors", "cluster", "centroid"))


def label_rows(factors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Rows (stay_id, hour, factors) with their nearest centre: cluster and centroid."""
    return with_centroids(nearest_clusters(factors, centres),
                          centres_frame(factors.sparkSession, centres))


def centres_frame(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    """Centres as a table (cluster, centroid) for storing beside the labels."""
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>")


def centres_array(stored: DataFrame) -> np.ndarray:
    """Stored centres (cluster, centroid) back as a k x d array, to label new rows with
    :func:`label_rows`. The table has one row per cluster, a model-sized read."""
    rows = sorted(stored.select("cluster", "centroid").collect(), key=lambda r: r.cluster)
    return np.array([r.centroid for r in rows], dtype=float)


# -- non-negative matrix factorisation ----------------------------------------------------

def _row_seed(keys: pd.DataFrame, seed: int) -> np.ndarray:
    h = pd.util.hash_pandas_object(keys, index=False).to_numpy(dtype=np.uint64)
    return (h ^ np.uint64(seed)) % np.uint64(2**32 - 1)


def _rows_of(lists: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists of ``width`` numbers as an array with a row for each, not copied."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists_of(rows: np.ndarray) -> pa.Array:
    """The reverse of :func:`_rows_of`."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def widened(rows: DataFrame, rank: int) -> DataFrame:
    """Rows whose ``factors`` have all ``rank`` components; those left out are 0."""
    rest = F.array_repeat(F.lit(0.0), F.lit(rank) - F.size("factors"))
    return rows.withColumn("factors", F.concat("factors", rest))


def factorise(vectors: DataFrame, preset: Preset, folder: str,
              wide: bool = True) -> tuple[DataFrame, np.ndarray]:
    """Non-negative factors of the feature matrix: (stay_id, hour, factors) and the item factors.

    With at least as many components as features, the best factorisation is known: each feature
    is a component of its own and the product equals the matrix. Only a smaller rank needs a fit,
    whose passes are kept in ``folder``. Unless ``wide``, the rows leave out the last components if
    no row can use them; :func:`widened` adds them.
    """
    first = vectors.select(F.size("features")).first()
    width, rank = (first[0] if first else 0), preset.nmf_rank
    if rank >= width:
        w = vectors.select("stay_id", "hour", F.col("features").alias("factors"))
        return widened(w, rank) if wide else w, np.eye(rank, width)
    w, h, _ = nmf_fit(vectors, rank, preset.seed, preset.nmf_tol, f"{folder}/a", f"{folder}/b")
    return w.select("stay_id", "hour", F.col("w").alias("factors")), h


def with_approximation(factors: DataFrame, vectors: DataFrame, patterns: np.ndarray) -> DataFrame:
    """Each row's factors with their product with the patterns, and how far it is from the features.

    Output: stay_id, hour, factors, approximation, error.
    """
    products = [sum((F.col("factors")[k] * float(v) for k, v in enumerate(column)), F.lit(0.0))
                for column in patterns.T]
    missed = F.aggregate(F.zip_with("features", "approximation", lambda x, y: (x - y) * (x - y)),
                         F.lit(0.0), lambda a, b: a + b)
    return (factors.join(vectors, ["stay_id", "hour"])
            .select("stay_id", "hour", "features", "factors",
                    F.array(*products).cast("array<double>").alias("approximation"))
            .select("stay_id", "hour", "factors", "approximation", F.sqrt(missed).alias("error")))


def nmf_fit(vectors: DataFrame, rank: int, seed: int, tol: float, slot_a: str, slot_b: str,
            keys: Sequence[str] = ("stay_id", "hour"), check_every: int = 10):
    """Factorise X (rows of ``vectors``) as W H with alternating multiplicative updates.

    Each row of W stays beside its row of X. One Spark pass per iteration broadcasts H,
    updates every row of W (W <- W * X H^T / ((W H) H^T)) and, in the same task, sums each
    batch's share of W^T X and W^T (W H) under the new W, which are rank x d each, and of
    |W H|^2 for the loss. Rows stay in Arrow's buffers, so no row is handled by itself. The
    first row of each batch carries its share. The shares are added pairwise in a tree on
    the executors, as Spark's own linear-algebra aggregations do, and the driver updates H
    (H <- H * W^T X / (W^T W H)) from these model-sized sums. No rank x rank
    product is ever formed. Each pass is kept in the executors' block stores and written to
    one of two alternating Parquet slots every ``check_every`` passes, which cuts its
    lineage, so a lost executor recomputes at most that many passes. Each row of W starts
    from a hash of its keys, so the fit does not depend on partitioning. Stops when the
    error falls by less than ``tol`` (relative to the first error) over ``check_every``
    passes. Returns (W DataFrame, H, losses), the loss of (W, H) before each H update.
    """
    spark = vectors.sparkSession
    first = vectors.select("features").first()
    if first is None:
        raise ValueError("no rows to factorise")
    d = len(first[0])
    stats = vectors.select(F.explode("features").alias("x")).agg(
        F.min("x").alias("mn"), F.avg("x").alias("mean"),
        F.sum(F.col("x") * F.col("x")).alias("xx")).first()
    if stats["mn"] is not None and stats["mn"] < 0:
        raise ValueError("factorisation needs non-negative input")
    scale = float(np.sqrt(max(stats["mean"] or 0.0, 0.0) / rank))
    xx = float(stats["xx"] or 0.0)
    h = scale * np.abs(np.random.default_rng(seed).standard_normal((rank, d)))
    key_list = list(keys)
    key_fields = [vectors.schema[k] for k in key_list]
    schema = T.StructType(key_fields + [
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("w", T.ArrayType(T.DoubleType())),
        T.StructField("share", T.BinaryType())])
    eps = np.finfo(float).eps

    def make_pass(h_bc, init: bool):
        """Task body: new rows of W, with each batch's share in its first row."""
        def run(batches):
            hh = h_bc.value
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                x = _rows_of(batch.column("features"), d)
                if init:
                    keyed = batch.select(key_list).to_pandas(coerce_temporal_nanoseconds=True)
                    seeds = _row_seed(keyed, seed)
                    w = np.stack([scale * np.abs(np.random.default_rng(int(v))
                                                 .standard_normal(rank)) for v in seeds])
                else:
                    w = _rows_of(batch.column("w"), rank)
                    w = w * (x @ hh.T) / ((w @ hh) @ hh.T + eps)
                wh = w @ hh
                fit = np.full((rank, 1), float((wh * wh).sum()) / rank)
                share = np.hstack([w.T @ x, w.T @ wh, fit]).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k) for k in key_list], batch.column("features"), _lists_of(w),
                     pa.array([share] + [None] * (len(w) - 1), pa.binary())],
                    [*key_list, "features", "w", "share"])
        return run

    def sums(frame: DataFrame):
        acc = _added(frame.where(F.col("share").isNotNull())).reshape(rank, 2 * d + 1)
        return acc[:, :d], acc[:, d:2 * d], float(acc[:, 2 * d].sum())

    slots = [slot_a, slot_b]
    bc = spark.sparkContext.broadcast(h)
    current = (vectors.select(*key_list, "features")
               .withColumn("w", F.lit(None).cast("array<double>"))
               .mapInArrow(make_pass(bc, True), schema).persist(StorageLevel.DISK_ONLY))
    wtx, wtwh, fit = sums(current)
    bc.unpersist()
    losses = []
    err0 = prev = None
    for it in itertools.count(1):
        losses.append(max(xx - 2.0 * float(np.sum(h * wtx)) + fit, 0.0))
        h = h * wtx / (wtwh + eps)
        bc = spark.sparkContext.broadcast(h)
        nxt = current.mapInArrow(make_pass(bc, False), schema).persist(StorageLevel.DISK_ONLY)
        if it % check_every == 0:
            slot = slots[(it // check_every) % 2]
            nxt.write.mode("overwrite").parquet(slot)
            nxt.unpersist()
            nxt = spark.read.parquet(slot).persist(StorageLevel.DISK_ONLY)
        wtx, wtwh, fit = sums(nxt)
        current.unpersist()
        bc.unpersist()
        current = nxt
        if err0 is None:
            err0 = np.sqrt(losses[0])
        if it % check_every == 0:
            err = np.sqrt(losses[-1])
            if prev is not None and prev - err <= tol * err0:
                break
            prev = err
    final = len(losses) // check_every
    slot = slots[(final + 1) % 2]
    current.select(*key_list, "features", "w").write.mode("overwrite").parquet(slot)
    current.unpersist()
    return spark.read.parquet(slot), h, losses
