"""Invariants of the clustering and factorisation jobs on small planted data."""

import uuid

import numpy as np
import pyarrow as pa

from carepanel.config import Preset
from carepanel.operators import states
from carepanel.session import checkpoint_dir


def _vectors(spark, points):
    rows = [(i, i, [float(x) for x in p]) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "stay_id long, hour long, features array<double>")


def _factors(vectors):
    return vectors.withColumnRenamed("features", "factors")


def test_kmeans_recovers_planted_clusters_and_satisfies_laws(spark):
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0], [10, 0], [0, 10]], dtype=float)
    points = np.vstack([c + rng.normal(0, 0.3, (20, 2)) for c in centres])
    v = _vectors(spark, points)
    found, sse = states.kmeans_fit(v, 3, seed=0, restarts=2)
    assert sorted(map(tuple, np.round(found))) == sorted(map(tuple, centres))
    stored = states.centres_array(states.centres_frame(spark, found))
    assert np.array_equal(stored, found)
    labelled = states.label_rows(_factors(v), stored).collect()
    assert {r.cluster for r in labelled} == {0, 1, 2}
    by = {}
    for r in labelled:
        by.setdefault(r.cluster, []).append(points[r.stay_id])
    for r in labelled:
        assert np.allclose(np.mean(by[r.cluster], axis=0), r.centroid)
        own = ((points[r.stay_id] - r.centroid) ** 2).sum()
        assert ((found - points[r.stay_id]) ** 2).sum(1).min() >= own - 1e-9


def test_kmeans_uses_every_cluster_with_duplicates(spark):
    points = [[0.0, 0.0]] * 5 + [[1.0, 1.0]] * 3 + [[5.0, 5.0]]
    v = _vectors(spark, points)
    k = states.distinct_vectors(v)
    assert k == 3
    found, _ = states.kmeans_fit(v, k, seed=0, restarts=1)
    assert {r.cluster for r in states.label_rows(_factors(v), found).collect()} == {0, 1, 2}


def test_nmf_factors_are_non_negative_and_loss_does_not_rise(spark):
    rng = np.random.default_rng(0)
    x = rng.random((40, 5))
    v = _vectors(spark, x)
    root = f"{checkpoint_dir(spark)}/carepanel-test-{uuid.uuid4().hex}"
    w, h, losses = states.nmf_fit(v, rank=3, seed=0, tol=1e-3,
                                  slot_a=f"{root}/a", slot_b=f"{root}/b", check_every=5)
    rows = w.collect()
    assert len(rows) == 40
    assert all(min(r.w) >= 0 for r in rows) and (h >= 0).all()
    assert all(b <= a * (1 + 1e-9) for a, b in zip(losses, losses[1:]))
    wm = np.array([r.w for r in sorted(rows, key=lambda r: r.stay_id)])
    assert np.linalg.norm(x - wm @ h) ** 2 < losses[0]


def test_clusters_settle_however_many_passes_they_need(spark):
    rng = np.random.default_rng(3)
    points = rng.random((3000, 2))
    found, _ = states.kmeans_fit(_vectors(spark, points), 12, seed=0, restarts=1)
    nearest = ((points[:, None] - found[None]) ** 2).sum(2).argmin(1)
    for k, centre in enumerate(found):
        assert np.allclose(points[nearest == k].mean(axis=0), centre, rtol=1e-6)


def test_factors_reproduce_the_matrix_and_cluster(spark):
    x = np.random.default_rng(4).random((30, 4))
    preset = Preset(nmf_rank=6, clusters=5, kmeans_restarts=1)
    w, h = states.factorise(_vectors(spark, x), preset, "unused")
    rows = np.array([r.factors for r in w.orderBy("stay_id").collect()])
    assert rows.shape == (30, 6) and (rows >= 0).all() and np.allclose(rows @ h, x)
    centres = states.cluster_factors(w, preset)
    labelled = states.label_rows(w, centres).collect()
    assert centres.shape == (5, 6) and {r.cluster for r in labelled} == set(range(5))


def test_rows_compared_with_few_centres_get_the_nearest_of_all(spark):
    rng = np.random.default_rng(5)
    points = rng.random((4000, 6))
    start = points[:300]
    centres = start + rng.normal(0, 0.005, start.shape)
    centres[7] = points[3999]                           # one that went far
    v = _vectors(spark, points).select("features")
    n, s, sse, compared = states._lloyd_pass(states._located(v, start), centres,
                                             states._compare_near(start))
    all_n, all_s, all_sse, all_compared = states._lloyd_pass(v, centres)
    assert np.array_equal(n, all_n) and np.allclose(s, all_s) and np.isclose(sse, all_sse)
    assert all_compared == 4000 * 300 and compared < all_compared / 4


def test_many_clusters_settle(spark):
    points = np.random.default_rng(6).random((2000, 3)).round(2)
    found, _ = states.refine(_vectors(spark, points), points[:100])
    nearest = ((points[:, None] - found[None]) ** 2).sum(2).argmin(1)
    for k, centre in enumerate(found):
        assert np.allclose(points[nearest == k].mean(axis=0), centre, rtol=1e-6)


def test_fits_share_their_passes_and_settle_as_they_do_alone(spark):
    points = np.random.default_rng(7).random((1500, 3)).round(2)
    v = _vectors(spark, points)
    fits = [points[:80], points[80:160], points[160:240]]
    passes, one_pass = [], states._lloyd_passes

    def counted(*args):
        passes.append(len(args[1]))
        return one_pass(*args)

    states._lloyd_passes = counted
    try:
        together = states.refine_all(v, fits)
        shared = len(passes)
        alone = [states.refine(v, f) for f in fits]
    finally:
        states._lloyd_passes = one_pass
    assert shared < (len(passes) - shared) / 2
    for (centres, sse), (own, own_sse) in zip(together, alone):
        assert np.isclose(sse, own_sse, rtol=0.02)
        nearest = ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1)
        for k, centre in enumerate(centres):
            assert np.allclose(points[nearest == k].mean(axis=0), centre, rtol=1e-6)


def test_labelling_reads_only_components_that_centres_use(spark):
    x = np.pad(np.random.default_rng(8).random((50, 3)), ((0, 0), (0, 5)))
    centres = x[:4]
    rows = states.label_rows(_factors(_vectors(spark, x)), centres).collect()
    assert len(rows) == 50
    for r in rows:
        assert r.cluster == ((centres - x[r.stay_id]) ** 2).sum(1).argmin()
        assert r.centroid == list(centres[r.cluster]) and r.factors == list(x[r.stay_id])


def test_rows_that_surely_stay_are_not_compared(spark):
    points = np.random.default_rng(9).random((4000, 6))
    start = points[:300]
    centres = start.copy()
    centres[5] += 0.001
    v = _vectors(spark, points).select("features")
    n, s, sse, compared = states._lloyd_pass(states._located(v, start), centres,
                                             states._compare_near(start))
    all_n, all_s, all_sse, _ = states._lloyd_pass(v, centres)
    assert np.array_equal(n, all_n) and np.allclose(s, all_s) and np.isclose(sse, all_sse)
    assert compared < 4000


def test_starts_are_spread_over_far_groups(spark):
    rng = np.random.default_rng(10)
    groups = 10.0 * np.array([[i, j] for i in range(5) for j in range(4)])
    points = np.vstack([g + rng.normal(0, 0.01, (30, 2)) for g in groups])
    v = _vectors(spark, points)
    starts = states._starts(v, states._packed(v), 20, [0, 1])
    for found in starts:
        assert len({tuple(p) for p in np.round(found / 10)}) == len(found) == 20


def test_factors_are_widened_without_a_change(spark):
    x = np.random.default_rng(11).random((10, 4))
    v, preset = _vectors(spark, x), Preset(nmf_rank=6)
    narrow, h = states.factorise(v, preset, "unused", wide=False)
    assert {len(r.factors) for r in narrow.collect()} == {4} and h.shape == (6, 4)
    rows = states.widened(narrow, 6).orderBy("stay_id").collect()
    assert np.array_equal([r.factors for r in rows], np.pad(x, ((0, 0), (0, 2))))


def test_rows_of_a_fit_are_read_and_stored_without_copies():
    lists = pa.array([[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]])
    rows = states._rows_of(lists[1:], 2)
    assert rows.tolist() == [[3.0, 4.0], [5.0, 6.0]]
    assert np.shares_memory(rows, lists.flatten().to_numpy())
    assert states._lists_of(rows).to_pylist() == lists[1:].to_pylist()
