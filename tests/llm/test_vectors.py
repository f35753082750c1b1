"""Operators on vectors, against brute force on made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from rillet.llm import clusters, hard_negatives, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, v string, cell string, block string, found string, low int"
DIMS = 6


def made_up_vectors(n=400):
    """Loose groups, equal vectors under several ids, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(7, DIMS))
    vectors = (centres[rng.integers(0, 7, n)] + rng.normal(size=(n, DIMS)) * 0.6).astype(np.float32)
    vectors[50:80] = vectors[50]
    vectors[90] *= 40
    rows = [(i, vectors[i].tolist(), int(rng.integers(0, 4))) for i in range(n)]
    odd = [None, [], [1.0] * (DIMS - 1), [None] + [1.0] * (DIMS - 1), [float("nan")] * DIMS, [float("inf")] * DIMS]
    rows += [(n + i, vector, 1) for i, vector in enumerate(odd)] + [(None, [1.0] * DIMS, 1), (n + 20, [1.0] * DIMS, None), rows[7]]
    return [(*r, "clash", "clash", "clash", "clash", 0) for r in rows]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(made_up_vectors(), SCHEMA).cache()


def taking_part(labelled):
    good = {}
    for i, v, label, *_ in made_up_vectors():
        if i is not None and v and len(v) == DIMS and None not in v and np.isfinite(v).all() and (label is not None or not labelled):
            good[i] = (np.array(v, np.float32), label)
    ids = np.array(list(good))
    return ids, np.stack([good[i][0] for i in ids.tolist()]), [good[i][1] for i in ids.tolist()]


@pytest.mark.parametrize("block_rows", [neighbours.BLOCK_ROWS, 16])
def test_neighbours_against_all_pairs(rows, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 32)
    got = {}
    for r in neighbours.nearest_neighbours(rows, rows.where("vec_id % 3 = 0 or vec_id is null"), k=8).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    ids, vectors, _ = taking_part(labelled=False)
    wide = vectors.astype(np.float64)
    found = 0
    for i in np.flatnonzero(ids % 3 == 0):
        scores = (wide * wide[i]).sum(axis=1)
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:8]
        mine = got.pop(int(ids[i]))
        assert mine == sorted(mine, key=lambda x: (-x[1], x[0])) and len(mine) == 8
        assert all(score == pytest.approx(float(scores[ids == j][0])) for j, score in mine)
        found += len({int(ids[j]) for j in best} & {j for j, _ in mine})
        if block_rows > len(ids):
            assert [j for j, _ in mine] == ids[best].tolist()
    assert not got
    assert found >= 0.9 * 8 * (ids % 3 == 0).sum()


def test_few_rows_are_all_found(rows):
    few = rows.where("vec_id < 4")
    got = neighbours.nearest_neighbours(few, few).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(a, b) for a in range(4) for b in range(4) if a != b]


@pytest.mark.parametrize("block_rows", [hard_negatives.BLOCK_ROWS, 16])
def test_hard_negatives_equal_brute_force(rows, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "REQUESTS", 64)
    got = hard_negatives.hard_negatives(rows, rows.where("vec_id % 10 = 0"), positives=3, negatives=4).collect()
    ids, vectors, labels = taking_part(labelled=True)
    whole, labels = np.floor(vectors.astype(np.float64) * 256).astype(np.int64), np.array(labels)
    want = []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:3]:
            near = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:4]
            want += [(ids[i], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(near)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_hilbert_neighbours_touch():
    cells = np.array([[a, b, c] for a in range(4) for b in range(4) for c in range(4)])
    keys = [bytes(k) for k in hard_negatives.hilbert_keys(cells)]
    assert len(set(keys)) == 64
    path = cells[np.argsort(np.array([int.from_bytes(k, "big") for k in keys]))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_clusters_equal_plain_rounds(rows):
    got = clusters.cluster(rows, k=5, rounds=4, length=DIMS).collect()
    kept = [(i, np.floor(np.array(v, np.float64) * 1024).astype(np.int64)) for i, v, *_ in made_up_vectors()
            if v and len(v) == DIMS and None not in v and np.isfinite(v).all()]
    vectors = np.stack([v for _, v in kept])
    with_id = [j for j, (i, _) in enumerate(kept) if i is not None]
    centroids = vectors[sorted(with_id, key=lambda j: hashlib.sha256(f"3:{kept[j][0]}".encode()).hexdigest())[:5]]

    def nearest():
        squares = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        return squares.argmin(axis=1), squares.min(axis=1)

    for _ in range(4):
        near, _ = nearest()
        centroids = np.stack([vectors[near == c].sum(axis=0) // max(1, (near == c).sum()) if (near == c).any() else centroids[c] for c in range(5)])
    near, distance = nearest()
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = [(i, near[j], distance[j], distance[near == near[j]].sum(), distance.sum(), names[near[j]]) for j, (i, _) in enumerate(kept)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_cells_never_settle_a_wrong_centroid():
    rng = np.random.default_rng(8)
    vectors, centroids = rng.integers(-900, 900, (500, DIMS)), rng.integers(-900, 900, (6, DIMS))
    borders = clusters.cell_borders(vectors[:50], vectors.min(axis=0), vectors.max(axis=0))
    cells = clusters.from_cells(clusters.to_cells(vectors, borders), DIMS)
    settled = clusters.by_cells(cells, borders, centroids)
    nearest = clusters.distances(vectors, centroids).argmin(axis=1)
    assert (settled[settled >= 0] == nearest[settled >= 0]).all()
    assert (settled >= 0).mean() > 0.5


def test_empty_tables(spark, rows):
    none = rows.where("false")
    assert neighbours.nearest_neighbours(none, none).count() == 0
    assert neighbours.nearest_neighbours(rows, none).count() == 0
    assert hard_negatives.hard_negatives(none, none).count() == 0
    assert hard_negatives.hard_negatives(rows, none).count() == 0
    assert clusters.cluster(none).count() == 0
