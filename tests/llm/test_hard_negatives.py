"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaptrack.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def rows(n: int) -> list[tuple]:
    """Made-up vectors around a few centres, with copies, ties, and rows that take no part."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8))
    points = np.round(centres[rng.integers(0, 6, n)] + rng.normal(size=(n, 8)) / 3, 1)
    points[n // 2:] = points[0]
    own = [(i, p.tolist(), int(k)) for i, (p, k) in enumerate(zip(points, rng.integers(0, 4, n)))]
    own[3] = (3, None, 1)
    own[4] = (4, [1.0] * 7 + [float("nan")], 1)
    own[5] = (5, [1.0] * 7 + [None], 1)
    own[6] = (6, [1.0] * 8, None)
    return own + [(None, [1.0] * 8, 1), (1000, [0.0] * 8, 1), (1010, [9.0] * 8, 77), (1011, [], 1)]


def brute_force(rows: list[tuple]) -> list[tuple]:
    rows = [r for r in rows if r[0] is not None and r[1] and r[2] is not None
            and all(x is not None and np.isfinite(x) for x in r[1])]
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    vectors = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    found = []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i]
                    and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
            found += [(ids[i], ids[p], rank, ids[j], scores[p], scores[j])
                      for rank, j in enumerate(fits, 1)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("tree,leaf,anchors", [(8192, 128, 1024), (40, 4, 7)])
def test_matches_a_comparison_of_all_rows(spark, monkeypatch, tree, leaf, anchors):
    for name, value in (("TREE_ROWS", tree), ("LEAF_ROWS", leaf), ("ANCHOR_ROWS", anchors)):
        monkeypatch.setattr(hard_negatives, name, value)
    own = rows(300)
    vectors = spark.createDataFrame([(*row, "clash") for row in own], SCHEMA)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(own)


def test_search_leaves_out_boxes_and_keeps_ties(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-400, 400, (40, 4)), 50, 0) + rng.integers(-3, 4, (2000, 4))
    labels = np.zeros(2000, np.int64)
    leaves = hard_negatives.tiles(vectors, labels)
    order = np.concatenate(leaves)
    assert sorted(order) == list(range(2000)) and max(map(len, leaves)) <= 16
    tree = hard_negatives.BoxTree(order, labels, vectors[order],
                                  np.cumsum([0, *map(len, leaves[:-1])]), vectors[:1])
    read = []
    usable = lambda own: read.append(own) or np.ones(own.stop - own.start, bool)
    scores = vectors @ vectors[0]
    least, most = np.array([-10 ** 6, 1000]), np.array([10 ** 6, 60_000])
    found = tree.search(0, usable, least, most, 10)
    for (ids, values), low, high in zip(found, least, most):
        fits = np.flatnonzero((scores >= low) & (scores <= high))
        best = fits[np.lexsort((fits, -scores[fits]))][:10]
        assert ids.tolist() == best.tolist() and values.tolist() == scores[best].tolist()
    assert len(read) < len(leaves) / 2


def test_large_components_stay_exact():
    a = np.array([[2 ** 30 + 1, 2 ** 30 - 1]])
    assert hard_negatives._products(a, a)[0, 0] == 2 * (2 ** 60 + 1)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert not hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 10 == 0).collect()
