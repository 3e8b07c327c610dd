"""Hard negatives against a search of all pairs; the vectors are made up for the test."""

import math

import numpy as np
import pytest

from linnet.llm import hard_negatives
from linnet.llm.hard_negatives import CoverTree, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, place string, cell string, score string"


def brute_force(rows, anchors):
    whole = []
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole.append((i, label, [math.floor(256 * float(np.float32(x))) for x in v]))
    out = []
    for a, (i, label, v) in enumerate(whole):
        if not anchors(i):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, own) for b, (j, own, w) in enumerate(whole) if a != b)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(j, -s) for s, j, own in scored if own != label and -80 * p <= -100 * s <= -100 * p]
            out += [(i, positive, rank, j, -p, s) for rank, (j, s) in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 8))
    rows = [(i, int(rng.integers(4)), (centres[i % 12] * rng.uniform(0.5, 2) + rng.normal(size=8) * 0.3).tolist()) for i in range(900)]
    rows += [(1000 + i, i % 3, rows[5][2]) for i in range(200)]  # many copies of one vector
    rows += [(2000, 1, None), (2001, None, rows[1][2]), (2002, 1, [math.nan] * 8), (2003, 1, [None] * 8), (2004, 1, [math.inf] * 8)]
    rows += [(2010, 1, []), (2020, 1, [0.0] * 8), (2030, 2, [1.5, -0.5]), (2040, 3, [-x for x in rows[3][2]]), (None, 1, rows[1][2]), rows[10], rows[20]]
    return rows


@pytest.mark.parametrize("tile", [150, 8192])
def test_hard_negatives_equal_a_full_search(spark, rows, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 40)
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(4)
    got = sorted(map(tuple, mine_hard_negatives(table, "vec_id % 10 = 0").collect()))
    assert got == brute_force(rows, lambda i: i % 10 == 0)


def test_vectors_too_long_for_scores_take_no_part(spark):
    rows = [(1, 1, [1.0]), (2, 1, [1.0]), (3, 2, [1.0]), (4, 2, [1e30])]
    table = spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA)
    assert sorted(map(tuple, mine_hard_negatives(table, "vec_id < 3").collect())) == [(1, 2, 1, 3, 65536, 65536), (2, 1, 1, 3, 65536, 65536)]


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty).collect() == []
    assert mine_hard_negatives(spark.createDataFrame([(1, None, None, "", "", "")], SCHEMA)).collect() == []


def test_nodes_cover_their_rows():
    rng = np.random.default_rng(2)
    rows = rng.integers(-200, 200, size=(3000, 6))
    length = float(np.sqrt((rows**2).sum(axis=1)).max())
    tree = CoverTree(rows, np.arange(3000), np.zeros(3000), np.arange(3000), length)
    points = hard_negatives.level(tree.rows, length)
    for node, (start, stop) in enumerate(tree.spans):
        assert np.linalg.norm(points[start:stop] - tree.centres[node], axis=1).max() <= tree.radii[node] + 1e-6
        assert all(tree.radii[c] <= 2 * tree.radii[node] for c in tree.children[node])
        if tree.children[node]:
            assert [tree.spans[c][0] for c in tree.children[node]][0] == start and tree.spans[tree.children[node][-1]][1] == stop
