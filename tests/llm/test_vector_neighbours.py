"""Linked embeddings against comparing all pairs."""

import numpy as np

from shelfwatch.llm import vector_neighbours


def brute(rows):
    ids = [i for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    x = np.array([v for i, v in rows if i in set(ids)], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.array(ids)
    for _ in ids:
        lower = np.minimum(label, np.where(near, label[None, :], label.max()).min(1))
        if (lower == label).all():
            break
        label = lower
    found = {i: (0, i, True) for i, _ in rows}
    return found | {i: (int(n.sum()), int(c), bool(i == c)) for i, n, c in zip(ids, near, label)}


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_neighbours, "BLOCK", 60)
    rng = np.random.default_rng(4)
    centres, rows = rng.normal(size=(700, 16)), []
    for centre, size in zip(centres, [200, 30, 5, *[2] * 60, *[1] * 637]):
        rows += [centre + rng.normal(size=16) * rng.choice([0, 0.02, 0.2]) for _ in range(size)]
    rows = [(int(k), v.tolist()) for k, v in zip(rng.permutation(len(rows)), rows)]
    found = vector_neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    expected = brute(rows)
    assert len(found) == len(rows)
    links = sum(n for n, _, _ in expected.values())
    assert all(r.n_links <= expected[r.vec_id][0] for r in found)
    assert sum(r.n_links for r in found) >= 0.95 * links
    assert sum((r.n_links, r.component_id, r.kept) == expected[r.vec_id] for r in found) >= 0.95 * len(rows)


def test_links_between_tight_groups(spark):
    """Two bunches join although all their members have more than enough closer neighbours."""
    rng = np.random.default_rng(5)
    one, other, far = np.eye(16)[0], np.eye(16)[0] * 0.93 + np.eye(16)[1] * (1 - 0.93**2) ** 0.5, np.eye(16)[2]
    rows = [c + rng.normal(size=16) * 0.002 for c, size in ((one, 14), (other, 14), (far, 400)) for _ in range(size)]
    rows = [(k, v.tolist()) for k, v in enumerate(rows)]
    found = vector_neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == brute(rows)


def test_audit_reports_lost_pairs_beside_a_large_group(spark):
    big = [(a, b) for a in range(60) for b in range(60) if a != b]
    truth = spark.createDataFrame([*big, (100, 101), (101, 100), (102, 103), (103, 102)], "a long, b long")
    groups = spark.createDataFrame([(k, 0) for k in range(60)] + [(100, 100), (101, 100)], "node long, component long")
    assert vector_neighbours._recall(truth, groups) == 0.5


def test_more_hyperplanes_take_more_cuts():
    for bits in (0, 3, 10, 13, 20):
        apart = 1 - (1 - np.arccos(0.9) / np.pi) ** bits
        assert apart ** vector_neighbours._cuts(bits, 0.9, 0.98) <= 0.02 + 1e-9


def test_large_cells_keep_close_vectors_together(spark, monkeypatch):
    monkeypatch.setattr(vector_neighbours, "BLOCK", 50)
    rng = np.random.default_rng(6)
    pairs = np.repeat(rng.normal(size=(300, 16)), 2, axis=0) + rng.normal(size=(600, 16)) * 0.01
    same = np.outer(rng.uniform(1, 2, size=120), np.ones(16))
    points = spark.createDataFrame([(k, bytearray(v.tobytes())) for k, v in enumerate([*pairs, *same])], "vec_id long, point binary")
    cells = points.selectExpr("'0/16' as cut", "0L as cell", "vec_id")
    cell = {r.vec_id: r.cell for r in vector_neighbours._halved(cells, points).collect()}
    assert len(cell) == 720 and max(np.unique(list(cell.values()), return_counts=True)[1]) <= 50
    assert sum(cell[k] == cell[k + 1] for k in range(0, 600, 2)) >= 0.8 * 300


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [1.0, None]), (8, [nan, 1.0]), (9, [inf, 1.0]), (10, [1e300, 0.0]), (11, [0.0, -1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as first", "1 as component")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_neighbours.link_vectors(table).collect()}
    assert found == {k: (3, 1, k == 1) if k in (1, 2, 3, 10) else (0, k, True) for k, _ in rows}
    assert vector_neighbours.link_vectors(table.limit(0)).count() == 0
