"""Vector links against all cosines."""

import numpy as np
import pytest

from stratus.llm import vectors
from stratus.llm.vectors import similar_vectors


def brute_force(rows, cosine):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(good)
    unit = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    part = np.arange(len(ids))
    while True:
        new = np.array([min([part[i], *part[near[i]]]) for i in range(len(ids))])
        if (new == part).all():
            break
        part = new
    out = {i: (0, i) for i, _ in rows}
    out.update({i: (int(near[k].sum()), ids[part[k]]) for k, i in enumerate(ids)})
    return out


@pytest.mark.parametrize("leaf", [8, 64, 1024])
def test_halving_blocks_loses_no_link(monkeypatch, leaf):
    monkeypatch.setattr(vectors, "LEAF", leaf)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(10, 8))[rng.integers(10, size=300)] + rng.normal(size=(300, 8)) * 0.2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x = x[np.argsort(x[:, 0])]
    near = x @ x.T >= 0.95
    one, p = np.ones(300, int), x[:, :3]
    links, _, _ = vectors.compare_blocks(x, x, one, one, p, p, 0.95, True)
    assert links.tolist() == (near.sum(1) - 1).tolist()
    links_x, links_y, _ = vectors.compare_blocks(x[:170], x[170:], one[:170], one[170:], p[:170], p[170:], 0.95, False)
    assert links_x.tolist() == near[:170, 170:].sum(1).tolist() and links_y.tolist() == near[:170, 170:].sum(0).tolist()


def test_equals_all_cosines(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    rows = [(centres[rng.integers(12)] + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.3, 1.0])).astype(np.float32).tolist() for _ in range(600)]
    rows += [rows[3]] * 40 + [[2 * x for x in rows[5]], None, [], [0.0] * 16, [None] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16]
    rows = list(enumerate(rows, 1))
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, n long")
    found = {r.id: (r.n_links, r.component) for r in similar_vectors(table).collect()}
    assert found == brute_force(rows, 0.95)


def test_odd_tables(spark):
    kind = "vec_id long, embedding array<float>"
    assert similar_vectors(spark.createDataFrame([], kind)).count() == 0
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0]), (None, None), (3, [5.0, 0.1])]
    found = sorted((tuple(r) for r in similar_vectors(spark.createDataFrame(rows, kind)).collect()), key=str)
    assert found == sorted([(1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True), (None, 0, None, False), (3, 2, 1, False)], key=str)
