"""Near-duplicate vectors against comparing all of them."""

from __future__ import annotations

import numpy as np
import pytest

from shelfline.llm.close_vectors import near_vectors


def compared(vectors: dict[int, np.ndarray], threshold: float) -> dict[int, tuple[int, int]]:
    """Number of links and smallest connected id of every vector."""
    ids = sorted(vectors)
    units = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, True)
    label = np.arange(len(ids))
    while (new := np.array([label[row].min() for row in linked])).tolist() != label.tolist():
        label = new
    return {i: (int(linked[k].sum()) - 1, ids[label[k]]) for k, i in enumerate(ids)}


@pytest.mark.parametrize("group_rows", [2048, 40])
def test_links_equal_brute_force(spark, group_rows):
    """Made-up vectors: lone ones, pairs, a tight group, a loose group and a chain, which has no common centre."""
    draw = np.random.default_rng(2)
    lone = draw.standard_normal((700, 16))
    pairs = lone[:60] + 0.05 * draw.standard_normal((60, 16))
    tight = draw.standard_normal(16) + 0.02 * draw.standard_normal((150, 16))
    loose = draw.standard_normal(16) + 0.22 * draw.standard_normal((150, 16))
    turn = np.linspace(0, 3, 100)
    chain = np.zeros((100, 16))
    chain[:, 0], chain[:, 1] = np.cos(turn), np.sin(turn)
    rows = np.concatenate([chain, loose, tight, pairs, lone, 3 * tight[:5], tight[:5]])
    vectors = dict(enumerate(rows[draw.permutation(len(rows))]))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = near_vectors(frame, group_rows=group_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == compared(vectors, 0.95)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [1.0, None]), (6, [inf, 1.0]), (7, [1.0, 0.0]), (8, [2.0, 0.0]), (8, [2.0, 0.0]),
            (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (10, [-0.0, 1.0]), (11, [0.0, 1.0]), (12, [1e30, 0.0])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, node int")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in near_vectors(frame).collect())
    alone = [(i, 0, i) for i in (1, 2, 3, 4, 5, 6, 9)]
    assert found == sorted([(0, 0, None), *alone, (7, 3, 7), (8, 3, 7), (8, 3, 7), (12, 3, 7), (10, 1, 10), (11, 1, 10)])
    assert near_vectors(frame.where("false")).count() == 0
