from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import near_vectors
from tillroll.llm.near_vectors import band_plan, mark_near_vectors, near_embeddings, rotations, upper_bounds

SCHEMA = "vec_id long, embedding array<double>, label int, node string"


def by_hand(rows, cosine=0.98):
    data = np.array([v for _, v, _, _ in rows])
    data /= np.linalg.norm(data, axis=1)[:, None]
    labels, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    linked = (data @ data.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    root = ids.copy()
    while True:
        new = np.minimum(root, np.where(linked, root, root.max()).min(1))
        if (new == root).all():
            return {int(i): (int(n), int(r), i == r) for i, n, r in zip(ids, linked.sum(1), root, strict=True)}
        root = new


def clustered(seed, noise):
    rng = np.random.default_rng(seed)
    rows = [rng.standard_normal(32) for _ in range(600)]
    for size in (2, 3, 5, 40, 300):
        centre = rng.standard_normal(32)
        rows += [(centre + noise * rng.standard_normal(32)) * rng.uniform(0.5, 3) for _ in range(size)]
    order = rng.permutation(len(rows))
    return [(int(i), rows[r].tolist(), int(r % 7 == 0), "x") for i, r in enumerate(order)]


@pytest.mark.parametrize("cell_rows", [1024, 60])
def test_links_equal_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    rows = clustered(3, 0.12)
    rows += [(5000 + i, rows[11][1], rows[11][2], "copy") for i in range(50)]
    odd = [(9000, None, 1, ""), (9001, [0.0] * 32, 1, ""), (9002, [None] * 32, 1, ""), (9003, [float("nan")] * 32, 1, ""), (9004, [float("inf")] * 32, 1, ""), (9005, rows[11][1], None, ""), (9006, [1.0], 1, "")]
    table = spark.createDataFrame([*rows, *odd, rows[4], (None, rows[4][1], 0, "")], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in mark_near_vectors(table).collect()}
    expected = by_hand(rows) | {i: (0, i, True) for i, *_ in odd}
    wrong = {i for i in expected if got[i] != expected[i]}
    assert set(got) == set(expected) and len(wrong) <= 2, [(i, got[i], expected[i]) for i in wrong]
    assert sum(n for n, _, _ in expected.values()) > 1000


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(1)
    a, b = rng.standard_normal((2, 64))
    a, b = a / np.linalg.norm(a), b / np.linalg.norm(b)
    b = 0.9 * a + np.sqrt(1 - 0.81) * (b - a * (a @ b)) / np.linalg.norm(b - a * (a @ b))
    estimates, above = [], 0
    for seed in range(500):
        turn = rotations(64, 1, seed)
        signs = np.where(turn @ a > 0, 1.0, -1.0)
        factor = np.array([np.abs(turn @ a).sum() / 8])
        estimates.append(signs @ (turn @ b) / 8 / factor[0])
        above += upper_bounds(signs[None], factor, (turn @ b)[None])[0, 0] >= 0.9
    assert np.mean(estimates) == pytest.approx(0.9, abs=4 * np.std(estimates) / np.sqrt(500)) and above == 500


def test_more_vectors_get_longer_bands():
    plans = [band_plan(n, 0.98) for n in (10, 10**4, 10**9)]
    assert plans == sorted(plans) and plans[0][0] == 8 and plans[2][0] == 30


def test_small_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mark_near_vectors(empty).count() == 0
    assert [tuple(r) for r in mark_near_vectors(spark.createDataFrame([(4, None, 1, "")], SCHEMA)).collect()] == [(4, 0, 4, True)]


def test_vectors_of_a_folder_have_the_promised_columns(spark, small_dir):
    assert near_embeddings(spark, small_dir).dtypes == [("vec_id", "bigint"), ("n_links", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
