"""Near-duplicate vectors against the cosines of all pairs."""

import numpy as np
import pytest

from slicewise.llm import near_vectors


def made_up_rows(width=24):
    """Groups of near copies of several sizes, equal vectors and odd ones."""
    random = np.random.default_rng(3)
    rows = []
    for size, noise in ((150, 0.1), (60, 0.2), (40, 0.3), (2, 0.01)):
        centre = random.standard_normal(width)
        rows += list(centre + noise * random.standard_normal((size, width)) * np.linalg.norm(centre) / np.sqrt(width))
    rows += list(random.standard_normal((300, width)))
    rows = [r.astype(np.float32).tolist() for r in rows]
    rows += [rows[0]] * 5 + [rows[-1]] * 3 + [[2 * x for x in rows[1]], rows[2] + [0.0], [1e-30] * width, [3.0], [1.0]]
    rows += [None, [], [0.0] * width, [None, *rows[0][1:]], [float("nan")] * width, [float("inf"), *rows[0][1:]]]
    order = random.permutation(len(rows))
    return [(int(k), rows[k], "x") for k in order]


def all_pairs(rows):
    width = max(len(v or []) for _, v, _ in rows)
    usable = [(i, v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([np.pad(np.float32(v).astype(float), (0, width - len(v))) for _, v in usable])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.95
    ids = np.array([i for i, _ in usable])
    least = ids.copy()
    while (found := np.where(near, least, len(rows)).min(axis=1)).tolist() != least.tolist():
        least = found
    want = {i: (0, i, True) for i, _, _ in rows}
    return want | {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(axis=1), least)}


@pytest.mark.parametrize("part_rows", [4096, 20])
def test_groups_match_the_cosines_of_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(near_vectors, "PART_ROWS", part_rows)
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 16)
    monkeypatch.setattr(near_vectors, "VISITORS", 50)
    rows = made_up_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell string").repartition(4)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vector_groups(vectors).collect()}
    want = all_pairs(rows)
    assert len(found) == len(want)
    links, found_links = (sum(n for n, *_ in side.values()) for side in (want, found))
    assert links * 0.99 <= found_links <= links
    assert all(found[i][0] <= want[i][0] for i in want)
    assert sum(found[i][1:] == want[i][1:] for i in want) >= 0.99 * len(want)


def test_rows_without_usable_vectors(spark):
    vectors = spark.createDataFrame([(1, None), (2, [0.0]), (2, []), (None, None)], "vec_id long, embedding array<double>")
    found = near_vectors.near_vector_groups(vectors)
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, [(1, 0, 1, True), (2, 0, 2, True), (2, 0, 2, True), (None, 0, None, True)]))
    assert near_vectors.near_vector_groups(vectors.limit(0)).columns == ["vec_id", "n_links", "component_id", "kept"]


def test_estimates_are_unbiased_and_within_their_errors():
    random = np.random.default_rng(1)
    units = random.standard_normal((2000, 64))
    other = 0.95 * units / np.linalg.norm(units, axis=1)[:, None] + np.sqrt(1 - 0.95**2) * random.standard_normal((2000, 64)) / 8
    units, other = (v / np.linalg.norm(v, axis=1)[:, None] for v in (units, other))
    codes, fits = near_vectors.encode(units)
    off = np.diag(near_vectors.estimates(codes, fits, other)) - (units * other).sum(axis=1)
    errors = near_vectors.error(fits, codes.shape[1] * 8, 0.95)
    assert abs(off.mean()) < 0.002 and (np.abs(off) < 4.5 * errors).mean() > 0.999
