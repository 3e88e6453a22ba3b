"""Nearest neighbours against comparing every query with every vector."""

import math

import numpy as np
import pytest

from ordergrid.llm import nearest_vectors
from ordergrid.llm.nearest_vectors import HashTables, probing_order

COLUMNS = "vec_id bigint, embedding array<float>, score string"


def brute_force(rows, queries, k):
    good = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    found = {}
    for q in {r[0] for r in queries} & set(good):
        scores = sorted((-(good[q] @ v), i) for i, v in good.items() if i != q)
        found[q] = [(i, -s) for s, i in scores[:k]]
    return found


def search(spark, rows, queries, k):
    found = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(queries, COLUMNS), k).collect()
    lists = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        lists.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(lists[r.query_id])
    return lists


def random_rows(n, dims, seed=1, lengths=(1, 1)):
    random = np.random.default_rng(seed)
    vectors = random.standard_normal((n, dims)) * random.uniform(*lengths, n)[:, None]
    return [(i, [float(x) for x in v], "kept apart") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("lengths", [(1, 1), (0.1, 3)])
def test_most_true_neighbours_are_found(spark, monkeypatch, lengths):
    monkeypatch.setattr(nearest_vectors, "GROUP_VALUES", 10_000)
    rows = random_rows(1500, 24, lengths=lengths)
    true, found = brute_force(rows, rows[::20], 10), search(spark, rows, rows[::20], 10)
    assert found.keys() == true.keys() and all(len(f) == 10 for f in found.values())
    shared = [len({i for i, _ in found[q]} & {i for i, _ in true[q]}) / 10 for q in true]
    assert np.mean(shared) >= 0.9


def test_odd_vectors_ties_and_few_rows(spark):
    odd = [None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0], []]
    rows = [(i, v, "") for i, v in enumerate([[1.0, 0.0], [1.0, 0.0], [0.5, 0.5], [-1.0, 0.0], [1.0, 0.0], *odd])]
    rows += [rows[0], (None, [1.0, 1.0], "")]
    found = search(spark, rows, rows, 20)
    assert found == brute_force([r for r in rows if not r[1] or len(r[1]) == 2], rows, 20)
    assert [i for i, _ in found[0]] == [1, 4, 2, 3]


def test_equal_vectors_in_large_groups_that_are_split(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "GROUP_VALUES", 60)
    rows = [(i, [1.0, 2.0, 3.0], "") for i in range(300)] + [(i, [1.0, 2.0, 3.0 + i / 1e6], "") for i in range(300, 700)]
    assert search(spark, rows, rows[::50], 15) == brute_force(rows, rows[::50], 15)


def test_empty_tables(spark):
    assert search(spark, [], [], 5) == {}
    assert search(spark, [], [(1, [1.0], "")], 5) == {}
    assert search(spark, [(1, [1.0], "")], [], 5) == {}


def test_probes_cross_near_borders_first_and_never_both_of_a_cell():
    order = probing_order(3, 1000)
    assert len(order) == 3**3 == len(np.unique(order, axis=0)) and not order[0].any()
    assert not (order & order[:, ::-1]).any()
    tables = HashTables(5, 3, 1.0)
    unit = np.array([[0.6, 0.8, 0, 0, 0]])
    assert (tables.probes(unit, 4)[0][:, :, 0] == tables.buckets(unit)[0]).all()
