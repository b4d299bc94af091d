"""Largest inner products against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from tillwise.llm.topk import SortedLists, largest_products, product_report


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, query_id int")


def _want(rows: list[tuple[int, np.ndarray]], k: int, every: int) -> list[tuple]:
    found = []
    for query_id, query in {(i, tuple(v.tolist())) for i, v in rows if i % every == 0}:
        scores = sorted((-int(v @ np.array(query)), i) for i, v in rows if i != query_id)[:k]
        found += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(found)


def test_lists_keep_all_of_the_best():
    some = np.random.default_rng(1)
    for n, size, most in [(1, 3, 9), (40, 1, 2), (300, 8, 3), (3000, 16, 100), (3000, 4, 1)]:
        rows = some.integers(-most, most + 1, (n, size))
        lists = SortedLists(rows)
        for query in [*some.integers(-most, most + 1, (10, size)), np.zeros(size, int), rows[0]]:
            at, scores = lists.best(query, 5)
            whole = rows @ query
            assert (scores == whole[at]).all()
            assert set(np.flatnonzero(whole >= np.sort(whole)[-5:][0])) <= set(at.tolist())


def test_reading_stops_early():
    some = np.random.default_rng(2)
    rows = some.integers(-5, 6, (4000, 8))
    rows[:20] += 90
    at, _ = SortedLists(rows).best(np.ones(8, int), 5)
    assert len(at) <= 50


def test_lists_are_not_read_on_when_every_row_was_met():
    class Counted:
        """Lists that count what is read of them."""

        def __init__(self, order):
            self.order, self.read = order, 0

        def __getitem__(self, at):
            part = self.order[at]
            self.read += part.size
            return part

    rows = np.random.default_rng(5).normal(size=(4000, 64))  # no direction stands out, so no bound rules a row out early
    rows = np.floor(256 * rows / np.linalg.norm(rows, axis=1)[:, None]).astype(int)
    lists = SortedLists(rows)
    lists._order = counted = Counted(lists._order)
    at, scores = lists.best(rows[0], 5)
    assert counted.read < rows.size / 2
    assert np.sort(scores)[-5:].tolist() == np.sort(rows @ rows[0])[-5:].tolist()


def test_large_numbers_are_exact():
    rows = np.random.default_rng(6).integers(-2**28, 2**28, (500, 4))
    at, scores = SortedLists(rows).best(rows[3], 5)
    assert (scores == rows[at] @ rows[3]).all()


def test_small_pages_find_the_same(spark):
    some = np.random.default_rng(3)
    rows = [(int(i), some.integers(-9, 10, 6)) for i in range(500)] + [(20, some.integers(-9, 10, 6))]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # many copies, so many ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "id long, vector array<long>")
    for page_rows in (10_000, 60):
        found = largest_products(table, table.where("id % 20 = 0"), 5, page_rows).collect()
        assert sorted(map(tuple, found)) == _want(rows, 5, 20)


def test_odd_vectors(spark):
    some = np.random.default_rng(4)
    rows = [(i, some.normal(size=4).astype(np.float32)) for i in range(120)]
    odd = [(200, None), (250, [1.0, None, 0.0, 0.0]), (300, [float("nan")] * 4), (350, [float("inf"), 0.0, 0.0, 0.0]), (400, []),
           (None, [1.0] * 4)]
    table = _vectors(spark, [(i, v.tolist(), 1) for i, v in rows] + [(i, v, 1) for i, v in odd] + [(450, [0.0] * 4, 1)])
    whole = [(i, np.floor(256 * v.astype(float)).astype(int)) for i, v in rows] + [(450, np.zeros(4, int))]
    assert sorted(map(tuple, product_report(table).collect())) == _want(whole, 5, 50)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_vectors(spark, n):
    rows = [(50 * i, [1.0, float(i)], 1) for i in range(n)]
    assert product_report(_vectors(spark, rows)).count() == n * (n - 1)
