"""Distributed ranks and running sums against plain Python, over many ranges."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillwise.operators.ranking import global_rank


@pytest.mark.parametrize("ranges", [None, 1, 37])
def test_ranks_and_sums_over_ranges_with_ties_and_nulls(spark, ranges):
    # Most rows share one score, some have none, and one group has no name.
    rows = [("ab"[i % 2] if i % 7 else None, None if i % 11 == 0 else (5 if i % 3 else i % 13), i,
             Decimal(i).scaleb(-8)) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, score int, id int, money decimal(38,8)").repartition(5)
    out = global_rank(df, [("score", False), ("id", True)], partition_by=("g",), sums={"money": "so_far"}, ranges=ranges)
    assert out.columns == ["g", "score", "id", "money", "rank", "so_far"]
    found = {r["id"]: (r["rank"], r["so_far"]) for r in out.collect()}
    expected = {}
    for group in ("a", "b", None):
        total = Decimal(0)
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        for n, r in enumerate(own, 1):
            total += r[3]
            expected[r[2]] = (n, total)
    assert found == expected


def test_no_rows(spark):
    df = spark.createDataFrame([], "id int, v int")
    assert global_rank(df, [("id", True)], sums={"v": "total"}).count() == 0
