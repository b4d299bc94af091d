"""Traced returns, drivers of revenue and companions on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tillwise.operators import baskets
from tillwise.operators.drivers import revenue_change_drivers
from tillwise.operators.returned import trace_returns


def _lines(spark, rows):
    """(kind, order, customer, product, date, quantity, price)."""
    return spark.createDataFrame(
        [(k, o, c, p, d and dt.datetime.fromisoformat(d), Decimal(q), Decimal(q) * Decimal(str(price)))
         for k, o, c, p, d, q, price in rows],
        "kind string, transaction_id string, customer_id string, product_id string, date timestamp_ntz, "
        "quantity decimal(18,4), line_revenue decimal(38,8)")


def test_returns_take_from_the_latest_purchase(spark):
    lines = _lines(spark, [
        ("sale", "A", "1", "p", "2024-01-01", 5, 2), ("sale", "B", "1", "p", "2024-01-02", 3, 2),
        ("return", "C1", "1", "p", "2024-01-03", -4, 2), ("return", "C2", "1", "p", "2024-01-04", -6, 2),
        ("sale", "D", "1", "p", "2024-01-05", 9, 2),                                                # too late
        ("sale", "A", "2", "p", "2024-01-01", 1, 2), ("return", "C3", "2", "q", "2024-01-03", -1, 2),  # another product
        ("return", "C4", None, "p", "2024-01-03", -1, 2), ("return", "C5", "1", "p", None, -1, 2),
        ("return", "C6", "2", "p", "2024-01-03", 1, 2)])
    rows = sorted(((r.return_id, r.sale_id or "", r.units, r.value) for r in trace_returns(lines).collect()))
    assert rows == [("C1", "A", 1, -2.0), ("C1", "B", 3, -6.0), ("C2", "", 2, -4.0), ("C2", "A", 4, -8.0), ("C3", "", 1, -2.0)]
    assert trace_returns(lines.limit(0)).collect() == []


def test_traced_units_match_a_plain_search(spark):
    pick = random.Random(3)
    rows = []
    for i in range(400):
        back = pick.random() < 0.4
        rows.append(("return" if back else "sale", f"{'C' if back else ''}{i // 2}", str(pick.randint(1, 3)), pick.choice("pq"),
                     f"2024-01-{pick.randint(1, 28):02d}", (-1 if back else 1) * pick.randint(1, 9), 1))
    found = {(r.customer_id, r.product_id, r.return_id, r.sale_id): r.units for r in trace_returns(_lines(spark, rows)).collect()}

    events: dict[tuple, list] = {}
    for kind, order, customer, product, date, quantity, _ in rows:
        event = events.setdefault((customer, product, kind == "return", order), [date, 0])
        event[0], event[1] = min(event[0], date), event[1] + abs(quantity)
    want = {}
    for (c, p, _, order), (date, units) in sorted(((k, v) for k, v in events.items() if k[2]), key=lambda e: (e[1][0], e[0][3])):
        before = sorted(((e[0], k[3]) for k, e in events.items() if k[:3] == (c, p, False) and e[0] <= date and e[1]), reverse=True)
        for _, sale in before:
            taken = min(units, events[c, p, False, sale][1])
            if taken:
                want[c, p, order, sale] = taken
                events[c, p, False, sale][1] -= taken
                units -= taken
        if units:
            want[c, p, order, None] = units
    assert found == want


def test_drivers_add_up_to_the_change(spark):
    lines = _lines(spark, [
        ("sale", "1", "1", "p", "2024-01-01 10:00", 2, 5), ("sale", "2", "1", "q", "2024-01-07", 1, 7),
        ("sale", "3", "1", "p", "2024-01-08", 3, 4), ("sale", "4", None, "r", "2024-01-14 23:59", 1, 9),
        ("sale", "5", "1", "p", "2024-01-28", 1, 1), ("return", "C1", "1", "p", "2024-01-30", -1, 5), ("sale", "6", "1", "p", None, 9, 9)])
    rows = sorted(tuple(r) for r in revenue_change_drivers(lines).collect())
    assert rows == [(dt.date(2024, 1, 14), 21, 17, 9, -7, 5.0, -3.0), (dt.date(2024, 1, 21), 0, 21, 0, -21, 0.0, 0.0),
                    (dt.date(2024, 1, 28), 1, 0, 1, 0, 0.0, 0.0)]
    assert revenue_change_drivers(lines.limit(0)).collect() == []


@pytest.mark.parametrize("block", [256, 3])
def test_companions_of_small_and_large_orders(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "BLOCK", block)
    pick = random.Random(5)
    orders = {f"{i}": {f"{pick.randint(0, 20):02d}" for _ in range(pick.randint(1, 15))} for i in range(40)}
    rows = [("sale", o, None, p, None, 1, 1) for o, held in orders.items() for p in [*held, min(held)]]
    found = baskets.product_companions(_lines(spark, rows + [("return", "C", None, "00", None, -1, 1)]), 3).collect()
    want = {}
    for p in sorted(set.union(*orders.values())):
        others = {}
        for held in orders.values():
            for q in held - {p} if p in held else ():
                others[q] = others.get(q, 0) + 1
        for rank, (q, n) in enumerate(sorted(others.items(), key=lambda o: (-o[1], o[0]))[:3], 1):
            want[p, rank] = (q, n)
    assert {(r.product_id, r.rank): (r.companion_id, r.orders_together) for r in found} == want
