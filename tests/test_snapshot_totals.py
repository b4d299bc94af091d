"""Snapshots from totals by interval against a plain look at every sale, with orders that span a cutoff."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwise.operators import snapshots as snap
from tillwise.plans import jobs, model
from tillwise.plans.features import SnapshotPlan

START = dt.datetime(2023, 1, 1)
CUTOFFS = [START + dt.timedelta(days=d) for d in (100, 130, 160, 190, 400)]


@pytest.mark.parametrize("bounds", [62, 6])
def test_orders_that_span_a_cutoff_count_once(spark, monkeypatch, bounds):
    monkeypatch.setattr(snap, "MOST_BOUNDS", bounds)  # also with the cutoffs taken in turns
    pick = random.Random(4)
    rows = []
    for order in range(150):
        customer = pick.choice("abc")
        begin = pick.choice([pick.uniform(0, 420), 100, 70, 10, 129.99])
        for _ in range(pick.randint(1, 4)):  # made-up orders whose lines lie up to 40 days apart
            date = START + dt.timedelta(days=begin + pick.choice([0, 0, 0.01, pick.uniform(0, 40)]))
            rows.append((customer, None if order % 20 == 0 else f"o{order}", date.replace(microsecond=0),
                         Decimal(pick.randint(1, 99)), pick.choice(["UK", "France", None])))
    sales = spark.createDataFrame(rows, "customer_id string, transaction_id string, date timestamp_ntz, "
                                        "line_revenue decimal(38,8), region string")
    want = {}
    for cutoff in CUTOFFS:
        for customer in "abc":
            past = [r for r in rows if r[0] == customer and r[2] < cutoff]
            if past:
                last = {d: [r for r in past if r[2] >= cutoff - dt.timedelta(days=d)] for d in (90, 365)}
                orders = [len({r[1] for r in some} - {None}) for some in (past, last[90], last[365])]
                places = [(r[2], r[4]) for r in past if r[4]]
                want[cutoff, customer] = (
                    min(r[2] for r in past), max(r[2] for r in past), orders[0], sum(r[3] for r in past), len(past),
                    sum(r[3] for r in last[90]), sum(r[3] for r in last[365]), *orders[1:], max(places)[1] if places else None)
    found = snap.history_facts(sales, CUTOFFS).collect()
    assert {(r.snapshot_date, r.customer_id): tuple(r)[2:] for r in found} == want and len(found) == len(want)
    buyers = {tuple(r)[:2] for r in snap.future_buyers(sales, CUTOFFS, 30).select("snapshot_date", "customer_id").collect()}
    assert buyers == {(s, c) for s in CUTOFFS for c in "abc"
                      if any(r[0] == c and s <= r[2] < s + dt.timedelta(days=30) for r in rows)}


def test_all_panels_come_from_one_pass(spark, small_dir, monkeypatch):
    passes, build = [], snap.snapshot_features
    monkeypatch.setattr(snap, "snapshot_features", lambda *args: passes.append(args) or build(*args))
    model.model_features(spark, small_dir).collect()
    assert len(passes) == 1


def test_parts_are_the_panels(spark, small_dir):
    plan = SnapshotPlan(jobs.cleaned(spark, small_dir))
    panel, scoring = plan.stored_panels()
    for part, whole in ((panel, plan.training_panel()), (scoring, plan.scoring_frame())):
        assert part.schema.simpleString() == whole.schema.simpleString()
        found, want = (sorted(map(str, df.collect())) for df in (part, whole))
        assert found == want and found


def test_interval_of_a_time(spark):
    bounds = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i) for i in range(9)]
    times = sorted(b + dt.timedelta(seconds=s) for b in bounds for s in (-1, 0, 1))
    rows = spark.createDataFrame([(t,) for t in times] + [(None,)], "t timestamp_ntz")
    for some in (bounds, bounds[:2], bounds[:1], []):
        found = rows.select("t", snap.by_time(F.col("t"), some, [F.lit(i) for i in range(len(some) + 1)]).alias("i")).collect()
        assert all(i == (len(some) if t is None else sum(b <= t for b in some)) for t, i in found)
