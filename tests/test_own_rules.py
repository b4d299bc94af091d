"""Cleaning with a caller's own rules."""

from __future__ import annotations

import pytest

from tillwise.operators.cleaning import OwnRule, cleaning_audit, tag_rules
from tillwise.plans import jobs, stages
from tillwise.plans.inputs import typed_lines

BIG_SALES = OwnRule("drop_small_sales", "Drop sales under ten pounds", "line_revenue >= 10")
KNOWN_FIRST = OwnRule("drop_guests", "Drop guests", "has_customer_id")


def test_written_sales_pass_all_rules(spark, small_dir, scratch_dir):
    audit = stages.clean_with_own_rules(spark, small_dir, scratch_dir, (BIG_SALES, KNOWN_FIRST), False).orderBy("step").collect()
    assert [r.rule for r in audit[-2:]] == ["drop_small_sales", "drop_guests"]
    assert all(a.rows_after == b.rows_before for a, b in zip(audit, audit[1:]))
    written = spark.read.parquet(f"{scratch_dir}/lines")
    sales = written.where("kind = 'sale'")
    assert sales.count() == audit[-1].rows_after > 0
    assert sales.where("line_revenue < 10 or customer_id is null").isEmpty()
    plain = jobs.cleaned(spark, small_dir).where("kind = 'return'")
    assert written.where("kind = 'return'").count() == plain.count()  # own rules leave returns alone


def test_without_own_rules_it_is_the_plain_audit(spark, small_dir):
    own = stages.clean_with_own_rules(spark, small_dir, extra_rules=(), drop_missing_customer=False)
    assert sorted(own.collect()) == sorted(jobs.cleaning_audit(spark, small_dir).collect())


def test_null_condition_drops_the_sale(spark, small_dir):
    typed = typed_lines(spark, small_dir).limit(50).withColumn("region", jobs.F.lit(None).cast("string"))
    rule = OwnRule("named", "Named regions", "region <> 'Unspecified'")
    assert tag_rules(typed, extra_rules=(rule,)).where("kind = 'sale'").isEmpty()
    assert cleaning_audit(typed, extra_rules=(rule,)).orderBy("step").collect()[-1].rows_after == 0


def test_rule_names_must_differ(spark, small_dir):
    with pytest.raises(ValueError, match="drop_guests"):
        stages.clean_with_own_rules(spark, small_dir, extra_rules=(KNOWN_FIRST, KNOWN_FIRST))
