"""Rule impacts against separate runs under each rule, and split purchases against their SQL."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from beneflux.functions.text import ustrip
from beneflux.operators.benefits import BenefitPolicy
from beneflux.plans.benefit import BenefitJob
from beneflux.plans.impact import rule_impacts
from beneflux.plans.purchases import SPLIT_PURCHASES_SQL, split_purchases
from tests.oracle import compare


def union_totals(job):
    rows = job.report().groupBy(ustrip("union_name").alias("union_name")).agg(F.sum("days").alias("days"), F.sum("total").alias("total"))
    return {r.union_name: (r.days, r.total) for r in rows.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_impacts_equal_separate_runs(spark, data_dir, folder):
    job = BenefitJob.from_folder(spark, os.path.join(data_dir, folder))
    i, before = job.inputs, union_totals(job)
    days = F.when(F.col("vacation_days").between(0, 60), F.col("vacation_days")).otherwise(0)
    runs = {
        "halve_once": BenefitJob(i, policy=BenefitPolicy(halve_once=True)),
        "valid_vacation": BenefitJob(replace(i, vacations=i.vacations.withColumn("vacation_days", days))),
        "all_in_scope": BenefitJob(replace(i, scope=i.scope.limit(0))),
        "whole_word": BenefitJob(i, policy=BenefitPolicy(whole_word_rates=True)),
    }
    found = {(r.rule, r.union_name): r for r in rule_impacts(job).collect()}
    for rule, run in runs.items():
        after = union_totals(run)
        for union, (days_before, total_before) in before.items():
            days_after, total_after = after[union]
            r = found.pop((rule, union), None)
            if r is None:
                assert total_after == total_before, (rule, union)
            else:
                assert (r.days_change, r.total_before, r.total_after) == (days_after - days_before, total_before, total_after)
                assert r.changed_rows >= r.employees >= 0 and r.changed_rows > 0
    assert not found


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_split_purchases_match_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got, want = compare(split_purchases(spark, path), path, SPLIT_PURCHASES_SQL)
    assert got == want and (got or folder == "odd")
