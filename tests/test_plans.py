"""Physical plan checks: no Python in the benefit chain, no cartesian products, pushed filters."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from beneflux.plans import hr, invoices
from beneflux.plans.benefit import BenefitJob


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only(spark, data_dir):
    plan = plan_text(hr.monthly_report(spark, os.path.join(data_dir, "sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_pricing_joins_each_row_with_its_place_only(spark, data_dir):
    """Staff rows aren't shuffled for their rates, and no rate or key of the sheet stands in the plan."""
    plan = plan_text(hr.resolved_rates(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("BroadcastHashJoin") == 1 and "hashpartitioning" not in plan
    assert "PARANA" not in plan and "36.0" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_place_of_the_roster_is_priced(spark, data_dir, folder):
    job = BenefitJob.from_folder(spark, os.path.join(data_dir, folder))
    assert job.priced.where("rate IS NULL OR reason IS NULL").count() == 0


def test_day_filter_reaches_scan(spark, data_dir):
    df = invoices.searched_invoices(spark, os.path.join(data_dir, "sf0.01"), day=dt.date(2024, 1, 15), tax_id=None)
    plan = plan_text(df)
    assert "PushedFilters" in plan and "issued_at" in plan.split("PushedFilters")[1].split("]")[0]


def scanned_columns(df) -> set[str]:
    """Columns that the scans of a plan read, whole however many there are."""
    spark, limit = df.sparkSession, "spark.sql.debug.maxToStringFields"
    old = spark.conf.get(limit)
    spark.conf.set(limit, "1000")
    try:
        scans = re.findall(r"FileScan parquet \[([^\]]*)\]", df._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set(limit, old)
    return {c.split("#")[0] for scan in scans for c in scan.split(",")}


@pytest.mark.parametrize(
    "query,columns",
    [
        (invoices.daily_totals, {"access_key", "received_at", "issued_at", "invoice_total"}),
        (invoices.issuer_days, {"access_key", "received_at", "issued_at", "issuer_tax_id", "invoice_total"}),
        (invoices.money_texts, {"access_key", "received_at", "invoice_total"}),
    ],
)
def test_scans_read_only_what_is_needed(spark, data_dir, query, columns):
    assert scanned_columns(query(spark, os.path.join(data_dir, "sf0.01"))) == columns


def test_daily_totals_need_no_sort(spark, data_dir):
    assert "Sort" not in plan_text(invoices.daily_totals(spark, os.path.join(data_dir, "sf0.01")))


def _large_table_plan(spark, df) -> str:
    """The plan Spark picks when no input is small enough to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_report_shuffles_each_input_once(spark, data_dir):
    plan = _large_table_plan(spark, hr.monthly_report(spark, os.path.join(data_dir, "sf0.01")))
    keys = [tuple(k.split("#")[0] for k in ks.split(", ")) for ks in
            re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", plan)]
    # the spine and the one-row-per-key facts are exchanged by key; the sheets,
    # the spine's salts and the facts' salt copies by (key, salt); the working
    # days by union key, and the roster there and back where they are too many to broadcast.
    assert set(keys) == {("_emp_key",), ("_emp_key", "_emp_salt"), ("union_key",), ("_union_key",)}
    sheets_and_facts = [k for k in keys if k == ("_emp_key", "_emp_salt")]
    assert len(sheets_and_facts) == 1 + 4 + 4 + 1
    assert "CartesianProduct" not in plan


def test_reconciliation_join_needs_no_extra_shuffle(spark, data_dir):
    plan = _large_table_plan(spark, invoices.reconciliation(spark, os.path.join(data_dir, "sf0.01")))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(keys) == 3
