"""Months share one roster: the same reports as from separate jobs, without joining the HR extracts for each."""

from __future__ import annotations

import os
from collections import Counter

from beneflux.plans.benefit import BenefitInputs, BenefitJob
from beneflux.plans.history import back_pay, jobs_of_months, past_days, past_rates


def test_months_share_the_joined_extracts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for t, job in jobs_of_months(spark, folder, ("03/2025", "05/2025")):
        report = job.report()
        assert not [f for f in report.inputFiles() if "/staff_" in f or "/rule_scope" in f]
        alone = BenefitJob.from_folder(spark, folder, period=job.period)
        if job.period == "03/2025":
            i = alone.inputs
            days, rates = past_days(t, job.period), past_rates(t, job.period)
            alone.inputs = BenefitInputs(i.active, i.vacations, i.terminations, i.hires, i.leave, days, i.scope, rates)
        assert Counter(map(tuple, report.collect())) == Counter(map(tuple, alone.report().collect()))


def test_back_pay_reads_one_roster_for_all_months(spark, data_dir):
    owed = back_pay(spark, os.path.join(data_dir, "sf0.001"))
    rosters = {os.path.dirname(f) for f in owed.inputFiles() if "places" not in f and "past_union" not in f}
    assert len(rosters) == 1
    rows = owed.collect()
    assert rows and all(r.back_pay == r.due - r.paid == r.employer_cost + r.employee_deduction != 0 for r in rows)
