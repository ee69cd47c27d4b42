"""The Spark benefit job against the brute-force model, stage by stage."""

from __future__ import annotations

import os

import pytest

from beneflux.plans.benefit import BenefitJob

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def job(spark, folder):
    return BenefitJob.from_folder(spark, folder)


def diff(a, b, n=5):
    return {"only_spark": list((a - b).items())[:n], "only_model": list((b - a).items())[:n]}


def test_report_laws(job):
    rows = job.report().collect()
    assert rows
    for r in rows:
        assert r.days >= 0
        assert r.employer_cost + r.employee_deduction == r.total
    assert len(rows) == job.validated_table().count()
