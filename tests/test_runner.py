"""Persisted benefit run: outputs, restart from committed stages, month-only overwrite."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from dataclasses import replace

import pytest

from beneflux.plans.benefit import BenefitJob
from beneflux.plans.runner import contents_key, run_monthly_benefit_job
from beneflux.sources import sinks
from beneflux.operators.benefits import REPORT_COLUMNS, BenefitPolicy

REPORT_SCHEMA = (
    "employee_id string, hire_date string, union_name string, period string, days int, "
    "daily_rate decimal(18,2), total decimal(18,2), employer_cost decimal(18,2), "
    "employee_deduction decimal(18,2), notes string"
)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_run_resume_and_rerun(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    job = BenefitJob.from_folder(spark, folder)
    out = os.path.join(workdir, "run")
    report_root = os.path.join(workdir, "reports")

    first = run_monthly_benefit_job(spark, job.inputs, out, "05/2025", report_root=report_root)
    assert first.computed == ["roster", "validated", "days", "termination", "pricing"]
    expected = bag(job.report())
    assert bag(sinks.read_report_by_period(spark, report_root, REPORT_SCHEMA, ["05/2025"])) == expected

    # a stop after the days stage: later stages never committed, earlier ones are reused
    stopped = os.path.join(workdir, "stopped")
    key = os.listdir(os.path.join(out, "stages"))[0]
    for name in ("roster", "validated", "days"):
        shutil.copytree(os.path.join(out, "stages", key, name), os.path.join(stopped, "stages", key, name))
    second = run_monthly_benefit_job(spark, job.inputs, stopped, "2025-05", report_root=report_root)
    assert second.reused == ["roster", "validated", "days"]
    assert second.computed == ["termination", "pricing"]
    assert bag(sinks.read_report_by_period(spark, report_root, REPORT_SCHEMA, ["05/2025"])) == expected

    # another month next to it, then a rerun of May: April stays, May appears once
    run_monthly_benefit_job(spark, job.inputs, os.path.join(workdir, "run-apr"), "04/2025", report_root=report_root)
    run_monthly_benefit_job(spark, job.inputs, out, "05/2025", report_root=report_root)
    everything = sinks.read_report_by_period(spark, report_root, REPORT_SCHEMA)
    assert everything.count() == 2 * sum(expected.values())

    export_dir = os.path.join(first.run_path, "exports", "report")
    export = sinks.read_semicolon_export(spark, export_dir, REPORT_SCHEMA, REPORT_COLUMNS)
    assert bag(export) == expected
    csv_file = next(os.path.join(export_dir, f) for f in sorted(os.listdir(export_dir)) if f.endswith(".csv"))
    with open(csv_file, encoding="utf-8") as fh:
        assert fh.readline().startswith("\ufeffMatricula;Admissão;Sindicato do Colaborador;Competência;Dias;")
    logs = sinks.read_stage_logs(spark, os.path.join(first.run_path, "logs"))
    assert {r.stage for r in logs.select("stage").distinct().collect()} <= {"days", "termination", "pricing", "report"}
    assert logs.count() == job.audit().count()


def test_other_inputs_months_and_policies_compute_anew(spark, data_dir, workdir):
    inputs = BenefitJob.from_folder(spark, os.path.join(data_dir, "sf0.001")).inputs
    fewer = replace(inputs, active=inputs.active.where("src_row % 2 = 0"), hires=inputs.hires.limit(0))
    moved = replace(inputs, active=inputs.active.repartition(5))
    key = contents_key(inputs, "05/2025", BenefitPolicy())
    assert contents_key(moved, "05/2025", BenefitPolicy()) == key
    others = [
        contents_key(fewer, "05/2025", BenefitPolicy()),
        contents_key(inputs, "06/2025", BenefitPolicy()),
        contents_key(inputs, "05/2025", BenefitPolicy(cutoff_day=10)),
    ]
    assert len({key, *others}) == 4

    out = os.path.join(workdir, "run")
    run_monthly_benefit_job(spark, inputs, out)
    again = run_monthly_benefit_job(spark, fewer, out)
    assert again.reused == []
    report = sinks.read_report_by_period(spark, again.report_path, REPORT_SCHEMA)
    assert bag(report) == bag(BenefitJob(fewer).report())

    # no staff at all: the month is replaced by nothing
    nobody = replace(inputs, **{n: getattr(inputs, n).limit(0) for n in ("active", "vacations", "terminations", "hires")})
    run_monthly_benefit_job(spark, nobody, out)
    assert sinks.read_report_by_period(spark, again.report_path, REPORT_SCHEMA).count() == 0


def test_unreadable_month_is_an_error(spark, data_dir, workdir):
    inputs = BenefitJob.from_folder(spark, os.path.join(data_dir, "sf0.001")).inputs
    with pytest.raises(ValueError, match="13/2025"):
        run_monthly_benefit_job(spark, inputs, workdir, "13/2025")
