"""The benefit job's stages as jobs that leave their files behind.

Each function computes one stage over a folder of input tables, writes the
stage with its exports and logs into new folders of the session's shared
store, and returns the stage as read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.operators.benefits import REPORT_TYPES
from beneflux.plans.benefit import DEFAULT_PERIOD, BenefitInputs, BenefitJob
from beneflux.plans.runner import run_monthly_benefit_job
from beneflux.session import shared_folder
from beneflux.sources.sinks import read_report_by_period, write_semicolon_csv, write_stage_logs
from beneflux.sources.storage import saved


def roster(spark: SparkSession, root: str) -> DataFrame:
    """The unified roster, also exported as semicolon CSV."""
    out = saved(BenefitJob.from_folder(spark, root).roster_table(), "roster")
    write_semicolon_csv(out, shared_folder(spark, "roster-export"))
    return out


def validated_roster(spark: SparkSession, root: str) -> DataFrame:
    """The validated roster, also exported as semicolon CSV, with exclusion and quality counts beside it."""
    job = BenefitJob.from_folder(spark, root)
    saved(job.exclusion_summary(), "exclusion-summary")
    saved(job.quality_profile(), "quality-profile")
    out = saved(job.validated_table(), "validated-roster")
    write_semicolon_csv(out, shared_folder(spark, "validated-roster-export"))
    return out


def eligibility_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every roster row with its exclusion flags; the numbers of removed employees go to a log."""
    flagged = BenefitJob.from_folder(spark, root).flagged
    out = saved(flagged.select("employee_id", "job_title", "status", "excluded_role", "on_leave_status", "abroad", "kept"), "eligibility")
    removed = out.where(~F.col("kept")).select(F.coalesce("employee_id", F.lit("")))
    removed.write.text(shared_folder(spark, "removed-employees"))
    return out


def _stage(job: BenefitJob, table: DataFrame, stage: str) -> DataFrame:
    write_stage_logs(job.audit().where(F.col("stage") == stage), shared_folder(table.sparkSession, f"{stage}-log"))
    return saved(table, f"{stage}-stage")


def payable_days(spark: SparkSession, root: str) -> DataFrame:
    """Payable days of each validated roster row, with the stage's audit log."""
    job = BenefitJob.from_folder(spark, root)
    return _stage(job, job.payable_days_table(), "days")


def termination_rule(spark: SparkSession, root: str) -> DataFrame:
    """Days after the termination cutoff rule, with the stage's audit log."""
    job = BenefitJob.from_folder(spark, root)
    return _stage(job, job.termination_table(), "termination")


def benefit_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Rates and totals by the pricing cascade, with the stage's audit log."""
    job = BenefitJob.from_folder(spark, root)
    return _stage(job, job.pricing_table(), "pricing")


def monthly_report(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The report of one month from a whole persisted run, read from the folder partitioned by month."""
    run = run_monthly_benefit_job(spark, BenefitInputs.from_folder(spark, root), shared_folder(spark, "benefit-run"), period)
    return read_report_by_period(spark, run.report_path, REPORT_TYPES)
