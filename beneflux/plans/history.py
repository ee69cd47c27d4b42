"""Benefit costs over several reporting months, with the lookup sheets that held in each.

The roster and what is known of each employee don't depend on the month, so
they are joined once and kept.  Each month then only looks up its own working
days and rates, which are small tables.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beneflux.operators import benefits as B
from beneflux.operators.benefits import REPORT_TYPES
from beneflux.operators.eligibility import NOT_INFORMED
from beneflux.plans.benefit import DEFAULT_PERIOD, BenefitInputs, BenefitJob, benefit_cost_summary, staff_places
from beneflux.session import shared_folder
from beneflux.sources.sinks import read_report_by_period, write_report_by_period
from beneflux.sources.storage import saved
from beneflux.sources.tables import Tables

PAST_PERIODS = ("12/2024", "01/2025", "02/2025", "03/2025", "04/2025")

RERUN_PERIOD = "03/2025"  # written once more after the others, as after a late correction; it supersedes only itself


def month_days(period: str) -> tuple[dt.date, dt.date]:
    """First and last day of a month 'MM/YYYY'."""
    month, year = int(period[:2]), int(period[3:])
    return dt.date(year, month, 1), dt.date(year, month, calendar.monthrange(year, month)[1])


def past_days(t: Tables, period: str) -> DataFrame:
    """The working-days sheet of a past month."""
    return t.past_union_days.where(F.col("period") == period).drop("period")


def past_rates(t: Tables, period: str, entered_by: dt.date | None = None) -> DataFrame:
    """The rates in force on the first day of a month, later ones last; perhaps only those typed in by some day."""
    rates = t.past_union_rates.where(F.col("valid_from") <= F.lit(month_days(period)[0]))
    if entered_by is not None:
        rates = rates.where(F.col("entered_on") <= F.lit(entered_by))
    place = F.struct(F.unix_date("valid_from").alias("day"), "src_row")
    return rates.select("rate_key", "rate_text", place.alias("src_row"))


def jobs_of_months(spark: SparkSession, root: str, periods: tuple[str, ...] = PAST_PERIODS) -> Iterator[tuple[Tables, BenefitJob]]:
    """A job for each month, past or present, all over the same roster with its absences and terminations."""
    t, now = Tables(spark, root), BenefitJob.from_folder(spark, root)
    i = now.inputs
    absent = B.with_absences(now.validated, i.vacations, i.leave, now.hot)
    roster = saved(B.with_termination_facts(absent, i.terminations, i.scope, now.hot), "roster-facts")
    places = saved(staff_places(i.active), "staff-places")
    for period in periods:
        days, rates = (i.working_days, i.rates) if period == now.period else (past_days(t, period), past_rates(t, period))
        job = BenefitJob(BenefitInputs(i.active, i.vacations, i.terminations, i.hires, i.leave, days, i.scope, rates), period=period)
        job.after_rule = B.with_days_by_rule(B.with_days_to_pay(B.with_base_days(roster, days), job.policy), job.policy)
        job.places = places
        yield t, job


def cost_trend(report: DataFrame) -> DataFrame:
    """Cost per month and union, with the change of its total since the calendar month before."""
    month = F.substring("period", 4, 4).cast("int") * 12 + F.substring("period", 1, 2).cast("int")
    by_union = Window.partitionBy("union_name").orderBy("_month")
    costs = benefit_cost_summary(report).drop("row_count").withColumn("_month", month)
    before = F.when(F.lag("_month").over(by_union) == F.col("_month") - 1, F.lag("total").over(by_union))
    return costs.withColumn("total_change", (F.col("total") - before).cast("decimal(28,2)")).drop("_month")


def monthly_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    """Write the reports of all past months and the present one, and follow the cost of each union through them."""
    folder = shared_folder(spark, "reports")
    jobs = {job.period: job for _, job in jobs_of_months(spark, root, (*PAST_PERIODS, DEFAULT_PERIOD))}
    for period in (*jobs, RERUN_PERIOD):
        write_report_by_period(jobs[period].report(), folder, period=period)
    return cost_trend(read_report_by_period(spark, folder, REPORT_TYPES))


def back_pay(spark: SparkSession, root: str) -> DataFrame:
    """What employees are owed (or were overpaid) for past months because rates were typed in after the month.

    A row per month and employee whose total differs between the rates now
    known and those known on the month's last day.
    """
    money = ("total", "employer_cost", "employee_deduction")
    reports = []
    for t, due in jobs_of_months(spark, root):
        i = due.inputs
        known = past_rates(t, due.period, month_days(due.period)[1])
        paid = BenefitJob(BenefitInputs(i.active, i.vacations, i.terminations, i.hires, i.leave, i.working_days, i.scope, known), period=due.period)
        paid.after_rule, paid.places = due.after_rule, due.places
        for sign, job in ((1, due), (-1, paid)):
            reports.append(job.report().select("period", "employee_id", F.lit(sign).alias("sign"), *money))
    union = reports[0]
    for report in reports[1:]:
        union = union.unionByName(report)

    def difference(column: str) -> F.Column:
        return F.sum(F.col(column) * F.col("sign")).cast("decimal(28,2)")

    sums = union.where(F.col("employee_id") != NOT_INFORMED).groupBy("period", "employee_id").agg(
        F.coalesce(F.sum(F.when(F.col("sign") < 0, F.col("total"))), F.lit(0)).cast("decimal(28,2)").alias("paid"),
        F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col("total"))), F.lit(0)).cast("decimal(28,2)").alias("due"),
        difference("total").alias("back_pay"),
        difference("employer_cost").alias("employer_cost"),
        difference("employee_deduction").alias("employee_deduction"),
    )
    return sums.where(F.col("back_pay") != 0)
