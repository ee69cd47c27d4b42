"""What disputed benefit rules cost: the monthly total of each union if one rule is applied differently."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.functions.money import RATE_TYPE, round_cents
from beneflux.functions.text import ustrip
from beneflux.operators.benefits import days_by_rule, days_to_pay, join_facts, vacation_sums
from beneflux.operators.rates import price_places, with_prices
from beneflux.operators.roster import EMP_KEY
from beneflux.plans.benefit import BenefitJob, staff_places


def rule_impacts(job: BenefitJob) -> DataFrame:
    """Each rule and union where any row's total changes, with days and totals before and after.

    ``halve_once``: a late notified termination doesn't halve days that the
    termination date has halved already.  ``valid_vacation``: vacation days
    out of the plausible range count as 0.  ``all_in_scope``: the termination
    rule applies to everyone.  ``whole_word``: rate keys match only whole words
    of a union's name.  All variants are worked out on the same row, so the
    roster is built and joined once.
    """
    i, policy = job.inputs, job.policy
    lo, hi = job.eligibility.vacation_lo, job.eligibility.vacation_hi
    valid = vacation_sums(i.vacations.where(F.col("vacation_days").between(lo, hi))).select(EMP_KEY, F.col("vacation_sum").alias("valid_vacation"))
    rows = join_facts(job.after_rule, valid, job.hot)
    rows = with_prices(rows, job.prices, "resolved").withColumnRenamed("resolved", "price")
    by_word = price_places(staff_places(i.active), i.rates, whole_word=True)
    rows = with_prices(rows, by_word, "resolved")

    now, paid, in_scope = F.col("days"), F.col("days_before_rule"), F.col("in_scope")
    rate = F.col("price.rate")
    variants = {
        "halve_once": (days_by_rule(paid, in_scope, replace(policy, halve_once=True)), rate),
        "valid_vacation": (days_by_rule(days_to_pay(F.coalesce("valid_vacation", F.lit(0))), in_scope, policy), rate),
        "all_in_scope": (days_by_rule(paid, F.lit(True), policy), rate),
        "whole_word": (now, F.col("resolved.rate")),
    }
    total = lambda rate, days: round_cents((rate * days).cast(RATE_TYPE))

    def variant(rule: str, days: Column, rate: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), (days - now).cast("bigint").alias("more_days"), total(rate, days).alias("after"))

    each = rows.select(
        "employee_id", ustrip("union_name").alias("union_name"), total(rate, now).alias("before"),
        F.inline(F.array(*[variant(rule, *how) for rule, how in variants.items()])),
    )
    changed = F.col("after") != F.col("before")
    sums = each.groupBy("rule", "union_name").agg(
        F.count_if(changed).alias("changed_rows"),
        F.count_distinct(F.when(changed, F.col("employee_id"))).alias("employees"),
        F.sum("more_days").cast("bigint").alias("days_change"),
        F.sum("before").cast("decimal(28,2)").alias("total_before"),
        F.sum("after").cast("decimal(28,2)").alias("total_after"),
    )
    return sums.where("changed_rows > 0")


def benefit_rule_impact(spark: SparkSession, root: str) -> DataFrame:
    """The impact of each disputed rule on the month of a folder's tables."""
    return rule_impacts(BenefitJob.from_folder(spark, root))
