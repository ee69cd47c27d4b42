"""The monthly meal-voucher benefit job as one lazy Spark plan.

``BenefitJob`` reads the HR extracts and lookup sheets of one folder and
exposes each stage as a DataFrame:

    roster -> validated -> payable days -> termination rule -> pricing
           -> daily rate -> cost split + notes -> report (+ audit trail)

Nothing runs until an action; Catalyst prunes and pipelines the stages.
Only the distinct places of the staff are priced ahead, once per job (see
``operators.rates``).  ``run_monthly_benefit_job`` in ``plans.runner``
persists stages, logs and the report with restart support.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.operators import benefits as B
from beneflux.operators.eligibility import (
    DEFAULT_POLICY,
    EligibilityPolicy,
    TEXT_COLUMNS,
    exclusion_summary,
    fill_missing,
    flag_eligibility,
    filter_eligible,
    parse_termination,
    quality_profile,
    validate_roster,
)
from beneflux.operators.rates import PLACE, price_places
from beneflux.operators.roster import (
    EMP_KEY,
    HOT_KEY_ROWS,
    SALT,
    UNIFIED_ORDER,
    build_roster,
    extract_sides,
    hot_keys,
    key_spine,
)
from beneflux.sources.tables import Tables

DEFAULT_PERIOD = "05/2025"

STAGE_COLUMNS = UNIFIED_ORDER + ("days",)
PRICED_COLUMNS = STAGE_COLUMNS + ("rate", "total", "reason")


@dataclass
class BenefitInputs:
    """The eight input tables of one run."""

    active: DataFrame
    vacations: DataFrame
    terminations: DataFrame
    hires: DataFrame
    leave: DataFrame
    working_days: DataFrame
    scope: DataFrame
    rates: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "BenefitInputs":
        t = Tables(spark, root)
        return cls(
            active=t.staff_active,
            vacations=t.staff_vacations,
            terminations=t.staff_terminations,
            hires=t.staff_hires,
            leave=t.staff_leave,
            working_days=t.union_days,
            scope=t.rule_scope,
            rates=t.union_rates,
        )


def staff_places(active: DataFrame) -> DataFrame:
    """Every place that a validated roster row can have.

    Only the active sheet tells places; people on other sheets alone have none.
    """
    nowhere = active.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(c) for c in PLACE])
    return fill_missing(active.select(*PLACE).distinct().unionByName(nowhere), TEXT_COLUMNS, ())


@dataclass
class BenefitJob:
    """Lazily built stages of the monthly benefit job."""

    inputs: BenefitInputs
    period: str = DEFAULT_PERIOD
    eligibility: EligibilityPolicy = DEFAULT_POLICY
    policy: B.BenefitPolicy = field(default_factory=B.BenefitPolicy)
    hot_key_rows: int = HOT_KEY_ROWS

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **kw) -> "BenefitJob":
        return cls(BenefitInputs.from_folder(spark, root), **kw)

    # -- roster --------------------------------------------------------------
    @functools.cached_property
    def spine(self) -> DataFrame:
        """Every employee key with its salt count (see ``operators.roster``)."""
        i = self.inputs
        return key_spine(extract_sides(i.active, i.vacations, i.terminations, i.hires), self.hot_key_rows)

    @functools.cached_property
    def hot(self) -> DataFrame:
        """Keys split over several salts (size-checked broadcast)."""
        return hot_keys(self.spine)

    @functools.cached_property
    def roster(self) -> DataFrame:
        i = self.inputs
        return build_roster(
            i.active, i.vacations, i.terminations, i.hires, self.hot_key_rows, self.spine, self.hot
        )

    @functools.cached_property
    def flagged(self) -> DataFrame:
        return flag_eligibility(self.roster, self.eligibility)

    @functools.cached_property
    def validated(self) -> DataFrame:
        return validate_roster(self.roster, self.eligibility)

    def exclusion_summary(self) -> DataFrame:
        return exclusion_summary(self.flagged)

    def quality_profile(self) -> DataFrame:
        kept = parse_termination(filter_eligible(self.roster, True, self.eligibility))
        return quality_profile(kept, self.eligibility)

    # -- stages --------------------------------------------------------------
    @functools.cached_property
    def places(self) -> DataFrame:
        return staff_places(self.inputs.active)

    @functools.cached_property
    def prices(self) -> DataFrame:
        """The priced places of all staff."""
        return price_places(self.places, self.inputs.rates, whole_word=self.policy.whole_word_rates)

    @functools.cached_property
    def with_days(self) -> DataFrame:
        i = self.inputs
        return B.payable_days(self.validated, i.working_days, i.vacations, i.leave, self.policy, self.hot)

    @functools.cached_property
    def after_rule(self) -> DataFrame:
        i = self.inputs
        return B.apply_termination_rule(self.with_days, i.terminations, i.scope, self.policy, self.hot)

    @functools.cached_property
    def priced_for_display(self) -> DataFrame:
        return B.price(self.after_rule, self.prices, keep_display=True).withColumn("priced_total", F.col("total"))

    @functools.cached_property
    def priced(self) -> DataFrame:
        return self.priced_for_display.drop("displayed")

    @functools.cached_property
    def with_daily_rate(self) -> DataFrame:
        return B.daily_rate(self.priced_for_display, self.prices)

    @functools.cached_property
    def full(self) -> DataFrame:
        """Every stage's columns on one row per eligible roster row."""
        df = self.with_daily_rate.withColumn("notes", B.notes(self.policy.cutoff_day))
        df = B.split_cost(df, self.policy.employer_share)
        return df.withColumn("daily_rate_rounded", F.col("daily_rate")).withColumn(
            "total_rounded", F.col("total")
        )

    # -- public tables -------------------------------------------------------
    def roster_table(self) -> DataFrame:
        return self.roster.select(*UNIFIED_ORDER)

    def validated_table(self) -> DataFrame:
        return self.validated.select(*UNIFIED_ORDER)

    def payable_days_table(self) -> DataFrame:
        return self.with_days.select(*STAGE_COLUMNS)

    def termination_table(self) -> DataFrame:
        return self.after_rule.select(*STAGE_COLUMNS)

    def pricing_table(self) -> DataFrame:
        return self.priced.select(*PRICED_COLUMNS)

    def daily_rate_table(self) -> DataFrame:
        return self.with_daily_rate.select("employee_id", "union_name", "days", "daily_rate", "total", "method")

    def split_cost_table(self) -> DataFrame:
        return B.split_cost(self.with_daily_rate, self.policy.employer_share).select(
            "employee_id", "daily_rate", "total", "employer_cost", "employee_deduction"
        )

    def notes_table(self) -> DataFrame:
        return self.with_daily_rate.select(
            "employee_id", "days", "method", B.notes(self.policy.cutoff_day).alias("notes")
        )

    def report(self) -> DataFrame:
        return B.report_rows(self.with_daily_rate, self.period, self.policy).drop(EMP_KEY, SALT)

    def audit(self) -> DataFrame:
        return B.audit_trail(self.full)

    def cost_summary(self) -> DataFrame:
        return benefit_cost_summary(self.report())

    def rate_audit(self) -> DataFrame:
        return rate_resolution_audit(self.pricing_table())

    def rate_gaps(self) -> DataFrame:
        return rate_sheet_gaps(self.pricing_table())


def benefit_cost_summary(report: DataFrame) -> DataFrame:
    """Per (period, union_name): rows, distinct employees, and exact sums."""
    return report.groupBy("period", "union_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("employee_id").alias("employees"),
        F.sum("days").cast("bigint").alias("days"),
        F.sum("total").cast("decimal(28,2)").alias("total"),
        F.sum("employer_cost").cast("decimal(28,2)").alias("employer_cost"),
        F.sum("employee_deduction").cast("decimal(28,2)").alias("employee_deduction"),
    )


def rate_resolution_audit(priced: DataFrame) -> DataFrame:
    """Priced rows counted per cascade reason, with its tier, unions, days and totals."""
    return priced.groupBy("reason").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("union_name").alias("unions"),
        F.sum("days").cast("bigint").alias("days"),
        F.sum("total").cast("decimal(28,6)").alias("total"),
    ).select(
        "reason",
        F.split_part(F.col("reason"), F.lit(":"), F.lit(1)).alias("tier"),
        "row_count",
        "unions",
        "days",
        "total",
    )


# Cascade tiers that mean the rate sheet has no entry for the union or its state.
GAP_TIERS = ("match_substring_norm", "no_match")


def rate_sheet_gaps(priced: DataFrame) -> DataFrame:
    """Unions priced only by substring or not at all, with headcount, so the sheet can be completed.

    One row per (union_name, reason) among priced rows whose tier is a
    substring match or no match: rows, distinct employees, payable days and
    the total they were priced at.
    """
    tier = F.split_part(F.col("reason"), F.lit(":"), F.lit(1))
    return (
        priced.where(tier.isin(*GAP_TIERS))
        .groupBy("union_name", "reason")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("employee_id").alias("employees"),
            F.sum("days").cast("bigint").alias("days"),
            F.sum("total").cast("decimal(28,6)").alias("total"),
        )
    )
