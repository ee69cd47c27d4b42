"""Eligibility rules and data-quality cleaning of the unified roster.

All rules are null-safe column predicates evaluated in one projection; the
side counts (exclusion summary, quality profile) are single global
aggregations whose partial sums are combined map-side, so they cost one
tiny shuffle regardless of roster size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beneflux.functions.dates import repair_date
from beneflux.functions.text import contains_any

# Sentinel written into missing text fields of the validated roster.
NOT_INFORMED = "NÃO INFORMADO"


@dataclass(frozen=True)
class EligibilityPolicy:
    """Substring terms (lower case) of the three exclusion rules and the vacation range."""

    role_terms: tuple[str, ...] = ("diretor", "estagiário", "estagiario", "aprendiz")
    leave_terms: tuple[str, ...] = ("afast", "licen")
    abroad_terms: tuple[str, ...] = ("exterior",)
    vacation_lo: int = 0
    vacation_hi: int = 60


DEFAULT_POLICY = EligibilityPolicy()


def excluded_role(job_title: Column | str, policy: EligibilityPolicy = DEFAULT_POLICY) -> Column:
    """Director, intern or apprentice title; null is false."""
    return contains_any(job_title, policy.role_terms)


def leave_status(status: Column | str, policy: EligibilityPolicy = DEFAULT_POLICY) -> Column:
    """Status showing a leave of absence or licence; null is false."""
    return contains_any(status, policy.leave_terms)


def abroad(job_title: Column | str, policy: EligibilityPolicy = DEFAULT_POLICY) -> Column:
    """Title marking work abroad; null is false."""
    return contains_any(job_title, policy.abroad_terms)


def flag_eligibility(roster: DataFrame, policy: EligibilityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the three rule flags and ``kept`` (all three false)."""
    return (
        roster.withColumn("excluded_role", excluded_role("job_title", policy))
        .withColumn("on_leave_status", leave_status("status", policy))
        .withColumn("abroad", abroad("job_title", policy))
        .withColumn("kept", ~(F.col("excluded_role") | F.col("on_leave_status") | F.col("abroad")))
    )


def filter_eligible(roster: DataFrame, keep: bool = True, policy: EligibilityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Eligible rows (``keep=True``) or the removed rows (``keep=False``)."""
    flags = excluded_role("job_title", policy) | leave_status("status", policy) | abroad("job_title", policy)
    return roster.where(~flags if keep else flags)


def exclusion_summary(flagged: DataFrame) -> DataFrame:
    """Input rows, hits per rule (they may overlap), removed and kept rows."""
    return flagged.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if("excluded_role").alias("by_role"),
        F.count_if("on_leave_status").alias("by_status"),
        F.count_if("abroad").alias("by_abroad"),
        F.count_if(~F.col("kept")).alias("removed"),
        F.count_if("kept").alias("kept"),
    )


TEXT_COLUMNS = ("employee_id", "job_title", "status", "union_name", "termination_notice", "uf", "state", "city")


def fill_missing(df: DataFrame, text_columns: tuple[str, ...], int_columns: tuple[str, ...]) -> DataFrame:
    """Null text -> 'NÃO INFORMADO', null numbers -> 0; dates and blanks untouched."""
    fills = {c: F.coalesce(F.col(c), F.lit(NOT_INFORMED)) for c in text_columns if c in df.columns}
    fills.update({c: F.coalesce(F.col(c), F.lit(0)) for c in int_columns if c in df.columns})
    return df.withColumns(fills)


def in_range_or_zero(c: Column | str, lo: int = 0, hi: int = 60) -> Column:
    """Keep a value within [lo, hi]; null or out of range becomes 0 (a reset, not a clamp)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.between(lo, hi), col).otherwise(F.lit(0)).cast("int")


def parse_termination(kept: DataFrame) -> DataFrame:
    """Eligible rows with ``termination_date`` parsed to a date."""
    return kept.withColumn("termination_date", repair_date("termination_date"))


def validate_roster(roster: DataFrame, policy: EligibilityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Drop ineligible rows, parse dates, fill missing values, reset implausible vacations.

    Row multiplicity is kept.  Extra columns (such as the employee key) pass
    through untouched.
    """
    kept = parse_termination(filter_eligible(roster, True, policy))
    filled = fill_missing(kept, TEXT_COLUMNS, ("vacation_days",))
    return filled.withColumn(
        "vacation_days", in_range_or_zero("vacation_days", policy.vacation_lo, policy.vacation_hi)
    )


QUALITY_COLUMNS = (
    "employee_id",
    "hire_date",
    "job_title",
    "status",
    "vacation_days",
    "union_name",
    "termination_date",
    "termination_notice",
    "uf",
    "state",
    "city",
)


def quality_profile(parsed: DataFrame, policy: EligibilityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Data-quality counts on eligible rows, after date parsing and before any fill.

    One row per (check_name, column_name): unreadable dates, nulls per
    column, and vacation values a reset will change.  Every pair appears.
    """
    checks: list[tuple[str, str, Column]] = [
        ("invalid_date", "hire_date", F.col("hire_date").isNull()),
        ("invalid_date", "termination_date", F.col("termination_date").isNull()),
    ]
    checks += [("missing", c, F.col(c).isNull()) for c in QUALITY_COLUMNS]
    vac = F.coalesce(F.col("vacation_days"), F.lit(0))
    checks.append(
        ("vacation_reset", "vacation_days", (vac < policy.vacation_lo) | (vac > policy.vacation_hi))
    )
    counts = parsed.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    pairs = F.array(
        *[
            F.struct(F.lit(check).alias("check_name"), F.lit(col).alias("column_name"), F.col(f"c{i}").alias("row_count"))
            for i, (check, col, _) in enumerate(checks)
        ]
    )
    return counts.select(F.inline(pairs))


CALENDAR_KEYS = ("uf", "city")


def join_holiday_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach a city calendar's ``calendar_days`` and ``holidays`` by exact (uf, city).

    A left join: row count is unchanged, unmatched rows get nulls, null keys
    never match.  Skipped (input returned unchanged) when the calendar lacks
    its keys or its working-days column.
    """
    needed = set(CALENDAR_KEYS) | {"calendar_days"}
    if not needed.issubset(calendar.columns) or not set(CALENDAR_KEYS).issubset(df.columns):
        return df
    extra = [c for c in ("calendar_days", "holidays") if c in calendar.columns]
    cal = calendar.select(*CALENDAR_KEYS, *extra)
    cond = (df["uf"] == cal["uf"]) & (df["city"] == cal["city"])
    return df.join(cal, cond, "left").select(df["*"], *[cal[c] for c in extra])
