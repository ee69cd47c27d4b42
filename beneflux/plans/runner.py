"""Persisted, restartable run of the monthly benefit job.

Each stage is written once as Parquet under
``<out>/stages/<key>/<name>/attempt-<time>-<id>`` and read back for the next
stage, which cuts the lineage (a lost executor recomputes at most one
stage) and lets a stopped run resume: the newest attempt whose folder holds
a ``_SUCCESS`` marker (written by Spark only after the whole job committed)
is reused instead of recomputed.  The key stands for the month, the policies
and the contents of all input tables, so a run never takes up stages of other
data; once a run has finished, the next one computes everything anew.  Nothing already on disk is deleted or
overwritten; every write goes to a new folder.

Outputs of one invocation under ``<out>/runs/<time>-<id>/``:

* ``checks/exclusion_summary``, ``checks/quality_profile`` and
  ``checks/removed_employees`` (employee numbers, one per line)
* ``exports/roster``, ``exports/validated`` — semicolon CSV with BOM
* ``exports/report`` — the report as semicolon CSV with the Portuguese headers
* ``logs/stage=<name>`` — one text log per stage, one message per line

The report itself goes to the month-partitioned folder ``report_root``
(default ``<out>/report``), where a rerun replaces only its own month.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, fields
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.functions.dates import parse_period
from beneflux.operators import benefits as B
from beneflux.operators.eligibility import (
    DEFAULT_POLICY,
    EligibilityPolicy,
    exclusion_summary,
    filter_eligible,
    flag_eligibility,
    join_holiday_calendar,
    parse_termination,
    quality_profile,
    validate_roster,
)
from beneflux.operators.rates import price_places
from beneflux.operators.roster import EMP_KEY, SALT, UNIFIED_ORDER, build_roster, extract_sides, hot_keys, key_spine
from beneflux.plans.benefit import BenefitInputs
from beneflux.sources.storage import finished_writes, new_label
from beneflux.sources.sinks import write_report_by_period, write_semicolon_csv, write_stage_logs

STAGES = ("roster", "validated", "days", "termination", "pricing")


@dataclass
class StageStore:
    """Writes each stage once and reads it back; committed stages are reused."""

    spark: SparkSession
    root: str
    key: str
    reused: list[str]
    computed: list[str]

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        base = os.path.join(self.root, "stages", self.key, name)
        done = finished_writes(self.spark, f"{base}/attempt-*")
        if done:
            self.reused.append(name)
            path = done[-1]
        else:
            path = os.path.join(base, f"attempt-{new_label()}")
            build().write.mode("errorifexists").parquet(path)
            self.computed.append(name)
        return self.spark.read.parquet(path)


def _contents(table: DataFrame) -> str:
    columns = [F.col(f"`{c}`") for c in sorted(table.columns)]
    total = F.sum(F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)"))
    return f"{sorted(table.columns)}:{tuple(table.agg(F.count(F.lit(1)), total).first())}"


def contents_key(inputs: BenefitInputs, *settings: object) -> str:
    """A name for the contents of all input tables and the given settings.

    Rows are hashed and summed, so neither their order nor their files count.
    """
    parts = [repr(s) for s in settings]
    for f in fields(inputs):
        parts.append(f"{f.name}:{_contents(getattr(inputs, f.name))}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


@dataclass
class RunResult:
    report_path: str
    run_path: str
    reused: list[str]
    computed: list[str]


def run_monthly_benefit_job(
    spark: SparkSession,
    inputs: BenefitInputs,
    out: str,
    period: str = "05/2025",
    eligibility: EligibilityPolicy = DEFAULT_POLICY,
    policy: B.BenefitPolicy = B.DEFAULT_BENEFIT_POLICY,
    report_root: str | None = None,
    calendar: DataFrame | None = None,
) -> RunResult:
    """Run (or resume) the job for one month; returns where the report was written.

    ``period`` may be typed in any form that ``parse_period`` reads, such as
    '05/2025' or '2025-05'; anything else is an error.  With a ``calendar``
    (uf, city, calendar_days, holidays) the validated roster shows each city's.
    """
    typed, period = period, spark.range(1).select(parse_period(F.lit(period))).first()[0]
    if period is None:
        raise ValueError(f"no reporting month in {typed!r}")
    finished = f"{out.rstrip('/')}/finished"
    key = contents_key(inputs, period, eligibility, policy, calendar is None or _contents(calendar))
    key = f"{key}-{len(finished_writes(spark, f'{finished}/{key}-*')):06d}"
    store = StageStore(spark, out, key, [], [])
    run_path = os.path.join(out, "runs", new_label())
    i = inputs

    spine = key_spine(extract_sides(i.active, i.vacations, i.terminations, i.hires))
    hot = hot_keys(spine)
    roster = store.stage(
        "roster", lambda: build_roster(i.active, i.vacations, i.terminations, i.hires, spine=spine, hot=hot)
    )

    def validate() -> DataFrame:
        kept = validate_roster(roster, eligibility)
        return kept if calendar is None else join_holiday_calendar(kept, calendar)

    validated = store.stage("validated", validate)
    exclusion_summary(flag_eligibility(roster, eligibility)).write.parquet(
        os.path.join(run_path, "checks", "exclusion_summary")
    )
    quality_profile(parse_termination(filter_eligible(roster, True, eligibility)), eligibility).write.parquet(
        os.path.join(run_path, "checks", "quality_profile")
    )
    removed = filter_eligible(roster, False, eligibility).select(F.coalesce("employee_id", F.lit("")))
    removed.write.text(os.path.join(run_path, "checks", "removed_employees"))
    write_semicolon_csv(roster.select(*UNIFIED_ORDER), os.path.join(run_path, "exports", "roster"))
    shown = [c for c in (*UNIFIED_ORDER, "calendar_days", "holidays") if c in validated.columns]
    write_semicolon_csv(validated.select(*shown), os.path.join(run_path, "exports", "validated"))

    days = store.stage("days", lambda: B.payable_days(validated, i.working_days, i.vacations, i.leave, policy, hot))
    rule = store.stage("termination", lambda: B.apply_termination_rule(days, i.terminations, i.scope, policy, hot))
    prices = price_places(validated, i.rates, whole_word=policy.whole_word_rates)
    priced = store.stage("pricing", lambda: B.price(rule, prices).withColumn("priced_total", F.col("total")))

    with_rate = B.daily_rate(priced, prices)
    full = B.split_cost(with_rate.withColumn("notes", B.notes(policy.cutoff_day)), policy.employer_share)
    full = full.withColumn("daily_rate_rounded", F.col("daily_rate")).withColumn("total_rounded", F.col("total"))

    report = B.report_rows(with_rate, period, policy).drop(EMP_KEY, SALT)
    report_path = report_root or os.path.join(out, "report")
    write_report_by_period(report, report_path, period=period)
    write_semicolon_csv(report, os.path.join(run_path, "exports", "report"), headers=B.REPORT_HEADERS)
    write_stage_logs(B.audit_trail(full), os.path.join(run_path, "logs"))
    spark.createDataFrame([(run_path,)], "run string").write.parquet(f"{finished}/{key}-{new_label()}")
    return RunResult(report_path, run_path, store.reused, store.computed)
