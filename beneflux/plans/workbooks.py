"""The monthly benefit job from folders of HR workbooks, as people upload them.

Every workbook has its own headers: their spelling, spaces and order differ,
and stray columns occur.  They are resolved workbook by workbook.  The two
lookup sheets are checked before any row is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from beneflux.operators.roster import (
    DAYS_KEY_HEADERS,
    DAYS_VALUE_HEADERS,
    HEADER_ALIASES,
    RATE_KEY_HEADERS,
    RATE_VALUE_HEADERS,
    dimension_places,
    extract_places,
    squash_header,
)
from beneflux.plans.benefit import BenefitInputs
from beneflux.plans.runner import RunResult, run_monthly_benefit_job
from beneflux.sources.files import ingest_workbooks, workbook_headers
from beneflux.sources.storage import saved
from beneflux.sources.tables import schema_of

# Headers of the active sheet's place columns, and of the city calendar.
PLACE_HEADERS = {"UF": "uf", "ESTADO": "state", "Município": "city"}
CALENDAR_HEADERS = {"UF": "uf", "Município": "city", "DIAS UTEIS": "calendar_days", "FERIADOS": "holidays"}


@dataclass(frozen=True)
class WorkbookFolders:
    """Where the workbooks of each sheet lie; the working-days sheet has its headers on its second row."""

    active: str
    vacations: str
    terminations: str
    hires: str
    leave: str
    scope: str
    days: str
    rates: str
    calendar: str | None = None


def rate_places(headers: list[str]) -> dict[str, int]:
    key, value = dimension_places(headers, "rates", RATE_KEY_HEADERS, RATE_VALUE_HEADERS)
    return {"rate_key": key, "rate_text": value}


def days_places(headers: list[str]) -> dict[str, int]:
    key, value = dimension_places(headers, "working days", DAYS_KEY_HEADERS, DAYS_VALUE_HEADERS, True, squash_header)
    return {"union_name": key, "base_days": value}


def staff_places(headers: list[str]) -> dict[str, int]:
    return extract_places(headers, HEADER_ALIASES | PLACE_HEADERS)


def calendar_places(headers: list[str]) -> dict[str, int]:
    return extract_places(headers, CALENDAR_HEADERS)


def read_workbook_inputs(spark: SparkSession, folders: WorkbookFolders) -> tuple[BenefitInputs, DataFrame | None]:
    """All sheets as tables, and the calendar if there is one; ``ValueError`` if a lookup sheet lacks a column."""
    for path, row, places in ((folders.rates, 1, rate_places), (folders.days, 2, days_places)):
        for _, headers in workbook_headers(spark, path, row):
            places(headers)

    def extract(path: str, table: str) -> DataFrame:
        return saved(ingest_workbooks(spark, path, schema_of(table), resolve=staff_places), table)

    inputs = BenefitInputs(
        active=extract(folders.active, "staff_active"),
        vacations=extract(folders.vacations, "staff_vacations"),
        terminations=extract(folders.terminations, "staff_terminations"),
        hires=extract(folders.hires, "staff_hires"),
        leave=extract(folders.leave, "staff_leave"),
        working_days=saved(ingest_workbooks(spark, folders.days, schema_of("union_days"), header_row=2, resolve=days_places), "union_days"),
        scope=extract(folders.scope, "rule_scope"),
        rates=saved(ingest_workbooks(spark, folders.rates, schema_of("union_rates"), resolve=rate_places), "union_rates"),
    )
    if folders.calendar is None:
        return inputs, None
    columns = "uf string, city string, calendar_days int, holidays string"
    return inputs, saved(ingest_workbooks(spark, folders.calendar, columns, resolve=calendar_places), "calendar")


def run_from_workbooks(spark: SparkSession, folders: WorkbookFolders, month: str, out: str) -> RunResult:
    """Run the whole job for the month as typed; returns where the report was written."""
    inputs, calendar = read_workbook_inputs(spark, folders)
    return run_monthly_benefit_job(spark, inputs, out, month, calendar=calendar)
