"""Date and reporting-month parsing for hand-typed spreadsheet text.

Each value is parsed once, in a fixed order of formats, with ``try_*``
functions so a bad cell gives null instead of failing the job under ANSI
mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beneflux.functions.text import ustrip

# Spreadsheet serial day numbers count from this date.
SERIAL_ORIGIN = "1899-12-30"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_date(c: Column | str) -> Column:
    """Parse ISO ('yyyy-MM-dd', optional ' HH:mm:ss'), day-first ('d/M/yyyy') or a serial.

    A whole number of 1 to 6 digits counts days from 1899-12-30.  The first
    form that yields a real calendar date wins; anything else is null.
    """
    t = ustrip(c)
    iso = F.try_to_date(t, "yyyy-MM-dd[ HH:mm:ss]")
    day_first = F.try_to_date(t, "d/M/yyyy")
    serial = F.when(
        t.rlike(r"^[0-9]{1,6}\z"),
        F.date_add(F.lit(SERIAL_ORIGIN).cast("date"), t.cast("int")),
    )
    return F.coalesce(iso, day_first, serial)


def format_report_date(d: Column | str) -> Column:
    """Render a date as dd/MM/yyyy; null gives ''."""
    return F.coalesce(F.date_format(_col(d), "dd/MM/yyyy"), F.lit(""))


def _month_year(month: Column, year: Column) -> Column:
    m = month.cast("int")
    return F.when(
        (m >= 1) & (m <= 12), F.concat(F.lpad(m.cast("string"), 2, "0"), F.lit("/"), year)
    )


def parse_period(c: Column | str) -> Column:
    """Reporting month 'MM/YYYY' from typed text, or null when unreadable.

    Accepts YYYY-MM, YYYY/MM, M/YYYY, M-YYYY, M.YYYY, a date YYYY-MM-DD and a
    date D/M/YYYY; the month must be 1 to 12 and a full date must exist.
    """
    t = ustrip(c)
    year_first = r"^([0-9]{4})[-/]([0-9]{2})\z"
    month_first = r"^([0-9]{1,2})[-/.]([0-9]{4})\z"
    iso_date = F.try_to_date(F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t), "yyyy-MM-dd")
    dm_date = F.try_to_date(F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), t), "d/M/yyyy")
    return F.coalesce(
        F.when(t.rlike(year_first), _month_year(F.regexp_extract(t, year_first, 2), F.regexp_extract(t, year_first, 1))),
        F.when(t.rlike(month_first), _month_year(F.regexp_extract(t, month_first, 1), F.regexp_extract(t, month_first, 2))),
        F.date_format(iso_date, "MM/yyyy"),
        F.date_format(dm_date, "MM/yyyy"),
    )


def normalize_period(c: Column | str, default: str) -> Column:
    """``parse_period`` with an explicit default for anything unreadable."""
    return F.coalesce(parse_period(c), F.lit(default))


def result_file_period(file_name: Column) -> Column:
    """'MM/YYYY' from a name exactly like RESULTADO_VR_MENSAL_MM_YYYY.csv, else null.

    The digits are taken as written, so a month '13' is kept.
    """
    pattern = r"^RESULTADO_VR_MENSAL_([0-9]{2})_([0-9]{4})\.csv\z"
    return F.when(
        file_name.rlike(pattern),
        F.concat(F.regexp_extract(file_name, pattern, 1), F.lit("/"), F.regexp_extract(file_name, pattern, 2)),
    )
