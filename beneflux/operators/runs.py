"""Past benefit result files: reporting-month labels and the newest result per folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beneflux.functions.dates import normalize_period, parse_period, result_file_period

# Prefix of the monthly result files written by the benefit job.
RESULT_PREFIX = "RESULTADO_VR_MENSAL_"


def folder_of(path: Column) -> Column:
    """Path up to, not including, its last '/' ('' when there is none)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*\z", 1)


def file_name_of(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def period_of_run(path: Column, modified_at: Column) -> tuple[Column, Column]:
    """(period, source): the month in a well-formed result name, else the modification month."""
    from_name = result_file_period(file_name_of(path))
    period = F.coalesce(from_name, F.date_format(modified_at, "MM/yyyy"))
    source = F.when(from_name.isNotNull(), F.lit("name")).otherwise(F.lit("mtime"))
    return period, source


def tag_periods(runs: DataFrame) -> DataFrame:
    """Each listed result file labelled with its reporting month and where it came from."""
    period, source = period_of_run(F.col("result_path"), F.col("modified_at"))
    return runs.select("run_id", "result_path", period.alias("period"), source.alias("source"))


def latest_results(runs: DataFrame) -> DataFrame:
    """Per folder, the newest result file (ties: greater path), with its period.

    ``max_by`` is a partial aggregate, so each partition pre-reduces its
    folders before the shuffle.
    """
    name = file_name_of(F.col("result_path"))
    candidates = runs.where(name.startswith(RESULT_PREFIX) & F.lower(name).endswith(".csv"))
    period, _ = period_of_run(F.col("result_path"), F.col("modified_at"))
    best = candidates.groupBy(folder_of(F.col("result_path")).alias("folder")).agg(
        F.max_by(
            F.struct("run_id", "result_path", "modified_at", period.alias("period")),
            F.struct("modified_at", "result_path"),
        ).alias("r")
    )
    return best.select("folder", "r.run_id", "r.result_path", "r.modified_at", "r.period")


def normalized_periods(runs: DataFrame, default: str) -> DataFrame:
    """The month users typed, as MM/YYYY, with the default for anything unreadable."""
    return runs.select(
        "run_id",
        "period_text",
        normalize_period("period_text", default).alias("period"),
        parse_period("period_text").isNotNull().alias("valid"),
    )
