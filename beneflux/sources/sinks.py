"""Sinks: semicolon CSV exports, the month-partitioned report and per-stage text logs.

All writes go through Spark's committers and into new folders: a failed job
leaves no partial output in force, and a finished one supersedes only the
months present in the written data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beneflux.sources.storage import finished_writes, matching_paths, new_label

BOM = "\ufeff"


def write_semicolon_csv(
    df: DataFrame,
    path: str,
    headers: tuple[str, ...] | None = None,
    bom: bool = True,
    mode: str = "errorifexists",
) -> None:
    """Write ';'-separated UTF-8 CSV with a header row (BOM first) and no index.

    ``headers`` renames the columns for export.  Empty strings and nulls are
    both written as empty fields; surrounding spaces inside values are kept.
    Each output file starts with the byte-order mark because the mark is
    carried by the first header name.
    """
    names = list(headers) if headers is not None else list(df.columns)
    if bom:
        names[0] = BOM + names[0]
    (
        df.toDF(*names)
        .write.mode(mode)
        .option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_semicolon_export(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str,
    columns: tuple[str, ...],
    text_default: str | None = "",
) -> DataFrame:
    """Read back a semicolon export with a declared schema and rename to ``columns``.

    Text fields that were written empty come back as ``text_default``.
    """
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = (
        spark.read.schema(struct)
        .option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .toDF(*columns)
    )
    if text_default is None:
        return df
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(text_default)) for c in text})


PERIOD_KEY = "period_key"


def period_key(period: str | F.Column) -> F.Column:
    """'MM/YYYY' -> 'YYYY-MM', a folder-safe and sortable partition value."""
    p = F.lit(period) if isinstance(period, str) else period
    return F.concat(F.substring(p, 4, 4), F.lit("-"), F.substring(p, 1, 2))


def write_report_by_period(report: DataFrame, path: str, fmt: str = "parquet", period: str | None = None) -> None:
    """Write report rows into a new folder under ``path``, partitioned by month; they supersede those months.

    Readers take each month from the newest folder whose write has finished.
    So a month changes in one step, a write that fails part-way leaves the old
    rows in force, and nothing is deleted: superseded folders stay until
    someone clears them.  With ``period``, that month is superseded even if
    the report has no rows: a row without a period marks it as empty, and
    readers pass over it.
    """
    rows = report.withColumn(PERIOD_KEY, period_key(F.col("period")))
    if period is not None and report.isEmpty():
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in report.schema.fields]
        rows = report.sparkSession.range(1).select(*nulls, F.lit(_key(period)).alias(PERIOD_KEY))
    rows.write.partitionBy(PERIOD_KEY).format(fmt).save(f"{path.rstrip('/')}/run={new_label()}")


def current_months(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds the rows in force of each written month ('YYYY-MM')."""
    finished = set(finished_writes(spark, f"{path.rstrip('/')}/run=*"))
    months = {}
    for folder in matching_paths(spark, f"{path.rstrip('/')}/run=*/{PERIOD_KEY}=*"):  # in the order of the runs
        run, _, month = folder.rpartition(f"/{PERIOD_KEY}=")
        if run in finished:
            months[month] = folder
    return months


def read_report_by_period(
    spark: SparkSession, path: str, schema: T.StructType | str, periods: list[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read the months in force of the written reports, or only ``periods``; no other month's files are opened."""
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    wanted = None if periods is None else {_key(p) for p in periods}
    folders = [folder for month, folder in current_months(spark, path).items() if wanted is None or month in wanted]
    if not folders:
        return spark.createDataFrame([], struct)
    return spark.read.schema(struct).format(fmt).load(folders).where(F.col("period").isNotNull())


def _key(period: str) -> str:
    return f"{period[3:7]}-{period[0:2]}"


def write_stage_logs(audit: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One plain-text log folder per stage (``stage=<name>``), one message per line."""
    audit.select("stage", "message").write.mode(mode).partitionBy("stage").text(path)


def read_stage_logs(spark: SparkSession, path: str) -> DataFrame:
    """(stage, message) lines back from ``write_stage_logs`` output."""
    df = spark.read.schema("value string, stage string").text(path)
    return df.select("stage", F.col("value").alias("message"))
