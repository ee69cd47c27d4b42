"""The newest monthly result of each company, published as a workbook."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beneflux.operators.benefits import REPORT_COLUMNS, REPORT_HEADERS, REPORT_TYPES
from beneflux.operators.runs import file_name_of, folder_of, latest_results
from beneflux.sources.files import header_places, ingest_workbooks, with_source_file
from beneflux.sources.sinks import read_semicolon_export
from beneflux.sources.storage import saved
from beneflux.sources.workbooks import write_workbooks


def result_files(spark: SparkSession, root: str) -> DataFrame:
    """All files below a folder as a listing of past runs (run_id, result_path, modified_at); none is opened."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    time = F.col("modificationTime").cast("timestamp_ntz")
    return listing.select(F.xxhash64("path").alias("run_id"), F.col("path").alias("result_path"), time.alias("modified_at"))


def _plain(path: Column) -> Column:
    """A path as Spark lists it, from either form that Spark gives: with coded characters or without."""
    return F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/")


def newest_result_rows(spark: SparkSession, newest: DataFrame) -> DataFrame:
    """The report rows of some result files (folder, result_path, period), with the folder and the month of the file.

    Only these files are opened.
    """
    paths = [r.result_path for r in newest.select("result_path").collect()]  # one for each company
    if not paths:
        return spark.createDataFrame([], f"folder string, result_period string, {REPORT_TYPES}")
    rows = with_source_file(read_semicolon_export(spark, paths, REPORT_TYPES, REPORT_COLUMNS), "_file")
    decoded = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    of_file = newest.select("folder", F.col("period").alias("result_period"), _plain(F.col("result_path")).alias("_path"))
    return rows.join(of_file, _plain(decoded) == F.col("_path")).select("folder", "result_period", *REPORT_COLUMNS)


def publish_latest_results(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the rows of each company's newest result file to the workbook of its month, below ``out``.

    A company is a folder with files below ``root``.  Returns each company's
    ``folder``, its ``workbook`` and the number of its rows; both are null for
    a company that has no result file.
    """
    files = result_files(spark, root)
    newest = saved(latest_results(files).select("folder", "result_path", "period"), "newest-results")
    month = F.concat(F.substring("result_period", 1, 2), F.lit("."), F.substring("result_period", 4, 4))
    prefix = _plain(F.lit(root.rstrip("/") if ":" in root else f"file:{root.rstrip('/')}"))
    below = lambda folder: F.replace(_plain(folder), prefix, F.lit(""))
    name = F.concat(below(F.col("folder")), F.lit("/VR MENSAL "), month, F.lit(".xlsx"))
    rows = newest_result_rows(spark, newest).select(name.alias("workbook"), *REPORT_COLUMNS)
    written = write_workbooks(rows, "workbook", out, REPORT_HEADERS).withColumn("folder", folder_of(F.col("workbook")))
    companies = files.select(below(folder_of(F.col("result_path"))).alias("folder")).distinct()
    return companies.join(written, "folder", "left").select("folder", "workbook", "rows")


def published_results(spark: SparkSession, out: str) -> DataFrame:
    """The rows of all published workbooks, with their folder and the workbook's name; empty cells are empty texts."""

    def places(headers: list[str]) -> dict[str, int]:
        at = header_places(headers)
        return {column: at[header] for column, header in zip(REPORT_COLUMNS, REPORT_HEADERS, strict=True)}

    prefix = out.rstrip("/") if ":" in out else f"file:{out.rstrip('/')}"
    rows = ingest_workbooks(spark, out, f"src_file string, {REPORT_TYPES}", strip_prefix=prefix, resolve=places)
    texts = {f.name: F.coalesce(f.name, F.lit("")) for f in rows.schema.fields if f.dataType.typeName() == "string"}
    path = F.col("src_file")
    return rows.withColumns(texts).select(folder_of(path).alias("folder"), file_name_of(path).alias("workbook"), *REPORT_COLUMNS)
