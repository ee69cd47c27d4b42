"""Streaming invoice queries run to completion over one folder of input tables.

Each call uses fresh output and checkpoint folders under the session's
checkpoint root, drains the available input (``availableNow``) and returns
the resulting table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from beneflux.session import shared_folder
from beneflux.sources.storage import saved
from beneflux.sources.tables import schema_of, table_path
from beneflux.streaming.invoices import read_daily_totals, received_headers, start_daily_totals, start_header_ingest
from beneflux.operators.invoices import HEADER_COLUMNS


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``; file streams accept it where a plain file path is rejected."""
    return path if path.endswith("]") else f"{path[:-1]}[{path[-1]}]"


FILES_PER_BATCH = 64  # enough for the cores of a cluster; one file at a time would keep a single core busy


def ingest_headers(spark: SparkSession, source_path: str, work: str, files_per_batch: int = FILES_PER_BATCH) -> str:
    """Drain the header stream into ``<work>/headers``; returns that path."""
    out = os.path.join(work, "headers")
    q = start_header_ingest(spark, source_path, out, os.path.join(work, "ingest-checkpoint"), files_per_batch)
    q.awaitTermination()
    return out


def deduplicated_header_stream(spark: SparkSession, root: str) -> DataFrame:
    """Headers read as a stream and written to a table once per access key (earliest arrival)."""
    work = shared_folder(spark, "header-stream")
    out = ingest_headers(spark, exact_glob(table_path(root, "invoices")), work)
    return saved(received_headers(spark, out).select(*HEADER_COLUMNS), "headers")


def daily_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-issue-day totals maintained from the deduplicated header stream, written as a table."""
    work = shared_folder(spark, "daily-totals")
    headers = ingest_headers(spark, exact_glob(table_path(root, "invoices")), work)
    out = os.path.join(work, "daily_totals")
    q = start_daily_totals(spark, headers, out, os.path.join(work, "totals-checkpoint"))
    q.awaitTermination()
    return saved(read_daily_totals(spark, out), "daily-totals")
