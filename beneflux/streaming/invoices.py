"""Structured Streaming ingestion of invoice headers.

Two queries, both with checkpoints:

1. ``start_header_ingest`` appends every header file's rows, once each, to a
   table of arrivals.  ``received_headers`` reads one row per access key from
   it, the one received first, whatever the order or size of the batches.
   No batch reads what earlier ones have written.
2. ``start_daily_totals`` reads that table as a stream and remembers for each
   access key the row received first, many keys to a group.  A new key, or an earlier row of a known
   one, appends changes to its issue day's count and total; the daily totals
   are the sums of all changes.  So a late header lands in its issue day, and a
   re-delivery adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from beneflux.operators.invoices import earliest_headers
from beneflux.sources.tables import schema_of


def header_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Header files under ``path`` as a stream, oldest file first, with the declared schema."""
    return (
        spark.readStream.schema(schema_of("invoices"))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(path)
    )


def received_headers(spark: SparkSession, path: str) -> DataFrame:
    """The header table: for each access key the row with the earliest arrival."""
    return earliest_headers(spark.read.schema(schema_of("invoices")).parquet(path))


def start_header_ingest(
    spark: SparkSession,
    source_path: str,
    out_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending headers to the table of arrivals; returns the running query."""
    writer = (
        header_stream(spark, source_path, files_per_batch)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


CHANGES = "issue_date string, invoices bigint, cents bigint"

# Python is called once for each group of keys and not for each key. A started
# stream keeps its number of groups, since its state is filed under them.
KEY_GROUPS = 1 << 14
KNOWN = "keys array<string>, received array<string>, days array<string>, cents array<bigint>"


def _day_changes(group: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What newly arrived rows change in the daily totals, for one group of access keys."""
    known = {key: row for key, *row in zip(*state.get, strict=True)} if state.exists else {}
    changes: dict[str, list[int]] = {}

    def count(day: str, sign: int, cents: int) -> None:
        if day:
            change = changes.setdefault(day, [0, 0])
            change[0] += sign
            change[1] += sign * cents

    news = False
    for frame in frames:
        for key, *row in zip(*(frame[c].tolist() for c in ("access_key", "received", "issue_date", "cents")), strict=True):
            old = known.get(key)
            if old is None or row[0] < old[0]:
                if old is not None:
                    count(old[1], -1, old[2])
                count(row[1], 1, row[2])
                known[key], news = row, True
    if news:
        state.update((list(known), *map(list, zip(*known.values(), strict=True))))
        yield pd.DataFrame([(day, *change) for day, change in changes.items()], columns=["issue_date", "invoices", "cents"])


def start_daily_totals(
    spark: SparkSession,
    headers_path: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the per-day totals over the table of arrivals."""
    rows = spark.readStream.schema(schema_of("invoices")).parquet(headers_path).select(
        "access_key",
        F.pmod(F.xxhash64("access_key"), F.lit(KEY_GROUPS)).alias("key_group"),
        F.date_format("received_at", "yyyyMMddHHmmssSSSSSS").alias("received"),
        F.coalesce(F.to_date("issued_at").cast("string"), F.lit("")).alias("issue_date"),
        F.coalesce(F.col("invoice_total") * 100, F.lit(0)).cast("bigint").alias("cents"),
    )
    changes = rows.groupBy("key_group").applyInPandasWithState(
        _day_changes, CHANGES, KNOWN, "append", GroupStateTimeout.NoTimeout
    )
    writer = changes.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Invoices and exact total per issue day, as far as ``start_daily_totals`` has come."""
    days = spark.read.schema(CHANGES).parquet(out_path).groupBy(F.col("issue_date").cast("date").alias("issue_date"))
    totals = days.agg(F.sum("invoices").alias("invoices"), (F.sum("cents") / F.lit(100).cast("decimal(3,0)")).cast("decimal(28,2)").alias("total"))
    return totals.where("invoices > 0")
