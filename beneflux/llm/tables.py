"""Tables kept between the steps of an operator, and numbering of their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beneflux.session import shared_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new folder that all machines share, and read it from there.

    Later steps then neither compute it again nor depend on the executors that
    made it.
    """
    folder = shared_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame, order: list[Column], column: str = "row_number") -> DataFrame:
    """Number all rows from 0 without gaps in the given order.

    Rows are sorted over many partitions; only the row count of each partition
    reaches the driver.  Rows that tie in every order column get their numbers
    in any order.
    """
    at = "_position"
    rows = saved(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(at, F.monotonically_increasing_id()),
        "numbered",
    )
    part = F.shiftrightunsigned(at, 33)
    before, offsets = 0, {}
    for p, n in sorted(map(tuple, rows.groupBy(part.alias("p")).count().collect())):
        offsets[p], before = before, before + n
    first = [offsets.get(p, 0) for p in range(max(offsets, default=0) + 1)]
    start = F.element_at(F.lit(first).cast("array<bigint>"), (part + 1).cast("int"))
    return rows.withColumn(column, start + F.col(at).bitwiseAND((1 << 33) - 1)).drop(at)
