"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered in a fixed order and the numbers are permuted by a Feistel
network.  The network permutes a power of four; a number that lands outside
the table is sent through again until it falls inside (cycle walking), which
keeps it a permutation of exactly the table's row numbers.  Shard and slot of
any row follow from its number, the row count and the seed alone, and
``row_at`` leads back from a place to the row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beneflux.llm.tables import numbered, saved
from beneflux.llm.words import mix

ROUNDS = 6


def _network(x: np.ndarray, half: int, keys: np.ndarray) -> np.ndarray:
    mask, bits = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = x >> bits, x & mask
    for key in keys:
        left, right = right, left ^ (mix(right + key) & mask)
    return (right << bits) | left  # halves swapped, so that reversed keys undo it


def _walk(x: np.ndarray, rows: int, keys: np.ndarray) -> np.ndarray:
    half = max(1, (max(rows - 1, 1).bit_length() + 1) // 2)
    out = _network(x.astype(np.uint64), half, keys)
    while len(outside := np.flatnonzero(out >= rows)):
        out[outside] = _network(out[outside], half, keys)
    return out.astype(np.int64)


def _keys(seed: int) -> np.ndarray:
    return mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * 1000003 % (1 << 62)))


def position_of(row_number: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """Where each row number from 0 to ``rows - 1`` stands in the shuffled order."""
    return _walk(np.asarray(row_number), rows, _keys(seed))


def row_at(position: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """The row number that stands at each position: the inverse of ``position_of``."""
    return _walk(np.asarray(position), rows, _keys(seed)[::-1])


def shuffle_into_shards(df: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Row counts of shards differ by one at most.  Rows are numbered by ``key``,
    ties by the other columns that can be compared; a null key comes first, and
    rows equal in every column may swap places.  The added columns replace
    columns of the same names.  An empty table stays empty.
    """
    df = saved(df.drop("shard", "slot"), "to-shard")
    rows = df.count()
    ties = [F.xxhash64(F.col(f"`{c}`")) for c in df.columns if c != key and "map<" not in dict(df.dtypes)[c]]
    placed = numbered(df, [F.col(key), *ties], "_row")

    @F.pandas_udf("long")
    def position(number: pd.Series) -> pd.Series:
        return pd.Series(position_of(number.to_numpy(), rows, seed))

    placed = placed.withColumn("_place", position("_row"))
    return placed.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.expr(f"_place div {shards}").alias("slot"),
    )


def document_shards(spark, folder: str) -> DataFrame:
    """All documents shuffled into 40 shards of equal row counts, with text sizes and checksums."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(docs, "doc_id", 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
