"""Vectors of a table as fixed-width numbers, and which of them can be compared."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array, kind: str = "<f8") -> np.ndarray:
    """Vectors of equal length, packed as bytes, as rows of doubles."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1).astype(np.float64)


def comparable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (key, size, vector) whose vector is neither null nor zero and has finite components only.

    The vector comes as the bytes of its doubles, or of its floats if it holds
    floats; ``size`` is its number of components.
    """
    kind = vectors.schema[vector].dataType.elementType.typeName()
    dtype, field = np.dtype("<f4" if kind == "float" else "<f8"), vectors.schema[key]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, packed = [], []
            for i, v in enumerate(batch.column(1)):
                if v.is_valid and v.values.null_count == 0 and len(v.values):
                    x = v.values.to_numpy(zero_copy_only=False).astype(dtype)
                    if np.isfinite(x).all() and x.any():
                        rows.append(i)
                        packed.append(x.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([len(x) // dtype.itemsize for x in packed], pa.int32()), pa.array(packed, pa.binary())],
                names=["key", "size", "vector"],
            )

    schema = f"key {field.dataType.simpleString()}, size int, vector binary"
    found = vectors.select(F.col(f"`{key}`"), F.col(f"`{vector}`")).mapInArrow(pack, schema)
    return found.where(F.col("key").isNotNull())


def stored_kind(vectors: DataFrame, vector: str) -> str:
    """The number format of the packed vectors of ``comparable``."""
    return "<f4" if vectors.schema[vector].dataType.elementType.typeName() == "float" else "<f8"
