"""Shared steps of the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


HELD_BYTES = 64 << 20  # of vectors that a task holds while others stream past them


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of vectors that can be compared: not null
    or zero, without null or non-finite components."""
    cast = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return cast.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))


def of_each_length(vectors: DataFrame) -> list[DataFrame]:
    """``vectors`` apart by their number of components, since only equally long ones
    compare. There are as many lengths as models that made the vectors."""
    length = F.size("embedding")
    return [vectors.where(length == n) for (n,) in vectors.select(length).distinct().collect()]


def most_held(length: int) -> int:
    """How many vectors of that length a task may hold."""
    return max(1, HELD_BYTES // (8 * length))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row per vector."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def sampled(vectors: DataFrame, rows: int, total: int) -> np.ndarray:
    """About ``rows`` of ``total`` vectors, taken by hash of their id."""
    share = min(1.0, rows / max(1, total))
    some = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = some.orderBy("vec_id").select("embedding").toArrow()
    return matrix(found["embedding"]) if found.num_rows else np.empty((0, 0))
