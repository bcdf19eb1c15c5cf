"""Positions in a total order without moving all rows into one task.

``row_number()`` over a window with no partition sends every row to a single
task. :func:`with_position` instead sorts with Spark's range-partitioned sort,
numbers rows inside each sorted partition (``monotonically_increasing_id``
holds the partition index in its upper bits and the row's place in its lower
bits), counts rows per partition (one small row per partition) and adds the
running count of the partitions before. The sorted rows are checkpointed, so
that counting and numbering see the same partitions whatever columns each needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.storage import cut_lineage

_LOW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering rows in ``order``.
    Rows equal in every ordering column get distinct, adjacent positions."""
    tagged = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright("_mid", _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # one row per sorted partition: the running total is computed over a
    # table whose size is the partition count, not the data
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )


def dense_index(df: DataFrame, order: list[Column], name: str = "index") -> DataFrame:
    """0-based positions in ``order``."""
    return with_position(df, order, name).withColumn(name, F.col(name) - 1)


def with_position_within(df: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering the rows of each ``group`` in
    ``order``. A group may be of any size: rows are numbered as a whole first, and
    every group's numbers then start from its first row."""
    numbered = with_position(df, [F.asc_nulls_first(group), *order], "_place")
    firsts = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_place").alias("_first"))
    placed = numbered.join(firsts, F.col(group).eqNullSafe(F.col("_group")))
    return placed.withColumn(name, F.col("_place") - F.col("_first") + 1).drop("_place", "_group", "_first")
