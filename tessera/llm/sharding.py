"""Shards of nearly equal bytes by minimax contiguous partition.

Equal texts share a bucket of the text's hash, so they never part. The load
of each bucket is an ordered atomic group size. A binary search finds the
smallest shard capacity for which filling shards greedily in bucket order
needs no more than the wanted number; the shards are then cut there. There
are at most ``BUCKETS`` loads at any input size, so the search fits in one
row, and all of it is DataFrame functions.

Places within a shard are counted in parallel: each bucket is spread over
``SPREAD`` cells by document, rows are numbered within their cell, and the
counts of the cells before are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.storage import cut_lineage

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
SPREAD = 64
ROW_OVERHEAD = 16
_SEARCH_STEPS = 63


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _needed(loads: Column, capacity: Column) -> Column:
    """Shards that greedy filling up to ``capacity`` needs."""

    def put(state: Column, load: Column) -> Column:
        fits = state.filled + load.bytes <= capacity
        return F.struct(
            F.when(fits, state.shards).otherwise(state.shards + 1).alias("shards"),
            F.when(fits, state.filled + load.bytes).otherwise(load.bytes).alias("filled"),
        )

    return F.aggregate(loads, F.struct(_long(1).alias("shards"), _long(0).alias("filled")), put).shards


def _smallest_capacity(loads: Column, total: Column, largest: Column, shards: int) -> Column:
    """Binary search between the mean shard and one more whole group."""
    mean = F.ceil(total / shards).cast("long")

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state.low + state.high) / 2).cast("long")
        enough = _needed(loads, middle) <= shards
        return F.when(state.low >= state.high, state).otherwise(
            F.struct(
                F.when(enough, state.low).otherwise(middle + 1).alias("low"),
                F.when(enough, middle).otherwise(state.high).alias("high"),
            )
        )

    start = F.struct(F.greatest(mean, largest).alias("low"), (mean + largest).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_SEARCH_STEPS)), start, halve).high


def _earliest_cuts(loads: Column, capacity: Column, total: Column) -> Column:
    """Filling from the end: the fewest bytes that may lie before the last
    cut, the one before it, and so on, if the rest is still to fit."""

    def put(state: Column, load: Column) -> Column:
        fits = state.filled + load.bytes <= capacity
        return F.struct(
            F.when(fits, state.filled + load.bytes).otherwise(load.bytes).alias("filled"),
            (state.before - load.bytes).alias("before"),
            F.when(fits, state.cuts).otherwise(F.concat(state.cuts, F.array(state.before))).alias("cuts"),
        )

    none = F.array().cast("array<bigint>")
    return F.aggregate(F.reverse(loads), F.struct(_long(0).alias("filled"), total.alias("before"), none.alias("cuts")), put).cuts


def _cuts(loads: Column, capacity: Column, earliest: Column, total: Column, shards: int) -> Column:
    """First bucket of every shard but the first. A shard ends at its even
    share of what is left, where the capacity allows it."""

    def put(state: Column, load: Column) -> Column:
        done = F.size(state.cuts)
        left = F.lit(shards) - done
        share = (total - state.before + state.filled) / left
        # the cut after which left - 1 shards remain
        allowed = state.before >= F.coalesce(F.get(earliest, left - 2), _long(0))
        even = (state.filled > 0) & (state.filled + load.bytes / 2 > share) & allowed
        ends = (left > 1) & (even | (state.filled + load.bytes > capacity))
        return F.struct(
            F.when(ends, load.bytes).otherwise(state.filled + load.bytes).alias("filled"),
            (state.before + load.bytes).alias("before"),
            F.when(ends, F.concat(state.cuts, F.array(load.bucket))).otherwise(state.cuts).alias("cuts"),
        )

    none = F.array().cast("array<int>")
    return F.aggregate(loads, F.struct(_long(0).alias("filled"), _long(0).alias("before"), none.alias("cuts")), put).cuts


def cut_points(loads: DataFrame, shards: int) -> list[int]:
    """First buckets of shards 1 and up for ``loads(bucket int, bytes long)``,
    which holds at most ``BUCKETS`` rows."""
    row = loads.agg(
        F.array_sort(F.collect_list(F.struct("bucket", "bytes"))).alias("loads"),
        F.coalesce(F.sum("bytes"), _long(0)).alias("total"),
        F.coalesce(F.max("bytes"), _long(0)).alias("largest"),
    )
    row = row.withColumn("capacity", _smallest_capacity(F.col("loads"), F.col("total"), F.col("largest"), shards))
    row = row.withColumn("earliest", _earliest_cuts(F.col("loads"), F.col("capacity"), F.col("total")))
    cuts = _cuts(F.col("loads"), F.col("capacity"), F.col("earliest"), F.col("total"), shards)
    return row.select(cuts.alias("cuts")).first().cuts


def shard(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of ``text`` plus 16), ``shard`` (0 to
    ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Null texts hold no bytes and stay together like equal texts. Repeated rows
    each get a slot. Other columns stay, but for those named like the new
    ones, which are replaced. With fewer texts than shards some shards are
    empty; an empty table gives no rows.
    """
    sized = docs.withColumns(
        {
            "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD,
            "_bucket": F.shiftrightunsigned(F.xxhash64("text"), 64 - BUCKET_BITS).cast("int"),
            "_cell": F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"),
        }
    )
    cells = cut_lineage(sized.groupBy("_bucket", "_cell").agg(F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_bytes")))
    loads = cells.groupBy(F.col("_bucket").alias("bucket")).agg(F.sum("_bytes").alias("bytes"))
    starts = F.array(*map(F.lit, cut_points(loads, shards))).cast("array<int>")
    before = Window.partitionBy("shard").orderBy("_bucket", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        cells.withColumn("shard", F.size(F.filter(starts, lambda start: start <= F.col("_bucket"))))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(before), _long(0)))
        .select("_bucket", "_cell", "shard", "_before")
    )
    in_cell = F.row_number().over(Window.partitionBy("_bucket", "_cell").orderBy("doc_id"))
    numbered = sized.drop("shard", "slot", "_before").withColumn("_row", in_cell)
    return (
        numbered.join(places, ["_bucket", "_cell"])
        .withColumn("slot", F.col("_before") + F.col("_row") - 1)
        .drop("_bucket", "_cell", "_before", "_row")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard the whole ``documents`` table by bytes into 40 shards."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    summed = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard(summed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
