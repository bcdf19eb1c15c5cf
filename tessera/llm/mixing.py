"""Mixing of sources to target weights by Poisson replication.

The mean repetition rate of a source is its target number of bytes over the
bytes it has. Every document is repeated as often as the inverse of the Poisson
distribution with that mean gives for a uniform number hashed from the
document and a seed, so a rerun gives the same mixture. The copies are then
shuffled over all partitions and within each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored

_LARGEST_MEAN = 500.0  # larger means are sums of independent parts of at most this


def _uniform(*seeds) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def _distributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cumulative Poisson distribution of one part of each rate, to the last place that counts."""
    for batch in batches:
        parts, places = [], []
        for rate in batch[1].to_pylist():
            parts.append(max(1, int(np.ceil(rate / _LARGEST_MEAN))))
            mean = rate / parts[-1]
            n = np.arange(int(mean + 12 * np.sqrt(mean) + 20))
            logs = n * np.log(max(mean, 1e-300)) - mean - np.append(0, np.cumsum(np.log(n[1:])))
            places.append(np.cumsum(np.exp(logs)))
        yield pa.RecordBatch.from_arrays([batch[0], pa.array(parts, pa.int32()), pa.array(places)], ["_source", "_parts", "_below"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None, power: float, epochs: float) -> DataFrame:
    """``_source`` and ``_rate``. Without ``weights(source, weight)`` a source weighs its bytes to ``power``."""
    sizes = docs.groupBy(F.col("source").alias("_source")).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("_bytes"))
    if weights is None:
        weighed = sizes.withColumn("_weight", F.pow("_bytes", F.lit(power)))
    else:
        given = weights.groupBy(F.col("source").alias("_given")).agg(F.sum("weight").alias("_weight"))
        weighed = sizes.join(given, F.col("_source").eqNullSafe(F.col("_given")))
    total = weighed.agg(F.sum("_weight")).first()[0] or 1.0
    size = (sizes.agg(F.sum("_bytes")).first()[0] or 0) * epochs
    return weighed.select("_source", (F.col("_weight") / float(total) * float(size) / F.col("_bytes")).alias("_rate"))


def mix(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.7, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """``docs(doc_id, text, source)`` repeated to target weights, in random order, with ``copy`` from 0.

    The mixture holds about ``epochs`` times the bytes of ``docs``. A source without
    a weight is left out; a null source is one like any other. Null and empty
    texts count one byte. Repeated rows are repeated alike. All columns stay; one
    named ``copy`` is replaced. No rows give no rows.
    """
    rates = repetition_rates(docs, weights, power, epochs)
    rates = rates.mapInArrow(_distributions, f"_source {docs.schema['source'].dataType.simpleString()}, _parts int, _below array<double>")
    # stored, so that Spark knows how small the rates are and need not shuffle the documents to them
    joined = docs.drop("copy").join(stored(rates, "rates"), F.col("source").eqNullSafe(F.col("_source")))

    def drawn(total: Column, part: Column) -> Column:
        point = _uniform("doc_id", "text", F.lit(seed), part)
        return total + F.size(F.filter("_below", lambda below: below <= point))

    times = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), drawn)
    copies = joined.select(*docs.drop("copy").columns, F.posexplode(F.array_repeat(F.lit(0), times)).alias("copy", "_"))
    shuffled = copies.withColumn("_", F.xxhash64("doc_id", "copy", F.lit(seed + 1)))
    return shuffled.repartition("_").sortWithinPartitions("_").drop("_")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of the whole ``documents`` table with its large sources damped."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
