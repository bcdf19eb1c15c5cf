"""Connected components of a link table, by alternating large and small stars.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node it knows. Rounds are joins and minima over the links, so no
component is ever gathered in one place, and each round's links are
checkpointed in the shared folder."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import cut_lineage


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node reached) that connect nodes 0 to n - 1 as the links (a, b) do."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, label):
            node = np.flatnonzero(label != np.arange(n))
            return node, label[node]
        label = new


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.explode(F.array(F.struct("node", "root"), F.struct(F.col("root").alias("node"), F.col("node").alias("root")))).alias("x"))
    both = both.select("x.node", F.col("x.root").alias("other"))
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    joined = links.join(least, "node").where("root > least")
    return least.select("node", F.col("least").alias("root")).unionByName(joined.select(F.col("root").alias("node"), F.col("least").alias("root"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For ``links(a long, b long)``: every linked ``node`` but the smallest of
    its component, with that smallest one as ``component_id``. Repeated links and
    links of a node to itself change nothing; links with a null are ignored."""
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = cut_lineage(ordered.distinct())
    state = _state(links)
    while state[0]:
        links = cut_lineage(_small_star(_large_star(links)))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select("node", F.col("root").alias("component_id"))
