"""Near-duplicate embeddings by dual traversal of a cover tree.

The tree's levels are nets with halving radii over unit vectors: every sampled
vector lies within the radius of a centre. All vectors are filed under their
nearest centre of the last level, and each node's covering radius is measured
on what it holds. From the top, pairs of nodes are followed only while their
centres are no farther apart than both covering radii and the distance sought.

Neighbouring nodes share a block of vectors, and a node with more is spread over
several. A vector travels to a block once, however many of its nodes are left to
compare with, and is compared there exactly, so the sample decides the speed alone.
A task holds one block; visitors stream past it.

Every block more is another copy of each vector. So there are only as many as a
task's memory asks for, or the square root of twice the tasks that can run at once,
and a block's visitors are shared out among several tasks that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, spanning_links
from tessera.llm.tables import stored
from tessera.llm.vectors import matrix, most_held, of_each_length, sampled, usable

SAMPLE_ROWS = 20_000
MOST_NODES = 2_048
BLOCK_ROWS = 4_000  # at least, if memory allows
_AT_ONCE = 1_000
_SLACK = 1e-9  # rounding in distances near the bound
_LINK = pa.schema([("vec_id", pa.int64()), ("links", pa.int64()), ("linked", pa.int64())])


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * x @ y.T, 0))


class CoverTree:
    """``levels`` of centres with halving radii; ``parents`` of each level's nodes in the one above."""

    def __init__(self, sample: np.ndarray):
        radius, self.levels, self.parents = 1.0, [sample[:1]], [np.zeros(1, int)]
        while len(self.levels[-1]) < min(MOST_NODES, len(sample)) and radius > 0.05:
            centres = list(range(len(self.levels[-1])))
            points = np.concatenate([self.levels[-1], sample])  # nested: old centres stay
            nearest = _apart(points, self.levels[-1]).min(axis=1)
            while nearest.max() > radius and len(centres) < MOST_NODES:
                centres.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, _apart(points, points[centres[-1:]])[:, 0])
            self.parents.append(_apart(points[centres], self.levels[-1]).argmin(axis=1))
            self.levels.append(points[centres])
            radius /= 2

    def pairs(self, radii: np.ndarray, reach: float) -> np.ndarray:
        """Which last-level nodes may hold vectors within ``reach`` of each other,
        given how far each one's vectors lie from its centre."""
        covering = [radii]
        for level in range(len(self.levels) - 1, 0, -1):
            parent, above = self.parents[level], np.zeros(len(self.levels[level - 1]))
            to_parent = np.sqrt(((self.levels[level] - self.levels[level - 1][parent]) ** 2).sum(axis=1))
            np.maximum.at(above, parent, to_parent + covering[0])
            covering.insert(0, above)
        alive = np.ones((1, 1), bool)
        for level, (centres, own) in enumerate(zip(self.levels, covering)):
            from_above = alive[np.ix_(self.parents[level], self.parents[level])]
            alive = from_above & (_apart(centres, centres) <= own[:, None] + own + reach + _SLACK)
        return alive


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _AT_ONCE):
            yield batch.slice(at, _AT_ONCE)


def _filed(tree: CoverTree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            apart = _apart(_unit(matrix(batch[1])), tree.levels[-1])
            node = apart.argmin(axis=1)
            columns = [*batch.columns, pa.array(node.astype(np.int32)), pa.array(apart.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "node", "apart"])

    return run


class Blocks:
    """Which blocks hold the vectors of each last-level node, and how many tasks hold each block."""

    def __init__(self, tree: CoverTree, rows: np.ndarray, tasks: int):
        total, length = int(rows.sum()), tree.levels[0].shape[1]
        most = min(max(BLOCK_ROWS, -(-total // ceil(sqrt(2 * tasks)))), most_held(length))
        self.order = np.argsort(tree.parents[-1], kind="stable")  # children of one parent adjoin
        group = (np.cumsum(rows[self.order]) - rows[self.order]) // most
        _, self.starts, group = np.unique(group, return_index=True, return_inverse=True)
        self.group = np.empty(len(rows), int)
        self.group[self.order] = group
        self.parts = np.maximum(1, -(-np.bincount(self.group, rows).astype(int) // most))
        self.first = np.cumsum(self.parts) - self.parts
        self.count = int(self.parts.sum())
        self.shares = -(-tasks // self.count) if self.count > 1 else 1

    def home(self, node: np.ndarray, ids: np.ndarray) -> np.ndarray:
        group = self.group[node]
        return self.first[group] + (ids * 2_654_435_761 >> 20) % self.parts[group]

    def holding(self, nodes: np.ndarray) -> np.ndarray:
        """For rows of flags per node, flags per block."""
        return np.repeat(np.logical_or.reduceat(nodes[:, self.order], self.starts, axis=1), self.parts, axis=1)


def _visiting(tree: CoverTree, blocks: Blocks, alive: np.ndarray, radii: np.ndarray, reach: float):
    """Each vector at home and in the blocks that may hold one within reach. Of
    two blocks only one sends to the other, so that each pair meets once. Every share of
    a block holds all its vectors and meets some of the visitors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange(blocks.count)
        for batch in _slices(batches):
            node = batch[3].to_numpy()
            home = blocks.home(node, batch[0].to_numpy())[:, None]
            near = _apart(_unit(matrix(batch[1])), tree.levels[-1]) <= radii + reach + _SLACK
            sends = (every > home) == ((every + home) % 2 == 0)
            at, block = np.nonzero(blocks.holding(near & alive[node]) & sends & (every != home) | (every == home))
            visits = block != home[at, 0]
            times = np.where(visits, 1, blocks.shares)
            share = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at, block, visits = (np.repeat(x, times) for x in (at, block, visits))
            share = np.where(visits, batch[0].to_numpy()[at] * 2_654_435_761 >> 12, share) % blocks.shares
            columns = [*batch.take(pa.array(at)).columns[:3], pa.array((block * blocks.shares + share).astype(np.int32)), pa.array(visits)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "copies", "block", "visits"])

    return run


@dataclass
class _Vectors:
    units: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    links: np.ndarray

    def counted(self) -> pa.RecordBatch:
        linked = np.flatnonzero(self.links)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[linked]), pa.array(self.links[linked]), pa.nulls(len(linked), pa.int64())], schema=_LINK)


def _linked(a: _Vectors, b: _Vectors, least: float) -> Iterator[pa.RecordBatch]:
    """Counts the links between two sets, or within one, and gives as few as connect the same vectors."""
    near = a.units @ b.units.T >= least
    if a is b:
        near = np.triu(near, 1)
    if near.any():
        a.links += near @ b.copies
        b.links += a.copies @ near
        i, j = np.nonzero(near)
        ids = np.concatenate([a.ids, b.ids])
        node, root = spanning_links(i, j + len(a.ids), len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[node]), pa.array(np.zeros(len(node), np.int64)), pa.array(ids[root])], schema=_LINK)


def _compared(least: float, shares: int):
    """Links within each block, found by its first share, and of its visitors with it,
    from rows sorted by block and share, visitors last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in _slices(batches):
            x, (ids, copies, block, visits) = _unit(matrix(batch[1])), (batch[i].to_numpy(zero_copy_only=False) for i in (0, 2, 3, 4))
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(visits.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                if block[start] != current:
                    yield from (vectors.counted() for vectors in held)
                    current, held = block[start], []
                new = _Vectors(x[start:end], ids[start:end], copies[start:end], np.zeros(end - start, np.int64))
                if not visits[start]:
                    held.append(new)
                for vectors in held if visits[start] or current % shares == 0 else ():
                    yield from _linked(vectors, new, least)
                if visits[start]:
                    yield new.counted()
        yield from (vectors.counted() for vectors in held)

    return run


def similar_groups(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """For every row of ``vectors(vec_id, embedding)``: ``vec_id``, ``n_links`` (other
    vectors with a cosine of at least ``least``), ``component_id`` (smallest id
    reachable by links) and ``kept``, whether that is its own.

    Vectors that :func:`usable` leaves out link with nothing, and others with those of
    their own length. Equal vectors are compared once and counted as often as they
    come. Other columns are ignored.
    """
    good = stored(usable(vectors), "vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    none = vectors.sparkSession.createDataFrame([], "vec_id long, n_links long, component_id long")
    of_each = reduce(DataFrame.unionByName, [_linked_vectors(alike, least) for alike in of_each_length(good)] or [none])
    joined = rows.join(of_each, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _linked_vectors(good: DataFrame, least: float) -> DataFrame:
    one = good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    one = stored(one.select("vec_id", "embedding", "copies"), "distinct")
    total = one.count()
    sample = sampled(one, SAMPLE_ROWS, total)
    tree = CoverTree(_unit(sample if len(sample) else matrix(one.limit(1).toArrow()["embedding"])))
    filed = stored(one.mapInArrow(_filed(tree), "vec_id long, embedding array<double>, copies long, node int, apart double"), "nodes")
    radii, rows_of = np.zeros(len(tree.levels[-1])), np.zeros(len(tree.levels[-1]), int)
    for node, apart, n in filed.groupBy("node").agg(F.max("apart"), F.count(F.lit(1))).collect():
        radii[node], rows_of[node] = apart, n
    reach = float(np.sqrt(2 - 2 * least))
    blocks = Blocks(tree, rows_of, one.sparkSession.sparkContext.defaultParallelism)
    visits = filed.mapInArrow(
        _visiting(tree, blocks, tree.pairs(radii, reach), radii, reach),
        "vec_id long, embedding array<double>, copies long, block int, visits boolean",
    )
    in_blocks = visits.repartition("block").sortWithinPartitions("block", "visits")
    found = stored(in_blocks.mapInArrow(_compared(least, blocks.shares), "vec_id long, links long, linked long"), "links")
    groups = connected_components(found.where("linked is not null").select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = one.join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    known = known.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return good.join(known, "embedding").select("vec_id", "n_links", "component_id")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return similar_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
