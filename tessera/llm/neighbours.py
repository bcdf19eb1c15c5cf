"""Approximate nearest neighbours by 2-stable projections and a kd-tree.

Projected on ``AXES`` Gaussian directions, the squared distance of two vectors
over their true one follows a chi-square law. Vectors are therefore visited by
projected distance, verified on the original vectors, and the search stops when
a nearer neighbour would, with probability ``CERTAINTY``, have been projected
closer than those still to come.

A kd-tree over the projections, fitted on a bounded sample, divides all vectors
among leaves. A query first searches its own leaf; the distance reached there
says by the same law which other leaves it has to visit. A task holds one leaf, or a
part of a large one, and the queries that visit it stream past in small batches. The
largest inner product becomes the smallest distance by one more component, which
brings all vectors to one length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.llm.vectors import matrix, most_held, of_each_length, sampled, usable

AXES = 8
CERTAINTY = 0.98
SAMPLE_ROWS = 40_000
LEAF_ROWS = 8_000
MOST_LEAVES = 4_096
_SEED = 7
_STEP = 1_024
_AT_ONCE = 1_000
_FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(p: float, axes: int) -> float:
    """By Wilson and Hilferty's cube-root normal approximation."""
    spread = 2 / (9 * axes)
    return axes * (1 - spread + NormalDist().inv_cdf(p) * spread**0.5) ** 3


class ProjectionTree:
    """Boxes of a kd-tree over projected points, split at medians of a sample."""

    def __init__(self, sample: np.ndarray, longest: float, leaves: int):
        self.longest = longest
        self.directions = np.random.default_rng(_SEED).standard_normal((sample.shape[1] + 1, AXES))
        points = self.project(sample)
        boxes = [(np.full(AXES, -np.inf), np.full(AXES, np.inf), points)]
        while len(boxes) < leaves:
            low, high, own = boxes.pop(0)
            axis = int(np.argmax(own.std(axis=0))) if len(own) else 0
            cut = float(np.median(own[:, axis])) if len(own) else 0.0
            left = own[:, axis] < cut
            lower, upper = high.copy(), low.copy()
            lower[axis] = upper[axis] = cut
            boxes += [(low, lower, own[left]), (upper, high, own[~left])]
        self.low, self.high = (np.stack([b[i] for b in boxes]) for i in (0, 1))

    def project(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest**2 - (x * x).sum(axis=1), 0))
        return np.column_stack([x, rest]) @ self.directions

    def leaf(self, points: np.ndarray) -> np.ndarray:
        return np.array([int(np.argmax(((p >= self.low) & (p < self.high)).all(axis=1))) for p in points], np.int32)

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to each box."""
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return (outside * outside).sum(axis=1)


def _routed(tree: ProjectionTree, rows: DataFrame, reach: float | None, query: bool) -> DataFrame:
    """Rows with their own leaf or, given the ``reach`` of a known distance, the others to visit."""
    columns = ["vec_id", "embedding", "farthest"]

    def run(batches):
        for batch in batches:
            points = tree.project(matrix(batch[1]), query)
            own = tree.leaf(points)
            if reach is None:
                at = np.arange(len(own))
            else:
                near = [tree.gaps(p) <= f * reach for p, f in zip(points, batch[2].to_numpy())]
                at, own = np.nonzero(np.stack(near) & (np.arange(len(tree.low)) != own[:, None]))
            chosen = [*batch.take(pa.array(at)).columns, pa.array(own.astype(np.int32)), pa.array(np.full(len(at), query))]
            yield pa.RecordBatch.from_arrays(chosen, [*columns, "leaf", "query"])

    return rows.select(columns).mapInArrow(run, "vec_id long, embedding array<double>, farthest double, leaf int, query boolean")


def _searched(tree: ProjectionTree, k: int, reach: float):
    """The ``k`` best of each block for every query that visits it, from rows sorted by block, queries last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, rows = None, [], None
        for batch in (b.slice(at, _AT_ONCE) for b in batches for at in range(0, b.num_rows, _AT_ONCE)):
            x, ids = matrix(batch["embedding"]), batch["vec_id"].to_numpy()
            limits, block, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("farthest", "block", "query"))
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                if block[start] != current:
                    current, held, rows = block[start], [], None
                if not asks[start]:
                    held.append((x[start:end], ids[start:end]))
                    continue
                if rows is None and held:
                    rows, row_ids = (np.concatenate(parts) for parts in zip(*held))
                    held, points = [], tree.project(rows)
                    lengths = (points * points).sum(axis=1)
                if rows is not None:
                    asked = slice(start, end)
                    found = _best(x[asked], tree.project(x[asked], True), ids[asked], limits[asked], rows, row_ids, points, lengths)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    def _best(queries, projected, query_ids, limits, rows, row_ids, points, lengths):
        found = []
        for q, own, q_id, limit in zip(queries, projected, query_ids, limits):
            apart = lengths - 2 * (points @ own) + own @ own
            order = np.flatnonzero(apart <= limit * reach)  # none beyond is ever visited
            order = order[np.argsort(apart[order])]
            best_ids, best = np.empty(0, np.int64), np.empty(0)
            for start in range(0, len(order), _STEP):
                if apart[order[start]] > limit * reach:
                    break
                some = order[start : start + _STEP]
                scores = rows.take(some, axis=0) @ q
                if len(best) == k:
                    better = scores >= best[-1]
                    some, scores = some[better], scores[better]
                best_ids, best = np.append(best_ids, row_ids[some]), np.append(best, scores)
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
                if len(best) == k:
                    limit = min(limit, q @ q + tree.longest**2 - 2 * best[-1])
            found.append((np.full(len(best), q_id), best_ids, best))
        return map(np.concatenate, zip(*found))

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.

    Queries are the rows of ``vectors(vec_id, embedding)`` where ``is_query`` holds.
    Vectors that :func:`usable` leaves out take no part, and a query meets those of its
    own length. Equal vectors score alike, so only the ``k + 1`` smallest ids of them
    can be found, and equal queries are searched once. With fewer vectors all are
    returned. Other columns are ignored.
    """
    good = stored(usable(vectors), "vectors")
    found = [_nearest(alike, is_query, k) for alike in of_each_length(good)]
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found) if found else empty


def _nearest(good: DataFrame, is_query: Column, k: int) -> DataFrame:
    spark = good.sparkSession
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    total, longest, length = good.agg(F.count(F.lit(1)), F.max(F.sqrt(squared)), F.max(F.size("embedding"))).first()
    leaf_rows = min(max(LEAF_ROWS, total // spark.sparkContext.defaultParallelism), most_held(length))
    leaves = min(MOST_LEAVES, 1 << max(0, (total // leaf_rows).bit_length()))
    sample = sampled(good, SAMPLE_ROWS, total)
    tree = ProjectionTree(sample if len(sample) else matrix(good.limit(1).toArrow()["embedding"]), longest, leaves)
    reach = chi_square_quantile(CERTAINTY, AXES)

    copies = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = good.withColumn("_copy", copies).where(F.col("_copy") <= k + 1)
    unlimited = F.lit(float("inf")).alias("farthest")
    rows = stored(_routed(tree, rows.select("*", unlimited), None, False), "leaves")
    asked = good.where(is_query)
    queries = asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))

    # a row per leaf; large ones are held in parts, each of which every visitor meets
    held = rows.groupBy("leaf").count().collect()
    parts = spark.createDataFrame([(leaf, -(-n // most_held(length))) for leaf, n in held], "leaf int, parts int")
    part = F.pmod(F.xxhash64("vec_id"), "parts").cast("int")
    rows = rows.join(F.broadcast(parts), "leaf").withColumn("part", part)

    def search(visits: DataFrame) -> DataFrame:
        visits = visits.join(F.broadcast(parts), "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        met = rows.unionByName(visits).withColumn("block", F.col("leaf").cast("long") * (1 << 32) + F.col("part"))
        met = met.select("vec_id", "embedding", "farthest", "block", "query").repartition("block").sortWithinPartitions("block", "query")
        return stored(met.mapInArrow(_searched(tree, k + 1, reach), _FOUND), "found")

    own = search(_routed(tree, queries.select("*", unlimited), None, True))
    worst = F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k))
    reached = own.groupBy("query_id").agg(worst.alias("worst"))
    farthest = F.coalesce(squared + longest**2 - 2 * F.col("worst"), F.lit(float("inf")))
    joined = queries.join(reached, queries.vec_id == reached.query_id, "left").select("vec_id", "embedding", farthest.alias("farthest"))
    others = search(_routed(tree, joined, reach, True))

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = own.unionByName(others).withColumn("_place", place).where(F.col("_place") <= k + 1)
    best = best.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("_place", "vec_id", "score"))).alias("best"))
    by_vector = best.join(queries, best.query_id == queries.vec_id).select("embedding", "best")
    answers = asked.join(by_vector, "embedding").select(F.col("vec_id").alias("query_id"), "best")
    others_only = F.slice(F.filter("best", lambda x: x.vec_id != F.col("query_id")), 1, k)
    answers = answers.select("query_id", F.posexplode(others_only).alias("_at", "x"))
    return answers.select("query_id", (F.col("_at") + 1).alias("rank"), "x.vec_id", "x.score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest to every twentieth row of the whole ``embeddings`` table."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
