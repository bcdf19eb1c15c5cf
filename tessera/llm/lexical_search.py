"""Ranked lexical search of a set of items in all documents, by dual trees.

Items and documents are vectors over the items' terms: an item holds the weight
of each of its terms, a document how strongly it holds them, and a score is the
sum of their products. Both are arranged in trees whose nodes keep the largest
value of each coordinate below them, so the product of two nodes is a bound on
every score between them. Where it is under the weakest ``k``-th score of the
node's items, the whole batch of pairs is skipped. What is left is scored
exactly, in integers.

Texts are read once: their terms are counted and stored as vectors. Items' first
weakest scores come from a share of these vectors; each task then searches its
own documents and gives its best ``k`` of each item, and the best of these are
the answer. The items are a stated set, taken in blocks of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

ITEM_BYTES = 1 << 18  # text of the items searched at once
FIRST_LOOK = 32  # one document of so many gives the first weakest scores
_LEAF = 16  # documents of a lowest node
_FAN = 8
_CELLS = 1 << 21  # values held by a level of a documents' tree
_SLACK = 1 + 1e-9  # rounding in bounds
# letters and digits of ASCII, in lower case, and all bytes of other characters
_TERMS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_VECTORS = "doc_id long, n long, terms array<int>, times array<long>"


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERMS).split()


def _counted(numbers: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, found = [], [], []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                words = terms(text)
                if words:
                    times = Counter(map(numbers.get, words))
                    times.pop(None, None)
                    ids.append(doc_id)
                    sizes.append(len(words))
                    found.append(times)
            columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())]
            columns += [pa.array([list(x) for x in found], pa.list_(pa.int32())), pa.array([list(x.values()) for x in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return run


@dataclass(frozen=True)
class Scoring:
    """Term weights, and the share of a document's length in its scores."""

    documents: int
    words: int

    def weight(self, holding: int) -> int:
        return floor(1000 * log((2 * self.documents + 2) / (2 * holding + 1)))

    def strengths(self, sizes: list[int], times: np.ndarray, row: np.ndarray) -> np.ndarray:
        damped = np.array([10 + 90 * n * self.documents // self.words for n in sizes], np.int64)
        return 1_000_000_000 * times // (1_000 * times + 8 * damped[row])


def _maxima(row: np.ndarray, term: np.ndarray, value: np.ndarray, nodes: int, width: int) -> list[np.ndarray]:
    """Levels of a tree from its root down to ``nodes`` lowest nodes."""
    lowest = np.zeros((nodes, width))
    np.maximum.at(lowest, (row, term), value)
    levels = [lowest]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), _FAN)))
    return levels


class ItemTree:
    """Items side by side that share their commonest terms."""

    def __init__(self, items: list[list[int]], weights: np.ndarray):
        self.order = sorted(range(len(items)), key=lambda i: sorted((weights[t], t) for t in items[i]))
        self.terms = [np.array(items[i], int) for i in self.order]
        self.weights, self.width = weights, len(weights)
        term = np.concatenate([*self.terms, np.empty(0, int)])
        row = np.repeat(np.arange(len(items)), [len(t) for t in self.terms])
        self.levels = _maxima(row, term, weights[term], len(items), self.width)

    def open_pairs(self, docs: list[np.ndarray], least: np.ndarray) -> np.ndarray:
        """Which lowest nodes of ``docs`` may hold a score of at least ``least``, for each item."""
        weakest = [least]
        while len(weakest[0]) > 1:
            weakest.insert(0, np.minimum.reduceat(weakest[0], np.arange(0, len(weakest[0]), _FAN)))
        alive = np.ones((1, 1), bool)
        for step in range(max(len(self.levels), len(docs))):
            mine, theirs = (min(step, len(x) - 1) for x in (self.levels, docs))
            for axis, (at, levels) in enumerate(((mine, self.levels), (theirs, docs))):
                if alive.shape[axis] != len(levels[at]):
                    alive = np.repeat(alive, _FAN, axis=axis).take(np.arange(len(levels[at])), axis=axis)
            i, d = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            bounds = self.levels[mine][i] @ docs[theirs][d].T * _SLACK
            alive[np.ix_(i, d)] &= bounds >= weakest[mine][i, None]
        return alive


class _Best:
    """The ``k`` highest scores of every item, ties by the smaller document id."""

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.ids, self.scores = ([np.empty(0, np.int64)] * len(least) for _ in range(2))

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least[item]
        ids, scores = np.append(self.ids[item], ids[good]), np.append(self.scores[item], scores[good])
        top = np.lexsort((ids, -scores))[: self.k]
        self.ids[item], self.scores[item] = ids[top], scores[top]
        if len(top) == self.k:
            self.least[item] = scores[top[-1]]


def _searched(tree: ItemTree, scoring: Scoring, k: int, least: np.ndarray):
    rows = max(1, _CELLS // max(1, tree.width)) * _LEAF

    def search(batch: pa.RecordBatch, best: _Best) -> None:
        count = batch[2].value_lengths().to_numpy()
        row, term = np.repeat(np.arange(len(count)), count), batch[2].flatten().to_numpy()
        value = scoring.strengths(batch[1].to_pylist(), batch[3].flatten().to_numpy(), row)
        # documents with the same most telling term adjoin
        strongest = np.lexsort((value * tree.weights[term], row))[np.cumsum(count) - 1]
        order = np.argsort(term[strongest], kind="stable")
        place = np.empty(len(order), int)
        place[order] = np.arange(len(order))
        by_place = np.argsort(place[row], kind="stable")
        row, term, value = place[row][by_place], term[by_place], value[by_place]
        starts, ids = np.append(0, np.cumsum(count[order])), batch[0].to_numpy()[order]
        docs = _maxima(row // _LEAF, term, value, -(-len(ids) // _LEAF), tree.width)
        weights = np.zeros(tree.width, np.int64)
        for item, nodes in enumerate(tree.open_pairs(docs, best.least)):
            if nodes.any():
                found = np.flatnonzero(np.repeat(nodes, _LEAF)[: len(ids)])
                sizes = starts[found + 1] - starts[found]
                first = np.cumsum(sizes) - sizes
                at = np.arange(sizes.sum()) + np.repeat(starts[found] - first, sizes)
                weights[tree.terms[item]] = tree.weights[tree.terms[item]]
                best.add(item, ids[found], np.add.reduceat(weights[term[at]] * value[at], first))
                weights[tree.terms[item]] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(k, least)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                search(batch.slice(at, rows), best)
        item = np.repeat(tree.order, [len(x) for x in best.ids])
        columns = [item.astype(np.int32), np.concatenate([*best.ids, np.empty(0, np.int64)]), np.concatenate([*best.scores, np.empty(0, np.int64)])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    return run


def _ranked(found: DataFrame) -> Column:
    return F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    given = items.orderBy("item_id").collect()
    numbers: dict[bytes, int] = {}
    held = [[numbers.setdefault(t, len(numbers)) for t in dict.fromkeys(terms(b" ".join(map(bytes, row.texts))))] for row in given]
    vectors = stored(docs.mapInArrow(_counted(numbers), _VECTORS), "terms")
    documents, words = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    scoring, weights = Scoring(documents, words or 1), np.zeros(len(numbers), np.int64)
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # of the items' terms
    for number in range(len(numbers)):
        weights[number] = scoring.weight(holding.get(number, 0))
    tree = ItemTree(held, weights)

    def search(some: DataFrame, least: np.ndarray) -> DataFrame:
        found = some.mapInArrow(_searched(tree, scoring, k, least), "item int, doc_id long, score long")
        return found.withColumn("rank", _ranked(found)).where(F.col("rank") <= k)

    vectors, least = vectors.where(F.size("terms") > 0), np.ones(len(held), np.int64)
    part = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0)
    place = {item: i for i, item in enumerate(tree.order)}
    for item, score in search(part, least).where(F.col("rank") == k).select("item", "score").collect():
        least[place[item]] = score
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(given)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return stored(search(vectors, least).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "ranked")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``:
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, ties by the smaller id.

    Terms are runs of ASCII letters and digits and of other characters; only A-Z
    are lower-cased. Documents that share no term with an item are not among its
    best, so null and empty texts are never found and find nothing. Rows without
    a ``doc_id`` take no part; repeated documents are ranked as often as they
    come. Rows of one ``item_id`` are one item with the terms of all. Other
    columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    asked = items.where("text is not null").groupBy("item_id").agg(F.collect_set(F.col("text").cast("binary")).alias("texts"))
    size = F.aggregate("texts", F.lit(0), lambda total, x: total + F.octet_length(x))
    blocks = -(-(asked.agg(F.sum(size)).first()[0] or 0) // ITEM_BYTES)
    found = [_search_block(texts, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    empty = docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found, empty)


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the whole ``documents`` table that are closest to each ``benchmark`` item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
