"""Compression of embeddings to short codes by product quantisation.

A vector becomes integers and is cut into equal parts. Each part's code is the
number of the nearest entry in that part's codebook, found by orchard search:
every entry keeps all others sorted by their distance from it. A search walks
the list of its best entry so far, jumps to the list of any better one, skips
entries seen before, and stops at the first that lies beyond twice the distance
reached, since none from there on can be nearer.

Codebooks start from the first vectors and are moved to the means of their
parts. Tasks add up their own parts first, so that only one row per entry,
component and task is shuffled, and only the codebooks reach the driver.
All arithmetic is on integers, so results don't depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
_AT_ONCE = 2_000


class Orchard:
    """Nearest-entry search in one codebook, a matrix of integers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.gaps = np.take_along_axis(apart, self.lists, axis=1)
        self.start = int(apart.sum(axis=1, dtype=float).argmin())  # the most central entry

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest entry, the lower of equals."""
        best = np.full(len(x), self.start)
        reached = ((x - self.entries[self.start]) ** 2).sum(axis=1)
        seen = np.zeros((len(x), len(self.entries)), bool)
        seen[:, self.start] = True
        place, active = np.zeros(len(x), int), np.arange(len(x))
        while len(active):
            # beyond twice the distance, in squares
            active = active[self.gaps[best[active], place[active]] <= 4 * reached[active]]
            entry = self.lists[best[active], place[active]]
            place[active] += 1
            new = ~seen[active, entry]
            row, entry = active[new], entry[new]
            seen[row, entry] = True
            apart = ((x[row] - self.entries[entry]) ** 2).sum(axis=1)
            better = (apart < reached[row]) | (apart == reached[row]) & (entry < best[row])
            row = row[better]
            best[row], reached[row], place[row] = entry[better], apart[better], 0
            active = active[place[active] < len(self.entries)]
        return best, reached


Codebooks = dict[int, np.ndarray]
"""For each length of vector: entries by part, number and position within the part."""


def _largest(length: int) -> int:
    """Components that keep four times any squared distance within 64 bits."""
    return 1 << int((58 - np.log2(length)) / 2)


def _integers(vectors: list[np.ndarray], parts: int) -> np.ndarray:
    """Scaled vectors of one length, cut into parts; zeros fill up the last one."""
    x, limit = np.floor(np.stack(vectors) * SCALE), _largest(len(vectors[0]))
    x = np.clip(x, -limit, limit).astype(np.int64)
    return np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)


def _by_length(column: pa.Array, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and integer parts of the vectors of each length."""
    sizes = column.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    flat = column.flatten().to_numpy()
    for length in np.unique(sizes):
        rows = np.flatnonzero(sizes == length)
        yield int(length), rows, _integers([flat[ends[r] - length : ends[r]] for r in rows], parts)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _AT_ONCE):
            yield batch.slice(at, _AT_ONCE)


def codable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has components, all of them finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    doubles = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    return doubles.where(finite & (F.size("embedding") > 0))


def _first_codebooks(vectors: DataFrame, parts: int, entries: int) -> Codebooks:
    """The vectors with the smallest ids, for each length."""
    order = Window.partitionBy(F.size("embedding")).orderBy(F.asc_nulls_last("vec_id"), "embedding")
    first = vectors.select("vec_id", "embedding").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= entries)
    found: dict[int, list] = {}
    for row in first.orderBy("_n").collect():
        found.setdefault(len(row.embedding), []).append(np.array(row.embedding))
    return {length: _integers(x, parts).transpose(1, 0, 2) for length, x in found.items()}


def _sums(books: Codebooks, parts: int):
    """Per entry and component, the sum and number of the parts nearest to the entry."""
    schema = pa.schema([("length", pa.int32()), ("at", pa.int32()), ("total", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orchards = {length: [Orchard(b) for b in book] for length, book in books.items()}
        totals = {length: np.zeros(book.shape, np.int64) for length, book in books.items()}
        counts = {length: np.zeros(book.shape[:2], np.int64) for length, book in books.items()}
        for batch in _slices(batches):
            for length, _, x in _by_length(batch[0], parts):
                for part, orchard in enumerate(orchards[length]):
                    entry, _ = orchard.nearest(x[:, part])
                    np.add.at(totals[length][part], entry, x[:, part])
                    counts[length][part] += np.bincount(entry, minlength=len(orchard.entries))
        for length, total in totals.items():
            n = np.repeat(counts[length].ravel(), total.shape[2])
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), length, np.int32)), pa.array(at.astype(np.int32)), pa.array(total.ravel()[at]), pa.array(n[at])], schema=schema)

    return run


def train(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for ``vectors(vec_id, embedding)`` after ``rounds`` of assigning all
    parts and moving each entry to the mean of its own, rounded down. An entry
    without parts stays. Vectors of each length have codebooks of their own."""
    good = codable(vectors)
    books = _first_codebooks(good, parts, entries)
    for _ in range(rounds if books else 0):
        sums = good.select("embedding").mapInArrow(_sums(books, parts), "length int, at int, total long, n long")
        sums = sums.groupBy("length", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n"))
        moved = {length: book.copy() for length, book in books.items()}
        for length, at, total, n in sums.collect():  # one row per component of the codebooks
            moved[length].reshape(-1)[at] = int(total) // n
        books = moved
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors(vec_id, embedding)`` with ``code``, one byte per part, and ``error``,
    the squared distance between a vector and its code's entries.

    Rows with a null or empty embedding, or null or non-finite components, are left out. So
    are vectors of a length without codebooks. Repeated rows are coded alike.
    Components whose squares would not fit 64 bits count as the largest that
    do. Other columns stay, but those named like the new ones are replaced.
    """
    kept = [c for c in vectors.columns if c.lower() not in ("code", "error", "embedding")]
    lengths = F.size("embedding").isin(list(books)) if books else F.lit(False)
    rows = codable(vectors).where(lengths).select("embedding", *(F.col(f"`{c}`") for c in kept))
    parts = len(next(iter(books.values()))) if books else PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orchards = {length: [Orchard(b) for b in book] for length, book in books.items()}
        for batch in _slices(batches):
            codes, errors = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for length, at, x in _by_length(batch[0], parts):
                for part, orchard in enumerate(orchards[length]):
                    codes[at, part], apart = orchard.nearest(x[:, part])
                    errors[at] += apart
            made = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, "code", "error"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, code binary, error long")


def decode(codes: np.ndarray, book: np.ndarray, length: int) -> np.ndarray:
    """Approximate vectors of rows of part codes."""
    parts = book[np.arange(book.shape[0]), codes]
    return (parts.reshape(len(codes), -1)[:, :length] + 0.5) / SCALE


def listed(book: np.ndarray) -> str:
    """All components of a codebook by part, entry and position."""
    return ",".join(map(str, book.ravel().tolist()))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table, with their errors summed over each label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    books = train(vectors)
    coded = stored(encode(vectors, books).withColumn("length", F.size("embedding")).drop("embedding"), "codes")
    # stored, so that Spark knows its size when it plans the join
    totals = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digests = F.create_map(*(F.lit(x) for length, book in books.items() for x in (length, listed(book)))) if books else F.lit(None)
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("_label")))
    checksum = F.sha2(digests[F.col("length")], 256) if books else F.lit(None).cast("string")
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", checksum.alias("codebooks_sha256"))
