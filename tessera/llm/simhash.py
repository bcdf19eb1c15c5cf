"""Near-duplicate documents by SimHash under the general pigeonhole principle.

Two fingerprints that differ in at most ``r`` bits, split into ``m`` parts with
thresholds that sum to ``r - m + 1``, differ within the threshold in some part.
Bits that tend to agree share a part, so that the parts stay selective apart.
A dynamic programme over estimated candidate counts allots the thresholds,
for every number of parts, and the cheapest allotment is used.

Each distinct fingerprint is filed under its own value in each part and
under the values within that part's threshold. Fingerprints that meet under a
value are verified against each other. A task passes on links that span what
it found, never all pairs. Where too many meet, they are filed again under
narrower values: of ``r + 1`` slices of the bits still free, one must agree. After
at most ``_MOST_ROUNDS`` rounds too few bits are free for a crowd to remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, spanning_links
from tessera.sources.storage import cut_lineage

BITS = 64
HASH_SEED = 42
CROWD = 2_048
_MOST_ROUNDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
# bits of every byte value, highest first, to sum the bits of many hashes
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256
_PRINT = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])
_FILED = pa.schema([("value", pa.int64()), ("fingerprint", pa.int64()), ("doc_id", pa.int64()), ("free", pa.int64())])
_FOUND = pa.schema([*_FILED, ("linked", pa.int64())])


def fingerprint(text: bytes, words: int) -> int:
    """The 64-bit majority of the XXH64 hashes of all shingles of ``words``
    words, A-Z lower-cased; a shorter text is one shingle, no word gives 0."""
    found = text.lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED)))
    by_place = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + _BYTE_PLACE
    ones = np.einsum("pv,vb->pb", np.bincount(by_place.ravel(), minlength=8 * 256).reshape(8, 256), _BYTE_BITS)
    return int.from_bytes(np.packbits(ones.ravel() * 2 > len(by_place)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x, words) for x in batch[1].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(prints)], schema=_PRINT)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = _unpacked(batch[0].to_numpy().view(np.uint64)).astype(np.float32)
            total += len(bits)
            both += bits.T @ bits
        flat = np.append(both.ravel(), total).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(flat.size)), pa.array(flat)], ["place", "n"])

    summed = prints.select("fingerprint").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    flat = np.zeros(BITS * BITS + 1)
    for place, n in summed.collect():
        flat[place] = n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def _unpacked(prints: np.ndarray) -> np.ndarray:
    """Bits of each fingerprint, lowest first."""
    return np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _grouped_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` even parts, each gathering the bits most correlated with it."""
    share = np.diag(both) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both / total - np.outer(share, share)) / np.outer(spread, spread)
    left, found = list(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        own = [left.pop(0)]
        while len(own) < size:
            own.append(left.pop(int(np.argmax(alike[np.ix_(left, own)].sum(axis=1)))))
        found.append(own)
    return found


def _costs(share: np.ndarray, total: int, most: int) -> list[float]:
    """Estimated rows and candidates of one part at thresholds -1 (unused) to ``most``."""
    within = np.zeros(most + 1)
    within[0] = 1
    for p in share:
        differ = 2 * p * (1 - p)
        within = within * (1 - differ) + np.append(0, within[:-1]) * differ
    pairs = total * total / 2 * np.cumsum(within)
    rows = total * np.cumsum([comb(len(share), t) / (2 if t else 1) for t in range(most + 1)])
    return [0.0, *(pairs + rows)]


def allot(both: np.ndarray, total: int, radius: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of each part used, by the least estimated cost."""
    best = (float("inf"), [])
    share = np.diag(both) / total
    for parts in range(2, radius + 2):
        groups = _grouped_bits(both, total, parts)
        plans = {0: (0.0, [])}  # by the sum of (threshold + 1), which must reach radius + 1
        for bits in groups:
            costs = _costs(share[bits], total, radius)
            mask = sum(1 << b for b in bits)
            new: dict[int, tuple] = {}
            for used, (cost, chosen) in plans.items():
                for plus in range(radius + 2 - used):
                    plan = (cost + costs[plus], [*chosen, (mask, plus - 1)])
                    if plan[0] < new.get(used + plus, (float("inf"),))[0]:
                        new[used + plus] = plan
            plans = new
        best = min(best, plans[radius + 1], key=lambda x: x[0])
    return [(mask, t) for mask, t in best[1] if t >= 0]


def _filing(parts: list[tuple[int, int]]):
    """Rows (value, fingerprint, doc_id, free bits) under every value near enough."""
    flips = []
    for mask, threshold in parts:
        bits = [b for b in range(BITS) if mask >> b & 1]
        changes = [sum(1 << b for b in some) for t in range(threshold + 1) for some in combinations(bits, t)]
        flips.append((np.uint64(mask), np.array(changes, np.uint64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, docs = batch[0].to_numpy().view(np.uint64), batch[1].to_numpy()
            for mask, changes in flips:
                own = prints & mask
                for change in changes:
                    # of two values apart by a change, only the smaller one is filed under the other
                    some = own <= own ^ change
                    yield _filed((own ^ change)[some], prints[some], docs[some], np.full(some.sum(), ~mask))

    return run


def _filed(value, prints, docs, free) -> pa.RecordBatch:
    columns = [value.view(np.int64), prints.view(np.int64), docs, free.view(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_FILED)


def _slices(free: int, count: int) -> list[int]:
    """Masks that share out the set bits of ``free``."""
    bits = [b for b in range(BITS) if free >> b & 1]
    return [sum(1 << b for b in bits[i::count]) for i in range(count)]


def _verifying(radius: int, crowd: int | None):
    """Over rows sorted by value: spanning links among fingerprints that share
    a value, or, for more than ``crowd`` of them, their rows under narrower values."""

    def narrower(value, prints, docs, free) -> Iterator[pa.RecordBatch]:
        for bits in np.unique(free):
            own = free == bits
            for i, mask in enumerate(_slices(int(bits), radius + 1)):
                mixed = ((value[own] ^ np.uint64(i + 1)) * _MIX) ^ ((prints[own] & np.uint64(mask)) * _MIX >> np.uint64(7))
                yield _found(_filed(mixed, prints[own], docs[own], free[own] & ~np.uint64(mask)), None)

    def _found(rows: pa.RecordBatch, linked) -> pa.RecordBatch:
        last = pa.nulls(rows.num_rows, pa.int64()) if linked is None else pa.array(linked)
        return pa.RecordBatch.from_arrays([*rows.columns, last], schema=_FOUND)

    def links(value, prints, docs) -> Iterator[pa.RecordBatch]:
        at, a, b = np.arange(len(value) - 1), [], []
        for lag in range(1, len(value)):
            at = at[at + lag < len(value)]
            at = at[value[at] == value[at + lag]]
            if not len(at):
                break
            near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= radius]
            a.append(near)
            b.append(near + lag)
        if a and sum(map(len, a)):
            node, root = spanning_links(np.concatenate(a), np.concatenate(b), len(value))
            yield _found(_filed(value[node], prints[node], docs[node], np.zeros(len(node), np.uint64)), docs[root])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.uint64)]
        crowded = None  # the value whose crowd is being passed on
        for batch in batches:
            new = [batch[i].to_numpy() for i in range(4)]
            new = [x if i == 2 else x.view(np.uint64) for i, x in enumerate(new)]
            held = [np.concatenate(x) for x in zip(held, new)]
            starts = np.append(0, np.flatnonzero(np.diff(held[0])) + 1)
            sizes = np.diff(np.append(starts, len(held[0])))
            big = sizes > (crowd or np.inf)
            if crowded is not None and len(held[0]) and held[0][0] == crowded:
                big[0] = True
            crowded = held[0][-1] if big[-1] else None
            whole = np.repeat(big, sizes)
            if whole.any():
                yield from narrower(*(x[whole] for x in held))
            last = 0 if big[-1] else sizes[-1]  # may go on in the next batch
            rest = np.flatnonzero(~whole)
            done, keep = rest[: len(rest) - last], rest[len(rest) - last :]
            yield from links(*(x[done] for x in held[:3]))
            held = [x[keep] for x in held]
        yield from links(*held[:3])

    return run


def near_links(prints: DataFrame, radius: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect the rows of ``prints(fingerprint, doc_id)``,
    one row per fingerprint, as all pairs within ``radius`` bits would."""
    spark = prints.sparkSession
    total, both = _bit_counts(prints)
    if not total:
        return spark.createDataFrame([], "a long, b long")
    rows = prints.select("fingerprint", "doc_id").mapInArrow(_filing(allot(both, total, radius)), "value long, fingerprint long, doc_id long, free long")
    found = []
    for turn in range(_MOST_ROUNDS):
        limit = crowd if turn < _MOST_ROUNDS - 1 else None
        near = rows.repartition("value").sortWithinPartitions("value")
        done = cut_lineage(near.mapInArrow(_verifying(radius, limit), "value long, fingerprint long, doc_id long, free long, linked long"))
        found.append(done.where("linked is not null").select(F.col("doc_id").alias("a"), F.col("linked").alias("b")))
        rows = done.where("linked is null").select("value", "fingerprint", "doc_id", "free")
        if rows.isEmpty():
            break
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` (the smallest
    ``doc_id`` reachable over links of at most ``radius`` bits) of every row.

    Null and empty texts have fingerprint 0 and link like any other. Equal
    fingerprints link through their smallest ``doc_id``. Rows without a ``doc_id``
    take no part in links and get a null component. Repeated rows are returned as
    often as they come. Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, words))
    first = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    first = cut_lineage(first)
    joined = connected_components(near_links(first, radius)).withColumnRenamed("node", "doc_id")
    groups = first.join(joined, "doc_id", "left").select("fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
    groups = prints.join(groups, "fingerprint", "left")
    return groups.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
