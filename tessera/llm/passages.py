"""Removal of passages that occur more than once, by seed and extend.

A passage counts as repeated if ``length`` consecutive words of it also start
anywhere else. Every run of ``length`` words is represented by its anchor, the
``SEED``-word piece with the smallest hash (winnowing); equal runs have equal
anchors. Neighbouring runs with one anchor make a segment: the anchor extended
both ways as far as it stands for the text.

1. Segments are joined on their anchors. A segment that occurs twice is
   repeated as a whole.
2. Where an anchor is shared by different segments, a match goes on for only a
   part of them, at the ends of a repeat. One of each such segment is
   extended word by word, through the hashes of its runs.
3. Neighbouring repeated runs join to maximal repeats, which are removed.

Counts are aggregated before they are joined back, so a passage that a third of
all documents share needs no place where its occurrences meet, and no pairs
of documents are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored

SEED = 16
_BASE = 0x9E3779B97F4A7C15  # 5 modulo 8, so that its powers differ in their low bits
_INVERSE = pow(_BASE, -1, 2**64)
_SEGMENTS = pa.schema([("text_id", pa.int64()), ("anchor", pa.int64()), ("segment", pa.int64()), ("start", pa.int32()), ("runs", pa.int32())])
_RUNS = pa.schema([("run", pa.int64()), ("text_id", pa.int64()), ("start", pa.int32()), ("alone", pa.bool_())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class _Sequence:
    """Hashes of any stretch of a word sequence, independent of where it stands."""

    def __init__(self, words: list[bytes], powers: np.ndarray, inverse: np.ndarray):
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)
        self.sums = np.append(np.zeros(1, np.uint64), np.cumsum(hashes * inverse[: len(words)], dtype=np.uint64))
        self.powers = powers

    def hashed(self, start: np.ndarray, length) -> np.ndarray:
        value = (self.sums[start + length] - self.sums[start]) * self.powers[start]
        value ^= value >> np.uint64(32)
        return value * np.uint64(_BASE)


def _sequences(texts: list[bytes | None]) -> Iterator[_Sequence | None]:
    powers, inverse = _powers(_BASE, 1 << 12), _powers(_INVERSE, 1 << 12)
    for text in texts:
        words = (text or b"").split()
        if len(words) >= len(powers):
            powers, inverse = _powers(_BASE, 2 * len(words)), _powers(_INVERSE, 2 * len(words))
        yield _Sequence(words, powers, inverse) if words else None


def _segments(length: int):
    pieces = length - SEED + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, words in zip(batch[0].to_pylist(), _sequences(batch[1].to_pylist())):
                count = len(words.sums) - length if words else 0
                if count <= 0:
                    continue
                seeds = words.hashed(np.arange(len(words.sums) - SEED), SEED)
                choices = np.lib.stride_tricks.sliding_window_view(seeds, pieces)[:, ::-1]
                at = np.arange(count) + pieces - 1 - choices.argmin(axis=1)  # the last of equals
                start = np.append(0, np.flatnonzero(np.diff(at)) + 1)
                runs = np.diff(np.append(start, count))
                found.append((np.full(len(start), doc_id), seeds[at[start]], words.hashed(start, runs + length - 1), start, runs))
            if found:
                doc, anchor, segment, start, runs = map(np.concatenate, zip(*found))
                columns = [doc, anchor.view(np.int64), segment.view(np.int64), start.astype(np.int32), runs.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_SEGMENTS)

    return run


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, words, segments in zip(batch[0].to_pylist(), _sequences(batch[1].to_pylist()), batch[2].to_pylist()):
                start = np.concatenate([np.arange(s["start"], s["start"] + s["runs"]) for s in segments])
                alone = np.repeat([s["alone"] for s in segments], [s["runs"] for s in segments])
                columns = [words.hashed(start, length).view(np.int64), np.full(len(start), doc_id), start.astype(np.int32), alone]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_RUNS)

    return run


def _without(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, repeats in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or b"").split()
                change = np.zeros(len(words) + 1, np.int64)
                for r in repeats or ():
                    change[r["start"]] += 1
                    change[r["start"] + r["runs"] + length - 1] -= 1
                keep = np.cumsum(change[:-1]) == 0
                kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _KEPT)], schema=_KEPT)

    return run


def repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Repeats in ``docs(doc_id, text)``: ``text_id``, ``start`` (its first word) and
    ``runs``, the number of consecutive ``length``-word runs that repeat from there.
    ``text_id`` is a hash of a row's id and text, so that rows of one id may differ."""
    if length < SEED:
        raise ValueError(f"length must be at least {SEED} words")
    texts = _texts(docs).where("text_id is not null").drop("doc_id")
    found = stored(texts.mapInArrow(_segments(length), "text_id long, anchor long, segment long, start int, runs int"), "segments")
    first = F.min(F.struct("text_id", "start", "runs")).alias("first")
    distinct = found.groupBy("anchor", "segment").agg(F.count(F.lit(1)).alias("times"), first)
    shared = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("segments"), F.max("times").alias("most"))
    shared = shared.where("segments > 1 or most > 1")
    known = stored(distinct.join(shared, "anchor").select("anchor", "segment", "times", "segments", "first"), "anchors")
    whole = found.join(known.where("times > 1").select("anchor", "segment"), ["anchor", "segment"], "left_semi")

    partly = known.where("segments > 1").select("first.*", (F.col("times") == 1).alias("alone"))
    partly = partly.groupBy("text_id").agg(F.collect_list(F.struct("start", "runs", "alone")).alias("segments"))
    runs = stored(texts.join(partly, "text_id").mapInArrow(_runs(length), "run long, text_id long, start int, alone boolean"), "runs")
    again = runs.groupBy("run").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    ends = runs.where("alone").join(again, "run", "left_semi")
    return whole.select("text_id", "start", "runs").unionByName(ends.select("text_id", "start", F.lit(1).alias("runs")))


def _texts(docs: DataFrame) -> DataFrame:
    text_id = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")).alias("text_id")
    return docs.select(text_id, F.col("text").cast("binary").alias("text"), F.col("doc_id").cast("long").alias("doc_id"))


def without_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the UTF-8 words left,
    joined by one space, after every word within a repeat is removed.

    Words are divided by ASCII white space. Repeats are judged on the input,
    so every copy goes, the first one too. Null and empty texts have no words.
    Rows of one ``doc_id`` are texts like any others, which may repeat each other;
    rows without one are kept whole and not compared. Other columns are ignored.
    """
    repeats = repeated_passages(docs, length).groupBy("text_id").agg(F.collect_list(F.struct("start", "runs")).alias("repeats"))
    joined = _texts(docs).join(repeats, "text_id", "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(_without(length), "doc_id long, n_words long, n_removed long, kept binary")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the whole ``documents`` table, as a checksum."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
