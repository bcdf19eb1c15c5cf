"""Harmonic packing of documents into training sequences of one capacity.

A piece belongs to the class of its reciprocal share of the capacity: whole,
half, quarter and so on. A sequence of class ``n`` takes exactly ``n`` pieces,
so it is full without any search for space. Documents are cut to fit: whole
sequences first, then the binary parts of what is left, so that only the last
piece of a document falls short of its share, by fewer than ``smallest`` ids.

Every task packs its own rows as they stream by, with no shuffle. It holds
less than one sequence per class in memory and joins those rests at its end,
which leaves one partly filled sequence per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)
_ID_BYTES = 4
_ROWS_OUT = 2_000
_TEXTS_AT_ONCE = 256
_WORDS_KEPT = 1_000_000
# str.split() also splits at these four, which tokenizers treat as symbols
_INFORMATION_SEPARATORS = re.compile("[\x1c-\x1f]")


class _Encoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    The vocabulary's splitting rule never joins text across white space, so
    the ids of a text are those of its words in turn. Words repeat, and a
    bounded table of their ids saves most of the encoding."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > _WORDS_KEPT:
            self.known.clear()
        known = self.known
        split = [[x] if _INFORMATION_SEPARATORS.search(x) else x.split() for x in texts]
        new = list({w for words in split for w in words if w not in known})
        known.update(zip(new, self._encode(new)))
        for words in split:
            yield b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """One encoder per worker, kept between tasks."""
    return _Encoder(path)


def cut(length: int, capacity: int, smallest: int) -> Iterator[tuple[int, int]]:
    """(share, length) of each piece of a document of ``length`` ids; a
    piece fills its share except, perhaps, the last one."""
    for _ in range(length // capacity):
        yield capacity, capacity
    rest = length % capacity
    share = capacity
    while rest > 0:
        while share > smallest and rest <= share - smallest:
            share //= 2
        yield share, min(rest, share)
        rest -= share


def _packer(path: str, end_id: int, capacity: int, smallest: int):
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path)
        waiting: dict[int, list[tuple]] = {}
        rows: list[tuple] = []
        sequence = TaskContext.get().partitionId() << 33

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence, offset))
                offset += piece[2]
            sequence += 1

        def out() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
            rows.clear()
            return made

        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                for doc_id, ids in zip(part[0].to_pylist(), encode(part[1].to_pylist())):
                    ids += end
                    total, start = len(ids) // _ID_BYTES, 0
                    for share, length in cut(total, capacity, smallest):
                        held = waiting.setdefault(share, [])
                        held.append((doc_id, start, length, ids[start * _ID_BYTES : (start + length) * _ID_BYTES], total))
                        start += length
                        if len(held) * share == capacity:
                            close(waiting.pop(share))
                    if len(rows) >= _ROWS_OUT:
                        yield out()
        # shares in falling order fill the remaining sequences without gaps
        pieces, filled = [], 0
        for share in sorted(waiting, reverse=True):
            for piece in waiting[share]:
                pieces.append(piece)
                filled += share
                if filled == capacity:
                    close(pieces)
                    pieces, filled = [], 0
        if pieces:
            close(pieces)
        if rows:
            yield out()

    return pack


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, smallest: int = 1, end_id: int = 1) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), its
    document's ``doc_tokens``, ``sequence_id`` and its ``offset`` there. Every
    document ends with ``end_id``; so null and empty texts are one id long.
    Repeated rows are packed as often as they come, with equal pieces. A null
    ``doc_id`` stays null; other columns are ignored; no rows give no rows.
    ``tokenizer`` is a file every executor can read, by default the word
    vocabulary in ``TOKENIZER_DIR``.
    """
    shares = capacity // smallest
    if smallest < 1 or capacity % smallest or shares & (shares - 1):
        raise ValueError("capacity must be smallest times a power of two")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_packer(path, end_id, capacity, smallest), SCHEMA)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table; each piece's ids as a checksum."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
