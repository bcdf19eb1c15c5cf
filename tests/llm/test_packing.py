import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import cut, pack, packed_pieces

TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def reference_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]


def assert_round_trip(rows, texts):
    """Pieces give back every document's ids and fill sequences without gaps or overlaps."""
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert docs.keys() == texts.keys()
    for doc_id, pieces in docs.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == reference_ids(texts[doc_id])
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces])
        assert [r.offset for r in pieces] == [0, *ends[:-1]]
        assert ends[-1] <= 2048
    return len(sequences)


def test_round_trip_with_odd_texts(spark):
    rng = random.Random(5)
    marks = ["a", "Zoë", "ΑΣ", "İx", "don't", "…!?", "\x1c", " ", "\xa0", "<|endoftext|>", "é", "12.5", "日本語", "\n\t", "  "]
    texts = {i: "".join(rng.choice(marks) + rng.choice(["", " "]) for _ in range(rng.randrange(0, 900))) for i in range(60)}
    texts |= {100: None, 101: "", 102: "word " * 30_000, 103: "x" * 5_000, 104: texts[3], 105: texts[3]}
    rows = pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)).collect()
    assert_round_trip(rows, texts)


def test_little_padding_and_ignored_columns(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").selectExpr("*", "1 as start", "'x' as sequence_id")
    rows = pack(docs.coalesce(1)).collect()
    sequences = assert_round_trip(rows, {r.doc_id: r.text for r in docs.collect()})
    assert sum(r.length for r in rows) > 0.98 * 2048 * sequences


def test_short_texts_fill_sequences(spark):
    texts = {i: ("", "a", None, "one two")[i % 4] for i in range(6_000)}
    rows = pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)).collect()
    sequences = assert_round_trip(rows, texts)
    assert sum(r.length for r in rows) > 0.8 * 2048 * sequences


def test_cut_covers_every_length():
    for length in range(1, 5000):
        pieces = list(cut(length, 2048, 8))
        assert sum(n for _, n in pieces) == length
        assert all(n == share for share, n in pieces[:-1]) and pieces[-1][0] - pieces[-1][1] < 8
        assert len(pieces) <= length // 2048 + 8


def test_empty_table_and_bad_capacity(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(empty).count() == 0
    with pytest.raises(ValueError):
        pack(empty, capacity=2000, smallest=7)


def test_job_returns_checksums(spark, small_dir):
    rows = packed_pieces(spark, small_dir)
    assert rows.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert rows.select("doc_id").distinct().count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
