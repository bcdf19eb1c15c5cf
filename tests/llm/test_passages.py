import hashlib
import random
import re
from collections import Counter

import pytest

from tessera.llm.passages import repeated_passages, unrepeated_documents, without_repeats


def plain(texts, length=35):
    """texts: doc_id -> text; removes by counting every run of words."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts.items()}
    runs = Counter(tuple(w[i : i + length]) for w in words.values() for i in range(len(w) - length + 1))
    found = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - length + 1):
            if runs[tuple(w[i : i + length])] > 1:
                gone.update(range(i, i + length))
        found[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return found


def test_job_matches_brute_force(spark, mid_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    want = {d: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, (n, gone, kept) in plain(texts).items()}
    assert {r[0]: tuple(r[1:]) for r in unrepeated_documents(spark, mid_dir).collect()} == want


def test_overlapping_and_nested_repeats(spark):
    rng = random.Random(2)
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(rng.randrange(30, 90))] for _ in range(6)]
    texts = {}
    for i in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            words += [str(rng.random()) for _ in range(rng.randrange(4))] + p[a : a + rng.randrange(80)]
        texts[i] = rng.choice([" ", "\n", "\t "]).join(words)
    texts |= {100: "tick " * 400, 101: "tick tock " * 30, 102: None, 103: "", 104: " ".join(passages[0][:34])}
    rows = [(d, t, "x") for d, t in texts.items()]
    docs = spark.createDataFrame([*rows, (None, texts[100], "x")], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept.decode()) for r in without_repeats(docs).collect()}
    assert got.pop(None)[1] == 0
    assert got == plain(texts)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "short")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in without_repeats(docs).collect()) == [(1, 50), (1, 50), (2, 0)]
    # rows of one id may hold different texts, one of which repeats a part of another
    differing = docs.unionByName(spark.createDataFrame([(1, "so " + text[:120] + " end"), (2, "x " * 20), (1, None)], docs.schema))
    assert sorted((r.doc_id, r.n_removed) for r in without_repeats(differing).collect()) == [(1, 0), (1, 43), (1, 50), (1, 50), (2, 0), (2, 0)]
    assert without_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeated_passages(docs, 5)
