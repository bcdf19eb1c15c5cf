import random
import re
from collections import Counter
from math import floor, log

import pytest

from tessera.llm.lexical_search import benchmark_documents, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_search(docs, items, k=10):
    """Every document against every item, in Python integers."""

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]

    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, words = len(counts), sum(n for *_, n in counts)
    holding = Counter(t for _, c, _ in counts for t in c)
    found = {}
    for item, text in items:
        own = {t: floor(1000 * log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in terms(text)}
        scores = []
        for i, c, n in counts:
            m = 10 + 90 * n * n_docs // words
            score = sum(w * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t, w in own.items() if t in c)
            if score > 0:
                scores.append((-score, i))
        found[item] = [(i, -s) for s, i in sorted(scores)[:k]]
    return {item: best for item, best in found.items() if best}


def by_item(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (str(r.item_id), r.rank)):
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    return found


def test_all_items_match_comparing_all(spark, mid_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{mid_dir}/benchmark.parquet").collect()]
    assert by_item(benchmark_documents(spark, mid_dir).collect()) == plain_search(docs, items)


@pytest.mark.parametrize("item_bytes", [60, 1 << 18])
def test_ties_odd_texts_and_blocks_of_items(spark, monkeypatch, item_bytes):
    monkeypatch.setattr("tessera.llm.lexical_search.ITEM_BYTES", item_bytes)
    monkeypatch.setattr("tessera.llm.lexical_search._CELLS", 40)
    rng = random.Random(8)
    words = ["A", "a", "Éa", "éa", "b2", "c", "日本", "d-e", "x_y", "f", "\x1c", "g\x85h", "z"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "\n", ", "]) for _ in range(n))
    docs = [(i, text(rng.randrange(0, 40))) for i in range(300)] + [(1000, None), (1001, ""), (1002, "a " * 50_000), (1003, " .,! ")]
    docs += [(2000 + i, docs[5][1]) for i in range(30)]
    items = [(f"q{i}", text(rng.randrange(1, 9))) for i in range(20)] + [("none", None), ("empty", ""), ("marks", "?!"), ("new", "unseen")]
    table = spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, rank string").repartition(3)
    asked = spark.createDataFrame(items + items[:3], "item_id string, text string")
    assert by_item(search(table, asked, 7).collect()) == plain_search(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "text")], "item_id int, text string")
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0
    assert search(docs, items).count() == 1
