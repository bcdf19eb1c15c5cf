import random
import re

import numpy as np
import xxhash

from tessera.llm.simhash import allot, document_groups, near_duplicates, near_links


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=3):
    """prints: (doc_id, fingerprint); breadth-first over all pairs."""
    ids, values = np.array([d for d, _ in prints]), np.array([p for _, p in prints], np.uint64)
    found = {}
    for i in np.argsort(ids):
        if ids[i] in found:
            continue
        found[ids[i]], todo = ids[i], [i]
        while todo:
            for j in np.flatnonzero(np.bitwise_count(values ^ values[todo.pop()]) <= radius):
                if ids[j] not in found:
                    found[ids[j]] = ids[i]
                    todo.append(j)
    return found


def test_job_matches_brute_force(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").collect()
    prints = [(d.doc_id, plain_fingerprint(d.text)) for d in docs]
    groups = plain_components(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in document_groups(spark, mid_dir).collect()}
    assert got == {d: (f"{p:016x}", groups[d]) for d, p in prints}
    assert len(set(groups.values())) < len(groups)


def test_odd_rows(spark):
    texts = [None, "", " \n", "Same words here", "same WORDS here", "same", "É a b", "é a b", "x y " * 9000, "x y " * 9000]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, "same", "other"), (5, "same", "other")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert len(got) == len(rows)
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows if i is not None]
    groups = plain_components(prints)
    assert {r.doc_id: r.component_id for r in got} == groups | {None: None}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_crowds_are_narrowed_without_losing_links(spark):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = {c ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randrange(1, 7)))) for c in centres for _ in range(500)}
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(sorted(prints))]
    links = near_links(spark.createDataFrame(rows, "fingerprint long, doc_id long"), crowd=20).collect()
    value = {i: p % 2**64 for p, i in rows}
    reached = {i: i for i in value}

    def root(i):
        while reached[i] != i:
            i = reached[i]
        return i

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        reached[y] = x
    assert {i: root(i) for i in value} == plain_components(list(value.items()))


def test_thresholds_keep_the_pigeonhole_sum():
    rng = np.random.default_rng(1)
    for total in (100, 10**6, 10**9):
        bits = (rng.random((500, 64)) < rng.random(64)).astype(float)
        for radius in (1, 3, 5):
            parts = allot(bits.T @ bits * total / 500, total, radius)
            assert sum(t + 1 for _, t in parts) == radius + 1
            assert sum(m.bit_count() for m, _ in parts) == np.bitwise_or.reduce([np.uint64(m) for m, _ in parts]).item().bit_count()
