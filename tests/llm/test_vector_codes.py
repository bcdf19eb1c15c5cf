import hashlib

import numpy as np
import pytest

from tessera.llm.vector_codes import Orchard, decode, embedding_codes, encode, train

ODD = [(900, None, 1), (902, [1.0, None], 1), (903, [float("nan"), 1.0], 1), (904, [float("inf"), 1.0], 1), (905, [], 1)]


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Every part against every entry, in Python integers."""
    rows = sorted(rows)
    x = [[int(np.floor(256 * c)) for c in v] for _, v in rows]
    width = len(x[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in x]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut:
                own[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(o) for c in zip(*o)] if o else entry for o, entry in zip(own, book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    codes = {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for (i, _), f in zip(rows, found)}
    return codes, hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()


def test_orchard_search_equals_comparing_all():
    rng = np.random.default_rng(2)
    for size in (1, 2, 64):
        entries, x = rng.integers(-4, 4, (size, 3)), rng.integers(-6, 6, (500, 3))  # many ties and equal entries
        apart = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
        best, reached = Orchard(entries).nearest(x)
        assert (best == apart.argmin(axis=1)).all() and (reached == apart.min(axis=1)).all()


def test_codes_match_plain_integers(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    codes, checksum = plain_codes([(r.vec_id, r.embedding) for r in rows if r.embedding])
    got = embedding_codes(spark, small_dir).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == codes
    assert {r.codebooks_sha256 for r in got} == {checksum}
    label, sums = {r.vec_id: r.label for r in rows}, {}
    for i, (_, error) in codes.items():
        sums[label[i]] = sums.get(label[i], 0) + error
    assert all(r.label_error == sums[label[r.vec_id]] for r in got)


def test_odd_vectors_lengths_and_columns(spark):
    rng = np.random.default_rng(4)
    long, short = rng.normal(size=(90, 8)), np.round(rng.normal(size=(30, 3)))
    rows = [(i, v.tolist(), None) for i, v in enumerate(long)] + [(200 + i, v.tolist(), None) for i, v in enumerate(short)]
    vectors = spark.createDataFrame(rows + [(500, [1e300] * 8, None)] + rows[:5] + ODD, "vec_id long, embedding array<double>, code int")
    books = train(vectors, parts=4, entries=16, rounds=3)
    assert {length: book.shape for length, book in books.items()} == {8: (4, 16, 2), 3: (4, 16, 1)}
    got = encode(vectors, books).collect()
    assert sorted(r.vec_id for r in got) == sorted([r[0] for r in rows] + [0, 1, 2, 3, 4, 500])
    near = {r.vec_id: r for r in got if r.vec_id < 90}
    back = decode(np.array([list(near[i].code) for i in range(90)]), books[8], 8)
    for i in range(90):  # the error is that of the integers, half a step at most per component
        assert ((back[i] - long[i]) ** 2).sum() == pytest.approx(near[i].error / 256**2, abs=0.2)
    assert train(vectors.limit(0)) == {} and encode(vectors, {}).count() == 0
