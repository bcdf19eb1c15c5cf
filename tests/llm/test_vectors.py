import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.neighbours import embedding_neighbours, nearest
from tessera.llm.vector_groups import embedding_groups, similar_groups

ODD = [(900, None), (901, [0.0, 0.0, 0.0]), (902, [1.0, None, 0.0]), (903, [float("nan"), 1.0, 0.0]), (904, [float("inf"), 1.0, 0.0]), (905, []), (906, [1.0, 2.0])]
SHORT = [(910, [1.0, 2.0]), (911, [3.0, 4.0]), (912, [3.0, 0.0])]


def rows_of(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)


def plain_nearest(ids, x, queries, k):
    found = {}
    for q in queries:
        scores = x @ x[ids == q][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), scores[i]) for i in order]
    return found


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_neighbours_have_high_recall(spark, mid_dir):
    ids, x = rows_of(spark, mid_dir)
    want = plain_nearest(ids, x, ids[ids % 20 == 0], 20)
    got = by_query(embedding_neighbours(spark, mid_dir).collect())
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    score = {(q, i): s for q in want for i, s in zip(ids, x @ x[ids == q][0])}
    assert all(abs(score[q, i] - s) < 1e-12 for q, v in got.items() for i, s in v)


@pytest.mark.parametrize("held", [10, 1_000])
def test_neighbours_over_several_leaves_with_copies_and_odd_vectors(spark, monkeypatch, held):
    monkeypatch.setattr("tessera.llm.neighbours.LEAF_ROWS", 40)
    monkeypatch.setattr("tessera.llm.neighbours.MOST_LEAVES", 8)
    monkeypatch.setattr("tessera.llm.vectors.HELD_BYTES", held * 3 * 8)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) * rng.choice([0.5, 2], size=(400, 1))
    x[100:200] = x[100]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + ODD[:-1] + SHORT, "vec_id long, embedding array<double>")
    got = by_query(nearest(vectors, F.col("vec_id") % 5 == 0, 7).collect())
    want = plain_nearest(np.arange(400), x, range(0, 400, 5), 7)
    assert got.pop(910) == [(911, 11.0), (912, 3.0)]
    assert got.keys() == want.keys()
    assert sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) >= 0.9 * 7 * len(want)
    assert [i for i, _ in got[100]] == [i for i, _ in want[100]]
    few = by_query(nearest(vectors.where("vec_id < 3"), F.lit(True), 7).collect())
    assert [len(v) for v in few.values()] == [2, 2, 2]
    assert nearest(vectors.limit(0), F.lit(True)).count() == 0


def assert_groups(rows, ids, x, least=0.95):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}
    component = np.arange(len(ids))
    while (new := np.where(near, component, len(ids)).min(axis=1)).tolist() != component.tolist():
        component = new
    want = {int(i): (int(near[n].sum()) - 1, int(ids[component[n]]), bool(component[n] == n)) for n, i in enumerate(ids)}
    assert {i: got[i] for i in want} == want
    return want


def test_groups_match_brute_force(spark, mid_dir):
    assert_groups(embedding_groups(spark, mid_dir).collect(), *rows_of(spark, mid_dir))


@pytest.mark.parametrize("block_rows", [7, 4_000])
def test_groups_with_copies_and_odd_vectors(spark, monkeypatch, block_rows):
    monkeypatch.setattr("tessera.llm.vector_groups.BLOCK_ROWS", block_rows)
    monkeypatch.setattr("tessera.llm.vectors.HELD_BYTES", block_rows * 3 * 8)
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=(40, 3)), np.tile([[1.0, 2.0, 3.0]], (100, 1)), 1e-200 * rng.normal(size=(20, 3))])
    x[140:] = np.round(x[140:] * 1e200, 3)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + ODD, "vec_id long, embedding array<double>")
    got = similar_groups(vectors).collect()
    want = assert_groups(got, np.arange(len(x)), x)
    assert len(set(c for _, c, _ in want.values())) > 1
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got if r.vec_id >= 900} == {i: (0, i, True) for i, _ in ODD}
    assert similar_groups(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("held", [20, 1_000])
def test_groups_where_one_node_holds_many_blocks(spark, monkeypatch, held):
    monkeypatch.setattr("tessera.llm.vector_groups.BLOCK_ROWS", 20)
    monkeypatch.setattr("tessera.llm.vectors.HELD_BYTES", held * 8 * 8)
    monkeypatch.setattr("tessera.llm.vector_groups.MOST_NODES", 3)
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(size=(100, 8)), 1 + 0.1 * rng.normal(size=(200, 8))])
    vectors = spark.createDataFrame([(2 * i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert_groups(similar_groups(vectors).collect(), 2 * np.arange(len(x)), x)


def test_vectors_link_with_others_of_their_length(spark):
    rows = [(4, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [2.0, 4.1]), (1, [1.0, 2.0, 0.0]), (5, [1.0, 2.0, 0.1]), (6, [7.0]), (7, [0.0])]
    got = {tuple(r) for r in similar_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {(2, 2, 2, True), (3, 2, 2, False), (4, 2, 2, False), (1, 1, 1, True), (5, 1, 1, False), (6, 0, 6, True), (7, 0, 7, True)}
