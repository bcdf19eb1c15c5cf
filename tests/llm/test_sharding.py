import random
from collections import defaultdict

from tessera.llm.sharding import cut_points, document_shards, shard


def smallest_capacity(sizes, shards):
    """Dynamic programme over all contiguous partitions."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [0] + [min(max(best[j], sum(sizes[j:i])) for j in range(i)) for i in range(1, len(sizes) + 1)]
    return best[-1]


def test_cuts_reach_the_smallest_capacity(spark):
    rng = random.Random(3)
    for shards, n in ((1, 3), (3, 0), (3, 30), (5, 4), (5, 30)):
        sizes = [rng.choice([1, 5, 40, 300]) for _ in range(n)]
        loads = spark.createDataFrame([(2 * i, s) for i, s in enumerate(sizes)], "bucket int, bytes long")
        cuts = cut_points(loads, shards)
        assert len(cuts) < shards and cuts == sorted(set(cuts))
        sums = defaultdict(int)
        for i, s in enumerate(sizes):
            sums[sum(c <= 2 * i for c in cuts)] += s
        assert max(sums.values(), default=0) == smallest_capacity(sizes, shards)


def assert_sharded(rows, shards):
    slots, of_text = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        of_text[r.text].add(r.shard)
    assert set(slots) <= set(range(shards))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in of_text.values())


def test_odd_rows(spark):
    texts = [None, None, "", "", "é" * 10, "x" * 100_000, *["hot"] * 300, *map(str, range(200))]
    rows = [(None if i == 7 else i, t, "kept", -1) for i, t in enumerate(texts)] + [(3, "", "kept", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, slot int")
    got = shard(docs, 4).collect()
    assert len(got) == len(rows) and {r.lang for r in got} == {"kept"}
    assert_sharded(got, 4)
    assert {r.size for r in got if r.text == "é" * 10} == {36} and {r.size for r in got if r.text is None} == {16}
    assert shard(docs.limit(0)).count() == 0


def test_job_gives_even_shards(spark, mid_dir):
    rows = document_shards(spark, mid_dir)
    texts = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    got = rows.join(texts, "doc_id").collect()
    assert len(got) == texts.count()
    assert_sharded(got, 40)
    bytes_in = defaultdict(int)
    for r in got:
        assert r.size == len(r.text.encode()) + 16
        bytes_in[r.shard] += r.size
    assert len(bytes_in) == 40
    assert max(bytes_in.values()) < 1.2 * sum(bytes_in.values()) / 40


def test_runs_without_python_on_executors(spark, small_dir):
    plan = document_shards(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan
