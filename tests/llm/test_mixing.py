from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.mixing import mix, mixed_documents


def test_weights_are_met(spark):
    rows = [(i, "x" * 99, "big" if i % 10 else "small", -1) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0)], "source string, weight double")
    mixed = mix(docs, weights)
    assert sorted(mixed.columns) == sorted(docs.columns)
    got = mixed.collect()
    count = Counter(r.source for r in got)
    assert abs(count["small"] - 15_000) < 500 and abs(count["big"] - 5_000) < 300
    copies = Counter(r.doc_id for r in got if r.source == "small")
    mean = sum(copies.values()) / 2000
    assert abs(sum((copies[i] - mean) ** 2 for i in range(0, 20_000, 10)) / 2000 - mean) < 0.1 * mean
    assert all(r.copy < copies[r.doc_id] for r in got if r.source == "small")
    assert Counter(r.doc_id for r in mix(docs, weights).collect()) == Counter(r.doc_id for r in got)
    assert Counter(r.doc_id for r in mix(docs, weights, seed=3).collect()) != Counter(r.doc_id for r in got)


def test_odd_rows_and_large_rates(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "", "a"), (2, "t" * 9_999, "b"), (3, "t", "c")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([(None, 1.0), ("a", 1.0), ("b", 1e-9)], "source string, weight double")
    count = Counter(r.source for r in mix(docs, weights).collect())
    assert abs(count[None] - 5_000) < 500 and abs(count["a"] - 5_000) < 500 and not count["c"]
    assert mix(docs.limit(0)).count() == 0


def test_job_keeps_about_one_epoch(spark, mid_dir):
    total = spark.read.parquet(f"{mid_dir}/documents.parquet").selectExpr("sum(octet_length(text))").first()[0]
    assert abs(mixed_documents(spark, mid_dir).selectExpr("sum(octet_length(text))").first()[0] / total - 1) < 0.2


def test_copies_follow_the_inverse_poisson_distribution(spark):
    from math import exp

    from tessera.llm.mixing import _uniform

    docs = spark.createDataFrame([(i, "x" * 9, "s") for i in range(3_000)], "doc_id long, text string, source string")
    copies = Counter(r.doc_id for r in mix(docs, epochs=1.7).collect())
    for doc_id, point in docs.select("doc_id", _uniform("doc_id", "text", F.lit(17), F.lit(1))).collect():
        times, term = 0, exp(-1.7)
        below = term
        while below <= point:
            times, term = times + 1, term * 1.7 / (times + 1)
            below += term
        assert copies[doc_id] == times
