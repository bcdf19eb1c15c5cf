import random

from tessera.llm.toxicity import ToxicityModel, document_toxicity, fit, score, train


def test_held_out_accuracy(spark, mid_dir):
    rows = document_toxicity(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("toxic is not null")
    assert rows.count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    held = rows.join(labels, "doc_id").where("held_out").collect()
    toxic, other = ([r.score for r in held if r.toxic == x] for x in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in other)
    # six toxic documents are held out at this size
    assert wins > 0.75 * len(toxic) * len(other)
    assert sum(r.predicted == r.toxic for r in held) > 0.9 * len(held)


def test_finds_a_window_within_a_long_text_and_leaves_odd_texts_alone(spark):
    # made-up words stand for insults
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ba", "re", "to", "mi", "sul", "en"]) for _ in range(3))
    plain = lambda n: " ".join(word() for _ in range(n))
    toxic = [f"{plain(30)} {rng.choice(['grobnik', 'fuzzwump'])} {plain(30)}" for _ in range(60)]
    model = fit([t.encode() for t in toxic], [plain(60).encode() for _ in range(300)])
    texts = [None, "", "\n", plain(20_000), plain(9_000) + " you grobnik " + plain(9_000), "grobnik fuzzwump"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = score(docs, model).orderBy("doc_id").collect()
    assert [r.predicted for r in got] == [0, 0, 0, 0, 1, 1]
    assert all(0 <= r.score <= 1 for r in got)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (None, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = train(docs, labels)
    assert model == ToxicityModel(b"", b"")
    assert {r.predicted for r in score(docs, model).collect()} == {0}
    assert score(docs.limit(0), model).count() == 0
