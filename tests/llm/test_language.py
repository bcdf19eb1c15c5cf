from tessera.llm.language import document_languages, identify, train

# invented sentences in the manner of three languages
SAMPLES = {
    "en": "the weather in the north was thinking that this would be the other thing with which they had been ",
    "de": "der schnelle zug und die kleine stadt sind nicht weit von einander entfernt auch wenn es schneit ",
    "fr": "les oiseaux de la ville sont arrivés avec le printemps et nous avons mangé du pain très frais ",
}


def test_held_out_accuracy(spark, mid_dir):
    got = document_languages(spark, mid_dir)
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = got.join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    held = [r for r in rows if r.held_out and r.lang]
    assert 250 < len(held) < 420
    assert sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_mixtures(spark):
    labelled = spark.createDataFrame([(k, v) for k, v in SAMPLES.items()] + [(None, "x"), ("en", None)], "lang string, text string")
    model = train(labelled)
    texts = [None, "", " 12 34 …", "🙂", SAMPLES["de"] * 3000, "THE OTHER THING WITH THEM"]
    docs = spark.createDataFrame([(i, t, 7.0, "kept") for i, t in enumerate(texts)], "doc_id long, text string, score double, lang string")
    got = identify(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und"] * 4 + ["de", "en"]
    assert {r.lang for r in got} == {"kept"} and [r.score for r in got[:4]] == [0.0] * 4
    mixed = model.mixture((SAMPLES["en"] * 6 + SAMPLES["fr"] * 3).encode())
    assert list(mixed) == ["en", "fr"] and 0.55 < mixed["en"] < 0.8
    assert list(model.mixture(SAMPLES["fr"].encode())) == ["fr"]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify(docs, train(docs)).first().lang_pred == "und"
    assert identify(docs.limit(0), train(docs.limit(0))).count() == 0
