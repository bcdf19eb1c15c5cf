import corpus_pipeline
import numpy as np

# made-up documents; the address and the number belong to nobody
DOCS = [
    (1, "The weather in the north was cold and the roads were closed for days", "en", "a", 5),
    (2, "the weather in the north was cold and the roads were closed for days", "en", "b", 5),
    (3, "Write to jo@example.org or call +1 (212) 555-0188 before the end of the week", "en", "a", 5),
    (4, "12345 ... 678", None, "a", 5),
    (5, None, "en", None, None),
]


def test_each_stage_takes_effect(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, None)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["language"]) == {1, 2, 3}
    assert set(kept["near_duplicates"]) == {1, 3}
    assert kept["personal_data"][3] == "Write to <email> or call <phone> before the end of the week"
    assert set(kept["mixing"]) <= {1, 3}


def test_whole_run(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    assert pieces and all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in pieces)
