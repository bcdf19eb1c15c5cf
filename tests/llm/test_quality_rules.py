import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.quality_rules import BASE, CURRENT, RULES, Policy, ablations, document_quality, ledger, passes


def plain_measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    repeated = {i + j for i, r in enumerate(runs) if times[r] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def measures(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words


def test_measures_of_odd_texts(spark):
    rng = random.Random(6)
    marks = ["a", "Zoë", "日本", "#", "x|y", "\x1c", "\xa0", "\x85", "12", "é"]
    gap = lambda: rng.choice([" ", " ", "\n", "\r\n", "\t ", "\v", "\f"])
    texts = ["".join(rng.choice(marks[: rng.randrange(1, 10)]) + gap() for _ in range(rng.randrange(0, 120))) for _ in range(80)]
    texts += [None, "", " \n ", "one\n\none\none ", "w " * 8, "w " * 9, " ".join(map(str, range(50_000))), texts[0]]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    rows = ledger(docs).collect()
    assert [measures(r) for r in sorted(rows)] == [plain_measures(t) for t in texts]
    assert ledger(docs.limit(0)).count() == 0


def test_policies_and_ablations_come_from_the_bits(spark):
    sound = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    texts = [sound, "short text", sound.upper(), (sound + " ") * 2, sound.replace(" ", "%% "), sound.upper().replace(" ", "%% "), None]
    entries = ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    names = lambda bits: {rule.name for i, rule in enumerate(RULES) if bits >> i & 1}
    failed = {r.doc_id: names(r.failures) for r in entries.collect()}
    assert failed == {0: set(), 1: {"few_words"}, 2: {"capitals"}, 3: {"repeated_words"}, 4: {"symbols"}, 5: {"capitals", "symbols"}, 6: {"few_words"}}
    policy = Policy(3, ("capitals", "symbols", "few_words"))
    assert {r.doc_id for r in entries.where(passes(policy)).collect()} == {0, 3}
    found = {r.rule: (r.version, r.failed, r.failed_alone) for r in ablations(entries, policy).collect()}
    assert found == {"capitals": (3, 2, 1), "symbols": (3, 2, 1), "few_words": (3, 2, 2)}


def test_job_tells_labelled_documents_apart(spark, mid_dir):
    rows = document_quality(spark, mid_dir)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    for r in rows.collect():
        n_words, *_, n_repeat_words = plain_measures(texts[r.doc_id])
        assert measures(r) == plain_measures(texts[r.doc_id])
        assert r.base_failed == (n_words < 20 or 100 * n_repeat_words > 30 * n_words)
        assert not (r.base_failed and r.kept)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    judged = rows.join(labels, "doc_id").where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in judged.collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1
    assert set(BASE.rules) < set(CURRENT.rules)
