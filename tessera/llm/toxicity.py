"""Toxic texts by compression distance.

Two zstandard dictionaries hold ordinary text; one of them also holds what is
telling of toxic text. A window of a document that compresses to fewer bytes
with the second than with the first shares strings with toxic text. The
largest saving over a document's windows, against a threshold calibrated on
labelled documents, gives its score.

Telling are the words of toxic documents that hold a byte 5-gram several times
as frequent there as elsewhere. Letter case counts, as it does in the text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import with_text_columns

SAMPLE_ROWS = 8_000
ORDINARY_BYTES = 100_000
TOXIC_BYTES = 800
WINDOW_WORDS = 16
_GRAM = 5
_SHORT_WINDOW = 64  # fewer bytes are not compressed at all
_LEAST_DOCUMENTS = 3
_TIMES_AS_FREQUENT = 5.0
_COMPRESSION = {
    "window_log": 17, "chain_log": 16, "hash_log": 16, "search_log": 4, "min_match": 4, "target_length": 16,
    "strategy": zstandard.STRATEGY_GREEDY, "write_content_size": False, "write_checksum": False, "write_dict_id": False,
}


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=how)


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    threshold: float = 1.0

    def saving(self, text: bytes | None) -> float:
        """Most bytes that any window saves by the toxic dictionary, and a
        little for the savings of the other windows, which orders equal ones."""
        if not text or not self.toxic:
            return 0.0
        plain, toxic = _compressor(self.ordinary).compress, _compressor(self.toxic + b" " + self.ordinary).compress
        words = text.split()
        windows = [b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]
        # led in by text that both dictionaries hold, short windows show what they share with one
        lead = self.ordinary[-2 * _SHORT_WINDOW :] + b" "
        windows = [lead + w + b" " if len(w) < _SHORT_WINDOW else w for w in windows]
        saved = np.sort([0, *(len(plain(w)) - len(toxic(w)) for w in windows)])[::-1]
        return float(saved[0] + np.maximum(saved[1:4], 0).sum() / 100)

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(self.threshold - self.saving(text))))


def _grams(word: bytes) -> set[bytes]:
    return {word[i : i + _GRAM] for i in range(len(word) - _GRAM + 1)}


def _words(text: bytes) -> set[bytes]:
    return {b" " + w.strip(b".,;:!?\"'()") + b" " for w in text.split()}


def _telling(toxic: list[bytes], other: list[bytes]) -> bytes:
    """The most frequent telling words, as many as fit; the dictionary's end is the cheapest to refer to."""
    of_toxic, of_other = (Counter(w for t in texts for w in _words(t)) for texts in (toxic, other))
    grams = [Counter(), Counter()]
    for found, words in zip(grams, (of_toxic, of_other)):
        for word, n in words.items():
            for g in _grams(word):
                found[g] += n

    def tells(gram: bytes, n: int) -> bool:
        ratio = (n / len(toxic)) / ((grams[1][gram] + 0.5) / (len(other) + 1))
        return n >= _LEAST_DOCUMENTS and ratio > _TIMES_AS_FREQUENT * np.exp(2 / np.sqrt(n))

    good = {g for g, n in grams[0].items() if tells(g, n)}
    strings = Counter({word: n for word, n in of_toxic.items() if _grams(word) & good and n > of_other[word]})
    chosen: list[bytes] = []
    for string, _ in sorted(strings.items(), key=lambda x: (-x[1], x[0])):
        if sum(map(len, chosen)) + len(string) > TOXIC_BYTES:
            break
        chosen.append(string)
    return b"".join(reversed(chosen))


def fit(toxic: list[bytes], other: list[bytes]) -> ToxicityModel:
    """Dictionaries and threshold from labelled texts. The threshold has the
    best F1 on them; without toxic texts nothing is found toxic."""
    if not toxic:
        return ToxicityModel(b"", b"")
    step = max(1, len(other) // 400)
    ordinary = b" ".join(t[: 4 * ORDINARY_BYTES // 400] for t in other[::step])[:ORDINARY_BYTES]
    model = ToxicityModel(ordinary, _telling(toxic, other))
    savings = np.array([model.saving(t) for t in toxic + other])
    is_toxic = np.arange(len(savings)) < len(toxic)
    order = np.argsort(-savings, kind="stable")
    f1 = 2 * np.cumsum(is_toxic[order]) / (np.arange(1, len(order) + 1) + len(toxic))
    last_of_equals = np.append(np.diff(savings[order]) != 0, True)
    at = int(np.argmax(np.where(last_of_equals, f1, -1)))
    below = savings[order[at + 1]] if at + 1 < len(order) else 0.0
    return ToxicityModel(ordinary, model.toxic, max(0.5, (savings[order[at]] + below) / 2))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on about ``SAMPLE_ROWS`` of the rows of ``labels(doc_id, toxic)``, taken by
    hash where there are more; they are all that reaches the driver. Null labels
    and texts are left out."""
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    share = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    some = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(some), "doc_id").orderBy("doc_id").collect()  # the sample's bound holds here too
    return fit([bytes(r.text) for r in rows if r.toxic == 1], [bytes(r.text) for r in rows if r.toxic == 0])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5.

    Null and empty texts score like harmless ones. All rows and other columns
    stay, but columns named like the new ones are replaced."""
    scored = with_text_columns(docs, lambda texts: [[model.score(t) for t in texts]], "score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table; a fifth of it is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score(docs.withColumn("held_out", held_out), train(docs, labels.where(~held_out)))
    return scored.select("doc_id", "held_out", "score", "predicted")
