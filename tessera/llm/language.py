"""Languages of each document as a mixture, by expectation-maximisation.

Each language is a distribution over hashed byte trigrams, counted over all
labelled documents. A document's trigrams are taken as drawn from a mixture
of the languages, whose proportions expectation-maximisation estimates. The
languages it holds are the largest proportions whose likelihood, less a
penalty for each language, is the highest; the first of them is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import with_text_columns

UNKNOWN = "und"
GRAM_BITS = 14
_ROUNDS = 20
_SMOOTHING = 0.02
# letters of ASCII in lower case, all bytes of other letters, and one space for anything else
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def trigrams(text: bytes) -> np.ndarray:
    """Hashed trigrams of a text and its edges."""
    b = np.frombuffer(b" " + text.translate(_PLAIN) + b" ", np.uint8).astype(np.uint32)
    mixed = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - GRAM_BITS)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    gram_share: np.ndarray  # of each trigram in each language

    def mixture(self, text: bytes | None) -> dict[str, float]:
        """Proportions of the languages a text holds, the largest first; none without a letter."""
        if not self.languages or text is None or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return {}
        counts = np.bincount(trigrams(text), minlength=1 << GRAM_BITS)
        seen = np.flatnonzero(counts)
        times, likely = counts[seen].astype(float), self.gram_share[seen]
        share, fit = _proportions(times, likely)
        order = np.argsort(-share, kind="stable")
        penalty = np.log(times.sum() + 1)
        best, chosen = -np.inf, None
        for size in range(1, len(order) + 1):
            if fit - size * penalty <= best:  # no larger set can fit better than all languages do
                break
            own, value = _proportions(times, likely[:, order[:size]])
            if value - size * penalty > best:
                best, chosen = value - size * penalty, own
        return {self.languages[order[i]]: float(chosen[i]) for i in np.argsort(-chosen, kind="stable")}

    def best(self, texts: list[bytes | None]) -> list:
        """The main language of each text and its proportion."""
        found = [next(iter(self.mixture(x).items()), (UNKNOWN, 0.0)) for x in texts]
        return [[x for x, _ in found], [min(1.0, s) for _, s in found]]


def _proportions(times: np.ndarray, likely: np.ndarray) -> tuple[np.ndarray, float]:
    """Maximum-likelihood mixture and its log likelihood."""
    share = np.full(likely.shape[1], 1 / likely.shape[1])
    if len(share) > 1:
        for _ in range(_ROUNDS):
            share = share * (likely.T @ (times / (likely @ share))) / times.sum()
    return share, float(times @ np.log(likely @ share))


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs(text, lang)`` with both; ties and repeated
    rows count as often as they come. Every language is learned, so the model
    grows with their number. Without any labels every text is ``und``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                own = counts.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))
                own += np.bincount(trigrams(text), minlength=1 << GRAM_BITS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(own[seen])], ["lang", "gram", "n"])

    labelled = docs.where("lang is not null and text is not null").select("lang", F.col("text").cast("binary").alias("text"))
    counts = labelled.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_lang = counts.groupBy("lang").agg(F.sum("n").alias("total"), F.collect_list(F.struct("gram", "n")).alias("grams"))
    rows = by_lang.orderBy(F.desc("total"), "lang").collect()
    shares = np.full((1 << GRAM_BITS, len(rows)), _SMOOTHING)
    for i, row in enumerate(rows):
        grams = np.array(row.grams, np.int64)
        shares[grams[:, 0], i] += grams[:, 1]
    return LanguageModel([r.lang for r in rows], shares / shares.sum(axis=0))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text in that
    language. Null texts and texts without a letter are ``und`` with score 0. All
    rows and other columns stay, but columns named like the new ones are replaced."""
    return with_text_columns(docs, model.best, "lang_pred string, score double")


def _remainder(doc_id: str, parts: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole ``documents`` table; a third of it is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False)))
    model = train(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
