"""Quality rules on texts, kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit for each rule that failed, so that a new policy, a set of rules with
a version, is a test of bits and never reads the texts again. What each rule of
a policy costs comes from the ledger too: documents are counted by their bits,
of which there are few combinations, and the counts are taken apart by rule.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored, with_text_columns

WINDOW_WORDS = 8
_SPACES = b" \t\n\v\f\r"
_CAPITALS, _SMALL = (bytes(range(ord(a), ord(z) + 1)) for a, z in ("AZ", "az"))
_LETTERS = _CAPITALS + _SMALL + bytes(range(128, 256))
_NEITHER = bytes(b for b in range(128) if b not in _LETTERS + _SPACES)
_CONTINUATION = bytes(range(0x80, 0xC0))  # all but the first byte of a character
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words", "n_capitals", "n_small")


@dataclass(frozen=True)
class Rule:
    """``fails`` takes a document's measurements, by name. The place in ``RULES`` is
    the rule's bit, so new rules go to the end and none is taken out."""

    name: str
    fails: Callable[[dict[str, np.ndarray]], np.ndarray]


RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_words", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 40 * m["n_lines"]),
    Rule("word_length", lambda m: (2 * m["word_chars"] < 5 * m["n_words"]) | (m["word_chars"] > 30 * m["n_words"])),
    Rule("words_without_letters", lambda m: 100 * m["n_letter_words"] < 70 * m["n_words"]),
    Rule("capitals", lambda m: m["n_capitals"] > m["n_small"]),
)


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails none of ``rules``."""

    version: int
    rules: tuple[str, ...]

    @property
    def bits(self) -> int:
        return sum(1 << i for i, rule in enumerate(RULES) if rule.name in self.rules)


BASE = Policy(1, ("few_words", "repeated_words"))
CURRENT = Policy(2, tuple(rule.name for rule in RULES))


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words within runs of ``window`` words, a power of two, that occur more than once."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    runs, length = np.array([numbers.setdefault(w, len(numbers)) for w in words]), 1
    while length < window:  # number the runs of twice the length by their halves
        pairs = runs[:-length] * (runs.max() + 1) + runs[length:]
        runs, length = np.unique(pairs, return_inverse=True)[1], 2 * length
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    return int((np.cumsum(change) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """One number for each of ``_MEASURES``. Words are divided by ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if not line.isspace() and line]
    without = lambda some: len(text.translate(None, some))
    return (
        len(words), without(_SPACES + _CONTINUATION), len(text) - without(b"#*$%&|<>"), len(lines), len(lines) - len(set(lines)),
        repeated_words(words), len(text.translate(None, _NEITHER).split()), len(text) - without(_CAPITALS), len(text) - without(_SMALL),
    )


def _columns(texts: list[bytes | None]) -> list[np.ndarray]:
    measures = dict(zip(_MEASURES, np.array([measure(t or b"") for t in texts], np.int64).reshape(-1, len(_MEASURES)).T))
    failures = sum(rule.fails(measures).astype(np.int64) << i for i, rule in enumerate(RULES))
    return [*measures.values(), failures]


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, but with its measurements and ``failures``, a bit for
    each of ``RULES``. Null texts count as empty, and fail for their few words.
    All rows stay, repeated ones alike; columns named like the new ones are replaced."""
    made = with_text_columns(docs, _columns, ", ".join(f"{name} long" for name in (*_MEASURES, "failures")))
    return made.drop("text")


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.bits)) == 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does to the documents of a ledger: ``version``,
    ``rule``, ``failed``, and ``failed_alone``, those that would stay without the rule."""
    bits = F.col("failures").bitwiseAND(F.lit(policy.bits)).alias("bits")
    counts = entries.groupBy(bits).agg(F.count(F.lit(1)).alias("n"))
    rules = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if r.name in policy.rules]
    by_rule = counts.select("bits", "n", F.explode(F.array(*rules)).alias("x")).select("bits", "n", "x.*")
    has = F.col("bits").bitwiseAND(F.col("bit")) != 0
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    found = by_rule.groupBy("rule").agg(total(has).alias("failed"), total(F.col("bits") == F.col("bit")).alias("failed_alone"))
    return found.select(F.lit(policy.version).alias("version"), "rule", "failed", "failed_alone")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of the whole ``documents`` table under the current policy."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    entries = stored(ledger(docs), "quality-ledger")
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return entries.select(*shown, (~passes(BASE)).alias("base_failed"), passes(CURRENT).alias("kept"), "failures")
