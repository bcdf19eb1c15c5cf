"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with their own tests (Luhn, number ranges) find what is
personal data for sure. Looser generators propose more spans, which may
overlap. Boosted trees judge each proposal by its format and its context. They
learn from the strict finds, rewritten in the loose forms that people use (no
plus sign, other separators, "(at)"), against the other numbers of the texts. A
threshold calibrated for precision selects the proposals that are added.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored, with_text_columns

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
LEAST_SPANS = 20  # in each half of the texts, else nothing is learnt
FEATURES = 22
_VALUES = 256  # a feature is a small whole number from -1 on, kept as a byte
_UNIT = 1 << 24  # gradients are added up as whole numbers, in any order with one result
_AROUND = 40  # characters of context kept around an example
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PATTERNS = {
    # starts only where digits start, so that a long run of digits is read once
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_PROPOSALS = {
    "email": re.compile(r"[\w.%+-]{1,64}(?:@|\x20?[\[(]at[\])]\x20?)[\w-]{1,63}(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]{1,63}){1,5}"),
    "number": re.compile(r"[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9]){6,22}"),
}
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    if kind == "card":
        return 12 <= len(d := _digits(found)) <= 19 and luhn(d)
    return kind == "email" or 9 <= len(_digits(found)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """A local part, an @ and a domain with a dot, looked for from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, (done := domain.end())
        at = text.find("@", at + 1)


def certain(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every strict match, by start, then kind."""
    found = [("email", start, end) for start, end in _emails(text)]
    for kind in KINDS[1:]:
        found += [(kind, m.start(), m.end()) for m in _PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    return sorted(found, key=_order)


def _order(span: tuple[str, int, int]) -> tuple:
    return span[1], KINDS.index(span[0]), span[2]


def proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that might be personal data; a number is proposed as each kind of number."""
    if any(mark in text for mark in ("@", "(at)", "[at]")):
        for m in _PROPOSALS["email"].finditer(text):
            yield "email", m.start(), m.end()
    for m in _PROPOSALS["number"].finditer(text):
        for kind in KINDS[1:]:
            yield kind, m.start(), m.end()


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span."""
    found = text[start:end].lstrip("+(")
    digits = _digits(found)
    numbers = re.findall("[0-9]+", found)
    groups = [len(g) for g in numbers]
    fits = {
        "ip": len(groups) == 4 and max(groups) <= 3 and max(map(int, numbers)) <= 255,
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }
    before, after = text[max(0, start - 24) : start], text[end : end + 12]
    return [
        float(KINDS.index(kind)), float(len(found)), float(len(digits)), float(len(groups)), float(max(groups, default=0)), float(min(groups, default=0)),
        float(groups[-1] if groups else 0), float(found.count(".")), float(found.count("-")), float(found.count(" ")), float(found.count("(") + found.count(")")),
        float(sum(map(str.isalpha, found))), float(digits[:1] or -1), float(len(set(digits))), float(before[-1:].isspace() or not before), float(after[:1].isspace() or not after),
        float(sum(map(str.isdigit, before))), float(sum(map(str.isdigit, after))), float(any(c in before[-3:] for c in "=\"':#")), float("\n" in before[-2:]),
        float(fits.get(kind, True)), float(any(good for other, good in fits.items() if other != kind)),
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """Logistic boosting of trees with two levels; each is (feature, cut, then both pairs below, four values)."""

    trees: tuple = ()
    base: float = -9.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for (f, cut), below, values in self.trees:
            right = x[:, f] > cut
            leaf = np.where(right, 2 + (x[:, below[1][0]] > below[1][1]), x[:, below[0][0]] > below[0][1])
            total += np.asarray(values)[leaf.astype(int)]
        return total


Spans = tuple[list[bytes], list[bytes], list[int]]  # features of the proposals of each span, whether each is right, and how often


def _proposals(spans: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, right, n = spans
    times = np.repeat(np.asarray(n, np.int64), [len(r) for r in right])
    return np.frombuffer(b"".join(codes), np.uint8).reshape(-1, FEATURES), np.frombuffer(b"".join(right), np.uint8), times


def _sums(spans: Spans, trees: BoostedTrees | None, top: tuple[int, float] | None) -> np.ndarray:
    """Gradient and weight (without ``trees`` yet: right ones and all) by side of the
    split ``top``, feature and value."""
    codes, right, n = _proposals(spans)
    x = codes - 1.0
    if trees is None:
        parts = [n * right, n]
    else:
        share = 1 / (1 + np.exp(-trees.raw(x)))
        parts = [n * np.rint(_UNIT * part) for part in (right - share, share * (1 - share))]
    side = np.zeros(len(x), int) if top is None else (x[:, top[0]] > top[1]).astype(int)
    cells = ((side[:, None] * FEATURES + np.arange(FEATURES)) * _VALUES + codes).ravel()
    return np.stack([np.bincount(cells, np.repeat(part, FEATURES), 2 * FEATURES * _VALUES) for part in parts]).astype(np.int64)


def _split(sums: np.ndarray, cuts: np.ndarray) -> tuple[tuple[int, float], list[float]]:
    """Feature and cut with the greatest gain, and the steps of both sides."""
    (g, w), (all_g, all_w) = sums.cumsum(axis=2), sums[:, 0].sum(axis=1)
    gain = np.where(cuts, g**2 / (w + 1) + (all_g - g) ** 2 / (all_w - w + 1), -1.0)
    f, code = np.unravel_index(int(gain.argmax()), gain.shape)
    left, rest = g[f, code] / (w[f, code] + 1), (all_g - g[f, code]) / (all_w - w[f, code] + 1)
    return (int(f), float(code - 1)), [float(left), float(rest)]


def boost(sums: Callable[[BoostedTrees | None, tuple | None], np.ndarray], rounds: int = 30, rate: float = 0.4) -> BoostedTrees:
    """Trees from the ``sums`` over all examples, which is all that they need to know."""
    right, n = sums(None, None).reshape(2, 2, FEATURES, _VALUES)[:, 0]
    positive, count = int(right[0].sum()), int(n[0].sum())
    if not 0 < positive < count:
        return BoostedTrees()
    cuts = np.zeros((FEATURES, _VALUES), bool)
    for f, upto in enumerate(n.cumsum(axis=1)):  # quantiles
        cuts[f, np.searchsorted(upto, np.floor(np.linspace(0, 0.95, 12) * (count - 1)), side="right")] = True
    model = BoostedTrees((), float(np.log(positive / (count - positive))))
    for _ in range(rounds):
        top, _steps = _split(sums(model, None).reshape(2, 2, FEATURES, _VALUES)[:, 0] / _UNIT, cuts)
        sides = sums(model, top).reshape(2, 2, FEATURES, _VALUES) / _UNIT
        below, steps = zip(*(_split(sides[:, side], cuts) for side in (0, 1)))
        model = BoostedTrees((*model.trees, (top, below, tuple(rate * step for side in steps for step in side))), model.base)
    return model


@dataclass(frozen=True)
class PersonalDataModel:
    trees: BoostedTrees = BoostedTrees()
    threshold: float = np.inf

    def spans(self, text: str) -> tuple[list, list]:
        """Certain spans, and all of them: a proposal is added if it passes and
        overlaps none already taken, the likeliest first."""
        sure = certain(text)
        more = [s for s in proposed(text) if not any(s[1] < e and b < s[2] for _, b, e in sure)]
        if not more or not self.trees.trees:
            return sure, sure
        likely, taken = self.trees.raw(np.array([features(text, *s) for s in more])), list(sure)
        for i in np.argsort(-likely, kind="stable"):
            if likely[i] < self.threshold:
                break
            if not any(more[i][1] < e and b < more[i][2] for _, b, e in taken[len(sure) :]):
                taken.append(more[i])
        return sure, sorted(taken, key=_order)

    def columns(self, texts: list[bytes | None]) -> list:
        found = [self.spans((t or b"").decode("utf-8", "replace")) for t in texts]
        return [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in column] for column in zip(*found)]


def loosened(kind: str, found: str, way: int) -> str:
    """A strict find in one of the forms that the strict patterns miss."""
    if kind == "email":
        at, dot = ((" (at) ", "."), ("[at]", "."), (" (at) ", " (dot) "))[way % 3]
        name, domain = found.split("@")
        return name + at + domain.replace(".", dot)
    if kind == "ip":
        return found.replace(".", ("-", " ", ". ")[way % 3])
    if kind == "card":
        digits = _digits(found)
        return (".", "/", "- ")[way % 3].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    number = found.lstrip("+")
    return number if way % 3 == 0 else re.sub("[^0-9]+", ".-"[way % 3 - 1], number)


def _examples(text: str) -> Iterator[tuple[bytes, bytes]]:
    """For each span, the features of its proposals and whether each is right about it."""
    for span in _judged(text):
        yield b"".join(bytes(min(_VALUES - 1, int(x) + 1) for x in found) for found, _ in span), bytes(right for _, right in span)


def _judged(text: str) -> Iterator[list[tuple[list[float], bool]]]:

    def judged(text: str, right) -> Iterator[list[tuple[list[float], bool]]]:
        spans: dict[tuple[int, int], list] = {}
        for k, b, e in proposed(text):
            spans.setdefault((b, e), []).append((features(text, k, b, e), right(k, b, e)))
        yield from spans.values()

    sure = certain(text)
    for kind, start, end in sure:
        before, after = text[max(0, start - _AROUND) : start], text[end : end + _AROUND]
        before, after = (re.sub("[0-9@]", "x", x) for x in (before, after))  # other finds nearby are examples of their own
        for way in range(3):
            loose = loosened(kind, text[start:end], way)
            begins, ends = len(before), len(before) + len(loose)
            yield from judged(before + loose + after, lambda k, b, e: k == kind and abs(b - begins) <= 1 and abs(e - ends) <= 1)
    known = [(start, end) for _, start, end in sure]
    for some in judged(text, lambda k, b, e: any(b < end and start < e for start, end in known)):
        if not any(right for _, right in some):
            yield some


def _likeliest(spans: Spans, trees: BoostedTrees) -> Iterator[tuple[int, int, int]]:
    """For each span its likeliest proposal: how likely (in thousandths), whether it is right, and how often."""
    codes, right, _ = _proposals(spans)
    raw, start = np.floor(1000 * np.clip(trees.raw(codes - 1.0), -50, 50)).astype(int), 0
    for of_span, n in zip(spans[1], spans[2]):
        best = start + int(raw[start : start + len(of_span)].argmax())
        yield int(raw[best]), n * int(right[best]), n
        start += len(of_span)


def _threshold(levels: list[tuple[int, int, int]]) -> float:
    """The lowest level at which the proposals from there on are right often enough.
    What is less likely than not is never added."""
    level, right, n = np.array(sorted(levels, reverse=True)).T
    last_of_equals = np.append(np.diff(level) != 0, True)
    enough = np.flatnonzero((right.cumsum() >= PRECISION * n.cumsum()) & last_of_equals)
    return max(0.0, level[enough[-1]] / 1000) if len(enough) else np.inf


def fit(texts: list[str]) -> PersonalDataModel:
    """Trees from one half of the texts, and the threshold from the other."""
    halves = [[span for text in texts[half::2] for span in _examples(text)] for half in (0, 1)]
    if min(map(len, halves)) < LEAST_SPANS:
        return PersonalDataModel()
    learnt, judged = (([codes for codes, _ in half], [right for _, right in half], [1] * len(half)) for half in halves)
    trees = boost(lambda *how: _sums(learnt, *how))
    return PersonalDataModel(trees, _threshold(list(_likeliest(judged, trees))))


def _all_examples(docs: DataFrame) -> DataFrame:
    """The spans of all texts, by half of the texts; of equal texts, one counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (key, place, *span) for key, text in zip(*(c.to_pylist() for c in batch.columns))
                for place, span in enumerate(_examples(text.decode("utf-8", "replace")))
            ]
            if rows:
                types = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["key", "place", "codes", "right"])

    texts = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text"), F.col("text").cast("binary"))
    spans = texts.mapInArrow(run, "key long, place int, codes binary, right binary").distinct()
    return spans.groupBy(F.pmod("key", F.lit(2)).alias("half"), "codes", "right").agg(F.count(F.lit(1)).alias("n"))


def train(docs: DataFrame) -> PersonalDataModel:
    """Like :func:`fit`, on all texts: Spark adds up what each tree and the threshold
    need, and only these sums, whose number is fixed, reach the driver."""
    spans = stored(_all_examples(docs), "personal-examples")
    sizes = {r.half: r.n for r in spans.groupBy("half").agg(F.sum("n").alias("n")).collect()}
    if min(sizes.get(half, 0) for half in (0, 1)) < LEAST_SPANS:
        return PersonalDataModel()
    learnt, judged = (spans.where(F.col("half") == half).select("codes", "right", "n") for half in (0, 1))

    def sums(*how) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                added = _sums(tuple(c.to_pylist() for c in batch.columns), *how)
                cells = np.flatnonzero(added.any(axis=0))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (cells, *added[:, cells])], ["cell", "a", "b"])

        total = np.zeros((2, 2 * FEATURES * _VALUES), np.int64)
        for cell, *added in learnt.mapInArrow(run, "cell long, a long, b long").groupBy("cell").agg(F.sum("a"), F.sum("b")).collect():
            total[:, cell] = added
        return total

    trees = boost(sums)

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*_likeliest(tuple(c.to_pylist() for c in batch.columns), trees))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["level", "right", "n"])

    counted = judged.mapInArrow(levels, "level long, right long, n long").groupBy("level").agg(F.sum("right"), F.sum("n"))
    return PersonalDataModel(trees, _threshold([tuple(r) for r in counted.collect()]))


def find(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``docs`` with ``certain_spans`` and ``spans``, arrays of (kind, start, end) in code
    points, by start. Null and empty texts have none. All rows and other columns
    stay, but columns named like the new ones are replaced."""
    return with_text_columns(docs, model.columns, f"certain_spans {_SPANS}, spans {_SPANS}")


def redact(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets;
    of spans that overlap, all up to the last end are one. Null texts stay null."""

    def clean(texts: list[bytes | None]) -> list:
        return [[None if t is None else _redacted(t.decode("utf-8", "replace"), model) for t in texts]]

    cleaned = with_text_columns(docs, clean, "_redacted string")
    return cleaned.withColumn("text", F.col("_redacted")).select(docs.columns)


def _redacted(text: str, model: PersonalDataModel) -> str:
    parts, at = [], 0
    for kind, start, end in model.spans(text)[1]:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _listed(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: certain finds counted by kind
    and as a checksum, and all finds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find(docs, train(docs))
    kinds = F.col("certain_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("certain_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
