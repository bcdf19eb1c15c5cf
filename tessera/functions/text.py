"""Text folding and key normalisation.

Spark has no Unicode normalisation function, so accent folding is a
``translate`` whose character table is derived once, on the driver, from
Python's ``unicodedata``: every code point whose canonical decomposition is a
base character followed only by combining marks maps to that base character.
Free-standing combining marks are then removed with a regular expression.
The result equals "canonical decomposition, then drop combining marks" for
all precomposed letters (Hangul syllables, which decompose into jamo rather
than marks, are left as they are).
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_col


def _is_mark(ch: str) -> bool:
    return unicodedata.category(ch).startswith("M")


@lru_cache(maxsize=1)
def accent_fold_table() -> tuple[str, str]:
    """Return ``(source, target)`` strings for ``F.translate``.

    Characters that decompose into marks only are placed after the mapped
    ones, without a target, so ``translate`` deletes them."""
    mapped_src: list[str] = []
    mapped_dst: list[str] = []
    deleted: list[str] = []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp < 0xE000 or 0xAC00 <= cp <= 0xD7A3:
            continue
        ch = chr(cp)
        if _is_mark(ch):
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        if _is_mark(decomposed[0]):
            if all(_is_mark(c) for c in decomposed):
                deleted.append(ch)
            continue
        if all(_is_mark(c) for c in decomposed[1:]):
            mapped_src.append(ch)
            mapped_dst.append(decomposed[0])
    return "".join(mapped_src + deleted), "".join(mapped_dst)


def fold_accents(col: Column | str) -> Column:
    """Canonical decomposition with combining marks dropped; case is kept."""
    src, dst = accent_fold_table()
    return F.regexp_replace(F.translate(as_col(col), src, dst), r"\p{M}+", "")


def fold_lower(col: Column | str) -> Column:
    """Accent-folded, lower-cased text, used for matching free-text messages."""
    return F.lower(fold_accents(col))


def address_key(col: Column | str) -> Column:
    """Join key for addresses: folded, upper-cased, every run of characters
    other than A-Z and 0-9 replaced by one space, then trimmed. Case, accents,
    commas and hyphens stop mattering; every word and number still does."""
    upper = F.upper(fold_accents(col))
    return F.trim(F.regexp_replace(upper, "[^A-Z0-9]+", " "))


def address_key_sql(expression: str) -> str:
    """:func:`address_key` as Spark SQL text, for functions defined in SQL."""
    src, dst = accent_fold_table()
    folded = f"regexp_replace(translate({expression}, '{src}', '{dst}'), '\\\\p{{M}}+', '')"
    return f"trim(regexp_replace(upper({folded}), '[^A-Z0-9]+', ' '))"


def normalise_tax_id(col: Column | str) -> Column:
    """Eleven-digit tax id text: keep ASCII digits, left-pad to 11 when 1 to 11
    remain, otherwise null. Punctuated, padded and zero-stripped spellings of
    the same id agree."""
    digits = F.regexp_replace(as_col(col), "[^0-9]", "")
    return F.when(F.length(digits).between(1, 11), F.lpad(digits, 11, "0"))
