"""Text functions against their plain-Python definitions, on random text."""

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions.text import address_key, fold_accents, normalise_tax_id

ALPHABET = st.characters(
    min_codepoint=0x20, max_codepoint=0x2FFF, exclude_categories=("Cs", "Cc", "Co", "Cn")
)
PORTUGUESE = st.sampled_from(list("aáàâãeéêiíoóôõuúüçAÁÀÂÃEÉÊIÍOÓÔÕUÚÇ -,.0123456789/ºª"))


def _fold(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))


def _address_key(text: str) -> str:
    return re.sub("[^A-Z0-9]+", " ", _fold(text).upper()).strip(" ")


def _tax_id(text):
    if text is None:
        return None
    digits = "".join(c for c in text if "0" <= c <= "9")
    return digits.rjust(11, "0") if 1 <= len(digits) <= 11 else None


def _run(spark, values, column):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(column(df.v)).collect()]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=60))
def test_accent_folding_matches_canonical_decomposition(spark, values):
    # Hangul syllables decompose into letters, not marks; they are left out
    values = [v for v in values if not any(0xAC00 <= ord(c) <= 0xD7A3 for c in v)]
    if values:
        assert _run(spark, values, fold_accents) == [_fold(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(PORTUGUESE, max_size=40), min_size=1, max_size=60))
def test_address_keys_match_their_definition(spark, values):
    assert _run(spark, values, address_key) == [_address_key(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from(list("0123456789 .-/x")), max_size=16)), min_size=1, max_size=60))
def test_tax_ids_match_their_definition(spark, values):
    assert _run(spark, values, normalise_tax_id) == [_tax_id(v) for v in values]
