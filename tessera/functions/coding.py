"""Business codings: income tiers, state recoding, plan arrays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_col

# Income tiers: ESTILO above 10,000; PRIVATE above 5,000; REGULAR otherwise.
TIER_TOP = "ESTILO"
TIER_MIDDLE = "PRIVATE"
TIER_BASE = "REGULAR"
TIER_TOP_ABOVE = 10000.0
TIER_MIDDLE_ABOVE = 5000.0

# State names recoded to two-letter codes at ingest, by exact match.
STATE_CODES: Mapping[str, str] = {
    "Bahia": "BA",
    "São Paulo": "SP",
    "Rio de Janeiro": "RJ",
}


def income_tier(col: Column | str = "monthly_income") -> Column:
    """Tier of a monthly income; null income gives a null tier."""
    income = as_col(col)
    return (
        F.when(income > TIER_TOP_ABOVE, F.lit(TIER_TOP))
        .when(income > TIER_MIDDLE_ABOVE, F.lit(TIER_MIDDLE))
        .when(income <= TIER_MIDDLE_ABOVE, F.lit(TIER_BASE))
    )


def recode_state(col: Column | str = "state", mapping: Mapping[str, str] = STATE_CODES) -> Column:
    """Exact, case- and accent-sensitive recoding; other values unchanged."""
    state = as_col(col)
    expr = None
    for name, code in mapping.items():
        expr = (F.when if expr is None else expr.when)(state == F.lit(name), F.lit(code))
    return state if expr is None else expr.otherwise(state)


# A complete JSON array whose elements are all strings (JSON whitespace allowed
# between tokens). Anything else, including numbers, nulls or a missing
# bracket, is rejected so that the parse gives null. The loops are possessive:
# they never step back, so texts of any length match without deep recursion.
_JSON_WS = r"[ \t\n\r]*+"
_JSON_PLAIN = r'[^"\\\x00-\x1f]*+'
_JSON_STRING = rf'"{_JSON_PLAIN}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_JSON_PLAIN})*+"'
JSON_STRING_ARRAY_PATTERN = (
    rf"\A{_JSON_WS}\[{_JSON_WS}(?:{_JSON_STRING}{_JSON_WS}(?:,{_JSON_WS}{_JSON_STRING}{_JSON_WS})*+)?\]{_JSON_WS}\z"
)


def parse_string_array(col: Column | str) -> Column:
    """JSON array-of-strings text to ``array<string>``; elements kept as
    written (order, case, repeats); ``[]`` is an empty array; anything that
    is not a complete array of strings is null."""
    text = as_col(col)
    return F.when(
        text.rlike(JSON_STRING_ARRAY_PATTERN),
        F.from_json(text, "array<string>"),
    )
