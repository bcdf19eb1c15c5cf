"""Column expressions shared by the operators. Every function returns a
``pyspark.sql.Column`` built from Spark built-ins, so it stays inside
whole-stage code generation."""
from tessera.functions.text import (
    address_key,
    fold_accents,
    fold_lower,
    normalise_tax_id,
)
from tessera.functions.timefmt import EVENT_TIME_PATTERN, parse_event_time
from tessera.functions.coding import income_tier, parse_string_array, recode_state

__all__ = [
    "EVENT_TIME_PATTERN",
    "address_key",
    "fold_accents",
    "fold_lower",
    "income_tier",
    "normalise_tax_id",
    "parse_event_time",
    "parse_string_array",
    "recode_state",
]
