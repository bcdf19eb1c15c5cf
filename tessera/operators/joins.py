"""A broadcast hint for reference tables, behind a check of their size.

Spark cannot estimate the size of sides numbered through a checkpoint. Past
the bound the side is returned unhinted and Spark plans a shuffle join, where
adaptive execution splits any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_source_small(
    derived: DataFrame, source: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """``derived`` hinted for broadcast when the table it is derived from (by
    filters, projections or ``distinct``, which never add rows) has at most
    ``max_rows`` rows. The count needs one number per task."""
    return F.broadcast(derived) if source.count() <= max_rows else derived
