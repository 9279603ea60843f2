"""Joining a large table of texts with narrow rows about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each: some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def if_small(narrow: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``narrow`` marked for broadcast if it has at most ``rows`` rows, which spares the other side a shuffle.

    Larger ones are left as they are, for Spark to join by key.
    """
    return F.broadcast(narrow) if narrow.limit(rows + 1).count() <= rows else narrow
