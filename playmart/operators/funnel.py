"""Who goes through a series of steps in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_steps(events: DataFrame, key: str, time: str, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per ``key`` that takes the first step, with the time of each step as a column.

    A step counts from its earliest event later than the step before; events
    at the same time are not later. Steps not reached are NULL. Each step is one
    minimum per key, which adds up before the shuffle, so a busy key is not
    gathered in one place.
    """
    events = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    out, before = None, None
    for name, is_step in steps:
        own = events.where(is_step).select(key, F.col(time).alias(name))
        if before is None:
            out = own.groupBy(key).agg(F.min(name).alias(name))
        else:
            reached = own.join(out.select(key, before), key).where(F.col(name) > F.col(before)).groupBy(key).agg(F.min(name).alias(name))
            out = out.join(reached, key, "left")
        before = name
    return out
