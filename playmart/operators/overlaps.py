"""How many intervals of a key run at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.sequence import running_total, time_bucket, with_previous

#: Seconds of a key's time that one window sees.
STRETCH = 86_400


def overlaps(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key``: ``peak`` (most intervals at once), ``peak_at`` (first time with it), ``overlap`` (time with two or more).

    Intervals run from ``start`` up to, but not including, ``end``, in whole
    units. Starts count up and ends count down; what is running between two
    changes is the sum of all changes so far. That sum runs over stretches of
    time, so a key with very many intervals is spread over many tasks.
    """
    changes = intervals.select(key, F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))).alias("c"))
    changes = changes.groupBy(key, "c.at").agg(F.sum("c.change").alias("change"))
    running = running_total(changes, [key], ["at"], "change", time_bucket("at", STRETCH), "running")
    running = with_previous(running, [key], ["at"], ["at", "running"], time_bucket("at", STRETCH))
    shared = F.when(F.col("prev_running") >= 2, F.col("at") - F.col("prev_at")).otherwise(0)
    top = F.max(F.struct("running", (-F.col("at")).alias("before")))
    return running.groupBy(key).agg(top.alias("top"), F.sum(shared).alias("overlap")).select(
        key, F.col("top.running").alias("peak"), (-F.col("top.before")).alias("peak_at"), "overlap")
