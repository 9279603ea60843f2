"""Items that have the most members in common, such as artists and their listeners.

Joining the table with itself on the member emits every pair of items that a
member has. That is cheap for most members, but grows with the square of a busy
member's items. So busy members are counted apart: items with the same busy
members make a class, all items of two classes have equally many busy members in
common, and only the first few items of a class can be among an item's best
unless they share other members too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.ranking import top_k_per_group
from playmart.session import checkpoint_root

#: Members with more items are busy.
BUSY_ITEMS = 4096
#: The class of items without a busy member.
_NONE = -1


def numbered(items: DataFrame, name: str) -> DataFrame:
    """Distinct ``items`` with ``item``: their place, from 0, in the order of ``name``."""
    checkpoint_root(items.sparkSession)
    dealt = items.repartitionByRange(name).withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row for each partition.
    sizes = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(name)) - 1
    return dealt.join(F.broadcast(starts), "_part").select(name, (F.col("_before") + place).alias("item"))


def _classes(busy: DataFrame) -> DataFrame:
    """Each item of ``busy`` (member, item) with its ``class``, the smallest item that has the same members."""
    of = busy.groupBy("item").agg(F.sort_array(F.collect_list("member")).alias("members"))
    return of.join(of.groupBy("members").agg(F.min("item").alias("class")), "members").select("item", "class")


def _class_overlap(busy: DataFrame) -> DataFrame:
    """How many busy members (``both``) the items of two classes have in common, for classes with any."""
    of = busy.where("item = class").select("member", "class")
    pairs = of.join(of.select("member", F.col("class").alias("other_class")), "member")
    return pairs.groupBy("class", "other_class").agg(F.count(F.lit(1)).alias("both"))


def most_shared(pairs: DataFrame, item: str, member: str, k: int, size: int = BUSY_ITEMS) -> DataFrame:
    """For each ``item`` of ``pairs``, the ``k`` others that share the most distinct members with it.

    ``member`` is a whole number. Returns item, rank from 1, other and shared;
    ties go by name. Items without a common member with any other have no
    rows, and rows with a null on either side count for nothing. Members with
    more than ``size`` items are counted by class; the result is the same.
    """
    own = pairs.where(F.col(item).isNotNull() & F.col(member).isNotNull()).select(F.col(item).alias("name"), F.col(member).cast("long").alias("member")).distinct()
    names = numbered(own.select("name").distinct(), "name").checkpoint()
    own = own.join(names, "name").select("member", "item").checkpoint()
    many = own.groupBy("member").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > size).select("member")
    busy = own.join(many, "member", "left_semi")
    classes = _classes(busy).checkpoint()
    busy = busy.join(classes, "item").checkpoint()
    overlap = _class_overlap(busy).checkpoint()

    # Items that share other members: within a class of others, busy members add the same to all.
    light = own.join(many, "member", "left_anti").join(classes, "item", "left").select("member", "item", F.coalesce("class", F.lit(_NONE)).alias("class"))
    low = light.select("member", "item", "class")
    high = light.select("member", F.col("item").alias("other"), F.col("class").alias("other_class"))
    half = low.join(high, "member").where("item < other").groupBy("item", "class", "other", "other_class").agg(F.count(F.lit(1)).alias("some"))
    both_ways = half.withColumn("_ways", F.explode(F.array(
        F.struct("item", "class", "other", "other_class"),
        F.struct(F.col("other").alias("item"), F.col("other_class").alias("class"), F.col("item").alias("other"), F.col("class").alias("other_class")),
    ))).select("_ways.*", "some")
    best = top_k_per_group(both_ways, ["item", "other_class"], "some", "other", k)
    found = best.join(overlap, ["class", "other_class"], "left").select("item", "other", (F.col("some") + F.coalesce("both", F.lit(0))).alias("shared"))

    # Items that share busy members alone: one more than asked for, as an item's own class may list itself.
    first = top_k_per_group(classes.select(F.col("class").alias("other_class"), F.col("item").alias("other"), F.lit(0).alias("_same")), "other_class", "_same", "other", k + 1)
    listed = top_k_per_group(overlap.join(first.select("other_class", "other"), "other_class"), "class", "both", "other", k + 1)
    alike = classes.join(listed.select("class", "other", F.col("both").alias("shared")), "class").where("item <> other").select("item", "other", "shared")

    total = found.unionByName(alike).groupBy("item", "other").agg(F.max("shared").alias("shared"))
    ranked = top_k_per_group(total, "item", "shared", "other", k)
    return ranked.join(names, "item").select(F.col("name").alias("item"), "rank", F.col("other").alias("_other"), "shared").join(
        names.select(F.col("item").alias("_other"), F.col("name").alias("other")), "_other").select("item", "rank", "other", "shared")
