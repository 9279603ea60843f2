"""Texts within two edits of each other, found through an index instead of comparing all pairs.

If one text becomes another by at most two edits (inserting, deleting or
replacing a code point), then both become equal by deleting up to two code
points from each. So each text is filed under all texts that such deletions
leave, and only texts with a common entry are compared. Long texts have too
many deletions; they are cut into three pieces instead, one of which two edits
must leave whole, and at most two places aside.

A text has hundreds of entries, so the index is kept for large groups. In a
small one, comparing all of its texts is less work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
#: Texts with more code points are filed by pieces.
LONG = 48
#: Groups with more texts are searched through the index.
SMALL_GROUP = 256


def _deletions(text: Column) -> Column:
    """Hashes of what is left of a text after deleting up to two of its code points."""
    size = F.length(text)
    rest = lambda i: F.substring(text, i + 1, size)
    both = lambda i, j: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, j - i - 1), rest(j))
    one = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), rest(i))
    places = F.sequence(F.lit(1), size)
    left = F.flatten(F.transform(places, lambda i: F.transform(
        F.sequence(i, size), lambda j: F.xxhash64(F.when(i == j, one(i)).otherwise(both(i, j))))))
    return F.array_distinct(F.when(size > 0, F.concat(F.array(F.xxhash64(text)), left)).otherwise(F.array(F.xxhash64(text))))


def _piece(size: Column, k: int) -> tuple[Column, Column]:
    """Start (from 1) and length of one of three pieces of a text of ``size`` code points."""
    start = F.floor(size * k / 3).cast("int")
    return start + 1, F.floor(size * (k + 1) / 3).cast("int") - start


def _own_pieces(text: Column) -> Column:
    size = F.length(text)
    return F.array(*[F.xxhash64(size, F.lit(k), F.substring(text, *_piece(size, k))) for k in range(3)])


def _possible_pieces(text: Column) -> Column:
    """The pieces of any text of nearly this length, where they may stand in this one."""
    keys = []
    for more in range(-EDITS, EDITS + 1):
        size = F.length(text) + more
        for k in range(3):
            start, length = _piece(size, k)
            keys += [F.xxhash64(size, F.lit(k), F.substring(text, F.greatest(start + aside, F.lit(1)), length)) for aside in range(-EDITS, EDITS + 1)]
    return F.array_distinct(F.array(*keys))


def near_pairs(left: DataFrame, right: DataFrame, same: tuple[str, str], near: tuple[str, str], small: int = SMALL_GROUP) -> DataFrame:
    """Pairs of rows equal in the ``same`` columns and at most two edits apart in the ``near`` ones.

    Columns are given as (of left, of right), and no name may stand in both
    tables. Adds ``edits``. A pair with several common entries comes out that
    often; group by what is wanted of it. Where more than ``small`` rows of
    ``right`` have the same value, they are searched through the index.
    """
    a, b = F.col(near[0]), F.col(near[1])
    equal = F.col(same[0]) == F.col(same[1])
    large = right.groupBy(F.col(same[1]).alias("_large")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > small).select("_large")
    few = left.join(right.join(large, F.col(same[1]) == F.col("_large"), "left_anti"), equal)

    filed = right.join(large, F.col(same[1]) == F.col("_large"), "left_semi").withColumn(
        "_key", F.explode(F.when(F.length(b) > LONG, _own_pieces(b)).otherwise(_deletions(b))))
    short = F.when(F.length(a) <= LONG + EDITS, _deletions(a)).otherwise(F.array().cast("array<bigint>"))
    long = F.when(F.length(a) > LONG - EDITS, _possible_pieces(a)).otherwise(F.array().cast("array<bigint>"))
    sought = left.join(large, F.col(same[0]) == F.col("_large"), "left_semi").withColumn("_sought", F.explode(F.concat(short, long)))
    # The index is far larger than the table it is made of, from which its size is guessed: it must not be broadcast.
    many = sought.hint("merge").join(filed, (F.col("_sought") == F.col("_key")) & equal).drop("_key", "_sought")
    return few.unionByName(many).withColumn("edits", F.levenshtein(a, b, EDITS)).where("edits >= 0")
