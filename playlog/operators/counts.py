"""Counting and ranking operators over the play log.

All are grouped aggregations that Spark runs as a partial (map-side)
aggregate, one shuffle on the grouping key and a final aggregate. Top-k uses
``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k merged
in one task (``TakeOrderedAndProject``); per-group top-k uses ``row_number``
under a filter, which Spark pre-limits on each partition before the shuffle
(``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SONG = ("artist_name", "track_name")


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def distinct_tracks(plays: DataFrame) -> DataFrame:
    """Distinct non-null titles per user, by user ascending (nulls first).

    A title is compared exactly and the artist is ignored. Null users form one
    group; a user with only null titles counts 0.
    """
    return (
        plays.groupBy("user_id")
        .agg(F.count_distinct("track_name").alias("distinct_tracks_count"))
        .orderBy(asc("user_id"))
    )


def play_counts(plays: DataFrame) -> DataFrame:
    """Plays per song (artist name, title); null titles count 0.

    Nulls form their own groups and repeated rows count each time.
    """
    return plays.groupBy(*SONG).agg(F.count("track_name").alias("play_count"))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``, returned in that order."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with no tied ranks."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_tracks(plays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played songs, ties broken by artist then title."""
    return top_k(play_counts(plays), k, [desc("play_count"), asc("artist_name"), asc("track_name")])


def medians(counts: DataFrame, keys: Sequence[str], value: str, count: str = "n", name: str = "median") -> DataFrame:
    """The median of ``value`` per group, from how often each value occurs.

    For an even number of values it is the mean of the middle two. ``counts`` has one
    row per group and value, so a group is as large as its number of different values,
    however many there are. Without ``keys`` all rows are one group.
    """
    group = [F.col(k) for k in keys] or [F.lit(0)]
    upto = F.sum(count).over(Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(count).over(Window.partitionBy(*group))
    middle = counts.select(*keys, value, upto.alias("_upto"), total.alias("_total")).where(F.col("_upto") * 2 >= F.col("_total"))
    upper = F.min(F.when(F.col("_upto") * 2 > F.col("_total"), F.col(value)))
    return middle.groupBy(*keys).agg(((F.min(value) + upper) / 2).alias(name))


def most_frequent(counts: DataFrame, keys: Sequence[str], value: str, count: str = "n") -> DataFrame:
    """Per group the non-null ``value`` with most rows, the smallest one where several have as many."""
    summed = counts.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum(count).alias("_n"))
    return summed.groupBy(*keys).agg(F.min(F.struct(-F.col("_n"), F.col(value).alias("value")))["value"].alias(value))


def join_same(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows equal in ``columns``, null being equal to null. The result has these columns once."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in columns})
    equal = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in columns))
    return left.join(renamed, equal, how).drop(*(f"_right_{c}" for c in columns))
