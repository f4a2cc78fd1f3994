"""Intermediate tables in the shared folder, and running totals over large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.workspace import new_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that outlive a lost executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the filter that ``perhaps_in`` sends to every task: 8 MB, whatever the number of keys.
BITS = 1 << 26


def perhaps_in(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Add ``_perhaps``: false for rows whose ``key`` surely isn't in ``keys``, a table of one column.

    The keys are marked in a bitmap of fixed size, so the rows aren't shuffled. Rows marked true
    need an exact join; with more than some 100 million keys, that is most of them.
    """
    bit = lambda value: F.pmod(value, F.lit(BITS)) + 1
    marked = keys.select(bit(F.col(keys.columns[0])).alias("_bit"))
    maps = marked.groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_map"))
    at = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring("_map", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.withColumn("_of", F.bitmap_bucket_number(bit(key))).join(F.broadcast(maps), F.col("_of") == F.col("_bucket"), "left")
    held = F.coalesce(F.pmod(F.floor(byte / F.pow(F.lit(2), at % 8)), F.lit(2)) == 1, F.lit(False))
    return found.withColumn("_perhaps", held).drop("_of", "_bucket", "_map")


#: Share of a table's rows beyond which a key counts as frequent, so no table has over 1,000 such keys.
FREQUENT = 0.001


def looked_up(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Join ``df`` with ``other``, which has one row per ``key``, however many rows of ``df`` share a key.

    Rows of frequent keys stay where they are, and the few rows of ``other`` that they need are sent
    to every task. All other rows are shuffled. ``df`` is read more than once, so it should be stored.
    """
    most = df.count() * FREQUENT
    often = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most).select(key)
    frequent = saved(other.join(often, key), "frequent-keys")
    rest = df.join(F.broadcast(frequent.select(key)), key, "left_anti").join(other, key)
    return df.join(F.broadcast(frequent), key).unionByName(rest)


def with_running_totals(df: DataFrame, group: str, part: str, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add, per column of ``totals``, its sum over the rows before in the group.

    Rows of a group are ordered by ``part``, then by ``order``. Each part is summed by
    a task of its own and starts from the sum of the parts before it, so no task holds
    a whole group. Neither ``group`` nor ``part`` may be null.
    """
    sums = df.groupBy(group, part).agg(*(F.sum(value).alias(f"_{name}") for name, value in totals.items()))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, part, *(F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in totals))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumns({name: F.coalesce(F.sum(value).over(within), F.lit(0)) for name, value in totals.items()})
    return (
        summed.join(starts, [group, part])
        .withColumns({name: F.col(name) + F.col(f"_{name}") for name in totals})
        .drop(*(f"_{name}" for name in totals))
    )


def meeting(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Bring the rows of a group together for comparing all pairs, one block or two at once.

    Column ``blocks`` has the number of blocks of a row's group. Rows are dealt into them by a
    hash of column ``name``, and each pair of blocks meets in a task of its own: rows get their
    ``block`` and the pair's ``low`` and ``high``, and are sorted by ``keys``, ``low`` and ``high``.
    """
    dealt = df.withColumn("block", F.pmod(F.xxhash64(name), F.col("blocks")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    pair = [*keys, "low", "high"]
    rest = [c for c in df.columns if c not in keys and c != "blocks"]
    return paired.select(*pair, "block", *rest).repartition(*pair).sortWithinPartitions(*pair)
