"""Rows that share their key with another row, told from the rest by a hash.

Where few keys repeat, only hashes are shuffled to find them. The other rows
stay where they are, however wide they are. Keys whose hashes are equal by
chance count as repeated, so what is done with repeated rows must still
compare the keys themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.files import broadcast_if_small, stored

HASH = "_key_hash"


def repeated_hashes(rows: DataFrame, keys: Sequence[str], earlier: DataFrame | None = None) -> DataFrame:
    """Hashes of the keys that ``rows`` hold more than once, or that ``earlier`` rows hold too."""
    # A row weighs 2 and an earlier one 1, so a key that only one row holds weighs 2 at most.
    seen = rows.select(F.xxhash64(*keys).alias(HASH), F.lit(2).alias("_weight"))
    if earlier is not None:
        seen = seen.unionByName(earlier.select(F.xxhash64(*keys).alias(HASH), F.lit(1).alias("_weight")))
    found = seen.groupBy(HASH).agg(F.sum("_weight").alias("_weight")).where("_weight > 2").select(HASH)
    return broadcast_if_small(stored(found, "repeated-keys"))


def with_hashes(rows: DataFrame, keys: Sequence[str], hashes: DataFrame) -> DataFrame:
    """The rows whose key has one of the ``hashes``."""
    return rows.withColumn(HASH, F.xxhash64(*keys)).join(hashes, HASH, "left_semi").drop(HASH)


def without_hashes(rows: DataFrame, keys: Sequence[str], hashes: DataFrame) -> DataFrame:
    """The rows whose key has none of the ``hashes``."""
    return rows.withColumn(HASH, F.xxhash64(*keys)).join(hashes, HASH, "left_anti").drop(HASH)
