"""Circulating playlists: song sequences that many listeners play in the same order.

Sequences grow from shorter ones. A sequence can only be frequent where all its parts are, and two
overlapping parts determine it, so each step reaches up to twice the length of the last
and reads only the places that are still frequent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.counts import SONG, asc
from ..operators.sessions import label_sessions
from ..sinks.files import stored
from ..sources.tables import read_queue_plays

SESSION = ("user_id", "session_seq")
#: Songs of a sequence, and listeners who must have played it.
SONGS, LISTENERS = 5, 5


def _key(*columns: str) -> Column:
    """128 bits that stand for a sequence."""
    return F.struct(F.xxhash64(*columns).alias("x"), F.xxhash64(F.lit(1), *columns).alias("y"))


def _longer(places: DataFrame, length: int) -> DataFrame:
    """All sequences of ``length + 1`` to ``2 * length`` songs, from the places of those of ``length``."""
    ahead = Window.partitionBy(*SESSION).orderBy("at").rangeBetween(0, length)
    met = places.withColumn("parts", F.collect_list(F.struct("at", "key")).over(ahead))
    each = met.select(*SESSION, "at", "key", F.posexplode("parts").alias("more", "part")).where("more > 0 and part.at = at + more")
    return each.select(*SESSION, "at", (F.col("more") + length).alias("length"), _key("key", "part.key").alias("key"))


def shared_sequences(plays: DataFrame, songs: int = SONGS, listeners: int = LISTENERS) -> DataFrame:
    """Sequences of at least ``songs`` songs that ``listeners`` listeners played back to back in a session.

    Sequences within a longer one are left out. ``runs`` counts the places where a sequence occurs.
    Rows without time and repeated rows don't count; a play without title separates its neighbours.
    """
    order = Window.partitionBy(*SESSION).orderBy("ts", asc("track_name"), asc("artist_name"))
    labelled = label_sessions(plays.select("user_id", "ts", *SONG).distinct())
    placed = stored(labelled.select(*SESSION, F.row_number().over(order).alias("at"), *SONG), "queue-places")
    places, length, found, held = placed.where(F.col("track_name").isNotNull()).select(*SESSION, "at", _key(*SONG).alias("key")), 1, [], []
    while not found or not found[-1].isEmpty():
        longer = stored(_longer(places, length), "sequences")
        by_user = longer.groupBy("length", "key", "user_id").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("session_seq", "at")).alias("first"))
        counts = by_user.groupBy("length", "key").agg(
            F.count(F.lit(1)).alias("listeners"), F.sum("n").alias("runs"), F.min(F.struct("user_id", "first")).alias("place")
        )
        found.append(stored(counts.where(F.col("listeners") >= listeners), "frequent-sequences"))
        held.append(stored(longer.join(found[-1], ["length", "key"], "left_semi"), "sequence-places"))
        length *= 2
        places = held[-1].where(F.col("length") == length).drop("length")

    frequent = reduce(DataFrame.union, found).where(F.col("length") >= songs)
    frequent = frequent.select("length", "key", "listeners", "runs", "place.user_id", "place.first.session_seq", "place.first.at")
    parts = frequent.select(*SESSION, F.explode(F.array("at", F.col("at") + 1)).alias("at"), (F.col("length") - 1).alias("length"))
    within = reduce(DataFrame.unionByName, held).join(parts, [*SESSION, "at", "length"], "left_semi").select("length", "key").distinct()
    longest = frequent.join(within, ["length", "key"], "left_anti")
    each = longest.withColumn("at", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1))).join(placed, [*SESSION, "at"])
    listed = each.groupBy("length", "key", "listeners", "runs").agg(F.sort_array(F.collect_list(F.struct("at", F.struct(*SONG).alias("song")))).alias("songs"))
    return listed.select(F.col("songs.song").alias("songs"), "listeners", "runs")


def circulating_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlists and albums that at least five listeners played in the same order."""
    return shared_sequences(read_queue_plays(spark, root))
