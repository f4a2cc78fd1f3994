"""A clean song catalogue: the spellings of a song merged, and every play linked to its song.

Spellings differ in case, white space and Unicode form. The key that ignores these is
computed once per distinct pair of artist and title, and plays get it by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import title_key
from ..operators.counts import SONG, join_same, most_frequent
from ..sinks.files import stored
from ..sources.tables import read_listens

KEYS = ("artist_key", "title_key")

SONG_CATALOGUE_SQL = r"""WITH plays AS (
  SELECT *, trim(regexp_replace(lower(nfc_normalize(artist_name)), '\s+', ' ', 'g')) AS artist_key,
         trim(regexp_replace(lower(nfc_normalize(track_name)), '\s+', ' ', 'g')) AS title_key
  FROM listens WHERE track_name IS NOT NULL
), artists AS (
  SELECT artist_key, first(artist_name ORDER BY n DESC, artist_name) AS artist_name
  FROM (SELECT artist_key, artist_name, count(*) AS n FROM plays GROUP BY ALL) GROUP BY artist_key
), titles AS (
  SELECT artist_key, title_key, first(track_name ORDER BY n DESC, track_name) AS track_name
  FROM (SELECT artist_key, title_key, track_name, count(*) AS n FROM plays GROUP BY ALL) GROUP BY ALL
), ids AS (
  SELECT artist_key, title_key, first(track_id ORDER BY n DESC, track_id) AS track_id
  FROM (SELECT artist_key, title_key, track_id, count(*) AS n FROM plays WHERE track_id IS NOT NULL GROUP BY ALL) GROUP BY ALL
), songs AS (
  SELECT artist_key, title_key, count(DISTINCT (artist_name, track_name)) AS spellings, count(*) AS plays,
         count(DISTINCT user_id) AS listeners FROM plays GROUP BY ALL
)
SELECT s.artist_key, s.title_key, a.artist_name, t.track_name, i.track_id, s.spellings, s.plays, s.listeners
FROM songs s
LEFT JOIN artists a ON s.artist_key IS NOT DISTINCT FROM a.artist_key
LEFT JOIN titles t ON s.artist_key IS NOT DISTINCT FROM t.artist_key AND s.title_key = t.title_key
LEFT JOIN ids i ON s.artist_key IS NOT DISTINCT FROM i.artist_key AND s.title_key = i.title_key"""


def spellings(plays: DataFrame) -> DataFrame:
    """Each exact pair of artist and title with its ``artist_key``, ``title_key`` and number of plays ``n``."""
    pairs = plays.where(F.col("track_name").isNotNull()).groupBy(*SONG).agg(F.count(F.lit(1)).alias("n"))
    return pairs.select(*SONG, title_key(F.col("artist_name")).alias("artist_key"), title_key(F.col("track_name")).alias("title_key"), "n")


def linked_plays(plays: DataFrame, names: DataFrame) -> DataFrame:
    """Every play with the keys of its song. Plays without a title belong to no song and have null keys."""
    linked = join_same(plays.where(F.col("track_name").isNotNull()), names.select(*SONG, *KEYS), SONG)
    untitled = plays.where(F.col("track_name").isNull())
    return linked.union(untitled.select("*", *(F.lit(None).cast("string").alias(k) for k in KEYS)))


def catalogue(names: DataFrame, linked: DataFrame) -> DataFrame:
    """One row per song: its most frequent spelling and id, and its numbers of spellings, plays and listeners.

    An artist is spelt alike in all its songs.
    """
    played = linked.where(F.col("title_key").isNotNull())
    ids = most_frequent(played.groupBy(*KEYS, "track_id").agg(F.count(F.lit(1)).alias("n")), KEYS, "track_id")
    listeners = played.where(F.col("user_id").isNotNull()).select(*KEYS, "user_id").distinct().groupBy(*KEYS).agg(F.count(F.lit(1)).alias("listeners"))
    songs = names.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("plays"))
    found = songs
    for part, keys in ((most_frequent(names, KEYS[:1], "artist_name"), KEYS[:1]), (most_frequent(names, KEYS, "track_name"), KEYS), (ids, KEYS), (listeners, KEYS)):
        found = join_same(found, part, keys, "left")
    return found.select(*KEYS, *SONG, "track_id", "spellings", "plays", F.coalesce("listeners", F.lit(0)).alias("listeners"))


def song_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue of all songs played. It is written as a table, and so is every play with its song's keys."""
    plays = read_listens(spark, root)
    names = stored(spellings(plays), "song-spellings")
    linked = stored(linked_plays(plays, names), "linked-plays")
    return stored(catalogue(names, linked), "song-catalogue")
