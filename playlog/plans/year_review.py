"""Each listener's year in review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators.counts import SONG, asc, desc, top_k_per_group
from ..sinks.files import stored
from ..sources.tables import read_listens
from .charts import FIRST_DAY

YEAR = ("user_id", "year")
FAVOURITES = 5

LISTENER_YEAR_REVIEW_SQL = """WITH plays AS (
  SELECT *, CAST(year(ts) AS INTEGER) AS year FROM listens WHERE user_id IS NOT NULL AND ts >= TIMESTAMP '2000-01-01'
), totals AS (
  SELECT user_id, year, count(*) AS plays, count(DISTINCT CAST(ts AS DATE)) AS active_days,
         count(DISTINCT (artist_name, track_name)) FILTER (WHERE track_name IS NOT NULL) AS songs,
         count(DISTINCT artist_name) AS artists FROM plays GROUP BY ALL
), by_artist AS (
  SELECT user_id, year, artist_name, count(*) AS n FROM plays WHERE artist_name IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, year ORDER BY n DESC, artist_name) AS r,
         rank() OVER (PARTITION BY year, artist_name ORDER BY n DESC) AS fan_rank,
         min(year) OVER (PARTITION BY user_id, artist_name) AS since FROM by_artist
), artists AS (
  SELECT user_id, year, list(artist_name ORDER BY r) FILTER (WHERE r <= 5) AS top_artists,
         max(fan_rank) FILTER (WHERE r = 1) AS fan_rank, count(*) FILTER (WHERE since = year) AS new_artists
  FROM ranked GROUP BY ALL
), songs AS (
  SELECT user_id, year, list({'artist_name': artist_name, 'track_name': track_name} ORDER BY r) AS top_songs
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, year
                ORDER BY n DESC, artist_name NULLS FIRST, track_name) AS r
        FROM (SELECT user_id, year, artist_name, track_name, count(*) AS n FROM plays
              WHERE track_name IS NOT NULL GROUP BY ALL)) WHERE r <= 5 GROUP BY ALL
)
SELECT t.user_id, t.year, t.plays, t.active_days, t.songs, t.artists, coalesce(a.new_artists, 0) AS new_artists,
       coalesce(a.top_artists, []) AS top_artists, coalesce(s.top_songs, []) AS top_songs, a.fan_rank
FROM totals t LEFT JOIN artists a USING (user_id, year) LEFT JOIN songs s USING (user_id, year)"""


def _favourites(counts: DataFrame, names: tuple[str, ...], value: F.Column, name: str) -> DataFrame:
    """Each listener's first names of the year by plays, as a list."""
    top = top_k_per_group(counts, YEAR, FAVOURITES, [desc("n"), *(asc(c) for c in names)])
    listed = F.sort_array(F.collect_list(F.struct("rank", value.alias("value"))))
    return top.groupBy(*YEAR).agg(F.transform(listed, lambda x: x["value"]).alias(name))


def fan_ranks(by_artist: DataFrame) -> DataFrame:
    """The rank that ``n`` plays of an artist in a year give among its fans: ``year``, ``artist_name``, ``n``, ``fan_rank``.

    Fans are counted by their number of plays first, so the window over an artist's year
    sees each number once, not the fans.
    """
    levels = by_artist.groupBy("year", "artist_name", "n").agg(F.count(F.lit(1)).alias("_fans"))
    above = Window.partitionBy("year", "artist_name").orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return levels.select("year", "artist_name", "n", (F.coalesce(F.sum("_fans").over(above), F.lit(0)) + 1).alias("fan_rank"))


def year_reviews(plays: DataFrame) -> DataFrame:
    """One row per listener and UTC year with plays: totals, discoveries, favourites and the rank among the first artist's fans."""
    dated = plays.where(F.col("user_id").isNotNull() & (F.col("ts") >= F.lit(FIRST_DAY).cast("timestamp")))
    dated = dated.select("user_id", F.year("ts").alias("year"), utc_day("ts").alias("day"), *SONG)
    by_song = stored(dated.groupBy(*YEAR, *SONG).agg(F.count(F.lit(1)).alias("n")), "songs-by-year")
    by_artist = stored(by_song.where(F.col("artist_name").isNotNull()).groupBy(*YEAR, "artist_name").agg(F.sum("n").alias("n")), "artists-by-year")

    days = dated.groupBy(*YEAR).agg(F.count_distinct("day").alias("active_days"))
    totals = by_song.groupBy(*YEAR).agg(F.sum("n").alias("plays"), F.count("track_name").alias("songs"))
    artists = by_artist.groupBy(*YEAR).agg(F.count(F.lit(1)).alias("artists"))
    since = by_artist.groupBy("user_id", "artist_name").agg(F.min("year").alias("year"))
    new = since.groupBy(*YEAR).agg(F.count(F.lit(1)).alias("new_artists"))
    top_artists = _favourites(by_artist, ("artist_name",), F.struct("artist_name", "n"), "_artists")
    top_songs = _favourites(by_song.where(F.col("track_name").isNotNull()), SONG, F.struct(*SONG), "top_songs")

    found = totals
    for part in (days, artists, new, top_artists, top_songs):
        found = found.join(part, list(YEAR), "left")
    first = F.get("_artists", F.lit(0))
    found = found.withColumns({"artist_name": first["artist_name"], "n": first["n"]})
    none = F.lit(0)
    return found.join(fan_ranks(by_artist), ["year", "artist_name", "n"], "left").select(
        *YEAR,
        "plays",
        "active_days",
        "songs",
        F.coalesce("artists", none).alias("artists"),
        F.coalesce("new_artists", none).alias("new_artists"),
        F.coalesce(F.transform("_artists", lambda a: a["artist_name"]), F.array().cast("array<string>")).alias("top_artists"),
        F.coalesce("top_songs", F.array().cast("array<struct<artist_name:string,track_name:string>>")).alias("top_songs"),
        "fan_rank",
    )


def listener_year_review(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's year: totals, discoveries, favourite artists and songs, and the rank among the favourite artist's fans."""
    return year_reviews(read_listens(spark, root))
