"""Popularity and audience queries: artists, songs, days, months, countries.

Each query takes ``(spark, root)``. Plays are aggregated to the query's key
before any join with profiles, so joins see at most one row per user (or per
user and song) and a hot user cannot skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_day, utc_month
from ..operators.counts import SONG, asc, desc, top_k, top_k_per_group
from ..sources.tables import read_listens, read_profiles

TOP_ARTISTS_SQL = """SELECT artist_name, count(*) AS play_count, count(DISTINCT user_id) AS listeners
FROM listens WHERE artist_name IS NOT NULL GROUP BY artist_name
ORDER BY play_count DESC, artist_name LIMIT 100"""


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most played artist names, with distinct listeners."""
    plays = read_listens(spark, root).where(F.col("artist_name").isNotNull())
    counts = plays.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("play_count"), F.count_distinct("user_id").alias("listeners")
    )
    return top_k(counts, 100, [desc("play_count"), asc("artist_name")])


TOP_TRACKS_BY_LISTENERS_SQL = """SELECT artist_name, track_name, count(DISTINCT user_id) AS listeners, count(*) AS play_count
FROM listens WHERE user_id IS NOT NULL AND track_name IS NOT NULL GROUP BY artist_name, track_name
ORDER BY listeners DESC, play_count DESC, artist_name NULLS FIRST, track_name NULLS FIRST LIMIT 100"""


def top_tracks_by_listeners(spark: SparkSession, root: str) -> DataFrame:
    """The 100 songs with the most distinct listeners."""
    plays = read_listens(spark, root).where(F.col("user_id").isNotNull() & F.col("track_name").isNotNull())
    per_user = plays.groupBy("user_id", *SONG).agg(F.count(F.lit(1)).alias("n"))
    counts = per_user.groupBy(*SONG).agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("n").alias("play_count")
    )
    return top_k(counts, 100, [desc("listeners"), desc("play_count"), asc("artist_name"), asc("track_name")])


TOP_TRACKS_PER_USER_SQL = """WITH c AS (
  SELECT user_id, artist_name, track_name, count(*) AS play_count
  FROM listens WHERE user_id IS NOT NULL AND track_name IS NOT NULL
  GROUP BY user_id, artist_name, track_name
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id
         ORDER BY play_count DESC, artist_name NULLS FIRST, track_name NULLS FIRST) AS INTEGER) AS rank FROM c
)
SELECT user_id, rank, artist_name, track_name, play_count FROM r WHERE rank <= 10"""


def top_tracks_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's 10 most played songs, ranked without ties."""
    plays = read_listens(spark, root).where(F.col("user_id").isNotNull() & F.col("track_name").isNotNull())
    counts = plays.groupBy("user_id", *SONG).agg(F.count(F.lit(1)).alias("play_count"))
    ranked = top_k_per_group(counts, ["user_id"], 10, [desc("play_count"), asc("artist_name"), asc("track_name")])
    return ranked.select("user_id", "rank", "artist_name", "track_name", "play_count")


DAILY_LISTENING_SQL = """SELECT CAST(ts AS DATE) AS day, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT (artist_name, track_name)) FILTER (WHERE track_name IS NOT NULL) AS songs
FROM listens WHERE ts IS NOT NULL GROUP BY 1"""


def daily_listening(spark: SparkSession, root: str) -> DataFrame:
    """Plays, distinct listeners and distinct songs per UTC day."""
    plays = read_listens(spark, root).where(F.col("ts").isNotNull())
    song = F.when(F.col("track_name").isNotNull(), F.struct(*SONG))
    return plays.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct(song).alias("songs"),
    )


HOURLY_PROFILE_PER_USER_SQL = """WITH h AS (
  SELECT user_id, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS plays
  FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, hour, plays, plays / sum(plays) OVER (PARTITION BY user_id) AS share FROM h"""


def hourly_profile_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Plays per user and UTC hour of day, with the hour's share of the user's plays.

    The share's window runs over at most 24 aggregated rows per user.
    """
    plays = read_listens(spark, root).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    hours = plays.groupBy("user_id", F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
    total = F.sum("plays").over(Window.partitionBy("user_id"))
    return hours.select("user_id", "hour", "plays", (F.col("plays") / total).alias("share"))


MONTHLY_TOP_TRACKS_SQL = """WITH c AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, artist_name, track_name, count(*) AS play_count
  FROM listens WHERE ts IS NOT NULL AND track_name IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month
         ORDER BY play_count DESC, artist_name NULLS FIRST, track_name NULLS FIRST) AS INTEGER) AS rank FROM c
)
SELECT month, rank, artist_name, track_name, play_count FROM r WHERE rank <= 10"""


def monthly_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most played songs of each UTC month."""
    plays = read_listens(spark, root).where(F.col("ts").isNotNull() & F.col("track_name").isNotNull())
    counts = plays.groupBy(utc_month("ts").alias("month"), *SONG).agg(F.count(F.lit(1)).alias("play_count"))
    ranked = top_k_per_group(counts, ["month"], 10, [desc("play_count"), asc("artist_name"), asc("track_name")])
    return ranked.select("month", "rank", "artist_name", "track_name", "play_count")


TOP_TRACKS_BY_COUNTRY_SQL = """WITH c AS (
  SELECT p.country, l.artist_name, l.track_name, count(*) AS play_count, count(DISTINCT l.user_id) AS listeners
  FROM listens l JOIN listener_profiles p ON l.user_id = p.user_id
  WHERE l.track_name IS NOT NULL AND p.country IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY play_count DESC, listeners DESC,
         artist_name NULLS FIRST, track_name NULLS FIRST) AS INTEGER) AS rank FROM c
)
SELECT country, rank, artist_name, track_name, play_count, listeners FROM r WHERE rank <= 10"""


def top_tracks_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most played songs among each profile country's listeners."""
    plays = read_listens(spark, root).where(F.col("user_id").isNotNull() & F.col("track_name").isNotNull())
    per_user = plays.groupBy("user_id", *SONG).agg(F.count(F.lit(1)).alias("n"))
    countries = read_profiles(spark, root).where(F.col("country").isNotNull()).select("user_id", "country")
    counts = (
        per_user.join(countries, "user_id")
        .groupBy("country", *SONG)
        .agg(F.sum("n").alias("play_count"), F.count(F.lit(1)).alias("listeners"))
    )
    order = [desc("play_count"), desc("listeners"), asc("artist_name"), asc("track_name")]
    ranked = top_k_per_group(counts, ["country"], 10, order)
    return ranked.select("country", "rank", "artist_name", "track_name", "play_count", "listeners")


def age_band(age: F.Column) -> F.Column:
    """Ten-year bands from 13 to 69, ``70+`` up to 90, otherwise ``unknown``."""
    decade = (F.floor(age / 10) * 10).cast("int")
    band = F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))
    return (
        F.when(age.isNull() | (age < 13) | (age > 90), F.lit("unknown"))
        .when(age < 20, F.lit("13-19"))
        .when(age >= 70, F.lit("70+"))
        .otherwise(band)
    )


AUDIENCE_BY_AGE_GENDER_SQL = """WITH u AS (
  SELECT user_id, count(*) AS n FROM listens WHERE user_id IS NOT NULL GROUP BY user_id
), j AS (
  SELECT u.user_id, u.n,
         CASE WHEN p.age IS NULL OR p.age < 13 OR p.age > 90 THEN 'unknown'
              WHEN p.age < 20 THEN '13-19'
              WHEN p.age >= 70 THEN '70+'
              ELSE CAST((p.age // 10) * 10 AS VARCHAR) || '-' || CAST((p.age // 10) * 10 + 9 AS VARCHAR) END AS age_band,
         CASE WHEN p.gender IN ('m', 'f') THEN p.gender ELSE 'unknown' END AS gender
  FROM u LEFT JOIN listener_profiles p ON u.user_id = p.user_id
)
SELECT age_band, gender, sum(n)::BIGINT AS plays, count(DISTINCT user_id) AS listeners FROM j GROUP BY 1, 2"""


def audience_by_age_gender(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per age band and gender; users without profile are ``unknown``."""
    per_user = (
        read_listens(spark, root)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    profiles = read_profiles(spark, root).select("user_id", "age", "gender")
    joined = per_user.join(profiles, "user_id", "left")
    gender = F.when(F.col("gender").isin("m", "f"), F.col("gender")).otherwise(F.lit("unknown"))
    return joined.groupBy(age_band(F.col("age")).alias("age_band"), gender.alias("gender")).agg(
        F.sum("n").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


ARTIST_LOYALTY_SQL = """WITH c AS (
  SELECT artist_name, user_id, count(*) AS n FROM listens
  WHERE user_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1, 2
)
SELECT artist_name, sum(n)::BIGINT AS plays, count(*) AS listeners,
       arg_min_null(user_id, (-n, user_id)) AS top_user,
       max(n) / sum(n) AS top_share
FROM c GROUP BY artist_name"""


def artist_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: plays, listeners and the share of its most devoted listener."""
    plays = read_listens(spark, root).where(F.col("user_id").isNotNull() & F.col("artist_name").isNotNull())
    per_user = plays.groupBy("artist_name", "user_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("user_id").alias("user")))
    agg = per_user.groupBy("artist_name").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"), best.alias("best")
    )
    return agg.select(
        "artist_name",
        "plays",
        "listeners",
        F.col("best.user").alias("top_user"),
        (-F.col("best.neg") / F.col("plays")).alias("top_share"),
    )


SONG_DISCOVERY_PER_MONTH_SQL = """WITH f AS (
  SELECT user_id, artist_name, track_name, min(ts) AS first_ts FROM listens
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_name IS NOT NULL GROUP BY 1, 2, 3
)
SELECT user_id, CAST(date_trunc('month', first_ts) AS DATE) AS month, count(*) AS new_songs FROM f GROUP BY 1, 2"""


def song_discovery_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Songs each listener played for the first time, per UTC month."""
    plays = read_listens(spark, root).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("track_name").isNotNull()
    )
    first = plays.groupBy("user_id", *SONG).agg(F.min("ts").alias("first_ts"))
    return first.groupBy("user_id", utc_month("first_ts").alias("month")).agg(F.count(F.lit(1)).alias("new_songs"))


SONG_FIRST_PLAYS_SQL = """SELECT artist_name, track_name, min(ts) AS first_ts,
       arg_min_null(user_id, (ts, user_id)) AS first_user, count(*) AS plays
FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_name IS NOT NULL
GROUP BY artist_name, track_name"""


def song_first_plays(spark: SparkSession, root: str) -> DataFrame:
    """Each song's first play time, its first listener and its play count."""
    plays = read_listens(spark, root).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("track_name").isNotNull()
    )
    first = F.min(F.struct(F.col("ts").alias("ts"), F.col("user_id").alias("user")))
    return plays.groupBy(*SONG).agg(first.alias("f"), F.count(F.lit(1)).alias("plays")).select(
        *SONG, F.col("f.ts").alias("first_ts"), F.col("f.user").alias("first_user"), "plays"
    )
