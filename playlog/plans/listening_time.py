"""How long listeners listened, from a log that records only when plays start.

A song is about as long as the usual gap between its start and the next play. Gaps are
whole seconds below 20 minutes, so a song's median comes from at most 1,170 counts, one
for each gap length, and no task holds the gaps of a popular song.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import epoch_seconds, utc_month
from ..operators.counts import SONG, join_same, medians
from ..operators.timeline import with_next
from ..sinks.files import stored
from ..sources.tables import read_listens

#: Gaps in seconds that can be the length of a song.
SHORTEST, LONGEST = 30, 1199

LISTENING_TIME_PER_MONTH_SQL = """WITH timed AS (
  SELECT user_id, ts, artist_name, track_name, CAST(floor(epoch_us(ts) / 1e6) AS BIGINT) AS t
  FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL
), plays AS (
  SELECT *, lead(t) OVER (PARTITION BY user_id ORDER BY ts, track_name NULLS FIRST, artist_name NULLS FIRST) - t AS gap FROM timed
), lengths AS (
  SELECT artist_name, track_name, median(gap) AS length FROM plays
  WHERE gap BETWEEN 30 AND 1199 AND track_name IS NOT NULL GROUP BY ALL
), usual AS (SELECT coalesce(median(gap), 0) AS length FROM plays WHERE gap BETWEEN 30 AND 1199)
SELECT p.user_id, CAST(date_trunc('month', p.ts) AS DATE) AS month, count(*) AS plays,
       CAST(sum(least(coalesce(l.length, u.length), p.gap)) AS DOUBLE) AS listened_s
FROM plays p CROSS JOIN usual u LEFT JOIN lengths l
  ON p.track_name = l.track_name AND p.artist_name IS NOT DISTINCT FROM l.artist_name
GROUP BY 1, 2"""


def play_lengths(plays: DataFrame) -> DataFrame:
    """Each timed play's ``user_id``, ``month``, song and ``gap``: seconds to the user's next play, null for the last."""
    timed = with_next(plays.select("user_id", "ts", *SONG), carry=("ts",))
    gap = epoch_seconds("next_ts") - epoch_seconds("ts")
    return timed.select("user_id", utc_month("ts").alias("month"), *SONG, gap.alias("gap"))


def song_lengths(gaps: DataFrame) -> DataFrame:
    """The length in seconds of each song that has a usable gap: ``artist_name``, ``track_name``, ``length``."""
    usable = gaps.where(F.col("gap").between(SHORTEST, LONGEST) & F.col("track_name").isNotNull())
    return medians(usable.groupBy(*SONG, "gap").agg(F.count(F.lit(1)).alias("n")), SONG, "gap", name="length")


def listening_time_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Plays and estimated seconds of listening per listener and UTC month.

    A play lasts its song's length, or until the next play if that comes sooner. Songs
    without a usable gap count as usually long. The songs' lengths are written as a table.
    """
    gaps = stored(play_lengths(read_listens(spark, root)), "play-gaps")
    lengths = stored(song_lengths(gaps), "song-lengths")
    usable = gaps.where(F.col("gap").between(SHORTEST, LONGEST)).groupBy("gap").agg(F.count(F.lit(1)).alias("n"))
    usual = medians(usable, [], "gap").scalar()

    # No song is longer than the longest usable gap, so longer gaps, and the last plays, count alike.
    until_next = F.coalesce(F.least("gap", F.lit(LONGEST)), F.lit(LONGEST)).alias("until_next")
    counted = gaps.groupBy("user_id", "month", *SONG, until_next).agg(F.count(F.lit(1)).alias("n"))
    timed = join_same(counted, lengths, SONG, "left")
    lasted = F.least(F.coalesce(F.col("length"), usual, F.lit(0.0)), F.col("until_next"))
    return timed.groupBy("user_id", "month").agg(F.sum("n").alias("plays"), F.sum(F.col("n") * lasted).alias("listened_s"))
