"""The weekly song chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.counts import SONG, asc, desc, top_k_per_group
from ..sources.tables import read_listens

#: Earlier times come from device clocks that were reset.
FIRST_DAY = "2000-01-01"

WEEKLY_SONG_CHART_SQL = """WITH counted AS (
  SELECT CAST(date_trunc('week', ts) AS DATE) AS week, artist_name, track_name, count(*) AS plays
  FROM listens WHERE track_name IS NOT NULL AND ts >= TIMESTAMP '2000-01-01' GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week
         ORDER BY plays DESC, artist_name NULLS FIRST, track_name) AS INTEGER) AS position FROM counted
), chart AS (SELECT * FROM ranked WHERE position <= 100)
SELECT c.week, c.position, c.artist_name, c.track_name, c.plays,
       (SELECT max(p.position) FROM chart p WHERE p.week = c.week - 7 AND p.track_name = c.track_name
          AND p.artist_name IS NOT DISTINCT FROM c.artist_name) AS previous_position,
       min(c.position) OVER song AS peak_position, count(*) OVER song AS weeks_on_chart
FROM chart c
WINDOW song AS (PARTITION BY c.artist_name, c.track_name ORDER BY c.week)"""


def weekly_chart(plays: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` most played songs of each week (Monday to Sunday, UTC), with their history on the chart.

    Only songs that reached a chart have a history, so the windows over songs see at most
    ``size`` rows a week. They look back alone: later plays change no earlier week.
    """
    dated = plays.where(F.col("track_name").isNotNull() & (F.col("ts") >= F.lit(FIRST_DAY).cast("timestamp")))
    counted = dated.groupBy(F.to_date(F.date_trunc("week", "ts")).alias("week"), *SONG).agg(F.count(F.lit(1)).alias("plays"))
    chart = top_k_per_group(counted, ["week"], size, [desc("plays"), asc("artist_name"), asc("track_name")], "position")
    before = Window.partitionBy(*SONG).orderBy("week")
    so_far = before.rowsBetween(Window.unboundedPreceding, 0)
    week_before = F.lag("week").over(before) == F.date_sub("week", 7)
    return chart.select(
        "week",
        "position",
        *SONG,
        "plays",
        F.when(week_before, F.lag("position").over(before)).alias("previous_position"),
        F.min("position").over(so_far).alias("peak_position"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"),
    )


def weekly_song_chart(spark: SparkSession, root: str) -> DataFrame:
    """The weekly top 100 songs with last week's position, peak position and weeks on the chart."""
    return weekly_chart(read_listens(spark, root))
