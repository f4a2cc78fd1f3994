"""Artist payouts: each listener's monthly fee split by what they played, restated as late plays arrive.

Plays are counted per listener, artist and month first. A statement changes the shares only
of listeners with new plays, so what artists are owed is kept as a sum of changes and no
earlier statement is computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.files import stored
from ..sources.tables import read_listens
from .quality import dedupe_plays

#: Earlier play times come from clocks that were reset.
FIRST_TIME = "2000-01-01 00:00:00"

ARTIST_PAYOUTS_SQL = """WITH plays AS (
  SELECT user_id, artist_name, date_trunc('month', ts)::DATE AS p,
         greatest(date_trunc('month', min(submitted_at))::DATE, date_trunc('month', ts)::DATE) AS s
  FROM listens WHERE user_id IS NOT NULL AND artist_name IS NOT NULL AND ts >= '2000-01-01'
  GROUP BY user_id, ts, artist_id, artist_name, track_id, track_name
), known AS (
  SELECT m.s, m.p, user_id, artist_name, count(*) AS n, count(*) FILTER (plays.s = m.s) AS fresh
  FROM (SELECT DISTINCT s, p FROM plays) m JOIN plays ON plays.p = m.p AND plays.s <= m.s GROUP BY ALL
), shares AS (
  SELECT *, n / sum(n) OVER (PARTITION BY s, p, user_id) AS share, sum(fresh) OVER (PARTITION BY s, p, user_id) > 0 AS changed FROM known
), owing AS (
  SELECT s, p, artist_name, sum(fresh)::BIGINT AS new_plays, sum(share) AS owed FROM shares GROUP BY ALL HAVING bool_or(changed)
)
SELECT s AS statement_month, p AS play_month, artist_name, new_plays,
       coalesce(lag(owed) OVER (PARTITION BY p, artist_name ORDER BY s), 0) AS owed_before, owed
FROM owing"""


def monthly_counts(plays: DataFrame) -> DataFrame:
    """Plays ``n`` per listener, artist, month of play and month of the statement that first knows them."""
    month = F.trunc("ts", "month")
    timed = dedupe_plays(plays).where(F.col("user_id").isNotNull() & F.col("artist_name").isNotNull() & (F.col("ts") >= F.lit(FIRST_TIME).cast("timestamp")))
    known = F.greatest(F.trunc("submitted_at", "month"), month)
    return timed.groupBy("user_id", month.alias("play_month"), "artist_name", known.alias("statement_month")).agg(F.count(F.lit(1)).alias("n"))


def payouts(counts: DataFrame) -> DataFrame:
    """What each artist is owed for a month of play, by statement, from stored ``monthly_counts``.

    A listener's month is worth 1 and is shared by plays known so far. An artist has a row in each
    statement that brings new plays of one of its listeners of that month.
    """
    month, artist, key = ["user_id", "play_month"], ["user_id", "play_month", "artist_name"], ["play_month", "artist_name"]
    upto = lambda keys: Window.partitionBy(*keys).orderBy("statement_month")
    totals = counts.groupBy(*month, "statement_month").agg(F.sum("n").alias("_new")).select(*month, "statement_month", F.sum("_new").over(upto(month)).alias("total"))
    since = counts.groupBy(*artist).agg(F.min("statement_month").alias("since"))
    told = since.join(totals, month).where("statement_month >= since").join(counts, [*artist, "statement_month"], "left")
    shares = told.withColumn("share", F.sum(F.coalesce("n", F.lit(0))).over(upto(artist)) / F.col("total"))
    changes = shares.withColumn("change", F.col("share") - F.coalesce(F.lag("share").over(upto(artist)), F.lit(0.0)))
    rows = changes.groupBy("statement_month", *key).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("new_plays"), F.sum("change").alias("change"))
    owed = rows.withColumn("owed", F.sum("change").over(upto(key)))
    return owed.select("statement_month", *key, "new_plays", F.coalesce(F.lag("owed").over(upto(key)), F.lit(0.0)).alias("owed_before"), "owed")


def artist_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statements of what artists are owed, with corrections for plays that arrived late."""
    return payouts(stored(monthly_counts(read_listens(spark, root)), "monthly-plays"))
