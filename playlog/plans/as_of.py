"""The three listening reports as they stood at the end of each year."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.counts import SONG
from ..sources.tables import read_listens
from ..streaming.incremental import PlayTable, merge_by_day, submission_days
from ..workspace import new_folder
from .reports import REPORTS, distinct_tracks_from, top_sessions_from, top_tracks_from

COLUMNS = (
    "as_of date, report string, position int, user_id string, distinct_tracks_count bigint, artist_name string, track_name string, "
    "play_count bigint, first_song_timestamp string, last_song_timestamp string, tracks_played array<string>"
)
#: Merges between two snapshots of the play table.
SNAPSHOT_EVERY = 6


def numbered(ordered: DataFrame, name: str = "position") -> DataFrame:
    """Number the rows of a sorted table from 1, each task counting its own part."""
    parts = ordered.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", 33)
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = parts.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))  # one row per task
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id") - F.shiftleft("_part", 33) + 1
    return parts.join(F.broadcast(starts), part == F.col("_part")).withColumn(name, place.cast("int")).drop("_id", "_part", "_before")


def reports_at(table: PlayTable, batch_id: int) -> dict[str, DataFrame]:
    """The reports on the play table as it stood after a merge, each play counting once."""
    stored = new_folder(table.spark, "restored")
    table.table(batch_id).select("user_id", "ts", *SONG).write.parquet(stored)
    plays = table.spark.read.parquet(stored)
    return dict(zip(REPORTS, (distinct_tracks_from(plays), top_tracks_from(plays), top_sessions_from(plays)), strict=True))


def reports_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each year's reports as they stood after its last submission: one row per report row, with its ``position``.

    Submissions are merged into a stored play table, a year's before the next year's. Each
    year's table is then restored from the last snapshot before its end and the changes since.
    """
    plays = read_listens(spark, root)
    table = PlayTable(spark, new_folder(spark, "plays"), SNAPSHOT_EVERY)
    ends = {}
    for year, days in groupby(submission_days(plays), key=lambda day: day.year):
        ends[year] = merge_by_day(plays, table.apply, table.applied_upto(), list(days))[-1]
    found = [spark.createDataFrame([], COLUMNS)]
    for year, batch_id in ends.items():
        for report, rows in reports_at(table, batch_id).items():
            dated = numbered(rows).withColumns({"as_of": F.lit(dt.date(year, 12, 31)), "report": F.lit(report)})
            found.append(dated)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
