"""Streaming reports over a stream of plays.

Every pipeline reads a streaming DataFrame of plays (``play_stream``) and
starts Structured Streaming queries that survive restarts:

* stateful aggregates keep their running state in the query's checkpoint and
  emit, per micro-batch, the groups that changed (update mode); a
  ``foreachBatch`` sink appends them to a change log (``sinks.changelog``)
  whose newest row per key is the current result;
* row-level streams (late rows) go to Spark's Parquet file sink, which
  commits each micro-batch exactly once.

``available_now=True`` processes everything that has arrived and stops, which
is how a scheduled job runs; otherwise queries trigger every minute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import MICROS_PER_SECOND, floor_div, utc_day
from ..operators.counts import SONG
from ..sinks import changelog
from ..sources.tables import LINES_SCHEMA, LISTEN_COLUMNS, LISTENS_SCHEMA

LATE_SECONDS = 24 * 3600


def play_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Plays arriving as Parquet files in ``path``, a few files per micro-batch."""
    return spark.readStream.schema(LISTENS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def line_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw play lines (``feed_file, line_no, line``) arriving as Parquet files."""
    return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _to_log(changes: DataFrame, keys: Sequence[str], log_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(batch, log_path, batch_id)
        changelog.snapshot_when_due(batch.sparkSession, log_path, keys)

    writer = changes.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_play_counts(plays: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running play count per song; null titles count 0, late rows count."""
    counts = plays.groupBy(*SONG).agg(F.count("track_name").alias("play_count"))
    return _to_log(counts, SONG, log_path, checkpoint, available_now)


def play_counts_table(spark: SparkSession, log_path: str) -> DataFrame:
    """Current play counts per song from the change log."""
    return changelog.latest(changelog.committed(spark, log_path), SONG).select(*SONG, "play_count")


def start_distinct_tracks(plays: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running distinct-title count per user (repeats and late rows count once).

    The de-duplication state holds one entry per distinct (user, title).
    """
    firsts = plays.select("user_id", "track_name").dropDuplicates(["user_id", "track_name"])
    counts = firsts.groupBy("user_id").agg(F.count("track_name").alias("distinct_tracks_count"))
    return _to_log(counts, ["user_id"], log_path, checkpoint, available_now)


def distinct_tracks_table(spark: SparkSession, log_path: str) -> DataFrame:
    return changelog.latest(changelog.committed(spark, log_path), ["user_id"]).select(
        "user_id", "distinct_tracks_count"
    )


def start_daily_listeners(plays: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running plays per (UTC day, user); the daily table is read from it."""
    timed = plays.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    counts = timed.groupBy(utc_day("ts").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("plays"))
    return _to_log(counts, ["day", "user_id"], log_path, checkpoint, available_now)


def daily_listeners_table(spark: SparkSession, log_path: str) -> DataFrame:
    """Distinct listeners and plays per UTC day, current."""
    per_user = changelog.latest(changelog.committed(spark, log_path), ["day", "user_id"])
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("plays").cast("long").alias("plays")
    )


def _delay_seconds() -> F.Column:
    return floor_div(F.unix_micros("submitted_at") - F.unix_micros("ts"), MICROS_PER_SECOND)


def _late(plays: DataFrame) -> F.Column:
    return F.col("ts").isNotNull() & (
        (F.unix_micros("submitted_at") - F.unix_micros("ts")) > LATE_SECONDS * MICROS_PER_SECOND
    )


def start_late_quarantine(plays: DataFrame, late_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append plays submitted over a day after they started to a late-rows table."""
    late = plays.where(_late(plays)).select(*LISTEN_COLUMNS, _delay_seconds().alias("delay_s"))
    writer = late.writeStream.format("parquet").option("path", late_path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now).start()


def start_hourly_song_counts(
    plays: DataFrame, log_path: str, late_path: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Plays per (UTC hour, song), setting plays over a day late aside.

    Two queries share the source: late rows go to the late-rows table, the
    rest are counted. Rows with a null time or title are not counted.
    """
    late_query = start_late_quarantine(plays, late_path, f"{checkpoint}/late", available_now)
    on_time = plays.where(F.col("ts").isNotNull() & F.col("track_name").isNotNull() & ~_late(plays))
    counts = on_time.groupBy(F.date_trunc("hour", "ts").alias("hour"), *SONG).agg(F.count(F.lit(1)).alias("plays"))
    return [late_query, _to_log(counts, ["hour", *SONG], log_path, f"{checkpoint}/counts", available_now)]


def hourly_song_counts_table(spark: SparkSession, log_path: str) -> DataFrame:
    return changelog.latest(changelog.committed(spark, log_path), ["hour", *SONG]).select("hour", *SONG, "plays")
