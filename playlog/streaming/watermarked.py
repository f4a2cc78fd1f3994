"""Sessions emitted once an event-time watermark closes them.

Plays are grouped into session windows (a gap of 20 minutes continues a
session, as in the inclusive rule) per user. With a watermark on play time,
Spark emits a session in append mode once the watermark passes its end, and
drops plays that arrive after their session was closed; state is released
as sessions close. A clock that runs ahead would push the watermark into the
future, so a play timed after its receipt counts at its receipt; the bounds of
its session keep the time it states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.sessions import ordered_titles

DEFAULT_DELAY = "1 hour"


def closed_sessions(plays: DataFrame, gap: str = "20 minutes", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Session rows ``user_id, started_at, ended_at, play_count, tracks_played``."""
    timed = plays.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    timed = timed.withColumn("happened", F.least("ts", "submitted_at")).withWatermark("happened", delay)
    return timed.groupBy("user_id", F.session_window("happened", gap).alias("w")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("play_count"),
        ordered_titles().alias("tracks_played"),
    ).drop("w")


def start_closed_sessions(
    plays: DataFrame, path: str, checkpoint: str, available_now: bool = True, delay: str = DEFAULT_DELAY
) -> StreamingQuery:
    """Append each closed session to a Parquet table under ``path``."""
    writer = (
        closed_sessions(plays, delay=delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
