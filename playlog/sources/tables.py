"""Readers for the play-log tables.

A dataset root is a folder holding ``listens.parquet``, ``listen_lines.parquet``
and ``listener_profiles.parquet``. Readers return lazy DataFrames, so filters
and column choices of later steps reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..workspace import use_utc

# Columns of the typed play log, in table order.
LISTEN_COLUMNS = ("user_id", "ts", "artist_id", "artist_name", "track_id", "track_name", "submitted_at")
# The six columns that describe one play.
PLAY_COLUMNS = LISTEN_COLUMNS[:6]

LISTENS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("registered", T.TimestampType()),
    ]
)


QUEUE_PLAYS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_listens(spark: SparkSession, root: str) -> DataFrame:
    """The typed play log: one row per play submission."""
    use_utc(spark)
    return spark.read.schema(LISTENS_SCHEMA).parquet(table_path(root, "listens"))


def read_listen_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw delivered play-file lines: ``feed_file, line_no, line``."""
    use_utc(spark)
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(root, "listen_lines"))


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Listener profiles, one row per registered account."""
    use_utc(spark)
    return spark.read.schema(PROFILES_SCHEMA).parquet(table_path(root, "listener_profiles"))


def read_queue_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays from players with a play queue, which run albums and playlists in order."""
    use_utc(spark)
    return spark.read.schema(QUEUE_PLAYS_SCHEMA).parquet(table_path(root, "queue_plays"))
