"""Streaming ingestion of raw play lines, exactly once.

Delivered files arrive in a folder, possibly more than once. Two streaming
queries read them: one appends valid plays to a table, the other appends
invalid lines with their reason to a quarantine table. Each de-duplicates on
``(feed_file, line_no)`` with streaming state, so redelivered lines are
ignored, and writes through Spark's Parquet file sink, which commits every
micro-batch once; after a stop, each query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import PLAY_FIELDS
from ..sources.lines import validate_lines

VALID_COLUMNS = ("feed_file", "line_no", "valid", *PLAY_FIELDS)
QUARANTINE_COLUMNS = ("feed_file", "line_no", "valid", "reason")


def _start(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_line_ingest(
    lines: DataFrame, plays_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the valid-plays and quarantine queries over a stream of lines."""
    checked = validate_lines(lines)
    valid = checked.where(F.col("valid")).select(*VALID_COLUMNS)
    invalid = checked.where(~F.col("valid")).select(*QUARANTINE_COLUMNS)
    return [
        _start(valid, plays_path, f"{checkpoint}/plays", available_now),
        _start(invalid, quarantine_path, f"{checkpoint}/quarantine", available_now),
    ]


def ingested_lines(spark: SparkSession, plays_path: str, quarantine_path: str) -> DataFrame:
    """Valid plays and quarantined lines together, as one validated-lines table."""
    plays = spark.read.parquet(plays_path).withColumn("reason", F.lit(None).cast("string"))
    bad = spark.read.parquet(quarantine_path)
    for name in PLAY_FIELDS:
        bad = bad.withColumn(name, F.lit(None).cast("timestamp" if name == "ts" else "string"))
    cols = ["feed_file", "line_no", "valid", "reason", *PLAY_FIELDS]
    return plays.select(*cols).unionByName(bad.select(*cols))
