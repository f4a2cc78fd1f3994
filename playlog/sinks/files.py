"""File sinks: Parquet folders and plain text lines.

Writers never overwrite: writing into an existing folder fails and leaves
the folder as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_folder

#: Rows of a narrow table that every task may hold at once.
BROADCAST_ROWS = 2_000_000


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet folder; fail if the folder exists."""
    df.write.mode("errorifexists").parquet(path)


def write_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one string column as text, one line per row, no header or quoting.

    Fails if the folder exists.
    """
    lines.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and read it back.

    For results that several later steps read: they are computed once, Spark
    knows their true size, and a lost executor costs nothing of them.
    """
    path = new_folder(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Send a stored table to every task if it has at most ``rows`` rows, so that joins with it shuffle nothing.

    A larger one is left as it is, and Spark chooses how to join it.
    """
    return F.broadcast(table) if table.count() <= rows else table
