"""An append-only change log that gives a keyed table exactly-once updates.

Streaming ``foreachBatch`` sinks and day-by-day batch merges may run a batch
more than once (after a failure, or when a job is restarted). Each run of a
batch appends its rows to a fresh folder ``batch_id=<n>/attempt=<id>``; when
all is written, one row in the commit table beside the log names the attempt.
Readers use committed attempts only, one for each batch, so a half-written
attempt is never seen, a replayed batch is counted once, and nothing is ever
deleted or overwritten. One commit may cover several logs.

The current state of a keyed table is the newest row per key across batches
(``latest``); rows flagged ``_deleted`` remove their key, and ``_order``
ranks rows of one key within a batch.

A snapshot is the whole table as it stood after a batch. It is written beside
that batch's attempts, and one row in the commit table switches readers to it:
from then on they read the snapshot and the changes after it. Older files stay,
so the table can also be read as it stood after an earlier batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.repeats import repeated_hashes, with_hashes, without_hashes

DELETED = "_deleted"
# Optional rank of rows within one batch: for a key, the highest wins.
ORDER = "_order"


# Attempt of a batch that changed nothing and so has no files.
EMPTY = "empty"
# Batches between two snapshots of a table.
SNAPSHOT_EVERY = 20
# Rows that one task writes into partition folders.
ROWS_PER_TASK = 250_000

COMMIT = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("snapshot", T.BooleanType()),
    ]
)


def _commits_path(log_path: str) -> str:
    return f"{log_path.rstrip('/')}-commits"


def in_few_files(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, about ``count`` of them, in as many tasks as they need: each task writes a file per partition folder."""
    return rows.coalesce(1 + count // ROWS_PER_TASK)


def write_attempt(
    rows: DataFrame, log_path: str, batch_id: int, partition_by: Sequence[str] = (), attempt: str | None = None
) -> str:
    """Write one batch's rows as an attempt, which counts once ``commit`` names it; returns its id.

    ``partition_by`` adds partition folders inside the attempt, so readers
    can prune on those columns.
    """
    attempt = attempt or f"a{uuid.uuid4().hex}"
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{log_path.rstrip('/')}/batch_id={int(batch_id)}/attempt={attempt}")
    return attempt


def commit(spark: SparkSession, log_path: str, batch_id: int, attempt: str, covers: Sequence[int] = ()) -> None:
    """Record a written attempt, and the earlier batches ``covers`` whose rows it holds too."""
    rows = [(int(batch_id), attempt, False)] + [(int(b), None, False) for b in covers if b != batch_id]
    spark.createDataFrame(rows, COMMIT).coalesce(1).write.mode("append").parquet(_commits_path(log_path))


def append_batch(
    rows: DataFrame, log_path: str, batch_id: int, partition_by: Sequence[str] = (), covers: Sequence[int] = ()
) -> None:
    """Write one batch's rows and commit them."""
    attempt = write_attempt(rows, log_path, batch_id, partition_by)
    commit(rows.sparkSession, log_path, batch_id, attempt, covers)


def _read(reader: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``reader`` opens; None where nothing is written yet."""
    try:
        return reader()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return None
        raise


def _commits(spark: SparkSession, log_path: str) -> DataFrame | None:
    return _read(lambda: spark.read.schema(COMMIT).parquet(_commits_path(log_path)))


def _needed(commits: DataFrame, upto: int | None, snapshots: bool) -> list[Row]:
    """The last snapshot and the batches after it, up to batch ``upto``: one row each, with the attempt that counts."""
    is_snapshot = F.coalesce("snapshot", F.lit(False))
    if upto is not None:
        commits = commits.where(F.col("batch_id") <= upto)
    named = commits.where(~is_snapshot)
    if snapshots:
        since = commits.where(is_snapshot).agg(F.max("batch_id")).scalar()
        later = since.isNull() | (F.col("batch_id") > since)
        named = commits.where((is_snapshot & (F.col("batch_id") == since)) | (~is_snapshot & later))
    return named.groupBy("batch_id", is_snapshot.alias("snapshot")).agg(F.min("attempt").alias("attempt")).orderBy("batch_id").collect()


def committed(
    spark: SparkSession, log_path: str, commits_of: str | None = None, upto: int | None = None
) -> DataFrame | None:
    """The rows that make up the table: the last snapshot and all later changes; None when there are none.

    Each batch counts with one attempt. ``upto`` gives the table as it stood after that
    batch; it must be the last batch of a merge. ``commits_of`` names the log whose commits
    cover this one, if not its own. Such a log has no snapshots and is read from its start.
    """
    commits = _commits(spark, commits_of or log_path)
    if commits is None:
        return None
    needed = _needed(commits, upto, commits_of in (None, log_path))
    if upto is not None and needed and needed[-1].attempt is None:
        raise ValueError(f"batch {upto} was merged together with later ones")
    log = log_path.rstrip("/")
    folders = [f"{log}/batch_id={r.batch_id}/attempt={r.attempt}" for r in needed if r.attempt not in (None, EMPTY)]
    rows = _read(lambda: spark.read.option("basePath", log).parquet(*folders)) if folders else None
    return None if rows is None else rows.drop("attempt")


def write_snapshot(
    spark: SparkSession, log_path: str, keys: Sequence[str], partition_by: Sequence[str] = (), rare_changes: bool = False
) -> None:
    """Write the table as it stands and switch its readers to that, in one commit.

    A stop before the commit leaves readers where they were.
    """
    log, upto = committed(spark, log_path), last_batch(spark, log_path)
    if log is None:
        return
    rows = _newest(log, keys, rare_changes).select(*(c for c in log.columns if c != "batch_id"))
    if partition_by:
        rows = in_few_files(rows, log.count())
    attempt = write_attempt(rows, log_path, upto, partition_by, f"s{uuid.uuid4().hex}")
    spark.createDataFrame([(upto, attempt, True)], COMMIT).coalesce(1).write.mode("append").parquet(_commits_path(log_path))


def snapshot_when_due(
    spark: SparkSession,
    log_path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    every: int = SNAPSHOT_EVERY,
    rare_changes: bool = False,
) -> None:
    """Write a snapshot once ``every`` batches have been merged since the last one."""
    commits = _commits(spark, log_path)
    changes = [] if commits is None else [r for r in _needed(commits, None, True) if r.attempt is not None and not r.snapshot]
    if len(changes) >= every:
        write_snapshot(spark, log_path, keys, partition_by, rare_changes)


def last_batch(spark: SparkSession, log_path: str) -> int | None:
    """The largest committed batch id, or None when there is none. Reads the commit table only."""
    commits = _commits(spark, log_path)
    return None if commits is None else commits.agg(F.max("batch_id")).first()[0]


def _newest(log: DataFrame, keys: Sequence[str], rare_changes: bool = False) -> DataFrame:
    """The newest row of each key that isn't deleted, with all its columns but ``batch_id``."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    rank = F.struct("batch_id", ORDER) if ORDER in log.columns else F.col("batch_id")
    newest = F.max_by(F.struct(*[F.col(c) for c in values]), rank)
    changed = repeated_hashes(log, keys) if rare_changes else None
    several = with_hashes(log, keys, changed) if rare_changes else log
    table = several.groupBy(*keys).agg(newest.alias("_row")).select(*keys, "_row.*")
    if rare_changes:
        table = without_hashes(log, keys, changed).select(*keys, *values).unionByName(table)
    return table.where(~F.col(DELETED)) if DELETED in values else table


def latest(log: DataFrame, keys: Sequence[str], rare_changes: bool = False) -> DataFrame:
    """The newest row per key (largest ``batch_id``, then ``_order``), dropping deleted keys.

    With ``rare_changes``, for tables where most keys have one row in the log, only the
    keys that have several are grouped; the other rows are not shuffled.
    """
    return _newest(log, keys, rare_changes).drop(DELETED, ORDER)
