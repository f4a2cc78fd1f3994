"""Day-by-day merges of newly submitted plays into stored tables.

Submissions are sliced by UTC date of ``submitted_at`` and merged in date
order. A batch's id is its day number and the stored logs record every day
applied, so a merge skips those days and a restart begins at the first day
without a record. Each day's slice is a filtered scan of the log (the log is
stored in submission order, so Parquet statistics skip most row groups).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_month
from ..operators.counts import join_same
from ..operators.repeats import repeated_hashes, with_hashes, without_hashes
from ..sinks import changelog
from ..sources.tables import PLAY_COLUMNS
from .sessions import SessionStore

EPOCH_DAY = dt.date(1970, 1, 1)


def submission_days(plays: DataFrame) -> list[dt.date]:
    """Distinct UTC submission dates, oldest first (one small row per day)."""
    days = plays.select(F.to_date("submitted_at").alias("d")).distinct().orderBy("d")
    return [r.d for r in days.collect() if r.d is not None]


def day_slice(plays: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Rows submitted on UTC days ``first`` to ``last`` (inclusive)."""
    start = dt.datetime.combine(first, dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(last or first, dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    return plays.where((F.col("submitted_at") >= F.lit(start)) & (F.col("submitted_at") < F.lit(end)))


def merge_by_day(
    plays: DataFrame,
    apply: Callable[[DataFrame, int, list[int]], None],
    applied_upto: int | None,
    days: list[dt.date] | None = None,
    max_days_per_merge: int = 31,
) -> list[int]:
    """Apply, in date order, every day after ``applied_upto``; returns the batch ids written.

    Days are applied strictly in order, so the largest applied day id marks
    everything before it as applied: re-running skips those days and a
    restart begins at the first day after it. A backlog of consecutive days
    is merged ``max_days_per_merge`` at a time, which gives the same table as
    merging them one by one, and each of its days is recorded.
    """
    pending = [d for d in (days if days is not None else submission_days(plays))
               if applied_upto is None or (d - EPOCH_DAY).days > applied_upto]
    written = []
    for i in range(0, len(pending), max(1, max_days_per_merge)):
        chunk = pending[i : i + max_days_per_merge]
        batch = day_slice(plays, chunk[0], chunk[-1])
        ids = [(day - EPOCH_DAY).days for day in chunk]
        apply(batch, ids[-1], ids)
        written += ids
    return written


class PlayTable:
    """A de-duplicated play table keyed by the six play columns (null equals null).

    Each row keeps the earliest ``submitted_at`` and the number of ``copies``
    merged so far. A merge combines a slice's counts with the stored rows of
    the same keys and appends the changed rows to the table's change log,
    partitioned by UTC month of play, so a merge reads only the months its
    slice touches. Every ``snapshot_every`` merges the whole table is written
    as a snapshot, from which reads and merges start.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot_every: int = changelog.SNAPSHOT_EVERY) -> None:
        self.spark = spark
        self.log = path.rstrip("/")
        self.snapshot_every = snapshot_every

    def applied_upto(self) -> int | None:
        """The largest batch id merged so far, or None."""
        return changelog.last_batch(self.spark, self.log)

    def table(self, upto: int | None = None) -> DataFrame:
        """The table as it stands, or as it stood after the merge that ended with batch ``upto``."""
        return changelog.latest(changelog.committed(self.spark, self.log, upto=upto), PLAY_COLUMNS, rare_changes=True).select(
            *PLAY_COLUMNS, "submitted_at", "copies"
        )

    def apply(self, plays: DataFrame, batch_id: int, covers: Sequence[int] = ()) -> None:
        done = self.applied_upto()
        if done is not None and batch_id <= done:
            return
        fresh = plays.select(*PLAY_COLUMNS, "submitted_at")
        sizes = fresh.groupBy(utc_month("ts").alias("month")).agg(F.count(F.lit(1)).alias("n")).collect()
        log = changelog.committed(self.spark, self.log)
        recent = None
        if log is not None:
            # A play's key holds its time, so its stored row lies in the same
            # month partition: only the months in this batch are read.
            in_batch = F.col("month").isin([r.month for r in sizes if r.month is not None])
            if any(r.month is None for r in sizes):
                in_batch = in_batch | F.col("month").isNull()
            recent = log.where((F.col("batch_id") < batch_id) & in_batch).drop("month")
        # Most plays are new and submitted once. Only the others are grouped and joined.
        again = repeated_hashes(fresh, PLAY_COLUMNS, recent)
        once = without_hashes(fresh, PLAY_COLUMNS, again).withColumn("copies", F.lit(1).cast("long"))
        merged = self._merged(with_hashes(fresh, PLAY_COLUMNS, again), None if recent is None else with_hashes(recent, PLAY_COLUMNS, again))
        rows = once.unionByName(merged).withColumn("month", utc_month("ts"))
        changelog.append_batch(changelog.in_few_files(rows, sum(r.n for r in sizes)), self.log, batch_id, ("month",), covers)
        changelog.snapshot_when_due(self.spark, self.log, PLAY_COLUMNS, ("month",), self.snapshot_every, rare_changes=True)

    def _merged(self, plays: DataFrame, recent: DataFrame | None) -> DataFrame:
        """One row per play, with its copies in ``plays`` and in the stored rows ``recent``."""
        counted = plays.groupBy(*PLAY_COLUMNS).agg(F.min("submitted_at").alias("submitted_at"), F.count(F.lit(1)).alias("copies"))
        if recent is None:
            return counted
        stored = changelog.latest(recent, PLAY_COLUMNS).select(*PLAY_COLUMNS, F.col("submitted_at").alias("_sub"), F.col("copies").alias("_copies"))
        return join_same(counted, stored, PLAY_COLUMNS, "left").select(
            *PLAY_COLUMNS,
            F.least("submitted_at", "_sub").alias("submitted_at"),
            (F.col("copies") + F.coalesce(F.col("_copies"), F.lit(0))).alias("copies"),
        )


def merge_listens_daily(plays: DataFrame, table: PlayTable) -> list[int]:
    """Merge every submission day of ``plays`` into ``table``; returns days applied now."""
    return merge_by_day(plays, table.apply, table.applied_upto())


def upsert_sessions_daily(plays: DataFrame, store: SessionStore) -> list[int]:
    """Merge every submission day of ``plays`` into the session ``store``."""
    return merge_by_day(plays, store.apply, store.applied_upto())
