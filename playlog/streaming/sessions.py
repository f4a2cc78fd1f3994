"""A session table kept current as plays arrive, late plays included.

``SessionStore`` keeps two change logs under one folder: the plays received
so far (partitioned by UTC month of play) and the session table keyed by
``(user_id, started_at)``. Applying a batch of new plays:

1. finds the stored sessions a new play can touch: those whose span widened
   by the gap on both sides contains the play. This is a range join, run as
   an equi-join on ``(user, day)`` after each session is spread over the days
   its widened span covers;
2. re-sessionizes the plays of those sessions together with the new plays
   (late plays may extend a session or join two);
3. appends the replaced sessions as deletions and the rebuilt sessions as
   rows to the session log (a rebuilt row outranks a deletion of the same key
   in the same batch), then appends the new plays to the play log.

Sessions not touched keep their rows: they lie more than a gap away from
every new play, so their boundaries cannot change. The session log is
partitioned by the UTC month a session ends. A batch reads the bounds of the
sessions around the days it has plays on, and the plays of the touched
sessions' months, so a play with a reset clock doesn't make it read all
history. A batch is computed from
the logs' state before it (``batch_id`` below its own), so replaying a batch
gives the same rows, and readers keep one attempt per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import epoch_ticks, floor_div, ticks_per_second, utc_month
from ..operators import sessions as S
from ..sinks import changelog
from ..sinks.files import broadcast_if_small, stored

SESSION_KEY = ("user_id", "started_at")
# Partition column of the session log: the UTC month in which a session ends.
END_MONTH = "end_month"
SESSION_COLUMNS = ("user_id", "started_at", "ended_at", "duration", "play_count", "tracks_played")
DAY_SECONDS = 86_400
NEAR_DAYS = 30


class SessionStore:
    """Session table under ``path`` for one session rule."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = S.DEFAULT_GAP_SECONDS,
        boundary: str = S.SPLIT,
        precision: str = "s",
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.gap_seconds = gap_seconds
        self.boundary = boundary
        self.precision = precision

    @property
    def plays_log(self) -> str:
        return f"{self.path}/plays"

    @property
    def sessions_log(self) -> str:
        return f"{self.path}/sessions"

    def applied_upto(self) -> int | None:
        """The largest batch applied so far (its plays are stored), or None.

        Batches are applied in increasing id order, so every id up to it is
        applied.
        """
        return changelog.last_batch(self.spark, self.sessions_log)

    def _before(self, log_path: str, batch_id: int) -> DataFrame | None:
        log = changelog.committed(self.spark, log_path, self.sessions_log)
        return None if log is None else log.where(F.col("batch_id") < batch_id)

    def table(self) -> DataFrame:
        """The current session table."""
        log = changelog.committed(self.spark, self.sessions_log)
        if log is None:
            raise ValueError("the session store is empty")
        return changelog.latest(log, SESSION_KEY, rare_changes=True).select(*SESSION_COLUMNS)

    def apply(self, plays: DataFrame, batch_id: int, covers: Sequence[int] = ()) -> None:
        """Merge a batch of plays; a batch already applied changes nothing.

        Sessions and plays are written first and then committed together, so a
        stop in between leaves the table as it was. ``covers`` are earlier
        batches whose plays this one holds too.
        """
        done = self.applied_upto()
        if done is not None and batch_id <= done:
            return
        new = plays.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
            "user_id", "ts", "artist_name", "track_name"
        )
        sizes = new.groupBy(floor_div(F.unix_seconds("ts"), DAY_SECONDS).alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()
        if not sizes:
            changelog.commit(self.spark, self.sessions_log, batch_id, changelog.EMPTY, covers)
            return
        stored_sessions = self._before(self.sessions_log, batch_id)
        stored_plays = self._before(self.plays_log, batch_id)
        if stored_sessions is None or stored_plays is None:
            region = new
            replaced = None
        else:
            # Only the bounds of sessions around the days played on are read.
            recent = stored_sessions.where(self._around([r.day for r in sizes]))
            bounds = recent.select(*SESSION_KEY, "ended_at", "batch_id", changelog.DELETED, changelog.ORDER)
            touched = broadcast_if_small(stored(self._touched(changelog.latest(bounds, SESSION_KEY), new), "touched-sessions"))
            replaced = touched
            old_plays = self._plays_of(stored_plays.drop("batch_id"), touched)
            region = old_plays.unionByName(new)
        rebuilt = S.sessions(
            region, self.gap_seconds, self.boundary, self.precision, with_tracks=True
        ).select(*SESSION_COLUMNS)
        rows = (
            rebuilt.withColumn(changelog.DELETED, F.lit(False))
            .withColumn(changelog.ORDER, F.lit(1))
            .withColumn(END_MONTH, utc_month("ended_at"))
        )
        if replaced is not None:
            # A deletion lies in the month the replaced session ended, with
            # that session's other versions.
            tombstones = replaced.select(
                "user_id",
                "started_at",
                F.lit(None).cast("timestamp").alias("ended_at"),
                F.lit(None).cast("long").alias("duration"),
                F.lit(None).cast("long").alias("play_count"),
                F.lit(None).cast("array<string>").alias("tracks_played"),
                F.lit(True).alias(changelog.DELETED),
                F.lit(0).alias(changelog.ORDER),
                utc_month("ended_at").alias(END_MONTH),
            )
            rows = rows.unionByName(tombstones)
        count = sum(r.n for r in sizes)
        attempt = changelog.write_attempt(changelog.in_few_files(rows, count), self.sessions_log, batch_id, (END_MONTH,))
        received = changelog.in_few_files(new.withColumn("month", utc_month("ts")), count)
        changelog.write_attempt(received, self.plays_log, batch_id, ("month",), attempt)
        changelog.commit(self.spark, self.sessions_log, batch_id, attempt, covers)
        changelog.snapshot_when_due(self.spark, self.sessions_log, SESSION_KEY, (END_MONTH,), rare_changes=True)

    def _around(self, days: Sequence[int]) -> Column:
        """True for rows of the session log that may lie within a gap of a play on one of the ``days`` since 1970.

        A session only ever grows, so where an older row of it is found, the newer ones are
        too. Deletions have no end and are all found. Days less than ``NEAR_DAYS`` apart share one condition.
        """
        spans: list[list[int]] = []
        for day in sorted(days):
            if spans and day - spans[-1][1] < NEAR_DAYS:
                spans[-1][1] = day
            else:
                spans.append([day, day])
        found = F.col("ended_at").isNull()
        for first, last in spans:
            ends = F.col("ended_at") >= F.timestamp_seconds(F.lit(first * DAY_SECONDS - self.gap_seconds))
            starts = F.col("started_at") <= F.timestamp_seconds(F.lit((last + 1) * DAY_SECONDS + self.gap_seconds))
            found = found | (ends & starts)
        return found

    def _widened_days(self, sessions_df: DataFrame) -> DataFrame:
        """Each session once per UTC day its span, widened by the gap, touches."""
        pad = self.gap_seconds
        lo = floor_div(F.unix_seconds("started_at") - pad, DAY_SECONDS)
        hi = floor_div(F.unix_seconds("ended_at") + pad, DAY_SECONDS)
        return sessions_df.select(
            *SESSION_KEY,
            "ended_at",
            epoch_ticks("started_at", self.precision).alias("_lo"),
            epoch_ticks("ended_at", self.precision).alias("_hi"),
            F.explode(F.sequence(lo, hi)).alias("_day"),
        )

    def _touched(self, current: DataFrame, new: DataFrame) -> DataFrame:
        """Stored sessions within one gap of a new play."""
        unit = ticks_per_second(self.precision)
        limit = self.gap_seconds * unit
        spans = self._widened_days(current)
        points = new.select(
            "user_id",
            epoch_ticks("ts", self.precision).alias("_t"),
            floor_div(F.unix_seconds("ts"), DAY_SECONDS).alias("_day"),
        ).distinct()
        if self.boundary == S.SPLIT:
            near = (F.col("_t") > F.col("_lo") - limit) & (F.col("_t") < F.col("_hi") + limit)
        else:
            near = (F.col("_t") >= F.col("_lo") - limit) & (F.col("_t") <= F.col("_hi") + limit)
        hits = spans.join(points, ["user_id", "_day"]).where(near)
        return hits.select(*SESSION_KEY, "ended_at").distinct()

    def _plays_of(self, plays: DataFrame, touched: DataFrame) -> DataFrame:
        """Stored plays falling inside the touched sessions' spans.

        Only the months that touched sessions cover are read.
        """
        spans = touched.select(
            "user_id",
            F.col("started_at").alias("_lo"),
            F.col("ended_at").alias("_hi"),
            F.explode(
                F.sequence(utc_month("started_at"), utc_month("ended_at"), F.expr("INTERVAL 1 MONTH"))
            ).alias("month"),
        )
        inside = (F.col("ts") >= F.col("_lo")) & (F.col("ts") <= F.col("_hi"))
        months = [r.month for r in spans.select("month").distinct().collect()]
        return plays.where(F.col("month").isin(months)).join(spans, ["user_id", "month"]).where(inside).select("user_id", "ts", "artist_name", "track_name")


def apply_stream_batch(store: SessionStore):
    """A ``foreachBatch`` function merging each micro-batch into ``store``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id)

    return run


def start_session_stream(plays_stream: DataFrame, store: SessionStore, checkpoint: str, available_now: bool = True):
    """Keep ``store`` current from a stream of plays; returns the StreamingQuery."""
    writer = plays_stream.writeStream.foreachBatch(apply_stream_batch(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
