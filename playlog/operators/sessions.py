"""Listening sessions: splitting each user's timeline at inactivity gaps.

A user's plays (non-null user and time) are ordered by time. With ``t`` the
play's epoch time in the chosen precision, rounded down, a play opens a new
session when it is the user's first, or when ``t`` minus the previous play's
``t`` reaches the gap. Two rules exist for a gap of exactly the limit:

* ``boundary="split"``: a gap equal to the limit opens a new session;
* ``boundary="merge"``: a gap equal to the limit continues the session.

Plays with equal times always share a session.

**How it scales.** Each user's timeline is cut into buckets exactly one gap
limit wide. Two plays in the same bucket are less than a limit apart, so a
bucket never holds a session boundary: every bucket lies inside one session,
and only the step from one non-empty bucket to the next can open a session.
So sessionization needs no sort of the plays at all:

1. plays are aggregated per ``(user, bucket)`` (first and last time, count),
   combined map-side before the shuffle, so a user holding a large share of
   all plays is spread over many buckets and many tasks;
2. a window over each user's *buckets* (at most the log's time span over the
   limit, whatever the number of plays) chains them into sessions;
3. session bounds are aggregated from the bucket rows; per-play labels and
   track lists join back on ``(user, bucket)``.

No task ever sorts or holds a user's whole history of plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_millis, epoch_ticks, floor_div, ticks_per_second

SPLIT = "split"
MERGE = "merge"
BOUNDARIES = (SPLIT, MERGE)

DEFAULT_GAP_SECONDS = 1200

# Helper columns: epoch time in the session precision, and its bucket.
TICK = "_t"
BUCKET = "_bucket"


def _breaks(gap: Column, limit: int, boundary: str) -> Column:
    if boundary == SPLIT:
        return gap >= limit
    if boundary == MERGE:
        return gap > limit
    raise ValueError(f"boundary must be one of {BOUNDARIES}, got {boundary!r}")


def _timed(plays: DataFrame, limit: int, precision: str) -> DataFrame:
    return (
        plays.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .withColumn(TICK, epoch_ticks("ts", precision))
        .withColumn(BUCKET, floor_div(F.col(TICK), limit))
    )


def _bucket_bounds() -> list[Column]:
    return [
        F.min(TICK).alias("_first"),
        F.max(TICK).alias("_last"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("play_count"),
    ]


def session_buckets(
    plays: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    boundary: str = SPLIT,
    precision: str = "s",
) -> DataFrame:
    """One row per non-empty ``(user_id, _bucket)`` with its ``session_seq``.

    Columns: ``user_id, _bucket, _first, _last`` (epoch times in the
    precision), ``started_at, ended_at`` (first and last ``ts``),
    ``play_count`` and ``session_seq`` (the user's session number from 1).
    """
    limit = gap_seconds * ticks_per_second(precision)
    if limit <= 0:
        raise ValueError("gap_seconds must be positive")
    buckets = _timed(plays, limit, precision).groupBy("user_id", BUCKET).agg(*_bucket_bounds())
    per_user = Window.partitionBy("user_id").orderBy(BUCKET)
    prev_last = F.lag("_last").over(per_user)
    opens = F.when(prev_last.isNull() | _breaks(F.col("_first") - prev_last, limit, boundary), 1).otherwise(0)
    running = per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return buckets.withColumn("_opens", opens).withColumn(
        "session_seq", F.sum("_opens").over(running).cast("long")
    ).drop("_opens")


def label_sessions(
    plays: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    boundary: str = SPLIT,
    precision: str = "s",
) -> DataFrame:
    """Add ``session_seq`` (a user's session number from 1) to every timed play.

    Rows with a null ``user_id`` or ``ts`` are left out. All input columns are
    kept, plus the helper columns ``_t`` (epoch time in ``precision``, rounded
    down) and ``_bucket``. Plays join their bucket's session number on
    ``(user, bucket)``.
    """
    limit = gap_seconds * ticks_per_second(precision)
    buckets = session_buckets(plays, gap_seconds, boundary, precision).select("user_id", BUCKET, "session_seq")
    return _timed(plays, limit, precision).join(buckets, ["user_id", BUCKET])


def ordered_titles(ts: str = "ts", title: str = "track_name") -> Column:
    """Aggregate: non-null titles ordered by ``(ts, title)``, repeats kept."""
    pairs = F.collect_list(F.when(F.col(title).isNotNull(), F.struct(F.col(ts).alias("ts"), F.col(title).alias("t"))))
    return F.transform(F.sort_array(pairs), lambda p: p["t"])


def summarize_sessions(labelled: DataFrame, with_tracks: bool = True) -> DataFrame:
    """One row per ``(user_id, session_seq)`` of plays labelled by ``label_sessions``.

    Columns ``started_at``, ``ended_at`` (first and last ``ts``), ``duration``
    (last minus first epoch time, in the labelling precision), ``play_count``
    (all plays, null titles included) and, with ``with_tracks``,
    ``tracks_played``.
    """
    aggs = [
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        (F.max(TICK) - F.min(TICK)).alias("duration"),
        F.count(F.lit(1)).alias("play_count"),
    ]
    if with_tracks:
        aggs.append(ordered_titles().alias("tracks_played"))
    return labelled.groupBy("user_id", "session_seq").agg(*aggs)


def _bounds(buckets: DataFrame, *more: Column) -> DataFrame:
    return buckets.groupBy("user_id", "session_seq").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        (F.max("_last") - F.min("_first")).alias("duration"),
        F.sum("play_count").alias("play_count"),
        *more,
    )


def sessions(
    plays: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    boundary: str = SPLIT,
    precision: str = "s",
    with_tracks: bool = True,
) -> DataFrame:
    """Every session of every user.

    Columns ``user_id, session_seq, started_at, ended_at, duration,
    play_count`` and, with ``with_tracks``, ``tracks_played``: the session's
    non-null titles ordered by ``(ts, title)``, repeats kept. Bounds and titles
    are gathered per bucket in one aggregate, joined to the bucket's session
    number on ``(user, bucket)`` and merged per session.
    """
    buckets = session_buckets(plays, gap_seconds, boundary, precision)
    if not with_tracks:
        return _bounds(buckets)
    limit = gap_seconds * ticks_per_second(precision)
    pair = F.when(F.col("track_name").isNotNull(), F.struct(F.col("ts").alias("ts"), F.col("track_name").alias("t")))
    titled = _timed(plays, limit, precision).groupBy("user_id", BUCKET).agg(*_bucket_bounds(), F.collect_list(pair).alias("_pairs"))
    tracks = F.transform(F.sort_array(F.flatten(F.collect_list("_pairs"))), lambda p: p["t"])
    numbered = titled.join(buckets.select("user_id", BUCKET, "session_seq"), ["user_id", BUCKET])
    return _bounds(numbered, tracks.alias("tracks_played"))


def session_tracks(
    plays: DataFrame,
    buckets: DataFrame,
    chosen: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    precision: str = "s",
) -> DataFrame:
    """``user_id, session_seq, tracks_played`` for the sessions in ``chosen``.

    ``buckets`` comes from ``session_buckets`` with the same rule. Only plays in
    the buckets of chosen sessions are gathered into lists.
    """
    limit = gap_seconds * ticks_per_second(precision)
    keys = buckets.select("user_id", BUCKET, "session_seq").join(
        chosen.select("user_id", "session_seq"), ["user_id", "session_seq"], "left_semi"
    )
    found = _timed(plays, limit, precision).join(keys, ["user_id", BUCKET])
    return found.groupBy("user_id", "session_seq").agg(ordered_titles().alias("tracks_played"))


def session_bounds(
    plays: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    boundary: str = SPLIT,
    precision: str = "s",
) -> tuple[DataFrame, DataFrame]:
    """``(buckets, bounds)``: the bucket map and per-session bounds without tracks."""
    buckets = session_buckets(plays, gap_seconds, boundary, precision)
    return buckets, _bounds(buckets)


def with_tracks_between(plays: DataFrame, spans: DataFrame) -> DataFrame:
    """``spans`` (with ``user_id, started_at, ended_at``) and the titles played in each, as ``tracks_played``.

    ``spans`` must be small (a top-k list): it is broadcast and each play is
    matched to the span of its user that contains it. Its columns pass through
    the aggregate, so the track lists are not joined again.
    """
    inside = (F.col("ts") >= F.col("started_at")) & (F.col("ts") <= F.col("ended_at"))
    matched = plays.select("user_id", "ts", "track_name").join(F.broadcast(spans), "user_id").where(inside)
    return matched.groupBy(*spans.columns).agg(ordered_titles().alias("tracks_played"))


def _within(rows) -> Column:
    """A filter true for plays inside any of the given spans (``_s``/``_e`` in
    epoch microseconds); it folds to literals, so Parquet scans can use it."""
    cond = F.lit(False)
    for r in rows:
        cond = cond | (
            (F.col("user_id") == F.lit(r.user_id))
            & (F.col("ts") >= F.timestamp_micros(F.lit(r._s)))
            & (F.col("ts") <= F.timestamp_micros(F.lit(r._e)))
        )
    return cond


def top_sessions(
    plays: DataFrame,
    k: int = 10,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    boundary: str = SPLIT,
    precision: str = "s",
    order: str = "duration",
) -> DataFrame:
    """The ``k`` longest sessions, with their tracks in play order.

    ``order="duration"`` ranks by duration descending, then user and start;
    ``order="plays"`` ranks by play count, then duration, user and start.
    Sessions are ranked on their bounds alone. The ``k`` winners (``k`` small
    rows) are then read back once: their spans become a filter that the
    Parquet scan uses to skip row groups outside them, and are joined
    with their track lists. No track list is built for other sessions.
    """
    bounds = _bounds(session_buckets(plays, gap_seconds, boundary, precision))
    if order == "duration":
        ranking = [F.col("duration").desc(), F.col("user_id").asc(), F.col("started_at").asc()]
    elif order == "plays":
        ranking = [
            F.col("play_count").desc(),
            F.col("duration").desc(),
            F.col("user_id").asc(),
            F.col("started_at").asc(),
        ]
    else:
        raise ValueError("order must be 'duration' or 'plays'")
    # Times travel as epoch microseconds, so no local time zone is involved.
    top = bounds.orderBy(*ranking).limit(k).select(
        "user_id",
        "session_seq",
        F.unix_micros("started_at").alias("_s"),
        F.unix_micros("ended_at").alias("_e"),
        "duration",
        "play_count",
    )
    rows = top.collect()
    winners = plays.sparkSession.createDataFrame(rows, top.schema).select(
        "user_id",
        "session_seq",
        F.timestamp_micros("_s").alias("started_at"),
        F.timestamp_micros("_e").alias("ended_at"),
        "duration",
        "play_count",
    )
    return with_tracks_between(plays.where(_within(rows)), winners).orderBy(*ranking)


def session_history(sessions_df: DataFrame) -> DataFrame:
    """One row per user holding all their sessions, newest first.

    ``sessions`` is an array of ``(started_at, ended_at, tracks_played)``
    structs ordered by ``started_at`` descending; ``session_count`` its size.
    A row grows with the user's whole history, so reports should work on the
    flat session table instead.
    """
    item = F.struct("started_at", "ended_at", "tracks_played")
    return sessions_df.groupBy("user_id").agg(
        F.sort_array(F.collect_list(item), asc=False).alias("sessions"),
    ).select("user_id", F.size("sessions").cast("long").alias("session_count"), "sessions")


def flatten_history(history: DataFrame) -> DataFrame:
    """Unnest a session history to one row per session."""
    return history.select("user_id", F.inline("sessions"))


def describe_session(started_at: Column, ended_at: Column, tracks: Column) -> Column:
    """``startedAt: S, endedAt: E, songsPlayed: a,b`` with epoch milliseconds."""
    return F.concat(
        F.lit("startedAt: "),
        epoch_millis(started_at).cast("string"),
        F.lit(", endedAt: "),
        epoch_millis(ended_at).cast("string"),
        F.lit(", songsPlayed: "),
        F.array_join(tracks, ","),
    )
