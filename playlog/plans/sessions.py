"""Session queries over the ``listens`` table of a dataset root.

Each public function takes ``(spark, root)`` and returns a lazy DataFrame.
Beside each query is DuckDB SQL stating the same result over tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import epoch_millis, epoch_seconds, from_epoch_millis, utc_text
from ..operators import sessions as S
from ..operators.timeline import with_previous
from ..sources.tables import LISTEN_COLUMNS, PLAY_COLUMNS, read_listens


def session_sql(precision: str = "s", boundary: str = "split", gap_seconds: int = 1200) -> str:
    """DuckDB CTEs ``timed``, ``labelled`` and ``sessions`` for a session rule."""
    unit = 1_000_000 if precision == "s" else 1000
    limit = gap_seconds * (1 if precision == "s" else 1000)
    op = ">=" if boundary == "split" else ">"
    return f"""
timed AS (
  SELECT *, epoch_us(ts) // {unit} AS t
  FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL
                   OR t - lag(t) OVER (PARTITION BY user_id ORDER BY t) {op} {limit}
                 THEN 1 ELSE 0 END AS is_start
  FROM timed
), labelled AS (
  SELECT *, CAST(sum(is_start) OVER (PARTITION BY user_id ORDER BY t) AS BIGINT) AS session_seq
  FROM flagged
), sessions AS (
  SELECT user_id, session_seq, min(ts) AS started_at, max(ts) AS ended_at,
         max(t) - min(t) AS duration, count(*) AS play_count,
         coalesce(list(track_name ORDER BY ts, track_name) FILTER (WHERE track_name IS NOT NULL),
                  CAST([] AS VARCHAR[])) AS tracks_played
  FROM labelled GROUP BY user_id, session_seq
)"""


SPLIT_SESSIONS_SQL = session_sql("s", "split")
MERGE_SESSIONS_SQL = session_sql("ms", "merge")

SESSIONS_SPLIT_SQL = f"""WITH {SPLIT_SESSIONS_SQL}
SELECT user_id, session_seq, started_at, ended_at, duration, play_count, tracks_played FROM sessions"""


def sessions_split(spark: SparkSession, root: str) -> DataFrame:
    """Every session under the split rule (20-minute gap, whole seconds)."""
    return S.sessions(read_listens(spark, root), boundary=S.SPLIT, precision="s").select(
        "user_id", "session_seq", "started_at", "ended_at", "duration", "play_count", "tracks_played"
    )


SESSIONS_MERGE_SQL = f"""WITH {MERGE_SESSIONS_SQL}
SELECT user_id, session_seq, started_at, ended_at, duration, play_count, tracks_played FROM sessions"""


def sessions_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every session under the inclusive rule, in milliseconds."""
    return S.sessions(read_listens(spark, root), boundary=S.MERGE, precision="ms").select(
        "user_id", "session_seq", "started_at", "ended_at", "duration", "play_count", "tracks_played"
    )


SESSION_HISTORY_SQL = f"""WITH {SPLIT_SESSIONS_SQL}
SELECT user_id, count(*) AS session_count,
       list({{'started_at': started_at, 'ended_at': ended_at, 'tracks_played': tracks_played}}
            ORDER BY started_at DESC) AS sessions
FROM sessions GROUP BY user_id"""


def session_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per user with all sessions (split rule), newest first."""
    return S.session_history(S.sessions(read_listens(spark, root)))


FLATTEN_SESSIONS_SQL = f"""WITH {MERGE_SESSIONS_SQL}
SELECT user_id, started_at, ended_at, duration AS duration_ms, tracks_played,
       'startedAt: ' || (epoch_us(started_at) // 1000) || ', endedAt: ' || (epoch_us(ended_at) // 1000)
       || ', songsPlayed: ' || array_to_string(tracks_played, ',') AS description
FROM sessions"""


def flatten_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per session (inclusive millisecond rule) with a text description.

    The result equals unnesting the per-user histories, but it is computed
    from the flat session table directly, so no user's whole history is ever
    gathered into one row.
    """
    flat = S.sessions(read_listens(spark, root), boundary=S.MERGE, precision="ms")
    return flat.select(
        "user_id",
        "started_at",
        "ended_at",
        F.col("duration").alias("duration_ms"),
        "tracks_played",
        S.describe_session(F.col("started_at"), F.col("ended_at"), F.col("tracks_played")).alias("description"),
    )


SESSIONIZE_PLAYS_SQL = f"""WITH {SPLIT_SESSIONS_SQL}
SELECT user_id, ts, artist_id, artist_name, track_id, track_name, submitted_at, session_seq,
       user_id || '#' || session_seq AS session_label
FROM labelled"""


def sessionize_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every timed play with its session number and ``user#seq`` label."""
    labelled = S.label_sessions(read_listens(spark, root))
    return labelled.select(
        *LISTEN_COLUMNS,
        "session_seq",
        F.concat_ws("#", "user_id", F.col("session_seq").cast("string")).alias("session_label"),
    )


PLAY_GAPS_SQL = """WITH timed AS (
  SELECT user_id, ts, artist_name, track_name,
         epoch_us(ts) // 1000000 AS s, epoch_us(ts) // 1000 AS ms
  FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL
), gaps AS (
  SELECT *, s - lag(s) OVER w AS gap_s, ms - lag(ms) OVER w AS gap_ms
  FROM timed
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, track_name NULLS FIRST, artist_name NULLS FIRST)
)
SELECT user_id, ts, artist_name, track_name, gap_s, gap_ms,
       CAST(CASE WHEN gap_s IS NULL OR gap_s >= 1200 THEN 1 ELSE 0 END AS INTEGER) AS start_split,
       CAST(CASE WHEN gap_ms IS NULL OR gap_ms > 1200000 THEN 1 ELSE 0 END AS INTEGER) AS start_merge
FROM gaps"""


def play_gaps(spark: SparkSession, root: str) -> DataFrame:
    """For every timed play: gaps to the user's previous play and both start flags.

    The previous play is the one before in ``(ts, track_name, artist_name)``
    order. Only its time matters, so plays tied in that order get the same
    gaps whichever copy comes first.
    """
    plays = read_listens(spark, root).select("user_id", "ts", "artist_name", "track_name")
    linked = with_previous(plays, carry=("ts",))
    gap_s = epoch_seconds("ts") - epoch_seconds("prev_ts")
    gap_ms = epoch_millis("ts") - epoch_millis("prev_ts")
    out = linked.select("user_id", "ts", "artist_name", "track_name", gap_s.alias("gap_s"), gap_ms.alias("gap_ms"))
    return out.select(
        "*",
        F.when(F.col("gap_s").isNull() | (F.col("gap_s") >= 1200), 1).otherwise(0).alias("start_split"),
        F.when(F.col("gap_ms").isNull() | (F.col("gap_ms") > 1200000), 1).otherwise(0).alias("start_merge"),
    )


NORMALIZE_PLAYS_SQL = """SELECT user_id, ts, artist_id, artist_name, track_id, track_name,
       epoch_us(ts) // 1000000 AS epoch_s
FROM listens"""


def normalize_plays(spark: SparkSession, root: str) -> DataFrame:
    """Canonical play columns with whole epoch seconds added."""
    return read_listens(spark, root).select(*PLAY_COLUMNS, epoch_seconds("ts").alias("epoch_s"))


TIME_CONVERSIONS_SQL = """SELECT user_id, ts, epoch_us(ts) // 1000 AS epoch_ms,
       make_timestamp((epoch_us(ts) // 1000) * 1000)::TIMESTAMPTZ AS restored_ts,
       strftime(make_timestamp((epoch_us(ts) // 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS ts_text
FROM listens WHERE ts IS NOT NULL"""


def time_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Epoch milliseconds of each timed play, the instant restored from them and its UTC text."""
    plays = read_listens(spark, root).where(F.col("ts").isNotNull())
    ms = epoch_millis("ts")
    return plays.select("user_id", "ts", ms.alias("epoch_ms")).select(
        "*", from_epoch_millis("epoch_ms").alias("restored_ts")
    ).select("*", utc_text("restored_ts").alias("ts_text"))
