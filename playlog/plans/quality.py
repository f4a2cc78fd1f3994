"""Data-quality queries over the play log: duplicates, clocks, nulls, spellings.

Each query takes ``(spark, root)``; DuckDB SQL beside a query states the
same result for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import title_key
from ..functions.time import MICROS_PER_SECOND, floor_div
from ..operators.counts import asc
from ..sinks.files import write_parquet
from ..sources.tables import LISTEN_COLUMNS, PLAY_COLUMNS, read_listens, read_profiles
from ..workspace import new_folder

DEDUPE_LISTENS_SQL = """SELECT user_id, ts, artist_id, artist_name, track_id, track_name,
       min(submitted_at) AS submitted_at, count(*) AS copies
FROM listens GROUP BY ALL"""


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """One row per distinct play (six columns, null equal to null).

    ``submitted_at`` is the earliest submission and ``copies`` the number of
    rows. A grouped aggregate: copies are combined map-side before the
    shuffle on the play key.
    """
    return plays.groupBy(*PLAY_COLUMNS).agg(
        F.min("submitted_at").alias("submitted_at"), F.count(F.lit(1)).alias("copies")
    )


def dedupe_listens(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated log as a Parquet table and return it, read back."""
    path = new_folder(spark, "dedupe_listens")
    write_parquet(dedupe_plays(read_listens(spark, root)), path)
    return spark.read.parquet(path)


CHRONOLOGICAL_ORDER = ("ts", "user_id", "artist_name", "track_name")


def chronological_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole log sorted by time (nulls first) and return it in that order.

    The write range-partitions on the sort key, so the table's files are
    ordered slices; the returned frame re-applies the order because readers
    do not promise file order.
    """
    order = [asc(c) for c in CHRONOLOGICAL_ORDER]
    path = new_folder(spark, "chronological_log")
    write_parquet(read_listens(spark, root).orderBy(*order), path)
    return spark.read.parquet(path).orderBy(*order)


TIE_PLAYS_SQL = """SELECT user_id, ts, count(*) AS rows,
       count(DISTINCT (artist_name, track_name)) AS songs,
       coalesce(list_sort(list(DISTINCT track_name) FILTER (WHERE track_name IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS titles
FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, ts
HAVING count(DISTINCT (artist_name, track_name)) >= 2"""


def tie_plays(spark: SparkSession, root: str) -> DataFrame:
    """Instants where one user starts at least two different songs."""
    plays = read_listens(spark, root).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return (
        plays.groupBy("user_id", "ts")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("artist_name", "track_name")).alias("songs"),
            F.sort_array(F.collect_set("track_name")).alias("titles"),
        )
        .where(F.col("songs") >= 2)
    )


LATE_SUBMISSIONS_SQL = """SELECT user_id, count(*) AS timed_rows,
       count(*) FILTER (WHERE epoch_us(submitted_at) - epoch_us(ts) > 3600000000) AS late_rows,
       (count(*) FILTER (WHERE epoch_us(submitted_at) - epoch_us(ts) > 3600000000)) / count(*) AS late_share,
       max((epoch_us(submitted_at) - epoch_us(ts)) // 1000000) AS max_delay_s
FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id"""


def late_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Per user: plays arriving over an hour after they started, and the largest delay."""
    plays = read_listens(spark, root).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    delay_us = F.unix_micros("submitted_at") - F.unix_micros("ts")
    late = F.when(delay_us > 3600 * MICROS_PER_SECOND, 1).otherwise(0)
    return (
        plays.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("timed_rows"),
            F.sum(late).cast("long").alias("late_rows"),
            F.max(floor_div(delay_us, MICROS_PER_SECOND)).alias("max_delay_s"),
        )
        .select(
            "user_id",
            "timed_rows",
            "late_rows",
            (F.col("late_rows") / F.col("timed_rows")).alias("late_share"),
            "max_delay_s",
        )
    )


CLOCK_ANOMALIES_SQL = """SELECT *, CASE WHEN ts < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'before_2000' ELSE 'ahead' END AS kind
FROM listens
WHERE ts IS NOT NULL AND (ts > submitted_at OR ts < TIMESTAMPTZ '2000-01-01 00:00:00+00')"""

Y2K = "2000-01-01 00:00:00"


def clock_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Plays timed after their server receipt (``ahead``) or before 2000."""
    plays = read_listens(spark, root)
    y2k = F.to_timestamp(F.lit(Y2K))
    early = F.col("ts") < y2k
    return plays.where(F.col("ts").isNotNull() & ((F.col("ts") > F.col("submitted_at")) | early)).select(
        *LISTEN_COLUMNS, F.when(early, "before_2000").otherwise("ahead").alias("kind")
    )


def _blank_sql(c: str) -> str:
    return f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))"


NULL_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    + (f"{_blank_sql(c)} AS empties" if c not in ("ts", "submitted_at") else "CAST(0 AS BIGINT) AS empties")
    + " FROM listens"
    for c in LISTEN_COLUMNS
)


def null_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and blank strings in every column, from one pass over the log."""
    plays = read_listens(spark, root)
    string_cols = {f.name for f in plays.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in LISTEN_COLUMNS:
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"n_{c}"))
        blank = F.col(c).rlike(r"^\s*\z") if c in string_cols else F.lit(False)
        aggs.append(F.sum(F.when(blank, 1).otherwise(0)).alias(f"e_{c}"))
    wide = plays.agg(*aggs)
    stack = ", ".join(f"'{c}', n_{c}, e_{c}" for c in LISTEN_COLUMNS)
    return wide.selectExpr(f"stack({len(LISTEN_COLUMNS)}, {stack}) AS (column_name, nulls, empties)", "rows").select(
        "column_name",
        F.col("rows").cast("long").alias("rows"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.col("empties"), F.lit(0)).cast("long").alias("empties"),
    )


TITLE_SPELLING_VARIANTS_SQL = """WITH titles AS (
  SELECT track_name, count(*) AS plays,
         trim(regexp_replace(lower(nfc_normalize(track_name)), '\\s+', ' ', 'g')) AS title_key
  FROM listens WHERE track_name IS NOT NULL GROUP BY track_name
)
SELECT title_key, count(*) AS spelling_count, list_sort(list(track_name)) AS spellings, sum(plays)::BIGINT AS play_count
FROM titles GROUP BY title_key HAVING count(*) >= 2"""


def title_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Titles written several ways that differ only in case, spacing or Unicode form.

    Plays are first counted per exact title, so the Python key function runs
    once per distinct title rather than once per play.
    """
    titles = (
        read_listens(spark, root)
        .where(F.col("track_name").isNotNull())
        .groupBy("track_name")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    keyed = titles.withColumn("title_key", title_key(F.col("track_name")))
    return (
        keyed.groupBy("title_key")
        .agg(
            F.count(F.lit(1)).alias("spelling_count"),
            F.sort_array(F.collect_list("track_name")).alias("spellings"),
            F.sum("plays").alias("play_count"),
        )
        .where(F.col("spelling_count") >= 2)
    )


ARTIST_ID_NAME_CONFLICTS_SQL = """SELECT artist_id, count(DISTINCT artist_name) AS name_count,
       list_sort(list(DISTINCT artist_name)) AS names, count(*) AS play_count
FROM listens WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2"""


def artist_id_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids seen with more than one exact artist name."""
    pairs = (
        read_listens(spark, root)
        .where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("artist_id", "artist_name")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return (
        pairs.groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("name_count"),
            F.sort_array(F.collect_list("artist_name")).alias("names"),
            F.sum("plays").alias("play_count"),
        )
        .where(F.col("name_count") >= 2)
    )


PROFILE_COVERAGE_SQL = """WITH p AS (SELECT user_id, count(*) AS n FROM listens WHERE user_id IS NOT NULL GROUP BY user_id),
q AS (SELECT DISTINCT user_id FROM listener_profiles WHERE user_id IS NOT NULL)
SELECT coalesce(p.user_id, q.user_id) AS user_id, coalesce(p.n, 0) AS play_rows, q.user_id IS NOT NULL AS has_profile
FROM p FULL OUTER JOIN q ON p.user_id = q.user_id"""


def profile_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Users in the log or in profiles: their play rows and whether a profile exists.

    Plays are counted per user before the join, so the join sees one row per
    user on each side and a hot user cannot skew it.
    """
    plays = (
        read_listens(spark, root)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("play_rows"))
    )
    profiles = read_profiles(spark, root).where(F.col("user_id").isNotNull()).select(
        "user_id", F.lit(True).alias("has_profile")
    ).dropDuplicates(["user_id"])
    joined = plays.join(profiles, "user_id", "full_outer")
    return joined.select(
        "user_id",
        F.coalesce(F.col("play_rows"), F.lit(0)).cast("long").alias("play_rows"),
        F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile"),
    )
