"""Streaming pipelines on small made-up arrivals, with a stop and restart between waves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from playlog.operators import counts as C
from playlog.sources.tables import LINES_SCHEMA, LISTENS_SCHEMA
from playlog.streaming import aggregates as A
from playlog.streaming import ingest as G
from playlog.streaming import watermarked as W
from playlog.workspace import new_folder

BASE = dt.datetime(2022, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def _play(user, minutes, artist, title, delay_minutes=1):
    ts = BASE + dt.timedelta(minutes=minutes)
    return (user, ts, "id", artist, None, title, ts + dt.timedelta(minutes=delay_minutes))


# Made-up plays in two arrival waves; the second repeats a row and adds a late one.
WAVE_1 = [_play("u1", 0, "A", "x"), _play("u1", 5, "A", "y"), _play("u2", 1, "B", None)]
WAVE_2 = [_play("u1", 5, "A", "y"), _play("u2", 90, "A", "x"), _play("u3", -3000, "A", "x", delay_minutes=3000)]


def _arrive(spark, folder, name, rows, schema=LISTENS_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_running_counts_survive_a_restart(spark):
    arrivals, log, chk = new_folder(spark, "arrivals"), new_folder(spark, "log"), new_folder(spark, "chk")
    dlog, dchk = new_folder(spark, "log"), new_folder(spark, "chk")
    late, lchk = new_folder(spark, "late"), new_folder(spark, "chk")
    for wave, rows in enumerate([WAVE_1, WAVE_2]):
        _arrive(spark, arrivals, f"w{wave}", rows)
        stream = A.play_stream(spark, f"{arrivals}/*")
        A.start_play_counts(stream, log, chk).awaitTermination()
        A.start_distinct_tracks(stream, dlog, dchk).awaitTermination()
        A.start_late_quarantine(stream, late, lchk).awaitTermination()
    plays = spark.createDataFrame(WAVE_1 + WAVE_2, LISTENS_SCHEMA)
    got = A.play_counts_table(spark, log)
    want = C.play_counts(plays)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    distinct = {r.user_id: r.distinct_tracks_count for r in A.distinct_tracks_table(spark, dlog).collect()}
    assert distinct == {"u1": 2, "u2": 1, "u3": 1}
    late_rows = spark.read.parquet(late).collect()
    assert [(r.user_id, r.delay_s) for r in late_rows] == [("u3", 3000 * 60)]


def test_redelivered_lines_are_ingested_once(spark):
    arrivals, plays, bad, chk = (new_folder(spark, n) for n in ("lines", "plays", "bad", "chk"))
    # Made-up play lines; the first file is delivered twice.
    first = [("f1.tsv", 1, "u1\t2022-03-01T12:00:00Z\ta\tA\tt\tx"), ("f1.tsv", 2, "")]
    second = [("f2.tsv", 1, "u2\tyesterday\ta\tA\tt\ty"), ("f2.tsv", 2, "u2\t2022-03-01T12:01:00Z\ta")]
    for wave, rows in enumerate([first, first + second]):
        _arrive(spark, arrivals, f"w{wave}", rows, LINES_SCHEMA)
        for q in G.start_line_ingest(A.line_stream(spark, f"{arrivals}/*"), plays, bad, chk):
            q.awaitTermination()
    got = {(r.feed_file, r.line_no): (r.valid, r.reason) for r in G.ingested_lines(spark, plays, bad).collect()}
    assert got == {
        ("f1.tsv", 1): (True, None),
        ("f1.tsv", 2): (False, "blank"),
        ("f2.tsv", 1): (False, "bad_time"),
        ("f2.tsv", 2): (False, "too_few_fields"),
    }


def test_watermark_closes_sessions_and_drops_later_plays(spark):
    arrivals, out, chk = new_folder(spark, "arrivals"), new_folder(spark, "closed"), new_folder(spark, "chk")
    early = [_play("u", 0, "A", "a"), _play("u", 10, "A", "b")]
    later = [_play("u", 300, "A", "c"), _play("v", 400, "A", "d")]
    straggler = [_play("u", 15, "A", "late", delay_minutes=500)]
    for wave, rows in enumerate([early, later, straggler, [_play("w", 900, "A", "e")]]):
        _arrive(spark, arrivals, f"w{wave}", rows)
        W.start_closed_sessions(A.play_stream(spark, f"{arrivals}/*"), out, chk).awaitTermination()
    closed = {(r.user_id, tuple(r.tracks_played)) for r in spark.read.parquet(out).collect()}
    assert ("u", ("a", "b")) in closed
    assert all("late" not in tracks for _, tracks in closed)
    assert spark.read.parquet(out).where(F.col("play_count") < 1).count() == 0
