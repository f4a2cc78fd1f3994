"""Change logs and stores give the same table however often a batch is rerun."""

from __future__ import annotations

import pytest

import datetime as dt

from pyspark.sql import functions as F

from playlog.operators import sessions as S
from playlog.sinks import changelog
from playlog.streaming.incremental import PlayTable, merge_by_day, submission_days
from playlog.streaming.sessions import SessionStore
from playlog.workspace import new_folder

BASE = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "user_id string, ts timestamp, artist_id string, artist_name string, track_id string, track_name string, submitted_at timestamp"


def _play(user, minutes, title, submitted_minutes):
    ts = BASE + dt.timedelta(minutes=minutes)
    return (user, ts, "a1", "Artist", None, title, BASE + dt.timedelta(minutes=submitted_minutes))


def test_a_repeated_attempt_counts_once(spark):
    log = new_folder(spark, "log-test")
    rows = spark.createDataFrame([("k", 1), ("j", 2)], "key string, value long")
    changelog.append_batch(rows, log, 0)
    changelog.append_batch(rows, log, 0)
    changelog.append_batch(spark.createDataFrame([("k", 5)], "key string, value long"), log, 1)
    table = {r.key: r.value for r in changelog.latest(changelog.committed(spark, log), ["key"]).collect()}
    assert table == {"k": 5, "j": 2}
    assert changelog.last_batch(spark, log) == 1


def test_late_play_joins_two_sessions_and_reruns_change_nothing(spark):
    # Made-up plays: two sessions 30 minutes apart, then a late play between them.
    first = [_play("u", 0, "a", 1), _play("u", 10, "b", 11), _play("u", 40, "c", 41)]
    late = [_play("u", 25, "late", 60 * 48)]
    store = SessionStore(spark, new_folder(spark, "store-test"))
    store.apply(spark.createDataFrame(first, SCHEMA), 1)
    before = {r.started_at: list(r.tracks_played) for r in store.table().collect()}
    assert sorted(before.values()) == [["a", "b"], ["c"]]
    store.apply(spark.createDataFrame(late, SCHEMA), 2)
    store.apply(spark.createDataFrame(late, SCHEMA), 2)
    store.apply(spark.createDataFrame(first, SCHEMA), 1)
    after = [list(r.tracks_played) for r in store.table().collect()]
    assert after == [["a", "b", "late", "c"]]
    direct = S.sessions(spark.createDataFrame(first + late, SCHEMA)).select("tracks_played").collect()
    assert [list(r.tracks_played) for r in direct] == after


def test_daily_merges_resume_where_they_stopped(spark):
    rows = [_play("u", m, f"t{m % 3}", m + 60 * 24 * (m % 4)) for m in range(0, 600, 7)]
    rows += rows[:5]
    plays = spark.createDataFrame(rows, SCHEMA)
    table = PlayTable(spark, new_folder(spark, "plays-test"))
    days = submission_days(plays)
    merge_by_day(plays, table.apply, table.applied_upto(), days[:2], max_days_per_merge=1)
    merge_by_day(plays, table.apply, table.applied_upto(), days, max_days_per_merge=1)
    merge_by_day(plays, table.apply, table.applied_upto(), days, max_days_per_merge=1)
    got = table.table()
    want = plays.groupBy("user_id", "ts", "artist_id", "artist_name", "track_id", "track_name").agg(
        F.min("submitted_at").alias("submitted_at"), F.count(F.lit(1)).alias("copies")
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_half_written_attempts_are_not_seen(spark):
    log = new_folder(spark, "log")
    rows = spark.createDataFrame([("k", 1)], "key string, value long")
    changelog.append_batch(rows, log, 0)
    changelog.write_attempt(rows.limit(0), log, 0, attempt="a0")
    changelog.write_attempt(rows, log, 1)
    assert changelog.last_batch(spark, log) == 0
    assert [r.value for r in changelog.committed(spark, log).collect()] == [1]


def test_stop_between_the_two_session_logs(spark, monkeypatch):
    times = [dt.datetime(2024, 1, 1, 10, m, tzinfo=dt.timezone.utc) for m in (10, 20, 0)]
    plays = spark.createDataFrame([("u", t, "a", "x") for t in times], "user_id string, ts timestamp, artist_name string, track_name string")
    store = SessionStore(spark, new_folder(spark, "sessions"))
    write = changelog.write_attempt

    def stop(rows, log_path, *args):
        if log_path == store.plays_log:
            raise KeyboardInterrupt
        return write(rows, log_path, *args)

    monkeypatch.setattr(changelog, "write_attempt", stop)
    with pytest.raises(KeyboardInterrupt):
        store.apply(plays.where("minute(ts) > 0"), 0)
    monkeypatch.setattr(changelog, "write_attempt", write)
    assert store.applied_upto() is None
    store.apply(plays, 0)
    assert [(r.started_at.minute, r.play_count) for r in store.table().collect()] == [(0, 3)]


def test_a_reset_clock_finds_no_later_sessions(spark):
    rows = "('u', timestamp'1970-01-01 00:10:00', timestamp'1970-01-01 00:20:00'), ('u', timestamp'2022-03-01 10:00:00', timestamp'2022-03-01 11:00:00')"
    log = spark.sql(f"SELECT * FROM VALUES {rows} AS t(user_id, started_at, ended_at)")
    store = SessionStore(spark, new_folder(spark, "sessions"))
    assert [r.started_at.year for r in log.where(store._around([0])).collect()] == [1970]
    assert log.where(store._around([0, 19052])).count() == 2  # 2022-03-01 is day 19,052
