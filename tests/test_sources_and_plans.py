"""File readers, history nesting, and the shape of the core plans."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from playlog.operators import sessions as S
from playlog.plans import sessions
from playlog.workspace import new_folder

from .conftest import data_dir

# Tab-separated play lines made up for these tests, with dirty cases.
TSV_LINES = [
    "u1\t2020-01-01T00:00:00Z\tA1\tArtist\t\tPlain",
    'u1\t2020-01-01T00:05:00Z\tA1\tArtist\tT2\t"Quoted"',
    "u2\t2020-01-01T00:00:00+02:00\tA2\tOther\tT3\tOffset",
    "u3\tnot-a-time\tA3\tThird\tT4\tBad time",
    "u4\t2020-01-01T01:00:00Z\tA4",
    "u5\t2020-01-01T02:00:00Z\tA5\tFifth\tT5\tSeven\textra",
]


def _write_lines(spark, lines):
    path = new_folder(spark, "tsv-test")
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    return path


def test_history_round_trip(spark):
    root = os.path.join(data_dir(), "sf0.001")
    table = S.sessions(spark.read.parquet(f"{root}/listens.parquet"))
    history = S.session_history(table)
    flat = S.flatten_history(history).select("user_id", "started_at", "ended_at", "tracks_played")
    direct = table.select("user_id", "started_at", "ended_at", "tracks_played")
    assert flat.exceptAll(direct).count() == 0 and direct.exceptAll(flat).count() == 0
    counts = {r.user_id: r.session_count for r in history.collect()}
    assert counts == {r.user_id: r["count"] for r in table.groupBy("user_id").count().collect()}


def _plan(df) -> str:
    """The final physical plan of an executed query."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_sessions_never_sort_plays_by_user_alone(spark, medium_root):
    df = sessions.sessions_split(spark, medium_root)
    df.collect()
    plan = _plan(df)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows, "the bucket chain uses a window"
    assert all("_bucket" in line for line in windows)


def test_pruned_scan_for_sessions(spark, medium_root):
    df = sessions.sessions_split(spark, medium_root).select("user_id", "duration")
    df.collect()
    scans = [line for line in _plan(df).splitlines() if "FileScan" in line]
    assert scans and all("track_name" not in line and "artist" not in line for line in scans)


def test_filters_reach_the_scan(spark, medium_root):
    df = sessions.sessions_split(spark, medium_root)
    df.collect()
    scans = [line for line in _plan(df).splitlines() if "FileScan" in line]
    assert any("isnotnull(user_id" in line for line in scans)


def test_session_rule_helpers_refuse_unknown_names(spark):
    import pytest

    plays = spark.createDataFrame([("u", dt.datetime(2020, 1, 1), "t")], "user_id string, ts timestamp, track_name string")
    with pytest.raises(ValueError):
        S.sessions(plays, boundary="other").collect()
    with pytest.raises(ValueError):
        S.top_sessions(plays, order="other")
    assert S.sessions(plays, with_tracks=False).select(F.col("duration")).first()[0] == 0


def test_per_group_top_k_is_limited_before_the_shuffle(spark, medium_root):
    from playlog.plans import popularity

    for fn in (popularity.top_tracks_per_user, popularity.monthly_top_tracks):
        df = fn(spark, medium_root)
        df.collect()
        assert _plan(df).count("WindowGroupLimit") >= 2
