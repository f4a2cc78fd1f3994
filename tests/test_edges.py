"""Hand-built plays that hit every session rule and ranking edge.

All users, artists and titles here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlog.operators import counts as C
from playlog.operators import sessions as S

SCHEMA = "user_id string, ts timestamp, artist_id string, artist_name string, track_id string, track_name string"
BASE = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

# case: (offsets in seconds, titles, split sessions, merge sessions)
SESSION_CASES = {
    "under": ([0, 1199], ["a", "b"], [["a", "b"]], [["a", "b"]]),
    "exact": ([0, 1200], ["a", "b"], [["a"], ["b"]], [["a", "b"]]),
    "over": ([0, 1201], ["a", "b"], [["a"], ["b"]], [["a"], ["b"]]),
    "subsecond": ([0.9, 1200.1], ["a", "b"], [["a"], ["b"]], [["a", "b"]]),
    "barely_over": ([0, 1200.5], ["a", "b"], [["a"], ["b"]], [["a"], ["b"]]),
    "chain": ([0, 1000, 2000, 3000], ["a", "b", "c", "d"], [["a", "b", "c", "d"]], [["a", "b", "c", "d"]]),
    "single": ([0], ["a"], [["a"]], [["a"]]),
    "repeat": ([0, 60, 60], ["a", "b", "b"], [["a", "b", "b"]], [["a", "b", "b"]]),
    "reversed": ([120, 60, 0], ["a", "b", "c"], [["c", "b", "a"]], [["c", "b", "a"]]),
    "tie": ([0, 0, 60], ["b", "a", "c"], [["a", "b", "c"]], [["a", "b", "c"]]),
    "null_title": ([0, 1000, 2000], ["a", None, "c"], [["a", "c"]], [["a", "c"]]),
    "null_time": ([None, 0, 60], ["a", "b", "c"], [["b", "c"]], [["b", "c"]]),
    "midnight": ([86340, 86460], ["a", "b"], [["a", "b"]], [["a", "b"]]),
    "across_buckets": ([3500, 3700, 7300, 8400], ["a", "b", "c", "d"], [["a", "b"], ["c", "d"]], [["a", "b"], ["c", "d"]]),
    "long_chain": ([i * 1100 for i in range(30)], [f"t{i:02d}" for i in range(30)], [[f"t{i:02d}" for i in range(30)]],
                   [[f"t{i:02d}" for i in range(30)]]),
}


def _at(offset):
    return None if offset is None else BASE + dt.timedelta(seconds=offset)


def _plays(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def case_plays(spark):
    rows = []
    for case, (offsets, titles, _, _) in SESSION_CASES.items():
        for off, title in zip(offsets, titles):
            rows.append((case, _at(off), "x", "Artist", None, title))
    return _plays(spark, rows)


@pytest.mark.parametrize("boundary,precision,pos", [("split", "s", 2), ("merge", "ms", 3)])
def test_session_rules(case_plays, boundary, precision, pos):
    got = {}
    table = S.sessions(case_plays, boundary=boundary, precision=precision)
    for r in table.orderBy("user_id", "session_seq").collect():
        got.setdefault(r.user_id, []).append(list(r.tracks_played))
    want = {case: spec[pos] for case, spec in SESSION_CASES.items()}
    assert got == want


def test_labels_agree_with_session_table(case_plays):
    labelled = S.label_sessions(case_plays)
    direct = S.summarize_sessions(labelled).select("user_id", "session_seq", "tracks_played", "duration")
    table = S.sessions(case_plays).select("user_id", "session_seq", "tracks_played", "duration")
    assert direct.exceptAll(table).count() == 0 and table.exceptAll(direct).count() == 0


def test_session_numbers_are_dense_and_ordered(case_plays):
    table = S.sessions(case_plays).groupBy("user_id").agg(
        F.max("session_seq").alias("hi"), F.count(F.lit(1)).alias("n"), F.min("session_seq").alias("lo")
    )
    for r in table.collect():
        assert r.lo == 1 and r.hi == r.n


def test_merge_never_has_more_sessions_than_split(case_plays):
    split = S.sessions(case_plays, boundary="split", precision="ms").count()
    merge = S.sessions(case_plays, boundary="merge", precision="ms").count()
    assert merge <= split


def test_merge_agrees_with_spark_session_windows(case_plays):
    timed = case_plays.where(F.col("ts").isNotNull())
    windows = timed.groupBy("user_id", F.session_window("ts", "1200 seconds")).count()
    ours = S.sessions(timed, boundary="merge", precision="ms")
    assert windows.count() == ours.count()


def test_duration_and_play_counts(case_plays):
    rows = {r.user_id: r for r in S.sessions(case_plays).where("session_seq = 1").collect()}
    assert rows["single"].duration == 0
    assert rows["chain"].duration == 3000
    assert rows["null_title"].play_count == 3
    assert rows["subsecond"].duration == 0


def test_partitioning_changes_nothing(case_plays):
    a = S.sessions(case_plays).select("user_id", "session_seq", "tracks_played")
    b = S.sessions(case_plays.repartition(7)).select("user_id", "session_seq", "tracks_played")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_label_clash(spark):
    rows = [("u1", _at(i * 3600), "x", "A", None, "t") for i in range(11)] + [("u11", _at(0), "x", "A", None, "t")]
    labelled = S.label_sessions(_plays(spark, rows))
    labels = labelled.select(F.concat_ws("#", "user_id", F.col("session_seq").cast("string")).alias("l")).distinct()
    assert labels.count() == 12


def test_time_beats_track_count(spark):
    rows = [("long", _at(0), "x", "A", None, "p"), ("long", _at(1000), "x", "A", None, "q")]
    rows += [("busy", _at(i * 10), "x", "A", None, f"b{i}") for i in range(5)]
    top = S.top_sessions(_plays(spark, rows), k=2).collect()
    assert [r.user_id for r in top] == ["long", "busy"]
    by_plays = S.top_sessions(_plays(spark, rows), k=2, order="plays").collect()
    assert [r.user_id for r in by_plays] == ["busy", "long"]


def test_counts_and_ranking_edges(spark):
    rows = [
        ("u", _at(0), "x", "X", None, "T"),
        ("u", _at(1), "x", "X", None, "T"),
        ("u", _at(2), "y", "Y", None, "T"),
        ("v", _at(0), "x", "X", None, "Song"),
        ("v", _at(1), "x", "X", None, "song"),
        ("w", _at(0), "x", "X", None, None),
    ]
    plays = _plays(spark, rows)
    distinct = {r.user_id: r.distinct_tracks_count for r in C.distinct_tracks(plays).collect()}
    assert distinct == {"u": 1, "v": 2, "w": 0}
    counts = {(r.artist_name, r.track_name): r.play_count for r in C.play_counts(plays).collect()}
    assert counts[("X", "T")] == 2 and counts[("Y", "T")] == 1 and counts[("X", None)] == 0
    assert S.sessions(plays).where("user_id = 'w'").first().tracks_played == []


def test_top_k_breaks_ties_by_name(spark):
    rows = [("u", _at(i), "x", "A", None, f"t{i:03d}") for i in range(101)]
    top = C.top_tracks(_plays(spark, rows), k=100).collect()
    assert [r.track_name for r in top] == [f"t{i:03d}" for i in range(100)]
    top3 = C.top_tracks(_plays(spark, rows + [("u", _at(500), "x", "A", None, "t050")]), k=3).collect()
    assert [r.track_name for r in top3] == ["t050", "t000", "t001"]
