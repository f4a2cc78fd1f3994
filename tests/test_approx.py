"""Approximate queries stay within their stated error of exact answers."""

from __future__ import annotations

import math
import os

import pytest

from playlog.plans import approx

from .compare import duckdb_rows
from .conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def _exact(root, sql):
    return {r[:-1]: r[-1] for r in duckdb_rows(root, sql)[1]}


def test_distinct_tracks_estimates(spark, root):
    exact = _exact(root, "SELECT user_id, count(DISTINCT track_name) FROM listens GROUP BY 1")
    got = {(r.user_id,): r.distinct_tracks_estimate for r in approx.approx_distinct_tracks_per_user(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert (got[k] == 0) if v == 0 else abs(got[k] - v) <= 0.08 * v


def test_listeners_per_song_estimates(spark, root):
    exact = _exact(
        root,
        "SELECT artist_name, track_name, count(DISTINCT user_id) FROM listens "
        "WHERE user_id IS NOT NULL AND track_name IS NOT NULL GROUP BY 1, 2",
    )
    got = {(r.artist_name, r.track_name): r.listeners_estimate for r in approx.approx_listeners_per_song(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert (got[k] == 1) if v == 1 else abs(got[k] - v) <= 0.08 * v


def test_daily_listener_estimates(spark, root):
    exact = _exact(
        root, "SELECT CAST(ts AS DATE), count(DISTINCT user_id) FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1"
    )
    got = {(r.day,): r.listeners_estimate for r in approx.approx_daily_listeners(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_heavy_hitters(spark, root):
    exact = _exact(
        root, "SELECT artist_name, track_name, count(*) FROM listens WHERE track_name IS NOT NULL GROUP BY 1, 2"
    )
    n = sum(exact.values())
    got = {(r.artist_name, r.track_name): r.play_count_estimate for r in approx.approx_top_tracks(spark, root).collect()}
    assert {k for k, v in exact.items() if v >= 0.001 * n} <= got.keys()
    for k, v in got.items():
        assert exact[k] >= 0.0005 * n
        assert abs(v - exact[k]) <= 0.0001 * n


def test_session_quantiles_rank_error(spark, root):
    from playlog.plans.sessions import SPLIT_SESSIONS_SQL

    _, rows = duckdb_rows(root, f"WITH {SPLIT_SESSIONS_SQL} SELECT duration, play_count FROM sessions")
    durations = sorted(r[0] for r in rows)
    plays = sorted(r[1] for r in rows)
    n = len(rows)

    def rank_ok(values, v, q):
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        target = q * n
        return lo - 0.005 * n <= target <= hi + 0.005 * n

    got = approx.approx_session_quantiles(spark, root).collect()
    assert sorted(r.q for r in got) == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        assert rank_ok(durations, r.duration_s, r.q)
        assert rank_ok(plays, r.plays, r.q)


def test_sample_keeps_every_user_within_bounds(spark, root):
    totals = _exact(root, "SELECT user_id, count(*) FROM listens WHERE user_id IS NOT NULL GROUP BY 1")
    sample = approx.sample_plays_per_user(spark, root)
    counts = {(r.user_id,): r["count"] for r in sample.groupBy("user_id").count().collect()}
    assert counts.keys() == totals.keys()
    for k, n in totals.items():
        assert abs(counts[k] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    from playlog.sources import read_listens

    assert sample.exceptAll(read_listens(spark, root)).count() == 0


def test_minhash_pairs_against_brute_force(spark, root):
    _, rows = duckdb_rows(
        root, "SELECT DISTINCT user_id, track_name FROM listens WHERE user_id IS NOT NULL AND track_name IS NOT NULL"
    )
    sets = {}
    for u, t in rows:
        sets.setdefault(u, set()).add(t)
    users = sorted(sets)
    truth = {}
    for i, a in enumerate(users):
        for b in users[i + 1 :]:
            truth[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r.user_a, r.user_b): r.similarity_estimate for r in approx.similar_listeners_minhash(spark, root).collect()}
    assert {p for p, j in truth.items() if j >= 0.6} <= got.keys()
    for p, s in got.items():
        assert truth[p] >= 0.4
        assert abs(s - truth[p]) <= 0.1


def test_unlike_sets_are_rarely_candidates(spark):
    # Made-up sets: 300 users with 40 of 400 items each, about 5% alike, and one with all items.
    rows = spark.range(300).selectExpr("CAST(id AS STRING) AS user", "explode(sequence(0, 39)) AS n")
    rows = rows.selectExpr("user", "CAST(pmod(xxhash64(user, n), 400) AS STRING) AS item").distinct()
    everything = spark.range(400).selectExpr("'all' AS user", "CAST(id AS STRING) AS item")
    found = approx.similar_candidates(rows.union(everything)).collect()
    assert len(found) < 0.005 * 300 * 299 / 2
    assert not any("all" in (r.user_a, r.user_b) for r in found)


def test_minhash_finds_made_up_overlapping_sets(spark):
    from playlog.plans.approx import similar_users

    rows = [("u1", f"t{i}") for i in range(10)] + [("u2", f"t{i}") for i in range(1, 10)]
    rows += [("u3", f"t{i}") for i in range(5, 25)] + [("u4", "x")]
    got = {(r.user_a, r.user_b): r.similarity_estimate for r in similar_users(spark.createDataFrame(rows, "user string, item string")).collect()}
    assert got == {("u1", "u2"): pytest.approx(0.9)}


def test_candidates_leave_out_sets_that_share_little(spark):
    # Made-up sets: 200 users with a quarter of 400 items each, about 14% alike. About 3% of their pairs agree on a band.
    rows = spark.range(200).selectExpr("CAST(id AS STRING) AS user", "explode(sequence(0, 399)) AS n")
    rows = rows.where("pmod(xxhash64(user, n), 4) = 0").selectExpr("user", "CAST(n AS STRING) AS item")
    assert approx.similar_candidates(rows).count() < 0.01 * 200 * 199 / 2
