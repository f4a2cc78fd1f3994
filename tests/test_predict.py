"""Prediction models: next-song scores against brute force, held-out checks against baselines."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

from playlog.plans import predict
from playlog.sources import read_listens

from .conftest import data_dir

T0 = datetime(2024, 1, 1)


def _plays(spark):
    # Made-up plays: two users, a null artist, a null title, a repeated song,
    # a gap of exactly 20 minutes (splits) and one just under it (continues).
    rows = [
        ("u1", 0, "A", "x"), ("u1", 60, "B", "y"), ("u1", 120, None, "z"), ("u1", 180, "A", "x"),
        ("u1", 1380, "B", "y"), ("u1", 2579, "A", "x"), ("u1", 2600, "C", None), ("u1", 2700, "B", "y"),
        ("u2", 0, "B", "y"), ("u2", 30, "A", "x"), ("u2", 90, "B", "y"), ("u2", 100, None, "z"),
        ("u2", 100000, "C", "w"), ("u2", 100010, "A", "x"), (None, 5, "C", "w"),
    ]
    data = [(u, T0 + timedelta(seconds=s), a, t) for u, s, a, t in rows]
    return rows, spark.createDataFrame(data, "user_id string, ts timestamp, artist_name string, track_name string")


def _brute(rows, k, beta):
    by_user = {}
    for u, s, a, t in rows:
        if u is not None:
            by_user.setdefault(u, []).append((s, a, t))
    trans = Counter()
    for plays in by_user.values():
        plays.sort(key=lambda p: p[0])
        for (s0, a0, t0), (s1, a1, t1) in zip(plays, plays[1:]):
            if s1 - s0 < 1200 and t0 is not None and t1 is not None:
                trans[((a0, t0), (a1, t1))] += 1
    songs = Counter((a, t) for _, _, a, t in rows if t is not None)
    total = sum(songs.values())
    key = lambda song: ((song[0] is not None, song[0] or ""), song[1])
    popular = sorted(songs, key=lambda s: (-songs[s], key(s)))[:k]
    out = {}
    for f in {f for f, _ in trans}:
        n_from = sum(c for (ff, _), c in trans.items() if ff == f)
        cands = {to for ff, to in trans if ff == f} | set(popular)
        scored = [((trans[(f, to)] + beta * songs[to] / total) / (n_from + beta), to) for to in cands]
        scored.sort(key=lambda st: (-st[0], key(st[1])))
        out[f] = scored[:k]
    return out


def test_next_song_scores_match_brute_force(spark):
    rows, plays = _plays(spark)
    for k, beta in ((2, 3.0), (10, 100.0)):
        want = _brute(rows, k, beta)
        got = {}
        for r in predict.next_song_model(plays, k, beta).collect():
            got.setdefault((r.from_artist, r.from_title), []).append((r.rank, r.score, (r.to_artist, r.to_title)))
        assert set(got) == set(want)
        for f, ranked in got.items():
            ranked.sort()
            assert [r for r, _, _ in ranked] == list(range(1, len(ranked) + 1))
            assert [to for _, _, to in ranked] == [to for _, to in want[f]]
            assert all(abs(s - w) < 1e-12 for (_, s, _), (w, _) in zip(ranked, want[f]))


def test_huge_smoothing_reduces_to_popularity(spark):
    plays = read_listens(spark, os.path.join(data_dir(), "sf0.01"))
    result = predict.evaluate_next_song(plays, beta=1e12)
    assert result["transitions"] > 0
    # Songs tied on plays at the k-th place can swap with an observed successor, so equality holds up to ties.
    assert abs(result["model_hit_rate"] - result["popular_hit_rate"]) <= 0.01
    tuned = predict.evaluate_next_song(plays)
    assert 0.0 < tuned["model_hit_rate"] <= 1.0


def test_gender_and_age_models_hold_their_baselines(spark):
    root = os.path.join(data_dir(), "sf0.1")
    gender = predict.evaluate_gender(spark, root)
    assert gender["listeners"] > 0 and gender["model_accuracy"] >= gender["majority_accuracy"] - 0.05
    age = predict.evaluate_age(spark, root)
    assert age["listeners"] > 0 and age["model_rmse"] <= age["mean_rmse"] * 1.02


def test_every_listener_gets_a_prediction(spark):
    root = os.path.join(data_dir(), "sf0.001")
    users = {r.user_id for r in read_listens(spark, root).where("user_id IS NOT NULL").select("user_id").distinct().collect()}
    g = predict.listener_gender_model(spark, root).collect()
    assert {r.user_id for r in g} == users and len(g) == len(users)
    assert all(r.predicted_gender in ("m", "f") and 0.0 <= r.p_female <= 1.0 for r in g)
    a = predict.listener_age_model(spark, root).collect()
    assert {r.user_id for r in a} == users and all(r.predicted_age == r.predicted_age for r in a)


def test_next_song_plan_joins_on_keys_and_limits_before_the_shuffle(spark):
    df = predict.next_song_prediction(spark, os.path.join(data_dir(), "sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert plan.count("WindowGroupLimit") >= 2
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ts#" in s or "artist_name#" in s for s in scans)
    assert not any("submitted_at" in s for s in scans)
