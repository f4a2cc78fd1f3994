"""Shared song sequences against brute force. All plays are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from playlog.plans.playlists import shared_sequences

START = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def by_brute_force(rows, songs, listeners):
    """Sequences, listeners and runs of plays ``(user, second, artist, title)``."""
    sessions, places = [], defaultdict(list)
    for user in {r[0] for r in rows}:
        plays = sorted({r for r in rows if r[0] == user and r[1] is not None}, key=lambda r: (r[1], r[3] is not None, r[3] or "", r[2] is not None, r[2] or ""))
        for i, play in enumerate(plays):
            if not i or play[1] - plays[i - 1][1] >= 1200:
                sessions.append((user, []))
            sessions[-1][1].append(play[2:])
    for user, played in sessions:
        for a in range(len(played)):
            for b in range(a + songs, len(played) + 1):
                if all(title is not None for _, title in played[a:b]):
                    places[tuple(played[a:b])].append(user)
    shared = {s: (len(set(users)), len(users)) for s, users in places.items() if len(set(users)) >= listeners}
    inner = {s[i : i + n] for s in shared for n in range(songs, len(s)) for i in range(len(s) - n + 1)}
    return {s: n for s, n in shared.items() if s not in inner}


def test_sequences_equal_brute_force(spark):
    random = np.random.default_rng(5)
    queues = [[(None if s % 9 == 0 else f"a{s % 4}", f"t{s}") for s in random.integers(0, 30, n)] for n in (4, 6, 9, 14, 23)]
    queues.append([("a", "again")] * 8)
    rows = []
    for user in range(14):
        second = 0
        for _ in range(8):
            queue = queues[random.integers(0, len(queues))]
            second += int(random.choice([200, 1200, 5000]))
            for song in queue[random.integers(0, 3) :]:
                second += int(random.choice([0, 180, 200, 1199], p=[0.01, 0.5, 0.45, 0.04]))
                rows.append((f"u{user}", second, *(song if random.random() > 0.03 else ("a1", None))))
    rows += rows[::20] + [("u1", None, "a1", "t1")]
    plays = spark.createDataFrame(
        [(u, None if s is None else START + dt.timedelta(seconds=s), a, t) for u, s, a, t in rows], "user_id string, ts timestamp, artist_name string, track_name string"
    )
    found = shared_sequences(plays, 3, 4).collect()
    got = {tuple((s.artist_name, s.track_name) for s in r.songs): (r.listeners, r.runs) for r in found}
    assert got == by_brute_force(rows, 3, 4)
    assert len(got) == len(found) > 5
    assert shared_sequences(plays.limit(0)).count() == 0
