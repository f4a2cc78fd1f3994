"""Sessions from random made-up timelines equal a direct Python sessionizer."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from playlog.operators import sessions as S

BASE = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
STEPS = [0, 0.25, 1, 59.5, 1199, 1199.999, 1200, 1200.001, 1200.5, 1201, 2399, 2400, 3600, 86400]


def _timelines(seed: int, users: int = 12):
    rng = random.Random(seed)
    rows = []
    for u in range(users):
        t = rng.choice([0, 3599.5, 86399])
        for _ in range(rng.randint(1, 25)):
            t += rng.choice(STEPS)
            title = rng.choice(["a", "b", "c", None])
            rows.append((f"u{u}", t, title))
        if rng.random() < 0.3:
            rows.append((f"u{u}", None, "z"))
    rng.shuffle(rows)
    return rows


def _direct(rows, boundary, precision):
    unit = 1 if precision == "s" else 1000
    limit = 1200 * unit
    by_user = {}
    for user, off, title in rows:
        if off is not None:
            micros = round(off * 1_000_000)
            by_user.setdefault(user, []).append((micros, title))
    out = {}
    for user, plays in by_user.items():
        plays.sort(key=lambda p: (p[0], p[1] is not None, p[1] or ""))
        sessions, prev = [], None
        for micros, title in plays:
            t = math.floor(micros * unit / 1_000_000)
            gap = None if prev is None else t - prev
            opens = gap is None or (gap >= limit if boundary == "split" else gap > limit)
            if opens:
                sessions.append([])
            if title is not None:
                sessions[-1].append(title)
            prev = t
        out[user] = sessions
    return out


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("boundary,precision", [("split", "s"), ("merge", "ms"), ("split", "ms"), ("merge", "s")])
def test_sessions_match_direct_computation(spark, seed, boundary, precision):
    rows = _timelines(seed)
    df = spark.createDataFrame(
        [(u, None if o is None else BASE + dt.timedelta(microseconds=round(o * 1_000_000)), t) for u, o, t in rows],
        "user_id string, ts timestamp, track_name string",
    )
    got = {}
    for r in S.sessions(df, boundary=boundary, precision=precision).orderBy("user_id", "session_seq").collect():
        got.setdefault(r.user_id, []).append(list(r.tracks_played))
    assert got == _direct(rows, boundary, precision)
