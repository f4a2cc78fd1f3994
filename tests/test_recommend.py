"""Recommendations equal a brute-force ranking of the model's scores."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from playlog.plans import recommend
from playlog.sources import read_listens

from .conftest import data_dir


def test_ids_are_contiguous(spark):
    keys = spark.range(0, 1000, 1, 7).selectExpr("CAST(id * 3 AS STRING) AS k")
    ids = recommend.dense_ids(keys, "i")
    got = sorted(r.i for r in ids.collect())
    assert got == list(range(1000))
    assert ids.select("k").distinct().count() == 1000


def test_unplayed_top_ten_matches_brute_force(spark):
    plays = read_listens(spark, os.path.join(data_dir(), "sf0.001"))
    ratings, users, songs = recommend.implicit_ratings(plays)
    model = recommend.fit_implicit_als(ratings, rank=8, iterations=5)
    ours = recommend.recommend_unplayed(model, ratings, k=10).collect()
    uf = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    played = {}
    for r in ratings.collect():
        played.setdefault(r.u, set()).add(r.i)
    got = {}
    for r in ours:
        got.setdefault(r.u, []).append((r.rank, r.i, r.score))
    assert set(got) == set(uf)
    ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in ids])
    for u, vec in uf.items():
        scores = mat @ vec
        cand = [(s, i) for s, i in zip(scores, ids) if i not in played[u]]
        cand.sort(key=lambda x: (-x[0], x[1]))
        want = cand[:10]
        mine = sorted(got[u])
        assert [m[0] for m in mine] == list(range(1, len(want) + 1))
        assert all(m[1] not in played[u] for m in mine)
        for (_, i, s), (ws, wi) in zip(mine, want):
            assert abs(s - ws) < 1e-4


def test_short_lists_come_first(spark):
    asked = []

    class LatestFirst:
        """Made-up model that prefers songs with high numbers."""

        def recommendForUserSubset(self, users, n):
            asked.append(n)
            songs = F.transform(F.sequence(F.lit(999), F.lit(1000 - n), F.lit(-1)), lambda i: F.struct(i.alias("i"), i.cast("float").alias("rating")))
            return users.select("u", songs.alias("recommendations"))

    played = [(1, i) for i in range(500)] + [(2, i) for i in range(900, 1000)]
    best = recommend.recommend_unplayed(LatestFirst(), spark.createDataFrame(played, "u int, i int"), k=10).collect()
    assert {(r.u, r.rank, r.i) for r in best} == {(1, n, 1000 - n) for n in range(1, 11)} | {(2, n, 900 - n) for n in range(1, 11)}
    assert asked == [80, 480]
