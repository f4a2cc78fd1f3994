"""Taste clusters: every listener sits with its nearest centre, better than chance."""

from __future__ import annotations

import os

import numpy as np

from playlog.plans import taste
from playlog.sources import read_listens

from .conftest import data_dir


def test_assignments_are_nearest_centres(spark):
    plays = read_listens(spark, os.path.join(data_dir(), "sf0.01"))
    assigned, model = taste.taste_clusters(plays, k=4)
    centres = np.array([c for c in model.clusterCenters()])
    rows = assigned.collect()
    users = {r.user_id for r in plays.where("user_id IS NOT NULL AND artist_name IS NOT NULL").select("user_id").distinct().collect()}
    assert {r.user_id for r in rows} == users
    cost = 0.0
    for r in rows:
        x = r.features.toArray()
        d = ((centres - x) ** 2).sum(axis=1)
        assert r.cluster == int(np.argmin(d))
        cost += d.min()
    worst = sum(((centres - r.features.toArray()) ** 2).sum(axis=1).max() for r in rows)
    assert cost < worst


def test_shares_sum_to_one(spark):
    # Made-up plays: one listener, three plays of two artists.
    plays = spark.createDataFrame([("u", "A"), ("u", "A"), ("u", "B")], "user_id string, artist_name string")
    v = taste.artist_share_vectors(plays).first().features
    assert abs(v.values.sum() - 1.0) < 1e-12 and sorted(v.values) == [1 / 3, 2 / 3]
