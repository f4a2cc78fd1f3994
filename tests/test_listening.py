"""Laws and edge cases of listening time, the song catalogue, the weekly chart and the year in review."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from playlog.operators.counts import medians
from playlog.plans import catalogue, charts, listening_time, year_review
from playlog.sources.tables import LISTENS_SCHEMA

DAY = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)


def dataset(spark, tmp_path, rows) -> str:
    """A dataset folder whose play log has ``rows`` of (user, seconds after the first day, artist, title)."""
    plays = [(u, None if s is None else DAY + dt.timedelta(seconds=s), None, a, None, t, DAY) for u, s, a, t in rows]
    spark.createDataFrame(plays, LISTENS_SCHEMA).write.parquet(os.path.join(tmp_path, "listens.parquet"))
    return str(tmp_path)


def test_medians_of_counts(spark):
    counts = spark.createDataFrame([("a", 1, 2), ("a", 5, 1), ("a", 9, 1), ("b", 3, 1), ("c", 1, 1), ("c", 2, 1), ("c", 4, 3)], "k string, v long, n long")
    assert {r.k: r["median"] for r in medians(counts, ["k"], "v").collect()} == {"a": 3.0, "b": 3.0, "c": 4.0}
    assert medians(counts, [], "v").first()[0] == 3.5
    assert medians(counts.where("false"), [], "v").first()[0] is None


def test_listening_time_by_hand(spark, tmp_path):
    rows = [("u", 0, "A", "x"), ("u", 100, "A", "x"), ("u", 300, "A", "y"), ("u", 5000, "A", "x"), ("v", 7, None, None), ("w", None, "A", "x"), (None, 1, "A", "x")]
    found = listening_time.listening_time_per_month(spark, dataset(spark, tmp_path, rows)).collect()
    # x lasts 150 s, the median of 100 and 200; y and untitled plays as well, as the usual gap.
    assert {(r.user_id, r.plays, r.listened_s) for r in found} == {("u", 4, 100.0 + 150 + 150 + 150), ("v", 1, 150.0)}


def test_listening_time_without_usable_gaps(spark, tmp_path):
    found = listening_time.listening_time_per_month(spark, dataset(spark, tmp_path, [("u", 0, "A", "x"), ("u", 5, "A", "x")])).collect()
    assert [(r.plays, r.listened_s) for r in found] == [(2, 0.0)]


def test_plays_sent_twice_add_no_listening_time(spark, small_root, tmp_path):
    plays = spark.read.parquet(f"{small_root}/listens.parquet")
    plays.union(plays.where("hash(ts) % 3 = 0")).write.parquet(os.path.join(tmp_path, "listens.parquet"))
    once = {(r.user_id, r.month): r for r in listening_time.listening_time_per_month(spark, small_root).collect()}
    twice = {(r.user_id, r.month): r for r in listening_time.listening_time_per_month(spark, str(tmp_path)).collect()}
    assert once.keys() == twice.keys()
    assert sum(r.plays for r in twice.values()) > sum(r.plays for r in once.values())
    assert all(twice[k].listened_s == pytest.approx(once[k].listened_s) for k in once)


def test_other_spellings_leave_the_catalogue_as_it_is(spark, small_root):
    plays = spark.read.parquet(f"{small_root}/listens.parquet")
    respelt = plays.withColumns({c: F.when(F.hash("ts") % 2 == 0, F.concat(F.lit("  "), F.lower(c), F.lit(" "))).otherwise(F.col(c)) for c in ("artist_name", "track_name")})

    def songs(log):
        names = catalogue.spellings(log)
        linked = catalogue.linked_plays(log, names)
        assert linked.count() == log.count()
        return {(r.artist_key, r.title_key, r.plays, r.listeners) for r in catalogue.catalogue(names, linked).collect()}

    found = songs(plays)
    assert found == songs(respelt)
    assert sum(s[2] for s in found) == plays.where("track_name IS NOT NULL").count()


def test_later_plays_never_change_the_chart_of_earlier_weeks(spark, small_root):
    plays = spark.read.parquet(f"{small_root}/listens.parquet")
    until = dt.date(2023, 1, 2)
    full = {tuple(r) for r in charts.weekly_chart(plays, 5).where(F.col("week") < F.lit(until)).collect()}
    assert full == {tuple(r) for r in charts.weekly_chart(plays.where(F.col("ts") < F.lit(until)), 5).collect()}
    assert max(r[7] for r in full) > 1


def test_new_artists_add_up_to_all_artists(spark, small_root):
    plays = spark.read.parquet(f"{small_root}/listens.parquet").where("ts >= '2000-01-01'")
    new = year_review.year_reviews(plays).groupBy("user_id").agg(F.sum("new_artists").alias("n"))
    every = plays.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count_distinct("artist_name").alias("n"))
    assert {tuple(r) for r in new.collect()} == {tuple(r) for r in every.collect()}
