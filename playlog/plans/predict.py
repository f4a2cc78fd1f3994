"""Predictive models over the play log: next song, listener gender, listener age.

Next song: a first-order model of song transitions inside split-rule
sessions, smoothed toward overall song popularity::

    score(to | from) = (n(from, to) + beta * P(to)) / (n(from) + beta)

so a song followed by few plays leans on popularity and a well-observed song
on its own successors. For a given ``from`` song, an unobserved ``to`` scores
in proportion to ``P(to)``, so its ten best candidates are among its observed
successors and the ten most played songs. Each song therefore gets exactly ten
extra candidates; no song pairs beyond the observed transitions are formed.
Counting uses partial aggregates; the per-song top ten is a row_number limit,
which Spark pre-limits on each partition before the shuffle.

Gender and age: each listener is a sparse vector of play shares per artist and per UTC hour of day, built from per-(listener, artist) and
per-(listener, hour) aggregates. MLlib's logistic regression (gender) and
linear regression (age) train on the listeners whose profile states a value
and predict for every listener with plays. ``evaluate_*`` functions hold out
a hash-chosen fifth of the labelled listeners (or the latest tenth of plays,
for the next song) and report the model's error next to a constant baseline.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import epoch_seconds
from ..operators.counts import asc, desc, top_k_per_group
from ..sources.tables import read_listens, read_profiles
from .behaviour import transitions_from
from .taste import artist_plays, sparse_vector

TOP = 10
BETA = 10_000.0
HELD_OUT_QUANTILE = 0.9
HOURS = 24
# Stated ages outside this range are taken as not stated (profiles hold values such as 0, 1 and 113).
MIN_AGE, MAX_AGE = 10, 90
HOLD_OUT_BUCKETS = 5
REG = 0.01


def _same(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Null-safe equality of the named column pairs."""
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & left[a].eqNullSafe(right[b])
    return cond


def song_popularity(plays: DataFrame) -> tuple[DataFrame, int]:
    """``(to_artist, to_title, to_plays)`` per song and the total number of titled plays."""
    songs = (
        plays.where(F.col("track_name").isNotNull())
        .groupBy(F.col("artist_name").alias("to_artist"), F.col("track_name").alias("to_title"))
        .agg(F.count(F.lit(1)).alias("to_plays"))
    )
    total = songs.agg(F.sum("to_plays")).first()[0] or 0
    return songs, int(total)


def most_played(songs: DataFrame, k: int) -> list[tuple[str | None, str, int]]:
    """The ``k`` most played songs and their plays (``k`` rows to the driver), ties by artist then title."""
    top = songs.orderBy(desc("to_plays"), asc("to_artist"), asc("to_title")).limit(k)
    return [(r.to_artist, r.to_title, r.to_plays) for r in top.collect()]


def next_song_model(plays: DataFrame, k: int = TOP, beta: float = BETA) -> DataFrame:
    """``from_artist, from_title, rank, to_artist, to_title, score``: the top ``k`` next songs per song."""
    counts = transitions_from(plays)
    songs, total = song_popularity(plays)
    popular = most_played(songs, k)
    froms = counts.groupBy(F.col("from_artist").alias("f_artist"), F.col("from_title").alias("f_title")).agg(
        F.sum("transitions").alias("from_n")
    )
    # The most played songs bring their plays along; only observed successors look theirs up.
    frequent = F.array(
        *[
            F.struct(F.lit(a).cast("string").alias("to_artist"), F.lit(t).alias("to_title"), F.lit(n).cast("long").alias("to_plays"))
            for a, t, n in popular
        ]
    )
    extra = froms.select(
        F.col("f_artist").alias("from_artist"), F.col("f_title").alias("from_title"), F.inline(frequent)
    ).withColumn("transitions", F.lit(0).cast("long"))
    renamed = songs.select(F.col("to_artist").alias("s_artist"), F.col("to_title").alias("s_title"), "to_plays")
    observed = counts.join(renamed, _same(counts, renamed, [("to_artist", "s_artist"), ("to_title", "s_title")]))
    candidates = (
        observed.drop("s_artist", "s_title")
        .unionByName(extra)
        .groupBy("from_artist", "from_title", "to_artist", "to_title")
        .agg(F.sum("transitions").alias("n"), F.max("to_plays").alias("to_plays"))
    )
    scored = candidates.join(froms, _same(candidates, froms, [("from_artist", "f_artist"), ("from_title", "f_title")]))
    p_to = F.col("to_plays") / F.lit(float(max(total, 1)))
    score = (F.col("n") + F.lit(beta) * p_to) / (F.col("from_n") + F.lit(beta))
    ranked = top_k_per_group(
        scored.select("from_artist", "from_title", "to_artist", "to_title", score.alias("score")),
        ["from_artist", "from_title"],
        k,
        [desc("score"), asc("to_artist"), asc("to_title")],
    )
    return ranked.select("from_artist", "from_title", F.col("rank").cast("int"), "to_artist", "to_title", "score")


def next_song_prediction(spark: SparkSession, root: str) -> DataFrame:
    """For every song followed by another in some session, the 10 likeliest next songs."""
    return next_song_model(read_listens(spark, root))


def evaluate_next_song(plays: DataFrame, k: int = TOP, beta: float = BETA, quantile: float = HELD_OUT_QUANTILE) -> dict:
    """Hit rate at ``k`` on the latest plays, for the model and for always guessing the most played songs.

    The model trains on plays before the ``quantile`` point of play times and is
    tested on transitions among later plays. A ``from`` song unseen in
    training falls back to the most played songs.
    """
    timed = plays.where(F.col("ts").isNotNull())
    cut = timed.select(epoch_seconds("ts").alias("t")).approxQuantile("t", [quantile], 0.001)[0]
    train = timed.where(epoch_seconds("ts") < cut)
    test = transitions_from(timed.where(epoch_seconds("ts") >= cut))
    model = next_song_model(train, k, beta)
    songs, _ = song_popularity(train)
    popular = songs.orderBy(desc("to_plays"), asc("to_artist"), asc("to_title")).limit(k).select(
        F.col("to_artist").alias("p_artist"), F.col("to_title").alias("p_title"), F.lit(1).alias("popular")
    )
    m = model.select(
        F.col("from_artist").alias("m_fa"), F.col("from_title").alias("m_ft"),
        F.col("to_artist").alias("m_ta"), F.col("to_title").alias("m_tt"), F.lit(1).alias("listed"),
    )
    seen = model.select(F.col("from_artist").alias("s_fa"), F.col("from_title").alias("s_ft")).distinct().withColumn("seen", F.lit(1))
    j = test.join(m, _same(test, m, [("from_artist", "m_fa"), ("from_title", "m_ft"), ("to_artist", "m_ta"), ("to_title", "m_tt")]), "left")
    j = j.join(seen, _same(j, seen, [("from_artist", "s_fa"), ("from_title", "s_ft")]), "left")
    j = j.join(F.broadcast(popular), _same(j, popular, [("to_artist", "p_artist"), ("to_title", "p_title")]), "left")
    hit = F.col("listed").isNotNull() | (F.col("seen").isNull() & F.col("popular").isNotNull())
    row = j.agg(
        F.sum("transitions").alias("n"),
        F.sum(F.when(hit, F.col("transitions")).otherwise(0)).alias("model"),
        F.sum(F.when(F.col("popular").isNotNull(), F.col("transitions")).otherwise(0)).alias("popular"),
    ).first()
    n = row.n or 0
    return {"transitions": n, "model_hit_rate": (row.model or 0) / max(n, 1), "popular_hit_rate": (row.popular or 0) / max(n, 1)}


def listener_features(plays: DataFrame) -> DataFrame:
    """``user_id, features``: play shares per artist, then per UTC hour (last 24 slots).

    Rows are pre-aggregated per (listener, slot) before the per-listener gather,
    so a listener's row holds at most one entry per artist and one per hour.
    """
    artists, width = artist_plays(plays)
    timed = plays.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    hours = timed.groupBy("user_id", (F.lit(width) + F.hour("ts")).cast("int").alias("i")).agg(F.count(F.lit(1)).alias("n"))
    counted = artists.withColumn("kind", F.lit(0)).unionByName(hours.withColumn("kind", F.lit(1)))
    per_kind = counted.groupBy("user_id", "kind").agg(
        F.collect_list(F.struct("i", F.col("n").cast("double").alias("v"))).alias("e"), F.sum("n").alias("total")
    )
    shares = per_kind.select(
        "user_id", F.transform("e", lambda x: F.struct(x["i"].alias("i"), (x["v"] / F.col("total")).alias("v"))).alias("e")
    )
    gathered = shares.groupBy("user_id").agg(F.sort_array(F.flatten(F.collect_list("e"))).alias("e"))
    return gathered.select("user_id", sparse_vector(F.lit(width + HOURS), "e").alias("features"))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    """Every listener with plays: features plus stated gender and plausible age (nullable)."""
    features = listener_features(read_listens(spark, root))
    profiles = read_profiles(spark, root).select(
        "user_id",
        F.when(F.col("gender").isin("m", "f"), F.col("gender")).alias("gender"),
        F.when(F.col("age").between(MIN_AGE, MAX_AGE), F.col("age")).alias("age"),
    )
    return features.join(profiles, "user_id", "left")


def _held_out(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(HOLD_OUT_BUCKETS)) == 0


def fit_gender(labelled: DataFrame, reg: float = REG):
    data = labelled.where(F.col("gender").isNotNull()).withColumn("label", (F.col("gender") == "f").cast("double"))
    return LogisticRegression(regParam=reg, maxIter=50, standardization=False, featuresCol="features", labelCol="label").fit(data)


def fit_age(labelled: DataFrame, reg: float = REG):
    data = labelled.where(F.col("age").isNotNull()).withColumn("label", F.col("age").cast("double"))
    return LinearRegression(regParam=reg, elasticNetParam=0.0, maxIter=50, standardization=False, featuresCol="features", labelCol="label").fit(data)


def gender_predictions(labelled: DataFrame, model) -> DataFrame:
    out = model.transform(labelled)
    p = vector_to_array("probability")[1]
    return out.select(
        "user_id",
        F.col("gender").alias("stated_gender"),
        F.when(F.col("prediction") == 1.0, F.lit("f")).otherwise(F.lit("m")).alias("predicted_gender"),
        p.alias("p_female"),
    )


def age_predictions(labelled: DataFrame, model) -> DataFrame:
    out = model.transform(labelled)
    return out.select("user_id", F.col("age").alias("stated_age"), F.col("prediction").alias("predicted_age"))


def listener_gender_model(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's predicted gender (``m``/``f``) and probability of ``f``, trained on stated genders."""
    labelled = _labelled(spark, root).checkpoint()
    return gender_predictions(labelled, fit_gender(labelled))


def listener_age_model(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's predicted age, trained on stated ages between 10 and 90."""
    labelled = _labelled(spark, root).checkpoint()
    return age_predictions(labelled, fit_age(labelled))


def evaluate_gender(spark: SparkSession, root: str, reg: float = REG) -> dict:
    """Held-out accuracy of the gender model and of always guessing the training majority."""
    labelled = _labelled(spark, root).where(F.col("gender").isNotNull()).checkpoint()
    train, test = labelled.where(~_held_out(labelled)), labelled.where(_held_out(labelled))
    majority = train.groupBy("gender").count().orderBy(F.desc("count"), "gender").first()["gender"]
    pred = gender_predictions(test, fit_gender(train, reg))
    row = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("predicted_gender") == F.col("stated_gender")).cast("int")).alias("model"),
        F.sum((F.col("stated_gender") == F.lit(majority)).cast("int")).alias("majority"),
    ).first()
    n = max(row.n, 1)
    return {"listeners": row.n, "model_accuracy": row.model / n, "majority_accuracy": row.majority / n}


def evaluate_age(spark: SparkSession, root: str, reg: float = REG) -> dict:
    """Held-out root mean squared error of the age model and of the training mean."""
    labelled = _labelled(spark, root).where(F.col("age").isNotNull()).checkpoint()
    train, test = labelled.where(~_held_out(labelled)), labelled.where(_held_out(labelled))
    mean = train.agg(F.avg("age")).first()[0]
    pred = age_predictions(test, fit_age(train, reg))
    row = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_age") - F.col("stated_age")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("stated_age")) ** 2).alias("mean"),
    ).first()
    return {"listeners": row.n, "model_rmse": row.model ** 0.5, "mean_rmse": row["mean"] ** 0.5}
