"""Song recommendations from a low-rank model of implicit play counts.

Play counts per (listener, song) are the implicit feedback for MLlib's ALS.
Listeners and songs get contiguous integer ids computed per partition (a
partition's offset comes from a table with one row per partition) and
checkpointed, so ids stay fixed if a task is recomputed.

Each listener gets the ``k`` highest-scoring songs they never played. ALS
returns a listener's top ``n`` songs, played or not. A short list usually holds
``k`` unplayed ones, and these are then the best. Listeners whose list doesn't are asked for again
with a list ``ASK_MORE`` times as long, up to ``k`` plus the number of songs they
played, which always leaves ``k`` unplayed ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.counts import SONG, asc, desc, top_k_per_group
from ..sources.tables import read_listens

RANK = 16
ITERATIONS = 10
REG = 0.1
ALPHA = 10.0
SEED = 7
TOP = 10
# Length of the first lists, as a multiple of the songs wanted, and how much longer each next one is.
FIRST_ASK, ASK_MORE = 8, 6


def dense_ids(keys: DataFrame, name: str) -> DataFrame:
    """Distinct ``keys`` with a contiguous int id ``name`` (0..n-1), checkpointed."""
    distinct = keys.distinct()
    tagged = distinct.select("*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    tagged = tagged.checkpoint()
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_first"))
    # A running sum over the size table, which has one row per partition.
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_p", "_first", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    ids = tagged.join(F.broadcast(offsets), "_p").select(
        *distinct.columns, (F.col("_offset") + F.col("_m") - F.col("_first")).cast("int").alias(name)
    )
    return ids.checkpoint()


def implicit_ratings(plays: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(ratings, users, songs)``: play counts by integer ids, and the id tables."""
    counted = (
        plays.where(F.col("user_id").isNotNull() & F.col("track_name").isNotNull())
        .groupBy("user_id", *SONG)
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    users = dense_ids(counted.select("user_id"), "u")
    songs = dense_ids(counted.select(*SONG), "i")
    song_key = [counted[c].eqNullSafe(songs[c]) for c in SONG]
    ratings = (
        counted.join(users, "user_id")
        .join(songs, song_key)
        .select("u", "i", counted["plays"].cast("float").alias("plays"))
    )
    return ratings, users, songs


def fit_implicit_als(ratings: DataFrame, rank: int = RANK, iterations: int = ITERATIONS) -> ALSModel:
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=REG,
        alpha=ALPHA,
        implicitPrefs=True,
        userCol="u",
        itemCol="i",
        ratingCol="plays",
        seed=SEED,
        coldStartStrategy="drop",
        checkpointInterval=5,
    )
    return als.fit(ratings)


def recommend_unplayed(model: ALSModel, ratings: DataFrame, k: int = TOP) -> DataFrame:
    """``u, rank, i, score``: each listener's ``k`` best-scoring unplayed songs."""
    pending = ratings.groupBy("u").agg((F.count(F.lit(1)) + k).alias("needed")).checkpoint()
    found, ask = [], FIRST_ASK * k
    while not found or not pending.isEmpty():
        recs = model.recommendForUserSubset(pending.select("u"), ask)
        flat = recs.select("u", F.inline("recommendations")).select("u", "i", F.col("rating").alias("score"))
        unplayed = flat.join(ratings.select("u", "i"), ["u", "i"], "left_anti")
        best = top_k_per_group(unplayed, ["u"], k, [desc("score"), asc("i")]).select("u", "rank", "i", "score").checkpoint()
        full = best.where(F.col("rank") == k).select("u")
        short = pending.where(F.col("needed") > ask).join(full, "u", "left_anti").checkpoint()
        found.append(best.join(short, "u", "left_anti"))
        pending, ask = short, ask * ASK_MORE
    return reduce(DataFrame.union, found)


def track_recommendations_als(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's 10 best unplayed songs under an implicit-feedback ALS model."""
    ratings, users, songs = implicit_ratings(read_listens(spark, root))
    recs = recommend_unplayed(fit_implicit_als(ratings), ratings)
    return recs.join(users, "u").join(songs, "i").select("user_id", "rank", *SONG, "score")
