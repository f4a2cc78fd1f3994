"""Taste groups: listeners clustered by the share of their plays per artist.

Plays are counted per (listener, artist) first, so a listener's vector is
built from at most one entry per artist they played, never from their plays.
Artists are numbered, and a sparse vector has a slot for each; MLlib's k-means
(k-means|| initialisation) clusters the vectors on the executors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_listens
from .recommend import dense_ids

CLUSTERS = 8
SEED = 7


@F.udf(VectorUDT())
def sparse_vector(size, entries):
    """A sparse vector from sorted ``(i, v)`` entries; one call per listener."""
    return SparseVector(size, [e["i"] for e in entries], [e["v"] for e in entries])


def artist_plays(plays: DataFrame) -> tuple[DataFrame, int]:
    """``(user_id, i, n)``, the plays of each listener per artist number ``i``, and the number of artists."""
    counted = (
        plays.where(F.col("user_id").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("user_id", "artist_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    artists = dense_ids(counted.select("artist_name"), "i")
    return counted.join(artists, "artist_name").select("user_id", "i", "n"), artists.count()


def artist_share_vectors(plays: DataFrame) -> DataFrame:
    """``user_id, features``: each listener's share of plays per artist."""
    counted, features = artist_plays(plays)
    entries = counted.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("i", F.col("n").cast("double").alias("v")))).alias("e"),
        F.sum("n").alias("total"),
    )
    shares = F.transform("e", lambda x: F.struct(x["i"].alias("i"), (x["v"] / F.col("total")).alias("v")))
    return entries.select("user_id", sparse_vector(F.lit(features), shares).alias("features"))


def taste_clusters(plays: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> tuple[DataFrame, object]:
    """``(assignments, model)``: each listener's cluster and the fitted k-means model."""
    vectors = artist_share_vectors(plays)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("user_id", "cluster", "features"), model


def listener_taste_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's taste group (0 to 7) by share of plays per artist."""
    assigned, _ = taste_clusters(read_listens(spark, root))
    return assigned.select("user_id", F.col("cluster").cast("int").alias("cluster"))
