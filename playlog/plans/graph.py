"""Graph queries over listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import pagerank
from ..sources.tables import read_listens
from .behaviour import transitions_from


def track_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of songs over the graph of within-session transitions.

    Nodes are songs (artist name, title) seen in a transition; an edge runs
    from one song to the next, weighted by how often that transition occurs.
    """
    t = transitions_from(read_listens(spark, root))
    edges = t.select(
        F.struct(F.col("from_artist").alias("a"), F.col("from_title").alias("t")).alias("src"),
        F.struct(F.col("to_artist").alias("a"), F.col("to_title").alias("t")).alias("dst"),
        F.col("transitions").alias("weight"),
    )
    ranks = pagerank(edges)
    return ranks.select(F.col("node.a").alias("artist_name"), F.col("node.t").alias("track_name"), "rank")
