"""Connected components of a link table, kept in Spark tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``links`` (columns ``a`` and ``b``): ``id``, ``component``.

    Each round points every id to the smallest id it is linked with, follows these pointers to
    their ends, merges all ids with a common end and keeps the links between what remains,
    until none does. Each step doubles the distance that pointers reach, so a long chain takes few
    steps. Links of null are ignored.
    """
    edges = saved(links.where("a != b").select("a", "b").distinct(), "links")
    found = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        ends = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumn("moved", F.lit(True)), "links-ends")
        while not ends.where("moved").isEmpty():
            ahead = ends.select(F.col("a").alias("to"), F.col("to").alias("next"))
            ends = saved(ends.join(ahead, "to").select("a", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), "links-ends")
        ends = ends.drop("moved")
        found = found.join(ends, found["component"] == ends["a"], "left").select("id", F.coalesce("to", "component").alias("component"))
        moved = edges.join(ends, "a").select(F.col("to").alias("x"), "b").join(ends.withColumnRenamed("a", "b"), "b").select("x", F.col("to").alias("y"))
        edges = saved(moved.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return saved(found, "components")
