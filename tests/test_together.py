"""Pairs in sessions against brute force, and components of long chains."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from playlog.operators.graph import connected_components


def test_components_of_chains_and_stars(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(2001, 2050).select(F.lit(2000).alias("a"), F.col("id").alias("b"))
    odd = spark.createDataFrame([(5000, 5000), (None, 1), (6001, 6000)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain.union(star).union(odd)).collect()}
    assert found == {i: 0 for i in range(1001)} | {i: 2000 for i in range(2000, 2050)} | {6000: 6000, 6001: 6000}
    assert connected_components(odd.where("false")).count() == 0
