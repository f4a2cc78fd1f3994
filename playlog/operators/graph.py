"""Graph algorithms over DataFrames of weighted edges.

PageRank iterates joins and aggregations: each round joins the edge table
with the current ranks on the source node, sums contributions per target
node and adds the teleport and dangling-node mass (a scalar subquery, so no
value travels through the driver). Nodes travel as numbers. The edge table is
checkpointed once, in ranges of target and source node: a node with very many
edges is split, and yet each task sums up few targets. Up to ``BROADCAST_ROWS`` ranks
are sent to the edges, which then stay where they are. Each round's ranks are checkpointed into the shared
checkpoint folder, so the plan does not grow with the number of rounds and a
lost executor recomputes only the current round. Convergence is tested every
few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.files import BROADCAST_ROWS, broadcast_if_small, stored
from .counts import join_same

DAMPING = 0.85
#: Nodes whose names every task may hold at once.
NAMES_AT_ONCE = 500_000


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-9,
    max_rounds: int = 200,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of every node appearing in ``edges`` (``src, dst, weight``).

    A node passes ``damping`` of its rank to its out-neighbours in proportion
    to edge weight; nodes without out-edges spread theirs evenly over all
    nodes; ``1 - damping`` is spread evenly. Rounds stop when the summed
    absolute change of a round falls below ``tolerance``. Returns ``node, rank`` with
    ranks summing to 1. Ranks that don't settle within ``max_rounds`` are an error.
    """
    edges = stored(edges.select("src", "dst", "weight"), "edges")
    names = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    names = stored(names.select("node", F.monotonically_increasing_id().alias("id")), "nodes")
    n = names.count()
    if n == 0:
        return names.select("node", F.lit(0.0).alias("rank"))
    ids = broadcast_if_small(names, NAMES_AT_ONCE)
    numbered = join_same(join_same(edges, ids.toDF("src", "s"), ["src"]), ids.toDF("dst", "d"), ["dst"])
    weighted = stored(numbered.groupBy("s", "d").agg(F.sum("weight").alias("w")), "numbered-edges")
    out = weighted.groupBy("s").agg(F.sum("w").alias("out_w"))
    shares = weighted.join(out, "s").select("s", "d", (F.col("w") / F.col("out_w")).alias("share"))
    links = shares.repartitionByRange("d", "s").checkpoint()
    has_out = F.coalesce("has_out", F.lit(False)).alias("has_out")
    nodes = names.select("id").join(out.select(F.col("s").alias("id"), F.lit(True).alias("has_out")), "id", "left").select("id", has_out).checkpoint()
    ranks = nodes.select("id", "has_out", F.lit(1.0 / n).alias("rank"))
    for rounds in range(1, max_rounds + 1):
        dangling = ranks.where(~F.col("has_out")).select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * dangling
        sources = ranks.select(F.col("id").alias("s"), "rank")
        contrib = (
            links.join(F.broadcast(sources) if n <= BROADCAST_ROWS else sources, "s")
            .groupBy(F.col("d").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("c"))
        )
        new = (
            nodes.join(contrib, "id", "left")
            .select("id", "has_out", (base + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"))
            .checkpoint()
        )
        if rounds % check_every == 0 or rounds == max_rounds:
            change = (
                new.join(ranks.select("id", F.col("rank").alias("old")), "id")
                .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
                .first()[0]
            )
            if change < tolerance:
                return new.join(names, "id").select("node", "rank")
        ranks = new
    raise RuntimeError(f"ranks still change by {change} after {max_rounds} rounds")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that links ``a``-``b`` connect each node with: ``node, component``.

    In each round every node points to its smallest neighbour, pointers are followed to
    their end in steps that double, and the nodes met there become one. Each step follows twice as many links, so
    a long chain takes about as many steps as its length has binary digits. Links of null are ignored.
    """
    edges = links.where("a != b").select("a", "b").distinct().checkpoint()
    found = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")).checkpoint()
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        points = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("to")).checkpoint()
        while True:
            ahead = points.select(F.col("node").alias("to"), F.col("to").alias("next"))
            further = points.join(ahead, "to").select("node", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")).checkpoint()
            points = further.select("node", "to")
            if further.where("moved").isEmpty():
                break
        ends = points.select(F.col("node").alias("component"), "to")
        found = found.join(ends, "component", "left").select("node", F.coalesce("to", "component").alias("component")).checkpoint()
        moved = edges.join(points.toDF("a", "x"), "a").join(points.toDF("b", "y"), "b").where("x != y")
        edges = moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
    return found
