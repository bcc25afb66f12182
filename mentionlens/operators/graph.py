"""Iterative graph algorithms on DataFrames: weighted PageRank, connected components and tree roots.

All iterate joins and grouped sums.  Each round's state is checkpointed to the
shared checkpoint folder: that cuts the lineage (and the plan, which would grow
with every round) so a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
                      max_iter: int = 200) -> DataFrame:
    """Ranks of the nodes of weighted edges ``(src, dst, w)``; ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum over u -> v of rank(u) * w(u, v) / W(u) + D / N)
    where W(u) is u's total outgoing weight and D the rank held by nodes without
    outgoing edges.  Iterates until the largest relative change is below ``tol``;
    the remaining error is then at most ``tol * d / (1 - d)`` relative.  Raises an
    error when ``max_iter`` rounds do not get there.
    """
    nodes = (edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
             .distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
            .checkpoint(eager=True))
    sources = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = (nodes.join(sources, "id", "left")
             .select("id", F.col("has_out").isNull().alias("dangles"), F.lit(1.0 / n).alias("rank")).checkpoint(eager=True))
    dangling = ranks.where("dangles").count() / n
    for _ in range(max_iter):
        # Merge joins: a broadcast would send the ranks through the driver in every round.
        contrib = (norm.join(ranks.hint("merge"), norm.src == ranks.id)
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("inflow")))
        base = (1 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib.hint("merge"), ranks.id == contrib.dst, "left")
               .select("id", "dangles", F.col("rank").alias("old"),
                       (F.lit(base) + damping * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank")))
        new = new.checkpoint(eager=True)
        # One pass gives both the largest relative change and the next dangling mass.
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("dangles"), F.col("rank"))), F.lit(0.0)).alias("dangling")).first()
        ranks, dangling = new.drop("old"), stats["dangling"]
        if stats["delta"] is not None and stats["delta"] < tol:
            return ranks.select("id", "rank")
    raise RuntimeError(f"PageRank has not converged after {max_iter} rounds")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` with the least node id of each component, for undirected edges ``(src, dst)``.

    Alternates two steps until the edges no longer change.  Large-star links each
    node's greater neighbours to the least node it knows; small-star does so with
    the lesser ones.  Every component shrinks to a star around its least node in at
    most a squared logarithm of its size in rounds, however long its paths are, and
    the number of edges never grows.  Nodes known only from an edge to themselves
    are their own component.
    """
    # Saved first: the edges may be costly to make, and every round reads them more than once.
    stars = (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
             .checkpoint(eager=True))
    nodes = stars.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    stars = stars.where("u != v")
    seen = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.checkpoint(eager=True)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        stars = small.checkpoint(eager=True)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return (nodes.join(stars.withColumnRenamed("u", "id"), "id", "left")
                    .select("id", F.coalesce("v", "id").alias("component")))
        seen = state


def tree_roots(parents: DataFrame) -> DataFrame:
    """``(id, root, depth)`` for nodes ``(id, parent)``: the end of each node's chain of parents.

    A root is an id that has no parent itself; ``depth`` counts the steps to it.  Each
    round joins every open node with the node it points to and takes over that node's
    pointer, so chains are halved and a chain of n steps needs log(n) rounds.  Pointers
    that still lead to a node with a parent after that many steps run in a circle;
    such nodes are left out.
    """
    nodes = parents.select("id", F.col("parent").alias("at"), F.lit(1).alias("steps"), F.lit(False).alias("ended"))
    nodes = nodes.checkpoint(eager=True)
    left, steps = nodes.count(), 1
    # Nothing is left to follow once pointers have moved past the longest chain there can be.
    longest = left
    while left and steps <= 2 * longest:
        ahead = nodes.select(F.col("id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"),
                             F.col("ended").alias("next_ended"))
        moved = (nodes.where("not ended").join(ahead, "at", "left")
                 .select("id", F.coalesce("next", "at").alias("at"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                         F.coalesce("next_ended", F.lit(True)).alias("ended")))
        nodes = nodes.where("ended").unionByName(moved).checkpoint(eager=True)
        left, steps = nodes.where("not ended").count(), 2 * steps
    return nodes.where("ended").select("id", F.col("at").alias("root"), F.col("steps").alias("depth"))
