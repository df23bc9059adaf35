"""Graph algorithms over the route network, as iterated DataFrame joins.

Each round is a join of the current state with the edge list and a grouped
reduction, and ends in a checkpoint, so plans stay short and a lost executor
recomputes at most one round.  Every loop runs until its result is settled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.lookups import BROADCAST_ROW_LIMIT, bounded_broadcast


def component_roots(edges: DataFrame) -> DataFrame:
    """(id, root) for every node of the undirected edges (`src`, `dst`): root is its component's smallest id.

    Every round moves each node's larger neighbours, then its smaller ones, to the smallest
    node that it knows, so the edges turn into one star per component in a number of rounds
    that grows with the logarithm of the component's size, not with its diameter.  A node's
    smallest neighbour is a grouped minimum, combined before the shuffle, and the edges of a
    very large star are joined, not collected, so one component may hold most nodes.  Nodes
    without an edge to another node have no row.
    """
    now = edges.select("src", "dst").where(F.col("src") != F.col("dst")).checkpoint(eager=True)
    now = _smaller_to_minimum(now, now.count()).checkpoint(eager=True)
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = _smaller_to_minimum(_larger_to_minimum(now, state[0]), 2 * state[0]).checkpoint(eager=True)
    roots = now.select(F.col("src").alias("id"), F.col("dst").alias("root"))
    return roots.unionByName(now.select(F.col("dst").alias("id"), F.col("dst").alias("root")).distinct())


def _least_neighbour(edges: DataFrame, most: int) -> DataFrame:
    """(node, least): the smallest `dst` of every `src`; at most `most` rows, which decides how it can be joined.

    A small table is broadcast.  A larger one is stored first: joined as a plain table, it lets Spark split a node with very many edges.
    """
    least = edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("least"))
    return bounded_broadcast(least if most <= BROADCAST_ROW_LIMIT else least.checkpoint(eager=True), rows=most)


def _larger_to_minimum(edges: DataFrame, count: int) -> DataFrame:
    """Link every node's larger neighbours to the smallest among the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (both.where(F.col("dst") > F.col("src")).join(_least_neighbour(both, 2 * count), F.col("src") == F.col("node"))
            .select(F.col("dst").alias("src"), F.least("node", "least").alias("dst")))


def _smaller_to_minimum(edges: DataFrame, count: int) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; edges point from larger to smaller."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = _least_neighbour(down, count)
    moved = (down.join(least, F.col("src") == F.col("node")).where(F.col("dst") != F.col("least"))
             .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
    return moved.unionByName(least.select(F.col("node").alias("src"), F.col("least").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its undirected component.

    `nodes` has column `id`; `edges` has `src`, `dst`.  Returns (id, component, size).
    """
    labels = (nodes.select("id").join(component_roots(edges), "id", "left")
              .select("id", F.coalesce("root", "id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")


def bfs_hops(edges: DataFrame, start: str) -> DataFrame:
    """Fewest directed edges from `start` to every reachable node: (id, hops)."""
    spark = edges.sparkSession
    edges = edges.select("src", "dst").distinct().checkpoint(eager=True)
    visited = spark.createDataFrame([(start, 0)], "id string, hops int")
    frontier = visited
    step = 0
    while True:
        step += 1
        reached = frontier.join(edges, frontier["id"] == edges["src"]).select(F.col("dst").alias("id")).distinct()
        fresh = reached.join(visited, "id", "left_anti").withColumn("hops", F.lit(step)).checkpoint(eager=True)
        if fresh.isEmpty():
            break
        visited = visited.unionByName(fresh).checkpoint(eager=True)
        frontier = fresh
    return visited


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, accuracy: float = 5e-7) -> DataFrame:
    """Stationary random-surfer score over weighted directed edges (`src`, `dst`, `w`), dangling mass spread evenly.

    score(v) = (1-d)/N + d * (sum_u score(u) w(u,v)/out(u) + dangling/N); scores sum to 1.  Each round
    pushes score along the edges and adds to every node its share of the rest, teleport and the score of
    dangling nodes, in one grouped sum, and then reads three numbers of the new scores: their total change, the
    smallest, and what dangling nodes hold.  A round shrinks the distance to the stationary scores at least
    by the factor `damping`, so the rounds end once a round's total change proves every score to be within
    the relative `accuracy` of its stationary value.
    """
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")).checkpoint(eager=True)
    ends = links.select(F.col("src").alias("id"), F.lit(False).alias("dangling")).unionByName(
        links.select(F.col("dst").alias("id"), F.lit(True).alias("dangling")))
    nodes = ends.groupBy("id").agg(F.min("dangling").alias("dangling")).checkpoint(eager=True)
    n, dangling = nodes.agg(F.count(F.lit(1)), F.count_if("dangling")).first()
    scores = nodes.withColumn("score", F.lit(1.0 / max(n, 1)))
    held = dangling / max(n, 1)
    while n:
        # Scores have one row per node: broadcast them (behind the size check) so a round
        # shuffles only the edge contributions being summed per destination.
        flow = links.join(bounded_broadcast(scores, rows=n), links["src"] == scores["id"]).select(
            F.col("dst").alias("id"), (F.col("score") * F.col("p")).alias("_in"))
        old = scores.select("id", F.lit(0.0).alias("_in"), F.col("score").alias("_old"), "dangling")
        rest = (1 - damping + damping * held) / n
        scores = flow.unionByName(old, allowMissingColumns=True).groupBy("id").agg(
            (F.lit(damping) * F.sum("_in") + F.lit(rest)).alias("score"), F.max("_old").alias("_old"),
            F.max("dangling").alias("dangling")).checkpoint(eager=True)
        change, least, held = scores.agg(F.sum(F.abs(F.col("score") - F.col("_old"))), F.min("score"),
                                         F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0))).first()
        if change * damping / (1 - damping) <= accuracy * least:
            break
    return scores.select("id", "score")
