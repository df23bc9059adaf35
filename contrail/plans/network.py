"""Route-network analytics over the loaded warehouse: components, reachability and importance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.graph import bfs_hops, connected_components, weighted_pagerank
from contrail.operators.lookups import bounded_broadcast
from contrail.plans.warehouse import Warehouse


def _route_codes(wh: Warehouse) -> DataFrame:
    airports = wh.table("dim_airport").select("airport_key", "airport_code")
    o = airports.select(F.col("airport_key").alias("origin_airport_key"), F.col("airport_code").alias("src"))
    d = airports.select(F.col("airport_key").alias("destination_airport_key"), F.col("airport_code").alias("dst"))
    return wh.table("dim_route").join(o, "origin_airport_key").join(d, "destination_airport_key").select(
        "route_key", "src", "dst")


def route_network_components(wh: Warehouse) -> DataFrame:
    """Connected groups of airports linked by any route, direction ignored; named by their smallest code."""
    edges = _route_codes(wh)
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    comps = connected_components(nodes, edges)
    return comps.select(F.col("id").alias("airport_code"), F.col("component").alias("component_code"),
                        F.col("size").alias("component_size"))


def busiest_hub(wh: Warehouse) -> str | None:
    """The origin airport code with the most facts (ties: smallest code)."""
    routes = bounded_broadcast(_route_codes(wh))
    per_origin = wh.table("fact_flight").join(routes, "route_key").groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    top = per_origin.orderBy(F.desc("n"), F.asc("src")).first()
    return top["src"] if top else None


def hub_reachability_hops(wh: Warehouse) -> DataFrame:
    """Fewest route legs from the busiest hub to every airport it can reach."""
    hub = busiest_hub(wh)
    if hub is None:
        return wh.spark.createDataFrame([], "airport_code string, hops int")
    hops = bfs_hops(_route_codes(wh), hub)
    return hops.select(F.col("id").alias("airport_code"), F.col("hops").cast("int"))


def airport_traffic_rank(wh: Warehouse) -> DataFrame:
    """Random-surfer importance of airports over routes weighted by their loaded flights."""
    routes = _route_codes(wh)
    weights = wh.table("fact_flight").groupBy("route_key").agg(F.count(F.lit(1)).cast("double").alias("w"))
    edges = routes.join(weights, "route_key").select("src", "dst", "w")
    scores = weighted_pagerank(edges)
    return scores.select(F.col("id").alias("airport_code"), "score")


def airline_delay_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 delay per airline code, from a mergeable quantile sketch per task."""
    airlines = bounded_broadcast(wh.table("dim_airline").select("airline_key", "airline_code"))
    joined = wh.table("fact_flight").join(airlines, "airline_key")
    q = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy)
    agg = joined.groupBy("airline_code").agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
    return agg.select("airline_code", "flights", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))
