"""Network, approximate and learned queries against brute-force versions and held-out accuracy."""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators.graph import bfs_hops, connected_components, weighted_pagerank
from contrail.plans import jobs


@pytest.fixture(scope="module")
def small(root):
    return os.path.join(root, "sf0.001")


def _route_edges(spark, source):
    wh = jobs.master_warehouse(spark, source)[0]
    air = {r["airport_key"]: r["airport_code"] for r in wh.table("dim_airport").collect()}
    routes = wh.table("dim_route").collect()
    facts = defaultdict(int)
    for r in wh.table("fact_flight").select("route_key").collect():
        facts[r["route_key"]] += 1
    return [(r["route_key"], air[r["origin_airport_key"]], air[r["destination_airport_key"]]) for r in routes], facts


def test_components_match_union_find(spark, small):
    edges, _ = _route_edges(spark, small)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r[0]: (r[1], r[2]) for r in jobs.route_network_components(spark, small).collect()}
    assert got == want


def test_components_on_built_graph(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "id string")
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("d", "e"), ("g", "g")], "src string, dst string")
    got = {r[0]: (r[1], r[2]) for r in connected_components(nodes, edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2),
                   "f": ("f", 1), "g": ("g", 1)}


def test_long_chain_is_one_component(spark):
    edges = spark.range(1500).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = connected_components(spark.range(1502), edges).groupBy("component", "size").count().collect()
    assert sorted(tuple(r) for r in got) == [(0, 1501, 1501), (1501, 1, 1)]


def test_hops_match_breadth_first_search(spark, small):
    edges, facts = _route_edges(spark, small)
    per_origin = defaultdict(int)
    for key, a, _ in edges:
        per_origin[a] += facts.get(key, 0)
    hub = sorted(per_origin.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    out = defaultdict(list)
    for _, a, b in edges:
        out[a].append(b)
    seen, queue = {hub: 0}, deque([hub])
    while queue:
        x = queue.popleft()
        for y in out[x]:
            if y not in seen:
                seen[y] = seen[x] + 1
                queue.append(y)
    got = {r[0]: r[1] for r in jobs.hub_reachability_hops(spark, small).collect()}
    assert got == seen


def test_hops_on_built_graph(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("c", "a"), ("d", "a")], "src string, dst string")
    assert {r[0]: r[1] for r in bfs_hops(edges, "a").collect()} == {"a": 0, "b": 1, "c": 1}


def _power_iteration(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _, w in edges:
        out[idx[a]] += w
    score = np.full(n, 1.0 / n)
    for _ in range(5000):
        new = np.zeros(n)
        for a, b, w in edges:
            new[idx[b]] += score[idx[a]] * w / out[idx[a]]
        dangling = score[out == 0].sum()
        new = (1 - damping) / n + damping * (new + dangling / n)
        if np.max(np.abs(new - score)) < 1e-15:
            score = new
            break
        score = new
    return dict(zip(nodes, score))


def test_traffic_rank_matches_power_iteration(spark, small):
    edges, facts = _route_edges(spark, small)
    weighted = [(a, b, float(facts[k])) for k, a, b in edges if facts.get(k)]
    want = _power_iteration(weighted)
    got = {r[0]: r[1] for r in jobs.airport_traffic_rank(spark, small).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[k] - want[k]) <= 1e-6 * want[k] for k in want)


def test_traffic_rank_on_built_graph_with_dangling_node(spark):
    rows = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "d", 3.0)]
    edges = spark.createDataFrame(rows, "src string, dst string, w double")
    got = {r[0]: r[1] for r in weighted_pagerank(edges).collect()}
    want = _power_iteration(rows)
    assert all(abs(got[k] - want[k]) <= 1e-6 * want[k] for k in want)


def test_traffic_rank_starts_few_jobs_a_round(spark):
    rows = [("a", "b", 3.0), ("b", "a", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("a", "d", 1.0)]
    edges = spark.createDataFrame(rows, "src string, dst string, w double")
    spark.sparkContext.setJobGroup("traffic-rank", "rounds of a small graph")
    try:
        weighted_pagerank(edges)
        started = len(spark.sparkContext.statusTracker().getJobIdsForGroup("traffic-rank"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < started <= 250


def test_delay_quantiles_within_rank_tolerance(spark, small):
    wh = jobs.master_warehouse(spark, small)[0]
    codes = {r[0]: r[1] for r in wh.table("dim_airline").select("airline_key", "airline_code").collect()}
    delays = defaultdict(list)
    for r in wh.table("fact_flight").select("airline_key", "delay_minutes").collect():
        delays[codes[r[0]]].append(r[1])
    got = {r[0]: r for r in jobs.airline_delay_quantiles(spark, small).collect()}
    assert set(got) == set(delays)
    for code, values in delays.items():
        values.sort()
        n = len(values)
        assert got[code]["flights"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[code][col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_distinct_numbers_estimate_is_close(spark, root):
    source = os.path.join(root, "sf0.01")
    exact = (jobs.flight_csv_clean(spark, source).where(F.col("airline_code").isNotNull())
             .groupBy("airline_code").agg(F.count(F.lit(1)).alias("exact_lines"),
                                          F.count_distinct("flight_number").alias("exact")))
    got = jobs.distinct_flight_numbers_approx(spark, source).join(exact, "airline_code")
    for r in got.collect():
        assert r["lines"] == r["exact_lines"]
        tolerance = 2 if r["exact"] < 40 else 0.05 * r["exact"]
        assert abs(r["approx_numbers"] - r["exact"]) <= tolerance


def test_delay_risk_model_generalises_to_next_year(spark, root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from contrail.operators import extract as E
    from contrail.operators import risk_model as M
    from contrail.sources.tables import read_oltp

    source = os.path.join(root, "sf0.01")
    scored = jobs.delay_risk_model(spark, source)
    labels = M.features(E.oltp_flight_extract(read_oltp(spark, source))).where(F.col("year") == 2024)
    joined = scored.join(labels.select("flight_id", "late"), "flight_id")
    assert joined.count() == labels.count() == scored.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="late").evaluate(joined)
    stats = joined.agg(F.avg("late_probability"), F.avg("late"), F.min("late_probability"),
                       F.max("late_probability")).first()
    assert auc >= 0.58
    assert abs(stats[0] - stats[1]) <= 0.05
    assert 0.0 <= stats[2] and stats[3] <= 1.0
