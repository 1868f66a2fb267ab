"""Compare the graph jobs with brute-force reference implementations in plain Python."""

import heapq
import re
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

from freightloom.analytics import queries
from freightloom.analytics.customers import customer_identity_clusters
from freightloom.operators.graph import shortest_paths
from freightloom.schema import CUSTOMERS, DOUBLE, LONG, build_struct
from tests.building import make_df
from tests.comparing import assert_same_rows, fetch_sql_rows


def get_shipment_legs(data_dir):
    columns = "shipment_id, last_updated, current_country, current_postal_code"
    rows = fetch_sql_rows(data_dir, f"SELECT {columns} FROM delivery_status")
    scans = sorted({row for row in rows if None not in row})
    return [
        (prev[0], prev[2:], curr[2:], (curr[1] - prev[1]).total_seconds() / 3600)
        for prev, curr in pairwise(scans)
        if prev[0] == curr[0] and prev[2:] != curr[2:]
    ]


def compute_shortest_distances(origin, costs):
    adjacency = defaultdict(list)
    for (source, target), cost in costs.items():
        adjacency[source].append((cost, target))
    distances, queue = {}, [(0, origin)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for cost, target in adjacency[node]:
                heapq.heappush(queue, (distance + cost, target))
    return distances


def compute_customer_clusters(rows):
    clusters = []
    for customer_id, email, phone in rows:
        if customer_id is not None:
            contacts = {
                ("email", (email or "").strip(" ").lower()),
                ("phone", re.sub("[^0-9]", "", phone or "")),
            }
            members = {contact for contact in contacts if contact[1]} | {
                ("id", customer_id)
            }
            overlapping = [cluster for cluster in clusters if cluster & members]
            clusters = [cluster for cluster in clusters if not cluster & members] + [
                members.union(*overlapping)
            ]
    id_clusters = [
        [value for kind, value in cluster if kind == "id"] for cluster in clusters
    ]
    return [
        (customer_id, min(ids), len(ids)) for ids in id_clusters for customer_id in ids
    ]


def test_hub_importance(spark, any_dir):
    weights = Counter(
        (source, target)
        for _, source, target in {leg[:3] for leg in get_shipment_legs(any_dir)}
    )
    inbound, outbound = Counter(), Counter()
    for (source, target), weight in weights.items():
        outbound[source] += weight
        inbound[target] += weight
    nodes = inbound.keys() | outbound.keys()
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(rank for node, rank in ranks.items() if not outbound[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += ranks[source] * weight / outbound[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    assert_same_rows(
        queries.hub_importance(spark, any_dir),
        [(*node, inbound[node], ranks[node]) for node in nodes],
    )


def test_fastest_routes(spark, any_dir):
    durations = defaultdict(list)
    departures = Counter()
    for _, source, target, hours in get_shipment_legs(any_dir):
        if hours:
            durations[source, target].append(hours)
            departures[source] += 1
    expected = []
    if departures:
        origin = min(departures, key=lambda node: (-departures[node], node))
        min_hours = compute_shortest_distances(
            origin, {edge: fmean(hours) for edge, hours in durations.items()}
        )
        min_hops = compute_shortest_distances(origin, dict.fromkeys(durations, 1))
        expected = [
            (*node, float(hours), min_hops[node]) for node, hours in min_hours.items()
        ]
    assert_same_rows(queries.fastest_routes(spark, any_dir), expected)


def test_shortest_paths_minimizes_cost_and_hops_independently(spark):
    chain = [{"source": node, "target": node + 1, "cost": 1.0} for node in range(12)]
    extra_edges = [
        {"source": 0, "target": 12, "cost": 50.0},
        {"source": 99, "target": 0, "cost": 1.0},
    ]
    edges_df = make_df(
        spark, build_struct(source=LONG, target=LONG, cost=DOUBLE), chain + extra_edges
    )
    paths_df = shortest_paths(edges_df, spark.range(1).toDF("node"))
    assert_same_rows(
        paths_df, [(node, float(node), 1 if node == 12 else node) for node in range(13)]
    )


def test_customer_identity_clusters(spark, any_dir):
    expected = compute_customer_clusters(
        fetch_sql_rows(any_dir, "SELECT customer_id, email, phone FROM customers")
    )
    assert_same_rows(queries.customer_identity_clusters(spark, any_dir), expected)


def test_long_chains_and_shared_placeholders_form_one_cluster_each(spark, always_probe):
    # Synthetic contacts. Adjacent customers in the chain alternately share an email and a phone number.
    chain = [
        (
            f"A{n:03}",
            f" {'eE'[n % 2]}{n // 2}@x.example",
            f"{'+('[n % 2]}1-{(n + 1) // 2}",
        )
        for n in range(120)
    ]
    shared_email_rows = [(f"B{n:03}", "none@x.example", "n/a") for n in range(300)]
    unlinked_rows = [
        ("C1", "  ", "n/a"),
        ("C2", "  ", None),
        (None, "none@x.example", "+1-0"),
    ]
    rows = chain + shared_email_rows + unlinked_rows
    customers_df = make_df(
        spark,
        CUSTOMERS.schema,
        [dict(zip(("customer_id", "email", "phone"), row)) for row in rows],
    )
    expected = compute_customer_clusters(rows)
    assert {size for _, _, size in expected} == {120, 300, 1}
    assert_same_rows(customer_identity_clusters(customers_df), expected)
