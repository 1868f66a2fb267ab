"""Iterative graph algorithms over a DataFrame of edges (``links``) from ``source`` to ``target``.

Nodes may be of any orderable type. Each iteration is a join and an aggregation checkpointed to shared
storage, so query plans stay short and losing an executor costs at most one iteration. High-degree nodes
are salted. Only counts and sums are collected to the driver.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from freightloom.operators.joins import salted_join
from freightloom.operators.skew import SALT_COLUMN, HotKeys
from freightloom.session import cached
from freightloom.sources.scratch import checkpoint, materialize


@dataclass(frozen=True)
class _OutgoingEdges:
    links: DataFrame
    hot: HotKeys

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Return the outgoing edges of ``nodes``, joined with the source node's columns."""
        sources = nodes.withColumnRenamed("node", "source")
        if not self.hot.hashes:
            return self.links.join(sources, "source")
        return self.links.join(
            self.hot.replicate(sources, "source"), ["source", SALT_COLUMN]
        )


@contextmanager
def _partition_edges_by_source(links: DataFrame) -> Iterator[_OutgoingEdges]:
    """Partition edges by source and cache them, so that iterations shuffle only the much smaller node state."""
    hot_keys = HotKeys.find(links, "source", links.count())
    if hot_keys.hashes:
        partitioned = hot_keys.spread(links, "source", by="target").repartition(
            "source", SALT_COLUMN
        )
    else:
        partitioned = links.repartition("source")
    with cached(partitioned):
        yield _OutgoingEdges(partitioned, hot_keys)


def _checkpoint_and_aggregate(
    state: DataFrame, aggregate: Column
) -> tuple[DataFrame, float]:
    """Checkpoint an iteration's state and compute an aggregate over it in the same pass."""
    observation = Observation()
    state = checkpoint(state.observe(observation, aggregate.alias("value")))
    return state, observation.get["value"] or 0


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``inbound_weight`` and ``rank``.

    ``links`` must be materialized and have a ``weight`` column. Dangling nodes distribute their rank evenly
    over all nodes. Since ranks sum to 1, the dangling and teleport mass together equal the mass not
    propagated along edges, which is a single scalar per iteration.
    """
    endpoints = links.selectExpr(
        "inline(array(struct(source AS node, 0L AS inbound_weight, weight AS outbound_weight),"
        " struct(target AS node, weight AS inbound_weight, 0L AS outbound_weight)))"
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("inbound_weight", "outbound_weight", "received")
    ]
    nodes = endpoints.withColumn("received", lit(0.0)).groupBy("node").agg(*sum_exprs)
    nodes, node_count = _checkpoint_and_aggregate(nodes, count("*"))

    def compute_rank(propagated_mass: float) -> Column:
        return damping * col("received") + (1 - damping * propagated_mass) / max(
            node_count, 1
        )

    state, propagated_mass = nodes, 0.0
    with _partition_edges_by_source(links) as outgoing:
        for _ in range(iterations if node_count else 0):
            sources = state.select(
                "node",
                try_divide(compute_rank(propagated_mass), col("outbound_weight")).alias(
                    "rate"
                ),
            )
            contributions = outgoing.leaving(sources).selectExpr(
                "target AS node", "rate * weight AS received"
            )
            state = (
                nodes.unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(*sum_exprs)
            )
            state, propagated_mass = _checkpoint_and_aggregate(state, F.sum("received"))
    return state.select(
        "node", "inbound_weight", compute_rank(propagated_mass).alias("rank")
    )


def shortest_paths(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``node``, ``least_cost`` and ``fewest_links`` for every node reachable from ``origins``.

    ``links`` must be materialized and have a non-negative ``cost``. The two minima may come from different
    paths. Each iteration relaxes only the outgoing edges of nodes that just improved, until convergence.
    """
    metrics = ("least_cost", "fewest_links")
    previous = [F.min(when(col("is_known"), col(name))) for name in metrics]
    improved = (
        previous[0].isNull()
        | (F.min("least_cost") < previous[0])
        | (F.min("fewest_links") < previous[1])
    )
    agg_exprs = [
        *[F.min(name).alias(name) for name in metrics],
        improved.alias("improved"),
    ]

    state = origins.selectExpr(
        "node", "0D AS least_cost", "0 AS fewest_links", "true AS improved"
    )
    state, frontier_size = _checkpoint_and_aggregate(state, count_if("improved"))
    with _partition_edges_by_source(links) as outgoing:
        while frontier_size:
            candidates = outgoing.leaving(state.filter("improved")).selectExpr(
                "target AS node",
                "least_cost + cost",
                "fewest_links + 1",
                "false AS is_known",
            )
            state = (
                state.selectExpr("node", *metrics, "true AS is_known")
                .union(candidates)
                .groupBy("node")
                .agg(*agg_exprs)
            )
            state, frontier_size = _checkpoint_and_aggregate(
                state, count_if("improved")
            )
    return state.drop("improved")


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another, ignoring edge direction.

    ``component`` is an arbitrary member of the node's component. Uses randomised contraction (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020): every node merges into the member
    of its neighbourhood with the smallest hash, until no edges remain. The graph shrinks geometrically, so
    even a long chain takes a logarithmic number of iterations.
    """
    links, link_count = _build_simple_graph(links)
    contractions: list[tuple[DataFrame, int]] = []
    while link_count:
        node_mapping = materialize(_find_min_neighbours(links, seed=len(contractions)))
        contractions.append((node_mapping, 2 * link_count))
        hot_keys = HotKeys.find(
            links.selectExpr("explode(array(source, target)) AS node"),
            "node",
            2 * link_count,
        )
        links = links.withColumn("link", F.hash("source", "target"))
        for endpoint in ("source", "target"):
            joined = salted_join(
                links,
                node_mapping.withColumnRenamed("node", endpoint),
                endpoint,
                hot_keys,
                spread_by="link",
            )
            links = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        links, link_count = _build_simple_graph(links)

    if not contractions:
        return links.selectExpr("source AS node", "target AS component")
    components, _ = contractions.pop()
    for node_mapping, max_row_count in reversed(contractions):
        hot_keys = HotKeys.find(node_mapping, "component", max_row_count)
        final_labels = components.selectExpr("node AS component", "component AS final")
        resolved = salted_join(
            node_mapping,
            final_labels,
            "component",
            hot_keys,
            spread_by="node",
            how="left",
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return materialize(components) if contractions else components


def _build_simple_graph(links: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct undirected edges, excluding self-loops, and return them with their count."""
    undirected = links.filter("source != target").select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    observation = Observation()
    distinct_links = materialize(
        undirected.distinct().observe(observation, count("*").alias("links"))
    )
    return distinct_links, observation.get["links"]


def _find_min_neighbours(links: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_column: str) -> Column:
        return struct(
            xxhash64(lit(str(seed)), node_column).alias("hash"),
            col(node_column).alias("node"),
        )

    endpoints = links.select(
        explode(array("source", "target")).alias("node"),
        least(build_sort_key("source"), build_sort_key("target")).alias("ticket"),
    )
    return endpoints.groupBy("node").agg(F.min("ticket")["node"].alias("component"))
