"""Connected components over edges between long ids, each labelled with its smallest node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from freightloom.llm.tables import MaterializedTable, store, with_group_totals
from freightloom.operators.graph import connected_components

# A single task handles this many edges in a fraction of a second, using tens of megabytes.
ONE_TASK_LINKS = 500_000


def local_connected_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]


def label_components(edges_df: DataFrame) -> MaterializedTable:
    """Return ``component`` and ``component_size`` for each ``item`` that is an edge's ``source`` or ``target``.

    The input must not contain self-loops. Edges are counted first: small graphs are processed in a single task,
    and larger ones are contracted iteratively across the cluster.
    """
    edges = store(edges_df)
    if edges.count <= ONE_TASK_LINKS:
        schema = "item long, component long, component_size long"
        return store(
            edges.rows.coalesce(1).mapInArrow(_label_components_locally, schema)
        )
    groups = store(connected_components(edges.rows).toDF("item", "group"))
    return store(
        with_group_totals(
            groups, "group", component=F.min("item"), component_size=count("*")
        ).drop("group")
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        items, components = local_connected_components(
            edges["source"].to_numpy(), edges["target"].to_numpy()
        )
        _, component_idx, sizes = np.unique(
            components, return_inverse=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "item": items,
                "component": components,
                "component_size": sizes[component_idx],
            }
        )
