"""Connected components of verified links from candidate buckets, without enumerating the pairs in each bucket.

A bucket may hold a third of the corpus, so its pairs cannot be materialised as rows. However, items that are already
connected need no comparison, and most of a large bucket is usually connected after very little work:

1. Compare every member with one *pivot* of its bucket. This resolves all buckets of size two and connects most of a
   group of near-duplicates in linear time. Repeat with new pivots for as long as this keeps reducing the number of
   unresolved members in large buckets.
2. In buckets that still span several components, compare the members outside the largest component with the rest.
   Items are grouped into blocks of bounded size, and each pair of blocks is compared once regardless of how many
   buckets they share. Each task emits only a spanning forest of the links it finds.

The resulting components are identical to those from comparing every candidate pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from freightloom.llm.batches import list_offsets, map_chunks, numbers
from freightloom.llm.components import label_components, local_connected_components
from freightloom.llm.similarity import Similarity
from freightloom.llm.tables import (
    MaterializedTable,
    find_hot_keys,
    store,
    with_group_totals,
)
from freightloom.operators.joins import (
    prefilter_by_batch_keys,
    salted_join,
    skew_join_many_to_many,
)

BLOCK_ITEMS = 512
BLOCK_BYTES = 1 << 20
# Run another pivot round only if the last one left at most this fraction of the large buckets' unresolved members.
_MIN_PROGRESS_RATIO = 0.5


def linked_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each linked ``item`` with its ``component``, identified by the smallest item in that component.

    ``members`` has one row per ``bucket`` and ``item``, with a ``probes`` flag. Two members of a bucket are a candidate
    pair if either probes it. ``texts`` is a materialised table of ``item`` and ``text``.
    """
    labels = members.sparkSession.range(0).selectExpr(
        "id AS item", "id AS component", "id AS component_size"
    )
    labelled = _init_singleton_components(members)
    is_unmerged = expr(
        f"CAST(size > {BLOCK_ITEMS} AND component != largest.component AS INT)"
    )
    prev_unmerged_count = 0
    for iteration in count():
        unresolved = store(
            _unresolved_buckets(store(labelled), seed=iteration), summing=is_unmerged
        )
        if not unresolved.count:
            break
        use_pivots = (
            not iteration
            or BLOCK_ITEMS
            < unresolved.total
            <= _MIN_PROGRESS_RATIO * prev_unmerged_count
        )
        docs = prefilter_by_batch_keys(
            texts, unresolved.rows.select("item").distinct(), ["item"], unresolved.count
        )
        pairs = (
            _pivot_candidates(unresolved.rows, docs)
            if use_pivots
            else _block_candidates(unresolved.rows, docs)
        )
        links = map_chunks(
            pairs,
            partial(_verify_links, similarity=similarity),
            "source long, target long",
        )
        labels = label_components(
            links.union(labels.filter("item != component").select("component", "item"))
        ).rows
        if not use_pivots:
            break
        # Drop the pivots, which have now been compared with their whole buckets.
        remaining = unresolved.rows.filter("size > 2 AND item != pivot.item").select(
            "bucket", "item", "probes"
        )
        labelled = remaining.join(labels, "item", "left").withColumns(
            {
                "component": coalesce("component", "item"),
                "component_size": coalesce("component_size", lit(1)),
            }
        )
        prev_unmerged_count = unresolved.total
    return labels.select("item", "component")


def link_counts(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each linked ``item`` with ``n_links``, the sum of ``copies`` in ``texts`` over its similar items.

    Unlike connected components, this requires comparing every candidate pair. Comparisons run block by block and
    tasks emit only counts, but the runtime is quadratic in the number of distinct texts in a group.
    """
    candidates = store(
        _unresolved_buckets(store(_init_singleton_components(members)), seed=0)
    ).rows
    block_pairs = _block_candidates(candidates, texts)
    counts = map_chunks(
        block_pairs,
        partial(_count_links, similarity=similarity),
        "item long, n_links long",
    )
    return counts.groupBy("item").agg(F.sum("n_links").alias("n_links"))


def _init_singleton_components(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "bucket", "item", "probes", "item AS component", "1L AS component_size"
    )


def _unresolved_buckets(members: MaterializedTable, seed: int) -> DataFrame:
    """Return the members of probed buckets that span more than one component.

    The pivot is the member with the minimum hash, so buckets with nearly the same members usually share a pivot.
    """
    members_with_stats = with_group_totals(
        members,
        "bucket",
        size=F.count("*"),
        is_probed=F.max("probes"),
        pivot=F.min(
            struct(xxhash64(lit(seed), "item").alias("ticket"), "item", "component")
        ),
        smallest=F.min(struct("component_size", "component")),
        largest=F.max(struct("component_size", "component")),
    )
    return members_with_stats.filter("is_probed AND smallest != largest").drop(
        "is_probed", "smallest"
    )


def _meetings(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each pair's ``guest`` and ``host`` ids with their text groups. Only guest texts are shuffled per pair.

    Hot keys (pivots or blocks that appear in very many pairs) are salted to spread their comparisons across tasks.
    """
    stored_pairs = store(pairs)
    joined = stored_pairs.rows
    for side, other in (("guest", "host"), ("host", "guest")):
        joined = salted_join(
            joined,
            groups.toDF(side, f"{side}s"),
            side,
            find_hot_keys(stored_pairs, side),
            spread_by=other,
        )
    return joined.select("guests", "hosts")


def _pivot_candidates(members: DataFrame, texts: DataFrame) -> DataFrame:
    pairs = (
        members.filter("component != pivot.component")
        .selectExpr("item AS guest", "pivot.item AS host")
        .distinct()
    )
    return _meetings(pairs, texts.select("item", array(struct("item", "text"))))


def _block_candidates(members: DataFrame, texts: DataFrame) -> DataFrame:
    # A large component gets dedicated blocks, which are not compared with each other. Other items are grouped by pivot.
    is_large = col("component_size") >= BLOCK_ITEMS
    blocking_key = xxhash64(
        is_large, when(is_large, col("component")).otherwise(F.min("pivot.ticket"))
    )
    items = members.groupBy("item", "component", "component_size").agg(
        blocking_key.alias("family")
    )
    items = store(items.select("item", "family").join(texts, "item"))

    item_bytes = greatest(octet_length("text"), lit(BLOCK_BYTES // BLOCK_ITEMS))
    n_blocks = ceil(col("load") / BLOCK_BYTES)
    block_id = xxhash64("family", pmod(xxhash64("item"), n_blocks))
    block = struct(ceil(col("load") / n_blocks).alias("load"), block_id.alias("id"))
    items_with_totals = with_group_totals(items, "family", load=F.sum(item_bytes))
    item_blocks = store(
        items_with_totals.select(*texts.columns, block.alias("block"))
    ).rows

    has_unmerged = expr("max(component != largest.component) AS has_stray")
    bucket_blocks = members.join(item_blocks.select("item", "block"), "item").groupBy(
        "bucket", "block"
    )
    bucket_blocks = store(
        bucket_blocks.agg(F.max("probes").alias("probes"), has_unmerged)
    ).rows
    unmerged = bucket_blocks.filter("has_stray").selectExpr(
        "bucket", "block AS stray_block", "probes AS stray_probes"
    )
    pairs = skew_join_many_to_many(
        bucket_blocks, unmerged, ["bucket"], spread_by="block"
    ).filter("probes OR stray_probes")
    pairs = pairs.selectExpr(
        "least(block, stray_block).id AS guest",
        "greatest(block, stray_block).id AS host",
    )
    return _meetings(
        pairs.distinct(),
        item_blocks.groupBy("block.id").agg(collect_list(struct(*texts.columns))),
    )


def _find_similar_pairs(
    meetings: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's distinct similar pairs, as indices into the flattened ``guests`` and ``hosts`` columns."""

    def iter_groups(side: str):
        members = meetings[side].flatten()
        items = numbers(members.field("item"))
        sets = similarity.sets(members.field("text"))
        bounds = pairwise(list_offsets(meetings[side]).tolist())
        return (
            (start, items[start:stop], sets.slice(start, stop))
            for start, stop in bounds
        )

    for (left_start, left, left_sets), (right_start, right, right_sets) in zip(
        iter_groups("guests"), iter_groups("hosts")
    ):
        left_rows, right_rows = similarity.similar_rows(left_sets, right_sets)
        if left[0] in right:
            ascending = left[left_rows] < right[right_rows]
            left_rows = left_rows[ascending]
            right_rows = right_rows[ascending]
        yield left_start + left_rows, right_start + right_rows


def _flatten_pair_field(meetings: pa.RecordBatch, field: str) -> list[np.ndarray]:
    return [
        numbers(meetings[side].flatten().field(field)) for side in ("guests", "hosts")
    ]


def _verify_links(meetings: pa.RecordBatch, similarity: Similarity) -> dict:
    left_items, right_items = _flatten_pair_field(meetings, "item")
    links = []
    for left_indices, right_indices in _find_similar_pairs(meetings, similarity):
        endpoints = left_items[left_indices], right_items[right_indices]
        links.append(
            local_connected_components(*endpoints)
            if len(left_indices) > BLOCK_ITEMS
            else endpoints
        )
    items, roots = local_connected_components(*map(np.concatenate, zip(*links)))
    return {"source": roots[items != roots], "target": items[items != roots]}


def _count_links(meetings: pa.RecordBatch, similarity: Similarity) -> dict:
    left_copies, right_copies = _flatten_pair_field(meetings, "copies")
    left_counts = np.zeros_like(left_copies)
    right_counts = np.zeros_like(right_copies)
    for left_indices, right_indices in _find_similar_pairs(meetings, similarity):
        np.add.at(left_counts, left_indices, right_copies[right_indices])
        np.add.at(right_counts, right_indices, left_copies[left_indices])
    items = np.concatenate(_flatten_pair_field(meetings, "item"))
    counts = np.concatenate([left_counts, right_counts])
    return {"item": items[counts > 0], "n_links": counts[counts > 0]}
