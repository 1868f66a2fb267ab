"""Exact Jaccard similarity self-join on word shingles, based on partitioning the shingle space.

Implements Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins", 2015.
Similar sets differ in at most ``h`` shingles, where ``h`` depends on their sizes. Shingles are hash-partitioned into
segments, and each set allocates a probe budget of 0, 1 or 2 to each segment, ``h + 1`` in total. By the pigeonhole
principle, a similar set must differ in some segment by less than that segment's budget: the two subsets are either
equal or differ by one deleted shingle. Subsets and their one-deletion neighbours are therefore indexed, and each set
allocates its budget to the shortest posting lists, which avoids probing boilerplate.

Neighbours cost one posting per shingle, so they are indexed only for candidate documents. A first pass over the
subsets alone prunes every document with more than ``h`` subsets that no other document shares.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    octet_length,
    sha2,
    struct,
    unhex,
)

from freightloom.llm.batches import list_offsets, map_chunks, numbers, with_text_columns
from freightloom.llm.collisions import find_collisions, build_postings
from freightloom.llm.corpus import (
    TYPICAL_WORD_BYTES,
    estimate_word_count,
    ensure_unique_ids,
    select_texts,
    exclude_documents,
)
from freightloom.llm.linking import link_counts, linked_components
from freightloom.llm.ragged import Ragged, mix64
from freightloom.llm.similarity import Similarity
from freightloom.llm.tables import (
    find_hot_keys,
    select_join_keys,
    store,
    with_group_totals,
)
from freightloom.operators.joins import salted_join
from freightloom.sources.scratch import short_lived

# Extra segments beyond the required minimum let each set choose which ones to probe.
_SPARE_SEGMENT_PERCENT, _SPARE_SEGMENTS = 15, 4
_MAX_SET_SIZE = 1 << 31


def similarity_classes(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    Two documents are linked if their similarity is at or above the threshold, with no false negatives. ``count_links``
    adds each document's exact ``n_links``, at a cost quadratic in the number of distinct texts per group.

    Null text or text without words has no shingles and forms a singleton component. Null and duplicate ids are
    resolved by ``ensure_unique_ids``, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(ensure_unique_ids(docs))

    def count_shingles(batch: pa.Array) -> dict:
        return {"n_shingles": similarity.sets(batch).sizes}

    shingle_counts = with_text_columns(texts, count_shingles, n_shingles="long").drop(
        "text"
    )
    with short_lived(
        docs.sparkSession, lambda: _linked_documents(texts, similarity, count_links)
    ) as linked:
        clusters = shingle_counts.join(store(linked).rows, "doc_id", "left")
    clusters = clusters.withColumn("component_id", coalesce("component_id", "doc_id"))
    return clusters.fillna({"n_links": 0}) if count_links else clusters


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each ``similarity_classes`` cluster, with its original columns."""
    docs = ensure_unique_ids(docs)
    with short_lived(
        docs.sparkSession, lambda: _linked_documents(select_texts(docs), similarity)
    ) as linked:
        return exclude_documents(
            docs, store(linked.filter("doc_id != component_id").select("doc_id"))
        )


def _linked_documents(
    texts: DataFrame, similarity: Similarity, count_links: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``component_id`` and optionally ``n_links`` for a superset of the linked documents."""
    bands = SizeBands(similarity)
    subsets = find_collisions(
        texts,
        partial(_subset_postings, bands=bands),
        bands.subsets_in(estimate_word_count(texts)),
    )
    qualifying_counts = (
        subsets.groupBy("owner", "tag").count().filter("count >= shiftright(tag, 1)")
    )
    candidate_ids = store(qualifying_counts.selectExpr("owner AS doc_id"))
    candidates = texts.join(
        select_join_keys(candidate_ids, "doc_id"), "doc_id", "left_semi"
    )

    # Collapse exact duplicates into one item, identified by their smallest doc_id.
    hashed = store(candidates.withColumn("digest", unhex(sha2("text", 256))))
    grouped = with_group_totals(
        hashed, "digest", item=F.min("doc_id"), copies=count("*")
    ).drop("digest")
    membership = store(
        grouped.withColumn("text", expr("if(doc_id = item, text, NULL)")),
        octet_length("text"),
    )
    canonical_docs = membership.rows.filter("doc_id = item")
    items = canonical_docs.select("item", "text")
    n_words = membership.total // TYPICAL_WORD_BYTES

    matches = find_collisions(
        items,
        partial(_index_postings, bands=bands),
        bands.subsets_in(n_words) + 2 * n_words,
    )
    collision_list = collect_list(
        struct("tag", "bucket", "holders", "neighbours")
    ).alias("lists")
    item_collisions = matches.repartition("owner").groupBy("owner").agg(collision_list)
    members = map_chunks(
        item_collisions,
        partial(_choose_probes, bands=bands),
        "bucket long, item long, probes boolean",
    )

    join_on_item = partial(
        salted_join,
        key="item",
        hot=find_hot_keys(membership, "item"),
        spread_by="doc_id",
        how="left",
    )
    linked = join_on_item(
        membership.rows, linked_components(members, items, similarity)
    )
    columns = ["doc_id", "coalesce(component, item) AS component_id"]
    if count_links:
        counts = store(
            link_counts(
                members, canonical_docs.select("item", "text", "copies"), similarity
            )
        )
        linked = join_on_item(linked, counts.rows)
        columns.append("coalesce(n_links, 0) + copies - 1 AS n_links")
    return linked.selectExpr(*columns)


class SizeBands:
    """Ranges of set sizes, each with its own number of segments.

    Bands are wide enough that similar sets fall in the same or adjacent bands. Every set is partitioned for its
    own band and the one below, and each pair is matched in the band of its smaller set.
    """

    def __init__(self, similarity: Similarity):
        self.similarity = similarity
        self._percent = similarity.percent
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // min(self._percent, 90))
        self.largest = np.array(upper_bounds)
        max_differences = self.differences(
            self.largest, self.largest_partner(self.largest)
        )
        self.segments = (
            max_differences
            + max_differences * _SPARE_SEGMENT_PERCENT // 100
            + _SPARE_SEGMENTS
        )

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.largest, sizes)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * 100 // self._percent

    def differences(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets."""
        return (sizes + other_sizes) * (100 - self._percent) // (100 + self._percent)

    def subsets_in(self, n_shingles: int) -> int:
        """Estimate the number of subsets in a corpus."""
        return int(2 * n_shingles * self.segments[-1].item() / self.largest[-1].item())


class _Partition(NamedTuple):
    """A batch's eligible sets, split into segments either all for their own band or all for the band below."""

    is_below: int
    owners: np.ndarray
    bands: np.ndarray
    sets: Ragged
    subsets: Ragged
    """Hash per set and segment: the sum of its shingle hashes and a seed for the band and segment."""
    places: np.ndarray
    """The subset index of each shingle."""


def _partition_sets(
    owners: np.ndarray, texts: pa.Array, bands: SizeBands
) -> Iterator[_Partition]:
    all_sets = bands.similarity.sets(texts)
    for is_below in (0, 1):
        band = np.maximum(bands.of(all_sets.sizes) - is_below, 0)
        is_eligible = (band > 0) & (
            all_sets.sizes <= bands.largest_partner(bands.largest[band])
        )
        band = band[is_eligible]
        sets = all_sets.take(is_eligible)
        segments = Ragged.ranges(band << 40, bands.segments[band])
        segment = (sets.values >> np.uint64(33)).view(np.int64) * sets.spread(
            segments.sizes
        ) >> 31
        hashes = mix64(segments.values)
        subset_idx = sets.spread(segments.starts) + segment
        np.add.at(hashes, subset_idx, sets.values)
        yield _Partition(
            is_below,
            owners[is_eligible],
            band,
            sets,
            Ragged(hashes, segments.offsets),
            subset_idx,
        )


def _subset_postings(docs: pa.RecordBatch, bands: SizeBands) -> Iterator[np.ndarray]:
    """Yield postings for non-empty subsets, tagged with how many must be shared for the set to match in the band."""
    for part in _partition_sets(numbers(docs["doc_id"]), docs["text"], bands):
        sizes, subsets = part.sets.sizes, part.subsets
        non_empty = np.bincount(part.places, minlength=len(subsets.values)) > 0
        max_match_sizes = (
            bands.largest[part.bands] if part.is_below else bands.largest_partner(sizes)
        )
        min_shared = subsets.sums(non_empty) - bands.differences(sizes, max_match_sizes)
        tags = np.maximum(min_shared, 1) * 2 + part.is_below
        yield build_postings(
            subsets.values[non_empty],
            subsets.spread(part.owners)[non_empty],
            subsets.spread(tags)[non_empty],
        )
        # Two sparse sets can be similar while matching only on empty segments, so give them a common key per band.
        is_sparse = min_shared < 1
        yield build_postings(
            mix64(-part.bands[is_sparse]), part.owners[is_sparse], tags[is_sparse]
        )


def _index_postings(items: pa.RecordBatch, bands: SizeBands) -> Iterator[np.ndarray]:
    """Yield postings for every subset and its one-deletion neighbours, tagged with set size, band and segment."""
    for part in _partition_sets(numbers(items["item"]), items["text"], bands):
        sets, subsets = part.sets, part.subsets
        tags = (
            subsets.spread((sets.sizes * 2 + part.is_below) << 31) + subsets.positions
        )
        yield build_postings(subsets.values, subsets.spread(part.owners), tags)
        yield build_postings(
            subsets.values[part.places] - sets.values,
            sets.spread(part.owners),
            ~tags[part.places],
        )


def allocate_probe_budget(
    exact_costs: np.ndarray,
    neighbour_costs: np.ndarray,
    segments: Ragged,
    budgets: np.ndarray,
) -> np.ndarray:
    """Allocate each set's budget to its cheapest probes and return the probe count (0, 1 or 2) per segment.

    A segment's first probe looks up equal subsets, and its second looks up subsets that differ by one shingle.
    """
    costs = np.concatenate([exact_costs, np.maximum(exact_costs, neighbour_costs)])
    cost_order = Ragged(
        np.lexsort((costs, np.tile(segments.rows, 2))), 2 * segments.offsets
    )
    selected = cost_order.values[cost_order.positions < cost_order.spread(budgets)]
    return np.bincount(selected % len(exact_costs), minlength=len(exact_costs))


def _choose_probes(items: pa.RecordBatch, bands: SizeBands) -> dict:
    """Convert each item's collisions into bucket memberships. A set probes for matches of equal or smaller size."""
    collisions = items["lists"].flatten()
    tag, bucket, holders, neighbours = (
        numbers(column) for column in collisions.flatten()
    )
    row = Ragged(tag, list_offsets(items["lists"])).rows
    is_subset = tag >= 0
    size_and_flag, segment = np.divmod(np.where(is_subset, tag, ~tag), 1 << 31)

    _, first_idx, partition_idx = np.unique(
        2 * row + size_and_flag % 2, return_index=True, return_inverse=True
    )
    sizes, is_below = np.divmod(size_and_flag[first_idx], 2)
    band = bands.of(sizes) - is_below
    segments = Ragged.ranges(np.zeros_like(band), bands.segments[band])
    subset_idx = segments.starts[partition_idx] + segment
    n_subsets = len(segments.values)
    exact_costs = np.bincount(subset_idx, is_subset * (holders - 1), n_subsets)
    neighbour_costs = np.bincount(
        subset_idx, np.where(is_subset, neighbours, holders), n_subsets
    )
    budgets = bands.differences(sizes, np.minimum(sizes, bands.largest[band])) + 1
    n_probes = allocate_probe_budget(exact_costs, neighbour_costs, segments, budgets)[
        subset_idx
    ]

    # A key's holders and neighbours go in separate buckets. A posting's second probe targets the opposite bucket.
    own_bucket = np.where(is_subset, bucket, ~bucket)
    probes_opposite = (n_probes == 2) & (neighbours > 0)
    members = pa.table(
        {
            "bucket": np.concatenate([own_bucket, ~own_bucket[probes_opposite]]),
            "item": numbers(items["owner"])[
                np.concatenate([row, row[probes_opposite]])
            ],
            "probes": np.concatenate(
                [is_subset & (n_probes > 0), probes_opposite[probes_opposite]]
            ),
        }
    )
    distinct = members.group_by(["bucket", "item"], use_threads=False).aggregate(
        [("probes", "any")]
    )
    return {
        name.removesuffix("_any"): distinct[name].combine_chunks()
        for name in ("bucket", "item", "probes_any")
    }
