"""Distributed suffix array construction and repeated substring detection over symbol sequences.

The input has one row per symbol: ``doc_id``, ``place`` (position in the document), and ``symbol`` (a long). A gap in
positions ends a sequence, so no suffix spans it. Every step is a sort, a join or a per-document window, and is
materialized to shared storage before the next one starts.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, islice
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from freightloom.llm.batches import numbers
from freightloom.llm.tables import MaterializedTable, store
from freightloom.operators.joins import prefilter_by_batch_keys
from freightloom.operators.skew import HotKeys
from freightloom.operators.sliced_window import (
    OrderedWindow,
    apply_ordered_window,
    row_number,
    lag_struct,
)
from freightloom.session import shuffle_partitions

SLICE_ROWS = 200_000
_ROWS_PER_BATCH = 50_000
_END_SENTINEL = -(1 << 63)


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Return each suffix's ``doc_id``, ``place``, ``length`` and ``ranks``, an array that sorts in suffix order.

    ``ranks[k]`` is the rank of the first ``2**k`` symbols; the array ends once ``2**k`` exceeds the suffix length.
    Uses prefix doubling (Manber and Myers, 1990): each prefix is ranked by sorting on the ranks of its two halves.
    Fully ranked sequences are excluded from later iterations, so one long document does not force reprocessing them.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    sequence_window = Window.partitionBy("doc_id", "sequence")
    state = symbols.withColumn(
        "sequence", col("place") - F.row_number().over(doc_window)
    ).select(
        "doc_id",
        "place",
        (F.max("place").over(sequence_window) - col("place") + 1).alias("length"),
        count("*").over(sequence_window).alias("sequence_length"),
        array("symbol").alias("ranks"),
        col("symbol").alias("head"),
    )

    pair_cols = ["head", "tail"]
    width = 1
    completed = []
    while True:
        tail = when(
            col("length") > width, lead("head", width).over(doc_window)
        ).otherwise(lit(_END_SENTINEL))
        # A shorter suffix needs another rank only as the second half of a longer one in the next iteration.
        is_active = (col("length") >= width) | (col("sequence_length") > 2 * width)
        paired = store(state.withColumn("tail", tail), summing=is_active.cast("int"))
        completed.append(
            paired.rows.filter(~is_active).select("doc_id", "place", "length", "ranks")
        )
        if not paired.total:
            return reduce(DataFrame.union, completed)
        active = paired.rows.filter(is_active)
        # The generated ids increase in sort order, and ranks need not be consecutive.
        sorted_pairs = active.select(pair_cols).distinct().orderBy(pair_cols)
        rank_lookup = store(
            sorted_pairs.withColumn("rank", monotonically_increasing_id())
        ).rows
        ranks = when(
            col("length") >= width, array_append("ranks", col("rank"))
        ).otherwise(col("ranks"))
        ranked = _look_up_ranks(
            active,
            rank_lookup,
            pair_cols,
            HotKeys.find(active, pair_cols, paired.total),
        )
        state = ranked.withColumns({"ranks": ranks, "head": col("rank")}).drop(
            "tail", "rank"
        )
        width = 2 * width


def _look_up_ranks(
    suffixes: DataFrame, rank_lookup: DataFrame, join_keys: list[str], hot: HotKeys
) -> DataFrame:
    """Join each suffix to its rank. Ranks for the few hot keys are broadcast to avoid shuffling their suffixes."""
    if not hot.hashes:
        return suffixes.join(rank_lookup, join_keys)
    is_hot = hot.holds(join_keys)
    hot_suffixes = suffixes.filter(is_hot).join(
        broadcast(rank_lookup.filter(is_hot)), join_keys
    )
    return (
        suffixes.filter(~is_hot).join(rank_lookup, join_keys).unionByName(hot_suffixes)
    )


def suffix_array(suffixes: DataFrame) -> DataFrame:
    """Return each distinct suffix's ``slot`` (1-based sort position), the ``doc_id`` and ``place`` of its first
    occurrence, and ``shared``, the length of its longest common prefix (LCP) with the suffix in the previous slot.
    """
    first_occurrence = F.min(struct("doc_id", "place", "length"))
    distinct = store(
        suffixes.groupBy("ranks")
        .agg(first_occurrence.alias("first"))
        .select("first.*", "ranks")
    )
    fields = distinct.rows.columns

    def with_previous_suffix(df: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.annotate(df, slot=row_number(), other=lag_struct(*fields))

    ordered = apply_ordered_window(
        distinct.rows, [], ["ranks"], with_previous_suffix, distinct.count
    )
    pairs = ordered.select(
        "slot",
        "doc_id",
        "place",
        lit(0).alias("shared"),
        struct(*fields).alias("own"),
        "other",
    )
    completed = []
    while True:
        compared = store(_skip_common_prefix(pairs), summing=col("goes_on").cast("int"))
        completed.append(
            compared.rows.filter("NOT goes_on").select(
                "slot", "doc_id", "place", "shared"
            )
        )
        if not compared.total:
            return reduce(DataFrame.union, completed)
        pairs = _look_up_remainders(compared, suffixes)


def _skip_common_prefix(pairs: DataFrame) -> DataFrame:
    """Advance both suffixes by the largest power of two at which their ranks match. Steps shrink on each iteration."""
    n_equal_ranks = expr(
        "coalesce(size(filter(own.ranks, (rank, k) -> rank = get(other.ranks, k))), 0)"
    )
    step = expr(
        "CASE WHEN own.ranks = other.ranks THEN own.length WHEN agreeing > 0 THEN shiftleft(1, agreeing - 1) ELSE 0 END"
    )
    with_step = pairs.withColumn("agreeing", n_equal_ranks).withColumn("step", step)
    return with_step.selectExpr(
        "slot",
        "doc_id",
        "place",
        "shared + step AS shared",
        "step > 1 AND step < least(own.length, other.length) AS goes_on",
        "transform(array(own, other), at -> named_struct('doc_id', at.doc_id, 'place', at.place + step)) AS remainders",
    )


def _look_up_remainders(compared: MaterializedTable, suffixes: DataFrame) -> DataFrame:
    pair = struct("slot", "doc_id", "place", "shared").alias("pair")
    lookups = compared.rows.filter("goes_on").select(pair, inline("remainders"))
    joined = prefilter_by_batch_keys(
        suffixes, lookups, ["doc_id", "place"], 2 * compared.total
    ).join(lookups, ["doc_id", "place"])
    suffix = struct("doc_id", "place", "length", "ranks")
    remainder_pairs = joined.groupBy("pair").agg(
        F.min(suffix).alias("own"), F.max(suffix).alias("other")
    )
    return remainder_pairs.select("pair.*", "own", "other")


def earlier_matches(symbols: DataFrame) -> DataFrame:
    """Return ``matched`` per ``doc_id`` and ``place``: the length of the longest prefix there that also starts earlier.

    Suffixes that share a prefix form an LCP interval of the suffix array. Intervals are traversed bottom-up: each
    propagates its earliest suffix, and the rest are later occurrences of the prefix. Each task scans a contiguous
    slice of the array and leaves open only the intervals that cross its boundaries, one suffix per nesting level.
    These are rescanned in progressively fewer slices, so the final task receives at most ``SLICE_ROWS`` suffixes
    or a small multiple of the longest sequence's length, regardless of corpus size.
    """
    suffixes = store(rank_suffixes(symbols)).rows
    slices = suffix_array(suffixes).repartitionByRange("slot")
    n_slices = shuffle_partitions(symbols.sparkSession)
    closed_dfs = []
    while n_slices > 1:
        scanned = store(
            _scan_slices(slices, is_whole=False), summing=col("is_open").cast("int")
        )
        closed_dfs.append(scanned.rows.filter("NOT is_open"))
        open_df = scanned.rows.filter("is_open")
        n_slices = min(n_slices // 2, ceil(scanned.total / SLICE_ROWS))
        slices = (
            open_df.repartitionByRange(n_slices, "slot") if n_slices > 1 else open_df
        )
    first_occurrences = reduce(
        DataFrame.union, closed_dfs, _scan_slices(slices.repartition(1), is_whole=True)
    )
    # A suffix missing from the array is an exact duplicate of an earlier one, so its full length matches.
    matches = suffixes.join(first_occurrences, ["doc_id", "place"], "left")
    return matches.select(
        "doc_id", "place", coalesce("shared", "length").alias("matched")
    )


def _scan_slices(slices: DataFrame, is_whole: bool) -> DataFrame:
    schema = "doc_id long, place int, slot long, shared int, is_open boolean"
    return slices.sortWithinPartitions("slot").mapInArrow(
        partial(_close_slice, is_whole=is_whole), schema
    )


class _Suffix(NamedTuple):
    doc_id: int
    place: int
    slot: int
    shared: int
    is_open: bool = True


def _close_intervals(suffixes: Iterable[_Suffix], is_whole: bool) -> Iterator[_Suffix]:
    """Set ``shared`` to a closed suffix's longest earlier match, or an open suffix's LCP with the previous open one."""
    stack: list[_Suffix] = []
    for suffix in chain(suffixes, [None] if is_whole else []):
        lcp = suffix.shared if suffix else 0
        while len(stack) > 1 and stack[-1].shared >= max(stack[-2].shared, lcp):
            right, left = stack.pop(), stack.pop()
            earlier, later = (left, right) if left < right else (right, left)
            yield _Suffix(*later[:3], right.shared, False)
            stack.append(_Suffix(*earlier[:3], left.shared))
        if suffix:
            stack.append(suffix)
    yield from stack


def _close_slice(
    batches: Iterator[pa.RecordBatch], is_whole: bool
) -> Iterator[pa.RecordBatch]:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.bool_())
    columns = (
        [numbers(batch[name]).tolist() for name in _Suffix._fields[:4]]
        for batch in batches
    )
    results = _close_intervals(
        chain.from_iterable(map(_Suffix, *batch) for batch in columns), is_whole
    )
    while rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), types)), list(_Suffix._fields)
        )
