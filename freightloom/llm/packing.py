"""Pack documents into fixed-capacity training sequences using bounded-space online best-fit bin packing.

A document is split only if it is longer than a sequence. The pieces are hash-partitioned into shards (the ``lane``
column), each with about as many tokens as the open bins can hold, and each shard is packed independently. A larger
corpus therefore gives more shards rather than larger ones, and no source or group of duplicates can skew a shard.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from freightloom.llm.batches import map_chunks, numbers
from freightloom.llm.corpus import ensure_unique_ids, select_texts
from freightloom.llm.ragged import Ragged
from freightloom.llm.tables import store
from freightloom.llm.tokenizing import Encoder
from freightloom.llm.vocabulary import TOKEN_ID, broadcast_vocabulary

SEQUENCE_TOKENS = 4096
MAX_OPEN_BINS = 1024
MAX_LANE_PIECES = 100_000


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids``
    (little-endian 32-bit integers). A null or empty text gives one piece containing only ``end_id``. Null and
    duplicate ids are handled by ``ensure_unique_ids``, other columns are dropped, and empty input gives empty output.
    """
    tokenizer = broadcast_vocabulary(docs.sparkSession, tokenizer_path, Encoder)

    def tokenize_and_split(batch: pa.RecordBatch) -> dict:
        tokens = tokenizer.value.loaded.encode(batch["text"])
        tokens_with_eos = np.insert(
            tokens.values.astype(TOKEN_ID), tokens.offsets[1:], end_id
        )
        pieces = Ragged.ranges(
            np.zeros(len(tokens), np.int64), tokens.sizes // capacity + 1
        )
        starts = pieces.values * capacity
        lengths = np.minimum(pieces.spread(tokens.sizes + 1) - starts, capacity)
        return {
            "doc_id": pieces.spread(numbers(batch["doc_id"])),
            "piece": pieces.values.astype(np.int32),
            "start": starts,
            "length": lengths,
            "token_ids": Ragged.of_sizes(tokens_with_eos, lengths).to_binary(),
        }

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_chunks(select_texts(ensure_unique_ids(docs)), tokenize_and_split, schema)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with the checksum ``ids_crc32``, so packing can be planned without shuffling tokens."""
    return pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Add or overwrite each piece's ``sequence_id`` and ``offset``. A sequence's pieces are contiguous from offset 0.

    Within a shard, pieces are packed longest first with ties broken by ``doc_id`` and ``piece``, so the result does
    not depend on the input partitioning. Other columns pass through.
    """
    wrapped = pieces.select("doc_id", "piece", "length", struct("*").alias("row"))
    stored = store(wrapped, summing=col("length"))
    n_shards = max(
        ceil(stored.total / (open_bins * capacity)),
        ceil(stored.count / MAX_LANE_PIECES),
        1,
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins, offsets = np.array(
            list(best_fit(shard["length"].to_numpy().tolist(), capacity, open_bins))
        ).T
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": bins * n_shards + shard["lane"][0].as_py(),
                "offset": offsets,
            }
        )

    schema = stored.rows.selectExpr("row", "0L AS sequence_id", "0L AS offset").schema
    sharded = stored.rows.withColumn(
        "lane", pmod(xxhash64("doc_id", "piece"), lit(n_shards))
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        sharded.groupBy("lane")
        .applyInArrow(pack_shard, schema)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the ``token_ids``, ``doc_ids`` and ``lengths`` of its pieces in order."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


class _OpenBins:
    """Open bins indexed by free space. Bit ``n`` of the bitset is set if any bin has exactly ``n`` tokens free."""

    def __init__(self):
        self._bitset = 0
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self.count = 0

    def put(self, bin_id: int, free_space: int) -> None:
        self._by_space[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self.count += 1

    def take_fullest(self, min_space: int) -> tuple[int, int] | None:
        """Pop the fullest bin with at least ``min_space`` free. Return its id and free space, or None if none fits."""
        candidate_bits = self._bitset >> min_space
        if not candidate_bits:
            return None
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._bitset ^= 1 << free_space
        self.count -= 1
        return bin_id, free_space


def best_fit(
    lengths: Iterable[int], capacity: int, open_bins: int
) -> Iterator[tuple[int, int]]:
    """Yield each item's bin id and offset in order. Close the fullest bin when a new one would exceed ``open_bins``."""
    bins, next_bin_id = _OpenBins(), 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot go into a sequence of {capacity}."
            )
        best_bin = bins.take_fullest(length)
        if best_bin is None:
            if bins.count == open_bins:
                bins.take_fullest(0)
            best_bin = (next_bin_id, capacity)
            next_bin_id = next_bin_id + 1
        bin_id, free_space = best_bin
        yield bin_id, capacity - free_space
        if free_space > length:
            bins.put(bin_id, free_space - length)
