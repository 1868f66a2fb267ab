"""Find keys shared by multiple documents when there are about as many keys as words.

A *posting* associates a 64-bit key with an owner and a caller-defined tag. Nearly all keys have one owner, so one
Spark row per posting would spend most of the job on rows that match nothing. Instead, postings are shuffled as
packed arrays, one per shard of the key space, and only colliding postings are expanded into rows.

Keys can be heavily skewed: one may be shared by a third of the corpus. Once a task has seen ``HOT_KEY_THRESHOLD``
owners of a key, any further owners are known to collide, so they bypass the key's shard and are distributed evenly
across overflow shards. This bounds the size of every group.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightloom.llm.batches import split_batches, prepare_workers
from freightloom.llm.ragged import (
    Ragged,
    run_start_mask,
    mix64,
    frequent_values,
    find_indices,
)
from freightloom.session import shuffle_partitions

HOT_KEY_THRESHOLD = 32
POSTINGS_IN_MEMORY = 500_000
_SHARDS_PER_PARTITION = 4
_KEY, _OWNER, _TAG = range(3)
_POSTING_BYTES = 3 * 8


def build_postings(
    keys: np.ndarray, owners: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Build an array with one column per posting.

    A negative tag marks a *neighbour* of the key, which only collides with *holders* (non-negative tags).
    """
    return np.stack([keys.view(np.int64), owners, tags])


def find_collisions(
    df: DataFrame,
    postings_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    estimated_postings: int,
) -> DataFrame:
    """Return the postings of ``df`` whose key has a holder and at least one other posting, even from the same owner.

    ``estimated_postings`` is only used to size the shards. The output columns are:

    - ``owner`` and ``tag``: unchanged from the posting.
    - ``bucket``: the same for all postings of a key. Non-hot keys with the same owners share a bucket, so two
      copies of a long text are matched in one bucket rather than thousands.
    - ``holders`` and ``neighbours``: the key's number of owners of each kind, exact below ``HOT_KEY_THRESHOLD``.
      A posting that bypassed the key's shard reports ``HOT_KEY_THRESHOLD`` for both.
    - ``is_first``: whether the owner is the key's smallest holder.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    n_shards = max(
        _SHARDS_PER_PARTITION * shuffle_partitions(spark),
        estimated_postings // POSTINGS_IN_MEMORY,
    )

    def shard_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_tables(
            postings
            for chunk in split_batches(batches)
            for postings in postings_fn(chunk)
        ):
            shard = table[_KEY] % n_shards
            overflow = _overflow_indices(table)
            shard[overflow] = (
                n_shards + (table[_KEY, overflow] ^ table[_OWNER, overflow]) % n_shards
            )
            order = np.argsort(
                shard.astype(np.min_scalar_type(2 * n_shards)), kind="stable"
            )
            blocks = Ragged.split_at(order, run_start_mask(shard[order]))
            packed = _pack(table.take(order, axis=1), blocks.sizes)
            yield pa.record_batch(
                {"shard": shard[order[blocks.starts]], "packed": packed}
            )

    def match_postings(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tables = _coalesce_tables(_unpack(batch["packed"]) for batch in batches)
        return (
            map(_hot_key_batch, tables)
            if key[0].as_py() >= n_shards
            else _match_shard(tables)
        )

    sharded_df = df.mapInArrow(shard_postings, "shard long, packed binary")
    schema = "owner long, tag long, bucket long, holders int, neighbours int, is_first boolean"
    return sharded_df.groupBy("shard").applyInArrow(match_postings, schema)


def _coalesce_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small tables into non-empty tables of about ``POSTINGS_IN_MEMORY`` postings."""
    buffer, size = [], 0
    for table in tables:
        buffer.append(table)
        size += table.shape[1]
        if size >= POSTINGS_IN_MEMORY:
            combined, buffer, size = np.hstack(buffer), [], 0
            yield combined
    if size:
        yield np.hstack(buffer)


def _packed_byte_positions(sizes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each byte of each field, yield every posting's offset in the packed buffer, given the block ``sizes``.

    Each block stores all first bytes, then all second bytes and so on, so shuffle compression removes unused bytes.
    All blocks are laid out at once because they get smaller and more numerous as the corpus grows.
    """
    first_byte_offsets = Ragged.ranges(
        _POSTING_BYTES * (np.cumsum(sizes) - sizes), sizes
    )
    offsets = first_byte_offsets.values
    strides = first_byte_offsets.spread(sizes)
    for field, byte in np.ndindex(3, 8):
        yield field, byte, offsets
        offsets += strides


def _pack(table: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    field_bytes = np.ascontiguousarray(table, "<i8").view(np.uint8).reshape(3, -1, 8)
    packed = np.empty(field_bytes.size, np.uint8)
    for field, byte, offsets in _packed_byte_positions(sizes):
        packed[offsets] = field_bytes[field, :, byte]
    return Ragged.of_sizes(packed, _POSTING_BYTES * sizes).to_binary()


def _unpack(packed: pa.BinaryArray) -> np.ndarray:
    blocks = Ragged.of_texts(packed)
    field_bytes = np.empty((3, len(blocks.values) // _POSTING_BYTES, 8), np.uint8)
    for field, byte, offsets in _packed_byte_positions(blocks.sizes // _POSTING_BYTES):
        field_bytes[field, :, byte] = blocks.values.take(offsets)
    return field_bytes.view("<i8")[:, :, 0]


def _group_posting_lists(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return posting indices for ``keys``, sorted by key, kind and owner, with masks for each new list and owner."""
    indices = find_indices(keys, table[_KEY])
    key, owner, tag = table.take(indices, axis=1)
    order = np.lexsort((owner, tag < 0, key))
    is_new_list = run_start_mask(key[order]) | run_start_mask(tag[order] < 0)
    return indices[order], is_new_list, is_new_list | run_start_mask(owner[order])


def _overflow_indices(table: np.ndarray) -> np.ndarray:
    """Return the indices of postings beyond their key's ``HOT_KEY_THRESHOLD`` smallest owners of each kind."""
    indices, is_new_list, is_new_owner = _group_posting_lists(
        table, frequent_values(table[_KEY], HOT_KEY_THRESHOLD)
    )
    ranks = Ragged.split_at(np.cumsum(is_new_owner), is_new_list)
    return indices[
        ranks.values - ranks.spread(ranks.values[ranks.starts]) >= HOT_KEY_THRESHOLD
    ]


def _match_shard(tables: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    buffer = next(tables)
    for table in tables:
        buffer = np.hstack([buffer, table])
        overflow = _overflow_indices(buffer)
        yield _hot_key_batch(buffer[:, overflow])
        buffer = np.delete(buffer, overflow, axis=1)

    dup_keys = frequent_values(buffer[_KEY], 1)
    indices, _, is_new_owner = _group_posting_lists(
        buffer, dup_keys[find_indices(buffer[_KEY, buffer[_TAG] >= 0], dup_keys)]
    )
    key, owner, tag = buffer.take(indices, axis=1)
    by_key = Ragged.split_at(key, run_start_mask(key))
    holders, neighbours = (
        by_key.spread(by_key.sums(is_new_owner & mask)) for mask in (tag >= 0, tag < 0)
    )
    owner_set_hash = by_key.spread(
        by_key.sums(mix64(mix64(owner) + (tag < 0)) * is_new_owner)
    ).view(np.int64)
    bucket = np.where(
        np.maximum(holders, neighbours) >= HOT_KEY_THRESHOLD, key, owner_set_hash
    )
    is_first = owner == by_key.spread(owner[by_key.starts])
    yield _to_record_batch(owner, tag, bucket, holders, neighbours, is_first)


def _hot_key_batch(table: np.ndarray) -> pa.RecordBatch:
    key, owner, tag = table
    capped_counts = np.full(len(key), HOT_KEY_THRESHOLD)
    return _to_record_batch(
        owner, tag, key, capped_counts, capped_counts, np.zeros(len(key), bool)
    )


def _to_record_batch(*columns: np.ndarray) -> pa.RecordBatch:
    owner, tag, bucket, *counts, is_first = columns
    holders, neighbours = (
        np.minimum(count, HOT_KEY_THRESHOLD).astype(np.int32) for count in counts
    )
    names = ["owner", "tag", "bucket", "holders", "neighbours", "is_first"]
    return pa.record_batch([owner, tag, bucket, holders, neighbours, is_first], names)
