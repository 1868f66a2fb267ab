"""Join strategies for skewed keys and for joining a small batch to a large table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
)

from freightloom.operators.skew import (
    ONE_TASK_ROWS,
    SALT_COLUMN,
    SHARES_PER_PARTITION,
    HotKeys,
    Key,
    key_columns,
    key_hash,
)
from freightloom.session import shuffle_partitions

# Keys are broadcast as 64-bit hashes, so this bounds the broadcast size regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000

# Larger batches use a Bloom filter of MAX_BROADCAST_KEYS 64-bit words. At this load, the false positive rate is ~1/6.
MAX_KEYS_PER_WORD = 16
_BITS_PER_KEY = 3


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Filter out, at scan time, the rows of ``stored`` whose key cannot be in ``batch``.

    This avoids shuffling a table much larger than the batch. ``batch_size`` is an upper bound on the batch's row count.
    Small batches broadcast their key hashes; larger ones broadcast a Bloom filter with the same size bound. If a bulk
    load would saturate the filter, ``stored`` is returned unchanged and the caller's join shuffles both sides.
    False positives are always possible, so the caller must still compare the keys.
    """
    hashed_key = key_hash(keys)
    if batch_size <= MAX_BROADCAST_KEYS:
        return stored.join(
            broadcast(batch.select(hashed_key.alias("_wanted"))),
            hashed_key == col("_wanted"),
            "left_semi",
        )
    if batch_size > MAX_BROADCAST_KEYS * MAX_KEYS_PER_WORD:
        return stored
    word_index = shiftrightunsigned(hashed_key, 6 * _BITS_PER_KEY) % MAX_BROADCAST_KEYS
    bit_positions = [
        shiftright(hashed_key, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        call_function("shiftleft", expr("1L"), position) for position in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (
        key_mask.bitwiseAND(col("_bits")) == key_mask
    )
    return stored.join(broadcast(bloom_filter), may_match, "left_semi")


def narrow_to_slots(
    stored: DataFrame,
    batch: DataFrame,
    key: str,
    slots: tuple[Column, Column],
    batch_size: int,
) -> DataFrame:
    """Prefilter ``stored`` like ``prefilter_by_batch_keys``, matching on both key and slot range.

    ``batch`` must have a ``slot`` column. ``slots`` is a stored row's inclusive range; a null upper bound is unbounded.
    """
    if batch_size > MAX_BROADCAST_KEYS:
        return prefilter_by_batch_keys(stored, batch, [key], batch_size)
    batch_slots = batch.select(
        key_hash([key]).alias("_wanted"), col("slot").alias("_slot")
    ).distinct()
    first_slot, last_slot = slots
    in_range = (col("_slot") >= first_slot) & coalesce(
        col("_slot") <= last_slot, lit(True)
    )
    return stored.join(
        broadcast(batch_slots),
        (key_hash([key]) == col("_wanted")) & in_range,
        "left_semi",
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Key,
    hot: HotKeys,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to ``lookup``, salting the ``hot`` keys to distribute them across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, which an
    aggregated ``lookup`` does not. ``spread_by`` is a column of ``rows`` that varies within a key.
    """
    join_keys = key_columns(key)
    if not hot.hashes:
        return rows.join(lookup, join_keys, how)
    return (
        hot.spread(rows, key, spread_by)
        .join(hot.replicate(lookup, key), [*join_keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def skew_join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a many-to-many inner join, distributing keys with many *output* rows across all tasks.

    Such keys may have few input rows, so neither input sampling nor AQE would detect the skew. Their left rows
    are salted by the ``spread_by`` column, and their right rows are replicated for each salt.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    num_shares = num_partitions * SHARES_PER_PARTITION
    left, right = (df.withColumn("_key", key_hash(keys)) for df in (left, right))
    tagged_keys = left.selectExpr("_key", "true AS is_left").union(
        right.selectExpr("_key", "false")
    )
    pair_counts = tagged_keys.groupBy("_key").agg(
        expr("count_if(is_left) * count_if(NOT is_left) AS pairs")
    )
    # At most num_shares keys can each account for a full share of the output.
    skewed_keys = (
        pair_counts.filter(col("pairs") > ONE_TASK_ROWS)
        .orderBy(desc("pairs"), "_key")
        .limit(num_shares)
    )
    hashes = tuple(
        hashed_key for (hashed_key,) in skewed_keys.select(key_hash("_key")).collect()
    )
    hot = HotKeys(hashes, (num_shares,) * len(hashes))
    if not hot.hashes:
        return left.drop("_key").join(right.drop("_key"), list(keys))
    salted = hot.spread(left, "_key", spread_by), hot.replicate(right, "_key")
    left, right = (
        df.drop("_key").repartition(num_partitions, *keys, SALT_COLUMN) for df in salted
    )
    return left.join(right, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)
