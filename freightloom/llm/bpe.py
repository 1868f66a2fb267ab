"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

A regex pre-tokenizes the text into pieces. A piece found in the vocabulary becomes a single token. Otherwise, its
lowest-ranked adjacent pair is merged repeatedly; see ``pair_merging``. Each distinct piece is encoded once per
chunk, and nothing is cached between chunks.
"""

from base64 import b64decode
from collections.abc import Callable
from itertools import chain
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from freightloom.llm.batches import (
    list_offsets,
    numbers,
    map_column_chunks,
    with_text_columns,
)
from freightloom.llm.pair_merging import PairRanks, merge_piece, merge_batch
from freightloom.llm.ragged import Ragged
from freightloom.llm.vocabulary import TOKEN_ID, broadcast_vocabulary

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces are bucketed by length and merged in vectorized batches, small enough for their trees to fit in the CPU cache.
_SHORT_LENGTHS = (6, 14, 30, 62)
_MERGE_BATCH_SIZE = 2048
_UNASSIGNED = "Cn"


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    decode_again: bool = False,
) -> DataFrame:
    """Add ``token_ids``. ``ranks_path`` has one line per token: its Base64-encoded bytes, a space and its rank.

    There are no special tokens. With ``decode_again``, the same pass also adds the round-tripped ``decoded`` bytes.
    Null or empty text yields no tokens. Rows are encoded independently, so document ids may be null or duplicated.
    Existing output columns are overwritten, and empty input gives empty output. No shuffle is required.
    """
    codec_broadcast = broadcast_vocabulary(docs.sparkSession, ranks_path, _Codec)

    def encode_texts(texts: pa.Array) -> dict:
        codec = codec_broadcast.value.loaded
        token_ids = codec.encode(texts, pattern)
        return {
            "token_ids": token_ids,
            "decoded": codec.decode(token_ids) if decode_again else None,
        }

    extra_cols = {"decoded": "binary"} if decode_again else {}
    return with_text_columns(docs, encode_texts, token_ids="array<int>", **extra_cols)


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace ``decoded``, the bytes of ``token_ids``. It is binary because a sequence may end mid-character.

    A null or empty list decodes to empty bytes. An id missing from the rank table raises an error.
    """
    codec_broadcast = broadcast_vocabulary(df.sparkSession, ranks_path, _Codec)

    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return codec_broadcast.value.loaded.decode(token_ids)

    return df.withColumn(
        "decoded", map_column_chunks(df, col("token_ids"), decode_ids, "binary")
    )


def _build_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits a text into the matches of ``pattern``.

    ``regex`` is faster, but its Unicode tables are newer than those of the tokenizer libraries, which treat recently
    added letters and digits as symbols. The rare text containing such a character falls back to ``tokenizers``.
    """
    find_all = regex.compile(pattern).findall

    def split(text: str) -> list[str]:
        if text.isascii() or _UNASSIGNED not in map(category, set(text)):
            return find_all(text, concurrent=False)
        return [
            piece
            for piece, _ in Split(
                Regex(pattern), "removed", invert=True
            ).pre_tokenize_str(text)
        ]

    return split


class _Codec:
    def __init__(self, rank_lines: str):
        fields = rank_lines.split()
        self._ranks = PairRanks(
            {
                b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            }
        )
        if self._ranks.of_bytes.min() < 0:
            raise ValueError("Every single byte needs a rank.")
        tokens_by_rank = {rank: token for token, rank in self._ranks.of_tokens.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array, pattern: str) -> pa.ListArray:
        pieces_per_text = list(map(_build_pretokenizer(pattern), texts.to_pylist()))
        pieces = pa.array(
            list(chain.from_iterable(pieces_per_text)), pa.large_binary()
        ).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(numbers(pieces.indices))
        return Ragged(
            encoded.values, encoded.offsets[np.cumsum([0, *map(len, pieces_per_text)])]
        ).to_lists()

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        tokens = self._tokens.take(token_ids.flatten())
        if tokens.null_count:
            raise ValueError("A token id is null or has no rank.")
        token_bytes = Ragged.of_texts(tokens)
        return Ragged(
            np.ascontiguousarray(token_bytes.values),
            token_bytes.offsets[list_offsets(token_ids)],
        ).to_binary()

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        vocab_ids = numbers(pc.index_in(pieces, self._tokens).fill_null(-1))
        piece_bytes = Ragged.of_texts(pieces)
        bucket_ids = np.where(
            vocab_ids >= 0, -1, np.searchsorted(_SHORT_LENGTHS, piece_bytes.sizes)
        )
        in_vocab_indices, *short_buckets, long_indices = (
            np.flatnonzero(bucket_ids == bucket_id)
            for bucket_id in range(-1, len(_SHORT_LENGTHS) + 1)
        )
        batches = [
            batch
            for bucket in short_buckets
            for batch in np.array_split(bucket, 1 + len(bucket) // _MERGE_BATCH_SIZE)
        ]
        encoded = [
            Ragged(vocab_ids[in_vocab_indices], np.arange(len(in_vocab_indices) + 1)),
            *(merge_batch(piece_bytes.take(batch), self._ranks) for batch in batches),
            Ragged.of_lists(
                [
                    merge_piece(piece, self._ranks.of_tokens)
                    for piece in pieces.take(long_indices).to_pylist()
                ]
            ),
        ]
        return Ragged.interleaved(
            encoded, [in_vocab_indices, *batches, long_indices], TOKEN_ID
        )
