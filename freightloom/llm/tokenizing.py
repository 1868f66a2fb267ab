"""Batch tokenization with the ``tokenizers`` library.

A tokenizer that splits on whitespace and punctuation encodes each word independently. It is therefore only called for
words missing from the worker's cache (a few percent), and each text's token ids are assembled from those of its words.
Any other tokenizer is called on full texts.
"""

import os
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from freightloom.llm.batches import numbers
from freightloom.llm.ragged import Ragged
from freightloom.llm.vocabulary import TOKEN_ID
from freightloom.llm.words import Words

WORD_CACHE_BYTES = 48 << 20
_MAX_CACHED_IDS = 9
_WORDS_PER_CALL = 500
_SEPARATOR = " \x07 "


class WordCache:
    """Fixed-size, direct-mapped cache from a word's 64-bit hash to its token ids. Collisions evict the old entry."""

    def __init__(self, largest_id: int, n_bytes: int = WORD_CACHE_BYTES):
        entry_dtype = np.dtype(
            [
                ("hash", "u8"),
                ("size", "u1"),
                ("ids", np.min_scalar_type(largest_id), _MAX_CACHED_IDS),
            ]
        )
        self._entries = np.zeros(n_bytes // entry_dtype.itemsize, entry_dtype)

    def recall(self, hashes: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return a mask of cache hits and the token ids of those hits."""
        entries = self._entries.take(self._slots(hashes))
        is_hit = entries["hash"] == hashes
        sizes = entries["size"] * is_hit
        return is_hit, Ragged.of_sizes(
            entries["ids"][np.arange(_MAX_CACHED_IDS) < sizes[:, None]], sizes[is_hit]
        )

    def remember(self, hashes: np.ndarray, ids: Ragged) -> None:
        is_cacheable = ids.sizes <= _MAX_CACHED_IDS
        entries = np.zeros(np.count_nonzero(is_cacheable), self._entries.dtype)
        entries["hash"], entries["size"] = hashes[is_cacheable], ids.sizes[is_cacheable]
        entries["ids"][np.arange(_MAX_CACHED_IDS) < entries["size"][:, None]] = (
            ids.take(is_cacheable).values
        )
        self._entries.put(self._slots(entries["hash"]), entries)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._entries)).astype(np.int64)


class Encoder:
    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordCache(max(self._tokenizer.get_vocab().values()))
        self._reads_word_by_word = _reads_word_by_word(self._tokenizer)
        # Lowercase ASCII words reach the model unchanged, so they can skip costly normalization and pre-tokenization.
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()

    def encode(self, texts: pa.Array) -> Ragged:
        skip_cache = np.full(len(texts), not self._reads_word_by_word)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            skip_cache |= numbers(
                pc.match_substring(texts, token.content, ignore_case=True)
            )
        parts = [
            _encode_texts(self._tokenizer, texts.filter(skip_cache).to_pylist()),
            self._by_word(texts.filter(~skip_cache)),
        ]
        return Ragged.interleaved(
            parts, [np.flatnonzero(skip_cache), np.flatnonzero(~skip_cache)], TOKEN_ID
        )

    def _by_word(self, texts: pa.Array) -> Ragged:
        words = Words.of(texts, part_punctuation=True)
        is_hit, cached_ids = self._memory.recall(words.vocabulary_hashes)
        miss_indices = np.flatnonzero(~is_hit)
        new_ids = self._ids_of_words(
            words.vocabulary.take(miss_indices).view(pa.string())
        )
        self._memory.remember(words.vocabulary_hashes[miss_indices], new_ids)
        ids_by_word = Ragged.interleaved(
            [cached_ids, new_ids], [np.flatnonzero(is_hit), miss_indices], TOKEN_ID
        )
        ordered_ids = ids_by_word.take(words.codes.values)
        return Ragged(ordered_ids.values, ordered_ids.offsets[words.codes.offsets])

    def _ids_of_words(self, words: pa.Array) -> Ragged:
        is_lower_alpha = numbers(
            pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        )
        strings = numbers(words)
        chunks, ids = [], []
        for tokenizer, mask in (
            (self._bare, is_lower_alpha),
            (self._tokenizer, ~is_lower_alpha),
        ):
            for chunk in np.array_split(
                np.flatnonzero(mask), 1 + mask.sum() // _WORDS_PER_CALL
            ):
                chunks.append(chunk)
                ids.append(_encode_joined_words(tokenizer, strings[chunk].tolist()))
        return Ragged.interleaved(ids, chunks, TOKEN_ID)


def _reads_word_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether preprocessing drops whitespace, splits punctuation from letters and leaves a-z unchanged."""
    word = string.ascii_lowercase
    text = string.whitespace.join(
        f"{word}{punct} {word}" for punct in string.punctuation
    )
    expected = [part for punct in string.punctuation for part in (word, punct, word)]
    text = (
        tokenizer.normalizer.normalize_str(text)
        if tokenizer.normalizer is not None
        else text
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        pre_tokenizer is not None
        and [part for part, _ in pre_tokenizer.pre_tokenize_str(text)] == expected
    )


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> Ragged:
    return Ragged.of_lists(
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
    )


def _encode_joined_words(tokenizer: Tokenizer, words: Sequence[str]) -> Ragged:
    """Encode words as one string to amortize call overhead, or individually if the separator's id is ambiguous."""
    sep_ids, ids = (
        _encode_texts(tokenizer, [text]).values
        for text in (_SEPARATOR, _SEPARATOR.join(words))
    )
    if (
        len(sep_ids) != 1
        or len(sep_indices := np.flatnonzero(ids == sep_ids)) != len(words) - 1
    ):
        return _encode_texts(tokenizer, words)
    return Ragged.of_sizes(
        np.delete(ids, sep_indices),
        np.diff(sep_indices, prepend=-1, append=len(ids)) - 1,
    )
