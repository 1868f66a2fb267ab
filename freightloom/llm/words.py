"""Split a batch of texts into words. A word is a maximal sequence of characters without ASCII whitespace."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from freightloom.llm.ragged import Ragged, frequent_values, find_indices, span_hashes


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


_IS_LETTER = byte_lookup_table(string.ascii_letters.encode())
_IS_PUNCTUATION = byte_lookup_table(string.punctuation.encode())


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch. Context-independent work is done once per distinct word."""

    texts: Ragged
    """The UTF-8 bytes of each text."""
    codes: Ragged
    """The words of each text, as indices into ``vocabulary``."""
    vocabulary: pa.BinaryArray
    starts: np.ndarray
    ends: np.ndarray
    """The start and end byte offsets of each word in ``texts.values``."""

    @classmethod
    def of(cls, texts: pa.Array, part_punctuation: bool = False) -> "Words":
        """Split texts into words. With ``part_punctuation``, ASCII punctuation after an ASCII letter starts a word."""
        raw = Ragged.of_texts(texts)
        in_word = (raw.values != 0x20) & ((raw.values < 0x09) | (raw.values > 0x0D))
        prev_in_word = np.append(False, in_word)
        next_in_word = np.append(in_word, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[raw.offsets] = True
        if part_punctuation:
            punct_indices = np.flatnonzero(_IS_PUNCTUATION[raw.values])
            is_boundary[punct_indices[_IS_LETTER[raw.values[punct_indices - 1]]]] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        encoded = (
            Ragged.of_sizes(raw.values[in_word], ends - starts)
            .to_binary()
            .dictionary_encode()
        )
        codes = Ragged(
            encoded.indices.to_numpy().astype(np.int64),
            np.searchsorted(starts, raw.offsets),
        )
        return cls(raw, codes, encoded.dictionary, starts, ends)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """The 64-bit hash of each distinct word. Unlike dictionary codes, hashes are stable across batches."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.spellings()), np.uint64, len(self.vocabulary)
        )

    @cached_property
    def hashes(self) -> Ragged:
        return Ragged(self.vocabulary_hashes[self.codes.values], self.codes.offsets)

    def spellings(self) -> list[bytes]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def characters(self) -> np.ndarray:
        """Count the code points in each text's words."""
        continuation_bytes = self.texts.sums(self.texts.values & 0xC0 == 0x80)
        return self.codes.sums(self.ends - self.starts) - continuation_bytes

    def lines(self) -> Ragged:
        """Return the word indices of each non-blank line."""
        is_line_start = np.zeros(len(self.starts) + 1, bool)
        is_line_start[self.codes.offsets] = True
        is_line_start[
            np.searchsorted(self.starts, np.flatnonzero(self.texts.values == 0x0A))
        ] = True
        return Ragged.split_at(np.arange(len(self.starts)), is_line_start[:-1])

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Return the exact number of words in each text covered by a ``width``-gram that repeats within that text."""
        windows = self.codes.windows(width)
        ngram_ids = windows.rows
        for offset in range(width):
            if int(ngram_ids.max(initial=0)) * len(self.vocabulary) >= 1 << 62:
                _, ngram_ids = np.unique(ngram_ids, return_inverse=True)
            ngram_ids = (
                ngram_ids * len(self.vocabulary)
                + self.codes.values[windows.values + offset]
            )
        repeat_starts = windows.values[
            find_indices(frequent_values(ngram_ids, 1), ngram_ids)
        ]
        is_covered = np.zeros(len(self.starts), bool)
        for offset in range(width):
            is_covered[repeat_starts + offset] = True
        return self.codes.sums(is_covered)


def shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash every ``width``-word shingle in each row. A shorter row yields one shingle; an empty row yields none."""
    widths = np.clip(word_hashes.sizes, 1, width)
    starts = Ragged.ranges(word_hashes.starts, word_hashes.sizes - widths + 1)
    return Ragged(
        span_hashes(word_hashes.values, starts.values, starts.spread(widths)),
        starts.offsets,
    )
