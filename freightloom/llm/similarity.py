"""Exact Jaccard similarity over word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freightloom.llm.ragged import Ragged, run_start_mask
from freightloom.llm.words import Words, shingles

_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Similarity:
    """Similarity criterion: two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    A shingle is a sequence of ``shingle_words`` ASCII-lowercased words, stored as a 64-bit hash. A shorter text
    produces a single shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word or more, and the similarity must be from 1 to 100 percent."
            )

    def sets(self, texts: pa.Array) -> Ragged:
        return shingles(
            Words.of(pc.ascii_lower(texts)).hashes, self.shingle_words
        ).distinct()

    def similar_rows(
        self, left: Ragged, right: Ragged
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``left`` and ``right`` row indices of all pairs that meet the similarity threshold."""
        intersection = _intersection_sizes(left, right)
        union = left.sizes[:, None] + right.sizes - intersection
        return np.nonzero(
            (100 * intersection >= self.percent * union) & (intersection > 0)
        )


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets in ``left`` and ``right``.

    Shingles found in exactly one set per side are counted directly; more frequent ones use matrix multiplication.
    """
    n_left, n_right = len(left), len(right)
    if n_left == n_right == 1:
        return np.array(
            [[len(np.intersect1d(left.values, right.values, assume_unique=True))]]
        )
    values = np.concatenate([left.values, right.values])
    order = np.argsort(values, kind="stable")
    postings = Ragged.split_at(
        np.concatenate([left.rows, right.rows + n_left])[order],
        run_start_mask(values[order]),
    )
    first = postings.values[postings.starts]
    last = postings.values[postings.offsets[1:] - 1] - n_left
    on_both_sides = (first < n_left) & (last >= 0)

    is_pair = on_both_sides & (postings.sizes == 2)
    sizes = np.bincount(
        first[is_pair] * n_right + last[is_pair], minlength=n_left * n_right
    ).reshape(n_left, n_right)
    frequent_postings = postings.take(on_both_sides & ~is_pair)
    for start in range(0, len(frequent_postings), _SHINGLES_PER_PRODUCT):
        chunk = frequent_postings.slice(start, start + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros((n_left + n_right, len(chunk)), np.float32)
        incidence[chunk.values, chunk.rows] = 1
        sizes += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return sizes
