"""Byte pair encoding (BPE) merges in rank order, using a segment tree over byte positions.

Each leaf packs the rank and position of the pair starting there into one integer, so the root is the leftmost pair
with the lowest rank. A merge updates three leaves, each in logarithmic time: those of the two merged tokens and of
the preceding token. A piece of n bytes therefore takes O(n log n) steps, even for a megabyte without spaces.

Nearly all pieces are short words, so their trees are stored as rows of one array and merged in vectorised steps. A
long piece needs too many steps for vectorisation to pay off, and uses its own tree.
"""

from collections.abc import Mapping

import numpy as np

from freightloom.llm.ragged import Ragged

_NO_PAIR = 1 << 62


class PairRanks:
    """Rank lookup for tokens and for token pairs that concatenate to another token. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.of_tokens = ranks
        self.of_bytes = np.array(
            [ranks.get(bytes([value]), -1) for value in range(256)]
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._ranks = np.array(sorted([*merges, (_NO_PAIR, -1)])).T.copy()

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or -1 if the tokens do not merge or either is -1."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], -1)


def merge_batch(pieces: Ragged, ranks: PairRanks) -> Ragged:
    """Return the token ids for a batch of short pieces. Each step applies one merge to every unfinished piece."""
    # Each piece's row is padded with one empty slot at the start and at least one at the end.
    width = 1 << int(pieces.sizes.max(initial=0) + 1).bit_length()
    positions = np.arange(len(pieces) * width)
    byte_positions = pieces.rows * width + pieces.positions + 1
    tokens = np.full(len(positions), -1)
    tokens[byte_positions] = ranks.of_bytes[pieces.values]
    next_pos, prev_pos = positions + 1, positions - 1

    def get_pair_keys(starts: np.ndarray) -> np.ndarray:
        rank = ranks.of_pairs(tokens[starts], tokens[next_pos[starts]])
        return np.where(rank < 0, _NO_PAIR, rank << 32 | starts)

    leaves = np.full(len(positions), _NO_PAIR)
    leaves[byte_positions] = get_pair_keys(byte_positions)
    trees = _BatchedMinSegmentTree(leaves.reshape(-1, width))
    active = np.arange(len(pieces))
    while len(active := active[trees.least(active) != _NO_PAIR]):
        min_keys = trees.least(active)
        starts = min_keys & 0xFFFFFFFF
        right_starts = next_pos[starts]
        tokens[starts], tokens[right_starts] = min_keys >> 32, -1
        next_pos[starts] = next_pos[right_starts]
        prev_pos[next_pos[starts]] = starts
        trees.update(right_starts, _NO_PAIR)
        trees.update(starts, get_pair_keys(starts))
        trees.update(prev_pos[starts], get_pair_keys(prev_pos[starts]))
    return Ragged.of_sizes(
        tokens[tokens >= 0], (tokens >= 0).reshape(-1, width).sum(axis=1)
    )


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids for a single non-empty piece of any length."""
    size = len(piece)
    # The current tokens form a doubly linked list of their start positions.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    def get_pair_key(start: int) -> int:
        right_start = next_pos[start]
        rank = (
            ranks.get(piece[start : next_pos[right_start]])
            if right_start < size
            else None
        )
        return _NO_PAIR if rank is None else rank * size + start

    tree = _MinSegmentTree([get_pair_key(start) for start in range(size)])
    while (min_key := tree.least()) != _NO_PAIR:
        start = min_key % size
        right_start = next_pos[start]
        next_pos[start] = next_pos[right_start]
        prev_pos[next_pos[start]] = start
        tree.update(right_start, _NO_PAIR)
        tree.update(start, get_pair_key(start))
        if start:
            tree.update(prev_pos[start], get_pair_key(prev_pos[start]))

    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return token_ids


class _MinSegmentTree:
    """List-backed min segment tree. Leaves fill the second half, and node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, leaves: list[int]):
        self._size = len(leaves)
        self._nodes = nodes = leaves + leaves
        for node in range(self._size - 1, 0, -1):
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])

    def least(self) -> int:
        return self._nodes[1]

    def update(self, leaf: int, value: int) -> None:
        nodes, node = self._nodes, self._size + leaf
        while node and nodes[node] != value:
            nodes[node] = value
            if nodes[node ^ 1] < value:
                value = nodes[node ^ 1]
            node >>= 1


class _BatchedMinSegmentTree:
    """One min segment tree per row of ``leaves``, whose width must be a power of two. Leaf indices span all rows."""

    def __init__(self, leaves: np.ndarray):
        self._width = level = leaves.shape[1]
        nodes = np.hstack([leaves, leaves])
        while level := level // 2:
            children = nodes[:, 2 * level : 4 * level]
            nodes[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def least(self, tree_indices: np.ndarray) -> np.ndarray:
        return self._nodes[tree_indices * 2 * self._width + 1]

    def update(self, leaves: np.ndarray, values: np.ndarray | int) -> None:
        """Set ``leaves`` to ``values``. Each call may update at most one leaf per tree."""
        tree_offsets = 2 * (leaves & -self._width)
        node = leaves & self._width - 1 | self._width
        for _ in range(self._width.bit_length() - 1):
            indices = tree_offsets + node
            self._nodes[indices] = values
            values = np.minimum(values, self._nodes[indices ^ 1])
            node = node >> 1
        self._nodes[tree_offsets + 1] = values
