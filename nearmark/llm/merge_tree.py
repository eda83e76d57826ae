"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Each leaf stores the rank of the pair starting at its position, with the position packed into the low bits. Each
internal node stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A
merge updates three leaves (the pair's left token, its right token and the preceding token), each in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from nearmark.llm.hashing import HashArray

NO_RANK = (1 << 31) - 1
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_PAIR = NO_RANK << POSITION_BITS


def leaf_count(length: int) -> int:
    """Return the number of leaves in the tree for a piece of ``length`` bytes."""
    return 1 << (length - 1).bit_length()


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left << 32) | right


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a single piece of any length and return its token ids."""
    length = len(piece)
    n_leaves = leaf_count(len(piece))
    next_pos = list(range(1, length + 2))
    prev_pos = list(range(-1, length))
    tree = [NO_PAIR] * (2 * n_leaves)

    def encode_pair(start: int) -> int:
        middle = next_pos[start]
        rank = ranks.get(piece[start : next_pos[middle]]) if middle < length else None
        return NO_PAIR if rank is None else (rank << POSITION_BITS) | start

    def update(position: int, value: int) -> None:
        node = n_leaves + position
        while node and tree[node] != value:
            tree[node] = value
            value = min(value, tree[node ^ 1])
            node = node >> 1

    tree[n_leaves : n_leaves + length] = map(encode_pair, range(length))
    for parent in range(n_leaves - 1, 0, -1):
        tree[parent] = min(tree[2 * parent], tree[2 * parent + 1])
    while tree[1] < NO_PAIR:
        left = tree[1] & POSITION_MASK
        right = next_pos[left]
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        update(right, NO_PAIR)
        update(left, encode_pair(left))
        if left:
            update(prev_pos[left], encode_pair(prev_pos[left]))
    token_ids, offset = [], 0
    while offset < length:
        token_ids.append(ranks[piece[offset : next_pos[offset]]])
        offset = next_pos[offset]
    return token_ids


def merge_pieces_batched(tokens: np.ndarray, pair_ranks: HashArray) -> np.ndarray:
    """Apply BPE merges to a batch of short pieces, with one tree per piece and one merge per tree per iteration.

    ``tokens`` has one row of byte tokens per piece, padded with ``NO_RANK`` to a power of two. In the result,
    positions that were merged into the preceding token are also set to ``NO_RANK``.
    """
    n_pieces, n_leaves = tokens.shape
    # All arrays are flat, with one slot per tree node for each piece, so they share the same indexing.
    # The padding after a piece holds no token, so it also acts as a sentinel before the start of the next piece.
    padded = np.hstack([tokens, np.full_like(tokens, NO_RANK)])
    flat_tokens = padded.reshape(-1)
    indices = np.arange(padded.size)
    next_pos, prev_pos = indices + 1, indices - 1

    def encode_pairs(starts: np.ndarray) -> np.ndarray:
        ranks = pair_ranks[
            pair_keys(flat_tokens[starts], flat_tokens[next_pos[starts]])
        ]
        return (ranks << POSITION_BITS) | starts

    def update(starts: np.ndarray, values: np.ndarray | int) -> None:
        node = (starts & (n_leaves - 1)) + n_leaves
        base = starts + n_leaves - node
        for _ in range(n_leaves.bit_length() - 1):
            index = base + node
            tree[index] = values
            values = np.minimum(values, tree[index ^ 1])
            node = node >> 1
        tree[base + 1] = values

    forest = np.full(padded.shape, NO_PAIR)
    forest[:, n_leaves:] = encode_pairs(
        indices.reshape(padded.shape)[:, :n_leaves].ravel()
    ).reshape(n_pieces, n_leaves)
    for parent in range(n_leaves - 1, 0, -1):
        forest[:, parent] = np.minimum(forest[:, 2 * parent], forest[:, 2 * parent + 1])
    tree = forest.reshape(-1)
    roots = indices[1 :: 2 * n_leaves]
    while len(roots := roots[tree[roots] < NO_PAIR]):
        left = tree[roots] & POSITION_MASK
        right = next_pos[left]
        flat_tokens[left], flat_tokens[right] = tree[roots] >> POSITION_BITS, NO_RANK
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        predecessors = prev_pos[left[left >= roots]]
        update(right, NO_PAIR)
        update(left, encode_pairs(left))
        update(predecessors, encode_pairs(predecessors))
    return padded[:, :n_leaves]
