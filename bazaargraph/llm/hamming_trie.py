"""Task-local part of the trie self-join, vectorized over many small tries."""

from typing import NamedTuple

import numpy as np

# Maximum number of node pairs examined per step, to bound memory use during traversal.
_PAIRS_PER_STEP = 2**17


class Tries(NamedTuple):
    """Binary tries over runs of sorted, distinct fingerprints. Node n is the root of run n.

    A node covers fingerprints ``first`` through ``last``, which all have the ``ones`` bits set and
    the ``zeros`` bits clear. Its children are ``child`` and ``child + 1``; leaves have ``child`` -1.
    """

    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray


def _find_split_points(
    fingerprints: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Binary search each node for the index where its most significant differing bit flips."""
    low, high = first, last
    while (high - low > 1).any():
        mid = (low + high) // 2
        is_high = (fingerprints[mid] ^ fingerprints[first]) > (
            fingerprints[mid] ^ fingerprints[last]
        )
        low = np.where(is_high, low, mid)
        high = np.where(is_high, mid, high)
    return high


def build_tries(fingerprints: np.ndarray, offsets: np.ndarray) -> Tries:
    """Build one trie per run of unsigned ``fingerprints`` between ``offsets``, level by level."""
    levels, n_nodes = [], 0
    first, last = offsets[:-1], offsets[1:] - 1
    while len(first):
        is_inner = first < last
        child = np.where(
            is_inner, n_nodes + len(first) + 2 * (np.cumsum(is_inner) - 1), -1
        )
        levels.append((first, last, child, n_nodes + np.flatnonzero(is_inner)))
        n_nodes += len(first)
        first, last = first[is_inner], last[is_inner]
        splits = _find_split_points(fingerprints, first, last)
        first = np.stack([first, splits], 1).ravel()
        last = np.stack([splits - 1, last], 1).ravel()
    first, last, child, _ = map(np.concatenate, zip(*levels))
    ones = fingerprints[first]
    zeros = ~fingerprints[first]
    for *_, inner in reversed(levels):
        for common_bits in (ones, zeros):
            common_bits[inner] = (
                common_bits[child[inner]] & common_bits[child[inner] + 1]
            )
    return Tries(first, last, child, ones, zeros)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left``/``right`` pair and map every item to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def spanning_links(
    fingerprints: np.ndarray,
    tries: Tries,
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse node pairs top-down and connect fingerprints within ``max_distance`` bits.

    A pair is pruned when the lower bound on its Hamming distance exceeds ``max_distance``, or when
    all its fingerprints are already connected. Returns at most one edge per fingerprint,
    regardless of the number of matching pairs.
    """
    first, last, child, ones, zeros = tries
    distinct, item_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    component_ids = item_ids
    run_ids = np.arange(len(item_ids))
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        if len(left) > _PAIRS_PER_STEP:
            stack.extend(zip(np.array_split(left, 2), np.array_split(right, 2)))
            continue
        in_range = (
            np.bitwise_count(ones[left] & zeros[right] | zeros[left] & ones[right])
            <= max_distance
        )
        left, right = left[in_range], right[in_range]
        is_disconnected = component_ids[first[left]] != component_ids[first[right]]
        for side in (left, right):
            is_disconnected |= run_ids[first[side]] != run_ids[last[side]]
        left = left[is_disconnected]
        right = right[is_disconnected]

        swap = last[left] - first[left] < last[right] - first[right]
        larger = np.where(swap, right, left)
        smaller = np.where(swap, left, right)
        are_leaves = child[larger] < 0
        if are_leaves.any():
            endpoints = (
                item_ids[first[larger[are_leaves]]],
                item_ids[first[smaller[are_leaves]]],
            )
            roots = _union_sets(roots, *endpoints)
            component_ids = roots[item_ids]
            run_ids = np.cumsum(np.diff(component_ids, prepend=0) != 0)
        if not are_leaves.all():
            children = child[larger[~are_leaves]]
            other_nodes = smaller[~are_leaves]
            stack.append(
                (
                    np.stack([children, children + 1], 1).ravel(),
                    np.repeat(other_nodes, 2),
                )
            )
    is_linked = roots != np.arange(len(distinct))
    return distinct[is_linked], distinct[roots[is_linked]]
