"""Byte-pair merging with a heap of adjacent pairs over a doubly linked list of symbols."""

from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush

# Tombstone for a symbol that has been merged into its predecessor.
ABSORBED = -1

# The cache is cleared once it exceeds this many characters, including a fixed overhead per entry.
_CACHE_MAX_CHARS = 12_000_000
_ENTRY_OVERHEAD_CHARS = 16

# Merge ranks indexed by left and then right symbol, and the merged symbol for each rank.
MergeTable = tuple[list[dict[int, int]], dict[int, int]]


def build_merge_table(
    merges: Iterable[tuple[int, int, int, int]], max_symbol: int
) -> MergeTable:
    """Index ``(rank, left, right, merged)`` rules for ``merge_pairs``."""
    # The extra last entry is for ``ABSORBED`` (index -1), which never merges.
    ranks = [{} for _ in range(max_symbol + 2)]
    merged_by_rank = {}
    for rank, left, right, merged in merges:
        ranks[left][right] = rank
        merged_by_rank[rank] = merged
    return ranks, merged_by_rank


def merge_pairs(symbols: list[int], table: MergeTable) -> int:
    """Merge adjacent pairs in place, lowest rank first, breaking ties by leftmost position.

    Returns the number of merges. Stale heap entries are skipped when popped (lazy deletion), so
    merging n symbols takes O(n log n) time.
    """
    (ranks, merged_by_rank), size = table, len(symbols)
    # Pack each entry into one integer that sorts by rank, then by position.
    heap = [
        rank * size + i
        for i in range(size - 1)
        if (rank := ranks[symbols[i]].get(symbols[i + 1])) is not None
    ]
    heapify(heap)
    prev_index = list(range(-1, size + 1))
    next_index, n_merges = prev_index[2:], 0
    while heap:
        rank, left = divmod(heappop(heap), size)
        right = next_index[left]
        if right == size or ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        symbols[left] = merged = merged_by_rank[rank]
        symbols[right] = ABSORBED
        n_merges += 1
        previous = prev_index[left]
        following = next_index[right]
        next_index[left], prev_index[following] = following, left
        if previous >= 0 and (rank := ranks[symbols[previous]].get(merged)) is not None:
            heappush(heap, rank * size + previous)
        if (
            following < size
            and (rank := ranks[merged].get(symbols[following])) is not None
        ):
            heappush(heap, rank * size + left)
    return n_merges


class PreTokenCache(dict):
    """Size-bounded cache that memoizes a function of pre-tokens, most of which repeat often."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        self._compute = compute
        self._size = 0

    def __missing__(self, pretoken: str) -> object:
        if self._size > _CACHE_MAX_CHARS:
            self.clear()
            self._size = 0
        self._size += len(pretoken) + _ENTRY_OVERHEAD_CHARS
        value = self[pretoken] = self._compute(pretoken)
        return value
