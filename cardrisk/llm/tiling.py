"""Greedy string tiling of two word sequences.

The algorithm repeatedly takes the longest common run of unmarked words as a tile and marks it in
both sequences (Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching",
1993). Tiles can appear in any order, so reordered sentences still match.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

_BASE, _MODULUS = 1_000_003, 2**61 - 1

# (start in the first sequence, start in the second sequence, length)
Tile = tuple[int, int, int]


def _iter_window_hashes(words: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window of ``length`` unmarked words."""
    oldest_weight = pow(_BASE, length, _MODULUS)
    window_hash = 0
    run_length = 0
    for pos, word in enumerate(words):
        if not word:
            window_hash = run_length = 0
            continue
        run_length += 1
        oldest_word = words[pos - length] if run_length > length else 0
        window_hash = (
            window_hash * _BASE + word - oldest_word * oldest_weight
        ) % _MODULUS
        if run_length >= length:
            yield pos - length + 1, window_hash


def _find_maximal_matches(
    first: list[int], second: list[int], min_length: int
) -> Iterator[Tile]:
    """Yield all maximal common runs of at least ``min_length`` unmarked words."""
    starts_by_hash = defaultdict(list)
    for i, window_hash in _iter_window_hashes(first, min_length):
        starts_by_hash[window_hash].append(i)
    if not starts_by_hash:
        return
    for j, window_hash in _iter_window_hashes(second, min_length):
        for i in starts_by_hash.get(window_hash, ()):
            if i and j and first[i - 1] == second[j - 1] != 0:
                continue
            length = 0
            max_length = min(len(first) - i, len(second) - j)
            while length < max_length and first[i + length] == second[j + length] != 0:
                length += 1
            if length >= min_length:
                yield i, j, length


def greedy_tiles(first: list[int], second: list[int], min_match: int) -> list[Tile]:
    """Return tiles of at least ``min_match`` words, longest first, with ties broken by position.

    Words are non-zero integers; zero marks a position that never matches. The search length is
    halved on each pass, so short matches are only searched for in words left unmarked by long ones.
    """
    first, second, tiles = list(first), list(second), []
    search_length = min(len(first), len(second))
    while search_length >= min_match:
        queue = sorted(
            (-length, i, j)
            for i, j, length in _find_maximal_matches(first, second, search_length)
        )
        while queue:
            neg_length, i, j = heapq.heappop(queue)
            unmarked = [
                bool(first[i + offset] and second[j + offset])
                for offset in range(-neg_length)
            ]
            if all(unmarked):
                first[i : i + len(unmarked)] = second[j : j + len(unmarked)] = [
                    0
                ] * len(unmarked)
                tiles.append((i, j, len(unmarked)))
                continue
            for is_unmarked, run in groupby(unmarked):
                length = len(list(run))
                if is_unmarked and length >= search_length:
                    heapq.heappush(queue, (-length, i, j))
                i, j = i + length, j + length
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles
