"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Tokens are sorted by ascending frequency and assigned a frequency class. A rare token is a signature
by itself. In class k, a signature combines k tokens, which is far more selective. Combinations are
formed within small groups to keep their count linear. A set's prefix is extended until it would
retain a signature after removing as many tokens as a similar set can be missing (Wang, Xiao, Qin,
Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured Text", 2016).

Both sets in a pair must use the same number of groups, so it is derived from the smaller set's size
band, ``floor(log2(size))``. Each set generates signatures for every band that a smaller matching
set can fall into.
"""

from fractions import Fraction

import numpy as np

from cardrisk.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from cardrisk.llm.words import HASH_MULTIPLIER

# A token's level is ceil(log2(number of sets containing it)). Class 2 starts above 16 sets and
# class 3 above 256.
CLASS_LEVELS = (4, 8)

_LEVEL_SHIFT = np.uint64(58)


def frequency_level(set_counts: np.ndarray) -> np.ndarray:
    """Convert per-token set counts to frequency levels. Level 0 means unique to one set."""
    return np.ceil(np.log2(set_counts)).astype(np.uint8)


def _ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-fraction.numerator * sizes // fraction.denominator)


def _combinations(
    tokens: np.ndarray, classes: np.ndarray, num_following: np.ndarray
) -> list[np.ndarray]:
    """Return the hash and last token index of every k-token combination in each class-k group.

    Each group must be contiguous. ``num_following`` counts the tokens after each one in its group.
    """
    hashes = tokens
    last_idx = np.arange(len(tokens))
    results = []
    for k in range(1, len(CLASS_LEVELS) + 2):
        is_complete = classes[last_idx] == k
        results.append((hashes[is_complete], last_idx[is_complete]))
        hashes = hashes[~is_complete]
        last_idx = last_idx[~is_complete]
        hashes = np.repeat(hashes, num_following[last_idx])
        last_idx = concat_ranges(last_idx + 1, num_following[last_idx])
        hashes = hashes * HASH_MULTIPLIER + tokens[last_idx]
    return [np.concatenate(column) for column in zip(*results)]


def compute_signatures(
    tokens: np.ndarray, levels: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures and their per-set offsets for a Jaccard similarity ``threshold``.

    The lowest bit is a flag, not part of the signature. It marks signatures from the shorter prefix
    that suffices for matching larger sets; similar sets share a signature flagged by the smaller
    set. Level 0 tokens count towards the prefix but yield no signatures, so most sets have none.
    """
    sizes = np.diff(offsets)
    shared_counts = np.diff(lengths_to_offsets(levels > 0)[offsets])
    min_overlap = _ceil_fraction(threshold, sizes)
    candidate_sets = np.flatnonzero((shared_counts >= min_overlap) & (sizes > 0))
    min_band, max_band = (
        np.log2(size[candidate_sets]).astype(np.int64) for size in (min_overlap, sizes)
    )
    set_ids = np.repeat(candidate_sets, max_band - min_band + 1)
    bands = concat_ranges(min_band, max_band - min_band + 1)

    # Build one row per (set, band), with the set's shared tokens sorted by ascending frequency.
    token_idx = concat_ranges(offsets[set_ids], sizes[set_ids])
    token_idx = token_idx[levels[token_idx] > 0]
    row_offsets = lengths_to_offsets(shared_counts[set_ids])
    row_idx = offsets_to_row_indices(row_offsets)
    keys = (
        levels[token_idx].astype(np.uint64) << _LEVEL_SHIFT
        | tokens[token_idx] >> 64 - _LEVEL_SHIFT
    )
    for row_keys in np.split(keys, row_offsets[1:-1]):
        row_keys.sort()

    # A class-k group can share k - 1 tokens without sharing a signature, so the total across
    # groups must stay below the required overlap.
    classes = 1 + np.searchsorted(CLASS_LEVELS, (keys >> _LEVEL_SHIFT).view(np.int64))
    group_counts = ((_ceil_fraction(threshold, 1 << bands) - 1) // 3)[row_idx]
    classes[group_counts == 0] = 1
    group_idx = (keys & 2**32 - 1).view(np.int64) % np.maximum(group_counts, 1)
    group_keys = row_idx << 34 | classes << 32 | group_idx * (classes > 1)
    group_order = np.argsort(group_keys, kind="stable")
    group_starts = find_run_starts(group_keys[group_order])
    rank_in_group = np.empty(len(keys), np.int64)
    rank_in_group[group_order] = concat_ranges(
        np.ones_like(group_starts), np.diff(group_starts, append=len(keys))
    )

    # If n tokens in a prefix complete a combination, it retains a signature after n - 1 removals.
    completions = lengths_to_offsets(rank_in_group >= classes)
    max_overlap = shared_counts[set_ids][row_idx] - (
        completions[:-1] - completions[row_offsets[row_idx]]
    )
    min_overlap_larger = _ceil_fraction(2 * threshold / (1 + threshold), sizes[set_ids])
    in_short_prefix = (max_overlap >= min_overlap_larger[row_idx]) & (
        sizes[set_ids] >> bands == 1
    )[row_idx]
    prefix_idx = group_order[
        (max_overlap >= min_overlap[set_ids][row_idx])[group_order]
    ]

    group_offsets = np.append(find_run_starts(group_keys[prefix_idx]), len(prefix_idx))
    num_following = (
        np.repeat(group_offsets[1:], np.diff(group_offsets))
        - np.arange(len(prefix_idx))
        - 1
    )
    hashes, last_idx = _combinations(
        keys[prefix_idx], classes[prefix_idx], num_following
    )
    last_idx = prefix_idx[last_idx]
    signatures = (
        hashes * HASH_MULTIPLIER + bands[row_idx[last_idx]].view(np.uint64)
    ) << 1 | in_short_prefix[last_idx]
    signature_set_ids = set_ids[row_idx[last_idx]]
    counts = np.bincount(signature_set_ids, minlength=len(sizes))
    return signatures[np.argsort(signature_set_ids, kind="stable")].view(
        np.int64
    ), lengths_to_offsets(counts)
