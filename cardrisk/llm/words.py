"""Compute 64-bit hashes of the words and word n-grams in texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cardrisk.llm.batches import from_lists, lengths_to_offsets, concat_ranges, to_lists

# 2**64 divided by the golden ratio: an odd multiplier with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, word indices and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def hash_whitespace_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of ASCII-lowercased words, split on ASCII whitespace."""
    vocabulary, indices, offsets = split_words(pc.ascii_lower(texts))
    return _hash_words(vocabulary)[indices], offsets


def hash_alphanumeric_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of lowercased sequences of Unicode letters, marks and digits."""
    vocabulary, indices, offsets = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+", " "
    )
    hashes, word_offsets = from_lists(
        to_lists(*hash_whitespace_words(normalized)).take(indices)
    )
    return hashes, word_offsets[offsets]


def compute_rolling_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a Karp-Rabin hash for each full sliding window of ``length`` words."""
    window_count = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:window_count].copy()
    for step in range(1, length):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[step : step + window_count]
    return hashes ^ (hashes >> 32)


def build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes, with per-text offsets.

    A shingle is ``length`` consecutive whitespace-delimited words. A shorter text yields a single
    shingle of all its words, and a text with no words yields none.
    """
    word_hashes, offsets = hash_whitespace_words(texts)
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(length - word_counts, 0), 0)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - length + 1, 0)
    shingles = compute_rolling_hashes(padded, length)[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][shingle_counts > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)
