"""Cache token ids to avoid re-encoding repeated text segments.

A byte-level BPE tokenizer pre-tokenizes text with a regex and encodes each match independently.
Text can therefore be split at any guaranteed match boundary, producing short segments that repeat
frequently.
"""

import os
import string
from collections.abc import Callable, Collection, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardrisk.llm.batches import from_binary, to_binary

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_ENTRY_OVERHEAD_BYTES = 130


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Executors open the file directly, so it must exist on every node.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _byte_membership_mask(data: bytes, byte_values: Iterable[int]) -> np.ndarray:
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(byte_values)] = 1
    return np.frombuffer(data.translate(lookup_table.tobytes()), bool)


def safe_cuts(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where UTF-8 text can be split without changing any regex match.

    The mask covers the position before each byte, plus the end of the text. A split is safe where
    whitespace begins, where punctuation follows an ASCII letter or digit, and after an isolated
    newline. Each entry depends only on the byte at that offset and the four before it.
    """
    is_space_lead = _byte_membership_mask(data, _MULTIBYTE_SPACE_LEAD_BYTES)
    is_non_space = _byte_membership_mask(data, range(0x21, 0x100)) & ~is_space_lead
    is_non_space[1:] &= ~is_space_lead[:-1]
    is_non_space[2:] &= ~is_space_lead[:-2]
    is_alphanumeric = _byte_membership_mask(
        data, (string.ascii_letters + string.digits).encode()
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_non_space[:-1] & _byte_membership_mask(data, string.whitespace.encode())[1:]
    )
    is_boundary[1:-1] |= (
        is_alphanumeric[:-1]
        & _byte_membership_mask(data, string.punctuation.encode())[1:]
    )
    is_boundary[2:-1] |= (
        is_non_space[:-2] & _byte_membership_mask(data, b"\n")[1:-1] & is_non_space[2:]
    )
    return is_boundary


def _estimate_cache_bytes(
    segments: Collection[bytes], packed_ids: Iterable[bytes]
) -> int:
    return (
        _ENTRY_OVERHEAD_BYTES * len(segments)
        + sum(map(len, segments))
        + sum(map(len, packed_ids))
    )


class SegmentCache:
    """Encode texts using a cache of token ids per segment.

    ``encode_segments`` receives the uncached segments in sorted order and returns their token ids,
    packed as little-endian 32-bit integers. When full, the cache evicts its newer half, since
    frequent segments tend to be seen first.
    """

    def __init__(
        self,
        encode_segments: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int,
        find_boundaries: Callable[[bytes], np.ndarray] = safe_cuts,
    ) -> None:
        self._encode_stretches = encode_segments
        self._max_bytes = max_bytes
        self._cuts = find_boundaries
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        data, offsets = from_binary(texts)
        is_boundary = self._cuts(data.tobytes())
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary(data, segment_offsets).dictionary_encode()
        packed_ids, id_offsets = from_binary(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return (
            packed_ids.view("<i4"),
            id_offsets[np.searchsorted(segment_offsets, offsets)] // 4,
        )

    def _look_up(self, unique_segments: pa.Array) -> pa.Array:
        while self._bytes > self._max_bytes:
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._bytes = _estimate_cache_bytes(self._known, self._known.values())
        segments = unique_segments.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, segments)), pa.binary())
        miss_indices = pc.indices_nonzero(cached_ids.is_null())
        miss_indices = miss_indices.take(
            pc.sort_indices(unique_segments.take(miss_indices))
        ).to_numpy()
        new_segments = segments[miss_indices].tolist()
        new_ids = list(self._encode_stretches(new_segments))
        self._known.update(zip(new_segments, new_ids, strict=True))
        self._bytes += _estimate_cache_bytes(new_segments, new_ids)
        indices = np.arange(len(cached_ids))
        indices[miss_indices] = len(cached_ids) + np.arange(len(new_segments))
        return pa.concat_arrays([cached_ids, pa.array(new_ids, pa.binary())]).take(
            indices
        )
