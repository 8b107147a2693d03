"""Batch text encoding with the Hugging Face tokenizers library."""

import json
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardrisk.llm.batches import lengths_to_offsets, to_binary
from cardrisk.llm.pieces import SegmentCache, safe_cuts

_SEGMENTS_PER_CALL = 256

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_by_pattern(tokenizer: Tokenizer) -> bool:
    """Return whether preprocessing only splits on plain special tokens and the ByteLevel regex."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return all(config.get(name) == value for name, value in expected.items()) and all(
        token.special and not (token.lstrip or token.rstrip or token.single_word)
        for token in tokenizer.get_added_tokens_decoder().values()
    )


def _find_cuts_around_special_tokens(
    special_pattern: re.Pattern[bytes], data: bytes
) -> np.ndarray:
    """Return a mask of safe split points, with each special token in its own segment."""
    cuts = safe_cuts(data)
    for start, end in map(re.Match.span, special_pattern.finditer(data)):
        cuts[start:end] = False
        cuts[start] = cuts[end] = True
    return cuts


def make_batch_encoder(tokenizer: Tokenizer, cache_bytes: int) -> Encoder:
    """Build a function that encodes a batch of texts into token ids and offsets.

    If the tokenizer allows it, segments are cached so that repeats are encoded only once. If it
    parses special tokens, no special token string may span two consecutive texts.
    """

    def encode_segments(segments: list[bytes]) -> Iterator[bytes]:
        for batch in batched(map(bytes.decode, segments), _SEGMENTS_PER_CALL):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            packed = to_binary(np.array(encoding.ids, "<i4"), offsets)
            yield from packed.to_numpy(zero_copy_only=False)

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            list(map(len, ids))
        )

    if not _splits_by_pattern(tokenizer):
        return encode_texts
    special_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.encode_special_tokens or not special_tokens:
        return SegmentCache(encode_segments, cache_bytes).encode
    special_pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    return SegmentCache(
        encode_segments,
        cache_bytes,
        partial(_find_cuts_around_special_tokens, special_pattern),
    ).encode
