"""Encode texts into byte-level BPE ids, decode them, and edit them in encoded form.

The vocabulary is a rank file, whose path must be valid on the executors. Each match of the split
pattern is encoded independently and there are no special tokens. All operators here work row by row
without a shuffle: duplicate rows are preserved, empty input gives empty output, and null texts and
null id lists are treated as empty.
"""

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cardrisk.llm.batches import (
    from_binary,
    from_lists,
    map_texts,
    prepare_workers,
    to_binary,
    to_lists,
)
from cardrisk.llm.columns import sanitize_text
from cardrisk.llm.pieces import SPLIT_PATTERN, SegmentCache, safe_cuts
from cardrisk.llm.prefix_table import PrefixTable, Vocabulary

_CACHE_BYTES = 48 * 2**20

# A split point at least this many bytes after an edit is unaffected by it.
_CUT_CONTEXT = 4


class _Codec:
    def __init__(self, ranks_path: str) -> None:
        self._vocabulary = Vocabulary.from_file(ranks_path)
        tokens = self._vocabulary.tokens
        self._spellings = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        self.encode = SegmentCache(self._encode_stretches, _CACHE_BYTES).encode

    def _encode_stretches(self, segments: list[bytes]) -> Iterator[bytes]:
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        table = PrefixTable(self._vocabulary)
        for segment in segments:
            ids = []
            for match in pretokenize(segment.decode()):
                ids += table.encode(match.encode())
            yield struct.pack(f"<{len(ids)}i", *ids)

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        token_bytes = self._spellings.take(ids)
        if token_bytes.null_count:
            raise ValueError("an id is not in the vocabulary")
        return from_binary(token_bytes)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, byte_offsets = self._spell(ids)
        return to_binary(data, byte_offsets[offsets])

    def edit(
        self, ids: np.ndarray, start: int | None, stop: int | None, replacement: str
    ) -> np.ndarray:
        token_bytes, byte_offsets = self._spell(ids)
        data = token_bytes.tobytes()
        text = data.decode()
        start, stop = (len(text[:char_index].encode()) for char_index in (start, stop))
        stop = max(start, stop)
        split_points = np.flatnonzero(safe_cuts(data))
        left = split_points[split_points < start].max(initial=0)
        right = split_points[split_points >= stop + _CUT_CONTEXT].min(initial=len(data))
        (packed_ids,) = self._encode_stretches(
            [data[left:start] + replacement.encode() + data[stop:right]]
        )
        start_token, stop_token = np.searchsorted(byte_offsets, [left, right])
        return np.concatenate(
            [ids[:start_token], np.frombuffer(packed_ids, "<i4"), ids[stop_token:]]
        )


@lru_cache(1)
def _load_codec(ranks_path: str) -> _Codec:
    return _Codec(ranks_path)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        return to_lists(*_load_codec(ranks_path).encode(texts))

    return docs.withColumn(
        "token_ids", map_texts(docs.sparkSession, encode_batch, "array<int>")
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. An unknown id fails the job."""
    prepare_workers(df.sparkSession)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _load_codec(ranks_path).decode(*from_lists(ids))

    return df.withColumn("decoded", arrow_udf(decode_batch, "binary")("token_ids"))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` and ``decoded`` bytes.

    Packed ids are little-endian 32-bit integers.
    """

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        codec = _load_codec(ranks_path)
        ids, offsets = codec.encode(texts)
        fields = [to_binary(ids, offsets), codec.decode(ids, offsets)]
        return pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

    result = map_texts(
        docs.sparkSession, round_trip_batch, "packed_ids binary, decoded binary"
    )
    return docs.select("doc_id", result.alias("trip")).select("doc_id", "trip.*")


def edit(df: DataFrame, ranks_path: str) -> DataFrame:
    """Apply a text edit to ``token_ids``, re-encoding only the words around it.

    The characters from ``edit_start`` to ``edit_stop`` (Python slice semantics) are replaced with
    ``edit_text``. A null position means the end of the text, so set both to null to append.
    """
    prepare_workers(df.sparkSession)

    def edit_batch(
        ids: pa.Array, starts: pa.Array, stops: pa.Array, replacements: pa.Array
    ) -> pa.Array:
        values, offsets = from_lists(ids)
        edit_args = (column.to_pylist() for column in (starts, stops, replacements))
        results = map(
            _load_codec(ranks_path).edit, np.split(values, offsets[1:-1]), *edit_args
        )
        return pa.array(list(results), pa.list_(pa.int32()))

    input_cols = ("token_ids", "edit_start", "edit_stop", sanitize_text("edit_text"))
    return df.withColumn("token_ids", arrow_udf(edit_batch, "array<int>")(*input_cols))
