"""Run NumPy code over texts inside Spark tasks, in batches of bounded byte size.

The values for a batch of texts are stored in one flat array. ``offsets`` has ``len(texts) + 1``
entries, and the values for text ``i`` are ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from cardrisk.llm.columns import sanitize_text
from cardrisk.workspace import ship_library

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size, unless a limit is already set."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = 2 * BATCH_BYTES,
    slice_rows: int = 2**16,
) -> Column:
    """Apply ``func`` to sanitized, null-free slices of the ``text`` column in an Arrow UDF."""
    prepare_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_slices(texts, slice_bytes, slice_rows)]
        )

    return arrow_udf(apply, return_type)(sanitize_text())


def iter_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 2**16
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts. A slice exceeds ``max_bytes`` by at most one text."""
    weights = np.maximum(pc.binary_length(texts).to_numpy(), -(-max_bytes // max_rows))
    slice_ids = lengths_to_offsets(weights)[:-1] // max_bytes
    for start, stop in pairwise([*find_run_starts(slice_ids), len(texts)]):
        yield texts[start:stop]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` split at ``offsets``, without copying the data."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def from_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array that has no nulls."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to Unicode code points and offsets."""
    utf32_bytes = from_binary(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4").astype(np.intp), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def translate(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map code points through ``func``, calling it once per distinct character."""
    lookup = np.bincount(code_points)
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [func(chr(code_point)) for code_point in distinct_points]
    return lookup[code_points]
