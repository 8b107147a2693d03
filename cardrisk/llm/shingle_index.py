"""Compute shingle document frequencies and generate signatures for each distinct text.

Exploding to one row per shingle would produce many times the corpus size. Instead, texts are hash
partitioned into chunks. Each chunk sends its distinct shingles and their counts to their buckets,
using one row per bucket and five bytes per shingle, and receives one byte per shingle in response.
A hot shingle therefore costs one entry per chunk. Beyond a few terabytes, each row holds a single
shingle and the cost is that of a plain count aggregation.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from cardrisk.llm.batches import (
    count_values,
    from_binary,
    factorize,
    lengths_to_offsets,
    offsets_to_row_indices,
    prepare_workers,
    concat_ranges,
    to_binary,
    to_lists,
)
from cardrisk.llm.columns import digest, sanitize_text
from cardrisk.llm.signatures import frequency_level, compute_signatures
from cardrisk.llm.words import build_shingle_sets

CHUNK_BYTES = 6 * 2**20

_ROW_BYTES = 64
_MAX_COUNT = 255
_SERIAL_BITS = 49
_INDEXED = (
    "digest binary, first_id long, copies long, node long, size long, shared long,"
    " signatures array<long>, tokens array<long>"
)


def _get_column_array(rows: pa.Table, name: str) -> pa.Array:
    return rows[name].combine_chunks()


def _build_level_requests(length: int, num_buckets: int, chunk: pa.Table) -> pa.Table:
    """Range partition a chunk's shingle hashes into buckets by their high 32 bits.

    Only the low 32 bits are sent, and counts are capped at one byte. Both can only change the
    shingle order, consistently across all texts, and never make a shared shingle appear unique.
    """
    shingles, counts = count_values(
        build_shingle_sets(_get_column_array(chunk, "text"), length)[0]
    )
    bucket, sizes = count_values(
        ((shingles >> 32) * num_buckets >> 32).astype(np.int32)
    )
    offsets = lengths_to_offsets(sizes)
    return pa.table(
        {
            "bucket": bucket,
            "chunk": np.full(len(bucket), chunk["chunk"][0].as_py(), np.int32),
            "shingles": to_binary(shingles.astype(np.uint32), offsets),
            "counts": to_binary(
                np.minimum(counts, _MAX_COUNT).astype(np.uint8), offsets
            ),
        }
    )


def _build_level_responses(bucket: pa.Table) -> pa.Table:
    """Return the frequency levels of the shingles each chunk requested, in request order."""
    counts, offsets = from_binary(_get_column_array(bucket, "counts"))
    _, shingle_indices = factorize(
        from_binary(_get_column_array(bucket, "shingles"))[0].view(np.uint32)
    )
    levels = frequency_level(np.bincount(shingle_indices, counts))[shingle_indices]
    return bucket.select(["bucket", "chunk"]).append_column(
        "levels", to_binary(levels, offsets)
    )


def _build_signature_table(
    length: int,
    threshold: Fraction,
    num_chunks: int,
    chunk: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    chunk = chunk.sort_by("digest")
    tokens, offsets = build_shingle_sets(_get_column_array(chunk, "text"), length)
    distinct_levels, _ = from_binary(
        _get_column_array(answers.sort_by("bucket"), "levels")
    )
    is_shared = distinct_levels > 0
    shared_indices = (
        pc.index_in(tokens, pa.array(count_values(tokens)[0][is_shared]))
        .fill_null(-1)
        .to_numpy()
    )
    levels = np.append(distinct_levels[is_shared], np.uint8(0))[shared_indices]
    signatures, signature_offsets = compute_signatures(
        tokens, levels, offsets, threshold
    )

    sizes = np.diff(offsets)
    row_indices = offsets_to_row_indices(offsets)
    output_sizes = sizes * (np.diff(signature_offsets) > 0)
    mean_level = np.bincount(row_indices, levels, len(chunk)) / np.maximum(sizes, 1)
    rarity = (128 * (64 - mean_level)).astype(np.int64)
    serial_ids = np.arange(len(chunk)) * num_chunks + chunk["chunk"].to_numpy()
    return pa.table(
        {
            "digest": chunk["digest"],
            "first_id": chunk["first_id"],
            "copies": chunk["copies"],
            "node": rarity << _SERIAL_BITS | serial_ids,
            "size": sizes,
            "shared": np.bincount(row_indices[levels > 0], minlength=len(chunk)),
            "signatures": to_lists(signatures, signature_offsets),
            "tokens": to_lists(
                tokens[concat_ranges(offsets[:-1], output_sizes)].view(np.int64),
                lengths_to_offsets(output_sizes),
            ),
        }
    )


def index_texts(docs: DataFrame, length: int, threshold: Fraction) -> DataFrame:
    """Build an index with one row per distinct text, so exact duplicates are processed once.

    Each row has the text's ``digest``, occurrence count (``copies``), minimum document id
    (``first_id``), shingle set ``size``, number of shingles ``shared`` with other texts, and
    ``signatures``. ``tokens`` holds the shingle set only if the text has signatures. ``node`` is a
    unique id that is lower for texts with more frequent shingles, so the minimum in a group of
    near-duplicates identifies the most representative text.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0] or 0
    )
    num_chunks = total_bytes // CHUNK_BYTES + 1
    num_partitions = min(
        num_chunks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    distinct_texts = (
        docs.groupBy(sanitize_text().alias("text"))
        .agg(
            F.min(col("doc_id").cast("long")).alias("first_id"),
            count("*").alias("copies"),
        )
        .withColumn("digest", digest(col("text")))
        .withColumn("chunk", pmod(xxhash64("digest"), lit(num_chunks)).cast("int"))
    )
    partitioned_texts = distinct_texts.repartitionById(num_partitions, "chunk")

    def build_requests(chunk: pa.Table) -> pa.Table:
        return _build_level_requests(length, num_chunks, chunk)

    def build_signatures(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return _build_signature_table(length, threshold, num_chunks, chunk, answers)

    requests = partitioned_texts.groupBy("chunk").applyInArrow(
        build_requests, "bucket int, chunk int, shingles binary, counts binary"
    )
    requests_by_bucket = requests.repartitionById(num_partitions, "bucket").groupBy(
        "bucket"
    )
    responses = requests_by_bucket.applyInArrow(
        _build_level_responses, "bucket int, chunk int, levels binary"
    )
    responses_by_chunk = responses.repartitionById(num_partitions, "chunk").groupBy(
        "chunk"
    )
    return (
        partitioned_texts.groupBy("chunk")
        .cogroup(responses_by_chunk)
        .applyInArrow(build_signatures, _INDEXED)
    )
