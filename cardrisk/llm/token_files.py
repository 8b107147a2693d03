"""Write a corpus as a single compressed stream of token ids, and read it back.

The stream is a sequence of independently decodable, range-coded blocks of whole documents. Blocks
are stored as rows of uncompressed Parquet files, so Spark can commit and split them on any file
system. Each row holds the encoded ``block``, the ``doc_ids`` and ``lengths`` of its documents, the
id of the partition that wrote it (``part``), and its token ``offset`` within that partition.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from cardrisk.folders import Folder
from cardrisk.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    prepare_workers,
    iter_slices,
    to_lists,
)
from cardrisk.llm.columns import sanitize_text
from cardrisk.llm.range_coder import CorruptBlockError, compress, decompress, ids_crc32
from cardrisk.llm.tokenizing import Encoder, make_batch_encoder, load_tokenizer
from cardrisk.operators.ordering import repartition_by_range

_BLOCK_SCHEMA = "part int, offset long, n_ids long, doc_ids array<long>, lengths array<int>, block binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Rows are several megabytes each and already compressed, so flush row groups every few rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_CACHE_BYTES = 192 * 2**20

Document = tuple[int | None, np.ndarray]


@lru_cache(1)
def _load_encoder(tokenizer_path: str) -> Encoder:
    tokenizer = load_tokenizer(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return make_batch_encoder(tokenizer, _CACHE_BYTES)


def _tokenize_batch(
    batch: pa.RecordBatch, encode: Encoder, end_id: int
) -> Iterator[Document]:
    doc_ids = iter(batch["doc_id"].to_pylist())
    for texts in iter_slices(batch["text"], 2 * BATCH_BYTES):
        ids, offsets = encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        for doc_tokens in np.split(
            terminated_ids, offsets[1:-1] + np.arange(1, len(texts))
        ):
            yield next(doc_ids), doc_tokens


def _group_into_blocks(
    documents: Iterable[Document], block_ids: int
) -> Iterator[list[Document]]:
    block, size = [], 0
    for document in documents:
        block.append(document)
        size += len(document[1])
        if size >= block_ids:
            yield block
            block, size = [], 0
    if block:
        yield block


def write_token_files(
    docs: DataFrame,
    target: Folder,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 2**21,
) -> None:
    """Tokenize documents and write the token ids to a new folder, sorted by ascending ``doc_id``.

    Every document is terminated with ``end_id``, so a null or empty text yields only that id.
    Special token strings in a text are encoded as ordinary text. Null ids sort first, ties are
    broken by a hash of the text, and duplicate rows are preserved. A block is closed once it holds
    at least ``block_ids`` tokens; documents are never split, regardless of length. Empty input
    produces a folder with no blocks.
    """
    prepare_workers(docs.sparkSession)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, offset = _load_encoder(tokenizer_path), 0
        documents = chain.from_iterable(
            _tokenize_batch(batch, encode, end_id) for batch in batches
        )
        for block in _group_into_blocks(documents, block_ids):
            doc_ids, token_arrays = zip(*block)
            ids = np.concatenate(token_arrays)
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": pa.array(
                        [list(map(len, token_arrays))], pa.list_(pa.int32())
                    ),
                    "block": [compress(ids)],
                }
            )
            offset += len(ids)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = repartition_by_range(texts, sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks = sorted_texts.mapInArrow(
        encode_blocks, _BLOCK_SCHEMA.removeprefix("part int, ")
    )
    with_partition_id = blocks.select(spark_partition_id().alias("part"), "*")
    with_partition_id.write.options(**_PARQUET_OPTIONS).parquet(target.path)


def read_token_files(source: Folder, with_ids: bool = True) -> DataFrame:
    """Decode token files into one row per document. A corrupt block fails the job.

    Returns ``doc_id``, ``start`` (the token offset in the stream), ``n_tokens`` (including the end
    id), ``ids_crc32`` and, if ``with_ids`` is set, ``token_ids``. Only one token count per
    partition is collected to the driver.
    """
    prepare_workers(source.spark)
    blocks = source.read(StructType.fromDDL(_BLOCK_SCHEMA))
    part_sizes = dict(sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect()))
    part_starts = dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
            ids = decompress(row["block"].as_py())
            offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the documents' lengths don't add up to the block's"
                )
            columns = {
                "doc_id": row["doc_ids"].values,
                "start": part_starts[row["part"].as_py()]
                + row["offset"].as_py()
                + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": list(map(ids_crc32, np.split(ids, offsets[1:-1]))),
            }
            if with_ids:
                columns["token_ids"] = to_lists(ids, offsets)
            yield pa.record_batch(columns)

    return blocks.mapInArrow(
        decode_blocks, _DOCUMENT_SCHEMA + ", token_ids array<int>" * with_ids
    )
