"""Tests for the range coder and token files: lossless round trips and corruption detection."""

import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardrisk.llm.pieces import resolve_tokenizer_path
from cardrisk.llm.queries import TOKENIZER, token_stream
from cardrisk.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    compress,
    decompress,
)
from cardrisk.llm.token_files import read_token_files, write_token_files
from cardrisk.session import session_settings
from tests.compare import to_multiset, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

RNG = np.random.default_rng(0)
TOKEN_STREAMS = {
    "nothing": np.zeros(0, int),
    "one id": np.array([7]),
    "zeros": np.zeros(3_000, int),
    "extremes": RNG.choice([0, MAX_ALPHABET - 1], 513),
    "noise": RNG.integers(0, 50_000, 100_001),
    "skewed": RNG.zipf(1.3, 300_000) % 50_000,
}


@pytest.mark.parametrize("name", TOKEN_STREAMS)
def test_compression_round_trip(name):
    assert np.array_equal(
        decompress(compress(TOKEN_STREAMS[name])), TOKEN_STREAMS[name]
    )


def bits_per_id(ids: np.ndarray) -> float:
    return 8 * len(compress(ids)) / len(ids)


def test_compression_exploits_each_context_order():
    cycle = RNG.permutation(1_000)
    with_separators = np.column_stack([cycle, np.full(1_000, 1_000)]).reshape(-1)
    assert bits_per_id(RNG.choice([5, 40_000], 100_000)) < 1.5
    assert bits_per_id(np.tile(cycle, 100)) < 1
    assert bits_per_id(np.tile(with_separators, 50)) < 1


@pytest.mark.parametrize("place", [0, 5, 14, 40, -1])
def test_decompress_rejects_corrupt_block(place):
    block = bytearray(compress(np.arange(100)))
    block[place] ^= 1
    with pytest.raises(CorruptBlockError):
        decompress(bytes(block))


@pytest.mark.parametrize("value", [-1, MAX_ALPHABET])
def test_compress_rejects_out_of_range_ids(value):
    with pytest.raises(ValueError):
        compress(np.array([value]))


def make_encoder(tokenizer_name: str):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order_across_partitions_and_blocks(
    spark, folder, name
):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_TEXTS[5] + EDGE_CASE_TEXTS[6], k=40))
        for _ in range(100)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 30_000)]),
        (None, "first"),
        *[(-5, "b")] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows[::-1]), "part", "block", "_origin"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs_df,
            folder / "ids",
            resolve_tokenizer_path(name),
            end_id=2,
            block_ids=300,
        )
    token_table = read_token_files(folder / "ids").toArrow()
    encode = make_encoder(name)
    expected = [(doc_id, encode(text)) for doc_id, text in [*rows[-3:], *rows[:-3]]]
    sorted_rows = to_dicts(token_table.sort_by("start"))
    offset = 0
    assert [(row["doc_id"], row["token_ids"]) for row in sorted_rows] == expected
    for row in sorted_rows:
        assert (row["start"], row["n_tokens"]) == (offset, len(row["token_ids"]))
        offset += row["n_tokens"]


def test_token_stream_index_matches_reference_on_sample(spark, sample_dir):
    encode = make_encoder(TOKENIZER)
    expected = {}
    offset = 0
    for row in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = encode(row["text"])
        expected[
            row["doc_id"],
            offset,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        ] = 1
        offset += len(ids)
    assert to_multiset(token_stream(spark, sample_dir)) == expected


def test_empty_input_yields_no_documents(spark, folder):
    write_token_files(
        make_documents(spark, []),
        folder / "ids",
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
    )
    assert read_token_files(folder / "ids").isEmpty()
