"""Tests for byte pair encoding against a naive reference implementation and tiktoken."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cardrisk.llm import bpe
from cardrisk.llm.batches import to_lists
from cardrisk.llm.pieces import (
    SPLIT_PATTERN,
    SegmentCache,
    safe_cuts,
    resolve_tokenizer_path,
)
from cardrisk.llm.prefix_table import PrefixTable, Vocabulary
from cardrisk.llm.queries import MULTILINGUAL_RANKS, bpe_round_trip
from cardrisk.schemas import INT, TEXT, build_schema
from tests.compare import to_multiset, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.rows import make_df

EDGE_CASE_CHARS = (
    "  \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'''stlldréà語の😀“12٣.,!-_"
)


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return resolve_tokenizer_path(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    ranks = Vocabulary.from_file(ranks_path).ranks
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def reference_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in data]
    while merges := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, pos = min(merges)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_reference_after_appends_and_edits_with_random_ranks(seed):
    rng = random.Random(seed)

    def random_bytes(min_length: int, max_length: int) -> bytes:
        return bytes(rng.choices(b"aab", k=rng.randint(min_length, max_length)))

    tokens = [bytes([byte]) for byte in range(256)] + [
        random_bytes(2, 5) for _ in range(30)
    ]
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
    table, data = PrefixTable(Vocabulary(ranks)), b""
    for _ in range(30):
        table.append(suffix := random_bytes(0, 6))
        data += suffix
        assert table.ids() == reference_bpe_encode(data, ranks)
        start = rng.randint(0, len(data))
        stop = min(start + rng.randint(0, 3), len(data))
        replacement = random_bytes(0, 3)
        table.replace(start, stop, replacement)
        data = data[:start] + replacement + data[stop:]
        assert table.ids() == reference_bpe_encode(data, ranks)


def test_edit_recomputes_only_nearby_entries(ranks_path):
    vocabulary = Vocabulary.from_file(ranks_path)
    table = PrefixTable(vocabulary)
    table.append(generate_text(1, 3_000).replace(" ", "").encode())
    vocabulary.may_follow.cache_clear()
    table.replace(100, 103, b"edited")
    assert 0 < sum(vocabulary.may_follow.cache_info()[:2]) < 500


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text(st.sampled_from(EDGE_CASE_CHARS), max_size=12))
def test_safe_cuts_preserve_regex_matches(text):
    data = text.encode()
    find_matches = regex.compile(SPLIT_PATTERN).findall
    for offset in safe_cuts(data).nonzero()[0]:
        assert find_matches(data[:offset].decode()) + find_matches(
            data[offset:].decode()
        ) == find_matches(text)


def test_full_cache_does_not_change_results():
    cache = SegmentCache(
        lambda segments: [struct.pack("<i", len(segment)) for segment in segments], 0
    )
    for _ in range(2):
        assert to_lists(*cache.encode(pa.array(["a bb, a", ""]))).to_pylist() == [
            [1, 3, 1, 2],
            [],
        ]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks_path, expected_ids):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(EDGE_CASE_CHARS, k=30)) for _ in range(300)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_text(2, 100_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "token_ids", "decoded")
    result = bpe.decode(bpe.encode(docs, ranks_path), ranks_path)
    assert to_multiset(result.drop("token_ids", "decoded")) == to_multiset(
        docs.drop("token_ids", "decoded")
    )
    for row in to_dicts(result):
        assert row["token_ids"] == expected_ids(row["text"])
        assert row["decoded"] == (row["text"] or "").encode()


def test_incremental_edit_matches_full_reencoding(spark, ranks_path, expected_ids):
    rng = random.Random(1)
    schema = build_schema(text=TEXT, edit_start=INT, edit_stop=INT, edit_text=TEXT)
    edits = [
        (None,) * 4,
        ("it", None, None, "'s"),
        ("abc", 2, 1, "-"),
        ("ab", 1, 9, ""),
    ]
    for _ in range(500):
        text, replacement = (
            "".join(rng.choices(EDGE_CASE_CHARS, k=size))
            for size in (30, rng.randint(0, 3))
        )
        start = rng.randint(0, 30)
        edits.append((text, start, start + rng.randint(0, 4), replacement))
    edits_df = make_df(spark, [dict(zip(schema.names, edit)) for edit in edits], schema)
    for text, start, stop, replacement, ids in bpe.edit(
        bpe.encode(edits_df, ranks_path), ranks_path
    ).collect():
        text = text or ""
        suffix_start = max(len(text[:start]), len(text[:stop]))
        assert ids == expected_ids(
            text[:start] + (replacement or "") + text[suffix_start:]
        )


def test_sample_digests_match_reference(spark, sample_dir, expected_ids):
    def compute_digests(row: dict) -> tuple:
        ids = expected_ids(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    expected = map(compute_digests, read_sample_rows(sample_dir, "documents"))
    assert to_multiset(bpe_round_trip(spark, sample_dir)) == dict.fromkeys(expected, 1)


def test_handles_empty_input_and_nulls(spark, ranks_path):
    assert bpe.encode(make_documents(spark, []), ranks_path).isEmpty()
    assert to_multiset(
        bpe.round_trip(make_documents(spark, [(1, None)]), ranks_path)
    ) == {(1, b"", b""): 1}
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids")
    assert to_multiset(bpe.decode(null_ids_df, ranks_path)) == {(None, b""): 1}
