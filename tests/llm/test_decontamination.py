"""Tests for decontamination against brute-force greedy tiling. All benchmark items are synthetic."""

import math
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cardrisk.llm import decontamination
from cardrisk.llm.decontamination import (
    TilingConfig,
    measure_contamination,
    decontaminate,
    find_leaks,
)
from cardrisk.llm.queries import benchmark_contamination
from cardrisk.llm.tiling import greedy_tiles
from tests.compare import to_multiset, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_documents(spark, items).withColumnRenamed("doc_id", "item_id"), "item"
    )


def reference_greedy_tiling(first: list, second: list, min_match: int) -> list[tuple]:
    first = [*first, None]
    second = [*second, None]
    tiles = []
    while True:
        best = (0, 0, 0)
        for i, j in product(range(len(first)), range(len(second))):
            length = 0
            while first[i + length] == second[j + length] is not None:
                length += 1
            best = max(best, (i, j, length), key=lambda tile: tile[2])
        i, j, length = best
        if length < min_match:
            return tiles
        first[i : i + length] = second[j : j + length] = [None] * length
        tiles.append(best)


@pytest.mark.parametrize("min_match", [1, 2, 4])
def test_greedy_tiles_match_reference(min_match):
    rng = random.Random(min_match)
    for _ in range(200):
        first, second = (
            rng.choices([1, 1, 2, -3], k=rng.randint(0, 30)) for _ in range(2)
        )
        assert greedy_tiles(first, second, min_match) == reference_greedy_tiling(
            first, second, min_match
        )


@pytest.mark.parametrize(
    ("stock_items", "bitmap_bits", "lane"), [(16, 2**28, 2_048), (1, 64, 3)]
)
def test_candidate_filters_have_no_false_negatives(
    spark, monkeypatch, stock_items, bitmap_bits, lane
):
    monkeypatch.setattr(decontamination, "_ITEMS_PER_LANE", lane)
    monkeypatch.setattr(decontamination, "_STOCK_ITEMS", stock_items)
    monkeypatch.setattr(decontamination, "_MAX_BITMAP_BITS", bitmap_bits)
    rng, expected = random.Random(0), {}
    items = [rng.choices("abcdef", k=rng.randint(1, 12)) for _ in range(20)]
    texts = [rng.choices("abcdefg", k=rng.randint(0, 60)) for _ in range(40)]
    for (doc_id, words), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = reference_greedy_tiling(item, words, 3)
        covered = sum(length for *_, length in tiles)
        if covered >= max(math.ceil(len(item) / 2), min(len(item), 4)):
            expected[doc_id, item_id, covered / len(item), tuple(tiles)] = 1
    docs = make_documents(spark, list(enumerate(map(" ".join, texts))))
    benchmark_df = make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    result = find_leaks(docs, benchmark_df, TilingConfig(min_match=3, min_words=4))
    assert len(expected) > 20 and to_multiset(result) == expected


def test_tiling_searches_only_matching_excerpt_of_full_benchmark_copy(monkeypatch):
    excerpt_lengths = []

    def spy_greedy_tiles(item, excerpt, min_match):
        excerpt_lengths.append(len(excerpt))
        return greedy_tiles(item, excerpt, min_match)

    monkeypatch.setattr(decontamination, "greedy_tiles", spy_greedy_tiles)
    items = np.random.default_rng(0).integers(1, 2**62, (500, 40))
    words = items.reshape(-1)
    positions = np.arange(items.size)
    result = list(
        decontamination._tile_items(pa.array(items.tolist()), words, positions, 4)
    )
    assert result == [[(0, 40 * index, 40)] for index in range(500)]
    assert excerpt_lengths == [40] * 500


def test_detects_every_item_in_full_benchmark_copy(spark):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(5_000)]
    docs = make_documents(
        spark, [(1, "\n".join(text for _, text in items)), (2, generate_text(5_000))]
    )
    result = find_leaks(docs, make_benchmark_df(spark, items))
    assert to_multiset(result) == {
        (1, item_id, 1.0, ((0, 20 * item_id, 20),)): 1 for item_id, _ in items
    }


def test_handles_edge_case_rows_and_obfuscated_passages(spark):
    item = generate_text(1, 40) + " Été naïve."
    sentences = item.split(". ")
    contaminated_rows = [
        (20, " filler ".join(reversed(sentences))),
        (21, item.upper().replace(" ", ",\u00a0")),
        (22, f"{generate_text(2, 60_000)} {item}"),
        *[(None, item)] * 2,
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, sentences[0]),
        (None, generate_text(3)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, contaminated_rows + clean_rows), "item_id", "coverage"
    )
    benchmark_df = make_benchmark_df(
        spark, [(8, item), (8, item), (9, item), (1, None), (2, ""), (None, "1234")]
    )
    expected = with_conflicting_columns(
        make_documents(spark, clean_rows), "item_id", "coverage"
    )
    assert to_multiset(decontaminate(docs, benchmark_df)) == to_multiset(expected)
    report = measure_contamination(docs, benchmark_df)
    assert to_multiset(report.filter("contaminated").drop("coverage")) == {
        (doc_id, True, 2, 8): 2 if doc_id is None else 1
        for doc_id, _ in contaminated_rows
    }
    uncontaminated = report.filter("NOT contaminated").drop("doc_id")
    assert to_multiset(uncontaminated) == {(False, 0, None, 0): len(clean_rows)}


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1))]
    assert measure_contamination(
        make_documents(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
    assert (
        decontaminate(make_documents(spark, rows), make_benchmark_df(spark, [])).count()
        == 1
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = list(map(normalize_text, read_sample_rows(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows(sample_dir, "documents")
    }
    expected_flags = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result = to_dicts(benchmark_contamination(spark, sample_dir))
    assert any(expected_flags.values())
    assert {row["doc_id"]: row["contaminated"] for row in result} == expected_flags
