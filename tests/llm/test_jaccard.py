"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cardrisk.llm import jaccard, queries, shingle_index
from cardrisk.llm.batches import lengths_to_offsets
from cardrisk.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    find_similarity_groups,
)
from cardrisk.llm.signatures import compute_signatures
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("levels", [[1], [6], [12], [1, 2, 5, 8, 9, 12, 12]])
@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20", "1"])
def test_similar_sets_share_signature_flagged_by_smaller_set(levels, threshold):
    rng = random.Random(0)
    threshold = Fraction(threshold)
    sets = []
    for size in [*range(1, 20), 30, 33, 62, 66, 130]:
        base = [rng.getrandbits(64) for _ in range(size)]
        for _ in range(12):
            n_dropped, n_added = (
                rng.choice([0, rng.randint(0, size // 3)]) for _ in range(2)
            )
            sets.append(
                {
                    *rng.sample(base, size - n_dropped),
                    *map(rng.getrandbits, [64] * n_added),
                }
            )
    tokens = [token for token_set in sets for token in token_set]
    token_levels = {
        token: (count > 1) * rng.choice(levels)
        for token, count in Counter(tokens).items()
    }
    columns = np.array(tokens, np.uint64), np.array(
        [token_levels[token] for token in tokens], np.uint8
    )
    signatures, offsets = compute_signatures(
        *columns, lengths_to_offsets(list(map(len, sets))), threshold
    )
    assert len(signatures) < 2 * len(tokens) / threshold**3
    sets_with_sigs = sorted(
        zip(sets, np.split(signatures, offsets[1:-1])), key=lambda pair: len(pair[0])
    )
    for (smaller, smaller_sigs), (larger, larger_sigs) in combinations(
        sets_with_sigs, 2
    ):
        if len(smaller & larger) >= threshold * len(smaller | larger):
            assert set(smaller_sigs[smaller_sigs & 1 == 1] >> 1) & set(larger_sigs >> 1)


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            rng.choice(["p", "q", str(rng.random())])
        ]
    return words


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return near-threshold variants, a chain of single edits, and combinations of shared passages."""
    rng = random.Random(0)
    base = generate_text(0, 60).split()
    word_lists = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(320)]
    word_lists.append(generate_text(1, 70).split())
    for _ in range(60):
        word_lists.append(apply_random_edits(rng, word_lists[-1], 1))
    passages = [generate_text(seed, 12).split() for seed in range(2, 9)]
    word_lists += [sum(rng.sample(passages, rng.randint(1, 5)), []) for _ in range(150)]
    return list(dict.fromkeys(map(" ".join, word_lists)))


@pytest.fixture(scope="module")
def sets(texts) -> list[set]:
    return [
        set(zip(words, words[1:], words[2:]))
        for words in (t.lower().split() for t in texts)
    ]


@pytest.fixture(scope="module")
def links(sets) -> list[tuple]:
    pairs = combinations(enumerate(sets), 2)
    scored_pairs = (
        (i, j, Fraction(len(a & b), len(a | b))) for (i, a), (j, b) in pairs
    )
    return [
        (i, j, float(similarity))
        for i, j, similarity in scored_pairs
        if similarity >= Fraction(4, 5)
    ]


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr(shingle_index, "CHUNK_BYTES", 70_000)
    monkeypatch.setattr(jaccard, "BLOCK_TOKENS", 20_000)


def test_finds_each_similar_pair_exactly_once(spark, texts, links, small_pieces):
    result = similar_pairs(make_documents(spark, list(enumerate(texts))), length=3)
    assert len(links) > 500 and to_multiset(result) == dict.fromkeys(links, 1)


def test_groups_match_connected_components(spark, texts, sets, links, small_pieces):
    component_ids = list(range(len(texts)))
    while unmerged_edges := [
        (i, j) for i, j, _ in links if component_ids[i] != component_ids[j]
    ]:
        for i, j in unmerged_edges:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    result = find_similarity_groups(
        make_documents(spark, list(enumerate(texts))), length=3
    )
    assert to_multiset(result) == {
        (n, len(shingles), component_ids[n]): 1 for n, shingles in enumerate(sets)
    }


@pytest.fixture
def block_pairs(monkeypatch) -> list[int]:
    """Record the number of block pairs passed to each verification step."""
    original_verify, counts = jaccard._verified, []

    def spy_verify(pairs, *args):
        counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verify)
    return counts


def test_large_near_duplicate_cluster_skips_pairwise_verification(spark, block_pairs):
    base = generate_text(0, 60)
    docs = make_documents(
        spark, [(doc_id, f"{base} {doc_id}") for doc_id in range(3_000)]
    )
    assert to_multiset(find_similarity_groups(docs).select("component_id")) == {
        (0,): 3_000
    }
    assert block_pairs == [0, 0]


def test_transitive_near_duplicates_need_few_verifications(
    spark, block_pairs, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_TOKENS", 100 * 512)
    rng = random.Random(0)

    def make_variant(doc_id: int) -> str:
        changed = rng.sample(range(20), 1 + doc_id % 2)
        return " ".join(
            f"{pos}.{doc_id}" if pos in changed else str(pos) for pos in range(20)
        )

    docs = make_documents(
        spark, [(doc_id, make_variant(doc_id)) for doc_id in range(4_000)]
    )
    assert to_multiset(
        find_similarity_groups(docs, length=1).select("component_id")
    ) == {(0,): 4_000}
    assert sum(block_pairs) < 4 * 40


LONG_TEXT = " ".join(map(str, range(60_000)))

# Each case is (doc_id, text, expected number of 2-word shingles, expected component_id).
CASES = [
    (1, None, 0, 1),
    (2, "", 0, 2),
    (3, " \t\n", 0, 3),
    (None, "", 0, None),
    (4, "Word", 1, 4),
    (5, "\x0bwORD\r", 1, 4),
    (6, "É", 1, 6),
    (7, "é", 1, 7),
    (8, "a b c d e", 4, 8),
    (8, "a b c d e", 4, 8),
    (9, "a b c d e f", 5, 8),
    (9, "a\u00a0b c d e", 3, 9),
    (None, "A B C D E", 4, 8),
    (None, "nameless words", 1, None),
    (10, LONG_TEXT, 59_999, 10),
    (11, LONG_TEXT[:200_000], 35_184, 11),
    (12, f"start {LONG_TEXT}", 60_000, 10),
]


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [case[:2] for case in CASES]), "node", "place"
    )
    result = find_similarity_groups(docs, length=2)
    assert to_multiset(result) == Counter((case[0], *case[2:]) for case in CASES)
    deduplicated = drop_near_duplicates(docs, length=2)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == {
        c[:2]: 1 for c in CASES if c[0] == c[3]
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert to_multiset(find_similarity_groups(make_documents(spark, rows))) == {
        (n, 0, n): 1 for n, _ in rows
    }


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.jaccard_groups(spark, sample_dir)
    assert_matches_sql(result, queries.JACCARD_GROUPS_SQL, sample_dir, "documents")
