"""Tests for language identification against held-out labels and reference trigram vectors."""

import hashlib
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from cardrisk.llm import language
from cardrisk.llm.language import fit_languages, identify_languages
from cardrisk.llm.queries import document_languages
from tests.compare import to_multiset, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.rows import by_key

DIMENSIONS = 512
SYLLABLES = {"aa": "an er in th ou", "bb": "ku zo mi ré ça", "cc": "да не ко ми 語"}
EXAMPLES = [
    (None, generate_text(seed, 40, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(3)
]


def reference_text_vector(text: str) -> np.ndarray:
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        digest = hashlib.shake_128(ord(letter).to_bytes(4, "little")).digest(
            DIMENSIONS // 8
        )
        return np.roll(1.0 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)), shift)

    letters = re.sub(
        " +", " ", "".join(c.lower()[0] if c.isalpha() else " " for c in f" {text} ")
    )
    counts = Counter(zip(letters, letters[1:], letters[2:]))
    trigram_vectors = (
        n**0.5 * encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for (a, b, c), n in counts.items()
    )
    return sum(trigram_vectors) / counts.total() ** 0.5


def cosine_similarity(a: np.ndarray, b: np.ndarray) -> float:
    return a @ b / np.linalg.norm(a) / np.linalg.norm(b)


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(1, "unlabelled", None), (2, None, "dd"), (3, "123", "ee")]
    return fit_languages(
        with_conflicting_columns(
            make_documents(spark, EXAMPLES + invalid_examples), "pos"
        ),
        DIMENSIONS,
    )


def test_memory_is_bounded_for_long_text_with_many_distinct_trigrams(model):
    # Synthetic text of random CJK ideographs, so almost every trigram is unique.
    long_text = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x5E00, 400_000))
    )
    short_texts = [generate_text(seed, 20, SYLLABLES["bb"]) for seed in range(63)]
    tracemalloc.start()
    try:
        single_batch = model.identify(pa.array([long_text, *short_texts]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    separate_batches = pa.concat_arrays(
        [model.identify(pa.array(texts)) for texts in ([long_text], short_texts)]
    )
    assert peak_bytes < 100 * 2**20
    assert single_batch.field("lang_pred") == separate_batches.field("lang_pred")
    assert np.allclose(
        single_batch.field("score"), separate_batches.field("score"), atol=1e-4
    )


def test_scores_match_reference_with_small_trigram_batches(model, monkeypatch):
    monkeypatch.setattr(language, "_TRIGRAMS_PER_STEP", 7)
    texts = [text for _, text, _ in EXAMPLES]
    expected = [
        max(
            cosine_similarity(reference_text_vector(text), prototype)
            for prototype in model.prototypes
        )
        for text in texts
    ]
    assert np.allclose(
        model.identify(pa.array(texts)).field("score"), expected, atol=1e-5
    )


def test_edge_case_rows_match_reference_cosine_similarity(spark, model):
    prototypes = {
        lang: sum(
            reference_text_vector(text) for _, text, label in EXAMPLES if label == lang
        )
        for lang in SYLLABLES
    }
    rows = [*enumerate(EDGE_CASE_TEXTS), *EXAMPLES, (7, "ko"), (7, "ko"), (8, "я")]
    docs = with_conflicting_columns(make_documents(spark, rows), "score", "lang_pred")
    result = identify_languages(docs, model)
    assert to_multiset(result.drop("score", "lang_pred")) == to_multiset(
        docs.drop("score", "lang_pred")
    )
    for row in to_dicts(result):
        score, lang = 0, "und"
        if any(map(str.isalpha, row["text"] or "")):
            text_vector = reference_text_vector(row["text"])
            score, lang = max(
                (cosine_similarity(text_vector, prototype), lang)
                for lang, prototype in prototypes.items()
            )
        assert (row["lang_pred"], row["score"]) == (
            lang,
            pytest.approx(max(score, 0), abs=1e-4),
        )


def test_predicts_held_out_language_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    result = to_dicts(document_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in result
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in result if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97


def test_long_text_is_not_truncated(spark, model):
    text = generate_text(7, 5_000, SYLLABLES["aa"]) + generate_text(
        7, 90_000, SYLLABLES["bb"]
    )
    result = identify_languages(make_documents(spark, [(1, text)]), model)
    assert by_key(result, "lang_pred", "doc_id") == {1: "bb"}


def test_breaks_ties_alphabetically(spark):
    docs = make_documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    assert to_multiset(
        identify_languages(docs, fit_languages(docs)).select("lang_pred")
    ) == {("yy",): 2}


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_documents(spark, [])
    model = fit_languages(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    result = identify_languages(make_documents(spark, [(1, "word")]), model)
    assert to_multiset(result.select("lang_pred", "score")) == {("und", 0.0): 1}


def test_rejects_label_column_exceeding_max_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises((ValueError, PythonException), match="different values"):
        fit_languages(make_documents(spark, EXAMPLES), DIMENSIONS)
