"""Tests for the quality classifier against held-out labels and the closed-form posterior."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardrisk.llm.quality import (
    fit_quality,
    filter_by_quality,
    score_quality,
    compute_text_statistics,
)
from cardrisk.llm.queries import quality_scores
from cardrisk.schemas import INT, LONG, build_schema
from tests.compare import to_multiset, to_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.rows import by_key, column, make_df

HIGH_QUALITY_TEXTS = [generate_text(seed, 20 + 9 * seed) for seed in range(40)]

# Synthetic low-quality texts: all caps, symbol noise and a single repeated word.
LOW_QUALITY_TEXTS = [
    variant
    for text in HIGH_QUALITY_TEXTS[:8]
    for variant in (
        text.upper().replace(" ", "!! "),
        text.replace(" ", "$$$ "),
        f"{text[:5]} " * 60,
    )
]


def make_labels_df(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return make_df(spark, rows, build_schema(doc_id=LONG, quality=INT))


@pytest.fixture(scope="module", params=[0, 1_000], ids=["many labels", "few labels"])
def model(spark, request):
    labels = list(
        enumerate([1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS))
    )
    ignored_labels = [(None, 0), (900, None), (901, 7), (902, 1), labels[0]]
    docs = make_documents(
        spark,
        [
            *enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
            (None, "a"),
            (900, "b"),
            (901, "c"),
        ],
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("cardrisk.llm.quality.MAX_BROADCAST_LABELS", request.param)
        return fit_quality(
            with_conflicting_columns(docs, "quality"),
            make_labels_df(spark, labels + ignored_labels),
        )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark, model):
    all_features = compute_text_statistics(
        pa.array(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    )
    class_features = [
        all_features[len(HIGH_QUALITY_TEXTS) :],
        all_features[: len(HIGH_QUALITY_TEXTS)],
    ]
    pooled_cov = sum(
        len(features) * np.cov(features.T, bias=True) for features in class_features
    ) / len(all_features)
    diagonal_cov = np.diag(np.maximum(all_features.var(axis=0), 1e-4))
    mixed_texts = [
        HIGH_QUALITY_TEXTS[2] + " " + LOW_QUALITY_TEXTS[22][:length]
        for length in range(0, 800, 8)
    ]
    densities = []
    for features in class_features:
        covariance = (
            0.7 * (0.9 * np.cov(features.T, bias=True) + 0.1 * pooled_cov)
            + 0.3 * diagonal_cov
        )
        deviations = compute_text_statistics(pa.array(mixed_texts)) - features.mean(
            axis=0
        )
        distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        densities.append(
            len(features) * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    expected = densities[1] / sum(densities)
    docs = make_documents(spark, list(enumerate(mixed_texts)))
    scores = by_key(score_quality(docs, model), "score", "doc_id")
    assert any(0.01 < score < 0.99 for score in expected)
    assert scores == pytest.approx(dict(enumerate(expected)), abs=1e-6)


def test_predicts_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    result = to_dicts(quality_scores(spark, sample_dir))
    assert len(result) == len(read_sample_rows(sample_dir, "documents"))
    for row in result:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    held_out_rows = [
        row for row in result if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.97
    )


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, HIGH_QUALITY_TEXTS[0]),
        (50, HIGH_QUALITY_TEXTS[0]),
        (50, HIGH_QUALITY_TEXTS[0]),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "score")
    scored = score_quality(docs, model)
    assert to_multiset(scored.drop("score")) == to_multiset(docs.drop("score"))
    for row in to_dicts(scored):
        assert (
            0
            <= row["score"]
            == pytest.approx(model.scores(pa.array([row["text"] or ""]))[0])
        )


def test_long_text_is_not_truncated(spark, model):
    clean_text = generate_text(99, 3_000)
    docs = with_conflicting_columns(
        make_documents(
            spark, [(1, clean_text), (2, clean_text + LOW_QUALITY_TEXTS[1] * 3_000)]
        ),
        "score",
    )
    assert to_multiset(filter_by_quality(docs, model, 0.7)) == to_multiset(
        docs.filter("doc_id = 1")
    )


@pytest.mark.parametrize(("known", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_class_without_examples_is_never_predicted(spark, known, score):
    docs = make_documents(spark, [(1, "word"), (2, None)])
    model = fit_quality(docs, make_labels_df(spark, known))
    assert column(score_quality(docs, model), "score") == [score] * 2


def test_conflicting_labels_give_equal_class_probabilities(spark):
    docs = make_documents(spark, [(1, "word")])
    model = fit_quality(docs, make_labels_df(spark, [(1, 0), (1, 1)]))
    assert column(score_quality(docs, model), "score") == [0.5]


def test_empty_input_returns_empty_output(spark):
    docs = make_documents(spark, [])
    assert score_quality(docs, fit_quality(docs, make_labels_df(spark, []))).isEmpty()
