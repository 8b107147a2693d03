"""Score text quality with regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over a few text statistics. Its covariance is shrunk towards
the pooled covariance and then towards a spherical target (Friedman, "Regularized Discriminant
Analysis", 1989). Fitting needs only sums, which Spark aggregates over all labelled rows.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from cardrisk.llm.batches import (
    to_code_points,
    count_values,
    map_texts,
    offsets_to_row_indices,
    to_lists,
    translate,
)
from cardrisk.llm.words import split_words

STATISTICS = (
    "shortness",
    "word_length",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "short_words",
    "letterless_words",
    "repeated_words",
    "commonest_word",
    "repeated_word_pairs",
)

MAX_BROADCAST_LABELS = 1_000_000

_SLICE_BYTES = 2**18
_LETTER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _LINE_BREAK, _SPACE = _KINDS = range(7)

# Punctuation common in Latin-script and East Asian prose.
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—。、，"


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if character in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    if character.isupper():
        return _UPPER
    category = unicodedata.category(character)[0]
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category, _SYMBOL)


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(texts)
    bins = offsets_to_row_indices(offsets) * len(_KINDS) + translate(
        code_points, _classify_character
    )
    counts = np.bincount(bins, minlength=len(texts) * len(_KINDS)).reshape(
        len(texts), -1
    )
    return counts.T / np.maximum(np.diff(offsets), 1)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Ratios are square-rooted to stabilise variance."""
    vocabulary, word_ids, offsets = split_words(texts)
    row_indices = offsets_to_row_indices(offsets)
    word_counts = np.diff(offsets)
    base = max(len(vocabulary), 1)

    def mean_per_word(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values, len(texts)) / np.maximum(word_counts, 1)

    lengths = pc.utf8_length(vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_keys = row_indices * base + word_ids
    unigrams, unigram_counts = count_values(word_keys)
    bigrams, bigram_counts = count_values(
        (word_keys[:-1] * base + word_ids[1:])[row_indices[:-1] == row_indices[1:]]
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, unigrams // base, unigram_counts - 1)
    ratios = [
        *_compute_character_ratios(texts)[
            [_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _LINE_BREAK]
        ],
        mean_per_word(row_indices, (has_letter & (lengths <= 3))[word_ids]),
        mean_per_word(row_indices, ~has_letter[word_ids]),
        mean_per_word(row_indices[1:], word_keys[1:] == word_keys[:-1]),
        max_repeats / np.maximum(word_counts, 1),
        mean_per_word(bigrams // base**2, bigram_counts - 1),
    ]
    word_length = mean_per_word(row_indices, np.log1p(lengths)[word_ids])
    return np.column_stack([(1.0 + word_counts) ** -0.5, word_length, *np.sqrt(ratios)])


@dataclass(frozen=True)
class _Gaussian:
    """A per-class Gaussian. Stores the inverse Cholesky factor so scoring is one matrix product."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "_Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        whitened = np.einsum("nj,ij->ni", statistics - self.mean, self.whitening)
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier with one Gaussian for each label seen in training."""

    classes: dict[int, _Gaussian]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text.

        Scores are all 1 if training had no negative examples, and all 0 if it had only negatives.
        """
        if len(self.classes) < 2:
            return np.full(len(texts), float(0 not in self.classes))
        statistics = compute_text_statistics(texts)
        log_negative, log_positive = (
            self.classes[label].log_density(statistics) for label in (0, 1)
        )
        return 0.5 + 0.5 * np.tanh((log_positive - log_negative) / 2)


def _fit_discriminant(
    moments: dict[int, np.ndarray], pooling: float, shrinkage: float
) -> QualityModel:
    """Fit each class from its sum of ``outer(x, x)``, where ``x = [1, *statistics]``."""

    def compute_mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    if not moments:
        return QualityModel({})
    total_moments = sum(moments.values())
    priors = {
        label: sums[0, 0] / total_moments[0, 0] for label, sums in moments.items()
    }
    estimates = {
        label: compute_mean_and_covariance(sums) for label, sums in moments.items()
    }
    pooled_cov = sum(
        priors[label] * covariance for label, (_, covariance) in estimates.items()
    )
    # The target is spherical in standardised units. Floor the variances, since they can be zero.
    target_cov = np.diag(
        np.maximum(np.diag(compute_mean_and_covariance(total_moments)[1]), 1e-4)
    )
    classes = {}
    for label, (mean, class_cov) in estimates.items():
        covariance = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + shrinkage * target_cov
        classes[label] = _Gaussian.of(mean, covariance, priors[label])
    return QualityModel(classes)


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, rounding: float = 0.3
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    ``pooling`` is the shrinkage weight towards the pooled covariance, and ``rounding`` the weight
    towards the spherical target. Other labels and null ids are ignored. Labels are deduplicated
    but documents are not, and a document with both labels contributes to both classes.
    """
    if not (0 <= pooling <= 1 and 0 < rounding <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and rounding above 0 and at most 1"
        )
    num_features = len(STATISTICS) + 1

    def build_features(texts: pa.Array) -> pa.Array:
        rows = np.column_stack([np.ones(len(texts)), compute_text_statistics(texts)])
        return to_lists(rows.reshape(-1), np.arange(len(texts) + 1) * num_features)

    features = map_texts(
        docs.sparkSession, build_features, "array<double>", _SLICE_BYTES
    )
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    # Avoid shuffling text: broadcast a small label table, or else compute features before joining.
    if valid_labels.count() <= MAX_BROADCAST_LABELS:
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast(valid_labels.distinct()), "doc_id"
        )
        examples = labelled_docs.withColumn("x", features)
    else:
        examples = docs.select("doc_id", features.alias("x")).join(
            valid_labels.distinct(), "doc_id"
        )
    upper_indices = np.triu_indices(num_features)
    sums = (expr(f"sum(x[{i}] * x[{j}])") for i, j in zip(*upper_indices))
    moments = {}
    for label, *values in examples.groupBy("quality").agg(*sums).collect():
        moments[label] = np.zeros((num_features, num_features))
        moments[label][upper_indices] = moments[label].T[upper_indices] = values
    return _fit_discriminant(moments, pooling, rounding)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1 that depends only on each row's full text.

    Null text is scored as empty text. Duplicate rows are kept, and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn(
        "score", map_texts(docs.sparkSession, score_batch, "double", _SLICE_BYTES)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    scored_docs = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored_docs.filter(col("score") >= min_score).select("row.*")
