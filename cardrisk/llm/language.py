"""Identify languages with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector is the element-wise product
of its letters' vectors, each rotated by its position, and a text's profile is the sum over its
trigrams (Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016). A language's
prototype is the sum of its texts' profiles, so model size is independent of corpus size.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from cardrisk.llm.batches import (
    to_code_points,
    map_texts,
    factorize,
    offsets_to_row_indices,
    prepare_workers,
    iter_slices,
    translate,
)
from cardrisk.llm.columns import sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_GAP = ord(" ")
_POINT_BITS = 21
_SLICE_BYTES, _SLICE_ROWS = 2**18, 64
_TRIGRAMS_PER_STEP = 2**15
_TRIGRAMS_PER_PRODUCT = 256


def _encode_letter(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _GAP


@lru_cache(2**14)
def _letter_bits(letter: int, dimensions: int) -> np.ndarray:
    """Return a letter's vector rotated by 0, 1 and 2 positions, bit-packed with set bits for -1."""
    random_bytes = hashlib.shake_128(letter.to_bytes(4, "little")).digest(
        dimensions // 8
    )
    bits = np.unpackbits(np.frombuffer(random_bytes, np.uint8))
    return np.packbits([np.roll(bits, shift) for shift in range(3)], axis=1)


def _trigram_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind each trigram's letter vectors with XOR, which is equivalent to multiplying the signs."""
    code_points = (trigrams[:, None] >> _POINT_BITS * np.arange(3)) & 2**_POINT_BITS - 1
    letters, indices = factorize(code_points.reshape(-1))
    bits = np.stack(
        [_letter_bits(letter, dimensions) for letter in letters.tolist()], axis=1
    )
    return bits[0][indices[0::3]] ^ bits[1][indices[1::3]] ^ bits[2][indices[2::3]]


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all trigrams, packed as integers, and the row index of each.

    Texts are padded with a space at both ends, and runs of non-letters collapse to a single space.
    """
    code_points, offsets = to_code_points(texts)
    letters = np.insert(
        translate(code_points, _encode_letter), np.repeat(offsets, 2)[1:-1], _GAP
    )
    row_indices = offsets_to_row_indices(offsets + 2 * np.arange(len(offsets)))
    keep_mask = np.ones(len(letters), bool)
    keep_mask[1:] = (
        (letters[1:] != _GAP)
        | (letters[:-1] != _GAP)
        | (row_indices[1:] != row_indices[:-1])
    )
    letters = letters[keep_mask]
    row_indices = row_indices[keep_mask]
    in_same_row = row_indices[:-2] == row_indices[2:]
    trigrams = (
        letters[:-2] << 2 * _POINT_BITS | letters[1:-1] << _POINT_BITS | letters[2:]
    )
    return trigrams[in_same_row], row_indices[2:][in_same_row]


def _iter_weighted_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct trigrams in chunks of bounded size, with their weights in each text.

    A trigram's weight is the square root of its count, L2-normalized per text, so that neither
    repeated words nor long texts dominate.
    """
    trigrams, row_indices = _extract_trigrams(texts)
    totals = np.maximum(np.bincount(row_indices, minlength=len(texts)), 1).astype(
        np.float32
    )
    uniques, codes = factorize(trigrams)
    flat_indices = codes.astype(np.int64) * len(texts) + row_indices
    starts = np.arange(0, len(uniques), _TRIGRAMS_PER_STEP)
    if len(starts) > 1:
        flat_indices.sort()
    for start, chunk_indices in zip(
        starts,
        np.split(flat_indices, np.searchsorted(flat_indices, starts[1:] * len(texts))),
    ):
        chunk = uniques[start : start + _TRIGRAMS_PER_STEP]
        counts = np.bincount(
            chunk_indices - start * len(texts), minlength=len(chunk) * len(texts)
        )
        yield chunk, np.sqrt(
            counts.reshape(len(chunk), -1).astype(np.float32) / totals
        ).T


def _build_profiles(
    texts: pa.Array, dimensions: int, membership: np.ndarray | None = None
) -> np.ndarray:
    """Build one profile per text, or per group if given a binary group-by-text ``membership``."""
    profiles = np.zeros(
        (len(texts if membership is None else membership), dimensions), np.float32
    )
    for trigrams, weights in _iter_weighted_trigrams(texts):
        if membership is not None:
            weights = membership @ weights
        bits = _trigram_bits(trigrams, dimensions)
        negative_weights = np.zeros_like(profiles)
        for start in range(0, len(trigrams), _TRIGRAMS_PER_PRODUCT):
            chunk = slice(start, start + _TRIGRAMS_PER_PRODUCT)
            negative_weights += weights[:, chunk] @ np.unpackbits(
                bits[chunk], axis=1
            ).astype(np.float32)
        profiles += (
            weights.sum(axis=1, keepdims=True, dtype=float) - 2 * negative_weights
        )
    return profiles


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with sorted labels and one L2-normalized prototype per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        profiles = _l2_normalize(_build_profiles(texts, self.prototypes.shape[1]))
        similarities = np.column_stack(
            [profiles @ self.prototypes.T, np.full(len(texts), -2.0)]
        )
        label_indices = np.where(
            profiles.any(axis=1), similarities.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        scores = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _check_language_count(num_languages: int) -> None:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")


def fit_languages(docs: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit one prototype per ``lang`` by summing the profiles of its ``text`` values.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. To
    bound the model size, more than ``MAX_LANGUAGES`` distinct languages raises an error.
    """
    if dimensions <= 0 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")
    prepare_workers(docs.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            offset = 0
            for texts in iter_slices(batch["text"], _SLICE_BYTES, _SLICE_ROWS):
                labels = batch["lang"][offset : offset + len(texts)].dictionary_encode()
                membership = (
                    np.arange(len(labels.dictionary))[:, None]
                    == labels.indices.to_numpy()
                )
                profiles = _build_profiles(texts, dimensions, membership).astype(float)
                for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                    sums[language] = sums.get(language, 0) + profile
                _check_language_count(len(sums))
                offset += len(texts)
        if sums:
            yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})

    examples = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    language_profiles = (
        examples.mapInArrow(compute_partial_sums, "lang string, profile array<double>")
        .select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(struct("pos", F.sum("col").alias("value")).alias("entry"))
        .groupBy("lang")
        .agg(sort_array(collect_list("entry"))["value"])
        .take(MAX_LANGUAGES + 1)
    )
    _check_language_count(len(language_profiles))
    sums = {
        language: profile
        for language, profile in sorted(language_profiles)
        if any(profile)
    }
    prototypes = np.array(list(sums.values()), np.float32).reshape(
        len(sums), dimensions
    )
    return LanguageModel(tuple(sums), _l2_normalize(prototypes))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity ``score``, based only on each row's full text.

    The result is ``UNDETERMINED`` with a score of 0 if the text is null or has no letters, or if
    the model has no languages. Ties resolve to the first language. Duplicate rows are preserved,
    and empty input produces empty output.
    """
    schema = "lang_pred string, score double"
    prediction = map_texts(
        docs.sparkSession, model.identify, schema, _SLICE_BYTES, _SLICE_ROWS
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
