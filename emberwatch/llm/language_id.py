"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1 values. A trigram *binds* its letters: each
vector is rotated by its position, and the three are multiplied. A text *bundles* its trigrams by
summing them, and a language's prototype bundles its texts. Unrelated trigrams are nearly
orthogonal, so the cosine similarity of two bundles measures how close their trigram profiles are.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import shake_128

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.batches import (
    Batches,
    normalize_texts,
    map_batches,
    iter_chunk_slices,
    use_small_batches,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000
ROWS_PER_LANGUAGE = 1_000_000

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_WEIGHT_SCALE = 1024
_CHUNK_BYTES, _CHUNK_TEXTS = 2**18, 64
_NGRAMS_PER_BATCH = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted languages, sorted by name, with one row of ``prototypes`` for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


def fit_profiles(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    dimensions: int = DIMENSIONS,
    seed: int = 0,
    rows_per_language: int | None = ROWS_PER_LANGUAGE,
) -> LanguageProfiles:
    """Fit one prototype per language from full labelled texts, weighted roughly equally.

    Languages with more than ``rows_per_language`` rows are randomly downsampled to about that
    many, while rare languages keep all their rows; ``None`` disables sampling. Apart from the
    sampling, the result is independent of input order and partitioning, as the sums are integers.

    Rows with a null label or no letters are ignored, and duplicate rows count each time. Empty
    input yields no languages, and more than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    text = F.make_valid_utf8(text_column).alias("text")
    labelled_df = docs.select(text, F.col(language_column).alias("language")).dropna()
    labels_df = docs.select(F.col(language_column).alias("language")).dropna()
    row_counts = dict(
        labels_df.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    languages = sorted(row_counts)
    if rows_per_language is not None:
        fractions = {
            language: min(rows_per_language / count, 1)
            for language, count in row_counts.items()
        }
        labelled_df = labelled_df.sampleBy("language", fractions, seed)

    prototype_fn = partial(
        _compute_partial_prototypes,
        languages=languages,
        dimensions=dimensions,
        seed=seed,
    )
    partial_sums_df = map_batches(labelled_df, prototype_fn, "cell long, weight long")
    sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
    )
    prototypes = np.zeros((len(languages), dimensions))
    prototypes.flat[sums["cell"].to_numpy()] = sums["weight"].to_numpy()
    nonzero_rows = np.flatnonzero(prototypes.any(axis=1))
    return LanguageProfiles(
        tuple(languages[row] for row in nonzero_rows), prototypes[nonzero_rows], seed
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (nearest prototype) and ``score`` (cosine similarity clipped to [0, 1]).

    Predictions depend only on the full text, so duplicate texts get the same result. Ties go to
    the language that sorts first. Null, empty or letterless texts are labelled ``und`` with score
    0, as is every text when no language was fitted. Empty input returns no rows.
    """
    prediction = _predict_language(docs, profiles, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all fitted) with score >= ``min_score``."""
    target_languages = profiles.languages if languages is None else languages
    prediction = _predict_language(docs, profiles, text_column)
    return docs.where(
        prediction["language"].isin(*target_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str
) -> Column:
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _find_nearest_prototypes(texts, profiles)

    return predict(F.make_valid_utf8(text_column))


def _find_nearest_prototypes(texts: pa.Array, profiles: LanguageProfiles) -> pa.Array:
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    best_indices = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    if profiles.languages:
        prototypes = (
            profiles.prototypes / np.linalg.norm(profiles.prototypes, axis=1)[:, None]
        )
        for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES, _CHUNK_TEXTS):
            trigrams, weights = _compute_trigram_weights(texts[chunk_slice].to_pylist())
            vectors = _sum_trigram_vectors(
                trigrams, weights, prototypes.shape[1], profiles.seed
            )
            norms = np.linalg.norm(vectors, axis=1)
            dot_products = np.einsum("td,ld->tl", vectors, prototypes)
            best_indices[chunk_slice] = np.where(
                norms > 0, dot_products.argmax(axis=1), -1
            )
            scores[chunk_slice] = np.clip(
                dot_products.max(axis=1) / np.maximum(norms, 1), 0, 1
            )
    columns = [pa.array(labels[best_indices], pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(columns, ["language", "score"])


def _compute_partial_prototypes(
    batches: Batches, languages: list[str], dimensions: int, seed: int
) -> Iterator[list]:
    """Yield one partition's partial prototype sums as cells of the flattened matrix."""
    language_to_row = {language: row for row, language in enumerate(languages)}
    sums = np.zeros((len(languages), dimensions))
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES, _CHUNK_TEXTS):
            trigrams, weights = _compute_trigram_weights(
                batch["text"][chunk_slice].to_pylist()
            )
            rows = np.array(
                [
                    language_to_row[label]
                    for label in batch["language"][chunk_slice].to_pylist()
                ]
            )
            unique_rows = np.unique(rows)
            language_weights = (unique_rows[:, None] == rows).astype(
                np.float32
            ) @ weights
            sums[unique_rows] += _sum_trigram_vectors(
                trigrams, language_weights, dimensions, seed
            )
    cells = np.flatnonzero(sums)
    yield [cells, sums.flat[cells].astype(np.int64)]


def _compute_trigram_weights(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams as rows of code points, and a text-by-trigram weight matrix.

    A weight is the scaled square root of the trigram's relative frequency in the text. This gives
    all texts the same norm and prevents a frequently repeated word from dominating.
    """
    code_points, offsets = normalize_texts(texts, str.isalpha)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    starts = np.flatnonzero(
        text_indices[: 1 - _NGRAM_SIZE] == text_indices[_NGRAM_SIZE - 1 :]
    )
    shifts = _CODE_POINT_BITS * np.arange(_NGRAM_SIZE)
    codes_int64 = code_points.astype(np.int64)
    columns, keys = pd.factorize(
        sum(codes_int64[pos:][starts] << shift for pos, shift in enumerate(shifts))
    )
    counts = np.bincount(
        text_indices[starts] * len(keys) + columns, minlength=len(texts) * len(keys)
    )
    counts = counts.reshape(len(texts), len(keys))
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    weights = np.ceil(_WEIGHT_SCALE * np.sqrt(frequencies)).astype(np.float32)
    return keys[:, None] >> shifts & (2**_CODE_POINT_BITS - 1), weights


def _sum_trigram_vectors(
    trigrams: np.ndarray, weights: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of ``weights``."""
    letters, letter_indices = np.unique(trigrams, return_inverse=True)
    letter_indices = letter_indices.reshape(trigrams.shape)
    vectors = _letter_vectors(letters, dimensions, seed)
    rotated = [
        np.roll(vectors, _NGRAM_SIZE - 1 - pos, axis=1) for pos in range(_NGRAM_SIZE)
    ]
    sums = np.zeros((len(weights), dimensions))
    for start in range(0, len(trigrams), _NGRAMS_PER_BATCH):
        batch_slice = slice(start, start + _NGRAMS_PER_BATCH)
        trigram_vectors = rotated[0][letter_indices[batch_slice, 0]]
        for pos in range(1, _NGRAM_SIZE):
            trigram_vectors *= rotated[pos][letter_indices[batch_slice, pos]]
        sums += weights[:, batch_slice] @ trigram_vectors.astype(np.float32)
    return sums


def _letter_vectors(letters: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Hash each letter's code point to a vector, so any script works without a lookup table."""
    random_bytes = b"".join(
        shake_128(f"{seed} {code}".encode()).digest(dimensions) for code in letters
    )
    signs = np.where(np.frombuffer(random_bytes, np.int8) < 0, np.int8(-1), np.int8(1))
    return signs.reshape(len(letters), dimensions)
