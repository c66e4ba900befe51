"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts have in common, and is
normalized so that self-similarity is 1 (a blended spectrum kernel over presence bits). The Nystrom
method approximates the full kernel matrix from a few landmark texts, and a one-vs-rest ridge
regression is fitted for each language, with target 1 for that language and 0 for the rest.

Because the kernel is a dot product of presence vectors, the landmarks and their coefficients collapse into
one weight matrix. Scoring is then a single matrix product per batch of texts, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.llm.frames import stratified_sample, sanitize_text
from dimhistory.llm.workers import with_arrow_columns

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

BATCH_ROWS = 32
CHUNK_CHARS = 2**18
GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets.

    Text is lowercased, and non-letter ASCII characters are treated as spaces.
    """

    longest: int = 4
    bits: int = 16

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        is_present = np.zeros((len(texts), 2**self.bits), bool)
        for row, text in zip(is_present, texts):
            padded = f" {text.lower()} "
            for start in range(0, len(padded), CHUNK_CHARS):
                self._mark(row, padded[start : start + CHUNK_CHARS + self.longest - 1])
        return is_present

    def products(
        self, texts: Sequence[str], buckets: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by ``matrix``, which has rows only for ``buckets``."""
        batches = []
        for start in range(0, len(texts), BATCH_ROWS):
            is_present = self.presence(texts[start : start + BATCH_ROWS])
            batches.append(
                is_present.take(buckets, axis=1).astype(np.float32)
                @ matrix
                / _row_norms(is_present)
            )
        return np.concatenate(batches)

    def _mark(self, row: np.ndarray, text: str) -> None:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        code_points = np.where(
            (code_points < ord("a")) | ((code_points > ord("z")) & (code_points < 128)),
            ord(" "),
            code_points,
        )
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(self.longest):
            hashes = (hashes[:-1] + code_points[offset:]) * GOLDEN_RATIO
            row[(hashes >> (32 - self.bits)).astype(np.intp)] = True


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over hashed n-grams.

    ``places`` lists the hash buckets set by any landmark. ``weights`` has one row for each of those buckets
    and one column per language.
    """

    spectrum: NgramHasher
    languages: tuple[str, ...]
    places: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        texts = texts.to_pylist()
        scores = self.spectrum.products(texts, self.places, self.weights).astype(
            np.float64
        )
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        predictions = [
            self.languages[best_index] if is_valid else UNDETERMINED
            for best_index, is_valid in zip(scores.argmax(1), has_letter)
        ]
        return predictions, scores.max(1).clip(0, 1) * has_letter


@dataclass(frozen=True)
class _Landmarks:
    """Bit-packed presence vectors of the landmark texts."""

    spectrum: NgramHasher
    packed: np.ndarray

    @cached_property
    def places(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(self.packed)))

    @cached_property
    def vectors(self) -> np.ndarray:
        is_present = np.stack(
            [np.unpackbits(bits)[self.places] for bits in self.packed]
        )
        return is_present / _row_norms(is_present)

    def kernel(self, texts: pa.Array) -> list[list[np.ndarray]]:
        return [
            list(self.spectrum.products(texts.to_pylist(), self.places, self.vectors.T))
        ]


def fit_language_model(
    train_df: DataFrame,
    *,
    examples_per_language: int = 2_000,
    n_landmarks: int = 256,
    l2_penalty: float = 0.01,
    hasher: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, using at most ``examples_per_language`` rows per language.

    Rows with a null language or no letters are ignored, and duplicates count once. The ``n_landmarks``
    landmarks are split evenly across languages. If there are no usable examples, the model has no languages.
    """
    sample_df = stratified_sample(
        train_df.select("lang", "text"), "lang", examples_per_language
    )
    sample_df = materialize(sample_df.filter(F.col("text").rlike(LETTER_PATTERN)))

    def pack_presence_bits(texts: pa.Array) -> list[list[bytes]]:
        return [
            [
                np.packbits(hasher.presence([text])).tobytes()
                for text in texts.to_pylist()
            ]
        ]

    landmarks_df = with_arrow_columns(
        sample_df.orderBy("pick", "lang").limit(n_landmarks),
        pack_presence_bits,
        [sanitize_text()],
        "bits binary",
    )
    packed = [
        np.frombuffer(bits, np.uint8)
        for bits in sorted(row.bits for row in landmarks_df.select("bits").collect())
    ]
    if not packed:
        return LanguageModel(
            hasher, (), np.zeros(0, np.intp), np.zeros((0, 0), np.float32)
        )
    landmarks = _Landmarks(hasher, np.stack(packed))

    kernels_df = with_arrow_columns(
        sample_df, landmarks.kernel, [sanitize_text()], "kernel array<float>"
    )
    table = (
        kernels_df.select("lang", "pick", "kernel")
        .toArrow()
        .sort_by([("lang", "ascending"), ("pick", "ascending")])
    )
    languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    weights = _fit_ridge_weights(
        np.stack(table["kernel"].to_numpy()),
        np.eye(len(languages))[labels],
        landmarks.vectors,
        l2_penalty,
    )
    return LanguageModel(hasher, tuple(languages), landmarks.places, weights)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred``, with a ``score`` from 0 to 1.

    The score is the regression output for that language and is low for text unlike any known language.
    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. Rows are scored independently, so duplicates are preserved.
    """
    return with_arrow_columns(
        docs_df, model.predict, [sanitize_text()], "lang_pred string, score double"
    )


def _fit_ridge_weights(
    kernel: np.ndarray, targets: np.ndarray, landmarks: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit ridge regression on the Nystrom features and map the coefficients back to presence-vector weights."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        (landmarks @ landmarks.T).astype(np.float64)
    )
    above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ whitening
    coefficients = np.linalg.solve(
        features.T @ features + l2_penalty * np.eye(features.shape[1]),
        features.T @ targets,
    )
    weights = landmarks.T @ (whitening @ coefficients).astype(np.float32)
    # Quantize the weights so that every float32 sum is exact and scores do not depend on batching.
    step = np.exp2(np.ceil(np.log2(np.abs(weights).sum(axis=0).max())) - 23)
    return np.round(weights / step) * step


def _row_norms(is_present: np.ndarray) -> np.ndarray:
    return np.sqrt([[np.count_nonzero(row)] for row in is_present]).astype(np.float32)
