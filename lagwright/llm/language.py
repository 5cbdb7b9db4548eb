"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel of two texts is the number of character n-grams they share, of
all lengths up to a limit, divided by the geometric mean of their n-gram counts. The Nystroem method
restricts each one-versus-rest regression to the span of a few hundred landmark texts:

    (K.T @ K + ridge * L) @ alpha = K.T @ Y

``K`` is the kernel matrix between the training texts and the landmarks, and ``L`` is the kernel
matrix among the landmarks. Tasks compute partial sums for both sides, and only the small linear
system is solved on the driver. The product of the landmarks' presence matrix with ``alpha`` is
precomputed, so scoring takes one matrix multiplication per batch of texts.
"""

import math
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagwright.llm.arrays import counts_to_run_ids, sorted_distinct
from lagwright.llm.corpus import tune_for_text
from lagwright.llm.words import (
    SPACE,
    to_code_points,
    map_characters,
    slice_bounds,
    iter_text_slices,
)
from lagwright.sources.scratch import materialize

UNDETERMINED = "und"

MAX_TRAINING_ROWS = 12_000
N_LANDMARKS = 512
MAX_NGRAM_LENGTH = 4
RIDGE_PENALTY = 0.01

_FIT_TASK_ROWS = 1500
_PRODUCT_COLUMNS = 4096
_NGRAM_HASH_BASE = np.uint32(0x9E3779B1)

# Prevents one known letter from scoring high when a language's landmarks share no n-grams.
_MIN_EXPECTED_COVERAGE = 0.1

_PREDICTION = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: a sorted vocabulary of landmark n-gram hashes, weighted per language.

    ``usual_shares`` holds each language's expected coverage: the fraction of a new text's n-grams
    that are typically in the vocabulary.
    """

    languages: Sequence[str]
    grams: np.ndarray
    weights: np.ndarray
    usual_shares: np.ndarray
    longest_gram: int

    def predict(self, text: Column) -> Column:
        """Return a struct with the predicted ``lang`` of a whole text and a ``score`` from 0 to 1.

        The score is the top language's share of the positive regression outputs, scaled down when
        the text's n-gram coverage is below that language's expected coverage. It is therefore low
        for mixed text and unseen scripts, but not for a language with a large alphabet.

        Ties go to the first language by code point. A text that is null or has no letters gets
        ``und`` with score 0, as does every text if the model was fitted on no rows.
        """

        @F.arrow_udf("lang string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            chunks = [
                self._classify(texts[start:end]) for start, end in slice_bounds(texts)
            ]
            return pa.chunked_array(chunks, _PREDICTION).combine_chunks()

        return classify(text.cast("string"))

    def _classify(self, texts: pa.Array) -> pa.Array:
        spectra = _compute_ngram_spectra(texts, self.longest_gram)
        ngram_counts = np.array([len(spectrum) for spectrum in spectra])
        if not self.languages:
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), _PREDICTION)
        outputs, n_known = _multiply_presence_matrix(
            spectra, self.grams, self.weights.__getitem__
        )
        clipped = np.maximum(outputs, 0)
        top_idx = outputs.argmax(axis=1)
        top_share = clipped.max(axis=1) / np.maximum(
            clipped.sum(axis=1), np.finfo(float).tiny
        )
        score = top_share * np.minimum(
            n_known / np.maximum(ngram_counts, 1) / self.usual_shares[top_idx], 1
        )
        label_idx = np.where(ngram_counts > 0, top_idx, len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score.round(6))], fields=_PREDICTION
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_landmarks: int = N_LANDMARKS,
    longest_gram: int = MAX_NGRAM_LENGTH,
    ridge: float = RIDGE_PENALTY,
) -> LanguageModel:
    """Fit a model on at most ``max_rows`` whole texts from the ``text`` and ``lang`` columns.

    Rows and landmarks are divided evenly among the languages, with at least one each, and are
    sampled by text hash, so the result is independent of ids and row order. Duplicate rows count
    once. Rows with no language or no letters are dropped.
    """
    tune_for_text(labelled_df.sparkSession)
    train_df = labelled_df.selectExpr("string(lang) AS lang", "string(text) AS text")
    train_df = train_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        train_df.groupBy("lang").agg(F.approx_count_distinct("text", 0.02)).collect()
    )
    if not lang_counts:
        empty_vocab = np.zeros(0, dtype=np.uint32)
        return LanguageModel(
            [], empty_vocab, np.zeros((0, 0)), np.zeros(0), longest_gram
        )
    languages = sorted(lang_counts)
    sample_df = materialize(
        _sample_per_language(
            train_df, lang_counts, max(max_rows // len(lang_counts), 1)
        )
    )

    landmarks_df = sample_df.filter(
        f"place <= {max(n_landmarks // len(lang_counts), 1)}"
    )
    landmarks, labels = _collect_spectra(landmarks_df, longest_gram)
    vocab, compute_kernel = _build_landmark_kernel(landmarks)

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_selected, n_selected + len(languages)))
        for batch in iter_text_slices(batches):
            features = compute_kernel(
                _compute_ngram_spectra(batch["text"], longest_gram)
            )
            one_hot_labels = np.equal.outer(batch["lang"].to_pylist(), languages)
            moments += features.T @ np.hstack([features, one_hot_labels])
        yield pa.record_batch({"total": [moments.tobytes()]})

    n_selected = len(landmarks)
    repartitioned_df = sample_df.repartition(math.ceil(max_rows / _FIT_TASK_ROWS))
    partial_sums = repartitioned_df.mapInArrow(
        accumulate_moments, "total binary"
    ).collect()
    moments = sum(np.frombuffer(row.total) for row in partial_sums).reshape(
        n_selected, -1
    )
    landmark_kernel = np.vstack(
        [compute_kernel(landmarks[i : i + 64]) for i in range(0, n_selected, 64)]
    )
    # Landmarks with identical n-grams make the system singular, so add a small diagonal jitter.
    system = (
        moments[:, :n_selected] + ridge * landmark_kernel + 1e-6 * np.eye(n_selected)
    )
    alpha = np.linalg.solve(system, moments[:, n_selected:])

    weights = np.zeros((len(vocab), len(languages)))
    for spectrum, coefficients in zip(landmarks, alpha, strict=True):
        weights[np.searchsorted(vocab, spectrum)] += (
            coefficients / max(len(spectrum), 1) ** 0.5
        )
    expected_coverage = _compute_expected_coverage(
        landmarks, vocab, np.equal.outer(languages, labels)
    )
    return LanguageModel(languages, vocab, weights, expected_coverage, longest_gram)


def _sample_per_language(
    df: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Return the ``quota`` distinct texts with the lowest hashes per language, ranked in ``place``.

    Rows are prefiltered by hash, so only slightly more texts than the quota are shuffled.
    """
    n_texts = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    hash_fraction = F.shiftrightunsigned(F.xxhash64("text"), 1) / 2.0**63
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(hash_fraction, "text")
    )
    candidates_df = df.filter(hash_fraction * n_texts <= 1.2 * quota + 20).distinct()
    return candidates_df.withColumn("place", rank).filter(f"place <= {quota}")


def _collect_spectra(
    landmarks_df: DataFrame, longest_gram: int
) -> tuple[list[np.ndarray], list[str]]:
    """Collect the landmark spectra and their language labels in a deterministic order."""

    def extract_spectra(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            spectra = [
                spectrum.tobytes()
                for spectrum in _compute_ngram_spectra(batch["text"], longest_gram)
            ]
            yield pa.record_batch({"spectrum": spectra, "lang": batch["lang"]})

    rows = sorted(
        landmarks_df.mapInArrow(
            extract_spectra, "spectrum binary, lang string"
        ).collect()
    )
    return [np.frombuffer(row.spectrum, np.uint32) for row in rows], [
        row.lang for row in rows
    ]


def _compute_expected_coverage(
    landmarks: list[np.ndarray], vocab: np.ndarray, language_masks: np.ndarray
) -> np.ndarray:
    """Return each language's lower quartile of leave-one-out n-gram coverage over its landmarks."""
    vocab_indices = [np.searchsorted(vocab, spectrum) for spectrum in landmarks]
    is_shared = np.bincount(np.concatenate(vocab_indices)) > 1
    coverage = np.array(
        [is_shared[idx].sum() / max(len(idx), 1) for idx in vocab_indices]
    )
    quartiles = [np.quantile(coverage[mask], 0.25) for mask in language_masks]
    return np.maximum(quartiles, _MIN_EXPECTED_COVERAGE)


def _build_landmark_kernel(landmarks: list[np.ndarray]) -> tuple[np.ndarray, Callable]:
    """Return the n-gram vocabulary and a function computing the spectra-to-landmarks kernel."""
    vocab = sorted_distinct(np.concatenate(landmarks))
    n_landmarks = len(landmarks)
    presence = np.zeros((len(vocab), math.ceil(n_landmarks / 8)), dtype=np.uint8)
    for i, spectrum in enumerate(landmarks):
        presence[np.searchsorted(vocab, spectrum), i // 8] |= 0x80 >> i % 8

    def unpack_presence(vocab_idx: np.ndarray) -> np.ndarray:
        return np.unpackbits(presence[vocab_idx], axis=1, count=n_landmarks).astype(
            np.float32
        )

    def compute_norms(spectra: list[np.ndarray]) -> np.ndarray:
        return np.sqrt([max(len(spectrum), 1) for spectrum in spectra])

    def compute_kernel(spectra: list[np.ndarray]) -> np.ndarray:
        shared_counts, _ = _multiply_presence_matrix(spectra, vocab, unpack_presence)
        return shared_counts / np.outer(compute_norms(spectra), landmark_norms)

    landmark_norms = compute_norms(landmarks)
    return vocab, compute_kernel


def _normalize_character(character: str) -> int:
    is_letter_or_mark = unicodedata.category(character)[0] in "LM"
    return ord(character.lower()[0]) if is_letter_or_mark else SPACE


def _compute_ngram_spectra(texts: pa.Array, longest_gram: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes, or an empty array if it has no letters.

    Letters are lowercased, and separators between words collapse to one space. A lone space does
    not count as an n-gram, so texts in different scripts share none.
    """
    code_points, offsets = to_code_points(texts)
    has_letter = np.logical_or.reduceat(
        map_characters(code_points, str.isalpha, bool), offsets[:-1]
    )
    normalized = map_characters(code_points, _normalize_character, np.uint32)
    keep_mask = (normalized != SPACE) | np.roll(normalized != SPACE, 1)
    keep_mask[offsets[:-1]] = True

    spectra = []
    for start, end in zip(offsets, np.where(has_letter, offsets[1:], offsets[:-1])):
        chars = normalized[start:end][keep_mask[start:end]]
        ngram_hashes = [chars]
        for length in range(1, longest_gram):
            ngram_hashes.append(
                ngram_hashes[-1][:-1] * _NGRAM_HASH_BASE + chars[length:]
            )
        spectrum = sorted_distinct(np.concatenate(ngram_hashes))
        spectra.append(spectrum[spectrum != SPACE])
    return spectra


def _multiply_presence_matrix(
    spectra: list[np.ndarray],
    vocab: np.ndarray,
    get_rows: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Multiply the binary text-by-``vocab`` presence matrix by a matrix with one row per n-gram.

    All-zero columns are skipped. Also returns the number of in-vocabulary n-grams in each text.
    """
    ngram_hashes = np.concatenate(spectra)
    vocab_idx = np.searchsorted(vocab[:-1], ngram_hashes)
    is_known = vocab[vocab_idx] == ngram_hashes
    text_idx = counts_to_run_ids([len(spectrum) for spectrum in spectra])[is_known]
    vocab_idx = vocab_idx[is_known]
    is_used = np.bincount(vocab_idx, minlength=len(vocab)) > 0
    used_idx = np.flatnonzero(is_used)
    presence = np.zeros((len(spectra), len(used_idx)), dtype=bool)
    presence[text_idx, np.cumsum(is_used)[vocab_idx] - 1] = True
    chunks = (
        slice(i, i + _PRODUCT_COLUMNS)
        for i in range(0, len(used_idx) + 1, _PRODUCT_COLUMNS)
    )
    product = sum(presence[:, chunk] @ get_rows(used_idx[chunk]) for chunk in chunks)
    return product, np.bincount(text_idx, minlength=len(spectra))
