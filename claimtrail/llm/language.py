"""Language identification using a string kernel and kernel ridge regression.

Passages are compared with a presence-based blended spectrum kernel: the number of shared character
n-grams of length 1 to ``MAX_NGRAM_LENGTH``, divided by the geometric mean of their n-gram counts.
The kernel is approximated on landmark passages (Nystroem method), and a one-vs-rest ridge
regression is fitted per language. Because the kernel is an inner product of presence vectors, the
landmarks reduce to one weight matrix, so scoring a batch takes a single matrix multiplication.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, left, lit, map_from_arrays, row_number, xxhash64

from claimtrail.arguments import require_range
from claimtrail.llm.batches import CHUNK_BYTES, map_texts, chunk_by_size, iter_rows
from claimtrail.llm.columns import with_working_columns, text_or_empty
from claimtrail.llm.scratch import Scratch

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Score texts passage by passage, since a long text contains some n-grams from every language.
PASSAGE_CHARS = 2048
# These limit the broadcast size: 128 KB of weights per language, plus the landmark texts.
MAX_LANGUAGES = 512
MAX_LANDMARKS = 2048
_NGRAM_HASH_BITS = 15
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1
_PASSAGES_PER_BATCH = 64
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and a weight matrix of shape (hashed n-grams, languages)."""

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    sample_per_language: int = 1000,
    landmarks_per_language: int = 64,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train a classifier for ``lang`` on at most ``sample_per_language`` full texts per language.

    Sampling is hash-based over all rows, so it doesn't depend on row order. Rows with a null or
    "und" label, or with no letters in their text, are ignored. If no rows remain, the model has
    no languages.
    """
    require_range("sample_per_language", sample_per_language, 1)
    require_range("landmarks_per_language", landmarks_per_language, 1)
    require_range("ridge", ridge, 1e-9)
    with Scratch() as scratch:
        sample = scratch.store(_sample_per_language(labelled_docs, sample_per_language))
        languages = sorted(
            lang for (lang,) in sample.filter("rank = 1").select("lang").collect()
        )
        if not languages:
            return LanguageModel((), np.zeros((2**_NGRAM_HASH_BITS, 0), np.float32))
        landmark_limit = min(landmarks_per_language, MAX_LANDMARKS // len(languages))
        landmark_rows = sample.filter(col("rank") <= landmark_limit).select(
            left("text", lit(PASSAGE_CHARS))
        )
        landmarks = sorted({text for (text,) in landmark_rows.collect()})
        gram, moments = _normal_equations(sample, landmarks, languages)

    # Whitening by the landmark kernel matrix reduces this to ordinary ridge regression.
    basis = _normalize_rows(ngram_presence_matrix(landmarks))
    eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    is_significant = eigenvalues > 1e-5
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    regularized_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        is_significant.sum()
    )
    dual_coefs = whitening @ np.linalg.solve(regularized_gram, whitening.T @ moments)
    return LanguageModel(tuple(languages), basis.T @ dual_coefs.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the prediction's share (0 to 1) of all positive outputs.

    Only ``text`` is read, without truncation: passage outputs are averaged, weighted by n-gram
    count. The result is "und" with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties go to the first language in sorted order. Returns one row per input row,
    including duplicates and rows with null ids. Empty input produces empty output.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    # Append a column of ones so the same matrix multiplication also counts the n-grams.
    augmented_weights = np.pad(model.weights, ((0, 0), (0, 1)), constant_values=1)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(augmented_weights)

    def predict(texts: list[str]) -> pa.Array:
        outputs = np.zeros((len(texts), len(labels)))
        for text_indices, presence in _passage_batches(texts):
            product = presence @ broadcast_weights.value
            np.add.at(outputs, text_indices, product * np.sqrt(product[:, -1:]))
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        outputs[:, -1] = -np.inf
        best_indices = np.where(has_letters, outputs.argmax(1), -1)
        positive = outputs.clip(0)
        scores = positive[np.arange(len(texts)), best_indices] / positive.sum(1).clip(
            1e-12
        )
        columns = [pa.array(labels[best_indices], pa.string()), scores.round(4)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    prediction = map_texts(
        text_or_empty(), predict, "struct<lang_pred: string, score: double>"
    )
    return with_working_columns(
        docs, ("lang_pred", "score"), verdict=prediction
    ).select("row.*", "verdict.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return rows, unchanged, with an identified language scoring at least ``min_score``."""
    predictions = identify_languages(
        with_working_columns(docs, text=col("text")), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


def ngram_presence_matrix(passages: Sequence[str]) -> np.ndarray:
    """Return a binary matrix marking the n-grams in each passage, subject to hash collisions.

    Letters are lowercased. Latin digits, punctuation and whitespace are treated as spaces.
    """
    padded = [f" {passage.lower()}{' ' * MAX_NGRAM_LENGTH}" for passage in passages]
    codes = np.array(padded).view(np.uint32).reshape(len(padded), -1)
    codes[(codes < ord("a")) | ((codes > ord("z")) & (codes < ord("À")))] = ord(" ")
    presence = np.zeros(len(padded) << _NGRAM_HASH_BITS, np.float32)
    row_offsets = np.arange(len(padded))[:, None] << _NGRAM_HASH_BITS
    hashes = np.zeros_like(codes)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:, : codes.shape[1] - offset] + codes[:, offset:]
        ) * _NGRAM_HASH_MULTIPLIER
        presence[(row_offsets + (hashes >> (32 - _NGRAM_HASH_BITS))).ravel()] = 1
    return presence.reshape(len(padded), -1)


def _normalize_rows(presence: np.ndarray) -> np.ndarray:
    return np.divide(presence, np.sqrt(presence.sum(1, keepdims=True)), out=presence)


def _passage_batches(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split each text evenly into passages and yield (text indices, presence matrix) batches."""
    text_indices, passages = [], []
    for text_index, text in enumerate(texts):
        count = math.ceil(len(text) / PASSAGE_CHARS)
        for part in range(count):
            text_indices.append(text_index)
            passages.append(
                text[len(text) * part // count : len(text) * (part + 1) // count]
            )
    for start in range(0, len(passages), _PASSAGES_PER_BATCH):
        batch_slice = slice(start, start + _PASSAGES_PER_BATCH)
        yield np.array(text_indices[batch_slice]), ngram_presence_matrix(
            passages[batch_slice]
        )


def _sample_per_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` texts per language, with a deterministic hash-based ``rank``."""
    valid_docs = labelled_docs.filter(col("lang") != UNDETERMINED)
    counts = valid_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    require_range("the number of languages", len(counts), 0, MAX_LANGUAGES)
    # Downsample to about twice the sample size first, so a large language can't overload one task.
    fractions = map_from_arrays(
        lit([lang for lang, _ in counts]).cast("array<string>"),
        lit([(2 * sample_size + 20) / count for _, count in counts]).cast(
            "array<double>"
        ),
    )
    uniform_hash = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    return (
        valid_docs.select("lang", "text", uniform_hash.alias("draw"))
        .filter((col("draw") <= fractions[col("lang")]) & col("text").rlike(r"\p{L}"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= sample_size)
    )


def _normal_equations(
    sample: DataFrame, landmarks: list[str], languages: list[str]
) -> list[np.ndarray]:
    """Compute K'K and K'Y, where K is the passage-landmark kernel and Y holds one-hot labels.

    The passage weights of each text sum to 1, so a long text counts as one example.
    """
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)
    shape = (len(landmarks), len(landmarks) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = _normalize_rows(ngram_presence_matrix(broadcast_landmarks.value))
        sums = np.zeros(shape)
        for rows in chunk_by_size(
            iter_rows(batches), 4 * CHUNK_BYTES, lambda row: len(row[1])
        ):
            labels, texts = zip(*rows)
            targets = np.array(labels)[:, None] == np.array(languages)
            weights = 1 / np.ceil(
                np.array([len(text) for text in texts]) / PASSAGE_CHARS
            )
            for text_indices, presence in _passage_batches(texts):
                kernel = (_normalize_rows(presence) @ basis.T).astype(np.float64)
                sums += (kernel.T * weights[text_indices]) @ np.hstack(
                    [kernel, targets[text_indices]]
                )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partitioned = sample.select("lang", "text").repartition(_TRAINING_TASKS)
    partial_sums = partitioned.mapInArrow(sum_partition, "sums binary").collect()
    total = sum(np.frombuffer(sums).reshape(shape) for (sums,) in partial_sums)
    return np.hsplit(total, [len(landmarks)])
