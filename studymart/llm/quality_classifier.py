"""Score text quality with a factorisation machine over hashed words, text statistics and metadata.

The model is fitted on a bounded sample of labelled documents and is under a megabyte in size. Scoring is a
column expression over the full text and requires no shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, pmod, xxhash64

from studymart.llm.arrays import (
    distinct_per_row,
    pack_binary,
    row_sums,
    slices_by_size,
    unpack_binary,
)
from studymart.llm.factorization import FactorizationMachine, SparseRows, sigmoid
from studymart.llm.training import SampleLimits, sample_labelled_documents
from studymart.llm.words import SLICE_BYTES, Words

MIN_QUALITY_SCORE = 0.3

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&|<>@^~=+_\\",
    "!?",
    ".",
    ",;:",
    "\n",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_METADATA_BUCKETS = 1 << 10
_WORD_BUCKETS = 1 << 14
_FIRST_WORD_COLUMN = _NUM_STATISTICS + _METADATA_BUCKETS
# Clip standardised statistics so that a single outlier cannot dominate the score.
_MAX_Z_SCORE = 6


@dataclass
class QualityModel:
    """A fitted factorisation machine, with the mean (``centre``) and scale (``spread``) of the text statistics."""

    machine: FactorizationMachine
    centre: np.ndarray
    spread: np.ndarray

    def score(self, text: Column, metadata: Sequence[Column] = ()) -> Column:
        """Return the probability that a text is high quality.

        Null text is treated as empty. ``metadata`` must match the expressions used for fitting.
        """

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, categories: pa.Array) -> pa.Array:
            margins = [
                self.machine.margins(
                    _standardise_statistics(
                        _extract_features(texts[part], categories[part]),
                        self.centre,
                        self.spread,
                    )
                )
                for part in slices_by_size(texts, SLICE_BYTES)
            ]
            return pa.array(sigmoid(np.concatenate(margins, dtype=np.float64)))

        return predict_quality(text.cast("string"), _hash_metadata(metadata))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit a model to predict ``labels.quality``, joined to ``docs`` on ``doc_id``.

    Training data comes from ``sample_labelled_documents``, subject to ``limits``. Each ``metadata``
    expression over ``docs`` is a categorical feature, with null as its own category. If there are no
    usable labels, the model scores every text 0.5.
    """
    inputs = docs.select(
        "doc_id",
        col("text").cast("string"),
        _hash_metadata(metadata).alias("categories"),
    )
    sample = sample_labelled_documents(inputs, labels, ["quality"], limits)
    examples = sample.mapInArrow(
        _build_examples, "draw long, label int, columns binary, values binary"
    )
    examples = examples.toArrow().sort_by("draw")
    columns, offsets = unpack_binary(examples["columns"], np.uint16)
    features = SparseRows(
        columns, unpack_binary(examples["values"], np.float32)[0].copy(), offsets
    )
    statistics = (
        features.values[_get_statistic_indices(features)]
        if len(examples)
        else np.zeros((1, _NUM_STATISTICS), np.float32)
    )
    mean = statistics.mean(axis=0)
    scale = statistics.std(axis=0) + 0.01
    num_features = _FIRST_WORD_COLUMN + _WORD_BUCKETS
    model = FactorizationMachine.fit(
        _standardise_statistics(features, mean, scale),
        examples["label"].to_numpy(),
        num_features,
    )
    return QualityModel(model, mean, scale)


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (
        xxhash64(lit(position), value.cast("string"))
        for position, value in enumerate(metadata)
    )
    return array(
        *(pmod(value, _METADATA_BUCKETS) + _NUM_STATISTICS for value in hashes)
    ).cast("array<int>")


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices_by_size(batch["text"], SLICE_BYTES):
            features = _extract_features(batch["text"][part], batch["categories"][part])
            packed = {
                "columns": pack_binary(features.columns, features.offsets),
                "values": pack_binary(features.values, features.offsets),
            }
            yield pa.record_batch(
                {
                    "draw": batch["draw"][part],
                    "label": batch["targets"][part].flatten(),
                    **packed,
                }
            )


def _extract_features(texts: pa.Array, categories: pa.Array) -> SparseRows:
    """Build sparse feature rows: text statistics, then one-hot categories, then square roots of relative term frequencies."""
    words = Words(texts)
    buckets, offsets, counts = distinct_per_row(
        (words.hashes % _WORD_BUCKETS).astype(np.uint32), words.offsets
    )
    term_weights = np.sqrt(
        counts / np.repeat(words.counts, np.diff(offsets)), dtype=np.float32
    )
    categories = categories.flatten().to_numpy().reshape(len(texts), -1)
    columns = np.hstack(
        [np.tile(np.arange(_NUM_STATISTICS), (len(texts), 1)), categories]
    )
    values = np.hstack(
        [_compute_text_statistics(words, np.diff(offsets)), np.ones(categories.shape)]
    )
    insert_positions = np.repeat(offsets[:-1], columns.shape[1])
    return SparseRows(
        np.insert(
            (buckets + _FIRST_WORD_COLUMN).astype(np.uint16),
            insert_positions,
            columns.ravel(),
        ),
        np.insert(term_weights, insert_positions, values.ravel()),
        offsets + columns.shape[1] * np.arange(len(offsets)),
    )


def _compute_text_statistics(words: Words, distinct_words: np.ndarray) -> np.ndarray:
    """Compute character-class, text length, word length and repetition features for each text."""
    num_bytes = np.diff(words.text_offsets)
    num_words = np.maximum(words.counts, 1)
    data = words.data.tobytes()
    statistics = []
    for characters in _CHARACTER_CLASSES:
        class_mask = np.frombuffer(
            data.translate(bytes(chr(byte) in characters for byte in range(256))), bool
        )
        statistics.append(np.sqrt(row_sums(class_mask, words.text_offsets) / num_bytes))
    starts, offsets = words.windows(3)
    distinct_trigrams = np.diff(
        distinct_per_row(words.sequence_hashes(starts, 3), offsets)[1]
    )
    lengths = words.ends - words.starts
    statistics += [
        np.log(num_words),
        num_words**-0.5,
        np.log1p(row_sums(lengths, words.offsets) / num_words),
        row_sums(lengths <= 3, words.offsets) / num_words,
        distinct_words / num_words,
        np.sqrt(
            row_sums(words.hashes[starts] == words.hashes[starts + 1], offsets)
            / num_words
        ),
        np.sqrt((np.diff(offsets) - distinct_trigrams) / num_words),
    ]
    return np.stack(statistics, axis=1)


def _get_statistic_indices(features: SparseRows) -> np.ndarray:
    return features.offsets[:-1, None] + np.arange(_NUM_STATISTICS)


def _standardise_statistics(
    features: SparseRows, mean: np.ndarray, scale: np.ndarray
) -> SparseRows:
    indices = _get_statistic_indices(features)
    features.values[indices] = np.clip(
        (features.values[indices] - mean) / scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
    return features
