"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each classifier is a sparse logistic regression over binary word and stem features and the predicted
probabilities of all earlier categories. Training uses out-of-fold predictions for those probabilities, so
their weights reflect how well the earlier classifiers perform on unseen text.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, concat, element_at
from pyspark.sql.types import DoubleType, StructField, StructType

from studymart.llm.arrays import (
    distinct_per_row,
    pack_binary,
    slices_by_size,
    unpack_binary,
)
from studymart.llm.factorization import sigmoid
from studymart.llm.training import SampleLimits, sample_labelled_documents
from studymart.llm.words import SLICE_BYTES, split_normalized_words, sanitize_text

# English keywords used to assign weak category labels to texts already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vile",
        "worthless",
    ),
    "hostility": ("attack", "destroy", "hate", "hurt", "kill", "shut up"),
}

_STEM_BYTES = (4, 5)
_MAX_TERMS = 500
# L1 penalty in units of examples: a term must explain more positives than this to get a non-zero weight.
_L1_PENALTY = 1.0
_NUM_EPOCHS = 25


@dataclass
class CategoryClassifier:
    """Binary classifier with weights for its sorted ``terms`` and the ``earlier`` categories' probabilities."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray

    def predict(
        self, term_matrix: "_Presence", earlier_probs: np.ndarray
    ) -> np.ndarray:
        rows, columns = term_matrix.of(self.terms)
        return sigmoid(
            self.bias
            + np.bincount(rows, self.weights[columns], len(earlier_probs))
            + earlier_probs @ self.earlier
        )


@dataclass
class ToxicityChain:
    """Classifiers keyed by category, in prediction order."""

    links: dict[str, CategoryClassifier]

    def score(self, text: Column) -> Column:
        """Return a struct of per-category probabilities for the whole text. Null text is treated as empty."""
        vocabulary = np.unique(
            np.concatenate([classifier.terms for classifier in self.links.values()])
        )

        @arrow_udf(StructType([StructField(name, DoubleType()) for name in self.links]))
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(self.links)))
            for chunk in slices_by_size(texts, SLICE_BYTES):
                term_matrix = _Presence(*_hash_terms(texts[chunk]), vocabulary)
                for position, classifier in enumerate(self.links.values()):
                    scores[chunk, position] = classifier.predict(
                        term_matrix, scores[chunk, :position]
                    )
            return pa.StructArray.from_arrays(list(scores.T), list(self.links))

        return predict_toxicity(sanitize_text(text))


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    seed_words: Mapping[str, Sequence[str]] | None = None,
    num_folds: int = 4,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityChain:
    """Fit a chain to the binary ``categories`` columns of ``labels``, in order, on a sample capped by ``limits``.

    Put the broadest category last. If fine-grained labels are missing, ``seed_words`` prepends weakly labelled
    categories: a text is positive for one if it is in the broadest category and contains one of its seed words.
    A category with no positive examples gets a low constant probability.
    """
    sample = sample_labelled_documents(
        docs.select("doc_id", sanitize_text("text").alias("text")),
        labels,
        list(categories),
        limits,
    )
    if seed_words:
        patterns = (
            rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
            for words in seed_words.values()
        )
        weak_labels = (
            ((element_at("targets", -1) == 1) & col("text").rlike(pattern)).cast("int")
            for pattern in patterns
        )
        sample = sample.withColumn("targets", concat(array(*weak_labels), "targets"))
        categories = [*seed_words, *categories]
    examples = (
        sample.mapInArrow(
            _build_examples, "draw long, targets array<int>, terms binary"
        )
        .toArrow()
        .sort_by("draw")
    )
    targets = (
        pc.list_flatten(examples["targets"])
        .to_numpy()
        .reshape(len(examples), len(categories))
    )
    terms, offsets = unpack_binary(examples["terms"], np.uint32)
    positive_terms, counts = np.unique(
        terms[np.repeat(targets.any(axis=1), np.diff(offsets))], return_counts=True
    )
    term_matrix = _Presence(
        terms,
        offsets,
        _prefilter_candidates(
            terms, offsets, targets, positive_terms[counts > 1], num_folds
        ),
    )

    fold_ids = np.arange(len(targets)) % num_folds
    classifiers = {}
    oof_probs = np.zeros(targets.shape)
    for position, name in enumerate(categories):
        target = targets[:, position]
        earlier_probs = oof_probs[:, :position]
        classifiers[name] = _fit_category_classifier(
            term_matrix, earlier_probs, target, fold_ids >= 0
        )
        for held_out in range(num_folds if name != categories[-1] else 0):
            classifier = _fit_category_classifier(
                term_matrix, earlier_probs, target, fold_ids != held_out
            )
            oof_probs[fold_ids == held_out, position] = classifier.predict(
                term_matrix, earlier_probs
            )[fold_ids == held_out]
    return ToxicityChain(classifiers)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of all words and stems, with per-text offsets."""
    words = split_normalized_words(texts)
    hashes = np.stack(
        [words.hashes, *map(words.stem_hashes, _STEM_BYTES)], axis=1, dtype=np.uint32
    )
    return hashes.ravel(), words.offsets * hashes.shape[1]


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices_by_size(batch["text"], SLICE_BYTES):
            terms, offsets, _ = distinct_per_row(*_hash_terms(batch["text"][chunk]))
            yield batch[chunk].select(["draw", "targets"]).append_column(
                "terms", pack_binary(terms, offsets)
            )


class _Presence:
    """Sparse binary document-term matrix over a vocabulary, stored as distinct ``rows`` and ``columns`` pairs."""

    def __init__(self, terms: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray):
        self.known = vocabulary
        indices = pc.index_in(terms, pa.array(vocabulary))
        rows = (
            np.searchsorted(
                offsets,
                pc.indices_nonzero(indices.is_valid()).to_numpy().view(np.int64),
                "right",
            )
            - 1
        )
        pairs = np.unique(
            rows << 32 | indices.drop_null().to_numpy(), return_counts=True
        )[0]
        self.rows = pairs >> 32
        self.columns = pairs & 0xFFFFFFFF

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices for a subset of the vocabulary, with columns reindexed to ``terms``."""
        column_map = np.full(len(self.known), -1)
        column_map[np.searchsorted(self.known, terms)] = np.arange(len(terms))
        columns = column_map[self.columns]
        return self.rows[columns >= 0], columns[columns >= 0]


def _select_top_terms(
    doc_counts: np.ndarray, positives: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the sorted indices of the terms whose positive rate most significantly exceeds ``base_rate``."""
    expected = doc_counts * base_rate
    enriched = np.flatnonzero(positives > np.maximum(expected, 1))
    scores = (
        positives[enriched] * np.log(positives[enriched] / expected[enriched])
        - positives[enriched]
        + expected[enriched]
    )
    return np.sort(enriched[np.argsort(-scores, kind="stable")[:_MAX_TERMS]])


def _prefilter_candidates(
    terms: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    candidates: np.ndarray,
    num_folds: int,
):
    """Keep the candidate terms selected for any category, on the full sample or with any one fold held out."""
    fold_ids = np.arange(len(targets)) % num_folds
    indicators = np.hstack([targets, np.ones((len(targets), 1), int)]).astype(bool)
    columns = (
        pc.index_in(terms, pa.array(candidates)).fill_null(len(candidates)).to_numpy()
    )
    counts = np.zeros(
        (num_folds + 1, indicators.shape[1], len(candidates) + 1), np.int32
    )
    for row, (start, stop) in enumerate(pairwise(offsets)):
        for label_index in np.flatnonzero(indicators[row]):
            counts[fold_ids[row], label_index][columns[start:stop]] += 1
    is_selected = np.zeros(len(candidates), bool)
    for held_out, (*positives_by_category, doc_counts) in enumerate(
        (counts.sum(axis=0) - counts)[..., :-1]
    ):
        for target, positives in zip(
            targets[fold_ids != held_out].T, positives_by_category, strict=True
        ):
            is_selected[
                _select_top_terms(
                    doc_counts, positives, target.sum() / max(len(target), 1)
                )
            ] = True
    return candidates[is_selected]


def _fit_category_classifier(
    term_matrix: _Presence,
    earlier_probs: np.ndarray,
    target: np.ndarray,
    is_train: np.ndarray,
) -> CategoryClassifier:
    """Fit an L1-penalised logistic regression to the ``is_train`` examples by coordinate descent.

    Term and category weights are non-negative, so padding a toxic passage with benign text cannot lower its score.
    """
    doc_counts, positives = (
        np.bincount(term_matrix.columns, mask[term_matrix.rows], len(term_matrix.known))
        for mask in (is_train, is_train * target)
    )
    terms = term_matrix.known[
        _select_top_terms(
            doc_counts, positives, target[is_train].sum() / max(is_train.sum(), 1)
        )
    ]
    rows, columns = term_matrix.of(terms)
    rows, columns = rows[is_train[rows]], columns[is_train[rows]]
    rows_by_term = np.split(
        rows[np.argsort(columns, kind="stable")],
        np.cumsum(np.bincount(columns, minlength=len(terms))),
    )
    train_rows = np.flatnonzero(is_train)
    # Each feature is (row indices, value in those rows, L1 penalty, minimum weight). The first is the bias.
    features = [
        (train_rows, 1.0, 0.0, -12.0),
        *((term_rows, 1.0, _L1_PENALTY, 0.0) for term_rows in rows_by_term[:-1]),
        *(
            (train_rows, probability[train_rows], _L1_PENALTY, 0.0)
            for probability in earlier_probs.T
        ),
    ]
    weights = np.zeros(len(features))
    weights[0] = np.log(
        (target[is_train].sum() + 0.1) / (is_train.sum() - target[is_train].sum() + 10)
    )
    margins = np.full(len(target), weights[0])
    for _ in range(_NUM_EPOCHS):
        for index, (feature_rows, value, penalty, min_weight) in enumerate(features):
            predicted = sigmoid(margins[feature_rows])
            curvature = np.sum(value * value * predicted * (1 - predicted)) + 0.1
            unpenalised = (
                weights[index]
                + np.sum(value * (target[feature_rows] - predicted)) / curvature
            )
            thresholded = max(unpenalised - penalty / curvature, min_weight)
            step = min(max(thresholded - weights[index], -1), 1)
            weights[index] += step
            margins[feature_rows] += step * value
    term_weights = weights[1 : 1 + len(terms)]
    return CategoryClassifier(
        float(weights[0]),
        terms[term_weights > 0],
        term_weights[term_weights > 0],
        weights[1 + len(terms) :],
    )
