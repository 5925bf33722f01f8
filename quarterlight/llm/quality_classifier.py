"""NBSVM quality classifier: a linear SVM over binary n-gram features scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012), and for the solver Hsieh et al., "A Dual Coordinate Descent
Method for Large-scale Linear SVM" (2008).

The features are hashed word unigrams and bigrams, plus bigrams and trigrams of word *shapes*. Shapes let the model
detect navigation menus, all-caps text and repeated words even when the words are out of vocabulary.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterlight.llm.arrays import (
    flag_run_starts,
    hash_columns,
    lengths_to_offsets,
    slice_by_size,
)
from quarterlight.llm.labelled import Calibration, LabelledSample, SampleLimits
from quarterlight.llm.tasks import BATCH_BYTES, with_text_columns
from quarterlight.llm.texts import Spans, Texts, byte_lengths

FEATURE_BITS = 20

_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 50
_TOLERANCE = 0.1

# Map letters and digits to their character class. All other ASCII characters map to themselves.
_CHAR_CLASSES = np.frombuffer(bytes(range(256)), np.uint8).copy()
_CHAR_CLASSES[ord("a") : ord("z") + 1] = _CHAR_CLASSES[128:] = ord("a")
_CHAR_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_CLASSES[ord("0") : ord("9") + 1] = ord("0")


class Indicators(NamedTuple):
    """Sparse binary features: each document's distinct feature indices, concatenated, and the count per document."""

    features: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Hyperplane:
    """A linear model whose ``weights`` apply to feature vectors scaled by ``ratios`` and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, doc_features: list[np.ndarray], labels: np.ndarray, cost: float
    ) -> "Hyperplane":
        """Fit the model on the feature indices of each labelled document."""
        ratios = log_count_ratios(doc_features, labels)
        values = [
            ratios[features] / max(np.linalg.norm(ratios[features]), 1e-9)
            for features in doc_features
        ]
        return cls(
            ratios,
            *dual_coordinate_descent(doc_features, values, labels, cost, len(ratios))
        )

    def margins(self, indicators: Indicators) -> np.ndarray:
        """Return each document's signed margin. A document with no features gets the bias."""
        n_docs = len(indicators.counts)
        values = self.ratios[indicators.features]
        rows = np.arange(n_docs).repeat(indicators.counts)
        norms = np.sqrt(np.bincount(rows, values * values, n_docs)).clip(min=1e-9)
        return (
            np.bincount(rows, values * self.weights[indicators.features], n_docs)
            / norms
            + self.bias
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. It takes 8 MB regardless of the training set size."""

    hyperplane: Hyperplane
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        limits: SampleLimits = SampleLimits(),
        cost: float = 1.0,
    ) -> "QualityClassifier":
        """Train on the documents labelled 0 or 1 in ``labels``, with the sample size capped by ``limits``."""
        return cls.fit_sample(limits.draw(docs, labels, label_col), cost)

    @classmethod
    def fit_sample(
        cls, sample: LabelledSample, cost: float = 1.0
    ) -> "QualityClassifier":
        """Train on a sample and calibrate on out-of-fold margins. With an empty sample, every text scores 0.5."""
        doc_features = []
        for batch in slice_by_size(byte_lengths(sample.texts), BATCH_BYTES):
            features, counts = ngram_indicators(sample.texts[batch])
            doc_features += np.split(features, lengths_to_offsets(counts)[1:-1])
        folds = np.arange(len(doc_features)) % _CALIBRATION_FOLDS
        margins = np.zeros(len(doc_features))
        for held_out in np.unique(folds):
            train_indices = (folds != held_out).nonzero()[0]
            hyperplane = Hyperplane.fit(
                [doc_features[i] for i in train_indices],
                sample.labels[train_indices],
                cost,
            )
            for i in (folds == held_out).nonzero()[0]:
                margins[i] = hyperplane.margins(
                    Indicators(doc_features[i], np.array([len(doc_features[i])]))
                )[0]
        calibration = Calibration.fit(
            margins, sample.labels, prior=Calibration(3.0, 0.0)
        )
        return cls(Hyperplane.fit(doc_features, sample.labels, cost), calibration)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self.calibration(self.hyperplane.margins(ngram_indicators(texts)))

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score``, computed from the full text without a shuffle.

        Null and empty texts are scored on the bias alone. Ids are ignored, so identical texts get the same score.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "quality_score double"
        return with_text_columns(
            docs, lambda texts: {"quality_score": model.value.scores(texts)}, schema
        )


def ngram_indicators(texts: pa.Array) -> Indicators:
    """Extract the distinct hashed word and word-shape n-grams of each text."""
    words = Texts.of(texts).words()
    hashes = words.hashes()
    rows = words.rows.astype(np.uint64)
    shapes = _word_shapes(words, hashes)
    pair_chunks = []
    for tokens, n in ((hashes, 1), (hashes, 2), (shapes, 2), (shapes, 3)):
        count = max(len(tokens) - n + 1, 0)
        features = (
            hash_columns(*[tokens[i : i + count] for i in range(n)])
            >> 64 - FEATURE_BITS
        )
        pair_chunks.append(
            (rows[:count] << FEATURE_BITS | features)[
                rows[:count] == rows[len(rows) - count :]
            ]
        )
    pairs = np.sort(
        np.concatenate(pair_chunks).astype(
            np.min_scalar_type(len(texts) + 1 << FEATURE_BITS)
        )
    )
    pairs = pairs[flag_run_starts(pairs)].astype(np.int64)
    features = (pairs & (1 << FEATURE_BITS) - 1).astype(np.int32)
    return Indicators(
        features, np.bincount(pairs >> FEATURE_BITS, minlength=len(texts))
    )


def log_count_ratios(doc_features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Smoothing is proportional to class size, so unseen features get a log ratio of 0.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for features, label in zip(doc_features, labels):
        counts[int(label), features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 4 / totals.mean()
    return np.log(frequencies[1] / frequencies[0])


def dual_coordinate_descent(
    doc_features: list[np.ndarray],
    values: list[np.ndarray],
    labels: np.ndarray,
    cost: float,
    dimensions: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss."""
    weights = np.zeros(dimensions, np.float32)
    bias = 0.0
    duals = [0.0] * len(doc_features)
    signs = np.where(labels, 1.0, -1.0).tolist()
    hessian_diag = [float(x @ x) + 1 for x in values]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(doc_features)).tolist():
            gradient = (
                signs[i] * (float(weights.take(doc_features[i]) @ values[i]) + bias) - 1
            )
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step, duals[i], max_gradient = (
                    (dual - duals[i]) * signs[i],
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                weights[doc_features[i]] += step * values[i]
                bias += step
        if max_gradient < _TOLERANCE:
            break
    return weights, bias


def _word_shapes(words: Spans, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last character class, whether it is long, and whether it repeats the previous word."""
    codes = words.texts.codes
    is_repeat = ~flag_run_starts(hashes, words.rows)
    return hash_columns(
        _CHAR_CLASSES[codes[words.starts]],
        _CHAR_CLASSES[codes[words.ends - 1]],
        words.lengths > 4,
        is_repeat,
    )
