"""Shared classifier utilities: fold assignment, bounded training samples and probability calibration."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` cast to string. A null id gives a null fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, ignoring nulls and dropping documents with conflicting labels."""
    value = F.col(label_col).cast("boolean")
    grouped = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    consistent = grouped.agg(
        F.min(value).alias("label"), F.max(value).alias("highest")
    ).filter("label = highest")
    return consistent.select("doc_id", "label")


def sample_by_hash(df: DataFrame, hash_col: Column, n_rows: int) -> DataFrame:
    """Return up to ``n_rows`` rows with the lowest values of ``hash_col``, a 64-bit hash.

    A plain limit would send ``n_rows`` rows from every task to a single one, so rows are prefiltered by hash.
    """
    fraction = (2 * n_rows + 100) / max(df.count(), 1)
    return (
        df.filter(hash_col.cast("double") <= (2 * fraction - 1) * 2.0**63)
        .orderBy(hash_col)
        .limit(n_rows)
    )


class LabelledSample(NamedTuple):
    """Labelled texts in a deterministic pseudorandom order."""

    texts: pa.Array
    labels: np.ndarray


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on the row count and total text bytes of a classifier's training sample."""

    rows: int = 20_000
    text_bytes: int = 48 << 20

    def draw(
        self, docs: DataFrame, labels: DataFrame, label_col: str
    ) -> LabelledSample:
        """Sample whole labelled documents by lowest id hash. The corpus is scanned twice and never shuffled."""
        id_hash = F.xxhash64("doc_id")
        sampled_labels = sample_by_hash(
            deduplicate_labels(labels, label_col), id_hash, self.rows
        )
        docs = docs.select("doc_id", "text")
        size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
        doc_sizes = (
            docs.join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.sum(size).alias("size"))
        )
        doc_sizes = (
            doc_sizes.filter(F.col("size") <= self.text_bytes)
            .withColumn("lot", id_hash)
            .toArrow()
            .sort_by("lot")
        )
        within_budget = doc_sizes.filter(
            doc_sizes["size"].to_numpy().cumsum() <= self.text_bytes
        )
        if not len(within_budget):
            return LabelledSample(pa.array([], pa.string()), np.zeros(0, bool))
        sample = docs.join(
            F.broadcast(docs.sparkSession.createDataFrame(within_budget)), "doc_id"
        ).toArrow()
        sample = sample.sort_by([("lot", "ascending"), ("text", "ascending")])[
            : self.rows
        ]
        return LabelledSample(
            sample["text"].combine_chunks(), sample["label"].to_numpy()
        )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling from margins to probabilities; see Platt, "Probabilistic Outputs for SVMs" (1999)."""

    slope: float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, prior: "Calibration"
    ) -> "Calibration":
        """Fit by Newton's method, with smoothed targets and weak L2 regularization towards ``prior``."""
        positives = labels.sum()
        negatives = (~labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack((margins * prior.slope, np.ones(len(margins))))
        l2_penalty = 0.1
        prior_params = params = np.array([1.0, prior.intercept])

        def loss(candidate: np.ndarray) -> float:
            logits = design @ candidate
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + l2_penalty / 2 * ((candidate - prior_params) ** 2).sum()

        for _ in range(100):
            predicted = sigmoid(design @ params)
            hessian = design.T * (
                predicted * (1 - predicted)
            ) @ design + l2_penalty * np.eye(2)
            step = np.linalg.solve(
                hessian,
                design.T @ (predicted - targets) + l2_penalty * (params - prior_params),
            )
            while loss(params - step) > loss(params):
                step /= 2
            params = params - step
            if np.abs(step).max() < 1e-7:
                break
        return cls(float(params[0] * prior.slope), float(params[1]))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
