"""Quality filtering with two fixed rules and an isolation forest that detects outliers in document statistics.

The text is scanned once to compute the statistics. All later steps use only those few values per document.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.llm.arrays import flag_run_starts, hash_columns, distinct_hashes
from quarterlight.llm.isolation_forest import IsolationForest
from quarterlight.llm.labelled import sample_by_hash, deduplicate_labels
from quarterlight.llm.tasks import Columns, ship_package, with_text_columns
from quarterlight.llm.texts import Spans, Texts, byte_class

_COUNTED_BYTES = {
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_punctuation": byte_class(string.punctuation.encode()),
}
_CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))
_SHORT_WORD_BYTES = 3

STATISTICS = (
    "n_words",
    "word_chars",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_short_words",
)

# Use ratios as forest features so that length alone doesn't make a document an outlier.
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_short_words", "n_words"),
)

_SCORE_STEPS = 1000
_UNCALIBRATED_THRESHOLD = 0.6


@dataclass(frozen=True)
class RuleSettings:
    """Fixed-rule thresholds and isolation forest size. Each tree is trained on its own sample of the documents."""

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 200
    documents_per_tree: int = 256

    @property
    def base_failed(self) -> Column:
        """Whether a document is too short or too repetitive."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full text. All are 0 for a null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored, and a
    line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts words covered by a trigram that occurs
    more than once in the text, and ``n_echo_words`` counts words equal to the previous word.
    """
    return with_text_columns(
        docs, _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the anomaly score at or above which a document is rejected."""

    settings: RuleSettings
    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        settings: RuleSettings = RuleSettings(),
    ) -> "QualityRules":
        """Train the forest on documents that pass the fixed rules, and tune the threshold on their labelled subset.

        ``stats_df`` is scanned several times, so it should be persisted. Label 0 marks a bad document.
        """
        ship_package(stats_df.sparkSession)
        passing_df = stats_df.filter(~settings.base_failed).select(
            "doc_id", _feature_vector().alias("point")
        )
        sample = sample_by_hash(
            passing_df,
            F.xxhash64("doc_id", "point"),
            settings.trees * settings.documents_per_tree,
        )
        features = _to_feature_matrix(sample.toArrow()["point"].combine_chunks())
        forest = IsolationForest.fit(
            features, settings.trees, settings.documents_per_tree
        )

        labelled_df = passing_df.join(deduplicate_labels(labels, label_col), "doc_id")
        binned_df = labelled_df.select(
            F.floor(_score_anomalies(forest, F.col("point")) * _SCORE_STEPS).alias(
                "step"
            ),
            "label",
        )
        histograms = np.zeros((2, _SCORE_STEPS + 2))
        for score_bin, is_good, count in (
            binned_df.groupBy("step", "label").count().collect()
        ):
            histograms[int(is_good), score_bin] = count
        return cls(settings, forest, _best_threshold(*histograms))

    def with_verdicts(self, stats_df: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly_score`` and ``kept``, without a shuffle.

        A null or empty text fails the fixed rules. Ids are ignored, so identical texts get the same result.
        """
        ship_package(stats_df.sparkSession)
        check_columns = {
            "base_failed": self.settings.base_failed,
            "anomaly_score": _score_anomalies(self.forest, _feature_vector()),
        }
        passes_checks = ~F.col("base_failed") & (
            F.col("anomaly_score") < self.threshold
        )
        return stats_df.withColumns(check_columns).withColumn("kept", passes_checks)


def _compute_statistics(column: pa.Array) -> Columns:
    texts = Texts.of(column)
    words, lines = texts.words(), texts.lines()
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    lines = Spans(texts, lines.starts[has_word], lines.ends[has_word])
    hashes = words.hashes()
    _, distinct_line_indices = np.unique(
        hash_columns(lines.rows, lines.hashes()), return_index=True
    )
    return {
        "n_words": words.counts,
        "word_chars": words.total(words.lengths) - texts.count(_CONTINUATION_BYTES),
        **{name: texts.count(byte_set) for name, byte_set in _COUNTED_BYTES.items()},
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts
        - np.bincount(lines.rows[distinct_line_indices], minlength=len(texts)),
        "n_repeat_words": words.total(_flag_repeated_trigrams(hashes, words.rows)),
        "n_echo_words": words.total(~flag_run_starts(hashes, words.rows)),
        "n_short_words": words.total(words.lengths <= _SHORT_WORD_BYTES),
    }


def _flag_repeated_trigrams(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    _, trigram_ids = distinct_hashes(
        hash_columns(rows[2:], hashes[:-2], hashes[1:-1], hashes[2:])
    )
    in_same_doc = rows[:-2] == rows[2:]
    starts = (
        in_same_doc & (np.bincount(trigram_ids, in_same_doc)[trigram_ids] > 1)
    ).nonzero()[0]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return is_repeated


def _feature_vector() -> Column:
    return F.array(
        *[
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in _RATIO_FEATURES
        ]
    )


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(_RATIO_FEATURES))


def _score_anomalies(forest: IsolationForest, features: Column) -> Column:
    def anomaly_score(vectors: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_feature_matrix(vectors)))

    return F.arrow_udf(anomaly_score, "double").asNondeterministic()(features)


def _best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    """Return the threshold with the fewest errors given per-class score histograms, taking the middle one on ties."""
    if not bad_counts.any() or not good_counts.any():
        return _UNCALIBRATED_THRESHOLD
    errors = (bad_counts.cumsum() - bad_counts) + good_counts[::-1].cumsum()[::-1]
    best_bins = (errors == errors.min()).nonzero()[0]
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)
