"""Test rule statistics against a pure Python reference, and the isolation forest on injected anomalies."""

import re
from collections import Counter

import numpy as np

from quarterlight.llm import queries
from quarterlight.llm.isolation_forest import IsolationForest
from quarterlight.llm.quality_rules import QualityRules, with_rule_statistics
from quarterlight.llm.tables import read_table
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_tuples,
    to_labelled_pandas,
    generate_prose,
    with_clashing_columns,
    split_words,
)

COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_forest_isolates_outliers():
    points = np.vstack(
        (np.random.default_rng(0).normal(size=(1000, 3)), [[9, 9, 0], [-8, 0, 8]])
    )
    scores = IsolationForest.fit(points, 100, 256).scores(points)
    assert set(scores.argsort()[-2:]) == {1000, 1001} and np.median(scores) < 0.5


def test_forest_returns_neutral_scores_for_identical_or_too_few_points():
    for count in (0, 1, 50):
        assert np.allclose(
            IsolationForest.fit(np.ones((count, 2)), 10, 16).scores(np.ones((3, 2))),
            0.5,
        )


def test_statistics_and_filter_results_for_low_quality_and_edge_case_rows(spark):
    high_quality_rows = [
        (seed, generate_prose(seed, 100 + seed)) for seed in range(200)
    ]
    low_quality_rows = [
        (200 + seed, generate_prose(seed, 80).upper().replace(" ", "!!# "))
        for seed in range(8)
    ]
    boundary_texts = [
        "a a a a",
        "a b c a b",
        "a b\r\na b\na b\n \n \n",
        generate_prose(1, 49),
        generate_prose(1, 50),
        "A b c a b c",
        "a",
        "b c",
    ]
    rows = [
        *high_quality_rows,
        *low_quality_rows,
        *enumerate(boundary_texts, start=300),
        *EDGE_CASE_ROWS,
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "kept", "n_words", "point", "label"
    )
    statistics = with_rule_statistics(docs)
    label_rows = [(doc_id, int(doc_id < 200)) for doc_id in range(0, 208, 2)] + [
        (None, 0),
        (1, None),
    ]
    result = QualityRules.fit(statistics, labels(spark, label_rows)).with_verdicts(
        statistics
    )
    assert to_sorted_tuples(result, *COLUMNS) == sort_tuples(
        reference_statistics(*row) for row in rows
    )
    retained_by_id = dict(to_sorted_tuples(result, "doc_id", "kept"))
    assert sum(
        retained_by_id[doc_id] for doc_id, _ in high_quality_rows
    ) >= 197 and not any(
        retained_by_id[doc_id] for doc_id, _ in low_quality_rows + EDGE_CASE_ROWS[:5]
    )


def test_sample_corpus(spark, sample_dir):
    result = queries.rule_verdicts(spark, sample_dir)
    rows = to_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert to_sorted_tuples(result, *COLUMNS) == [
        reference_statistics(*row) for row in rows
    ]
    retention_rate = (
        to_labelled_pandas(result.where("NOT base_failed"), sample_dir)
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rate[0] < 0.1 and retention_rate[1] > 0.97


def test_empty_tables(spark):
    statistics = with_rule_statistics(make_documents_df(spark, []))
    rules = QualityRules.fit(statistics, labels(spark, []))
    assert rules.with_verdicts(statistics).collect() == []
    assert to_sorted_tuples(
        rules.with_verdicts(
            with_rule_statistics(make_documents_df(spark, [(1, generate_prose(1, 60))]))
        ),
        "kept",
    ) == [(True,)]
