"""Test the FM-index against a linear scan, and decontamination against brute-force n-gram matching."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlight.llm import expected_sql, queries
from quarterlight.llm.arrays import ranges
from quarterlight.llm.decontamination import with_clean_text, with_contamination
from quarterlight.llm.fm_index import FMIndex
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    make_near_duplicate,
    sort_tuples,
    generate_prose,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (2, generate_prose(1, 30)),
    (10, generate_prose(1, 15)),
    (10, generate_prose(1, 15)),
    (3, generate_prose(2, 10)),
    (4, "Again, AND again"),
    (5, "数据"),
    (6, "?!"),
    (7, None),
    (None, generate_prose(3, 12)),
]


def reference_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = {}
    for item_id, text in items:
        for start in range(max(len(words := tokenize(text)) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for start, width in (
            (start, width)
            for width in {*map(len, item_ids_by_ngram)}
            for start in range(len(words) - width + 1)
        ):
            if ids := item_ids_by_ngram.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_ids |= ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return sort_tuples(results)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=4)),
)
def test_index_locates_every_occurrence(text, phrases):
    index = FMIndex(np.array(text, np.int32), 5)
    padded_phrases = np.array(
        [[0] * (4 - len(phrase)) + phrase for phrase in phrases], np.int32
    ).reshape(-1, 4)
    phrase_indices, start_rows, counts = index.search(padded_phrases)
    expected = [
        (i, start)
        for i, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert (
        sorted(
            zip(phrase_indices.repeat(counts), index.locate(ranges(start_rows, counts)))
        )
        == expected
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_matches_reference_on_injected_passages_and_edge_cases(spark, block_bytes):
    item_words = generate_prose(2, 10).split()
    texts = [
        f"{generate_prose(20, 40)} {generate_prose(1, 30)} {generate_prose(21, 40)} {generate_prose(2, 10)}",
        "--".join(word.encode().upper().decode() for word in item_words),
        " ".join(item_words[:9]),
        item_words[9],
        make_near_duplicate(generate_prose(1, 30), 0, 1),
        f"{generate_prose(3, 12)} {generate_prose(3, 12)}",
        generate_prose(1, 30),
        generate_prose(1, 30),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = with_clashing_columns(
        make_documents_df(spark, rows, 1), "hit_spans", "N_WORDS", "item_ids"
    )
    result = with_contamination(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
    )
    assert to_sorted_tuples(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == reference_contamination(rows, BENCHMARK_ITEMS)


def test_clean_text_removes_only_contaminated_spans(spark):
    rows = [
        (1, f"Über ({generate_prose(2, 10)}) é; again and again."),
        (2, "untouched"),
        (3, None),
    ]
    cleaned = with_clean_text(
        with_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
        )
    )
    assert to_sorted_tuples(cleaned, "doc_id", "clean_text") == [
        (1, "Über () é; ."),
        *rows[1:],
    ]


def test_empty_tables(spark):
    assert (
        with_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result = with_contamination(
        make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    )
    assert to_sorted_tuples(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == reference_contamination(EDGE_CASE_ROWS, [])


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_sql(expected_sql.CONTAMINATION, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.contamination(spark, sample_dir), expected)
