"""Test suffix arrays against naive suffix sorting, and substring deduplication against a sliding-window reference."""

import hashlib
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlight.llm import queries
from quarterlight.llm.substring_dedup import without_repeats
from quarterlight.llm.suffix_array import suffix_arrays
from quarterlight.llm.tables import read_table
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_near_duplicate,
    sort_tuples,
    generate_prose,
    with_clashing_columns,
)


def reference_substring_dedup(rows: list[tuple], width: int = 50) -> list[tuple]:
    """Return the document id, removed byte ranges and retained bytes for each row."""
    ranked_texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_texts, reverse=True):
        min_rank_by_window.update(
            (data[start : start + width], rank)
            for start in range(len(data) - width + 1)
        )
    results = []
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                removed_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return sort_tuples(results)


def make_rows_with_repeats() -> list[tuple]:
    passage = generate_prose(1, 60)
    min_match = "0123456789" * 4 + "abcdefghij"
    texts = [
        *[
            f"{generate_prose(10 + seed, seed)} {passage} {generate_prose(50 + seed, 9)}"
            for seed in range(40)
        ],
        *[
            make_near_duplicate(generate_prose(2, 600), seed, seed)
            for seed in range(12)
        ],
        *[
            f"<{min_match}>",
            f"[{min_match}]",
            f"({min_match[1:]})",
            min_match[:25],
            min_match[25:],
            min_match,
        ],
        *[f"é{generate_prose(3, 20)}é", f"ĩ{generate_prose(3, 20)}è"],
        *[
            "ab" * 900,
            "ba" * 700,
            "y" * 120,
            "\0" * 60,
            "\0" * 51,
            f"{generate_prose(4, 30)}\n" * 5,
        ],
    ]
    return [(i * 37 % 1009, text) for i, text in enumerate(texts)] + [(None, passage)]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.text("\0ab\xff", max_size=60).map(lambda text: text.encode("latin-1")),
        max_size=6,
    )
)
def test_suffix_arrays_are_sorted(texts):
    lengths = np.array([len(text) for text in texts], np.int64)
    expected = [
        text_offset + start
        for text_offset, text in zip(lengths.cumsum() - lengths, texts)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert (
        suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths).tolist()
        == expected
    )


@pytest.mark.parametrize(("width", "mentions_per_lane"), [(50, 128), (50, 2), (13, 4)])
def test_matches_reference_on_repeated_passages_and_edge_cases(
    spark, as_if_large, width, mentions_per_lane
):
    rows = [*make_rows_with_repeats(), *EDGE_CASE_ROWS]
    result = without_repeats(
        make_documents_df(spark, rows), width, 20_000, mentions_per_lane
    ).collect()
    actual = sort_tuples(
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept_bytes))
        for row in result
    )
    assert actual == reference_substring_dedup(rows, width)


def test_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    passage = generate_prose(3, 20)
    docs = with_clashing_columns(
        make_documents_df(spark, [(1, f"é{passage}é"), (2, f"aĩ{passage}èb")]),
        "Removed",
        "carried_2",
    )
    result = without_repeats(docs)
    assert to_sorted_tuples(result, "doc_id", "kept_text", "shard", "carried_2")[1] == (
        2,
        "ab",
        "extra",
        "extra",
    )
    assert result.columns == [
        *docs.drop("Removed").columns,
        "removed",
        "kept_bytes",
        "kept_text",
    ]


def test_sample_corpus_matches_reference_with_single_file_scan(spark, sample_dir):
    rows = to_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (_, spans, kept_bytes) in zip(
            rows, reference_substring_dedup(rows)
        )
    ]
    result = queries.repeated_passages(spark, sample_dir)
    assert to_sorted_tuples(result) == expected
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_empty_table(spark):
    assert without_repeats(make_documents_df(spark, [])).collect() == []
