"""Test sum-of-squares bin packing against exhaustive search, and packed token ids against the tokenizer's output."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlight.llm import queries
from quarterlight.llm.packing import (
    FillLevels,
    PackingSettings,
    pack,
    pack_documents,
    build_sequences,
)
from quarterlight.llm.tables import read_table
from quarterlight.llm.tokenizing import tokenizer_path
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.llm.test_tokens import library


def encode_text(text: str | None) -> list[int]:
    return [*library(queries.TOKENIZER)(text or ""), 0]


def sequence_lengths(segments: list, capacity: int) -> list[int]:
    length_by_sequence = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == length_by_sequence[segment.sequence_id]
            and segment.length > 0
        )
        length_by_sequence[segment.sequence_id] += segment.length
    assert max(length_by_sequence.values()) <= capacity
    return list(length_by_sequence.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 11), max_size=80))
def test_each_placement_minimizes_sum_of_squares(sizes):
    levels, open_bins = FillLevels(12), []

    def simulate_placement(level: int, size: int) -> list[int]:
        return [
            fill
            for fill in [
                *(Counter(open_bins) - Counter([level])).elements(),
                level + size,
            ]
            if fill < 12
        ]

    for size in sizes:
        candidate_levels = [level for level in {0, *open_bins} if level + size <= 12]
        best_level = min(
            candidate_levels,
            key=lambda level: (
                sum(n * n for n in Counter(simulate_placement(level, size)).values()),
                -level,
            ),
        )
        assert levels.place(size) == best_level
        open_bins = simulate_placement(best_level, size)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.sampled_from([0, 0.1, 1]))
def test_packs_every_token_exactly_once(lengths, max_padding):
    sequences = pack(lengths, 16, max_padding)
    packed_positions = [
        (doc_index, start + i)
        for sequence in sequences
        for doc_index, start, size in sequence
        for i in range(size)
    ]
    assert sorted(packed_positions) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    assert all(
        0 < sum(segment.length for segment in sequence) <= 16 for sequence in sequences
    )
    assert 16 * len(sequences) - sum(lengths) <= max(
        15, max_padding * 16 * len(sequences)
    )


def test_long_stream_needs_little_padding_without_splitting_documents():
    rng = random.Random(0)
    lengths = [rng.randint(1, 700) for _ in range(20_000)]
    sequences = pack(lengths, 1024, max_padding=1)
    assert (
        sum(map(len, sequences)) == len(lengths)
        and sum(lengths) / (1024 * len(sequences)) > 0.98
    )


def test_edge_case_rows_round_trip_across_multiple_streams(spark):
    rows = [
        *((seed, generate_prose(seed, seed)) for seed in range(60)),
        *EDGE_CASE_ROWS,
    ]
    path = tokenizer_path(queries.TOKENIZER)
    packing_settings = PackingSettings(capacity=200, stream_bytes=60_000)
    segments = pack_documents(
        with_clashing_columns(make_documents_df(spark, rows), "ids", "stream"),
        path,
        packing_settings,
    ).collect()
    sequence_lengths(segments, 200)
    actual = [
        (s.doc_id, s.start + i, token)
        for s in segments
        for i, token in enumerate(np.frombuffer(s.ids, "<u4"))
    ]
    assert Counter(actual) == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(encode_text(text))
    )
    assert Counter(segments) == Counter(
        pack_documents(
            make_documents_df(spark, rows[::-1], 1), path, packing_settings
        ).collect()
    )


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    def serialize_ids(*token_ids: int) -> bytes:
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (8, 1, 0, 2, serialize_ids(3)),
        (7, 2, 0, 0, serialize_ids(1, 2)),
        (9, 4, 1, 0, serialize_ids(4, 5, 6, 7)),
    ]
    segments = spark.createDataFrame(
        rows, "doc_id long, length long, sequence_id long, offset long, ids binary"
    )
    expected = [
        (0, serialize_ids(1, 2, 3, 300, 300), 3, [7, 8], [0, 2]),
        (1, serialize_ids(4, 5, 6, 7), 4, [9], [0]),
    ]
    assert (
        to_sorted_tuples(build_sequences(segments, capacity=5, pad_id=300)) == expected
    )


def test_sample_corpus(spark, sample_dir):
    token_ids_by_doc = {
        row.doc_id: encode_text(row.text)
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    segments = queries.packed_sequences(spark, sample_dir).collect()
    packed_counts = Counter()
    for segment in sorted(segments):
        token_ids = np.array(token_ids_by_doc[segment.doc_id], "<u4")
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert np.mean(sequence_lengths(segments, 1024)) >= 0.995 * 1024


def test_empty_table(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_path(queries.TOKENIZER)
        ).collect()
        == []
    )
