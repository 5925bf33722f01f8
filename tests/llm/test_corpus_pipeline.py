"""Per-stage and end-to-end tests of the corpus pipeline using injected documents."""

import pytest

import corpus_pipeline
from quarterlight.llm.tables import read_table
from quarterlight.sources.workspace import materialize_parquet
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_near_duplicate,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.test_classifiers import rude
from tests.llm.test_packing import encode_text, sequence_lengths

PASSAGE = generate_prose(500, 60)
ITEM = generate_prose(501, 20)
INJECTED_DOCUMENTS = {
    200: rude(200),
    201: generate_prose(201, 200),
    202: generate_prose(201, 200),
    203: make_near_duplicate(generate_prose(201, 200), 0, 2),
    204: f"{generate_prose(204, 80)}|{PASSAGE}",
    205: f"{generate_prose(205, 80)} {PASSAGE}",
    206: PASSAGE,
    207: f"{ITEM} {generate_prose(207, 80)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (seed, rude(seed) if seed % 4 == 0 else generate_prose(seed, 90))
        for seed in range(100)
    ]
    rows = [
        (doc_id, text, "en", None, len(text or ""))
        for doc_id, text in [*rows, *INJECTED_DOCUMENTS.items(), *EDGE_CASE_ROWS]
    ]
    label_rows = [(seed, 1, int(seed % 4 == 0)) for seed in range(100)]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        labels=label_rows,
        benchmark=[(1, ITEM)],
    )


def test_each_stage_drops_or_rewrites_only_expected_documents(spark, folder):
    clashing_columns = (
        "row",
        "removed",
        "n_hit",
        "toxicity_score",
        "component_id",
        "_stays",
    )
    docs = with_clashing_columns(
        read_table(spark, folder, "documents"), *clashing_columns
    )
    expected = to_sorted_tuples(docs)
    dropped_by_stage = [[*range(0, 100, 4), 200], [202, 203, 2**62], [206], []]
    rewritten_by_stage = [
        {},
        {},
        {205: f"{generate_prose(205, 80)} "},
        {207: f" {generate_prose(207, 80)}"},
    ]
    for (name, stage), dropped_ids, new_texts in zip(
        corpus_pipeline.STAGES, dropped_by_stage, rewritten_by_stage
    ):
        input_dtypes = docs.dtypes
        docs = materialize_parquet(stage(spark, docs, folder))
        expected = [row for row in expected if row[0] not in dropped_ids]
        for i, (doc_id, _, lang, source, _, *extra_values) in enumerate(expected):
            if doc_id in new_texts:
                expected[i] = (
                    doc_id,
                    new_texts[doc_id],
                    lang,
                    source,
                    len(new_texts[doc_id]),
                    *extra_values,
                )
        if name == "near_duplicates":
            expected = list(dict.fromkeys(expected))
        assert docs.dtypes == input_dtypes and to_sorted_tuples(docs) == expected, name


def test_run_packs_retained_documents(spark, folder):
    segments = corpus_pipeline.run(spark, folder).collect()
    sequence_lengths(segments, 1024)
    token_counts = {segment.doc_id: segment.doc_tokens for segment in segments}
    assert token_counts.keys() & INJECTED_DOCUMENTS.keys() == {201, 204, 205, 207}
    assert (
        token_counts[205] == len(encode_text(f"{generate_prose(205, 80)} "))
        and token_counts[9001] == 1
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
