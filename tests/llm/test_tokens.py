"""Tests comparing chunked encoding and token counts with a single call to the reference tokenizer library."""

import os
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlight.errors import InvalidInputError
from quarterlight.llm import queries
from quarterlight.llm.tables import read_table
from quarterlight.llm.token_counts import with_token_counts
from quarterlight.llm.tokenizing import (
    ByteLevelEncoder,
    Chunking,
    JsonEncoder,
    TokenizerFile,
    tokenizer_path,
)
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_tuples,
    generate_prose,
    with_clashing_columns,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\xa0",
    "'s",
    "'",
    "the",
    "ing",
    "A",
    "é",
    "é",
    "数",
    "𝔘",
    "²",
]
FRAGMENTS += ["😀", "12", ".", "!?", "。", "_", "<|endoftext|>", "<|", "<s>", "▁"]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=str(get_tokenizer_path(name))
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str):
    return TokenizerFile(
        get_tokenizer_path(name).read_bytes(), name.endswith(".json")
    ).encoder


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=60),
    st.integers(1, 20),
    st.integers(1, 6),
)
def test_chunked_encoding_matches_reference(name, fragments, chunk_size, overlap):
    text = "".join(fragments)
    assert np.concatenate(
        [*Chunking(chunk_size, overlap).parts(encoder(name), text)]
    ).tolist() == library(name)(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_overlap_expands_across_span_without_boundaries(name):
    text = f"{generate_prose(1, 200)} {'abc' * 700} {generate_prose(2, 800)}"
    chunks = list(Chunking(100, 8).parts(encoder(name), text))
    assert len(chunks) > 15 and np.concatenate(chunks).tolist() == library(name)(text)


def test_only_plain_byte_level_vocabulary_uses_fast_encoder():
    assert [type(encoder(name)) for name in TOKENIZER_FILES[:2]] == [
        ByteLevelEncoder,
        JsonEncoder,
    ]


def test_chunked_encoding_handles_long_whitespace_run():
    text = " " * 1_100_000 + "end"
    assert np.concatenate(
        [*Chunking().parts(encoder(TOKENIZER_FILES[0]), text)]
    ).tolist() == library(TOKENIZER_FILES[0])(text)


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_token_counts_match_reference_on_edge_cases(spark, name):
    counts_df = with_token_counts(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS), "n_tokens"),
        tokenizer_path(name),
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text.encode()), len(library(name)(text)), "extra")
        for doc_id, text in texts
    ]
    assert to_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens", "_fields"
    ) == sort_tuples(expected)
    assert counts_df.filter("doc_id = 9006").first().n_chunks > 1


def test_token_counts_match_reference_on_sample_corpus(spark, sample_dir):
    rows = to_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            n := len(library(TOKENIZER_FILES[0])(text)),
            n > 512,
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(queries.token_counts(spark, sample_dir)) == expected


def test_accepts_empty_table_and_rejects_unknown_tokenizer_format(spark):
    assert (
        with_token_counts(
            make_documents_df(spark, []), tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )
    with pytest.raises(InvalidInputError):
        with_token_counts(make_documents_df(spark, []), tokenizer_path("README.md"))
