"""Test the Jaccard similarity join and its R-tree against brute-force pairwise comparison."""

import itertools
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from quarterlight.errors import InvalidInputError
from quarterlight.llm import queries
from quarterlight.llm.count_rtree import CountRTree, count_vectors
from quarterlight.llm.jaccard_join import similarity_classes
from quarterlight.llm.tables import read_table
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    make_near_duplicate,
    sort_tuples,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def reference_jaccard_clusters(
    rows: list[tuple], threshold_percent: int = 80, width: int = 5
) -> list[tuple]:
    tokenized_texts = [split_words(ascii_lower(text)) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    valid_indices = [
        i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[i]
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(valid_indices, 2)
        if 100 * (overlap := len(shingles[a] & shingles[b]))
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = [doc_id for doc_id, _ in rows]
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    degrees = Counter(itertools.chain(*edges))
    return sort_tuples(
        (rows[i][0], len(shingles[i]), component_ids[i], degrees[i])
        for i in range(len(rows))
    )


def make_near_duplicate_rows() -> list[tuple]:
    base = generate_prose(1, 150)
    template = generate_prose(2, 120)
    unique_words = [f"w{i}" for i in range(60)]
    edit_chain = itertools.accumulate(
        range(12),
        lambda text, seed: make_near_duplicate(text, seed, 3),
        initial=generate_prose(3, 160),
    )
    texts = [
        *[make_near_duplicate(base, seed, seed % 5) for seed in range(60)],
        *[f"{template} order {number}" for number in range(20)],
        *edit_chain,
        *[
            f"{generate_prose(4, 60)} {generate_prose(100 + seed, 2 * seed)}"
            for seed in range(15)
        ],
        *[generate_prose(200 + seed, 40) for seed in range(20)],
        # 40 of 50 shingles is exactly the threshold, and 40 of 51 just below it.
        *[" ".join(unique_words[:count]) for count in (44, 54)],
        *["v ".join(unique_words[:count]) + "v" for count in (44, 55)],
        # Similar texts below the threshold, first without and then with a text that connects them transitively.
        *[
            f"{generate_prose(5, 44)} {generate_prose(300 + seed, 8)}"
            for seed in range(3)
        ],
        *[
            f"{generate_prose(6, 44)} {generate_prose(400 + seed, 8 * bool(seed))}"
            for seed in range(3)
        ],
        *["Short Text", "short\ttext", "text short", "É", "é"],
    ]
    return [(i * 37 % 1009, text) for i, text in enumerate(texts)]


def test_clusters_near_duplicates_and_edge_cases_with_small_shards_and_blocks(
    spark, as_if_large
):
    rows = [*make_near_duplicate_rows(), *EDGE_CASE_ROWS]
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "component_id", "home", "n_shingles"
    )
    assert to_sorted_tuples(
        similarity_classes(docs, shard_bytes=10_000, sets_per_block=9)
    ) == reference_jaccard_clusters(rows)


def test_custom_threshold_and_shingle_width(spark):
    rows = make_near_duplicate_rows()[50:]
    assert to_sorted_tuples(
        similarity_classes(make_documents_df(spark, rows), 0.5, 2)
    ) == reference_jaccard_clusters(rows, 50, 2)


def test_sample_corpus(spark, sample_dir):
    rows = to_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert to_sorted_tuples(
        queries.near_duplicates(spark, sample_dir)
    ) == reference_jaccard_clusters(rows)


def test_empty_table_and_invalid_threshold(spark):
    assert similarity_classes(make_documents_df(spark, [])).collect() == []
    with pytest.raises(InvalidInputError):
        similarity_classes(make_documents_df(spark, []), similarity=0)


def test_rtree_join_returns_exactly_the_pairs_within_the_similarity_bound():
    rng = np.random.default_rng(0)
    token_sets = [
        rng.integers(0, 2**63, size, np.uint64) for size in rng.integers(20, 200, 150)
    ]
    token_sets += [tokens[2:] for tokens in token_sets]
    sizes = np.array([len(tokens) for tokens in token_sets])
    vectors = count_vectors(np.concatenate(token_sets), sizes)
    tree = CountRTree(vectors, sizes)
    candidate_pairs = sorted(
        tuple(sorted(pair)) for pair in zip(*tree.join(tree, Fraction(4, 5)))
    )
    all_pairs = itertools.combinations(range(300), 2)
    assert candidate_pairs == [
        (a, b)
        for a, b in all_pairs
        if 9 * np.minimum(vectors[a], vectors[b]).sum() >= 4 * sizes[[a, b]].sum()
    ]
    assert {(i, i + 150) for i in range(150)} <= set(candidate_pairs) and len(
        candidate_pairs
    ) < 200
