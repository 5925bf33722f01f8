"""Test the shared-key census against plain Python counts, in both direct and relayed modes."""

from collections import Counter, defaultdict

import pytest

from quarterlight.llm import census
from quarterlight.llm.jaccard_join import similarity_classes
from quarterlight.llm.substring_dedup import without_repeats
from quarterlight.llm.tasks import Shards
from quarterlight.llm.texts import Texts
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_near_duplicate,
    generate_prose,
    split_words,
)

ROWS = [
    *[
        (
            seed,
            f"{make_near_duplicate(generate_prose(seed % 25, 120), seed, seed % 3)} only{seed}",
        )
        for seed in range(100)
    ],
    *EDGE_CASE_ROWS,
]


def find_shared_words(docs):
    def extract_word_occurrences(texts):
        words = texts.words()
        return census.KeyOccurrences(words.hashes(), words.rows, words.rows)

    def lookup_word_stats(_shard, rows, key_counts):
        words = Texts.of(rows["text"]).words()
        shared = census.match_shared_occurrences(words.hashes(), key_counts)
        stats = {
            "home": shared.homes,
            "holders": shared.holders,
            "mentions": shared.mentions,
        }
        return {"word": words.contents().take(shared.indices), **stats}

    shards = Shards.of(docs, 4000)
    schema = "word binary, home long, holders long, mentions long"
    return shards.visit_with(
        census.count_shared_keys(shards, extract_word_occurrences),
        lookup_word_stats,
        schema,
    )


@pytest.mark.parametrize(
    "direct_buckets", [census.DIRECT_BUCKETS, 0], ids=["direct", "relayed"]
)
def test_shared_word_occurrences_have_correct_counts_and_consistent_home_id(
    spark, monkeypatch, direct_buckets
):
    monkeypatch.setattr(census, "DIRECT_BUCKETS", direct_buckets)
    doc_frequencies = Counter(
        word for _, text in ROWS for word in set(split_words(text))
    )
    word_counts = Counter(word for _, text in ROWS for word in split_words(text))
    actual_counts = Counter()
    home_ids_by_word = defaultdict(set)
    for row in find_shared_words(make_documents_df(spark, ROWS)).collect():
        actual_counts[row.word.decode(), row.holders, row.mentions] += 1
        home_ids_by_word[row.word.decode()].add(row.home)
    assert actual_counts == {
        (word, doc_frequencies[word], count): count
        for word, count in word_counts.items()
        if doc_frequencies[word] > 1
    }
    assert all(len(home_ids) == 1 for home_ids in home_ids_by_word.values())
    assert find_shared_words(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("operator", [similarity_classes, without_repeats])
def test_relayed_mode_matches_direct_mode(spark, monkeypatch, operator):
    direct_rows = to_sorted_tuples(operator(make_documents_df(spark, ROWS)))
    monkeypatch.setattr(census, "DIRECT_BUCKETS", 0)
    assert (
        to_sorted_tuples(operator(make_documents_df(spark, ROWS), shard_bytes=8000))
        == direct_rows
    )
