"""Test the suffix tree model against a recursive reference, and against the unigram baseline on held-out text."""

import gc
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarterlight.llm import language_model, queries
from quarterlight.llm.language_model import LanguageModel
from quarterlight.llm.suffix_tree import Tokens, TreeSettings
from quarterlight.llm.tables import read_table
from quarterlight.llm.token_shards import TokenShards
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    sort_tuples,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.test_plans import plan_of

END_TOKEN = ""


def reference_scores(
    train_rows: list[tuple], rows: list[tuple], settings: TreeSettings
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return [END_TOKEN, *split_words(ascii_lower(text)), END_TOKEN]

    successors = defaultdict(Counter)
    for tokens in (tokenize(text) for _, text in train_rows):
        for i in range(1, len(tokens)):
            for depth in range(min(i, settings.depth) + 1):
                successors[tuple(tokens[i - depth : i])][tokens[i]] += 1
    unigram_counts = successors[()]
    total_tokens = successors[()].total()

    @cache
    def estimate_state(context: tuple) -> tuple[dict, float]:
        next_counts = successors[context]
        context_count = successors[context].total()
        frequent_tokens = [
            token for token in next_counts if next_counts[token] >= settings.min_count
        ]
        parent_probs = {
            token: probability(context[1:], token) for token in frequent_tokens
        }
        probs = {
            token: (
                next_counts[token] - settings.discount + settings.strength * parent_prob
            )
            / (context_count + settings.strength)
            for token, parent_prob in parent_probs.items()
        }
        backoff = (remaining_mass := 1 - sum(probs.values())) / (
            1 - sum(parent_probs.values())
        )
        divergence = sum(
            probs[token] * math.log(probs[token] / parent_probs[token])
            for token in probs
        ) + remaining_mass * math.log(backoff)
        return (
            (probs, backoff)
            if context_count * divergence >= settings.min_divergence
            else ({}, 1)
        )

    def probability(context: tuple, token: str) -> float:
        if not context:
            return (unigram_counts[token] + 0.5) / (
                total_tokens + 0.5 * (len(unigram_counts) + 1)
            )
        probs, backoff = estimate_state(context)
        return probs.get(token) or backoff * probability(context[1:], token)

    def score(tokens: list[str], depth: int) -> float:
        contexts = (tuple(tokens[max(0, i - depth) : i]) for i in range(1, len(tokens)))
        return sum(
            math.log10(probability(context, token))
            for context, token in zip(contexts, tokens[1:])
        )

    return sort_tuples(
        (
            doc_id,
            len(doc_tokens) - 1,
            sum(token in unigram_counts for token in doc_tokens[1:]),
            score(doc_tokens, 0),
            score(doc_tokens, settings.depth),
        )
        for doc_id, doc_tokens in ((doc_id, tokenize(text)) for doc_id, text in rows)
    )


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9, abs=1e-9) for row in expected
    ]


def generate_patterned_text(seed: int) -> str:
    """Generate synthetic text in which the word after "to" depends on the word before it."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(
            ["go to town", "talk to her", "up to date", generate_prose(seed + i, 2)]
        )
        for i in range(40)
    )


@pytest.mark.parametrize(
    "settings", [TreeSettings(), TreeSettings(depth=2, min_count=34, min_divergence=20)]
)
def test_matches_reference_on_edge_cases_with_small_shards(
    spark, as_if_large, settings
):
    train_rows = [
        *((seed, generate_patterned_text(seed)) for seed in range(30)),
        *EDGE_CASE_ROWS,
    ]
    rows = [
        *((seed, generate_patterned_text(seed)) for seed in range(100, 110)),
        (110, "GO TO nowhere known"),
        *EDGE_CASE_ROWS,
    ]
    model = LanguageModel.fit(
        with_clashing_columns(make_documents_df(spark, train_rows), "key"),
        settings,
        shard_bytes=9000,
    )
    scores = model.scores(
        with_clashing_columns(make_documents_df(spark, rows), "score"), shard_bytes=9000
    )
    assert_close(to_sorted_tuples(scores), reference_scores(train_rows, rows, settings))


def test_probabilities_sum_to_one_and_uninformative_contexts_are_pruned(spark):
    train_rows = [(seed, generate_patterned_text(seed)) for seed in range(30)]
    model = LanguageModel.fit(make_documents_df(spark, train_rows))
    counts = model.token_counts.toPandas().set_index("key")["count"]
    vocabulary = [
        *{word for _, text in train_rows for word in split_words(ascii_lower(text))},
        "unknown",
        END_TOKEN,
    ]
    levels = [
        [table.toPandas().set_index("key")["weight"] for table in level]
        for level in model.levels
    ]

    def predict_next_token_probs(context: str) -> dict[str, float]:
        tokens = Tokens.of(pa.array([f"{context} {word}" for word in vocabulary]))
        probabilities = model.root.probabilities(
            counts.reindex(tokens.hashes, fill_value=0).to_numpy()
        )
        for length, (states, successors) in enumerate(levels, 2):
            ngrams = tokens.grams(length)
            for weights, keys in ((states, ngrams.contexts), (successors, ngrams.keys)):
                probabilities *= 10 ** (
                    weights.reindex(keys.view(np.int64), fill_value=0).to_numpy()
                    * ngrams.is_whole
                )
        return dict(
            zip(vocabulary, probabilities[tokens.offsets[:-1] + len(context.split())])
        )

    for context in ("", "to", "go to", "her go to", "never seen"):
        assert sum(predict_next_token_probs(context).values()) == pytest.approx(1)
    assert (
        predict_next_token_probs("go to")["town"] > 0.95
        and predict_next_token_probs("unknown to")["town"] < 0.45
    )
    trigrams = Tokens.of(pa.array([text for _, text in train_rows])).grams(3)
    n_frequent_trigrams = sum(
        count >= 2 for count in Counter(trigrams.keys[trigrams.is_whole]).values()
    )
    assert model.levels[2].states.count() < n_frequent_trigrams


def test_rare_phrase_is_learned_among_millions_of_tokens(spark):
    phrase_rows = [(1, "open sesame seed bun"), (2, "open sesame seed bun")]
    filler = spark.range(4200).selectExpr("id AS doc_id", "repeat('a b ', 500) AS text")
    model = LanguageModel.fit(
        filler.union(make_documents_df(spark, phrase_rows).select("doc_id", "text"))
    )
    scored = model.scores(make_documents_df(spark, phrase_rows)).first()
    assert scored.base_score < -25 and scored.score > -6


def test_fitting_and_scoring_each_scan_texts_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(lambda text: (read_count.add(1), text)[1])
    docs = make_documents_df(
        spark, [(seed, generate_patterned_text(seed)) for seed in range(5)]
    ).withColumn("text", count_reads("text"))
    assert (
        len(LanguageModel.fit(docs, TreeSettings(depth=1)).scores(docs).collect()) == 5
    )
    assert read_count.value == 10


def test_shuffle_bytes_per_rare_ngram_do_not_exceed_key_size(spark):
    docs = make_documents_df(spark, [(1, " ".join(map(str, range(50_000))))])
    with TokenShards.of(docs, 1 << 20) as shards:
        sizes = (
            language_model._partial_counts_by_bucket(shards, 4)
            .agg(F.sum(F.length("parcel")))
            .collect()
        )
    assert sum(size for _, size in sizes) <= 8 * 50_000


def test_shuffles_messages_but_not_shards(spark):
    def count_messages(shard, messages):
        return {
            "doc_id": shard.doc_ids,
            "letters": [len(messages)] * len(shard.doc_ids),
        }

    with TokenShards.of(make_documents_df(spark, EDGE_CASE_ROWS), 10) as shards:
        messages = shards.visit(
            lambda shard: {"shard": [shard.number] * 2}, "shard long"
        )
        result = shards.visit_with(
            messages, count_messages, "doc_id long, letters long"
        )
        assert len(re.findall(r"\bExchange", plan_of(result))) == 1
        assert to_sorted_tuples(result) == sort_tuples(
            (doc_id, 2) for doc_id, _ in EDGE_CASE_ROWS
        )


def test_shard_table_is_dropped_on_error(spark):
    tables_before = spark.catalog.listTables()
    with pytest.raises(KeyError), TokenShards.of(
        make_documents_df(spark, [(1, "a b")]), 1 << 20
    ):
        raise KeyError
    assert spark.catalog.listTables() == tables_before


def test_ngram_keys_are_order_sensitive_and_evenly_distributed():
    tokens = Tokens.of(
        pa.array([" ".join(words) for words in product("abcdefghijkl", repeat=4)])
    )
    keys = tokens.grams(4).keys[tokens.offsets[:-1] + 3]
    assert len(set(keys.tolist())) == 12**4
    for bits in (keys >> 60, keys & 15):
        assert np.bincount(bits.astype(int)).max() < 2 * 12**4 / 16


def test_worker_garbage_collection_skips_imported_modules(spark):
    def check_gc_tracks_numpy(shard):
        return {"walked": [any(obj is vars(np) for obj in gc.get_objects())]}

    with TokenShards.of(make_documents_df(spark, [(1, "a b")]), 1 << 20) as shards:
        assert to_sorted_tuples(
            shards.visit(check_gc_tracks_numpy, "walked boolean")
        ) == [(False,)]


def test_sample_corpus(spark, sample_dir):
    rows = to_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    result = queries.language_model_scores(spark, sample_dir).toPandas()
    actual = sort_tuples(
        result[["doc_id", "n_tokens", "n_known", "base_score", "score"]].itertuples(
            index=False
        )
    )
    assert_close(actual, reference_scores(train_rows, rows, TreeSettings()))
    assert set(result.doc_id[~result.held_out]) == {doc_id for doc_id, _ in train_rows}
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )


def test_empty_tables(spark):
    model = LanguageModel.fit(make_documents_df(spark, []))
    assert model.scores(make_documents_df(spark, [])).collect() == []
    assert to_sorted_tuples(model.scores(make_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
