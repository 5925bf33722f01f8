"""Tests for shared operator internals: hashing, record serialization, sharding and task retries."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from quarterlight.llm import queries
from quarterlight.llm.arrays import argsort_hashes, slice_by_size
from quarterlight.llm.decontamination import with_clean_text, with_contamination
from quarterlight.llm.jaccard_join import one_of_each_class, similarity_classes
from quarterlight.llm.parcels import serialize_records, deserialize_records
from quarterlight.llm.quality_rules import with_rule_statistics
from quarterlight.llm.substring_dedup import without_repeats
from quarterlight.llm.tasks import Shards
from quarterlight.llm.texts import Texts
from quarterlight.llm.token_counts import with_token_counts
from quarterlight.llm.tokenizing import tokenizer_path
from quarterlight.llm.toxicity import ToxicityModel
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    make_near_duplicate,
    generate_prose,
    split_words,
)
from tests.test_plans import plan_of

COLUMN_PRESERVING_OPERATORS = {
    "repeats": without_repeats,
    "near duplicates": one_of_each_class,
    "statistics": with_rule_statistics,
    "toxicity": ToxicityModel({"idiot": 1.0}).with_scores,
    "tokens": lambda docs: with_token_counts(docs, tokenizer_path(queries.TOKENIZER)),
    "leaks": lambda docs: with_clean_text(
        with_contamination(docs, docs.selectExpr("doc_id AS item_id", "text"))
    ),
}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 7) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_is_stable(values):
    assert argsort_hashes(np.array(values, np.uint64)).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0é \n", max_size=90)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts += [
        "a" * length + suffix for length in range(40) for suffix in ("", "b", "\0")
    ]
    words = Texts.of(pa.array(texts)).words()
    expected = [word for text in texts for word in split_words(text)]
    assert words.contents().to_pylist() == [word.encode() for word in expected]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_record_serialization_round_trip():
    records = np.array(
        [(number, -number) for number in range(100)],
        [("small", "<u2"), ("large", "<i8")],
    )
    offsets, payloads = serialize_records(records, np.arange(100) // 30)
    decoded, lengths = deserialize_records(pa.array(payloads), records.dtype)
    assert (offsets.tolist(), lengths.tolist(), decoded.tolist()) == (
        [0, 30, 60, 90],
        [30, 30, 30, 10],
        records.tolist(),
    )


def test_slices_respect_size_limit_except_for_oversized_items():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_duplicate_texts_and_null_ids_do_not_skew_shards(spark):
    docs = spark.range(6000).selectExpr(
        "if(id % 2 = 0, id, NULL) AS doc_id", "string(if(id % 2 = 0, 0, id)) AS text"
    )
    shards = Shards.of(docs, 20_000)
    sizes = [size for _, size in to_sorted_tuples(shards.rows.groupBy("shard").count())]
    assert len(sizes) == shards.count >= 20 and max(sizes) < 2 * 6000 / shards.count


@pytest.mark.parametrize(
    "operator", COLUMN_PRESERVING_OPERATORS.values(), ids=COLUMN_PRESERVING_OPERATORS
)
def test_operators_preserve_arbitrary_column_types_and_invalid_utf8(spark, operator):
    # The invalid UTF-8 bytes are synthetic test data.
    docs = spark.range(3, numPartitions=1).selectExpr(
        "id AS doc_id",
        "string(unhex(repeat('80', 60) || '20ff' || hex(65 + id))) AS text",
        "array(id) AS list",
        "map('k', named_struct('a', id)) AS nested",
        "timestamp_ntz'2020-01-01 01:02:03' AS time",
        "1.5BD AS amount",
        "NULL AS nothing",
    )
    columns = [F.hex("text"), *docs.drop("text").columns]
    assert sorted(operator(docs).select(columns).collect()) == sorted(
        docs.select(columns).collect()
    )


@pytest.mark.parametrize("operator", [similarity_classes, without_repeats])
def test_results_are_deterministic_under_task_retries_and_row_reordering(
    spark, operator
):
    def reorder_and_fail_first_attempt(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = make_documents_df(
        spark,
        [
            (seed, make_near_duplicate(generate_prose(seed % 10, 120), seed, seed % 3))
            for seed in range(60)
        ],
    )
    assert to_sorted_tuples(
        operator(docs.mapInArrow(reorder_and_fail_first_attempt, docs.schema))
    ) == to_sorted_tuples(operator(docs))


@pytest.mark.parametrize("name", ["statistics", "toxicity", "tokens", "leaks"])
def test_row_wise_operators_avoid_shuffles_and_evaluate_udf_once(spark, name):
    result = COLUMN_PRESERVING_OPERATORS[name](
        make_documents_df(spark, [(1, generate_prose(1, 20))])
    )
    plan = plan_of(result.filter(F.col(result.columns[-1]).isNotNull()))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
