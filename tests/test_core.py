"""Tests for stored core tables: referential integrity, resumable builds and merges that match a full rebuild."""

import pytest

from quarterlight.market import STATEMENT_TYPES
from quarterlight.plans.core import queries
from quarterlight.plans.core.build import DIMENSIONS, build_core, get_parent_table
from quarterlight.plans.core.increments import (
    DEFAULT_CUTOFF,
    merge_core,
    split_by_load_time,
)
from quarterlight.plans.core.tables import CORE_TABLES
from quarterlight.plans.core.views import StoredCore
from quarterlight.plans.dataset import expected_sql
from quarterlight.plans.dataset.build import build_dataset
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.store import Store
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.faults import InjectedFailure, reopen_store, stop_when_writing


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return TableFolder(spark, odd_dir)


@pytest.fixture(scope="module")
def built(spark, raw):
    store = Store.fresh(spark, "core")
    build_core(raw, store)
    return store


def assert_same_core(actual, expected):
    for table in CORE_TABLES:
        assert_same_rows(actual[table], expected[table])


@pytest.mark.parametrize(
    "table", [table for table in CORE_TABLES if get_parent_table(table)]
)
def test_every_row_references_exactly_one_parent_row(built, table):
    surrogate = DIMENSIONS[get_parent_table(table)]
    parent_df = built[get_parent_table(table)]
    child_df = built[table]
    joined_on_id = child_df.join(parent_df, surrogate.name)
    joined_on_id_and_key = child_df.join(parent_df, [surrogate.name, *surrogate.key])
    assert 0 < child_df.count() == joined_on_id.count() == joined_on_id_and_key.count()


def test_dataset_from_stored_tables_matches_reference_sql(built, odd_dir):
    dataset = build_dataset(StoredCore(built)).toArrow()
    assert dataset.num_rows
    assert_matches_sql(dataset, expected_sql.DATASET, odd_dir)


def test_interrupted_build_resumes_with_unfinished_tables(raw, built, store):
    with stop_when_writing(lambda change: change.name == "price_daily"), pytest.raises(
        InjectedFailure
    ):
        build_core(raw, store, run="nightly")
    store = reopen_store(store)
    assert "price_daily" not in store
    assert build_core(raw, store, run="nightly") == ["price_daily", *STATEMENT_TYPES]
    assert build_core(raw, store, run="nightly") == []
    assert build_core(raw, store, ["multiples"], run="next night") == ["multiples"]
    assert_same_core(store, built)


def test_merge_is_atomic_idempotent_and_matches_full_rebuild(raw, built, store):
    initial_load, incremental_load = split_by_load_time(raw, DEFAULT_CUTOFF)
    build_core(initial_load, store)
    version = store.version
    with stop_when_writing(lambda change: change.name == "multiples"), pytest.raises(
        InjectedFailure
    ):
        merge_core(incremental_load, store, ["price_daily", "multiples"])
    assert reopen_store(store).version == version

    merge_core(incremental_load, store)
    assert_same_core(store, built)
    merge_core(incremental_load, store)
    assert store.version == version + 1


def test_measure_facts_are_written_without_sorting(spark, odd_dir):
    queries.measures_long(spark, odd_dir)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    plan_above_generate = plan[: plan.index("Generate")]
    assert "WriteFiles" in plan_above_generate and "Sort" not in plan_above_generate
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
