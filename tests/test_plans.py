"""Tests for the query plan properties that let the jobs scale: scans, shuffles and skew handling."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from quarterlight.market import PRICES
from quarterlight.operators import joins, ranking
from quarterlight.operators.ordering import with_row_numbers
from quarterlight.plans.acquire import queries as acquire
from quarterlight.plans.audit import queries as audit
from quarterlight.plans.core.views import DerivedCore
from quarterlight.plans.dataset import queries as dataset
from quarterlight.plans.dataset.build import build_dataset
from quarterlight.plans.load import queries as load
from quarterlight.plans.model import queries as model
from quarterlight.sources.folder import TableFolder
from quarterlight.streaming.prices import maintain_latest_prices
from tests.comparing import to_sorted_tuples
from tests.sessions import session_settings
from tests.tables import make_arrow_table, make_bar, make_daily_bars


def plan_of(rows, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode=mode)
    return output.getvalue()


@contextmanager
def materialised_frames():
    """Capture every DataFrame that is checkpointed or written to Parquet, since the final plan omits their lineage."""
    dfs = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(rows):
        dfs.append(rows)
        return original_checkpoint(rows)

    def parquet_spy(writer, *args, **kwargs):
        dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrame, "checkpoint", checkpoint_spy):
        with patch.object(DataFrameWriter, "parquet", parquet_spy):
            yield dfs


def largest_task_share(rows):
    """Return the fraction of output rows produced by the largest task in the final stage."""
    partition_ids = rows.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    "query",
    [
        acquire.request_plan,
        acquire.transcript_plan,
        acquire.download_gaps,
        load.sheet_rows,
        load.batch_audit,
        dataset.eligibility_funnel,
        dataset.daily_valuation,
        dataset.horizon_sweep,
        dataset.rollover_chain,
        dataset.screen_backtest,
        audit.quarter_totals,
        audit.restatements,
        audit.payload_keys,
        audit.instrument_coverage,
        model.quarter_ranks,
        model.estimated_quarter_ranks,
        model.factor_rank_correlations,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, odd_dir, query
):
    with materialised_frames() as dfs:
        dfs.append(query(spark, odd_dir))
    for plan in map(plan_of, dfs):
        assert not re.search(
            "Cartesian|NestedLoop|SinglePartition|Python|InPandas|InArrow", plan
        )


def test_dataset_scans_payloads_once_and_prunes_price_columns(spark, odd_dir):
    plan = plan_of(build_dataset(DerivedCore(TableFolder(spark, odd_dir))), "formatted")
    scans = re.findall("ReadSchema: (.*)", plan)
    assert sum("payload" in scan for scan in scans) == 1
    (price_cols,) = [
        re.findall(r"(\w+):", scan) for scan in scans if "trade_date" in scan
    ]
    assert price_cols == [
        "raw_price_id",
        "exchange_code",
        "ticker",
        "trade_date",
        "adj_close",
    ]


def test_statement_table_pushes_down_type_filter_and_deduplicates_before_single_shuffle(
    spark, odd_dir
):
    multiples_df = DerivedCore(TableFolder(spark, odd_dir))["multiples"]
    assert "EqualTo(statement_type,multiples)" in plan_of(multiples_df, "formatted")
    _, before_shuffle = plan_of(multiples_df).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_routing_reads_only_file_path_column(spark, odd_dir):
    assert "ReadSchema: struct<file_path:string>" in plan_of(
        load.routed_files(spark, odd_dir)
    )


def test_dry_run_pushes_down_path_range_filter(spark, odd_dir):
    assert "LessThanOrEqual(file_path" in plan_of(
        load.trial_run(spark, odd_dir, 2), "formatted"
    )


def test_late_micro_batch_reads_and_rewrites_only_affected_partition(
    spark, store, tmp_path, as_if_large
):
    def ingest_batches(*batches):
        for bars in batches:
            pq.write_to_dataset(
                make_arrow_table("raw_price_daily", bars),
                tmp_path / "raw_price_daily.parquet",
            )
        maintain_latest_prices(
            TableFolder(spark, tmp_path).stream("raw_price_daily", 1), store
        ).awaitTermination()
        return set(store[PRICES].inputFiles())

    years = range(2010, 2020)
    files_before = ingest_batches(
        *(
            [make_bar(year * 100 + n, f"T{n}", f"{year}-01-01", 1) for n in range(20)]
            for year in years
        )
    )
    with materialised_frames() as dfs:
        files_after = ingest_batches(
            make_daily_bars(10**6, "T7", "2015-01-01", [2, 3, 4])
        )
    # inputFiles() covers both sides of every join in the plan.
    files_read = {name for df in dfs for name in df.inputFiles()} & files_before
    assert (
        files_read == files_before - files_after
        and len(files_read) == 1
        and len(files_before) > 10
    )
    assert "Join" not in plan_of(store[PRICES])
    assert to_sorted_tuples(store[PRICES].groupBy("version_count").count()) == [
        (1, 201),
        (2, 1),
    ]


def test_ranking_plan_does_not_grow_with_bucket_count(one_hot_group, monkeypatch):
    def get_plan_size(rows_per_bucket):
        monkeypatch.setattr(ranking, "ROWS_PER_PIECE", rows_per_bucket)
        with materialised_frames() as dfs:
            dfs.append(ranking.with_ranks(one_hot_group, ["name"], "value", "id"))
        return sum(len(re.sub(r"\d", "", plan_of(df))) for df in dfs)

    assert get_plan_size(2) == get_plan_size(100_000)


def test_ranking_materializes_only_summaries_and_shuffles_rows_once(one_hot_group):
    with materialised_frames() as dfs:
        ranked_df = ranking.with_ranks(one_hot_group, ["name"], "value", "id")
    assert max(df.count() for df in dfs) == 1
    assert len(re.findall(r"\bExchange", plan_of(ranked_df))) == 1
    assert to_sorted_tuples(
        ranked_df.where("value = 7").select("rows_below", "rows_up_to").distinct()
    ) == [(1, 36_001)]


def test_only_tables_with_few_row_groups_are_repartitioned(spark, sample_dir, tmp_path):
    single_file_folder = TableFolder(spark, sample_dir)
    single_file_folder["sheet_file"].repartition(40).write.parquet(
        str(tmp_path / "sheet_file.parquet")
    )
    assert "Exchange" not in plan_of(TableFolder(spark, tmp_path).spread("sheet_file"))
    assert (
        single_file_folder.spread("sheet_file").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_intermediate_results_are_not_persisted_on_executors(spark, odd_dir):
    def get_persisted_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_persisted_rdd_ids()
    metrics_df = model.factor_baselines(spark, odd_dir)
    assert get_persisted_rdd_ids() <= initial_rdd_ids and metrics_df.count() == 23


def test_join_keys_are_broadcast_only_up_to_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    assert "BroadcastHashJoin" in plan_of(
        joins.semi_join(spark.range(100), spark.range(10))
    )
    assert "SortMergeJoin" in plan_of(
        joins.semi_join(spark.range(100), spark.range(11))
    )


@pytest.fixture
def one_hot_group(spark):
    """Return a skewed DataFrame with a single group in which 90% of rows share the same value."""
    return spark.range(40_000).selectExpr(
        "id", "id < 0 AS name", "double(if(id % 10 = 0, id, 7)) AS value"
    )


def test_ranks_and_row_numbers_distribute_skewed_group_across_tasks(
    one_hot_group, as_if_large
):
    assert (
        largest_task_share(ranking.with_ranks(one_hot_group, ["name"], "value", "id"))
        < 0.2
    )
    assert (
        largest_task_share(with_row_numbers(one_hot_group, ["name"], ["value", "id"]))
        < 0.2
    )


def test_skewed_group_is_split_when_joined_to_its_aggregates(
    spark, one_hot_group, as_if_large
):
    size_configs = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    with session_settings(
        spark, {f"spark.sql.adaptive.{name}": "10k" for name in size_configs}
    ):
        with_counts_df = joins.with_group_aggregates(
            one_hot_group.repartition(8, "id"), ["value"], F.count("*").alias("size")
        )
        assert largest_task_share(with_counts_df) < 0.2
