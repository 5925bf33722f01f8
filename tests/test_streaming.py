"""Streaming results match batch results regardless of arrival order or failure point."""

import os
import random
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quarterlight.market import PRICES
from quarterlight.plans.core.measures import MeasureMap
from quarterlight.plans.dataset.settings import DatasetSettings
from quarterlight.plans.load import expected_sql as load_sql
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.store import Store
from quarterlight.streaming import downloads, expected_sql, prices, reports, sheets
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.faults import InjectedFailure, reopen_store, stop_when_writing
from tests.sessions import session_settings
from tests.tables import make_arrow_table, make_bar, make_daily_bars, make_statement
from tests.workbooks import drop, build_price_workbook

NUM_BATCHES = 3


@pytest.fixture
def rough_ride(spark, store, odd_dir, tmp_path):
    """Stream shuffled tables in three batches with decreasing file modification times. The second batch fails
    once before the store commit, and again after the commit but before Spark checkpoints it.
    """

    def write_batch(table, batch_index):
        rows = pq.read_table(Path(odd_dir, f"{table}.parquet"))
        shuffled_indices = random.Random(9).sample(range(len(rows)), len(rows))
        path = tmp_path / "arriving" / f"{table}.parquet" / f"{batch_index}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows.take(shuffled_indices[batch_index::NUM_BATCHES]), path)
        os.utime(path, (0, 1.7e9 - batch_index * 1e8))

    def run_with_failures(tables, start_query, output_table):
        original_commit = Store.commit

        def commit_then_fail(self, *changes, **options):
            original_commit(self, *changes, **options)
            if output_table in [change.name for change in changes]:
                raise InjectedFailure("stopped after publishing")

        def run_query():
            inputs = [
                TableFolder(spark, tmp_path / "arriving").stream(table)
                for table in tables
            ]
            start_query(*inputs, reopen_store(store)).awaitTermination()

        for batch_index in range(NUM_BATCHES):
            for table in tables:
                write_batch(table, batch_index)
            faults = [
                stop_when_writing(lambda change: change.name == output_table),
                patch.object(Store, "commit", commit_then_fail),
            ]
            for fault in faults if batch_index == 1 else []:
                with fault, pytest.raises(
                    StreamingQueryException, match="stopped after"
                ):
                    run_query()
            run_query()
        return reopen_store(store)

    return run_with_failures


def assert_final_result_matches_sql(result_df, sql, folder):
    expected = run_sql(sql, folder)
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_latest_prices(rough_ride, odd_dir):
    store = rough_ride(["raw_price_daily"], prices.maintain_latest_prices, PRICES)
    assert_final_result_matches_sql(store[PRICES], expected_sql.LATEST_PRICES, odd_dir)


def test_forward_returns(rough_ride, odd_dir):
    store = rough_ride(
        ["raw_statement", "raw_price_daily"],
        prices.maintain_forward_returns,
        prices.LABELS_TABLE,
    )
    assert_final_result_matches_sql(
        store[prices.LABELS_TABLE], expected_sql.LABEL_STATES, odd_dir
    )


def test_label_closes_and_reopens_as_prices_arrive(spark, store, tmp_path):
    def ingest(statements=(), bars=()):
        for table, rows in {
            "raw_statement": statements,
            "raw_price_daily": bars,
        }.items():
            pq.write_to_dataset(
                make_arrow_table(table, rows), tmp_path / f"{table}.parquet"
            )
        inputs = [
            TableFolder(spark, tmp_path).stream(table)
            for table in ["raw_statement", "raw_price_daily"]
        ]
        prices.maintain_forward_returns(
            *inputs, store, DatasetSettings(entry_lag_days=1, horizon=1)
        ).awaitTermination()
        return [
            row[1:]
            for row in to_sorted_tuples(
                store[prices.LABELS_TABLE], "report_date", "status", "target_return"
            )
        ]

    first_report = make_statement(1, "multiples", "A", "2020-01-10", {})
    assert ingest([first_report], make_daily_bars(10, "A", "2020-01-02", [1, 4])) == [
        ("waiting", None)
    ]
    assert ingest(bars=[make_bar(20, "A", "2020-01-11", 10)]) == [("open", None)]
    assert ingest(bars=[make_bar(21, "A", "2020-01-20", 15)]) == [("closed", 0.5)]
    assert ingest(
        bars=[make_bar(22, "A", "2020-01-20", None), make_bar(1, "A", "2020-01-11", 99)]
    ) == [("open", None)]
    late_report = make_statement(2, "multiples", "A", "2020-01-01", {})
    assert ingest([late_report], [make_bar(2, "A", "2020-01-15", 20)]) == [
        ("closed", 3),
        ("closed", 1),
    ]


def test_report_assembly(spark, rough_ride, odd_dir):
    def start_query(statements_df, store):
        measures = MeasureMap.from_table(TableFolder(spark, odd_dir)["measure_map"])
        return reports.maintain_reports(statements_df, measures, store)

    store = rough_ride(["raw_statement"], start_query, reports.REPORTS_TABLE)
    assert_final_result_matches_sql(
        store[reports.REPORTS_TABLE], expected_sql.ASSEMBLED_REPORTS, odd_dir
    )


def test_response_health_counts_utc_hours_in_any_time_zone(spark, rough_ride, odd_dir):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        store = rough_ride(
            ["api_response"], downloads.maintain_health, downloads.HEALTH_TABLE
        )
    assert_final_result_matches_sql(
        store[downloads.HEALTH_TABLE], expected_sql.RESPONSE_HEALTH, odd_dir
    )


def test_sheet_import(rough_ride, odd_dir):
    store = rough_ride(
        ["sheet_file"],
        partial(sheets.maintain_raw_tables, source_root="/drop"),
        "source_file",
    )
    assert_final_result_matches_sql(
        sheets.summarize_files_by_instrument(store),
        load_sql.FILES_BY_INSTRUMENT,
        odd_dir,
    )
    assert (
        store["raw_price_daily"].count()
        == run_sql(load_sql.RAW_PRICES, odd_dir).num_rows
    )


def test_imports_new_and_modified_workbooks(store, tmp_path):
    def ingest(**workbooks):
        for ticker, content in workbooks.items():
            drop(tmp_path / "drop", f"NYSE/data/{ticker}/price/p.xlsx", content)
        sheets.watch_drop_folder(tmp_path / "drop", store).awaitTermination()
        return to_sorted_tuples(store["raw_price_daily"], "ticker", "adj_close")

    assert ingest(A=build_price_workbook(1), B=build_price_workbook(2), C=b"") == [
        ("A", 1),
        ("B", 2),
    ]
    assert (
        ingest(A=build_price_workbook(3), D=build_price_workbook(4))
        == ingest()
        == [("A", 3), ("B", 2), ("D", 4)]
    )
    assert to_sorted_tuples(store["source_file"], "ticker", "import_batch_id") == [
        ("A", 2),
        ("B", 1),
        ("D", 2),
    ]
    assert (
        store["import_batch"].count(),
        to_sorted_tuples(store["rejected_file"], "import_batch_id"),
    ) == (2, [(1,)])
