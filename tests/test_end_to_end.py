"""End-to-end tests for multi-stage jobs, run through the CLI as an operator would."""

import csv
import json
from dataclasses import replace
from datetime import date
from itertools import groupby
from pathlib import Path

import pytest

from quarterlight import cli
from quarterlight.market import REPORT_KEY
from quarterlight.plans import end_to_end
from quarterlight.plans.audit.suite import AUDITS
from quarterlight.plans.core.build import build_core
from quarterlight.plans.core.tables import CORE_TABLES
from quarterlight.plans.core.views import DerivedCore
from quarterlight.plans.dataset import expected_sql as dataset_sql
from quarterlight.plans.dataset.build import (
    DATASET,
    DATASET_CSV,
    INPUT_TABLES,
    build_dataset,
)
from quarterlight.plans.dataset.refresh import compare_datasets
from quarterlight.plans.load.importer import RAW_STORE_TABLES, import_sheets
from quarterlight.plans.model.scoring import SCORES_TABLE
from quarterlight.plans.model.settings import FEATURES
from quarterlight.plans.model.training import PREDICTIONS_TABLE, PREDICTIONS_CSV
from quarterlight.sources.delimited import read_csv
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.store import Store
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.faults import InjectedFailure, reopen_store, stop_when_writing
from tests.tables import (
    MEASURE_MAP,
    SMALL_MODEL_SETTINGS,
    make_daily_bars,
    make_statement,
    write_tables,
)


@pytest.fixture
def quarterlight(spark, store, capsys):
    """Run a CLI command against the test store and return its captured stdout and stderr."""

    def run_cli(*args, exit_code=0):
        assert cli.main([*map(str, args), "--store", store.root], spark) == exit_code
        return "".join(capsys.readouterr())

    return run_cli


def test_update_after_import_replaces_files_matches_full_rebuild(
    spark, store, quarterlight, odd_dir
):
    quarterlight(
        "init",
        "--adopt",
        odd_dir,
        "--measure-map",
        Path(odd_dir, "measure_map.parquet"),
    )
    quarterlight("update")
    initial_files = set(reopen_store(store)["price_daily"].inputFiles())
    assert "replaced" in quarterlight(
        "load", "--tables", odd_dir, "--batch-name", "june"
    )
    with stop_when_writing(lambda change: change.name == DATASET_CSV), pytest.raises(
        InjectedFailure
    ):
        quarterlight("update")
    quarterlight("update")

    store = reopen_store(store)
    rebuilt_store = Store.fresh(spark, "core")
    build_core(store, rebuilt_store)
    for table in CORE_TABLES:
        assert_same_rows(store[table], rebuilt_store[table])
    expected_dataset = build_dataset(DerivedCore(store)).toArrow()
    assert_same_rows(store[DATASET], expected_dataset)
    assert_same_rows(
        read_csv(spark, store.location(DATASET_CSV), store[DATASET].schema),
        expected_dataset,
    )
    assert initial_files & set(store["price_daily"].inputFiles())

    quarterlight("update")
    assert reopen_store(store).version == store.version


def test_incremental_dataset_changes_match_diff_of_full_builds(spark, store, odd_dir):
    source_tables = TableFolder(spark, odd_dir)
    store.adopt(source_tables, [*RAW_STORE_TABLES, "measure_map"])
    import_sheets(source_tables["sheet_file"], store, odd_dir)
    changes = end_to_end.sheets_to_dataset_changes(spark, odd_dir).toArrow()
    assert_same_rows(
        changes,
        compare_datasets(
            build_dataset(DerivedCore(source_tables)), build_dataset(DerivedCore(store))
        ),
    )
    assert {"removed", "relabeled", "same_label"} <= set(changes["action"].to_pylist())


def test_failed_run_resumes_at_training_and_model_scores_later_reports(
    spark, store, quarterlight, tmp_path
):
    statements, bars = [], []
    for company_index in range(7):
        for year in [2012, 2016, 2021]:
            raw_id = year * 10 + company_index
            report_date = date(year, 1, 1)
            for statement_type in [
                "income_statement",
                "multiples",
                "ratios_profitability",
                "enterprise_value",
            ]:
                statements.append(
                    make_statement(
                        raw_id,
                        statement_type,
                        f"T{company_index}",
                        report_date,
                        {"market_cap": 1e10 + company_index},
                    )
                )
            bars += make_daily_bars(
                raw_id * 10,
                f"T{company_index}",
                report_date.isoformat(),
                [1, 1 + company_index],
            )
    quarterlight(
        "init",
        "--adopt",
        write_tables(tmp_path / "raw", raw_statement=statements, raw_price_daily=bars),
    )
    with open(tmp_path / "map.csv", "w", newline="") as csv_file:
        csv.writer(csv_file).writerows(
            [MEASURE_MAP[0].keys(), *[row.values() for row in MEASURE_MAP]]
        )
    quarterlight("init", "--measure-map", tmp_path / "map.csv")

    command = ["run", "--run", "first", "--entry-lag-days", 0, "--horizon", 1]
    assert "too few rows to train: 2 train and 2 test rows" in quarterlight(
        *command, exit_code=1
    )
    version_at_failure = reopen_store(store).version
    quarterlight(*command, "--min-split-rows", 0)
    store = reopen_store(store)
    assert (
        store.last_change([*INPUT_TABLES, DATASET])
        <= version_at_failure
        == store.version - 1
    )
    predictions_df = store[PREDICTIONS_TABLE].filter(
        "predicted_probability BETWEEN 0 AND 1"
    )
    assert to_sorted_tuples(
        predictions_df, "ticker", "target_class", "target_return"
    ) == [("T0", 0, 0), ("T6", 1, 6)]
    assert read_csv(spark, store.location(PREDICTIONS_CSV)).count() == 2

    assert "7 rows" in quarterlight("score")
    assert "quarter_rank" in quarterlight("show", SCORES_TABLE)

    # These settings leave one company, so the training set is missing a class and the previous model must not be reused.
    output_dir = tmp_path / "output"
    largest_only_args = ["--min-split-rows", 0, "--min-market-cap", 1e10 + 6]
    assert "0 picks" in quarterlight(
        "picks",
        *command[1:],
        *largest_only_args,
        "--year",
        2021,
        "--output",
        output_dir,
    )
    expected_outputs = [
        "dataset_csv",
        "feature_importance_csv",
        "picks_csv",
        "predictions_csv",
        "training_report",
    ]
    assert sorted(path.name for path in output_dir.iterdir()) == expected_outputs
    assert (
        json.loads((output_dir / "training_report" / "metrics.json").read_text())[
            "train_rows"
        ]
        == 1
    )
    assert to_sorted_tuples(
        read_csv(spark, str(output_dir / "picks_csv")), "ticker", "is_pick"
    ) == [("T6", None)]
    assert "has saved no model" in quarterlight("score", exit_code=1)


def test_picks_are_top_ranked_per_quarter_including_unlabeled_reports(
    spark, sample_dir
):
    store = Store.fresh(spark, "picks")
    raw_tables = TableFolder(spark, sample_dir)
    picks_df = end_to_end.pick_stocks(
        raw_tables,
        store,
        "first",
        2025,
        model=replace(SMALL_MODEL_SETTINGS, min_split_rows=0),
    )
    sql = f"""SELECT exchange_code, ticker, report_date, market_cap, entry_trade_date
              FROM ({dataset_sql.QUALITY}) JOIN ({dataset_sql.FORWARD_RETURNS}) USING ({", ".join(REPORT_KEY)})
              WHERE year(entry_trade_date) = 2025 AND market_cap >= 1e10 AND entry_adj_close >= 1
                AND exchange_code IN ('NASDAQ', 'NYSE') AND year(report_date) >= 2010"""
    candidates = run_sql(sql, sample_dir)
    assert_same_rows(picks_df.select(candidates.column_names), candidates)
    assert picks_df.join(store[DATASET], REPORT_KEY, "left_anti").count() > 0

    ranked_rows = picks_df.orderBy(
        "entry_quarter", picks_df.predicted_probability.desc(), *REPORT_KEY
    ).collect()
    for _, quarter_rows in groupby(ranked_rows, lambda row: row.entry_quarter):
        rows = list(quarter_rows)
        ranks = range(1, len(rows) + 1)
        assert [row[-2:] for row in rows] == [
            (rank, rank <= max(1, len(rows) * 15 // 100)) for rank in ranks
        ]
        assert all(
            0 <= row[column] <= 1
            for row in rows
            for column in [*FEATURES, "predicted_probability"]
        )


def test_audits_are_stored_as_tables(store, quarterlight, odd_dir):
    quarterlight(
        "init",
        "--adopt",
        odd_dir,
        "--measure-map",
        Path(odd_dir, "measure_map.parquet"),
    )
    assert len(quarterlight("audit").splitlines()) == len(AUDITS)
    store = reopen_store(store)
    bad_period_count, no_date_count = (
        store["audit_dropped_rows"]
        .groupBy()
        .sum("bad_period_rows", "no_date_rows")
        .first()
    )
    quarantine_counts = to_sorted_tuples(
        store["audit_quarantine"].groupBy("reason").count()
    )
    assert quarantine_counts == [
        ("bad_period", bad_period_count),
        ("no_date", no_date_count),
    ]


def test_stream_rerun_without_new_input_is_idempotent(store, quarterlight, odd_dir):
    quarterlight("stream", "health", "--input", odd_dir)
    hourly_health = to_sorted_tuples(reopen_store(store)["response_health"])
    quarterlight("stream", "health", "--input", odd_dir)
    assert (
        hourly_health
        and to_sorted_tuples(reopen_store(store)["response_health"]) == hourly_health
    )


def test_invalid_input_prints_error_and_exits_nonzero(quarterlight, odd_dir, tmp_path):
    assert "input folder not found" in quarterlight(
        "load", "--workbooks", tmp_path / "nowhere", exit_code=1
    )
    assert "import_batch, source_file" in quarterlight(
        "load", "--tables", odd_dir, exit_code=1
    )
    quarterlight("init")
    assert "measure_map" in quarterlight("core", exit_code=1)
    assert "core tables without rows" in quarterlight("dataset", exit_code=1)
    assert "no_headers" in quarterlight(
        "load", "--tables", odd_dir, "--stop-at-bad-sheet", exit_code=1
    )
