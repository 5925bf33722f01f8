"""Tests for the tables written by the import job, including reruns and interrupted runs."""

import pytest
from pyspark.sql import functions as F

from quarterlight.errors import MissingInputError
from quarterlight.plans.load import expected_sql, queries
from quarterlight.plans.load.importer import (
    RAW_STORE_TABLES,
    ImportOptions,
    ReloadMode,
    create_raw_tables,
    import_sheets,
)
from quarterlight.plans.load.reports import summarize_import_by_file
from quarterlight.plans.load.sheets import LARGE_SHEET_BYTES
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.schemas import RAW_ID_COLUMNS, SCHEMAS
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.faults import InjectedFailure, reopen_store, stop_when_writing
from tests.tables import make_df, make_price_sheet, make_sheet, write_tables
from tests.test_plans import largest_task_share

TWO_DAY_VALUES = {"2024-01-02": 1, "2024-01-03": 2}


@pytest.fixture
def load(spark, store):
    create_raw_tables(store)

    def run_import(sheets, **options):
        return import_sheets(
            make_df(spark, "sheet_file", sheets),
            store,
            "/drop",
            ImportOptions(**options),
        )

    return run_import


def test_imported_tables_match_reference_sql(spark, store, odd_dir):
    create_raw_tables(store)
    import_sheets(TableFolder(spark, odd_dir)["sheet_file"], store, "/drop")
    paths_df = store["source_file"].select("source_file_id", "file_path")
    for table, sql in zip(
        RAW_ID_COLUMNS,
        [
            expected_sql.RAW_PROFILES,
            expected_sql.RAW_PRICES,
            expected_sql.RAW_STATEMENTS,
        ],
    ):
        expected = run_sql(sql, odd_dir)
        with_payload_df = (
            store[table].filter("payload LIKE '{%}'").join(paths_df, "source_file_id")
        )
        assert_same_rows(with_payload_df.select(expected.column_names), expected)
    manifest = run_sql(expected_sql.FILE_MANIFEST, odd_dir)
    assert_same_rows(store["source_file"].select(manifest.column_names), manifest)
    reasons = ["duplicate_header", "empty_header", "empty_sheet", "no_headers"]
    assert to_sorted_tuples(store["rejected_file"], "reason") == [
        (reason,) for reason in reasons
    ]


@pytest.mark.parametrize(
    ("reload", "prices", "loads"),
    [
        (ReloadMode.REPLACE, [9], 1),
        (ReloadMode.SKIP, [1, 2], 1),
        (ReloadMode.APPEND, [1, 2, 9], 2),
    ],
)
def test_reload_modes(load, store, reload, prices, loads):
    load([make_price_sheet("A", TWO_DAY_VALUES)], batch_name="first")
    load([make_price_sheet("A", {"2024-01-02": 9})], batch_name="second", reload=reload)
    assert [
        price
        for _, price in to_sorted_tuples(
            store["raw_price_daily"], "raw_price_id", "adj_close"
        )
    ] == prices
    assert store["source_file"].select("source_file_id").distinct().count() == loads
    finished_df = store["import_batch"].filter("finished_at >= started_at")
    batches = to_sorted_tuples(finished_df, "import_batch_id", "batch_name", "status")
    assert batches == [(1, "first", "completed"), (2, "second", "completed")]


def test_rejected_file_preserves_previous_load_and_is_listed_until_fixed(load, store):
    valid_sheet = make_price_sheet("A", TWO_DAY_VALUES)
    load([valid_sheet])
    assert load([valid_sheet | {"content": ""}]).status == "completed"
    assert (store["raw_price_daily"].count(), store["rejected_file"].count()) == (2, 1)
    load([valid_sheet])
    assert (store["raw_price_daily"].count(), store["rejected_file"].count()) == (2, 0)


def test_new_ids_follow_existing_ids_in_path_and_row_order(spark, store, odd_dir):
    folder = TableFolder(spark, odd_dir)
    store.adopt(folder, RAW_STORE_TABLES)
    sheets = [
        make_price_sheet(ticker, TWO_DAY_VALUES) for ticker in ["ZZ.A", "ZZ", "ZY"]
    ]
    import_sheets(make_df(spark, "sheet_file", sheets), store, "/drop")
    sorted_rows = to_sorted_tuples(
        store["raw_price_daily"], "raw_price_id", "ticker", "row_no"
    )
    assert [row[1:] for row in sorted_rows[-6:]] == [
        (ticker, row) for ticker in ["ZY", "ZZ", "ZZ.A"] for row in (2, 3)
    ]
    assert (
        len({row[0] for row in sorted_rows})
        == len(sorted_rows)
        == folder["raw_price_daily"].count() + 6
    )


def test_strict_import_loads_only_files_before_first_invalid_sheet(load, store):
    sheets = [make_price_sheet(ticker, TWO_DAY_VALUES) for ticker in "ABCEFG"] + [
        make_sheet("NYSE/data/D/price/p.xlsx", "a,a\n1,2\n")
    ]
    load(sheets, stop_at_bad_sheet=True, files_per_commit=5)
    assert to_sorted_tuples(store["raw_price_daily"].groupBy("ticker").count()) == [
        ("A", 2),
        ("B", 2),
        ("C", 2),
    ]
    assert store["source_file"].count() == 3
    error_message = "NYSE/data/D/price/p.xlsx: duplicate_header"
    assert to_sorted_tuples(store["import_batch"], "status", "notes") == [
        ("failed", error_message)
    ]


def test_interrupted_import_resumes_without_missing_or_duplicate_files(load, store):
    sheets = [make_price_sheet(ticker, TWO_DAY_VALUES) for ticker in "ABCDE"]
    should_fail = iter([False, True])
    with stop_when_writing(
        lambda change: change.name == "raw_price_daily" and next(should_fail)
    ), pytest.raises(InjectedFailure):
        load(sheets, files_per_commit=2)
    reopened_store = reopen_store(store)
    assert (
        reopened_store["source_file"].count(),
        reopened_store["raw_price_daily"].count(),
    ) == (2, 4)
    assert to_sorted_tuples(reopened_store["import_batch"], "status", "notes") == [
        ("failed", "stopped after writing raw_price_daily")
    ]
    assert to_sorted_tuples(
        reopened_store.as_of(2)["import_batch"], "status", "finished_at"
    ) == [("started", None)]

    resumed = load(sheets, reload=ReloadMode.SKIP)
    assert to_sorted_tuples(resumed.files.groupBy("outcome").count()) == [
        ("loaded", 3),
        ("skipped", 2),
    ]
    load(sheets, reload=ReloadMode.SKIP)
    sorted_rows = to_sorted_tuples(
        store["raw_price_daily"], "raw_price_id", "ticker", "row_no"
    )
    assert [row[1:] for row in sorted_rows] == [
        (ticker, row) for ticker in "ABCDE" for row in (2, 3)
    ]


def test_large_sheet_is_fully_loaded_across_multiple_tasks(
    spark, load, store, tmp_path, as_if_large
):
    bar_count = LARGE_SHEET_BYTES // 100
    large_sheet = make_sheet(
        "NYSE/data/LONG/price/p.xlsx",
        "volume\n" + "".join(f"{row + 2:100}\n" for row in range(bar_count)),
    )
    load([large_sheet, make_price_sheet("SHORT", TWO_DAY_VALUES)])
    stored_df = store["raw_price_daily"]
    assert (
        stored_df.select("raw_price_id").distinct().count()
        == stored_df.count()
        == bar_count + 2
    )
    assert stored_df.filter("volume = row_no").count() == bar_count
    assert (
        stored_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < bar_count / 4
    )
    assert (
        largest_task_share(
            queries.sheet_rows(
                spark, write_tables(tmp_path / "in", sheet_file=[large_sheet])
            )
        )
        < 0.25
    )


def test_commits_are_bounded_by_bytes(load, store):
    sheets = [make_price_sheet(ticker, TWO_DAY_VALUES) for ticker in "ABCD"]
    load(sheets, bytes_per_commit=2 * len(sheets[0]["content"]))
    assert [store.as_of(version)["source_file"].count() for version in (2, 3, 4)] == [
        0,
        2,
        4,
    ]


def test_batch_report_reuses_import_counts_without_scanning_raw_tables(load):
    load([make_price_sheet(ticker, TWO_DAY_VALUES) for ticker in "AB"])
    report_df = summarize_import_by_file(
        load([make_price_sheet("A", {"2024-01-02": 9})])
    )
    assert to_sorted_tuples(report_df, "rows_removed", "rows_added", "rows_stored") == [
        (2, 1, 1)
    ]
    assert not report_df.inputFiles()


def test_file_limit_selects_first_files_in_path_order(load, store):
    load(
        [make_price_sheet(ticker, TWO_DAY_VALUES) for ticker in ["B", "AB.C", "AB"]],
        file_limit=2,
    )
    assert to_sorted_tuples(store["source_file"], "ticker") == [("AB",), ("AB.C",)]


def test_no_batch_is_created_without_an_accepted_file(load, store):
    assert load([make_sheet("readme.txt", "")]).status is None
    assert store["import_batch"].isEmpty()


def test_missing_raw_tables_are_reported_before_any_write(spark, store):
    store.declare(
        {
            name: SCHEMAS[name]
            for name in ["import_batch", "source_file", "raw_statement"]
        }
    )
    with pytest.raises(MissingInputError, match="raw_company_profile, raw_price_daily"):
        import_sheets(
            make_df(spark, "sheet_file", [make_price_sheet("A", TWO_DAY_VALUES)]),
            store,
            "/drop",
        )
    assert store.version == 1
