"""Tests for dataset logic against hand-computed cases, dataset settings, and export."""

import csv
import math
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from quarterlight.errors import EmptyCoreError, InvalidInputError
from quarterlight.plans.core.increments import DEFAULT_CUTOFF, split_by_load_time
from quarterlight.plans.core.tables import get_distinct_instruments
from quarterlight.plans.core.views import DerivedCore
from quarterlight.plans.dataset import build, expected_sql, queries
from quarterlight.plans.dataset.build import (
    DATASET,
    DATASET_COLUMNS,
    DATASET_CSV,
    build_dataset,
    export_dataset,
)
from quarterlight.plans.dataset.refresh import refresh_dataset
from quarterlight.plans.dataset.settings import DatasetSettings
from quarterlight.sources.folder import TableFolder
from tests.comparing import assert_matches_sql, to_sorted_tuples
from tests.tables import make_daily_bars, make_statement, write_tables

REPORTED, PUBLIC = "2012-01-01", "2012-03-01"


def make_large_cap_statements(ticker, raw_id=1, market_cap=1e10, **overrides):
    return [
        make_statement(
            raw_id, "ratios_profitability", ticker, REPORTED, {}, **overrides
        ),
        make_statement(
            raw_id,
            "enterprise_value",
            ticker,
            REPORTED,
            {"market_cap": market_cap},
            **overrides
        ),
    ]


def make_bars_for_tickers(tickers, start_date, prices):
    return [
        bar
        for i, ticker in enumerate(tickers)
        for bar in make_daily_bars(i * 1000, ticker, start_date, prices)
    ]


@pytest.fixture
def core_of(spark, tmp_path):
    return lambda **tables: DerivedCore(
        TableFolder(spark, write_tables(tmp_path / "input", **tables))
    )


def test_forward_return_uses_60_day_entry_lag_and_252_trading_day_horizon(
    spark, tmp_path
):
    bars = [
        *make_daily_bars(
            1000, "WHOLE", "2012-02-29", [1, 10, None, 0] + [5] * 250 + [15, 99]
        ),
        *make_daily_bars(2000, "SHORT", PUBLIC, [10] * 252),
        *make_daily_bars(3000, "ENDED", "2012-02-29", [10]),
    ]
    reports = [
        make_statement(i, "per_share", ticker, REPORTED, {})
        for i, ticker in enumerate(["WHOLE", "SHORT", "ENDED"])
    ]
    labels_df = queries.forward_returns(
        spark, write_tables(tmp_path, raw_statement=reports, raw_price_daily=bars)
    )
    assert to_sorted_tuples(
        labels_df,
        "ticker",
        "entry_trade_date",
        "target_trade_date",
        "target_return",
        "entry_quarter",
    ) == [
        ("SHORT", date(2012, 3, 1), None, None, date(2012, 1, 1)),
        ("WHOLE", date(2012, 3, 1), date(2012, 11, 9), 0.5, date(2012, 1, 1)),
    ]


def test_entry_year_dataset_avoids_sorting_prior_years(core_of, monkeypatch):
    """A report first priced a year late enters in that year; one priced on the preceding December 31 is excluded."""
    core = core_of(
        raw_statement=[
            row
            for i, ticker in enumerate(["EVE", "LATE", "NEW"])
            for row in make_large_cap_statements(ticker, i)
        ],
        raw_price_daily=[
            *make_daily_bars(1000, "EVE", "2012-12-31", [10, 11, 12]),
            *make_daily_bars(2000, "LATE", "2010-01-01", [10] * 600),
            *make_daily_bars(3000, "LATE", "2013-12-30", [20] * 253),
            *make_daily_bars(4000, "NEW", "2013-01-01", [30]),
        ],
    )
    expected = to_sorted_tuples(
        build_dataset(core, needs_return=False).filter("year(entry_quarter) = 2013")
    )
    captured_price_dfs = []
    original_fn = build.with_forward_return
    monkeypatch.setattr(
        build,
        "with_forward_return",
        lambda *args: (captured_price_dfs.append(args[1]), original_fn(*args))[1],
    )
    actual_df = build.build_entry_year_dataset(core, 2013)
    assert to_sorted_tuples(actual_df) == expected and to_sorted_tuples(
        actual_df, "ticker", "entry_adj_close"
    ) == [("LATE", 20), ("NEW", 30)]
    assert captured_price_dfs[0].filter("year(trade_date) < 2013").count() == 2


def test_revenue_growth_lags_by_report_and_distinguishes_missing_base_from_missing_revenue(
    spark, tmp_path
):
    reports = [
        make_statement(
            year, "income_statement", "A", date(year, 1, 1), {"revenue": revenue}
        )
        for year, revenue in enumerate([100, 150, None, 0, 300], 2000)
    ]
    growth_df = queries.revenue_growth(
        spark, write_tables(tmp_path, raw_statement=reports)
    )
    assert [row[5:] for row in to_sorted_tuples(growth_df)] == [
        (None, None, None, None),
        (0.5, None, 1, None),
        (None, None, 0, None),
        (None, None, None, None),
        (None, 2.0, 1, 1),
    ]


def test_reasonable_flag_is_zero_for_missing_multiple_and_null_for_missing_statement(
    core_of,
):
    multiples = make_statement(
        1,
        "multiples",
        "A",
        REPORTED,
        {"pe_ratio": 0, "price_to_sales": 8, "price_to_book": -1},
    )
    without_profitability = make_large_cap_statements("C", 3)[1]
    core = core_of(
        raw_statement=[
            *make_large_cap_statements("A", 1),
            *make_large_cap_statements("B", 2),
            without_profitability,
            multiples,
        ],
        raw_price_daily=make_bars_for_tickers("ABC", PUBLIC, [1] * 253),
    )
    columns = [
        "ticker",
        "earnings_yield",
        "sales_yield",
        "ev_to_sales_reasonable_flag",
        "not_overvalued_score",
    ]
    assert to_sorted_tuples(build_dataset(core), *columns, "market_cap_log") == [
        ("A", None, 0.125, 0, 0.4, pytest.approx(math.log(1e10))),
        ("B", None, None, None, None, pytest.approx(math.log(1e10))),
    ]


SHORT_HORIZON_SETTINGS = DatasetSettings(entry_lag_days=1, horizon=2)


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, [("A", 1.0), ("B", 1.0)]),
        ({"entry_lag_days": 0, "horizon": 3}, [("A", 3.0), ("B", 3.0)]),
        ({"period_type": "annual"}, [("C", 1.0)]),
        ({"min_market_cap": 2e10}, [("B", 1.0)]),
        ({"max_instruments": 1}, [("A", 1.0)]),
        ({"min_entry_price": 2.01}, []),
        ({"exchanges": ["NASDAQ"]}, []),
        ({"first_report_date": date(2012, 1, 2)}, []),
    ],
    ids=str,
)
def test_build_dataset_applies_settings(core_of, changes, expected):
    core = core_of(
        raw_statement=[
            *make_large_cap_statements("A", 1),
            *make_large_cap_statements("B", 2, 2e10),
            *make_large_cap_statements("C", 3, period="Annual"),
        ],
        raw_price_daily=make_bars_for_tickers("ABC", REPORTED, [1, 2, 3, 4]),
    )
    assert (
        to_sorted_tuples(
            build_dataset(core, replace(SHORT_HORIZON_SETTINGS, **changes)),
            "ticker",
            "target_return",
        )
        == expected
    )


@pytest.mark.parametrize(
    "changes", [{"period_type": "monthly"}, {"horizon": 0}, {"entry_lag_days": -1}]
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(InvalidInputError):
        DatasetSettings(**changes)


def test_export_error_lists_empty_core_tables(core_of, store):
    with pytest.raises(
        EmptyCoreError, match="without rows: price_daily, income_statement, multiples$"
    ):
        export_dataset(core_of(raw_statement=make_large_cap_statements("A")), store)


def read_exported_rows(store):
    rows = []
    for part_path in sorted(Path(store.location(DATASET_CSV)).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == DATASET_COLUMNS and len(header) == 45
        rows += records
    return rows


def test_export_is_sorted_across_part_files_and_overwrites_previous_export(
    spark, store, sample_dir, as_if_large
):
    core = DerivedCore(TableFolder(spark, sample_dir))
    row_count = export_dataset(core, store)
    csv_rows = read_exported_rows(store)
    table_rows = (
        store[DATASET].orderBy("exchange_code", "ticker", "report_date").collect()
    )
    assert row_count == len(csv_rows) > 0
    assert [(row[0], row[1], row[4]) for row in csv_rows] == [
        (row[0], row[1], str(row[4])) for row in table_rows
    ]
    assert [[cell == "" for cell in row] for row in csv_rows] == [
        [value is None for value in row] for row in table_rows
    ]

    assert export_dataset(core, store, DatasetSettings(min_market_cap=1e30)) == 0
    assert read_exported_rows(store) == []


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, store, odd_dir):
    raw_tables = TableFolder(spark, odd_dir)
    initial_load, increment = split_by_load_time(raw_tables, DEFAULT_CUTOFF)
    export_dataset(DerivedCore(initial_load), store)
    initial_version = store.version
    for _ in range(2):
        refresh_dataset(
            DerivedCore(raw_tables), get_distinct_instruments(increment), store
        )
        assert store.version == initial_version + 1
    assert_matches_sql(store[DATASET], expected_sql.DATASET, odd_dir)
    with pytest.raises(InvalidInputError, match="same settings"):
        refresh_dataset(
            DerivedCore(raw_tables),
            get_distinct_instruments(increment),
            store,
            SHORT_HORIZON_SETTINGS,
        )
