"""Tests for audits against hand-computed results, and for malformed JSON handling in every job that parses JSON."""

from datetime import date
from decimal import Decimal

import pytest

from quarterlight.plans.acquire import queries as acquire
from quarterlight.plans.audit import prices, queries, statements
from quarterlight.plans.core import queries as core
from quarterlight.plans.core.measures import MeasureMap
from quarterlight.plans.dataset.settings import DatasetSettings
from tests.comparing import to_sorted_tuples
from tests.tables import (
    MEASURE_MAP,
    make_bar,
    make_df,
    listed,
    make_response,
    make_statement,
    write_tables,
)


def test_suspect_bars_counts_each_violation_in_current_bars(spark, tmp_path):
    bars = [
        make_bar(1, "A", "2020-01-01", None),
        make_bar(2, "A", "2020-01-01", 5),
        make_bar(3, "A", "2020-01-02", 0, volume=-1),
        make_bar(4, "A", "2020-01-03", 5, low=Decimal(6), high=Decimal(4)),
        make_bar(5, "A", "2020-01-04", 5, low=Decimal(1), high=Decimal(4)),
        make_bar(6, "A", "2020-01-05", None),
        make_bar(7, "A", "2020-01-06", 5, low=Decimal(5), high=Decimal(5)),
        make_bar(8, "B", "2020-01-01", 5),
    ]
    result = queries.suspect_bars(spark, write_tables(tmp_path, raw_price_daily=bars))
    assert to_sorted_tuples(result) == [
        ("NYSE", "A", 6, 4, 1, 1, 1, 1, 1, date(2020, 1, 2), date(2020, 1, 5))
    ]


def test_label_window_audit_reports_entry_delays_halts_and_source_changes(spark):
    report_dates = ["2020-01-01", "2020-01-12", "2020-02-01"]
    reports = make_df(
        spark,
        "raw_statement",
        [
            make_statement(n, "multiples", "A", day, {})
            for n, day in enumerate(report_dates)
        ],
    )
    bars = [make_bar(1, "A", "2020-01-11", 10), make_bar(2, "A", "2020-01-25", 15)]
    bars.append(make_bar(3, "A", "2020-03-01", 3, source_file_id=2))
    settings = DatasetSettings(entry_lag_days=10, horizon=1)
    result = prices.audit_label_windows(
        reports, make_df(spark, "raw_price_daily", bars), settings
    )
    assert [row[3:] for row in to_sorted_tuples(result)] == [
        (0, 14, False, 0.5),
        (3, 36, True, pytest.approx(-0.8)),
    ]


def test_quarter_totals_allow_one_percent_tolerance_and_require_four_quarters(spark):
    quarters = {
        "2020-03-31": 10,
        "2020-06-30": -5,
        "2020-09-30": 0,
        "2020-12-31": 96,
        "2021-02-14": 1,
    }
    yearly_totals = [
        ("2020-09-30", "ttm", 5),
        ("2020-12-31", "annual", 100),
        ("2020-12-31", "ttm", 99),
    ]
    yearly_totals.append(("2021-02-14", "ttm", 1))
    reports = enumerate(
        [
            *((day, "quarterly", value) for day, value in quarters.items()),
            *yearly_totals,
        ]
    )
    rows = [
        make_statement(n, "income_statement", "A", day, {"r": value}, period=period)
        for n, (day, period, value) in reports
    ]
    measures = MeasureMap({"income_statement": {"revenue": ["r"]}})
    assert [
        row[-3:]
        for row in to_sorted_tuples(
            statements.reconcile_quarter_totals(
                make_df(spark, "raw_statement", rows), measures
            )
        )
    ] == [
        (3, None, "too_few_quarters"),
        (4, 101, "ok"),
        (4, 101, "mismatch"),
        (5, None, "too_many_quarters"),
    ]


def test_all_jobs_reject_json_with_trailing_members_or_unquoted_nan(spark, tmp_path):
    # The malformed JSON documents are synthetic test data.
    objects = ['{"revenue":5},"total":1', '{"revenue":5,"total":NaN}']
    arrays = [
        '[{"date":"2024-01-01"}]',
        '[{"date":"2024-01-02"}],"error":"cut"',
        '[{"close":NaN}]',
    ]
    transcript_responses = [
        make_response(n, "A", body, call_year=2020, call_quarter=n)
        for n, body in enumerate(objects, start=1)
    ]
    folder = write_tables(
        tmp_path,
        ticker_listing=[listed("A")],
        api_response=[
            make_response(n, "A", body, data_type="stock-prices")
            for n, body in enumerate(arrays)
        ],
        transcript_response=transcript_responses,
        raw_statement=[
            make_statement(n, "income_statement", "A", f"202{n}-01-01", body)
            for n, body in enumerate(objects)
        ],
    )
    assert to_sorted_tuples(acquire.market_data(spark, folder), "response_id") == [(0,)]
    assert acquire.transcripts(spark, folder).isEmpty()
    assert to_sorted_tuples(core.income_statement(spark, folder), "revenue") == [
        (None,),
        (None,),
    ]
    assert queries.payload_keys(spark, folder).filter("present_rows > 0").isEmpty()


def test_statement_column_order_is_independent_of_measure_map_row_order(spark):
    mapping = MeasureMap.from_table(
        make_df(spark, "measure_map", reversed(MEASURE_MAP))
    )
    assert mapping.measures("ratios_liquidity") == [
        "cash_ratio",
        "current_ratio",
        "quick_ratio",
        "total",
    ]
