"""Tests for reloading a price sheet: change detection and the number of scans over other instruments' bars."""

from datetime import date

import pytest

from quarterlight.market import PRICES
from quarterlight.plans.core import queries
from quarterlight.sources import partitions
from quarterlight.sources.store import Store
from tests.comparing import to_sorted_tuples
from tests.sessions import completed_stages
from tests.tables import (
    make_bar,
    make_daily_bars,
    make_price_sheet,
    source_file,
    write_tables,
)

OTHER_BAR_COUNT = 1000


@pytest.fixture
def reload_dir(tmp_path) -> str:
    """Write tables in which a synthetic sheet replaces a file with a duplicate row, a null date and a null ticker."""
    replaced_bars = [
        *make_daily_bars(1, "AAA", "2020-01-01", [1, 2, 3, None]),
        make_bar(5, "AAA", None, 1),
        make_bar(6, None, "2020-01-01", 1),
    ]
    other_bars = make_daily_bars(
        10, "BBB", "2019-01-01", [7] * OTHER_BAR_COUNT, source_file_id=2
    )
    sheet = make_price_sheet(
        "AAA", {"2020-01-02": 2, "2020-01-03": 4, "2020-01-04": "", "2020-01-05": 5}
    )
    return write_tables(
        tmp_path / "tables",
        raw_price_daily=[*replaced_bars, replaced_bars[0], *other_bars],
        source_file=[
            source_file(1, sheet["file_path"]),
            source_file(2, make_price_sheet("BBB", {})["file_path"]),
        ],
        sheet_file=[sheet],
    )


def test_reload_reports_and_stores_changed_days_with_bounded_scans(
    spark, reload_dir, store, monkeypatch
):
    monkeypatch.setattr(partitions, "MIN_ROWS_PER_FILE", 10)
    monkeypatch.setattr("quarterlight.sources.store.bucket_count", lambda _: 1)
    monkeypatch.setattr(Store, "fresh", lambda *_: store)
    with completed_stages(spark) as stages:
        changes_df = queries.price_reload_changes(spark, reload_dir)
        assert to_sorted_tuples(
            changes_df,
            "trade_date",
            "ticker",
            "change_type",
            "old_adj_close",
            "new_adj_close",
        ) == [
            (date(2020, 1, 1), "AAA", "removed", 1, None),
            (date(2020, 1, 3), "AAA", "repriced", 3, 4),
            (date(2020, 1, 5), "AAA", "added", None, 5),
        ]
    stored_df = (
        store[PRICES]
        .filter("ticker = 'AAA'")
        .selectExpr("day(trade_date) AS day", "adj_close")
    )
    assert to_sorted_tuples(stored_df) == [(2, 2), (3, 4), (4, None), (5, 5)]
    assert (
        store[PRICES].filter("ticker IS NULL OR ticker = 'BBB'").count()
        == OTHER_BAR_COUNT + 1
    )
    assert (
        OTHER_BAR_COUNT
        < sum(stage.inputRecords() for stage in stages)
        < 11 * OTHER_BAR_COUNT
    )
