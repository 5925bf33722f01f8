"""Tests for the download job against a fake vendor. The URL, API key and responses are synthetic."""

import csv
import hashlib
import io
import json
import sys
import urllib.error
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark import cloudpickle

from quarterlight.errors import VendorError
from quarterlight.plans.acquire import fetching, queries
from quarterlight.plans.acquire.download import download
from quarterlight.plans.acquire.planning import build_request_plan
from quarterlight.plans.acquire.saving import (
    DOWNLOADS,
    TRANSCRIPTS_CSV,
    downloads_as_sheets,
)
from quarterlight.sources.delimited import read_csv
from quarterlight.sources.vendor import RecordLimits, Vendor
from tests.comparing import to_sorted_tuples
from tests.faults import InjectedFailure, reopen_store, stop_when_writing
from tests.tables import listed, make_response, write_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BARS = [{"date": "2024-01-02", "close": 1.5}, {"date": None, "label": 'a,"b"'}]


class FakeVendor(Vendor):
    """Serves four NYSE securities, each with prices and one earnings call. Requests for DOWN always time out."""

    def get(self, request):
        resource = request["resource"]
        if resource == "tickers/search/exchange/NYSE":
            security_types = {
                "GOOD": "stock",
                "DOWN": "stock",
                "SAVED": "stock",
                "FUND": "etf",
            }
            exchange_fields = {"exchange_name": "New York Stock Exchange"}
            return 200, json.dumps(
                [
                    {"symbol": symbol, "type": security_type, **exchange_fields}
                    for symbol, security_type in security_types.items()
                ]
            )
        if "DOWN" in resource:
            raise TimeoutError("timed out")
        if resource.startswith("stock-prices/"):
            return 200, json.dumps(BARS)
        if resource.endswith("year=2025&quarter=3"):
            return 200, json.dumps({"content": "Good morning; welcome."})
        return (200, "[]") if resource.startswith("fundamental/") else (404, "")


VENDOR = FakeVendor("https://vendor.invalid", workers=3, attempts=2, pause_seconds=0)


def make_http_error(status, body=b""):
    return urllib.error.HTTPError("", status, "", None, io.BytesIO(body))


def test_client_retries_with_delay_and_redacts_api_key():
    vendor = Vendor("https://vendor.invalid/v1/", "made-up-key", attempts=5)
    side_effects = [
        make_http_error(429),
        OSError("refused ?apikey=made-up-key"),
        make_http_error(503),
        make_http_error(200, b"[]"),
    ]
    with patch(
        "urllib.request.urlopen", side_effect=side_effects
    ) as mock_urlopen, patch("time.sleep") as mock_sleep:
        responses = list(vendor.answers({"resource": "prices/A?limit=1"}))
    assert [(row["status_code"], row["body"]) for row in responses] == [
        (429, ""),
        (None, None),
        (503, ""),
        (200, "[]"),
    ]
    assert mock_urlopen.call_args.args == (
        "https://vendor.invalid/v1/prices/A?limit=1&apikey=made-up-key",
    )
    assert [call.args for call in mock_sleep.call_args_list] == [(30,)] * 3
    assert "made-up-key" not in f"{responses}{vendor}"


def test_client_does_not_retry_on_404():
    with patch("urllib.request.urlopen", side_effect=[make_http_error(404)]):
        assert (
            len(list(Vendor("https://vendor.invalid").answers({"resource": "x"}))) == 1
        )


def test_download_saves_all_fields_and_skips_saved_tickers_on_restart(spark, store):
    saved_files_df = spark.createDataFrame(
        [("NYSE/data/SAVED/notes.txt",)], "file_path string"
    )
    download(VENDOR, store, ["NYSE"], saved_files_df)
    assert to_sorted_tuples(store["api_response"].groupBy("ticker").count()) == [
        ("DOWN", 70),
        ("GOOD", 35),
    ]
    expected = [
        (
            "NYSE/data/GOOD/price/GOOD_price.xlsx",
            'date,close,label\n2024-01-02,1.5,\n,,"a,""b"""\n',
        )
    ]
    assert (
        to_sorted_tuples(downloads_as_sheets(store[DOWNLOADS]), "file_path", "content")
        == expected
    )

    store = reopen_store(store)
    download(VENDOR, store, ["NYSE"], saved_files_df)
    responses_df = store["api_response"]
    assert to_sorted_tuples(responses_df.groupBy("ticker").count()) == [
        ("DOWN", 140),
        ("GOOD", 35),
    ]
    assert (
        responses_df.select("response_id").distinct().count(),
        store[DOWNLOADS].count(),
    ) == (175, 1)


def test_interrupted_fetch_preserves_committed_responses(spark, store, monkeypatch):
    monkeypatch.setattr(fetching, "REQUESTS_PER_COMMIT", 20)
    tickers_df = spark.createDataFrame(
        [("NYSE", "GOOD")], "exchange_code string, ticker string"
    )
    requests_df = build_request_plan(tickers_df).filter("period IS NOT NULL")
    failure_flags = iter([False, True])
    with stop_when_writing(lambda _: next(failure_flags)), pytest.raises(
        InjectedFailure
    ):
        fetching.fetch_market_data(requests_df, VENDOR, store)
    assert store["api_response"].count() == 20
    fetching.fetch_market_data(requests_df, VENDOR, store)
    assert to_sorted_tuples(
        store["api_response"], *requests_df.columns
    ) == to_sorted_tuples(requests_df)


def test_failed_exchange_fetch_does_not_overwrite_stored_listing(store):
    fetching.fetch_listing(VENDOR, store, ["NYSE"])
    with pytest.raises(VendorError, match="NASDAQ"):
        fetching.fetch_listing(VENDOR, store)
    assert store["ticker_listing"].count() == 4


def test_transcripts_are_grouped_by_ticker_and_sorted_by_quarter_descending(
    spark, store
):
    download(VENDOR, store, ["NYSE"], with_transcripts=True)
    rows = read_csv(spark, store.location(TRANSCRIPTS_CSV), separator=";").collect()
    quarters = [
        (str(year), f"Q{quarter}")
        for year in range(2025, 1949, -1)
        for quarter in (4, 3, 2, 1)
    ]
    assert [(row.year, row.quarter) for row in rows] == quarters * 3
    contents = [row.content for row in rows if row.ticker == "GOOD"]
    assert contents[:2] == ["No data (Error 404)", "Good morning; welcome."]
    assert {row.content for row in rows if row.ticker == "DOWN"} == {
        "Connection Error: timed out"
    }


def test_raw_table_row_counts_match_saved_responses(spark, odd_dir):
    expected_df = queries.market_data(spark, odd_dir).selectExpr(
        "file_stem || '.xlsx'", "'loaded'", "record_count"
    )
    assert to_sorted_tuples(
        queries.market_data_to_raw(spark, odd_dir),
        "file_path",
        "outcome",
        "rows_stored",
    ) == to_sorted_tuples(expected_df)


def test_raw_load_handles_ticker_with_slash_and_non_default_exchange(spark, tmp_path):
    stocks = [("BRK/B", "NYSE"), ("A", "AMEX")]
    listing = [listed(ticker, exchange_code=exchange) for ticker, exchange in stocks]
    responses = [
        make_response(
            response_id,
            ticker,
            json.dumps(BARS),
            data_type="stock-prices",
            exchange_code=exchange,
        )
        for response_id, (ticker, exchange) in enumerate(stocks)
    ]
    imported_df = queries.market_data_to_raw(
        spark, write_tables(tmp_path, ticker_listing=listing, api_response=responses)
    )
    assert (
        to_sorted_tuples(imported_df, "target_table", "outcome", "rows_stored")
        == [("price_daily", "loaded", 2)] * 2
    )


@pytest.mark.parametrize(("limit", "is_cut"), [(2, True), (3, False)])
def test_response_at_record_limit_is_flagged_as_truncated(store, limit, is_cut):
    download(replace(VENDOR, limits=RecordLimits(prices=limit)), store, ["NYSE"])
    assert to_sorted_tuples(store[DOWNLOADS], "is_cut") == [(is_cut,)] * 2


class FiveBarsVendor(FakeVendor):
    """Serves five bars per security, truncated to the request's limit."""

    def get(self, request):
        status, body = super().get(request)
        if request["resource"].startswith("stock-prices/"):
            body = json.dumps(
                [{"close": close} for close in range(5)][
                    : int(request["resource"].split("limit=")[1])
                ]
            )
        return status, body


class NoBarsVendor(FakeVendor):
    def get(self, request):
        return (
            (200, "[]")
            if request["resource"].startswith("stock-prices/")
            else super().get(request)
        )


def make_limited_vendor(vendor_cls, max_bars):
    return vendor_cls(
        "https://vendor.invalid",
        workers=2,
        attempts=1,
        pause_seconds=0,
        limits=RecordLimits(max_bars),
    )


def test_higher_limit_replaces_truncated_download(store):
    def run_download(vendor):
        download(vendor, store, ["NYSE"])
        request_count = store["api_response"].filter("ticker = 'GOOD'").count()
        return request_count, to_sorted_tuples(
            store[DOWNLOADS].selectExpr("size(records)", "is_cut")
        )

    assert run_download(make_limited_vendor(FiveBarsVendor, 2)) == (35, [(2, True)] * 2)
    assert run_download(make_limited_vendor(FiveBarsVendor, 2)) == (35, [(2, True)] * 2)
    assert run_download(make_limited_vendor(NoBarsVendor, 9)) == (36, [(2, True)] * 2)
    assert run_download(make_limited_vendor(FiveBarsVendor, 9)) == (
        37,
        [(5, False)] * 2,
    )


def test_logged_but_unsaved_truncated_response_is_refetched(spark, store):
    tickers_df = spark.createDataFrame(
        [("NYSE", "GOOD")], "exchange_code string, ticker string"
    )
    fetching.fetch_market_data(
        build_request_plan(tickers_df), make_limited_vendor(FiveBarsVendor, 2), store
    )
    download(make_limited_vendor(FiveBarsVendor, 9), store, ["NYSE"])
    assert (
        to_sorted_tuples(store[DOWNLOADS], "record_count", "is_cut") == [(5, False)] * 2
    )


def test_transcript_export_preserves_all_fields_and_overwrites_only_target_file(
    spark, tmp_path
):
    def export_transcripts(input_name, *bodies, ticker="A"):
        responses = [
            make_response(i, ticker, body, call_year=2020, call_quarter=i)
            for i, body in enumerate(bodies, start=1)
        ]
        input_dir = write_tables(tmp_path / input_name, transcript_response=responses)
        return queries.transcript_file_listing(
            spark, input_dir, str(tmp_path / "out")
        ).first()

    path = (
        tmp_path / "out" / export_transcripts("first", '{"content": "old"}').file_path
    )
    path.with_name("other.txt").write_text("mine")
    transcript = 'Hi; "you"\né'
    bodies = [
        {"year": 1, "content": transcript, "tags": [1, {"a": None}]},
        {"error": "x"},
        {"date": None, "live": True},
    ]
    listing = export_transcripts("second", *map(json.dumps, bodies))

    header = ["date", "live", "year", "quarter", "content", "tags"]
    assert list(csv.reader(io.StringIO(path.read_bytes().decode()), delimiter=";")) == [
        ["\ufeffdate", *header[1:]],
        ["", "true", "2020", "Q3", "", ""],
        ["", "", "2020", "Q2", "No data found in API", ""],
        ["", "", "2020", "Q1", transcript, '[1,{"a":null}]'],
    ]
    checksum = hashlib.sha256(
        f"\nNo data found in API\n{transcript}".encode()
    ).hexdigest()
    assert listing[2:] == (
        "NYSE/data/A/company_data/A_earnings_calls.csv",
        header,
        3,
        1,
        10,
        checksum,
    )
    assert sorted(entry.name for entry in path.parent.iterdir()) == [
        path.name,
        "other.txt",
    ]
    assert export_transcripts(
        "third", '{"error": 1}', ticker="../../.."
    ).header_columns == ["year", "quarter", "content"]
    assert all(
        tmp_path / "out" in csv_path.parents for csv_path in tmp_path.rglob("*.csv")
    )
