"""Edge-case input tables. All data, including the deliberately malformed records, is synthetic."""

import itertools
import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from quarterlight.market import STATEMENT_TYPES
from quarterlight.plans.dataset.features import FEATURE_MEASURES
from quarterlight.sources.schemas import FLAG_FEATURES, RANK_INPUTS
from tests.tables import (
    NEW,
    OLD_TIMESTAMP,
    make_bar,
    make_daily_bars,
    listed,
    make_profile,
    make_response,
    make_sheet,
    source_file,
    make_statement,
    write_tables,
)

EDGE_CASE_NUMBERS = [
    None,
    "",
    " 7 ",
    "\t8 ",
    "NaN",
    "Infinity",
    "n/a",
    "1,234",
    "12%",
    "1e2",
    "-0.0",
    "1e999",
    "1d",
    ".5",
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    return write_tables(
        folder,
        ticker_listing=_make_listings(),
        api_response=_make_market_responses(),
        transcript_response=_make_transcript_responses(),
        sheet_file=_make_sheets(),
        import_batch=_make_batches(),
        source_file=_make_source_files(),
        raw_company_profile=_make_profiles(),
        raw_price_daily=_make_bars(rng),
        raw_statement=_make_statements(rng),
        trainer_input=_make_trainer_lines(rng),
    )


def _make_listings() -> list[dict]:
    return [
        *map(listed, ["AB", "NEW", "NEW", "new", "A", "BRK/B", "X/Y", "50%", None]),
        listed("NEW", exchange_code="NASDAQ", exchange_name="NASDAQ Global Market"),
        listed("FUND", security_type="etf"),
        listed("PAD", security_type="stock "),
        listed("NOTIER", exchange_name=None),
    ]


def _make_market_responses() -> list[dict]:
    valid_body = (
        '[{"date": "2024-01-02", "close": 1.5}, {"date": null, "note": "a,\\"b\\"\\n"}]'
    )
    invalid_bodies = [
        "[]",
        "null",
        '{"error": "limit"}',
        valid_body[:-5],
        "[1, 2]",
        '[{"a": 1}, null]',
        valid_body + " x",
        "",
        None,
    ]
    earlier_timestamp = NEW - timedelta(hours=30, seconds=1)
    return [
        *[make_response(1, "NEW", valid_body, data_type="stock-prices")] * 2,
        *[
            make_response(2 + n, "NEW", body, data_type="stock-prices")
            for n, body in enumerate(invalid_bodies)
        ],
        make_response(
            20,
            "NEW",
            valid_body,
            429,
            data_type="stock-prices",
            fetched_at=earlier_timestamp,
        ),
        make_response(21, "NEW", None, None, data_type="profile"),
        make_response(22, "NEW", '[{"name": "Zürich Ü"}]', data_type="profile"),
        make_response(23, "NEW", valid_body, data_type="profile", period="annual"),
        make_response(
            24, "A", valid_body, data_type="ratios/working-capital", period="ttm"
        ),
        make_response(
            25, "A", '[{"total": 1}]', data_type="ratios/working-capital", period="ttm"
        ),
        make_response(26, "A", valid_body, 500, data_type="multiples", period="ttm"),
        make_response(27, "AB", valid_body, data_type="stock-prices"),
        make_response(28, "FUND", valid_body, data_type="news"),
        make_response(29, "50%", valid_body, data_type="stock-prices"),
    ]


def _make_transcript_responses() -> list[dict]:
    contents = ['a;b "c"\nd\r\ne\\ é 你好 ', "", None, "#", "x" * 200_000]
    bodies = [
        json.dumps({"date": "2020-01-01", "year": 1999, "content": content})
        for content in contents
    ]
    bodies += ['{"error": null}', "{}", "[]", '{"content": "cut', None]
    return [
        *[
            make_response(n, "A", body, call_year=2000 + n, call_quarter=1)
            for n, body in enumerate(bodies)
        ],
        *[make_response(20, "A", None, 404, call_year=2025, call_quarter=4)] * 2,
        make_response(21, "A", None, None, call_year=1950, call_quarter=1),
        make_response(22, "A", bodies[0], call_year=2020, call_quarter=2),
        make_response(
            23, "A", bodies[0], call_year=2020, call_quarter=2, error_text="timed out"
        ),
        make_response(24, "A", bodies[0], call_year=2026, call_quarter=1),
        make_response(25, "A", bodies[0], call_year=2019, call_quarter=5),
    ]


def _make_sheets() -> list[dict]:
    prices = (
        " Date ,ADJ-close ($),Volume,label,,\n"
        '2011-06-01,"1,234.5",-3.7,"June 01, 11",cut,off\n'
        "\n"
        " ,\t, ,,beyond the header\n"
        '6/2/2011,12%,9223372036854775808,"two\nlines"\n'
        "20110603,(5)\n"
        '2011-06-03T09:30:00+02:00,1e-11,1e3,"say ""hi"""\n'
        '2011-02-30,NaN,True,""\n'
        "2011-6-4,1e28, 12 ,x\n"
    )
    statements = "ticker,date,period,fiscal_year,total\n,2012-03-31,,2012.9,5\nab,2012-03-31 est.,Annual,3e10,\n"
    return [
        make_sheet("NASDAQ/data/AB/price/first.xlsx", "date,adj_close\n2011-01-01,3\n"),
        make_sheet("NYSE/data/AB/price/AB_price.xlsx", prices),
        make_sheet(
            "nyse/DATA/ab/Price/more/AB_ttm_price.xlsx",
            "adj_close,date\n9,2011-06-01\n",
            OLD_TIMESTAMP,
        ),
        make_sheet("NYSE/data/AB.C/price/header_only.xlsx", "date\n"),
        make_sheet(
            "NYSE/data/AB/company_data/p.xlsx",
            "ticker,exchange,zip,other\n, Big Board\t,007,x\nab ,,,\n",
        ),
        make_sheet("NYSE/data/AB/balance_sheet/AB_ttm_annual_b.xlsx", statements),
        make_sheet("NYSE/data/AB/ratios/credit/AB_QUARTERLY_c.xlsx", statements),
        make_sheet("NYSE/data/AB/per_share/no_period.xlsx", statements),
        make_sheet("NYSE/data/CD/multiples/CD_annual_m.xlsx", ""),
        make_sheet("NYSE/data/CD/cash_flow/CD_annual_c.xlsx", "$,, \n1,2,3\n"),
        make_sheet("NYSE/data/CD/price/CD_price.xlsx", "a,,a\n1,2,3\n"),
        make_sheet("NYSE/data/CD/per_share/CD_ttm_p.xlsx", "Adj Close,adj_close,,b\n"),
        make_sheet("NYSE/data/CD/ratios/credit.xlsx", statements),
        make_sheet("NYSE/data/CD/price/upper.XLSX", prices),
        make_sheet("NYSE/data/BRK/B/notes.txt", "text"),
        make_sheet("LSE/data/CD/price/p.xlsx", prices),
        make_sheet("NYSE/data/price.xlsx", prices),
    ]


def _make_batches() -> list[dict]:
    outcomes = [("completed", None), ("failed", "bad sheet"), ("started", None)]
    return [
        dict(
            import_batch_id=n,
            batch_name="weekly",
            source_root_path="/drop",
            status=status,
            notes=notes,
        )
        for n, (status, notes) in enumerate(outcomes, 1)
    ]


def _make_source_files() -> list[dict]:
    return [
        source_file(1, "NYSE/data/AB/old.xlsx"),
        source_file(2, "NYSE/data/AB/price/AB_price.xlsx", NEW),
        source_file(
            3,
            "NYSE/data/AB/price/AB_price.xlsx",
            datetime(2025, 1, 1, tzinfo=timezone.utc),
            batch=2,
        ),
        source_file(4, "NYSE/data/CD/price/CD_price.xlsx", batch=9),
        source_file(5, "NYSE/data/AB/balance_sheet/AB_ttm_annual_b.xlsx"),
    ]


def _make_profiles() -> list[dict]:
    sectors = ["Tech", "Tech", None, None, "Energy", "Tech", 'Food, "fresh"\nand dry']
    return [
        *[
            make_profile(n, "AB", sector=sector, cik="11", source_file_id=n + 1)
            for n, sector in enumerate(sectors)
        ],
        make_profile(
            10,
            "ab",
            cik="11",
            isin="X5",
            full_time_employees="12,400",
            ipo_date="2001-02-30",
            is_adr="maybe",
        ),
        make_profile(
            11,
            "CD",
            isin="X5",
            cusip="7",
            full_time_employees=" +12 ",
            ipo_date="2001-02-03T04:05",
            is_adr=" Y",
        ),
        make_profile(
            12,
            "EF",
            cusip="7",
            price="1e3",
            dividend_yield="2.1%",
            is_adr="0",
            exchange_code="NASDAQ",
        ),
        make_profile(
            13,
            "GH",
            cik="7",
            isin="N/A",
            full_time_employees="9223372036854775808",
            earnings_date="2001-2-3",
        ),
        make_profile(14, "IJ", cik="11"),
        make_profile(15, "IJ", cik="000", isin="N/A", price="NaN"),
    ]


def _make_bars(rng: random.Random) -> list[dict]:
    def generate_prices(n_days: int) -> list[float | None]:
        return [
            rng.choice([None, 0, 0.5]) if rng.random() < 0.2 else rng.uniform(1, 99)
            for _ in range(n_days)
        ]

    return [
        *make_daily_bars(10_000, "AB", "2010-01-01", generate_prices(1200)),
        *make_daily_bars(
            20_000, "AB", "2011-05-01", generate_prices(90), source_file_id=2
        ),
        *make_daily_bars(1, "AB", "2010-05-01", generate_prices(60), source_file_id=3),
        *make_daily_bars(
            30_000, "AB", "2013-06-01", generate_prices(200), source_file_id=99
        ),
        *make_daily_bars(
            40_000, "ab", "2010-09-01", generate_prices(700), source_file_id=5
        ),
        *make_daily_bars(
            50_000, "AB", "2009-06-01", generate_prices(900), exchange_code="NASDAQ"
        ),
        *make_daily_bars(
            60_000, "AB", "2010-01-01", generate_prices(600), exchange_code="LSE"
        ),
        make_bar(70_000, "UNDATED", None, 5),
        make_bar(
            70_001,
            "CD",
            "2011-01-01",
            5,
            high=Decimal(1),
            low=Decimal(2),
            source_file_id=4,
        ),
        make_bar(
            70_002, "CD", "2011-01-08", 0, high=Decimal(3), low=Decimal(2), volume=-1
        ),
        make_bar(70_003, "CD", "2011-01-16", 5),
    ]


def _make_statements(rng: random.Random) -> list[dict]:
    def generate_value(measure: str) -> object:
        if rng.random() < 0.15:
            return rng.choice([*EDGE_CASE_NUMBERS, True, [1], {"total": 1}])
        return rng.choice(
            [1e10, 5e10, 7e10, 9.9e9, -1]
            if measure == "market_cap"
            else [0, -2, 8, 25, 30, 3.25, 40]
        )

    def generate_payload(statement_type: str) -> str:
        keys = [
            *FEATURE_MEASURES.get(statement_type, []),
            "total",
            "grand_total",
            "Total",
        ]
        text = json.dumps(
            {key: generate_value(key) for key in keys if rng.random() < 0.9}
        )
        return (
            rng.choice([text[:-1], text + " x", "[]", "null", ""])
            if rng.random() < 0.05
            else text
        )

    instruments = [
        ("NYSE", "AB"),
        ("NYSE", "ab"),
        ("NASDAQ", "AB"),
        ("LSE", "AB"),
        ("NYSE", "UNPRICED"),
    ]
    report_dates = [
        None,
        *[date(2008, 10, 1) + timedelta(91 * quarter) for quarter in range(18)],
    ]
    # This report is always in the dataset, and its holding period spans the dates the pending price sheet overwrites.
    rows = [
        make_statement(400, statement_type, "AB", "2011-02-15", {"market_cap": 2e10})
        for statement_type in STATEMENT_TYPES
    ]
    for statement_type in STATEMENT_TYPES:
        ids = iter(rng.sample(range(1, 400), 399))
        for (exchange, ticker), report_date in itertools.product(
            instruments, report_dates
        ):
            for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
                overrides = {
                    "exchange_code": exchange,
                    "period": rng.choice(
                        ["quarterly"] * 12
                        + ["Quarterly", "ANNUAL", "ttm", " ttm", None]
                    ),
                    "period_label": rng.choice(["Q1"] * 9 + ["Q2", None]),
                    "fiscal_year": rng.choice([2010] * 20 + [2011, None]),
                    "currency": rng.choice(["USD"] * 9 + ["usd", None]),
                    "source_file_id": rng.choice([1, 1, 1, 1, 2, 5, 99]),
                }
                rows.append(
                    make_statement(
                        next(ids),
                        statement_type,
                        ticker,
                        report_date,
                        generate_payload(statement_type),
                        **overrides,
                    )
                )
    return rows


def _make_trainer_lines(rng: random.Random) -> list[dict]:
    def maybe_inject_edge_case(value: object) -> str | None:
        return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.15 else str(value)

    rows = []
    for year, n_rows in {
        2009: 5,
        2010: 1,
        2011: 2,
        2012: 7,
        2014: 90,
        2015: 60,
        2016: 20,
        2020: 14,
        2021: 9,
    }.items():
        for i in range(n_rows):
            row = {
                name: maybe_inject_edge_case(rng.randint(0, 1))
                for name in FLAG_FEATURES
            }
            row |= {
                name: maybe_inject_edge_case(rng.choice([0, round(rng.gauss(0, 1), 2)]))
                for name in RANK_INPUTS
            }
            row |= {
                "line_no": 10_000 - 3 * len(rows),
                "exchange_code": "NYSE",
                "ticker": f"T{i // 2}",
                "sector": rng.choice([None, "", 'a,"b"\nc']),
                "report_date": rng.choice([date(year, 1, 1), date(year, 12, 31)]),
                "entry_quarter": date(year + 1, 1, 1),
                "target_trade_date": date(year + 2, 1, 1),
                "target_return": (
                    "0.1"
                    if n_rows in (1, 20)
                    else maybe_inject_edge_case(round(rng.gauss(0, 1), 1))
                ),
                "cash_ratio": None,
                "quick_ratio": "1",
            }
            rows.append(row)
    return rows
