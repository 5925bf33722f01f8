"""Explicit input table schemas. They avoid a schema inference job on read and also support streaming reads."""

# Company profile fields, in the order used by the vendor's sheets.
PROFILE_FIELDS = [
    "ticker",
    "company_name",
    "cik",
    "cusip",
    "isin",
    "currency",
    "description",
    "ai_description",
    "website",
    "address",
    "city",
    "state",
    "zip",
    "country",
    "country_code",
    "phone",
    "sector",
    "industry",
    "ceo",
    "full_time_employees",
    "ipo_date",
    "is_adr",
    "price",
    "dividend_yield",
    "last_dividend",
    "dividend_date",
    "ex_dividend_date",
    "earnings_date",
    "percentage_held_by_insiders",
    "percentage_held_by_institutions",
    "short_shares_outstanding",
    "short_shares_outstanding_percentage",
    "exchange_name",
    "exchange_short_name",
]

# Numeric columns of a price sheet, and the subset that holds share volumes.
PRICE_NUMERIC_COLUMNS = [
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "unadjusted_volume",
    "change",
    "change_percent",
    "vwap",
]
VOLUME_COLUMNS = ["volume", "unadjusted_volume"]

# Numeric trainer inputs: features passed to the model unchanged, and features that are ranked first.
FLAG_FEATURES = [
    "revenue_growing_qoq_flag",
    "revenue_growing_yoy_flag",
    "pe_reasonable_flag",
    "price_to_sales_reasonable_flag",
    "price_to_book_reasonable_flag",
    "ev_to_sales_reasonable_flag",
    "price_to_fcf_reasonable_flag",
    "not_overvalued_score",
]
RANK_INPUTS = [
    "revenue_growth_qoq",
    "revenue_growth_yoy",
    "earnings_yield",
    "sales_yield",
    "book_yield",
    "free_cash_flow_yield",
    "ev_sales_yield",
    "return_on_assets",
    "return_on_common_equity",
    "return_on_invested_capital",
    "current_ratio",
    "cash_ratio",
    "quick_ratio",
    "total_debt_to_ebitda",
    "market_cap_log",
]


def _columns_ddl(data_type: str, names: list[str]) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_RESPONSE_DDL = (
    "response_id bigint, fetched_at timestamp, exchange_code string, ticker string"
)
_LINEAGE_DDL = "source_file_id bigint, row_no int, exchange_code string"

SCHEMAS = {
    "ticker_listing": _columns_ddl(
        "string",
        ["symbol", "exchange_code", "company_name", "exchange_name", "security_type"],
    ),
    "api_response": f"{_RESPONSE_DDL}, data_type string, period string, status_code int, body string",
    "transcript_response": (
        f"{_RESPONSE_DDL}, call_year int, call_quarter int, status_code int, error_text string, body string"
    ),
    "sheet_file": "file_path string, modified_at timestamp, sheet_name string, content string",
    "import_batch": (
        "import_batch_id bigint, batch_name string, source_root_path string, status string, "
        "started_at timestamp, finished_at timestamp, notes string"
    ),
    "source_file": (
        "source_file_id bigint, import_batch_id bigint, file_path string, sheet_name string, "
        "file_size_bytes bigint, source_modified_at timestamp, loaded_at timestamp"
    ),
    "raw_company_profile": f"raw_profile_id bigint, {_LINEAGE_DDL}, {_columns_ddl('string', PROFILE_FIELDS)}, payload string",
    "raw_price_daily": (
        f"raw_price_id bigint, {_LINEAGE_DDL}, ticker string, trade_date date, "
        f"{_columns_ddl('decimal(18,4)', ['open', 'high', 'low', 'close', 'adj_close'])}, "
        "volume bigint, unadjusted_volume bigint, "
        f"{_columns_ddl('decimal(18,4)', ['change', 'change_percent', 'vwap'])}, label string"
    ),
    "raw_statement": (
        f"raw_statement_id bigint, statement_type string, {_LINEAGE_DDL}, ticker string, report_date date, "
        "period string, period_label string, fiscal_year int, currency string, payload string"
    ),
    "measure_map": "map_key string, statement_type string, payload_key string, measure string, priority int",
    "trainer_input": (
        "line_no bigint, exchange_code string, ticker string, sector string, industry string, "
        "report_date date, entry_quarter date, target_trade_date date, "
        + _columns_ddl("string", [*FLAG_FEATURES, *RANK_INPUTS, "target_return"])
    ),
}

# The ID column of each raw table, used to pick the latest version of a row.
RAW_ID_COLUMNS = {
    "raw_company_profile": "raw_profile_id",
    "raw_price_daily": "raw_price_id",
    "raw_statement": "raw_statement_id",
}
