"""Constants shared by all stages: exchanges, dataset types and natural keys."""

EXCHANGES = ["NASDAQ", "NYSE"]
PERIOD_TYPES = ["annual", "quarterly", "ttm"]

PROFILE = "company_profile"
PRICES = "price_daily"
STATEMENT_TYPES = [
    "income_statement",
    "balance_sheet",
    "cash_flow",
    "enterprise_value",
    "multiples",
    "per_share",
    "ratios_credit",
    "ratios_liquidity",
    "ratios_profitability",
    "ratios_working_capital",
    "ratios_yield_analysis",
]

# Natural keys. Strings are compared exactly: tickers that differ in case or exchange are different instruments.
INSTRUMENT_KEY = ["exchange_code", "ticker"]
TRADING_DAY_KEY = [*INSTRUMENT_KEY, "trade_date"]
REPORT_KEY = [*INSTRUMENT_KEY, "report_date"]
PERIOD_KEY = [*REPORT_KEY, "period_type"]
STATEMENT_KEY = ["statement_type", *PERIOD_KEY]
