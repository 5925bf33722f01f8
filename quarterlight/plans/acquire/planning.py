"""Plan the requests to send to the vendor API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.expressions import nested_literal
from quarterlight.market import (
    INSTRUMENT_KEY,
    PERIOD_TYPES,
    PRICES,
    PROFILE,
    STATEMENT_TYPES,
)
from quarterlight.plans.load.sheets import get_accepted_sheets

# The market tiers whose common stocks are downloaded.
MAIN_TIERS = ["NASDAQ Global Select", "NASDAQ Global Market", "New York Stock Exchange"]

# Statement types as named in the vendor API.
VENDOR_STATEMENTS = [
    "income-statement",
    "balance-sheet",
    "cash-flow",
    "ratios/profitability",
    "ratios/credit",
    "ratios/liquidity",
    "ratios/working-capital",
    "ratios/yield-analysis",
    "enterprise-value",
    "multiples",
    "per-share",
]

# The 35 requests per ticker.
REQUEST_TYPES = [
    {"data_type": "stock-prices"},
    {"data_type": "profile"},
    *[
        {"data_type": statement, "period": period}
        for statement in VENDOR_STATEMENTS
        for period in PERIOD_TYPES
    ],
]
REQUEST_KEY = [*INSTRUMENT_KEY, "data_type", "period"]

FIRST_CALL_YEAR, LAST_CALL_YEAR = 1950, 2025
CALL_KEY = [*INSTRUMENT_KEY, "call_year", "call_quarter"]


def select_ticker_universe(listing: DataFrame) -> DataFrame:
    """Return the common stocks in the main market tiers, with the number of listing rows for each."""
    is_eligible = (
        F.col("symbol").isNotNull()
        & (F.col("security_type") == "stock")
        & F.col("exchange_name").isin(MAIN_TIERS)
    )
    stocks = listing.filter(is_eligible).withColumnRenamed("symbol", "ticker")
    return stocks.groupBy(INSTRUMENT_KEY).agg(F.count("*").alias("listing_rows"))


def find_unsaved_tickers(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Return the stocks that have no files of any type under ``EXCHANGE/data/TICKER``.

    A ticker may contain a slash, so each file's ancestor folders are matched at every depth from the third down.
    """
    folders = (
        files.selectExpr("split(file_path, '/') AS parts")
        .filter("size(parts) > 3")
        .selectExpr("parts", "explode(sequence(3, size(parts) - 1)) AS depth")
        .selectExpr("array_join(slice(parts, 1, depth), '/') AS folder")
        .distinct()
    )
    join_condition = F.concat_ws("/data/", *INSTRUMENT_KEY) == F.col("folder")
    return (
        select_ticker_universe(listing)
        .select(INSTRUMENT_KEY)
        .join(folders, join_condition, "left_anti")
    )


def build_request_plan(tickers: DataFrame) -> DataFrame:
    """Build all requests for the given tickers: prices, profile, and each statement for each period type."""
    return tickers.select(*INSTRUMENT_KEY, F.inline(_request_types()))


def is_planned_request_type() -> Column:
    """Check whether a row's ``data_type`` and ``period`` match one of the ``REQUEST_TYPES``."""
    return F.array_contains(_request_types(), F.struct("data_type", "period"))


def _request_types() -> Column:
    return nested_literal(
        REQUEST_TYPES, "array<struct<data_type:string,period:string>>"
    )


def filter_calls_in_range(responses: DataFrame) -> DataFrame:
    """Filter logged responses to the quarters that the download covers."""
    return responses.filter(
        f"call_year BETWEEN {FIRST_CALL_YEAR} AND {LAST_CALL_YEAR} AND call_quarter BETWEEN 1 AND 4"
    )


def build_transcript_plan(tickers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the earnings-call quarters that have no successful response yet, newest first, with attempt counts.

    The log is aggregated into one map per ticker (at most 304 quarters), so the much larger ticker-by-quarter grid
    is never shuffled.
    """
    request_history = (
        filter_calls_in_range(responses)
        .groupBy(CALL_KEY)
        .agg(
            F.expr("count(DISTINCT response_id) AS attempts"),
            F.expr("any(status_code = 200 AND error_text IS NULL) AS settled"),
        )
        .groupBy(INSTRUMENT_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list((call_year * 4 + call_quarter - 1, (attempts, settled)))) AS asked"
            )
        )
    )
    return (
        tickers.join(request_history, INSTRUMENT_KEY, "left")
        .selectExpr(
            "*",
            f"explode(sequence({LAST_CALL_YEAR * 4 + 3}, {FIRST_CALL_YEAR * 4})) AS quarter_no",
        )
        .filter("asked[quarter_no].settled IS NOT TRUE")
        .selectExpr(
            *INSTRUMENT_KEY,
            "int(quarter_no div 4) AS call_year",
            "quarter_no - call_year * 4 + 1 AS call_quarter",
            "coalesce(asked[quarter_no].attempts, 0) AS attempts",
        )
    )


def find_download_gaps(files: DataFrame) -> DataFrame:
    """Find missing or unreadable file types for tickers that have at least one file and so count as downloaded."""
    expected = [{"target_table": PRICES}, {"target_table": PROFILE}]
    expected += [
        {"target_table": table, "period_type": period}
        for table in STATEMENT_TYPES
        for period in PERIOD_TYPES
    ]
    period = F.when(F.col("target_table").isin(STATEMENT_TYPES), F.col("period_type"))
    file_type = F.struct("target_table", period.alias("period_type"))
    actual = (
        get_accepted_sheets(files)
        .groupBy(INSTRUMENT_KEY)
        .agg(
            F.collect_set(file_type).alias("seen"),
            F.collect_set(F.when(F.col("verdict") == "ok", file_type)).alias("sound"),
        )
    )
    gaps = F.array_except(
        nested_literal(
            expected, "array<struct<target_table:string,period_type:string>>"
        ),
        "sound",
    )
    return actual.withColumn("kind", F.explode(gaps)).selectExpr(
        *INSTRUMENT_KEY,
        "kind.*",
        "if(array_contains(seen, kind), 'unreadable', 'missing') AS reason",
    )
