"""Revenue growth, valuation and quality features for each reporting period.

The ``with_`` functions add columns to the output of ``CoreTables.measures_by_period``, so the dataset can compute
all three feature groups from one row per period without a join.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.expressions import growth_rate
from quarterlight.market import INSTRUMENT_KEY, PERIOD_KEY, REPORT_KEY, TRADING_DAY_KEY
from quarterlight.operators.as_of import as_of_join_backward
from quarterlight.plans.core.views import CoreTables
from quarterlight.plans.dataset.settings import DatasetSettings


class ValuationMultiple(NamedTuple):
    """A valuation multiple, the names of its derived columns, and the maximum value considered reasonable."""

    measure: str
    yield_name: str
    flag_name: str
    limit: float


MULTIPLES = [
    ValuationMultiple("pe_ratio", "earnings_yield", "pe_reasonable_flag", 25),
    ValuationMultiple(
        "price_to_sales", "sales_yield", "price_to_sales_reasonable_flag", 8
    ),
    ValuationMultiple(
        "price_to_book", "book_yield", "price_to_book_reasonable_flag", 8
    ),
    ValuationMultiple(
        "ev_to_ttm_sales", "ev_sales_yield", "ev_to_sales_reasonable_flag", 8
    ),
    ValuationMultiple(
        "price_to_free_cash_flow",
        "free_cash_flow_yield",
        "price_to_fcf_reasonable_flag",
        30,
    ),
]

# Lag offset for each growth metric, in number of reports.
GROWTH_LAGS = {"qoq": 1, "yoy": 4}

# Input measures for each feature group, keyed by statement type.
GROWTH_MEASURES = {"income_statement": ["revenue"]}
VALUATION_MEASURES = {"multiples": [multiple.measure for multiple in MULTIPLES]}
QUALITY_MEASURES = {
    "ratios_profitability": [
        "return_on_assets",
        "return_on_common_equity",
        "return_on_invested_capital",
    ],
    "ratios_liquidity": ["current_ratio", "cash_ratio", "quick_ratio"],
    "ratios_credit": ["net_debt_to_shareholder_equity", "total_debt_to_ebitda"],
    "enterprise_value": ["market_cap"],
}
FEATURE_MEASURES = GROWTH_MEASURES | VALUATION_MEASURES | QUALITY_MEASURES

# Output columns for each feature group, in dataset schema order.
GROWTH_COLUMNS = [
    "revenue_growth_qoq",
    "revenue_growth_yoy",
    "revenue_growing_qoq_flag",
    "revenue_growing_yoy_flag",
]
VALUATION_COLUMNS = [
    *[multiple.measure for multiple in MULTIPLES],
    *[
        "earnings_yield",
        "sales_yield",
        "book_yield",
        "free_cash_flow_yield",
        "ev_sales_yield",
    ],
    *[multiple.flag_name for multiple in MULTIPLES],
    "not_overvalued_score",
]
QUALITY_COLUMNS = [
    *[name for names in QUALITY_MEASURES.values() for name in names],
    "market_cap_log",
]


def with_revenue_growth(periods: DataFrame) -> DataFrame:
    """Add revenue growth rates and flags relative to one and four income statements earlier, per period type.

    Lags count statements rather than calendar periods. A flag is null if the prior revenue is missing, and 0 if only
    the current revenue is missing.
    """
    # Periods without an income statement go in a separate window partition, where revenue is always null.
    history_window = Window.partitionBy(
        *INSTRUMENT_KEY, "period_type", "has_income_statement"
    ).orderBy("report_date")
    revenue, feature_columns = F.col("revenue"), {}
    for name, offset in GROWTH_LAGS.items():
        prior_revenue = F.lag(revenue, offset).over(history_window)
        feature_columns[f"revenue_growth_{name}"] = growth_rate(revenue, prior_revenue)
        feature_columns[f"revenue_growing_{name}_flag"] = F.when(
            revenue > prior_revenue, 1
        ).when(prior_revenue.isNotNull(), 0)
    return periods.withColumns(feature_columns)


def with_valuation(periods: DataFrame) -> DataFrame:
    """Add a yield and a flag for each multiple, plus a score equal to the fraction of flags set.

    A missing multiple gets a flag of 0. The flags and score are null only if the period has no multiples statement.
    """
    feature_columns = {}
    for multiple in MULTIPLES:
        value = F.col(multiple.measure)
        feature_columns[multiple.yield_name] = F.when(value > 0, 1 / value)
        feature_columns[multiple.flag_name] = F.when(
            value.between(0, multiple.limit), 1
        ).when(F.col("has_multiples"), 0)
    flag_count = sum(F.col(multiple.flag_name) for multiple in MULTIPLES)
    return periods.withColumns(feature_columns).withColumn(
        "not_overvalued_score", flag_count / len(MULTIPLES)
    )


def with_quality(periods: DataFrame) -> DataFrame:
    """Add log market cap.

    All quality columns, including market cap, are set to null for periods without a profitability statement.
    """
    market_cap = F.col("market_cap")
    with_log_market_cap = periods.withColumn(
        "market_cap_log", F.when(market_cap > 0, F.ln(market_cap))
    )
    has_profitability = F.col("has_ratios_profitability")
    return with_log_market_cap.withColumns(
        {name: F.when(has_profitability, F.col(name)) for name in QUALITY_COLUMNS}
    )


def build_growth_features(core: CoreTables) -> DataFrame:
    """Return revenue and its growth features for each income statement."""
    return with_revenue_growth(core.measures_by_period(GROWTH_MEASURES)).select(
        *PERIOD_KEY, "revenue", *GROWTH_COLUMNS
    )


def build_valuation_features(core: CoreTables) -> DataFrame:
    """Return valuation features for each period with a multiples statement."""
    return with_valuation(core.measures_by_period(VALUATION_MEASURES)).select(
        *PERIOD_KEY, *VALUATION_COLUMNS
    )


def build_quality_features(core: CoreTables) -> DataFrame:
    """Return profitability, liquidity, leverage and size features for each period with a profitability statement."""
    periods = core.measures_by_period(QUALITY_MEASURES).filter(
        "has_ratios_profitability"
    )
    return with_quality(periods).select(*PERIOD_KEY, *QUALITY_COLUMNS)


def build_daily_valuation(
    core: CoreTables, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Join each daily price to the latest valuation published as of its trade date."""
    valuation_columns = ["pe_ratio", "earnings_yield", "not_overvalued_score"]
    reports = (
        build_valuation_features(core)
        .filter(F.col("period_type") == settings.period_type)
        .select(*REPORT_KEY, *valuation_columns)
    )
    publication_date = F.date_add("report_date", settings.entry_lag_days)
    joined = as_of_join_backward(
        core.priced_days(),
        F.col("trade_date"),
        reports,
        publication_date,
        INSTRUMENT_KEY,
        "report",
    )
    return joined.select(
        *TRADING_DAY_KEY,
        "adj_close",
        "report.report_date",
        F.datediff("trade_date", "report.report_date").alias("report_age_days"),
        *[f"report.{name}" for name in valuation_columns],
    )
