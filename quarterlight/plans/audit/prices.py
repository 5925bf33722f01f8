"""Audit the prices used for labels. The core table stores bars as received, so quality issues surface only here."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.expressions import growth_rate
from quarterlight.market import INSTRUMENT_KEY, REPORT_KEY
from quarterlight.plans.core.tables import priced_days
from quarterlight.plans.dataset.labels import get_reports_to_label, with_holding_period
from quarterlight.plans.dataset.settings import DatasetSettings

# Data quality checks for price bars. A bar may fail several; a condition that evaluates to null is not counted.
INVALID_BAR_CONDITIONS = {
    "unpriced_days": "adj_close IS NULL",
    "non_positive_days": "adj_close <= 0",
    "inverted_days": "high < low",
    "outside_range_days": "high >= low AND (least(open, close) < low OR greatest(open, close) > high)",
    "negative_volume_days": "volume < 0",
}


def summarize_suspect_bars(prices: DataFrame) -> DataFrame:
    """Summarize each instrument with suspect current bars: failures per check, and the first and last suspect date."""
    is_suspect = F.expr(
        " OR ".join(f"({condition})" for condition in INVALID_BAR_CONDITIONS.values())
    )
    suspect_date = F.when(is_suspect, F.col("trade_date"))
    return (
        prices.groupBy(INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("days"),
            F.count(suspect_date).alias("suspect_days"),
            *[
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in INVALID_BAR_CONDITIONS.items()
            ],
            F.min(suspect_date).alias("first_suspect_date"),
            F.max(suspect_date).alias("last_suspect_date"),
        )
        .filter("suspect_days > 0")
    )


def audit_label_windows(
    raw_statements: DataFrame,
    raw_prices: DataFrame,
    settings: DatasetSettings = DatasetSettings(),
) -> DataFrame:
    """Return the entry delay, actual holding period and ``is_spliced`` flag for each label that has an exit.

    Trading halts delay entry and extend the holding period. A label is spliced when its entry and exit prices come
    from different source files. An adjusted close reflects splits only up to its download date, so a spliced label
    may show a spurious return.
    """
    entry_date = F.col("bought.trade_date")
    exit_date = F.col("sold.trade_date")
    return (
        with_holding_period(
            get_reports_to_label(raw_statements, settings),
            priced_days(raw_prices, "source_file_id"),
            settings,
        )
        .filter(exit_date.isNotNull())
        .select(
            *REPORT_KEY,
            (F.datediff(entry_date, "report_date") - settings.entry_lag_days).alias(
                "entry_delay_days"
            ),
            F.datediff(exit_date, entry_date).alias("holding_days"),
            (F.col("bought.source_file_id") != F.col("sold.source_file_id")).alias(
                "is_spliced"
            ),
            growth_rate(F.col("sold.adj_close"), F.col("bought.adj_close")).alias(
                "target_return"
            ),
        )
    )
