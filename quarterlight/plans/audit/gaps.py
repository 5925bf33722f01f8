"""Detect gaps in an instrument's history. Window partitions hold at most one row per day, which bounds their size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.expressions import growth_rate
from quarterlight.market import INSTRUMENT_KEY, REPORT_KEY
from quarterlight.plans.core.tables import filter_quarterly_statements
from quarterlight.plans.dataset.features import GROWTH_LAGS

# Expected (min, max) days between a report and the base report of each growth metric.
EXPECTED_GAP_DAYS = {"qoq": (80, 100), "yoy": (350, 380)}


def find_price_gaps(priced_days: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Find consecutive priced days more than ``threshold_days`` apart. Gaps delay entry and extend holding periods."""
    window = Window.partitionBy(INSTRUMENT_KEY).orderBy("trade_date")
    return (
        priced_days.withColumn(
            "before", F.lag(F.struct("trade_date", "adj_close")).over(window)
        )
        .select(
            *INSTRUMENT_KEY,
            F.col("before.trade_date").alias("gap_start"),
            F.col("trade_date").alias("gap_end"),
            F.datediff("trade_date", "before.trade_date").alias("gap_days"),
            growth_rate(F.col("adj_close"), F.col("before.adj_close")).alias(
                "gap_return"
            ),
        )
        .filter(F.col("gap_days") > threshold_days)
    )


def find_quarter_gaps(raw_statements: DataFrame) -> DataFrame:
    """Find reports whose growth metrics use the wrong base quarter because of missing or extra earlier reports."""
    reports = (
        filter_quarterly_statements(raw_statements)
        .filter("statement_type = 'income_statement'")
        .select(REPORT_KEY)
    )
    window = Window.partitionBy(INSTRUMENT_KEY).orderBy("report_date")
    base_dates = {
        f"{name}_base_date": F.lag("report_date", lag).over(window)
        for name, lag in GROWTH_LAGS.items()
    }
    misaligned_flags = {
        f"{name}_misaligned": F.coalesce(
            ~F.datediff("report_date", f"{name}_base_date").between(*bounds),
            F.lit(False),
        )
        for name, bounds in EXPECTED_GAP_DAYS.items()
    }
    return (
        reports.distinct()
        .withColumns(base_dates)
        .withColumns(misaligned_flags)
        .filter(" OR ".join(misaligned_flags))
    )
