"""Daily backtests of simple stock screens."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.expressions import growth_rate
from quarterlight.market import INSTRUMENT_KEY, TRADING_DAY_KEY
from quarterlight.operators.joins import union_all

BENCHMARK_PORTFOLIO = "all"


def run_daily_backtest(dataset: DataFrame, priced_days: DataFrame) -> DataFrame:
    """Compute each portfolio's daily holding count, mean return, cumulative growth and ratio to its running peak.

    Each flag column defines a portfolio, and the benchmark includes all rows. A position is held from the day after
    entry through the exit date, and overlapping positions in the same instrument count once.

    Entries and quotes are unioned into one timeline per instrument, which avoids a range join of reports to days.
    A quote is included if the latest exit date among the preceding entries is on or after its trade date.
    """
    portfolio_filters = {BENCHMARK_PORTFOLIO: F.lit(True)} | {
        name: F.col(name) == 1 for name in dataset.columns if name.endswith("_flag")
    }
    exit_dates = [
        F.when(is_member, F.col("target_trade_date")).alias(name)
        for name, is_member in portfolio_filters.items()
    ]
    entries = dataset.select(
        *INSTRUMENT_KEY, F.col("entry_trade_date").alias("trade_date"), *exit_dates
    )
    quotes = priced_days.filter("adj_close > 0").select(*TRADING_DAY_KEY, "adj_close")

    instrument_window = Window.partitionBy(*INSTRUMENT_KEY).orderBy(
        "trade_date", F.isnull("adj_close")
    )
    preceding_window = instrument_window.rowsBetween(Window.unboundedPreceding, -1)
    active_portfolios = [
        F.when(F.max(name).over(preceding_window) >= F.col("trade_date"), name)
        for name in portfolio_filters
    ]
    quote_return = growth_rate(
        F.col("adj_close"), F.last("adj_close", ignorenulls=True).over(preceding_window)
    )
    daily_returns = (
        union_all([quotes, entries])
        .withColumns(
            {"holders": F.array(*active_portfolios), "quote_return": quote_return}
        )
        .filter("adj_close IS NOT NULL")
        .withColumn("portfolio", F.explode(F.array_compact("holders")))
        .groupBy("portfolio", "trade_date")
        .agg(
            F.count("*").alias("holdings"), F.avg("quote_return").alias("daily_return")
        )
    )
    # These window partitions stay small: each has at most one row per trading day.
    cumulative_window = Window.partitionBy("portfolio").orderBy("trade_date")
    compounded = daily_returns.withColumn(
        "growth_factor", F.product(1 + F.col("daily_return")).over(cumulative_window)
    )
    running_peak = F.greatest(
        F.max("growth_factor").over(cumulative_window), F.lit(1.0)
    )
    return compounded.withColumn("share_of_peak", F.col("growth_factor") / running_peak)
