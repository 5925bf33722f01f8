"""Forward return labels, measured over a fixed number of priced days from the first price once a report is public."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.expressions import growth_rate
from quarterlight.market import INSTRUMENT_KEY, REPORT_KEY
from quarterlight.operators.as_of import as_of_join_forward
from quarterlight.plans.core.tables import filter_dated_statements
from quarterlight.plans.dataset.settings import DatasetSettings

LABEL_COLUMNS = [
    "entry_trade_date",
    "entry_adj_close",
    "target_trade_date",
    "target_adj_close",
    "target_return",
    "entry_quarter",
]


def get_report_versions(
    raw_statements: DataFrame, settings: DatasetSettings
) -> DataFrame:
    """Return the report key of each statement, of any type, matching the configured period type and history range."""
    in_scope = (F.col("period_type") == settings.period_type) & (
        F.col("report_date") >= settings.history_start
    )
    return filter_dated_statements(raw_statements).filter(in_scope).select(REPORT_KEY)


def get_reports_to_label(
    raw_statements: DataFrame, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Return the deduplicated report keys from ``get_report_versions``."""
    return get_report_versions(raw_statements, settings).distinct()


def with_holding_period(
    reports: DataFrame, priced_days: DataFrame, settings: DatasetSettings
) -> DataFrame:
    """Add each report's entry and exit price rows as ``bought`` and ``sold`` structs, or null if unavailable."""
    publication_date = F.date_add("report_date", settings.entry_lag_days)
    offsets = {"bought": 0, "sold": settings.horizon}
    return as_of_join_forward(
        reports,
        publication_date,
        priced_days,
        F.col("trade_date"),
        INSTRUMENT_KEY,
        offsets,
    )


def with_forward_return(
    reports: DataFrame,
    priced_days: DataFrame,
    settings: DatasetSettings = DatasetSettings(),
) -> DataFrame:
    """Add ``LABEL_COLUMNS`` to each report. A column is null if a price it depends on is unavailable."""
    label_columns = {
        "entry_trade_date": F.col("bought.trade_date"),
        "entry_adj_close": F.col("bought.adj_close"),
        "target_trade_date": F.col("sold.trade_date"),
        "target_adj_close": F.col("sold.adj_close"),
        "target_return": growth_rate(
            F.col("sold.adj_close"), F.col("bought.adj_close")
        ),
        "entry_quarter": F.trunc("bought.trade_date", "quarter"),
    }
    return (
        with_holding_period(reports, priced_days, settings)
        .withColumns(label_columns)
        .drop("bought", "sold")
    )


def sweep_horizons(
    reports: DataFrame,
    priced_days: DataFrame,
    lags: Sequence[int],
    horizons: Sequence[int],
) -> DataFrame:
    """Compute the non-null forward returns for each report, entry lag and horizon, sorting the prices only once."""
    reports_by_lag = reports.withColumn("entry_lag_days", F.explode(F.lit(list(lags))))
    offsets = {"bought": 0, **{f"sold_{horizon}": horizon for horizon in horizons}}
    publication_date = F.date_add("report_date", "entry_lag_days")
    stack_args = ", ".join(f"{horizon}, sold_{horizon}" for horizon in horizons)
    return (
        as_of_join_forward(
            reports_by_lag,
            publication_date,
            priced_days,
            F.col("trade_date"),
            INSTRUMENT_KEY,
            offsets,
        )
        .selectExpr(
            *REPORT_KEY,
            "entry_lag_days",
            "bought",
            f"stack({len(horizons)}, {stack_args}) AS (horizon, sold)",
        )
        .select(
            *REPORT_KEY,
            "entry_lag_days",
            "horizon",
            F.col("bought.trade_date").alias("entry_trade_date"),
            F.col("sold.trade_date").alias("target_trade_date"),
            growth_rate(F.col("sold.adj_close"), F.col("bought.adj_close")).alias(
                "target_return"
            ),
        )
        .filter("target_return IS NOT NULL")
    )


def build_rollover_chain(labels: DataFrame) -> DataFrame:
    """Return each instrument's successive non-overlapping holding periods with their compounded growth.

    Entry dates are non-decreasing in report date order, so a single pass over an instrument's reports builds its
    chain. The collected array is bounded by one report per calendar day.
    """
    holdings = F.col("holdings")

    def append_if_non_overlapping(acc: Column, holding: Column) -> Column:
        is_non_overlapping = (
            holding["entry_trade_date"] >= F.element_at(acc, -1)["target_trade_date"]
        )
        return F.when(is_non_overlapping, F.concat(acc, F.array(holding))).otherwise(
            acc
        )

    # Seed the accumulator with the first holding. Its entry precedes its own exit, so it isn't appended again.
    chain = F.aggregate(holdings, F.slice(holdings, 1, 1), append_if_non_overlapping)
    holding = F.struct(
        "report_date", "entry_trade_date", "target_trade_date", "target_return"
    )
    cumulative_window = Window.partitionBy(INSTRUMENT_KEY).orderBy("link_no")
    return (
        labels.filter("target_return IS NOT NULL")
        .groupBy(INSTRUMENT_KEY)
        .agg(F.sort_array(F.collect_list(holding)).alias("holdings"))
        .select(*INSTRUMENT_KEY, F.posexplode(chain).alias("place", "link"))
        .selectExpr(*INSTRUMENT_KEY, "place + 1 AS link_no", "link.*")
        .withColumn(
            "growth_factor",
            F.product(1 + F.col("target_return")).over(cumulative_window),
        )
    )
