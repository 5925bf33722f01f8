"""Dataset jobs that read a folder of raw tables. Any persisted output goes to a new store in the shared folder."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.plans.core.increments import DEFAULT_CUTOFF, split_by_load_time
from quarterlight.plans.core.tables import get_distinct_instruments, priced_days
from quarterlight.plans.core.views import DerivedCore
from quarterlight.plans.dataset import build, features, labels
from quarterlight.plans.dataset.build import DATASET
from quarterlight.plans.dataset.refresh import compare_datasets, refresh_dataset
from quarterlight.plans.dataset.screens import run_daily_backtest
from quarterlight.plans.dataset.settings import DatasetSettings
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.store import Store
from quarterlight.sources.workspace import materialize_checkpoint

DEFAULT_SETTINGS = DatasetSettings()


def _load_core(spark: SparkSession, data_dir: str) -> DerivedCore:
    return DerivedCore(TableFolder(spark, data_dir))


def _load_reports_and_prices(
    spark: SparkSession, data_dir: str, settings: DatasetSettings
) -> tuple[DataFrame, DataFrame]:
    raw_tables = TableFolder(spark, data_dir)
    return labels.get_reports_to_label(
        raw_tables["raw_statement"], settings
    ), priced_days(raw_tables["raw_price_daily"])


def export(
    spark: SparkSession, data_dir: str, settings: DatasetSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the large-cap dataset of features and one-year forward returns, and export it as CSV."""
    store = Store.fresh(spark, "dataset")
    build.export_dataset(_load_core(spark, data_dir), store, settings)
    return store[DATASET]


def refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Store the dataset as of the cutoff, apply later loads incrementally, and return a row-level comparison."""
    raw_tables = TableFolder(spark, data_dir)
    initial_loads, incremental_loads = split_by_load_time(raw_tables, cutoff)
    store = Store.fresh(spark, "dataset")
    old_dataset = build.store_dataset(DerivedCore(initial_loads), store)
    refresh_dataset(
        DerivedCore(raw_tables),
        materialize_checkpoint(get_distinct_instruments(incremental_loads)),
        store,
    )
    return compare_datasets(old_dataset, store[DATASET])


def scope(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10_000,
    settings: DatasetSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Select the first ``limit`` instruments by ticker that have recent reports, to cap the size of a dataset run."""
    reports = labels.get_reports_to_label(
        TableFolder(spark, data_dir)["raw_statement"], settings
    )
    return build.select_first_instruments(
        reports.filter(F.col("exchange_code").isin(*settings.exchanges)), limit
    )


def eligibility_funnel(
    spark: SparkSession, data_dir: str, settings: DatasetSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count reports by exchange, year and eligibility outcome to show survivorship and size bias."""
    return build.build_eligibility_funnel(_load_core(spark, data_dir), settings)


def screen_backtest(
    spark: SparkSession, data_dir: str, settings: DatasetSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily return, cumulative growth and drawdown for each flag's portfolio and the all-stock benchmark."""
    core = _load_core(spark, data_dir)
    return run_daily_backtest(build.build_dataset(core, settings), core.priced_days())


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue growth rates and flags relative to one and four reports earlier."""
    return features.build_growth_features(_load_core(spark, data_dir))


def valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yields, reasonable-price flags and a combined score from five valuation multiples."""
    return features.build_valuation_features(_load_core(spark, data_dir))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profitability, liquidity, leverage and size features for each reporting period."""
    return features.build_quality_features(_load_core(spark, data_dir))


def daily_valuation(
    spark: SparkSession, data_dir: str, settings: DatasetSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each daily price to the latest valuation published as of its trade date."""
    return features.build_daily_valuation(_load_core(spark, data_dir), settings)


def forward_returns(
    spark: SparkSession, data_dir: str, settings: DatasetSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the entry price and forward return for each report with a price on or after its publication date."""
    reports, prices = _load_reports_and_prices(spark, data_dir, settings)
    return labels.with_forward_return(reports, prices, settings).filter(
        "entry_trade_date IS NOT NULL"
    )


def horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    lags: Sequence[int] = (30, 60, 90),
    horizons: Sequence[int] = (21, 63, 126, 252),
) -> DataFrame:
    """Compute forward returns across publication lags and holding periods to measure label sensitivity."""
    return labels.sweep_horizons(
        *_load_reports_and_prices(spark, data_dir, DEFAULT_SETTINGS), lags, horizons
    )


def rollover_chain(
    spark: SparkSession, data_dir: str, settings: DatasetSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each instrument's non-overlapping holding periods with their compounded return."""
    return labels.build_rollover_chain(forward_returns(spark, data_dir, settings))
