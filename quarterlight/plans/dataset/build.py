"""Build the dataset from the core tables, export it, and report why periods are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.errors import EmptyCoreError
from quarterlight.market import INSTRUMENT_KEY, PERIOD_KEY, PRICES, PROFILE, REPORT_KEY
from quarterlight.operators.joins import semi_join
from quarterlight.operators.versions import latest_values_by_key
from quarterlight.plans.core.tables import INSTRUMENTS, PERIODS
from quarterlight.plans.core.views import CoreTables
from quarterlight.plans.dataset import features
from quarterlight.plans.dataset.labels import LABEL_COLUMNS, with_forward_return
from quarterlight.plans.dataset.settings import DatasetSettings
from quarterlight.plans.progress import RunId, build_run_metadata
from quarterlight.session import map_concurrently
from quarterlight.sources.partitions import BY_INSTRUMENT
from quarterlight.sources.store import Replace, Store, csv_export
from quarterlight.sources.workspace import materialize_checkpoint

DATASET = "dataset"
DATASET_CSV = "dataset_csv"
SETTINGS_NOTE = "dataset.settings"

_COMPANY_COLUMNS = [*INSTRUMENT_KEY, "sector", "industry"]
_PERIOD_DETAIL_COLUMNS = ["period_label", "fiscal_year", "currency"]
DATASET_COLUMNS = [
    *_COMPANY_COLUMNS,
    "report_date",
    "period_type",
    *_PERIOD_DETAIL_COLUMNS,
    *features.GROWTH_COLUMNS,
    *features.VALUATION_COLUMNS,
    *features.QUALITY_COLUMNS,
    *LABEL_COLUMNS,
]

# The core tables that the dataset reads, and the subset that must be non-empty for it to be meaningful.
INPUT_TABLES = [INSTRUMENTS, PROFILE, PERIODS, PRICES, *features.FEATURE_MEASURES]
REQUIRED_TABLES = [INSTRUMENTS, PERIODS, PRICES, "income_statement", "multiples"]


def build_dataset(
    core: CoreTables,
    settings: DatasetSettings = DatasetSettings(),
    needs_return: bool = True,
) -> DataFrame:
    """Return one row of ``DATASET_COLUMNS`` per report that meets the minimum market cap and has a forward return.

    Periods are filtered by scope and market cap before the price join. Growth features still use the full history.
    If ``needs_return`` is false, an entry price is sufficient, e.g. for reports whose holding period has not ended.
    """
    return _build_labelled_dataset(core, core.priced_days(), settings, needs_return)


def build_entry_year_dataset(
    core: CoreTables, year: int, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Return the dataset rows with an entry date in ``year``, without requiring a forward return.

    Only each instrument's last price before ``year`` is needed from the earlier history: any report published by
    then gets an entry date before ``year`` and is filtered out.
    """
    prices = core.priced_days()
    is_before_year = F.year("trade_date") < year
    last_prior_prices = latest_values_by_key(
        prices.filter(is_before_year),
        INSTRUMENT_KEY,
        "trade_date",
        ["trade_date", "adj_close"],
    )
    dataset = _build_labelled_dataset(
        core,
        prices.filter(~is_before_year).unionByName(last_prior_prices),
        settings,
        needs_return=False,
    )
    return dataset.filter(F.year("entry_quarter") == year)


def _build_labelled_dataset(
    core: CoreTables, prices: DataFrame, settings: DatasetSettings, needs_return: bool
) -> DataFrame:
    exclusions = _exclusion_conditions(settings)
    periods = _select_periods(core, settings).join(
        core.measures_by_period(features.FEATURE_MEASURES), PERIOD_KEY
    )
    period_features = features.with_quality(
        features.with_valuation(features.with_revenue_growth(periods))
    )
    candidates = period_features.filter(
        ~(
            exclusions["out_of_scope"]
            | exclusions["no_market_cap"]
            | exclusions["small_cap"]
        )
    )
    return (
        with_forward_return(candidates, prices, settings)
        .filter(
            ~(
                exclusions["no_return" if needs_return else "no_entry_price"]
                | exclusions["low_price"]
            )
        )
        .join(core[PROFILE].select(_COMPANY_COLUMNS), INSTRUMENT_KEY, "left")
        .select(DATASET_COLUMNS)
    )


def store_dataset(
    core: CoreTables,
    store: Store,
    settings: DatasetSettings = DatasetSettings(),
    run: RunId = None,
) -> DataFrame:
    """Write the dataset and its settings, and return the stored table. Any previous CSV export becomes stale."""
    metadata = {
        **build_run_metadata(run, DATASET),
        **build_run_metadata(None, DATASET_CSV),
        SETTINGS_NOTE: settings.as_json(),
    }
    store.commit(
        Replace(DATASET, build_dataset(core, settings), layout=BY_INSTRUMENT),
        notes=metadata,
    )
    return store[DATASET]


def export_dataset(
    core: CoreTables,
    store: Store,
    settings: DatasetSettings = DatasetSettings(),
    run: RunId = None,
) -> int:
    """Write the dataset as a table and as a sorted CSV, overwriting previous output, and return the row count."""
    empty_flags = map_concurrently(store.spark, core.is_empty, REQUIRED_TABLES)
    if empty_tables := [
        table for table, is_empty in zip(REQUIRED_TABLES, empty_flags) if is_empty
    ]:
        raise EmptyCoreError(f"core tables without rows: {', '.join(empty_tables)}")
    store_dataset(core, store, settings, run)
    return export_csv(store, run)


def export_csv(store: Store, run: RunId = None) -> int:
    """Export the stored dataset as CSV, sorted by exchange, ticker and date, and return the row count."""
    dataset = store[DATASET]
    row_count = dataset.count()
    metadata = {
        **build_run_metadata(run, DATASET_CSV),
        f"{DATASET_CSV}.rows": row_count,
    }
    store.commit(csv_export(DATASET_CSV, dataset.orderBy(REPORT_KEY)), notes=metadata)
    return row_count


def select_first_instruments(reports: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` instruments in ``reports`` by ticker, with their report count and date range."""
    sort_columns = ["ticker", "exchange_code"]
    report_stats = reports.groupBy(INSTRUMENT_KEY).agg(
        F.count("*").alias("base_periods"),
        F.min("report_date").alias("first_report_date"),
        F.max("report_date").alias("last_report_date"),
    )
    # The unpartitioned window processes at most ``limit`` rows.
    scope_rank = F.row_number().over(Window.orderBy(sort_columns)).alias("scope_rank")
    first_instruments = report_stats.orderBy(sort_columns).limit(limit)
    return first_instruments.select(
        *INSTRUMENT_KEY,
        scope_rank,
        "base_periods",
        "first_report_date",
        "last_report_date",
    )


def build_eligibility_funnel(
    core: CoreTables, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Count periods and instruments by exchange, year and outcome: eligible, or the first matching exclusion reason."""
    market_caps = core.measures_by_period(
        {"ratios_profitability": [], "enterprise_value": ["market_cap"]}
    )
    periods = _select_periods(core, settings).join(
        market_caps.filter("has_ratios_profitability"), PERIOD_KEY, "left"
    )
    exclusion_reasons = [
        F.when(condition, reason)
        for reason, condition in _exclusion_conditions(settings).items()
    ]
    return (
        with_forward_return(
            periods.select(*REPORT_KEY, "market_cap"), core.priced_days(), settings
        )
        .groupBy(
            "exchange_code",
            F.year("report_date").alias("report_year"),
            F.coalesce(*exclusion_reasons, F.lit("eligible")).alias("outcome"),
        )
        .agg(
            F.count("*").alias("period_count"),
            F.count_distinct("ticker").alias("instrument_count"),
        )
    )


def _select_periods(core: CoreTables, settings: DatasetSettings) -> DataFrame:
    """Return periods of the configured type, limited to the first ``max_instruments`` instruments in a trial run."""
    periods = (
        core[PERIODS]
        .filter(F.col("period_type") == settings.period_type)
        .select(*PERIOD_KEY, *_PERIOD_DETAIL_COLUMNS)
    )
    if settings.max_instruments is None:
        return periods
    is_in_scope = F.col("exchange_code").isin(*settings.exchanges) & (
        F.col("report_date") >= settings.history_start
    )
    first_instruments = select_first_instruments(
        periods.filter(is_in_scope), settings.max_instruments
    )
    return semi_join(
        periods, materialize_checkpoint(first_instruments.select(INSTRUMENT_KEY))
    )


def _exclusion_conditions(settings: DatasetSettings) -> dict[str, Column]:
    """Return the conditions that exclude a period from the dataset, keyed by reason in order of precedence."""
    start_date = max(settings.history_start, settings.first_report_date)
    return {
        "out_of_scope": ~F.col("exchange_code").isin(*settings.exchanges)
        | (F.col("report_date") < start_date),
        "no_entry_price": F.isnull("entry_trade_date"),
        "no_return": F.isnull("target_return"),
        "no_market_cap": F.isnull("market_cap"),
        "small_cap": F.col("market_cap") < settings.min_market_cap,
        "low_price": F.col("entry_adj_close") < settings.min_entry_price,
    }
