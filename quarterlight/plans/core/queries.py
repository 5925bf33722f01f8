"""Core-layer jobs over a folder of raw tables. Jobs that persist output write to a new store in the shared folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quarterlight.market import (
    PRICES,
    PROFILE,
    STATEMENT_KEY,
    STATEMENT_TYPES,
    TRADING_DAY_KEY,
)
from quarterlight.operators.joins import semi_join
from quarterlight.plans.core import companies, increments, reports
from quarterlight.plans.core.build import DIMENSIONS, build_core
from quarterlight.plans.core.increments import DEFAULT_CUTOFF, merge_core
from quarterlight.plans.core.measures import MeasureMap
from quarterlight.plans.core.tables import (
    INSTRUMENTS,
    PERIODS,
    build_instruments,
    build_measure_facts,
    get_version_columns,
)
from quarterlight.plans.load.importer import RAW_STORE_TABLES, import_sheets
from quarterlight.session import with_setting
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.store import Store
from quarterlight.sources.workspace import materialize_checkpoint


def build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all 15 core tables, and return summary statistics for each."""
    store = Store.fresh(spark, "core")
    build_core(TableFolder(spark, data_dir), store)
    return reports.summarize_core(store)


def core_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Build and write one core table, and return it without its version columns and surrogate foreign keys."""
    store = Store.fresh(spark, "core")
    build_core(TableFolder(spark, data_dir), store, [table])
    df = store[table]
    excluded_columns = [
        *get_version_columns(table),
        *[surrogate.name for surrogate in DIMENSIONS.values()],
    ]
    primary_key = [DIMENSIONS[table].name] if table in DIMENSIONS else []
    return df.selectExpr(
        *primary_key,
        f"* EXCEPT ({', '.join(name for name in excluded_columns if name in df.columns)})",
    )


def instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every instrument in the raw tables, with the name and identifiers from its latest profile."""
    return core_table(spark, data_dir, INSTRUMENTS)


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each instrument, with numeric, date and boolean fields parsed from strings."""
    return core_table(spark, data_dir, PROFILE)


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reporting period per instrument, date and period type, across all statement types."""
    return core_table(spark, data_dir, PERIODS)


def price_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of the price bar for each instrument and trading day."""
    return core_table(spark, data_dir, PRICES)


def income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current income statements: revenue, costs, profit and earnings per share."""
    return core_table(spark, data_dir, "income_statement")


def balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current balance sheets: assets, liabilities and equity, some read from fallback keys."""
    return core_table(spark, data_dir, "balance_sheet")


def cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current cash flow statements: operating, investing, financing and free cash flow."""
    return core_table(spark, data_dir, "cash_flow")


def enterprise_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current market capitalisation, debt and enterprise value."""
    return core_table(spark, data_dir, "enterprise_value")


def multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current valuation multiples with their highs, lows and averages."""
    return core_table(spark, data_dir, "multiples")


def per_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current per-share metrics and share counts."""
    return core_table(spark, data_dir, "per_share")


def ratios_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current credit ratios: leverage and interest coverage."""
    return core_table(spark, data_dir, "ratios_credit")


def ratios_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current liquidity and solvency ratios."""
    return core_table(spark, data_dir, "ratios_liquidity")


def ratios_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current margins and returns on capital."""
    return core_table(spark, data_dir, "ratios_profitability")


def ratios_working_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current working capital ratios: turnover and days outstanding."""
    return core_table(spark, data_dir, "ratios_working_capital")


def ratios_yield_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current cash flow and shareholder yields."""
    return core_table(spark, data_dir, "ratios_yield_analysis")


def measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current measures of all statement types to a long-format fact table, partitioned by statement type."""
    raw = TableFolder(spark, data_dir)
    measure_map = MeasureMap.from_table(raw["measure_map"])
    facts = build_measure_facts(raw["raw_statement"], measure_map)
    # One concurrent writer per type lets each task skip sorting its fact rows, of which each statement has dozens.
    with with_setting(
        spark,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(len(measure_map.statement_types) + 1),
    ):
        return Store.fresh(spark, "core").put("measure_fact", facts, ["statement_type"])


def price_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Write the prices loaded before the cutoff, upsert the rest, and return each row with its merge action."""
    initial_load, incremental_load = increments.split_by_load_time(
        TableFolder(spark, data_dir), cutoff
    )
    store = Store.fresh(spark, "core")
    build_core(initial_load, store, [PRICES])
    before = store[PRICES]
    merge_core(incremental_load, store, [PRICES])
    after = store[PRICES].select(
        *TRADING_DAY_KEY, "raw_price_id", "close", "adj_close", "volume"
    )
    return reports.with_merge_action(after, before, TRADING_DAY_KEY, "raw_price_id")


def statement_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Write the statements and periods loaded before the cutoff, upsert the rest, and report the merge actions."""
    initial_load, incremental_load = increments.split_by_load_time(
        TableFolder(spark, data_dir), cutoff
    )
    store = Store.fresh(spark, "core")
    build_core(initial_load, store, [PERIODS, *STATEMENT_TYPES])
    before = reports.read_stored_statements(store)
    merge_core(incremental_load, store, [PERIODS, *STATEMENT_TYPES])
    return reports.with_merge_action(
        reports.read_stored_statements(store), before, STATEMENT_KEY, "raw_statement_id"
    )


def price_reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import pending sheets, resync the core prices of the affected instruments, and return the changed days."""
    folder = TableFolder(spark, data_dir)
    store = Store.fresh(spark, "core")
    store.adopt(folder, RAW_STORE_TABLES)
    build_core(store, store, [PRICES])
    before = store[PRICES]
    batch = import_sheets(folder.spread("sheet_file"), store, data_dir)
    changed_instruments = increments.find_changed_instruments(
        batch.before, batch.after, ["raw_price_daily"]
    )
    old_bars = materialize_checkpoint(
        semi_join(before, changed_instruments).select(
            *TRADING_DAY_KEY, *get_version_columns(PRICES), "adj_close"
        )
    )
    rebuilt_tables = increments.resync_core(
        store, store, changed_instruments, [PRICES], already_read={PRICES: old_bars}
    )
    return reports.diff_prices(old_bars, rebuilt_tables[PRICES])


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change history of each company's name, sector, industry and CEO."""
    raw = TableFolder(spark, data_dir)
    history = companies.build_profile_history(
        raw["raw_company_profile"], raw["source_file"]
    )
    return Store.fresh(spark, "core").put("profile_history", history)


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments by issuer across share classes, renames and exchange transfers."""
    return companies.build_issuer_groups(
        build_instruments(TableFolder(spark, data_dir))
    )
