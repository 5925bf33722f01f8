"""Run the streaming jobs on a folder of tables. Each processes all available data into a new store, then stops."""

from pyspark.sql import DataFrame, SparkSession

from quarterlight.market import PRICES, TRADING_DAY_KEY
from quarterlight.plans.core.measures import MeasureMap
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.store import Store
from quarterlight.streaming import downloads, prices, reports, sheets


def sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sheets as they arrive, quarantine invalid ones, and count files and rows per instrument and table."""
    store = Store.fresh(spark, "stream")
    sheets.maintain_raw_tables(
        TableFolder(spark, data_dir).stream("sheet_file"), store, data_dir
    ).awaitTermination()
    return sheets.summarize_files_by_instrument(store)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the core price table from a stream of raw bars with late and duplicate trading days."""
    store = Store.fresh(spark, "stream")
    prices.maintain_latest_prices(
        TableFolder(spark, data_dir).stream("raw_price_daily"), store
    ).awaitTermination()
    return store[PRICES].select(
        *TRADING_DAY_KEY,
        "raw_price_id",
        "close",
        "adj_close",
        "volume",
        "version_count"
    )


def report_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble quarterly reports and flag those that have all six statements required by the features."""
    tables = TableFolder(spark, data_dir)
    store = Store.fresh(spark, "stream")
    measures = MeasureMap.from_table(tables["measure_map"])
    reports.maintain_reports(
        tables.stream("raw_statement"), measures, store
    ).awaitTermination()
    return store[reports.REPORTS_TABLE]


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain return labels as reports and prices arrive."""
    tables = TableFolder(spark, data_dir)
    store = Store.fresh(spark, "stream")
    inputs = tables.stream("raw_statement"), tables.stream("raw_price_daily")
    prices.maintain_forward_returns(*inputs, store).awaitTermination()
    return store[prices.LABELS_TABLE]


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a download for rate limits and failures, per hour and data type."""
    store = Store.fresh(spark, "stream")
    downloads.maintain_health(
        TableFolder(spark, data_dir).stream("api_response"), store
    ).awaitTermination()
    return store[downloads.HEALTH_TABLE]
