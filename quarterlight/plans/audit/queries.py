"""Audit queries over a directory of raw tables. Persisted output goes to a new store in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from quarterlight.plans.audit import gaps, prices, raw_data, statements
from quarterlight.plans.core.measures import MeasureMap
from quarterlight.plans.core.tables import build_daily_prices, priced_days
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.store import Store


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept, superseded and dropped raw rows, and write the dropped rows to the quarantine table."""
    raw = TableFolder(spark, data_dir)
    Store.fresh(spark, "audit").put("quarantine", raw_data.quarantined_rows(raw))
    return raw_data.dropped_rows(raw)


def restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measures that changed between the first and latest load of a report."""
    raw = TableFolder(spark, data_dir)
    return statements.find_restatements(
        raw["raw_statement"], MeasureMap.from_table(raw["measure_map"])
    )


def quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile annual and TTM revenue, profit and cash flow against the sum of their four quarters."""
    raw = TableFolder(spark, data_dir)
    return statements.reconcile_quarter_totals(
        raw["raw_statement"], MeasureMap.from_table(raw["measure_map"])
    )


def payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile vendor payloads against the measure map to find unmapped keys, missing keys and unparseable values."""
    raw = TableFolder(spark, data_dir)
    return raw_data.profile_payload_keys(
        raw.spread("raw_statement"), raw["measure_map"]
    )


def period_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting periods whose statements have conflicting labels, fiscal years or currencies."""
    return statements.find_period_conflicts(
        TableFolder(spark, data_dir)["raw_statement"]
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a week in price histories."""
    return gaps.find_price_gaps(
        priced_days(TableFolder(spark, data_dir)["raw_price_daily"])
    )


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current bars with missing prices or inconsistent values for each instrument."""
    return prices.summarize_suspect_bars(
        build_daily_prices(TableFolder(spark, data_dir)["raw_price_daily"])
    )


def label_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each label's entry lag, holding period, and whether its prices come from different downloads."""
    raw = TableFolder(spark, data_dir)
    return prices.audit_label_windows(raw["raw_statement"], raw["raw_price_daily"])


def quarter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose growth features are computed against the wrong quarter."""
    return gaps.find_quarter_gaps(TableFolder(spark, data_dir)["raw_statement"])


def instrument_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the availability and date coverage of the dataset's inputs for each instrument."""
    return raw_data.instrument_coverage(TableFolder(spark, data_dir))


def estimated_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct instrument and record counts for each raw table to size a core build."""
    return raw_data.estimated_cardinality(TableFolder(spark, data_dir))


def measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of each statement measure."""
    raw = TableFolder(spark, data_dir)
    return statements.estimate_measure_quantiles(
        raw["raw_statement"], MeasureMap.from_table(raw["measure_map"])
    )
