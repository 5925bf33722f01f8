"""Load jobs that run on a folder of input tables. Any writes go to a new store in the shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.plans.load import reports, sheets
from quarterlight.plans.load.importer import (
    RAW_STORE_TABLES,
    ImportOptions,
    ImportResult,
    ReloadMode,
    create_raw_tables,
    import_sheets,
)
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.store import Store


def _read_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).spread("sheet_file")


def _import_with_existing_loads(
    spark: SparkSession, data_dir: str, reload_mode: ReloadMode
) -> ImportResult:
    files_df = _read_drop_folder(spark, data_dir)
    store = Store.fresh(spark, "raw")
    store.adopt(TableFolder(spark, data_dir), RAW_STORE_TABLES)
    return import_sheets(files_df, store, data_dir, ImportOptions(reload=reload_mode))


def import_replacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the drop folder, replacing previous loads of the same paths and rejecting invalid sheets."""
    report_df = reports.summarize_import_by_file(
        _import_with_existing_loads(spark, data_dir, ReloadMode.REPLACE)
    )
    return report_df.select(
        "file_path", "target_table", "outcome", "rows_removed", "rows_added"
    )


def import_skipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an import: skip previously loaded paths and load the rest."""
    report_df = reports.summarize_import_by_file(
        _import_with_existing_loads(spark, data_dir, ReloadMode.SKIP)
    )
    return report_df.select(
        "file_path", "target_table", "outcome", "rows_added", "rows_stored"
    )


def import_appending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the drop folder and keep previous loads, so that a re-downloaded file becomes a newer version."""
    return reports.summarize_import_by_table(
        _import_with_existing_loads(spark, data_dir, ReloadMode.APPEND)
    )


def import_strictly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import into an empty store in path order, and fail the batch at the first invalid sheet."""
    files_df = _read_drop_folder(spark, data_dir)
    store = Store.fresh(spark, "raw")
    create_raw_tables(store)
    result = import_sheets(
        files_df, store, data_dir, ImportOptions(stop_at_bad_sheet=True)
    )
    return (
        reports.summarize_import_by_file(result)
        .selectExpr(
            "file_path",
            "file_index",
            "target_table",
            "outcome",
            "rows_stored AS row_count",
        )
        .withColumn("batch_status", F.lit(result.status).cast("string"))
    )


def routed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadable files with the exchange, ticker, period and target table parsed from each path."""
    return sheets.route_files(TableFolder(spark, data_dir)["sheet_file"]).select(
        "file_path", *sheets.ROUTE_COLUMNS
    )


def header_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised header and its validation result for every routed sheet."""
    validated_df = sheets.get_accepted_sheets(_read_drop_folder(spark, data_dir))
    return validated_df.select(
        "file_path", "header_columns", "verdict", "fault_position"
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest with the name, size, checksum, modification time, header and row count of each loadable file."""
    return Store.fresh(spark, "raw").put(
        "file_manifest", reports.build_file_manifest(_read_drop_folder(spark, data_dir))
    )


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered, non-blank rows of all loadable sheets, as cell arrays and as JSON."""
    rows_df = sheets.sheet_rows(
        sheets.inspect_sheets(_read_drop_folder(spark, data_dir))
    )
    return rows_df.select("file_path", "row_no", "target_table", "cells", "payload")


def cell_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that parse as text, numbers and dates, per table and column."""
    return reports.count_cell_conversions(_read_drop_folder(spark, data_dir))


def trial_run(spark: SparkSession, data_dir: str, file_limit: int = 100) -> DataFrame:
    """Dry-run the import on the first ``file_limit`` files in path order, without storing anything."""
    return reports.dry_run_import(
        TableFolder(spark, data_dir)["sheet_file"], file_limit
    )


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, file counts and row counts of every previous import batch."""
    return reports.audit_batches(TableFolder(spark, data_dir))
