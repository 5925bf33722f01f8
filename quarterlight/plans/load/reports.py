"""Reports on pending sheets, import results and batch history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.expressions import with_column_no_inline
from quarterlight.functions.parsing import cell_date, cell_number, has_text
from quarterlight.market import INSTRUMENT_KEY, PRICES, PROFILE
from quarterlight.operators.joins import union_all
from quarterlight.plans.load.importer import WAS_STORED, ImportResult
from quarterlight.plans.load.raw_rows import raw_row_origins, rows_per_file
from quarterlight.plans.load.sheets import (
    select_files_by_path,
    inspect_sheets,
    path_order,
    route_files,
    sheet_rows,
)
from quarterlight.sources.tables import KeyFilteredTables, TableProvider
from quarterlight.sources.workspace import materialize_checkpoint


def build_file_manifest(files_df: DataFrame) -> DataFrame:
    """Return the name, size, checksum, modification time, header and row count of each loadable file."""
    valid_df = inspect_sheets(files_df).filter("verdict = 'ok'")
    return valid_df.selectExpr(
        "file_path",
        *INSTRUMENT_KEY,
        "file_name",
        "sheet_name",
        "header_columns",
        "file_size_bytes",
        "file_checksum",
        "modified_at AS source_modified_at",
        "row_count",
    )


def count_cell_conversions(files_df: DataFrame) -> DataFrame:
    """Count the cells that parse as text, numbers and dates, per table and column."""
    cells_df = (
        sheet_rows(inspect_sheets(files_df))
        .selectExpr(
            "target_table", "header_columns", "posexplode_outer(cells) AS (place, cell)"
        )
        .selectExpr("target_table", "header_columns[place] AS column_name", "cell")
    )
    cell = F.col("cell")
    return (
        with_column_no_inline(cells_df, "number", cell_number(cell))
        .groupBy("target_table", "column_name")
        .agg(
            F.count("*").alias("cell_count"),
            F.count_if(has_text(cell)).alias("text_count"),
            F.count("number").alias("number_count"),
            F.count(cell_date(cell)).alias("date_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def dry_run_import(files_df: DataFrame, file_limit: int) -> DataFrame:
    """Return the validation result and row count of the first ``file_limit`` files in path order.

    Only the paths are sorted, and only the selected files are parsed.
    """
    paths_df = (
        route_files(files_df.select("file_path"))
        .orderBy(path_order())
        .limit(file_limit)
    )
    numbered_df = paths_df.select(
        "file_path",
        F.row_number().over(Window.orderBy(path_order())).alias("file_index"),
    )
    selected_df = select_files_by_path(files_df, materialize_checkpoint(numbered_df))
    return inspect_sheets(selected_df).select(
        "file_path", "file_index", "target_table", "verdict", "row_count"
    )


def summarize_import_by_file(result: ImportResult) -> DataFrame:
    """Return each accepted file's outcome and the number of raw rows removed, added and now stored for its path.

    Raw rows are only counted for previous loads of this batch's paths that have no ``row_count`` in ``source_file``.
    """
    loads_df = KeyFilteredTables(
        result.before, result.files.filter("known").select("file_path")
    )["source_file"]
    recorded_count = (
        F.col("row_count")
        if "row_count" in loads_df.columns
        else F.lit(None).cast("bigint")
    )
    loads_df = materialize_checkpoint(
        loads_df.select("source_file_id", "file_path", recorded_count.alias("raw_rows"))
    )
    missing_count_df = loads_df.filter("raw_rows IS NULL").drop("raw_rows")
    row_counts_df = rows_per_file(
        KeyFilteredTables(result.before, missing_count_df.select("source_file_id"))
    )
    previous_df = union_all(
        [loads_df, missing_count_df.join(row_counts_df, "source_file_id")]
    )
    return result.files.join(
        previous_df.groupBy("file_path").agg(F.sum("raw_rows").alias("rows_before")),
        "file_path",
        "left",
    ).selectExpr(
        "file_path",
        "file_index",
        "target_table",
        "outcome",
        "if(outcome = 'replaced', coalesce(rows_before, 0), 0) AS rows_removed",
        f"if({WAS_STORED}, row_count, 0) AS rows_added",
        "coalesce(rows_before, 0) - rows_removed + rows_added AS rows_stored",
    )


def summarize_import_by_table(result: ImportResult) -> DataFrame:
    """Return each raw table's row count before and after the batch, and the number of files and rows loaded."""
    return _sum_by_key(
        "target_table",
        raw_row_origins(result.before).selectExpr("target_table", "1 AS rows_before"),
        result.files.filter(WAS_STORED).selectExpr(
            "target_table",
            "1 AS files_loaded",
            "int(known) AS files_repeated",
            "row_count AS rows_added",
        ),
        raw_row_origins(result.after).selectExpr("target_table", "1 AS rows_after"),
    )


def audit_batches(tables: TableProvider) -> DataFrame:
    """Return the status, file count, reloaded file count and raw row counts of every previous batch."""
    files_df = tables["source_file"].select(
        "source_file_id", "import_batch_id", "file_path"
    )
    first_loads_df = files_df.groupBy("file_path").agg(
        F.expr("min_by(import_batch_id, source_file_id) AS import_batch_id")
    )
    totals_df = _sum_by_key(
        "import_batch_id",
        files_df.selectExpr("import_batch_id", "1 AS file_count"),
        first_loads_df.selectExpr("import_batch_id", "1 AS first_loads"),
        files_df.join(rows_per_file(tables), "source_file_id").selectExpr(
            "import_batch_id",
            f"if(target_table = '{PROFILE}', raw_rows, 0) AS profile_rows",
            f"if(target_table = '{PRICES}', raw_rows, 0) AS price_rows",
            "raw_rows AS total_rows",
        ),
    )
    return (
        tables["import_batch"]
        .join(totals_df, "import_batch_id", "left")
        .fillna(0)
        .selectExpr(
            "import_batch_id",
            "status",
            "notes",
            "file_count",
            "file_count - first_loads AS repeated_files",
            "profile_rows",
            "price_rows",
            "total_rows - profile_rows - price_rows AS statement_rows",
            "total_rows",
        )
    )


def _sum_by_key(key: str, *metric_dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each non-key column by key in one shuffle, using 0 where an input lacks a key."""
    union_df = union_all(metric_dfs)
    return (
        union_df.groupBy(key)
        .agg(*[F.sum(name).alias(name) for name in union_df.columns if name != key])
        .fillna(0)
    )
