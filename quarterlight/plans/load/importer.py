"""Import job: load the sheets in a drop folder into the raw tables as one audited batch.

1. Number the file paths in order and match them against previous loads. Skipped files are not processed further.
2. Read the remaining sheets once, validate them, and stage them in the shared folder.
3. Write them in path order, in commits of bounded size. A file's rows, its ``source_file`` entry and the deletion
   of its previous loads are committed atomically, so an interruption cannot leave a file partially loaded.
"""

import math
from dataclasses import dataclass
from datetime import datetime, timezone
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.market import INSTRUMENT_KEY
from quarterlight.operators.joins import union_all
from quarterlight.operators.ordering import with_row_numbers
from quarterlight.plans.load.raw_rows import RAW_PARTITIONS, RAW_ROWS, raw_table
from quarterlight.plans.load.sheets import (
    LARGE_SHEET_BYTES,
    ROUTE_COLUMNS,
    select_files_by_path,
    inspect_sheets,
    path_order,
    route_files,
    sheet_rows,
)
from quarterlight.session import run_concurrently
from quarterlight.sources.partitions import BY_SOURCE_FILE
from quarterlight.sources.schemas import RAW_ID_COLUMNS, SCHEMAS
from quarterlight.sources.store import Append, Change, Delete, Store, Upsert
from quarterlight.sources.tables import KeyFilteredTables, TableProvider
from quarterlight.sources.workbooks import decode_workbooks, read_workbooks
from quarterlight.sources.workspace import materialize_checkpoint, staged

RAW_STORE_TABLES = ["import_batch", "source_file", *RAW_ID_COLUMNS]
REJECTED_FILES = "rejected_file"

WAS_STORED = "outcome IN ('loaded', 'replaced')"

_WORKBOOK_BYTES_PER_TASK = 32 << 20
_LAST_IDS_NOTE = "import.last_ids"
_LISTING_COLUMNS = ["file_path", "file_index", "target_table", "known"]


class ReloadMode(Enum):
    """How to handle a path that has already been loaded."""

    REPLACE = "replace"
    SKIP = "skip"
    APPEND = "append"


@dataclass(frozen=True)
class ImportOptions:
    """Configuration for an import batch.

    ``stop_at_bad_sheet`` fails the batch at the first invalid sheet instead of rejecting it and continuing.
    ``file_limit`` restricts the import to the first N files in path order. An interruption loses at most one commit,
    which is capped at ``files_per_commit`` files or roughly ``bytes_per_commit`` bytes of input.
    """

    batch_name: str | None = None
    reload: ReloadMode = ReloadMode.REPLACE
    stop_at_bad_sheet: bool = False
    file_limit: int | None = None
    files_per_commit: int = 250_000
    bytes_per_commit: int = 32 << 30


@dataclass(frozen=True)
class ImportResult:
    """Result of an import. ``status`` is None if no file was accepted, in which case no batch was created.

    ``files`` has one row per accepted file with its ``file_index``, ``row_count`` and ``outcome``: loaded,
    replaced, skipped, rejected, failed or not_reached. ``before`` and ``after`` are snapshots of the raw and audit
    tables before and after the batch.
    """

    status: str | None
    notes: str | None
    files: DataFrame
    before: TableProvider
    after: TableProvider


@dataclass(frozen=True)
class _Batch:
    """Context for one import run. All file and row IDs it assigns are greater than ``ids_above``."""

    store: Store
    options: ImportOptions
    source_root: str
    batch_id: int
    ids_above: int
    started_at: datetime

    def audit_row(self, status: str, notes: str | None = None) -> Change:
        batch_name = self.options.batch_name or self.started_at.strftime(
            "raw_import_%Y%m%d_%H%M%S"
        )
        audit_df = self.store.spark.range(1, numPartitions=1).select(
            F.lit(self.batch_id).cast("bigint").alias("import_batch_id"),
            F.lit(batch_name).alias("batch_name"),
            F.lit(self.source_root).alias("source_root_path"),
            F.lit(status).alias("status"),
            F.lit(self.started_at).alias("started_at"),
            F.when(F.lit(status != "started"), F.current_timestamp()).alias(
                "finished_at"
            ),
            F.lit(notes).cast("string").alias("notes"),
        )
        return Upsert("import_batch", audit_df, key=["import_batch_id"])

    def claiming_ids(self, id_count: int) -> dict:
        """Return the commit note that records the ID high-water marks, so later batches don't reuse IDs."""
        return {
            _LAST_IDS_NOTE: {"batch": self.batch_id, "row": self.ids_above + id_count}
        }


def create_raw_tables(store: Store) -> None:
    """Create any missing raw and audit tables as empty tables."""
    store.declare({name: SCHEMAS[name] for name in RAW_STORE_TABLES})


def import_folder(
    folder: str, store: Store, options: ImportOptions = ImportOptions()
) -> ImportResult:
    """Import the XLSX workbooks under a folder."""
    return import_sheets(read_workbooks(store.spark, folder), store, folder, options)


def import_sheets(
    files_df: DataFrame,
    store: Store,
    source_root: str,
    options: ImportOptions = ImportOptions(),
) -> ImportResult:
    """Import sheets or workbooks, whose paths must be unique. On error, mark the batch as failed and re-raise."""
    store.require(RAW_STORE_TABLES)
    before = store.as_of(store.version)
    listing_df, last_ids = run_concurrently(
        store.spark,
        lambda: _list_files(files_df, before, options),
        lambda: store.note(_LAST_IDS_NOTE) or _get_max_ids(before),
    )
    skipped_df = listing_df.filter("skipped").selectExpr(
        *_LISTING_COLUMNS, "'skipped' AS outcome", "bigint(0) AS row_count"
    )
    file_count = listing_df.count()
    if not file_count:
        return ImportResult(None, None, skipped_df, before, before)

    batch = _Batch(
        store,
        options,
        str(source_root),
        last_ids["batch"] + 1,
        last_ids["row"],
        datetime.now(timezone.utc),
    )
    store.commit(batch.audit_row("started"), notes=batch.claiming_ids(0))
    try:
        with staged(
            _sheets_to_stage(files_df, listing_df, file_count, options),
            ["commit_no", "raw_table"],
        ) as sheets_df:
            outcomes_df, failure_reason = _store_sheets(sheets_df, batch, file_count)
        status = "failed" if failure_reason else "completed"
        store.commit(
            batch.audit_row(status, failure_reason),
            _build_rejected_files_change(outcomes_df, batch),
        )
    except Exception as error:
        store.commit(batch.audit_row("failed", str(error)))
        raise
    outcomes_df = outcomes_df.select(skipped_df.columns).unionByName(skipped_df)
    return ImportResult(
        status, failure_reason, outcomes_df, before, store.as_of(store.version)
    )


def _get_max_ids(tables: TableProvider) -> dict[str, int]:
    """Return the highest batch ID and file or row ID in use. Only needed once per store.

    IDs found only on orphaned rows are included, so that a new file doesn't inherit those rows.
    """
    id_dfs = [
        tables["import_batch"].selectExpr("import_batch_id AS batch"),
        tables["source_file"].selectExpr(
            "import_batch_id AS batch", "source_file_id AS row"
        ),
        *[
            tables[name].selectExpr(f"greatest({id_column}, source_file_id) AS row")
            for name, id_column in RAW_ID_COLUMNS.items()
        ],
    ]
    max_ids_df = union_all(id_dfs).selectExpr(
        "greatest(max(batch), 0) AS batch", "greatest(max(row), 0) AS row"
    )
    return max_ids_df.first().asDict()


def _list_files(
    files_df: DataFrame, tables: TableProvider, options: ImportOptions
) -> DataFrame:
    """List the accepted paths, numbered in path order, with ``known`` (previously loaded) and ``skipped`` flags."""
    paths_df = route_files(files_df).select(
        "file_path", "target_table", path_order().alias("folders")
    )
    listing_df = with_row_numbers(paths_df, [], ["folders"], "file_index")
    if options.file_limit is not None:
        listing_df = listing_df.filter(F.col("file_index") <= options.file_limit)
    loaded_paths_df = (
        KeyFilteredTables(tables, listing_df.select("file_path"))["source_file"]
        .select("file_path")
        .distinct()
    )
    listing_df = listing_df.join(
        loaded_paths_df.withColumn("known", F.lit(True)), "file_path", "left"
    ).fillna({"known": False})
    return materialize_checkpoint(
        listing_df.select(
            *_LISTING_COLUMNS,
            (F.col("known") & (options.reload is ReloadMode.SKIP)).alias("skipped"),
        )
    )


def _sheets_to_stage(
    files_df: DataFrame, listing_df: DataFrame, file_count: int, options: ImportOptions
) -> DataFrame:
    sheets_df = select_files_by_path(
        files_df,
        listing_df.filter("NOT skipped").select("file_path", "file_index", "known"),
    )
    are_workbooks = "workbook_root" in sheets_df.columns
    file_size = F.col("file_size_bytes") if are_workbooks else F.octet_length("content")
    total_bytes, mean_bytes = (
        stat or 1 for stat in sheets_df.agg(F.sum(file_size), F.avg(file_size)).first()
    )
    files_per_commit = min(
        options.files_per_commit, math.ceil(options.bytes_per_commit / mean_bytes)
    )
    sheets_df = sheets_df.withColumn(
        "commit_no", F.expr(f"(file_index - 1) div {files_per_commit}")
    )
    # Partition so that each task spans few commits; otherwise every task would write a small file per commit.
    if are_workbooks:
        num_partitions = max(
            files_df.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _WORKBOOK_BYTES_PER_TASK,
        )
        sheets_df = decode_workbooks(
            sheets_df.repartitionByRange(num_partitions, "file_index")
        )
    elif file_count > files_per_commit:
        sheets_df = sheets_df.hint("rebalance", "commit_no")
    return inspect_sheets(sheets_df).withColumn("raw_table", raw_table())


def _store_sheets(
    sheets_df: DataFrame, batch: _Batch, file_count: int
) -> tuple[DataFrame, str | None]:
    """Commit the staged sheets. Return each sheet's outcome and the batch's failure reason, if any."""
    stats = sheets_df.selectExpr(
        "sort_array(collect_set(commit_no) FILTER (WHERE verdict = 'ok')) AS commits",
        "any(known AND verdict = 'ok') AS reloads",
        "greatest(max(record_count), 1) AS longest_sheet",
        f"any(content_bytes > {LARGE_SHEET_BYTES}) AS has_long_sheet",
        "min(struct(file_index, commit_no, file_path, verdict)) FILTER (WHERE verdict != 'ok') AS first_bad",
    ).first()
    failure = stats.first_bad if batch.options.stop_at_bad_sheet else None
    sheets_df = sheets_df.withColumn(
        "outcome",
        _file_outcome(batch.options.reload, failure.file_index if failure else None),
    )
    has_replacements = stats.reloads and batch.options.reload is ReloadMode.REPLACE
    for commit_no in stats.commits:
        if failure and commit_no > failure.commit_no:
            break
        commit_df = sheets_df.filter(F.col("commit_no") == commit_no).filter(WAS_STORED)
        batch.store.commit(
            *(_build_deletes(commit_df, batch.store) if has_replacements else []),
            *_build_inserts(
                commit_df, batch, stats.longest_sheet, stats.has_long_sheet
            ),
            notes=batch.claiming_ids(file_count * stats.longest_sheet),
        )
    return materialize_checkpoint(sheets_df.drop("records")), (
        f"{failure.file_path}: {failure.verdict}" if failure else None
    )


def _file_outcome(reload_mode: ReloadMode, failed_index: int | None) -> Column:
    file_index = F.col("file_index")
    return (
        F.when(file_index > F.lit(failed_index), "not_reached")
        .when(file_index == F.lit(failed_index), "failed")
        .when(F.col("verdict") != "ok", "rejected")
        .when(F.col("known") & (reload_mode is ReloadMode.REPLACE), "replaced")
        .otherwise("loaded")
    )


def _build_deletes(sheets_df: DataFrame, tables: TableProvider) -> list[Change]:
    replaced_df = sheets_df.filter("outcome = 'replaced'").select("file_path")
    old_ids_df = materialize_checkpoint(
        KeyFilteredTables(tables, replaced_df)["source_file"].select("source_file_id")
    )
    return [
        Delete(name, old_ids_df, RAW_PARTITIONS.get(name, ()), BY_SOURCE_FILE)
        for name in ["source_file", *RAW_ID_COLUMNS]
    ]


def _build_inserts(
    sheets_df: DataFrame, batch: _Batch, max_record_count: int, has_large_sheet: bool
) -> list[Change]:
    """Build the appends to ``source_file`` and the raw tables.

    Raw IDs increase with path order and row number, so the last version loaded is the current one.
    """
    sheets_df = sheets_df.withColumn(
        "source_file_id", F.col("file_index") + batch.ids_above
    )
    source_files_df = sheets_df.selectExpr(
        "source_file_id",
        f"bigint({batch.batch_id}) AS import_batch_id",
        "file_path",
        "sheet_name",
        "file_size_bytes",
        "modified_at AS source_modified_at",
        "current_timestamp() AS loaded_at",
        *ROUTE_COLUMNS,
        "file_name",
        "header_columns",
        "file_checksum",
        "row_count",
    )
    changes = [Append("source_file", source_files_df, layout=BY_SOURCE_FILE)]
    rows_df = sheet_rows(sheets_df, split_long_sheets=has_large_sheet)
    raw_id = (
        (F.col("file_index") - 1) * max_record_count + F.col("row_no") + batch.ids_above
    )
    for table, id_column in RAW_ID_COLUMNS.items():
        table_rows_df = rows_df.filter(F.col("raw_table") == table).withColumn(
            id_column, raw_id
        )
        typed_df = RAW_ROWS[table](
            table_rows_df, [id_column, "source_file_id", "row_no"]
        )
        changes.append(Append(table, typed_df, RAW_PARTITIONS[table], BY_SOURCE_FILE))
    return changes


def _build_rejected_files_change(outcomes_df: DataFrame, batch: _Batch) -> Change:
    """Build the ``rejected_file`` upsert, which keeps each path's latest rejection until the path loads successfully."""
    rejected_df = outcomes_df.filter("outcome IN ('rejected', 'failed')").selectExpr(
        "file_path",
        f"bigint({batch.batch_id}) AS import_batch_id",
        *INSTRUMENT_KEY,
        "target_table",
        "verdict AS reason",
        "fault_position",
        "header_columns",
        "modified_at",
        "file_size_bytes",
    )
    loaded_paths_df = outcomes_df.filter(WAS_STORED).select("file_path")
    return Upsert(
        REJECTED_FILES, rejected_df, key=["file_path"], removed=loaded_paths_df
    )
