"""Streaming ingestion of sheets from the drop folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterlight.market import INSTRUMENT_KEY
from quarterlight.operators.joins import union_all
from quarterlight.plans.load.importer import (
    REJECTED_FILES,
    ImportOptions,
    create_raw_tables,
    import_sheets,
)
from quarterlight.plans.load.raw_rows import rows_per_file
from quarterlight.plans.load.sheets import route_files
from quarterlight.sources import files
from quarterlight.sources.store import Store
from quarterlight.sources.workbooks import read_workbooks
from quarterlight.sources.workspace import materialize_checkpoint
from quarterlight.streaming.runner import start


def maintain_raw_tables(
    sheets: DataFrame, store: Store, source_root: str, every: str | None = None
) -> StreamingQuery:
    """Import each micro-batch as an audited batch. A batch replayed after a restart replaces its own files."""
    create_raw_tables(store)

    def import_batch(batch_df: DataFrame, batch_id: int) -> None:
        import_sheets(
            batch_df, store, source_root, ImportOptions(batch_name=f"stream_{batch_id}")
        )

    # The import makes several passes over each batch. Shuffle first so that the source files are read only once.
    return start(
        sheets.repartition("file_path"), store, "sheet_import", import_batch, every
    )


def watch_drop_folder(
    folder: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Import new or modified workbooks, polling at the interval ``every``, or once if it is omitted.

    Spark's file stream source processes each path only once and would miss re-downloaded workbooks. This stream acts
    only as a timer instead: each trigger compares the folder with the store's loaded and rejected files.
    """
    create_raw_tables(store)
    files.require(store.spark, folder, "input folder")

    def import_changed_workbooks(_batch_df: DataFrame, batch_id: int) -> None:
        changed_workbooks = _filter_unseen_workbooks(
            read_workbooks(store.spark, folder), store
        )
        import_sheets(
            materialize_checkpoint(changed_workbooks),
            store,
            folder,
            ImportOptions(batch_name=f"watch_{batch_id}"),
        )

    timer_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(
        timer_stream,
        Store.fresh(store.spark, "clock"),
        "drop_folder",
        import_changed_workbooks,
        every,
    )


def _filter_unseen_workbooks(workbooks: DataFrame, store: Store) -> DataFrame:
    join_keys = ["file_path", "modified_at", "file_size_bytes"]
    processed_dfs = [
        store["source_file"]
        .withColumnRenamed("source_modified_at", "modified_at")
        .select(join_keys)
    ]
    if REJECTED_FILES in store:
        processed_dfs.append(store[REJECTED_FILES].select(join_keys))
    return workbooks.join(union_all(processed_dfs), join_keys, "left_anti")


def summarize_files_by_instrument(store: Store) -> DataFrame:
    """Return loaded and rejected file counts, row count and latest modification time per instrument and table."""
    loaded_files = store["source_file"].join(
        rows_per_file(store).drop("target_table"), "source_file_id", "left"
    )
    sheets = [
        loaded_files.selectExpr(
            "file_path", "true AS is_loaded", "raw_rows", "source_modified_at"
        )
    ]
    if REJECTED_FILES in store:
        sheets.append(
            store[REJECTED_FILES].selectExpr("file_path", "false AS is_loaded")
        )
    return (
        route_files(union_all(sheets))
        .groupBy(*INSTRUMENT_KEY, "target_table")
        .agg(
            F.expr("count_if(is_loaded) AS loaded_files"),
            F.expr("count_if(NOT is_loaded) AS rejected_files"),
            F.expr("coalesce(sum(raw_rows), 0) AS row_count"),
            F.expr("max(source_modified_at) AS last_modified_at"),
        )
    )
