"""Incremental updates of the stored core tables. Both strategies give the same result as a full rebuild.

``merge_core`` needs only the new raw rows and suits append-only loads. ``resync_core`` rebuilds entire instruments
and suits loads that replace files: deleting a current version either restores an older one or removes the key.
Both rewrite only the changed partitions in a single commit, and preserve instrument and period surrogate keys.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.market import INSTRUMENT_KEY
from quarterlight.operators.joins import union_all
from quarterlight.operators.versions import filter_new_or_updated
from quarterlight.plans.core.build import (
    DIMENSIONS,
    derived_tables,
    group_in_dependency_order,
    with_parent_id,
)
from quarterlight.plans.core.tables import (
    CORE_TABLES,
    get_natural_key,
    newest_first,
    get_version_columns,
)
from quarterlight.plans.progress import RunId, build_run_metadata
from quarterlight.session import map_concurrently
from quarterlight.sources.schemas import RAW_ID_COLUMNS
from quarterlight.sources.store import Store, Upsert
from quarterlight.sources.tables import KeyFilteredTables, TableProvider
from quarterlight.sources.workspace import materialize_checkpoint

DEFAULT_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def split_by_load_time(
    raw: TableProvider, cutoff: datetime
) -> tuple[TableProvider, TableProvider]:
    """Split raw rows into those loaded before the cutoff and the rest, which includes rows from unknown files."""
    old_files = (
        raw["source_file"]
        .filter(F.col("loaded_at") < F.lit(cutoff))
        .select("source_file_id")
    )
    return KeyFilteredTables(raw, old_files), KeyFilteredTables(
        raw, old_files, inverted=True
    )


def find_changed_instruments(
    before: TableProvider,
    after: TableProvider,
    raw_tables: Sequence[str] = tuple(RAW_ID_COLUMNS),
) -> DataFrame:
    """Find instruments with raw rows added or removed between two store snapshots by comparing source files."""
    old_files = before["source_file"].selectExpr("source_file_id", "false AS is_new")
    new_files = after["source_file"].selectExpr("source_file_id", "true AS is_new")
    grouped_files = union_all([old_files, new_files]).groupBy("source_file_id")
    changed_files = materialize_checkpoint(
        grouped_files.agg(
            F.expr("count(*) AS n"), F.expr("any(is_new) AS is_new")
        ).filter("n = 1")
    )
    removed_row_keys = _get_instruments_for_files(
        changed_files.filter("NOT is_new"), before, raw_tables
    )
    added_row_keys = _get_instruments_for_files(
        changed_files.filter("is_new"), after, raw_tables
    )
    return materialize_checkpoint(
        union_all([removed_row_keys, added_row_keys]).distinct()
    )


def merge_core(
    new_raw: TableProvider, store: Store, tables: Sequence[str] = CORE_TABLES
) -> None:
    """Upsert newly loaded raw rows into the stored core tables. The merge is idempotent."""
    incoming = _derive_core_rows(new_raw, store, tables)

    def get_rows_to_upsert(table: str) -> DataFrame:
        key_columns = get_natural_key(table)
        existing = KeyFilteredTables(store, incoming[table].select(key_columns))[
            table
        ].select(*key_columns, *get_version_columns(table))
        return filter_new_or_updated(
            incoming[table], existing, key_columns, newest_first(table)
        )

    store.commit(
        *_build_upserts(store, _map_tables(store, tables, get_rows_to_upsert), {})
    )


def resync_core(
    raw: TableProvider,
    store: Store,
    instruments: DataFrame,
    tables: Sequence[str] = CORE_TABLES,
    run: RunId = None,
    already_read: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the given instruments from all their raw rows, and apply the inserts, updates and deletes.

    Returns their current rows in each table, without surrogate keys. To avoid rescanning the store, pass their
    stored rows for all requested tables as ``already_read``, including the key and version columns.
    """
    existing_tables = already_read or KeyFilteredTables(store, instruments)
    rebuilt_tables = _derive_core_rows(
        KeyFilteredTables(raw, instruments), store, tables
    )
    deleted_keys, changed_rows = {}, {}
    for table, rebuilt in rebuilt_tables.items():
        key_columns = get_natural_key(table)
        version = F.struct(*get_version_columns(table))
        existing = existing_tables[table].select(
            *key_columns, version.alias("_version")
        )
        deleted_keys[table] = existing.join(rebuilt, key_columns, "left_anti").select(
            key_columns
        )
        is_unchanged = version.eqNullSafe(F.col("_version"))
        changed_rows[table] = (
            rebuilt.join(existing, key_columns, "left")
            .filter(~is_unchanged)
            .drop("_version")
        )
    store.commit(
        *_build_upserts(store, changed_rows, deleted_keys),
        notes=build_run_metadata(run, *tables)
    )
    return rebuilt_tables


def _get_instruments_for_files(
    files: DataFrame, snapshot: TableProvider, raw_tables: Sequence[str]
) -> DataFrame:
    """Return the instrument key of each raw row in the given files.

    Source file IDs increase with every load, so filtering on the minimum ID lets scans skip older data.
    """
    (min_file_id,) = files.agg(F.min("source_file_id")).first()
    filtered_tables = KeyFilteredTables(snapshot, files.select("source_file_id"))
    is_recent = F.col("source_file_id") >= min_file_id
    return union_all(
        filtered_tables[table].filter(is_recent).select(INSTRUMENT_KEY)
        for table in raw_tables
    )


def _derive_core_rows(
    raw: TableProvider, store: Store, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Derive core rows from the given raw rows and checkpoint them to avoid recomputation."""
    store.require(tables)
    with derived_tables(raw, tables) as derived:
        return _map_tables(
            store, tables, lambda table: materialize_checkpoint(derived[table])
        )


def _build_upserts(
    store: Store,
    changed_rows: Mapping[str, DataFrame],
    deleted_keys: Mapping[str, DataFrame],
) -> list[Upsert]:
    """Build an upsert for each table, adding surrogate and foreign keys to its changed rows."""
    rows_with_ids: dict[str, DataFrame] = {}
    for parent, children in group_in_dependency_order(list(changed_rows)):
        parent_dfs = [
            source[parent] for source in (store, rows_with_ids) if parent in source
        ]
        exceptions = (
            DIMENSIONS[parent].exceptions(union_all(parent_dfs)) if parent_dfs else None
        )
        for table in children:
            df = changed_rows[table]
            if table in DIMENSIONS:
                df = materialize_checkpoint(
                    DIMENSIONS[table].extend(materialize_checkpoint(df), store[table])
                )
            rows_with_ids[table] = with_parent_id(table, df, exceptions)
    return [
        Upsert(table, df, key=get_natural_key(table), removed=deleted_keys.get(table))
        for table, df in rows_with_ids.items()
    ]


def _map_tables(
    store: Store, tables: Sequence[str], func: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    return dict(zip(tables, map_concurrently(store.spark, func, tables)))
