"""Full build of the core tables and their foreign key relationships."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from quarterlight.market import INSTRUMENT_KEY, PERIOD_KEY, STATEMENT_TYPES
from quarterlight.operators.identity import SurrogateKey
from quarterlight.plans.core.tables import (
    CORE_TABLES,
    INSTRUMENTS,
    PERIODS,
    get_current_statements,
    get_table_layout,
    build_statement_table,
)
from quarterlight.plans.core.views import DerivedCore
from quarterlight.plans.progress import RunId, build_run_metadata, is_finished
from quarterlight.session import map_concurrently
from quarterlight.sources.store import Replace, Store
from quarterlight.sources.tables import TableProvider
from quarterlight.sources.workspace import staged

DIMENSIONS = {
    INSTRUMENTS: SurrogateKey("instrument_id", INSTRUMENT_KEY),
    PERIODS: SurrogateKey("reporting_period_id", PERIOD_KEY),
}


def build_core(
    raw: TableProvider,
    store: Store,
    tables: Sequence[str] = CORE_TABLES,
    run: RunId = None,
) -> list[str]:
    """Build core tables from the raw tables, commit each atomically, and return the names of those built.

    Tables with the same parent are built concurrently. Passing the ID of an earlier ``run`` resumes it, skipping
    the tables it completed. Without a run ID, all requested tables are rebuilt.
    """

    def build_table(table: str, exceptions: DataFrame | None) -> None:
        df = (
            DIMENSIONS[table].assign(derived[table])
            if table in DIMENSIONS
            else derived[table]
        )
        df = with_parent_id(table, df, exceptions)
        store.commit(
            Replace(table, df, layout=get_table_layout(table)),
            notes=build_run_metadata(run, table),
        )

    pending = [table for table in tables if not is_finished(store, table, run)]
    with derived_tables(raw, pending) as derived:
        for parent, children in group_in_dependency_order(pending):
            exceptions = (
                DIMENSIONS[parent].exceptions(store[parent])
                if parent in store
                else None
            )
            map_concurrently(
                store.spark, partial(build_table, exceptions=exceptions), children
            )
    return pending


@contextmanager
def derived_tables(
    raw: TableProvider, tables: Sequence[str]
) -> Iterator[Mapping[str, DataFrame]]:
    """Yield the core tables derived from the raw rows. Multiple statement tables share one scan of the payloads."""
    core = DerivedCore(raw)
    statement_types = [table for table in tables if table in STATEMENT_TYPES]
    if len(statement_types) < 2:
        yield {table: core[table] for table in tables}
        return
    measure_map = core.measure_map.only_types(statement_types)
    with staged(
        get_current_statements(raw["raw_statement"], measure_map), ["statement_type"]
    ) as statements:
        yield {
            table: (
                build_statement_table(statements, measure_map, table)
                if table in statement_types
                else core[table]
            )
            for table in tables
        }


def get_parent_table(table: str) -> str | None:
    """Return the dimension that a table references, or None if it has no parent."""
    if table == INSTRUMENTS:
        return None
    return PERIODS if table in STATEMENT_TYPES else INSTRUMENTS


def group_in_dependency_order(
    tables: Sequence[str],
) -> list[tuple[str | None, list[str]]]:
    """Group tables by parent, ordering parents before their children."""
    levels = [
        (parent, [table for table in tables if get_parent_table(table) == parent])
        for parent in [None, *DIMENSIONS]
    ]
    return [(parent, children) for parent, children in levels if children]


def with_parent_id(
    table: str, df: DataFrame, exceptions: DataFrame | None
) -> DataFrame:
    """Add the instrument or reporting period foreign key, using that dimension's surrogate key ``exceptions``."""
    parent = get_parent_table(table)
    return DIMENSIONS[parent].refer(df, exceptions) if parent else df


def with_instrument_id(df: DataFrame, store: Store) -> DataFrame:
    """Add the ``instrument_id`` foreign key referencing the store's instrument dimension."""
    surrogate_key = DIMENSIONS[INSTRUMENTS]
    return surrogate_key.refer(
        df,
        surrogate_key.exceptions(store[INSTRUMENTS]) if INSTRUMENTS in store else None,
    )
