"""The common interface that jobs use to read tables from an input folder, a store or a view of either."""

from typing import Protocol

from pyspark.sql import DataFrame

from quarterlight.operators.joins import broadcast_if_small


class TableProvider(Protocol):
    """Protocol for looking up tables by name."""

    def __contains__(self, name: str) -> bool: ...

    def __getitem__(self, name: str) -> DataFrame: ...

    def holding(self, name: str, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows that match the keys, pruning partitions where possible."""
        return self[name]


class KeyFilteredTables(TableProvider):
    """A view that filters tables to the rows matching ``keys``, or excludes those rows if ``inverted``.

    Small key sets are broadcast to avoid shuffling large tables. Tables without the key columns are not filtered.
    """

    def __init__(self, tables: TableProvider, keys: DataFrame, inverted: bool = False):
        self._tables = tables
        self._keys = keys
        self._inverted = inverted
        self._hinted_keys = broadcast_if_small(keys)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        df = (
            self._tables[name]
            if self._inverted
            else self._tables.holding(name, self._keys)
        )
        if not set(self._keys.columns) <= set(df.columns):
            return self._tables[name]
        return df.join(
            self._hinted_keys,
            self._keys.columns,
            "left_anti" if self._inverted else "left_semi",
        )
