"""Core table access for downstream stages, either from a store or derived on demand from the raw tables."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.market import (
    PERIOD_KEY,
    PRICES,
    PROFILE,
    STATEMENT_TYPES,
    TRADING_DAY_KEY,
)
from quarterlight.operators.joins import union_all
from quarterlight.plans.core import tables
from quarterlight.plans.core.measures import MeasureMap
from quarterlight.plans.core.tables import INSTRUMENTS, PERIODS
from quarterlight.sources.schemas import RAW_ID_COLUMNS
from quarterlight.sources.tables import KeyFilteredTables, TableProvider


class CoreTables(Protocol):
    """Interface for reading core tables by name, plus queries that are cheaper than a full table read."""

    def __getitem__(self, table: str) -> DataFrame: ...

    def of_instruments(self, instruments: DataFrame) -> "CoreTables":
        """Return the same tables filtered to the given instruments."""

    def is_empty(self, table: str) -> bool:
        """Return whether a table is missing or has no rows."""

    def measures_by_period(
        self, measures_by_type: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Return one row per period that has a requested statement type, with measures and ``has_<type>`` flags."""

    def priced_days(self) -> DataFrame:
        """Return the adjusted close for each instrument and trading day that has one."""


class StoredCore:
    """Core tables that ``build_core`` has written to a store."""

    def __init__(self, store: TableProvider):
        self.store = store

    def __getitem__(self, table: str) -> DataFrame:
        return self.store[table]

    def of_instruments(self, instruments: DataFrame) -> "StoredCore":
        """Return the stored tables filtered to the given instruments."""
        return StoredCore(KeyFilteredTables(self.store, instruments))

    def is_empty(self, table: str) -> bool:
        """Return whether a table is missing or has no rows."""
        return table not in self.store or self.store[table].isEmpty()

    def measures_by_period(
        self, measures_by_type: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Combine the requested measures into one row per period with a single shuffle."""
        statements = union_all(
            self.store[statement_type].select(
                *PERIOD_KEY, F.lit(True).alias(f"has_{statement_type}"), *measures
            )
            for statement_type, measures in measures_by_type.items()
        )
        aggregations = [
            F.max(name).alias(name)
            for name in statements.columns
            if name not in PERIOD_KEY
        ]
        return statements.groupBy(PERIOD_KEY).agg(*aggregations).fillna(False)

    def priced_days(self) -> DataFrame:
        """Return the adjusted close for each instrument and trading day that has one."""
        return (
            self.store[PRICES]
            .filter("adj_close IS NOT NULL")
            .select(*TRADING_DAY_KEY, "adj_close")
        )


class DerivedCore:
    """Core tables exposed as views over the raw tables, without surrogate keys."""

    def __init__(self, raw: TableProvider):
        self.raw = raw

    @cached_property
    def measure_map(self) -> MeasureMap:
        """The measure map, loaded lazily from the raw tables."""
        return MeasureMap.from_table(self.raw["measure_map"])

    def __getitem__(self, table: str) -> DataFrame:
        if table == INSTRUMENTS:
            return tables.build_instruments(self.raw)
        if table == PROFILE:
            return tables.build_company_profiles(self.raw["raw_company_profile"])
        if table == PRICES:
            return tables.build_daily_prices(self.raw["raw_price_daily"])
        if table == PERIODS:
            return tables.build_reporting_periods(self.raw["raw_statement"])
        if table in STATEMENT_TYPES:
            measure_map = self.measure_map.only_types([table])
            current_statements = tables.get_current_statements(
                self.raw["raw_statement"], measure_map
            )
            return tables.build_statement_table(current_statements, measure_map, table)
        raise KeyError(f"no core table is called {table}")

    def of_instruments(self, instruments: DataFrame) -> "DerivedCore":
        """Return the core tables derived from the raw rows of the given instruments."""
        return DerivedCore(KeyFilteredTables(self.raw, instruments))

    def is_empty(self, table: str) -> bool:
        """Return whether a table is empty by looking for one valid raw row, without building the table."""
        if table == INSTRUMENTS:
            return all(self.raw[name].isEmpty() for name in RAW_ID_COLUMNS)
        if table == PROFILE:
            return self.raw["raw_company_profile"].isEmpty()
        if table == PRICES:
            return tables.get_bar_versions(self.raw["raw_price_daily"]).isEmpty()
        valid_statements = tables.filter_dated_statements(self.raw["raw_statement"])
        return (
            valid_statements
            if table == PERIODS
            else valid_statements.filter(F.col("statement_type") == table)
        ).isEmpty()

    def measures_by_period(
        self, measures_by_type: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Return the requested measures per period, parsing only their keys in one scan of the raw statements."""
        return tables.measures_by_period(
            self.raw["raw_statement"], self.measure_map.only(measures_by_type)
        )

    def priced_days(self) -> DataFrame:
        """Return the non-null adjusted close per instrument and trading day, without sorting the raw bars."""
        return tables.priced_days(self.raw["raw_price_daily"])
