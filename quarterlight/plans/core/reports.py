"""Summary statistics and change reports for stored core tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.expressions import literal_table, quoted
from quarterlight.functions.parsing import CELL_DECIMAL
from quarterlight.market import (
    INSTRUMENT_KEY,
    PERIOD_KEY,
    STATEMENT_TYPES,
    TRADING_DAY_KEY,
)
from quarterlight.operators.joins import union_all
from quarterlight.plans.core.tables import CORE_TABLES, get_natural_key
from quarterlight.sources.store import Store


def summarize_core(store: Store, tables: Sequence[str] = CORE_TABLES) -> DataFrame:
    """Return each table's row count, instrument count, date range and, for statements, non-null measure count."""

    def select_summary_columns(table: str) -> DataFrame:
        df = store[table]
        date_column = next(
            (F.col(name) for name in get_natural_key(table) if name.endswith("_date")),
            F.lit(None).cast("date"),
        )
        value_count = (
            _value_count(df)
            if table in STATEMENT_TYPES
            else F.lit(0).alias("value_count")
        )
        return df.select(
            F.lit(table).alias("table_name"),
            *INSTRUMENT_KEY,
            date_column.alias("day"),
            value_count,
        )

    table_stats = (
        union_all(map(select_summary_columns, tables))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*INSTRUMENT_KEY).alias("instrument_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("value_count").alias("value_count"),
        )
    )
    table_names = literal_table(
        store.spark, [(table,) for table in tables], "table_name string"
    )
    return (
        table_names.join(table_stats, "table_name", "left")
        .fillna(0)
        .withColumn(
            "value_count",
            F.when(F.col("table_name").isin(STATEMENT_TYPES), F.col("value_count")),
        )
    )


def read_stored_statements(store: Store) -> DataFrame:
    """Return one row per stored statement across all types, with its raw id and non-null measure count."""
    tables = {
        statement_type: store[statement_type] for statement_type in STATEMENT_TYPES
    }
    return union_all(
        df.select(
            F.lit(statement_type).alias("statement_type"),
            *PERIOD_KEY,
            "raw_statement_id",
            _value_count(df),
        )
        for statement_type, df in tables.items()
    )


def with_merge_action(
    after: DataFrame, before: DataFrame, key_columns: Sequence[str], raw_id_column: str
) -> DataFrame:
    """Add an ``action`` column that marks each post-merge row as ``inserted``, ``updated`` or ``kept``."""
    previous_id = F.col("_earlier_id")
    action = (
        F.when(previous_id.isNull(), "inserted")
        .when(previous_id != F.col(raw_id_column), "updated")
        .otherwise("kept")
    )
    previous_versions = before.select(
        *key_columns, F.col(raw_id_column).alias("_earlier_id")
    )
    return (
        after.join(previous_versions, list(key_columns), "left")
        .withColumn("action", action)
        .drop("_earlier_id")
    )


def diff_prices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two core price snapshots and return the days added, removed or with a changed adjusted close."""

    def prepare_snapshot(prices: DataFrame, side: str) -> DataFrame:
        adj_close = F.col("adj_close").cast(CELL_DECIMAL).alias(f"{side}_adj_close")
        return prices.select(
            *TRADING_DAY_KEY, adj_close, F.lit(True).alias(f"in_{side}")
        )

    return (
        prepare_snapshot(before, "old")
        .join(prepare_snapshot(after, "new"), TRADING_DAY_KEY, "full")
        .selectExpr(
            *TRADING_DAY_KEY,
            """CASE WHEN in_old IS NULL THEN 'added'
                    WHEN in_new IS NULL THEN 'removed'
                    WHEN NOT (old_adj_close <=> new_adj_close) THEN 'repriced' END AS change_type""",
            "old_adj_close",
            "new_adj_close",
        )
        .filter("change_type IS NOT NULL")
    )


def _value_count(statements: DataFrame) -> Column:
    measure_columns = [
        quoted(name) for name, data_type in statements.dtypes if data_type == "double"
    ]
    return F.expr(f"size(array_compact(array({', '.join(measure_columns)})))").alias(
        "value_count"
    )
