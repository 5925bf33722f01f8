"""Small building blocks for column expressions."""

import json
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a literal of the given type, constant-folded during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame. Unlike ``createDataFrame``, this needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_array = nested_literal(
        [dict(zip(row_type.names, row)) for row in rows],
        f"array<{row_type.simpleString()}>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def growth_rate(current: Column, previous: Column) -> Column:
    """Compute ``current / previous - 1`` as a double, or null if either is null or ``previous`` is 0."""
    return F.try_divide(current.cast("double"), previous.cast("double")) - 1


def fraction_to_row_count(row_count: Column, fraction: float) -> Column:
    """Compute ``max(floor(row_count * fraction), 1)``, using decimal arithmetic to avoid floating-point error."""
    return F.greatest(
        F.floor(row_count * Decimal(str(fraction))).cast("bigint"), F.lit(1)
    )


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column while preventing Catalyst from inlining its expression into filters and lambdas."""
    return df.withColumn(name, F.explode(F.array(expr)))


def convert_columns(
    df: DataFrame, source_exprs: Mapping[str, str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Add or replace each column in ``source_exprs`` by applying ``convert`` to its SQL expression.

    The conversion is planned once, over an array, so the query plan stays small regardless of the column count.
    """
    source_array = F.expr(f"array({', '.join(source_exprs.values())})")
    passthrough_cols = [quoted(name) for name in df.columns if name not in source_exprs]
    return df.withColumn(
        "_converted", F.transform(source_array, lambda text: convert(text))
    ).selectExpr(
        *passthrough_cols,
        *[
            f"_converted[{index}] AS {quoted(name)}"
            for index, name in enumerate(source_exprs)
        ],
    )
