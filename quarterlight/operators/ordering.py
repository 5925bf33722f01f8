"""Exact row numbers within groups of any size.

A window sends each group to one task, which fails when a group is a quarter of the market or a whole table.
Instead, rows are sorted globally and split into blocks of consecutive rows. A row's number is its position in its
block plus its group's row count in the preceding blocks; those counts take only one row per block and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.operators.joins import broadcast_if_small
from quarterlight.sources.workspace import materialize_checkpoint

ROWS_PER_BLOCK = 250_000


def with_row_numbers(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    row_number_col: str = "position",
    size: str = "group_rows",
) -> DataFrame:
    """Add the 1-based row number within each group as ``row_number_col`` and the group's row count as ``size``.

    Group keys must not be null; an empty ``group`` means the whole table. Ties are numbered in arbitrary order.
    """
    # The generated ids are consecutive within a partition but non-deterministic, so checkpoint them before
    # two branches of the plan read them.
    indexed = materialize_checkpoint(
        rows.orderBy(*group, *order_by).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )
    blocks = indexed.withColumn("_block", F.expr(f"_serial div {ROWS_PER_BLOCK}"))
    group_window = Window.partitionBy(*group or [F.lit(0)])
    last_row_number = F.sum("_rows").over(group_window.orderBy("_block"))
    offsets = (
        blocks.groupBy(*group, "_block")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last_serial"))
        .select(
            *group,
            "_block",
            (last_row_number - F.col("_last_serial")).alias("_offset"),
            F.sum("_rows").over(group_window).alias(size),
        )
    )
    joined = blocks.join(
        broadcast_if_small(materialize_checkpoint(offsets)), [*group, "_block"]
    )
    return joined.select(
        *rows.columns, (F.col("_serial") + F.col("_offset")).alias(row_number_col), size
    )
