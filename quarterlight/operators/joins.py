"""Join helpers that handle unexpectedly large inputs and skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.sources.workspace import materialize_checkpoint

# About 50 MB of natural keys.
MAX_BROADCAST_ROWS = 500_000


def with_join_hint(
    rows: DataFrame, row_count: int, max_rows: int | None = None
) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit, otherwise a sort-merge join hint.

    Spark's own estimate is based on compressed size, and a key column can compress by a factor of 100.
    """
    can_broadcast = row_count <= (MAX_BROADCAST_ROWS if max_rows is None else max_rows)
    return F.broadcast(rows) if can_broadcast else rows.hint("merge")


def broadcast_if_small(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Count the rows and apply ``with_join_hint``."""
    return with_join_hint(rows, rows.count(), max_rows)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys``. Small key sets are broadcast to avoid shuffling a large table."""
    return rows.join(broadcast_if_small(keys), keys.columns, "left_semi")


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never requires a group to fit in one task.

    The checkpoint leaves a plain shuffle on both sides of the join, which adaptive query execution needs to
    split a skewed key across tasks. It skips this optimization for a join fed directly by an aggregate.
    """
    return rows.join(
        materialize_checkpoint(rows.groupBy(*key).agg(*agg_exprs)), list(key)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
