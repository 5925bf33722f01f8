"""Exact ranks and running totals ordered by a value, within groups of any size and with any number of ties.

A window over a whole group would send it to one task. Instead, each group is split into buckets by value range and
the window runs within each bucket. Offsets for the other buckets come from one summary row per bucket and group.

The query plan does not depend on the number of buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.operators.joins import broadcast_if_small, with_join_hint
from quarterlight.sources.workspace import materialize_checkpoint

ROWS_PER_PIECE = 100_000

# Sampled boundaries give uneven buckets. With this many per ROWS_PER_PIECE rows, buckets rarely exceed that size.
_BOUNDARIES_PER_BUCKET = 10

# Strides for a binary search over up to a million boundaries per group.
_BINARY_SEARCH_STEPS = [1 << power for power in reversed(range(20))]


def with_ranks(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    row_id: str,
    among: Sequence[str] = (),
) -> DataFrame:
    """Add per-group counts: ``rows_below`` (lower value), ``rows_up_to`` (lower or equal) and ``group_rows`` (all).

    For each column in ``among``, the same shuffle also produces ``<column>_rows_below`` and so on, which count only
    the rows where that column is not null.

    Group keys and values must not be null, and ``row_id`` must be unique within a group. The input is read three
    times and must be deterministic, but it is shuffled only once and never persisted.

    Bucket boundaries are sampled by row hash, which affects partitioning but not the ranks. A frequent value
    becomes a boundary, and rows equal to a boundary need no ordering, so they are salted to avoid skew.
    """
    keys, keyed = (
        (list(group), rows) if group else (["_all"], rows.withColumn("_all", F.lit(0)))
    )
    sampled = keyed.filter(
        F.pmod(F.xxhash64(row_id), F.lit(ROWS_PER_PIECE)) < _BOUNDARIES_PER_BUCKET
    )
    boundaries = (
        sampled.select(*keys, value)
        .distinct()
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list(value)).alias("_cuts"))
    )
    count_cols = {"": F.lit(1)} | {f"{name}_": F.col(name) for name in among}
    buckets = _aggregate_buckets(
        _with_boundary_index(keyed, boundaries, keys, value, "left"),
        keys,
        value,
        count_cols,
    )

    bucketed = _with_boundary_index(
        keyed, buckets, keys, value, "inner", len(count_cols)
    ).withColumn("_own", F.get("_pieces", "_cut"))
    bucketed = bucketed.select(
        *rows.columns, *[f"_{prefix}group_rows" for prefix in count_cols], "_own.*"
    )
    is_on_boundary = (F.col("_ties") > 0) & (F.col(value) == F.col("_lowest"))
    bucket_window = Window.partitionBy("_piece", "_tie").orderBy(value)
    needs_ordering = F.isnull("_tie")
    peer_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranks = []
    for prefix, column in count_cols.items():
        offset = F.col(f"_{prefix}before")
        running_count = F.count(column).over(bucket_window)
        count_below = (
            running_count - F.count(column).over(peer_window)
            if prefix
            else F.rank().over(bucket_window) - 1
        )
        offset_with_ties = offset + F.col(f"_{prefix}ties")
        ranks += [
            F.when(needs_ordering, offset_with_ties + count_below)
            .otherwise(offset)
            .alias(f"{prefix}rows_below"),
            (
                offset_with_ties + F.when(needs_ordering, running_count).otherwise(0)
            ).alias(f"{prefix}rows_up_to"),
            F.col(f"_{prefix}group_rows").alias(f"{prefix}group_rows"),
        ]
    return bucketed.withColumn("_tie", F.when(is_on_boundary, F.hash(row_id))).select(
        *rows.columns, *ranks
    )


def with_running_totals(
    rows: DataFrame, group: Sequence[str], value: str, amounts: Sequence[str]
) -> DataFrame:
    """Add each amount's running total by ``value``, ``<amount>_up_to``, and its group total, ``<amount>_total``.

    Running totals include ties. Intended for counts per distinct value, since tied rows stay in one bucket.
    Inputs must not be null. An empty ``group`` means the whole table.
    """
    bucket_window = Window.partitionBy("_piece", *group).orderBy(value)
    running_sums = {
        f"{name}_up_to": F.sum(name).over(bucket_window) for name in amounts
    }
    bucketed = _assign_buckets(rows, [*group, value], running_sums)

    group_window = Window.partitionBy(*group or [F.lit(0)])
    bucket_sums = bucketed.groupBy("_piece", *group).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    offsets = bucket_sums.select(
        "_piece",
        *group,
        *[
            (F.sum(name).over(group_window.orderBy("_piece")) - F.col(name)).alias(
                f"_{name}_before"
            )
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts],
    )
    return bucketed.join(
        broadcast_if_small(materialize_checkpoint(offsets)), ["_piece", *group]
    ).select(
        *rows.columns,
        *[
            (F.col(f"_{name}_before") + F.col(f"{name}_up_to")).alias(f"{name}_up_to")
            for name in amounts
        ],
        *[f"{name}_total" for name in amounts],
    )


def _aggregate_buckets(
    rows: DataFrame, keys: list[str], value: str, count_cols: Mapping[str, Column]
) -> DataFrame:
    """Return each group's sorted buckets (``_pieces``) and boundaries (``_cuts``), with prefixed counts per column."""
    is_on_boundary = F.col(value) == F.get("_cuts", "_cut")
    group_window = Window.partitionBy(keys).orderBy("_cut")
    counts, offsets, totals = [], {}, []
    for prefix, column in count_cols.items():
        size_col = f"_{prefix}rows"
        counts += [
            F.count(column).alias(size_col),
            F.count_if(is_on_boundary & column.isNotNull()).alias(f"_{prefix}ties"),
        ]
        offsets[f"_{prefix}before"] = F.sum(size_col).over(group_window) - F.col(
            size_col
        )
        totals.append(F.sum(size_col).alias(f"_{prefix}group_rows"))
    bucket = F.struct(
        *offsets, "_lowest", *[f"_{prefix}ties" for prefix in count_cols], "_piece"
    )
    return (
        rows.groupBy(*keys, "_cut")
        .agg(F.min(value).alias("_lowest"), *counts)
        .withColumns(offsets)
        .withColumn("_piece", F.monotonically_increasing_id())
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list(bucket)).alias("_pieces"), *totals)
        .withColumn("_cuts", F.col("_pieces._lowest"))
    )


def _with_boundary_index(
    rows: DataFrame,
    boundaries: DataFrame,
    keys: list[str],
    value: str,
    how: str,
    width: int = 1,
) -> DataFrame:
    """Join each row to its group's boundaries and add ``_cut``: the last index in ``_cuts`` <= the value, or -1.

    Each boundary counts as ``width`` rows towards the broadcast limit.
    """
    boundaries = materialize_checkpoint(boundaries)
    (boundary_count,) = boundaries.agg(F.sum(F.size("_cuts"))).first()
    indexed = rows.join(
        with_join_hint(boundaries, (boundary_count or 0) * width), keys, how
    ).withColumn("_cut", F.lit(-1))
    # One projection per step keeps the search in generated code, which avoids copying the boundaries for each row.
    for stride in _BINARY_SEARCH_STEPS:
        step_expr = f"_cut + if(get(_cuts, _cut + {stride}) <= `{value}`, {stride}, 0)"
        indexed = indexed.withColumn("_cut", F.expr(step_expr))
    return indexed


def _assign_buckets(
    rows: DataFrame, key: Sequence[str], window_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add the bucket id ``_piece`` and ``window_exprs``, then checkpoint because boundaries are non-deterministic."""
    bucketed = rows.orderBy(*key).withColumn(
        "_piece", F.expr(f"monotonically_increasing_id() div {ROWS_PER_PIECE}")
    )
    bucketed = bucketed.withColumn(
        "_piece", F.min("_piece").over(Window.partitionBy(*key))
    )
    return materialize_checkpoint(bucketed.withColumns(window_exprs))
