"""Deduplication of versioned tables to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.operators.joins import union_all


def latest_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the full latest row for each key. ``order_by`` must sort the newest row first.

    Spark also applies this filter as a window group limit before the shuffle, so each task emits one row per key
    regardless of how many versions a hot key has.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_values_by_key(
    rows: DataFrame, key: Sequence[str], version_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns``, including nulls, from each key's row with the highest ``version_col``, which must be unique.

    For a few numeric or date columns this runs as a hash aggregate, which needs no sort and is up to twice as fast
    as ``latest_by_key``.
    """
    return rows.groupBy(*key).agg(
        *[F.max_by(name, version_col).alias(name) for name in columns]
    )


def filter_new_or_updated(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Return the latest incoming row per key, if the key is new or the row is strictly newer than the existing one.

    ``order_by`` must sort the newest row first. ``existing`` needs only the key and ordering columns.
    """
    flagged_existing = existing.withColumn("_stored", F.lit(True))
    latest = latest_by_key(
        union_all([incoming, flagged_existing]),
        key,
        [*order_by, F.desc_nulls_last("_stored")],
    )
    return latest.filter("_stored IS NULL").drop("_stored")
