"""Per-feature imputation values and clipping bounds, fitted on training rows only."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quarterlight.functions.expressions import literal_table
from quarterlight.operators.joins import broadcast_if_small
from quarterlight.operators.ranking import with_running_totals
from quarterlight.plans.model.lines import unpivot_features
from quarterlight.plans.model.settings import FEATURES, QUANTILE_ACCURACY
from quarterlight.sources.workspace import materialize_checkpoint

CLIP_QUANTILES = {"lower_bound": 0.01, "upper_bound": 0.99}

# Values are first counted in this many equal-width buckets over [0, 1], the range of ranks and flags.
# Out-of-range values fall into the edge buckets.
_NUM_BUCKETS = 1024


class Bounds(NamedTuple):
    """A feature's median and clipping bounds. The defaults apply without training rows: impute 0 and don't clip."""

    median: float = 0.0
    lower_bound: float | None = None
    upper_bound: float | None = None


def compute_exact_bounds(
    train_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the median, and the interpolated percentiles after median imputation, per group and ``feature_no``.

    Spark's exact ``percentile`` collects all distinct values of a feature in one task. This instead finds the required
    values with a single distributed cumulative count. Imputation only inserts copies of the median in the middle of
    the sorted values, so each position after imputation is either such a copy or maps to a non-null value's position.
    """
    group_keys = [*group_by, "feature_no"]
    known = F.col("known_total")
    missing = F.col("gaps_total")

    def known_value_at(position: Column) -> Column:
        running_count = F.col("known_up_to")
        return F.max(
            F.when(
                (running_count - F.col("known") <= position)
                & (position < running_count),
                F.col("value"),
            )
        )

    lower_median, upper_median = map(known_value_at, _median_positions(known))
    median = F.coalesce((lower_median + upper_median) / 2, F.lit(0.0))

    def imputed_value_at(position: Column) -> Column:
        return F.coalesce(
            known_value_at(_position_before_imputation(position, known, missing)),
            median,
        )

    def percentile(q: float) -> Column:
        position = q * (known + missing - 1)
        lower = imputed_value_at(F.floor(position))
        upper = imputed_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        with_running_totals(
            materialize_checkpoint(_value_counts(train_df, group_by)),
            group_keys,
            "value",
            ["known", "gaps"],
        )
        .groupBy(*group_keys, known, missing)
        .agg(
            median.alias("median"),
            *[percentile(q).alias(name) for name, q in CLIP_QUANTILES.items()],
        )
        .select(
            *group_keys,
            (known + missing).alias("train_rows"),
            missing.alias("missing_rows"),
            "median",
            *CLIP_QUANTILES,
        )
    )


def _value_counts(train_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count occurrences of each non-null ``value`` (``known``) and of nulls (``gaps``).

    The input is scanned twice and must be deterministic. Only the few buckets containing a median or a bound are
    counted by distinct value. Every other bucket collapses to its minimum, which preserves the target positions.
    """
    group_keys = [*group_by, "feature_no"]
    bucket_keys = [*group_by, "feature_no", "step"]
    # Nulls are counted on the row for value 0, where they don't affect the positions of non-null values.
    values_df = (
        unpivot_features(train_df, group_by, FEATURES)
        .select(
            *group_keys,
            F.isnull("value").alias("is_gap"),
            F.coalesce("value", F.lit(0.0)).alias("value"),
        )
        .withColumn(
            "step", F.expr(f"int(least(greatest(value, 0D), 1D) * {_NUM_BUCKETS})")
        )
    )
    count_exprs = [
        F.expr("count_if(NOT is_gap) AS known"),
        F.expr("count_if(is_gap) AS gaps"),
    ]
    group_window = Window.partitionBy(group_keys)
    known = F.sum("known").over(group_window)
    missing = F.sum("gaps").over(group_window)
    running_count = F.sum("known").over(group_window.orderBy("step"))
    imputed_positions = [
        round_fn(q * (known + missing - 1))
        for q in CLIP_QUANTILES.values()
        for round_fn in (F.floor, F.ceil)
    ]
    positions = [
        *_median_positions(known),
        *[
            _position_before_imputation(pos, known, missing)
            for pos in imputed_positions
        ],
    ]
    is_target_bucket = F.greatest(
        *[
            (running_count - F.col("known") <= pos) & (pos < running_count)
            for pos in positions
        ]
    )
    buckets_df = values_df.groupBy(bucket_keys).agg(
        F.min("value").alias("value"), *count_exprs
    )
    buckets_df = materialize_checkpoint(
        buckets_df.withColumn("wanted", is_target_bucket)
    )
    target_values_df = values_df.join(
        broadcast_if_small(buckets_df.filter("wanted").select(bucket_keys)),
        bucket_keys,
        "left_semi",
    )
    other_buckets_df = buckets_df.filter("NOT wanted").drop("step", "wanted")
    return (
        target_values_df.groupBy(*group_keys, "value")
        .agg(*count_exprs)
        .unionByName(other_buckets_df)
    )


def _median_positions(known: Column) -> list[Column]:
    return [F.floor((known - 1) / 2), F.floor(known / 2)]


def _position_before_imputation(
    position: Column, known: Column, missing: Column
) -> Column:
    """Map a sorted position after imputation to its position among the non-null values, or null if it was imputed."""
    midpoint = F.floor(known / 2)
    return F.when(position < midpoint, position).when(
        position >= midpoint + missing, position - missing
    )


def estimate_bounds(train_df: DataFrame) -> DataFrame:
    """Approximate the medians and bounds with quantile sketches, in two passes that don't shuffle the input rows."""
    values_df = unpivot_features(train_df, [], FEATURES)
    medians_df = values_df.groupBy("feature_no").agg(
        F.count("*").alias("train_rows"),
        F.count_if(F.isnull("value")).alias("missing_rows"),
        F.coalesce(
            F.percentile_approx("value", 0.5, QUANTILE_ACCURACY), F.lit(0.0)
        ).alias("median"),
    )
    quantiles = F.percentile_approx(
        F.coalesce("value", "median"), list(CLIP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        values_df.join(
            broadcast_if_small(materialize_checkpoint(medians_df)), "feature_no"
        )
        .groupBy(medians_df.columns)
        .agg(
            *[quantiles[index].alias(name) for index, name in enumerate(CLIP_QUANTILES)]
        )
    )


def build_bounds_report(bounds_df: DataFrame) -> DataFrame:
    """Return one row of bounds per feature name, including features with no training rows."""
    features_df = literal_table(
        bounds_df.sparkSession,
        list(enumerate(FEATURES)),
        "feature_no int, feature string",
    )
    report_df = features_df.join(bounds_df, "feature_no", "left").drop("feature_no")
    return report_df.fillna(0, ["train_rows", "missing_rows", "median"])


def collect_bounds_by_feature(bounds_rows: Iterable[Row]) -> dict[str, Bounds]:
    """Convert the rows fitted on one training set to per-feature ``Bounds`` that can be applied and saved."""
    fitted_bounds = {
        FEATURES[row.feature_no]: Bounds(row.median, row.lower_bound, row.upper_bound)
        for row in bounds_rows
    }
    return {name: fitted_bounds.get(name, Bounds()) for name in FEATURES}


def impute_and_clip(rows: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Impute each feature's nulls with its median and clip it to its bounds. A bound of None is ignored."""
    return rows.withColumns(
        {
            name: F.least(
                F.greatest(F.coalesce(name, F.lit(median)), F.lit(lower)), F.lit(upper)
            )
            for name, (median, lower, upper) in bounds.items()
        }
    )
