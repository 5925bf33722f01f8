"""Single-factor performance reports, used as baselines for the forests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.expressions import literal_table
from quarterlight.operators.classifier_metrics import (
    METRICS,
    compute_roc_curve,
    compute_metrics,
)
from quarterlight.operators.ranking import with_ranks
from quarterlight.plans.model.lines import unpivot_features, feature_name
from quarterlight.plans.model.ranks import RANK_PARTITION_COLUMNS, rank_feature_values
from quarterlight.plans.model.settings import FEATURES, RANK_FEATURES
from quarterlight.sources.schemas import RANK_INPUTS
from quarterlight.sources.workspace import materialize_checkpoint


def compute_baseline_metrics(test_df: DataFrame) -> DataFrame:
    """Compute confusion matrix counts and metrics on the preprocessed test set, using each feature as the score."""
    features_df = literal_table(
        test_df.sparkSession,
        list(enumerate(FEATURES)),
        "feature_no int, feature string",
    )
    metrics_df = features_df.join(
        compute_metrics(_unpivot_scores(test_df), ["feature_no"]), "feature_no", "left"
    ).drop("feature_no")
    return metrics_df.fillna(
        0, [name for name in metrics_df.columns if name not in METRICS]
    )


def compute_roc_curves(test_df: DataFrame) -> DataFrame:
    """Compute each feature's full ROC curve on the preprocessed test set."""
    return (
        compute_roc_curve(_unpivot_scores(test_df), ["feature_no"])
        .select(feature_name(FEATURES), "*")
        .drop("feature_no")
    )


def compute_return_spreads(lines_df: DataFrame, tail_fraction: float) -> DataFrame:
    """Compute the mean returns of the top and bottom rank buckets, and their spread, per quarter and feature.

    Tied rows fall into the same bucket.
    """
    rank = F.col("rank")
    target = F.col("target_return")
    buckets = {
        "top": rank >= round(1 - tail_fraction, 10),
        "bottom": rank <= tail_fraction,
    }
    return (
        rank_feature_values(lines_df, ["target_return"])
        .groupBy(RANK_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("ranked_rows"),
            *[
                F.count_if(in_bucket).alias(f"{name}_rows")
                for name, in_bucket in buckets.items()
            ],
            *[
                F.avg(F.when(in_bucket, target)).alias(f"{name}_return")
                for name, in_bucket in buckets.items()
            ],
        )
        .select(
            feature_name(RANK_FEATURES),
            "*",
            F.expr("top_return - bottom_return AS spread"),
        )
        .drop("feature_no")
    )


def compute_rank_correlations(lines_df: DataFrame) -> DataFrame:
    """Compute each feature's Spearman correlation with the return per quarter, ignoring null feature values.

    Returns are ranked separately for each feature, over the rows where it is not null. The sort order is the same
    for all features, so this takes a single shuffle before unpivoting. Average ranks are doubled and centred to
    give zero-mean integers, so the correlation needs only three sums.
    """

    def centred_rank(prefix: str = "") -> Column:
        return F.expr(
            f"double({prefix}rows_below + {prefix}rows_up_to - {prefix}group_rows)"
        )

    ranked_df = with_ranks(
        lines_df, ["entry_quarter"], "target_return", "line_no", among=RANK_INPUTS
    )
    return_ranks = F.array(*[centred_rank(f"{name}_") for name in RANK_INPUTS]).alias(
        "return_ranks"
    )
    ranked_df = materialize_checkpoint(
        ranked_df.select("line_no", "entry_quarter", *RANK_INPUTS, return_ranks)
    )
    long_df = unpivot_features(
        ranked_df, ["line_no", "entry_quarter", "return_ranks"], RANK_INPUTS
    )
    pairs_df = long_df.filter("value IS NOT NULL").selectExpr(
        "line_no", "value", "return_ranks[feature_no] AS y", *RANK_PARTITION_COLUMNS
    )
    correlations_df = (
        with_ranks(pairs_df, RANK_PARTITION_COLUMNS, "value", "line_no")
        .withColumn("x", centred_rank())
        .groupBy(RANK_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("pair_count"),
            F.expr(
                "round(try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y))), 12) AS rank_correlation"
            ),
        )
    )
    quarters_df = lines_df.select("entry_quarter").distinct()
    return (
        quarters_df.selectExpr(
            "*", f"explode(sequence(0, {len(RANK_INPUTS) - 1})) AS feature_no"
        )
        .join(correlations_df, RANK_PARTITION_COLUMNS, "left")
        .fillna(0, ["pair_count"])
        .select(
            feature_name(RANK_INPUTS), "entry_quarter", "pair_count", "rank_correlation"
        )
    )


def _unpivot_scores(test_df: DataFrame) -> DataFrame:
    """Unpivot features into scores, rounding to 12 decimals so a value ties with a bound interpolated at that value."""
    return unpivot_features(test_df, ["target_class"], FEATURES).withColumn(
        "score", F.round("value", 12)
    )
