"""Exact binary classification metrics, computed for many groups at once and any number of rows.

The input has the ``group`` columns, ``score`` and ``target_class``, all non-null; class 1 is positive.
Rows are first aggregated by distinct score, so ties add no cost and form a single point on a curve.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.operators.ranking import with_running_totals
from quarterlight.sources.workspace import materialize_checkpoint

DECISION_THRESHOLD = 0.5
METRICS = ["accuracy", "balanced_accuracy", "roc_auc"]


def predicted_label(score: Column) -> Column:
    """Return 1 if the score is at or above the decision threshold, otherwise 0."""
    return (score >= DECISION_THRESHOLD).cast("int")


def _count_by_threshold(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """For each distinct score, count the positives and negatives at that score, at or above it, and in total."""
    counts = scored.groupBy(*group, "score").agg(
        F.expr("count_if(target_class = 1) AS positives"),
        F.expr("count_if(target_class = 0) AS negatives"),
    )
    points = materialize_checkpoint(counts).selectExpr(
        "*", "-score AS falling_score", "1 AS points"
    )
    return with_running_totals(
        points, group, "falling_score", ["positives", "negatives", "points"]
    ).withColumnsRenamed(
        {
            "points_up_to": "point_no",
            "positives_up_to": "true_positives",
            "negatives_up_to": "false_positives",
        }
    )


def compute_roc_curve(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the full ROC curve, numbering points by descending threshold. A rate is null if its class is absent."""
    return _count_by_threshold(scored, group).selectExpr(
        *group,
        "point_no",
        "score AS threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, positives_total) AS tpr",
        "try_divide(false_positives, negatives_total) AS fpr",
    )


def downsample_roc_curve(scored: DataFrame) -> DataFrame:
    """Return 101 ROC points: for each whole percent, the lowest threshold whose false-positive rate is no higher.

    The result is empty if either class is absent.
    """
    lowest_per_percent = (
        _count_by_threshold(scored, [])
        .filter("positives_total > 0 AND negatives_total > 0")
        .selectExpr(
            "positives_total AS positives",
            "negatives_total AS negatives",
            "(100 * false_positives + negatives_total - 1) div negatives_total AS first_percent",
            "struct(score, true_positives, false_positives) AS point",
        )
        .groupBy("positives", "negatives", "first_percent")
        .agg(F.min("point").alias("point"))
    )
    return (
        lowest_per_percent.selectExpr("*", "explode(sequence(0, 100)) AS fpr_percent")
        .groupBy("fpr_percent", "positives", "negatives")
        .agg(F.expr("min(point) FILTER (WHERE first_percent <= fpr_percent) AS point"))
        .selectExpr(
            "fpr_percent",
            "point.score AS threshold",
            "coalesce(point.false_positives, 0) / negatives AS fpr",
            "coalesce(point.true_positives, 0) / positives AS tpr",
            "positives",
            "negatives",
        )
    )


def compute_metrics(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, balanced accuracy and ROC AUC (ties count as half) for each group."""
    counts = (
        _count_by_threshold(scored, group)
        .withColumn("label", predicted_label(F.col("score")))
        .groupBy(*group)
        .agg(
            F.expr("sum((1 - label) * negatives) AS tn"),
            F.expr("sum(label * negatives) AS fp"),
            F.expr("sum((1 - label) * positives) AS fn"),
            F.expr("sum(label * positives) AS tp"),
            F.expr(
                "sum(positives * (negatives_total - false_positives + negatives / 2)) AS pairs_won"
            ),
        )
    )
    return counts.selectExpr(
        *group,
        "tn AS true_negatives",
        "fp AS false_positives",
        "fn AS false_negatives",
        "tp AS true_positives",
        "(tp + tn) / (tp + tn + fp + fn) AS accuracy",
        "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2 AS balanced_accuracy",
        "try_divide(pairs_won, double(tp + fn) * (tn + fp)) AS roc_auc",
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return counts and class shares for all four ``target_class`` by ``predicted_label`` cells, even if empty."""

    def build_cell(actual: int, predicted: int) -> Column:
        in_class = F.col("target_class") == actual
        return F.struct(
            F.lit(actual).alias("target_class"),
            F.lit(predicted).alias("predicted_label"),
            F.count_if(in_class & (F.col("predicted_label") == predicted)).alias(
                "row_count"
            ),
            F.count_if(in_class).alias("class_rows"),
        )

    cells = F.array(
        *[build_cell(actual, predicted) for actual in (0, 1) for predicted in (0, 1)]
    )
    counts = predictions.agg(cells.alias("cells")).select(F.inline("cells"))
    return counts.withColumn("class_share", F.try_divide("row_count", "class_rows"))
