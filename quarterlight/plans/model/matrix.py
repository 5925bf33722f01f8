"""Build the train and test feature matrix from typed rows by ranking, labelling, splitting, imputing and clipping."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.expressions import literal_table
from quarterlight.plans.model.bounds import (
    Bounds,
    collect_bounds_by_feature,
    compute_exact_bounds,
    impute_and_clip,
)
from quarterlight.plans.model.ranks import with_quarter_ranks
from quarterlight.plans.model.settings import ModelSettings
from quarterlight.plans.model.tails import with_tail_class
from quarterlight.sources.workspace import materialize_checkpoint


@dataclass(frozen=True)
class FeatureMatrix:
    """The tail rows of both splits, imputed and clipped using ``bounds`` from the training split."""

    rows: DataFrame
    bounds: dict[str, Bounds]

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The test split."""
        return self.rows.filter("split = 'test'")


def build_ranked_tails(
    lines_df: DataFrame, settings: ModelSettings, also: Column | None = None
) -> DataFrame:
    """Return the tail rows and any rows matching ``also``, with class labels and ranks over each full quarter."""
    labelled_df = materialize_checkpoint(
        with_tail_class(lines_df, settings.tail_fraction)
    )
    in_tail = F.col("target_class").isNotNull()
    tails_df = materialize_checkpoint(
        with_quarter_ranks(labelled_df, in_tail if also is None else in_tail | also)
    )
    # Spark sizes partitions by bytes, but scoring takes 1 ms per row, so even small inputs are worth repartitioning.
    cores = lines_df.sparkSession.sparkContext.defaultParallelism
    return (
        tails_df
        if tails_df.rdd.getNumPartitions() >= cores
        else materialize_checkpoint(tails_df.repartition(cores, "line_no"))
    )


def with_split(df: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add a ``split`` column based on report date, dropping unlabelled rows and rows outside both date ranges."""
    report_date = F.col("report_date")
    in_train = report_date.between(settings.train_start, settings.train_end)
    in_test = report_date.between(settings.test_start, settings.test_end)
    split_df = df.withColumn("split", F.when(in_train, "train").when(in_test, "test"))
    return split_df.filter("split IS NOT NULL AND target_class IS NOT NULL")


def count_split_rows(df: DataFrame) -> tuple[int, int]:
    """Return the train and test row counts."""
    return tuple(
        df.selectExpr("count_if(split = 'train')", "count_if(split = 'test')").first()
    )


def prepare_feature_matrix(
    tails_df: DataFrame, settings: ModelSettings
) -> FeatureMatrix:
    """Split the output of ``build_ranked_tails``, then impute and clip both splits using the training bounds.

    The bounds collected to the driver are only one row per feature.
    """
    split_df = with_split(tails_df, settings)
    bounds = collect_bounds_by_feature(
        compute_exact_bounds(split_df.filter("split = 'train'")).collect()
    )
    return FeatureMatrix(impute_and_clip(split_df, bounds), bounds)


def summarize_splits(labelled_df: DataFrame, settings: ModelSettings) -> DataFrame:
    """Return row counts and date ranges per split and class, with balanced class weights for the training split."""
    key_cols = ["split", "target_class"]
    combinations = [(split, target) for split in ("train", "test") for target in (0, 1)]
    stats_df = (
        with_split(labelled_df, settings)
        .groupBy(key_cols)
        .agg(
            F.count("*").alias("class_rows"),
            F.min("report_date").alias("first_report_date"),
            F.max("report_date").alias("last_report_date"),
        )
    )
    return (
        literal_table(
            labelled_df.sparkSession, combinations, "split string, target_class int"
        )
        .join(stats_df, key_cols, "left")
        .fillna(0)
        .withColumn("split_rows", F.sum("class_rows").over(Window.partitionBy("split")))
        .selectExpr(
            *key_cols,
            "class_rows",
            "split_rows",
            "first_report_date",
            "last_report_date",
            "if(split = 'train', try_divide(split_rows, 2 * class_rows), NULL) AS class_weight",
            f"split_rows >= {settings.min_split_rows} AS enough_rows",
        )
    )
