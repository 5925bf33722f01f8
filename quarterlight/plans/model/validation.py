"""Forest validation outside the main train/test split: walk-forward validation and hyperparameter tuning."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.expressions import literal_table
from quarterlight.operators.classifier_metrics import (
    METRICS,
    predicted_label,
    compute_metrics,
)
from quarterlight.operators.joins import union_all
from quarterlight.plans.model.bounds import (
    collect_bounds_by_feature,
    compute_exact_bounds,
    impute_and_clip,
)
from quarterlight.plans.model.forest import (
    MAX_CONCURRENT_TREE_TABLES,
    Forest,
    TrainingSet,
    fit_forests,
    fit_to_depths,
    should_use_tree_table,
    build_training_set,
    with_probabilities,
)
from quarterlight.plans.model.matrix import prepare_feature_matrix, count_split_rows
from quarterlight.plans.model.settings import ForestSettings, ModelSettings
from quarterlight.plans.model.tree_table import TreeTable
from quarterlight.session import map_with_shuffle_cleanup
from quarterlight.sources.store import Store
from quarterlight.sources.workspace import materialize_checkpoint

YEARLY_PREDICTIONS_TABLE = "walk_forward_prediction"


def fit_and_predict(
    train: TrainingSet | None, test: DataFrame, forest: ForestSettings
) -> DataFrame:
    """Fit a forest and score the test set. Return an empty DataFrame if there is no training set."""
    return _predict(test, train and fit_forests(train, forest)[0])


def _predict(test: DataFrame, forest: Forest | TreeTable | None) -> DataFrame:
    if forest is None:
        scored = test.limit(0).withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = with_probabilities(test, {"probability": forest})
    # Materialize eagerly so the forest can be freed before the next one is fitted.
    scored = materialize_checkpoint(
        scored.select("line_no", "target_class", "probability")
    )
    label = predicted_label(F.col("probability")).alias("predicted_label")
    return scored.select(
        "line_no",
        "target_class",
        label,
        F.col("probability").alias("predicted_probability"),
    )


def _compute_group_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute metrics for each group whose test rows contain both classes."""
    metrics = compute_metrics(
        predictions.withColumnRenamed("predicted_probability", "score"), group_cols
    )
    return metrics.filter("roc_auc IS NOT NULL").select(*group_cols, *METRICS)


def _explode_test_years(df: DataFrame, year_filters: Mapping[int, Column]) -> DataFrame:
    years = F.array_compact(
        F.array(*[F.when(condition, year) for year, condition in year_filters.items()])
    )
    return df.withColumn("test_year", F.explode(years))


def walk_forward(
    labeled_df: DataFrame, store: Store, settings: ModelSettings
) -> DataFrame:
    """Evaluate a random forest for each test year, training only on returns known before that year began.

    Medians and clipping bounds are computed per year in shared passes. Predictions are stored partitioned by year.
    Forests held on the driver are fitted sequentially; the rest are fitted concurrently, largest first.
    """
    labeled_df = labeled_df.filter(F.col("report_date") >= settings.train_start)
    years = range(settings.test_start.year, settings.test_end.year + 1)
    train_filters = {
        year: F.greatest("report_date", "target_trade_date") < date(year, 1, 1)
        for year in years
    }
    test_filters = {year: F.year("report_date") == year for year in years}
    bounds = compute_exact_bounds(
        _explode_test_years(labeled_df, train_filters), ["test_year"]
    ).collect()

    def predict_year(year: int) -> DataFrame:
        df = impute_and_clip(
            labeled_df,
            collect_bounds_by_feature(row for row in bounds if row.test_year == year),
        )
        train = build_training_set(df.filter(train_filters[year]))
        test = df.filter(test_filters[year])
        return fit_and_predict(train, test, settings.random_forest).withColumn(
            "test_year", F.lit(year)
        )

    tree_table_years = sorted(
        {row.test_year for row in bounds if should_use_tree_table(row.train_rows)},
        reverse=True,
    )
    yearly_predictions = [
        predict_year(year) for year in years if year not in tree_table_years
    ]
    yearly_predictions += map_with_shuffle_cleanup(
        store.spark, predict_year, tree_table_years, MAX_CONCURRENT_TREE_TABLES
    )
    predictions = store.put(
        YEARLY_PREDICTIONS_TABLE, union_all(yearly_predictions), ["test_year"]
    )
    summary = literal_table(store.spark, [(year,) for year in years], "test_year int")
    for count_col, year_filters in {
        "train_rows": train_filters,
        "test_rows": test_filters,
    }.items():
        counts = (
            _explode_test_years(labeled_df, year_filters)
            .groupBy("test_year")
            .agg(F.count("*").alias(count_col))
        )
        summary = summary.join(counts, "test_year", "left")
    return summary.fillna(0).join(
        _compute_group_metrics(predictions, ["test_year"]), "test_year", "left"
    )


def tune_forest(
    labeled_df: DataFrame,
    settings: ModelSettings,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
) -> DataFrame:
    """Grid-search random forest depth and leaf size, validating on the last training year. Test years stay unseen.

    Ties go to the simplest candidate: lowest depth, then largest leaf size.
    """
    year = settings.train_end.year
    validation_settings = replace(
        settings,
        train_end=date(year - 1, 12, 31),
        test_start=date(year, 1, 1),
        test_end=settings.train_end,
    )
    matrix = prepare_feature_matrix(labeled_df, validation_settings)
    train = build_training_set(matrix.train)
    candidates = [
        (depth, leaf_size)
        for depth in sorted(depths)
        for leaf_size in sorted(leaf_sizes, reverse=True)
    ]
    scored = {}
    for leaf_size in leaf_sizes:
        forest_settings = replace(settings.random_forest, min_leaf_rows=leaf_size)
        forests = (
            fit_to_depths(train, forest_settings, depths)
            if train
            else [None] * len(depths)
        )
        scored.update(
            zip(
                [(depth, leaf_size) for depth in depths],
                map(partial(_predict, matrix.test), forests),
            )
        )

    predictions = union_all(
        scored[params].withColumn("candidate", F.lit(i))
        for i, params in enumerate(candidates)
    )
    auc_scores = {
        row.candidate: row.roc_auc
        for row in _compute_group_metrics(predictions, ["candidate"]).collect()
    }
    best_index = max(sorted(auc_scores), key=auc_scores.get, default=None)
    split_counts = count_split_rows(matrix.rows)
    return literal_table(
        labeled_df.sparkSession,
        [
            (*params, *split_counts, auc_scores.get(i), i == best_index)
            for i, params in enumerate(candidates)
        ],
        "max_depth int, min_leaf_rows int, fit_rows bigint, validation_rows bigint, roc_auc double, is_best boolean",
    )
