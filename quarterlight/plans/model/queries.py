"""Model jobs that read the ``trainer_input`` table from a folder. Outputs go to a new store in the shared folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.market import REPORT_KEY
from quarterlight.operators import classifier_metrics
from quarterlight.plans.model import (
    bounds,
    factors,
    lines,
    ranks,
    scoring,
    tails,
    training,
    validation,
)
from quarterlight.plans.model.ensemble import (
    Ensemble,
    feature_importance,
    with_predictions,
)
from quarterlight.plans.model.forest import build_training_set
from quarterlight.plans.model.matrix import (
    FeatureMatrix,
    prepare_feature_matrix,
    build_ranked_tails,
    summarize_splits,
    with_split,
)
from quarterlight.plans.model.settings import FEATURES, RANK_FEATURES, ModelSettings
from quarterlight.sources.delimited import write_csv
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.schemas import RANK_INPUTS
from quarterlight.sources.store import Store
from quarterlight.sources.workspace import materialize_checkpoint, make_unique_path

DEFAULT_SETTINGS = ModelSettings()


def _load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).spread("trainer_input")


def _load_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.cast_lines(_load_raw_lines(spark, data_dir))


def _load_rank_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_with_return = lines.filter_lines_with_return(
        _load_typed_lines(spark, data_dir)
    )
    return materialize_checkpoint(
        lines_with_return.select(
            "line_no", "entry_quarter", "target_return", *RANK_INPUTS
        )
    )


def _load_ranked_tails(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> DataFrame:
    return build_ranked_tails(_load_typed_lines(spark, data_dir), settings)


def _load_train_rows(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> DataFrame:
    return with_split(_load_ranked_tails(spark, data_dir, settings), settings).filter(
        "split = 'train'"
    )


def _build_matrix(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> FeatureMatrix:
    return prepare_feature_matrix(
        _load_ranked_tails(spark, data_dir, settings), settings
    )


def _store_predictions(matrix: FeatureMatrix, ensemble: Ensemble | None) -> DataFrame:
    store = Store.fresh(matrix.rows.sparkSession, "model")
    predictions = with_predictions(matrix.test, ensemble).filter(
        "predicted_label IS NOT NULL"
    )
    store.commit(*training.build_prediction_outputs(predictions))
    return store[training.PREDICTIONS_TABLE]


def input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trainer input as CSV and read it back as typed rows, dropping lines without a parsable return."""
    path = make_unique_path(spark, "dataset-csv")
    write_csv(_load_raw_lines(spark, data_dir), path)
    return lines.filter_lines_with_return(lines.read_lines(spark, path)).drop(
        "target_trade_date"
    )


def quarter_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's 15 feature ranks among all companies with the same entry quarter."""
    return ranks.with_quarter_ranks(_load_rank_inputs(spark, data_dir)).select(
        "line_no", "entry_quarter", *RANK_FEATURES
    )


def estimated_quarter_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the feature ranks with quantile sketches, for quarters too large to sort."""
    return ranks.estimate_ranks(_load_rank_inputs(spark, data_dir))


def tail_labels(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each quarter's worst returns as class 0 and its best returns as class 1."""
    return tails.label_tails(
        _load_typed_lines(spark, data_dir).select(
            *lines.LINE_ID_COLUMNS, "target_return"
        ),
        settings.tail_fraction,
    )


def estimated_tail_cutoffs(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the return cutoffs of each quarter's tails, so rows can be labelled without sorting."""
    return tails.estimate_tail_cutoffs(
        _load_typed_lines(spark, data_dir), settings.tail_fraction
    )


def split_weights(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the row counts per split and class, whether they are sufficient, and the balanced class weights."""
    return summarize_splits(tail_labels(spark, data_dir, settings), settings)


def feature_bounds(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute and store each feature's imputation value and clipping bounds from the training set."""
    exact_bounds = bounds.compute_exact_bounds(
        _load_train_rows(spark, data_dir, settings)
    )
    return Store.fresh(spark, "model").put(
        "feature_bounds", bounds.build_bounds_report(exact_bounds)
    )


def estimated_feature_bounds(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate imputation values and clipping bounds with sketches, for training sets too large to sort per feature."""
    return bounds.build_bounds_report(
        bounds.estimate_bounds(_load_train_rows(spark, data_dir, settings))
    )


def prepared_matrix(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the train and test rows after ranking, labelling, splitting by date, imputing and clipping."""
    rows = _build_matrix(spark, data_dir, settings).rows.select(
        "line_no", "split", "target_class", *FEATURES
    )
    return Store.fresh(spark, "model").put("matrix", rows, ["split"])


def factor_baselines(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate how well each feature alone separates the best returns from the worst."""
    return factors.compute_baseline_metrics(
        _build_matrix(spark, data_dir, settings).test
    )


def factor_roc_curves(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the full ROC curve of each feature, for choosing screening thresholds."""
    return factors.compute_roc_curves(_build_matrix(spark, data_dir, settings).test)


def factor_return_spreads(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the returns of the highest- and lowest-ranked companies per feature and quarter."""
    return factors.compute_return_spreads(
        _load_rank_inputs(spark, data_dir), settings.tail_fraction
    )


def factor_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's rank correlation with the one-year forward return, per quarter."""
    return factors.compute_rank_correlations(_load_rank_inputs(spark, data_dir))


def random_forest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the random forest on the training years and predict on the test set."""
    matrix = _build_matrix(spark, data_dir, settings)
    return validation.fit_and_predict(
        build_training_set(matrix.train), matrix.test, settings.random_forest
    )


def extra_trees(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the deeper extra-trees model (random thresholds instead of bootstrapping) and predict on the test set."""
    matrix = _build_matrix(spark, data_dir, settings)
    return validation.fit_and_predict(
        build_training_set(matrix.train), matrix.test, settings.extra_trees
    )


def ensemble_predictions(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Blend the two forests and export a prediction for every test report."""
    matrix = _build_matrix(spark, data_dir, settings)
    return _store_predictions(matrix, Ensemble.fit(matrix, settings)).select(
        *["line_no", *REPORT_KEY, "target_class", "target_return"],
        *[
            "forest_probability",
            "extra_trees_probability",
            "predicted_label",
            "predicted_probability",
        ],
    )


def importances(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the features by their weighted importance in the two forests, and export the list."""
    importance = feature_importance(
        spark, Ensemble.fit(_build_matrix(spark, data_dir, settings), settings)
    )
    Store.fresh(spark, "model").commit(training.build_importance_output(importance))
    return importance


def confusion_matrix(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the ensemble's test predictions and return their confusion matrix."""
    matrix = _build_matrix(spark, data_dir, settings)
    ensemble = Ensemble.fit(matrix, settings)
    confusion_counts = classifier_metrics.confusion_matrix(
        _store_predictions(matrix, ensemble)
    )
    return confusion_counts.filter(F.lit(ensemble is not None))


def roc_curve(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the ensemble's test predictions and return their ROC curve, downsampled to 1% steps."""
    matrix = _build_matrix(spark, data_dir, settings)
    predictions = _store_predictions(matrix, Ensemble.fit(matrix, settings))
    return classifier_metrics.downsample_roc_curve(
        predictions.withColumnRenamed("predicted_probability", "score")
    )


def train_and_evaluate(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the training job end to end and return the metrics of all three models."""
    dataset_path = TableFolder(spark, data_dir).path("trainer_input")
    return training.train_and_report(
        dataset_path, Store.fresh(spark, "model"), settings
    ).as_table(spark)


def score_new_rows(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save and reload the ensemble, then score and rank all reports dated after the test period."""
    store = Store.fresh(spark, "model")
    if ensemble := Ensemble.fit(_build_matrix(spark, data_dir, settings), settings):
        store.commit(training.build_ensemble_output(ensemble, store))
        ensemble = Ensemble.load(spark, store.location(training.ENSEMBLE_EXPORT))
    new_lines = _load_typed_lines(spark, data_dir).filter(
        F.col("report_date") > settings.test_end
    )
    return store.put(scoring.SCORES_TABLE, scoring.score_lines(new_lines, ensemble))


def portfolio_backtest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score all reports in the test period and compare the returns of the top and bottom picks per quarter."""
    scored = scoring.score_test_years(_load_typed_lines(spark, data_dir), settings)
    return scoring.backtest(scored, Store.fresh(spark, "model"), settings.tail_fraction)


def walk_forward(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run walk-forward validation: for each test year, refit the forest on returns known by then and evaluate it."""
    return validation.walk_forward(
        _load_ranked_tails(spark, data_dir, settings),
        Store.fresh(spark, "model"),
        settings,
    )


def forest_tuning(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    depths: Sequence[int] = (6, 12, 14),
    leaf_sizes: Sequence[int] = (8, 32),
) -> DataFrame:
    """Compare tree depths and leaf sizes, validating on the last training year."""
    return validation.tune_forest(
        _load_ranked_tails(spark, data_dir, settings), settings, depths, leaf_sizes
    )
