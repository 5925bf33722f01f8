"""Tests for the forest models and the outputs derived from their predictions.

Accuracy is tested with the production forests on held-out years. The surrounding jobs are tested with two-tree
forests, against metrics recomputed from their stored output.
"""

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from quarterlight.errors import InvalidInputError, MissingInputError
from quarterlight.plans.model import (
    expected_sql,
    queries,
    scoring,
    training,
    validation,
)
from quarterlight.plans.model.ensemble import (
    Ensemble,
    feature_importance,
    with_predictions,
)
from quarterlight.plans.model.forest import build_training_set, with_probabilities
from quarterlight.plans.model.lines import cast_lines
from quarterlight.plans.model.matrix import prepare_feature_matrix, build_ranked_tails
from quarterlight.plans.model.settings import FEATURES
from quarterlight.sources.delimited import read_csv, write_csv
from quarterlight.sources.folder import TableFolder
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.tables import SMALL_MODEL_SETTINGS, make_trainer_lines, write_tables
from tests.test_plans import plan_of


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    lines = make_trainer_lines(
        {2012: 400, 2013: 1, 2014: 200, 2015: 200, 2016: 100, 2017: 1, 2021: 30}
    )
    unlabeled_copies = [
        line | {"line_no": -line["line_no"], "target_return": None}
        for line in lines[-30:]
    ]
    return write_tables(
        tmp_path_factory.mktemp("model"), trainer_input=lines + unlabeled_copies
    )


@pytest.fixture(scope="module")
def lines(spark, folder):
    return cast_lines(TableFolder(spark, folder)["trainer_input"])


@pytest.fixture(scope="module")
def tails(lines):
    return build_ranked_tails(lines, SMALL_MODEL_SETTINGS)


@pytest.fixture(scope="module")
def matrix(tails):
    return prepare_feature_matrix(tails, SMALL_MODEL_SETTINGS)


@pytest.fixture(scope="module")
def ensemble(matrix):
    return Ensemble.fit(matrix, SMALL_MODEL_SETTINGS)


def brute_force_metrics(predictions_df):
    """Return accuracy, balanced accuracy and ROC AUC, computing AUC over all positive-negative pairs."""
    scores = [
        (int(row.target_class), float(row.predicted_probability))
        for row in predictions_df.collect()
    ]
    positives, negatives = (
        [score for target, score in scores if target == label] for label in (1, 0)
    )
    return (
        mean((score >= 0.5) == target for target, score in scores),
        (
            mean(score >= 0.5 for score in positives)
            + mean(score < 0.5 for score in negatives)
        )
        / 2,
        mean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives),
    )


def write_dataset_file(spark, folder, tmp_path, without=()):
    write_csv(
        TableFolder(spark, folder)["trainer_input"].drop(*without),
        str(tmp_path / "dataset"),
    )
    return str(tmp_path / "dataset")


def test_production_forests_match_best_single_feature_on_held_out_years(
    spark, store, sample_dir, tmp_path
):
    dataset_path = write_dataset_file(spark, sample_dir, tmp_path)
    result = training.train_and_report(dataset_path, store)
    baseline_auc = max(
        run_sql(expected_sql.FACTOR_BASELINES, sample_dir)["roc_auc"].to_pylist()
    )
    metric_rows = result.as_table(spark).collect()
    assert [row.status for row in metric_rows] == ["trained"] * 3
    assert min(row.roc_auc for row in metric_rows) >= baseline_auc - 0.05

    predictions_df = read_csv(spark, store.location(training.PREDICTIONS_CSV))
    assert (predictions_df.count(), len(predictions_df.columns)) == (
        result.test_rows,
        7,
    )
    assert brute_force_metrics(predictions_df) == pytest.approx(metric_rows[-1][-3:])

    report = json.loads(
        Path(store.location(training.TRAINING_REPORT), training.REPORT_FILE).read_text()
    )
    importance = read_csv(spark, store.location(training.IMPORTANCE_CSV)).collect()
    assert (report["dataset_path"], report["metrics"], len(importance)) == (
        dataset_path,
        result.metrics,
        23,
    )
    assert report["ensemble_weights"] == {"random_forest": 0.8, "extra_trees": 0.2}
    assert [entry["feature"] for entry in report["top_features"]] == [
        row.feature for row in importance[:15]
    ]


def test_training_is_skipped_and_writes_nothing_with_too_few_rows(
    spark, store, odd_dir, tmp_path
):
    result = training.train_and_report(
        write_dataset_file(spark, odd_dir, tmp_path), store
    )
    assert (
        to_sorted_tuples(result.as_table(spark), "status", "roc_auc")
        == [("too_few_rows", None)] * 3
    )
    assert not os.path.exists(store.root)


def test_missing_dataset_or_column_raises_descriptive_error(
    spark, store, odd_dir, tmp_path
):
    with pytest.raises(MissingInputError, match="dataset not found"):
        training.train_and_report(str(tmp_path / "nowhere"), store)
    with pytest.raises(InvalidInputError, match="lacks the columns cash_ratio"):
        training.train_and_report(
            write_dataset_file(spark, odd_dir, tmp_path, without=["cash_ratio"]), store
        )


def test_classes_get_equal_total_weight(matrix):
    imbalanced_df = build_training_set(
        matrix.train.where("target_class = 1 OR pe_reasonable_flag = 1")
    ).rows
    (_, negative_weight), (_, positive_weight) = to_sorted_tuples(
        imbalanced_df.groupBy("label").sum("weight")
    )
    assert negative_weight == pytest.approx(positive_weight)


def test_forests_use_configured_hyperparameters(ensemble):
    for forest, expected_params in [
        (ensemble.random_forest, (12, 8, True)),
        (ensemble.extra_trees, (14, 6, False)),
    ]:
        models = [subforest.model for subforest in forest.groves]
        assert sum(len(model.trees) for model in models) == forest.settings.trees
        for model in models:
            assert (
                model.getMaxDepth(),
                model.getMinInstancesPerNode(),
                model.getBootstrap(),
            ) == expected_params
            assert model.getMaxBins() == forest.settings.bins == 32
    scale, _ = ensemble.extra_trees.groves[0].grid[FEATURES.index("pe_reasonable_flag")]
    assert scale == 31


def test_scoring_needs_no_shuffle(matrix, ensemble):
    scored_df = with_probabilities(
        matrix.test, {"first": ensemble.random_forest, "second": ensemble.extra_trees}
    )
    assert (
        "Exchange" not in plan_of(scored_df) and plan_of(scored_df).count("Scan") == 1
    )


@pytest.fixture(scope="module")
def large(tmp_path_factory):
    lines = make_trainer_lines({2012: 3400, 2014: 1700, 2015: 1700})
    return write_tables(tmp_path_factory.mktemp("large"), trainer_input=lines)


@pytest.fixture(scope="module")
def best_feature(large):
    baselines = run_sql(expected_sql.FACTOR_BASELINES, large)
    return {
        name: max(baselines[name].to_pylist())
        for name in ("balanced_accuracy", "roc_auc")
    }


class TestAccuracy:
    """With at least 500 rows in each split, no job scores more than 0.05 below the best single-feature baseline."""

    SETTINGS = replace(
        SMALL_MODEL_SETTINGS,
        random_forest=replace(SMALL_MODEL_SETTINGS.random_forest, trees=24),
        extra_trees=replace(SMALL_MODEL_SETTINGS.extra_trees, trees=8),
    )

    def test_confusion_matrix(self, spark, large, best_feature):
        diagonal_cells = (
            queries.confusion_matrix(spark, large, self.SETTINGS)
            .where("target_class = predicted_label")
            .collect()
        )
        assert sum(cell.class_rows for cell in diagonal_cells) >= 500
        assert (
            mean(cell.class_share for cell in diagonal_cells)
            >= best_feature["balanced_accuracy"] - 0.05
        )

    def test_roc_curve(self, spark, large, best_feature):
        fpr, tpr = zip(
            (0, 0),
            *to_sorted_tuples(
                queries.roc_curve(spark, large, self.SETTINGS), "fpr", "tpr"
            ),
        )
        assert np.trapezoid(tpr, fpr) >= best_feature["roc_auc"] - 0.05

    def test_walk_forward(self, spark, large, best_feature):
        (fold,) = queries.walk_forward(
            spark, large, replace(self.SETTINGS, test_end=date(2015, 12, 31))
        ).collect()
        assert (
            min(fold.train_rows, fold.test_rows) >= 500
            and fold.roc_auc >= best_feature["roc_auc"] - 0.05
        )

    def test_tuning(self, spark, large):
        (best,) = (
            queries.forest_tuning(spark, large, self.SETTINGS, [6, 12], [32])
            .where("is_best")
            .collect()
        )
        labels_sql = f"SELECT line_no, target_class AS tail FROM ({expected_sql.TAIL_LABELS}) WHERE year(report_date) = 2014"
        sql = f"SELECT * FROM ({expected_sql.UNIMPUTED_FEATURES}) JOIN ({labels_sql}) USING (line_no)"
        validation_pdf = run_sql(sql, large).to_pandas()
        negatives, positives = (
            validation_pdf[validation_pdf["tail"] == label][FEATURES].to_numpy(float)
            for label in (0, 1)
        )
        baseline_auc = (
            np.sign(positives[:, None] - negatives).mean(axis=(0, 1)).max() + 1
        ) / 2
        assert (
            min(best.fit_rows, best.validation_rows) >= 500
            and best.roc_auc >= baseline_auc - 0.05
        )


def test_predictions_are_deterministic_weighted_average_of_forests(
    spark, folder, matrix, ensemble
):
    predictions_df = queries.ensemble_predictions(spark, folder, SMALL_MODEL_SETTINGS)
    assert_same_rows(
        predictions_df,
        with_predictions(matrix.test, ensemble).select(predictions_df.columns),
    )
    for row in predictions_df.collect():
        weighted_avg = 0.8 * row.forest_probability + 0.2 * row.extra_trees_probability
        assert 0 <= weighted_avg <= 1
        assert (row.predicted_label, row.predicted_probability) == (
            weighted_avg >= 0.5,
            pytest.approx(weighted_avg, abs=1e-10),
        )


def test_ensemble_save_and_load_preserves_predictions(
    spark, matrix, ensemble, tmp_path
):
    ensemble.save(spark, str(tmp_path))
    loaded = Ensemble.load(spark, str(tmp_path))
    assert loaded.bounds == ensemble.bounds
    assert_same_rows(
        with_predictions(matrix.test, loaded), with_predictions(matrix.test, ensemble)
    )
    assert (
        RandomForestRegressionModel.load(
            str(tmp_path / "random_forest" / "0")
        ).numFeatures
        == 23
    )


def test_importance_is_highest_for_predictive_feature_and_zero_for_constant(
    spark, ensemble
):
    rows = feature_importance(spark, ensemble).orderBy("importance_rank").collect()
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    assert rows[0].feature == "earnings_yield_rank"
    assert [row.importance for row in rows] == sorted(
        (row.importance for row in rows), reverse=True
    )
    assert [sum(row[column] for row in rows) for column in (1, 2, 3)] == pytest.approx(
        [1, 1, 1]
    )
    assert [row.importance for row in rows if row.feature == "quick_ratio_rank"] == [0]


def test_new_rows_are_scored_and_ranked_without_target_return(spark, folder):
    rows = queries.score_new_rows(spark, folder, SMALL_MODEL_SETTINGS).collect()
    scores = {row.line_no: row.predicted_probability for row in rows}
    assert len(scores) == 60 and all(
        scores[-line_no] == score for line_no, score in scores.items()
    )
    ranked_rows = sorted(
        rows, key=lambda row: (-row.predicted_probability, row.line_no)
    )
    assert [row.quarter_rank for row in ranked_rows] == list(range(1, 61))


def test_backtest_picks_by_probability_among_all_reports(lines, store):
    scored_df = scoring.score_test_years(lines, SMALL_MODEL_SETTINGS)
    ranked_rows = sorted(
        scored_df.collect(), key=lambda row: (-row.predicted_probability, row.line_no)
    )
    quarters = to_sorted_tuples(scoring.backtest(scored_df, store, 0.15))
    assert [row[1:3] for row in quarters] == [(200, 30), (100, 15), (1, 1)]
    for quarter, _, pick_count, *metrics in quarters:
        returns = [
            row.target_return for row in ranked_rows if row.entry_quarter == quarter
        ]
        top_return = mean(returns[:pick_count])
        bottom_return = mean(returns[-pick_count:])
        assert metrics == pytest.approx(
            [mean(returns), top_return, bottom_return, top_return - bottom_return]
        )
    assert store[scoring.PICKS_TABLE].count() == 60 + 30 + 1


def test_walk_forward_trains_only_on_returns_known_before_test_year(tails, store):
    folds = to_sorted_tuples(
        validation.walk_forward(tails, store, SMALL_MODEL_SETTINGS)
    )
    expected_sizes = [
        (2015, 121, 60),
        (2016, 181, 30),
        (2017, 241, 1),
        (2018, 271, 0),
        (2019, 272, 0),
        (2020, 272, 0),
    ]
    assert [row[:3] for row in folds] == expected_sizes
    for year, _, _, *metrics in folds[:2]:
        predictions_df = store[validation.YEARLY_PREDICTIONS_TABLE].where(
            f"test_year = {year}"
        )
        assert metrics == pytest.approx(brute_force_metrics(predictions_df))
    assert {row[3:] for row in folds[2:]} == {(None, None, None)}


def test_tuning_holds_out_last_training_year_and_prefers_simplest_model_on_ties(tails):
    candidates = validation.tune_forest(
        tails, SMALL_MODEL_SETTINGS, [20, 25], [8, 1000]
    ).collect()
    assert {(row.fit_rows, row.validation_rows) for row in candidates} == {(121, 60)}
    assert {row.roc_auc for row in candidates if row.min_leaf_rows == 1000} == {0.5}
    assert [row[:2] for row in candidates if row.is_best] == [(20, 8)]


def test_confusion_matrix_and_roc_curve_cover_all_test_rows(
    spark, folder, matrix, ensemble
):
    predictions_df = with_predictions(matrix.test, ensemble)
    confusion_df = queries.confusion_matrix(spark, folder, SMALL_MODEL_SETTINGS).where(
        "row_count > 0"
    )
    group_cols = ["target_class", "predicted_label"]
    assert to_sorted_tuples(confusion_df, *group_cols, "row_count") == to_sorted_tuples(
        predictions_df.groupBy(group_cols).count()
    )
    curve = to_sorted_tuples(queries.roc_curve(spark, folder, SMALL_MODEL_SETTINGS))
    assert (len(curve), curve[-1][2:]) == (101, (1, 1, 46, 45))


@pytest.mark.parametrize(
    "query",
    [
        queries.random_forest,
        queries.ensemble_predictions,
        queries.importances,
        queries.confusion_matrix,
        queries.roc_curve,
        queries.score_new_rows,
        queries.portfolio_backtest,
    ],
    ids=lambda query: query.__name__,
)
def test_result_is_empty_when_training_set_lacks_a_class(spark, tmp_path, query):
    assert query(
        spark,
        write_tables(
            tmp_path, trainer_input=make_trainer_lines({2012: 1, 2015: 20, 2021: 5})
        ),
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [queries.random_forest, queries.extra_trees],
    ids=lambda query: query.__name__,
)
def test_single_forest_predicts_every_test_row_of_edge_case_data(spark, odd_dir, query):
    sql = f"SELECT line_no, target_class FROM ({expected_sql.PREPARED_MATRIX}) WHERE split = 'test'"
    predictions_df = query(spark, odd_dir, SMALL_MODEL_SETTINGS).where(
        "predicted_label = int(predicted_probability >= 0.5)"
    )
    assert_same_rows(
        predictions_df.select("line_no", "target_class"), run_sql(sql, odd_dir)
    )
