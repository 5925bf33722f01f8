"""Tests for table-backed forests: parity with MLlib trees and behavior in the jobs that use them."""

import threading
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from quarterlight.plans import end_to_end
from quarterlight.plans.model import expected_sql, forest, nodes, queries, tree_table
from quarterlight.plans.model.settings import FEATURES, ModelSettings
from quarterlight.plans.model.tree_table import TreeTable, compute_quantile_bins
from quarterlight.sources.folder import TableFolder
from tests.comparing import run_sql, to_sorted_tuples
from tests.tables import SMALL_MODEL_SETTINGS, make_trainer_lines, write_tables

SHALLOW_TREE_CONFIG = replace(
    SMALL_MODEL_SETTINGS,
    random_forest=replace(SMALL_MODEL_SETTINGS.random_forest, trees=200, max_depth=3),
    extra_trees=replace(SMALL_MODEL_SETTINGS.extra_trees, trees=200, max_depth=3),
)


@pytest.fixture(autouse=True)
def trees_only_in_tables(monkeypatch):
    monkeypatch.setattr(forest, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(tree_table, "ROWS_PER_BLOCK", 800)
    monkeypatch.delattr(forest, "ForestLearner")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    lines = make_trainer_lines({2012: 1700, 2014: 1700, 2015: 1700, 2021: 30})
    unlabeled_duplicates = [
        line | {"line_no": -line["line_no"], "target_return": None}
        for line in lines[-30:]
    ]
    return write_tables(
        tmp_path_factory.mktemp("trees"), trainer_input=lines + unlabeled_duplicates
    )


@pytest.fixture(scope="module")
def best_feature(folder):
    baselines = run_sql(expected_sql.FACTOR_BASELINES, folder)
    return {
        metric: max(baselines[metric].to_pylist())
        for metric in ("balanced_accuracy", "roc_auc")
    }


def test_multi_block_tree_matches_mllib_without_sampling(spark, monkeypatch):
    """Only the root's candidate features vary, so both learners choose among the same splits."""
    settings = replace(SMALL_MODEL_SETTINGS.extra_trees, trees=1, max_depth=1)
    candidate_features = [
        FEATURES[index] for index in nodes._sample_features(settings, 0, 0, 1).ravel()
    ]
    feature_exprs = [
        f"double(pmod(xxhash64(id, '{name}'), {20 if name in candidate_features else 1})) AS {name}"
        for name in FEATURES
    ]
    target = F.expr(
        f"int({candidate_features[1]} + 2 * {candidate_features[3]} + pmod(xxhash64(line_no), 30) > 55)"
    )
    df = spark.range(2000).selectExpr("id AS line_no", *feature_exprs)
    train = forest.build_training_set(df.withColumn("target_class", target))
    table_model = TreeTable.fit(
        train.rows,
        train.class_weights,
        settings,
        [compute_quantile_bins(train.rows, train.ranges, 32)],
    )
    features_df = train.rows.withColumn("features", array_to_vector(F.array(*FEATURES)))
    mllib_model = DecisionTreeRegressor(
        maxDepth=1, minInstancesPerNode=6, weightCol="weight"
    ).fit(features_df)
    actual = dict(
        to_sorted_tuples(
            forest.with_probabilities(train.rows, {"share": table_model}),
            "line_no",
            "share",
        )
    )
    assert actual == pytest.approx(
        dict(
            to_sorted_tuples(
                mllib_model.transform(features_df), "line_no", "prediction"
            )
        )
    )
    assert (
        table_model.importances() == mllib_model.featureImportances.toArray().tolist()
    )
    assert (
        forest.with_probabilities(train.rows.limit(0), {"share": table_model}).collect()
        == []
    )


def test_deep_splits_match_mllib_without_feature_subsampling(spark, monkeypatch):
    monkeypatch.setattr(nodes, "_FEATURES_TRIED", len(FEATURES))
    settings = replace(SMALL_MODEL_SETTINGS.extra_trees, max_depth=5, min_leaf_rows=150)
    weights = [0.7, 1.9]
    rng = np.random.default_rng(1)
    bins = rng.integers(20, size=(6000, len(FEATURES) + 1), dtype=np.uint8)
    bins[:, -1] = bins[:, :4].sum(axis=1) + rng.normal(0, 25, len(bins)) > 50
    tree, gains = nodes.ROOT, 0
    for depth in range(settings.max_depth):
        counts = sum(
            nodes.compute_histograms(tree, block, settings, 0, block_id, depth)
            for block_id, block in enumerate(np.split(bins, 3))
        )
        tree, level_gains = nodes.split(
            tree, counts.astype(int), settings, weights, 0, depth
        )
        gains += level_gains
    rows = [
        (index, row[:-1], row[-1], weights[int(row[-1])])
        for index, row in enumerate(bins.astype(float).tolist())
    ]
    rows = spark.createDataFrame(
        rows, "at int, features array<double>, label double, weight double"
    )
    rows = rows.withColumn("features", array_to_vector("features"))
    mllib_model = DecisionTreeRegressor(
        maxDepth=5, minInstancesPerNode=150, weightCol="weight"
    ).fit(rows)
    actual = tree["share"][
        nodes.find_leaf_nodes(tree, bins, np.arange(len(bins)), settings.max_depth)
    ]
    assert dict(enumerate(actual.tolist())) == pytest.approx(
        dict(to_sorted_tuples(mllib_model.transform(rows), "at", "prediction"))
    )
    assert gains / gains.sum() == pytest.approx(
        mllib_model.featureImportances.toArray()
    )


def test_bootstrap_preserves_row_count_and_is_seeded_per_tree():
    bins = np.zeros((5000, len(FEATURES) + 1), np.uint8)
    bins[::2, -1] = 1
    class_counts = [
        nodes.compute_histograms(
            nodes.ROOT, bins, SMALL_MODEL_SETTINGS.random_forest, tree_id, 0, 0
        )[[0, 32]]
        for tree_id in (0, 0, 1)
    ]
    assert [counts.sum() for counts in class_counts] == [5000] * 3
    assert class_counts[0][0] == class_counts[1][0] != class_counts[2][0]


def test_histogram_peak_memory_is_below_block_size():
    bins = np.random.default_rng(2).integers(
        2, size=(400_000, len(FEATURES) + 1), dtype=np.uint8
    )
    tracemalloc.start()
    counts = nodes.compute_histograms(
        nodes.ROOT, bins, SMALL_MODEL_SETTINGS.extra_trees, 0, 0, 0
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    candidate_features = nodes._sample_features(
        SMALL_MODEL_SETTINGS.extra_trees, 0, 0, 1
    ).ravel()
    expected = [
        np.bincount(32 * bins[:, -1] + bins[:, feature], minlength=64)
        for feature in candidate_features
    ]
    assert counts.tolist() == np.concatenate(expected).tolist() and peak < bins.nbytes


def test_confusion_matrix(spark, folder, best_feature):
    diagonal = (
        queries.confusion_matrix(spark, folder, SHALLOW_TREE_CONFIG)
        .filter("target_class = predicted_label")
        .collect()
    )
    assert [cell.class_rows for cell in diagonal] == [255, 255]
    assert (
        np.mean([cell.class_share for cell in diagonal])
        >= best_feature["balanced_accuracy"] - 0.05
    )


def test_extra_trees(spark, folder):
    rows = queries.extra_trees(spark, folder, SHALLOW_TREE_CONFIG).collect()
    assert len({row.line_no for row in rows}) == len(rows) == 510
    negative_mean, positive_mean = (
        np.mean(
            [row.predicted_probability for row in rows if row.target_class == label]
        )
        for label in (0, 1)
    )
    assert 0 < negative_mean < 0.5 < positive_mean < 1


def test_ensemble_probability_is_weighted_average(spark, folder):
    rows = queries.ensemble_predictions(spark, folder, SHALLOW_TREE_CONFIG).collect()
    expected = [
        0.8 * row.forest_probability + 0.2 * row.extra_trees_probability for row in rows
    ]
    assert len(rows) == 510 and [
        row.predicted_probability for row in rows
    ] == pytest.approx(expected, abs=1e-10)


def test_tuning(spark, folder):
    small_leaf_result, large_leaf_result = to_sorted_tuples(
        queries.forest_tuning(spark, folder, SHALLOW_TREE_CONFIG, [2], [8, 1000]),
        "min_leaf_rows",
        "roc_auc",
    )
    assert small_leaf_result[1] > 0.7 and large_leaf_result == (1000, 0.5)


def test_tuning_reuses_one_forest_per_leaf_size_across_depths(
    spark, folder, monkeypatch
):
    fitted_depths = []
    original_fit = forest._fit_table
    monkeypatch.setattr(
        forest,
        "_fit_table",
        lambda train, settings: (
            fitted_depths.append(settings.max_depth),
            original_fit(train, settings),
        )[1],
    )
    shallow, deep = to_sorted_tuples(
        queries.forest_tuning(spark, folder, SHALLOW_TREE_CONFIG, [2, 4], [8]),
        "max_depth",
        "roc_auc",
    )
    assert fitted_depths == [4] and shallow[1] != deep[1]
    assert to_sorted_tuples(
        queries.forest_tuning(spark, folder, SHALLOW_TREE_CONFIG, [2], [8]),
        "max_depth",
        "roc_auc",
    ) == [shallow]


def test_importances(spark, folder):
    rows = (
        queries.importances(spark, folder, SHALLOW_TREE_CONFIG)
        .orderBy("importance_rank")
        .collect()
    )
    assert rows[0].feature == "earnings_yield_rank"
    assert [sum(row[column] for row in rows) for column in (1, 2, 3)] == pytest.approx(
        [1, 1, 1]
    )
    assert [row.importance for row in rows if row.feature == "quick_ratio_rank"] == [0]


def test_backtest(spark, folder):
    (quarter,) = queries.portfolio_backtest(
        spark, folder, SHALLOW_TREE_CONFIG
    ).collect()
    assert (quarter.candidate_rows, quarter.pick_rows) == (1700, 255)
    assert quarter.bottom_return < quarter.mean_return < quarter.top_return


def test_roc_curve(spark, folder, best_feature):
    fpr, tpr = zip(
        (0, 0),
        *to_sorted_tuples(
            queries.roc_curve(spark, folder, SHALLOW_TREE_CONFIG), "fpr", "tpr"
        ),
    )
    assert len(fpr) == 102 and np.trapezoid(tpr, fpr) >= best_feature["roc_auc"] - 0.05


def test_walk_forward(spark, folder, best_feature):
    (fold,) = queries.walk_forward(
        spark, folder, ModelSettings(test_end=SMALL_MODEL_SETTINGS.test_start)
    ).collect()
    assert (
        min(fold.train_rows, fold.test_rows) >= 500
        and fold.roc_auc >= best_feature["roc_auc"] - 0.05
    )


def test_training_job(spark, folder, best_feature):
    rows = queries.train_and_evaluate(spark, folder, SHALLOW_TREE_CONFIG).collect()
    assert [row[1:4] for row in rows] == [("trained", 1020, 510)] * 3
    assert min(row.roc_auc for row in rows) >= best_feature["roc_auc"] - 0.05


def test_scores_match_after_reload_and_across_duplicate_rows(
    spark, folder, monkeypatch
):
    fitted_ensembles = []
    original_save = queries.Ensemble.save
    monkeypatch.setattr(
        queries.Ensemble,
        "save",
        lambda ensemble, *args: (
            fitted_ensembles.append(ensemble),
            original_save(ensemble, *args),
        ),
    )
    scores = dict(
        to_sorted_tuples(
            queries.score_new_rows(spark, folder, SHALLOW_TREE_CONFIG),
            "line_no",
            "predicted_probability",
        )
    )
    assert len(scores) == 60 and all(
        scores[-line_no] == score for line_no, score in scores.items()
    )
    expected_df = queries.scoring.score_lines(
        queries._load_typed_lines(spark, folder).filter("year(report_date) > 2020"),
        fitted_ensembles[0],
    )
    assert (
        dict(to_sorted_tuples(expected_df, "line_no", "predicted_probability"))
        == scores
    )


def test_random_forest_is_deterministic(spark, folder):
    first, second = (
        to_sorted_tuples(queries.random_forest(spark, folder, SHALLOW_TREE_CONFIG))
        for _ in range(2)
    )
    assert len(first) == 510 and first == second


def test_single_block_fit_avoids_per_level_queries(spark, monkeypatch):
    staged_dfs = []
    original_staged = tree_table.staged
    monkeypatch.setattr(
        tree_table, "staged", lambda df: (staged_dfs.append(df), original_staged(df))[1]
    )
    feature_exprs = [f"double(id % 8) AS {name}" for name in FEATURES]
    train = forest.build_training_set(
        spark.range(400).selectExpr(
            "id AS line_no", "int(id % 2) AS target_class", *feature_exprs
        )
    )
    (table_model,) = forest.fit_forests(
        train, replace(SMALL_MODEL_SETTINGS.random_forest, trees=4, max_depth=8)
    )
    scored_df = forest.with_probabilities(train.rows, {"share": table_model})
    assert (
        set(to_sorted_tuples(scored_df, "label", "share")) == {(0, 0), (1, 1)}
        and len(staged_dfs) == 1
    )


def test_current_picks(spark, store, sample_dir):
    raw_tables = TableFolder(spark, sample_dir)
    settings = replace(SHALLOW_TREE_CONFIG, min_split_rows=0)
    picks = end_to_end.pick_stocks(
        raw_tables, store, "first", 2025, model=settings
    ).collect()
    assert isinstance(
        end_to_end.training.load_latest_ensemble(store).extra_trees, TreeTable
    )
    assert any(row.is_pick for row in picks) and all(
        0 <= row.predicted_probability <= 1 for row in picks
    )


def make_noisy_bins(num_rows):
    rng = np.random.default_rng(3)
    bins = rng.integers(32, size=(num_rows, len(FEATURES) + 1), dtype=np.uint8)
    bins[:, -1] = bins[:, :-1].sum(axis=1) + rng.normal(0, 40, num_rows) > 15.5 * len(
        FEATURES
    )
    return bins


@pytest.mark.parametrize(
    "settings",
    [ModelSettings().random_forest, ModelSettings().extra_trees],
    ids=lambda s: s.name,
)
def test_single_block_fit_scans_once_per_level_and_matches_reference_tree(
    settings, monkeypatch
):
    bins = make_noisy_bins(20_000)
    weights = [0.9, 1.1]
    tree = nodes.ROOT
    gains = 0
    for depth in range(settings.max_depth):
        counts = nodes.compute_histograms(tree, bins, settings, 5, 0, depth)
        tree, level_gains = nodes.split(
            tree, counts.astype(int), settings, weights, 5, depth
        )
        gains += level_gains
    lookup_counts, original_at = [], nodes._at
    monkeypatch.setattr(
        nodes,
        "_at",
        lambda array, indices: (
            lookup_counts.append(len(indices) * (array is bins)),
            original_at(array, indices),
        )[1],
    )
    (tree_record,) = tree_table._fit_single_block_trees(
        settings, weights, 0, bins, [(5, nodes.ROOT)]
    )
    assert (
        tree_record["nodes"] == tree.tobytes()
        and tree_record["gains"].tolist() == gains.tolist()
    )
    assert sum(lookup_counts) <= len(bins) * settings.max_depth * (
        nodes._FEATURES_TRIED + 2
    )


def test_small_node_split_peak_memory_is_close_to_histogram_size():
    settings = replace(SMALL_MODEL_SETTINGS.extra_trees, min_leaf_rows=6)
    tree = nodes.ROOT.repeat(2000)
    counts = np.zeros((nodes._FEATURES_TRIED, 2, len(tree), settings.bins), np.int64)
    counts[:, 0, :, 3] = counts[:, 1, :, 20] = 7
    tracemalloc.start()
    split_tree, _ = nodes.split(tree, counts.ravel(), settings, [1, 1], 0, 11)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        set(split_tree["cut"][:2000]) == {3}
        and split_tree["share"][2000:].tolist() == [0, 1] * 2000
    )
    assert (
        split_tree["feature"][:2000].tolist()
        == nodes._sample_features(settings, 0, 11, 2000)[0].tolist()
    )
    assert peak < 1.5 * counts.nbytes


@pytest.mark.parametrize("depth", [2, 12])
def test_scoring_uses_per_row_bin_lookups_only_at_deeper_levels(depth, monkeypatch):
    bins = make_noisy_bins(20_000)
    settings = ModelSettings().random_forest
    tree_records = [
        next(
            tree_table._fit_single_block_trees(
                settings, [1, 1], 0, bins[:num_rows], [(0, nodes.ROOT)]
            )
        )
        for num_rows in (9, 70, 20_000)
    ]
    trees = [
        np.frombuffer(record["nodes"], nodes.NODE_DTYPE) for record in tree_records
    ]
    expected = sum(
        tree["share"].astype(float)[
            nodes.find_leaf_nodes(tree, bins, np.arange(20_000), depth)
        ]
        for tree in trees
    )
    lookup_counts, original_at = [], nodes._at
    monkeypatch.setattr(
        nodes,
        "_at",
        lambda array, indices: (
            lookup_counts.append(len(indices) * (array.ndim - 1)),
            original_at(array, indices),
        )[1],
    )
    (actual,) = tree_table._sum_bundle_votes(
        replace(settings, max_depth=depth), 0, bins, enumerate(trees)
    )
    assert (
        actual["votes"] == expected.tobytes()
        and sum(lookup_counts) < 0.6 * len(trees) * len(bins) * depth
    )


@pytest.fixture
def forests_in_pairs(spark, monkeypatch):
    """Block each forest fit until a second one starts, then verify the session's shuffle cleanup setting is preserved."""
    barrier = threading.Barrier(2, timeout=120)
    original_fit = forest._fit_table
    original_setting = get_shuffle_cleanup_setting(spark)
    monkeypatch.setattr(
        forest, "_fit_table", lambda *args: (barrier.wait(), original_fit(*args))[1]
    )
    yield
    assert get_shuffle_cleanup_setting(spark) == original_setting


def get_shuffle_cleanup_setting(spark):
    return spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")


def test_forests_train_concurrently(spark, forests_in_pairs):
    feature_exprs = [f"double(id % 2) AS {name}" for name in FEATURES]
    train = forest.build_training_set(
        spark.range(900).selectExpr(
            "id AS line_no", "int(id % 2) AS target_class", *feature_exprs
        )
    )
    forest_settings = [
        replace(settings, trees=2, max_depth=2)
        for settings in (
            SMALL_MODEL_SETTINGS.random_forest,
            SMALL_MODEL_SETTINGS.extra_trees,
        )
    ]
    first, second = forest.fit_forests(train, *forest_settings)
    scored_df = forest.with_probabilities(
        train.rows, {"first": first, "second": second}
    )
    assert [first.settings, second.settings] == forest_settings
    assert set(to_sorted_tuples(scored_df, "label", "first", "second")) == {
        (0, 0, 0),
        (1, 1, 1),
    }


def test_walk_forward_folds_train_concurrently(spark, tmp_path, forests_in_pairs):
    folder = write_tables(
        tmp_path, trainer_input=make_trainer_lines({2012: 400, 2015: 100, 2016: 200})
    )
    settings = replace(
        SHALLOW_TREE_CONFIG, test_end=SHALLOW_TREE_CONFIG.test_end.replace(year=2016)
    )
    folds = to_sorted_tuples(
        queries.walk_forward(spark, folder, settings),
        "test_year",
        "test_rows",
        "roc_auc",
    )
    assert [fold[:2] for fold in folds] == [(2015, 30), (2016, 60)] and min(
        fold[2] for fold in folds
    ) > 0.5


def test_column_major_histograms_match_row_major():
    bins = make_noisy_bins(300)
    settings = ModelSettings().random_forest
    tree = nodes.ROOT
    for depth in range(6):
        counts = nodes.compute_histograms(tree, bins, settings, 0, 0, depth)
        assert (
            nodes.compute_histograms(
                tree, bins, settings, 0, 0, depth, bins.T.copy()
            ).tolist()
            == counts.tolist()
        )
        tree, _ = nodes.split(tree, counts, settings, [1, 1], 0, depth)
