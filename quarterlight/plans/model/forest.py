"""Training and scoring of MLlib forests with balanced class weights.

The trees are regressors on 0/1 labels. The label variance is half the Gini impurity, so the splits match a
classifier's, and a leaf's mean is its class 1 probability. Unlike MLlib's classifier, the regression model is
broadcast to the executors rather than serialized with every task, so scoring is a plain projection.

Because the trees are independent, a forest is fitted as several subforests, each a distributed MLlib forest over
the full training set. One subforest can then run while another is idle between tree levels.

MLlib stores all nodes as objects on the driver and resends them to the tasks at every level. Large training sets
produce millions of nodes, so their forests are trained as a ``TreeTable`` instead, using the same split rules.
"""

import math
import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.plans.model.learner import ForestLearner, ForestModel
from quarterlight.plans.model.settings import FEATURES, MIN_GAIN, ForestSettings
from quarterlight.plans.model.tree_table import (
    TreeTable,
    compute_quantile_bins,
    with_mean_votes,
)
from quarterlight.session import map_concurrently, map_with_shuffle_cleanup
from quarterlight.sources.workspace import materialize_checkpoint

NUM_SUBFORESTS = 8

# Each task holds a histogram per open node, so it needs enough rows to amortize that overhead.
TRAIN_ROWS_PER_TASK = 100_000

# Above this training row count, trees are stored in a TreeTable instead of on the driver.
MAX_MLLIB_ROWS = 10_000

# Fit TreeTable forests concurrently so that one can use the cores another leaves idle between queries.
MAX_CONCURRENT_TREE_TABLES = 3

Grid = Sequence[Sequence[float]]


@dataclass(frozen=True)
class TrainingSet:
    """Weighted training rows and per-feature ranges. Row order is deterministic, so seeded fits are reproducible."""

    rows: DataFrame
    ranges: Sequence[tuple[float, float]]
    tasks: int
    row_count: int
    class_weights: Sequence[float]

    @property
    def groves_at_once(self) -> int:
        """Subforest concurrency, limited to two tasks per core because each fit holds a binned copy of the rows."""
        return math.ceil(
            2 * self.rows.sparkSession.sparkContext.defaultParallelism / self.tasks
        )


@dataclass(frozen=True)
class Subforest:
    """A subset of a forest's trees. If ``grid`` is set, features are binned as ``floor(feature * scale + shift)``."""

    trees: int
    model: ForestModel
    grid: Grid | None


@dataclass(frozen=True)
class Forest:
    """A fitted forest."""

    settings: ForestSettings
    groves: Sequence[Subforest]

    def importances(self) -> list[float]:
        """Return each feature's normalized Gini importance, or all zeros if no tree has a split."""
        gains = sum(
            subforest.model.featureImportances.toArray() * subforest.trees
            for subforest in self.groves
        )
        return (gains / (gains.sum() or 1)).tolist()


def build_training_set(train: DataFrame) -> TrainingSet | None:
    """Build a training set with balanced class weights. Return None if either class is missing."""
    summary = train.selectExpr(
        "array(count_if(target_class = 0), count_if(target_class = 1)) AS class_rows",
        f"array({', '.join(f'array(min({name}), max({name}))' for name in FEATURES)}) AS ranges",
    ).first()
    if not all(summary.class_rows):
        return None
    row_count = sum(summary.class_rows)
    class_weights = [
        row_count / (2 * class_count) for class_count in summary.class_rows
    ]
    weight = F.lit(class_weights)[F.col("target_class")]
    label = F.col("target_class").cast("double").alias("label")
    weighted_df = train.select("line_no", *FEATURES, label, weight.alias("weight"))
    num_partitions = math.ceil(row_count / TRAIN_ROWS_PER_TASK)
    sorted_df = weighted_df.repartition(num_partitions, "line_no").sortWithinPartitions(
        "line_no"
    )
    return TrainingSet(
        materialize_checkpoint(sorted_df),
        summary.ranges,
        num_partitions,
        row_count,
        class_weights,
    )


def should_use_tree_table(row_count: int) -> bool:
    """Return whether the training set is too large to keep its trees on the driver."""
    return row_count > MAX_MLLIB_ROWS


def fit_forests(
    train: TrainingSet, *forests: ForestSettings
) -> list[Forest | TreeTable]:
    """Fit the forests as tree tables on large inputs, or else as subforests, at most ``groves_at_once`` at a time."""
    spark = train.rows.sparkSession
    if should_use_tree_table(train.row_count):
        return map_with_shuffle_cleanup(
            spark,
            lambda config: _fit_table(train, config),
            forests,
            MAX_CONCURRENT_TREE_TABLES,
        )
    specs = [
        (config, i)
        for config in forests
        for i in range(min(NUM_SUBFORESTS, config.trees))
    ]
    subforests = map_concurrently(
        spark, lambda spec: _fit_subforest(train, *spec), specs, train.groves_at_once
    )
    return [
        Forest(
            config,
            [sub for (parent, _), sub in zip(specs, subforests) if parent is config],
        )
        for config in forests
    ]


def fit_to_depths(
    train: TrainingSet, settings: ForestSettings, depths: Sequence[int]
) -> Iterator[Forest | TreeTable]:
    """Return an iterator of forests for scoring, one per maximum depth in ``depths``.

    Sampling in a ``TreeTable`` is independent of the maximum depth, so only the deepest forest is fitted and the
    shallower ones reuse its upper levels.
    """
    configs = [replace(settings, max_depth=depth) for depth in depths]
    if not should_use_tree_table(train.row_count):
        return (fit_forests(train, config)[0] for config in configs)
    (deepest,) = fit_forests(train, replace(settings, max_depth=max(depths)))
    return (replace(deepest, settings=config) for config in configs)


def _fit_table(train: TrainingSet, settings: ForestSettings) -> TreeTable:
    """Fit a ``TreeTable``. Without bootstrapping, use the same random thresholds as the MLlib subforests would."""
    if settings.bootstrap:
        binnings = [compute_quantile_bins(train.rows, train.ranges, settings.bins)]
    else:
        rngs = [
            _make_rng(settings, i) for i in range(min(NUM_SUBFORESTS, settings.trees))
        ]
        grids = [_random_grid(train.ranges, settings.bins, rng) for rng in rngs]
        steps = range(1, settings.bins)
        binnings = [
            [
                [(step - shift) / scale for step in steps if scale]
                for scale, shift in grid
            ]
            for grid in grids
        ]
    return TreeTable.fit(train.rows, train.class_weights, settings, binnings)


def _make_rng(settings: ForestSettings, subforest_index: int) -> random.Random:
    return random.Random(f"{settings.seed}/{subforest_index}")


def _fit_subforest(
    train: TrainingSet, settings: ForestSettings, number: int
) -> Subforest:
    """Fit one subforest, deriving its seed and any random thresholds from the forest's seed."""
    rng = _make_rng(settings, number)
    grid = (
        None if settings.bootstrap else _random_grid(train.ranges, settings.bins, rng)
    )
    num_trees = len(range(number, settings.trees, NUM_SUBFORESTS))
    learner = ForestLearner(
        numTrees=num_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        minInfoGain=MIN_GAIN,
        featureSubsetStrategy="sqrt",
        maxBins=settings.bins,
        bootstrap=settings.bootstrap,
        weightCol="weight",
        seed=rng.getrandbits(31),
        cacheNodeIds=True,
    )
    return Subforest(
        num_trees,
        learner.fit(train.rows.select(_feature_vector(grid), "label", "weight")),
        grid,
    )


def with_probabilities(
    rows: DataFrame, forests: Mapping[str, Forest] | Mapping[str, TreeTable]
) -> DataFrame:
    """Replace the features with one column per forest, holding the class 1 probability averaged over its trees."""
    if any(isinstance(forest, TreeTable) for forest in forests.values()):
        return with_mean_votes(rows, forests)
    subforests = {
        (name, i): sub
        for name, forest in forests.items()
        for i, sub in enumerate(forest.groves)
    }
    input_cols = {
        key: f"_{key[0]}_{key[1]}" if sub.grid else "_features"
        for key, sub in subforests.items()
    }
    assembled_df = rows.withColumns(
        {input_cols[key]: _feature_vector(sub.grid) for key, sub in subforests.items()}
    )

    def sum_votes(key: tuple[str, int]) -> Column:
        return (
            subforests[key].model.prediction(assembled_df, input_cols[key])
            * subforests[key].trees
        )

    votes = dict(
        zip(subforests, map_concurrently(rows.sparkSession, sum_votes, subforests))
    )
    probabilities = [
        (
            sum(votes[name, i] for i in range(len(forest.groves)))
            / forest.settings.trees
        ).alias(name)
        for name, forest in forests.items()
    ]
    return assembled_df.select(*rows.drop(*FEATURES).columns, *probabilities)


def _random_grid(
    ranges: Sequence[tuple[float, float]], num_bins: int, rng: random.Random
) -> Grid:
    """Return a scale and shift per feature that define equal-width bins over its range, with a random offset."""
    scales = [
        (num_bins - 1) / (high - low) if high - low > 1e-300 else 0.0
        for low, high in ranges
    ]
    return [
        [scale, rng.random() - low * scale] for scale, (low, _) in zip(scales, ranges)
    ]


def _feature_vector(grid: Grid | None) -> Column:
    exprs = FEATURES
    if grid:
        exprs = [
            f"double(floor({name} * {scale!r}D + {shift!r}D))"
            for name, (scale, shift) in zip(FEATURES, grid)
        ]
    return array_to_vector(F.expr(f"array({', '.join(exprs)})")).alias("features")
