"""Weighted ensemble of a random forest and extra trees, with the preprocessing state needed to score new rows."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.errors import InvalidInputError
from quarterlight.functions.expressions import literal_table
from quarterlight.operators.classifier_metrics import predicted_label
from quarterlight.plans.model.bounds import Bounds
from quarterlight.plans.model.forest import (
    Forest,
    Subforest,
    fit_forests,
    build_training_set,
    with_probabilities,
)
from quarterlight.plans.model.learner import ForestModel
from quarterlight.plans.model.matrix import FeatureMatrix
from quarterlight.plans.model.settings import FEATURES, ForestSettings, ModelSettings
from quarterlight.plans.model.tree_table import TreeTable
from quarterlight.session import map_concurrently
from quarterlight.sources import files
from quarterlight.sources.workspace import materialize_checkpoint

_METADATA_FILE = "ensemble.json"


@dataclass(frozen=True)
class Ensemble:
    """Both fitted forests, plus the imputation values and clipping bounds computed from their training data."""

    random_forest: Forest | TreeTable
    extra_trees: Forest | TreeTable
    bounds: dict[str, Bounds]

    @classmethod
    def fit(cls, matrix: FeatureMatrix, settings: ModelSettings) -> "Ensemble | None":
        """Fit both forests on the training split. Return None if either class is missing from it."""
        train = build_training_set(matrix.train)
        if train is None:
            return None
        return cls(
            *fit_forests(train, settings.random_forest, settings.extra_trees),
            matrix.bounds,
        )

    def blend(self, random_forest_value, extra_trees_value):
        """Return the weighted sum of the two forests' values, which may be numbers or columns."""
        rf_settings = self.random_forest.settings
        et_settings = self.extra_trees.settings
        return (
            rf_settings.weight * random_forest_value
            + et_settings.weight * extra_trees_value
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, then a metadata file with the weights, feature order, medians and bounds."""

        def save_forest(forest: Forest | TreeTable) -> dict:
            forest_dir = f"{path}/{forest.settings.name}"
            settings = asdict(forest.settings)
            if isinstance(forest, TreeTable):
                forest.trees.write.parquet(forest_dir)
                return {"settings": settings, "binnings": forest.binnings}
            subforests = forest.groves
            map_concurrently(
                spark,
                lambda i: subforests[i].model.save(f"{forest_dir}/{i}"),
                range(len(subforests)),
            )
            return {
                "settings": settings,
                "grids": [subforest.grid for subforest in subforests],
            }

        metadata = {
            "features": FEATURES,
            "bounds": {name: bounds._asdict() for name, bounds in self.bounds.items()},
            "forests": [save_forest(self.random_forest), save_forest(self.extra_trees)],
        }
        files.write_new_text(
            spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        """Load an ensemble written by ``save``."""
        files.require(spark, f"{path}/{_METADATA_FILE}", "saved model")
        metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
        if metadata["features"] != FEATURES:
            raise InvalidInputError(f"the model in {path} was fitted on other features")

        def load_forest(entry: dict) -> Forest | TreeTable:
            settings = ForestSettings(**entry["settings"])
            if "binnings" in entry:
                return TreeTable.load(
                    spark, f"{path}/{settings.name}", settings, entry["binnings"]
                )
            model_dirs = [
                f"{path}/{settings.name}/{i}" for i in range(len(entry["grids"]))
            ]
            models = map_concurrently(spark, ForestModel.load, model_dirs)
            return Forest(
                settings,
                [
                    Subforest(m.getNumTrees, m, grid)
                    for m, grid in zip(models, entry["grids"])
                ],
            )

        bounds = {name: Bounds(**values) for name, values in metadata["bounds"].items()}
        return cls(*map(load_forest, metadata["forests"]), bounds)


def with_predictions(df: DataFrame, ensemble: Ensemble | None) -> DataFrame:
    """Replace the features with each forest's probability, the predicted label and the blended probability.

    The features must already be imputed and clipped. If ``ensemble`` is None, all four columns are null.
    """
    prob_cols = ["forest_probability", "extra_trees_probability"]
    if ensemble is None:
        probability = F.lit(None).cast("double")
        scored_df = df.drop(*FEATURES).withColumns(
            dict.fromkeys(prob_cols, probability)
        )
    else:
        probability = ensemble.blend(*map(F.col, prob_cols))
        scored_df = with_probabilities(
            df, dict(zip(prob_cols, [ensemble.random_forest, ensemble.extra_trees]))
        )
    predictions = {
        "predicted_label": predicted_label(probability),
        "predicted_probability": F.round(probability, 10),
    }
    return materialize_checkpoint(scored_df.withColumns(predictions))


def feature_importance(spark: SparkSession, ensemble: Ensemble | None) -> DataFrame:
    """Rank features by descending weighted importance, breaking ties by the model's feature order.

    If ``ensemble`` is None, the result is empty.
    """
    scores = (
        zip(
            FEATURES,
            ensemble.random_forest.importances(),
            ensemble.extra_trees.importances(),
        )
        if ensemble
        else []
    )
    ranked = sorted(
        ((name, rf, et, ensemble.blend(rf, et)) for name, rf, et in scores),
        key=lambda row: -row[-1],
    )
    return literal_table(
        spark,
        [(*row, rank) for rank, row in enumerate(ranked, 1)],
        "feature string, forest_importance double, extra_trees_importance double, importance double, "
        "importance_rank int",
    )
