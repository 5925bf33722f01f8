"""The training job: read the dataset, fit and evaluate the ensemble, and publish the reports."""

import json
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.errors import TooFewRowsError
from quarterlight.functions.expressions import literal_table
from quarterlight.market import REPORT_KEY
from quarterlight.operators.classifier_metrics import METRICS, compute_metrics
from quarterlight.plans.model.ensemble import (
    Ensemble,
    feature_importance,
    with_predictions,
)
from quarterlight.plans.model.lines import read_lines
from quarterlight.plans.model.matrix import (
    prepare_feature_matrix,
    build_ranked_tails,
    count_split_rows,
    with_split,
)
from quarterlight.plans.model.settings import ModelSettings
from quarterlight.plans.progress import RunId, build_run_metadata
from quarterlight.sources import files
from quarterlight.sources.store import Change, Export, Replace, Store, csv_export
from quarterlight.sources.workspace import materialize_checkpoint

ENSEMBLE_EXPORT = "ensemble"
PREDICTIONS_TABLE = "prediction"
PREDICTIONS_CSV = "predictions_csv"
IMPORTANCE_CSV = "feature_importance_csv"
TRAINING_REPORT = "training_report"
REPORT_FILE = "metrics.json"
SETTINGS_METADATA_KEY = "model.settings"

_HAS_MODEL_METADATA_KEY = "model.is_saved"

NUM_TOP_FEATURES = 15

# Maps each evaluated model to its probability column.
SCORE_COLUMNS = {
    "random_forest": "forest_probability",
    "extra_trees": "extra_trees_probability",
    "weighted_ensemble": "predicted_probability",
}


@dataclass(frozen=True)
class TrainingOutcome:
    """The result of a training run. ``metrics`` has an entry for each model that could be evaluated."""

    trained: bool
    train_rows: int
    test_rows: int
    metrics: dict[str, dict[str, float | None]]

    def require_trained(self) -> None:
        """Raise ``TooFewRowsError`` if training was skipped."""
        if not self.trained:
            raise TooFewRowsError(
                f"too few rows to train: {self.train_rows} train and {self.test_rows} test rows"
            )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per model, with null metrics for models that were not evaluated."""
        status = "trained" if self.trained else "too_few_rows"
        rows = [
            (
                model,
                status,
                self.train_rows,
                self.test_rows,
                *map(self.metrics.get(model, {}).get, METRICS),
            )
            for model in SCORE_COLUMNS
        ]
        metrics_ddl = ", ".join(f"{name} double" for name in METRICS)
        return literal_table(
            spark,
            rows,
            f"model string, status string, train_rows long, test_rows long, {metrics_ddl}",
        )


def train_and_report(
    dataset_path: str,
    store: Store,
    settings: ModelSettings = ModelSettings(),
    keep_model: bool = False,
    run: RunId = None,
) -> TrainingOutcome:
    """Fit both forests, evaluate them and their ensemble on the test set, and publish all outputs in one commit.

    If a split has too few rows, nothing is fitted or published. If the training set lacks a class, the predictions
    are null. ``keep_model`` also saves the ensemble for later scoring.
    """
    spark = store.spark
    tails = build_ranked_tails(
        materialize_checkpoint(read_lines(spark, dataset_path)), settings
    )
    split_sizes = count_split_rows(with_split(tails, settings))
    if min(split_sizes) < settings.min_split_rows:
        return TrainingOutcome(False, *split_sizes, {})

    matrix = prepare_feature_matrix(tails, settings)
    ensemble = Ensemble.fit(matrix, settings)
    predictions = with_predictions(matrix.test, ensemble)
    outcome = TrainingOutcome(
        True, *split_sizes, _evaluate_models(predictions, ensemble)
    )
    importance = feature_importance(spark, ensemble)
    report = _build_report_json(dataset_path, settings, outcome, importance)
    model_outputs = (
        [build_ensemble_output(ensemble, store)] if keep_model and ensemble else []
    )
    store.commit(
        *build_prediction_outputs(predictions),
        build_importance_output(importance),
        Export(
            TRAINING_REPORT,
            lambda path: files.write_new_text(spark, f"{path}/{REPORT_FILE}", report),
        ),
        *model_outputs,
        notes={
            **build_run_metadata(run, PREDICTIONS_TABLE),
            SETTINGS_METADATA_KEY: settings.as_json(),
            _HAS_MODEL_METADATA_KEY: bool(model_outputs),
        },
    )
    return outcome


def load_latest_ensemble(store: Store) -> Ensemble | None:
    """Load the latest training run's ensemble, or return None if it saved none. Never falls back to an older one."""
    return (
        Ensemble.load(store.spark, store.location(ENSEMBLE_EXPORT))
        if store.note(_HAS_MODEL_METADATA_KEY)
        else None
    )


def build_prediction_outputs(predictions: DataFrame) -> list[Change]:
    """Build the outputs for the test predictions: a table and a CSV export sorted by report date."""
    csv_rows = predictions.orderBy("report_date", "line_no").selectExpr(
        *REPORT_KEY,
        "target_class",
        "target_return",
        "predicted_label",
        "nvl2(predicted_probability, format_string('%.10f', predicted_probability), NULL) AS predicted_probability",
    )
    return [
        Replace(PREDICTIONS_TABLE, predictions),
        csv_export(PREDICTIONS_CSV, csv_rows),
    ]


def build_importance_output(importance: DataFrame) -> Change:
    """Build the CSV export of weighted feature importances, highest first."""
    return csv_export(
        IMPORTANCE_CSV,
        importance.orderBy("importance_rank").select("feature", "importance"),
    )


def build_ensemble_output(ensemble: Ensemble, store: Store) -> Change:
    """Build the export that saves the ensemble. ``Ensemble.load`` reads it back from the export's location."""
    return Export(
        ENSEMBLE_EXPORT, lambda path: ensemble.save(store.spark, path), is_report=False
    )


def _evaluate_models(
    predictions: DataFrame, ensemble: Ensemble | None
) -> dict[str, dict[str, float | None]]:
    """Compute each model's metrics. The ensemble is evaluated on the unrounded probabilities used for its labels."""
    if ensemble is None:
        return {}
    *forest_columns, ensemble_column = SCORE_COLUMNS.values()
    predictions = predictions.withColumn(
        ensemble_column, ensemble.blend(*map(F.col, forest_columns))
    )
    scores = [F.col(column).alias(model) for model, column in SCORE_COLUMNS.items()]
    unpivoted = predictions.unpivot("target_class", scores, "model", "score")
    metrics_by_model = {
        row.model: row for row in compute_metrics(unpivoted, ["model"]).collect()
    }
    return {
        model: {name: metrics_by_model[model][name] for name in METRICS}
        for model in SCORE_COLUMNS
        if model in metrics_by_model
    }


def _build_report_json(
    dataset_path: str,
    settings: ModelSettings,
    outcome: TrainingOutcome,
    importance: DataFrame,
) -> str:
    top_features = (
        importance.orderBy("importance_rank")
        .select("feature", "importance")
        .take(NUM_TOP_FEATURES)
    )
    date_fields = ["train_start", "train_end", "test_start", "test_end"]
    report = {
        "generated_at": datetime.now(timezone.utc).isoformat(timespec="seconds"),
        "dataset_path": str(dataset_path),
        **{f"{name}_date": getattr(settings, name).isoformat() for name in date_fields},
        "target_tail_fraction": settings.tail_fraction,
        "train_rows": outcome.train_rows,
        "test_rows": outcome.test_rows,
        "ensemble_weights": {
            forest.name: forest.weight
            for forest in (settings.random_forest, settings.extra_trees)
        },
        "metrics": outcome.metrics,
        "top_features": [row.asDict() for row in top_features],
    }
    return json.dumps(report, indent=2)
