"""End-to-end pipelines that build predictions and picks from raw tables, and refresh the dataset from new loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.market import REPORT_KEY
from quarterlight.plans.core.build import build_core
from quarterlight.plans.core.increments import find_changed_instruments, resync_core
from quarterlight.plans.core.tables import CORE_TABLES
from quarterlight.plans.core.views import DerivedCore, StoredCore
from quarterlight.plans.dataset.build import (
    DATASET,
    DATASET_CSV,
    INPUT_TABLES,
    SETTINGS_NOTE,
    build_entry_year_dataset,
    export_csv,
    export_dataset,
    store_dataset,
)
from quarterlight.plans.dataset.refresh import (
    can_refresh,
    compare_datasets,
    refresh_dataset,
)
from quarterlight.plans.dataset.settings import DatasetSettings
from quarterlight.plans.load.importer import RAW_STORE_TABLES, import_sheets
from quarterlight.plans.model import training
from quarterlight.plans.model.lines import read_lines
from quarterlight.plans.model.matrix import prepare_feature_matrix, build_ranked_tails
from quarterlight.plans.model.scoring import compute_current_picks
from quarterlight.plans.model.settings import ModelSettings
from quarterlight.plans.model.training import PREDICTIONS_TABLE
from quarterlight.plans.progress import is_finished, get_last_run
from quarterlight.session import run_concurrently
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.schemas import RAW_ID_COLUMNS
from quarterlight.sources.store import Replace, Store, csv_export
from quarterlight.sources.tables import TableProvider
from quarterlight.sources.workspace import materialize_checkpoint, make_unique_path

CURRENT_PICKS = "current_pick"
CURRENT_PICKS_CSV = "picks_csv"


def run_stages(
    raw_tables: TableProvider,
    store: Store,
    run_id: str,
    dataset_settings: DatasetSettings = DatasetSettings(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the stages not yet completed for ``run_id`` and return the stored predictions.

    Each stage commits its outputs together with the run ID and its settings, so repeating the call resumes an
    interrupted run. If a stage's settings have changed, both it and the downstream stage are rerun.
    """
    _run_dataset_stage(raw_tables, store, run_id, dataset_settings)
    return _run_training_stage(store, run_id, model)


def _run_dataset_stage(
    raw_tables: TableProvider,
    store: Store,
    run_id: str,
    dataset_settings: DatasetSettings,
) -> None:
    build_core(raw_tables, store, INPUT_TABLES, run_id)
    if (
        not is_finished(store, DATASET_CSV, run_id)
        or store.note(SETTINGS_NOTE) != dataset_settings.as_json()
    ):
        export_dataset(StoredCore(store), store, dataset_settings, run_id)


def _run_training_stage(store: Store, run_id: str, model: ModelSettings) -> DataFrame:
    is_trained = (
        is_finished(store, PREDICTIONS_TABLE, run_id)
        and store.note(training.SETTINGS_METADATA_KEY) == model.as_json()
    )
    if not is_trained or store.last_change([PREDICTIONS_TABLE]) < store.last_change(
        [DATASET_CSV]
    ):
        training.train_and_report(
            store.location(DATASET_CSV), store, model, keep_model=True, run=run_id
        ).require_trained()
    return store[PREDICTIONS_TABLE]


def pick_stocks(
    raw_tables: TableProvider,
    store: Store,
    run_id: str,
    year: int,
    dataset_settings: DatasetSettings = DatasetSettings(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the stages of ``run_stages``, then score and export the reports with an entry date in ``year``.

    Scoring uses the run's saved model. Most of these reports are excluded from the dataset because their return
    isn't known yet, so they are materialized separately, in parallel with training.
    """
    _run_dataset_stage(raw_tables, store, run_id, dataset_settings)
    entry_year_dataset = build_entry_year_dataset(
        StoredCore(store), year, dataset_settings
    )
    _, candidates = run_concurrently(
        store.spark,
        lambda: _run_training_stage(store, run_id, model),
        lambda: materialize_checkpoint(entry_year_dataset),
    )
    if ensemble := training.load_latest_ensemble(store):
        bounds = ensemble.bounds
    else:
        bounds = prepare_feature_matrix(
            build_ranked_tails(
                read_lines(store.spark, store.location(DATASET_CSV)), model
            ),
            model,
        ).bounds
    picks = materialize_checkpoint(
        compute_current_picks(candidates, bounds, ensemble, model.tail_fraction)
    )
    sorted_picks = picks.orderBy("entry_quarter", "quarter_rank", *REPORT_KEY)
    store.commit(
        Replace(CURRENT_PICKS, picks), csv_export(CURRENT_PICKS_CSV, sorted_picks)
    )
    return store[CURRENT_PICKS]


def refresh_downstream_tables(
    store: Store, settings: DatasetSettings = DatasetSettings()
) -> None:
    """Incrementally refresh a store's core tables, dataset and CSV export from its raw tables.

    Each output records the raw table version it was built from, and only instruments changed by later imports are
    recomputed. Outputs with no recorded version, or built with a different measure map or settings, are fully
    rebuilt. Repeating the call resumes an interrupted refresh.
    """
    raw_version = store.last_change([*RAW_ID_COLUMNS, "source_file", "measure_map"])

    def find_stale_instruments(*outputs: str) -> DataFrame | None:
        synced_version, *other_versions = {
            get_last_run(store, output) for output in outputs
        }
        if (
            other_versions
            or not isinstance(synced_version, int)
            or synced_version < store.last_change(["measure_map"])
        ):
            return None
        return find_changed_instruments(store.as_of(synced_version), store)

    if not all(is_finished(store, table, raw_version) for table in CORE_TABLES):
        if (instruments := find_stale_instruments(*CORE_TABLES)) is None:
            build_core(store, store, run=raw_version)
        else:
            resync_core(store, store, instruments, run=raw_version)
    if (
        not can_refresh(store, settings)
        or (instruments := find_stale_instruments(DATASET)) is None
    ):
        export_dataset(StoredCore(store), store, settings, raw_version)
    elif not is_finished(store, DATASET_CSV, raw_version):
        refresh_dataset(StoredCore(store), instruments, store, settings, raw_version)
        export_csv(store, raw_version)


def raw_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on a folder of raw tables with no minimum split size, and return the test set predictions."""
    store = Store.fresh(spark, "end-to-end")
    predictions = run_stages(
        TableFolder(spark, data_dir),
        store,
        "first",
        model=ModelSettings(min_split_rows=0),
    )
    return predictions.select(
        *REPORT_KEY,
        "target_class",
        "target_return",
        "predicted_label",
        "predicted_probability",
    )


def raw_to_current_picks(
    spark: SparkSession, data_dir: str, year: int = 2025, output: str | None = None
) -> DataFrame:
    """Train on a folder of raw tables and pick stocks for ``year``. All generated reports are written to ``output``."""
    root = make_unique_path(spark, "end-to-end")
    store = Store(spark, root, output=output or f"{root}/output")
    return pick_stocks(
        TableFolder(spark, data_dir),
        store,
        "first",
        year,
        model=ModelSettings(min_split_rows=0),
    )


def sheets_to_dataset_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import pending sheets, replacing earlier loads, and return a row-level comparison of the old and new dataset."""
    folder = TableFolder(spark, data_dir)
    store = Store.fresh(spark, "end-to-end")
    store.adopt(folder, [*RAW_STORE_TABLES, "measure_map"])
    old_dataset = store_dataset(DerivedCore(store), store)
    batch = import_sheets(folder.spread("sheet_file"), store, data_dir)
    refresh_dataset(
        DerivedCore(store), find_changed_instruments(batch.before, batch.after), store
    )
    return compare_datasets(old_dataset, store[DATASET])
