"""Incremental dataset refresh. Each row depends only on its own instrument, so only changed instruments are rebuilt."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.errors import InvalidInputError
from quarterlight.market import REPORT_KEY
from quarterlight.plans.core.views import CoreTables
from quarterlight.plans.dataset.build import DATASET, SETTINGS_NOTE, build_dataset
from quarterlight.plans.dataset.settings import DatasetSettings
from quarterlight.plans.progress import RunId, build_run_metadata
from quarterlight.sources.store import Store, Upsert
from quarterlight.sources.tables import KeyFilteredTables
from quarterlight.sources.workspace import materialize_checkpoint

_HOLDING_COLUMNS = [
    "entry_trade_date",
    "entry_adj_close",
    "target_trade_date",
    "target_adj_close",
]


def can_refresh(store: Store, settings: DatasetSettings) -> bool:
    """Return whether the store has a dataset that can be refreshed incrementally.

    Any recorded settings must match. ``max_instruments`` must be unset, since new instruments could otherwise push
    existing ones out of scope.
    """
    settings_match = store.note(SETTINGS_NOTE) in (None, settings.as_json())
    return DATASET in store and settings_match and settings.max_instruments is None


def refresh_dataset(
    core: CoreTables,
    instruments: DataFrame,
    store: Store,
    settings: DatasetSettings = DatasetSettings(),
    run_id: RunId = None,
) -> None:
    """Rebuild the given instruments from current core tables, and apply inserts, updates and deletes in one commit."""
    if not can_refresh(store, settings):
        raise InvalidInputError(
            "only a whole dataset that was built with the same settings can be refreshed"
        )
    rebuilt = build_dataset(core.of_instruments(instruments), settings)
    existing = KeyFilteredTables(store, instruments)[DATASET]
    changes = materialize_checkpoint(
        _join_old_and_new(existing, rebuilt)
        .filter(~_columns_equal(rebuilt.columns))
        .drop("old")
    )
    upserts = changes.filter("new IS NOT NULL").select("new.*")
    deletes = changes.filter("new IS NULL")
    store.commit(
        Upsert(DATASET, upserts, key=REPORT_KEY, removed=deletes.select(REPORT_KEY)),
        notes=build_run_metadata(run_id, DATASET),
    )


def compare_datasets(old_dataset: DataFrame, new_dataset: DataFrame) -> DataFrame:
    """Classify each report as added, removed, relabeled or same_label, with its old and new return and market cap."""
    action = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(_columns_equal(_HOLDING_COLUMNS), "same_label")
        .otherwise("relabeled")
    )
    metric_fields = [
        (side, name)
        for name in ("target_return", "market_cap")
        for side in ("old", "new")
    ]
    metric_columns = [
        F.col(side)[name].alias(f"{side}_{name}") for side, name in metric_fields
    ]
    return _join_old_and_new(old_dataset, new_dataset).select(
        *REPORT_KEY, action.alias("action"), *metric_columns
    )


def _join_old_and_new(old_dataset: DataFrame, new_dataset: DataFrame) -> DataFrame:
    """Full outer join on the report key, returning rows as ``old`` and ``new`` structs, null on the missing side."""
    old = old_dataset.selectExpr(*REPORT_KEY, "struct(*) AS old")
    new = new_dataset.selectExpr(*REPORT_KEY, "struct(*) AS new")
    return old.join(new, REPORT_KEY, "full")


def _columns_equal(columns: Sequence[str]) -> Column:
    """Build a null-safe equality condition on the given fields of ``old`` and ``new``.

    Fields are compared individually because an import may have widened the price types, and Spark doesn't widen
    types within structs.
    """
    return F.expr(" AND ".join(f"old.{name} <=> new.{name}" for name in columns))
