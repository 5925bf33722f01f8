"""Registry of raw table audits and the job that persists their results."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from quarterlight.plans.audit import gaps, prices, raw_data, statements
from quarterlight.plans.core.measures import MeasureMap
from quarterlight.plans.core.tables import build_daily_prices, priced_days
from quarterlight.sources.store import Replace, Store
from quarterlight.sources.tables import TableProvider


def _load_measure_map(raw: TableProvider) -> MeasureMap:
    return MeasureMap.from_table(raw["measure_map"])


AUDITS: dict[str, Callable[[TableProvider], DataFrame]] = {
    "dropped_rows": raw_data.dropped_rows,
    "quarantine": raw_data.quarantined_rows,
    "cardinality": raw_data.estimated_cardinality,
    "instrument_coverage": raw_data.instrument_coverage,
    "payload_keys": lambda raw: raw_data.profile_payload_keys(
        raw["raw_statement"], raw["measure_map"]
    ),
    "restatements": lambda raw: statements.find_restatements(
        raw["raw_statement"], _load_measure_map(raw)
    ),
    "measure_quantiles": lambda raw: statements.estimate_measure_quantiles(
        raw["raw_statement"], _load_measure_map(raw)
    ),
    "quarter_totals": lambda raw: statements.reconcile_quarter_totals(
        raw["raw_statement"], _load_measure_map(raw)
    ),
    "period_conflicts": lambda raw: statements.find_period_conflicts(
        raw["raw_statement"]
    ),
    "quarter_gaps": lambda raw: gaps.find_quarter_gaps(raw["raw_statement"]),
    "price_gaps": lambda raw: gaps.find_price_gaps(priced_days(raw["raw_price_daily"])),
    "suspect_bars": lambda raw: prices.summarize_suspect_bars(
        build_daily_prices(raw["raw_price_daily"])
    ),
    "label_windows": lambda raw: prices.audit_label_windows(
        raw["raw_statement"], raw["raw_price_daily"]
    ),
}


def run_audits(
    raw: TableProvider, store: Store, audit_names: Iterable[str] = AUDITS
) -> list[str]:
    """Run audits concurrently, write each result to ``audit_<name>`` in one commit, and return the table names."""
    writes = [Replace(f"audit_{name}", AUDITS[name](raw)) for name in audit_names]
    store.commit(*writes)
    return [write.name for write in writes]
