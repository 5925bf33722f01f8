"""Streaming jobs that maintain the latest prices and forward return labels from daily bars.

The stored table serves as the state. Prices are the largest dataset and can always be revised, so they are not copied
into Spark's state store. Each micro-batch reads and rewrites only the partitions for its instruments and years.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterlight.market import INSTRUMENT_KEY, PRICES, REPORT_KEY, TRADING_DAY_KEY
from quarterlight.operators.joins import broadcast_if_small, union_all
from quarterlight.operators.versions import latest_values_by_key
from quarterlight.plans.core.build import with_instrument_id
from quarterlight.plans.core.tables import get_bar_versions
from quarterlight.plans.dataset.labels import get_report_versions, with_forward_return
from quarterlight.plans.dataset.settings import DatasetSettings
from quarterlight.sources.partitions import BY_INSTRUMENT, BY_INSTRUMENT_AND_DATE
from quarterlight.sources.store import Store, Upsert
from quarterlight.sources.tables import KeyFilteredTables
from quarterlight.sources.workspace import materialize_checkpoint
from quarterlight.streaming.runner import start

LABELS_TABLE = "forward_return"
LABEL_PRICES_TABLE = "forward_return_price"

_BAR_NUMERIC_COLUMNS = ["adj_close", "raw_price_id"]


def maintain_latest_prices(
    raw_prices: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the core price table with the latest bar and a count of versions seen per instrument and day."""
    last_batch_key = f"stream.{PRICES}"

    def get_latest_bars(bars: DataFrame) -> DataFrame:
        bar = F.struct(
            *[
                name
                for name in bars.columns
                if name not in (*TRADING_DAY_KEY, "version_count")
            ]
        )
        return (
            bars.groupBy(TRADING_DAY_KEY)
            .agg(
                F.max_by(bar, "raw_price_id").alias("bar"),
                F.sum("version_count").alias("version_count"),
            )
            .select(*TRADING_DAY_KEY, "bar.*", "version_count")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Reapplying a batch would double-count versions, so commit the batch ID with its rows and skip replays.
        if batch_id <= store.note(last_batch_key, -1):
            return
        bars = get_latest_bars(batch_df)
        if PRICES in store:
            bars = materialize_checkpoint(bars)
            stored_bars = KeyFilteredTables(store, bars.select(TRADING_DAY_KEY))[
                PRICES
            ].drop("instrument_id")
            bars = get_latest_bars(union_all([bars, stored_bars]))
        change = Upsert(
            PRICES,
            with_instrument_id(bars, store),
            key=TRADING_DAY_KEY,
            layout=BY_INSTRUMENT_AND_DATE,
        )
        store.commit(change, notes={last_batch_key: batch_id})

    return start(
        get_bar_versions(raw_prices).withColumn("version_count", F.lit(1)),
        store,
        PRICES,
        upsert_batch,
        every,
    )


def maintain_forward_returns(
    raw_statements: DataFrame,
    raw_prices: DataFrame,
    store: Store,
    settings: DatasetSettings = DatasetSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a label per report, with status ``waiting`` (no entry price), ``open`` (no exit price) or ``closed``.

    A late or corrected price can shift all later exits, even for closed labels. Each micro-batch therefore recomputes
    labels from each instrument's earliest changed date and upserts those that differ. Both inputs are unioned into
    a single stream.
    """
    incoming_bars = get_bar_versions(raw_prices).select(
        *TRADING_DAY_KEY, *_BAR_NUMERIC_COLUMNS
    )
    events = union_all([get_report_versions(raw_statements, settings), incoming_bars])

    def update_labels(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize_checkpoint(
            latest_values_by_key(
                batch_df,
                [*REPORT_KEY, "trade_date"],
                "raw_price_id",
                _BAR_NUMERIC_COLUMNS,
            )
        )
        reports = batch_df.filter("report_date IS NOT NULL").select(REPORT_KEY)
        bars = changed_bars = batch_df.filter("trade_date IS NOT NULL").drop(
            "report_date"
        )
        affected_labels = None
        if LABELS_TABLE in store:
            affected_labels, stored_bars = _get_affected_labels_and_bars(
                batch_df, store
            )
            reports = reports.union(affected_labels.select(REPORT_KEY)).distinct()
            versions = union_all([bars, stored_bars])
            bars = materialize_checkpoint(
                latest_values_by_key(
                    versions, TRADING_DAY_KEY, "raw_price_id", _BAR_NUMERIC_COLUMNS
                )
            )
            changed_bars = bars.join(changed_bars, "raw_price_id", "left_semi").select(
                bars.columns
            )
        valid_prices = bars.filter("adj_close IS NOT NULL").drop("raw_price_id")
        labels = _select_label_states(
            with_forward_return(reports, valid_prices, settings)
        )
        store.commit(
            Upsert(
                LABEL_PRICES_TABLE,
                changed_bars,
                key=TRADING_DAY_KEY,
                layout=BY_INSTRUMENT_AND_DATE,
            ),
            Upsert(
                LABELS_TABLE,
                labels if affected_labels is None else labels.subtract(affected_labels),
                key=REPORT_KEY,
                layout=BY_INSTRUMENT,
            ),
        )

    return start(events, store, LABELS_TABLE, update_labels, every)


def _get_affected_labels_and_bars(
    batch_df: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the stored labels a batch may change, and the stored bars needed for them and for the batch's rows."""

    def read_affected_rows(table: str, events: DataFrame, condition: str) -> DataFrame:
        first_day = F.min(F.coalesce("trade_date", "report_date")).alias("first_day")
        affected_instruments = materialize_checkpoint(
            events.groupBy(INSTRUMENT_KEY).agg(first_day)
        ).alias("touched")
        join_conditions = [
            *[F.expr(f"own.{name} = touched.{name}") for name in INSTRUMENT_KEY],
            F.expr(condition),
        ]
        return (
            store.holding(table, affected_instruments)
            .alias("own")
            .join(
                broadcast_if_small(affected_instruments), join_conditions, "left_semi"
            )
        )

    labels = materialize_checkpoint(
        read_affected_rows(
            LABELS_TABLE,
            batch_df,
            "status != 'closed' OR target_trade_date >= first_day",
        )
    )
    return labels, read_affected_rows(
        LABEL_PRICES_TABLE,
        union_all([batch_df, labels.select(REPORT_KEY)]),
        "trade_date >= first_day",
    )


def _select_label_states(labels: DataFrame) -> DataFrame:
    status = F.when(F.isnull("entry_trade_date"), "waiting").when(
        F.isnull("target_trade_date"), "open"
    )
    return labels.select(
        *REPORT_KEY,
        status.otherwise("closed").alias("status"),
        "entry_trade_date",
        "target_trade_date",
        "target_return",
    )
