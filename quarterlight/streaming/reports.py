"""Assemble quarterly reports incrementally from a stream of statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterlight.market import REPORT_KEY
from quarterlight.plans.core.measures import MeasureMap
from quarterlight.plans.core.tables import (
    measures_by_period,
    filter_quarterly_statements,
)
from quarterlight.sources.partitions import BY_INSTRUMENT
from quarterlight.sources.store import Store, Upsert
from quarterlight.streaming.runner import start

REPORTS_TABLE = "assembled_report"

# Statement types required by the features, each mapped to a representative measure.
HEADLINE_MEASURES = {
    "income_statement": "revenue",
    "multiples": "pe_ratio",
    "enterprise_value": "market_cap",
    "ratios_profitability": "return_on_assets",
    "ratios_liquidity": "current_ratio",
    "ratios_credit": "total_debt_to_ebitda",
}


def assemble_reports(raw_statements: DataFrame, measures: MeasureMap) -> DataFrame:
    """Return each report's statement count and the headline measure from the latest version of each statement.

    Streaming state holds one ID and one value per statement, regardless of the number and size of its versions.
    """
    headline_measures = measures.only(
        {
            statement_type: [measure]
            for statement_type, measure in HEADLINE_MEASURES.items()
        }
    )
    statement_count = sum(
        F.col(f"has_{statement_type}").cast("int")
        for statement_type in HEADLINE_MEASURES
    )
    return measures_by_period(
        filter_quarterly_statements(raw_statements), headline_measures
    ).select(
        *REPORT_KEY,
        statement_count.alias("statement_count"),
        (statement_count == len(HEADLINE_MEASURES)).alias("is_complete"),
        *HEADLINE_MEASURES.values(),
    )


def maintain_reports(
    raw_statements: DataFrame,
    measures: MeasureMap,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``assembled_report`` table by upserting the reports updated in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        store.commit(
            Upsert(REPORTS_TABLE, batch_df, key=REPORT_KEY, layout=BY_INSTRUMENT)
        )

    return start(
        assemble_reports(raw_statements, measures),
        store,
        REPORTS_TABLE,
        upsert_batch,
        every,
        "update",
    )
