"""Streaming health metrics for a running download."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterlight.sources.store import Store, Upsert
from quarterlight.sources.vendor import RATE_LIMITED
from quarterlight.streaming.runner import start

HEALTH_TABLE = "response_health"
HEALTH_KEY_COLUMNS = ["hour_start", "data_type"]


def aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    """Count responses by outcome and sum their body sizes per UTC hour and data type.

    A log row can be redelivered arbitrarily late, so streaming deduplication keeps all of a download's IDs in state.
    """
    metrics_df = responses.select(
        "response_id",
        "data_type",
        "status_code",
        F.expr(
            "timestamp_seconds(unix_seconds(fetched_at) - pmod(unix_seconds(fetched_at), 3600)) AS hour_start"
        ),
        F.expr("coalesce(octet_length(body), 0) AS body_bytes"),
    )
    return (
        metrics_df.dropDuplicates(["response_id"])
        .groupBy(HEALTH_KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("count_if(status_code = 200) AS ok_responses"),
            F.expr(f"count_if(status_code = {RATE_LIMITED}) AS rate_limited"),
            F.expr("count_if(status_code IS NULL) AS no_answer"),
            F.expr(
                f"count_if(status_code NOT IN (200, {RATE_LIMITED})) AS other_failures"
            ),
            F.expr("sum(body_bytes) AS body_bytes"),
        )
    )


def maintain_health(
    responses: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``response_health`` table by upserting the hours updated in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        store.commit(Upsert(HEALTH_TABLE, batch_df, key=HEALTH_KEY_COLUMNS))

    return start(
        aggregate_hourly_health(responses),
        store,
        HEALTH_TABLE,
        upsert_batch,
        every,
        "update",
    )
