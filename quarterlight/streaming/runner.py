"""Start streaming queries that write to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarterlight.sources.store import Store


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` for each micro-batch.

    ``every`` is the trigger interval, such as "1 minute". If omitted, the query processes all available data and stops.

    The checkpoint is kept in the store's folder, so restarting the same stream resumes it. Spark then replays the
    in-flight batch, so ``on_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(on_batch).trigger(**trigger).start()
