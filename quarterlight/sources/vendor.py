"""HTTP client for the vendor API, called from Spark tasks."""

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATE_LIMITED = 429

_RESPONSE_SCHEMA = (
    "attempt int, fetched_at timestamp, status_code int, error_text string, body string"
)
_REQUESTS_IN_MEMORY = 32


@dataclass(frozen=True)
class RecordLimits:
    """Maximum number of records per request."""

    prices: int = 100_000
    statements: int = 250

    def of_request(self) -> Column:
        """Return the record limit for a row's ``data_type`` and ``period``, or null for a profile request."""
        limit = F.when(F.col("data_type") == "stock-prices", self.prices)
        return limit.when(F.col("period").isNotNull(), self.statements)


@dataclass(frozen=True)
class Vendor:
    """Vendor API client, configured for ``workers`` concurrent requests, each tried up to ``attempts`` times."""

    base_url: str
    api_key: str = field(default="", repr=False)
    workers: int = 30
    attempts: int = 3
    pause_seconds: float = 30
    timeout_seconds: float = 60
    limits: RecordLimits = RecordLimits()

    def get(self, request: Mapping) -> tuple[int, str]:
        """Return the status and body for the request's ``resource`` (path and query). Raise if there is no response."""
        resource = request["resource"]
        auth_param = urllib.parse.urlencode({"apikey": self.api_key})
        url = f"{self.base_url.rstrip('/')}/{resource}{'&' if '?' in resource else '?'}{auth_param}"
        try:
            response = urllib.request.urlopen(url, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")

    def answers(self, request: Mapping) -> Iterator[dict]:
        """Yield one record per attempt, retrying after a delay on rate limits, server errors and network errors."""
        for attempt in range(1, self.attempts + 1):
            status, body, error_text = None, None, None
            try:
                status, body = self.get(request)
            except (OSError, http.client.HTTPException) as error:
                error_text = (
                    str(error).replace(self.api_key, "***")
                    if self.api_key
                    else str(error)
                )
            yield {
                "attempt": attempt,
                "fetched_at": datetime.now(timezone.utc),
                "status_code": status,
                "error_text": error_text,
                "body": body,
            }
            if status is not None and status != RATE_LIMITED and status < 500:
                return
            if status == RATE_LIMITED or attempt < self.attempts:
                time.sleep(self.pause_seconds)


def send_requests(
    requests: DataFrame, vendor: Vendor, keep_columns: list[str]
) -> DataFrame:
    """Send requests from ``vendor.workers`` tasks and return one row per attempt, with the request's ``keep_columns``.

    Requests are read-only, so task retries are safe. Materialize the result before reusing it to avoid resending them.
    """
    schema = StructType(
        [*requests.select(keep_columns).schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _REQUESTS_IN_MEMORY):
                chunk = batch.slice(start, _REQUESTS_IN_MEMORY).to_pylist()
                rows = [
                    {**request, **response}
                    for request in chunk
                    for response in vendor.answers(request)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return requests.repartition(vendor.workers, "resource").mapInArrow(
        fetch_partition, schema
    )
