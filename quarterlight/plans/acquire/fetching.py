"""Send planned requests to the vendor and log every response. Later runs send only the pending requests."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.errors import VendorError
from quarterlight.functions.expressions import literal_table, with_column_no_inline
from quarterlight.functions.json_text import array_of_objects
from quarterlight.market import EXCHANGES
from quarterlight.operators.ordering import with_row_numbers
from quarterlight.plans.acquire.planning import (
    CALL_KEY,
    REQUEST_KEY,
    build_transcript_plan,
)
from quarterlight.plans.acquire.saving import (
    DOWNLOADS,
    find_truncated_downloads,
    logged_record_limit,
)
from quarterlight.sources.schemas import SCHEMAS
from quarterlight.sources.store import Append, Store
from quarterlight.sources.vendor import Vendor, send_requests
from quarterlight.sources.workspace import materialize_checkpoint, staged

REQUESTS_PER_COMMIT = 250_000

# SQL expressions that build the vendor's API resource paths.
_TICKER = "replace(url_encode(ticker), '+', '%20')"
_LISTING_RESOURCE = "'tickers/search/exchange/' || url_encode(exchange_code)"
_MARKET_DATA_RESOURCE = f"""CASE
    WHEN data_type = 'stock-prices' THEN format_string('stock-prices/%s?limit=%d', {_TICKER}, record_limit)
    WHEN period IS NULL THEN format_string('company/%s/%s', data_type, {_TICKER})
    ELSE format_string('fundamental/%s/%s?period=%s&limit=%d', data_type, {_TICKER}, period, record_limit) END"""
_TRANSCRIPT_RESOURCE = f"format_string('company/earnings-calls/transcript/%s?year=%d&quarter=%d', {_TICKER}, call_year, call_quarter)"


def fetch_listing(
    vendor: Vendor, store: Store, exchanges: Sequence[str] = EXCHANGES
) -> DataFrame:
    """Overwrite ``ticker_listing`` with the vendor's current listing. If any exchange fails, the table is unchanged."""
    requests = literal_table(
        store.spark, [(code,) for code in exchanges], "exchange_code string"
    )
    responses = send_requests(
        requests.withColumn("resource", F.expr(_LISTING_RESOURCE)),
        vendor,
        ["exchange_code"],
    )
    securities = F.when(F.col("status_code") == 200, array_of_objects(F.col("body")))
    exchange_listings = materialize_checkpoint(
        responses.select("exchange_code", securities.alias("securities"))
    ).dropna()
    if failed_exchanges := requests.subtract(
        exchange_listings.select("exchange_code")
    ).take(len(exchanges)):
        raise VendorError(
            f"the vendor sent no listing for {', '.join(sorted(code for code, in failed_exchanges))}"
        )
    listing = exchange_listings.selectExpr(
        "exchange_code", "explode(securities) AS security"
    ).selectExpr(
        "security['symbol'] AS symbol",
        "exchange_code",
        "security['name'] AS company_name",
        "security['exchange_name'] AS exchange_name",
        "security['type'] AS security_type",
    )
    return store.put("ticker_listing", listing)


def fetch_market_data(requests: DataFrame, vendor: Vendor, store: Store) -> None:
    """Send the requests that have no complete response in ``api_response``, and append the responses to it.

    Each response is logged with its ``record_limit``. One that hit a limit lower than the current one is incomplete.
    """
    store.declare({"api_response": SCHEMAS["api_response"]})
    pending = requests.withColumn("request", F.struct(*REQUEST_KEY)).join(
        _get_completed_requests(vendor, store), "request", "left_anti"
    )
    pending = pending.drop("request").withColumn(
        "record_limit", vendor.limits.of_request()
    )
    pending = pending.withColumn("resource", F.expr(_MARKET_DATA_RESOURCE))
    _send_and_log(
        pending, [*REQUEST_KEY, "record_limit"], vendor, store, "api_response"
    )


def fetch_transcripts(tickers: DataFrame, vendor: Vendor, store: Store) -> None:
    """Request earnings call transcripts not yet resolved in ``transcript_response``, and append the responses to it."""
    log_table = "transcript_response"
    store.declare({log_table: SCHEMAS[log_table]})
    pending = build_transcript_plan(tickers, store[log_table])
    _send_and_log(
        pending.withColumn("resource", F.expr(_TRANSCRIPT_RESOURCE)),
        CALL_KEY,
        vendor,
        store,
        log_table,
    )


def _get_completed_requests(vendor: Vendor, store: Store) -> DataFrame:
    """Return each ``request`` that would yield no additional records if resent under the vendor's current limits."""
    response_log = store["api_response"]
    request = F.struct(*REQUEST_KEY).alias("request")
    parsed = with_column_no_inline(
        response_log.filter(F.col("status_code") == 200),
        "records",
        array_of_objects(F.col("body")),
    )
    record_count = F.size("records")
    is_truncated = F.coalesce(
        (record_count >= logged_record_limit(response_log))
        & (record_count < vendor.limits.of_request()),
        F.lit(False),
    )
    complete_responses = parsed.filter(F.col("records").isNotNull() & ~is_truncated)
    completed_requests = complete_responses.groupBy(request).agg(
        F.max(F.when(record_count > 0, F.col("response_id"))).alias("latest_id")
    )
    if DOWNLOADS in store:
        truncated = find_truncated_downloads(vendor.limits, store).select(
            request, F.col("response_id").alias("cut_id")
        )
        completed_requests = completed_requests.join(
            truncated, "request", "left"
        ).filter("cut_id IS NULL OR latest_id > cut_id")
    return completed_requests.select("request")


def _send_and_log(
    requests: DataFrame, key: list[str], vendor: Vendor, store: Store, log_table: str
) -> None:
    """Send the requests in batches and append the responses to ``log_table``, one commit per batch.

    Requests are numbered before they are sent, so response IDs can be assigned without shuffling the responses.
    """
    commit_no = F.expr(f"(request_no - 1) div {REQUESTS_PER_COMMIT}")
    numbered_requests = with_row_numbers(requests, [], key, "request_no").withColumn(
        "commit_no", commit_no
    )
    max_response_id = store[log_table].agg(F.max("response_id")).first()[0] or 0
    response_id_expr = f"{max_response_id} + (request_no - 1) * {vendor.attempts} + attempt AS response_id"
    with staged(numbered_requests, ["commit_no"]) as staged_requests:
        for batch_no in range(math.ceil(staged_requests.count() / REQUESTS_PER_COMMIT)):
            responses = send_requests(
                staged_requests.filter(F.col("commit_no") == batch_no),
                vendor,
                ["request_no", *key],
            )
            log_rows = responses.selectExpr(
                response_id_expr,
                "fetched_at",
                *key,
                "status_code",
                "error_text",
                "body",
            )
            store.commit(Append(log_table, log_rows))
