"""The download job: select the ticker universe, fetch missing tickers from the vendor, and save valid responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterlight.market import EXCHANGES, INSTRUMENT_KEY
from quarterlight.plans.acquire.fetching import (
    fetch_listing,
    fetch_market_data,
    fetch_transcripts,
)
from quarterlight.plans.acquire.planning import (
    REQUEST_KEY,
    build_request_plan,
    select_ticker_universe,
    find_unsaved_tickers,
)
from quarterlight.plans.acquire.saving import (
    DOWNLOADS,
    find_truncated_downloads,
    replace_truncated_downloads,
    save_market_data,
    save_transcripts,
    exclude_downloaded_tickers,
)
from quarterlight.sources.store import Store
from quarterlight.sources.vendor import Vendor


def download(
    vendor: Vendor,
    store: Store,
    exchanges: Sequence[str] = EXCHANGES,
    saved_files: DataFrame | None = None,
    with_transcripts: bool = False,
) -> None:
    """Populate the ``download`` table and, optionally, the transcript files. Rerun to resume after an interruption.

    Tickers with an existing download, or a file in a drop folder's ``saved_files``, are skipped, except that
    downloads truncated below the vendor's current limits are refetched and replaced.
    """
    listing = fetch_listing(vendor, store, exchanges)
    universe = select_ticker_universe(listing).select(INSTRUMENT_KEY)
    pending_tickers = exclude_downloaded_tickers(
        universe if saved_files is None else find_unsaved_tickers(listing, saved_files),
        store,
    )
    requests = build_request_plan(pending_tickers)
    if DOWNLOADS in store:
        requests = requests.unionByName(
            find_truncated_downloads(vendor.limits, store)
            .join(universe, INSTRUMENT_KEY)
            .select(REQUEST_KEY)
        )
    fetch_market_data(requests, vendor, store)
    save_market_data(pending_tickers, store["api_response"], store, vendor.limits)
    replace_truncated_downloads(store["api_response"], store, vendor.limits)
    if with_transcripts:
        fetch_transcripts(universe, vendor, store)
        save_transcripts(store["transcript_response"], store)
