"""Download jobs that run on a folder of input tables. Output tables go to a new store in the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from quarterlight.plans.acquire import planning, saving, transcript_files
from quarterlight.plans.load.importer import create_raw_tables, import_sheets
from quarterlight.plans.load.reports import summarize_import_by_file
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.store import Store
from quarterlight.sources.workspace import make_unique_path


def _find_unsaved_tickers(tables: TableFolder) -> DataFrame:
    return planning.find_unsaved_tickers(tables["ticker_listing"], tables["sheet_file"])


def _build_market_data_store(spark: SparkSession, data_dir: str) -> Store:
    tables = TableFolder(spark, data_dir)
    store = Store.fresh(spark, "download")
    saving.save_market_data(
        _find_unsaved_tickers(tables), tables.spread("api_response"), store
    )
    return store


def market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logged responses for all stocks that have no files yet, and list the saved downloads."""
    downloads = _build_market_data_store(spark, data_dir)[saving.DOWNLOADS]
    return downloads.drop("is_cut", "fetched_at", "field_names", "records")


def market_data_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logged responses and import them directly into raw tables, without intermediate workbooks."""
    store = _build_market_data_store(spark, data_dir)
    create_raw_tables(store)
    batch = import_sheets(
        saving.downloads_as_sheets(store[saving.DOWNLOADS]), store, store.root
    )
    return summarize_import_by_file(batch).select(
        "file_path", "target_table", "outcome", "rows_stored"
    )


def transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged earnings calls as transcript files, with a placeholder per failure, and read them back."""
    return saving.save_transcripts(
        TableFolder(spark, data_dir)["transcript_response"],
        Store.fresh(spark, "download"),
    )


def transcript_file_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one earnings-call file per ticker under ``output_dir``, with all fields, and summarize each file."""
    output_dir = output_dir or make_unique_path(spark, "transcripts")
    manifest = transcript_files.write_transcript_files(
        TableFolder(spark, data_dir)["transcript_response"], output_dir
    )
    return transcript_files.summarize_written_files(manifest, output_dir)


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common stocks in the three main market tiers."""
    return planning.select_ticker_universe(
        TableFolder(spark, data_dir)["ticker_listing"]
    )


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending market data requests."""
    return planning.build_request_plan(
        _find_unsaved_tickers(TableFolder(spark, data_dir))
    )


def transcript_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earnings-call quarters that still need to be requested for each stock."""
    responses = TableFolder(spark, data_dir)["transcript_response"]
    return planning.build_transcript_plan(ticker_universe(spark, data_dir), responses)


def download_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing or unreadable files for tickers that the downloader would skip as already downloaded."""
    return planning.find_download_gaps(
        TableFolder(spark, data_dir).spread("sheet_file")
    )
