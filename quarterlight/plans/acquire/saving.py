"""Save logged vendor responses: market data as records, earnings calls as transcript files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions import csv_text
from quarterlight.functions.expressions import with_column_no_inline
from quarterlight.functions.json_text import array_of_objects, object_fields
from quarterlight.market import INSTRUMENT_KEY
from quarterlight.operators.joins import semi_join
from quarterlight.operators.versions import latest_by_key
from quarterlight.plans.acquire.planning import (
    CALL_KEY,
    REQUEST_KEY,
    filter_calls_in_range,
    is_planned_request_type,
)
from quarterlight.plans.load.sheets import target_table
from quarterlight.sources.delimited import read_csv
from quarterlight.sources.store import Append, Store, Upsert, csv_export
from quarterlight.sources.vendor import RecordLimits
from quarterlight.sources.workspace import materialize_checkpoint

DOWNLOADS = "download"
TRANSCRIPTS_CSV = "transcripts_csv"


def data_folder() -> Column:
    """Return the output folder for a response, relative to its ticker's folder."""
    data_type = F.col("data_type")
    special_cases = F.when(data_type == "stock-prices", "price").when(
        data_type == "profile", "company_data"
    )
    return special_cases.otherwise(F.translate(data_type, "-", "_"))


def file_stem() -> Column:
    """Return a response's file path relative to the drop folder, without an extension."""
    suffix = F.when(F.col("data_type") == "stock-prices", "price").otherwise(
        F.translate("data_type", "-/", "__")
    )
    return F.format_string(
        "%s/data/%s/%s/%s",
        *INSTRUMENT_KEY,
        data_folder(),
        F.concat_ws("_", "ticker", "period", suffix),
    )


def logged_record_limit(responses: DataFrame) -> Column:
    """Return the record limit that a response was requested with, or null if it was not logged."""
    return (
        F.col("record_limit")
        if "record_limit" in responses.columns
        else F.lit(None).cast("int")
    )


def get_latest_valid_responses(
    tickers: DataFrame, responses: DataFrame, limits: RecordLimits
) -> DataFrame:
    """Return the latest valid response per request for the given tickers.

    A valid response is a well-formed, non-empty array of records; later failures do not supersede it. A response
    that reaches its record limit is flagged ``is_cut``, because its history may be truncated.
    """
    requested = semi_join(
        responses.filter((F.col("status_code") == 200) & is_planned_request_type()),
        materialize_checkpoint(tickers),
    )
    parsed = with_column_no_inline(
        requested, "records", array_of_objects(F.col("body"))
    )
    valid_responses = parsed.filter(
        "size(records) > 0 AND forall(records, record -> record IS NOT NULL)"
    )
    limit = F.coalesce(logged_record_limit(responses), limits.of_request())
    return (
        latest_by_key(valid_responses, REQUEST_KEY, [F.desc("response_id")])
        .withColumn(
            "field_names",
            F.expr(
                "array_distinct(flatten(transform(records, record -> map_keys(record))))"
            ),
        )
        .select(
            file_stem().alias("file_stem"),
            *REQUEST_KEY,
            "response_id",
            F.size("records").cast("bigint").alias("record_count"),
            F.size("field_names").alias("field_count"),
            F.coalesce(F.size("records") >= limit, F.lit(False)).alias("is_cut"),
            "fetched_at",
            "field_names",
            "records",
        )
    )


def exclude_downloaded_tickers(tickers: DataFrame, store: Store) -> DataFrame:
    """Return the tickers that have no downloads in the store yet."""
    if DOWNLOADS not in store:
        return tickers
    return tickers.join(
        store[DOWNLOADS].select(INSTRUMENT_KEY).distinct(), INSTRUMENT_KEY, "left_anti"
    )


def save_market_data(
    tickers: DataFrame,
    responses: DataFrame,
    store: Store,
    limits: RecordLimits = RecordLimits(),
) -> None:
    """Append the latest valid responses for tickers with no downloads yet to the ``download`` table.

    Each row holds all records of one response. Files are sorted by ``file_stem`` so filters on it can skip data.
    """
    new_downloads = get_latest_valid_responses(
        exclude_downloaded_tickers(tickers, store), responses, limits
    )
    store.commit(Append(DOWNLOADS, new_downloads.sortWithinPartitions("file_stem")))


def find_truncated_downloads(limits: RecordLimits, store: Store) -> DataFrame:
    """Return the request key and ``response_id`` of each download truncated at fewer records than ``limits`` allow."""
    is_truncated = F.col("is_cut") & (F.col("record_count") < limits.of_request())
    return store[DOWNLOADS].filter(is_truncated).select(*REQUEST_KEY, "response_id")


def replace_truncated_downloads(
    responses: DataFrame, store: Store, limits: RecordLimits
) -> None:
    """Upsert newer valid responses over truncated downloads. Downloads with no such response are left unchanged."""
    truncated = store[DOWNLOADS].filter("is_cut")
    latest_responses = get_latest_valid_responses(
        truncated.select(INSTRUMENT_KEY).distinct(), responses, limits
    )
    saved_ids = truncated.select("file_stem", F.col("response_id").alias("saved_id"))
    updates = (
        latest_responses.join(saved_ids, "file_stem")
        .filter("response_id > saved_id")
        .drop("saved_id")
    )
    store.commit(Upsert(DOWNLOADS, updates, key=["file_stem"]))


def downloads_as_sheets(downloads: DataFrame) -> DataFrame:
    """Convert saved downloads to the importer's sheet format, with a column for every field found in any record.

    Routing columns are included explicitly, since not every ticker and exchange can be represented in a path.
    """

    def format_record(record: Column) -> Column:
        return csv_text.to_csv_line(
            F.transform("field_names", lambda name: record[name])
        )

    lines = F.transform("records", format_record)
    folders = F.split(data_folder(), "/")
    return downloads.select(
        F.concat("file_stem", F.lit(".xlsx")).alias("file_path"),
        F.concat(F.substring_index("file_stem", "/", -1), F.lit(".xlsx")).alias(
            "file_name"
        ),
        *[F.upper(name).alias(name) for name in INSTRUMENT_KEY],
        F.get(folders, 0).alias("file_category"),
        F.get(folders, 1).alias("file_subcategory"),
        F.col("period").alias("period_type"),
        target_table(data_folder()).alias("target_table"),
        F.col("fetched_at").alias("modified_at"),
        F.lit("Sheet1").alias("sheet_name"),
        F.concat(
            csv_text.to_csv_line(F.col("field_names")), F.array_join(lines, "")
        ).alias("content"),
    )


def get_latest_calls(responses: DataFrame) -> DataFrame:
    """Return the latest response per ticker and quarter, parsed into ``call`` or with a ``placeholder`` on failure."""
    latest_responses = latest_by_key(
        filter_calls_in_range(responses), CALL_KEY, [F.desc("response_id")]
    )
    parsed_body = F.when(
        F.expr("error_text IS NULL AND status_code = 200"), object_fields(F.col("body"))
    )
    return (
        with_column_no_inline(latest_responses, "call", parsed_body)
        .selectExpr(
            "*",
            """CASE WHEN error_text IS NOT NULL THEN 'Connection Error: ' || error_text
                    WHEN status_code != 200 THEN 'No data (Error ' || string(status_code) || ')'
                    WHEN map_contains_key(call, 'error') THEN 'No data found in API' END AS placeholder""",
        )
        .filter("placeholder IS NOT NULL OR call IS NOT NULL")
    )


def transcripts(responses: DataFrame) -> DataFrame:
    """Return the latest response per ticker and quarter as a transcript, or as a placeholder describing the error."""
    return get_latest_calls(responses).selectExpr(
        *INSTRUMENT_KEY,
        "call_year AS year",
        "'Q' || string(call_quarter) AS quarter",
        "if(placeholder IS NULL, call['date'], NULL) AS call_date",
        "coalesce(placeholder, call['content']) AS content",
    )


def save_transcripts(responses: DataFrame, store: Store) -> DataFrame:
    """Export the transcripts as semicolon-delimited CSV, grouped by ticker and newest first, and read them back."""
    rows = transcripts(responses)
    ordered = rows.repartition(*INSTRUMENT_KEY).sortWithinPartitions(
        *INSTRUMENT_KEY, F.desc("year"), F.desc("quarter")
    )
    store.commit(csv_export(TRANSCRIPTS_CSV, ordered, separator=";"))
    return read_csv(
        store.spark, store.location(TRANSCRIPTS_CSV), rows.schema, separator=";"
    )
