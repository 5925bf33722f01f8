"""Route the drop folder's sheets to target tables, validate their headers and parse their rows.

A sheet is one row ``(file_path, modified_at, sheet_name, content)`` whose content is CSV.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions import csv_text
from quarterlight.functions.expressions import nested_literal, with_column_no_inline
from quarterlight.functions.parsing import has_text
from quarterlight.market import EXCHANGES, PERIOD_TYPES, PRICES, PROFILE
from quarterlight.operators.joins import with_join_hint

ROUTE_COLUMNS = [
    "exchange_code",
    "ticker",
    "file_category",
    "file_subcategory",
    "period_type",
    "target_table",
]

# Maps each folder under EXCHANGE/data/TICKER to its raw table.
TARGET_BY_FOLDER = {
    "company_data": PROFILE,
    "price": PRICES,
    "income_statement": "income_statement",
    "balance_sheet": "balance_sheet",
    "cash_flow": "cash_flow",
    "enterprise_value": "enterprise_value",
    "multiples": "multiples",
    "per_share": "per_share",
    "ratios/credit": "ratios_credit",
    "ratios/liquidity": "ratios_liquidity",
    "ratios/profitability": "ratios_profitability",
    "ratios/working_capital": "ratios_working_capital",
    "ratios/yield_analysis": "ratios_yield_analysis",
}

# A task converts a sheet of this size in a second or two.
LARGE_SHEET_BYTES = 2 << 20

_WORKBOOK_PATH_PATTERN = r"(?s)^[^/]*+/(?i:data)/[^/]*+/[^/]*+/.*\.xlsx\z"


def path_order() -> Column:
    """Return a sort key that compares paths segment by segment, by code point, so ``AB/x`` precedes ``AB.C/x``."""
    return F.split("file_path", "/")


def target_table(folder: Column) -> Column:
    """Look up the target table for a ticker's subfolder, or null if it is unmapped."""
    return nested_literal(TARGET_BY_FOLDER, "map<string,string>")[folder]


def route_files(files_df: DataFrame) -> DataFrame:
    """Filter to workbooks at ``EXCHANGE/data/TICKER/category/[subcategory/]...`` and parse their routing columns.

    Input that already has ``ROUTE_COLUMNS`` and ``file_name`` is returned unchanged, regardless of its paths.
    """
    if "target_table" in files_df.columns:
        return files_df
    period_cases = " ".join(
        f"WHEN contains(lower(file_name), '_{name}_') THEN '{name}'"
        for name in PERIOD_TYPES
    )
    parsed_df = (
        files_df.filter(F.col("file_path").rlike(_WORKBOOK_PATH_PATTERN))
        .selectExpr(
            "*",
            "split(file_path, '/') AS _parts",
            "substring_index(file_path, '/', -1) AS file_name",
        )
        .selectExpr(
            "* EXCEPT (_parts)",
            "upper(get(_parts, 0)) AS exchange_code",
            "upper(get(_parts, 2)) AS ticker",
            "lower(get(_parts, 3)) AS file_category",
            "if(file_category = 'ratios' AND size(_parts) > 5, lower(get(_parts, 4)), NULL) AS file_subcategory",
            f"CASE {period_cases} END AS period_type",
        )
    )
    routed_df = parsed_df.withColumn(
        "target_table",
        target_table(F.concat_ws("/", "file_category", "file_subcategory")),
    )
    return routed_df.filter(
        F.col("exchange_code").isin(EXCHANGES) & F.col("target_table").isNotNull()
    )


def select_files_by_path(files_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Join the files to ``paths_df`` on ``file_path``, keeping its other columns. Its paths must be unique.

    The min/max path filter is pushed down to the scan, so a dry run or a resumed import reads little extra data.
    """
    path_count, min_path, max_path = paths_df.agg(
        F.count("*"), F.min("file_path"), F.max("file_path")
    ).first()
    return files_df.filter(F.col("file_path").between(min_path, max_path)).join(
        with_join_hint(paths_df, path_count), "file_path"
    )


def header_name(cell: Column) -> Column:
    """Normalise a header cell to snake_case: ``Adj Close`` and `` adj-close ($)`` both become ``adj_close``."""
    return F.btrim(F.regexp_replace(F.lower(cell), "[^a-z0-9]+", "_"), F.lit("_"))


def validate_headers(sheets_df: DataFrame) -> DataFrame:
    """Add ``header_columns`` (without trailing empty names), the ``verdict`` and the first ``fault_position``."""
    names = F.transform(csv_text.split_cells(F.col("_header")), header_name)
    joined_names = F.rtrim(F.array_join(names, ","), F.lit(","))
    invalid_flags_sql = "transform(header_columns, (name, place) -> name = '' OR array_position(header_columns, name) <= place)"
    derived_columns = {
        "_header": csv_text.first_record(F.col("content")),
        "_names": joined_names,
        "header_columns": F.expr("if(_names != '', split(_names, ','), array())"),
        "fault_position": F.expr(
            f"nullif(int(array_position({invalid_flags_sql}, true)), 0)"
        ),
    }
    for name, expr in derived_columns.items():
        sheets_df = with_column_no_inline(sheets_df, name, expr)
    return sheets_df.selectExpr(
        "* EXCEPT (_header, _names)",
        """CASE WHEN content IS NULL THEN 'unreadable_workbook'
                WHEN content = '' THEN 'empty_sheet'
                WHEN size(header_columns) = 0 THEN 'no_headers'
                WHEN fault_position IS NULL THEN 'ok'
                WHEN header_columns[fault_position - 1] = '' THEN 'empty_header'
                ELSE 'duplicate_header' END AS verdict""",
    )


def get_accepted_sheets(files_df: DataFrame) -> DataFrame:
    """Return the files that route to a target table, with their header validation results."""
    return validate_headers(route_files(files_df))


def inspect_sheets(files_df: DataFrame) -> DataFrame:
    """Apply ``get_accepted_sheets``, replace the content with ``records`` and add the import audit metrics.

    An invalid sheet has no records and a ``row_count`` of 0. Size and SHA-256 are computed from the content, unless
    the input already has the size and checksum of the source binary files.
    """
    sheets_df = get_accepted_sheets(files_df).withColumn(
        "content_bytes", F.octet_length("content").cast("bigint")
    )
    if "file_checksum" not in files_df.columns:
        sheets_df = sheets_df.selectExpr(
            "*",
            "content_bytes AS file_size_bytes",
            "sha2(content, 256) AS file_checksum",
        )
    records = F.when(
        F.col("verdict") == "ok", csv_text.split_records(F.col("content"))
    ).otherwise(F.array())
    data_records = F.filter(
        "records", lambda record, index: (index > 0) & _has_values(record)
    )
    sheets_df = with_column_no_inline(sheets_df, "records", records)
    count_columns = {
        "record_count": F.size("records"),
        "row_count": F.size(data_records).cast("bigint"),
    }
    return sheets_df.withColumns(count_columns).drop("content")


def sheet_rows(inspected_df: DataFrame, split_long_sheets: bool = True) -> DataFrame:
    """Return one row per non-blank data record, truncated or padded to the header, with the file's other columns.

    ``row_no`` is the spreadsheet row number. ``cells``, the map ``fields`` and the JSON ``payload`` hold the same
    untrimmed strings, with null for an empty cell. ``split_long_sheets`` repartitions the rows of large sheets across
    tasks at the cost of a second scan; disable it if the input is known to have no large sheets.
    """
    records_df = inspected_df.select(
        "*", F.posexplode("records").alias("_place", "_record")
    )
    if split_long_sheets:
        is_large = F.col("content_bytes") > LARGE_SHEET_BYTES
        records_df = records_df.filter(~is_large).union(
            records_df.filter(is_large).repartition("file_path", "_place")
        )
    record = F.col("_record")
    cells = F.zip_with(
        "header_columns",
        _truncate_to_header(record),
        lambda _, cell: F.when(cell != "", cell),
    )
    return (
        records_df.filter((F.col("_place") > 0) & _has_values(record))
        .withColumn("cells", cells)
        .selectExpr(
            "* EXCEPT (records, _place, _record)",
            "_place + 1 AS row_no",
            "map_from_arrays(header_columns, cells) AS fields",
        )
        .withColumn("payload", F.to_json("fields"))
    )


def _truncate_to_header(record: Column) -> Column:
    return F.slice(csv_text.split_cells(record), 1, F.size("header_columns"))


def _has_values(record: Column) -> Column:
    """Check whether a record is non-blank. Most start with a letter or digit, which short-circuits cell parsing."""
    return record.rlike("^[A-Za-z0-9]") | has_text(
        F.array_join(_truncate_to_header(record), "")
    )
