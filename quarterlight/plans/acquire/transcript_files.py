"""Write one earnings-call file to each ticker's folder, with every field of the vendor's responses.

Each file needs its own header and a fixed name, neither of which Spark's CSV writer supports. The lines are therefore
built with column expressions and written by the task that processes the instrument's partition. An instrument has at
most one line per quarter since 1950.
"""

import itertools
import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions import csv_text
from quarterlight.functions.expressions import with_column_no_inline
from quarterlight.functions.json_text import deduplicate_keys
from quarterlight.market import INSTRUMENT_KEY
from quarterlight.plans.acquire.saving import get_latest_calls
from quarterlight.sources import files
from quarterlight.sources.tree import get_file_system
from quarterlight.sources.workspace import materialize_checkpoint

# Pickle this module's functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEPARATOR = ";"

_WRITTEN_FILES_SCHEMA = (
    "exchange_code string, ticker string, file_path string, placeholder_rows bigint"
)


def write_transcript_files(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write each instrument's calls, newest first, overwriting any existing file, and return a file manifest.

    Files are UTF-8 with a byte order mark, and each is written atomically. The header lists the fields in order of
    first appearance.
    """
    root = files.qualify_path(responses.sparkSession, output_dir)
    newest_first = Window.partitionBy(*INSTRUMENT_KEY).orderBy(
        F.desc("call_year"), F.desc("call_quarter")
    )
    unbounded_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calls = _with_fields(get_latest_calls(responses))
    calls = calls.withColumn(
        "header",
        F.array_distinct(F.flatten(F.collect_list("names").over(unbounded_window))),
    )
    lines = calls.sortWithinPartitions(
        *INSTRUMENT_KEY, F.desc("call_year"), F.desc("call_quarter")
    ).select(
        *INSTRUMENT_KEY,
        F.format_string(
            "%1$s/data/%2$s/company_data/%2$s_earnings_calls.csv", *INSTRUMENT_KEY
        ).alias("file_path"),
        F.isnotnull("placeholder").cast("bigint").alias("placeholder_rows"),
        csv_text.to_csv_line(F.col("header"), separator=SEPARATOR).alias("header"),
        csv_text.to_csv_line(
            F.transform("header", lambda name: F.col("fields")[name]),
            separator=SEPARATOR,
        ).alias("line"),
    )
    return materialize_checkpoint(
        lines.mapInArrow(partial(_write_files, root), _WRITTEN_FILES_SCHEMA)
    )


def summarize_written_files(manifest: DataFrame, output_dir: str) -> DataFrame:
    """Read back each written file and return its header, row count, non-empty cell count and content checksum."""
    root = files.qualify_path(manifest.sparkSession, output_dir)
    file_contents = manifest.mapInArrow(
        partial(_read_files, root), f"{_WRITTEN_FILES_SCHEMA}, text string"
    )
    lines = csv_text.split_records(F.col("text"), separator=SEPARATOR)
    records = F.transform(
        lines, lambda line: csv_text.split_cells(line, separator=SEPARATOR)
    )
    return with_column_no_inline(file_contents, "records", records).selectExpr(
        *INSTRUMENT_KEY,
        "file_path",
        "records[0] AS header_columns",
        "bigint(size(records) - 1) AS row_count",
        "placeholder_rows",
        "bigint(size(array_remove(flatten(slice(records, 2, size(records))), ''))) AS filled_cells",
        """sha2(array_join(transform(slice(records, 2, size(records)),
                                     cells -> get(cells, int(array_position(records[0], 'content')) - 1)),
                           '\\n', ''), 256) AS content_checksum""",
    )


def _with_fields(calls: DataFrame) -> DataFrame:
    """Add each call's ordered field ``names`` and a ``fields`` map whose year and quarter come from the request."""
    requested_period = F.expr(
        "map('year', string(call_year), 'quarter', 'Q' || call_quarter)"
    )
    placeholder_fields = F.map_concat(
        requested_period, F.expr("map('content', placeholder)")
    )
    body = F.when(F.isnull("placeholder"), F.col("call")).otherwise(placeholder_fields)
    other_fields = F.map_filter(
        deduplicate_keys(body), lambda name, _: ~name.isin("year", "quarter")
    )
    field_names = F.array_distinct(
        F.concat(F.map_keys(body), F.map_keys(requested_period))
    )
    return calls.withColumns(
        {"names": field_names, "fields": F.map_concat(other_fields, requested_period)}
    )


def _sanitize_path(file_path: str) -> str:
    """Escape empty, ``.`` and ``..`` segments to prevent path traversal.

    Tickers are untrusted vendor input and must not resolve outside the output folder or into another ticker's folder.
    """
    return "/".join(
        f"%{part}" if part in ("", ".", "..") else part for part in file_path.split("/")
    )


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, manifest = get_file_system(root), []
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, group in itertools.groupby(rows, itemgetter(*INSTRUMENT_KEY, "file_path")):
        lines, path = list(group), _sanitize_path(key[-1])
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(temp_path) as file:
            file.write(
                "".join([lines[0]["header"], *(line["line"] for line in lines)]).encode(
                    "utf-8-sig"
                )
            )
        fs.move(temp_path, path)
        manifest.append((*key, sum(line["placeholder_rows"] for line in lines)))
    if manifest:
        yield pa.record_batch(
            [*map(pa.array, zip(*manifest))],
            [*INSTRUMENT_KEY, "file_path", "placeholder_rows"],
        )


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = get_file_system(root)
    for batch in batches:
        for index, path in enumerate(batch["file_path"].to_pylist()):
            with fs.open_input_file(_sanitize_path(path)) as file:
                yield batch.slice(index, 1).append_column(
                    "text", pa.array([file.readall().decode("utf-8-sig")])
                )
