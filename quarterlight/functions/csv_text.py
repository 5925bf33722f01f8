"""Parse and format CSV stored in a string column.

Spark's CSV reader requires one schema for all files and drops empty lines. Each sheet has its own header and its
rows are referenced by number, so sheets are parsed with regexes instead. All repetition uses possessive
quantifiers to avoid stack overflows on long cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+'


def _record_pattern(separator: str) -> str:
    cell_pattern = (
        _QUOTED_FIELD_PATTERN
        + rf"[^{separator}\r\n]*+(?:\r(?!\n)[^{separator}\r\n]*+)*+"
    )
    return rf"(?!\z)({cell_pattern}(?:{separator}{cell_pattern})*+)(?:\r?\n|\z)"


def split_records(content: Column, *, separator: str = ",") -> Column:
    """Split CSV content into records without line terminators, preserving empty lines and quoted line breaks."""
    return F.regexp_extract_all(content, F.lit(_record_pattern(separator)), 1)


def first_record(content: Column) -> Column:
    """Extract the header record without parsing the remaining content."""
    return F.regexp_extract(content, _record_pattern(","), 1)


def split_cells(record: Column, *, separator: str = ",") -> Column:
    """Split a record into cell values, unquoted but not trimmed."""
    # Group 1 captures the raw cell; group 3 captures it without the enclosing quotes.
    delimited_cell_pattern = rf'\G(("?)((?<="){_QUOTED_CONTENT_PATTERN}|{_QUOTED_FIELD_PATTERN}[^{separator}]*+)\2){separator}'

    def extract_cells(group: int) -> Column:
        return F.regexp_extract_all(
            F.concat(record, F.lit(separator)), F.lit(delimited_cell_pattern), group
        )

    def unescape_cell(cell: Column) -> Column:
        return F.when(
            cell.startswith('"'), F.regexp_replace(cell, '^"|"("?)', "$1")
        ).otherwise(cell)

    return (
        F.when(~record.contains('"'), F.split(record, separator))
        .when(~record.contains('""'), extract_cells(3))
        .otherwise(F.transform(extract_cells(1), unescape_cell))
    )


def to_csv_line(cells: Column, *, separator: str = ",") -> Column:
    """Serialize a string array as a newline-terminated CSV record. Nulls become empty cells."""

    def escape_cell(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(f'["{separator}\r\n]'), quoted).otherwise(cell)

    return F.concat(
        F.array_join(F.transform(cells, escape_cell), separator, ""), F.lit("\n")
    )
