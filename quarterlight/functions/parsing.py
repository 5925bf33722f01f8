"""Parse strings into numbers, dates and booleans. Invalid input yields null and never fails a job.

The ``cell_`` functions are lenient, for hand-edited sheets: they accept ``1,234``, ``12%`` and ``1/31/2024``.
The ``strict_`` functions are for machine-generated fields. Both validate the format with a regex first, because
Spark's casts also accept strings such as ``1d``, ``NaN`` or ``2024-01-31 est.``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_DECIMAL = "decimal(38,10)"

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PLAIN_NUMBER_PATTERN = r"^-?\d{1,27}+(?:\.\d++)?\z"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:[.,]\d++)?)?)?"
_TIME_SUFFIX_PATTERN = rf"[T ]{_TIME_PATTERN}(?:Z|[+-]{_TIME_PATTERN})?"
_ISO_DATE_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d(?:{_TIME_SUFFIX_PATTERN})?\z"

# Supported sheet date formats. Unmatched capture groups are empty, so one replacement string covers every format.
_DATE_PATTERNS = [
    rf"({_YEAR_PATTERN})-(\d\d)-(\d\d){_TIME_SUFFIX_PATTERN}",
    rf"({_YEAR_PATTERN})-(\d\d?)-(\d\d?)",
    rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})",
    rf"({_YEAR_PATTERN})(0[1-9]|1[0-2])([0-3]\d)",
]
_CELL_DATE_PATTERN = (
    rf"^\p{{IsWhite_Space}}*+(?:{'|'.join(_DATE_PATTERNS)})\p{{IsWhite_Space}}*+\z"
)
_DATE_REPLACEMENT = "$1$4$9$10-$2$5$7$11-$3$6$8$12"
_MIN_DATE_LENGTH = len("20240131")


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(cell: Column) -> Column:
    """Check whether the cell contains a non-whitespace character. This is cheaper than trimming."""
    return cell.rlike(r"\P{IsWhite_Space}")


def cell_text(cell: Column) -> Column:
    """Return the trimmed string, or null if it is blank."""
    return F.when(has_text(cell), trim_whitespace(cell))


def cell_number(cell: Column) -> Column:
    """Parse a decimal with scale 10, stripping commas and one trailing percent sign (``12%`` becomes 12)."""
    numeric_text = F.regexp_extract(
        F.replace(trim_whitespace(cell), F.lit(",")), rf"^({_NUMBER_PATTERN})%?\z", 1
    )
    # A value such as 1e-999999999 rounds to zero at this scale, but would take hours to rescale as a decimal.
    rounds_to_zero = F.abs(numeric_text.try_cast("double")) < 1e-11
    normalized = F.when(cell.rlike(_PLAIN_NUMBER_PATTERN), cell).when(
        numeric_text != "", F.when(rounds_to_zero, "0").otherwise(numeric_text)
    )
    return normalized.try_cast(CELL_DECIMAL)


def cell_integer(cell: Column, integer_type: str = "bigint") -> Column:
    """Parse with ``cell_number`` and truncate toward zero. Return null if the value overflows ``integer_type``."""
    return cell_number(cell).try_cast(integer_type)


def cell_date(cell: Column) -> Column:
    """Parse a valid date from ``2024-1-31``, ``1/31/2024``, ``20240131`` or an ISO timestamp (time zone ignored)."""
    is_date = (F.octet_length(cell) >= _MIN_DATE_LENGTH) & cell.rlike(
        _CELL_DATE_PATTERN
    )
    return F.when(
        is_date, F.regexp_replace(cell, _CELL_DATE_PATTERN, _DATE_REPLACEMENT)
    ).try_cast("date")


def strict_double(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing a sign, an exponent and surrounding whitespace."""
    return strict_numeric_text(text).try_cast("double")


def strict_numeric_text(text: Column) -> Column:
    """Return the trimmed string if ``strict_double`` can parse it, otherwise null."""
    trimmed = trim_whitespace(text)
    is_valid = trimmed.rlike(rf"^{_NUMBER_PATTERN}\z") & (
        F.abs(trimmed.try_cast("double")) < float("inf")
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(is_valid, trimmed)


def strict_bigint(text: Column) -> Column:
    """Parse a 64-bit integer from digits with an optional sign."""
    trimmed = trim_whitespace(text)
    return F.when(trimmed.rlike(r"^[+-]?\d++\z"), trimmed).try_cast("bigint")


def strict_date(text: Column) -> Column:
    """Parse a valid ISO date such as ``2024-01-31``, with an optional time component."""
    trimmed = trim_whitespace(text)
    return F.when(
        trimmed.rlike(_ISO_DATE_PATTERN), F.substring(trimmed, 1, 10)
    ).try_cast("date")


def strict_boolean(text: Column) -> Column:
    """Parse a boolean from ``true/false``, ``t/f``, ``yes/no``, ``y/n`` or ``1/0`` (case-insensitive)."""
    trimmed = trim_whitespace(text)
    return F.when(trimmed.rlike(r"(?i)^(?:true|t|yes|y|1)\z"), True).when(
        trimmed.rlike(r"(?i)^(?:false|f|no|n|0)\z"), False
    )
