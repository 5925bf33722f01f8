"""DuckDB SQL equivalents of the string parsing functions, used to compute the expected results of jobs."""

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_TIME_PATTERN = r"([01][0-9]|2[0-3])(:?[0-5][0-9](:?[0-5][0-9]([.,][0-9]+)?)?)?"
_ISO_DATE_PATTERN = (
    rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]{_TIME_PATTERN}(Z|[+-]{_TIME_PATTERN})?)?"
)


def text_sql(expr: str) -> str:
    """Build SQL that trims whitespace and converts empty strings to null."""
    return f"nullif(regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


def _full_match_sql(expr: str, pattern: str) -> str:
    return f"nullif(regexp_extract({expr}, '^(?:{pattern})$', 0), '')"


def double_sql(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or null if invalid."""
    cast_expr = (
        f"try_cast({_full_match_sql(text_sql(expr), _NUMBER_PATTERN)} AS double)"
    )
    return f"nullif(nullif({cast_expr}, 'inf'::double), '-inf'::double)"


def bigint_sql(expr: str) -> str:
    """Build SQL that parses a signed 64-bit integer, or null if invalid."""
    return f"try_cast({_full_match_sql(text_sql(expr), '[+-]?[0-9]+')} AS bigint)"


def iso_date_sql(expr: str) -> str:
    """Build SQL that parses an ISO date or timestamp as a date, or null if invalid."""
    return f"try_cast(left({_full_match_sql(text_sql(expr), _ISO_DATE_PATTERN)}, 10) AS date)"


def cell_number_sql(expr: str) -> str:
    """Build SQL that parses a spreadsheet-formatted number, or null if invalid."""
    cleaned_expr = f"regexp_replace(replace({text_sql(expr)}, ',', ''), '%$', '')"
    return (
        f"try_cast({_full_match_sql(cleaned_expr, _NUMBER_PATTERN)} AS decimal(38, 10))"
    )


def cell_date_sql(expr: str) -> str:
    """Build SQL that parses a spreadsheet-formatted date, or null if invalid."""
    formats = {
        "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}": "%Y-%m-%d",
        "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}": "%m/%d/%Y",
        "[0-9]{4}(0[1-9]|1[0-2])[0-9]{2}": "%Y%m%d",
    }
    fallbacks = [
        f"try_strptime({_full_match_sql(text_sql(expr), pattern)}, '{fmt}')::date"
        for pattern, fmt in formats.items()
    ]
    return f"coalesce({iso_date_sql(expr)}, {', '.join(fallbacks)})"


def valid_json_sql(expr: str) -> str:
    """Build SQL that nulls out invalid JSON, including the bare NaN, Infinity and trailing commas DuckDB accepts."""
    strings_blanked = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"if(json_valid({expr}) AND NOT regexp_matches({strings_blanked}, '(?i)nan|inf|,\s*[]}}]'), {expr}, NULL)"
