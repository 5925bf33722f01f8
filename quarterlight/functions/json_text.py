"""Parse JSON stored in a string column. Malformed documents yield null rather than a partial result."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# By default, Spark accepts single quotes and unquoted NaN, and rejects strings over 20 million characters.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "broken",
}

# Randomly generated to avoid collisions with document keys.
_SENTINEL = f"k{secrets.token_hex(8)}"

_FIELD_MAP_TYPE = MapType(StringType(), StringType())
_UNQUOTED_NUMBERS_PATTERN = r'\d, ?"[^"]*+": ?-?\d'


def object_fields(text: Column) -> Column:
    """Parse a JSON object into a string-to-string map. Return null for any other input."""
    return _parse_strict(text, _FIELD_MAP_TYPE)


def array_of_objects(text: Column) -> Column:
    """Parse a JSON array into string-to-string maps. Return null if any element is neither an object nor null."""
    return _parse_strict(text, ArrayType(_FIELD_MAP_TYPE))


def deduplicate_keys(field_map: Column) -> Column:
    """Deduplicate a map returned by ``object_fields``, keeping the last value for each key."""
    keys = F.map_keys(field_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    deduped_map = F.map_from_entries(
        F.filter(F.map_entries(field_map), is_last_occurrence)
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), field_map).otherwise(
        deduped_map
    )


def has_unquoted_numbers(text: Column) -> Column:
    """Detect unquoted numbers with a cheap heuristic, to decide whether ``extract_numbers`` is worth trying."""
    return text.rlike(_UNQUOTED_NUMBERS_PATTERN)


def extract_numbers(text: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a JSON object as an array of doubles, with null for missing or null values.

    The whole array is null if any non-null value is not a finite JSON number. Three times as fast as parsing strings.
    """
    finite_check = "numbers -> if(greatest(array_max(numbers), -array_min(numbers), 0) < double('inf'), numbers, NULL)"
    return _apply_lambda(finite_check, _extract_values(text, keys, DoubleType()))


def extract_strings(text: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a JSON object as an array of strings. Return null if the input is not a valid object."""
    return _extract_values(text, keys, StringType())


def _extract_values(text: Column, keys: Sequence[str], value_type: DataType) -> Column:
    """Extract the values of ``keys`` in a single pass over the document, skipping all other keys."""
    parsed = _parse_strict(
        text, StructType([StructField(key, value_type) for key in [*keys, _SENTINEL]])
    )
    # Rename fields by position, because Spark treats keys that differ only in case as the same field.
    field_names = [f"key_{index}" for index in range(len(keys) + 1)]
    type_name = value_type.simpleString()
    renamed_struct = parsed.cast(
        f"struct<{','.join(f'{name}:{type_name}' for name in field_names)}>"
    )
    values_sql = f"CAST(array({', '.join(f'fields.{name}' for name in field_names[:-1])}) AS array<{type_name}>)"
    return _apply_lambda(
        f"fields -> if(fields IS NULL, NULL, {values_sql})", renamed_struct
    )


def _parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse exactly one complete JSON value, returning null for any other input.

    Spark's parser ignores content after the first value, so the text is wrapped in an array followed by a sentinel.
    Invalid input then either causes a syntax error or displaces the sentinel from the second position.
    """
    sentinel = f'{{"{_SENTINEL}":0}}'
    sentinel_expr = f"parsed.{_SENTINEL}[1]"
    if isinstance(data_type, ArrayType):
        sentinel = f"[{sentinel}]"
        sentinel_expr = f"get({sentinel_expr}, 0)"
    envelope = F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel}]}}"))
    parsed = F.from_json(
        envelope,
        StructType().add(_SENTINEL, ArrayType(data_type)).add("broken", "string"),
        _JSON_OPTIONS,
    )
    is_valid = f"parsed.broken IS NULL AND size(parsed.{_SENTINEL}) = 2 AND {sentinel_expr}.{_SENTINEL} IS NOT NULL"
    return _apply_lambda(
        f"parsed -> if({is_valid}, parsed.{_SENTINEL}[0], NULL)", parsed
    )


def _apply_lambda(sql_lambda: str, argument: Column) -> Column:
    """Apply a SQL lambda, evaluating its argument only once regardless of how often the body references it."""
    return F.call_function("transform", F.array(argument), F.expr(sql_lambda))[0]
