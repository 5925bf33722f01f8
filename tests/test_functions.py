"""Tests for string conversions and CSV and JSON parsing. The malformed values are synthetic."""

import csv
import io
import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterlight.errors import InvalidInputError
from quarterlight.functions import csv_text, json_text, parsing
from quarterlight.functions.expressions import fraction_to_row_count
from quarterlight.plans.core import measures
from quarterlight.plans.core.measures import MeasureMap
from tests.tables import MEASURE_MAP, make_df

DAY = date(2024, 1, 31)


@pytest.fixture
def applied(spark):
    def apply(column_fn, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", column_fn(F.col("text"))).collect())

    return apply


def make_unparseable_cases(*texts):
    return dict.fromkeys([None, "", " ", *texts])


CONVERSION_CASES = {
    parsing.cell_text: {
        " a b\t": "a b",
        " x　\n": "x",
        "007": "007",
        **make_unparseable_cases(" \t"),
    },
    parsing.cell_number: {
        "1,234": 1234,
        " 12% ": 12,
        "-.5": Decimal("-0.5"),
        "+1E3": 1000,
        "0.00000000005": Decimal("1e-10"),
        "-0.00000000005": Decimal("-1e-10"),
        "1e-999999999": 0,
        "9" * 28: 10**28 - 1,
        **make_unparseable_cases(
            "1e28",
            "1e999999999",
            "12%%",
            "(5)",
            "NaN",
            "Infinity",
            "True",
            "1d",
            "0x10",
            "1 000",
            "%",
        ),
    },
    parsing.cell_integer: {
        "-3.7": -3,
        "1,000.9": 1000,
        str(2**63 - 1): 2**63 - 1,
        **make_unparseable_cases(str(2**63), "x"),
    },
    parsing.cell_date: {
        **dict.fromkeys(
            [
                "2024-01-31",
                "2024-1-31",
                "1/31/2024",
                "01/31/2024",
                "20240131",
                " 20240131\t",
            ],
            DAY,
        ),
        **dict.fromkeys(
            [
                "2024-01-31T23:59:59-11:00",
                "2024-01-31 00:00",
                "2024-01-31T10:00:00.123Z",
            ],
            DAY,
        ),
        **make_unparseable_cases(
            "2024",
            "2024-01",
            "2024-01-31 est.",
            "2023-02-29",
            "31/1/2024",
            "20241301",
            "2024-01-31T25:00",
        ),
    },
    parsing.strict_double: {
        " 1e2\t": 100,
        "5.": 5,
        "-0.25": -0.25,
        **make_unparseable_cases("1e999", "NaN", "1,2", "2%", "1f"),
    },
    parsing.strict_bigint: {
        " +12 ": 12,
        "-7": -7,
        **make_unparseable_cases("12,400", "830.5", str(2**63)),
    },
    parsing.strict_date: {
        "2024-01-31": DAY,
        " 2024-01-31 10:00:00": DAY,
        **make_unparseable_cases("2024-1-31", "2024-02-30"),
    },
    parsing.strict_boolean: {
        "TRUE": True,
        " y": True,
        "1": True,
        "No": False,
        "f": False,
        **make_unparseable_cases("2", "on"),
    },
}


@pytest.mark.parametrize(
    "convert", CONVERSION_CASES, ids=lambda convert: convert.__name__
)
def test_conversion(applied, convert):
    assert applied(convert, CONVERSION_CASES[convert]) == CONVERSION_CASES[convert]


def test_fraction_to_row_count_avoids_floating_point_error(spark):
    results = (
        spark.range(1, 3000)
        .select("id", fraction_to_row_count(F.col("id"), 0.29))
        .collect()
    )
    assert all(
        row_count == max(total_rows * 29 // 100, 1) for total_rows, row_count in results
    )


def generate_random_sheets(line_end):
    rng = random.Random(1)
    for _ in range(300):
        rows = [
            [
                "".join(rng.choices('ab ,"\n\\é', k=rng.randrange(4)))
                for _ in range(rng.randrange(1, 5))
            ]
            for _ in range(rng.randrange(4))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(rows)
        yield buffer.getvalue(), rows


def parsed_sheet(content):
    return F.transform(
        csv_text.split_records(content), lambda record: csv_text.split_cells(record)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_parser_reads_stdlib_writer_output(applied, line_end):
    sheets = dict(generate_random_sheets(line_end))
    assert applied(parsed_sheet, sheets) == sheets


def test_csv_round_trip_preserves_rows(applied):
    def round_trip(content):
        return parsed_sheet(
            F.array_join(
                F.transform(
                    parsed_sheet(content), lambda cells: csv_text.to_csv_line(cells)
                ),
                "",
            )
        )

    sheets = dict(generate_random_sheets("\n"))
    assert applied(round_trip, sheets) == sheets


def test_csv_parser_preserves_empty_lines_unescaped_quotes_and_large_cells(applied):
    large_cell = 'a "b",\n' * 200_000
    sheets = {
        "a\n\nb": [["a"], [""], ["b"]],
        '5" disk,x""y\nnext\n': [['5" disk', 'x""y'], ["next"]],
        '"' + large_cell.replace('"', '""') + '",end\n': [[large_cell, "end"]],
    }
    assert applied(parsed_sheet, sheets) == sheets


def test_malformed_json_returns_null(applied):
    documents = {
        '{"a": 1, "b": null} ': {"a": "1", "b": None},
        **make_unparseable_cases('{"a": 1', '{"a": 1} x', "{'a': 1}", "[]"),
    }
    assert applied(json_text.object_fields, documents) == documents


def generate_malformed_json(document):
    """Return the document and its variants: truncated (optionally re-closed), missing a character, or with trailing content."""
    truncations = [
        document[:length] + suffix
        for length in range(len(document))
        for suffix in ("", document[-1])
    ]
    deletions = [
        document[:index] + document[index + 1 :] for index in range(len(document))
    ]
    suffixes = [
        "",
        document,
        f",{document}",
        document[-1],
        ',"more":1',
        '],"more":[1',
        f",{document}]}}",
        ",null",
    ]
    return {*(document + suffix for suffix in suffixes), *truncations, *deletions}


def parse_json_or_none(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


NESTED_JSON = '{"a": 1, "b": "x}]", "c": {"d": [2]}, "e": 3}'


@pytest.mark.parametrize(
    "read",
    [
        json_text.object_fields,
        lambda text: F.get(json_text.extract_strings(text, ["a", "e"]), 0),
        lambda text: F.get(json_text.extract_numbers(text, ["a", "e"]), 0),
    ],
    ids=["all fields", "texts", "numbers"],
)
def test_json_object_is_parsed_only_if_stdlib_accepts_it(applied, read):
    accepted = {
        text
        for text, value in applied(read, generate_malformed_json(NESTED_JSON)).items()
        if value is not None
    }
    assert NESTED_JSON in accepted
    assert not {
        text for text in accepted if not isinstance(parse_json_or_none(text), dict)
    }


def test_json_array_is_parsed_only_if_stdlib_accepts_it(applied):
    texts = generate_malformed_json(f"[{NESTED_JSON}, {NESTED_JSON}]")
    accepted = {
        text
        for text, value in applied(json_text.array_of_objects, texts).items()
        if value is not None
    }
    assert accepted == {
        text for text in texts if isinstance(parse_json_or_none(text), list)
    }


def test_deduplicate_keys_keeps_last_value(applied):
    expected = {'{"a": 1, "b": 2, "a": 3}': '{"b":"2","a":"3"}'}
    assert (
        applied(
            lambda text: F.to_json(
                json_text.deduplicate_keys(json_text.object_fields(text))
            ),
            expected,
        )
        == expected
    )


@pytest.mark.parametrize(
    "lead_in", ["", '"x": 1, "y": 2, '], ids=["read as texts", "tried as numbers"]
)
def test_string_and_numeric_payload_parsing_yield_same_measures(spark, lead_in):
    measure_map = MeasureMap(
        {"kind": {"first": ["a.b", "fallback"], "second": ["A.B"], "unmapped": []}}
    )
    expected = {
        '"a.b": 1.5, "A.B": -2e3}': [1.5, -2000, None],
        '"a.b": 0, "fallback": 7}': [0, None, None],
        '"a.b": null, "fallback": 7}': [7, None, None],
        '"a.b": " 12 ", "A.B": 123456789012345678901234567890}': [
            12,
            1.2345678901234568e29,
            None,
        ],
        '"a.b": 1, "A.B": 2': [None, None, None],
        '"a.b": 1, "A.B": }': [None, None, None],
        '"nested": {"a.b": 1}}': [None, None, None],
    }
    for invalid_value in [
        "1e999",
        "-1e999",
        *map(json.dumps, ["NaN", "-Infinity", "", "12%", True, [1], {"a.b": 1}]),
    ]:
        expected[f'"a.b": {invalid_value}, "fallback": 7, "A.B": 3}}'] = [7, 3, None]
    rows = [("kind", suffix, "{" + lead_in + suffix) for suffix in expected]
    statements_df = spark.createDataFrame(
        rows, "statement_type string, rest string, payload string"
    )
    assert (
        dict(
            measure_map.with_values(statements_df)
            .select("rest", "measure_values")
            .collect()
        )
        == expected
    )


def test_measure_map_orders_keys_by_priority_regardless_of_row_order(spark):
    measure_map = MeasureMap.from_table(
        make_df(spark, "measure_map", reversed(MEASURE_MAP))
    )
    assert measure_map.keys["balance_sheet"] == {"total": ["total", "grand_total"]}


def test_oversized_measure_map_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(measures, "MAX_MAP_ROWS", 3)
    with pytest.raises(InvalidInputError, match="more than 3 rows"):
        MeasureMap.from_table(make_df(spark, "measure_map", MEASURE_MAP))
