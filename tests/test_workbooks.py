"""Tests for reading XLSX workbooks. The corrupt files are synthetic."""

import hashlib
from datetime import date

import pytest

from quarterlight.errors import MissingInputError
from quarterlight.plans.load.importer import (
    ImportOptions,
    create_raw_tables,
    import_folder,
)
from quarterlight.sources.tree import list_files
from quarterlight.sources.workbooks import read_first_sheet
from tests.comparing import to_sorted_tuples
from tests.workbooks import drop, build_price_workbook, build_workbook


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>1.5E-3</v></c>", "1.5E-3"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c s="1"><v>45322</v></c>', "2024-01-31T00:00:00"),
        ('<c s="2"><v>45322.75</v></c>', "2024-01-31T18:00:00"),
        ('<c s="3"><v>45322</v></c>', "45322"),
        ("<c><f>1+1</f><v>2</v></c>", "2"),
        ('<c t="e"><v>#N/A</v></c>', "#N/A"),
        ('<c t="inlineStr"><is><t>a,b</t></is></c>', '"a,b"'),
        ('<c t="s"><v>0</v></c>', "rich text"),
    ],
)
def test_cell_types(cell, text):
    rich_text_xml = (
        "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si>"
    )
    assert read_first_sheet(build_workbook(f"<row>{cell}</row>", rich_text_xml)) == (
        "Prices",
        f"{text}\n",
    )


def test_sparse_sheet_preserves_row_and_column_positions():
    rows_xml = '<row r="2"><c r="C2"><v>1</v></c></row><row r="4"><c r="A4"><v>2</v></c><c r="AA4"><v>3</v></c></row>'
    assert (
        read_first_sheet(build_workbook(rows_xml))[1] == "\n,,1\n\n2" + "," * 26 + "3\n"
    )


def test_supports_1904_date_system():
    workbook = build_workbook(
        '<row><c s="1"><v>1</v></c></row>', settings='<workbookPr date1904="1"/>'
    )
    assert read_first_sheet(workbook)[1] == "1904-01-02T00:00:00\n"


@pytest.mark.parametrize(
    "content",
    [
        b"text",
        build_price_workbook(1)[:200],
        build_workbook("<row>"),
        build_workbook('<row r="99999999999"/>'),
    ],
    ids=["no archive", "cut off", "broken XML", "impossible row"],
)
def test_corrupt_workbook_returns_no_sheet(content):
    assert read_first_sheet(content) == (None, None)


def test_imports_folder_recursively(spark, store, tmp_path):
    folder = tmp_path / "drop folder"
    valid_workbook = build_price_workbook(12.5)
    content_by_path = {
        "NYSE/data/A B%20é/price/p.xlsx": valid_workbook,
        "NYSE/data/C/notes.txt": b"x",
        "NYSE/data/C/price/p.xlsx": b"x",
    }
    for path, content in content_by_path.items():
        drop(folder, path, content)
    assert to_sorted_tuples(list_files(spark, folder), "file_path") == [
        (path,) for path in content_by_path
    ]

    create_raw_tables(store)
    import_folder(folder, store)
    bars = to_sorted_tuples(
        store["raw_price_daily"], "ticker", "trade_date", "adj_close"
    )
    assert bars == [("A B%20É", date(2024, 1, 31), 12.5)]
    file_metadata = to_sorted_tuples(
        store["source_file"], "sheet_name", "file_size_bytes", "file_checksum"
    )
    assert file_metadata == [
        ("Prices", len(valid_workbook), hashlib.sha256(valid_workbook).hexdigest())
    ]
    assert to_sorted_tuples(store["rejected_file"], "ticker", "reason") == [
        ("C", "unreadable_workbook")
    ]


def test_strict_import_loads_hidden_files_and_fails_on_empty_file(store, tmp_path):
    for path in [
        "A/price/_p.xlsx",
        "B/price/_old/p.xlsx",
        "C/price/.p.xlsx",
        "E/price/p.xlsx",
    ]:
        drop(tmp_path / "drop", f"NYSE/data/{path}", build_price_workbook(1))
    drop(tmp_path / "drop", "NYSE/data/D/price/p.xlsx", b"")
    create_raw_tables(store)
    batch = import_folder(
        tmp_path / "drop", store, ImportOptions(stop_at_bad_sheet=True)
    )
    assert (batch.status, batch.notes) == (
        "failed",
        "NYSE/data/D/price/p.xlsx: unreadable_workbook",
    )
    assert to_sorted_tuples(store["raw_price_daily"], "ticker") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_missing_folder_error_includes_path(store, tmp_path):
    with pytest.raises(MissingInputError, match="input folder not found: .*nowhere"):
        import_folder(tmp_path / "nowhere", store)
