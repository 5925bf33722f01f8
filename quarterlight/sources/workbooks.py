"""XLSX workbook reader. Each task reads its own files and parses them with the standard library.

The first sheet is converted to CSV with unformatted cell values: numbers as stored, dates as ISO timestamps,
booleans as ``True`` or ``False``, and formulas as their cached results.
"""

import csv
import hashlib
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.sources import files
from quarterlight.sources.tree import get_file_system, list_files

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMATS = {str(format_id) for format_id in [*range(14, 23), 45, 46, 47]}
_MAX_ROWS = 1 << 20
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """List workbooks with ``list_files`` and add the ``workbook_root`` that ``decode_workbooks`` reads them from."""
    workbooks = list_files(spark, folder).where(F.col("file_path").endswith(".xlsx"))
    return workbooks.withColumn(
        "workbook_root", F.lit(files.qualify_path(spark, folder))
    )


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Read each workbook and add the name and content of its first sheet, plus the file size and checksum.

    Empty, corrupt or missing workbooks get null content, so the import rejects them like any other invalid sheet.
    """

    @F.pandas_udf(
        "sheet_name string, content string, file_size_bytes bigint, file_checksum string"
    )
    def decode(roots: pd.Series, paths: pd.Series) -> pd.DataFrame:
        file_systems = {root: get_file_system(root) for root in set(roots)}
        contents = (
            _read_file_bytes(file_systems[root], path)
            for root, path in zip(roots, paths)
        )
        return pd.DataFrame(
            [
                (*read_first_sheet(data), len(data), hashlib.sha256(data).hexdigest())
                for data in contents
            ]
        )

    # Mark the UDF nondeterministic, or Spark would inline it into downstream filters and read each file twice.
    decoded_df = workbooks.withColumn(
        "sheet", decode.asNondeterministic()("workbook_root", "file_path")
    )
    return decoded_df.selectExpr(
        "* EXCEPT (workbook_root, file_size_bytes, sheet)", "sheet.*"
    )


def _read_file_bytes(file_system: FileSystem, path: str) -> bytes:
    try:
        with file_system.open_input_file(path) as file:
            return file.readall()
    except FileNotFoundError:
        return b""


def read_first_sheet(workbook_bytes: bytes) -> tuple[str | None, str | None]:
    """Return the first sheet's name and CSV content, or ``(None, None)`` if the workbook is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(workbook_bytes)) as archive:
            workbook = _Workbook(archive)
            content = io.StringIO()
            csv.writer(content, lineterminator="\n").writerows(workbook.rows())
            return workbook.sheet_name, content.getvalue()
    except _CORRUPT_WORKBOOK_ERRORS:
        return None, None


class _Workbook:
    """Parser for a workbook's first sheet that resolves shared strings and date styles."""

    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        workbook = self._part("xl/workbook.xml")
        sheet = {
            name.rpartition("}")[2]: value
            for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
        }
        targets = {
            rel.get("Id"): rel.attrib["Target"]
            for rel in self._part("xl/_rels/workbook.xml.rels")
        }
        self.sheet_name = sheet["name"]
        self._sheet_path = posixpath.normpath(
            posixpath.join("/xl", targets[sheet["id"]])
        ).lstrip("/")
        self._strings = [
            _extract_text(item) for item in self._part("xl/sharedStrings.xml")
        ]

        uses_1904_epoch = any(
            setting.get("date1904") in ("1", "true")
            for setting in workbook.findall("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        styles = self._part("xl/styles.xml")
        date_format_ids = _DATE_FORMATS | {
            custom_format.get("numFmtId")
            for custom_format in styles.findall("{*}numFmts/{*}numFmt")
            if re.search(
                "[dmyhs]",
                re.sub(
                    r'"[^"]*"|\[[^]]*]|[\\_].', "", custom_format.get("formatCode", "")
                ),
                re.I,
            )
        }
        format_ids = [
            style.get("numFmtId") for style in styles.findall("{*}cellXfs/{*}xf")
        ]
        self._date_styles = {
            str(index)
            for index, format_id in enumerate(format_ids)
            if format_id in date_format_ids
        }

    def rows(self) -> Iterator[list[str]]:
        """Yield all rows from row 1, padding the empty rows and cells that XLSX omits to preserve positions."""
        row_number = 0
        for _, element in ElementTree.iterparse(self._archive.open(self._sheet_path)):
            if not element.tag.endswith("}row"):
                continue
            previous_row_number, row_number = row_number, int(
                element.get("r", row_number + 1)
            )
            if row_number > _MAX_ROWS:
                raise ValueError(f"no sheet has a row {row_number}")
            yield from ([] for _ in range(previous_row_number + 1, row_number))
            cells: list[str] = []
            for cell in element.findall("{*}c"):
                cells += [""] * (
                    _parse_column_number(cell.get("r", "")) - 1 - len(cells)
                )
                cells.append(self._value(cell))
            yield cells
            element.clear()

    def _value(self, cell: ElementTree.Element) -> str:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v", "")
        if cell_type == "inlineStr":
            return "".join(_extract_text(item) for item in cell.findall("{*}is"))
        if raw_value and cell_type == "s":
            return self._strings[int(raw_value)]
        if raw_value and cell_type == "b":
            return str(raw_value == "1")
        if raw_value and cell_type == "n" and cell.get("s", "0") in self._date_styles:
            try:
                return (
                    self._day_zero
                    + timedelta(milliseconds=round(float(raw_value) * 86_400_000))
                ).isoformat()
            except OverflowError:
                return raw_value
        return raw_value

    def _part(self, name: str) -> ElementTree.Element:
        exists = name in self._archive.namelist()
        return (
            ElementTree.fromstring(self._archive.read(name))
            if exists
            else ElementTree.Element("absent")
        )


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text without phonetic hints, decoding control character escapes such as ``_x000D_``."""
    escaped_text = "".join(
        run.text or "" for run in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
    )
    return re.sub(
        "_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), escaped_text
    )


def _parse_column_number(address: str) -> int:
    """Return the column number of a cell address: 1 for ``A7``, 27 for ``AA7``, 0 for an empty address."""
    letters = address.rstrip("0123456789")
    if len(letters) > 3:
        raise ValueError(f"no sheet has a cell {address}")
    return sum(
        26**power * (ord(letter) - ord("A") + 1)
        for power, letter in enumerate(reversed(letters))
    )
