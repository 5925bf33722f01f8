"""Helpers for building XLSX test files from raw XML parts."""

import io
import zipfile
from pathlib import Path

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)

# Styles 1 and 2 are built-in and custom date formats; style 3 is a number format containing the literal "days".
_STYLES = """
<numFmts>
  <numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
  <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>
</numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""


def build_workbook(
    rows_xml: str, shared_strings_xml: str = "", settings: str = ""
) -> bytes:
    """Build a workbook with the given rows in ``Prices``, which is first in sheet order but not in archive order."""
    sheets_xml = '<sheet name="Prices" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
    relationships_xml = '<Relationship Id="a" Target="worksheets/1.xml"/><Relationship Id="b" Target="/xl/worksheets/2.xml"/>'
    parts = {
        "xl/workbook.xml": f"<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}>{settings}<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/worksheets/1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_price_workbook(adj_close: float) -> bytes:
    """Build a workbook with a single price bar dated 2024-01-31."""
    header_xml = '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
    bar_xml = f'<row><c s="1"><v>45322</v></c><c><v>{adj_close}</v></c></row>'
    return build_workbook(
        header_xml + bar_xml, "<si><t>Date</t></si><si><t>Adj Close</t></si>"
    )


def drop(folder: Path, relative_path: str, content: bytes) -> None:
    path = folder / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
