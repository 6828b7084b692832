"""Build in-memory CSV files and XLSX workbooks as bytes."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def csv_file(rows: list[list[str]], line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode()


def workbook(rows: list[list]) -> bytes:
    """Build a workbook that alternates between inline and shared strings.

    Ints are written as numbers and floats as dates. None omits the cell.
    """
    shared_strings, sheet_xml = [], ""
    for row_no, row in enumerate(rows, 1):
        sheet_xml += f'<row r="{row_no}">'
        for column, value in enumerate(row):
            cell_ref = f"{chr(ord('A') + column)}{row_no}"
            if isinstance(value, int | float):
                sheet_xml += f'<c r="{cell_ref}" s="{int(isinstance(value, float))}"><v>{value}</v></c>'
            elif value is not None and (row_no + column) % 2:
                sheet_xml += (
                    f'<c r="{cell_ref}" t="inlineStr"><is>{_text_xml(value)}</is></c>'
                )
            elif value is not None:
                sheet_xml += f'<c r="{cell_ref}" t="s"><v>{len(shared_strings)}</v></c>'
                shared_strings.append(
                    f"<si><r>{_text_xml(value[:2])}</r><r>{_text_xml(value[2:])}</r></si>"
                )
        sheet_xml += "</row>"
    return workbook_from_xml(sheet_xml, "".join(shared_strings))


def workbook_from_xml(
    sheet_data: str,
    shared_strings: str = "",
    from_1904: bool = False,
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build a workbook from the XML of its first sheet, which is stored in the second worksheet part (sheet2.xml).

    Style 1 is a built-in date format, style 2 a custom date format, and style 3 a numeric day count.
    """
    notes_sheet_data = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row>'
    )
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}"><workbookPr date1904="{from_1904:d}"/>'
            '<sheets><sheet name="Leads" sheetId="2" r:id="rId1"/>'
            '<sheet name="Notes" sheetId="1" r:id="rId0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{notes_sheet_data}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/styles.xml": (
            f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd.mm.yyyy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;\\d;dd"/></numFmts><cellXfs><xf numFmtId="0"/>'
            '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _text_xml(value: str) -> str:
    return f'<t xml:space="preserve">{escape(value, {"\r": "&#13;"})}</t>'


def _relationships_xml(*relationships: tuple[str, str]) -> str:
    elements = [
        f'<Relationship Id="rId{n}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    ]
    return (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'
    )
