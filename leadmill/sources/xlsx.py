"""Parse a workbook's first sheet into string cells. Spark has no XLSX reader, so tasks call this helper."""

import io
import posixpath
import re
import zipfile
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from xml.etree import ElementTree

# IDs of the built-in date and time formats, and the epochs for Excel serial dates.
BUILTIN_DATE_FORMAT_IDS = range(14, 23)
EXCEL_EPOCH_1900 = datetime(1899, 12, 30)
EXCEL_EPOCH_1904 = datetime(1904, 1, 1)
# Literals and modifiers in a custom number format: quoted text, escapes and brackets.
_FORMAT_LITERALS = re.compile(r'"[^"]*"?|\\.|\[[^\]]*\]?', re.DOTALL)
# Excel's worksheet size limits.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384


class UnreadableWorkbookError(ValueError):
    """Raised when the content is not a complete, valid workbook. The message is a short reason code."""


class DateCell(str):
    """The text of a date-formatted numeric cell. `form` is 'builtin' or 'custom'; `moment` is its actual timestamp."""

    form: str
    moment: str


DateReaders = dict[str, Callable[[str], DateCell]]


def read_first_sheet(content: bytes | None, all_dates: bool = False) -> list[list[str]]:
    """Return the rows from the header (always present) through the last non-empty row. Rows may differ in length.

    With `all_dates`, numbers in custom date formats are also parsed as dates, and the 1904 date system is honoured.
    """
    if content is None:
        raise UnreadableWorkbookError("not_fetched")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook_path = _read_relationships(archive, "")["officeDocument"]
            parts = _read_relationships(archive, workbook_path)
            workbook_xml = _read_xml(archive, workbook_path)
            sheet = workbook_xml.findall("{*}sheets/{*}sheet")[0]
            sheet_id = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }["id"]
            shared_strings = (
                _read_xml(archive, parts["sharedStrings"]).findall("{*}si")
                if "sharedStrings" in parts
                else []
            )
            date_styles = (
                _parse_date_styles(
                    _read_xml(archive, parts["styles"]), workbook_xml, all_dates
                )
                if "styles" in parts
                else {}
            )
            with archive.open(parts[sheet_id]) as sheet_xml:
                return _parse_rows(
                    sheet_xml,
                    [_parse_string_item(item) for item in shared_strings],
                    date_styles,
                )
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        raise UnreadableWorkbookError("missing_or_malformed_part") from error
    except MemoryError:
        raise
    except Exception as error:
        # Each ZIP codec raises its own exception types. Catching broadly is safe, as only this file's bytes are read.
        raise UnreadableWorkbookError("no_whole_zip_archive") from error


def _parse_date_styles(
    styles: ElementTree.Element, workbook: ElementTree.Element, all_dates: bool
) -> DateReaders:
    """Map the index of each date or time cell style to a parser for its cells."""
    format_types = {
        custom_format.get("numFmtId"): "custom"
        for custom_format in styles.findall("{*}numFmts/{*}numFmt")
        if re.match(
            "[^;]*[dmyhsDMYHS]",
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")),
        )
    } | dict.fromkeys(map(str, BUILTIN_DATE_FORMAT_IDS), "builtin")
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.findall("{*}workbookPr")
    )

    def parse_date(format_type: str, serial: str) -> DateCell:
        timestamp_1900 = _format_serial_date(serial, EXCEL_EPOCH_1900)
        timestamp = (
            _format_serial_date(serial, EXCEL_EPOCH_1904)
            if uses_1904_epoch
            else timestamp_1900
        )
        cell = DateCell(
            timestamp
            if all_dates
            else timestamp_1900 if format_type == "builtin" else serial
        )
        cell.form, cell.moment = format_type, timestamp
        return cell

    format_ids = [
        str(int(style.get("numFmtId", 0)))
        for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        str(index): partial(parse_date, format_types[format_id])
        for index, format_id in enumerate(format_ids)
        if format_id in format_types
    }


def _read_xml(archive: zipfile.ZipFile, part: str) -> ElementTree.Element:
    return ElementTree.fromstring(archive.read(part))


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts that `part` references, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in _read_xml(
        archive, posixpath.join(folder, "_rels", f"{name}.rels")
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return paths


def _parse_rows(
    sheet_xml, shared_strings: list[str], date_styles: DateReaders
) -> list[list[str]]:
    non_empty_rows, row_no = {}, 0
    for _, row in ElementTree.iterparse(sheet_xml):
        if not row.tag.endswith("}row"):
            continue
        row_no = int(row.get("r") or row_no + 1)
        values, column = {}, 0
        for cell in row:
            column = _column_number(cell.get("r", "")) or column + 1
            if text := _cell_text(cell, shared_strings, date_styles):
                values[column] = text
        if values:
            if not (0 < row_no <= MAX_ROWS and max(values) <= MAX_COLUMNS):
                raise ValueError("cell outside the grid")
            non_empty_rows[row_no] = [
                values.get(column, "") for column in range(1, max(values) + 1)
            ]
        row.clear()
    return [
        non_empty_rows.get(row_no, [])
        for row_no in range(1, max(non_empty_rows, default=1) + 1)
    ]


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return number


def _cell_text(
    cell: ElementTree.Element, shared_strings: list[str], date_styles: DateReaders
) -> str:
    for child in cell:
        if child.tag.endswith("}is"):
            return _parse_string_item(child)
        if child.tag.endswith("}v") and child.text:
            cell_type = cell.get("t", "n")
            if cell_type == "s":
                if int(child.text) < 0:
                    raise IndexError("negative index of a shared string")
                return shared_strings[int(child.text)]
            parse_date = date_styles.get(cell.get("s", "0"))
            return (
                parse_date(child.text)
                if cell_type == "n" and parse_date
                else child.text
            )
    return ""


def _parse_string_item(item: ElementTree.Element) -> str:
    """Return a plain string or the concatenated runs of a rich text string, ignoring phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += _parse_string_item(child)
    return text


def _format_serial_date(serial: str, epoch: datetime) -> str:
    """Format a serial date to the nearest second. Invalid or out-of-range values are returned unchanged."""
    try:
        seconds = int((Decimal(serial) * 86_400).to_integral_value(ROUND_HALF_UP))
        return (epoch + timedelta(seconds=seconds)).isoformat(" ")
    except (ArithmeticError, ValueError):
        return serial
