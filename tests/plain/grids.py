"""Reference parsers for CSV (character-level state machine) and XLSX (DOM). Both return None for unreadable input."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom


def csv_grid(content: bytes | None) -> list[list[str]] | None:
    try:
        text = (content or b"").decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    records, record, state = [], [""], "line_start"
    for token in [*re.findall(r"(?s)\r\n|.", text), "\n"]:
        if state == "quoted":
            state, record[-1] = (
                ("closed", record[-1]) if token == '"' else (state, record[-1] + token)
            )
        elif token == '"' and state != "plain":
            state, record[-1] = "quoted", record[-1] + (
                '"' if state == "closed" else ""
            )
        elif token == ",":
            state, record = "field_start", [*record, ""]
        elif token in ("\n", "\r\n"):
            records += [] if state == "line_start" else [record]
            state, record = "line_start", [""]
        elif state == "closed":
            return None
        else:
            state, record[-1] = "plain", record[-1] + token
    if state == "quoted" or not records or max(map(len, records)) > len(records[0]):
        return None
    return records


def workbook_grid(content: bytes | None) -> list[list[str]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None

    def read_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    first_sheet_rel_id = read_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_rel_id
    )
    shared_strings = [
        _extract_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        int(style.getAttribute("numFmtId"))
        for style in read_elements("xl/styles.xml", "xf")
    ]
    cell_values = {}
    for cell in read_elements("xl/" + target.removeprefix("/xl/"), "c"):
        text = _extract_text(cell, "t") or _extract_text(cell, "v")
        if cell.getAttribute("t") == "s":
            text = shared_strings[int(text)]
        elif (
            text
            and cell.getAttribute("t") in ("", "n")
            and 14 <= format_ids[int(cell.getAttribute("s") or 0)] <= 22
        ):
            text = str(
                datetime(1899, 12, 30)
                + timedelta(seconds=int(float(text) * 86_400 + 0.5))
            )
        if text:
            cell_values[
                int(cell.getAttribute("r")[1:]),
                ord(cell.getAttribute("r")[0]) - ord("A"),
            ] = text
    max_row, max_column = (
        max((position[axis] for position in cell_values), default=1) for axis in (0, 1)
    )
    return [
        [cell_values.get((row, column), "") for column in range(max_column + 1)]
        for row in range(1, max_row + 1)
    ]


def _extract_text(element, tag: str) -> str:
    return "".join(
        node.data
        for descendant in element.getElementsByTagName(tag)
        for node in descendant.childNodes
    )
