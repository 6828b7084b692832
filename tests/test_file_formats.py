"""Tests for CSV, workbook and HTML parsing. All corrupted content is synthetic."""

import zipfile
from collections import defaultdict
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.settings import ALL_EXCEL_DATES_SETTING
from leadmill.sources.csv_files import parse_csv_rows
from leadmill.sources.html_elements import parse_elements
from leadmill.sources.workbooks import (
    ROWS_PER_BATCH,
    convert_workbooks,
    parse_workbook_rows,
)
from leadmill.sources.xlsx import UnreadableWorkbookError, read_first_sheet
from tests.plain.grids import csv_grid
from tests.support.files import workbook, workbook_from_xml
from tests.support.tables import to_dicts


def create_files_df(spark, contents: list):
    return spark.createDataFrame(
        pa.table(
            {"id": range(len(contents)), "content": pa.array(contents, pa.binary())}
        )
    ).repartition(4)


def get_parsed_contents(parsed_df) -> list:
    """Return each file's header and data rows, or its error reason if parsing failed."""
    rows_by_file = defaultdict(list)
    for row in sorted(to_dicts(parsed_df), key=lambda row: (row["id"], row["row_no"])):
        rows_by_file[row["id"]].append(row)
    for file_rows in rows_by_file.values():
        assert [row["row_no"] for row in file_rows] in (
            [None],
            list(range(1, len(file_rows) + 1)),
        )
    return [
        file_rows[0]["fault"]
        or [
            file_rows[0]["header"],
            *[row["cells"] for row in file_rows if row["row_no"]],
        ]
        for file_rows in rows_by_file.values()
    ]


def test_csv_parser_matches_reference_on_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\n\r', repeat=length)
    ]
    contents = [
        (prefix + text).encode()
        for text in texts
        for prefix in ("", "\N{BYTE ORDER MARK}h,h\n")
    ]
    actual = [
        None if isinstance(grid, str) else grid
        for grid in get_parsed_contents(
            parse_csv_rows(create_files_df(spark, contents))
        )
    ]
    assert actual == [csv_grid(content) for content in contents]


def test_invalid_csv_reports_error_reason(spark):
    expected_errors = {
        None: "not_fetched",
        b"a\n\xff": "invalid_utf8",
        b"\xef\xbb\xbf\r\n\n": "no_header",
        b"a,b\n1,2\n1,2,3\n": "record_longer_than_header",
        b'a,b\n1,"2\n': "unclosed_quote",
        b'a,b\n"1"x,2\n': "text_after_closing_quote",
    }
    assert get_parsed_contents(
        parse_csv_rows(create_files_df(spark, list(expected_errors)))
    ) == list(expected_errors.values())


def test_large_csv_fields_and_files_are_not_truncated(spark):
    field = 'say "hi",\r\n' * 200_000
    escaped = field.replace('"', '""')
    contents = [
        f'a\n"{escaped}"'.encode(),
        b"a,b\n" + b'1,"2"\n' * 100_000,
        b"," * 50_000,
    ]
    assert get_parsed_contents(parse_csv_rows(create_files_df(spark, contents))) == [
        [["a"], [field]],
        [["a", "b"]] + [["1", "2"]] * 100_000,
        [[""] * 50_001],
    ]


def test_workbook_cells_are_read_as_stored():
    sheet = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="A3" s="1"><v>45292.999995</v></c><c><v>1.50E+3</v></c><c t="b"><v>1</v></c>'
        '<c t="str" s="1"><f>A1</f><v>12</v></c><c s="1"><v>1E+99</v></c></row>'
        '<row><c r="AA4" t="inlineStr"><is><t> far </t></is></c></row>'
        '<row r="9"><c r="A9" s="1"/></row>'
    )
    shared_strings = (
        "<si><r><t>User </t></r><r><t>Email</t></r><rPh><t>hint</t></rPh></si>"
    )
    assert read_first_sheet(workbook_from_xml(sheet, shared_strings)) == [
        ["", "User Email"],
        [],
        ["2024-01-02 00:00:00", "1.50E+3", "1", "12", "1E+99"],
        [""] * 26 + [" far "],
    ]


@pytest.mark.parametrize(
    "sheet",
    [
        "<row>",
        '<row><c t="s"><v>5</v></c></row>',
        '<row><c t="s"><v>-1</v></c></row>',
        '<row r="2000000"><c><v>1</v></c></row>',
    ],
)
def test_malformed_sheets_are_unreadable(sheet):
    with pytest.raises(UnreadableWorkbookError, match="malformed"):
        read_first_sheet(workbook_from_xml(sheet, "<si><t>only</t></si>"))


@settings(database=None, deadline=None, max_examples=500, derandomize=True)
@given(place=st.floats(0, 1), junk=st.binary(min_size=1, max_size=3), cut=st.booleans())
def test_corrupt_workbook_raises_only_unreadable_workbook_error(place, junk, cut):
    valid_bytes = workbook([["email"], ["a@b.example", 7, 45_000.5]])
    offset = int(place * len(valid_bytes))
    try:
        read_first_sheet(
            valid_bytes[:offset]
            + (b"" if cut else junk + valid_bytes[offset + len(junk) :])
        )
    except UnreadableWorkbookError as error:
        assert str(error) in ("no_whole_zip_archive", "missing_or_malformed_part")


def test_corrupt_lzma_member_does_not_affect_other_workbooks(spark):
    valid_bytes = workbook_from_xml(
        "<row><c><v>1</v></c></row>", compression=zipfile.ZIP_LZMA
    )
    corrupt_bytes = valid_bytes[:50] + b"\xff" * 20 + valid_bytes[70:]
    assert get_parsed_contents(
        parse_workbook_rows(create_files_df(spark, [corrupt_bytes, valid_bytes]))
    ) == ["no_whole_zip_archive", [["1"]]]


def test_custom_date_formats_and_1904_epoch_are_opt_in(spark, configure):
    sheet = (
        "<row>"
        + "".join(f'<c s="{style}"><v>2</v></c>' for style in (1, 2, 3))
        + "</row>"
    )
    workbooks_df = create_files_df(
        spark, [workbook_from_xml(sheet), workbook_from_xml(sheet, from_1904=True)]
    )
    assert (
        get_parsed_contents(parse_workbook_rows(workbooks_df))
        == [[["1900-01-01 00:00:00", "2", "2"]]] * 2
    )
    configure({ALL_EXCEL_DATES_SETTING: "true"})
    assert get_parsed_contents(parse_workbook_rows(workbooks_df)) == [
        [[f"{day} 00:00:00"] * 2 + ["2"]] for day in ("1900-01-01", "1904-01-03")
    ]


def test_sparse_sheet_converts_to_small_valid_csv(spark):
    sheet = '<row><c><v>1</v></c></row><row r="2000"><c r="XFD2000"><v>7</v></c></row>'
    (converted,) = to_dicts(
        convert_workbooks(create_files_df(spark, [workbook_from_xml(sheet)]))
    )
    grid = csv_grid(converted["csv"])
    assert (
        len(converted["csv"]) < 100_000
        and len(grid) == 2_000
        and grid[-1] == [""] * 16_383 + ["7"]
    )


def test_large_sheet_preserves_row_numbers_across_batches(spark):
    sheet = [["n"], *[[str(number)] for number in range(2 * ROWS_PER_BATCH + 1)]]
    actual = get_parsed_contents(
        parse_workbook_rows(
            create_files_df(spark, [workbook(sheet), workbook([["alone"]]), b"junk"])
        )
    )
    assert actual == [sheet, [["alone"]], "no_whole_zip_archive"]


def test_workbook_to_csv_round_trip_preserves_cells(spark):
    sheets = [
        [
            ["\N{BYTE ORDER MARK}a", "b"],
            ["007", "+1 555"],
            [" pad ", 'say "hi",\r\nbye\r'],
            [""],
            ["NA", "\\"],
        ],
        [["one"], [""], ["x"]],
    ]
    converted_df = convert_workbooks(
        create_files_df(spark, [workbook(sheet) for sheet in sheets])
    )
    assert (
        get_parsed_contents(
            parse_csv_rows(converted_df.selectExpr("id", "csv AS content"))
        )
        == sheets
    )


@pytest.mark.parametrize(
    ("html", "links"),
    [
        (
            '<a href="?a&amp;b&copy=1&region&#65;&eacute;">x &lt; y &copy</a>',
            [("?a&b&copy=1&regionAé", ["x < y ©"])],
        ),
        (
            "<A TITLE='>' HREF = one href=two>a<b>b</b> < c</A>d",
            [("one", ["a", "b", " < c"])],
        ),
        ("<li><a href=1>one<a href=2>two</li>three", [("1", ["one"]), ("2", ["two"])]),
        (
            "<a href>x<!-- <a href=no> --><SCRIPT>'</a>'</SCRIPT >y</p></a>",
            [("", ["x", "y"])],
        ),
        (
            "<![odd]><?php ?><scripts><a>kept</a><!-- open <a>lost</a>",
            [(None, ["kept"])],
        ),
        ('<a href="1">cut off<a href="2', [("1", ["cut off"])]),
    ],
)
def test_html_parsing_matches_browser_behavior(html, links):
    assert [
        (element.get("href"), element["pieces"])
        for element in parse_elements(html, ("a",))
    ] == links


@pytest.mark.parametrize(
    "piece", ["<a ", "<a x='", "<!--", "<script>", "<div>", "</p>", "<", "<b =="]
)
def test_repeated_unbalanced_markup_is_parsed_in_one_pass(piece):
    assert parse_elements(piece * 200_000, ("button",)) == []
