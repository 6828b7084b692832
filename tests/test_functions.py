"""Tests for column functions using hand-picked values."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadmill.fields import US_STATES
from leadmill.functions.calls import extract_response_id, parse_numeric_id
from leadmill.functions.contacts import (
    first_name,
    is_us_state,
    is_valid_email,
    last_name,
    mail_domain,
    phone_key,
)
from leadmill.functions.exports import source_type
from leadmill.functions.links import extract_url_param, with_extension
from leadmill.functions.text import WHITE_SPACE, WHITE_SPACE_CLASS, clean, cleaned
from leadmill.functions.times import parse_time
from tests.support.tables import to_tuples


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression on the `text` column maps each input to its expected value."""

    def assert_results(expression, expected: dict) -> None:
        input_df = spark.createDataFrame(
            pa.table({"text": pa.array(list(expected), pa.string())})
        )
        assert (
            dict(
                to_tuples(
                    input_df.repartition(2).select("text", expression.alias("result"))
                )
            )
            == expected
        )

    return assert_results


def test_whitespace_constants_match_unicode_whitespace(check):
    characters = [chr(code) for code in (*range(0x3100), 0xFEFF)]
    assert set(WHITE_SPACE) == set(filter(str.isspace, characters))
    check(
        F.col("text").rlike(f"[{WHITE_SPACE_CLASS}]"),
        {character: character.isspace() for character in characters},
    )


@pytest.mark.parametrize("cleaning", [clean, cleaned])
def test_cleaning_trims_only_leading_and_trailing_whitespace(check, cleaning):
    boundary_chars = [
        *WHITE_SPACE,
        "",
        "!",
        "~",
        "\x00",
        "\x7f",
        "é",
        "😀",
        "\N{ZERO WIDTH SPACE}",
    ]
    texts = [
        left + middle + right
        for left in boundary_chars
        for middle in ("", "a b")
        for right in boundary_chars
    ]
    check(cleaning("text"), {text: text.strip() for text in texts} | {None: ""})


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(check):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "11/20/2025": datetime(2025, 11, 20),
        "03/09/2025 02:30:00": datetime(2025, 3, 9, 2, 30),
        "1900-01-01 00:00:00": datetime(1900, 1, 1),
        "2099-12-31 23:59:59": datetime(2099, 12, 31, 23, 59, 59),
    }
    out_of_range = [
        "1900-02-29",
        "20/11/2025",
        "2100-01-01",
        "2025-00-10",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00:60",
    ]
    malformed = [
        "",
        None,
        "Nov 15",
        "2025-1-1",
        "2025-01-01\n",
        "2025-01-01 10:00",
        "2025-01-01T10:00:00",
        "２０２５-01-01",
    ]
    check(parse_time(F.col("text")), valid | dict.fromkeys(out_of_range + malformed))


def test_source_type_uses_highest_priority_keyword_in_file_stem(check):
    expected = {
        "DATASHEET.contact.v2.csv": "Datasheet",
        "data_sheet": "Datasheet",
        "Quotation-WhitePaper.xlsx": "Whitepaper",
        "contact_quotations.csv": "Quotation",
        "contact_inquiries.csv": "Contact Inquiry",
    }
    unmatched = [
        "inquiries.csv",
        "white_paper.csv",
        "data-sheet.csv",
        "leads.contact",
        "",
    ]
    check(source_type("text"), expected | dict.fromkeys(unmatched, "Other"))


def test_names_split_on_first_whitespace(check):
    names = {
        "": "|",
        "Ann": "Ann|",
        "Dr.\N{IDEOGRAPHIC SPACE}Bo \t van Dam": "Dr.|Bo van Dam",
        "😀 x": "😀|x",
    }
    check(F.concat_ws("|", first_name("text"), last_name("text")), names)


def test_is_us_state_requires_exact_state_name(check):
    assert len(set(US_STATES)) == 50
    rejected = dict.fromkeys(["texas", "TX", "District of Columbia"], False)
    check(is_us_state(F.col("text")), {"Georgia": True, "New York": True} | rejected)


def test_email_validation_and_domain_extraction(check):
    malformed = ["@b.example", "a@", "a@b@c.example", "a b@c.example", "a@b.example\n"]
    check(
        is_valid_email(F.col("text")),
        {"a@b.example": True, "a@.": True, "a.b@c": False}
        | dict.fromkeys(malformed, False),
    )
    check(
        mail_domain(F.col("text")),
        {"A@B.Example": "b.example", "a@b": "b"} | dict.fromkeys(malformed),
    )


def test_phone_key_is_the_last_ten_ascii_digits(check):
    check(
        phone_key("text"),
        {
            "+1 (555) 010-0001": "5550100001",
            "555010000": None,
            "５５５０１００００１": None,
        },
    )


def test_extract_url_param_returns_first_non_empty_value_including_suffix_matches(
    check,
):
    check(
        extract_url_param("text", "key"),
        {
            "?monkey=7&key=A": "7",
            "?key=&key=A%20B#c": "A%20B#c",
            "?KEY=A": None,
            "?key=": None,
        },
    )


def test_only_the_last_extension_is_replaced(check):
    check(
        with_extension("text", ".csv"), {"a.xlsx.xlsx": "a.xlsx.csv", ".xlsx": ".csv"}
    )


def test_extract_response_id_requires_top_level_string_in_valid_json_object(check):
    ids = {
        '{"a":{"id":"1"},"id":"2"}': "2",
        ' {"id":""}\n': "",
        '{"a":1,"a":2,"id":"3"}': "3",
    }
    # Synthetic responses that are truncated, have trailing content or are not strict JSON.
    malformed = [
        '{"id":"1"',
        '{"id":"1"} x',
        '{"id":"1"}]',
        '{"id":"1"},{"id":"2"}',
        "{'id':'1'}",
        '{"id":"1","n":NaN}',
    ]
    missing_id = [
        None,
        "",
        "null",
        '"1"',
        '{"id":1}',
        '{"id":["1"]}',
        '{"a":{"id":"1"}}',
        '[{"id":"1"}]',
        '{"ID":"1"}',
    ]
    check(
        extract_response_id(F.col("text")), ids | dict.fromkeys(malformed + missing_id)
    )


def test_numeric_ids_are_ascii_digits_within_64_bits(check):
    invalid = ["", "-1", "+1", " 1", "1\n", "1.0", "１", str(2**63)]
    check(
        parse_numeric_id(F.col("text")),
        {"0" * 30 + "7": 7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(invalid),
    )
