"""Tests for secret scanning. All keys, passwords, usernames and addresses here are fake."""

from hashlib import sha256
from random import Random

import pytest

from leadmill.llm.credentials import STRONG_KINDS, find_credentials
from leadmill.llm.queries import secret_spans
from tests.llm import plain
from tests.llm.samples import table
from tests.support.tables import assert_same_rows, to_dicts

ACCESS = "AKIA" + "TEST" * 4
RANDOM = "madeUp0123456789/ForTheTest+abcdefghijKL"
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſword",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "AKIA",
    "TEST1234",
    "0123456789ab",
    "x",
    "😀",
]
CONFIG_TEXT = "DEBUG=false\n" * 100
# Maps each input text to its expected (kind, value, linked) findings.
CASES = {
    f"😀 {ACCESS} {RANDOM}": [("access", ACCESS, True), ("random", RANDOM, True)],
    f"checksum {RANDOM}": [],
    f"{ACCESS}\n\n{RANDOM}": [("access", ACCESS, False)],
    f"{ACCESS}{' ' * 200}{RANDOM}": [
        ("access", ACCESS, True),
        ("random", RANDOM, True),
    ],
    f"{ACCESS}{' ' * 201}{RANDOM}": [("access", ACCESS, False)],
    f"{ACCESS}\n{CONFIG_TEXT}AWS_SECRET_ACCESS_KEY={RANDOM}": [
        ("access", ACCESS, True),
        ("passphrase", RANDOM, True),
    ],
    f"{ACCESS}\n{CONFIG_TEXT}\nAWS_SECRET_ACCESS_KEY={RANDOM}": [
        ("access", ACCESS, False)
    ],
    f"password=testing\n{CONFIG_TEXT}user=ann": [
        ("assign", "testing", True),
        ("login", "ann", True),
    ],
    "pwd=ann@a.example!": [],
    "user=ann\n[other]\npwd=t3st!": [],
    "user=ann host=db.example.test": [],
    "User: ann\nPWD=t3st!": [("login", "ann", True), ("passphrase", "t3st!", True)],
    "password=testing at 192.0.2.1:5432": [
        ("assign", "testing", True),
        ("endpoint", "192.0.2.1:5432", True),
    ],
    "ann@a.example pwd=t3st!": [
        ("email", "ann@a.example", True),
        ("passphrase", "t3st!", True),
    ],
    "postgres://ann:pw@db.example.test:5432/x": [
        ("url_user", "ann", True),
        ("url_password", "pw", True),
        ("endpoint", "db.example.test:5432", True),
    ],
    f"{'plain words ' * 100_000}token=testing": [("assign", "testing", False)],
    "user=ann pwd=test "
    * 3_000: [("login", "ann", True), ("passphrase", "test", True)]
    * 3_000,
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    rng = Random(1)
    texts = dict(
        enumerate(
            [*CASES, *["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(600)]]
        )
    )
    texts[None] = "secret=without-an-id"
    results = to_dicts(find_credentials(table(spark, [*texts.items(), (0, texts[0])])))
    assert len(results) == len(texts)
    return {texts[row["doc_id"]]: row["spans"] for row in results}


def test_reports_low_confidence_matches_only_near_related_credentials(scanned):
    for text, expected in CASES.items():
        assert [
            (span["kind"], text[span["start"] : span["end"]], span["linked"])
            for span in scanned[text]
        ] == expected


def test_high_confidence_secrets_match_reference(scanned):
    for text, spans in scanned.items():
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in STRONG_KINDS
        ]
        assert actual == plain.find_high_confidence_secrets(text)


def test_secret_spans_reports_every_row_including_duplicates(spark, tmp_path):
    text = f"😀 token={ACCESS} {'0a' * 12}"
    spans = "assign:8:28,access:8:28,hex:29:53"
    rows = (
        [(1, text)] * 3
        + [(1, "plain"), (2, text)]
        + [(3, None), (3, ""), (None, text)] * 2
    )
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    flagged = (1, 1, 1, sha256(spans.encode()).hexdigest(), spans)
    clean = (0, 0, 0, sha256().hexdigest(), "")
    expected = [
        (doc_id, *(flagged if doc_text == text else clean)) for doc_id, doc_text in rows
    ]
    assert_same_rows(secret_spans(spark, str(tmp_path)), expected)
