"""Tests for which variations of a license text are recognised and which are rejected."""

import re
import textwrap

from leadmill.llm.license_texts import ALL_RIGHTS_RESERVED, FULL_TEXTS, load_legal_codes
from leadmill.llm.licenses import scan_licenses
from tests.llm.samples import table
from tests.support.tables import to_tuples

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
# Each case is (text, license matching the whole text, licenses it contains). The copyright holders are fictional.
CASES = [
    (
        f"MIT License\r\n\r\nCopyright (c) 2020 Ann Example\r\n\r\n{textwrap.fill(MIT, 30).upper()}",
        "MIT",
        ["MIT"],
    ),
    (
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "),
        "MIT",
        ["MIT"],
    ),
    (
        f"© Example Ltd\nAll rights reserved.\n{BSD.replace('holder', 'owner').replace('2. ', '* ')}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (
        f"# Copyright 2021 Bo\n#\n{textwrap.indent(FULL_TEXTS['Apache-2.0'], '# ')}\n\nimport os",
        None,
        ["Apache-2.0"],
    ),
    (
        "/* Copyright (C) 1999 Bo\n *\n * This library is free software; you can redistribute it and/or\n"
        " * modify it under the terms of the GNU Lesser General Public\n * License as published by the Free Software"
        " Foundation; either\n * version 2.1 of the License, or (at your option) any later version.\n */\nint x;",
        None,
        ["LGPL-2.1"],
    ),
    (f"{MIT} The Software shall be used for good.", None, []),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (
        "Prose.\nLicensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: MIT",
        None,
        ["CC-BY-NC-4.0", "MIT"],
    ),
    ("This is not released under the MIT License.", None, []),
    (
        "A line of prose.\n" * 50_000 + "All Rights Reserved",
        None,
        [ALL_RIGHTS_RESERVED],
    ),
    ("Copyright 2020 Ann", None, []),
    ("", None, []),
    (None, None, []),
]


def test_matches_only_complete_canonical_texts(spark):
    rows = [(doc_id or None, text) for doc_id, (text, *_) in enumerate(CASES)]
    scanned = (
        scan_licenses(table(spark, rows * 2))
        .orderBy("doc_id")
        .select("text_license", "licenses")
    )
    assert to_tuples(scanned) == [case[1:] for case in CASES]


def test_supports_custom_catalogue(spark):
    catalogue = spark.sql(
        "VALUES ('Own', 'Do as you like.'), ('Blank', '...'), ('None', NULL) AS t (license_id, text)"
    )
    scanned = scan_licenses(
        table(spark, [(1, "DO AS\nYOU LIKE"), (2, MIT), (3, "")]), catalogue
    )
    assert dict(to_tuples(scanned.select("doc_id", "text_license"))) == {
        1: "Own",
        2: None,
        3: None,
    }


def test_matches_long_and_multi_paragraph_licenses(spark):
    legal_codes = dict(load_legal_codes())
    assert {
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "MPL-2.0",
        "Unlicense",
    } <= set(legal_codes)
    mit = MIT.replace("The above", "\n\nThe above").replace(
        "The software is", "\n\n\nThe software is"
    )
    apache = (
        FULL_TEXTS["Apache-2.0"]
        .replace("http", "\nhttps")
        .replace("Unless", "\n\nUnless")
    )
    # A list number is only recognised when it is on the same line as its clause.
    word_per_paragraph = re.sub(r"(?<!\d\.)\s", "\n\n", BSD.replace("holder", "owner"))
    cases = [
        *[(text, name, [name]) for name, text in legal_codes.items()],
        *[
            (f"Prose.\n\n{text}\n\nMore prose.", None, [name])
            for name, text in legal_codes.items()
        ],
        (f"{mit}\n\nimport os", None, ["MIT"]),
        (
            f"{textwrap.indent(apache, '# ')}\n\nimport os\n\n{mit}",
            None,
            ["Apache-2.0", "MIT"],
        ),
        (f"Prose.\n\n{word_per_paragraph}\n\nthe\n\nend", None, ["BSD-3-Clause"]),
        (
            mit.replace("The above", "Use it for good.\n\nThe above") + "\n\nimport os",
            None,
            [],
        ),
        (mit.replace("sell", "lend") + "\n\nimport os", None, []),
    ]
    scanned = scan_licenses(
        table(spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)] * 2)
    )
    assert to_tuples(scanned.orderBy("doc_id").select("text_license", "licenses")) == [
        case[1:] for case in cases
    ]
