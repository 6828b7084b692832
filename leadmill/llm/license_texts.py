"""Default reference texts and names for licence scanning, keyed by SPDX identifier."""

from collections.abc import Iterator
from pathlib import Path

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any
way out of the use of this software, even if advised of the possibility of such damage."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_DISCLAIMER = """The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness. In no event shall the author be liable for
any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection with
the use or performance of this software."""

# The full text of short licences, and the standard file headers of long ones.
FULL_TEXTS = {
    "0BSD": f"{_ISC_GRANT}. {_ISC_DISCLAIMER}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "as is" basis, without warranties or conditions of any
        kind, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.
        {_ISC_DISCLAIMER}""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. The software is provided "as is", without warranty of any kind, express
        or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose
        and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or
        other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection
        with the software or the use or other dealings in the software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

# The grant paragraph from the standard GNU file header, in its program and library variants.
GNU_GRANTS = [
    (
        license_id,
        f"""This {work_type} is free software: you can redistribute it and/or modify it under the terms of the GNU {variant}
        General Public License as published by the Free Software Foundation, either version {version} of the License,
        or (at your option) any later version.""",
    )
    for license_id, variant, version in (
        ("AGPL-3.0", "Affero", "3"),
        ("GPL-2.0", "", "2"),
        ("GPL-3.0", "", "3"),
        ("LGPL-2.1", "Lesser", "2.1"),
        ("LGPL-3.0", "Lesser", "3"),
    )
    for work_type in ("program", "library")
]


def load_legal_codes() -> Iterator[tuple[str, str]]:
    """Yield `(identifier, text)` for each `legal_codes/<identifier>.txt`, with and without any how-to-apply appendix."""
    for path in sorted(Path(__file__).with_name("legal_codes").glob("*.txt")):
        terms, end_marker, appendix = (
            path.read_text("utf-8")
            .replace("\f", "")
            .partition("END OF TERMS AND CONDITIONS")
        )
        yield path.stem, terms
        if end_marker:
            yield from (
                (path.stem, terms + end_marker),
                (path.stem, terms + end_marker + appendix),
            )


def _gnu_names(short_name: str, full_name: str, version: str) -> list[str]:
    names = (short_name, f"GNU {short_name}", f"GNU {full_name}")
    versions = {version, version.removesuffix(".0")}
    return [
        f"{name} {prefix} {number}"
        for name in names
        for prefix in ("", "v", "version")
        for number in versions
    ]


def _creative_commons_names() -> Iterator[tuple[str, list[str]]]:
    term_names = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    for code in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"):
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            full_name = f"Creative Commons {'-'.join(term_names[term] for term in code.split('-'))} {version}"
            yield f"CC-{code}-{version}", [full_name, f"{full_name} {jurisdiction}"]


# Aliases used for each licence in notices, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ["Zero-Clause BSD"],
    "AGPL-3.0": _gnu_names("AGPL", "Affero General Public License", "3.0"),
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    **dict(_creative_commons_names()),
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": _gnu_names("GPL", "General Public License", "2.0"),
    "GPL-3.0": _gnu_names("GPL", "General Public License", "3.0"),
    "ISC": [],
    "LGPL-2.1": _gnu_names("LGPL", "Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_names("LGPL", "Lesser General Public License", "3.0"),
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "Unlicense": [],
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# A one-sentence notice combines one option from each tuple, followed by a licence name.
NOTICE_PREFIXES = (
    (
        "",
        "This work is",
        "This project is",
        "This software is",
        "This file is",
        "Text is",
    ),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "a", "the", "the terms of the"),
)
