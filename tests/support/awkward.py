"""Generate small random tables covering edge cases: ties, boundary values, nulls and duplicates.

All people, keys and corrupted files are synthetic. Values are drawn from low-cardinality pools to force
collisions between rows, and the tables satisfy only the constraints that the jobs may rely on.
"""

import random
from datetime import datetime, timedelta

from leadmill.fields import (
    CONTACT_PROPERTIES,
    FIELD_HEADERS,
    LEAD_FIELDS,
    SHEET_SYNC_PROPERTIES,
)
from leadmill.settings import DEFAULT_DOWNLOAD_PREFIX
from tests.support.files import csv_file, workbook

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
# This time falls in the daylight saving time gap for America/New_York.
START_TIME = datetime(2025, 3, 9, 2, 30)
TIME_STEPS_SECONDS = [
    0,
    0,
    1e-6,
    30,
    30.000001,
    59.999999,
    60,
    90,
    86_400,
    86_400.5,
    -1e-6,
    259_200,
    259_200.000001,
    -9_000.5,
]
HTTP_STATUSES = [
    200,
    200,
    200,
    200,
    201,
    204,
    299,
    300,
    400,
    403,
    410,
    429,
    429,
    429,
    500,
    None,
]
DOWNLOAD_KEYS = ["K1", "K1", "K2", "k1", "K 3"]
FILE_STEMS = [
    "Datasheet",
    "data_sheet",
    "x.WhitePaper",
    "white_paper",
    "contact quotation",
    "inquiries",
    "Inquiry",
    "../up",
]

VALUE_POOLS = {
    "email": ["hot@a.example"] * 6
    + [
        "Hot@A.example",
        "ann@a.example",
        "bo@b.example",
        "é@b.example",
        "😀@c.example",
        "ｚ@c.example",
    ]
    + ["a@b@c.example", "@a.example", "x@nodot", "x y@a.example", "x@", "NA"],
    "name": [
        "Ann",
        "Ann Lee",
        f"Dr.{WIDE_SPACE}Bo  van\tDam",
        'Cy "C" O\'Neil',
        "ann lee",
        "#1 =Fan",
        "None",
    ],
    "company": [
        "Acme Optics",
        "ACME-Optics",
        "Acme Optic",
        "Acme Optix",
        "Acne Optix",
        "Acme Opt",
        "Acme Opti",
    ]
    + ["Acme Optics, Inc.", "Äcme Optics", "--", "?", "aaa", "aaaa", "ab"],
    "phone": [
        "+1 555 010 0001",
        "001-555-010-0001",
        "5550100002",
        "0044",
        "+15550100003",
        "５５５０１００００４",
    ],
    "country": ["United States", "Georgia", "NA"],
    "state": ["Texas", "texas", "TX", "Georgia", "New York", "District of Columbia"],
    "city": ["Zug", "Oslo", "back\\slash\\"],
    "address": [
        "1 Main St,\nFloor 2",
        "2 Side St\r\nRear",
        "lone\rreturn",
        '"',
        "long " * 900,
    ],
    "date": [
        "2025-03-09",
        "03/09/2025",
        "2025-03-09 02:30:00",
        "03/09/2025 02:30:00",
        "2025-03-09 00:00:00",
    ]
    + [
        "2025-06-07 02:30:00",
        "2025-06-07 02:30:01",
        "2024-12-09 02:30:00",
        "2024-02-29",
        "2025-03-06 02:30:00",
    ]
    + [
        "2025-09-30 23:59:59",
        "2025-10-01",
        "2025-02-29",
        "13/01/2025",
        "2025-3-9",
        "1899-12-31",
        "soon",
    ]
    + [
        "2025-03-09 24:00:00",
        "2025-03-09 23:59:60",
        "2025-03-09T02:30:00",
        "2025-03-09  02:30:00",
    ],
    "resource": [
        "P-1",
        "p-1",
        "007",
        "7",
        "Paper, A/B",
        "https://shop.example/p/P-1",
        "https://shop.example/p/",
        "😀",
        "ｚ",
    ],
    "source_type": [
        "Datasheet",
        "Datasheet",
        "Whitepaper",
        "Quotation",
        "Quotation",
        "Contact Inquiry",
        "quotation",
    ],
    "source_file": ["a.csv", "b.csv"],
    "imported_at": [
        "2025-03-09 02:30:00",
        "2025-03-08 02:30:00",
        "03/10/2025",
        "never",
    ],
}
RESPONSE_BODIES = [
    '{"id":"7"}',
    '{"owner":{"id":"1"},"id":"007"}',
    '{"owner":{"id":"1"}}',
    '{"id":7}',
    '{"id":""}',
    '{"id":"-7"}',
    '{"id":"9223372036854775807"}',
    '{"id":"9223372036854775808"}',
    '{"id":"7"} x',
    '{"id":"7"}]',
    '{"id":"7"',
    '[{"id":"7"}]',
    "{'id':'7'}",
    ' {"id" : "7\\n"}\n',
    '{"ID":"7"}',
    '{"id":null}',
    '{"id":"7"},{"id":"8"}',
    "",
    None,
]
HTML_SNIPPETS = [
    '<iframe id="myIframe" src="/d?monkey=7&amp;key=A"></iframe>',
    "<IFRAME ID=myIframe data-src='/d?key=B'></IFRAME>",
    '<iframe id="myiframe" src="/d?key=C"></iframe>',
    '<iframe id="myIframe" src="/d?key=&key=D"></iframe>',
    '<a href="/leads">My\n Leads</a>',
    '<ul class="top-nav"><li><a href="/x?type=1"> <b>Leads</b> </a></li></ul>',
    '<a class="menu" href="/x?type=2">Leads</a>',
    "<button>Le<i>ads</i></button>",
    '<a href="/leads?key=K1&amp;type=Sheets">Data&nbsp;sheets <b>(3)</b></a>',
    "<a title='a > b' href='/leads?key=K2&type=Sheets'></a>",
    '<A HREF="https://p.example/leads?key=K2&type=a/b">1 < 2</A>',
    '<a href="/leads?key=k1&type=Sheets">again</a>',
    '<a href="leads?key=&type=Keyless">keyless</a>',
    '<a href="/leads?key=K1&type=">typeless</a>',
    '<!-- <a href="/leads?key=K9&type=Hidden">Export to Excel</a> -->',
    "<script>write('<a href=\"/leads?key=K9&type=Code\">Leads</a>')</script>",
    '<button class="" onclick="">Excel <b>Ex</b>port</button>',
    f'<a href="/{"x" * 120}/DOWNLOAD" onclick="go(&quot;{"y" * 120}&quot;)">{"😀" * 70} down <b> load</b></a>',
    "<a href>Inquiry</a><a>Export to Excel<style>a {}</style></a>",
    '<form><input type=HIDDEN name=csrf value=" a&amp;b "><input type=hidden name=csrf value=second></form>',
    '<form><p><input type="hidden" name="Password"/><input type="hidden" name="email" value="x"></p></form>',
    '<input type="hidden" name="outside" value="1"><form><input name="shown"><input type="hidden" name=""></form>',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, each with its rows in random order."""
    generator = _TableGenerator(seed)
    tables = {
        "master_leads": generator.master_leads(),
        "export_rows": generator.export_rows(),
        "export_files": generator.export_files(),
        "panel_pages": generator.panel_pages(),
        "folder_listings": generator.folder_listings(),
        "lead_keys": generator.lead_keys(),
        "download_responses": generator.download_responses(),
        "sheet_rows": generator.sheet_rows(),
        "crm_contacts": generator.crm_contacts(),
        "list_members": generator.list_members(),
        "crm_calls": generator.crm_calls(),
        "match_reviews": generator.match_reviews(),
    }
    return {name: generator.sample(rows, len(rows)) for name, rows in tables.items()}


class _TableGenerator(random.Random):
    def value(self, field: str) -> str | None:
        text = self.choice(VALUE_POOLS.get(field, ["misc", "n/a", " N/A"]))
        if field == "email" and self.random() < 0.3:
            text = f"p{self.randrange(60)}@d.example"
        if field == "company" and self.random() < 0.2:
            text += self.choice(["s", "a", " AG"])
        if field == "phone" and self.random() < 0.5:
            text = f"555020{self.randrange(70):04d}"
        return self.choice(
            [text] * 12
            + [None, "", WIDE_SPACE, f"{NO_BREAK_SPACE}{text}\t", f"{text}\n"]
        )

    def time(self) -> datetime:
        return START_TIME + timedelta(seconds=self.choice(TIME_STEPS_SECONDS))

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-5, 2 * count), count)

    def grid(self, num_rows: int, width_offsets: list[int]) -> tuple[list, list[list]]:
        """Generate a header and ragged rows, each differing from the header's width by one of `width_offsets`."""
        columns = [
            (field, name)
            for field, names in FIELD_HEADERS.items()
            for name in names
            if self.random() < 0.7
        ]
        columns += self.sample(
            [
                ("email", "User Email"),
                ("email", "User Email "),
                ("", "Role"),
                ("", None),
            ],
            2,
        )
        self.shuffle(columns)
        rows = [
            [self.value(field) for field, _ in columns] + ["extra"]
            for _ in range(num_rows)
        ]
        return [name for _, name in columns], [
            row[: len(columns) + self.choice(width_offsets)] for row in rows
        ]

    def workbook(self) -> bytes | None:
        header, rows = self.grid(self.randrange(12), [0, 0, 1, -3])
        content = workbook(
            [header, *rows, *self.choice([[], [[]], [[], [7, 45_725.104166]]])]
        )
        return self.choice(
            [content] * 6
            + [content[:-30], b"<html>Sign in</html>", b"", None, workbook([])]
        )

    def csv_file(self) -> bytes | None:
        header, rows = self.grid(self.randrange(20), [0, 0, -3])
        content = self.choice([b"", b"\xef\xbb\xbf", b"\n"]) + csv_file(
            [header, *rows, []], self.choice(["\n", "\r\n"])
        )
        malformed_suffixes = [b'"open', b'"a"b', b"," * 40, b"\xff"]
        return self.choice(
            [content] * 9
            + [
                content.rstrip(),
                b"",
                None,
                *[content + suffix for suffix in malformed_suffixes],
            ]
        )

    def master_leads(self) -> list[dict]:
        return [
            {"lead_id": n, **{field: self.value(field) for field in LEAD_FIELDS}}
            for n in self.ids(600)
        ]

    def export_rows(self) -> list[dict]:
        rows = []
        for export_id in range(24):
            for first_row_no in (1, 100)[: self.choice([1, 1, 2])]:
                header, grid = self.grid(self.choice([1, 8, 30]), [0, 0, 0, 1, -5])
                export = {
                    "export_id": export_id,
                    "account_id": self.randrange(3),
                    "fetched_at": self.time(),
                }
                export |= {
                    "file_name": self.choice(FILE_STEMS)
                    + self.choice([".csv", "", ".contact"]),
                    "header": header,
                }
                rows += [
                    export | {"row_no": n, "cells": self.choice([row] * 20 + [None])}
                    for n, row in enumerate(grid, first_row_no)
                ]
        return rows + self.choices(rows, k=60)

    def export_files(self) -> list[dict]:
        files = []
        for file_id in self.ids(50):
            extension = self.choice(
                [".csv", ".csv", ".csv", ".xlsx", ".xlsx", ".CSV", ".xlsx.crdownload"]
            )
            near_cutoff = datetime(2025, 12, 25, 9) + timedelta(
                microseconds=self.choice([-1, 0, 1])
            )
            file = {
                "file_id": file_id,
                "account_id": self.randrange(2),
                "file_name": self.choice(FILE_STEMS) + extension,
            }
            content = self.workbook() if "xlsx" in extension else self.csv_file()
            files.append(
                file
                | {
                    "modified_at": self.choice([self.time(), near_cutoff]),
                    "content": content,
                }
            )
        return files

    def panel_pages(self) -> list[dict]:
        urls = [
            "/leads?key=K1&type=Sheets",
            "/leads?key=K2&type=a/b",
            "/leads?key=k1&type=Sheets",
            "/xleads?key=&type=Keyless",
        ]
        return [
            {
                "page_id": page_id,
                "visit_id": self.choice([0, self.randrange(12), self.randrange(24)]),
                "account_id": self.randrange(2),
                "fetched_at": self.time(),
                "page_kind": self.choice(
                    ["signin", "panel", "dashboard", "leads", "lead_type", "lead_type"]
                ),
                "url": self.choice(["https://p.example", "https://q.example"])
                + self.choice(urls),
                "http_status": self.choice([200] * 8 + [500, None]),
                "html": self.choice(
                    ["".join(self.choices(HTML_SNIPPETS, k=14))] * 12 + [None]
                ),
            }
            for page_id in range(300)
        ]

    def folder_listings(self) -> list[dict]:
        file_names = ["a.xlsx", "b.xlsx", "B.xlsx", "c.XLSX", "d.xlsx.crdownload", None]
        return [
            {
                "listing_id": listing_id,
                "page_id": self.randrange(150),
                "listed_at": self.time(),
                "file_names": self.choice(
                    [self.choices(file_names, k=self.randrange(6))] * 8 + [None]
                ),
            }
            for listing_id in self.ids(500)
        ]

    def lead_keys(self) -> list[dict]:
        return [
            {
                "account_id": account_id,
                "lead_type": lead_type,
                "download_key": self.choice([*DOWNLOAD_KEYS, "unused", " ", "", None]),
            }
            for account_id in range(8)
            for lead_type in ("datasheet", "../quotes", "ü" * 200)
        ]

    def download_responses(self) -> list[dict]:
        return [
            {
                "response_id": response_id,
                "url": DEFAULT_DOWNLOAD_PREFIX + self.choice([*DOWNLOAD_KEYS, "", " "]),
                "fetched_at": self.time(),
                "http_status": self.choice([200, self.choice(HTTP_STATUSES)]),
                "body": self.workbook(),
            }
            for response_id in self.ids(50)
        ]

    def sheet_rows(self) -> list[dict]:
        rows = []
        for sheet_id in range(12):
            fields = self.sample(
                [*LEAD_FIELDS, "email", "name", "note"], self.choice([16, 16, 8])
            )
            header = [
                self.choice([field] * 8 + [f" {field.upper()}{WIDE_SPACE}", None])
                for field in fields
            ]
            rows.append(
                {
                    "sheet_id": sheet_id,
                    "row_no": self.choice([1] * 7 + [0]),
                    "cells": header,
                }
            )
            for row_no in range(2, self.choice([2, 10, 60])):
                cells = [self.value(field) for field in fields][
                    : self.choice([16, 16, 16, 5, 0])
                ]
                rows.append({"sheet_id": sheet_id, "row_no": row_no, "cells": cells})
        return rows

    def crm_contacts(self) -> list[dict]:
        return [
            {"contact_id": contact_id, "updated_at": self.time()}
            | {name: self.value(name) for name in ("email", *CONTACT_PROPERTIES)}
            | {
                name: self.choice(["true", "true", "TRUE", "", None])
                for name in SHEET_SYNC_PROPERTIES
            }
            for contact_id in self.ids(50)
        ]

    def list_members(self) -> list[dict]:
        return [
            {
                "list_id": list_id,
                "contact_id": contact_id,
                "added_at": self.choice([self.time(), None]),
            }
            for list_id in ("101", "102")
            for contact_id in self.ids(60)
        ]

    def crm_calls(self) -> list[dict]:
        calls = [
            {
                "call_id": call_id,
                "run_id": self.choice([0, self.randrange(30)]),
                "called_at": self.time(),
                "email": self.value("email") or "",
                "operation": self.choice(
                    ["search", "create", "update", "update", "list_add", "delete"]
                ),
                "http_status": self.choice(HTTP_STATUSES),
                "response": self.choice(RESPONSE_BODIES),
            }
            for call_id in self.ids(700)
        ]
        return calls + self.choices(calls, k=100)

    def match_reviews(self) -> list[dict]:
        return [
            {
                "review_id": review_id,
                "lead_id_a": self.randrange(20),
                "lead_id_b": self.randrange(20),
                "same_person": self.choice([0, 1, 2, None]),
                "reviewed_at": self.choice([self.time(), datetime(2025, 9, 1), None]),
            }
            for review_id in self.ids(400)
        ]
