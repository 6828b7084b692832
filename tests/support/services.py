"""Fake remote services. They keep their state in files, so that every task and the test itself see the same.

All accounts, passwords, tokens and keys here are made up for the tests.
"""

import json
import sys
import uuid
import zlib
from pathlib import Path
from urllib.parse import parse_qs, unquote, urlsplit

from pyspark import cloudpickle

from leadmill.connectors.transport import Response, Request

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingSession:
    """A session that notes events in a folder."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir(exist_ok=True)

    def note(self, kind: str, event: object) -> None:
        (self.folder / f"{kind}.{uuid.uuid4().hex}").write_text(json.dumps(event))

    def noted(self, kind: str) -> list:
        return [json.loads(path.read_text()) for path in self.folder.glob(f"{kind}.*")]


class FakeCrm(RecordingSession):
    """Throttles every fourth call, refuses emails without '@' and the list 'locked', and creates 'mute@…' silently."""

    calls = 0

    def __call__(self, request: Request) -> Response:
        assert request.headers["Authorization"] == "Bearer test-token"
        self.calls += 1
        if self.calls % 4 == 1:
            return Response(429)
        payload = json.loads(request.body)
        last_step = request.url.rpartition("/")[2]
        if request.url.endswith("/locked/add"):
            return Response(403)
        if last_step == "add":
            self.note("enrolled", payload["vids"])
            return Response(204)
        if last_step == "search":
            contact_id = zlib.crc32(
                payload["filterGroups"][0]["filters"][0]["value"].encode()
            )
            found = [
                {"id": str(contact_id)} for _ in self.noted(f"created.{contact_id}")
            ]
            return Response(200, json.dumps({"results": found}).encode())
        if request.method == "PATCH":
            self.note("updated", payload["properties"] | {"id": last_step})
            return Response(200, json.dumps({"id": last_step}).encode())
        email = payload["properties"]["email"]
        if "@" not in email:
            return Response(400, b"<h1>no JSON</h1>")
        self.note(f"created.{zlib.crc32(email.encode())}", payload["properties"])
        return (
            Response(None)
            if email.startswith("mute@")
            else Response(201, b'{"id":"%d"}' % zlib.crc32(email.encode()))
        )


class FakePortal(RecordingSession):
    """Serves its pages only after a sign-in with the form's token and the password 'right'."""

    account = None

    def __init__(self, folder: Path, workbook: bytes):
        super().__init__(folder)
        self.workbook = workbook
        self.form_token = uuid.uuid4().hex

    def __call__(self, request: Request) -> Response:
        self.note("requested", request.url)
        address = urlsplit(request.url)
        if address.path == "/signin" and request.method == "GET":
            hidden = {"csrf": self.form_token, "email": "ignored"}
            return Response(
                200,
                b"<form>"
                + "".join(
                    f"<input type=hidden name={k} value={v}>" for k, v in hidden.items()
                ).encode(),
            )
        if address.path == "/signin":
            form = parse_qs(request.body.decode())
            self.account = (
                form["email"][0]
                if (form["csrf"], form["password"]) == ([self.form_token], ["right"])
                else None
            )
        if self.account is None or address.query == "key=OLD":
            return Response(403)
        pages = {
            "/panel": '<iframe id="myIframe" src="dashboard?key=D"></iframe>'
            f'<a href="/leads?key=P{self.account}&type=Papers">',
            "/dashboard": '<a href="/overview">Leads</a>',
            "/overview": f'<a href="/leads?key=S{self.account}&amp;type=Sheets">Sheets</a>'
            '<a href="https://elsewhere.example/leads?key=&type=Lure">Lure</a>',
        }
        return Response(
            200,
            (
                self.workbook
                if address.path == "/download"
                else pages.get(address.path, "").encode()
            ),
        )


class FakeSheets(RecordingSession):
    """One spreadsheet named 'leads'."""

    def __call__(self, request: Request) -> Response:
        if "/spreadsheets/leads/" not in request.url:
            return Response(404)
        cells = unquote(urlsplit(request.url).path).rpartition("!")[2]
        blocks = f"blocks{len(self.noted('cleared'))}"
        if cells == "A:M:clear":
            self.note("cleared", True)
        elif request.method == "PUT":
            self.note(
                blocks,
                list(enumerate(json.loads(request.body)["values"], int(cells[1:]))),
            )
        else:
            rows = dict(row for block in self.noted(blocks) for row in block)
            return Response(
                200,
                json.dumps(
                    {"values": [rows.get(n + 1, []) for n in range(max(rows))]}
                ).encode(),
            )
        return Response(200, b"{}")
