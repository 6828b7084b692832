"""Executor-side portal client that fetches one partition of URLs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import urlencode, urljoin, urlsplit

import pyarrow as pa

from leadmill.connectors.transport import (
    Exchange,
    Request,
    Service,
    Session,
    send_timed_request,
)
from leadmill.functions.elements import CREDENTIAL_FIELDS
from leadmill.settings import DEFAULT_DOWNLOAD_PREFIX
from leadmill.sources.html_elements import parse_elements

RESPONSES_PER_BATCH = 64
RESPONSE_SCHEMA = pa.schema(
    {
        "account_id": pa.int64(),
        "kind": pa.string(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.binary(),
    }
)


@dataclass(frozen=True, kw_only=True)
class Portal(Service):
    """Portal settings. `url` is the control panel; tasks call `credentials` for an account's email and password."""

    signin_url: str
    credentials: Callable[[int], tuple[str, str] | None]
    download_prefix: str = DEFAULT_DOWNLOAD_PREFIX

    def serves(self, url: str) -> bool:
        """Return whether a URL matches one of the portal's origins. Links to other origins are untrusted."""
        return urlsplit(url)[:2] in {
            urlsplit(portal_url)[:2]
            for portal_url in (self.url, self.signin_url, self.download_prefix)
        }


def fetch_batches(
    portal: Portal, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch the URLs in `(account_id, kind, base, href)` rows, which must be sorted by account.

    Cookies and passwords stay local to the task.
    """
    input_rows = (row for batch in batches for row in batch.to_pylist())
    rows_by_account = groupby(input_rows, itemgetter("account_id"))
    responses = (
        response
        for account_id, rows in rows_by_account
        for response in _fetch_account_urls(portal, account_id, rows)
    )
    for chunk in batched(responses, RESPONSES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), RESPONSE_SCHEMA)


def _fetch_account_urls(
    portal: Portal, account_id: int, rows: Iterator[dict]
) -> Iterator[dict]:
    """Sign in and fetch an account's URLs. If sign-in fails, yield only that response so other accounts continue."""

    def to_record(kind: str, url: str, response: Exchange) -> dict:
        return dict(
            zip(
                RESPONSE_SCHEMA.names,
                (
                    account_id,
                    kind,
                    url,
                    response.sent_at,
                    response.status,
                    response.body,
                ),
            )
        )

    session = portal.connect()
    signin_response = portal.patiently(lambda: _sign_in(portal, session, account_id))
    yield to_record("signin", portal.signin_url, signin_response)
    if not signin_response.ok:
        return
    for row in rows:
        if url := _resolve_portal_url(portal, row["base"], row["href"]):
            yield to_record(
                row["kind"],
                url,
                portal.patiently(
                    lambda url=url: send_timed_request(session, Request("GET", url, {}))
                ),
            )


def _resolve_portal_url(portal: Portal, base_url: str, href: str) -> str | None:
    try:
        url = urljoin(base_url, href)
        return url if portal.serves(url) else None
    except ValueError:
        return None


def _sign_in(portal: Portal, session: Session, account_id: int) -> Exchange:
    """Submit the sign-in form. Its hidden fields are session-specific, so parse them here, not in a later Spark step."""
    form_response = send_timed_request(session, Request("GET", portal.signin_url, {}))
    credentials = portal.credentials(account_id)
    if not form_response.ok or credentials is None:
        return form_response._replace(status=401) if form_response.ok else form_response
    input_elements = reversed(parse_elements(form_response.text or "", ("input",)))
    hidden_fields = {
        element["name"]: element.get("value", "")
        for element in input_elements
        if element["in_form"]
        and element.get("type", "").lower() == "hidden"
        and element.get("name")
    }
    body = urlencode(hidden_fields | dict(zip(CREDENTIAL_FIELDS, credentials))).encode()
    headers = {"Content-Type": "application/x-www-form-urlencoded"}
    return send_timed_request(
        session, Request("POST", portal.signin_url, headers, body)
    )
