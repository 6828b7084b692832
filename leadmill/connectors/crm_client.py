"""Executor-side CRM client that delivers one partition of contacts."""

import json
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa

from leadmill.connectors.transport import Exchange, Service, send_timed_request
from leadmill.functions.calls import LIST_ADD, LIST_ADD_SUCCESS

CONTACTS_PATH = "/crm/v3/objects/contacts"
LIST_ADD_PATH = "/contacts/v1/lists/{list_id}/add"
CONTACTS_PER_LIST_ADD = 100

_CALL_TYPE = pa.struct(
    {
        "called_at": pa.timestamp("us"),
        "operation": pa.string(),
        "http_status": pa.int32(),
        "latency_ms": pa.int32(),
        "response": pa.string(),
    }
)
RECEIPT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("email", "crm_id", "saved_digest", "enrolled_in", "outcome"), pa.string()
    )
)
RECEIPT_WITH_CALLS_SCHEMA = RECEIPT_SCHEMA.append(
    pa.field("calls", pa.list_(_CALL_TYPE))
)


def deliver_batches(
    crm: Service, list_id: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Upsert outbox contacts and add them to the list, yielding each one's receipt and calls even on failure."""
    client = _CrmClient(crm)
    for batch in batches:
        for chunk in batched(batch.to_pylist(), CONTACTS_PER_LIST_ADD):
            contacts = [
                contact | {"outcome": "unchanged", "calls": []} for contact in chunk
            ]
            for contact in contacts:
                if contact["needs_save"]:
                    client.save(contact)
            client.enrol(
                [
                    contact
                    for contact in contacts
                    if contact["needs_list"] and _has_vid(contact)
                ],
                list_id,
            )
            yield pa.RecordBatch.from_pylist(contacts, RECEIPT_WITH_CALLS_SCHEMA)


def _has_vid(contact: dict) -> bool:
    return (
        contact["crm_id"] is not None
        and contact["crm_id"].isascii()
        and contact["crm_id"].isdigit()
    )


class _CrmClient:
    def __init__(self, crm: Service):
        self._crm = crm
        self._session = crm.connect()

    def save(self, contact: dict) -> None:
        contact["outcome"] = "failed"
        self._crm.patiently(lambda: self._try_save(contact))

    def enrol(self, contacts: list[dict], list_id: str | None) -> None:
        if not contacts:
            return
        path = LIST_ADD_PATH.format(list_id=quote(list_id, safe=""))
        payload = {"vids": [int(contact["crm_id"]) for contact in contacts]}
        response = self._crm.patiently(
            lambda: self._call(contacts, LIST_ADD, "POST", path, payload)
        )
        for contact in contacts:
            contact.update(
                {"enrolled_in": list_id}
                if response.status in LIST_ADD_SUCCESS
                else {"outcome": "failed"}
            )

    def _try_save(self, contact: dict) -> Exchange:
        """Attempt an upsert. Search before every create: an earlier attempt or task may have succeeded unacknowledged."""
        if contact["crm_id"] is None:
            email_filter = {
                "propertyName": "email",
                "operator": "EQ",
                "value": contact["email"],
            }
            query = {"filterGroups": [{"filters": [email_filter]}], "limit": 1}
            search_response = self._call(
                [contact], "search", "POST", f"{CONTACTS_PATH}/search", query
            )
            if not isinstance(
                matches := _get_json_field(search_response, "results"), list
            ):
                return search_response
            contact["crm_id"] = str(matches[0]["id"]) if matches else None

        payload = {"properties": json.loads(contact["properties"])}
        if contact["crm_id"] is None:
            outcome = "created"
            response = self._call([contact], "create", "POST", CONTACTS_PATH, payload)
            contact["crm_id"] = (
                None
                if (new_id := _get_json_field(response, "id")) is None
                else str(new_id)
            )
        else:
            path = f"{CONTACTS_PATH}/{quote(contact['crm_id'], safe='')}"
            outcome = "updated"
            response = self._call([contact], "update", "PATCH", path, payload)
        if response.ok:
            contact.update(outcome=outcome, saved_digest=contact["digest"])
        return response

    def _call(
        self,
        contacts: list[dict],
        operation: str,
        method: str,
        path: str,
        payload: dict,
    ) -> Exchange:
        response = send_timed_request(
            self._session, self._crm.json_request(method, path, payload)
        )
        for contact in contacts:
            contact["calls"].append(
                (
                    response.sent_at,
                    operation,
                    response.status,
                    response.latency_ms,
                    response.text,
                )
            )
        return response


def _get_json_field(response: Exchange, name: str) -> object:
    try:
        return json.loads(response.body)[name] if response.ok else None
    except (ValueError, TypeError, KeyError):
        return None
